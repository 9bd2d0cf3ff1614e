"""Benchmark decontamination by size-partitioned MinHash containment search.

A short test item inside a long document has almost no similarity with it as a whole.
So items are partitioned by size, and for each partition a document is read through
overlapping windows that are half as long again as the partition's largest item: every
occurrence lies whole in some window, of which it then is a third at least. A window
and an item that share a MinHash coordinate are candidates; an item is reported if
enough of its word runs are in the document, counted exactly.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartsignal.llm.near_duplicates import coordinate, signatures
from cartsignal.llm.words import distinct, shingles, text_slices, words

COORDINATES = 48
ITEM_BYTES = 32 << 20       # texts of the test items that are searched for in one pass
_NONE = np.uint32(0xFFFFFFFF)


class ItemIndex:
    """Test items of bounded size in all, ready to be searched for."""

    def __init__(self, ids: list[int | None], texts: list[str], width: int):
        found = words(pa.array(texts, pa.string()))
        self.sets, self.first = distinct(*shingles(found, width))
        self.ids = ids
        sizes = np.diff(self.first)
        long_enough = np.diff(found.first) >= width
        signs = signatures(self.sets, self.first, COORDINATES)
        self.partitions = []
        below, top = 0, 2
        while below < sizes[long_enough].max(initial=0):
            rows = np.flatnonzero(long_enough & (sizes <= top) & (sizes > below))
            if len(rows):
                tables = []
                for k in range(COORDINATES):
                    order = rows[np.argsort(signs[rows, k], kind="stable")]
                    seen = np.zeros(1 << 16, bool)
                    seen[signs[rows, k] & np.uint32(0xFFFF)] = True
                    tables.append((signs[order, k], order, seen))
                self.partitions.append((top // 2, tables))
            below, top = top, 2 * top

    def candidates(self, codes: np.ndarray, first: np.ndarray) -> set[tuple[int, int]]:
        """(text, item) pairs of which a window and the item share a coordinate.

        `codes` are the upper halves of the texts' word-run hashes, in reading order.
        """
        found: set[tuple[int, int]] = set()
        layout = [(tables, *_blocks(first, step)) for step, tables in self.partitions]
        for k in range(COORDINATES):
            ranks = coordinate(codes, k)
            for tables, starts, text in layout:
                values, items, seen = tables[k]
                low = np.minimum.reduceat(ranks, starts)
                window = low.copy()
                for ahead in (1, 2):
                    same = text[ahead:] == text[:-ahead]
                    window[:-ahead] = np.minimum(window[:-ahead], np.where(same, low[ahead:], _NONE))
                at = np.flatnonzero(seen[window & np.uint32(0xFFFF)])
                left, right = (np.searchsorted(values, window[at], side) for side in ("left", "right"))
                for w, a, b in zip(at[left < right], left[left < right], right[left < right]):
                    found.update((int(text[w]), int(i)) for i in items[a:b])
        return found


def _blocks(first: np.ndarray, step: int) -> tuple[np.ndarray, np.ndarray]:
    """Cut each text's word runs into blocks of `step`: the blocks' first runs, and their texts."""
    counts = -(-np.diff(first) // step)
    text = np.repeat(np.arange(len(counts)), counts)
    number = np.arange(len(text)) - np.repeat(np.cumsum(counts) - counts, counts)
    return first[:-1][text] + number * step, text


def benchmark_leaks(docs: DataFrame, items: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Find test items inside documents.

    `docs` has doc_id and text, `items` has item_id and text; other columns are ignored.
    An item is in a document if at least `percent` of the item's distinct runs of `width`
    words (A-Z lower-cased) are among the document's.

    Returns one row for each such pair: doc_id, item_id, n_shared and n_shingles (of the
    item's runs: those in the document, and all), containment (their ratio). Null, empty and shorter texts,
    items of fewer than `width` words among them, match nothing. Repeated rows match one by one.

    Items are searched for in passes of at most ITEM_BYTES, whose index every task holds, so
    the documents are read again for each such amount of items and are never shuffled.
    """
    items = items.select(F.col("item_id").cast("long"), "text").filter("text is not null")
    passes = (items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // ITEM_BYTES + 1
    schema = "doc_id long, item_id long, n_shared long, n_shingles long, containment double"
    found = None
    for turn in range(passes):
        part = items.filter(F.pmod(F.xxhash64("text", "item_id"), F.lit(passes)) == turn).collect()
        index = docs.sparkSession.sparkContext.broadcast(
            ItemIndex([r["item_id"] for r in part], [r["text"] for r in part], width))

        def search(batches: Iterable[pa.RecordBatch], index=index) -> Iterator[pa.RecordBatch]:
            known = index.value
            for piece in text_slices(batches):
                runs, first = shingles(words(piece.column("text")), width)
                if not len(runs) or not known.partitions:
                    continue
                doc_ids, sets, rows = piece.column("doc_id").to_pylist(), {}, []
                for text, item in sorted(known.candidates((runs >> np.uint64(32)).astype(np.uint32), first)):
                    if text not in sets:
                        sets = {text: np.unique(runs[first[text]:first[text + 1]])}
                    wanted = known.sets[known.first[item]:known.first[item + 1]]
                    at = np.minimum(np.searchsorted(sets[text], wanted), len(sets[text]) - 1)
                    shared = int(np.count_nonzero(sets[text][at] == wanted))
                    if 100 * shared >= percent * len(wanted):
                        rows.append((doc_ids[text], known.ids[item], shared, len(wanted), shared / len(wanted)))
                if rows:
                    names = ["doc_id", "item_id", "n_shared", "n_shingles", "containment"]
                    kinds = [pa.int64()] * 4 + [pa.float64()]
                    yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)

        one = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(search, schema)
        found = one if found is None else found.unionByName(one)
    return found


def decontaminated(docs: DataFrame, items: DataFrame) -> DataFrame:
    """The documents, with all their columns, that hold no test item. Rows without doc_id stay."""
    leaks = benchmark_leaks(docs, items).select("doc_id").distinct()
    return docs.join(leaks, "doc_id", "left_anti").select(docs.columns)
