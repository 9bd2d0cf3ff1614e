"""Near-duplicate documents by circulant MinHash.

A document is the set of its distinct word runs (shingles). One permutation scrambles
the shingles' 32-bit codes; a second one, circularly shifted by 0, 1, 2, ... places,
gives all coordinates of the signature. Documents that agree on every coordinate of a
band meet in a bucket, and links are confirmed on the full sets.

No step handles all pairs of a group of copies:

* documents with equal sets are one node, found by a grouped minimum;
* in each bucket, every node is first compared with the smallest one only, which
  joins most of a group of near copies;
* nodes of a bucket that are then still in different components are compared by their
  signatures, in blocks of bounded size, and those that may be linked form families;
* each family's documents are compared in full, again in blocks, and only links that
  join different components are passed on.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from cartsignal.llm.components import components
from cartsignal.llm.words import distinct, mix, shingles, text_slices, words
from cartsignal.session import materialize

BANDS, ROWS = 24, 4
SIMILAR_PERCENT = 80
BLOCK = 256             # nodes that one side of a comparison holds
GROUP_LINKS = 2_000     # candidate links that one confirming group holds, on average


def coordinate(codes: np.ndarray, shift: int) -> np.ndarray:
    """The ranks by which one signature coordinate picks its least shingle.

    The second permutation of the 32-bit numbers, shifted round by `shift` places.
    """
    x = codes + np.uint32(shift)
    x ^= x >> np.uint32(16)
    x *= np.uint32(0x85EBCA6B)
    x ^= x >> np.uint32(13)
    x *= np.uint32(0xC2B2AE35)
    x ^= x >> np.uint32(16)
    return x


def signatures(sets: np.ndarray, first: np.ndarray, size: int) -> np.ndarray:
    """Circulant MinHash signatures of several sets; empty sets get the largest value everywhere.

    The shingle hashes' upper halves are the first permutation's output.
    """
    out = np.full((len(first) - 1, size), 0xFFFFFFFF, np.uint32)
    filled = np.flatnonzero(np.diff(first) > 0)
    if len(filled):
        codes = (sets >> np.uint64(32)).astype(np.uint32)
        for shift in range(size):
            out[filled, shift] = np.minimum.reduceat(coordinate(codes, shift), first[filled])
    return out


def _fixed_lists(values: np.ndarray) -> pa.Array:
    """Rows of a matrix as an Arrow list column."""
    rows, width = values.shape
    return pa.ListArray.from_arrays(pa.array(np.arange(rows + 1, dtype=np.int32) * width), pa.array(values.ravel()))


def _binary_rows(values: np.ndarray) -> pa.Array:
    """Rows of a byte matrix as an Arrow binary column."""
    rows, width = values.shape
    ends = pa.py_buffer(np.arange(rows + 1, dtype=np.int32) * width)
    return pa.Array.from_buffers(pa.binary(), rows, [None, ends, pa.py_buffer(np.ascontiguousarray(values))])


def document_profiles(docs: DataFrame, width: int) -> DataFrame:
    """Per row: doc_id, n_shingles, the set's 128-bit hash (high, low), its bands and its sketch.

    The sketch keeps the lowest byte of every signature coordinate.
    """
    def profile(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            sets, first = distinct(*shingles(words(part.column("text")), width))
            signs = signatures(sets, first, BANDS * ROWS)
            bands = np.zeros((len(signs), BANDS), np.uint64)
            for row in range(ROWS):
                bands = mix(bands * np.uint64(31) + signs[:, row::ROWS] + np.arange(BANDS, dtype=np.uint64))
            sums = [np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(sets ^ np.uint64(salt)), dtype=np.uint64)])
                    for salt in (0, 0x5DEECE66D)]
            high, low = ((s[first[1:]] - s[first[:-1]]).view(np.int64) for s in sums)
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.array(np.diff(first)), pa.array(high), pa.array(low),
                 _fixed_lists(bands.view(np.int64)), _binary_rows(signs.astype(np.uint8))],
                ["doc_id", "n_shingles", "high", "low", "bands", "sketch"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        profile, "doc_id long, n_shingles long, high long, low long, bands array<long>, sketch binary")


def least_agreement(size: int, percent: int, miss: float = 1e-7) -> int:
    """Fewest equal coordinates, of `size`, that sets of the given similarity show but for a chance of `miss`."""
    p, total = percent / 100, 0.0
    for k in range(size + 1):
        total += math.comb(size, k) * p ** k * (1 - p) ** (size - k)
        if total > miss:
            return k
    return size


def similar(x: np.ndarray, y: np.ndarray, percent: int) -> bool:
    """Whether 100 * |both| >= percent * |either|, for sorted distinct values."""
    if not len(x) or not len(y) or 100 * min(len(x), len(y)) < percent * max(len(x), len(y)):
        return False
    at = np.searchsorted(y, x)
    at[at == len(y)] = 0
    shared = int(np.count_nonzero(y[at] == x))
    return 100 * shared >= percent * (len(x) + len(y) - shared)


def confirmed(pairs: DataFrame, docs: DataFrame, width: int, percent: int) -> DataFrame:
    """The pairs (a, b) whose documents' full shingle sets are similar enough.

    Pairs go to cells of a square grid by the hashes of both ends. A document that is
    in very many pairs then travels once to each cell of its row or column, not once
    for every pair, and no cell grows with a single document's pairs.
    """
    pairs = materialize(pairs)
    side = max(4, math.isqrt(pairs.count() // GROUP_LINKS) + 1)
    spot = lambda c: F.pmod(F.xxhash64(F.col(c), F.lit(7)), F.lit(side))
    pairs = pairs.withColumn("cell", spot("a") * side + spot("b"))
    ends = pairs.select("cell", F.explode(F.array("a", "b")).alias("doc_id")).distinct()
    texts = ends.join(docs.select(F.col("doc_id").cast("long"), "text"), "doc_id").select(F.col("cell").alias("place"), "doc_id", "text")

    def confirm(links: pa.Table, members: pa.Table) -> pa.Table:
        found: dict[int, np.ndarray] = {}
        for part in text_slices(members.to_batches()):
            sets, first = distinct(*shingles(words(part.column("text")), width))
            found.update((d, sets[first[i]:first[i + 1]]) for i, d in enumerate(part.column("doc_id").to_pylist()))
        none = np.zeros(0, np.uint64)
        keep = [similar(found.get(a, none), found.get(b, none), percent) for a, b in zip(links["a"].to_pylist(), links["b"].to_pylist())]
        return links.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    return pairs.groupBy("cell").cogroup(texts.groupBy("place")).applyInArrow(confirm, "a long, b long")


def _block_pairs(rows: DataFrame, key: str) -> DataFrame:
    """Cut each group of rows into blocks, and repeat the rows for every pair (i, j) of its blocks.

    `mine` tells the block a row is in. `rows` has node and the group's key.
    """
    sizes = rows.groupBy(key).agg(F.ceil(F.count("*") / BLOCK).alias("blocks"))
    cut = rows.join(sizes, key).withColumn("mine", F.pmod(F.xxhash64("node"), F.col("blocks")))
    cut = cut.withColumn("other", F.explode(F.expr("sequence(0L, blocks - 1)")))
    return cut.withColumn("i", F.least("mine", "other")).withColumn("j", F.greatest("mine", "other")).drop("blocks", "other")


def _alike(group: pa.Table, percent: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Of one pair of blocks: each row that has others of its kind, those rows, and the shared labels.

    Others are of another component, of a size that allows the similarity, and agree in enough
    signature coordinates. The caller may merge labels between the steps.
    """
    node, label = group["node"].to_numpy(), group["component"].to_numpy().copy()
    size, mine = group["n_shingles"].to_numpy(), group["mine"].to_numpy()
    sketch = np.frombuffer(b"".join(group["sketch"].to_pylist()), np.uint8).reshape(len(node), -1)
    i, j, least = group["i"][0].as_py(), group["j"][0].as_py(), least_agreement(BANDS * ROWS, percent)
    left, right = np.flatnonzero(mine == i), np.flatnonzero(mine == j)
    for at in left:
        near = right[(label[right] != label[at]) & (node[right] > node[at] if i == j else True)]
        near = near[100 * np.minimum(size[near], size[at]) >= percent * np.maximum(size[near], size[at])]
        near = near[np.count_nonzero(sketch[near] == sketch[at], axis=1) >= least]
        if len(near):
            yield at, near, label


def _families(members: DataFrame, percent: int) -> DataFrame:
    """Group nodes whose signatures allow links that are still missing: node, family.

    `members` has bucket, node, component, n_shingles and sketch. Each comparison joins its
    nodes into families and gives one pair for each node, with its family's smallest.
    """
    mixed = members.groupBy("bucket").agg(F.min("component").alias("low"), F.max("component").alias("high")).filter("low <> high")
    keys = ["bucket", "i", "j"]

    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in _runs(batches, keys):
            node = group["node"].to_numpy()
            family = np.arange(len(node))
            for at, near, _ in _alike(group, percent):
                family[np.isin(family, family[near])] = family[at]
            least = np.full(len(node), np.iinfo(np.int64).max)
            np.minimum.at(least, family, node)
            joined = np.flatnonzero(least[family] < node)
            if len(joined):
                yield pa.RecordBatch.from_arrays([pa.array(node[joined]), pa.array(least[family[joined]])], ["a", "b"])

    cut = _block_pairs(members.join(mixed.select("bucket"), "bucket"), "bucket").select(
        *keys, "mine", "node", "component", "n_shingles", "sketch")
    joined = components(cut.repartition(*keys).sortWithinPartitions(*keys).mapInArrow(compare, "a long, b long"))
    families = joined.withColumnRenamed("component", "family")
    return families.unionByName(families.select(F.col("family").alias("node"), "family").distinct())


def _missing_links(members: DataFrame, docs: DataFrame, width: int, percent: int) -> DataFrame:
    """Confirmed links (a, b) within families that join different components.

    `members` has family, node, component, n_shingles and sketch. Links that join what a
    comparison has already joined are left out, so there are fewer links than nodes in it.
    """
    keys = ["family", "i", "j"]
    texts = docs.select(F.col("doc_id").cast("long").alias("node"), "text").filter("text is not null")
    cut = _block_pairs(members, "family").join(texts, "node").select(
        *keys, "mine", "node", "component", "n_shingles", "sketch", "text")

    def confirm(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in _runs(batches, keys):
            node, sets, pairs = group["node"].to_numpy(), [], []
            for part in text_slices(group.select(["text"]).to_batches()):
                found, first = distinct(*shingles(words(part.column("text")), width))
                sets += [found[a:b] for a, b in zip(first[:-1], first[1:])]
            for at, near, label in _alike(group, percent):
                for other in near:
                    if label[other] != label[at] and similar(sets[at], sets[other], percent):
                        pairs.append((int(node[at]), int(node[other])))
                        label[label == label[other]] = label[at]
            if pairs:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*pairs)], ["a", "b"])

    return cut.repartition(*keys).sortWithinPartitions(*keys).mapInArrow(confirm, "a long, b long")


def _runs(batches: Iterable[pa.RecordBatch], keys: list[str]) -> Iterator[pa.Table]:
    """Consecutive rows with equal keys, of batches sorted by the keys."""
    held: list[pa.RecordBatch] = []
    last = None
    for batch in batches:
        if not batch.num_rows:
            continue
        columns = [batch.column(k).to_numpy() for k in keys]
        change = np.zeros(batch.num_rows, bool)
        for c in columns:
            change[1:] |= c[1:] != c[:-1]
        cuts = [0, *np.flatnonzero(change).tolist(), batch.num_rows]
        for start, stop in zip(cuts[:-1], cuts[1:]):
            key = tuple(c[start] for c in columns)
            if held and key != last:
                yield pa.Table.from_batches(held)
                held = []
            held.append(batch.slice(start, stop - start))
            last = key
    if held:
        yield pa.Table.from_batches(held)


def near_duplicates(docs: DataFrame, width: int = 5, percent: int = SIMILAR_PERCENT) -> DataFrame:
    """Group documents whose word-run sets are similar, directly or through others.

    `docs` has doc_id and text; other columns are ignored. A document's set holds its
    distinct runs of `width` words, with A-Z lower-cased; with fewer words, the whole
    sequence is its one run. Two documents are linked if 100 * |both| >= percent * |either|.

    Returns one row for each input row: doc_id, n_shingles, component_id (the smallest
    doc_id reachable by links, itself included) and kept (whether doc_id is that one).

    Null, empty and blank texts have no runs and are linked with nothing. Rows repeated
    with the same doc_id are copies of one document: each has its row. A row without
    doc_id belongs to the component of documents with the same set, and is kept only if
    there are none. A pair of similarity 0.8 escapes all 24 bands with a chance of 3 in a million.
    """
    profiles = materialize(document_profiles(docs, width))
    filled = profiles.filter("n_shingles > 0")
    classes = materialize(filled.groupBy("high", "low").agg(F.min("doc_id").alias("node")))
    nodes = materialize(filled.join(classes.select(F.col("node").alias("doc_id")), "doc_id", "left_semi").withColumnRenamed("doc_id", "node"))

    entries = nodes.select("node", F.posexplode("bands")).select(F.xxhash64("pos", "col").alias("bucket"), "node")
    shared = entries.groupBy("bucket").agg(F.min("node").alias("pivot"), F.max("node").alias("last")).filter("pivot <> last")
    buckets = materialize(entries.join(shared.select("bucket", "pivot"), "bucket"))
    # All documents' texts are shuffled once; what follows works on those that share a bucket.
    candidates = buckets.select(F.col("node").alias("doc_id")).distinct()
    texts = materialize(docs.select(F.col("doc_id").cast("long"), "text").join(candidates, "doc_id", "left_semi"))
    stars = buckets.filter("node <> pivot").select(F.col("pivot").alias("a"), F.col("node").alias("b")).distinct()
    links = materialize(confirmed(stars, texts, width, percent))

    sketches = nodes.select("node", "n_shingles", "sketch").dropDuplicates(["node"]).join(components(links), "node", "left")
    sketches = materialize(sketches.withColumn("component", F.coalesce("component", "node")))
    families = _families(buckets.select("bucket", "node").distinct().join(sketches, "node"), percent)
    more = _missing_links(families.join(sketches, "node"), texts, width, percent)
    labels = components(links.unionByName(more))

    roots = classes.join(labels, "node", "left").select("high", "low", F.coalesce("component", "node").alias("root"))
    found = profiles.select("doc_id", "n_shingles", "high", "low").join(roots, ["high", "low"], "left")
    component = F.when(F.col("n_shingles") > 0, F.col("root")).otherwise(F.col("doc_id"))
    return found.select("doc_id", "n_shingles", component.alias("component_id"),
                        F.coalesce(F.col("doc_id") == component, component.isNull()).alias("kept"))


def without_near_duplicates(docs: DataFrame, width: int = 5, percent: int = SIMILAR_PERCENT) -> DataFrame:
    """One document, with all its columns, of each group of near-duplicates; see near_duplicates.

    Of rows repeated with the same doc_id one stays. Rows without doc_id stay once for each
    text, unless all their texts have copies with an id.
    """
    kept = near_duplicates(docs, width, percent).filter("kept").select(F.col("doc_id").alias("kept_id")).distinct()
    rows = docs.select(F.col("doc_id").cast("long").alias("id"), F.xxhash64("text").alias("hash"), F.struct(*docs.columns).alias("row"))
    rows = rows.join(kept, F.col("id").eqNullSafe(F.col("kept_id")), "left_semi")
    turn = W.partitionBy("id", F.when(F.col("id").isNull(), F.col("hash"))).orderBy("hash")
    rows = rows.withColumn("turn", F.row_number().over(turn)).filter("turn = 1")
    return rows.select(*(F.col("row").getField(c).alias(c) for c in docs.columns))
