"""Spelling variants in the vocabulary of a corpus.

Two words are near if one inserted, deleted or replaced character turns one into the other.
They then share at least half of the shorter one, in front or at the end. So each word is
listed under its half beginnings and, read backwards, under its half endings, and only words
of one list are compared. The scan of a sorted list computes each row of the edit matrix once
for all words that share the prefix it belongs to, as the longest common prefixes of neighbours
tell. A row holds only the three cells around the diagonal. Where all three exceed one edit,
the whole range of words with that prefix is skipped. Many lists are scanned together, one
character at a time.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartsignal.llm.groups import changes, whole_groups
from cartsignal.session import materialize

LETTERS = "A-Za-zÀ-ÿ"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

BLOCK = 10_000      # words of a list that one side of a comparison holds
SCAN = 20_000       # words that are scanned together
HELD_WORDS = 200_000    # distinct words that a task counts before it passes them on


def vocabulary(docs: DataFrame, shortest: int = 7, least: int = 2) -> DataFrame:
    """word and n: how often each run of letters occurs in all texts, with A-Z lower-cased.

    Words of fewer than `shortest` characters or `least` occurrences are left out. Null texts have no words.
    """
    runs = re.compile(f"[{LETTERS}]{{{shortest},}}")

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: Counter = Counter()
        for batch in chain(batches, [None]):
            if batch is not None:
                for text in batch.column("text"):
                    known.update(runs.findall(text.as_py() or ""))
            if known and (batch is None or len(known) > HELD_WORDS):
                yield pa.RecordBatch.from_arrays([pa.array(known.keys(), pa.string()), pa.array(known.values(), pa.int64())], ["run", "n"])
                known.clear()

    counts = docs.select("text").mapInArrow(count, "run string, n long")
    return counts.groupBy(F.translate("run", UPPER, LOWER).alias("word")).agg(F.sum("n").alias("n")).where(F.col("n") >= least)


def near_words(words: list[str], lists: np.ndarray, left: np.ndarray, right: np.ndarray,
               shared: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions of all pairs exactly one edit apart, one of `left` and one of `right`, within the same list.

    `words` are sorted in each list, whose words begin with the same `shared` characters.
    `lists` numbers each word's list, from 0 in order; `left` and `right` tell the words to compare.
    """
    tails = [w[shared - 1:] for w in words] if shared else ["\0" + w for w in words]
    size = np.array([len(w) for w in tails])
    width = int(size.max()) + 2
    codes = np.array(tails, dtype=f"<U{width}").view(np.uint32).reshape(len(words), width)
    rows, others = np.flatnonzero(left), np.flatnonzero(right)
    common = np.zeros(len(rows) + 1, int)       # characters shared with the word before, none at a list's first
    common[1:-1] = np.where(lists[rows[1:]] == lists[rows[:-1]], (codes[rows[1:]] != codes[rows[:-1]]).argmax(axis=1), 0)

    # Each state: a range of words with one prefix, another word, and its distances before, at and after the diagonal.
    begin, end = (np.searchsorted(lists[rows], lists[others], side) for side in ("left", "right"))
    other, found = others, []
    before = np.full(len(others), 1 if shared else 2, np.int8)
    here, after = np.zeros(len(others), np.int8), np.ones(len(others), np.int8)
    for at in range(1, width - 1):
        starts = np.flatnonzero(common <= at)   # ranges of the next longer prefixes, and the end
        heads = starts[:-1][size[rows[starts[:-1]]] > at]
        low = np.searchsorted(heads, begin)
        fan = np.searchsorted(heads, end) - low
        state = np.repeat(np.arange(len(fan)), fan)
        if not len(state):
            break
        begin = heads[np.arange(len(state)) + np.repeat(low - np.cumsum(fan) + fan, fan)]
        end = starts[np.searchsorted(starts, begin, side="right")]
        other, letter = other[state], codes[rows[begin], at]
        left_cell = np.minimum(here[state] + 1, before[state] + (codes[other, at - 1] != letter))
        cell = np.minimum(np.minimum(left_cell, after[state]) + 1, here[state] + (codes[other, at] != letter))
        right_cell = np.minimum(cell + 1, after[state] + (codes[other, at + 1] != letter))
        shift = size[other] - at - 1
        whole = (size[rows[begin]] == at + 1) & (np.select([shift == -1, shift == 0, shift == 1], [left_cell, cell, right_cell], 2) == 1)
        found.append((rows[begin[whole]], other[whole]))
        near = np.minimum(np.minimum(left_cell, cell), right_cell) <= 1
        begin, end, other = begin[near], end[near], other[near]
        before, here, after = (c[near].astype(np.int8) for c in (left_cell, cell, right_cell))
    return tuple(np.concatenate(side) for side in zip(*found)) if found else (np.zeros(0, int), np.zeros(0, int))


KEYS = ["size", "backwards", "half", "i", "j"]


def _compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Near pairs of each list, or of two blocks of a long one; each pair in both directions."""
    for rows in whole_groups(batches, KEYS, SCAN):
        cuts = [*changes(rows, KEYS[:2]).tolist(), rows.num_rows]
        for start, stop in zip(cuts[:-1], cuts[1:]):
            part = rows.slice(start, stop - start)
            size, backwards = part["size"][0].as_py(), part["backwards"][0].as_py()
            words, n, lists = part["word"].to_pylist(), part["n"].to_numpy(), np.zeros(part.num_rows, int)
            lists[changes(part, KEYS)[1:]] = 1
            i, j, mine = (part[c].to_numpy() for c in ("i", "j", "mine"))
            a, b = near_words(words, np.cumsum(lists), mine == i, mine == j, size // 2)
            # A pair belongs to the lists of the shorter word's length, and backwards only if its beginnings differ.
            length, heads = np.array([len(w) for w in words]), {}
            keep = np.minimum(length[a], length[b]) == size
            if backwards:
                marks = np.array([heads.setdefault(w[len(w) - size // 2:], len(heads)) for w in words])
                keep &= marks[a] != marks[b]
            a, b = a[keep], b[keep]
            apart = i[a] != j[a]
            a, b = np.concatenate([a, b[apart]]), np.concatenate([b, a[apart]])
            told = part["word"].combine_chunks()
            told = pc.utf8_reverse(told) if backwards else told
            yield pa.RecordBatch.from_arrays([told.take(pa.array(a)), pa.array(n[a]), told.take(pa.array(b)), pa.array(n[b])],
                                             ["word", "n", "near", "near_n"])


def near_pairs(words: DataFrame) -> DataFrame:
    """All pairs of distinct words one edit apart, in both directions: word, n, near, near_n.

    Lists of more than BLOCK words are cut into blocks, and the blocks compared in pairs.
    """
    sides = F.explode(F.array(F.lit(False), F.lit(True)))
    entries = words.select("word", "n", sides.alias("backwards")).withColumn(
        "size", F.explode(F.array(F.length("word"), F.length("word") - 1)))
    entries = entries.withColumn("word", F.when(F.col("backwards"), F.reverse("word")).otherwise(F.col("word")))
    entries = entries.withColumn("half", F.expr("substring(word, 1, size div 2)"))
    sizes = entries.groupBy("backwards", "size", "half").agg(F.count("*").alias("words")).where("words > 1")
    cut = entries.join(sizes, ["backwards", "size", "half"]).withColumn("blocks", F.ceil(F.col("words") / BLOCK))
    cut = cut.withColumn("mine", F.pmod(F.xxhash64("word"), "blocks")).withColumn("other", F.explode(F.expr("sequence(0L, blocks - 1)")))
    cut = cut.select("backwards", "size", "half", F.least("mine", "other").alias("i"), F.greatest("mine", "other").alias("j"),
                     "mine", "word", "n")
    return cut.repartition(*KEYS).sortWithinPartitions(*KEYS, "word").mapInArrow(
        _compare, "word string, n long, near string, near_n long")


def spelling_variants(words: DataFrame, factor: int = 10) -> DataFrame:
    """Name the usual form of each word that looks like a misspelling of a frequent one.

    `words` has word and n, its number of occurrences, as from `vocabulary`. Returns one row per word:

    * form: of the words one edit away, the one with the largest n (of equals, the first in code-point
      order), if that n is at least `factor` times the word's; null otherwise;
    * root: what following the forms leads to; the word itself if it has no form;
    * n; n_near, the number of words one edit away; form_n, the form's n.

    Null and empty words are left out, and repeated rows of a word are added up. Words may have any length.
    """
    words = materialize(words.where("word <> ''").groupBy("word").agg(F.sum("n").cast("long").alias("n")))
    best = F.min(F.struct((-F.col("near_n")).alias("n"), "near"))
    near = near_pairs(words).groupBy("word").agg(F.count("*").alias("n_near"), best.alias("best"))
    rows = words.join(near, "word", "left")
    usual = -F.col("best.n") >= factor * F.col("n")
    rows = materialize(rows.select("word", F.when(usual, F.col("best.near")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
                                   F.when(usual, -F.col("best.n")).alias("form_n")))
    # Each step doubles the length of the way covered; forms grow in number, so no way returns.
    ways = rows.where("form is not null").select("word", F.col("form").alias("root"))
    while True:
        ways = materialize(ways)
        onward = ways.select(F.col("word").alias("root"), F.col("root").alias("next"))
        if ways.join(onward, "root", "left_semi").isEmpty():
            break
        ways = ways.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root"))
    return rows.join(ways, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
