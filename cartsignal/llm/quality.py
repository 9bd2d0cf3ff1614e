"""Quality classifier: a sparse ensemble of rules over text statistics.

Shallow trees are grown on labelled documents, and each path from a root to a node
becomes a rule, a conjunction of bounds on a few statistics. A logistic regression with
an L1 penalty weighs the rules and drops most of them. What is left is compiled into
one Spark column expression, so scoring is plain arithmetic on the statistics.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartsignal.llm.labelled import held_out, training_labels
from cartsignal.llm.words import shingles, text_slices, words
from cartsignal.session import materialize

TREES, DEPTH, PENALTY = 24, 3, 0.002
MOST_LABELS = 20_000        # labelled documents that a fit uses at most
STATISTICS = ("log_words", "word_length", "distinct_share", "top_word_share", "repeat_share", "capital_share",
              "symbol_share", "digit_share", "symbol_word_share", "distinct_run_share", "stop_share", "non_ascii_share")

_KIND = np.zeros((6, 256), bool)    # capitals, small letters, digits, symbols, sentence ends, bytes beyond ASCII
_KIND[0, 65:91] = _KIND[1, 97:123] = _KIND[2, 48:58] = _KIND[5, 128:] = True
_KIND[3, 33:127] = ~(_KIND[0] | _KIND[1] | _KIND[2])[33:127]
_KIND[3, [ord(c) for c in ".,;:?'\"-()"]] = False
_KIND[4, [ord(c) for c in ".?!"]] = True


def text_statistics(texts: pa.Array) -> np.ndarray:
    """STATISTICS of each text, over all of it; zeros for null texts and texts without words."""
    found = words(texts)
    count = np.diff(found.first)
    out = np.zeros((len(count), len(STATISTICS)))
    rows = np.flatnonzero(count)
    if not len(rows):
        return out
    n, first = count[rows].astype(float), found.first[rows]
    text = found.text
    bounds = found.start[first]
    of_bytes = lambda kind: np.add.reduceat(_KIND[kind][found.data].astype(np.int32), bounds)
    capitals, small, digits, symbols, _, beyond = map(of_bytes, range(6))
    length = found.end - found.start
    letters = np.add.reduceat(length, first).astype(float)
    order = np.lexsort((found.hash, text))
    ordered, owner = found.hash[order], text[order]
    new = np.ones(len(ordered), bool)
    new[1:] = (ordered[1:] != ordered[:-1]) | (owner[1:] != owner[:-1])
    runs = np.diff(np.append(np.flatnonzero(new), len(new)))
    at = np.searchsorted(owner[new], rows)
    repeat = np.zeros(len(text), np.int32)
    repeat[1:] = (found.hash[1:] == found.hash[:-1]) & (text[1:] == text[:-1])
    long_runs, runs_first = shingles(found, 5)
    run_order = np.lexsort((long_runs, np.repeat(np.arange(len(count)), np.diff(runs_first))))
    sorted_runs = long_runs[run_order]
    new_run = np.ones(len(sorted_runs), np.int32)
    new_run[1:] = sorted_runs[1:] != sorted_runs[:-1]
    new_run[runs_first[rows]] = 1
    per_word = lambda flags: np.add.reduceat(flags.astype(np.int32), first) / n
    last = found.data[found.end - 1]
    out[rows] = np.stack([
        np.log1p(n), letters / n, np.add.reduceat(new.astype(np.int32), first) / n, np.maximum.reduceat(runs, at) / n,
        np.add.reduceat(repeat, first) / n, capitals / np.maximum(capitals + small, 1), symbols / letters, digits / letters,
        per_word(_KIND[3][last]), np.add.reduceat(new_run, runs_first[rows]) / np.diff(runs_first)[rows],
        per_word(_KIND[4][last]), beyond / letters], axis=1)
    return out


def with_statistics(docs: DataFrame, name: str, keep: list[str]) -> DataFrame:
    """The columns `keep` of docs and, under `name`, an array of the text's STATISTICS."""
    schema = docs.select(*keep, F.array(F.lit(0.0)).alias(name)).schema

    def measure(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, text):
            values = text_statistics(part.column(text))
            ends = pa.array(np.arange(len(values) + 1, dtype=np.int32) * values.shape[1])
            yield pa.RecordBatch.from_arrays([*(part.column(i) for i in range(len(keep))),
                                              pa.ListArray.from_arrays(ends, pa.array(values.ravel()))], [*keep, name])

    text = name + "_text"
    return docs.select(*keep, F.col("text").alias(text)).mapInArrow(measure, schema)


class Bound(NamedTuple):
    """One condition of a rule: a statistic above, or not above, a value."""

    statistic: int
    above: bool
    value: float


class RuleEnsemble(NamedTuple):
    """Weighted rules; the score is the logistic function of their sum."""

    base: float
    rules: list[tuple[tuple[Bound, ...], float]]

    def score(self, statistics: Column) -> Column:
        """Compile the rules into an expression on the array of statistics."""
        total = F.lit(self.base)
        for rule, weight in self.rules:
            total = total + F.when(holds(rule, statistics), F.lit(weight)).otherwise(F.lit(0.0))
        return F.lit(1.0) / (F.lit(1.0) + F.exp(-total))


def holds(rule: tuple[Bound, ...], statistics: Column) -> Column:
    """Whether all bounds of a rule hold."""
    met = F.lit(True)
    for b in rule:
        value = statistics.getItem(b.statistic)
        met = met & (value > b.value if b.above else value <= b.value)
    return met


def tree_paths(description: str) -> set[tuple[Bound, ...]]:
    """All root-to-node paths of the trees in a forest's printed description."""
    paths, path = set(), []
    for line in description.splitlines():
        if line.lstrip().startswith("Tree"):
            path = []
        elif m := re.match(r"( *)(If|Else) \(feature (\d+) (<=|>) (\S+)\)", line):
            depth = len(m[1])
            path = [(d, b) for d, b in path if d < depth] + [(depth, Bound(int(m[3]), m[4] == ">", float(m[5])))]
            paths.add(tuple(sorted({b for _, b in path})))
    return paths


def fit_rules(docs: DataFrame, labels: DataFrame) -> RuleEnsemble:
    """Fit the ensemble on documents with labels (doc_id, label 0 or 1).

    Labels of one class only give an ensemble without rules; no labels, a score of one half.
    """
    seen = docs.select("doc_id", "text").join(F.broadcast(labels), "doc_id")        # MOST_LABELS rows at most
    seen = materialize(with_statistics(seen, "statistics", ["doc_id", "label"]))
    share = seen.agg(F.avg("label")).first()[0]
    if share is None or share in (0, 1):
        share = 0.5 if share is None else min(max(share, 0.001), 0.999)
        return RuleEnsemble(float(np.log(share / (1 - share))), [])
    values = [F.col("statistics").getItem(i).alias(s) for i, s in enumerate(STATISTICS)]
    table = VectorAssembler(inputCols=list(STATISTICS), outputCol="features").transform(seen.select("label", *values))
    forest = RandomForestClassifier(labelCol="label", numTrees=TREES, maxDepth=DEPTH, minInstancesPerNode=5, seed=1).fit(table)
    paths = sorted(tree_paths(forest.toDebugString))
    if not paths:
        return RuleEnsemble(float(np.log(share / (1 - share))), [])
    names = [f"rule_{i}" for i in range(len(paths))]
    marks = seen.select("label", *(holds(p, F.col("statistics")).cast("double").alias(n) for p, n in zip(paths, names)))
    marks = VectorAssembler(inputCols=names, outputCol="features").transform(marks).select("label", "features")
    lasso = LogisticRegression(labelCol="label", elasticNetParam=1.0, regParam=PENALTY, standardization=False,
                               maxIter=60).fit(materialize(marks))
    weights = lasso.coefficients.toArray()
    return RuleEnsemble(float(lasso.intercept), [(p, float(w)) for p, w in zip(paths, weights) if w])


def quality_scores(docs: DataFrame, labels: DataFrame, modulo: int = 5, remainder: int = 0, accept: float = 0.3) -> DataFrame:
    """Score the quality of every document.

    `labels` has doc_id and quality (0 or 1). Documents whose crc32(doc_id as text) modulo
    `modulo` is `remainder` are held out: their labels are not learned.

    Returns for each input row doc_id, held_out, score (0 to 1; higher means that quality 1
    is likelier) and predicted (1 if score >= `accept`, else 0). Null, empty and blank texts have
    statistics of zero and are scored like others. A row without doc_id is not held out, nor learned from.
    """
    rules = fit_rules(docs, training_labels(labels, "quality", modulo, remainder, MOST_LABELS))
    scored = with_statistics(docs, "statistics", ["doc_id"]).withColumn("score", rules.score(F.col("statistics")))
    return scored.select("doc_id", held_out("doc_id", modulo, remainder).alias("held_out"), "score",
                         (F.col("score") >= accept).cast("int").alias("predicted"))


def good_documents(docs: DataFrame, labels: DataFrame, accept: float = 0.3) -> DataFrame:
    """The documents, with all their columns, that the classifier accepts."""
    rules = fit_rules(docs, training_labels(labels, "quality", 5, 0, MOST_LABELS))
    name = "_".join(["statistics", *docs.columns])
    return with_statistics(docs, name, docs.columns).filter(rules.score(F.col(name)) >= accept).select(docs.columns)
