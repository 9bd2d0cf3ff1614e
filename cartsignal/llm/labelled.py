"""Choosing the labelled documents that a classifier learns from."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

PARTS = 16      # of a label


def held_out(key: str, modulo: int, remainder: int) -> Column:
    """Whether crc32 of the key, as text, leaves the remainder; false for null keys."""
    rest = F.crc32(F.col(key).cast("string").cast("binary")) % modulo
    return F.coalesce(rest == remainder, F.lit(False))


def known_labels(labels: DataFrame, column: str, modulo: int, remainder: int) -> DataFrame:
    """doc_id and label of the labelled documents that are not held out.

    Rows with a null id or label are left out; of several labels for one document, the smallest counts.
    """
    known = labels.select("doc_id", F.col(column).alias("label")).dropna()
    return known.filter(~held_out("doc_id", modulo, remainder)).groupBy("doc_id").agg(F.min("label").alias("label"))


def training_labels(labels: DataFrame, column: str, modulo: int, remainder: int, most: int) -> DataFrame:
    """The known_labels of at most `most` documents, drawn by a hash of doc_id."""
    return known_labels(labels, column, modulo, remainder).orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)


def training_labels_of_each(labels: DataFrame, column: str, modulo: int, remainder: int, most: int) -> DataFrame:
    """The known_labels of at most `most` documents for each label, drawn by a hash of doc_id.

    Each of PARTS parts of a label is cut first, so that no task reads more than PARTS * `most`
    rows of a frequent label to draw among them.
    """
    known = known_labels(labels, column, modulo, remainder).withColumn("part", F.pmod(F.xxhash64("doc_id", F.lit(1)), F.lit(PARTS)))
    for group in (["label", "part"], ["label"]):
        drawn = F.row_number().over(W.partitionBy(*group).orderBy(F.xxhash64("doc_id"), "doc_id"))
        known = known.withColumn("drawn", drawn).filter(F.col("drawn") <= most)
    return known.select("doc_id", "label")
