"""Tables stored by cutoff in the shared folder.

A table keyed by cutoff is one Parquet dataset partitioned by `cutoff`.
Writes use dynamic partition overwrite, so rewriting one cutoff replaces just
that cutoff's files, and a rerun after a failure replaces a half-written
cutoff instead of adding to it. Reads filter on the partition column, which
prunes to the one folder.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def _day(cutoff) -> dt.date:
    return cutoff.date() if isinstance(cutoff, dt.datetime) else cutoff


def write_cutoff(rows: DataFrame, path: str, cutoff) -> None:
    """Store `rows` as the cutoff's partition of the table at `path`."""
    (
        rows.withColumn("cutoff", F.lit(_day(cutoff)))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("cutoff")
        .parquet(path)
    )


def read_cutoff(spark: SparkSession, path: str, cutoff) -> DataFrame:
    """The stored rows of one cutoff, without the partition column."""
    return read_table(spark, path).where(F.col("cutoff") == F.lit(_day(cutoff))).drop("cutoff")


def read_table(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)


def write_table(rows: DataFrame, path: str) -> None:
    rows.write.mode("overwrite").parquet(path)
