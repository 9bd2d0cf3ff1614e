"""Running per-pair action counts, merged into a stored table one day at a time.

The table is a list of runs, each a folder v=<day> or below runs/ with one row per pair; a
pair's totals are the sums over the runs. Applying a day adds its counts as a run and marks the day, with the
runs that the table then has. When the newest MERGED_RUNS runs are equally often merged,
they become one, so a row is rewritten a few times, however many days there are. The last
day of a call merges all runs into version v=<day>, where new pairs have been inserted and
existing ones added up.

A day counts once it is marked, so a restart resumes after the last marked day, and a day
already applied is not merged again. Only the days still to merge are read from the log.
Runs made on the way are deleted once no mark needs them; the version that an
earlier call ended with stays, for its readers.
"""

from __future__ import annotations

import datetime as dt
import os
import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.errors import AnalysisException

from cartsignal.operators.activity import COUNT_COLUMNS, time_slice, type_count_aggs

TOTAL_COLUMNS = ("user_id", "sku_id") + COUNT_COLUMNS + ("last_time",)
TOTAL_SCHEMA = f"user_id LONG, sku_id LONG, {', '.join(f'{c} LONG' for c in COUNT_COLUMNS)}, last_time TIMESTAMP_NTZ"
MARK_SCHEMA = "day DATE, runs ARRAY<STRUCT<path: STRING, level: INT>>"
MERGED_RUNS = 8


def version_path(root: str, day: dt.date) -> str:
    return os.path.join(root, f"v={day.isoformat()}")


def day_counts(log: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """Per event day and pair, its type counts and latest time, for the days from first to last."""
    start = dt.datetime.combine(first, dt.time())
    rows = time_slice(log, start, dt.datetime.combine(last, dt.time()) + dt.timedelta(days=1))
    return rows.groupBy(F.to_date("time").alias("day"), "user_id", "sku_id").agg(
        *type_count_aggs(), F.max("time").alias("last_time"))


def merged(spark: SparkSession, root: str, runs: list[tuple[str, int]], counts: DataFrame | None = None) -> DataFrame:
    """Totals per pair over some runs and, if given, one more table of counts."""
    rows = spark.createDataFrame([], TOTAL_SCHEMA) if counts is None else counts.select(*TOTAL_COLUMNS)
    if runs:
        rows = rows.unionByName(spark.read.schema(TOTAL_SCHEMA).parquet(*[os.path.join(root, path) for path, _ in runs]))
    return rows.groupBy("user_id", "sku_id").agg(
        *[F.sum(c).alias(c) for c in COUNT_COLUMNS], F.max("last_time").alias("last_time")
    )


def last_applied(spark: SparkSession, root: str) -> tuple[dt.date | None, list[tuple[str, int]]]:
    """The last applied day and the table's runs (folder below root, level) after it."""
    try:
        mark = spark.read.schema(MARK_SCHEMA).parquet(os.path.join(root, "applied")).orderBy(F.desc("day")).first()
    except AnalysisException:
        mark = None
    if mark is None:
        return None, []
    if mark["runs"] is None:    # a mark without runs stands for a version that holds all totals
        return mark["day"], [(os.path.basename(version_path(root, mark["day"])), 1)]
    return mark["day"], [tuple(run) for run in mark["runs"]]


def _delete(spark: SparkSession, path: str) -> None:
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    target.getFileSystem(spark._jsc.hadoopConfiguration()).delete(target, True)


def upsert_days(spark: SparkSession, log: DataFrame, root: str, first: dt.date, last: dt.date) -> DataFrame:
    """Merge each day of `log` from first to last that is not applied yet; return the totals after `last`.

    `last` may not lie before the last applied day, since older totals are not kept.
    """
    prev, runs = last_applied(spark, root)
    if prev and prev > last:
        raise ValueError(f"days up to {prev} are already merged")
    day, made, filled = prev + dt.timedelta(days=1) if prev else first, set(), []
    if day < last:
        told = Observation()
        counts = day_counts(log, day, last - dt.timedelta(days=1)).withColumnRenamed("day", "v")
        counts.repartitionByRange("v", "user_id", "sku_id").observe(told, F.collect_set("v").alias("days")).write.mode(
            "overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("v").parquet(root)
        filled = told.get["days"]
    while day <= last:
        version = os.path.basename(version_path(root, day))
        if day == last:
            merged(spark, root, runs, day_counts(log, day, day)).write.mode("overwrite").parquet(version_path(root, day))
            runs = [(version, max((level for _, level in runs), default=0) + 1)]
        elif day in filled:
            runs.append((version, 0))
            made.add(version)
        while len(runs) >= MERGED_RUNS and len({level for _, level in runs[-MERGED_RUNS:]}) == 1:
            path = os.path.join("runs", uuid.uuid4().hex)
            merged(spark, root, runs[-MERGED_RUNS:]).write.parquet(os.path.join(root, path))
            runs[-MERGED_RUNS:] = [(path, runs[-1][1] + 1)]
            made.add(path)
        spark.createDataFrame([(day, runs)], MARK_SCHEMA).coalesce(1).write.mode("append").parquet(os.path.join(root, "applied"))
        for path in made - {path for path, _ in runs}:
            _delete(spark, os.path.join(root, path))
            made.remove(path)
        day += dt.timedelta(days=1)
    if len(runs) == 1:
        return spark.read.schema(TOTAL_SCHEMA).parquet(os.path.join(root, runs[0][0]))
    return merged(spark, root, runs)    # an earlier call was cut short after its mark of `last`
