"""The action log as a stream, and stateful queries over it.

Sinks are restart-safe:

* Keyed running aggregates run in update mode. Each micro-batch writes its
  updated keys, with their new totals, to its own folder `epoch=<id>`, replacing
  that folder if the batch is replayed after a failure. The current table is
  the latest epoch's row of every key, so a replay neither loses nor adds.
* Deduplication keeps no state in the stream. Copies of a row share its time, so each
  micro-batch is compared only with the stored rows of the days it touches, and its new
  rows go to a folder of the same kind. Memory does not grow with the age of the log.

Offsets and state live in the checkpoint folder, so a restarted query resumes
after the last committed batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cartsignal.config import ADD_CART, DEL_CART, PURCHASE
from cartsignal.operators.activity import COUNT_COLUMNS, type_count_aggs
from cartsignal.sources.tables import ACTION_COLUMNS, ACTION_SCHEMA

ACTION_GLOB = "action_log_*.parquet"


def action_stream(spark: SparkSession, folder: str, bytes_per_batch: int = 1 << 30) -> DataFrame:
    """The monthly exports of a folder as a stream; an export is a file or a folder of part files.

    A micro-batch takes files up to `bytes_per_batch`, and one file at least.
    """
    return (
        spark.readStream.schema(ACTION_SCHEMA)
        .option("maxBytesPerTrigger", bytes_per_batch)
        .parquet(f"{folder}/{ACTION_GLOB}")
        .select(*ACTION_COLUMNS)
    )


def pair_type_totals(stream: DataFrame) -> DataFrame:
    """Running count of each action type per pair."""
    return stream.groupBy("user_id", "sku_id").agg(*type_count_aggs())


def day_type_user_counts(stream: DataFrame) -> DataFrame:
    """Running event count per (event day, type, user): late rows join their day's state."""
    return stream.groupBy(F.to_date("time").alias("day"), "type", "user_id").agg(
        F.count(F.lit(1)).alias("events")
    )


def cart_times(stream: DataFrame) -> DataFrame:
    """Per pair, the latest add to cart and the latest removal or purchase. Both only grow, in any order of arrival."""
    rows = stream.where(F.col("type").isin(ADD_CART, DEL_CART, PURCHASE))
    adds = F.col("type") == ADD_CART
    return rows.groupBy("user_id", "sku_id").agg(
        F.max(F.when(adds, F.col("time"))).alias("added"), F.max(F.when(~adds, F.col("time"))).alias("closed"))


def run_upsert(aggregate: DataFrame, out_path: str, checkpoint: str) -> None:
    """Run a keyed streaming aggregate over all available input into an epoch log."""

    def write_epoch(batch: DataFrame, epoch: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out_path}/epoch={epoch}")

    query = (
        aggregate.writeStream.outputMode("update")
        .foreachBatch(write_epoch)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def read_upsert(spark: SparkSession, out_path: str, keys, values) -> DataFrame:
    """The current table of an epoch log of running counts or latest times.

    These only grow, so each key's largest values are those of its latest epoch.
    """
    return spark.read.parquet(out_path).groupBy(*keys).agg(*[F.max(v).alias(v) for v in values])


def run_dedupe(stream: DataFrame, out_path: str, checkpoint: str) -> None:
    """Store each distinct row once, however many batches its copies arrive in.

    A row's batch is the first that brings it. A replayed batch looks at the batches
    before it alone, so it finds the same new rows again and replaces what it had written.
    """
    schema = T.StructType([*ACTION_SCHEMA, T.StructField("epoch", T.LongType()), T.StructField("day", T.DateType())])

    def write_new(batch: DataFrame, epoch: int) -> None:
        rows = batch.select(*ACTION_COLUMNS, F.lit(epoch).cast("long").alias("epoch"))
        if epoch:
            days = [r["day"] for r in batch.select(F.to_date("time").alias("day")).distinct().collect()]
            stored = batch.sparkSession.read.schema(schema).parquet(out_path).where(F.col("epoch") < epoch)
            touched = F.col("day").isin([d for d in days if d]) | (F.col("day").isNull() if None in days else F.lit(False))
            rows = rows.unionByName(stored.where(touched).select(*rows.columns))
        # Ranges of time bring copies together and leave few days to a task, so one shuffle serves the comparison and the files.
        first = rows.repartitionByRange("time", "user_id", "sku_id").groupBy(*ACTION_COLUMNS).agg(F.min("epoch").alias("epoch"))
        new = first.where(F.col("epoch") == epoch).select(*ACTION_COLUMNS, F.to_date("time").alias("day"))
        new.write.mode("overwrite").partitionBy("day").parquet(f"{out_path}/epoch={epoch}")

    query = (
        stream.writeStream.foreachBatch(write_new)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def stream_pair_action_counts(spark: SparkSession, folder: str, out_path: str, checkpoint: str) -> DataFrame:
    run_upsert(pair_type_totals(action_stream(spark, folder)), out_path, checkpoint)
    return read_upsert(spark, out_path, ["user_id", "sku_id"], list(COUNT_COLUMNS))


def stream_daily_type_counts(spark: SparkSession, folder: str, out_path: str, checkpoint: str) -> DataFrame:
    """Events and distinct shoppers per (day, type): a running count per
    (day, type, user) in the stream, rolled up by a batch aggregate."""
    run_upsert(day_type_user_counts(action_stream(spark, folder)), out_path, checkpoint)
    per_user = read_upsert(spark, out_path, ["day", "type", "user_id"], ["events"])
    return per_user.groupBy("day", "type").agg(
        F.sum("events").cast("long").alias("events"), F.count(F.lit(1)).alias("users")
    )


def stream_open_carts(spark: SparkSession, folder: str, out_path: str, checkpoint: str) -> DataFrame:
    """Products whose latest add to cart no removal or purchase has followed."""
    run_upsert(cart_times(action_stream(spark, folder)), out_path, checkpoint)
    carts = read_upsert(spark, out_path, ["user_id", "sku_id"], ["added", "closed"])
    open_now = F.col("closed").isNull() | (F.col("added") > F.col("closed"))
    return carts.where(F.col("added").isNotNull() & open_now).select("user_id", "sku_id", "added")


def stream_dedupe_actions(spark: SparkSession, folder: str, out_path: str, checkpoint: str) -> DataFrame:
    run_dedupe(action_stream(spark, folder), out_path, checkpoint)
    return spark.read.schema(ACTION_SCHEMA).parquet(out_path).select(*ACTION_COLUMNS)
