"""Small hand-made tables. The rows are made up for the tests; expected values are worked out by hand."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import SparkSession

from cartsignal.sources.tables import ACTION_SCHEMA, COMMENT_SCHEMA, SHOPPER_SCHEMA, SKU_SCHEMA


def ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text)


# (event, user_id, sku_id, time, type, cate, brand); the cutoff is 2016-04-16.
EVENTS = [
    (1, 1, 10, "2016-04-09 00:00:00", 1, 8, 100),
    (2, 1, 10, "2016-04-15 00:00:00", 1, 8, 100),
    (3, 1, 10, "2016-04-15 00:00:01", 2, 8, 100),
    (4, 1, 10, "2016-04-15 00:00:01", 2, 8, 100),
    (5, 1, 11, "2016-04-15 12:00:00", 1, 4, 200),
    (6, 2, 10, "2016-04-13 08:00:00", 4, 8, 100),
    (7, 2, 10, "2016-04-13 09:00:00", 4, 8, 100),
    (8, 2, 10, "2016-04-13 07:00:00", 6, 8, 100),
    (9, 3, 12, "2016-04-12 10:00:00", 3, 8, 100),
    (10, 3, 12, "2016-04-12 09:00:00", 5, 8, 100),
    (11, 1, 10, "2016-04-16 00:00:00", 4, 8, 100),
    (12, 1, 11, "2016-04-20 23:59:59", 4, 4, 200),
    (13, 3, 12, "2016-04-21 00:00:00", 4, 8, 100),
    (14, 2, 10, "2016-04-08 23:59:59", 1, 8, 100),
]


def actions(spark: SparkSession, events=EVENTS):
    rows = [(u, s, ts(t), None, k, c, b) for _, u, s, t, k, c, b in events]
    return spark.createDataFrame(rows, ACTION_SCHEMA)


def write_tables(spark: SparkSession, folder: str, events=EVENTS, shoppers=(), skus=(), comments=()) -> str:
    """Write the fixture as the input tables of a data folder."""
    acts = actions(spark, events)
    acts.write.parquet(os.path.join(folder, "action_log_201604.parquet"))
    acts.limit(0).write.parquet(os.path.join(folder, "action_log_201602.parquet"))
    acts.limit(0).write.parquet(os.path.join(folder, "action_log_201603.parquet"))
    spark.createDataFrame(list(shoppers), SHOPPER_SCHEMA).write.parquet(os.path.join(folder, "shoppers.parquet"))
    spark.createDataFrame(list(skus), SKU_SCHEMA).write.parquet(os.path.join(folder, "skus.parquet"))
    spark.createDataFrame(list(comments), COMMENT_SCHEMA).write.parquet(os.path.join(folder, "comment_snapshots.parquet"))
    return folder
