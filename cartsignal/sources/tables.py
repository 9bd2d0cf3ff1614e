"""The input tables and their fixed schemas.

The action log arrives as monthly exports whose columns are not always in the
same order. It is read as one multi-file Parquet scan with a fixed schema, which
matches columns by name, so Catalyst can push time filters and column pruning
into every file of the scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

ACTION_COLUMNS = ("user_id", "sku_id", "time", "model_id", "type", "cate", "brand")

ACTION_SCHEMA = T.StructType(
    [
        T.StructField("user_id", T.LongType()),
        T.StructField("sku_id", T.LongType()),
        T.StructField("time", T.TimestampNTZType()),
        T.StructField("model_id", T.IntegerType()),
        T.StructField("type", T.IntegerType()),
        T.StructField("cate", T.IntegerType()),
        T.StructField("brand", T.IntegerType()),
    ]
)

SHOPPER_SCHEMA = T.StructType(
    [
        T.StructField("user_id", T.LongType()),
        T.StructField("age", T.StringType()),
        T.StructField("sex", T.IntegerType()),
        T.StructField("user_lv_cd", T.IntegerType()),
        T.StructField("user_reg_tm", T.DateType()),
    ]
)

SKU_SCHEMA = T.StructType(
    [
        T.StructField("sku_id", T.LongType()),
        T.StructField("a1", T.IntegerType()),
        T.StructField("a2", T.IntegerType()),
        T.StructField("a3", T.IntegerType()),
        T.StructField("cate", T.IntegerType()),
        T.StructField("brand", T.IntegerType()),
    ]
)

COMMENT_SCHEMA = T.StructType(
    [
        T.StructField("dt", T.DateType()),
        T.StructField("sku_id", T.LongType()),
        T.StructField("comment_num", T.IntegerType()),
        T.StructField("has_bad_comment", T.IntegerType()),
        T.StructField("bad_comment_rate", T.DoubleType()),
    ]
)

# The monthly action exports, in month order.
ACTION_LOG_TABLES = ("action_log_201602", "action_log_201603", "action_log_201604")


def table_path(root: str, name: str) -> str:
    return os.path.join(root, f"{name}.parquet")


def read_action_log(spark: SparkSession, paths) -> DataFrame:
    """All rows of the given action exports, combined by column name.

    Repeats are kept; nothing is filtered. One scan covers every file.
    """
    return spark.read.schema(ACTION_SCHEMA).parquet(*list(paths)).select(*ACTION_COLUMNS)


class Tables:
    """The input tables of one data folder, each read with its fixed schema.

    `log`, when given, replaces the monthly exports as the action log, for
    example the day-partitioned log of sources.ingest.
    """

    def __init__(self, spark: SparkSession, root: str, log: DataFrame | None = None):
        self.spark = spark
        self.root = root
        self.log = log

    def actions(self) -> DataFrame:
        if self.log is not None:
            return self.log
        return read_action_log(self.spark, [table_path(self.root, t) for t in ACTION_LOG_TABLES])

    def action_month(self, name: str) -> DataFrame:
        return read_action_log(self.spark, [table_path(self.root, name)])

    def shoppers(self) -> DataFrame:
        return self.spark.read.schema(SHOPPER_SCHEMA).parquet(table_path(self.root, "shoppers"))

    def skus(self) -> DataFrame:
        return self.spark.read.schema(SKU_SCHEMA).parquet(table_path(self.root, "skus"))

    def comments(self) -> DataFrame:
        return self.spark.read.schema(COMMENT_SCHEMA).parquet(
            table_path(self.root, "comment_snapshots")
        )
