"""Session settings the jobs rely on, and the shared folder for stored tables."""

from __future__ import annotations

import hashlib
import os
import tempfile
import uuid

from pyspark.sql import SparkSession

def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder named by spark.checkpoint.dir.

    Stored tables, stream checkpoints and models live below it, so every
    executor sees them and they outlive a lost executor.
    """
    value = spark.conf.get("spark.checkpoint.dir", None)
    if not value:
        value = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not value:
        value = spark.sparkContext.getCheckpointDir()
    if not value:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir is not set; name a shared folder for stored tables")
        # A single-machine session without a shared folder: use a new scratch folder.
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="run-", dir="/tmp"))
        value = spark.sparkContext.getCheckpointDir()
    return value


def store_path(spark: SparkSession, *parts: str) -> str:
    return os.path.join(shared_dir(spark), "cartsignal", *parts)


def input_key(root: str) -> str:
    """Short stable name for an input folder, so stores of different inputs never mix.

    URLs count as they are; only paths of the local file system are made absolute.
    """
    name = root.rstrip("/") if ":/" in root else os.path.abspath(root)
    return hashlib.sha1(name.encode("utf-8")).hexdigest()[:12]


def materialize(rows):
    """Store a DataFrame reused by several branches of a plan and read it back.

    The branches then scan the stored Parquet files instead of recomputing the
    result from the log, and the lineage is cut, so a lost executor does not
    replay the scan. The files go to a new folder below the shared folder.
    """
    spark = rows.sparkSession
    path = store_path(spark, "work", uuid.uuid4().hex)
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)
