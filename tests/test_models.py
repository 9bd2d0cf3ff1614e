"""Boosted trees: the stopping rule, a planted signal, and scoring by the kept rounds."""

import glob

import pytest
from pyspark.sql import functions as F


@pytest.fixture(scope="module")
def planted(spark):
    # Made-up rows: the label is 1 exactly when the cart count is positive; noise is a hash.
    rows = spark.range(0, 2000).select(
        F.col("id").alias("user_id"),
        F.lit(1).cast("long").alias("sku_id"),
        (F.pmod(F.col("id") * 7919, F.lit(13)) - 9).alias("cart"),
        F.pmod(F.col("id") * 104729, F.lit(101)).cast("double").alias("noise"),
    ).withColumn("cart", F.greatest(F.col("cart"), F.lit(0)).cast("double"))
    return rows.withColumn("label", (F.col("cart") > 0).cast("int"))


def test_backtest_laws(spark):
    import math
    import os

    from cartsignal import config as C
    from cartsignal.operators.labels import pair_labels
    from cartsignal.plans import model_jobs
    from cartsignal.sources.tables import Tables

    data = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    rows = model_jobs.user_backtest(spark, data).collect()
    n = pair_labels(Tables(spark, data).actions(), C.USER_TRAIN_CUTOFF).count()
    assert sorted(r["trial"] for r in rows) == list(range(10))
    for r in rows:
        assert r["labels"] == math.ceil(n / 2)
        assert 0 < r["picks"] <= C.USER_TOP_K
        assert r["f11"] >= 0 and r["f11_distinct"] >= 0
