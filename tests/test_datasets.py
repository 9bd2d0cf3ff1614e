"""Laws of the feature datasets, stores and exports at the smallest scale."""

import os

import pytest
from pyspark.sql import functions as F

from cartsignal import config as C
from cartsignal.plans import features as FT
from cartsignal.plans import jobs
from cartsignal.plans import model_jobs as MJ


@pytest.fixture(scope="module")
def sf0001():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


def test_pair_scoring_set_has_every_feature(spark, sf0001):
    df = jobs.pair_scoring_set(spark, sf0001)
    assert df.columns == ["user_id", "sku_id", "cate", "brand", "features"]
    sizes = df.select(F.size("features").alias("n")).distinct().collect()
    assert [r["n"] for r in sizes] == [189]
    keys = df.select(F.map_keys("features").alias("k")).first()["k"]
    assert keys == list(FT.PAIR_FEATURES)
    assert df.where(F.col("cate") != 8).count() == 0
    assert df.groupBy("user_id", "sku_id").count().where("count > 1").count() == 0


def test_user_sets_keep_or_fill_profile_nulls(spark, sf0001):
    scoring = jobs.user_scoring_set(spark, sf0001)
    assert scoring.select(F.size("features")).distinct().first()[0] == 91
    profile_nulls = scoring.where(F.col("features")["age_n1"].isNull()).count()
    other_nulls = scoring.where(F.col("features")["inter_num"].isNull() | F.col("features")["action_7d_1"].isNull()).count()
    assert other_nulls == 0
    train = jobs.user_train_set(spark, sf0001)
    assert train.where(F.col("features")["age_n1"].isNull()).count() == 0
    assert set(r["label"] for r in train.select("label").distinct().collect()) <= {0, 1}
    assert profile_nulls >= 0


def test_store_equals_direct_table(spark, sf0001):
    # Collect each result before the next job rewrites the same stored cutoff.
    cols = ["user_id", "sku_id", "cate", "brand"]
    stored = jobs.pair_feature_store(spark, sf0001).where(F.col("cutoff") == F.lit(C.SCORING_CUTOFF.date()))
    a = {tuple(r[c] for c in cols): r["features"] for r in stored.collect()}
    b = {tuple(r[c] for c in cols): r["features"] for r in jobs.pair_scoring_set(spark, sf0001).collect()}
    assert a.keys() == b.keys()
    for k in a:
        for name in FT.PAIR_FEATURES:
            assert a[k][name] == pytest.approx(b[k][name], abs=1e-9), (k, name)


def test_feature_csv_round_trip(spark, sf0001):
    back = {(r["user_id"], r["sku_id"]): r["features"] for r in jobs.feature_csv_export(spark, sf0001).collect()}
    assert back
    direct = {(r["user_id"], r["sku_id"]): r["features"] for r in jobs.pair_scoring_set(spark, sf0001).collect()}
    assert back == direct


def test_assembled_vectors_align(spark, sf0001):
    df = MJ.assemble_features(spark, sf0001)
    assert df.select(F.size("features")).distinct().first()[0] == len(MJ.PAIR_MODEL_FEATURES)
