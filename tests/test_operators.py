"""Operators on hand-made rows with hand-worked results."""

import collections
import datetime as dt
import math
import random
import tempfile

import pytest
from pyspark.sql import functions as F

from cartsignal.functions.scalar import elapsed_days, key_hash, tenure_bucket
from cartsignal.operators import activity as A
from cartsignal.operators import horizons as H
from cartsignal.operators import labels as L
from cartsignal.operators import profiles as P
from cartsignal.operators import ranks as R
from cartsignal.operators.selection import best_product_per_user, repeated_half_sample
from cartsignal.plans import features as FT
from cartsignal.sources.tables import ACTION_SCHEMA, COMMENT_SCHEMA, Tables
from tests import fixtures as X

T = dt.datetime(2016, 4, 16)


@pytest.fixture(scope="module")
def acts(spark):
    return X.actions(spark)


def ids(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_window_edges(acts):
    week = A.time_slice(acts, *A.lookback(T))
    assert week.count() == 10
    day = A.time_slice(acts, *A.lookback(T, 1))
    assert day.count() == 4


def test_ages_are_whole_days(spark, acts):
    ages = {r["time"]: r["age"] for r in acts.select("time", elapsed_days(F.col("time"), T).alias("age")).collect()}
    assert ages[X.ts("2016-04-09 00:00:00")] == 7
    assert ages[X.ts("2016-04-15 00:00:00")] == 1
    assert ages[X.ts("2016-04-15 00:00:01")] == 0


def test_decayed_sums(acts):
    rows = {(r["user_id"], r["sku_id"]): r for r in A.decayed_actions(acts, A.DECAY_KEYS, T, complete_dims=True).collect()}
    assert rows[(1, 10)]["weight_1"] == pytest.approx(math.exp(-7) + math.exp(-1), abs=1e-12)
    assert rows[(1, 10)]["weight_2"] == pytest.approx(2.0)
    assert rows[(1, 11)]["weight_1"] == pytest.approx(1.0)
    assert rows[(2, 10)]["weight_4"] == pytest.approx(2 * math.exp(-2), abs=1e-12)
    assert rows[(2, 10)]["weight_6"] == pytest.approx(math.exp(-2), abs=1e-12)
    assert rows[(3, 12)]["weight_3"] == pytest.approx(math.exp(-3), abs=1e-12)


def ranks(rows, horizons=tuple(range(1, 8))):
    return R.multi_horizon_ranks(H.pair_type_sums(H.pair_slots(rows, T, horizons), horizons))


def test_ranks_within_user(acts):
    sort = {(r["user_id"], r["sku_id"]): r["sort_1"] for r in ranks(acts, (7,)).collect()}
    assert sort == {(1, 10): 2, (1, 11): 1, (2, 10): 1, (3, 12): 1}


def test_horizon_ranks_zero_when_inactive(acts):
    wide = {(r["user_id"], r["sku_id"]): r for r in R.ranks_by_pair(ranks(acts)).collect()}
    assert wide[(1, 10)]["sort_1d_1"] == 2
    assert wide[(2, 10)]["sort_1d_1"] == 0
    assert wide[(3, 12)]["isort_1d_3"] == 0
    assert wide[(3, 12)]["isort_7d_3"] == 1


def test_zero_sums_rank_last(spark):
    # Made-up pairs: one product, three shoppers with carts, two that only browsed, one without category.
    at = dt.datetime(2016, 4, 15, 12)
    log = [(u, 7, at - dt.timedelta(days=d), None, k, c, 1) for u, d, k, c in
           [(1, 0, 2, 8), (2, 0, 2, 8), (3, 1, 2, 8), (4, 0, 1, 8), (5, 0, 1, 8), (6, 0, 1, None)]]
    rows = spark.createDataFrame(log, ACTION_SCHEMA)
    assert {r["user_id"]: r["isort_2"] for r in ranks(rows, (7,)).collect()} == {1: 1, 2: 1, 3: 3, 4: 4, 5: 4}
    sums = H.pair_type_sums(H.pair_slots(rows, T))
    some = R.multi_horizon_ranks(sums, rows.where("user_id in (3, 5)")).where("horizon = 7").collect()
    assert {r["user_id"]: r["isort_2"] for r in some} == {3: 3, 5: 4}


def test_sums_to_rank_take_no_rows_per_horizon(acts):
    seen = A.time_slice(acts, *A.lookback(T)).where(A.has_dims()).select("user_id", "sku_id", "type").distinct().count()
    for horizons in ((7,), tuple(range(1, 8))):
        assert H.pair_type_sums(H.pair_slots(acts, T, horizons), horizons).count() == seen


def test_ranks_ignore_partitioning(acts):
    a = ranks(acts).collect()
    b = ranks(acts.repartition(5)).collect()
    assert sorted(map(tuple, a)) == sorted(map(tuple, b))


def test_multi_horizon_ranks_follow_their_definition(spark):
    # Made-up log: few shoppers and products, so that ties, zero sums and inactive horizons abound.
    rng = random.Random(5)
    log = [(rng.randrange(6), rng.randrange(5), T - dt.timedelta(hours=rng.randrange(1, 190)), None, rng.randrange(1, 7),
            rng.choice([8, 8, None]), 1) for _ in range(120)]
    sums = collections.defaultdict(lambda: [0] * 7)
    for user, sku, time, _, kind, cate, _ in log:
        for i in range(1, 8):
            if cate and time >= T - dt.timedelta(days=i):
                sums[user, sku, i][kind] += round(10**15 * math.exp(-((T - time) // dt.timedelta(days=1))))
    expected = {}
    for user, sku, _ in [key for key in sums if key[2] == 7]:
        for i in range(1, 8):
            mine = sums.get((user, sku, i))
            expected[user, sku, i] = tuple(
                1 + sum(w[k] > mine[k] for key, w in sums.items() if key[2] == i and key[at] == (user, sku)[at]) if mine else 0
                for at in (0, 1) for k in range(1, 7))
    got = ranks(spark.createDataFrame(log, ACTION_SCHEMA)).collect()
    assert {tuple(r[:3]): tuple(r[3:]) for r in got} == expected and len(got) == len(expected)


def test_horizon_counts_grow(acts):
    row = H.horizon_counts(acts, A.PAIR_KEYS, T).where("user_id = 1 AND sku_id = 10").first()
    assert (row["action_1d_1"], row["action_6d_1"], row["action_7d_1"]) == (1, 1, 2)


def test_user_ratios(acts):
    row = A.conversion_ratios(acts, "user_id", *A.lookback(T), "user").where("user_id = 2").first()
    assert row["user_action_1_ratio"] == 1.0
    assert row["user_action_6_ratio"] == 2.0
    assert row["user_action_3_2_ratio"] == 0.0
    assert row["user_buy_browse_ratio"] == pytest.approx(1.10)
    assert row["user_buy_click_ratio"] == pytest.approx(0.41)


def test_popularity(acts):
    rows = {r["sku_id"]: (r["cnt"], r["trend"]) for r in A.product_popularity(acts, *A.lookback(T)).collect()}
    assert rows == {10: (7, 3.5), 11: (1, 0.1), 12: (2, pytest.approx(0.3))}


def test_labels(acts):
    assert ids(L.pair_labels(acts, T), "user_id", "sku_id") == [(1, 10), (1, 11)]
    assert ids(L.user_labels(acts, T), "user_id") == [(1,)]


def test_rolling_labels_equal_single(acts):
    cutoffs = [dt.datetime(2016, 4, d) for d in (12, 14, 16)]
    rolled = L.rolling_pair_labels(acts, cutoffs).collect()
    for c in cutoffs:
        got = sorted((r["user_id"], r["sku_id"]) for r in rolled if r["cutoff"] == c.date())
        assert got == ids(L.pair_labels(acts, c), "user_id", "sku_id")


def test_tenure_buckets(spark):
    days = [0, 9, 10, 29, 30, 59, 60, 119, 120, 359, 360]
    df = spark.createDataFrame([(d,) for d in days], "d INT")
    assert [r[0] for r in df.select(tenure_bucket(F.col("d"))).collect()] == [0, 0, 1, 1, 2, 2, 3, 3, 4, 4, 5]


def test_comment_profile_as_of(spark):
    rows = [(dt.date(2016, 4, 4), 7, 1, 0, 0.5), (dt.date(2016, 4, 11), 7, 2, 0, None), (dt.date(2016, 4, 18), 7, 3, 1, None)]
    comments = spark.createDataFrame(rows, COMMENT_SCHEMA)
    full = P.comment_profile(comments).first()
    assert (full["comment_num_3"], full["bad_comment_rate"], full["has_bad_comment"]) == (1, 0.5, 1)
    asof = P.comment_profile(comments, before=dt.datetime(2016, 4, 11)).first()
    assert (asof["comment_num_1"], asof["bad_comment_rate"]) == (1, 0.5)


def test_best_product_keeps_ties(spark):
    scores = spark.createDataFrame([(1, 10, 0.9), (1, 11, 0.9), (1, 12, 0.8), (2, 10, 0.7)], "user_id LONG, sku_id LONG, score DOUBLE")
    assert ids(best_product_per_user(scores, 3), "user_id", "sku_id") == [(1, 10), (1, 11)]


def test_key_hash_value(spark):
    df = spark.createDataFrame([(1, 2, 0)], "a LONG, b LONG, c INT")
    assert df.select(key_hash(F.col("a"), F.col("b"), F.col("c"))).first()[0] == 4109823081


def test_half_samples_exact_size(spark):
    labels = spark.range(0, 101).select(F.col("id").alias("user_id"), (F.col("id") * 7).alias("sku_id"))
    got = repeated_half_sample(labels, trials=3).groupBy("trial").count().collect()
    assert sorted((r["trial"], r["count"]) for r in got) == [(0, 51), (1, 51), (2, 51)]


def test_pair_train_rows_and_labels(spark):
    folder = X.write_tables(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    t = Tables(spark, folder)
    wide = FT.with_pair_label(FT.pair_features(t, T), t.actions(), T)
    assert ids(wide, "user_id", "sku_id", "label") == [(1, 10, 1), (2, 10, 0), (3, 12, 0)]
    one_day = {(r["user_id"], r["sku_id"]): r["sort_1d_1"] for r in wide.collect()}
    assert one_day == {(1, 10): 2.0, (2, 10): 0.0, (3, 12): 0.0}
    assert len(wide.columns) == 4 + len(FT.PAIR_FEATURES) + 1


def test_lookback_is_a_parameter(spark):
    folder = X.write_tables(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    t = Tables(spark, folder)
    three = FT.pair_features(t, T, horizons=(1, 2, 3))
    assert three.columns[4:] == list(FT.pair_feature_names((1, 2, 3)))
    # Pair (3, 12) has no row in the last three days, [04-13, 04-16).
    assert ids(three, "user_id", "sku_id") == [(1, 10), (2, 10)]
    users = FT.user_features(t, T, horizons=(1, 2, 3))
    assert users.columns[1:] == list(FT.user_feature_names((1, 2, 3)))
    assert ids(users, "user_id") == [(1,), (2,)]
