"""Laws of the jobs that train, score, pick and replay, on the smallest tables and with few boosting rounds."""

import datetime as dt
import os
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from cartsignal import config as C
from cartsignal.operators.labels import pair_labels
from cartsignal.plans import jobs, model_jobs
from cartsignal.plans.features import PAIR_FEATURES, USER_FEATURES, feature_drift
from cartsignal.sources.tables import Tables


@pytest.fixture(scope="module")
def data():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="module", autouse=True)
def few_rounds():
    kept = model_jobs.PAIR_PARAMS, model_jobs.USER_PARAMS
    model_jobs.PAIR_PARAMS, model_jobs.USER_PARAMS = (replace(p, max_rounds=14, patience=6, first_share=0.5) for p in kept)
    yield
    model_jobs.PAIR_PARAMS, model_jobs.USER_PARAMS = kept


@pytest.fixture(scope="module")
def holdout(spark, data):
    return model_jobs.train_boosted_trees(spark, data).cache()


def _mean_loss(rows):
    y, p = F.col("label"), F.col("prob")
    return rows.agg(F.avg(-F.log(F.when(y == 1, p).otherwise(1 - p)))).first()[0]


def test_curve_tells_every_round_and_the_loss_of_the_kept_model(spark, data, holdout):
    curve = sorted(model_jobs.pair_training_curve(spark, data).collect())
    assert [r["round"] for r in curve] == list(range(1, len(curve) + 1))
    kept = [r for r in curve if r["kept"]]
    assert kept == curve[:len(kept)]
    assert kept[-1]["holdout_log_loss"] == min(r["holdout_log_loss"] for r in curve)
    assert len(curve) == min(14, len(kept) + 6)
    assert _mean_loss(holdout) == pytest.approx(kept[-1]["holdout_log_loss"], abs=1e-9)


def test_importance_has_a_share_for_every_feature(spark, data, holdout):
    rows = {r["feature"]: r["importance"] for r in model_jobs.pair_feature_importance(spark, data).collect()}
    assert set(rows) == {"cate", "brand", *PAIR_FEATURES}
    assert all(0 <= v <= 1 for v in rows.values())
    assert sum(rows.values()) == pytest.approx(1) and rows["cate"] == 0


def test_every_candidate_is_scored_once_and_alike(spark, data, holdout):
    scored = model_jobs.score_candidates(spark, data).cache()
    candidates = jobs.target_pair_candidates(spark, data).select("user_id", "sku_id")
    assert scored.count() == scored.select("user_id", "sku_id").distinct().count() == candidates.count()
    assert scored.join(candidates, ["user_id", "sku_id"], "left_anti").isEmpty()
    assert scored.where("not prob between 0 and 1").isEmpty()
    features = jobs.pair_table(spark, data, C.SCORING_CUTOFF).select(
        "user_id", "sku_id", F.xxhash64("cate", "brand", *PAIR_FEATURES).alias("same"))
    assert scored.join(features, ["user_id", "sku_id"]).groupBy("same").agg(
        F.count_distinct("prob").alias("n")).where("n > 1").isEmpty()


def test_picks_are_the_best_of_the_best(spark, data, holdout):
    scored = {(r[0], r[1]): r[2] for r in model_jobs.score_candidates(spark, data).collect()}
    top = sorted(scored, key=lambda pair: (-scored[pair], pair))[:C.PAIR_TOP_K]
    best = {}
    for pair in top:
        best[pair[0]] = max(scored[pair], best.get(pair[0], 0))
    picks = {tuple(r) for r in model_jobs.pair_purchase_model(spark, data).collect()}
    assert picks == {pair for pair in top if scored[pair] == best[pair[0]]}

    buyers = {r["user_id"]: r["prob"] for r in model_jobs.user_purchase_model(spark, data).collect()}
    assert 0 < len(buyers) <= C.USER_TOP_K
    best = {}
    for (user, _), p in scored.items():
        best[user] = max(p, best.get(user, 0))
    wanted = {(u, s, buyers[u], p) for (u, s), p in scored.items() if u in buyers and p == best[u]}
    assert {tuple(r) for r in model_jobs.combined_purchase_picks(spark, data).collect()} == wanted


def test_backtest_replays_the_past_only(spark, data):
    cutoffs = [dt.datetime(2016, 3, 28)]
    rows = {r["picker"]: r for r in model_jobs.pair_model_backtest(spark, data, cutoffs).collect()}
    log = Tables(spark, data).actions()
    bought = {tuple(r) for r in log.where("type = 4 and cate = 8 and time >= '2016-03-28' and time < '2016-04-02'")
              .select("user_id", "sku_id").distinct().collect()}
    picks = {tuple(r) for r in model_jobs.recent_intent_picks(log, cutoffs[0]).collect()}
    assert rows["intent"]["picks"] == len(picks) and rows["intent"]["hits"] == len(picks & bought)
    assert rows["model"]["bought"] == rows["intent"]["bought"] == len(bought)
    assert 0 <= rows["model"]["hits"] <= rows["model"]["picks"] <= C.PAIR_TOP_K


def test_drift_leaves_nulls_out_of_means(spark):
    rows = spark.createDataFrame([(1, {"x": 1.0, "y": None}), (1, {"x": None, "y": None}), (2, {"x": 4.0, "y": 0.0})],
                                 "cutoff INT, features MAP<STRING, DOUBLE>")
    assert {tuple(r) for r in feature_drift(rows).collect()} == {
        (1, "x", 1.0, 0.5), (1, "y", None, 1.0), (2, "x", 4.0, 0.0), (2, "y", 0.0, 0.0)}


def test_drift_of_the_stored_shopper_features(spark, data):
    rows = jobs.user_feature_drift(spark, data).collect()
    by_cutoff = {}
    for r in rows:
        by_cutoff.setdefault(r["cutoff"], {})[r["feature"]] = r
    assert len(by_cutoff) == 3
    for told in by_cutoff.values():
        assert set(told) == set(USER_FEATURES)
        assert sum(told[f"reg_time_{k}"]["mean"] for k in range(6)) == pytest.approx(1)
        assert told["inter_num"]["null_share"] == 0 and told["age_0"]["null_share"] == told["sex_0"]["null_share"]


def test_members_score_every_candidate_and_blend(spark):
    data = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    cutoffs = C.MEMBER_CUTOFFS[:2]
    scores = model_jobs.rolling_cutoff_models(spark, data, cutoffs).cache()
    candidates = jobs.target_pair_candidates(spark, data).count()
    assert {tuple(r) for r in scores.groupBy("member").count().collect()} == {(0, candidates), (1, candidates)}
    assert scores.where("not prob between 0 and 1").isEmpty()
    picks = model_jobs.ensemble_purchase_picks(spark, data, cutoffs)
    assert 0 < picks.count() <= C.ENSEMBLE_TOP_K
    assert picks.join(scores, ["user_id", "sku_id"], "left_anti").isEmpty()
