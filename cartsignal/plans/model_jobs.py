"""Jobs that train, score and select with the boosted-tree purchase models.

Feature tables are built once per cutoff and stored; models train on them with
the holdout rule of selection.holdout_flag. Independent models (the rolling
cutoff members) train concurrently as separate Spark jobs of one session.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import json
import os
import uuid
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from cartsignal import config as C
from cartsignal.operators.ensemble import ensemble_sum
from cartsignal.operators.evaluation import f11_score, pick_hits
from cartsignal.operators.labels import pair_labels, rolling_pair_labels
from cartsignal.operators.selection import best_per_user, best_product_per_user, holdout_flag, repeated_half_sample, top_k
from cartsignal.plans import features as FT
from cartsignal.plans import jobs as J
from cartsignal.plans.models import BoostParams, FittedModel, Tree, feature_array, fit_boosted_trees, log_loss, score
from cartsignal.plans.picks import recent_intent_picks
from cartsignal.session import input_key, materialize, store_path
from cartsignal.sources.scores import read_score_dir, write_member_scores
from cartsignal.sources.tables import ACTION_LOG_TABLES, Tables, table_path

# The pair model reads the candidate's event category and brand, then the feature table.
PAIR_MODEL_FEATURES = ("cate", "brand") + FT.PAIR_FEATURES
USER_MODEL_FEATURES = FT.USER_FEATURES
PAIR_PARAMS = BoostParams(max_depth=4)
USER_PARAMS = BoostParams(max_depth=3)


def assemble_features(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Keys, label and the ordered feature array of the pair training table."""
    wide = J.pair_train_table(spark, sf_dir, C.PAIR_TRAIN_CUTOFF)
    return wide.select("user_id", "sku_id", "label", feature_array(PAIR_MODEL_FEATURES).alias("features"))


CURVE_SCHEMA = "round INT, train_log_loss DOUBLE, holdout_log_loss DOUBLE, kept BOOLEAN"
TREE_SCHEMA = "round INT, feature ARRAY<INT>, cut ARRAY<INT>, gain ARRAY<DOUBLE>, value ARRAY<DOUBLE>"


def model_name(spark: SparkSession, sf_dir: str, kind: str, cutoff: dt.datetime, params: BoostParams) -> str:
    """Name of a saved model: changed input files, cutoffs, settings or features give another one."""
    stamp = F.xxhash64("_metadata.file_path", "_metadata.file_size", "_metadata.file_modification_time")
    files = [spark.read.parquet(table_path(sf_dir, t)).select(stamp.alias("f")).distinct().agg(F.bit_xor("f")).first()[0]
             for t in (*ACTION_LOG_TABLES, "shoppers", "skus", "comment_snapshots")]
    features = PAIR_MODEL_FEATURES if kind.startswith(("pair", "member")) else USER_MODEL_FEATURES
    told = hashlib.sha1(repr((files, cutoff, params, features)).encode()).hexdigest()[:12]
    return os.path.join(input_key(sf_dir), kind, told)


def save_model(spark: SparkSession, fitted: FittedModel, name: str) -> str:
    """Save the model's trees and its loss curve in a new folder, then an entry that names the folder."""
    run = uuid.uuid4().hex
    path = store_path(spark, "models", name)
    trees = [(n, *tree) for n, tree in enumerate(fitted.trees, start=1)]
    spark.createDataFrame(trees, TREE_SCHEMA).coalesce(1).write.parquet(os.path.join(path, run, "trees"))
    curve = [(n, r.train_loss, r.holdout_loss, n <= fitted.rounds) for n, r in enumerate(fitted.curve, start=1)]
    spark.createDataFrame(curve, CURVE_SCHEMA).coalesce(1).write.parquet(os.path.join(path, run, "curve"))
    told = (run, fitted.rounds, fitted.base, fitted.shift, json.dumps(list(fitted.features)), json.dumps(fitted.bounds))
    meta = spark.createDataFrame([told], "run STRING, rounds INT, base DOUBLE, shift DOUBLE, features STRING, bounds STRING")
    meta.write.mode("append").json(os.path.join(path, "meta"))
    return path


def _saved(spark: SparkSession, name: str):
    """The entry of a completely saved model, or None."""
    try:
        return spark.read.json(os.path.join(store_path(spark, "models", name), "meta")).orderBy("run").first()
    except AnalysisException:
        return None


def load_model(spark: SparkSession, name: str) -> FittedModel | None:
    """A model saved by save_model, or None when none was saved."""
    meta = _saved(spark, name)
    if meta is None:
        return None
    rows = spark.read.schema(TREE_SCHEMA).parquet(os.path.join(store_path(spark, "models", name), meta["run"], "trees"))
    trees = [Tree(*row[1:]) for row in rows.orderBy("round").collect()]
    return FittedModel(tuple(json.loads(meta["features"])), json.loads(meta["bounds"]), trees, float(meta["base"]),
                       int(meta["rounds"]), float(meta["shift"]))


def pair_model(spark: SparkSession, sf_dir: str, cutoff: dt.datetime = C.PAIR_TRAIN_CUTOFF) -> FittedModel:
    """The pair model of this input and training cutoff: loaded if saved, else trained."""
    saved = load_model(spark, model_name(spark, sf_dir, "pair_model", cutoff, PAIR_PARAMS))
    return saved or train_pair_model(spark, sf_dir, cutoff)[0]


def train_pair_model(spark: SparkSession, sf_dir: str, cutoff: dt.datetime = C.PAIR_TRAIN_CUTOFF):
    """Fit the pair model on the labelled table at `cutoff`; returns (model, holdout rows)."""
    wide = J.pair_train_table(spark, sf_dir, cutoff).withColumn("_holdout", holdout_flag())
    fitted = fit_boosted_trees(
        wide.where(~F.col("_holdout")), wide.where(F.col("_holdout")), PAIR_MODEL_FEATURES, PAIR_PARAMS
    )
    save_model(spark, fitted, model_name(spark, sf_dir, "pair_model", cutoff, PAIR_PARAMS))
    return fitted, wide.where(F.col("_holdout"))


def train_boosted_trees(spark: SparkSession, sf_dir: str, cutoff: dt.datetime = C.PAIR_TRAIN_CUTOFF) -> DataFrame:
    """Fit the pair model at the training cutoff; the holdout rows with their probability."""
    fitted, holdout = train_pair_model(spark, sf_dir, cutoff)
    return score(fitted, holdout, ["user_id", "sku_id", "label"])


def pair_training_curve(spark: SparkSession, sf_dir: str, cutoff: dt.datetime = C.PAIR_TRAIN_CUTOFF) -> DataFrame:
    """The pair model's log-loss on training and holdout rows after every boosting round, and the rounds it keeps."""
    pair_model(spark, sf_dir, cutoff)
    name = model_name(spark, sf_dir, "pair_model", cutoff, PAIR_PARAMS)
    run = _saved(spark, name)["run"]
    return spark.read.schema(CURVE_SCHEMA).parquet(os.path.join(store_path(spark, "models", name), run, "curve"))


def pair_feature_importance(spark: SparkSession, sf_dir: str, cutoff: dt.datetime = C.PAIR_TRAIN_CUTOFF) -> DataFrame:
    """Each feature's share of the gain that all splits of the pair model's kept trees achieve.

    A split's gain grows with the training rows that reach it. All shares are 0 if no tree has a split.
    """
    fitted = pair_model(spark, sf_dir, cutoff)
    return spark.createDataFrame(list(zip(fitted.features, fitted.importances())), "feature STRING, importance DOUBLE")


def score_candidates(spark: SparkSession, sf_dir: str, train_cutoff: dt.datetime = C.PAIR_TRAIN_CUTOFF,
                     cutoff: dt.datetime = C.SCORING_CUTOFF) -> DataFrame:
    """Every candidate at `cutoff` with the purchase probability of the pair model trained at `train_cutoff`."""
    return score(pair_model(spark, sf_dir, train_cutoff), J.pair_table(spark, sf_dir, cutoff), ["user_id", "sku_id"])


def pair_purchase_model(spark: SparkSession, sf_dir: str, train_cutoff: dt.datetime = C.PAIR_TRAIN_CUTOFF,
                        cutoff: dt.datetime = C.SCORING_CUTOFF) -> DataFrame:
    """Each shopper's likeliest product among the 1,500 highest-scored candidates."""
    scored = score_candidates(spark, sf_dir, train_cutoff, cutoff)
    return best_product_per_user(scored, C.PAIR_TOP_K, "prob")


def user_model(spark: SparkSession, sf_dir: str, cutoff: dt.datetime = C.USER_TRAIN_CUTOFF) -> FittedModel:
    """The shopper model of this input and training cutoff: loaded if saved, else trained."""
    saved = load_model(spark, model_name(spark, sf_dir, "user_model", cutoff, USER_PARAMS))
    return saved or train_user_model(spark, sf_dir, cutoff)


def train_user_model(spark: SparkSession, sf_dir: str, cutoff: dt.datetime = C.USER_TRAIN_CUTOFF) -> FittedModel:
    """Fit the shopper model on the labelled table at `cutoff`, and save it."""
    wide = J.user_train_table(spark, sf_dir, cutoff).withColumn("_holdout", holdout_flag(keys=("user_id",)))
    fitted = fit_boosted_trees(
        wide.where(~F.col("_holdout")), wide.where(F.col("_holdout")), USER_MODEL_FEATURES, USER_PARAMS,
        keys=("user_id",),
    )
    save_model(spark, fitted, model_name(spark, sf_dir, "user_model", cutoff, USER_PARAMS))
    return fitted


def user_purchase_model(spark: SparkSession, sf_dir: str, train_cutoff: dt.datetime = C.USER_TRAIN_CUTOFF,
                        cutoff: dt.datetime = C.SCORING_CUTOFF) -> DataFrame:
    """The 1,500 shoppers likeliest to buy in the five days after `cutoff`."""
    scored = score(user_model(spark, sf_dir, train_cutoff), J.user_table(spark, sf_dir, cutoff), ["user_id"])
    return top_k(scored, C.USER_TOP_K, "prob", ("user_id",))


def combined_purchase_picks(spark: SparkSession, sf_dir: str, user_cutoff: dt.datetime = C.USER_TRAIN_CUTOFF,
                            pair_cutoff: dt.datetime = C.PAIR_TRAIN_CUTOFF,
                            cutoff: dt.datetime = C.SCORING_CUTOFF) -> DataFrame:
    """The likeliest buyers after `cutoff`, each with the target-category product they will likeliest buy.

    The shopper model trained at `user_cutoff` chooses the buyers, the pair model trained at
    `pair_cutoff` their product. A buyer's products of equal probability all stay; buyers
    without a candidate product have no row.
    """
    buyers = user_purchase_model(spark, sf_dir, user_cutoff, cutoff).withColumnRenamed("prob", "user_prob")
    pairs = score_candidates(spark, sf_dir, pair_cutoff, cutoff).withColumnRenamed("prob", "pair_prob")
    return best_per_user(pairs.join(buyers, "user_id"), "pair_prob").select("user_id", "sku_id", "user_prob", "pair_prob")


def user_backtest(spark: SparkSession, sf_dir: str, train_cutoff: dt.datetime = C.USER_BACKTEST_CUTOFF,
                  cutoff: dt.datetime = C.USER_TRAIN_CUTOFF) -> DataFrame:
    """Train the shopper model at `train_cutoff`, pick at the later `cutoff`, score the picks with F11."""
    picks = user_purchase_model(spark, sf_dir, train_cutoff, cutoff)
    labels = pair_labels(Tables(spark, sf_dir).actions(), cutoff)
    return f11_score(picks, repeated_half_sample(labels))


BACKTEST_CUTOFFS = tuple(dt.datetime(2016, 3, 21) + dt.timedelta(days=7 * week) for week in range(4))


def pair_model_backtest(spark: SparkSession, sf_dir: str, cutoffs=BACKTEST_CUTOFFS, train_cutoffs=None) -> DataFrame:
    """Replay past weeks: what the pair model and the model-free picker would have picked, and what was bought.

    At each cutoff a new model is trained on the labels that were complete then (by default
    those of a cutoff five days earlier). All tables count as they were known at the cutoff.
    One row per cutoff and picker: its picks, the target-category pairs bought in the five days
    after the cutoff, the picks among them, and the shares.
    """
    train_cutoffs = train_cutoffs or [c - dt.timedelta(days=C.LABEL_DAYS) for c in cutoffs]
    tables = J.ingested_tables(spark, sf_dir)
    log = tables.actions()
    history = FT.HistoryCounts(log, C.HISTORY_START, max(cutoffs))

    def picks(at: tuple[dt.datetime, dt.datetime]) -> DataFrame:
        cutoff, train_cutoff = at
        known, candidates = (FT.pair_features(tables, c, comments_before=c, history=history) for c in (train_cutoff, cutoff))
        known = materialize(FT.with_pair_label(known, log, train_cutoff)).withColumn("_holdout", holdout_flag())
        fitted = fit_boosted_trees(known.where("not _holdout"), known.where("_holdout"), PAIR_MODEL_FEATURES, PAIR_PARAMS)
        scored = score(fitted, candidates, ["user_id", "sku_id"])
        pickers = {"model": best_product_per_user(scored, C.PAIR_TOP_K, "prob"), "intent": recent_intent_picks(log, cutoff)}
        told = [rows.select(F.lit(cutoff.date()).alias("cutoff"), F.lit(name).alias("picker"), "user_id", "sku_id")
                for name, rows in pickers.items()]
        return materialize(told[0].unionByName(told[1]))

    picked = reduce(DataFrame.unionByName, J.for_each_cutoff(picks, list(zip(cutoffs, train_cutoffs))))
    bought = rolling_pair_labels(log.where(F.col("cate") == C.TARGET_CATE), cutoffs)
    wanted = spark.createDataFrame([(c.date(), p) for c in cutoffs for p in ("model", "intent")], "cutoff DATE, picker STRING")
    return pick_hits(wanted, picked, bought)


def _members_name(spark: SparkSession, sf_dir: str, cutoffs, cutoff: dt.datetime) -> str:
    return model_name(spark, sf_dir, "member_scores", (*cutoffs, cutoff), PAIR_PARAMS)


def _fit_member(spark: SparkSession, sf_dir: str, member: int, cutoff: dt.datetime, wide: DataFrame,
                candidates: DataFrame, folder: str) -> None:
    wide = wide.withColumn("_holdout", holdout_flag())
    fitted = fit_boosted_trees(
        wide.where(~F.col("_holdout")), wide.where(F.col("_holdout")), PAIR_MODEL_FEATURES, PAIR_PARAMS
    )
    save_model(spark, fitted, model_name(spark, sf_dir, f"member_{member}", cutoff, PAIR_PARAMS))
    write_member_scores(score(fitted, candidates, ["user_id", "sku_id"]), folder, member)


def rolling_cutoff_models(spark: SparkSession, sf_dir: str, cutoffs=C.MEMBER_CUTOFFS,
                          cutoff: dt.datetime = C.SCORING_CUTOFF) -> DataFrame:
    """One pair model per training cutoff; each scores the candidates at `cutoff`.

    The labelled tables are stored first, concurrently, one partition per
    cutoff; the members are then independent, so they train at the same time as
    separate Spark jobs.
    """
    t = J.ingested_tables(spark, sf_dir)
    history = FT.HistoryCounts(t.actions(), C.HISTORY_START, max(*cutoffs, cutoff))
    candidates = J.pair_table(spark, sf_dir, cutoff, t, history)
    tables = J.for_each_cutoff(lambda c: J.pair_train_table(spark, sf_dir, c, t, history), cutoffs)
    run = uuid.uuid4().hex
    home = store_path(spark, _members_name(spark, sf_dir, cutoffs, cutoff))
    folder = os.path.join(home, run)
    with ThreadPoolExecutor(max_workers=len(cutoffs)) as pool:
        done = [pool.submit(_fit_member, spark, sf_dir, m, c, tables[m], candidates, folder) for m, c in enumerate(cutoffs)]
        for f in done:
            f.result()
    spark.createDataFrame([(run,)], "run STRING").write.mode("append").parquet(os.path.join(home, "complete"))
    return read_score_dir(spark, folder).where(F.col("member").between(0, len(cutoffs) - 1))


def ensemble_purchase_picks(spark: SparkSession, sf_dir: str, cutoffs=C.MEMBER_CUTOFFS,
                            cutoff: dt.datetime = C.SCORING_CUTOFF) -> DataFrame:
    """Best pair per shopper among the 1,000 highest summed member probabilities."""
    scores = saved_member_scores(spark, sf_dir, cutoffs, cutoff)
    if scores is None:
        scores = rolling_cutoff_models(spark, sf_dir, cutoffs, cutoff)
    return ensemble_sum(scores, range(len(cutoffs)), C.ENSEMBLE_TOP_K)


def saved_member_scores(spark: SparkSession, sf_dir: str, cutoffs=C.MEMBER_CUTOFFS,
                        cutoff: dt.datetime = C.SCORING_CUTOFF) -> DataFrame | None:
    """The member scores of an earlier complete rolling_cutoff_models run on the same input, or None."""
    home = store_path(spark, _members_name(spark, sf_dir, cutoffs, cutoff))
    try:
        run = spark.read.schema("run STRING").parquet(os.path.join(home, "complete")).orderBy("run").first()
    except AnalysisException:
        return None
    return read_score_dir(spark, os.path.join(home, run["run"])) if run else None


def pair_model_holdout_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Holdout log-loss of the pair model next to that of predicting the training base rate."""
    fitted = pair_model(spark, sf_dir)
    wide = J.pair_train_table(spark, sf_dir, C.PAIR_TRAIN_CUTOFF)
    holdout, train = wide.where(holdout_flag()), wide.where(~holdout_flag())
    return log_loss(score(fitted, holdout, ["user_id", "sku_id", "label"]), train)
