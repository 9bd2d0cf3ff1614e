"""Runnable jobs: each takes a SparkSession and the folder of the input tables.

These are the entry points a scheduler calls. Each returns a DataFrame; jobs
that store a table write it to the shared folder (spark.checkpoint.dir) and
return what they read back, which also cuts the lineage of long plans.
"""

from __future__ import annotations

import datetime as dt
import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartsignal import config as C
from cartsignal.operators import activity as A
from cartsignal.operators import evaluation as E
from cartsignal.operators import horizons as H
from cartsignal.operators import labels as L
from cartsignal.operators import profiles as P
from cartsignal.operators import ranks as R
from cartsignal.operators.demand import forecast_demand
from cartsignal.operators.selection import mark_holdout, repeated_half_sample
from cartsignal.operators.sessions import shopping_sessions
from cartsignal.operators.suggestions import suggest_new_products
from cartsignal.plans import features as FT
from cartsignal.session import input_key, materialize, store_path
from cartsignal.sources.store import read_cutoff, read_table, write_cutoff, write_table
from cartsignal.sources.tables import Tables

RECENT = A.lookback(C.SCORING_CUTOFF)
HISTORY = (C.HISTORY_START, C.SCORING_CUTOFF)


def _tables(spark: SparkSession, sf_dir: str) -> Tables:
    return Tables(spark, sf_dir)


# ---- the combined log -------------------------------------------------------

def union_action_logs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every row of the monthly exports, combined by column name."""
    return _tables(spark, sf_dir).actions()


def dedupe_actions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The combined log with exact repeats removed."""
    return A.dedupe(_tables(spark, sf_dir).actions())


def time_slice(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The seven days before the scoring cutoff."""
    return A.time_slice(_tables(spark, sf_dir).actions(), *RECENT)


# ---- activity aggregates ----------------------------------------------------

def pair_action_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per pair, the count of each action type in the week before the scoring cutoff."""
    return A.action_counts(_tables(spark, sf_dir).actions(), A.PAIR_KEYS, *RECENT)


def user_action_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per shopper, the count of each action type in the week before the scoring cutoff."""
    return A.action_counts(_tables(spark, sf_dir).actions(), ["user_id"], *RECENT)


def pair_decayed_actions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per (pair, category, brand), exp(-age)-weighted action sums over the last week."""
    return A.decayed_actions(_tables(spark, sf_dir).actions(), A.DECAY_KEYS, C.SCORING_CUTOFF, complete_dims=True)


def user_decayed_actions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per shopper, exp(-age)-weighted action sums over the last week, all rows."""
    return A.decayed_actions(_tables(spark, sf_dir).actions(), ["user_id"], C.SCORING_CUTOFF)


def user_conversion_ratios(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per shopper, raw and smoothed log conversion ratios over the whole history."""
    return A.conversion_ratios(_tables(spark, sf_dir).actions(), "user_id", *HISTORY, "user")


def product_conversion_ratios(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per product, raw and smoothed log conversion ratios over the whole history."""
    return A.conversion_ratios(_tables(spark, sf_dir).actions(), "sku_id", *HISTORY, "product")


def product_popularity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per product, the event count and weighted trend of the last week."""
    return A.product_popularity(_tables(spark, sf_dir).actions(), *RECENT)


def user_interaction_count(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per shopper, the number of events in the last week."""
    return A.interaction_count(_tables(spark, sf_dir).actions(), *RECENT)


def product_distinct_users_approx(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per product, a HyperLogLog estimate of its distinct shoppers in the last week."""
    return A.approx_distinct(_tables(spark, sf_dir).actions(), "sku_id", "user_id", "users", *RECENT)


def user_distinct_products_approx(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per shopper, a HyperLogLog estimate of the distinct products touched in the last week."""
    return A.approx_distinct(_tables(spark, sf_dir).actions(), "user_id", "sku_id", "products", *RECENT)


def rolling_product_popularity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Seven-day popularity for every daily cutoff from a week after the history start."""
    first = C.HISTORY_START + dt.timedelta(days=C.LOOKBACK_DAYS)
    return A.rolling_popularity(_tables(spark, sf_dir).actions(), first, C.SCORING_CUTOFF)


def daily_active_shoppers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per event day, the distinct shoppers and products in the log."""
    return A.daily_active(_tables(spark, sf_dir).actions())


def pair_conversion_lag(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per bought pair, the whole days from its first add to cart to its purchase."""
    return A.conversion_lag(_tables(spark, sf_dir).actions())


def shopper_sessions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Shopping visits: runs of a shopper's actions without a pause of more than half an hour, and what each led to."""
    return shopping_sessions(_tables(spark, sf_dir).actions())


def new_product_suggestions(spark: SparkSession, sf_dir: str, cutoff: dt.datetime = C.SCORING_CUTOFF) -> DataFrame:
    """Target-category products that recent shoppers have never touched, from what is put in carts together."""
    return suggest_new_products(_tables(spark, sf_dir).actions(), cutoff)


DEMAND_CUTOFFS = (*[dt.datetime(2016, m, d) for m, d in ((3, 21), (3, 28), (4, 4), (4, 11))], C.SCORING_CUTOFF)


def product_demand_forecast(spark: SparkSession, sf_dir: str, cutoffs=DEMAND_CUTOFFS,
                            log_end: dt.datetime = C.SCORING_CUTOFF) -> DataFrame:
    """How many shoppers will buy each catalogue product in the next five days, next to what past forecasts met."""
    t = _tables(spark, sf_dir)
    return forecast_demand(t.actions(), t.skus(), list(cutoffs), log_end)


# ---- horizons and ranks -----------------------------------------------------

def multi_horizon_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per pair, action counts over each of the seven nested horizons."""
    return H.horizon_counts(_tables(spark, sf_dir).actions(), A.PAIR_KEYS, C.SCORING_CUTOFF)


def multi_horizon_user_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per shopper, action counts over each of the seven nested horizons."""
    return H.horizon_counts(_tables(spark, sf_dir).actions(), ["user_id"], C.SCORING_CUTOFF)


def _recent_ranks(spark: SparkSession, sf_dir: str, horizons=C.HORIZONS) -> DataFrame:
    slots = H.pair_slots(_tables(spark, sf_dir).actions(), C.SCORING_CUTOFF, horizons)
    return R.multi_horizon_ranks(materialize(H.pair_type_sums(slots, horizons)))


def rank_products_within_user(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each pair's rank among its shopper's products, per action type, over the last week."""
    return _recent_ranks(spark, sf_dir, (C.LOOKBACK_DAYS,)).select("user_id", "sku_id", *[f"sort_{k}" for k in C.ACTION_TYPES])


def rank_users_within_product(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each pair's rank among its product's shoppers, per action type, over the last week."""
    return _recent_ranks(spark, sf_dir, (C.LOOKBACK_DAYS,)).select("user_id", "sku_id", *[f"isort_{k}" for k in C.ACTION_TYPES])


def multi_horizon_ranks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per pair and horizon, its ranks within the shopper and within the product."""
    return _recent_ranks(spark, sf_dir)


# ---- labels and candidates --------------------------------------------------

def pair_labels(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pairs bought in the five days from the pair training cutoff."""
    return L.pair_labels(_tables(spark, sf_dir).actions(), C.PAIR_TRAIN_CUTOFF)


def user_labels(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Shoppers who buy anything in the five days from the user training cutoff."""
    return L.user_labels(_tables(spark, sf_dir).actions(), C.USER_TRAIN_CUTOFF)


def rolling_pair_labels(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Bought pairs for each of the seven member cutoffs, in one pass."""
    return L.rolling_pair_labels(_tables(spark, sf_dir).actions(), C.MEMBER_CUTOFFS)


def target_pair_candidates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Recently active pairs whose latest event is in the target category."""
    return FT.pair_candidates(_tables(spark, sf_dir), C.SCORING_CUTOFF)


def holdout_split(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The seeded 20% holdout of the pair training rows."""
    return mark_holdout(FT.pair_candidates(_tables(spark, sf_dir), C.PAIR_TRAIN_CUTOFF))


def repeated_half_sample_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Ten reproducible half-samples of the pair labels at the pair training cutoff."""
    labels = L.pair_labels(_tables(spark, sf_dir).actions(), C.PAIR_TRAIN_CUTOFF)
    return repeated_half_sample(labels)


COVERAGE_LOOKBACKS = (7, 30)


def candidate_coverage(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many purchases of the next five days the candidate rule can name, for a short and a long look-back."""
    return E.candidate_coverage(_tables(spark, sf_dir).actions(), sorted(C.MEMBER_CUTOFFS), COVERAGE_LOOKBACKS)


# ---- profiles ---------------------------------------------------------------

def age_band_code(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each shopper's age band label as a small integer code."""
    return P.age_codes(_tables(spark, sf_dir).shoppers())


def tenure_bucket(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Registration tenure in days and its bucket at the scoring cutoff."""
    return P.tenure(_tables(spark, sf_dir).shoppers(), C.SCORING_CUTOFF)


def _store(spark: SparkSession, sf_dir: str, *parts: str) -> str:
    """Folder of a stored table of this input, below the shared folder."""
    return store_path(spark, input_key(sf_dir), *parts)


def _new_store(spark: SparkSession, sf_dir: str, name: str) -> str:
    """A new folder for a table written whole, so results read from earlier runs stay intact."""
    return _store(spark, sf_dir, name, uuid.uuid4().hex)


def _stored(spark: SparkSession, sf_dir: str, rows: DataFrame, name: str, cutoff=None) -> DataFrame:
    path = _new_store(spark, sf_dir, name)
    if cutoff is None:
        write_table(rows, path)
        return read_table(spark, path)
    write_cutoff(rows, path, cutoff)
    return read_cutoff(spark, path, cutoff)


def user_profile(spark: SparkSession, sf_dir: str) -> DataFrame:
    """One-hot shopper profile, stored and read back."""
    return _stored(spark, sf_dir, P.user_profile(_tables(spark, sf_dir).shoppers()), "user_profile")


def product_profile(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Catalogue product profile with one-hot attributes, stored and read back."""
    return _stored(spark, sf_dir, P.product_profile(_tables(spark, sf_dir).skus()), "product_profile")


def comment_last_values(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per product, the latest non-null value of each review snapshot column."""
    return P.comment_last_values(_tables(spark, sf_dir).comments())


def comment_profile(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per product, its latest review state with one-hot review band, stored."""
    return _stored(spark, sf_dir, P.comment_profile(_tables(spark, sf_dir).comments()), "comment_profile")


def comment_profile_asof(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per product, its review state as known before the pair training cutoff."""
    return P.comment_profile(_tables(spark, sf_dir).comments(), before=C.PAIR_TRAIN_CUTOFF)


def user_profile_at_cutoff(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Profile of the shoppers registered by the user training cutoff, stored."""
    rows = P.user_profile_at_cutoff(_tables(spark, sf_dir).shoppers(), C.USER_TRAIN_CUTOFF)
    return _stored(spark, sf_dir, rows, "user_profile_at_cutoff", C.USER_TRAIN_CUTOFF)


def active_user_profiles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every shopper active in the last week with the cutoff profile, or nulls."""
    t = _tables(spark, sf_dir)
    active = A.time_slice(t.actions(), *RECENT).select("user_id").distinct()
    return P.active_user_profiles(active, t.shoppers(), C.SCORING_CUTOFF)


# ---- feature datasets -------------------------------------------------------

PAIR_STORE = "pair_features"
PAIR_TRAIN_STORE = "pair_train"
USER_STORE = "user_features"
USER_TRAIN_STORE = "user_train"


def pair_table(spark: SparkSession, sf_dir: str, cutoff: dt.datetime, tables: Tables | None = None,
               history: FT.HistoryCounts | None = None) -> DataFrame:
    """Wide pair features at a cutoff, stored and read back."""
    t = tables or _tables(spark, sf_dir)
    wide = FT.pair_features(t, cutoff, history=history)
    return _stored(spark, sf_dir, wide, PAIR_STORE, cutoff)


def pair_train_table(spark: SparkSession, sf_dir: str, cutoff: dt.datetime, tables: Tables | None = None,
                     history: FT.HistoryCounts | None = None) -> DataFrame:
    """Wide labelled pair features at a cutoff, stored and read back."""
    t = tables or _tables(spark, sf_dir)
    wide = FT.with_pair_label(FT.pair_features(t, cutoff, history=history), t.actions(), cutoff)
    return _stored(spark, sf_dir, wide, PAIR_TRAIN_STORE, cutoff)


def user_table(spark: SparkSession, sf_dir: str, cutoff: dt.datetime) -> DataFrame:
    """Wide shopper features at a cutoff, stored and read back."""
    wide = FT.user_features(_tables(spark, sf_dir), cutoff)
    return _stored(spark, sf_dir, wide, USER_STORE, cutoff)


def user_train_table(spark: SparkSession, sf_dir: str, cutoff: dt.datetime) -> DataFrame:
    """Wide labelled shopper features at a cutoff, profile gaps 0, stored and read back."""
    t = _tables(spark, sf_dir)
    wide = FT.with_user_label(FT.user_features(t, cutoff, fill_profile=True), t.actions(), cutoff)
    return _stored(spark, sf_dir, wide, USER_TRAIN_STORE, cutoff)


PAIR_OUT = ("user_id", "sku_id", "cate", "brand")


def pair_scoring_set(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pair features at the scoring cutoff as a feature map."""
    wide = pair_table(spark, sf_dir, C.SCORING_CUTOFF)
    return FT.feature_map(wide, PAIR_OUT, FT.PAIR_FEATURES)


def pair_train_set(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Labelled pair features at the pair training cutoff as a feature map."""
    wide = pair_train_table(spark, sf_dir, C.PAIR_TRAIN_CUTOFF)
    return FT.feature_map(wide, PAIR_OUT, FT.PAIR_FEATURES, extra=["label"])


def user_scoring_set(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Shopper features at the scoring cutoff as a feature map, profile gaps kept null."""
    wide = user_table(spark, sf_dir, C.SCORING_CUTOFF)
    return FT.feature_map(wide, ["user_id"], FT.USER_FEATURES)


def user_train_set(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Labelled shopper features at the user training cutoff as a feature map."""
    wide = user_train_table(spark, sf_dir, C.USER_TRAIN_CUTOFF)
    return FT.feature_map(wide, ["user_id"], FT.USER_FEATURES, extra=["label"])


PAIR_STORE_CUTOFFS = tuple(sorted(C.MEMBER_CUTOFFS)) + (C.SCORING_CUTOFF,)
USER_STORE_CUTOFFS = (C.USER_BACKTEST_CUTOFF, C.USER_TRAIN_CUTOFF, C.SCORING_CUTOFF)


def ingested_tables(spark: SparkSession, sf_dir: str) -> Tables:
    """The input tables with the action log ingested once into day partitions.

    Jobs that look at many cutoffs read the log many times; on the
    day-partitioned log each window reads only its own days. Rows in quarantine
    count too, as they do in the jobs that read the exports.
    """
    from cartsignal.sources.ingest import ingest_actions, every_row

    path = _new_store(spark, sf_dir, "action_log")
    ingest_actions(spark, _action_paths(sf_dir), path, C.HISTORY_START, C.SCORING_CUTOFF)
    return Tables(spark, sf_dir, log=every_row(spark, path))


def for_each_cutoff(fn, cutoffs, workers: int = 4):
    """Run fn(cutoff) for every cutoff as concurrent Spark jobs of one session.

    Each cutoff writes its own partition through its own staging folder, so the
    jobs do not touch each other's files; results come back in cutoff order.
    """
    with ThreadPoolExecutor(max_workers=workers) as pool:
        return list(pool.map(fn, cutoffs))


def pair_feature_store(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pair features for the member cutoffs and the scoring cutoff, in one table."""
    path = _new_store(spark, sf_dir, PAIR_STORE)
    t = ingested_tables(spark, sf_dir)
    history = FT.HistoryCounts(t.actions(), C.HISTORY_START, max(PAIR_STORE_CUTOFFS))
    for_each_cutoff(lambda c: write_cutoff(FT.pair_features(t, c, history=history), path, c), PAIR_STORE_CUTOFFS)
    days = [c.date() for c in PAIR_STORE_CUTOFFS]
    stored = read_table(spark, path).where(F.col("cutoff").isin(days))
    return FT.feature_map(stored, ["cutoff", *PAIR_OUT], FT.PAIR_FEATURES)


def user_feature_store(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Shopper features for the backtest, training and scoring cutoffs, in one table."""
    path = _new_store(spark, sf_dir, USER_STORE)
    t = ingested_tables(spark, sf_dir)
    history = FT.HistoryCounts(t.actions(), C.HISTORY_START, max(USER_STORE_CUTOFFS))
    for_each_cutoff(lambda c: write_cutoff(FT.user_features(t, c, history=history), path, c), USER_STORE_CUTOFFS)
    days = [c.date() for c in USER_STORE_CUTOFFS]
    stored = read_table(spark, path).where(F.col("cutoff").isin(days))
    return FT.feature_map(stored, ["cutoff", "user_id"], FT.USER_FEATURES)


def user_feature_drift(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per stored cutoff and shopper feature, its mean and share of nulls."""
    return FT.feature_drift(user_feature_store(spark, sf_dir))


# ---- the model-free entry job ----------------------------------------------

def recent_intent_picks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each shopper's target-category product with the strongest recent decayed intent."""
    from cartsignal.plans.picks import recent_intent_picks as picks

    return picks(_tables(spark, sf_dir).actions(), C.SCORING_CUTOFF)


# ---- ingestion, exports and running counts --------------------------------

def _action_paths(sf_dir: str):
    from cartsignal.sources.tables import ACTION_LOG_TABLES, table_path

    return [table_path(sf_dir, t) for t in ACTION_LOG_TABLES]


def action_log_load(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Ingest the monthly exports into the validated log, partitioned by event day."""
    from cartsignal.sources.ingest import ingest_actions, valid_log

    path = _new_store(spark, sf_dir, "action_log")
    ingest_actions(spark, _action_paths(sf_dir), path, C.HISTORY_START, C.SCORING_CUTOFF)
    return valid_log(spark, path)


def pair_counts_upsert(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per-pair running counts of the whole log, merged one day at a time."""
    from cartsignal.plans.upsert import upsert_days

    last = (C.SCORING_CUTOFF - dt.timedelta(days=1)).date()
    return upsert_days(spark, _tables(spark, sf_dir).actions(), _store(spark, sf_dir, "pair_totals"), C.HISTORY_START.date(), last)


def feature_csv_export(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Export the scoring-cutoff pair table as header CSV and read it back."""
    from pyspark.sql import types as T

    from cartsignal.sources.csv import read_feature_csv, write_feature_csv

    wide = pair_table(spark, sf_dir, C.SCORING_CUTOFF)
    path = _store(spark, sf_dir, "exports", "pair_features_csv", uuid.uuid4().hex)
    write_feature_csv(wide, path, PAIR_OUT, FT.PAIR_FEATURES)
    keys = T.StructType([
        T.StructField("user_id", T.LongType()), T.StructField("sku_id", T.LongType()),
        T.StructField("cate", T.IntegerType()), T.StructField("brand", T.IntegerType()),
    ])
    back = read_feature_csv(spark, path, keys, FT.PAIR_FEATURES)
    return FT.feature_map(back, PAIR_OUT, FT.PAIR_FEATURES)


# ---- streams ---------------------------------------------------------------

def _stream_paths(spark: SparkSession, sf_dir: str, name: str):
    return _store(spark, sf_dir, "streams", name, "out"), _store(spark, sf_dir, "streams", name, "checkpoint")


def stream_pair_action_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per-pair running type counts, maintained by a stream over the exports."""
    from cartsignal.streaming import actions as S

    return S.stream_pair_action_counts(spark, sf_dir, *_stream_paths(spark, sf_dir, "pair_action_counts"))


def stream_daily_type_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Events and distinct shoppers per day and type, maintained by a stream."""
    from cartsignal.streaming import actions as S

    return S.stream_daily_type_counts(spark, sf_dir, *_stream_paths(spark, sf_dir, "daily_type_counts"))


def stream_dedupe_actions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each distinct action once, however often it was delivered."""
    from cartsignal.streaming import actions as S

    return S.stream_dedupe_actions(spark, sf_dir, *_stream_paths(spark, sf_dir, "distinct_actions"))


def stream_open_carts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Products left in shoppers' carts, kept current by a stream over the exports."""
    from cartsignal.streaming import actions as S

    return S.stream_open_carts(spark, sf_dir, *_stream_paths(spark, sf_dir, "open_carts"))
