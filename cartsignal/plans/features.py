"""Pair and shopper feature tables at a cutoff.

A single stored aggregate of the recent window (pair_slots) supplies counts, decayed sums,
ranks and popularity, and one read of the history supplies all ratios. What is
known of a user, and of a product, is joined first; candidates then meet each of
the two tables once, and AQE broadcasts them when they are small. Feature columns come out in a fixed order
and as doubles, ready for a vector assembler.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartsignal.config import ACTION_TYPES, HISTORY_START, HORIZONS, LABEL_DAYS, TARGET_CATE
from cartsignal.functions.scalar import trend_score
from cartsignal.operators.activity import (
    PRODUCT_RATIO_COLUMNS,
    USER_RATIO_COLUMNS,
    USER_RATIOS,
    WEIGHT_COLUMNS,
    action_counts,
    conversion_ratios,
    daily_type_counts,
    ratio_columns,
    ratios_from_counts,
)
from cartsignal.operators.horizons import (
    horizon_count_columns,
    pair_recent_activity,
    pair_slots,
    pair_type_sums,
    user_recent_activity,
)
from cartsignal.operators.labels import pair_labels, user_labels
from cartsignal.operators.profiles import (
    COMMENT_PROFILE_COLUMNS,
    CUTOFF_PROFILE_COLUMNS,
    PRODUCT_ONE_HOT_COLUMNS,
    USER_PROFILE_COLUMNS,
    comment_profile,
    product_profile,
    user_profile,
    user_profile_at_cutoff,
)
from cartsignal.operators.ranks import pair_ranks, rank_columns
from cartsignal.session import materialize
from cartsignal.sources.tables import Tables

PAIR_KEYS = ("user_id", "sku_id")

def pair_feature_names(horizons=HORIZONS) -> tuple:
    """Pair feature names in table order, for the given look-back horizons."""
    return (
        WEIGHT_COLUMNS
        + tuple(rank_columns(horizons))
        + tuple(horizon_count_columns(horizons))
        + USER_PROFILE_COLUMNS
        + ("sku_cate", "sku_brand")
        + PRODUCT_ONE_HOT_COLUMNS
        + COMMENT_PROFILE_COLUMNS
        + USER_RATIO_COLUMNS
        + PRODUCT_RATIO_COLUMNS
        + ("cnt", "trend")
    )


def user_feature_names(horizons=HORIZONS) -> tuple:
    """Shopper feature names in table order; recent ratios carry the look-back in their suffix."""
    recent = f"_{max(horizons)}d"
    return (
        CUTOFF_PROFILE_COLUMNS
        + tuple(f"{c}{recent}" for c in USER_RATIO_COLUMNS)
        + tuple(f"{c}_all" for c in USER_RATIO_COLUMNS)
        + ("inter_num",)
        + WEIGHT_COLUMNS
        + tuple(horizon_count_columns(horizons))
    )


PAIR_FEATURES = pair_feature_names()
USER_FEATURES = user_feature_names()


def target_candidates(activity: DataFrame, target_cate: int = TARGET_CATE) -> DataFrame:
    """Pairs whose latest row with known category and brand is in the target category."""
    return activity.where(F.col("_latest.cate") == F.lit(target_cate)).withColumn(
        "cate", F.col("_latest.cate")
    ).withColumn("brand", F.col("_latest.brand"))


def pair_candidates(tables: Tables, cutoff: dt.datetime, target_cate: int = TARGET_CATE) -> DataFrame:
    activity = pair_recent_activity(pair_slots(tables.actions(), cutoff))
    return target_candidates(activity, target_cate).select("user_id", "sku_id", "cate", "brand")


class HistoryCounts:
    """Type counts over the whole history per user and per product, from one read of the log.

    With `daily`, counts are kept by event day, so the history ratios of many cutoffs
    (midnights) sum a small stored table instead of reading the log for each cutoff.
    """

    def __init__(self, actions: DataFrame, start: dt.datetime, end: dt.datetime, daily: bool = True):
        self.start, self.end, self.daily = start, end, daily
        # Each row counts for its user and its product; pairs, of which there are far more, are never counted.
        both = actions.select("time", "type", F.expr(
            "inline(array(struct('user' AS kind, user_id AS key), struct('product' AS kind, sku_id AS key)))"))
        self.counts = materialize((daily_type_counts if daily else action_counts)(both, ["kind", "key"], start, end))

    def ratios(self, kind: str, cutoff: dt.datetime) -> DataFrame:
        key = {"user": "user_id", "product": "sku_id"}[kind]
        counts = self.counts.where(F.col("kind") == F.lit(kind)).withColumnRenamed("key", key)
        if self.daily:
            counts = counts.where(F.col("day").between(F.lit(self.start.date()), F.lit((cutoff - dt.timedelta(days=1)).date())))
        elif cutoff != self.end:
            raise ValueError("these counts hold for one cutoff only")
        return ratios_from_counts(counts, key, kind)


def pair_popularity(slots: DataFrame) -> DataFrame:
    """product_popularity over the longest horizon of pair_slots."""
    counts = {k: F.col(f"_type_{k}") for k in ACTION_TYPES}
    summed = slots.groupBy("sku_id").agg(F.sum("_events").alias("cnt"), *[
        F.sum(F.when(F.col("type") == F.lit(k), F.col("_events")).otherwise(F.lit(0))).alias(f"_type_{k}") for k in ACTION_TYPES])
    return summed.select("sku_id", "cnt", trend_score(counts).alias("trend"))


def pair_features(
    tables: Tables,
    cutoff: dt.datetime,
    comments_before: dt.datetime | None = None,
    history_start: dt.datetime = HISTORY_START,
    target_cate: int = TARGET_CATE,
    history: HistoryCounts | None = None,
    horizons=HORIZONS,
) -> DataFrame:
    """Wide pair table: user_id, sku_id, cate, brand and the pair features as doubles, gaps 0.

    The longest horizon is the look-back of the candidates, decayed sums and
    popularity. Ranks and ratios see all categories; the target-category filter
    applies to the candidates only, after ranking. Comment features read every
    snapshot unless comments_before is given.
    """
    actions = tables.actions()
    # Candidates, counts, popularity and ranks all come from this one read of the recent log.
    slots = materialize(pair_slots(actions, cutoff, horizons))
    history = history or HistoryCounts(actions, history_start, cutoff, daily=False)
    candidates = materialize(target_candidates(pair_recent_activity(slots, horizons), target_cate).select(
        *PAIR_KEYS, "cate", "brand", *WEIGHT_COLUMNS, *horizon_count_columns(horizons)))
    ranks = pair_ranks(materialize(pair_type_sums(slots, horizons)), candidates, horizons)
    users = user_profile(tables.shoppers()).join(history.ratios("user", cutoff), "user_id", "full")
    products = (
        pair_popularity(slots)
        .join(product_profile(tables.skus()).withColumnsRenamed({"cate": "sku_cate", "brand": "sku_brand"}), "sku_id", "left")
        .join(comment_profile(tables.comments(), comments_before), "sku_id", "left")
        .join(history.ratios("product", cutoff), "sku_id", "left")
    )
    # One join attaches everything known of a product, the last one, so a hot product's pairs can be split.
    wide = candidates.join(ranks, list(PAIR_KEYS), "left").join(users, "user_id", "left").join(products, "sku_id", "left")
    return wide.select(
        "user_id",
        "sku_id",
        "cate",
        "brand",
        *[F.expr(f"coalesce(CAST({c} AS DOUBLE), 0D) AS {c}") for c in pair_feature_names(horizons)],
    )


def with_pair_label(features: DataFrame, actions: DataFrame, cutoff: dt.datetime, days: int = LABEL_DAYS) -> DataFrame:
    labels = pair_labels(actions, cutoff, days)
    return features.join(labels, list(PAIR_KEYS), "left").withColumn(
        "label", F.coalesce(F.col("label"), F.lit(0)).cast("int")
    )


def user_features(
    tables: Tables,
    cutoff: dt.datetime,
    fill_profile: bool = False,
    history_start: dt.datetime = HISTORY_START,
    history: HistoryCounts | None = None,
    horizons=HORIZONS,
) -> DataFrame:
    """Wide shopper table: user_id and the shopper features as doubles.

    Rows are the users active in the longest horizon (seven days by default)
    before the cutoff. Profile columns stay null for users without a profile at
    the cutoff unless fill_profile is set; every other value is always set.
    """
    actions = tables.actions()
    longest = max(horizons)
    recent = user_recent_activity(actions, cutoff, horizons)
    counts = {k: F.col(f"action_{longest}d_{k}") for k in ACTION_TYPES}
    recent = recent.select(
        "*", *ratio_columns(counts, USER_RATIOS, "user_", f"_{longest}d")
    )
    ratios = history.ratios("user", cutoff) if history else conversion_ratios(actions, "user_id", history_start, cutoff, "user")
    all_time = ratios.select(
        "user_id", *[F.col(c).alias(f"{c}_all") for c in USER_RATIO_COLUMNS]
    )
    profile = user_profile_at_cutoff(tables.shoppers(), cutoff)
    wide = recent.join(all_time, "user_id", "left").join(profile, "user_id", "left")

    def value(c: str) -> Column:
        v = F.col(c).cast("double")
        if c in CUTOFF_PROFILE_COLUMNS and not fill_profile:
            return v.alias(c)
        return F.coalesce(v, F.lit(0.0)).alias(c)

    return wide.select("user_id", *[value(c) for c in user_feature_names(horizons)])


def with_user_label(features: DataFrame, actions: DataFrame, cutoff: dt.datetime, days: int = LABEL_DAYS) -> DataFrame:
    labels = user_labels(actions, cutoff, days)
    return features.join(labels, "user_id", "left").withColumn(
        "label", F.coalesce(F.col("label"), F.lit(0)).cast("int")
    )


def feature_map(wide: DataFrame, keys, names, extra=()) -> DataFrame:
    """Gather named feature columns into one MAP<STRING, DOUBLE> column `features`."""
    names = list(names)
    features = F.map_from_arrays(
        F.array(*[F.lit(n) for n in names]), F.array(*[F.col(n).cast("double") for n in names])
    )
    return wide.select(*keys, features.alias("features"), *extra)


def feature_columns(mapped: DataFrame, keys, names, extra=()) -> DataFrame:
    """Inverse of feature_map: one column per name, in the given order."""
    return mapped.select(*keys, *[F.col("features")[n].alias(n) for n in names], *extra)


def feature_drift(mapped: DataFrame, by: str = "cutoff") -> DataFrame:
    """Per `by` and feature name of the feature map, the mean of its non-null values and the share of nulls."""
    values = mapped.select(by, F.explode("features").alias("feature", "value"))
    return values.groupBy(by, "feature").agg(
        F.avg("value").alias("mean"), (F.count_if(F.col("value").isNull()) / F.count("*")).alias("null_share"))
