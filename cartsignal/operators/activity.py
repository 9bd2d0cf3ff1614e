"""Activity aggregates over windows of the action log.

Each operator filters a half-open time window (pushed into the Parquet scan),
then runs one grouped aggregate with conditional counts or sums, which Spark
executes as a map-side partial aggregate, one shuffle on the key, and a final
aggregate. Key columns are arguments, so one function serves the pair, user
and product grains.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartsignal.config import ACTION_TYPES, ADD_CART, LOOKBACK_DAYS, PURCHASE
from cartsignal.functions.scalar import (
    WEIGHT_TYPE,
    decay_weight,
    elapsed_days,
    in_window,
    safe_ratio,
    smoothed_log_ratio,
    trend_score,
)

PAIR_KEYS = ("user_id", "sku_id")
DECAY_KEYS = ("user_id", "sku_id", "cate", "brand")

# Conversion ratios in output order: (name suffix, form, numerator type, denominator type).
# Form r is the raw ratio, g the smoothed log ratio.
USER_RATIOS = (
    ("action_1_ratio", "r", 4, 1),
    ("action_2_ratio", "r", 4, 2),
    ("action_3_2_ratio", "r", 3, 2),
    ("action_5_ratio", "r", 4, 5),
    ("action_6_ratio", "r", 4, 6),
    ("buy_browse_ratio", "g", 4, 1),
    ("buy_addcart_ratio", "g", 4, 2),
    ("buy_follow_ratio", "g", 4, 5),
    ("buy_click_ratio", "g", 4, 6),
    ("delcart_addcart_ratio", "g", 3, 2),
)
# The product variant differs in its third raw ratio: purchases over removals from cart.
PRODUCT_RATIOS = (
    ("action_1_ratio", "r", 4, 1),
    ("action_2_ratio", "r", 4, 2),
    ("action_3_ratio", "r", 4, 3),
    ("action_5_ratio", "r", 4, 5),
    ("action_6_ratio", "r", 4, 6),
    ("buy_browse_ratio", "g", 4, 1),
    ("buy_addcart_ratio", "g", 4, 2),
    ("buy_follow_ratio", "g", 4, 5),
    ("buy_click_ratio", "g", 4, 6),
    ("delcart_addcart_ratio", "g", 3, 2),
)

USER_RATIO_COLUMNS = tuple(f"user_{name}" for name, *_ in USER_RATIOS)
PRODUCT_RATIO_COLUMNS = tuple(f"product_{name}" for name, *_ in PRODUCT_RATIOS)
COUNT_COLUMNS = tuple(f"action_{k}" for k in ACTION_TYPES)
WEIGHT_COLUMNS = tuple(f"weight_{k}" for k in ACTION_TYPES)


def lookback(cutoff: dt.datetime, days: int = LOOKBACK_DAYS) -> tuple[dt.datetime, dt.datetime]:
    """The window [cutoff - days, cutoff)."""
    return cutoff - dt.timedelta(days=days), cutoff


def time_slice(actions: DataFrame, start: dt.datetime, end: dt.datetime) -> DataFrame:
    """Rows with start <= time < end, repeats kept.

    On a log partitioned by event `day`, the same window is also stated on the
    day column, which prunes whole day folders before any file is opened.
    """
    rows = actions.where(in_window(F.col("time"), start, end))
    if "day" in actions.columns:
        last = (end - dt.timedelta(microseconds=1)).date()
        rows = rows.where(F.col("day").between(F.lit(start.date()), F.lit(last)))
    return rows


def has_dims() -> Column:
    return F.col("cate").isNotNull() & F.col("brand").isNotNull()


def type_count_aggs(prefix: str = "action_") -> list[Column]:
    return [F.count_if(F.col("type") == F.lit(k)).alias(f"{prefix}{k}") for k in ACTION_TYPES]


def action_counts(actions: DataFrame, keys, start: dt.datetime, end: dt.datetime) -> DataFrame:
    """Per key, the number of window rows of each action type, repeats counted."""
    return time_slice(actions, start, end).groupBy(*keys).agg(*type_count_aggs())


def decayed_sums(
    actions: DataFrame,
    keys,
    cutoff: dt.datetime,
    days: int = LOOKBACK_DAYS,
    complete_dims: bool = False,
) -> DataFrame:
    """Per key, exact decimal sums of exp(-age) weights of each type's window rows.

    With complete_dims, rows with a null cate or brand are ignored.
    """
    rows = time_slice(actions, *lookback(cutoff, days))
    if complete_dims:
        rows = rows.where(has_dims())
    weighted = rows.select(*keys, "type", decay_weight(elapsed_days(F.col("time"), cutoff)).alias("_w"))
    zero = F.lit(0).cast(WEIGHT_TYPE)
    return weighted.groupBy(*keys).agg(*[
        F.sum(F.when(F.col("type") == F.lit(k), F.col("_w")).otherwise(zero)).alias(f"weight_{k}")
        for k in ACTION_TYPES
    ])


def decayed_actions(
    actions: DataFrame,
    keys,
    cutoff: dt.datetime,
    days: int = LOOKBACK_DAYS,
    complete_dims: bool = False,
) -> DataFrame:
    """decayed_sums with the sums as doubles."""
    sums = decayed_sums(actions, keys, cutoff, days, complete_dims)
    return sums.select(*keys, *[F.col(c).cast("double").alias(c) for c in WEIGHT_COLUMNS])


def ratio_columns(counts: dict, spec, prefix: str, suffix: str = "") -> list[Column]:
    """Raw and smoothed log conversion ratios from a {type: count column} map."""
    out = []
    for name, form, num, den in spec:
        fn = safe_ratio if form == "r" else smoothed_log_ratio
        out.append(fn(counts[num], counts[den]).alias(f"{prefix}{name}{suffix}"))
    return out


def conversion_ratios(
    actions: DataFrame, key: str, start: dt.datetime, end: dt.datetime, kind: str = "user"
) -> DataFrame:
    """Per user or per product, five raw and five log ratios between action counts."""
    spec = USER_RATIOS if kind == "user" else PRODUCT_RATIOS
    counts = action_counts(actions, [key], start, end)
    cols = {k: F.col(f"action_{k}") for k in ACTION_TYPES}
    return counts.select(key, *ratio_columns(cols, spec, f"{kind}_"))


def daily_type_counts(actions: DataFrame, keys, start: dt.datetime, end: dt.datetime) -> DataFrame:
    """Per key and event day, the count of each action type: the reusable base of
    every history window that starts and ends at midnight."""
    rows = time_slice(actions, start, end)
    return rows.groupBy(*keys, F.to_date("time").alias("day")).agg(*type_count_aggs())


def summed_counts(counts: DataFrame, keys) -> DataFrame:
    """Type counts summed over coarser keys."""
    return counts.groupBy(*keys).agg(*[F.sum(c).alias(c) for c in COUNT_COLUMNS])


def ratios_from_counts(counts: DataFrame, key: str, kind: str = "user") -> DataFrame:
    """conversion_ratios of rows that hold type counts, summed per key."""
    spec = USER_RATIOS if kind == "user" else PRODUCT_RATIOS
    cols = {k: F.col(f"action_{k}") for k in ACTION_TYPES}
    return summed_counts(counts, [key]).select(key, *ratio_columns(cols, spec, f"{kind}_"))


def product_popularity(actions: DataFrame, start: dt.datetime, end: dt.datetime) -> DataFrame:
    """Per product, its event count cnt and the weighted trend of its action counts."""
    agg = time_slice(actions, start, end).groupBy("sku_id").agg(
        F.count(F.lit(1)).alias("cnt"), *type_count_aggs("_n")
    )
    counts = {k: F.col(f"_n{k}") for k in ACTION_TYPES}
    return agg.select("sku_id", "cnt", trend_score(counts).alias("trend"))


def interaction_count(actions: DataFrame, start: dt.datetime, end: dt.datetime) -> DataFrame:
    """Per user, the number of window events of any type (events, not products)."""
    return time_slice(actions, start, end).groupBy("user_id").agg(
        F.count(F.lit(1)).alias("inter_num")
    )


def approx_distinct(
    actions: DataFrame,
    key: str,
    counted: str,
    alias: str,
    start: dt.datetime,
    end: dt.datetime,
    sketch_bits: int = 14,
) -> DataFrame:
    """Per key, a HyperLogLog estimate of the distinct values of another column.

    The sketch counts small sets almost exactly and keeps 2**sketch_bits registers for
    large ones. Sketches merge map-side, so a hot key costs one sketch per task, not its rows.
    """
    return time_slice(actions, start, end).groupBy(key).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg(counted, F.lit(sketch_bits))).cast("long").alias(alias)
    )


def daily_active(actions: DataFrame) -> DataFrame:
    """Per event day with rows, the exact numbers of distinct shoppers and products.

    Spark first keeps one row per day and shopper, and per day and product, and counts those
    in a second shuffle, so a busy day is spread over many tasks.
    """
    return actions.groupBy(F.to_date("time").alias("day")).agg(
        F.count_distinct("user_id").alias("shoppers"), F.count_distinct("sku_id").alias("products"))


def conversion_lag(actions: DataFrame) -> DataFrame:
    """Per bought pair, the whole days from its first add to cart to its first purchase at or after it.

    lag_days is null without an add to cart, or without a purchase at or after the first one.
    Only adds and purchases are shuffled, once, by pair.
    """
    rows = actions.where(F.col("type").isin(ADD_CART, PURCHASE)).select(*PAIR_KEYS, "type", "time")
    added = F.min(F.when(F.col("type") == ADD_CART, F.col("time"))).over(Window.partitionBy(*PAIR_KEYS))
    rows = rows.withColumn("_added", added).where(F.col("type") == PURCHASE)
    pairs = rows.groupBy(*PAIR_KEYS).agg(
        F.min("_added").alias("_added"), F.min(F.when(F.col("time") >= F.col("_added"), F.col("time"))).alias("_bought"))
    return pairs.select(*PAIR_KEYS, F.timestamp_diff("DAY", F.col("_added"), F.col("_bought")).cast("long").alias("lag_days"))


def dedupe(actions: DataFrame) -> DataFrame:
    """One row per distinct combination of all columns; nulls match nulls."""
    return actions.dropDuplicates()


def rolling_popularity(actions: DataFrame, first_cutoff: dt.datetime, last_cutoff: dt.datetime,
                       days: int = LOOKBACK_DAYS) -> DataFrame:
    """product_popularity for every daily cutoff from first_cutoff to last_cutoff.

    Rows are first reduced to per-product daily counts; each daily row then
    feeds the `days` cutoffs whose window holds that day (d + 1 .. d + days),
    so the fan-out applies to the small daily table, not to the log.
    """
    rows = time_slice(actions, first_cutoff - dt.timedelta(days=days), last_cutoff)
    daily = rows.groupBy("sku_id", F.to_date("time").alias("_day")).agg(
        F.count(F.lit(1)).alias("_cnt"), *type_count_aggs("_n")
    )
    fanned = daily.select(
        "*", F.explode(F.sequence(F.date_add("_day", 1), F.date_add("_day", days))).alias("cutoff")
    ).where(F.col("cutoff").between(F.lit(first_cutoff.date()), F.lit(last_cutoff.date())))
    summed = fanned.groupBy("cutoff", "sku_id").agg(
        F.sum("_cnt").alias("cnt"), *[F.sum(f"_n{k}").alias(f"_n{k}") for k in ACTION_TYPES]
    )
    counts = {k: F.col(f"_n{k}") for k in ACTION_TYPES}
    return summed.select("cutoff", "sku_id", F.col("cnt").cast("long").alias("cnt"), trend_score(counts).alias("trend"))
