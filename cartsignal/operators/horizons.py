"""Recent activity over seven nested look-back horizons, in one aggregate.

Horizon i is [cutoff - i days, cutoff). Instead of one pass and one join per
horizon, every event gets its slot (the smallest horizon holding it). Per shopper,
a single grouped aggregate then sums conditional counts for all horizons at once.
Per pair, the log is first summed by type and slot, and counts, decayed sums for
the ranks and the latest category and brand all come from that smaller table.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartsignal.config import ACTION_TYPES, HORIZONS
from cartsignal.functions.scalar import WEIGHT_TYPE, decay_weight, elapsed_days, lit_ts
from cartsignal.operators.activity import has_dims, time_slice


_EPOCH = dt.datetime(1970, 1, 1)
_SHIFT = 2**31
_TEN10 = 10**10
_TEN20 = 10**20

# Exact sums of decay weights; ranks split them into whole part and fraction without loss.
SUM_TYPE = "decimal(28,15)"


def _dec(value: int) -> Column:
    return F.lit(Decimal(value)).cast("decimal(38,0)")


def latest_key() -> Column:
    """(time, cate, brand) as one decimal(38,0) that orders like the triple.

    Microseconds since 1970 fill the high digits and the two shifted ints ten
    digits each. A max over a number keeps the aggregate hash-based; a max over
    a struct would force a sort of every row.
    """
    micros = F.timestamp_diff("MICROSECOND", lit_ts(_EPOCH), F.col("time")).cast("decimal(38,0)")
    cate = (F.col("cate").cast("long") + F.lit(_SHIFT)).cast("decimal(38,0)")
    brand = (F.col("brand").cast("long") + F.lit(_SHIFT)).cast("decimal(38,0)")
    return (micros * _dec(_TEN20) + cate * _dec(_TEN10) + brand).cast("decimal(38,0)")


def decode_latest(key: Column) -> Column:
    """The (cate, brand) struct of a latest_key; null stays null."""
    ten10 = _dec(_TEN10)
    brand = F.pmod(key, ten10)
    cate = F.pmod(F.floor(key / ten10), ten10)
    return F.when(key.isNotNull(), F.struct(
        (cate.cast("long") - F.lit(_SHIFT)).cast("int").alias("cate"),
        (brand.cast("long") - F.lit(_SHIFT)).cast("int").alias("brand"),
    ))


def latest_since(key: Column, start: dt.datetime) -> Column:
    """Whether the row of a latest_key is not older than `start`; null for null."""
    return key >= _dec((start - _EPOCH) // dt.timedelta(microseconds=1) * _TEN20)


def horizon_count_columns(horizons=HORIZONS) -> list[str]:
    return [f"action_{i}d_{k}" for i in horizons for k in ACTION_TYPES]


def _per_horizon(template: str, horizons) -> list[Column]:
    """action_{i}d_{k} by a SQL expression of i and k. Text, since building hundreds of
    columns call by call takes seconds."""
    return [F.expr(f"{template.format(i=i, k=k)} AS action_{i}d_{k}") for i in horizons for k in ACTION_TYPES]


def horizon_slot(time_col: Column, cutoff: dt.datetime, horizons=HORIZONS) -> Column:
    """Smallest horizon containing the event: an event at exactly cutoff - i days is in i."""
    expr = None
    for i in sorted(horizons):
        cond = time_col >= lit_ts(cutoff - dt.timedelta(days=i))
        expr = F.when(cond, F.lit(i)) if expr is None else expr.when(cond, F.lit(i))
    return expr


def _slotted(actions: DataFrame, cutoff: dt.datetime, horizons, keys, with_weights: bool):
    longest = max(horizons)
    rows = time_slice(actions, cutoff - dt.timedelta(days=longest), cutoff)
    cols = [*keys, "type", horizon_slot(F.col("time"), cutoff, horizons).alias("_slot")]
    if with_weights:
        cols += [
            has_dims().alias("_dims"),
            decay_weight(elapsed_days(F.col("time"), cutoff)).alias("_w"),
            F.when(has_dims(), latest_key()).alias("_latest_key"),
        ]
    return rows.select(*cols)


def horizon_counts(actions: DataFrame, keys, cutoff: dt.datetime, horizons=HORIZONS) -> DataFrame:
    """Per key with a row in the longest horizon, action_{i}d_{k} for every horizon and type."""
    rows = _slotted(actions, cutoff, horizons, keys, with_weights=False)
    return rows.groupBy(*keys).agg(*_per_horizon("count_if(_slot <= {i} AND type = {k})", horizons))


def pair_slots(actions: DataFrame, cutoff: dt.datetime, horizons=HORIZONS) -> DataFrame:
    """The longest horizon's rows, summed per pair, type and first horizon that holds them (_slot).

    Columns: user_id, sku_id, type, _slot; _events, the number of rows; _known, of those with
    known category and brand; _w, their exact decayed sum; _latest_key, the latest of them.
    Counts, sums and ranks of all horizons follow from this one read of the log.
    """
    rows = _slotted(actions, cutoff, horizons, ["user_id", "sku_id"], with_weights=True)
    return rows.groupBy("user_id", "sku_id", "type", "_slot").agg(
        F.count(F.lit(1)).alias("_events"),
        F.count_if("_dims").alias("_known"),
        F.sum(F.when(F.col("_dims"), F.col("_w")).otherwise(F.lit(0).cast(WEIGHT_TYPE))).cast(SUM_TYPE).alias("_w"),
        F.max("_latest_key").alias("_latest_key"),
    )


def pair_recent_activity(slots: DataFrame, horizons=HORIZONS) -> DataFrame:
    """One row per pair of pair_slots.

    Columns: user_id, sku_id; action_{i}d_{k} over all rows; weight_1..weight_6, the decayed
    sums over the longest horizon's rows with known category and brand, as doubles; and
    _latest, the struct (cate, brand) of the latest such row, the largest cate and then
    brand winning ties on time.
    """
    zero = F.lit(0).cast(SUM_TYPE)
    slots = slots.repartition("user_id", "sku_id")      # narrower than partial sums of all horizons
    counts = _per_horizon("sum(if(_slot <= {i} AND type = {k}, _events, 0))", horizons)
    weights = [
        F.sum(F.when(F.col("type") == F.lit(k), F.col("_w")).otherwise(zero)).cast("double").alias(f"weight_{k}")
        for k in ACTION_TYPES
    ]
    return slots.groupBy("user_id", "sku_id").agg(
        *counts, *weights, F.max("_latest_key").alias("_latest_key"),
    ).withColumn("_latest", decode_latest(F.col("_latest_key"))).drop("_latest_key")


def pair_type_sums(slots: DataFrame, horizons=HORIZONS) -> DataFrame:
    """Per pair of pair_slots with known category and brand, and per seen type: its decayed sums.

    Columns: user_id, sku_id, type; w_{i}, the exact decimal sum over horizon i; and
    _first, the shortest horizon that holds such a row.
    """
    # Spread by pair before they are summed: these rows are narrower than partial sums of all horizons.
    rows = slots.where("_known > 0").select("user_id", "sku_id", "type", "_slot", "_w").repartition("user_id", "sku_id")
    return rows.groupBy("user_id", "sku_id", "type").agg(
        *[F.sum(F.when(F.col("_slot") <= i, F.col("_w")).otherwise(F.lit(0).cast(SUM_TYPE))).cast(SUM_TYPE).alias(f"w_{i}")
          for i in horizons],
        F.min("_slot").alias("_first"))


def user_recent_activity(actions: DataFrame, cutoff: dt.datetime, horizons=HORIZONS) -> DataFrame:
    """One row per user with a row in the longest horizon, in one aggregate.

    Columns: user_id; action_{i}d_{k} for every horizon and type; inter_num,
    the number of rows in the longest horizon; weight_1..weight_6, the decayed
    sums over those rows (all categories, unknown ones included), as doubles.
    """
    rows = _slotted(actions, cutoff, horizons, ["user_id"], with_weights=True)
    zero = F.lit(0).cast(WEIGHT_TYPE)
    agg = rows.groupBy("user_id").agg(
        *_per_horizon("count_if(_slot <= {i} AND type = {k})", horizons),
        F.count(F.lit(1)).alias("inter_num"),
        *[
            F.sum(F.when(F.col("type") == F.lit(k), F.col("_w")).otherwise(zero)).alias(f"_weight_{k}")
            for k in ACTION_TYPES
        ],
    )
    return agg.select(
        "*", *[F.col(f"_weight_{k}").cast("double").alias(f"weight_{k}") for k in ACTION_TYPES]
    ).drop(*[f"_weight_{k}" for k in ACTION_TYPES])
