"""Purchase labels for the windows after a cutoff."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartsignal.config import LABEL_DAYS, PURCHASE
from cartsignal.operators.activity import time_slice


def purchases(actions: DataFrame, start: dt.datetime, days: int = LABEL_DAYS) -> DataFrame:
    rows = time_slice(actions, start, start + dt.timedelta(days=days))
    return rows.where(F.col("type") == F.lit(PURCHASE))


def pair_labels(actions: DataFrame, start: dt.datetime, days: int = LABEL_DAYS) -> DataFrame:
    """Distinct pairs bought in [start, start + days), any category, with label 1."""
    bought = purchases(actions, start, days).select("user_id", "sku_id").distinct()
    return bought.select("user_id", "sku_id", F.lit(1).alias("label"))


def user_labels(actions: DataFrame, start: dt.datetime, days: int = LABEL_DAYS) -> DataFrame:
    """Distinct users who bought anything in [start, start + days), with label 1."""
    bought = purchases(actions, start, days).select("user_id").distinct()
    return bought.select("user_id", F.lit(1).alias("label"))


def rolling_pair_labels(actions: DataFrame, cutoffs, days: int = LABEL_DAYS) -> DataFrame:
    """pair_labels for several midnight cutoffs in one pass over the purchases.

    A purchase on day d lies in the window of every cutoff c with d - days < c <= d,
    so each distinct (pair, day) fans out to at most `days` cutoffs.
    """
    dates = sorted({c.date() if isinstance(c, dt.datetime) else c for c in cutoffs})
    first = dt.datetime.combine(dates[0], dt.time())
    last = dt.datetime.combine(dates[-1], dt.time())
    rows = time_slice(actions, first, last + dt.timedelta(days=days))
    bought_days = (
        rows.where(F.col("type") == F.lit(PURCHASE))
        .select("user_id", "sku_id", F.to_date("time").alias("_day"))
        .distinct()
    )
    fanned = bought_days.select(
        "user_id",
        "sku_id",
        F.explode(F.sequence(F.date_sub("_day", days - 1), F.col("_day"))).alias("cutoff"),
    ).where(F.col("cutoff").isin(dates))
    return (
        fanned.select("cutoff", "user_id", "sku_id").distinct()
        .select("cutoff", "user_id", "sku_id", F.lit(1).alias("label"))
    )
