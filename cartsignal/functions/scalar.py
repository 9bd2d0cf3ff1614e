"""Scalar column expressions.

Everything here is a built-in Spark expression, so it runs inside whole-stage
code generation; no Python runs per row.
"""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

# Age band labels of the shopper table and their codes; any other text, null included, is -1.
AGE_BAND_CODES = {
    "-1": 0,
    "15岁以下": 1,
    "16-25岁": 2,
    "26-35岁": 3,
    "36-45岁": 4,
    "46-55岁": 5,
    "56岁以上": 6,
}

# Lower bounds, in days, of the registration tenure buckets 0..5.
TENURE_BOUNDS = (0, 10, 30, 60, 120, 360)

# Decay weights exp(-age) are rounded to this many decimals so that sums are exact.
WEIGHT_SCALE = 15
WEIGHT_TYPE = f"decimal(18,{WEIGHT_SCALE})"
# Ages whose rounded weight is not zero; older events weigh nothing.
_NONZERO_AGES = next(a for a in range(100) if round(math.exp(-a), WEIGHT_SCALE) == 0)

MICROS_PER_DAY = 86_400_000_000


def lit_ts(value: dt.datetime) -> Column:
    """A zone-less timestamp literal."""
    return F.lit(value).cast("timestamp_ntz")


def in_window(time_col: Column, start: dt.datetime, end: dt.datetime) -> Column:
    """Half-open window test: start <= time < end."""
    return (time_col >= lit_ts(start)) & (time_col < lit_ts(end))


def age_band_code(age: Column) -> Column:
    """Code of an age band label, matched on the whole text; anything else is -1."""
    expr = None
    for label, code in AGE_BAND_CODES.items():
        expr = (F.when(age == F.lit(label), F.lit(code)) if expr is None
                else expr.when(age == F.lit(label), F.lit(code)))
    return expr.otherwise(F.lit(-1)).cast("int")


def tenure_bucket(days: Column) -> Column:
    """Bucket 0..5 of a registration age in days; negative or null days give -1."""
    expr = F.when(days.isNull() | (days < TENURE_BOUNDS[0]), F.lit(-1))
    for bucket in range(len(TENURE_BOUNDS) - 1, -1, -1):
        expr = expr.when(days >= TENURE_BOUNDS[bucket], F.lit(bucket))
    return expr.otherwise(F.lit(-1)).cast("int")


def one_hot_name(prefix: str, value: int) -> str:
    """Column name of one one-hot value; -1 is written n1."""
    return f"{prefix}_n{-value}" if value < 0 else f"{prefix}_{value}"


def one_hot(code: Column, prefix: str, values) -> list[Column]:
    """One 0/1 column per listed value; null or unlisted codes set none of them."""
    return [
        F.coalesce((code == F.lit(v)).cast("int"), F.lit(0)).alias(one_hot_name(prefix, v))
        for v in values
    ]


def elapsed_days(time_col: Column, cutoff: dt.datetime) -> Column:
    """Whole 24-hour periods from time to the cutoff (an event 1 second before is age 0)."""
    micros = F.timestamp_diff("MICROSECOND", time_col, lit_ts(cutoff))
    return F.floor(micros / F.lit(MICROS_PER_DAY)).cast("int")


def decay_weight(age: Column) -> Column:
    """exp(-age) rounded to 15 decimals, as an exact decimal; zero beyond the table."""
    table = F.array(*[
        F.lit(Decimal(repr(round(math.exp(-a), WEIGHT_SCALE)))).cast(WEIGHT_TYPE)
        for a in range(_NONZERO_AGES)
    ])
    inside = (age >= 0) & (age < _NONZERO_AGES)
    return F.when(inside, F.element_at(table, age + 1)).otherwise(
        F.lit(Decimal(0)).cast(WEIGHT_TYPE)
    )


def safe_ratio(a: Column, b: Column) -> Column:
    """a/b; 1 when only b is 0; 0 when both are. Not capped."""
    return (
        F.when(b != 0, a.cast("double") / b.cast("double"))
        .when(a > 0, F.lit(1.0))
        .otherwise(F.lit(0.0))
    )


def smoothed_log_ratio(a: Column, b: Column) -> Column:
    """ln(1+a) - ln(1+b), rounded half away from zero to two decimals."""
    return F.round(F.log1p(a.cast("double")) - F.log1p(b.cast("double")), 2) + F.lit(0.0)


def trend_score(counts: dict) -> Column:
    """0.1*n1 + 0.6*n2 + n4 + 0.3*n5 + 0.1*n6, from integer tenths so it is exactly rounded."""
    tenths = (
        counts[1] + counts[2] * 6 + counts[4] * 10 + counts[5] * 3 + counts[6]
    )
    return tenths.cast("double") / F.lit(10.0)


def intent_score(weights: dict) -> Column:
    """The trend weights applied to decayed sums, exactly, rounded to six decimals."""
    tenths = weights[1] + weights[2] * 6 + weights[4] * 10 + weights[5] * 3 + weights[6]
    return F.round(tenths / F.lit(Decimal(10)), 6)


def key_hash(*parts: Column) -> Column:
    """Integer value of the first eight hex digits of md5 of the parts joined by ':'."""
    text = F.concat_ws(":", *[p.cast("string") for p in parts])
    return F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("long")
