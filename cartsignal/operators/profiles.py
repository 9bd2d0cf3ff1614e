"""Shopper, product and review profiles with fixed one-hot vocabularies.

The one-hot column sets are fixed, so training and scoring tables line up by
name at every cutoff whatever values the data holds.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartsignal.functions.scalar import age_band_code, one_hot, one_hot_name, tenure_bucket

AGE_CODES = (-1, 0, 1, 2, 3, 4, 5, 6)
SEX_CODES = (0, 1, 2)
LEVEL_CODES = (1, 2, 3, 4, 5)
REG_TIME_CODES = (0, 1, 2, 3, 4, 5)
A1_CODES = (-1, 1, 2, 3)
A2_CODES = (-1, 1, 2)
A3_CODES = (-1, 1, 2)
COMMENT_NUM_CODES = (0, 1, 2, 3, 4)

USER_PROFILE_COLUMNS = tuple(
    [one_hot_name("age", v) for v in AGE_CODES]
    + [one_hot_name("sex", v) for v in SEX_CODES]
    + [one_hot_name("user_lv_cd", v) for v in LEVEL_CODES]
)
REG_TIME_COLUMNS = tuple(one_hot_name("reg_time", v) for v in REG_TIME_CODES)
CUTOFF_PROFILE_COLUMNS = USER_PROFILE_COLUMNS + REG_TIME_COLUMNS
PRODUCT_ONE_HOT_COLUMNS = tuple(
    [one_hot_name("a1", v) for v in A1_CODES]
    + [one_hot_name("a2", v) for v in A2_CODES]
    + [one_hot_name("a3", v) for v in A3_CODES]
)
COMMENT_VALUE_COLUMNS = ("comment_num", "has_bad_comment", "bad_comment_rate")
COMMENT_PROFILE_COLUMNS = ("has_bad_comment", "bad_comment_rate") + tuple(
    one_hot_name("comment_num", v) for v in COMMENT_NUM_CODES
)


def age_codes(shoppers: DataFrame) -> DataFrame:
    return shoppers.select("user_id", age_band_code(F.col("age")).alias("age_code"))


def _profile_columns():
    return [
        *one_hot(age_band_code(F.col("age")), "age", AGE_CODES),
        *one_hot(F.col("sex"), "sex", SEX_CODES),
        *one_hot(F.col("user_lv_cd"), "user_lv_cd", LEVEL_CODES),
    ]


def user_profile(shoppers: DataFrame) -> DataFrame:
    """user_id with one-hot age code, sex and membership level."""
    return shoppers.select("user_id", *_profile_columns())


def tenure(shoppers: DataFrame, cutoff: dt.datetime) -> DataFrame:
    """Shoppers registered on or before the cutoff date, with days registered and bucket."""
    day = F.lit(cutoff.date() if isinstance(cutoff, dt.datetime) else cutoff)
    days = F.datediff(day, F.col("user_reg_tm"))
    return shoppers.where(F.col("user_reg_tm") <= day).select(
        "user_id", days.cast("int").alias("reg_days"), tenure_bucket(days).alias("reg_time")
    )


def user_profile_at_cutoff(shoppers: DataFrame, cutoff: dt.datetime) -> DataFrame:
    """user_profile of shoppers registered by the cutoff, plus one-hot tenure bucket."""
    day = F.lit(cutoff.date() if isinstance(cutoff, dt.datetime) else cutoff)
    bucket = tenure_bucket(F.datediff(day, F.col("user_reg_tm")))
    return shoppers.where(F.col("user_reg_tm") <= day).select(
        "user_id", *_profile_columns(), *one_hot(bucket, "reg_time", REG_TIME_CODES)
    )


def product_profile(skus: DataFrame) -> DataFrame:
    """sku_id, cate and brand as stored, and one-hot attribute codes."""
    return skus.select(
        "sku_id",
        "cate",
        "brand",
        *one_hot(F.col("a1"), "a1", A1_CODES),
        *one_hot(F.col("a2"), "a2", A2_CODES),
        *one_hot(F.col("a3"), "a3", A3_CODES),
    )


def comment_last_values(comments: DataFrame) -> DataFrame:
    """Per product, each column's value at its latest non-null snapshot date.

    Rows sharing that date resolve to the largest value; file order plays no part.
    """
    picks = [
        F.max(F.when(F.col(c).isNotNull(), F.struct(F.col("dt"), F.col(c).alias("v")))).alias(c)
        for c in COMMENT_VALUE_COLUMNS
    ]
    latest = comments.groupBy("sku_id").agg(*picks)
    return latest.select("sku_id", *[F.col(f"{c}.v").alias(c) for c in COMMENT_VALUE_COLUMNS])


def comment_profile(comments: DataFrame, before: dt.datetime | None = None) -> DataFrame:
    """Latest review state per product, review count band one-hot.

    With `before`, only snapshots dated strictly before it are used.
    """
    if before is not None:
        day = before.date() if isinstance(before, dt.datetime) else before
        comments = comments.where(F.col("dt") < F.lit(day))
    last = comment_last_values(comments)
    return last.select(
        "sku_id",
        "has_bad_comment",
        "bad_comment_rate",
        *one_hot(F.col("comment_num"), "comment_num", COMMENT_NUM_CODES),
    )


def active_user_profiles(active_users: DataFrame, shoppers: DataFrame, cutoff: dt.datetime) -> DataFrame:
    """Every active user with the cutoff profile; users without one keep nulls."""
    profile = user_profile_at_cutoff(shoppers, cutoff)
    return active_users.select("user_id").join(profile, "user_id", "left")
