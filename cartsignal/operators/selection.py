"""Top-k selection, best product per user, holdout marks and half-samples.

Global top-k uses orderBy + limit, which Spark plans as a per-partition top-k
followed by one bounded merge, so no task sees more than k rows per input
partition. Per-user work after the cut runs on at most k rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartsignal.config import HALF_SAMPLE_TRIALS, HOLDOUT_PERCENT
from cartsignal.functions.scalar import key_hash

# Bits of the 32-bit key hash below the histogram bucket used for exact half-samples.
_SAMPLE_BUCKET_SHIFT = 16


def top_k(scores: DataFrame, k: int, score_col: str = "score", tie_cols=("user_id", "sku_id")) -> DataFrame:
    """The k rows with the highest score; ties at the cut go to the smaller tie columns."""
    order = [F.col(score_col).desc(), *[F.col(c).asc() for c in tie_cols]]
    return scores.orderBy(*order).limit(k)


def best_per_user(rows: DataFrame, score_col: str = "score") -> DataFrame:
    """Rows holding their user's highest score; ties all stay."""
    best = F.max(score_col).over(Window.partitionBy("user_id"))
    return rows.withColumn("_best", best).where(F.col(score_col) == F.col("_best")).drop("_best")


def best_product_per_user(scores: DataFrame, k: int, score_col: str = "score") -> DataFrame:
    """Distinct (user_id, sku_id) of each user's best rows among the global top k."""
    kept = best_per_user(top_k(scores, k, score_col), score_col)
    return kept.select("user_id", "sku_id").distinct()


def max_score_per_user(scores: DataFrame, score_col: str = "score") -> DataFrame:
    return scores.groupBy("user_id").agg(F.max(score_col).alias("max_score"))


def holdout_flag(seed: int = 0, percent: int = HOLDOUT_PERCENT, keys=("user_id", "sku_id")):
    """True for about `percent` percent of keys, from the md5 hash of 'key:...:seed'."""
    h = key_hash(*[F.col(c) for c in keys], F.lit(seed))
    return (F.pmod(h, F.lit(100)) < F.lit(percent))


def mark_holdout(rows: DataFrame, seed: int = 0, percent: int = HOLDOUT_PERCENT, keys=("user_id", "sku_id")) -> DataFrame:
    return rows.select(*keys, holdout_flag(seed, percent, keys).alias("is_holdout"))


def repeated_half_sample(labels: DataFrame, trials: int = HALF_SAMPLE_TRIALS) -> DataFrame:
    """For each trial t, the ceil(n/2) rows with the smallest hash of 'user_id:sku_id:t'.

    Exact and distributed: a histogram of the hash's top bits per trial (at most
    65,536 buckets, whatever n is) gives each bucket's offset; rows are then
    numbered only within their own bucket.
    """
    drawn = labels.select(
        "user_id", "sku_id", F.explode(F.sequence(F.lit(0), F.lit(trials - 1))).alias("trial")
    ).withColumn("_h", key_hash(F.col("user_id"), F.col("sku_id"), F.col("trial")))
    drawn = drawn.withColumn("_bucket", F.shiftright(F.col("_h"), _SAMPLE_BUCKET_SHIFT))
    hist = drawn.groupBy("trial", "_bucket").agg(F.count(F.lit(1)).alias("_size"))
    by_trial = Window.partitionBy("trial")
    before = by_trial.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = hist.select(
        "trial",
        "_bucket",
        F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_offset"),
        F.ceil(F.sum("_size").over(by_trial) / F.lit(2)).alias("_need"),
    )
    in_bucket = Window.partitionBy("trial", "_bucket").orderBy("_h", "user_id", "sku_id")
    numbered = drawn.join(F.broadcast(offsets), ["trial", "_bucket"]).withColumn(
        "_pos", F.col("_offset") + F.row_number().over(in_bucket)
    )
    return numbered.where(F.col("_pos") <= F.col("_need")).select(
        F.col("trial").cast("int").alias("trial"), "user_id", "sku_id"
    )
