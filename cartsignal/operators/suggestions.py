"""Products a shopper has not touched yet, from what shoppers put in their carts together."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartsignal.config import ADD_CART, LOOKBACK_DAYS, TARGET_CATE
from cartsignal.functions.scalar import lit_ts
from cartsignal.operators.activity import lookback
from cartsignal.session import materialize

# Likeness is rounded to 15 decimals, so sums are exact and do not depend on partitioning.
LIKENESS_TYPE = "decimal(28,15)"
BLOCK = 50      # places of a ranked list that are joined together


def product_likeness(carts: DataFrame, wanted: DataFrame) -> DataFrame:
    """For each product in `wanted`, the products added by the same shoppers, and the cosine of their shoppers.

    `carts` has distinct pairs (user_id, sku_id), `wanted` distinct sku_id.
    """
    shoppers = carts.groupBy("sku_id").agg(F.count(F.lit(1)).alias("shoppers"))
    left = carts.join(wanted, "sku_id", "left_semi").withColumnRenamed("sku_id", "basket_sku")
    both = left.join(carts, "user_id").where(F.col("basket_sku") != F.col("sku_id"))
    both = both.groupBy("basket_sku", "sku_id").agg(F.count(F.lit(1)).alias("both"))
    both = both.join(shoppers, "sku_id").join(
        shoppers.select(F.col("sku_id").alias("basket_sku"), F.col("shoppers").alias("basket_shoppers")), "basket_sku")
    likeness = F.col("both") / F.sqrt((F.col("shoppers") * F.col("basket_shoppers")).cast("double"))
    return both.select("basket_sku", "sku_id", likeness.cast(LIKENESS_TYPE).alias("likeness"))


def best_scores(baskets: DataFrame, likeness: DataFrame, needed: DataFrame) -> DataFrame:
    """Summed likeness of products to the shoppers' baskets: at least each shopper's `needed` best ones.

    A product that is like only one basket product scores that likeness, so of each basket's longest
    list of like products only the best can count. The other lists, mostly short, are read whole.
    Scores are rounded to 6 decimals; ties go to the smaller sku_id. `needed` has user_id and needed.
    """
    score = lambda summed: F.round(summed, 6).cast("double").alias("score")
    block = lambda place: F.floor(place / F.lit(BLOCK)).alias("block")
    sizes = likeness.groupBy("basket_sku").agg(F.count(F.lit(1)).alias("size"))
    longest = Window.partitionBy("user_id").orderBy(F.desc("size"), "basket_sku")
    baskets = materialize(baskets.join(sizes, "basket_sku").select(
        "user_id", "basket_sku", F.first("basket_sku").over(longest).alias("longest")))
    rest = baskets.where("basket_sku != longest").join(likeness, "basket_sku")
    rest = rest.groupBy("user_id", "longest", "sku_id").agg(F.sum("likeness").alias("summed"))
    rest = rest.join(likeness.withColumnRenamed("basket_sku", "longest"), ["longest", "sku_id"], "left")
    rest = rest.select("user_id", "sku_id", score(F.col("summed") + F.coalesce("likeness", F.lit(0))))
    # Lists are joined in blocks of places, so the places that nobody needs are not read for every shopper.
    order = Window.partitionBy("basket_sku").orderBy(F.desc("score"), "sku_id")
    ranked = likeness.select("basket_sku", "sku_id", score(F.col("likeness"))).withColumn("place", F.row_number().over(order) - 1)
    top = baskets.where("basket_sku = longest").join(needed, "user_id").join(sizes, "basket_sku")
    top = top.withColumn("needed", F.least("needed", "size")).select(
        "user_id", "basket_sku", "needed", F.explode(F.sequence(F.lit(0).cast("long"), block(F.col("needed") - 1))).alias("block"))
    top = top.join(ranked.select("*", block(F.col("place"))), ["basket_sku", "block"]).where("place < needed")
    # A product in several lists is in `rest` with its whole score, which is not below that of one list.
    return rest.unionByName(top.select("user_id", "sku_id", "score")).groupBy("user_id", "sku_id").agg(F.max("score").alias("score"))


def suggest_new_products(actions: DataFrame, cutoff: dt.datetime, most: int = 10, days: int = LOOKBACK_DAYS,
                         cate: int = TARGET_CATE) -> DataFrame:
    """Up to `most` products of a category for each shopper who added one of it in the `days` before the cutoff.

    A product scores the sum of its likeness to the shopper's recently added products. Products
    that the shopper has touched before the cutoff, in any way, are left out. Ties go to the smaller sku_id.
    Repeated rows change nothing.
    """
    before = actions.where(F.col("time") < lit_ts(cutoff))
    start, _ = lookback(cutoff, days)
    added = (F.col("type") == ADD_CART) & (F.col("cate") == cate)
    pairs = materialize(before.groupBy("user_id", "sku_id").agg(F.max(F.when(added, F.col("time"))).alias("added")))
    carts = pairs.where(F.col("added").isNotNull()).select("user_id", "sku_id")
    baskets = pairs.where(F.col("added") >= lit_ts(start)).select("user_id", F.col("sku_id").alias("basket_sku"))
    likeness = materialize(product_likeness(carts, baskets.select(F.col("basket_sku").alias("sku_id")).distinct()))
    # Touched products drop out of the best, so as many more are needed.
    needed = pairs.groupBy("user_id").agg((F.count(F.lit(1)) + F.lit(most)).alias("needed"))
    scores = best_scores(baskets, likeness, needed)
    new = scores.where(F.col("score") > 0).join(pairs, ["user_id", "sku_id"], "left_anti")
    best = Window.partitionBy("user_id").orderBy(F.desc("score"), "sku_id")
    return new.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= most)
