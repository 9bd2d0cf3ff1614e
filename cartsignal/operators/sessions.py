"""Shopping visits: runs of one shopper's actions without a long pause.

Rows are first summed up by half-hour slot. Within a slot no pause can be longer than the
limit, so a slot never splits, and the search for pauses looks at slots instead of rows:
a crawler account with a third of the log costs as many of them as its days have half hours.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartsignal.config import ADD_CART, PURCHASE
from cartsignal.session import materialize

PAUSE_MINUTES = 30


def shopping_sessions(actions: DataFrame, pause_minutes: int = PAUSE_MINUTES) -> DataFrame:
    """One row per visit: its first and last time, rows, distinct products, adds to cart and purchases.

    A visit ends where the shopper's next row comes more than `pause_minutes` later; a pause of
    exactly that length does not end it. Repeated rows count. Rows without a time are in no visit.
    """
    minute = F.unix_date(F.to_date("time")).cast("long") * 1440 + F.hour("time") * 60 + F.minute("time")
    by_product = materialize(
        actions.where(F.col("time").isNotNull())
        .groupBy("user_id", F.floor(minute / F.lit(pause_minutes)).alias("slot"), "sku_id")
        .agg(
            F.min("time").alias("start"), F.max("time").alias("end"), F.count(F.lit(1)).alias("events"),
            F.count_if(F.col("type") == ADD_CART).alias("cart_adds"), F.count_if(F.col("type") == PURCHASE).alias("purchases"),
        )
    )
    in_order = Window.partitionBy("user_id").orderBy("slot")
    slots = by_product.groupBy("user_id", "slot").agg(F.min("start").alias("start"), F.max("end").alias("end"))
    latest = F.lag("end").over(in_order) + F.lit(dt.timedelta(minutes=pause_minutes))
    opens = F.when(latest.isNull() | (F.col("start") > latest), F.col("start"))
    visits = slots.select("user_id", "slot", opens.alias("opens")).select(
        F.col("user_id").alias("_user"), F.col("slot").alias("_slot"),
        F.last("opens", ignorenulls=True).over(in_order).alias("session_start"))
    same = F.col("user_id").eqNullSafe(F.col("_user")) & (F.col("slot") == F.col("_slot"))
    per_product = by_product.join(visits, same).groupBy("user_id", "session_start", "sku_id").agg(
        F.max("end").alias("end"), *[F.sum(c).alias(c) for c in ("events", "cart_adds", "purchases")])
    return per_product.groupBy("user_id", "session_start").agg(
        F.max("end").alias("session_end"), F.sum("events").alias("events"), F.count("sku_id").alias("products"),
        F.sum("cart_adds").alias("cart_adds"), F.sum("purchases").alias("purchases"))
