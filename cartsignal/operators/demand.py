"""Demand forecasts: how many shoppers will buy each catalogue product in the coming days.

The time before a cutoff is cut into windows as long as the forecast, counted back from
the cutoff. A linear model learns how the buyers of one window follow from the buyers and
the carts of the windows before it, over all products, and is then applied to the latest windows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartsignal.config import ADD_CART, LABEL_DAYS, PURCHASE
from cartsignal.session import materialize

TARGETS = 4     # past windows the model learns to tell
LAGS = 4        # windows before each of them that it looks at


def shoppers_by_window(actions: DataFrame, cutoffs: list[dt.date], days: int = LABEL_DAYS) -> DataFrame:
    """Per cutoff and product, the distinct shoppers who bought (`bought`) and who added to cart (`added`), by window.

    Both are maps from the window's number to a count. Window 0 ends at the cutoff, 1 ends where 0
    begins, and so on; -1 begins at the cutoff. Windows without such shoppers are absent.
    """
    daily = actions.where(F.col("type").isin(PURCHASE, ADD_CART)).select("user_id", "sku_id", "type", F.to_date("time").alias("day"))
    each = daily.distinct().withColumn("cutoff", F.explode(F.array(*[F.lit(c) for c in cutoffs])))
    window = F.floor((F.date_diff("cutoff", "day") - 1) / F.lit(days)).cast("int")
    each = each.withColumn("window", window).where(F.col("window").between(-1, TARGETS + LAGS - 1))
    each = each.select("cutoff", "sku_id", "window", "type", "user_id").distinct()
    counts = each.groupBy("cutoff", "sku_id", "window", "type").agg(F.count(F.lit(1)).alias("shoppers"))

    def by_window(kind: int) -> Column:
        entries = F.collect_list(F.when(F.col("type") == kind, F.struct("window", "shoppers")))     # one for each window
        return F.map_from_entries(entries)

    return counts.groupBy("cutoff", "sku_id").agg(by_window(PURCHASE).alias("bought"), by_window(ADD_CART).alias("added"))


def forecast_demand(actions: DataFrame, skus: DataFrame, cutoffs: list[dt.datetime], log_end: dt.datetime,
                    days: int = LABEL_DAYS) -> DataFrame:
    """For each cutoff (a midnight) and row of `skus`: the expected number of buyers in the next `days`, and the actual one.

    `bought` is null where that time is not over at `log_end`. Nothing from the cutoff on
    changes a forecast; repeated rows change nothing. Without products the result is empty.
    """
    dates = [c.date() for c in cutoffs]
    seen = shoppers_by_window(actions, dates, days)
    rows = skus.select("sku_id", F.explode(F.array(*[F.lit(c) for c in dates])).alias("cutoff"))
    rows = materialize(rows.join(seen, ["cutoff", "sku_id"], "left"))

    def count(kind: str, window: Column | int) -> Column:
        return F.coalesce(F.try_element_at(kind, F.lit(window) if isinstance(window, int) else window), F.lit(0)).cast("double")

    lags = [count(kind, F.col("window") + k).alias(f"{kind}_{k}") for kind in ("bought", "added") for k in range(1, LAGS + 1)]
    names = [f"{kind}_{k}" for kind in ("bought", "added") for k in range(1, LAGS + 1)]
    examples = rows.withColumn("window", F.explode(F.sequence(F.lit(-1), F.lit(TARGETS - 1))))
    examples = examples.select("cutoff", "sku_id", "window", count("bought", F.col("window")).alias("buyers"), *lags)
    examples = materialize(VectorAssembler(inputCols=names, outputCol="features").transform(examples).drop(*names))

    forecasts = []
    for cutoff in dates:
        here = examples.where(F.col("cutoff") == F.lit(cutoff))
        past = here.where(F.col("window") >= 0)
        if past.isEmpty():
            continue
        model = LinearRegression(labelCol="buyers", predictionCol="told", regParam=0.01, solver="normal").fit(past)
        over = cutoff + dt.timedelta(days=days) <= log_end.date()
        forecasts.append(model.transform(here.where(F.col("window") == -1)).select(
            "cutoff", "sku_id", F.greatest("told", F.lit(0.0)).alias("forecast"),
            (F.col("buyers") if over else F.lit(None)).cast("long").alias("bought")))
    if not forecasts:
        return rows.select("cutoff", "sku_id", F.lit(0.0).alias("forecast"), F.lit(0).cast("long").alias("bought"))
    out = forecasts[0]
    for more in forecasts[1:]:
        out = out.unionByName(more)
    return out
