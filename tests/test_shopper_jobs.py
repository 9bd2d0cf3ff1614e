"""Visits, suggestions and demand forecasts on made-up rows, and the forecast's quality."""

import datetime as dt

from pyspark.sql import functions as F

from cartsignal.operators.demand import forecast_demand
from cartsignal.operators.sessions import shopping_sessions
from cartsignal.plans import jobs
from cartsignal.sources.tables import SKU_SCHEMA, Tables
from tests.fixtures import actions, ts


def test_pauses_split_visits_in_any_time_zone(spark):
    times = ["2016-03-13 01:50:00", "2016-03-13 02:20:00", "2016-03-13 02:50:01", "2016-03-13 03:10:00", "2016-03-13 23:55:00", "2016-03-14 00:25:00"]
    log = actions(spark, [(i, 1, i % 2, t, 2, 8, 1) for i, t in enumerate(times)])
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")      # clocks skip from 2 to 3 on that day
    try:
        got = sorted((r.session_start, r.session_end, r.events, r.products) for r in shopping_sessions(log).collect())
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert got == [(ts(times[0]), ts(times[1]), 2, 2), (ts(times[2]), ts(times[3]), 2, 2), (ts(times[4]), ts(times[5]), 2, 2)]


def test_forecasts_beat_repeating_the_last_days(spark, sf001):
    got = jobs.product_demand_forecast(spark, sf001)
    actual = got.where(F.col("bought").isNotNull())
    log = Tables(spark, sf001).actions().where(F.col("type") == 4)
    for cutoff in jobs.DEMAND_CUTOFFS[:-1]:
        day = F.to_date("time")
        before = log.where((day < F.lit(cutoff.date())) & (day >= F.lit((cutoff - dt.timedelta(days=5)).date())))
        before = before.groupBy("sku_id").agg(F.countDistinct("user_id").alias("n")).withColumn("cutoff", F.lit(cutoff.date()))
        repeated = before if cutoff == jobs.DEMAND_CUTOFFS[0] else repeated.unionByName(before)
    both = actual.join(repeated, ["cutoff", "sku_id"], "left").fillna(0, ["n"])
    r = both.agg(F.sum("bought").alias("bought"), F.sum((F.col("forecast") - F.col("bought")) ** 2).alias("model"),
                 F.sum((F.col("n") - F.col("bought")) ** 2).alias("repeat")).first()
    assert r.bought > 0 and r.model < r["repeat"]
    assert got.count() == 5 * Tables(spark, sf001).skus().count() and got.where("forecast is null or forecast < 0").isEmpty()


def test_later_rows_do_not_change_a_forecast(spark):
    cutoff = dt.datetime(2016, 3, 21)
    past = [(0, u, s, f"2016-03-{d:02d} 10:00:00", 4, 8, 1) for u in range(5) for s in (1, 2) for d in range(1, 21, 1 + u * s)]
    later = [(0, u, 2, "2016-03-21 00:00:00", 4, 8, 1) for u in (7, 7, 8)]
    skus = spark.createDataFrame([(s, None, None, None, 8, 1) for s in (1, 2, 3)], SKU_SCHEMA)

    def run(events):
        return sorted(tuple(r) for r in forecast_demand(actions(spark, events), skus, [cutoff], dt.datetime(2016, 4, 1)).collect())

    short, full = run(past + past[:9]), run(past + later)
    assert all(abs(a[2] - b[2]) < 1e-9 for a, b in zip(short, full)) and [r[3] for r in short] == [0, 0, 0] and [r[3] for r in full] == [0, 2, 0]
    assert forecast_demand(actions(spark, past), skus.limit(0), [cutoff], cutoff).isEmpty()
