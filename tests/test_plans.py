"""Plan shapes: JVM-only expressions, no Cartesian products, one log scan, pushed filters."""

import contextlib
import datetime as dt
import io

from cartsignal.operators import horizons as H
from cartsignal.plans import features as FT
from cartsignal.plans import jobs
from cartsignal.sources.tables import Tables

T = dt.datetime(2016, 4, 16)


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def test_feature_table_plan_stays_in_the_jvm(spark, sf001):
    text = plan_text(FT.pair_features(Tables(spark, sf001), T))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in text


def test_one_log_scan_for_any_number_of_horizons(spark, sf001):
    actions = Tables(spark, sf001).actions()
    for horizons in ((7,), tuple(range(1, 8))):
        text = plan_text(H.pair_recent_activity(H.pair_slots(actions, T, horizons), horizons))
        assert text.count(") Scan parquet") == 1
        assert "SortAggregate" not in text


def test_time_filters_reach_the_scan(spark, sf001):
    text = plan_text(jobs.pair_action_counts(spark, sf001))
    assert "PushedFilters: [IsNotNull(time), GreaterThanOrEqual(time,2016-04-09T00:00), LessThan(time,2016-04-16T00:00)]" in text
    assert "ReadSchema: struct<user_id:bigint,sku_id:bigint,time:timestamp_ntz,type:int>" in text


def test_pair_features_read_recent_days_and_history_once(spark, sf001, monkeypatch):
    plans, store = [], FT.materialize
    monkeypatch.setattr(FT, "materialize", lambda rows: plans.append(plan_text(rows)) or store(rows))
    plans.append(plan_text(FT.pair_features(Tables(spark, sf001), T)))
    reads = [line for text in plans for line in text.splitlines() if line.startswith("Location") and "action_log" in line]
    assert len(reads) == 2
