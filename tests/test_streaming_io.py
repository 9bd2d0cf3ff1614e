"""Streams, running counts, ingestion and approximate counts against their batch equivalents."""

import datetime as dt

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from cartsignal.operators import activity as A
from cartsignal.plans import jobs, upsert
from cartsignal.plans.jobs import RECENT
from cartsignal.plans.upsert import upsert_days, version_path
from cartsignal.sources.tables import ACTION_SCHEMA, Tables
from cartsignal.streaming.actions import action_stream, run_dedupe
from tests.compare import _sort_key


@pytest.fixture(scope="module")
def data(sf001):
    return sf001


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=_sort_key)


def test_stream_counts_equal_batch_and_survive_rerun(spark, data):
    batch = A.action_counts(Tables(spark, data).actions(), ["user_id", "sku_id"],
                            dt.datetime(2000, 1, 1), dt.datetime(2100, 1, 1))
    first = rows(jobs.stream_pair_action_counts(spark, data))
    again = rows(jobs.stream_pair_action_counts(spark, data))
    assert first == again == rows(batch)


def test_stream_dedupe_equals_batch(spark, data):
    assert rows(jobs.stream_dedupe_actions(spark, data)) == rows(jobs.dedupe_actions(spark, data))


def test_stream_dedupe_over_batches_and_restarts(spark, tmp_path):
    # Made-up log in four files, one a batch: repeats within a file, across files and after a restart, with nulls.
    def row(hour, brand=None, day=1):
        return (1, 2, dt.datetime(2016, 3, day, hour), None, 1, 8, brand)

    files = [[row(1), row(1), row(2)], [row(2), row(3), row(1, 5)], [row(1, day=2), row(1)], [row(3), row(4)]]
    folder, out, checkpoint = (str(tmp_path / n) for n in ("in", "out", "checkpoint"))

    def run(first, last):
        for i in range(first, last):
            spark.createDataFrame(files[i], ACTION_SCHEMA).coalesce(1).write.parquet(f"{folder}/action_log_{i}.parquet")
        run_dedupe(action_stream(spark, folder, bytes_per_batch=1), out, checkpoint)
        return rows(spark.read.parquet(out).select(*ACTION_SCHEMA.names))

    assert run(0, 3) == sorted(set(files[0] + files[1] + files[2]), key=_sort_key)
    assert run(3, 3) == sorted(set(files[0] + files[1] + files[2]), key=_sort_key)
    assert run(3, 4) == sorted(set(sum(files, [])), key=_sort_key)
    assert len(list((tmp_path / "out").glob("epoch=*"))) == 4


def test_stream_dedupe_shuffles_rows_once(spark, tmp_path, monkeypatch):
    # Made-up log in two files, one a batch, with one repeated row.
    for i in range(2):
        spark.createDataFrame([(1, 2, dt.datetime(2016, 3, 1, h), None, 1, 8, 1) for h in (i, i + 1)], ACTION_SCHEMA).coalesce(
            1).write.parquet(f"{tmp_path}/in/action_log_{i}.parquet")
    shuffles, write = [], DataFrameWriter.parquet

    def noted(self, *args, **kwargs):
        shuffles.append(self._df._jdf.queryExecution().executedPlan().toString().count("Exchange "))
        write(self, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", noted)
    run_dedupe(action_stream(spark, f"{tmp_path}/in", bytes_per_batch=1), f"{tmp_path}/out", f"{tmp_path}/checkpoint")
    assert shuffles == [1, 1]
    assert spark.read.parquet(f"{tmp_path}/out").count() == 3


def test_stream_daily_counts_survive_rerun(spark, data):
    first = rows(jobs.stream_daily_type_counts(spark, data))
    assert first == rows(jobs.stream_daily_type_counts(spark, data))
    total = sum(r[2] for r in first)
    assert total == Tables(spark, data).actions().count()


def test_upsert_resumes_without_double_counting(spark, data):
    first = rows(jobs.pair_counts_upsert(spark, data))
    again = rows(jobs.pair_counts_upsert(spark, data))
    assert first == again
    streamed = {r[:2]: r[2:] for r in rows(jobs.stream_pair_action_counts(spark, data))}
    assert {r[:2]: r[2:8] for r in first} == streamed


def test_upsert_resumes_after_a_write_cut_short(spark, tmp_path):
    # Made-up log: one pair, one browse on each of four days.
    days = [dt.date(2016, 3, d) for d in (1, 2, 3, 4)]
    log = spark.createDataFrame([(1, 2, dt.datetime(2016, 3, d.day, 9), None, 1, 8, 1) for d in days], ACTION_SCHEMA)
    root = str(tmp_path / "totals")
    half = upsert_days(spark, log, root, days[0], days[1])
    log.limit(0).write.parquet(version_path(root, days[2]))     # a version that was never marked as applied
    assert [r["action_1"] for r in upsert_days(spark, log, root, days[0], days[3]).collect()] == [4]
    assert [r["action_1"] for r in half.collect()] == [2]
    kept = sorted(p.name for p in (tmp_path / "totals").glob("v=*"))
    assert kept == ["v=2016-03-02", "v=2016-03-04"]


def test_upsert_rewrites_rows_a_few_times_only(spark, tmp_path, monkeypatch):
    # Made-up log: a new pair on each of 20 days but the third, and one pair that returns every day.
    days = [dt.date(2016, 3, d) for d in range(1, 21)]
    log = spark.createDataFrame([(user, 2, dt.datetime(2016, 3, d.day, 9), None, 1, 8, 1)
                                 for d in days if d.day != 3 for user in (0, d.day)], ACTION_SCHEMA)
    written, write = [], DataFrameWriter.parquet

    def counted(self, path, *args, **kwargs):
        write(self, path, *args, **kwargs)
        if "applied" not in path:
            written.append(spark.read.parquet(path).count())

    monkeypatch.setattr(DataFrameWriter, "parquet", counted)
    got = rows(upsert_days(spark, log, str(tmp_path), days[0], days[-1]).select("user_id", "action_1", "last_time"))
    assert got == [(0, 19, dt.datetime(2016, 3, 20, 9))] + [(d.day, 1, dt.datetime(2016, 3, d.day, 9)) for d in days if d.day != 3]
    assert sum(written) < 4 * log.count()


def test_upsert_ends_where_an_earlier_call_was_cut_short(spark, tmp_path, monkeypatch):
    # Made-up log: one pair, one browse on each of four days; the first call stops when it merges the last day.
    days = [dt.date(2016, 3, d) for d in (1, 2, 3, 4)]
    log = spark.createDataFrame([(1, 2, dt.datetime(2016, 3, d.day, 9), None, 1, 8, 1) for d in days], ACTION_SCHEMA)

    def stop(*args):
        raise InterruptedError

    with monkeypatch.context() as patched, pytest.raises(InterruptedError):
        patched.setattr(upsert, "merged", stop)
        upsert_days(spark, log, str(tmp_path), days[0], days[3])
    assert [r["action_1"] for r in upsert_days(spark, log, str(tmp_path), days[0], days[2]).collect()] == [3]
    assert [r["action_1"] for r in upsert_days(spark, log, str(tmp_path), days[0], days[3]).collect()] == [4]


@pytest.mark.parametrize("job,key,counted,alias", [
    ("product_distinct_users_approx", "sku_id", "user_id", "users"),
    ("user_distinct_products_approx", "user_id", "sku_id", "products"),
])
def test_approx_distinct_within_five_percent(spark, data, job, key, counted, alias):
    exact = A.time_slice(Tables(spark, data).actions(), *RECENT).groupBy(key).agg(
        F.count_distinct(counted).alias("exact"))
    got = getattr(jobs, job)(spark, data).join(exact, key, "full")
    assert got.where(F.col(alias).isNull() | F.col("exact").isNull()).count() == 0
    assert got.where(F.abs(F.col(alias) - F.col("exact")) > F.col("exact") * 0.05).count() == 0


def test_stream_reads_exports_stored_as_folders(spark, sf001, tmp_path):
    from cartsignal.streaming.actions import stream_daily_type_counts

    for month in ("201602", "201603", "201604"):
        spark.read.parquet(f"{sf001}/action_log_{month}.parquet").repartition(3).write.parquet(f"{tmp_path}/action_log_{month}.parquet")
    runs = [stream_daily_type_counts(spark, str(folder), f"{tmp_path}/{name}", f"{tmp_path}/{name}_checkpoint")
            for folder, name in ((sf001, "files"), (tmp_path, "folders"))]
    assert sorted(runs[0].collect()) == sorted(runs[1].collect())
