"""Every job with a DuckDB statement returns the same rows as the statement."""

import pytest

from cartsignal.plans import jobs
from cartsignal.plans.oracles import oracle_queries
from tests.compare import assert_same_rows

ORACLES = oracle_queries()

JOB_OF = {name: name for name in ORACLES}
JOB_OF["repeated_half_sample"] = "repeated_half_sample_job"


@pytest.mark.parametrize("name", sorted(ORACLES))
def test_job_matches_sql(spark, sf001, name):
    df = getattr(jobs, JOB_OF[name])(spark, sf001)
    assert_same_rows(df, ORACLES[name], sf001)


@pytest.mark.parametrize("name", sorted(ORACLES))
def test_job_matches_sql_on_odd_rows(spark, odd, name):
    df = getattr(jobs, JOB_OF[name])(spark, odd)
    assert_same_rows(df, ORACLES[name], odd)
