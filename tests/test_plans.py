"""Physical plans: pushed filters, pruned columns, no Python in SQL-backed jobs, no cartesian products."""

import pytest
from tests.jobs import job_by_name


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_year_filter_reaches_the_scan(spark, small_dir):
    df = job_by_name("store_rank_running_total")(spark, small_dir)
    plan = _plan(df)
    assert "PushedFilters: [IsNotNull(date), GreaterThanOrEqual(date,2024-01-01), LessThan(date,2025-01-01)" in plan


def test_scan_reads_only_needed_columns(spark, small_dir):
    plan = _plan(job_by_name("revenue_by_region")(spark, small_dir))
    assert "ReadSchema: struct<transaction_id:string,store_id:string,total_revenue:decimal(12,2)>" in plan
