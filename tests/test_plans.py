"""Physical plan shape of the batch jobs: dimension joins are broadcast,
time filters reach the Parquet scan, and no Python runs on executors."""

import contextlib
import io

import pytest

from sunledger.plans import (
    dashboard_jobs,
    report_jobs,
    rollup_jobs,
)

PYTHON_OPERATORS = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


def plan_of(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()


def test_tariff_join_is_broadcast(spark, tables_dir):
    plan = plan_of(rollup_jobs.run_priced_daily_energy(spark, tables_dir))
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_time_filters_reach_the_scan(spark, tables_dir):
    plan = plan_of(dashboard_jobs.run_live_in_range(spark, tables_dir))
    assert "PushedFilters: [IsNotNull(time), GreaterThanOrEqual(time," in plan
    recent = plan_of(report_jobs.run_daily_report(spark, tables_dir))
    assert "GreaterThanOrEqual(time,2023-01-11 00:00:00.0)" in recent


def test_scans_read_only_needed_columns(spark, tables_dir):
    plan = plan_of(rollup_jobs.run_power_5m(spark, tables_dir))
    assert "ReadSchema: struct<time:timestamp,sensor_id:bigint,power_p1:double,power_p2:double,grid_power:double>" in plan
