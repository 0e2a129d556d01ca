import contextlib
import io
from datetime import datetime, timedelta

import pytest

from sunledger.operators import dashboard
from sunledger.plans import dashboard_jobs, duckdb_sql

from conftest import compare_with_sql
from test_rollups import live_rows

JOBS = [
    (dashboard_jobs.run_latest_energy, duckdb_sql.LATEST_ENERGY_SQL),
    (dashboard_jobs.run_latest_power, duckdb_sql.LATEST_POWER_SQL),
    (dashboard_jobs.run_energy_today, duckdb_sql.ENERGY_TODAY_SQL),
    (dashboard_jobs.run_month_to_date_credit, duckdb_sql.MONTH_TO_DATE_CREDIT_SQL),
    (dashboard_jobs.run_average_monthly_credit, duckdb_sql.AVERAGE_MONTHLY_CREDIT_SQL),
    (dashboard_jobs.run_daily_series, duckdb_sql.DAILY_SERIES_SQL),
    (dashboard_jobs.run_monthly_series, duckdb_sql.MONTHLY_SERIES_SQL),
    (dashboard_jobs.run_power_series, duckdb_sql.POWER_SERIES_SQL),
    (dashboard_jobs.run_dc_power_moving_average, duckdb_sql.DC_POWER_MOVING_AVERAGE_SQL),
    (dashboard_jobs.run_series_summary, duckdb_sql.SERIES_SUMMARY_SQL),
    (dashboard_jobs.run_power_band, duckdb_sql.POWER_BAND_SQL),
    (dashboard_jobs.run_live_in_range, duckdb_sql.LIVE_IN_RANGE_SQL),
    (dashboard_jobs.run_stale_sensors, duckdb_sql.STALE_SENSORS_SQL),
    (dashboard_jobs.run_fleet_dashboard, duckdb_sql.FLEET_DASHBOARD_SQL),
]


@pytest.mark.parametrize("job, sql", JOBS, ids=[j.__name__ for j, _ in JOBS])
@pytest.mark.parametrize("which", ["sf", "odd"])
def test_jobs_match_sql(spark, tables_dir, odd_dir, job, sql, which):
    d = tables_dir if which == "sf" else odd_dir
    compare_with_sql(job(spark, d), sql, d)


def test_moving_average_example(spark):
    start = datetime(2023, 1, 1, 10, 0)
    # six readings straddling several one-minute chunks
    rows = [
        dict(time=start + timedelta(seconds=50 * i), sensor_id=1, plan_id=1, power_p1=10.0 * (i + 1), power_p2=None)
        for i in range(6)
    ]
    live = live_rows(spark, rows)
    out = dashboard.moving_average(
        live, {"pin1": "power_p1", "pin2": "power_p2"}, start, start + timedelta(hours=1)
    )
    got = [(r.pin1, r.pin2) for r in out.orderBy("time").collect()]
    assert got == [(10.0, None), (15.0, None), (20.0, None), (25.0, None), (30.0, None), (40.0, None)]


def test_power_band_edges(spark):
    live = live_rows(
        spark,
        [dict(time=datetime(2023, 1, 1, 10, i), sensor_id=1, plan_id=1, grid_power=v)
         for i, v in enumerate([499.99, 500.0, 2000.0, None])],
    )
    got = [r.band for r in dashboard.power_band(live).orderBy("time").collect()]
    assert got == ["red", "amber", "green", None]


def test_latest_value_stale(spark):
    now = datetime(2023, 1, 1, 12, 0)
    live = live_rows(spark, [dict(time=now - timedelta(seconds=6), sensor_id=1, plan_id=1, total_energy=1.0)])
    assert dashboard.latest_value(live, "total_energy", now).count() == 0


def test_time_range_prunes_date_partitions(spark, tables_dir):
    from sunledger.operators.ingest import append_live, read_live
    from sunledger.session import new_run_dir

    path = new_run_dir(spark, "range-test")
    append_live(spark.read.parquet(f"{tables_dir}/live_readings.parquet"), path)
    stored = read_live(spark, path)
    start, end = datetime(2023, 1, 31), datetime(2023, 1, 31, 12)
    picked = dashboard.time_range(stored, start, end)
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        picked.explain()
    assert "PartitionFilters: [isnotnull(date" in out.getvalue()
    expected = dashboard.time_range(spark.read.parquet(f"{tables_dir}/live_readings.parquet"), start, end)
    assert picked.count() == expected.count()


def test_summarize_series_reducers(spark):
    # Made-up panel values, with a NULL that the reducers skip.
    a = spark.createDataFrame([(1, 1.0), (1, 3.0), (2, None)], "sensor_id long, v double")
    got = {
        (r.sensor_id, r.series): (r.value_mean, r.value_sum)
        for r in dashboard.summarize_series({"a": (a, "v")}, calcs=("mean", "sum")).collect()
    }
    assert got == {(1, "a"): (2.0, 4.0), (2, "a"): (None, None)}
