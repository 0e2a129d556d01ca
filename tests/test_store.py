import os
from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from sunledger.operators import daily_store, maintenance, monitoring, power_store, report_store, rollups
from sunledger.plans import REPORT_CUTOVER, duckdb_sql, monitoring_jobs, report_jobs, store_jobs
from sunledger.schemas import DAILY_COLUMNS, LIVE_SCHEMA
from sunledger.session import new_run_dir
from sunledger.sources.sinks import stored_dates
from sunledger.sources.tables import Tables

from conftest import assert_same_rows, compare_with_sql, spark_rows

JOBS = [
    (monitoring_jobs.run_alarm_episodes, duckdb_sql.ALARM_EPISODES_SQL),
    (report_jobs.run_build_reports_from_sources, duckdb_sql.BUILD_REPORTS_FROM_SOURCES_SQL),
    (report_jobs.run_export_history_csv, duckdb_sql.EXPORT_HISTORY_CSV_SQL),
]


def modified(path: str) -> dict[str, int]:
    """Data files of a local table with the time of their last change."""
    root = path.removeprefix("file:")
    found = [os.path.join(folder, f) for folder, _, files in os.walk(root) for f in files if f.endswith(".parquet")]
    return {os.path.relpath(f, root): os.stat(f).st_mtime_ns for f in found}


@pytest.mark.parametrize("job, sql", JOBS, ids=[j.__name__ for j, _ in JOBS])
@pytest.mark.parametrize("which", ["sf", "odd"])
def test_jobs_match_sql(spark, tables_dir, odd_dir, job, sql, which):
    d = tables_dir if which == "sf" else odd_dir
    assert compare_with_sql(job(spark, d), sql, d)


def test_alarm_episodes_join_up_across_chunks(spark):
    # Made-up state messages: the alarm clears and returns, and one message is a copy.
    alarms = [None, None, "Leak", "Leak", None]
    start = datetime(2023, 1, 1, tzinfo=timezone.utc)
    rows = [
        (1, start + timedelta(minutes=40 * n), n, "pv/1/state", '[{"alarm_state":%s}]' % ("null" if a is None else f'"{a}"'))
        for n, a in enumerate(alarms)
    ]
    log = spark.createDataFrame([*rows, rows[3]], "sensor_id long, received_at timestamp, seq long, topic string, value string")
    for width in (60, 3600, 10**9):
        found = monitoring.alarm_episodes(log, width).orderBy("seq").select("seq", "alarm_state", "messages").collect()
        assert [tuple(r) for r in found] == [(0, None, 2), (2, "Leak", 2), (4, None, 1)]


def test_retention_touches_only_what_newly_expires(spark, tables_dir):
    base = new_run_dir(spark, "retention-test")
    table = f"{base}/live"
    live = Tables(spark, tables_dir)("live_readings")
    maintenance.write_stored(live, table, "time")
    full = maintenance.stored_schema(LIVE_SCHEMA)
    now = datetime(2023, 1, 20, 12, tzinfo=timezone.utc)
    maintenance.expire(spark, table, LIVE_SCHEMA, "time", now, timedelta(days=10), f"{base}/s0")
    for day in (1, 2):
        before = modified(table)
        limit = now + timedelta(days=day - 10)
        maintenance.expire(spark, table, LIVE_SCHEMA, "time", now + timedelta(days=day), timedelta(days=10), f"{base}/s{day}")
        changed = {f.split("/")[0] for f, _ in before.items() ^ modified(table).items()}
        assert changed == {f"date={(limit - timedelta(days=1)).date()}", f"date={limit.date()}"}
        assert min(stored_dates(spark, table, full)) == limit.date()
        assert maintenance.read_stored(spark, table, LIVE_SCHEMA).count() == live.where(F.col("time") >= F.lit(limit)).count()


def test_repeated_store_run_changes_nothing(spark, tables_dir):
    store = new_run_dir(spark, "store-test")
    now = datetime(2023, 1, 20, 2, tzinfo=timezone.utc)
    store_jobs.run_store_day(spark, tables_dir, store, now - timedelta(days=1))
    kept = {f for f in modified(f"{store}/daily") if "2023-01-17" in f}
    once = sorted(spark_rows(store_jobs.run_store_day(spark, tables_dir, store, now))[1])
    live = spark.read.parquet(f"{store}/live").count()
    assert once and kept and kept <= modified(f"{store}/daily").keys()
    assert sorted(spark_rows(store_jobs.run_store_day(spark, tables_dir, store, now))[1]) == once
    assert spark.read.parquet(f"{store}/live").count() == live > 0


# Days that a few nightly runs close hold the same rows as after a month of runs.
CLOSED = "WHERE bucket_1d BETWEEN TIMESTAMPTZ '2023-01-11 00:00:00+00' AND TIMESTAMPTZ '2023-01-13 00:00:00+00'"
RUNS = datetime(2023, 1, 13, 2, tzinfo=timezone.utc), datetime(2023, 1, 15, 2, tzinfo=timezone.utc)


def test_nightly_runs_count_what_arrived_in_time(spark, tables_dir):
    daily = store_jobs.run_operate_daily_store(spark, tables_dir, *RUNS).where(F.col("bucket_1d") <= F.lit(datetime(2023, 1, 13, tzinfo=timezone.utc)))
    assert compare_with_sql(daily, f"SELECT * FROM ({duckdb_sql.OPERATE_DAILY_STORE_SQL}) {CLOSED}", tables_dir)


def test_late_days_are_repaired(spark, tables_dir):
    repaired = store_jobs.run_repair_late_days(spark, tables_dir, *RUNS)
    assert compare_with_sql(repaired, f"SELECT * FROM ({duckdb_sql.REPAIR_LATE_DAYS_SQL}) {CLOSED}", tables_dir)


def test_repair_leaves_other_rows(spark, tables_dir):
    store = new_run_dir(spark, "repair-test")
    now = datetime(2023, 1, 12, 2, tzinfo=timezone.utc)
    inputs = [Tables(spark, tables_dir)(name) for name in ("meter_messages", "tariff_plans", "sensors")]
    for day in range(3):
        daily_store.run_day(spark, store, *inputs, now + timedelta(days=day))
    rows = lambda: {r[:3]: r for r in spark_rows(daily_store.read_daily(spark, store).select(*DAILY_COLUMNS))[1]}
    before = rows()
    # With an early closing many readings count as late.
    repair = lambda: daily_store.repair_late_days(
        spark, store, *inputs, now - timedelta(days=2), now + timedelta(days=2), closing=timedelta(hours=12)
    )
    fixed = {tuple(r)[:3] for r in spark_rows(repair())[1]}
    after = rows()
    assert fixed and {k: r for k, r in after.items() if k not in fixed} == {k: r for k, r in before.items() if k not in fixed}
    repair()
    assert rows() == after


def test_reports_follow_the_stored_days_without_raw_readings(spark, tables_dir):
    store = new_run_dir(spark, "report-test")
    for day in (datetime(2022, 12, 31, 2, tzinfo=timezone.utc), *RUNS, RUNS[-1] + timedelta(days=1)):
        reports = store_jobs.run_report_day(spark, tables_dir, store, day)
    stored = f"SELECT * FROM read_parquet('{store.removeprefix('file:')}/daily/*/*.parquet')"
    once = compare_with_sql(reports, duckdb_sql.STORED_REPORTS_SQL.format(stored_daily=stored), tables_dir)
    assert {row[0] for row in once} == {"month", "year"}
    # Repeating the latest run changes nothing, nor does losing all raw readings.
    assert_same_rows(spark_rows(store_jobs.run_report_day(spark, tables_dir, store, day))[1], once)
    daily_store._expire(spark, store, day + timedelta(days=9), f"{store}/expired")
    archive, plans = (Tables(spark, tables_dir)(name) for name in ("daily_archive", "tariff_plans"))
    report_store.refresh_reports(spark, store, archive, plans, REPORT_CUTOVER, day + timedelta(days=1))
    assert_same_rows(spark_rows(report_store.read_reports(spark, store))[1], once)


def test_tied_counters_at_both_ends_of_a_day(spark):
    morning, evening = datetime(2023, 1, 1, 8, tzinfo=timezone.utc), datetime(2023, 1, 1, 18, tzinfo=timezone.utc)
    rows = [(1, 1, morning, 12.0, 1.0), (1, 1, morning, 10.0, 1.0), (1, 1, evening, 15.0, 1.0), (1, 1, evening, 19.0, 1.0), (2, 1, evening, 5.0, 1.0), (2, 1, evening, None, 1.0)]
    live = spark.createDataFrame(rows, "sensor_id long, plan_id long, time timestamp, total_energy double, grid_power double")
    found = {ties: {r["sensor_id"]: r["energy_1d"] for r in rollups.daily_energy(live, ties=ties).collect()} for ties in ("smallest", "lowest")}
    assert found == {"smallest": {1: 9.0, 2: None}, "lowest": {1: 5.0, 2: None}}


@pytest.mark.parametrize("which", ["sf", "odd"])
def test_power_store_matches_sql(spark, tables_dir, odd_dir, which):
    d = tables_dir if which == "sf" else odd_dir
    assert compare_with_sql(store_jobs.run_operate_power_store(spark, d, every=timedelta(hours=24)), duckdb_sql.OPERATE_POWER_STORE_SQL, d)


def test_missed_power_runs_are_made_up(spark, tables_dir):
    start = datetime(2023, 1, 20, 9, tzinfo=timezone.utc)
    often, once = new_run_dir(spark, "power-often"), new_run_dir(spark, "power-once")
    for minutes in (0, 5, 10, 60, 200, 400, 400):  # the last run is repeated
        store_jobs.run_power_refresh(spark, tables_dir, often, start + timedelta(minutes=minutes))
    whole = spark_rows(store_jobs.run_power_refresh(spark, tables_dir, once, start + timedelta(minutes=400)))[1]
    assert whole
    assert_same_rows(spark_rows(power_store.read_power(spark, often))[1], whole)
