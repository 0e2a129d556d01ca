from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from sunledger.operators import maintenance
from sunledger.plans import duckdb_sql, maintenance_jobs
from sunledger.schemas import DAILY_COLUMNS, DAILY_SCHEMA
from sunledger.session import new_run_dir
from sunledger.sources.sinks import current_version, read_version

from conftest import compare_with_sql, spark_rows

JOBS = [
    (maintenance_jobs.run_expire_live_readings, duckdb_sql.EXPIRE_LIVE_READINGS_SQL),
    (maintenance_jobs.run_expire_power_buckets, duckdb_sql.EXPIRE_POWER_BUCKETS_SQL),
    (maintenance_jobs.run_refresh_daily_energy, duckdb_sql.REFRESH_DAILY_ENERGY_SQL),
    (maintenance_jobs.run_backfill_daily_energy, duckdb_sql.BACKFILL_DAILY_ENERGY_SQL),
    (maintenance_jobs.run_refresh_reports, duckdb_sql.REFRESH_REPORTS_SQL),
]


@pytest.mark.parametrize("job, sql", JOBS, ids=[j.__name__ for j, _ in JOBS])
@pytest.mark.parametrize("which", ["sf", "odd"])
def test_jobs_match_sql(spark, tables_dir, odd_dir, job, sql, which):
    d = tables_dir if which == "sf" else odd_dir
    compare_with_sql(job(spark, d), sql, d)


def test_refresh_windows_round_to_buckets():
    now = datetime(2023, 1, 10, 12, tzinfo=timezone.utc)
    start, end = maintenance.refresh_window(now, *maintenance_jobs.DAILY_REFRESH)
    assert (start.day, end.day) == (8, 10)
    start, end = maintenance.refresh_window(now.replace(hour=0, minute=30), *maintenance_jobs.DAILY_REFRESH)
    assert (start.day, end.day) == (8, 9)
    start, end = maintenance.refresh_window(now.replace(minute=2), *maintenance_jobs.POWER_REFRESH)
    assert (start.hour, start.minute, end.hour, end.minute) == (9, 5, 12, 0)
    assert (end - start) / timedelta(minutes=5) == 35


def test_refresh_twice_equals_once_and_keeps_history(spark, tables_dir):
    live = spark.read.parquet(f"{tables_dir}/live_readings.parquet")
    archive = spark.read.parquet(f"{tables_dir}/daily_archive.parquet")
    base = new_run_dir(spark, "refresh-test")
    table = f"{base}/daily"
    maintenance.write_stored(archive, table, "bucket_1d")
    start, end = datetime(2023, 1, 29, tzinfo=timezone.utc), datetime(2023, 1, 31, tzinfo=timezone.utc)
    maintenance_jobs.refresh_daily_table(spark, table, live, start, end, f"{base}/s1")
    once = sorted(spark_rows(maintenance.read_stored(spark, table, DAILY_SCHEMA).select(*DAILY_COLUMNS))[1], key=str)
    maintenance_jobs.refresh_daily_table(spark, table, live, start, end, f"{base}/s2")
    twice = sorted(spark_rows(maintenance.read_stored(spark, table, DAILY_SCHEMA).select(*DAILY_COLUMNS))[1], key=str)
    assert once == twice
    # history before the window survives even after raw rows expire
    old = archive.where(F.col("bucket_1d") < F.lit("2023-01-01")).count()
    assert maintenance.read_stored(spark, table, DAILY_SCHEMA).where(F.col("bucket_1d") < F.lit("2023-01-01")).count() == old


def test_refused_publish_keeps_previous_reports(spark, tables_dir):
    t = lambda n: spark.read.parquet(f"{tables_dir}/{n}.parquet")
    reports_dir = new_run_dir(spark, "reports-test")
    clean_archive = t("daily_archive").dropDuplicates(["sensor_id", "bucket_1d"])
    first = maintenance_jobs.refresh_reports(
        spark, clean_archive, t("live_readings").where("false"), t("tariff_plans"), datetime(2023, 1, 10), reports_dir
    )
    assert all(r.published for r in first.collect())
    published = current_version(spark, reports_dir)
    second = maintenance_jobs.refresh_reports(
        spark, t("daily_archive"), t("live_readings"), t("tariff_plans"), datetime(2023, 1, 10), reports_dir
    )
    rows = second.collect()
    if rows[0].conflicts > 0:
        assert not any(r.published for r in rows)
        assert current_version(spark, reports_dir) == published
    assert read_version(spark, reports_dir, "daily").count() == [r.rows for r in first.collect() if r.report == "daily"][0]
