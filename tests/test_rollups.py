from datetime import datetime

import pytest
from pyspark.sql import Row

from sunledger.operators import reports, rollups
from sunledger.plans import duckdb_sql, report_jobs, rollup_jobs
from sunledger.schemas import LIVE_SCHEMA, MEASURES

from conftest import assert_same_rows, compare_with_sql, spark_rows


def live_rows(spark, rows):
    """Readings with only time, sensor, plan, counter and powers set."""
    full = []
    for r in rows:
        values = dict.fromkeys(MEASURES)
        values.update(r)
        full.append(Row(**{f.name: values.get(f.name) for f in LIVE_SCHEMA.fields}))
    return spark.createDataFrame(full, LIVE_SCHEMA)


@pytest.mark.parametrize(
    "job, sql",
    [
        (rollup_jobs.run_daily_energy, duckdb_sql.DAILY_ENERGY_SQL),
        (rollup_jobs.run_priced_daily_energy, duckdb_sql.PRICED_DAILY_ENERGY_SQL),
        (rollup_jobs.run_power_5m, duckdb_sql.POWER_5M_SQL),
        (rollup_jobs.run_fleet_power_5m, duckdb_sql.FLEET_POWER_5M_SQL),
        (report_jobs.run_daily_report, duckdb_sql.DAILY_REPORT_SQL),
        (report_jobs.run_monthly_report, duckdb_sql.MONTHLY_REPORT_SQL),
        (report_jobs.run_yearly_report, duckdb_sql.YEARLY_REPORT_SQL),
        (report_jobs.run_report_conflicts, duckdb_sql.REPORT_CONFLICTS_SQL),
        (report_jobs.run_unaccounted_energy, duckdb_sql.UNACCOUNTED_ENERGY_SQL),
        (rollup_jobs.run_daily_efficiency, duckdb_sql.DAILY_EFFICIENCY_SQL),
        (report_jobs.run_fleet_daily_report, duckdb_sql.FLEET_DAILY_REPORT_SQL),
    ],
)
@pytest.mark.parametrize("which", ["sf", "odd"])
def test_jobs_match_sql(spark, tables_dir, odd_dir, job, sql, which):
    d = tables_dir if which == "sf" else odd_dir
    compare_with_sql(job(spark, d), sql, d)


def test_daily_energy_counter_rules(spark):
    t = lambda d, h, m=0: datetime(2023, 1, d, h, m)
    live = live_rows(
        spark,
        [
            dict(time=t(1, 8), sensor_id=1, plan_id=1, total_energy=100.0, grid_power=10.0),
            dict(time=t(1, 9), sensor_id=1, plan_id=1, total_energy=104.5, grid_power=None),
            dict(time=t(1, 10), sensor_id=1, plan_id=1, total_energy=110.0, grid_power=30.0),
            dict(time=t(2, 8), sensor_id=1, plan_id=1, total_energy=110.5),
            dict(time=t(2, 9), sensor_id=1, plan_id=1, total_energy=115.5),
            # single reading, counter reset, NULL first counter
            dict(time=t(3, 8), sensor_id=2, plan_id=1, total_energy=7.0),
            dict(time=t(4, 8), sensor_id=2, plan_id=1, total_energy=900.0),
            dict(time=t(4, 9), sensor_id=2, plan_id=1, total_energy=3.0),
            dict(time=t(5, 8), sensor_id=2, plan_id=1, total_energy=None),
            dict(time=t(5, 9), sensor_id=2, plan_id=1, total_energy=50.0),
        ],
    )
    got = {
        (r.bucket_1d.day, r.sensor_id): (r.energy_1d, r.total, r.power_avg)
        for r in rollups.daily_energy(live).collect()
    }
    assert got[(1, 1)] == (10.0, 100.0, 20.0)
    assert got[(2, 1)] == (5.0, 110.5, None)
    assert got[(3, 2)] == (0.0, 7.0, None)
    assert got[(4, 2)] == (-897.0, 900.0, None)
    assert got[(5, 2)] == (None, None, None)


def test_power_5m_boundaries(spark):
    live = live_rows(
        spark,
        [
            dict(time=datetime(2023, 1, 1, 10, 4, 59, 999000), sensor_id=1, plan_id=1, grid_power=1.0),
            dict(time=datetime(2023, 1, 1, 10, 5, 0), sensor_id=1, plan_id=1, grid_power=3.0),
        ],
    )
    got = sorted((r.bucket_5m.minute, r.power_5m) for r in rollups.power_5m(live).collect())
    assert got == [(0, 1.0), (5, 3.0)]


def test_monthly_mean_of_daily_means(spark):
    daily = spark.createDataFrame(
        [
            (datetime(2023, 1, 1), 1, 1.0, 0.1, 10.0, 0.1, 100.0, 100.0),
            (datetime(2023, 1, 2), 1, 2.0, 0.2, 11.0, 0.1, 300.0, 300.0),
        ],
        "time timestamp, sensor_id long, energy double, credit double, total double, "
        "payment double, power_avg double, power_max double",
    )
    (row,) = reports.monthly_report(daily).collect()
    assert row.power_avg == 200.0 and row.total == 10.0 and row.energy_sum == 3.0
    (year,) = reports.yearly_report(daily).collect()
    assert year.days == 2


def test_tie_rules(spark, tables_dir):
    t = lambda h, m=0: datetime(2023, 1, 1, h, m)
    live = live_rows(
        spark,
        [
            dict(time=t(8), sensor_id=1, plan_id=1, total_energy=5.0),
            dict(time=t(8), sensor_id=1, plan_id=1, total_energy=4.0),
            dict(time=t(9), sensor_id=1, plan_id=1, total_energy=9.0),
            dict(time=t(9), sensor_id=1, plan_id=1, total_energy=None),
        ],
    )
    (row,) = rollups.daily_energy(live).collect()
    assert (row.total, row.energy_1d) == (4.0, 5.0)
    (fast,) = rollups.daily_energy(live, ties="any").collect()
    assert fast.total in (4.0, 5.0)
    with pytest.raises(ValueError):
        rollups.daily_energy(live, ties="largest")
    # Without ties at the extremes both rules agree.
    real = spark.read.parquet(f"{tables_dir}/live_readings.parquet").dropDuplicates(["sensor_id", "time"])
    a = spark_rows(rollups.daily_energy(real))[1]
    b = spark_rows(rollups.daily_energy(real, ties="any"))[1]
    assert_same_rows(a, b)
