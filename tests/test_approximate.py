"""Approximate answers stay within their stated error bounds."""

import math

import pytest

from sunledger.plans import rollup_jobs

from conftest import duck


@pytest.mark.parametrize("which", ["sf", "odd"])
def test_power_quantiles_rank_error(spark, tables_dir, odd_dir, which):
    d = tables_dir if which == "sf" else odd_dir
    got = {r.bucket_5m.replace(tzinfo=None): r for r in rollup_jobs.run_fleet_power_quantiles_5m(spark, d).collect()}
    con = duck(d)
    values = con.execute(
        """
        SELECT to_timestamp((epoch_us(time) // 300000000) * 300) AT TIME ZONE 'UTC' AS b,
               list(grid_power ORDER BY grid_power) AS v
        FROM live_readings WHERE grid_power IS NOT NULL GROUP BY 1
        """
    ).fetchall()
    assert len(got) == len(values)
    for bucket, vals in values:
        row = got[bucket]
        n = len(vals)
        assert row.n == n
        for q, value in ((0.5, row.p50), (0.95, row.p95)):
            target = math.ceil(q * n)
            tolerance = max(1, 0.01 * n)
            ranks = [i + 1 for i, v in enumerate(vals) if v == value]
            assert ranks, (bucket, value)
            assert any(abs(r - target) <= tolerance for r in ranks), (bucket, q, value, target)


@pytest.mark.parametrize("which", ["sf", "odd"])
def test_reporting_sensors_error(spark, tables_dir, odd_dir, which):
    d = tables_dir if which == "sf" else odd_dir
    got = {r.day: r for r in rollup_jobs.run_daily_reporting_sensors(spark, d).collect()}
    exact = duck(d).execute(
        "SELECT (time AT TIME ZONE 'UTC')::DATE AS day, count(*) AS readings, count(DISTINCT sensor_id) AS sensors "
        "FROM live_readings GROUP BY 1"
    ).fetchall()
    assert len(got) == len(exact)
    for day, readings, sensors in exact:
        row = got[day]
        assert row.readings == readings
        assert abs(row.sensors - sensors) <= max(1, 0.05 * sensors)
