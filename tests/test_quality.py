import pytest

from sunledger.plans import duckdb_sql, quality_jobs

from conftest import compare_with_sql

JOBS = [
    (quality_jobs.run_unknown_references, duckdb_sql.UNKNOWN_REFERENCES_SQL),
    (quality_jobs.run_repeated_keys, duckdb_sql.REPEATED_KEYS_SQL),
]


@pytest.mark.parametrize("job, sql", JOBS, ids=[j.__name__ for j, _ in JOBS])
@pytest.mark.parametrize("which", ["sf", "odd"])
def test_jobs_match_sql(spark, tables_dir, odd_dir, job, sql, which):
    d = tables_dir if which == "sf" else odd_dir
    compare_with_sql(job(spark, d), sql, d)


def test_required_and_unique_checks(spark):
    from datetime import datetime

    from sunledger.operators import quality

    rows = [(1, datetime(2023, 1, 1), 1), (None, datetime(2023, 1, 1), 1), (2, None, None), (2, datetime(2023, 1, 2), 3)]
    df = spark.createDataFrame(rows, "sensor_id long, time timestamp, plan_id long")
    got = sorted(((r.sensor_id, r.reason) for r in quality.check_required(df, ["time", "sensor_id", "plan_id"]).collect()), key=str)
    assert got == [(2, "null_time"), (None, "null_sensor_id")]
    dims = spark.createDataFrame([(1, 0.1), (1, 0.2), (2, 0.3)], "id long, payment double")
    assert [(r.id, r.rows) for r in quality.check_unique(dims, ["id"]).collect()] == [(1, 2)]
