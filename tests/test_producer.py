from datetime import datetime

import pytest
from pyspark.sql import functions as F

from sunledger.operators import polls
from sunledger.plans import duckdb_sql, producer_jobs
from sunledger.schemas import MEASURES, POLLS_SCHEMA
from sunledger.sources import messages as msg

from conftest import assert_same_rows, compare_with_sql, rows_of

JOBS = [
    (producer_jobs.run_complete_polls, duckdb_sql.COMPLETE_POLLS_SQL),
    (producer_jobs.run_poll_rejects, duckdb_sql.POLL_REJECTS_SQL),
    (producer_jobs.run_poll_efficiency, duckdb_sql.POLL_EFFICIENCY_SQL),
    (producer_jobs.run_quantize_polls, duckdb_sql.QUANTIZE_POLLS_SQL),
    (producer_jobs.run_publish_live_payloads, duckdb_sql.PUBLISH_LIVE_PAYLOADS_SQL),
    (producer_jobs.run_export_state_payloads, duckdb_sql.EXPORT_STATE_PAYLOADS_SQL),
]


@pytest.mark.parametrize("job, sql", JOBS, ids=[j.__name__ for j, _ in JOBS])
@pytest.mark.parametrize("which", ["sf", "odd"])
def test_jobs_match_sql(spark, tables_dir, odd_dir, job, sql, which):
    d = tables_dir if which == "sf" else odd_dir
    compare_with_sql(job(spark, d), sql, d)


def poll(i, **values):
    base = dict.fromkeys([f.name for f in POLLS_SCHEMA.fields])
    base.update(sensor_id=1, time=datetime(2023, 1, 1, 10, 0, i), seq=i, ok=True)
    for f in POLLS_SCHEMA.fields[3:28]:
        base[f.name] = 1.0 if f.dataType.simpleString() == "float" else "x"
    base.update(values)
    return tuple(base[f.name] for f in POLLS_SCHEMA.fields)


def test_efficiency_and_rejects(spark):
    df = spark.createDataFrame(
        [
            poll(0, power_p1=600.0, power_p2=400.0, grid_power=950.0),
            poll(1, power_p1=0.0, power_p2=0.0),
            poll(2, part_num=None, total_energy=None),
            poll(3, r_iso=None),
            poll(4, grid_standard=None),
        ],
        POLLS_SCHEMA,
    )
    (eff,) = polls.poll_efficiency(df).collect()
    assert eff.efficiency == pytest.approx(95.0)
    got = {r.seq: r.reason for r in polls.poll_rejects(df).collect()}
    assert got == {1: "zero_dc_power", 2: "part_num", 3: "r_iso", 4: "version"}


def test_quantize_half_even_on_binary_value(spark):
    df = spark.createDataFrame([(0.125,), (0.375,), (2.675,)], "x float")
    got = [r.q for r in df.select(polls.quantize("x", 2).alias("q")).collect()]
    assert got == [0.12, 0.38, 2.67]


def test_payload_round_trip(spark, tables_dir):
    raw = spark.read.parquet(f"{tables_dir}/polls.parquet")
    quantized = polls.quantize_polls(raw)
    payloads = polls.live_payload(quantized)
    log = payloads.select(
        "sensor_id",
        F.col("time").alias("received_at"),
        F.monotonically_increasing_id().alias("seq"),
        F.lit("dev/x/live").alias("topic"),
        F.col("payload").alias("value"),
    )
    decoded = msg.decode_live_messages(log)
    assert decoded.count() == quantized.count()
    cols = ["sensor_id", "time", *MEASURES]
    a = rows_of(decoded.select(*cols).toPandas(), cols)
    e = rows_of(quantized.select(*cols).toPandas(), cols)
    assert_same_rows(a, e, rel=0, abs_tol=0)


def test_fixed_decimals_keep_zeros_and_survive_huge_values(spark):
    df = spark.createDataFrame([(0.1,), (2.0,), (-0.0,), (3.0e38,), (None,)], "x double")
    got = [r.t for r in df.select(polls.fixed_decimals("x", 2).alias("t")).collect()]
    assert got[:3] == ["0.10", "2.00", "0.00"]
    assert float(got[3]) == 3.0e38 and got[4] == "null"
