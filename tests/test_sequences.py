"""The chunked sequence helpers give the same answers as a plain ordered scan
per key, whatever the chunk width: chunking only decides how work is split."""

from datetime import datetime, timedelta

import pandas as pd
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from sunledger.functions.sequences import previous_non_null, with_halo
from sunledger.functions.time import chunk_of
from sunledger.operators import dashboard, monitoring

T0 = datetime(2023, 1, 1)

rows_strategy = st.lists(
    st.tuples(
        st.integers(min_value=1, max_value=3),  # key
        st.integers(min_value=0, max_value=5000),  # seconds after T0 (unique per key below)
        st.one_of(st.none(), st.integers(min_value=-5, max_value=5)),  # value
    ),
    min_size=0,
    max_size=60,
)


def unique_times(rows):
    seen, out = set(), []
    for k, s, v in rows:
        if (k, s) not in seen:
            seen.add((k, s))
            out.append((k, T0 + timedelta(seconds=s), v))
    return out


def brute_previous(rows):
    out = {}
    for k in {r[0] for r in rows}:
        last = None
        for _, t, v in sorted((r for r in rows if r[0] == k), key=lambda r: r[1]):
            out[(k, t)] = last
            if v is not None:
                last = v
    return out


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=rows_strategy, chunk=st.sampled_from([1, 7, 60, 600, 100000]))
def test_previous_non_null_matches_ordered_scan(spark, rows, chunk):
    rows = unique_times(rows)
    df = spark.createDataFrame(rows, "k long, t timestamp, v long").withColumn("c", chunk_of("t", chunk))
    got = {(r.k, r.t): r.p for r in previous_non_null(df, ["k"], ["t"], "c", {"p": F.col("v")}).collect()}
    assert got == brute_previous(rows)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=rows_strategy, chunk=st.sampled_from([1, 7, 60, 600, 100000]), n=st.integers(min_value=1, max_value=4))
def test_halo_window_matches_unchunked_window(spark, rows, chunk, n):
    rows = unique_times(rows)
    df = spark.createDataFrame(rows, "k long, t timestamp, v long")
    framed = with_halo(df.withColumn("c", chunk_of("t", chunk)), ["k"], ["t"], "c", n)
    w = Window.partitionBy("k", "c").orderBy("t").rowsBetween(-n, 0)
    got = {
        (r.k, r.t): r.s
        for r in framed.select("k", "t", "_halo", F.sum("v").over(w).alias("s")).where(~F.col("_halo")).collect()
    }
    plain = Window.partitionBy("k").orderBy("t").rowsBetween(-n, 0)
    expected = {(r.k, r.t): r.s for r in df.select("k", "t", F.sum("v").over(plain).alias("s")).collect()}
    assert got == expected


@pytest.mark.parametrize("chunk", [60, 86400 * 400])
def test_operators_do_not_depend_on_chunk_width(spark, tables_dir, chunk):
    t = lambda n: spark.read.parquet(f"{tables_dir}/{n}.parquet")
    default = [
        monitoring.state_changes(t("meter_messages")),
        monitoring.availability_alerts(t("meter_messages")),
        monitoring.throttle_poll_errors(t("polls")),
        monitoring.counter_resets(t("live_readings")),
        monitoring.infer_status(t("heartbeats"), datetime(2023, 1, 31, 12)),
    ]
    chunked = [
        monitoring.state_changes(t("meter_messages"), chunk_seconds=chunk),
        monitoring.availability_alerts(t("meter_messages"), chunk_seconds=chunk),
        monitoring.throttle_poll_errors(t("polls"), chunk_seconds=chunk),
        monitoring.counter_resets(t("live_readings"), chunk_seconds=chunk),
        monitoring.infer_status(t("heartbeats"), datetime(2023, 1, 31, 12), chunk_seconds=chunk),
    ]
    for a, b in zip(default, chunked):
        assert sorted(map(tuple, a.collect()), key=str) == sorted(map(tuple, b.collect()), key=str)


def test_moving_average_with_one_hot_sensor(spark):
    # A made-up fleet where one sensor has most readings, ten per minute.
    rows = [(1, T0 + timedelta(seconds=6 * i), float(i)) for i in range(600)]
    rows += [(2, T0 + timedelta(seconds=60 * i), float(-i)) for i in range(30)]
    live = spark.createDataFrame(rows, "sensor_id long, time timestamp, power_p1 double").withColumn(
        "power_p2", F.lit(None).cast("double")
    )
    got = dashboard.moving_average(
        live, {"pin1": "power_p1", "pin2": "power_p2"}, T0, T0 + timedelta(hours=2)
    )
    pdf = pd.DataFrame(rows, columns=["sensor_id", "time", "p"]).sort_values(["sensor_id", "time"])
    pdf["m"] = pdf.groupby("sensor_id")["p"].transform(lambda s: s.rolling(5, min_periods=1).mean())
    expected = {(r.sensor_id, r.time.to_pydatetime()): r.m for r in pdf.itertuples()}
    assert {(r.sensor_id, r.time): r.pin1 for r in got.collect()} == pytest.approx(expected)
