from datetime import datetime, timedelta

import pytest

from sunledger.operators import monitoring
from sunledger.plans import duckdb_sql, monitoring_jobs
from sunledger.schemas import HEARTBEATS_SCHEMA, MESSAGES_SCHEMA, POLLS_SCHEMA

from conftest import compare_with_sql

JOBS = [
    (monitoring_jobs.run_state_changes, duckdb_sql.STATE_CHANGES_SQL),
    (monitoring_jobs.run_availability_alerts, duckdb_sql.AVAILABILITY_ALERTS_SQL),
    (monitoring_jobs.run_current_status, duckdb_sql.CURRENT_STATUS_SQL),
    (monitoring_jobs.run_infer_status, duckdb_sql.INFER_STATUS_SQL),
    (monitoring_jobs.run_throttle_poll_errors, duckdb_sql.THROTTLE_POLL_ERRORS_SQL),
    (monitoring_jobs.run_counter_resets, duckdb_sql.COUNTER_RESETS_SQL),
    (monitoring_jobs.run_sensor_uptime, duckdb_sql.SENSOR_UPTIME_SQL),
]


@pytest.mark.parametrize("job, sql", JOBS, ids=[j.__name__ for j, _ in JOBS])
@pytest.mark.parametrize("which", ["sf", "odd"])
def test_jobs_match_sql(spark, tables_dir, odd_dir, job, sql, which):
    d = tables_dir if which == "sf" else odd_dir
    compare_with_sql(job(spark, d), sql, d)


T0 = datetime(2023, 1, 1, 10, 0)


def log(spark, items, chunk_minutes=1):
    """(topic suffix, value) messages one minute apart, so they span chunks."""
    rows = [(1, T0 + timedelta(minutes=i * chunk_minutes), i, f"pv/x/{k}", v) for i, (k, v) in enumerate(items)]
    return spark.createDataFrame(rows, MESSAGES_SCHEMA)


def state(s):
    return f'[{{"global_state":"{s}","inverter_state":"Run","ch1_state":"MPPT","ch2_state":"MPPT","alarm_state":"None"}}]'


def test_state_changes_example(spark):
    msgs = log(spark, [("state", state("A")), ("state", state("A")), ("state", state("B")),
                       ("status", "online"), ("state", state("B")), ("state", state("A"))])
    got = [(r.seq, r.reconnected) for r in monitoring.state_changes(msgs, chunk_seconds=120).orderBy("seq").collect()]
    assert got == [(0, False), (2, False), (4, True), (5, False)]


def test_availability_latch_example(spark):
    msgs = log(spark, [("status", v) for v in ["online", "offline", "offline", "junk", "online", "online"]])
    got = [(r.seq, r.alarm) for r in monitoring.availability_alerts(msgs, chunk_seconds=60).orderBy("seq").collect()]
    assert got == [(1, 1), (4, 0)]


def test_throttle_example(spark):
    oks = [False] * 7 + [True] + [False] * 2
    rows = [(1, T0 + timedelta(minutes=i), i) + (None,) * 25 + (None, ok, None if ok else "e") for i, ok in enumerate(oks)]
    polls = spark.createDataFrame(rows, POLLS_SCHEMA)
    got = [r.seq for r in monitoring.throttle_poll_errors(polls, chunk_seconds=120).orderBy("seq").collect()]
    assert got == [0, 1, 2, 3, 4, 8, 9]


def test_infer_status_example(spark):
    beats = spark.createDataFrame([(1, T0 + timedelta(seconds=s)) for s in (0, 60, 300, 300)], HEARTBEATS_SCHEMA)
    got = sorted((r.time, r.status) for r in monitoring.infer_status(beats, T0 + timedelta(seconds=330)).collect())
    assert got == [(T0, "online"), (T0 + timedelta(seconds=150), "offline"), (T0 + timedelta(seconds=300), "online")]


def test_exactly_one_gap_extends_session(spark):
    beats = spark.createDataFrame([(1, T0 + timedelta(seconds=90)), (1, T0)], HEARTBEATS_SCHEMA)
    got = sorted((r.time, r.status) for r in monitoring.infer_status(beats, T0 + timedelta(hours=1), chunk_seconds=60).collect())
    assert got == [(T0, "online"), (T0 + timedelta(seconds=180), "offline")]


def test_alert_notifications_and_outbox(spark, tables_dir):
    got = monitoring_jobs.run_availability_alerts(spark, tables_dir)
    assert got.columns == ["sensor_id", "received_at", "seq", "alarm", "status"]
    msgs = log(spark, [("status", "offline"), ("status", "online")])
    rows = monitoring.alert_notifications(monitoring.availability_alerts(msgs)).orderBy("seq").collect()
    assert [r.subject for r in rows] == ["Sensor 1 is offline", "Sensor 1 is online"]
    assert rows[0].body == "Offline event at 2023-01-01 10:00:00.000 UTC" and rows[0].priority == "high"


def test_uptime_splits_sessions_at_midnight(spark):
    night = datetime(2023, 1, 1, 23, 59, 0)
    beats = spark.createDataFrame([(1, night), (1, night + timedelta(seconds=60))], HEARTBEATS_SCHEMA)
    got = sorted((r.day.day, r.uptime_seconds) for r in monitoring.sensor_uptime(beats, night + timedelta(hours=1)).collect())
    assert got == [(1, 60.0), (2, 90.0)]
