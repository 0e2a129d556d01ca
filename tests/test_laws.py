"""Laws that tie the jobs together, checked on the bundled tables."""

import math

import pytest
from pyspark.sql import functions as F

from sunledger.plans import dashboard_jobs, monitoring_jobs, producer_jobs, report_jobs


@pytest.fixture(params=["sf", "odd"])
def data(request, tables_dir, odd_dir):
    return tables_dir if request.param == "sf" else odd_dir


def test_yearly_energy_is_the_sum_of_its_months(spark, data):
    monthly = report_jobs.run_monthly_report(spark, data)
    yearly = report_jobs.run_yearly_report(spark, data)
    months = {
        (r.y, r.sensor_id): r.e
        for r in monthly.groupBy(F.year("time").alias("y"), "sensor_id").agg(F.sum("energy_sum").alias("e")).collect()
    }
    for r in yearly.collect():
        m = months[(r.time.year, r.sensor_id)]
        if r.energy_sum is None:
            assert m is None
        else:
            assert math.isclose(r.energy_sum, m, rel_tol=1e-9, abs_tol=1e-6)


def test_alerts_alternate_starting_with_offline(spark, data):
    alerts = monitoring_jobs.run_availability_alerts(spark, data).collect()
    by_sensor = {}
    for r in sorted(alerts, key=lambda r: (r.sensor_id, r.received_at, r.seq)):
        by_sensor.setdefault(r.sensor_id, []).append(r.alarm)
    assert by_sensor
    for alarms in by_sensor.values():
        assert alarms == [1 - i % 2 for i in range(len(alarms))]


def test_polls_are_efficient_or_rejected(spark, data):
    polls = spark.read.parquet(f"{data}/polls.parquet").count()
    kept = producer_jobs.run_poll_efficiency(spark, data).count()
    rejected = producer_jobs.run_poll_rejects(spark, data).count()
    assert kept + rejected == polls


def test_stale_sensors_are_those_without_a_latest_reading(spark, data):
    stale = {r.sensor_id for r in dashboard_jobs.run_stale_sensors(spark, data).collect()}
    latest = {r.sensor_id for r in dashboard_jobs.run_latest_energy(spark, data).collect()}
    registered = {r.id for r in spark.read.parquet(f"{data}/sensors.parquet").collect()}
    assert stale == registered - latest


def test_state_payloads_decode_to_their_states(spark, data):
    from sunledger.operators import monitoring, polls
    from sunledger.schemas import STATE_FIELDS
    from sunledger.sources import messages as msg

    log = spark.read.parquet(f"{data}/meter_messages.parquet")
    changes = monitoring.state_changes(log)
    payloads = polls.state_payload(changes).select(
        "sensor_id", "received_at", "seq", F.lit("dev/x/state").alias("topic"), F.col("payload").alias("value")
    )
    decoded = msg.decode_state_messages(payloads)
    key = ["sensor_id", "seq", *STATE_FIELDS]
    assert sorted(map(tuple, decoded.select(*key).collect()), key=str) == sorted(
        map(tuple, changes.select(*key).collect()), key=str
    )
