"""Jobs: state changes, availability alerts, status, heartbeat inference,
poll error throttling and counter resets."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, IntegerType, LongType, StringType, StructField, StructType, TimestampType

from sunledger.operators import monitoring
from sunledger.plans import SNAPSHOT_NOW
from sunledger.session import new_run_dir
from sunledger.sources.sinks import read_if_written, replace_partitions
from sunledger.sources.tables import Tables


def run_state_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """State messages that change a state, the first one and reconnects."""
    return monitoring.state_changes(Tables(spark, tables_dir)("meter_messages"))


ALERT_COLUMNS = ["sensor_id", "received_at", "seq", "alarm", "status"]


def write_alert_outbox(alerts: DataFrame, outbox: str) -> None:
    """Write notification rows for alerts into the outbox, one partition per
    UTC date of the alert; rerunning replaces the dates it covers."""
    rows = monitoring.alert_notifications(alerts).withColumn("date", F.to_date("received_at"))
    replace_partitions(rows, outbox, ["date"])


def run_availability_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Offline and recovery alerts from a per-sensor latch, written as
    notification rows to an outbox and read back."""
    outbox = new_run_dir(spark, "alert-outbox")
    write_alert_outbox(monitoring.availability_alerts(Tables(spark, tables_dir)("meter_messages")), outbox)
    return read_outbox(spark, outbox).select(*ALERT_COLUMNS)


def read_outbox(spark: SparkSession, outbox: str) -> DataFrame:
    """Notification rows of an alert outbox (empty when no alert was raised)."""
    schema = StructType(
        [
            StructField("sensor_id", LongType()),
            StructField("received_at", TimestampType()),
            StructField("seq", LongType()),
            StructField("alarm", IntegerType()),
            StructField("status", StringType()),
            StructField("subject", StringType()),
            StructField("body", StringType()),
            StructField("priority", StringType()),
            StructField("date", DateType()),
        ]
    )
    return read_if_written(spark, outbox, schema)


def run_alarm_episodes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which alarm state each inverter reported, from when until when."""
    return monitoring.alarm_episodes(Tables(spark, tables_dir)("meter_messages"))


def run_current_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest status message of each sensor."""
    return monitoring.current_status(Tables(spark, tables_dir)("meter_messages"))


def run_infer_status(spark: SparkSession, tables_dir: str, now: datetime = SNAPSHOT_NOW) -> DataFrame:
    """Online and offline events inferred from keepalive heartbeats."""
    return monitoring.infer_status(Tables(spark, tables_dir)("heartbeats"), now)


def run_throttle_poll_errors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First five failures of each unbroken run of failed polls."""
    return monitoring.throttle_poll_errors(Tables(spark, tables_dir)("polls"))


def run_counter_resets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings where a sensor's lifetime counter goes down."""
    return monitoring.counter_resets(Tables(spark, tables_dir)("live_readings"))


def run_sensor_uptime(spark: SparkSession, tables_dir: str, now: datetime = SNAPSHOT_NOW) -> DataFrame:
    """Seconds of contact per sensor and UTC day from keepalive heartbeats."""
    return monitoring.sensor_uptime(Tables(spark, tables_dir)("heartbeats"), now)
