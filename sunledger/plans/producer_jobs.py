"""Jobs: device polls to published payloads, and state change payloads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sunledger.operators import monitoring, polls
from sunledger.schemas import MEASURES
from sunledger.sources.tables import Tables


def run_complete_polls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Device polls in which every field was read."""
    return polls.complete_polls(Tables(spark, tables_dir)("polls"))


def run_poll_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Why each discarded poll failed."""
    return polls.poll_rejects(Tables(spark, tables_dir)("polls"))


def run_poll_efficiency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Efficiency of each complete poll with DC power."""
    return polls.poll_efficiency(Tables(spark, tables_dir)("polls")).select(
        "sensor_id", "time", "seq", "efficiency"
    )


def run_quantize_polls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted polls rounded to their published decimals."""
    return polls.quantize_polls(Tables(spark, tables_dir)("polls")).select(
        "sensor_id", "time", "seq", *MEASURES
    )


def run_publish_live_payloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Live message payloads the devices would publish for their polls."""
    return polls.publish_live_payloads(Tables(spark, tables_dir)("polls"))


def run_export_state_payloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """State payloads of the kept state changes."""
    return polls.state_payload(monitoring.state_changes(Tables(spark, tables_dir)("meter_messages")))
