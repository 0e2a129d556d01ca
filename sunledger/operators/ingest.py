"""Storing readings: appends to the live table and day-batched ingestion of
the broker log that can be rerun without duplicating rows."""

from __future__ import annotations

from datetime import date, datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructField, StructType

from sunledger.functions.time import ts_lit
from sunledger.schemas import LIVE_COLUMNS, LIVE_SCHEMA
from sunledger.sources import messages as msg
from sunledger.sources.sinks import append_partitioned, replace_scope, with_date

STORED_LIVE_SCHEMA = StructType(LIVE_SCHEMA.fields + [StructField("date", DateType(), True)])

# Rows of a stored live file are ordered by date, sensor and time, so the
# Parquet min/max statistics of each row group cover a narrow range of
# sensors and times and later filters on them skip most of a file.
FILE_ORDER = ["date", "sensor_id", "time"]


def append_live(readings: DataFrame, table_path: str) -> None:
    """Append readings to the live table, partitioned by UTC date of time.

    Duplicates are kept exactly as received; nothing is merged.
    """
    rows = with_date(readings.select(*LIVE_COLUMNS)).hint("rebalance", "date").sortWithinPartitions(*FILE_ORDER)
    append_partitioned(rows, table_path, ["date"])


def read_live(spark: SparkSession, table_path: str) -> DataFrame:
    """Stored live table with its ``date`` partition column."""
    return spark.read.schema(STORED_LIVE_SCHEMA).parquet(table_path)


def staged_classes(messages: DataFrame, plans: DataFrame, sensors: DataFrame, path: str) -> tuple[DataFrame, DataFrame]:
    """Accepted readings (with received_at) and rejected messages (with reason).

    Both are read from one table written to ``path``, a fresh shared folder,
    so every payload is parsed once and a lost executor costs only a reread.
    """
    columns = [*LIVE_COLUMNS, "received_at", "seq", "reason"]
    value = F.when(F.col("reason").isNotNull(), F.col("value")).alias("value")
    classified = msg.classify_live(messages, plans, sensors).select(*columns, value)
    classified.write.mode("errorifexists").parquet(path)
    staged = messages.sparkSession.read.schema(classified.schema).parquet(path)
    return (
        staged.where(F.col("reason").isNull()).select(*LIVE_COLUMNS, "received_at"),
        staged.where(F.col("reason").isNotNull()).select(*msg.ENVELOPE, "value", "reason"),
    )


def ingest_days(
    messages: DataFrame,
    plans: DataFrame,
    sensors: DataFrame,
    table_path: str,
    quarantine_path: str,
    staging_path: str,
    days: list[date] | None = None,
) -> None:
    """Ingest the broker log in batches of one received UTC day.

    Each batch's accepted readings land in partitions ``date=<day of
    time>/ingest_day=<received day>`` and its rejects in the quarantine
    under ``ingest_day=<received day>``.  A batch replaces exactly what it
    wrote before: its partitions are overwritten and those it no longer
    produces are dropped.  ``days=None`` runs every batch in one job; the
    batches are disjoint, so that equals running each of them once.
    ``staging_path`` must be a fresh folder for each run.
    """
    log = messages
    if days is not None:
        # Ranges on received_at reach the Parquet scan as pushed filters.
        in_days = F.lit(False)
        for d in days:
            start = datetime(d.year, d.month, d.day, tzinfo=timezone.utc)
            in_days = in_days | (
                (F.col("received_at") >= ts_lit(start))
                & (F.col("received_at") < ts_lit(start + timedelta(days=1)))
            )
        log = log.where(in_days)
    accepted, rejected = staged_classes(log, plans, sensors, f"{staging_path}/classified")
    received = F.to_date("received_at")
    replace_scope(
        with_date(accepted.withColumn("ingest_day", received).drop("received_at")),
        table_path,
        ["date", "ingest_day"],
        "ingest_day",
        days,
        f"{staging_path}/accepted",
        order=["sensor_id", "time"],
    )
    rejected = rejected.withColumn("ingest_day", received)
    replace_scope(rejected, quarantine_path, ["ingest_day"], "ingest_day", days, f"{staging_path}/rejected")
