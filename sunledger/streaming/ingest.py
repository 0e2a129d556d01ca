"""Continuous ingestion of the broker log into the live table.

Each micro-batch is decoded, its tariff resolved by payment and its sensor
checked against the dimension; accepted readings are appended to the live
table partitioned by UTC date, rejects go to a quarantine with their
reason.  Both are written under the micro-batch id with dynamic partition
overwrite, so a batch replayed from the checkpoint replaces its own output
and a restart neither loses nor duplicates rows.  The classified batch is
kept for the two writes so each payload is parsed once.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from sunledger.operators.ingest import FILE_ORDER, STORED_LIVE_SCHEMA
from sunledger.schemas import LIVE_COLUMNS, MESSAGES_SCHEMA
from sunledger.sources import messages as msg
from sunledger.sources.sinks import with_date
from sunledger.streaming.sinks import batch_writer, read_batches, run_available


def ingest_batch(
    plans: DataFrame, sensors: DataFrame, table_path: str, quarantine_path: str, merge_every: int = 500
) -> Callable[[DataFrame, int], None]:
    """foreachBatch function storing one micro-batch of broker messages."""
    store_readings = batch_writer(table_path, ["date"], FILE_ORDER[1:], merge_every)
    store_rejects = batch_writer(quarantine_path, merge_every=merge_every)

    def store(batch: DataFrame, batch_id: int) -> None:
        classified = msg.classify_live(batch, plans, sensors).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            accepted = classified.where(F.col("reason").isNull()).select(*LIVE_COLUMNS)
            store_readings(with_date(accepted).sortWithinPartitions(*FILE_ORDER), batch_id)
            rejected = classified.where(F.col("reason").isNotNull())
            store_rejects(rejected.select(*msg.ENVELOPE, "value", "reason"), batch_id)
        finally:
            classified.unpersist()

    return store


def ingest_stream(
    messages: DataFrame,
    plans: DataFrame,
    sensors: DataFrame,
    table_path: str,
    quarantine_path: str,
    checkpoint: str,
    every: str | None = None,
) -> None:
    """Consume everything available in the broker log stream into the live
    table; call again with the same checkpoint to continue.  With ``every``
    (such as "30 seconds") it runs until it is stopped."""
    run_available(messages, ingest_batch(plans, sensors, table_path, quarantine_path), checkpoint, every=every)


def read_ingested(spark: SparkSession, table_path: str) -> DataFrame:
    """The live table that ``ingest_stream`` keeps, with ``date`` and ``batch_id``."""
    return read_batches(spark, table_path, STORED_LIVE_SCHEMA)


def read_quarantine(spark: SparkSession, quarantine_path: str) -> DataFrame:
    """Messages that ``ingest_stream`` rejected, with the reason."""
    fields = [MESSAGES_SCHEMA[name] for name in (*msg.ENVELOPE, "value")]
    return read_batches(spark, quarantine_path, StructType([*fields, StructField("reason", StringType())]))
