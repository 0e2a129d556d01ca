"""Five-minute power of the last days, kept in a site's store for its power chart.

A bucket counts the readings received until ``OPEN`` after its start; later
ones never reach it.  That rule does not depend on when runs take place: one
run makes up for those missed before it, with the result they would have left.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sunledger.functions.time import as_utc, ceil_instant, floor_instant, floor_time, ts_lit
from sunledger.operators import maintenance
from sunledger.operators.daily_store import STORE_LIVE_SCHEMA, finish_run, ingest_new
from sunledger.operators.rollups import power_5m
from sunledger.schemas import POWER_5M_COLUMNS, POWER_5M_SCHEMA
from sunledger.session import new_run_dir
from sunledger.sources.sinks import read_if_written

WIDTH = timedelta(minutes=5)
OPEN = timedelta(hours=3)
SETTLE = timedelta(minutes=10)
KEEP = timedelta(days=3)


def read_power(spark: SparkSession, store: str) -> DataFrame:
    """Five-minute power table of a store."""
    return read_if_written(spark, f"{store}/power", maintenance.stored_schema(POWER_5M_SCHEMA)).select(*POWER_5M_COLUMNS)


def run_power(
    spark: SparkSession, store: str, messages: DataFrame, plans: DataFrame, sensors: DataFrame, now: datetime, keep: timedelta = KEEP
) -> None:
    """One run at ``now`` on the tables that earlier runs left in ``store``.

    Ingests what arrived since the last run, replaces the buckets that could
    still change since then, up to ``SETTLE`` before ``now``, and removes those
    older than ``keep``.  Repeating the latest run changes nothing.
    """
    now = as_utc(now)
    staging = new_run_dir(spark, "power-run")
    ingest_new(store, messages, plans, sensors, now, staging)
    # The run that left the newest bucket took place SETTLE after it or later.
    newest = read_power(spark, store).agg(F.max(F.unix_seconds("bucket_5m"))).first()[0]
    oldest = now - keep
    if newest is not None:
        last_run = datetime.fromtimestamp(newest, now.tzinfo) + SETTLE
        oldest = max(oldest, min(now, last_run) - OPEN)
    start, end = ceil_instant(oldest, WIDTH), floor_instant(now - SETTLE, WIDTH) + WIDTH
    live = read_if_written(spark, f"{store}/live", STORE_LIVE_SCHEMA)
    live = live.where(F.col("date").between(start.date(), end.date()))
    in_time = live.where(F.col("received_at") <= floor_time("time", int(WIDTH.total_seconds())) + F.lit(OPEN))
    maintenance.refresh(spark, f"{store}/power", POWER_5M_SCHEMA, "bucket_5m", in_time, power_5m, start, end, f"{staging}/power")
    maintenance.expire(spark, f"{store}/power", POWER_5M_SCHEMA, "bucket_5m", now, keep, f"{staging}/kept")
    finish_run(spark, store, now)
