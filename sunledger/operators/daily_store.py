"""Operating a site's stored tables day after day.

A store is one folder with these tables:

* ``live``: accepted readings by ``date`` and ``batch``, with their time of receipt;
* ``rejects``: messages that cannot be stored, with their reason;
* ``daily``: daily energy by ``date``, kept when raw readings expire;
* ``changes``: which of its dates were replaced, and in which run;
* ``runs``: up to which instant messages were ingested;
* ``power``: five-minute power of the last days, where ``power_store`` keeps it.

A batch is named after the instant its messages start from, so a run that is
repeated after a failure replaces what the failed one wrote.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, LongType, StructField, StructType, TimestampType

from sunledger.functions.time import as_utc, day_bucket, day_floor, ts_lit
from sunledger.operators import maintenance
from sunledger.operators.ingest import staged_classes
from sunledger.operators.rollups import daily_energy
from sunledger.schemas import DAILY_COLUMNS, DAILY_SCHEMA, LIVE_SCHEMA
from sunledger.session import new_run_dir
from sunledger.sources.sinks import read_if_written, replace_partitions, replace_scope, stored_dates, with_date

STORE_LIVE_SCHEMA = StructType(LIVE_SCHEMA.fields + [StructField("received_at", TimestampType()), StructField("date", DateType()), StructField("batch", LongType())])
RUNS_SCHEMA = StructType([StructField("until", TimestampType())])
CHANGES_SCHEMA = StructType([StructField("date", DateType()), StructField("changed_at", TimestampType())])
REFRESHED_DAYS = 2
KEEP = timedelta(days=10)


def read_daily(spark: SparkSession, store: str) -> DataFrame:
    """Daily table of a store."""
    return read_if_written(spark, f"{store}/daily", maintenance.stored_schema(DAILY_SCHEMA))


def log_changes(spark: SparkSession, store: str, dates: DataFrame, now: datetime) -> None:
    """Note that the run at ``now`` replaced these ``date`` values of the daily table."""
    dates.select("date").distinct().withColumn("changed_at", ts_lit(now)).coalesce(1).write.mode("append").parquet(f"{store}/changes")


def read_changes(spark: SparkSession, store: str) -> DataFrame:
    return read_if_written(spark, f"{store}/changes", CHANGES_SCHEMA)


def ingest_new(store: str, messages: DataFrame, plans: DataFrame, sensors: DataFrame, now: datetime, staging: str) -> None:
    """Store the messages received up to ``now`` that no earlier run ingested.

    Call ``finish_run`` when all that builds on them is written.
    """
    spark = messages.sparkSession
    runs = read_if_written(spark, f"{store}/runs", RUNS_SCHEMA)
    batch = runs.agg(F.max(F.unix_micros("until"))).first()[0]
    new = messages.where(F.col("received_at") <= ts_lit(now))
    if batch is not None:
        new = new.where(F.col("received_at") > F.timestamp_micros(F.lit(batch)))
    accepted, rejected = staged_classes(new, plans, sensors, f"{staging}/classified")
    rows = with_date(accepted).withColumn("batch", F.lit(batch or 0).cast("long"))
    replace_partitions(rows.sortWithinPartitions("date", "sensor_id", "time"), f"{store}/live", ["date", "batch"])
    replace_partitions(rejected.withColumn("batch", F.lit(batch or 0).cast("long")), f"{store}/rejects", ["batch"])


def finish_run(spark: SparkSession, store: str, now: datetime) -> None:
    """Let the next run start from the messages received after ``now``."""
    spark.createDataFrame([(as_utc(now),)], RUNS_SCHEMA).coalesce(1).write.mode("append").parquet(f"{store}/runs")


def _expire(spark: SparkSession, store: str, oldest: datetime, staging: str) -> None:
    """Drop dates before ``oldest`` from the live table and trim its own date."""
    path = f"{store}/live"
    dates = [d for d in stored_dates(spark, path, STORE_LIVE_SCHEMA) if d <= as_utc(oldest).date()]
    if dates:
        live = spark.read.schema(STORE_LIVE_SCHEMA).parquet(path)
        kept = live.where((F.col("date") == F.lit(as_utc(oldest).date())) & (F.col("time") >= ts_lit(oldest)))
        replace_scope(kept, path, ["date", "batch"], "date", dates, staging, order=["sensor_id", "time"])


def run_day(
    spark: SparkSession, store: str, messages: DataFrame, plans: DataFrame, sensors: DataFrame, now: datetime,
    keep: timedelta = KEEP, ties: str = "smallest",
) -> None:
    """One run at ``now`` on the tables that earlier runs left in ``store``.

    Ingests what arrived since the last run, replaces the two whole UTC days
    before ``now`` in the daily table, and removes readings older than
    ``keep``.  ``ties`` is that of ``daily_energy``.  The first run creates the tables; repeating the latest run
    changes nothing.
    """
    staging = new_run_dir(spark, "store-run")
    ingest_new(store, messages, plans, sensors, now, staging)
    today = day_floor(now)
    days = [(today - timedelta(days=n)).date() for n in range(1, REFRESHED_DAYS + 1)]
    live = read_if_written(spark, f"{store}/live", STORE_LIVE_SCHEMA).where(F.col("date").isin(days))
    fresh = with_date(daily_energy(live, ties=ties).select(*DAILY_COLUMNS), "bucket_1d")
    replace_scope(fresh, f"{store}/daily", ["date"], "date", days, f"{staging}/daily")
    log_changes(spark, store, spark.createDataFrame([(day,) for day in days], "date date"), now)
    _expire(spark, store, now - keep, f"{staging}/kept")
    finish_run(spark, store, now)


def repair_late_days(
    spark: SparkSession, store: str, messages: DataFrame, plans: DataFrame, sensors: DataFrame,
    first_day: datetime, now: datetime, closing: timedelta = timedelta(days=REFRESHED_DAYS, hours=2),
) -> DataFrame:
    """Rebuild stored days that miss readings received after they were closed.

    A day closes ``closing`` after its midnight.  For every day from
    ``first_day`` on that is closed at ``now``, each sensor and plan with late
    readings is computed anew from the broker log, whose messages outlive the
    raw readings, and replaces its stored row.  Returns one row for each with
    the number of late readings and the energy that was stored before.
    """
    staging = new_run_dir(spark, "repair")
    keys = ["bucket_1d", "sensor_id", "plan_id"]
    accepted, _ = staged_classes(messages, plans, sensors, f"{staging}/classified")
    closed = (F.col("time") >= ts_lit(day_floor(first_day))) & (day_bucket("time") + F.lit(closing) <= ts_lit(now))
    readings = accepted.where(closed).withColumn("bucket_1d", day_bucket("time"))
    late = readings.where(F.col("received_at") > F.col("bucket_1d") + F.lit(closing)).groupBy(*keys)
    late = late.agg(F.count("*").alias("late_readings"))
    stored = read_daily(spark, store)
    before = stored.select(*keys, F.col("energy_1d").alias("stored_energy"))
    rebuilt = daily_energy(readings.join(late, keys, "left_semi")).join(late, keys).join(before, keys, "left")
    rebuilt = rebuilt.select(*keys, "late_readings", "stored_energy", *(c for c in DAILY_COLUMNS if c not in keys))
    rebuilt.write.mode("errorifexists").parquet(f"{staging}/repairs")
    repairs = spark.read.schema(rebuilt.schema).parquet(f"{staging}/repairs")
    new = with_date(repairs.select(*DAILY_COLUMNS), "bucket_1d")
    others = stored.join(new.select("date").distinct(), "date", "left_semi").join(new, keys, "left_anti")
    replace_scope(others.select(*new.columns).union(new), f"{store}/daily", ["date"], "date", [], f"{staging}/days")
    log_changes(spark, store, new, now)
    return repairs
