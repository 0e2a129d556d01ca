"""Jobs: operating a site's stored tables day after day."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession

from sunledger.operators import daily_store, power_store, report_store
from sunledger.plans import REPORT_CUTOVER
from sunledger.schemas import DAILY_COLUMNS
from sunledger.session import new_run_dir
from sunledger.sources.tables import Tables

# Nightly runs over the bundled snapshot, from its first messages to its end.
FIRST_RUN = datetime(2022, 12, 26, 2, tzinfo=timezone.utc)
LAST_RUN = datetime(2023, 1, 31, 2, tzinfo=timezone.utc)
FIRST_POWER_RUN = datetime(2023, 1, 28, 12, tzinfo=timezone.utc)
LAST_POWER_RUN = datetime(2023, 1, 31, 12, tzinfo=timezone.utc)


def _inputs(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    t = Tables(spark, tables_dir)
    return t("meter_messages"), t("tariff_plans"), t("sensors")


def run_store_day(spark: SparkSession, tables_dir: str, store: str, now: datetime) -> DataFrame:
    """One run at ``now`` on the stored tables in ``store``; returns its daily table."""
    daily_store.run_day(spark, store, *_inputs(spark, tables_dir), now)
    return daily_store.read_daily(spark, store).select(*DAILY_COLUMNS)


def _operated_store(spark: SparkSession, tables_dir: str, first: datetime, last: datetime) -> str:
    store = new_run_dir(spark, "store")
    for day in range((last - first).days + 1):
        run_store_day(spark, tables_dir, store, first + timedelta(days=day))
    return store


def run_operate_daily_store(
    spark: SparkSession, tables_dir: str, first: datetime = FIRST_RUN, last: datetime = LAST_RUN
) -> DataFrame:
    """Daily table of a new store after one run a day from ``first`` to ``last``."""
    return daily_store.read_daily(spark, _operated_store(spark, tables_dir, first, last)).select(*DAILY_COLUMNS)


def run_repair_late_days(
    spark: SparkSession, tables_dir: str, first: datetime = FIRST_RUN, last: datetime = LAST_RUN
) -> DataFrame:
    """Days of such a store that readings reached too late, after their repair."""
    store = _operated_store(spark, tables_dir, first, last)
    first_day = first - timedelta(days=daily_store.REFRESHED_DAYS)
    return daily_store.repair_late_days(spark, store, *_inputs(spark, tables_dir), first_day, last)


def run_report_day(spark: SparkSession, tables_dir: str, store: str, now: datetime, cutover: datetime = REPORT_CUTOVER) -> DataFrame:
    """One run at ``now`` on the stored tables in ``store``, reports included; returns the reports."""
    messages, plans, sensors = _inputs(spark, tables_dir)
    daily_store.run_day(spark, store, messages, plans, sensors, now, ties="lowest")
    report_store.refresh_reports(spark, store, Tables(spark, tables_dir)("daily_archive"), plans, cutover, now)
    return report_store.read_reports(spark, store)


def run_operate_report_store(
    spark: SparkSession, tables_dir: str, first: datetime = FIRST_RUN, last: datetime = LAST_RUN
) -> DataFrame:
    """Monthly and yearly reports of a new store after one run a day from ``first`` to ``last``."""
    store = new_run_dir(spark, "report-store")
    for day in range((last - first).days + 1):
        run_report_day(spark, tables_dir, store, first + timedelta(days=day))
    return report_store.read_reports(spark, store)


def run_power_refresh(spark: SparkSession, tables_dir: str, store: str, now: datetime) -> DataFrame:
    """One run at ``now`` on the stored five-minute power in ``store``; returns the power table."""
    power_store.run_power(spark, store, *_inputs(spark, tables_dir), now)
    return power_store.read_power(spark, store)


def run_operate_power_store(
    spark: SparkSession, tables_dir: str, first: datetime = FIRST_POWER_RUN, last: datetime = LAST_POWER_RUN, every: timedelta = timedelta(hours=6)
) -> DataFrame:
    """Five-minute power of a new store as runs every five minutes from ``first`` to ``last`` leave it.

    Runs take place ``every`` so often; each makes up for those missed before it.
    """
    store = new_run_dir(spark, "power-store")
    for n in range((last - first) // every + 1):
        run_power_refresh(spark, tables_dir, store, first + n * every)
    return run_power_refresh(spark, tables_dir, store, last) if (last - first) % every else power_store.read_power(spark, store)
