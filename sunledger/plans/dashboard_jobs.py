"""Jobs: the monitoring dashboard's panels and the per-sensor fleet overview."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from sunledger.operators import dashboard, reports, rollups
from sunledger.plans import REPORT_CUTOVER, SNAPSHOT_NOW
from sunledger.plans.report_jobs import daily_report_of
from sunledger.functions.time import month_floor
from sunledger.session import materialize
from sunledger.sources.tables import Tables


def run_latest_energy(spark: SparkSession, tables_dir: str, now: datetime = SNAPSHOT_NOW) -> DataFrame:
    """Newest lifetime counter of each sensor within five seconds before now."""
    return dashboard.latest_value(Tables(spark, tables_dir)("live_readings"), "total_energy", now)


def run_latest_power(spark: SparkSession, tables_dir: str, now: datetime = SNAPSHOT_NOW) -> DataFrame:
    """Newest AC power of each sensor within five seconds before now."""
    return dashboard.latest_value(Tables(spark, tables_dir)("live_readings"), "grid_power", now)


def run_energy_today(spark: SparkSession, tables_dir: str, now: datetime = SNAPSHOT_NOW) -> DataFrame:
    """Energy produced so far today per sensor."""
    return dashboard.energy_today(Tables(spark, tables_dir)("live_readings"), now)


def run_month_to_date_credit(spark: SparkSession, tables_dir: str, now: datetime = SNAPSHOT_NOW) -> DataFrame:
    """Credit earned this month per sensor, excluding the 1st."""
    return dashboard.month_to_date_credit(daily_report_of(spark, tables_dir, since=month_floor(now)), now)


def run_average_monthly_credit(spark: SparkSession, tables_dir: str, now: datetime = SNAPSHOT_NOW) -> DataFrame:
    """Mean monthly credit per sensor over all months of history."""
    return dashboard.average_monthly_credit(reports.monthly_report(daily_report_of(spark, tables_dir)), now)


def run_daily_series(spark: SparkSession, tables_dir: str, now: datetime = SNAPSHOT_NOW) -> DataFrame:
    """Daily energy and credit of the last twelve days."""
    return dashboard.daily_series(daily_report_of(spark, tables_dir, since=now - timedelta(days=12)), now)


def run_monthly_series(spark: SparkSession, tables_dir: str, now: datetime = SNAPSHOT_NOW) -> DataFrame:
    """Monthly energy and credit of the last 366 days."""
    return dashboard.monthly_series(reports.monthly_report(daily_report_of(spark, tables_dir)), now)


def run_power_series(spark: SparkSession, tables_dir: str, now: datetime = SNAPSHOT_NOW) -> DataFrame:
    """Five-minute mean power of the last twelve hours."""
    live = dashboard.time_range(
        Tables(spark, tables_dir)("live_readings"), now - timedelta(hours=12), now + timedelta(minutes=5)
    )
    return dashboard.power_series(rollups.power_5m(live), now)


def run_dc_power_moving_average(spark: SparkSession, tables_dir: str, now: datetime = SNAPSHOT_NOW) -> DataFrame:
    """Trailing five-reading mean of both DC powers over the last fifteen minutes."""
    return dashboard.moving_average(
        Tables(spark, tables_dir)("live_readings"),
        {"pin1": "power_p1", "pin2": "power_p2"},
        now - timedelta(minutes=15),
        now,
    )


def run_series_summary(spark: SparkSession, tables_dir: str, now: datetime = SNAPSHOT_NOW) -> DataFrame:
    """Mean, maximum and minimum of each dashboard series per sensor."""
    daily = materialize(daily_report_of(spark, tables_dir))
    return dashboard.series_summary(
        dashboard.daily_series(daily, now), dashboard.monthly_series(reports.monthly_report(daily), now)
    )


def run_power_band(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each reading's AC power with its gauge colour band."""
    return dashboard.power_band(Tables(spark, tables_dir)("live_readings"))


def run_live_in_range(
    spark: SparkSession,
    tables_dir: str,
    start: datetime = SNAPSHOT_NOW - timedelta(hours=12),
    end: datetime = SNAPSHOT_NOW,
) -> DataFrame:
    """Live readings between two instants, both ends included."""
    return dashboard.time_range(Tables(spark, tables_dir)("live_readings"), start, end)


def run_stale_sensors(spark: SparkSession, tables_dir: str, now: datetime = SNAPSHOT_NOW) -> DataFrame:
    """Registered sensors with no reading in the last five seconds."""
    t = Tables(spark, tables_dir)
    return dashboard.stale_sensors(t("sensors"), t("live_readings"), now)


def run_fleet_dashboard(
    spark: SparkSession, tables_dir: str, now: datetime = SNAPSHOT_NOW, cutover: datetime = REPORT_CUTOVER
) -> DataFrame:
    """One overview row per registered sensor."""
    t = Tables(spark, tables_dir)
    live = t("live_readings")
    daily = materialize(daily_report_of(spark, tables_dir, cutover))
    return dashboard.fleet_dashboard(
        t("sensors"),
        dashboard.live_panels(live, now),
        dashboard.month_to_date_credit(daily, now),
        dashboard.average_monthly_credit(reports.monthly_report(daily), now),
    )
