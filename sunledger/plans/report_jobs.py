"""Jobs: priced daily history, monthly and yearly reports and their audits."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from sunledger.operators import history_import, ingest, reports
from sunledger.plans import LAST_WHOLE_DAY, REPORT_CUTOVER
from sunledger.session import new_run_dir
from sunledger.sources.archive_csv import ARCHIVE_FIELDS, accepted_archive_rows, read_lines, write_history
from sunledger.sources.tables import Tables


def daily_report_of(spark: SparkSession, tables_dir: str, cutover: datetime = REPORT_CUTOVER, since: datetime | None = None) -> DataFrame:
    """Daily report rows (not yet projected) with the given cutover, from ``since`` on if given."""
    t = Tables(spark, tables_dir)
    return reports.daily_report(t("daily_archive"), t("live_readings"), t("tariff_plans"), cutover, since)


def run_daily_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Imported archive days merged with recent days after the cutover."""
    return daily_report_of(spark, tables_dir).select(*reports.DAILY_REPORT_COLUMNS)


def run_monthly_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly roll-up per sensor of the priced daily history."""
    return reports.monthly_report(daily_report_of(spark, tables_dir))


def run_yearly_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Yearly roll-up per sensor, from days, with the number of days."""
    return reports.yearly_report(daily_report_of(spark, tables_dir))


def run_report_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily report keys occurring in more than one row."""
    return reports.report_conflicts(daily_report_of(spark, tables_dir))


def run_unaccounted_energy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counter growth over the archive versus the energy its days account for."""
    return reports.unaccounted_energy(Tables(spark, tables_dir)("daily_archive"))


def run_build_reports_from_sources(spark: SparkSession, tables_dir: str, cutover: datetime = REPORT_CUTOVER) -> DataFrame:
    """First installation: import the history files, ingest the broker log
    and roll both up into priced monthly and yearly reports."""
    t = Tables(spark, tables_dir)
    sensors, plans = t("sensors"), t("tariff_plans")
    base = new_run_dir(spark, "first-installation")
    history = history_import.import_archive(t("archive_csv"), sensors, plans, f"{base}/archive")
    ingest.ingest_days(t("meter_messages"), plans, sensors, f"{base}/live", f"{base}/live_rejects", f"{base}/ingest")
    live = ingest.read_live(spark, f"{base}/live")
    return reports.period_reports(reports.daily_report(history.select(*ARCHIVE_FIELDS), live, plans, cutover))


def run_export_history_csv(
    spark: SparkSession, tables_dir: str, cutover: datetime = REPORT_CUTOVER, until: datetime = LAST_WHOLE_DAY
) -> DataFrame:
    """Save the whole daily history as CSV files for the history import and
    return the rows that the import reads from them."""
    t = Tables(spark, tables_dir)
    path = new_run_dir(spark, "history-export") + "/csv"
    write_history(reports.whole_history(t("daily_archive"), t("live_readings"), cutover, until), path)
    return accepted_archive_rows(read_lines(spark, path)).select(*ARCHIVE_FIELDS)


def run_fleet_daily_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily energy and credit of the whole fleet."""
    return reports.fleet_daily_report(daily_report_of(spark, tables_dir))
