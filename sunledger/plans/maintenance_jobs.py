"""Jobs: retention, incremental refresh and backfill of stored tables, and
the publishing of the daily, monthly and yearly reports.

Each ``run_*`` job stores the given table in a fresh folder under the
session's shared folder (``spark.checkpoint.dir``), applies the maintenance
step there and returns the stored table as read back afterwards.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import BooleanType, LongType, StringType, StructField, StructType

from sunledger.operators import maintenance, reports, rollups
from sunledger.plans import REPORT_CUTOVER, SNAPSHOT_NOW
from sunledger.schemas import DAILY_COLUMNS, DAILY_SCHEMA, LIVE_COLUMNS, LIVE_SCHEMA, POWER_5M_COLUMNS, POWER_5M_SCHEMA
from sunledger.session import new_run_dir
from sunledger.sources.sinks import commit_version, stage_version
from sunledger.sources.tables import Tables

# Raw readings are kept ten days, five-minute buckets three days.
LIVE_RETENTION = timedelta(days=10)
POWER_RETENTION = timedelta(days=3)

# Refresh ranges relative to now: daily buckets from now - 3 days to
# now - 1 hour, five-minute buckets from now - 3 hours to now - 1 minute.
DAILY_REFRESH = (timedelta(days=3), timedelta(hours=1), timedelta(days=1))
POWER_REFRESH = (timedelta(hours=3), timedelta(minutes=1), timedelta(minutes=5))


def power_table(live: DataFrame) -> DataFrame:
    return rollups.power_5m(live).select(*POWER_5M_COLUMNS)


def run_expire_live_readings(spark: SparkSession, tables_dir: str, now: datetime = SNAPSHOT_NOW) -> DataFrame:
    """Live table after dropping readings older than ten days before now."""
    base = new_run_dir(spark, "expire-live")
    table = f"{base}/live"
    maintenance.write_stored(Tables(spark, tables_dir)("live_readings"), table, "time")
    maintenance.expire(spark, table, LIVE_SCHEMA, "time", now, LIVE_RETENTION, f"{base}/staging")
    return maintenance.read_stored(spark, table, LIVE_SCHEMA).select(*LIVE_COLUMNS)


def run_expire_power_buckets(spark: SparkSession, tables_dir: str, now: datetime = SNAPSHOT_NOW) -> DataFrame:
    """Five-minute power table after dropping buckets older than three days."""
    base = new_run_dir(spark, "expire-power")
    table = f"{base}/power_5m"
    maintenance.write_stored(power_table(Tables(spark, tables_dir)("live_readings")), table, "bucket_5m")
    maintenance.expire(spark, table, POWER_5M_SCHEMA, "bucket_5m", now, POWER_RETENTION, f"{base}/staging")
    return maintenance.read_stored(spark, table, POWER_5M_SCHEMA).select(*POWER_5M_COLUMNS)


def refresh_daily_table(
    spark: SparkSession, table: str, live: DataFrame, start: datetime, end: datetime, staging: str
) -> None:
    """Replace the stored daily buckets in [start, end) with daily energy
    recomputed from the raw readings of that range."""
    maintenance.refresh(spark, table, DAILY_SCHEMA, "bucket_1d", live, rollups.daily_energy, start, end, staging)


def run_refresh_daily_energy(spark: SparkSession, tables_dir: str, now: datetime = SNAPSHOT_NOW) -> DataFrame:
    """Stored daily table after refreshing the recent window from raw readings."""
    t = Tables(spark, tables_dir)
    base = new_run_dir(spark, "refresh-daily")
    table = f"{base}/daily"
    maintenance.write_stored(t("daily_archive"), table, "bucket_1d")
    start, end = maintenance.refresh_window(now, *DAILY_REFRESH)
    refresh_daily_table(spark, table, t("live_readings"), start, end, f"{base}/staging")
    return maintenance.read_stored(spark, table, DAILY_SCHEMA).select(*DAILY_COLUMNS)


def run_backfill_daily_energy(
    spark: SparkSession,
    tables_dir: str,
    start: datetime = datetime(2022, 12, 25),
    end: datetime = datetime(2023, 2, 1),
) -> DataFrame:
    """Stored daily table after a backfill from raw readings over explicit bounds."""
    t = Tables(spark, tables_dir)
    base = new_run_dir(spark, "backfill-daily")
    table = f"{base}/daily"
    maintenance.write_stored(t("daily_archive"), table, "bucket_1d")
    refresh_daily_table(spark, table, t("live_readings"), start, end, f"{base}/staging")
    return maintenance.read_stored(spark, table, DAILY_SCHEMA).select(*DAILY_COLUMNS)


def refresh_power_table(spark: SparkSession, table: str, live: DataFrame, now: datetime, staging: str) -> None:
    """Replace the stored five-minute buckets of the recent window."""
    start, end = maintenance.refresh_window(now, *POWER_REFRESH)
    maintenance.refresh(spark, table, POWER_5M_SCHEMA, "bucket_5m", live, power_table, start, end, staging)


REPORT_SUMMARY_SCHEMA = StructType(
    [
        StructField("report", StringType()),
        StructField("rows", LongType()),
        StructField("conflicts", LongType()),
        StructField("published", BooleanType()),
    ]
)


def refresh_reports(
    spark: SparkSession,
    archive: DataFrame,
    live: DataFrame,
    plans: DataFrame,
    cutover: datetime,
    reports_dir: str,
) -> DataFrame:
    """Rebuild the daily report, then the monthly and yearly reports from
    that same stored daily result, and publish all three at once only when
    no (sensor_id, time, payment) key repeats in the daily report.

    The reports are written into a new version folder that stays invisible
    until it is committed, so readers keep the previous reports during the
    rebuild and after a refused publish.  Returns one summary row per report.
    """
    version, base = stage_version(reports_dir)
    reports.daily_report(archive, live, plans, cutover).write.mode("errorifexists").parquet(f"{base}/daily")
    daily = spark.read.parquet(f"{base}/daily")
    conflicts = reports.report_conflicts(daily).count()
    reports.monthly_report(daily).write.mode("errorifexists").parquet(f"{base}/monthly")
    reports.yearly_report(daily).write.mode("errorifexists").parquet(f"{base}/yearly")
    counts = {name: spark.read.parquet(f"{base}/{name}").count() for name in ("daily", "monthly", "yearly")}
    published = conflicts == 0
    if published:
        commit_version(spark, reports_dir, version)
    return spark.createDataFrame(
        [(name, counts[name], conflicts, published) for name in ("daily", "monthly", "yearly")],
        REPORT_SUMMARY_SCHEMA,
    )


def run_refresh_reports(spark: SparkSession, tables_dir: str, cutover: datetime = REPORT_CUTOVER) -> DataFrame:
    """Rebuild and (when free of conflicts) publish the three reports."""
    t = Tables(spark, tables_dir)
    return refresh_reports(
        spark, t("daily_archive"), t("live_readings"), t("tariff_plans"), cutover, new_run_dir(spark, "reports")
    )
