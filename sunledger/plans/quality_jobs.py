"""Jobs: referential and key audits of the stored facts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sunledger.operators import quality
from sunledger.sources.tables import Tables


def run_unknown_references(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Facts referring to unknown sensors or plans, per table and id."""
    t = Tables(spark, tables_dir)
    facts = {"live_readings": t("live_readings"), "daily_archive": t("daily_archive")}
    return quality.unknown_references(facts, t("sensors"), t("tariff_plans"))


def run_repeated_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Time keys repeated per sensor in readings and the daily archive."""
    t = Tables(spark, tables_dir)
    return quality.repeated_keys(
        {"live_readings": (t("live_readings"), "time"), "daily_archive": (t("daily_archive"), "bucket_1d")}
    )


def run_missing_required_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Required fields that incoming messages and history lines lack."""
    t = Tables(spark, tables_dir)
    return quality.missing_required_fields(t("meter_messages"), t("archive_csv"), t("tariff_plans"))
