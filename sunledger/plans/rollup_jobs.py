"""Jobs: daily energy, priced days, five-minute power and fleet statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sunledger.operators import rollups
from sunledger.sources.tables import Tables


def run_daily_energy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily energy per sensor and tariff over every stored reading."""
    return rollups.daily_energy(Tables(spark, tables_dir)("live_readings"))


def run_priced_daily_energy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much energy each inverter produced each day and what it earned."""
    t = Tables(spark, tables_dir)
    return rollups.priced_daily_energy(t("live_readings"), t("tariff_plans"))


def run_power_5m(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Five-minute mean AC and DC power per sensor."""
    return rollups.power_5m(Tables(spark, tables_dir)("live_readings")).select(
        "bucket_5m", "sensor_id", "power_5m", "power_p1", "power_p2"
    )


def run_fleet_power_5m(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Five-minute mean power with all sensors pooled."""
    return rollups.power_5m(Tables(spark, tables_dir)("live_readings"), keys=())


def run_fleet_power_quantiles_5m(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate fleet-wide median and p95 of AC power per five minutes."""
    return rollups.fleet_power_quantiles_5m(Tables(spark, tables_dir)("live_readings"))


def run_daily_reporting_sensors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings per day and approximate number of reporting sensors."""
    return rollups.daily_reporting_sensors(Tables(spark, tables_dir)("live_readings"))


def run_daily_efficiency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily conversion efficiency per sensor from the stored readings."""
    return rollups.daily_efficiency(Tables(spark, tables_dir)("live_readings"))


def run_yield_vs_fleet(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily yield of each sensor compared with the rest of the fleet."""
    return rollups.yield_vs_fleet(Tables(spark, tables_dir)("live_readings"))
