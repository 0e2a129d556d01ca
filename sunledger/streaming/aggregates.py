"""Event-time aggregates over the stream of readings.

The window aggregates keep their partial results in the state store and
emit updated windows each micro-batch (update mode).  The watermark (the
latest event time seen in earlier batches minus the lateness allowance)
lets Spark drop state of closed windows and rows that arrive too late.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sunledger.operators.rollups import first_last_counter


def _interval(d: timedelta) -> str:
    return f"{int(d.total_seconds())} seconds"


def daily_energy_stream(live: DataFrame, lateness: timedelta = timedelta(days=3)) -> DataFrame:
    """Daily energy per sensor and tariff as a tumbling one-day window."""
    first, last = first_last_counter()
    return (
        live.withWatermark("time", _interval(lateness))
        .groupBy(F.window("time", "1 day").alias("w"), "sensor_id", "plan_id")
        .agg(
            first.alias("total"),
            last.alias("_last"),
            F.avg("grid_power").alias("power_avg"),
            F.max("grid_power").alias("power_max"),
        )
        .select(
            F.col("w.start").alias("bucket_1d"),
            "sensor_id",
            "plan_id",
            (F.col("_last") - F.col("total")).alias("energy_1d"),
            "total",
            "power_avg",
            "power_max",
        )
    )


def power_5m_stream(live: DataFrame, lateness: timedelta = timedelta(hours=3)) -> DataFrame:
    """Five-minute mean power per sensor as a tumbling five-minute window."""
    return (
        live.withWatermark("time", _interval(lateness))
        .groupBy(F.window("time", "5 minutes").alias("w"), "sensor_id")
        .agg(
            F.avg("grid_power").alias("power_5m"),
            F.avg("power_p1").alias("power_p1"),
            F.avg("power_p2").alias("power_p2"),
        )
        .select(F.col("w.start").alias("bucket_5m"), "sensor_id", "power_5m", "power_p1", "power_p2")
    )
