"""Device registry: latest reported attributes per sensor and the upsert
of the sensor dimension."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sunledger.schemas import DEVICE_FIELDS


def device_registry(decoded: DataFrame) -> DataFrame:
    """The six device strings of each sensor's message with the latest device
    time, ties broken by the latest (received_at, seq).

    A late message keeps its device time, so it only wins if that time is
    the latest.  Partial aggregation keeps one candidate per sensor and
    partition before the shuffle.
    """
    latest = F.max(
        F.struct(
            F.col("time").alias("t"),
            F.col("received_at").alias("r"),
            F.col("seq").alias("s"),
            F.struct(*DEVICE_FIELDS).alias("d"),
        )
    )
    return (
        decoded.groupBy("sensor_id")
        .agg(latest.alias("_l"))
        .select("sensor_id", *[F.col("_l.d")[f].alias(f) for f in DEVICE_FIELDS])
    )


def upsert_sensors(sensors: DataFrame, registry: DataFrame) -> DataFrame:
    """Sensor table after an upsert keyed by id: registry rows replace or add
    sensors (NULL attributes included); sensors absent from the registry
    stay as stored."""
    updates = registry.select(F.col("sensor_id").alias("id"), *DEVICE_FIELDS)
    kept = sensors.join(updates.select("id"), "id", "left_anti")
    return kept.select("id", *DEVICE_FIELDS).unionByName(updates)
