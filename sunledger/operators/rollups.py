"""Time roll-ups of stored readings: daily energy, five-minute power, pricing.

``total_energy`` is a lifetime counter, so a period's energy is the counter
at its latest reading minus the counter at its earliest reading -- never a
sum of readings.  All aggregates are single-shuffle groupBys whose partial
(map-side) aggregation collapses each partition to one row per group, so a
sensor with a large share of all readings does not concentrate work.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sunledger.functions.time import day_bucket, floor_time


def first_last_counter(
    time_col: str = "time", counter: str = "total_energy", ties: str = "smallest"
) -> tuple[Column, Column]:
    """Aggregate expressions for the counter at the earliest and latest time.

    A NULL on the chosen row is kept, never skipped.  With
    ``ties="smallest"`` the smallest counter is taken among rows sharing the
    earliest time and the largest among rows sharing the latest time, NULL
    counting as smallest, so reruns return identical values; ordering by a
    struct makes Spark aggregate by sorting.  ``ties="lowest"`` takes the
    smallest counter at both ends.  ``ties="any"`` takes any of
    the tied counters and lets Spark aggregate by hashing, about three times
    faster on large inputs.
    """
    if ties == "any":
        return F.min_by(counter, time_col), F.max_by(counter, time_col)
    if ties not in ("smallest", "lowest"):
        raise ValueError(f"ties must be 'smallest', 'lowest' or 'any', not {ties!r}")
    first = F.min(F.struct(F.col(time_col).alias("t"), F.col(counter).alias("v")))["v"]
    last = F.max(F.struct(F.col(time_col).alias("t"), F.col(counter).alias("v")))["v"]
    if ties == "lowest":
        value = F.col(counter)
        last = -F.max(F.struct(F.col(time_col).alias("t"), value.isNull().alias("n"), (-value).alias("v")))["v"]
    return first, last


def daily_energy(
    live: DataFrame, keys: tuple[str, ...] = ("sensor_id", "plan_id"), ties: str = "smallest"
) -> DataFrame:
    """Daily energy yield per UTC day and ``keys`` from the lifetime counter.

    Columns: bucket_1d, keys..., energy_1d (last - first counter of the day),
    total (counter of the earliest reading), power_avg and power_max of the
    non-NULL AC power.  One reading gives 0; a counter reset goes negative.
    ``ties`` chooses how rows sharing the earliest or latest time are
    resolved (see ``first_last_counter``).
    """
    first, last = first_last_counter(ties=ties)
    return (
        live.groupBy(day_bucket("time").alias("bucket_1d"), *keys)
        .agg(
            first.alias("total"),
            last.alias("_last"),
            F.avg("grid_power").alias("power_avg"),
            F.max("grid_power").alias("power_max"),
        )
        .select(
            "bucket_1d",
            *keys,
            (F.col("_last") - F.col("total")).alias("energy_1d"),
            "total",
            "power_avg",
            "power_max",
        )
    )


def power_5m(live: DataFrame, keys: tuple[str, ...] = ("sensor_id",)) -> DataFrame:
    """Five-minute means of AC power and both DC input powers per ``keys``.

    Buckets are floored from 1970-01-01 00:00 UTC; buckets without readings
    are absent.  ``keys=()`` pools the whole fleet into one series.
    """
    return live.groupBy(floor_time("time", 300).alias("bucket_5m"), *keys).agg(
        F.avg("grid_power").alias("power_5m"),
        F.avg("power_p1").alias("power_p1"),
        F.avg("power_p2").alias("power_p2"),
    )


def price_days(days: DataFrame, plans: DataFrame) -> DataFrame:
    """Attach the tariff of each day (inner join on plan id) and its credit.

    Days whose plan is unknown vanish.  ``credit = energy_1d * payment``,
    unrounded.  The tariff table is a small dimension; the planner
    broadcasts it after checking its size and falls back to a shuffle join
    beyond the threshold.
    """
    tariff = plans.select(F.col("id").alias("plan_id"), "payment")
    return days.join(tariff, "plan_id", "inner").withColumn(
        "credit", F.col("energy_1d") * F.col("payment")
    )


def priced_daily_energy(live: DataFrame, plans: DataFrame) -> DataFrame:
    """Daily energy of each inverter and what it earned at its tariff."""
    return price_days(daily_energy(live), plans).select(
        "bucket_1d", "sensor_id", "plan_id", "energy_1d", "total", "payment", "credit"
    )


def fleet_power_quantiles_5m(live: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 95th percentile of AC power per five minutes,
    all sensors pooled, with the exact number of values.

    ``percentile_approx`` keeps a mergeable quantile sketch per bucket, so
    the aggregation is partial on the map side like any other aggregate.
    Its rank error is at most n / accuracy.
    """
    return (
        live.where(F.col("grid_power").isNotNull())
        .groupBy(floor_time("time", 300).alias("bucket_5m"))
        .agg(
            F.count("grid_power").alias("n"),
            F.percentile_approx("grid_power", [0.5, 0.95], accuracy).alias("_q"),
        )
        .select("bucket_5m", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p95"))
    )


def daily_reporting_sensors(live: DataFrame, rsd: float = 0.02) -> DataFrame:
    """Readings per UTC day (exact) and distinct reporting sensors (HyperLogLog)."""
    return live.groupBy(F.to_date(day_bucket("time")).alias("day")).agg(
        F.count(F.lit(1)).alias("readings"),
        F.approx_count_distinct("sensor_id", rsd).alias("sensors"),
    )


def daily_efficiency(live: DataFrame) -> DataFrame:
    """Conversion efficiency per UTC day and sensor: mean, minimum and
    maximum of the non-NULL efficiency and the number of readings, to spot
    inverters whose efficiency degrades."""
    return live.groupBy(day_bucket("time").alias("bucket_1d"), "sensor_id").agg(
        F.count(F.lit(1)).alias("readings"),
        F.avg("efficiency").alias("efficiency_avg"),
        F.min("efficiency").alias("efficiency_min"),
        F.max("efficiency").alias("efficiency_max"),
    )


def yield_vs_fleet(live: DataFrame) -> DataFrame:
    """Each sensor's daily yield against its own usual day and the fleet's.

    ``own`` is the day's energy over the sensor's mean day, ``fleet`` the
    median of that over all sensors of the day, so the weather cancels out of
    ``relative`` = own / fleet: 1 is as usual, 0.5 half of what the day
    allowed.  Days without a gain (one reading, a counter reset) do not count.
    Among readings that share a time the smallest counter is taken.
    """
    counter = F.col("total_energy")
    first = F.min(F.struct("time", counter.alias("v")))["v"]
    last = -F.max(F.struct("time", (-counter).alias("v")))["v"]
    days = live.where(counter.isNotNull()).groupBy(F.to_date("time").alias("day"), "sensor_id")
    days = days.agg((last - first).alias("energy")).where("energy > 0")
    usual = days.groupBy("sensor_id").agg(F.avg("energy").alias("usual"))
    own = days.join(usual, "sensor_id").select("day", "sensor_id", "energy", (F.col("energy") / F.col("usual")).alias("own"))
    fleet = own.groupBy("day").agg(F.median("own").alias("fleet"))
    return own.join(fleet, "day").select(
        "day", "sensor_id", "energy", "own", "fleet", (F.col("own") / F.col("fleet")).alias("relative")
    )
