"""Priced daily history and its monthly and yearly roll-ups.

The daily report merges imported archive days with recent days computed
from raw readings; monthly and yearly reports are built from the daily
rows (the yearly one from days, not months).
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sunledger.functions.time import day_floor, month_start, ts_lit, year_start
from sunledger.operators.rollups import daily_energy, price_days

DAILY_REPORT_COLUMNS = [
    "time",
    "sensor_id",
    "energy",
    "credit",
    "total",
    "payment",
    "power_avg",
    "power_max",
]


def _report_rows(priced: DataFrame) -> DataFrame:
    return priced.select(
        F.col("bucket_1d").alias("time"),
        "sensor_id",
        F.col("energy_1d").alias("energy"),
        "credit",
        "total",
        "payment",
        "power_avg",
        "power_max",
    )


def recent_readings(live: DataFrame, cutover: datetime, since: datetime | None = None) -> DataFrame:
    """Readings of the days strictly after ``cutover``, from the day of ``since`` on if given.

    Day buckets are midnights, so ``bucket_1d > cutover`` is the same as
    ``time >= floor_day(cutover) + 1 day``; written on ``time`` it reaches
    the Parquet scan as a pushed filter.
    """
    start = day_floor(cutover) + timedelta(days=1)
    return live.where(F.col("time") >= ts_lit(start if since is None else max(start, day_floor(since))))


def daily_report(archive: DataFrame, live: DataFrame, plans: DataFrame, cutover: datetime, since: datetime | None = None) -> DataFrame:
    """Distinct union of priced archive days and priced recent days.

    ``since`` leaves out days before it, so that a short panel reads no more
    raw readings than it shows.

    Rows equal in every column (NULLs equal) appear once; rows of one sensor
    and day that differ in any column all remain.
    """
    if since is not None:
        archive = archive.where(F.col("bucket_1d") >= ts_lit(day_floor(since)))
    return priced_history(archive, daily_energy(recent_readings(live, cutover, since)), plans)


def priced_history(archive: DataFrame, recent: DataFrame, plans: DataFrame) -> DataFrame:
    """Distinct union of archive days and recent days, both priced."""
    return _report_rows(price_days(archive, plans)).unionByName(_report_rows(price_days(recent, plans))).distinct()


def _rollup_measures():
    opening = F.min(
        F.struct(F.col("time").alias("t"), F.col("total").alias("v"))
    )["v"]
    return [
        F.sum("energy").alias("energy_sum"),
        F.sum("credit").alias("credit"),
        opening.alias("total"),
        F.min("energy").alias("energy_min"),
        F.avg("energy").alias("energy_avg"),
        F.max("energy").alias("energy_max"),
        F.avg("power_avg").alias("power_avg"),
        F.max("power_max").alias("power_max"),
    ]


def period_reports(daily: DataFrame) -> DataFrame:
    """Monthly and yearly roll-ups in one table: period ('month' or 'year'),
    the period's first instant, the number of distinct days and the measures."""
    starts = {"month": month_start("time"), "year": year_start("time")}
    both = F.explode(F.array(*(F.struct(F.lit(name).alias("period"), start.alias("start")) for name, start in starts.items())))
    rolled = daily.select("*", both.alias("_p")).groupBy("_p.period", "_p.start", "sensor_id")
    rolled = rolled.agg(F.count_distinct("time").alias("days"), *_rollup_measures())
    return rolled.withColumnRenamed("start", "time")


def whole_history(archive: DataFrame, live: DataFrame, cutover: datetime, until: datetime) -> DataFrame:
    """Unpriced daily rows up to the day ``until``: the archive's and, after
    ``cutover``, those computed from raw readings; equal rows appear once."""
    recent = recent_readings(live, cutover).where(F.col("time") < ts_lit(day_floor(until) + timedelta(days=1)))
    return archive.unionByName(daily_energy(recent).select(*archive.columns)).distinct()


def monthly_report(daily: DataFrame) -> DataFrame:
    """Per sensor and UTC month: energy and credit sums, opening counter
    (earliest day, smallest counter among ties with NULL smallest), daily
    extremes and mean, mean of daily mean power, peak power."""
    return daily.groupBy(month_start("time").alias("time"), "sensor_id").agg(*_rollup_measures())


def yearly_report(daily: DataFrame) -> DataFrame:
    """Per sensor and UTC year, built directly from the daily rows, plus the
    number of distinct days."""
    measures = _rollup_measures()
    return daily.groupBy(year_start("time").alias("time"), "sensor_id").agg(
        F.count_distinct("time").alias("days"), *measures
    )


def report_conflicts(daily: DataFrame) -> DataFrame:
    """Daily report keys (sensor, day, payment -- NULL payment included) that
    occur in more than one row, with the spread of their energy."""
    return (
        daily.groupBy("sensor_id", "time", "payment")
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.min("energy").alias("energy_min"),
            F.max("energy").alias("energy_max"),
        )
        .where(F.col("copies") > 1)
        .select("sensor_id", "time", "payment", "copies", "energy_min", "energy_max")
    )


def unaccounted_energy(archive: DataFrame) -> DataFrame:
    """Counter growth over each sensor's archive versus the energy its days
    account for; positive ``unaccounted`` means days are missing or short.

    Exact repeated rows count once; rows with a NULL counter or energy are
    ignored.
    """
    rows = archive.where(F.col("total").isNotNull() & F.col("energy_1d").isNotNull()).distinct()
    opening = F.min(F.struct(F.col("bucket_1d").alias("t"), F.col("total").alias("v")))["v"]
    closing = F.max(
        F.struct(F.col("bucket_1d").alias("t"), (F.col("total") + F.col("energy_1d")).alias("v"))
    )["v"]
    return (
        rows.groupBy("sensor_id")
        .agg(
            F.min("bucket_1d").alias("first_day"),
            F.max("bucket_1d").alias("last_day"),
            F.count_distinct("bucket_1d").alias("days"),
            (closing - opening).alias("span"),
            F.sum("energy_1d").alias("accounted"),
        )
        .withColumn("unaccounted", F.col("span") - F.col("accounted"))
        .select("sensor_id", "first_day", "last_day", "days", "span", "accounted", "unaccounted")
    )


def fleet_daily_report(daily: DataFrame) -> DataFrame:
    """The daily report pooled over the fleet: energy and credit summed over
    all rows of a day, with the number of sensors reporting that day."""
    return daily.groupBy("time").agg(
        F.sum("energy").alias("energy"),
        F.sum("credit").alias("credit"),
        F.count_distinct("sensor_id").alias("sensors"),
    )
