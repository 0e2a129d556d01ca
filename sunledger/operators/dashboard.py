"""Answers to the monitoring dashboard's questions, per sensor.

Every question is relative to an explicit ``now`` so that results are
reproducible; nothing reads the clock.  Time filters are written on the
stored ``time`` column so they reach the Parquet scan.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sunledger.functions.time import as_utc, day_floor, month_floor, ts_lit
from sunledger.operators.rollups import first_last_counter

# Gauge colour thresholds of AC power in W: red below the first, amber from
# the first, green from the second.
POWER_BANDS = (500.0, 2000.0)


def time_range(df: DataFrame, start: datetime, end: datetime, time_col: str = "time") -> DataFrame:
    """Rows with ``start <= time <= end``, both ends included.

    On a stored table partitioned by the UTC ``date`` of its time column the
    same range is also stated on ``date``, which Catalyst cannot derive from
    the time predicate, so whole partitions are pruned from the scan.
    """
    cond = F.col(time_col).between(ts_lit(start), ts_lit(end))
    if "date" in df.columns and time_col == "time":
        cond = cond & F.col("date").between(F.lit(as_utc(start).date()), F.lit(as_utc(end).date()))
    return df.where(cond)


def latest_value(live: DataFrame, value: str, now: datetime, lookback: timedelta = timedelta(seconds=5)) -> DataFrame:
    """Newest ``value`` of each sensor within ``[now - lookback, now]``.

    Sensors without a reading in the lookback have no row.  Among readings
    sharing the latest time the largest value wins (NULL smallest).
    """
    latest = F.max(F.struct(F.col("time").alias("t"), F.col(value).alias("v")))
    return (
        time_range(live, now - lookback, now)
        .groupBy("sensor_id")
        .agg(latest.alias("_l"))
        .select("sensor_id", F.col("_l.t").alias("time"), F.col("_l.v").alias(value))
    )


def energy_today(live: DataFrame, now: datetime) -> DataFrame:
    """Counter difference per sensor over readings strictly after midnight
    of ``now``'s day, labelled with that midnight; all plans together."""
    midnight = day_floor(now)
    first, last = first_last_counter()
    return (
        live.where(F.col("time") > ts_lit(midnight))
        .groupBy("sensor_id")
        .agg((last - first).alias("energy_today"))
        .select(ts_lit(midnight).alias("time"), "sensor_id", "energy_today")
    )


def month_to_date_credit(daily: DataFrame, now: datetime, include_start: bool = False) -> DataFrame:
    """Credit per sensor summed over report days after the month start
    (strictly after unless ``include_start``), labelled with the month start."""
    start = month_floor(now)
    cond = F.col("time") >= ts_lit(start) if include_start else F.col("time") > ts_lit(start)
    return (
        daily.where(cond)
        .groupBy("sensor_id")
        .agg(F.sum("credit").alias("credit"))
        .select(ts_lit(start).alias("time"), "sensor_id", "credit")
    )


def average_monthly_credit(monthly: DataFrame, now: datetime) -> DataFrame:
    """Mean monthly credit per sensor over all months, labelled with ``now``."""
    return (
        monthly.groupBy("sensor_id")
        .agg(F.avg("credit").alias("credit"))
        .select(ts_lit(now).alias("time"), "sensor_id", "credit")
    )


def daily_series(daily: DataFrame, now: datetime, lookback: timedelta = timedelta(days=12)) -> DataFrame:
    """Daily energy and credit of the lookback, in time order."""
    return (
        time_range(daily, now - lookback, now)
        .select("time", "sensor_id", "energy", "credit")
        .orderBy("time", "sensor_id")
    )


def monthly_series(monthly: DataFrame, now: datetime, lookback: timedelta = timedelta(days=366)) -> DataFrame:
    """Monthly energy and credit of months starting in the lookback, in time order."""
    return (
        time_range(monthly, now - lookback, now)
        .select("time", "sensor_id", F.col("energy_sum").alias("energy"), "credit")
        .orderBy("time", "sensor_id")
    )


def power_series(power: DataFrame, now: datetime, lookback: timedelta = timedelta(hours=12)) -> DataFrame:
    """Five-minute mean power of the lookback as (time, sensor_id, power), in time order."""
    return (
        time_range(power, now - lookback, now, "bucket_5m")
        .select(F.col("bucket_5m").alias("time"), "sensor_id", F.col("power_5m").alias("power"))
        .orderBy("time", "sensor_id")
    )


def moving_average(
    live: DataFrame,
    cols: dict[str, str],
    start: datetime,
    end: datetime,
    rows: int = 5,
) -> DataFrame:
    """Trailing mean over the current and ``rows - 1`` previous readings of
    each sensor, after the time filter (so the first frames are short).

    ``cols`` maps output names to input columns.  Readings are ordered by
    time, then by the averaged values, so rows that tie on time are ordered
    the same way in every run.  The window runs per sensor: the time range
    bounds how many readings one has.
    """
    order = ["time", *cols.values()]
    w = Window.partitionBy("sensor_id").orderBy(*order).rowsBetween(-(rows - 1), 0)
    return time_range(live, start, end).select(
        "time", "sensor_id", *[F.avg(src).over(w).alias(name) for name, src in cols.items()]
    )


SUMMARY_CALCS = {"mean": F.avg, "max": F.max, "min": F.min, "sum": F.sum}


def summarize_series(
    series: dict[str, tuple[DataFrame, str]],
    keys: tuple[str, ...] = ("sensor_id",),
    calcs: tuple[str, ...] = ("mean", "max", "min"),
) -> DataFrame:
    """Reduce named series to one row per key and series, the way chart
    legends and single-value panels show them.

    ``series`` maps a series name to (rows, value column).  Each row counts
    once; the reducers (``mean``, ``max``, ``min``, ``sum``) skip NULLs and
    give NULL when every value is NULL.  Columns: keys, series,
    ``value_<calc>`` per reducer.
    """
    long = None
    for name, (df, col) in series.items():
        part = df.select(*keys, F.lit(name).alias("series"), F.col(col).cast("double").alias("value"))
        long = part if long is None else long.unionByName(part)
    return long.groupBy(*keys, "series").agg(*[SUMMARY_CALCS[c]("value").alias(f"value_{c}") for c in calcs])


def series_summary(daily_series_df: DataFrame, monthly_series_df: DataFrame) -> DataFrame:
    """Mean, maximum and minimum of each dashboard series per sensor."""
    return summarize_series(
        {
            "daily_energy": (daily_series_df, "energy"),
            "daily_credit": (daily_series_df, "credit"),
            "monthly_energy": (monthly_series_df, "energy"),
            "monthly_credit": (monthly_series_df, "credit"),
        }
    )


def power_band_of(power: Column, bands: tuple[float, float] = POWER_BANDS) -> Column:
    """'red' below the first threshold, 'amber' below the second, else 'green'; NULL stays NULL."""
    low, high = bands
    return (
        F.when(power < low, "red")
        .when(power < high, "amber")
        .when(power >= high, "green")
    )


def power_band(live: DataFrame) -> DataFrame:
    """Each reading's AC power with its gauge colour band."""
    return live.select("time", "sensor_id", "grid_power", power_band_of(F.col("grid_power")).alias("band"))


def stale_sensors(
    sensors: DataFrame, live: DataFrame, now: datetime, lookback: timedelta = timedelta(seconds=5)
) -> DataFrame:
    """Registered sensors without a reading in ``[now - lookback, now]``,
    with the time of their latest reading at or before ``now``."""
    last = live.where(F.col("time") <= ts_lit(now)).groupBy("sensor_id").agg(F.max("time").alias("last_time"))
    # No reading in the lookback is the same as: the latest reading up to now
    # is older than the lookback (or there is none).
    return (
        sensors.select(F.col("id").alias("sensor_id"))
        .join(last, "sensor_id", "left")
        .where(F.col("last_time").isNull() | (F.col("last_time") < ts_lit(now - lookback)))
        .select("sensor_id", "last_time")
    )


def live_panels(live: DataFrame, now: datetime, lookback: timedelta = timedelta(seconds=5)) -> DataFrame:
    """Latest counter and power (within the lookback) and energy today per
    sensor from a single scan and aggregation of the raw readings.

    Conditional aggregates give each answer its own rows: the lookback
    ``[now - lookback, now]`` for the latest values, everything strictly
    after midnight for energy today; a sensor without rows for an answer
    gets NULL there.
    """
    midnight = day_floor(now)
    start = min(midnight, now - lookback)
    in_lookback = F.col("time").between(ts_lit(now - lookback), ts_lit(now))
    today = F.col("time") > ts_lit(midnight)

    def pick(cond, value):
        return F.when(cond, F.struct(F.col("time").alias("t"), F.col(value).alias("v")))

    return (
        live.where(F.col("time") >= ts_lit(start))
        .groupBy("sensor_id")
        .agg(
            F.max(pick(in_lookback, "total_energy")).alias("_e"),
            F.max(pick(in_lookback, "grid_power")).alias("_p"),
            F.min(pick(today, "total_energy")).alias("_f"),
            F.max(pick(today, "total_energy")).alias("_l"),
        )
        .select(
            "sensor_id",
            F.col("_e.t").alias("latest_time"),
            F.col("_e.v").alias("latest_energy"),
            F.col("_p.v").alias("latest_power"),
            (F.col("_l.v") - F.col("_f.v")).alias("energy_today"),
        )
    )


def fleet_dashboard(
    sensors: DataFrame,
    panels: DataFrame,
    mtd: DataFrame,
    avg_monthly: DataFrame,
) -> DataFrame:
    """One row per registered sensor joining the per-sensor dashboard answers.

    Every input has at most one row per sensor, so the joins never multiply
    rows; each is keyed on sensor_id and small relative to the facts.
    """
    return (
        sensors.select(F.col("id").alias("sensor_id"))
        .join(panels, "sensor_id", "left")
        .join(mtd.select("sensor_id", F.col("credit").alias("mtd_credit")), "sensor_id", "left")
        .join(avg_monthly.select("sensor_id", F.col("credit").alias("avg_monthly_credit")), "sensor_id", "left")
        .select(
            "sensor_id",
            "latest_time",
            "latest_energy",
            "latest_power",
            power_band_of(F.col("latest_power")).alias("band"),
            "energy_today",
            "mtd_credit",
            "avg_monthly_credit",
        )
    )
