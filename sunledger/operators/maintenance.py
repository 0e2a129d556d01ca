"""Table maintenance: retention, incremental refresh and backfill of the
stored live, daily and five-minute tables.

Stored tables are Parquet folders partitioned by ``date``, the UTC day of
their time column.  Every job rewrites only the days its time range touches;
rows of those days outside the range are carried over, so history whose raw
rows have expired is never rebuilt or lost.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructField, StructType

from sunledger.functions.time import as_utc, ceil_instant, floor_instant, ts_lit
from sunledger.sources.sinks import read_if_written, replace_dates, stored_dates, with_date


def stored_schema(columns_schema: StructType) -> StructType:
    """Schema of a stored table: its columns plus the ``date`` partition."""
    return StructType(columns_schema.fields + [StructField("date", DateType(), True)])


def write_stored(df: DataFrame, table_path: str, time_col: str) -> None:
    """Write rows as a new stored table partitioned by ``date``.

    Rows are dealt out by date first, so that a small date is one file and a
    large one is split.
    """
    rows = with_date(df, time_col).hint("rebalance", "date")
    rows.write.mode("errorifexists").partitionBy("date").parquet(table_path)


def read_stored(spark: SparkSession, table_path: str, schema: StructType) -> DataFrame:
    return spark.read.schema(stored_schema(schema)).parquet(table_path)


def _dates(start: datetime, end: datetime) -> list[date]:
    """Days overlapping the half-open range [start, end)."""
    if end <= start:
        return []
    first = as_utc(start).date()
    last = (as_utc(end) - timedelta(microseconds=1)).date()
    return [first + timedelta(days=i) for i in range((last - first).days + 1)]


def replace_range(
    spark: SparkSession,
    table_path: str,
    schema: StructType,
    time_col: str,
    start: datetime | None,
    end: datetime,
    new_rows: DataFrame,
    staging_path: str,
) -> None:
    """Replace the stored rows with ``start <= time < end`` by ``new_rows``.

    ``start=None`` means "from the beginning".  Stored rows of the touched
    dates that lie outside the range are kept; rows of ``new_rows`` outside
    the range are ignored.
    """
    full = stored_schema(schema)
    if start is None:
        last = (as_utc(end) - timedelta(microseconds=1)).date()
        dates = [d for d in stored_dates(spark, table_path, full) if d <= last]
    else:
        dates = _dates(start, end)
    if not dates:
        return
    t = F.col(time_col)
    in_range = (t < ts_lit(end)) if start is None else ((t >= ts_lit(start)) & (t < ts_lit(end)))
    stored = read_if_written(spark, table_path, full)
    kept = stored.where(F.col("date").isin([d.isoformat() for d in dates]) & ~in_range)
    fresh = with_date(new_rows.where(in_range), time_col)
    replace_dates(spark, table_path, full, kept.unionByName(fresh.select(*full.fieldNames())), dates, staging_path)


def expire(
    spark: SparkSession,
    table_path: str,
    schema: StructType,
    time_col: str,
    now: datetime,
    keep: timedelta,
    staging_path: str,
) -> None:
    """Retention: remove rows with time before ``now - keep``.

    Fully expired date partitions are dropped and the partly expired date is
    trimmed; later dates are not touched, and neither are dates that an
    earlier run dropped.
    """
    empty = spark.createDataFrame([], schema)
    replace_range(spark, table_path, schema, time_col, None, now - keep, empty, staging_path)


def refresh_window(now: datetime, start_offset: timedelta, end_offset: timedelta, width: timedelta) -> tuple[datetime, datetime]:
    """Refresh range [now - start_offset, now - end_offset) with the start
    rounded up and the end rounded down to whole buckets of ``width``."""
    return ceil_instant(now - start_offset, width), floor_instant(now - end_offset, width)


def refresh(
    spark: SparkSession,
    table_path: str,
    schema: StructType,
    time_col: str,
    raw: DataFrame,
    aggregate: Callable[[DataFrame], DataFrame],
    start: datetime,
    end: datetime,
    staging_path: str,
) -> None:
    """Recompute the buckets in [start, end) from the raw rows of that range
    and replace them in the stored table; all other buckets stay."""
    window_rows = raw.where((F.col("time") >= ts_lit(start)) & (F.col("time") < ts_lit(end)))
    replace_range(spark, table_path, schema, time_col, start, end, aggregate(window_rows), staging_path)
