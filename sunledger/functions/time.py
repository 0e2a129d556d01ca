"""Time bucketing expressions and parameter arithmetic.

Buckets are counted from 1970-01-01 00:00 UTC on the microsecond value of the
timestamp, so they do not depend on the session time zone.
"""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)


def floor_time(col: Column | str, seconds: int) -> Column:
    """Floor a timestamp to a multiple of ``seconds`` counted from the epoch."""
    width = seconds * 1_000_000
    micros = F.unix_micros(F.col(col) if isinstance(col, str) else col)
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(width)))


def day_bucket(col: Column | str) -> Column:
    """UTC midnight that starts the day of ``col``."""
    return floor_time(col, 86_400)


def month_start(col: Column | str) -> Column:
    """First instant of the UTC calendar month (session time zone is UTC)."""
    return F.date_trunc("month", F.col(col) if isinstance(col, str) else col)


def year_start(col: Column | str) -> Column:
    """First instant of the UTC calendar year (session time zone is UTC)."""
    return F.date_trunc("year", F.col(col) if isinstance(col, str) else col)


def chunk_of(col: Column | str, seconds: int) -> Column:
    """Integer index of the ``seconds``-wide time chunk holding ``col``."""
    micros = F.unix_micros(F.col(col) if isinstance(col, str) else col)
    return F.floor(micros / F.lit(seconds * 1_000_000)).cast("long")


def as_utc(ts: datetime) -> datetime:
    """Treat a naive datetime as UTC; convert an aware one to UTC."""
    if ts.tzinfo is None:
        return ts.replace(tzinfo=timezone.utc)
    return ts.astimezone(timezone.utc)


def ts_lit(ts: datetime) -> Column:
    """Timestamp literal of an instant, independent of the session time zone."""
    micros = (as_utc(ts) - EPOCH) // timedelta(microseconds=1)
    return F.timestamp_micros(F.lit(micros))


def floor_instant(ts: datetime, width: timedelta) -> datetime:
    """Floor an instant to a multiple of ``width`` counted from the epoch."""
    ts = as_utc(ts)
    return EPOCH + ((ts - EPOCH) // width) * width


def ceil_instant(ts: datetime, width: timedelta) -> datetime:
    """Round an instant up to a multiple of ``width`` counted from the epoch."""
    floored = floor_instant(ts, width)
    return floored if floored == as_utc(ts) else floored + width


def month_floor(ts: datetime) -> datetime:
    ts = as_utc(ts)
    return ts.replace(day=1, hour=0, minute=0, second=0, microsecond=0)


def day_floor(ts: datetime) -> datetime:
    return floor_instant(ts, timedelta(days=1))
