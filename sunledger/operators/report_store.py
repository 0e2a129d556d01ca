"""Monthly and yearly reports kept current from a store's daily table.

Raw readings are never read here: closed days stay in the daily table when
their readings expire.  The store notes which days each run replaced, and
only the years of those days are rolled up again.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sunledger.functions.time import EPOCH, as_utc, ts_lit
from sunledger.operators import daily_store, reports
from sunledger.schemas import DAILY_COLUMNS
from sunledger.sources.sinks import ReplacedTable

REPORT_COLUMNS = """period string, time timestamp, sensor_id long, days long, energy_sum double, credit double, total double,
    energy_min double, energy_avg double, energy_max double, power_avg double, power_max double"""


def _table(spark: SparkSession, store: str) -> ReplacedTable:
    return ReplacedTable(spark, f"{store}/reports", REPORT_COLUMNS)


def read_reports(spark: SparkSession, store: str) -> DataFrame:
    """The reports as last refreshed; they stay readable during a refresh."""
    return _table(spark, store).read()


def _in_years(column: str, years: list[int]) -> Column:
    """Ranges on a timestamp, which reach the scan as pushed filters."""
    found = F.lit(False)
    for year in years:
        found |= (F.col(column) >= ts_lit(datetime(year, 1, 1))) & (F.col(column) < ts_lit(datetime(year + 1, 1, 1)))
    return found


def refresh_reports(spark: SparkSession, store: str, archive: DataFrame, plans: DataFrame, cutover: datetime, now: datetime) -> None:
    """Bring the reports up to the daily table that the run at ``now`` left.

    ``archive`` is the imported history; days after ``cutover`` come from the
    store.  The first refresh rolls up everything, later ones the years with
    days replaced since the last refresh.  Repeating the latest one changes
    nothing.  When history is imported again, note its days with
    ``daily_store.log_changes``.
    """
    table, version = _table(spark, store), (as_utc(now) - EPOCH) // timedelta(microseconds=1)
    daily = daily_store.read_daily(spark, store).where(F.col("bucket_1d") > ts_lit(cutover))
    kept = table.read(before=version)
    if last := table.newest(before=version):
        since = daily_store.read_changes(spark, store).where(F.unix_micros("changed_at") >= last[0])
        years = [row["year"] for row in since.select(F.year("date").alias("year")).distinct().collect()]
        archive, daily = archive.where(_in_years("bucket_1d", years)), daily.where(F.year("date").isin(years) & _in_years("bucket_1d", years))
        kept = kept.where(~_in_years("time", years))
    rolled = reports.period_reports(reports.priced_history(archive, daily.select(*DAILY_COLUMNS), plans))
    table.replace(kept.unionByName(rolled.select(*kept.columns)), version)
