"""Jobs composed through stored tables: ingest the broker log by day, refresh
the daily table from the ingested readings, then publish the reports."""

from datetime import datetime, timezone

from pyspark.sql import functions as F

from sunledger.operators import ingest, maintenance, rollups
from sunledger.plans import maintenance_jobs
from sunledger.schemas import DAILY_COLUMNS, DAILY_SCHEMA, LIVE_COLUMNS
from sunledger.session import new_run_dir
from sunledger.sources import messages as msg
from sunledger.sources.sinks import current_version, read_version

from conftest import assert_same_rows, spark_rows


def test_ingest_refresh_and_publish(spark, tables_dir):
    t = lambda n: spark.read.parquet(f"{tables_dir}/{n}.parquet")
    base = new_run_dir(spark, "end-to-end")

    # 1. Ingest every received day of the broker log into the live table.
    ingest.ingest_days(t("meter_messages"), t("tariff_plans"), t("sensors"), f"{base}/live", f"{base}/rejects", f"{base}/s1")
    live = ingest.read_live(spark, f"{base}/live").select(*LIVE_COLUMNS)
    expected_live = msg.accepted_readings(t("meter_messages"), t("tariff_plans"), t("sensors"))
    assert live.count() == expected_live.count()

    # 2. Keep the imported history and recompute the ingested days.
    daily = f"{base}/daily"
    archive = t("daily_archive").where(F.col("bucket_1d") < F.lit("2023-01-01"))
    maintenance.write_stored(archive, daily, "bucket_1d")
    start, end = datetime(2023, 1, 1, tzinfo=timezone.utc), datetime(2023, 2, 1, tzinfo=timezone.utc)
    maintenance_jobs.refresh_daily_table(spark, daily, live, start, end, f"{base}/s2")
    stored = maintenance.read_stored(spark, daily, DAILY_SCHEMA).select(*DAILY_COLUMNS)
    fresh = rollups.daily_energy(live.where((F.col("time") >= F.lit(start)) & (F.col("time") < F.lit(end))))
    assert_same_rows(spark_rows(stored)[1], spark_rows(archive.unionByName(fresh.select(*DAILY_COLUMNS)))[1])

    # 3. Rebuild the reports; history before the cutover comes from the stored table.
    reports_dir = f"{base}/reports"
    summary = maintenance_jobs.refresh_reports(
        spark, stored, live, t("tariff_plans"), datetime(2023, 1, 10), reports_dir
    ).collect()
    counts = {r.report: r for r in summary}
    if counts["daily"].conflicts == 0:
        assert current_version(spark, reports_dir) is not None
        assert read_version(spark, reports_dir, "daily").count() == counts["daily"].rows
    else:
        assert current_version(spark, reports_dir) is None
