"""Streams equal their batch forms: on the whole table as one micro-batch,
split into several micro-batches, and across a restart from the checkpoint."""

from datetime import datetime

import pytest
from pyspark.sql import functions as F
from sunledger.schemas import MESSAGES_SCHEMA
from sunledger.session import new_run_dir

from conftest import assert_same_rows, spark_rows


def split_log(spark, tables_dir, parts):
    """The broker log written as several files in (received_at, seq) order,
    one per micro-batch; returns the folder."""
    log = spark.read.parquet(f"{tables_dir}/meter_messages.parquet")
    folder = new_run_dir(spark, "split-log")
    bounds = log.selectExpr(f"percentile_approx(unix_micros(received_at), array({','.join(str(i / parts) for i in range(1, parts))})) q").first().q
    edges = [None, *bounds, None]
    for i in range(parts):
        part = log
        if edges[i] is not None:
            part = part.where(F.unix_micros("received_at") > edges[i])
        if edges[i + 1] is not None:
            part = part.where(F.unix_micros("received_at") <= edges[i + 1])
        part.coalesce(1).write.parquet(f"{folder}/part={i:03d}")
    return folder


def files(spark, folder, pattern="*"):
    """The split log as a stream, one file per micro-batch."""
    return spark.readStream.schema(MESSAGES_SCHEMA).option("maxFilesPerTrigger", "1").parquet(f"{folder}/{pattern}")


def test_ingest_stream_restart_and_replay_keep_rows_exact(spark, tables_dir):
    from sunledger.schemas import LIVE_COLUMNS
    from sunledger.sources import messages as msg
    from sunledger.streaming.ingest import ingest_batch, ingest_stream, read_ingested

    plans = spark.read.parquet(f"{tables_dir}/tariff_plans.parquet")
    sensors = spark.read.parquet(f"{tables_dir}/sensors.parquet")
    log = spark.read.parquet(f"{tables_dir}/meter_messages.parquet")
    expected = sorted(spark_rows(msg.accepted_readings(log, plans, sensors))[1], key=str)

    folder = split_log(spark, tables_dir, 3)
    base = new_run_dir(spark, "ingest-restart")
    table, rejects, checkpoint = f"{base}/live", f"{base}/rejects", f"{base}/checkpoint"

    def stream(pattern):
        return spark.readStream.schema(MESSAGES_SCHEMA).option("maxFilesPerTrigger", "1").parquet(f"{folder}/{pattern}")

    ingest_stream(stream("part=000"), plans, sensors, table, rejects, checkpoint)
    ingest_stream(stream("*"), plans, sensors, table, rejects, checkpoint)
    got = sorted(spark_rows(read_ingested(spark, table).select(*LIVE_COLUMNS))[1], key=str)
    assert got == expected

    # A micro-batch delivered again under the same id replaces its own output.
    first_file = spark.read.schema(MESSAGES_SCHEMA).parquet(f"{folder}/part=000")
    ingest_batch(plans, sensors, table, rejects)(first_file.drop("part"), 0)
    again = sorted(spark_rows(read_ingested(spark, table).select(*LIVE_COLUMNS))[1], key=str)
    assert again == expected


def test_small_files_of_many_batches_are_merged_without_losing_or_repeating_rows(spark, tables_dir):
    from sunledger.schemas import LIVE_COLUMNS
    from sunledger.sources import messages as msg
    from sunledger.streaming.ingest import ingest_batch, read_ingested, read_quarantine

    plans, sensors, log = (spark.read.parquet(f"{tables_dir}/{name}.parquet") for name in ("tariff_plans", "sensors", "meter_messages"))
    base = new_run_dir(spark, "merged-batches")
    table, rejects = f"{base}/live", f"{base}/rejects"
    store = ingest_batch(plans, sensors, table, rejects, merge_every=3)
    begun = None
    for i in range(8):
        part = log.where(F.pmod(F.xxhash64("sensor_id", "seq"), F.lit(8)) == i)
        for _ in range(2):  # every batch is delivered twice
            store(part, i)
        if i == 2:
            begun, rows_then = read_ingested(spark, table), read_ingested(spark, table).count()
        if i == 5:  # a reader from before the first merge still finds its files
            assert begun.count() == rows_then
    got = read_ingested(spark, table)
    assert_same_rows(spark_rows(got.select(*LIVE_COLUMNS))[1], spark_rows(msg.accepted_readings(log, plans, sensors))[1])
    assert read_quarantine(spark, rejects).count() == msg.live_message_rejects(log, plans, sensors).count()
    files = got.where("batch_id < 6").select(F.input_file_name().alias("file"), "date").distinct()
    assert files.groupBy("date").count().agg(F.max("count")).first()[0] <= 2
    with pytest.raises(ValueError, match="new checkpoint"):
        store(log.limit(1), 0)
