from datetime import datetime

import pytest

from sunledger.operators import ingest
from sunledger.schemas import LIVE_COLUMNS, MESSAGES_SCHEMA, SENSORS_SCHEMA, TARIFF_SCHEMA
from sunledger.session import new_run_dir
from sunledger.sources import messages as msg

from conftest import spark_rows


def message_log(spark, values, topic="pv/a/live", sensor=1):
    rows = [(sensor, datetime(2023, 1, 1, 10, 0, i), i, topic, v) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, MESSAGES_SCHEMA)


READING = (
    '"total_energy":1.00,"voltage_p1":2.00,"current_p1":0.10000,"power_p1":600.00,'
    '"voltage_p2":2.00,"current_p2":0.10000,"power_p2":400.00,"grid_voltage":230.00,'
    '"grid_current":1.00000,"grid_power":950.00,"frequency":50.000,"efficiency":95.00,'
    '"inverter_temp":20.00,"booster_temp":20.00,"r_iso":10.000'
)


def test_live_rejects_reasons(spark):
    # Payloads are made up for the test; device strings are invented.
    device = '{"serial_num":"1","part_num":"p","mfg_date":"Year 1 Week 2","firmware":"f","inverter_type":"t","grid_standard":"g"}'
    values = [
        f'[{{"time":1000,{READING},"payment":0.25}},{device}]',  # ok
        f'[{{"time":1000,{READING},"payment":0.25}}',  # truncated
        f'[{{"time":1000,{READING},"payment":nan}}]',  # nan literal
        f'[{{{READING},"payment":0.25}}]',  # no time
        f'[{{"time":1000,{READING},"payment":0,25}}]',  # comma decimal
        f'[{{"time":1000,{READING},"payment":0.5}}]',  # no plan
        f'[{{"time":1000,{READING},"payment":0.123}}]',  # two plans
        f'[{{"time":"1000",{READING},"payment":0.25}}]',  # time as text
        f'[{{"time":1000,{READING},"payment":"0.25"}}]',  # payment as text
    ]
    log = message_log(spark, values)
    plans = spark.createDataFrame([(1, 0.25), (4, 0.123), (5, 0.123), (7, None)], TARIFF_SCHEMA)
    sensors = spark.createDataFrame([(1, None, None, None, None, None, None)], SENSORS_SCHEMA)
    got = {r.seq: r.reason for r in msg.live_message_rejects(log, plans, sensors).collect()}
    assert got == {
        1: "malformed",
        2: "malformed",
        3: "no_time",
        4: "malformed",
        5: "unknown_payment",
        6: "ambiguous_payment",
        7: "malformed",
        8: "malformed",
    }
    (ok,) = msg.accepted_readings(log, plans, sensors).collect()
    assert ok.plan_id == 1 and ok.efficiency == 95.0
    unknown = spark.createDataFrame([(2, None, None, None, None, None, None)], SENSORS_SCHEMA)
    assert {r.reason for r in msg.live_message_rejects(log.limit(1), plans, unknown).collect()} == {"unknown_sensor"}


def test_route_is_exact(spark):
    rows = [(1, datetime(2023, 1, 1), i, t, "x") for i, t in enumerate(["a/live", "a/LIVE", "a/live/", "a/state", "a/status", "a/cmd"])]
    routed = msg.route_messages(spark.createDataFrame(rows, MESSAGES_SCHEMA))
    assert sorted(r.kind for r in routed.collect()) == ["live", "state", "status"]


def test_append_adds_batches(spark, tables_dir):
    live = spark.read.parquet(f"{tables_dir}/live_readings.parquet")
    path = new_run_dir(spark, "append-test")
    first = live.where("sensor_id = 1")
    second = live.where("sensor_id <> 1")
    ingest.append_live(first, path)
    ingest.append_live(second, path)
    assert ingest.read_live(spark, path).count() == live.count()


def test_ingest_rerun_changes_nothing(spark, tables_dir):
    t = lambda n: spark.read.parquet(f"{tables_dir}/{n}.parquet")
    base = new_run_dir(spark, "ingest-test")
    table, quarantine = f"{base}/live", f"{base}/rejects"
    ingest.ingest_days(t("meter_messages"), t("tariff_plans"), t("sensors"), table, quarantine, f"{base}/s1")
    before = sorted(spark_rows(ingest.read_live(spark, table).select(*LIVE_COLUMNS))[1], key=str)
    day = spark.read.parquet(f"{tables_dir}/meter_messages.parquet").selectExpr("max(to_date(received_at)) d").first().d
    ingest.ingest_days(t("meter_messages"), t("tariff_plans"), t("sensors"), table, quarantine, f"{base}/s2", days=[day])
    after = sorted(spark_rows(ingest.read_live(spark, table).select(*LIVE_COLUMNS))[1], key=str)
    assert before == after
    # Rerun the day after its messages were withdrawn: nothing of it stays.
    others = t("meter_messages").where(f"to_date(received_at) <> DATE '{day.isoformat()}'")
    ingest.ingest_days(others, t("tariff_plans"), t("sensors"), table, quarantine, f"{base}/s3", days=[day])
    left = ingest.read_live(spark, table)
    expected = msg.accepted_readings(others, t("tariff_plans"), t("sensors"))
    assert left.count() == expected.count()
    assert left.where(f"ingest_day = DATE '{day.isoformat()}'").count() == 0


def test_stored_files_are_sorted_by_sensor_and_time(spark, tables_dir):
    import glob
    import os

    import pyarrow.parquet as pq

    path = new_run_dir(spark, "sorted-live")
    ingest.append_live(spark.read.parquet(f"{tables_dir}/live_readings.parquet"), path)
    files = glob.glob(os.path.join(path.removeprefix("file:"), "date=*", "*.parquet"))
    assert files
    for f in files:
        rows = pq.read_table(f, columns=["sensor_id", "time"]).to_pylist()
        keys = [(r["sensor_id"], r["time"]) for r in rows]
        assert keys == sorted(keys)
