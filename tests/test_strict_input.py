"""Input that only looks right: payloads, history lines and statuses made up for these tests."""

import contextlib
import io
from datetime import datetime

import pytest

from sunledger.operators.history_import import import_archive, read_archive, read_rejects
from sunledger.operators.quality import missing_required_fields
from sunledger.operators.rollups import yield_vs_fleet
from sunledger.plans import duckdb_sql, rollup_jobs
from sunledger.sources.archive_csv import classify_lines, split_fields
from sunledger.sources.messages import decode_live_messages, decode_state_messages, of_kind, parse_live
from conftest import compare_with_sql

T0 = datetime(2023, 1, 1)
ENVELOPE = "sensor_id long, received_at timestamp, seq long, topic string, value string"
BAD = ["[{'time':1}]", '[{"time":1}] junk ]', '[{"time":1}][]', '["{\\"time\\":1}"]', '[{"time":nan}]', '[{"time":1}', "[]", '{"time":1}', ""]


def log(spark, kind, values):
    return spark.createDataFrame([(1, T0, i, f"x/{kind}", v) for i, v in enumerate(values)], ENVELOPE)


def test_live_payloads_must_be_strict_json(spark):
    good = ['[{"time":1}]', ' [ {"time":1} , {"firmware":"x"} ] ', '[{"time":1},{},3]']
    parsed = parse_live(of_kind(log(spark, "live", [*good, *BAD, '[{"time":1},"{}"]']), "live")).orderBy("seq").collect()
    assert [r.decode_error for r in parsed] == [None] * 3 + ["malformed"] * (len(BAD) + 1)


def test_state_payloads_must_be_strict_json(spark):
    good = ['[{"alarm_state":"a"}]', '[{"alarm_state":"b"},"more"]']
    found = decode_state_messages(log(spark, "state", [*good, *BAD])).orderBy("seq").collect()
    assert [(r.seq, r.alarm_state) for r in found] == [(0, "a"), (1, "b")]


def test_last_value_of_a_repeated_key_counts(spark):
    values = ['[{"time":"x","time":5,"r_iso":1,"r_iso":2.50},{"firmware":"a","firmware":"b"}]', '[{"time":5,"time":"x"}]', '[{"time":1,"time":null}]']
    found = parse_live(of_kind(log(spark, "live", values), "live")).orderBy("seq").collect()
    assert [r.decode_error for r in found] == [None, "malformed", "no_time"]
    assert (found[0].time, found[0].r_iso, found[0].firmware) == (datetime(1970, 1, 1, 0, 0, 0, 5000), 2.5, "b")
    state = log(spark, "state", ['[{"alarm_state":"a","alarm_state":"b"}]'])
    assert [r.alarm_state for r in decode_state_messages(state).collect()] == ["b"]


def test_values_of_the_wrong_type_are_malformed(spark):
    wrong = ['[{"time":"1"}]', '[{"time":1.5}]', '[{"time":1,"payment":"0.2"}]', '[{"time":1,"r_iso":true}]', '[{"time":1,"r_iso":{}}]', '[{"time":1},null]']
    right = ['[{"time":1,"r_iso":null,"more":{"time":"x"}}]', '[{"time":1,"r_iso":1e1}]']
    parsed = parse_live(of_kind(log(spark, "live", wrong + right), "live")).orderBy("seq").collect()
    assert [r.decode_error for r in parsed] == ["malformed"] * len(wrong) + [None] * len(right)


def test_each_payload_is_parsed_once(spark, tables_dir):
    messages = spark.read.parquet(f"{tables_dir}/meter_messages.parquet")
    for decoded in (decode_live_messages(messages), decode_state_messages(messages)):
        out = io.StringIO()
        with contextlib.redirect_stdout(out):
            decoded.explain()
        assert out.getvalue().count("parseJson(") == 1


def test_long_quoted_field_and_two_carriage_returns(spark):
    long = "a,\"\"" * 50_000
    fields = spark.createDataFrame([(f'"{long}",,x',)], "t string").select(split_fields("t").alias("f")).first().f
    assert fields == [long.replace('""', '"'), "", "x"]
    lines = [("f", 1, "bucket_1d,sensor_id"), ("f", 2, "\r\r"), ("f", 3, "\r")]
    found = classify_lines(spark.createDataFrame(lines, "file_name string, line_no long, line string"))
    assert [(r.line_no, r.reason) for r in found.collect()] == [(2, "field_count")]


def test_missing_required_fields(spark):
    plans = spark.createDataFrame([(1, 0.1), (2, 0.2), (3, 0.2)], "id long, payment double")
    values = ['[{"time":1,"payment":0.1}]', '[{"payment":0.2}]', '[{"time":1}]', "junk"]
    lines = [("f", 1, "sensor_id,bucket_1d,total"), ("f", 2, '"",x,1'), ("f", 3, "1,2"), ("f", 4, "7,2020-01-01T00:00:00Z,1")]
    archive = spark.createDataFrame(lines, "file_name string, line_no long, line string")
    messages = log(spark, "live", values)
    found = missing_required_fields(messages.union(messages), archive.union(archive.where("line_no > 1")), plans)
    assert sorted(tuple(r) for r in found.collect()) == [
        ("archive", "f", 2, "plan_id"), ("archive", "f", 2, "sensor_id"), ("archive", "f", 4, "plan_id"),
        ("live", "1", 1, "plan_id"), ("live", "1", 1, "time"), ("live", "1", 2, "plan_id")]


def test_yield_vs_fleet_matches_sql(spark, tables_dir):
    assert compare_with_sql(rollup_jobs.run_yield_vs_fleet(spark, tables_dir), duckdb_sql.YIELD_VS_FLEET_SQL, tables_dir)


def test_scaling_one_counter_changes_only_its_energy(spark):
    rows = [(datetime(2023, 1, d, h), s, float(d * s * h)) for d in (1, 2, 3) for s in (1, 2, 3) for h in (9, 17)]
    live = spark.createDataFrame(rows, "time timestamp, sensor_id long, total_energy double")
    scaled = live.selectExpr("time", "sensor_id", "if(sensor_id = 2, 4, 1) * total_energy as total_energy")
    key = ["day", "sensor_id"]
    for a, b in zip(yield_vs_fleet(live).orderBy(*key).collect(), yield_vs_fleet(scaled).orderBy(*key).collect()):
        assert b.energy == pytest.approx(a.energy * (4 if a.sensor_id == 2 else 1)) and b.relative == pytest.approx(a.relative)


def test_corrected_file_leaves_no_old_rejects(spark, tmp_path):
    sensors = spark.createDataFrame([(1,)], "id long")
    name = "file:/data/hist 1%.csv"
    header = "bucket_1d,sensor_id,plan_id,energy_1d,total"

    def imported(line, name=name):
        lines = spark.createDataFrame([(name, 1, header), (name, 2, line)], "file_name string, line_no long, line string")
        import_archive(lines, sensors, sensors, str(tmp_path))
        return [read(spark, str(tmp_path)).count() for read in (read_archive, read_rejects)]

    assert imported("2020-01-01,1,1,2,3") == [0, 1]
    assert imported("2020-01-01T00:00:00Z,1,1,2,3") == [1, 0]
    assert imported("2020-01-01T00:00:00Z,1,1,2,3") == [1, 0]
    # Other files stay as they are, and a file that has only a header now has no rows left.
    assert imported("2020-01-02T00:00:00Z,9,1,2,3", "other.csv") == [2, 0]
    assert [r.id for r in spark.read.parquet(f"{tmp_path}/unknown_ids").where("kind = 'sensor'").collect()] == [9]
    assert imported("", "other.csv") == [1, 0]
    assert imported("2020-01-01,1,1,2,3") == [0, 1]
