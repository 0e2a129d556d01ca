"""The CSV import is checked against a plain Python reading of the same
lines with the standard csv module."""

import csv
import os
import re
from datetime import datetime

import pytest
from sunledger.sources import archive_csv

FIELDS = ["bucket_1d", "sensor_id", "plan_id", "energy_1d", "total", "power_avg", "power_max"]


def python_import(rows):
    """Brute-force reading of (file_name, line_no, line) rows."""
    files = {}
    for f, n, line in rows:
        files.setdefault(f, {})[n] = line
    accepted, rejected = {}, {}

    def clean(s):
        s = s[:-1] if s.endswith("\r") else s
        return s[1:] if s.startswith("﻿") else s

    def integer(v):
        return int(v) if v is not None and re.fullmatch(r"[+-]?\d+", v) else None

    def number(v):
        if v is None or not re.fullmatch(r"\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*", v):
            return None
        return float(v)

    for f, lines in files.items():
        header_text = clean(lines[1]) if 1 in lines else None
        header = next(csv.reader([header_text])) if header_text is not None else None
        for n, line in lines.items():
            text = clean(line)
            if n == 1 or text == "" or text == header_text:
                continue
            fields = next(csv.reader([text])) if text else [""]
            get = lambda name: fields[header.index(name)] if header and name in header and header.index(name) < len(fields) else None
            b = get("bucket_1d")
            bucket = None
            if b is not None and re.fullmatch(r"\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}Z", b):
                try:
                    bucket = datetime.strptime(b, "%Y-%m-%dT%H:%M:%SZ")
                except ValueError:
                    bucket = None
            s, p = integer(get("sensor_id")), integer(get("plan_id"))
            if header is None or len(fields) != len(header):
                rejected[(f, n)] = "field_count"
            elif bucket is None:
                rejected[(f, n)] = "bad_bucket_1d"
            elif s is None:
                rejected[(f, n)] = "bad_sensor_id"
            elif p is None:
                rejected[(f, n)] = "bad_plan_id"
            else:
                accepted[(f, n)] = (bucket, s, p, *[number(get(m)) for m in FIELDS[3:]])
    return accepted, rejected


def test_odd_lines(spark):
    # Lines made up for the test: BOM, carriage returns, quotes, extra fields.
    rows = [
        ("f.csv", 1, "﻿sensor_id,bucket_1d,plan_id,energy_1d,total\r"),
        ("f.csv", 2, '7,2023-01-02T00:00:00Z,2,"1,5",3.5\r'),
        ("f.csv", 3, "7,2023-01-03T00:00:00Z,2,n/a,\r"),
        ("f.csv", 4, "sensor_id,bucket_1d,plan_id,energy_1d,total"),
        ("f.csv", 5, ""),
        ("f.csv", 6, "7,2023-01-04T00:00:00Z,2,1,2,9"),
        ("f.csv", 7, "x,2023-01-05T00:00:00Z,2,1,2"),
        ("f.csv", 8, "7,2023-13-05T00:00:00Z,2,1,2"),
        ("f.csv", 9, "7,2023-01-05T00:00:00Z,2.5,1,2"),
    ]
    lines = spark.createDataFrame(rows, "file_name string, line_no long, line string")
    got = {r.line_no: r.reason for r in archive_csv.archive_csv_rejects(lines).collect()}
    assert got == {6: "field_count", 7: "bad_sensor_id", 8: "bad_bucket_1d", 9: "bad_plan_id"}
    ok = {r.line_no: (r.sensor_id, r.energy_1d, r.total, r.power_avg) for r in archive_csv.accepted_archive_rows(lines).collect()}
    assert ok == {2: (7, None, 3.5, None), 3: (7, None, None, None)}


def test_read_lines_numbers_lines_per_file_across_splits(spark, tmp_path):
    # Two made-up history files; the first is large enough to be split.
    folder = tmp_path / "csv"
    folder.mkdir()
    big = ["bucket_1d,sensor_id,plan_id,energy_1d,total"] + [
        f"2022-01-{1 + i % 28:02d}T00:00:00Z,{i},1,{i}.5,{i * 10}" for i in range(20000)
    ]
    small = ["sensor_id,bucket_1d,plan_id,energy_1d,total", "7,2023-01-01T00:00:00Z,2,1.0,2.0", ""]
    (folder / "big.csv").write_text("\n".join(big) + "\n")
    (folder / "small.csv").write_text("\r\n".join(small) + "\r\n")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "65536")
    try:
        lines = archive_csv.read_lines(spark, str(folder))
        got = {(r.file_name.rsplit("/", 1)[-1], r.line_no): r.line for r in lines.collect()}
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    expected = {("big.csv", i + 1): line for i, line in enumerate(big)}
    expected.update({("small.csv", i + 1): line for i, line in enumerate(small)})
    assert got == expected
