"""Import of daily history CSV files stored as raw lines.

Each row of the input is one line of a file: ``(file_name, line_no, line)``.
Line 1 of a file is its header and names the columns in any order (five or
seven of the daily archive columns), so fields are bound by header name.
Each data line is checked in a fixed order and either accepted as a typed
archive row or rejected with the first failing check.

Headers are joined to their lines by file name: the header table has one
row per file, so even a file holding a large share of all lines is never
gathered into one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

ARCHIVE_FIELDS = ["bucket_1d", "sensor_id", "plan_id", "energy_1d", "total", "power_avg", "power_max"]
MEASURE_FIELDS = ["energy_1d", "total", "power_avg", "power_max"]

# One field after its comma: a double-quoted text (doubled quotes inside) or
# any run of characters without a comma.  Lines get a leading comma, so
# every field, including an empty first one, has its own separator.
# The possessive groups keep the matcher from recursing once per character.
_FIELD = r',("(?:[^"]++|"")*+"|[^,]*+)'
_BUCKET_TEXT = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}Z$"
_BUCKET_FORMAT = "yyyy-MM-dd'T'HH:mm:ss'Z'"
_INTEGER_TEXT = r"^[+-]?\d+$"
_NUMBER_TEXT = r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$"


def clean_line(line: Column) -> Column:
    """Drop one trailing carriage return and one leading byte-order mark."""
    return F.regexp_replace(F.regexp_replace(line, r"\r\z", ""), "^﻿", "")


def _unquote(field: Column) -> Column:
    inner = F.regexp_replace(F.regexp_extract(field, r'^"(.*)"$', 1), '""', '"')
    return F.when(field.rlike(r'^"(.*)"$'), inner).otherwise(field)


def split_fields(text: Column) -> Column:
    """Fields of a CSV line: commas inside double quotes do not split, and
    quoted fields lose their quotes (doubled quotes become one)."""
    return F.transform(F.regexp_extract_all(F.concat(F.lit(","), text), F.lit(_FIELD), 1), _unquote)


def _field(name: str) -> Column:
    """Value of the field the file's header names ``name``, NULL if absent."""
    return F.get(F.col("_fields"), F.array_position(F.col("_header"), name).cast("int") - 1)


def _integer(text: Column) -> Column:
    return F.when(text.rlike(_INTEGER_TEXT), text.try_cast("bigint"))


def _number(text: Column) -> Column:
    return F.when(text.rlike(_NUMBER_TEXT), F.trim(text).try_cast("double"))


def _data_lines(lines: DataFrame) -> DataFrame:
    """Lines with their fields and their file's header, without header lines,
    blank lines and repeated headers."""
    cleaned = lines.withColumn("_text", clean_line(F.col("line")))
    headers = cleaned.where(F.col("line_no") == 1).select(
        "file_name", F.col("_text").alias("_header_text"), split_fields(F.col("_text")).alias("_header")
    )
    return (
        cleaned.where(F.col("line_no") != 1)
        .join(headers, "file_name", "left")
        .where((F.col("_text") != "") & ~F.col("_text").eqNullSafe(F.col("_header_text")))
        .withColumn("_fields", split_fields(F.col("_text")))
    )


def missing_fields(lines: DataFrame, required: list[str]) -> DataFrame:
    """(file_name, line_no, field) for every ``required`` field that a data
    line with as many fields as its header leaves empty or does not have."""
    empty = [F.when(F.coalesce(_field(name), F.lit("")) == "", F.lit(name)) for name in required]
    whole = _data_lines(lines).where(F.size("_fields") == F.size("_header"))
    return whole.select("file_name", "line_no", F.explode(F.array_compact(F.array(*empty))).alias("field")).distinct()


def classify_lines(lines: DataFrame) -> DataFrame:
    """Every data line with its typed fields and ``reason`` (NULL when the
    line is accepted).  Header lines, blank lines and repeated headers are
    left out: they are neither accepted nor rejected."""
    data = _data_lines(lines)
    bucket_text = _field("bucket_1d")
    bucket = F.when(bucket_text.rlike(_BUCKET_TEXT), F.try_to_timestamp(bucket_text, F.lit(_BUCKET_FORMAT)))
    sensor_id = _integer(_field("sensor_id"))
    plan_id = _integer(_field("plan_id"))
    reason = (
        F.when(F.col("_header").isNull() | (F.size("_fields") != F.size("_header")), "field_count")
        .when(bucket.isNull(), "bad_bucket_1d")
        .when(sensor_id.isNull(), "bad_sensor_id")
        .when(plan_id.isNull(), "bad_plan_id")
    )
    return data.select(
        "file_name",
        "line_no",
        "line",
        bucket.alias("bucket_1d"),
        sensor_id.alias("sensor_id"),
        plan_id.alias("plan_id"),
        *[_number(_field(m)).alias(m) for m in MEASURE_FIELDS],
        reason.alias("reason"),
    )


def accepted_archive_rows(lines: DataFrame) -> DataFrame:
    """Typed archive rows of the accepted lines, with their file and line."""
    return (
        classify_lines(lines)
        .where(F.col("reason").isNull())
        .select("file_name", "line_no", *ARCHIVE_FIELDS)
    )


def archive_csv_rejects(lines: DataFrame) -> DataFrame:
    """Data lines that cannot be imported, with the first failing check."""
    return (
        classify_lines(lines)
        .where(F.col("reason").isNotNull())
        .select("file_name", "line_no", "line", "reason")
    )


def write_history(rows: DataFrame, path: str) -> None:
    """Write daily history as CSV files that the import reads back.

    Each file starts with a header naming the seven columns.  NaN and
    infinite measures become empty fields, like NULL ones.
    """
    measures = [F.when(F.abs(m) < float("inf"), F.col(m)).alias(m) for m in MEASURE_FIELDS]
    bucket = F.date_format("bucket_1d", _BUCKET_FORMAT).alias("bucket_1d")
    rows.select(bucket, "sensor_id", "plan_id", *measures).write.mode("errorifexists").option("header", True).csv(path)


def read_lines(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Lines of text files as ``(file_name, line_no, line)`` rows, numbered
    from 1 within each file.

    A large file is read as several splits in parallel.  Rows are numbered
    within their split in read order; a per-split count (one row per split)
    gives each split the number of lines of the splits before it in the
    same file, so no file is ever gathered into one task.
    """
    raw = spark.read.text(paths).select(
        F.col("_metadata.file_path").alias("file_name"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_id"),
        F.col("value").alias("line"),
    )
    in_block = Window.partitionBy("file_name", "_block").orderBy("_id")
    numbered = raw.withColumn("_n", F.row_number().over(in_block))
    blocks = raw.groupBy("file_name", "_block").agg(F.count(F.lit(1)).alias("_lines"))
    before = Window.partitionBy("file_name").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = blocks.select("file_name", "_block", F.coalesce(F.sum("_lines").over(before), F.lit(0)).alias("_offset"))
    return numbered.join(offsets, ["file_name", "_block"]).select(
        "file_name", (F.col("_offset") + F.col("_n")).cast("long").alias("line_no"), "line"
    )
