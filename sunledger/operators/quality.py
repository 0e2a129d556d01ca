"""Data quality audits of fact tables: unknown references and repeated keys."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sunledger.sources.archive_csv import missing_fields
from sunledger.sources.messages import of_kind, parse_live, resolve_tariff


def unknown_references(facts: dict[str, DataFrame], sensors: DataFrame, plans: DataFrame) -> DataFrame:
    """Per fact table, the sensor and plan ids that no dimension row has,
    with the number of fact rows carrying each.

    Each fact table is scanned once and counted per (sensor_id, plan_id)
    pair -- partial aggregation shrinks it to one row per pair and
    partition -- so only these small counts meet the dimensions.
    """
    out = None
    for source, df in facts.items():
        pairs = df.groupBy("sensor_id", "plan_id").agg(F.count(F.lit(1)).alias("rows"))
        for kind, col, dim in (("sensor", "sensor_id", sensors), ("plan", "plan_id", plans)):
            counts = pairs.groupBy(F.col(col).alias("id")).agg(F.sum("rows").alias("rows"))
            missing = counts.join(dim.select("id"), "id", "left_anti").select(
                F.lit(source).alias("source"), F.lit(kind).alias("kind"), "id", "rows"
            )
            out = missing if out is None else out.unionByName(missing)
    return out


def repeated_keys(tables: dict[str, tuple[DataFrame, str]]) -> DataFrame:
    """Time keys occurring in more than one row per sensor, with the number
    of copies and of distinct variants among them (NULLs equal).

    ``tables`` maps a source name to (rows, time column).  Keys are counted
    first; whole rows are only compared for the few keys that repeat.
    """
    out = None
    for source, (df, time_col) in tables.items():
        key = ["sensor_id", time_col]
        repeated = df.groupBy(*key).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1).select(*key)
        distinct_rows = df.join(repeated, key).groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
        per_key = (
            distinct_rows.groupBy("sensor_id", F.col(time_col).alias("time"))
            .agg(F.sum("_n").alias("copies"), F.count(F.lit(1)).alias("variants"))
            .where(F.col("copies") > 1)
            .select(F.lit(source).alias("source"), "sensor_id", "time", "copies", "variants")
        )
        out = per_key if out is None else out.unionByName(per_key)
    return out


def missing_required_fields(messages: DataFrame, lines: DataFrame, plans: DataFrame) -> DataFrame:
    """Required fields that incoming records lack, one row per record and field.

    Live messages need a time and a payment that exactly one tariff plan has;
    history lines need their day, sensor and plan.  Malformed messages and
    lines with a wrong number of fields are rejects of their own and left
    out, and so are wrongly written values.  Repeated records count once.
    """
    live = resolve_tariff(parse_live(of_kind(messages, "live")), plans)
    lacks = F.array_compact(
        F.array(F.when(F.col("decode_error") == "no_time", "time"), F.when(F.col("plan_id").isNull(), "plan_id"))
    )
    readable = F.when(F.coalesce("decode_error", F.lit("no_time")) == "no_time", lacks)
    live = live.select("sensor_id", "seq", F.explode(readable).alias("field")).distinct()
    history = missing_fields(lines, ["bucket_1d", "sensor_id", "plan_id"])
    return live.select(
        F.lit("live").alias("source"), F.col("sensor_id").cast("string").alias("origin"), F.col("seq").alias("position"), "field"
    ).union(history.select(F.lit("archive"), "file_name", "line_no", "field"))


def check_required(df: DataFrame, cols: list[str]) -> DataFrame:
    """Rows with a NULL in any of ``cols``, with ``reason`` naming the first
    such column (the NOT NULL rule of a stored table)."""
    reason = F.coalesce(*[F.when(F.col(c).isNull(), F.lit(f"null_{c}")) for c in cols])
    return df.withColumn("reason", reason).where(F.col("reason").isNotNull())


def check_unique(df: DataFrame, cols: list[str]) -> DataFrame:
    """Values of ``cols`` held by more than one row, with their count (the
    unique rule of a dimension id or a time bucket)."""
    return df.groupBy(*cols).agg(F.count(F.lit(1)).alias("rows")).where(F.col("rows") > 1)
