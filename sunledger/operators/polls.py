"""Producer side: from device polls to published payloads.

A poll reads its fields in a fixed order and one failed read discards the
whole poll; a poll with zero DC power is dropped because efficiency cannot
be derived.  Accepted polls get their efficiency in 32-bit float arithmetic,
are rounded to the published number of decimals and are encoded as the
two-object live payload.  Everything is a row-local projection or filter.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sunledger.schemas import DECIMALS, DEVICE_FIELDS, MEASURES, POLLED_MEASURES, STATE_FIELDS

# Read order of a poll: (reason reported when it fails, fields read together).
READ_ORDER: list[tuple[str, list[str]]] = (
    [
        ("state", STATE_FIELDS),
        ("part_num", ["part_num"]),
        ("serial_num", ["serial_num"]),
        ("firmware", ["firmware"]),
        ("mfg_date", ["mfg_date"]),
        ("version", ["inverter_type", "grid_standard"]),
    ]
    + [(m, [m]) for m in POLLED_MEASURES]
)

POLL_STRINGS = DEVICE_FIELDS + STATE_FIELDS
POLL_KEYS = ["sensor_id", "time", "seq"]


def _any_null(fields: list[str]) -> Column:
    return reduce(lambda a, b: a | b, [F.col(f).isNull() for f in fields])


def first_unread() -> Column:
    """Name of the first field group in read order that has a NULL, else NULL."""
    return F.coalesce(*[F.when(_any_null(fields), F.lit(reason)) for reason, fields in READ_ORDER])


def dc_power() -> Column:
    """Total DC input power as a 32-bit float sum."""
    return F.col("power_p1") + F.col("power_p2")


def complete_polls(polls: DataFrame) -> DataFrame:
    """Polls in which every field was read; measures stay 32-bit floats."""
    return polls.where(first_unread().isNull()).select(*POLL_KEYS, *POLLED_MEASURES, *POLL_STRINGS, "payment")


def poll_rejects(polls: DataFrame) -> DataFrame:
    """Why each discarded poll failed: the first unread field group in read
    order, or 'zero_dc_power' for a complete poll without DC power."""
    reason = F.coalesce(first_unread(), F.when(dc_power() == 0, F.lit("zero_dc_power")))
    return polls.select(*POLL_KEYS, reason.alias("reason")).where(F.col("reason").isNotNull())


def efficiency_f32() -> Column:
    """AC over DC power in percent, rounded to a 32-bit float after the
    addition, the division and the multiplication.  ``try_divide`` keeps the
    expression safe wherever the optimizer places it relative to the
    zero-power filter."""
    ratio = F.try_divide(F.col("grid_power"), dc_power()).cast("float")
    return (ratio * F.lit(100.0).cast("float")).cast("float")


def poll_efficiency(polls: DataFrame) -> DataFrame:
    """Complete polls with non-zero DC power and their efficiency (unclamped)."""
    return (
        complete_polls(polls)
        .where(dc_power() != 0)
        .withColumn("efficiency", efficiency_f32())
    )


def quantize(col: str, decimals: int) -> Column:
    """Widen to double and round half-to-even at ``decimals`` places."""
    return F.bround(F.col(col).cast("double"), decimals)


def quantize_polls(polls: DataFrame) -> DataFrame:
    """Accepted polls with the 15 values rounded to their published decimals."""
    return poll_efficiency(polls).select(
        *POLL_KEYS, *[quantize(m, DECIMALS[m]).alias(m) for m in MEASURES], *POLL_STRINGS, "payment"
    )


def fixed_decimals(col: str, decimals: int) -> Column:
    """Text of a rounded value with exactly ``decimals`` places.

    Values too large for a decimal (beyond about 1e35) fall back to the
    plain number text instead of failing the job.
    """
    text = F.col(col).try_cast(f"decimal(38,{decimals})").cast("string")
    return F.coalesce(text, F.col(col).cast("string"), F.lit("null"))


def shortest_number(col: str) -> Column:
    """Shortest decimal text that reads back as the same double."""
    text = F.regexp_replace(F.col(col).cast("string"), r"\.0(?=E|$)", "")
    return F.coalesce(text, F.lit("null"))


def live_payload(quantized: DataFrame) -> DataFrame:
    """Encode quantized polls as ``[{reading}, {device}]`` JSON text.

    Keys keep their fixed order, numbers keep trailing zeros, and strings are
    escaped by ``to_json``; no white space is written outside strings.
    """
    parts = [F.lit('[{"time":'), F.unix_millis("time").cast("string")]
    for m in MEASURES:
        parts += [F.lit(f',"{m}":'), fixed_decimals(m, DECIMALS[m])]
    parts += [F.lit(',"payment":'), shortest_number("payment"), F.lit("},")]
    device = F.to_json(F.struct(*DEVICE_FIELDS), {"ignoreNullFields": "false"})
    parts += [device, F.lit("]")]
    return quantized.select("sensor_id", "time", F.concat(*parts).alias("payload"))


def publish_live_payloads(polls: DataFrame) -> DataFrame:
    """Producer job: device polls to live payloads."""
    return live_payload(quantize_polls(polls))


def state_payload(changes: DataFrame) -> DataFrame:
    """Encode state rows as ``[{"global_state":...,"alarm_state":...}]``."""
    payload = F.to_json(F.array(F.struct(*STATE_FIELDS)), {"ignoreNullFields": "false"})
    return changes.select("sensor_id", "received_at", "seq", payload.alias("payload"))
