"""Broker log: routing by topic, strict payload decoding and tariff lookup.

The broker log has one row per published message with the envelope
``(sensor_id, received_at, seq, topic, value)``.  Decoding runs on the JVM.
Each payload is parsed once, as a variant, which accepts strict JSON only.
The reading's typed fields then come from that document's own text, where
every key stands once; a value of the wrong JSON type makes it malformed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType

from sunledger.schemas import DEVICE_FIELDS, MEASURES, STATE_FIELDS

MESSAGE_KINDS = ("live", "state", "status")

ENVELOPE = ["sensor_id", "received_at", "seq"]

_TYPED = {"allowNonNumericNumbers": "false", "columnNameOfCorruptRecord": "_bad"}

_AFTER_PAYLOAD = "end of payload"

# Largest epoch-millisecond value that still fits a timestamp.
_MAX_EPOCH_MS = 9_223_372_036_854_775

_READING_SCHEMA = StructType(
    [StructField("time", LongType())]
    + [StructField(m, DoubleType()) for m in MEASURES]
    + [StructField("payment", DoubleType()), StructField("_bad", StringType())]
)
_DEVICE_TYPE = f"struct<{', '.join(f'{f}: string' for f in DEVICE_FIELDS)}>"
_STATE_TYPE = f"struct<{', '.join(f'{f}: string' for f in STATE_FIELDS)}>"

DECODED_LIVE_COLUMNS = ENVELOPE + ["time"] + MEASURES + ["payment"] + DEVICE_FIELDS


def message_kind(topic: Column) -> Column:
    """Text after the last '/' of the topic, compared exactly later."""
    return F.regexp_extract(topic, r"/([^/]*)$", 1)


def route_messages(messages: DataFrame) -> DataFrame:
    """Messages whose topic ends in /live, /state or /status, with ``kind``.

    Case and white space matter; any other suffix is dropped.  Values are
    passed through unchanged, repeats included.
    """
    return (
        messages.withColumn("kind", message_kind(F.col("topic")))
        .where(F.col("kind").isin(*MESSAGE_KINDS))
        .select(*ENVELOPE, "kind", "value")
    )


def of_kind(messages: DataFrame, kind: str) -> DataFrame:
    """Messages of one kind, without the ``kind`` column."""
    return route_messages(messages).where(F.col("kind") == kind).drop("kind")


def _parsed(messages: DataFrame) -> DataFrame:
    """Add ``_payload``: the value as a variant, NULL unless it is strict JSON.

    The variant parser stops at the end of the first document.  So the
    payload is parsed as the first of two elements: the second is only found
    if the payload ends where its own document does.  The last value of a
    repeated key counts; that is a session setting, which Spark reads when
    the expression is made.
    """
    conf, setting = messages.sparkSession.conf, "spark.sql.variant.allowDuplicateKeys"
    before = conf.get(setting)
    conf.set(setting, "true")
    try:
        whole = F.try_parse_json(F.concat(F.lit("["), F.col("value"), F.lit(f',"{_AFTER_PAYLOAD}"]')))
        parsed = messages.withColumn("_whole", whole)
    finally:
        conf.set(setting, before)
    ended = F.try_variant_get("_whole", "$[1]", "string") == _AFTER_PAYLOAD
    return parsed.withColumn("_payload", F.when(ended, F.try_variant_get("_whole", "$[0]", "variant"))).drop("_whole")


def parse_live(live: DataFrame) -> DataFrame:
    """Parse live payloads and classify them.

    Adds ``time``, the 15 measures, ``payment`` and the six device strings,
    plus ``decode_error``: NULL for a decodable payload, ``'malformed'``
    when it is not strict JSON of the expected shape and types, or
    ``'no_time'`` when it is well formed but its reading has no time.
    """
    parsed = _parsed(live).withColumns(
        {
            "_text": F.to_json(F.try_variant_get("_payload", "$[0]", "variant")),
            "_d": F.try_variant_get("_payload", "$[1]", _DEVICE_TYPE),
            "_more": F.try_variant_get("_payload", "$[1]", "variant").isNotNull(),
        }
    )
    parsed = parsed.withColumn("_r", F.when(F.col("_text").startswith("{"), F.from_json("_text", _READING_SCHEMA, _TYPED)))
    r, d = F.col("_r"), F.col("_d")
    malformed = (
        r.isNull()
        | r["_bad"].isNotNull()
        | (F.col("_more") & d.isNull())
        | (r["time"] > F.lit(_MAX_EPOCH_MS))
        | (r["time"] < F.lit(-_MAX_EPOCH_MS))
    )
    error = F.when(malformed, "malformed").when(r["time"].isNull(), "no_time")
    ok = error.isNull()
    return parsed.select(
        *live.columns,
        F.when(ok, F.timestamp_millis(r["time"])).alias("time"),
        *[r[m].alias(m) for m in MEASURES],
        r["payment"].alias("payment"),
        *[d[f].alias(f) for f in DEVICE_FIELDS],
        error.alias("decode_error"),
    )


def decode_live_messages(messages: DataFrame) -> DataFrame:
    """Decoded live readings with their envelope; malformed payloads and
    payloads without a time are left out."""
    return _keep_decoded(parse_live(of_kind(messages, "live")), DECODED_LIVE_COLUMNS)


def _keep_decoded(parsed: DataFrame, columns: list[str]) -> DataFrame:
    """Rows whose ``decode_error`` is NULL, projected to ``columns``.

    The rows are emitted by a generator rather than a filter: a filter
    would be pushed below the parsing projection and parse every payload
    a second time, while the generator keeps one parse per message.
    """
    decoded = F.when(F.col("decode_error").isNull(), F.array(F.struct(*columns)))
    return parsed.select(F.inline(decoded))


def tariff_by_payment(plans: DataFrame) -> DataFrame:
    """One row per configured payment: number of plans and the smallest id.

    It has one row per distinct tariff, so it stays as small as the tariff
    table and is broadcast by the planner's size check.
    """
    return (
        plans.where(F.col("payment").isNotNull())
        .groupBy("payment")
        .agg(F.count(F.lit(1)).alias("matches"), F.min("id").alias("_plan_id"))
    )


def resolve_tariff(readings: DataFrame, plans: DataFrame) -> DataFrame:
    """Attach the plan whose payment equals the reading's payment exactly.

    ``matches`` counts equal plans, ``plan_id`` is set only for exactly one,
    and ``status`` is 'ok', 'unknown_payment' or 'ambiguous_payment'.  The
    lookup has one row per payment, so a reading never multiplies.
    """
    out = readings.join(tariff_by_payment(plans), "payment", "left")
    matches = F.coalesce(F.col("matches"), F.lit(0)).cast("long")
    return out.withColumns(
        {
            "matches": matches,
            "plan_id": F.when(matches == 1, F.col("_plan_id")),
            "status": F.when(matches == 1, "ok")
            .when(matches == 0, "unknown_payment")
            .otherwise("ambiguous_payment"),
        }
    ).drop("_plan_id")


def classify_live(messages: DataFrame, plans: DataFrame, sensors: DataFrame) -> DataFrame:
    """Every live message with its decoded reading, resolved plan and
    ``reason``: NULL when it can be stored, else the first failing check of
    malformed, no_time, unknown_payment, ambiguous_payment, unknown_sensor."""
    parsed = parse_live(of_kind(messages, "live"))
    resolved = resolve_tariff(parsed, plans)
    known = sensors.select(F.col("id").alias("sensor_id"), F.lit(True).alias("_known")).distinct()
    checked = resolved.join(known, "sensor_id", "left")
    reason = F.coalesce(
        F.col("decode_error"),
        F.when(F.col("status") != "ok", F.col("status")),
        F.when(F.col("_known").isNull(), F.lit("unknown_sensor")),
    )
    return checked.withColumn("reason", reason).drop("_known")


def live_message_rejects(messages: DataFrame, plans: DataFrame, sensors: DataFrame) -> DataFrame:
    """Live messages that cannot become stored readings, with their reason."""
    return (
        classify_live(messages, plans, sensors)
        .where(F.col("reason").isNotNull())
        .select(*ENVELOPE, "value", "reason")
    )


def accepted_readings(messages: DataFrame, plans: DataFrame, sensors: DataFrame) -> DataFrame:
    """Live messages that become stored readings, as live table rows."""
    return (
        classify_live(messages, plans, sensors)
        .where(F.col("reason").isNull())
        .select("time", "sensor_id", "plan_id", *MEASURES)
    )


def decode_state_messages(messages: DataFrame) -> DataFrame:
    """The five inverter state strings of each decodable state message.

    A payload decodes when it is strict JSON whose top level is an array
    with an object at element 0; strings are kept as sent.
    """
    parsed = _parsed(of_kind(messages, "state")).withColumn("_s", F.try_variant_get("_payload", "$[0]", _STATE_TYPE))
    error = F.when(F.col("_s").isNull(), "malformed")
    parsed = parsed.select(*ENVELOPE, *[F.col("_s")[f].alias(f) for f in STATE_FIELDS], error.alias("decode_error"))
    return _keep_decoded(parsed, [*ENVELOPE, *STATE_FIELDS])
