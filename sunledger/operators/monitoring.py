"""Per-sensor sequences: state changes, availability alerts, current status,
heartbeat sessions, poll error throttling and counter resets.

Ordered questions ("what came before this message?") run per sensor and
time chunk through ``sunledger.functions.sequences``, so a sensor with a
very long history is split across many tasks.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sunledger.functions.sequences import previous_non_null, with_halo
from sunledger.functions.time import chunk_of, ts_lit
from sunledger.schemas import STATE_FIELDS
from sunledger.session import materialize
from sunledger.sources.messages import ENVELOPE, decode_state_messages, of_kind

# Messages and polls are split into chunks of this many seconds per sensor.
CHUNK_SECONDS = 3600


def state_sequence(messages: DataFrame) -> DataFrame:
    """State and status messages as (sensor_id, received_at, seq, state, message).

    ``state`` holds the five states of a decodable state message, ``message``
    whether the message is a status and which.  Undecodable ones are left out.
    """
    states = decode_state_messages(messages).select(*ENVELOPE, F.struct(*STATE_FIELDS).alias("state"), F.lit(None).cast("string").alias("status"))
    status = of_kind(messages, "status").select(
        *ENVELOPE, F.lit(None).cast(states.schema["state"].dataType).alias("state"), F.col("value").alias("status")
    )
    message = F.struct(F.col("status").isNotNull().alias("is_status"), F.col("status").alias("value"))
    return states.unionByName(status).withColumn("message", message).drop("status")


def changed_states(sequence: DataFrame, reported: Column | None = None, chunk_seconds: int = CHUNK_SECONDS) -> DataFrame:
    """State changes within the rows of ``state_sequence``.

    Rows for which ``reported`` is false only count as what came before.
    Copies of a message are equal in every column, so they are adjacent in
    (received_at, seq) order and a copy never differs from the message right
    before it: they need no separate de-duplication shuffle.
    """
    with_prev = previous_non_null(
        sequence.withColumn("_chunk", chunk_of("received_at", chunk_seconds)),
        ["sensor_id"],
        ["received_at", "seq"],
        "_chunk",
        {"_prev_state": F.col("state"), "_prev_message": F.col("message")},
    )
    reconnect = F.coalesce(
        F.col("_prev_message.is_status") & (F.col("_prev_message.value") == F.lit("online")), F.lit(False)
    )
    changed = F.col("_prev_state").isNull() | ~F.col("state").eqNullSafe(F.col("_prev_state"))
    kept = F.col("state").isNotNull() & (changed | reconnect)
    return with_prev.where(kept if reported is None else kept & reported).select(
        *ENVELOPE, *[F.col("state")[f].alias(f) for f in STATE_FIELDS], reconnect.alias("reconnected")
    )


def state_changes(messages: DataFrame, chunk_seconds: int = CHUNK_SECONDS) -> DataFrame:
    """Keep state messages that change any of the five states, the first one
    of each sensor and those sent right after an 'online' status.

    State and status messages are merged per sensor in (received_at, seq)
    order; copies with the same (sensor_id, seq) count once and undecodable
    state messages are ignored.  NULL equals NULL when states are compared.
    The narrow decoded messages are stored once, so no payload is parsed twice.
    """
    return changed_states(materialize(state_sequence(messages)), chunk_seconds=chunk_seconds)


def latch_sequence(messages: DataFrame) -> DataFrame:
    """Status messages as (sensor_id, received_at, seq, latch): the value where it is exactly 'online' or 'offline'."""
    exact = F.when(F.col("value").isin("online", "offline"), F.col("value"))
    return of_kind(messages, "status").select(*ENVELOPE, exact.alias("latch"))


def raised_alerts(sequence: DataFrame, reported: Column | None = None, chunk_seconds: int = CHUNK_SECONDS) -> DataFrame:
    """Alerts within the rows of ``latch_sequence``; rows for which ``reported`` is false only move the latch."""
    moves = sequence.where(F.col("latch").isNotNull()).withColumn("_chunk", chunk_of("received_at", chunk_seconds))
    with_prev = previous_non_null(moves, ["sensor_id"], ["received_at", "seq"], "_chunk", {"_prev": F.col("latch")})
    raised = F.col("latch") != F.coalesce(F.col("_prev"), F.lit("online"))
    return with_prev.where(raised if reported is None else raised & reported).select(
        *ENVELOPE,
        F.when(F.col("latch") == "offline", 1).otherwise(0).cast("int").alias("alarm"),
        F.col("latch").alias("status"),
    )


def availability_alerts(messages: DataFrame, chunk_seconds: int = CHUNK_SECONDS) -> DataFrame:
    """One alert when a sensor goes offline (alarm 1) and one when it
    recovers (alarm 0), from a per-sensor latch over status messages.

    Only the exact values 'offline' and 'online' move the latch, which starts
    clear; an alert is raised whenever such a value differs from the latch.
    """
    return raised_alerts(latch_sequence(messages), chunk_seconds=chunk_seconds)


def alarm_episodes(messages: DataFrame, chunk_seconds: int = CHUNK_SECONDS) -> DataFrame:
    """Longest runs of state messages with the same alarm state, per sensor.

    Copies with the same (sensor_id, seq) count once, NULL equals NULL, and
    every value forms episodes, also the one that means no alarm.  Returns
    the first message's seq and time (started_at), the next episode's start
    (ended_at, NULL while the episode lasts) and the number of messages.

    Runs are found within time chunks first.  Those few rows are stored, and
    runs that go on in the next chunk are joined up.
    """
    place = ["received_at", "seq"]
    states = decode_state_messages(messages).select(*ENVELOPE, "alarm_state").dropDuplicates(["sensor_id", "seq"])
    in_chunk = Window.partitionBy("sensor_id", "_chunk").orderBy(*place)
    alarm = F.struct("alarm_state")
    begins = ~F.lag(alarm).over(in_chunk).eqNullSafe(alarm)
    runs = (
        states.withColumn("_chunk", chunk_of("received_at", chunk_seconds))
        .withColumn("_begins", begins.cast("int"))
        .withColumn("_run", F.sum("_begins").over(in_chunk))
        .groupBy("sensor_id", "_chunk", "_run")
        .agg(F.min(F.struct(*place)).alias("_first"), F.first("alarm_state").alias("alarm_state"), F.count("*").alias("_n"))
        .select("sensor_id", "_chunk", "_first.*", "alarm_state", "_n")
    )
    joined = previous_non_null(materialize(runs), ["sensor_id"], place, "_chunk", {"_before": alarm})
    marked = joined.withColumn("_own", F.when(~F.col("_before").eqNullSafe(alarm), F.struct(*place)))
    marked = previous_non_null(marked, ["sensor_id"], place, "_chunk", {"_open": F.col("_own")})
    episodes = (
        marked.groupBy("sensor_id", F.coalesce("_own", "_open").alias("_start"))
        .agg(F.first("alarm_state").alias("alarm_state"), F.sum("_n").alias("messages"))
        .select("sensor_id", F.col("_start.received_at").alias("started_at"), F.col("_start.seq").alias("seq"), "alarm_state", "messages")
    )
    # Seen backwards in time, the next episode is the previous one.
    backwards = [-F.unix_micros("started_at"), -F.col("seq")]
    episodes = episodes.withColumn("_chunk", -chunk_of("started_at", chunk_seconds))
    ended = previous_non_null(episodes, ["sensor_id"], backwards, "_chunk", {"ended_at": F.col("started_at")})
    return ended.select("sensor_id", "seq", "started_at", "ended_at", "alarm_state", "messages")


def current_status(messages: DataFrame) -> DataFrame:
    """Latest status message per sensor by (received_at, seq), value as sent."""
    latest = F.max(F.struct(F.col("received_at").alias("r"), F.col("seq").alias("s"), F.col("value").alias("v")))
    return (
        of_kind(messages, "status")
        .groupBy("sensor_id")
        .agg(latest.alias("_l"))
        .select("sensor_id", F.col("_l.r").alias("received_at"), F.col("_l.s").alias("seq"), F.col("_l.v").alias("status"))
    )


def infer_status(
    heartbeats: DataFrame,
    now: datetime,
    gap: timedelta = timedelta(seconds=90),
    chunk_seconds: int = CHUNK_SECONDS,
) -> DataFrame:
    """'online' at the first heartbeat of each contact session and 'offline'
    when a session lapses (its last heartbeat + ``gap``) at or before ``now``.

    A heartbeat more than ``gap`` after the previous distinct one starts a
    session; exactly ``gap`` later extends it.  The previous session of such
    a heartbeat ended at the previous heartbeat + ``gap``; the last session
    of a sensor ends at its latest heartbeat + ``gap``.
    """
    g = F.expr(f"INTERVAL {int(gap.total_seconds() * 1_000_000)} MICROSECONDS")
    beats = (
        heartbeats.select("sensor_id", "time")
        .dropDuplicates(["sensor_id", "time"])
        .withColumn("_chunk", chunk_of("time", chunk_seconds))
    )
    with_prev = previous_non_null(beats, ["sensor_id"], ["time"], "_chunk", {"_prev": F.col("time")})
    starts = with_prev.where(F.col("_prev").isNull() | (F.col("time") > F.col("_prev") + g))
    online = starts.select("sensor_id", "time", F.lit("online").alias("status"))
    lapsed = starts.where(F.col("_prev").isNotNull()).select(
        "sensor_id", (F.col("_prev") + g).alias("time"), F.lit("offline").alias("status")
    )
    last = with_prev.groupBy("sensor_id").agg((F.max("time") + g).alias("time")).select(
        "sensor_id", "time", F.lit("offline").alias("status")
    )
    offline = lapsed.unionByName(last).where(F.col("time") <= ts_lit(now))
    return online.unionByName(offline)


def throttle_poll_errors(polls: DataFrame, limit: int = 5, chunk_seconds: int = CHUNK_SECONDS) -> DataFrame:
    """The first ``limit`` failed polls of each unbroken run of failures.

    A failure is kept unless the ``limit`` polls right before it exist and
    all failed, so each chunk only needs the ``limit`` polls before it.
    Copies with the same (sensor_id, seq) count once.
    """
    base = (
        polls.select("sensor_id", "time", "seq", "ok", "error")
        .dropDuplicates(["sensor_id", "seq"])
        .withColumn("_chunk", chunk_of("time", chunk_seconds))
    )
    framed = with_halo(base, ["sensor_id"], ["time", "seq"], "_chunk", limit)
    w = Window.partitionBy("sensor_id", "_chunk").orderBy("time", "seq").rowsBetween(-limit, -1)
    prev_n = F.count(F.lit(1)).over(w)
    prev_ok = F.max(F.col("ok").cast("int")).over(w)
    return (
        framed.withColumns({"_prev_n": prev_n, "_prev_ok": prev_ok})
        .where(~F.col("_halo") & ~F.col("ok") & ((F.col("_prev_n") < limit) | (F.col("_prev_ok") == 1)))
        .select("sensor_id", "time", "seq", "error")
    )


def counter_resets(live: DataFrame, chunk_seconds: int = CHUNK_SECONDS) -> DataFrame:
    """Times where a sensor's lifetime counter is lower than at its previous time.

    Rows sharing a time collapse to their smallest non-NULL counter.
    """
    per_time = (
        live.where(F.col("total_energy").isNotNull())
        .groupBy("sensor_id", "time")
        .agg(F.min("total_energy").alias("total_energy"))
        .withColumn("_chunk", chunk_of("time", chunk_seconds))
    )
    with_prev = previous_non_null(
        per_time,
        ["sensor_id"],
        ["time"],
        "_chunk",
        {"_prev": F.struct(F.col("time").alias("t"), F.col("total_energy").alias("v"))},
    )
    return with_prev.where(F.col("total_energy") < F.col("_prev.v")).select(
        "sensor_id",
        "time",
        "total_energy",
        F.col("_prev.t").alias("prev_time"),
        F.col("_prev.v").alias("prev_energy"),
    )


def alert_notifications(alerts: DataFrame, priority: str = "high") -> DataFrame:
    """Notification rows for availability alerts: the alert columns plus a
    subject naming the sensor and its new state, a body with the event
    time (UTC) and a priority."""
    offline = F.col("alarm") == 1
    subject = F.concat(
        F.lit("Sensor "), F.col("sensor_id").cast("string"), F.when(offline, " is offline").otherwise(" is online")
    )
    body = F.concat(
        F.when(offline, "Offline").otherwise("Online"),
        F.lit(" event at "),
        F.date_format("received_at", "yyyy-MM-dd HH:mm:ss.SSS"),
        F.lit(" UTC"),
    )
    return alerts.withColumns({"subject": subject, "body": body, "priority": F.lit(priority)})


def heartbeat_sessions(
    heartbeats: DataFrame,
    now: datetime,
    gap: timedelta = timedelta(seconds=90),
    chunk_seconds: int = CHUNK_SECONDS,
) -> DataFrame:
    """Contact sessions per sensor as (sensor_id, start, end): from the first
    heartbeat of a session to its lapse (last heartbeat + ``gap``), with
    sessions still open at ``now`` ending at ``now``."""
    g = F.expr(f"INTERVAL {int(gap.total_seconds() * 1_000_000)} MICROSECONDS")
    beats = (
        heartbeats.select("sensor_id", "time")
        .dropDuplicates(["sensor_id", "time"])
        .withColumn("_chunk", chunk_of("time", chunk_seconds))
    )
    with_prev = previous_non_null(beats, ["sensor_id"], ["time"], "_chunk", {"_prev": F.col("time")})
    starts = with_prev.withColumn(
        "_start_here", F.when(F.col("_prev").isNull() | (F.col("time") > F.col("_prev") + g), F.col("time"))
    )
    labelled = previous_non_null(
        starts.drop("_prev"), ["sensor_id"], ["time"], "_chunk", {"_start_before": F.col("_start_here")}
    ).withColumn("start", F.coalesce("_start_here", "_start_before"))
    return (
        labelled.groupBy("sensor_id", "start")
        .agg((F.max("time") + g).alias("end"))
        .select("sensor_id", "start", F.least(F.col("end"), ts_lit(now)).alias("end"))
        .where(F.col("end") > F.col("start"))
    )


def sensor_uptime(heartbeats: DataFrame, now: datetime, gap: timedelta = timedelta(seconds=90)) -> DataFrame:
    """Seconds of contact per sensor and UTC day, from heartbeat sessions
    split at midnight, with the number of sessions touching the day."""
    sessions = heartbeat_sessions(heartbeats, now, gap)
    days = F.sequence(
        F.to_date("start"), F.to_date(F.col("end") - F.expr("INTERVAL 1 MICROSECOND")), F.expr("INTERVAL 1 DAY")
    )
    per_day = sessions.select("sensor_id", "start", "end", F.explode(days).alias("day"))
    day_start = F.to_timestamp(F.col("day"))
    day_end = F.to_timestamp(F.date_add("day", 1))
    overlap = F.unix_micros(F.least("end", day_end)) - F.unix_micros(F.greatest("start", day_start))
    return per_day.groupBy("day", "sensor_id").agg(
        (F.sum(overlap) / F.lit(1_000_000.0)).alias("uptime_seconds"),
        F.count(F.lit(1)).alias("sessions"),
    )
