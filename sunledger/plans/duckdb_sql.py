"""DuckDB statements of what the jobs return, written independently of Spark.

Tests register the stored tables as DuckDB views under their table names,
run these statements and compare the rows with the Spark jobs.  Jobs whose
result is not fully determined (approximate sketches, free tie choices)
have no statement here.
"""

DAILY_ENERGY_SQL = """
-- Daily energy per UTC day, sensor and tariff: counter at the latest reading
-- minus counter at the earliest one (ties: smallest first counter, largest
-- last counter, NULL smallest), with mean and peak AC power.
WITH g AS (
    SELECT
        date_trunc('day', time AT TIME ZONE 'UTC') AT TIME ZONE 'UTC' AS bucket_1d,
        sensor_id,
        plan_id,
        min({'t': time, 'n': total_energy IS NOT NULL, 'v': total_energy}) AS f,
        max({'t': time, 'n': total_energy IS NOT NULL, 'v': total_energy}) AS l,
        avg(grid_power) AS power_avg,
        max(grid_power) AS power_max
    FROM live_readings
    GROUP BY ALL
)
SELECT bucket_1d, sensor_id, plan_id, l.v - f.v AS energy_1d, f.v AS total, power_avg, power_max
FROM g
"""

PRICED_DAILY_ENERGY_SQL = """
-- Daily energy joined to its tariff (inner join) and priced.
WITH g AS (
    SELECT
        date_trunc('day', time AT TIME ZONE 'UTC') AT TIME ZONE 'UTC' AS bucket_1d,
        sensor_id,
        plan_id,
        min({'t': time, 'n': total_energy IS NOT NULL, 'v': total_energy}) AS f,
        max({'t': time, 'n': total_energy IS NOT NULL, 'v': total_energy}) AS l
    FROM live_readings
    GROUP BY ALL
)
SELECT g.bucket_1d, g.sensor_id, g.plan_id, l.v - f.v AS energy_1d, f.v AS total,
       p.payment, (l.v - f.v) * p.payment AS credit
FROM g JOIN tariff_plans p ON p.id = g.plan_id
"""

POWER_5M_SQL = """
-- Five-minute mean AC and DC power per sensor; buckets floored from the epoch.
SELECT to_timestamp((epoch_us(time) // 300000000) * 300) AS bucket_5m, sensor_id,
       avg(grid_power) AS power_5m, avg(power_p1) AS power_p1, avg(power_p2) AS power_p2
FROM live_readings
GROUP BY ALL
"""

FLEET_POWER_5M_SQL = """
-- Five-minute mean power with all sensors pooled.
SELECT to_timestamp((epoch_us(time) // 300000000) * 300) AS bucket_5m,
       avg(grid_power) AS power_5m, avg(power_p1) AS power_p1, avg(power_p2) AS power_p2
FROM live_readings
GROUP BY ALL
"""

DAILY_REPORT_SQL = """
-- Distinct union of priced archive days and priced recent days computed from
-- raw readings strictly after the 2023-01-10 cutover.
WITH g AS (
    SELECT
        date_trunc('day', time AT TIME ZONE 'UTC') AT TIME ZONE 'UTC' AS bucket_1d,
        sensor_id,
        plan_id,
        min({'t': time, 'n': total_energy IS NOT NULL, 'v': total_energy}) AS f,
        max({'t': time, 'n': total_energy IS NOT NULL, 'v': total_energy}) AS l,
        avg(grid_power) AS power_avg,
        max(grid_power) AS power_max
    FROM live_readings
    GROUP BY ALL
), recent AS (
    SELECT bucket_1d, sensor_id, plan_id, l.v - f.v AS energy_1d, f.v AS total, power_avg, power_max
    FROM g WHERE bucket_1d > TIMESTAMPTZ '2023-01-10 00:00:00+00'
), sides AS (
    SELECT a.bucket_1d, a.sensor_id, a.energy_1d, a.total, a.power_avg, a.power_max, p.payment
    FROM daily_archive a JOIN tariff_plans p ON p.id = a.plan_id
    UNION ALL
    SELECT r.bucket_1d, r.sensor_id, r.energy_1d, r.total, r.power_avg, r.power_max, p.payment
    FROM recent r JOIN tariff_plans p ON p.id = r.plan_id
)
SELECT DISTINCT bucket_1d AS time, sensor_id, energy_1d AS energy, energy_1d * payment AS credit,
       total, payment, power_avg, power_max
FROM sides
"""

_ROLLUP_MEASURES = """
        sum(energy) AS energy_sum,
        sum(credit) AS credit,
        min({'t': time, 'n': total IS NOT NULL, 'v': total}).v AS total,
        min(energy) AS energy_min,
        avg(energy) AS energy_avg,
        max(energy) AS energy_max,
        avg(power_avg) AS power_avg,
        max(power_max) AS power_max
"""

# Monthly roll-up per sensor of the daily report.
MONTHLY_REPORT_SQL = f"""
WITH daily_report AS ({DAILY_REPORT_SQL})
SELECT date_trunc('month', time AT TIME ZONE 'UTC') AT TIME ZONE 'UTC' AS time, sensor_id,
{_ROLLUP_MEASURES}
FROM daily_report
GROUP BY 1, 2
"""

# Yearly roll-up per sensor of the daily report, from days.
YEARLY_REPORT_SQL = f"""
WITH daily_report AS ({DAILY_REPORT_SQL})
SELECT date_trunc('year', time AT TIME ZONE 'UTC') AT TIME ZONE 'UTC' AS time, sensor_id,
       count(DISTINCT time) AS days,
{_ROLLUP_MEASURES}
FROM daily_report
GROUP BY 1, 2
"""

# Daily report keys that occur in more than one row.
REPORT_CONFLICTS_SQL = f"""
WITH daily_report AS ({DAILY_REPORT_SQL})
SELECT sensor_id, time, payment, count(*) AS copies, min(energy) AS energy_min, max(energy) AS energy_max
FROM daily_report
GROUP BY sensor_id, time, payment
HAVING count(*) > 1
"""

# Archive audit: counter growth versus accounted energy per sensor.
UNACCOUNTED_ENERGY_SQL = """
WITH r AS (
    SELECT DISTINCT * FROM daily_archive WHERE total IS NOT NULL AND energy_1d IS NOT NULL
), g AS (
    SELECT sensor_id, min(bucket_1d) AS first_day, max(bucket_1d) AS last_day,
           count(DISTINCT bucket_1d) AS days,
           max({'t': bucket_1d, 'v': total + energy_1d}).v - min({'t': bucket_1d, 'v': total}).v AS span,
           sum(energy_1d) AS accounted
    FROM r GROUP BY sensor_id
)
SELECT sensor_id, first_day, last_day, days, span, accounted, span - accounted AS unaccounted FROM g
"""

_NOW = "TIMESTAMPTZ '2023-01-31 12:00:00+00'"


def _latest(value: str) -> str:
    return f"""
SELECT sensor_id, l.t AS time, l.v AS {value} FROM (
    SELECT sensor_id, max({{'t': time, 'n': {value} IS NOT NULL, 'v': {value}}}) AS l
    FROM live_readings
    WHERE time BETWEEN {_NOW} - INTERVAL 5 SECOND AND {_NOW}
    GROUP BY sensor_id
)
"""


# Newest counter / AC power per sensor within five seconds before now.
LATEST_ENERGY_SQL = _latest("total_energy")
LATEST_POWER_SQL = _latest("grid_power")

# Counter difference since midnight of now's day.
ENERGY_TODAY_SQL = f"""
SELECT TIMESTAMPTZ '2023-01-31 00:00:00+00' AS time, sensor_id, l.v - f.v AS energy_today FROM (
    SELECT sensor_id,
           min({{'t': time, 'n': total_energy IS NOT NULL, 'v': total_energy}}) AS f,
           max({{'t': time, 'n': total_energy IS NOT NULL, 'v': total_energy}}) AS l
    FROM live_readings WHERE time > TIMESTAMPTZ '2023-01-31 00:00:00+00'
    GROUP BY sensor_id
)
"""

# Credit of report days strictly after the month start.
MONTH_TO_DATE_CREDIT_SQL = f"""
WITH daily_report AS ({DAILY_REPORT_SQL})
SELECT TIMESTAMPTZ '2023-01-01 00:00:00+00' AS time, sensor_id, sum(credit) AS credit
FROM daily_report WHERE time > TIMESTAMPTZ '2023-01-01 00:00:00+00'
GROUP BY sensor_id
"""

# Mean monthly credit over all months.
AVERAGE_MONTHLY_CREDIT_SQL = f"""
WITH monthly_report AS ({MONTHLY_REPORT_SQL})
SELECT {_NOW} AS time, sensor_id, avg(credit) AS credit FROM monthly_report GROUP BY sensor_id
"""

DAILY_SERIES_SQL = f"""
WITH daily_report AS ({DAILY_REPORT_SQL})
SELECT time, sensor_id, energy, credit FROM daily_report
WHERE time BETWEEN {_NOW} - INTERVAL 12 DAY AND {_NOW}
ORDER BY time
"""

MONTHLY_SERIES_SQL = f"""
WITH monthly_report AS ({MONTHLY_REPORT_SQL})
SELECT time, sensor_id, energy_sum AS energy, credit FROM monthly_report
WHERE time BETWEEN {_NOW} - INTERVAL 366 DAY AND {_NOW}
ORDER BY time
"""

POWER_SERIES_SQL = f"""
WITH p AS ({POWER_5M_SQL})
SELECT bucket_5m AS time, sensor_id, power_5m AS power FROM p
WHERE bucket_5m BETWEEN {_NOW} - INTERVAL 12 HOUR AND {_NOW}
ORDER BY time
"""

# Trailing five-reading means of both DC powers over the last 15 minutes;
# ties in time are ordered by the averaged values.
DC_POWER_MOVING_AVERAGE_SQL = f"""
SELECT time, sensor_id,
       avg(power_p1) OVER w AS pin1,
       avg(power_p2) OVER w AS pin2
FROM live_readings
WHERE time BETWEEN {_NOW} - INTERVAL 15 MINUTE AND {_NOW}
WINDOW w AS (PARTITION BY sensor_id ORDER BY time, power_p1 NULLS FIRST, power_p2 NULLS FIRST
             ROWS BETWEEN 4 PRECEDING AND CURRENT ROW)
"""

SERIES_SUMMARY_SQL = f"""
WITH daily_series AS ({DAILY_SERIES_SQL}), monthly_series AS ({MONTHLY_SERIES_SQL}),
long AS (
    SELECT sensor_id, 'daily_energy' AS series, energy AS value FROM daily_series
    UNION ALL SELECT sensor_id, 'daily_credit', credit FROM daily_series
    UNION ALL SELECT sensor_id, 'monthly_energy', energy FROM monthly_series
    UNION ALL SELECT sensor_id, 'monthly_credit', credit FROM monthly_series
)
SELECT sensor_id, series, avg(value) AS value_mean, max(value) AS value_max, min(value) AS value_min
FROM long GROUP BY sensor_id, series
"""

POWER_BAND_SQL = """
SELECT time, sensor_id, grid_power,
       CASE WHEN grid_power < 500 THEN 'red' WHEN grid_power < 2000 THEN 'amber'
            WHEN grid_power >= 2000 THEN 'green' END AS band
FROM live_readings
"""

LIVE_IN_RANGE_SQL = f"""
SELECT * FROM live_readings
WHERE time BETWEEN TIMESTAMPTZ '2023-01-31 00:00:00+00' AND {_NOW}
"""

STALE_SENSORS_SQL = f"""
SELECT s.id AS sensor_id,
       (SELECT max(time) FROM live_readings l WHERE l.sensor_id = s.id AND l.time <= {_NOW}) AS last_time
FROM sensors s
WHERE NOT EXISTS (
    SELECT 1 FROM live_readings l
    WHERE l.sensor_id = s.id AND l.time BETWEEN {_NOW} - INTERVAL 5 SECOND AND {_NOW}
)
"""

FLEET_DASHBOARD_SQL = f"""
WITH le AS ({LATEST_ENERGY_SQL}), lp AS ({LATEST_POWER_SQL}), et AS ({ENERGY_TODAY_SQL}),
     mtd AS ({MONTH_TO_DATE_CREDIT_SQL}), am AS ({AVERAGE_MONTHLY_CREDIT_SQL})
SELECT s.id AS sensor_id, le.time AS latest_time, le.total_energy AS latest_energy,
       lp.grid_power AS latest_power,
       CASE WHEN lp.grid_power < 500 THEN 'red' WHEN lp.grid_power < 2000 THEN 'amber'
            WHEN lp.grid_power >= 2000 THEN 'green' END AS band,
       et.energy_today, mtd.credit AS mtd_credit, am.credit AS avg_monthly_credit
FROM sensors s
LEFT JOIN le ON le.sensor_id = s.id
LEFT JOIN lp ON lp.sensor_id = s.id
LEFT JOIN et ON et.sensor_id = s.id
LEFT JOIN mtd ON mtd.sensor_id = s.id
LEFT JOIN am ON am.sensor_id = s.id
"""

_MEASURES = [
    "total_energy", "voltage_p1", "current_p1", "power_p1", "voltage_p2", "current_p2", "power_p2",
    "grid_voltage", "grid_current", "grid_power", "frequency", "efficiency", "inverter_temp",
    "booster_temp", "r_iso",
]
_DEVICE = ["serial_num", "part_num", "mfg_date", "firmware", "inverter_type", "grid_standard"]
_STATES = ["global_state", "inverter_state", "ch1_state", "ch2_state", "alarm_state"]
_NUMERIC = "('UBIGINT', 'BIGINT', 'DOUBLE', 'NULL')"

ROUTE_MESSAGES_SQL = """
SELECT sensor_id, received_at, seq, regexp_extract(topic, '/([^/]*)$', 1) AS kind, value
FROM meter_messages
WHERE regexp_extract(topic, '/([^/]*)$', 1) IN ('live', 'state', 'status')
"""

_measure_bad = " OR ".join(
    f"coalesce(json_type(value, '$[0].{m}'), 'NULL') NOT IN {_NUMERIC}" for m in _MEASURES + ["payment"]
)
# DuckDB's JSON reader accepts nan and inf literals; strict JSON does not.
_non_finite = " OR ".join(
    [f"coalesce(NOT isfinite((value -> '$[0].{m}')::DOUBLE), false)" for m in _MEASURES + ["payment"]]
    + [
        f"(json_type(value, '$[1].{f}') = 'DOUBLE' AND NOT isfinite((value -> '$[1].{f}')::DOUBLE))"
        for f in _DEVICE
    ]
)

# Every live message with its decode error (NULL, 'malformed' or 'no_time').
_LIVE_PARSED = f"""
SELECT sensor_id, received_at, seq, value,
    CASE
        WHEN NOT coalesce(json_valid(value), false) THEN 'malformed'
        WHEN json_type(value) <> 'ARRAY' THEN 'malformed'
        WHEN json_array_length(value) < 1 THEN 'malformed'
        WHEN json_type(value, '$[0]') <> 'OBJECT' THEN 'malformed'
        WHEN json_array_length(value) >= 2 AND json_type(value, '$[1]') <> 'OBJECT' THEN 'malformed'
        WHEN {_measure_bad} THEN 'malformed'
        WHEN {_non_finite} THEN 'malformed'
        WHEN coalesce(json_type(value, '$[0].time'), 'NULL') NOT IN ('UBIGINT', 'BIGINT', 'NULL') THEN 'malformed'
        WHEN json_type(value, '$[0].time') IN ('UBIGINT', 'BIGINT')
             AND abs((value ->> '$[0].time')::HUGEINT) > 9223372036854775 THEN 'malformed'
        WHEN coalesce(json_type(value, '$[0].time'), 'NULL') = 'NULL' THEN 'no_time'
    END AS decode_error
FROM meter_messages
WHERE regexp_extract(topic, '/([^/]*)$', 1) = 'live'
"""

_decoded_cols = ",\n    ".join(
    [f"(value -> '$[0].{m}')::DOUBLE AS {m}" for m in _MEASURES + ["payment"]]
    + [f"value ->> '$[1].{f}' AS {f}" for f in _DEVICE]
)

DECODE_LIVE_MESSAGES_SQL = f"""
WITH parsed AS ({_LIVE_PARSED})
SELECT sensor_id, received_at, seq,
    epoch_ms((value ->> '$[0].time')::BIGINT) AT TIME ZONE 'UTC' AS time,
    {_decoded_cols}
FROM parsed WHERE decode_error IS NULL
"""

RESOLVE_TARIFF_SQL = f"""
WITH d AS ({DECODE_LIVE_MESSAGES_SQL}),
m AS (
    SELECT d.sensor_id, d.received_at, d.seq, d.time, d.payment,
           (SELECT count(*) FROM tariff_plans p WHERE p.payment = d.payment) AS matches,
           (SELECT min(id) FROM tariff_plans p WHERE p.payment = d.payment) AS any_id
    FROM d
)
SELECT sensor_id, received_at, seq, time, payment,
       CASE WHEN matches = 1 THEN any_id END AS plan_id, matches,
       CASE WHEN matches = 1 THEN 'ok' WHEN matches = 0 THEN 'unknown_payment' ELSE 'ambiguous_payment' END AS status
FROM m
"""

_LIVE_CLASSIFIED = f"""
WITH p AS (
    SELECT *, CASE WHEN decode_error IS NULL THEN (value -> '$[0].payment')::DOUBLE END AS payment
    FROM ({_LIVE_PARSED})
)
SELECT p.*,
    (SELECT count(*) FROM tariff_plans t WHERE t.payment = p.payment) AS matches,
    (SELECT min(id) FROM tariff_plans t WHERE t.payment = p.payment) AS plan_any,
    EXISTS (SELECT 1 FROM sensors s WHERE s.id = p.sensor_id) AS known
FROM p
"""

LIVE_MESSAGE_REJECTS_SQL = f"""
WITH c AS ({_LIVE_CLASSIFIED})
SELECT sensor_id, received_at, seq, value,
    CASE WHEN decode_error IS NOT NULL THEN decode_error
         WHEN matches = 0 THEN 'unknown_payment'
         WHEN matches > 1 THEN 'ambiguous_payment'
         WHEN NOT known THEN 'unknown_sensor' END AS reason
FROM c
WHERE decode_error IS NOT NULL OR matches <> 1 OR NOT known
"""

_stored_measures = ",\n    ".join(f"(value -> '$[0].{m}')::DOUBLE AS {m}" for m in _MEASURES)

# Accepted messages as live rows, with their arrival.
_ACCEPTED = f"""
WITH c AS ({_LIVE_CLASSIFIED})
SELECT epoch_ms((value ->> '$[0].time')::BIGINT) AT TIME ZONE 'UTC' AS time, sensor_id,
    plan_any AS plan_id,
    {_stored_measures},
    received_at
FROM c
WHERE decode_error IS NULL AND matches = 1 AND known
"""

# Stored live rows from the broker log: accepted messages only.
INGESTED_LIVE_SQL = f"SELECT * EXCLUDE (received_at) FROM ({_ACCEPTED})"

_state_cols = ",\n    ".join(f"value ->> '$[0].{f}' AS {f}" for f in _STATES)

DECODE_STATE_MESSAGES_SQL = f"""
SELECT sensor_id, received_at, seq,
    {_state_cols}
FROM meter_messages
WHERE regexp_extract(topic, '/([^/]*)$', 1) = 'state'
  AND coalesce(json_valid(value), false)
  AND json_type(value) = 'ARRAY'
  AND json_type(value, '$[0]') = 'OBJECT'
"""

_device_cols = ", ".join(f"l.d.{f} AS {f}" for f in _DEVICE)
_device_struct = ", ".join(f"'{f}': {f}" for f in _DEVICE)

DEVICE_REGISTRY_SQL = f"""
WITH d AS ({DECODE_LIVE_MESSAGES_SQL})
SELECT sensor_id, {_device_cols} FROM (
    SELECT sensor_id, max({{'t': time, 'r': received_at, 's': seq, 'd': {{{_device_struct}}}}}) AS l
    FROM d GROUP BY sensor_id
)
"""

UPSERT_SENSOR_REGISTRY_SQL = f"""
WITH r AS ({DEVICE_REGISTRY_SQL})
SELECT sensor_id AS id, {", ".join(_DEVICE)} FROM r
UNION ALL
SELECT id, {", ".join(_DEVICE)} FROM sensors WHERE id NOT IN (SELECT sensor_id FROM r)
"""

APPEND_LIVE_TABLE_SQL = """
SELECT *, (time AT TIME ZONE 'UTC')::DATE AS date FROM live_readings
"""

_prev_states = ", ".join(f"lag({f}) OVER w AS prev_{f}" for f in _STATES)
_state_differs = " OR ".join(f"prev_{f} IS DISTINCT FROM {f}" for f in _STATES)

# Merged state and status messages per sensor; keep first states, changes
# and states right after an 'online' status.
STATE_CHANGES_SQL = f"""
WITH st AS ({DECODE_STATE_MESSAGES_SQL}),
u AS (
    SELECT DISTINCT ON (sensor_id, seq) * FROM (
        SELECT sensor_id, received_at, seq, 'state' AS kind, NULL::VARCHAR AS value,
               {", ".join(_STATES)} FROM st
        UNION ALL
        SELECT sensor_id, received_at, seq, 'status', value, NULL, NULL, NULL, NULL, NULL
        FROM meter_messages WHERE regexp_extract(topic, '/([^/]*)$', 1) = 'status'
    )
),
o AS (
    SELECT *, lag(kind) OVER w AS prev_kind, lag(value) OVER w AS prev_value
    FROM u WINDOW w AS (PARTITION BY sensor_id ORDER BY received_at, seq)
),
s AS (
    SELECT *, {_prev_states}, row_number() OVER w AS rn
    FROM o WHERE kind = 'state'
    WINDOW w AS (PARTITION BY sensor_id ORDER BY received_at, seq)
)
SELECT sensor_id, received_at, seq, {", ".join(_STATES)},
       coalesce(prev_kind = 'status' AND prev_value = 'online', false) AS reconnected
FROM s
WHERE rn = 1 OR {_state_differs} OR coalesce(prev_kind = 'status' AND prev_value = 'online', false)
"""

AVAILABILITY_ALERTS_SQL = """
WITH s AS (
    SELECT sensor_id, received_at, seq, value FROM meter_messages
    WHERE regexp_extract(topic, '/([^/]*)$', 1) = 'status' AND value IN ('online', 'offline')
), l AS (
    SELECT *, coalesce(lag(value) OVER (PARTITION BY sensor_id ORDER BY received_at, seq), 'online') AS latch
    FROM s
)
SELECT sensor_id, received_at, seq, (CASE WHEN value = 'offline' THEN 1 ELSE 0 END)::INTEGER AS alarm,
       value AS status
FROM l WHERE value <> latch
"""

CURRENT_STATUS_SQL = """
SELECT sensor_id, l.r AS received_at, l.s AS seq, l.v AS status FROM (
    SELECT sensor_id, max({'r': received_at, 's': seq, 'v': value}) AS l
    FROM meter_messages WHERE regexp_extract(topic, '/([^/]*)$', 1) = 'status'
    GROUP BY sensor_id
)
"""

INFER_STATUS_SQL = f"""
WITH h AS (SELECT DISTINCT sensor_id, time FROM heartbeats),
g AS (
    SELECT *, lag(time) OVER w AS prev, lead(time) OVER w AS next
    FROM h WINDOW w AS (PARTITION BY sensor_id ORDER BY time)
)
SELECT sensor_id, time, 'online' AS status FROM g
WHERE prev IS NULL OR time - prev > INTERVAL 90 SECOND
UNION ALL
SELECT sensor_id, time + INTERVAL 90 SECOND, 'offline' FROM g
WHERE (next IS NULL OR next - time > INTERVAL 90 SECOND) AND time + INTERVAL 90 SECOND <= {_NOW}
"""

THROTTLE_POLL_ERRORS_SQL = """
WITH p AS (SELECT DISTINCT ON (sensor_id, seq) sensor_id, time, seq, ok, error FROM polls),
r AS (
    SELECT *, sum(CASE WHEN ok THEN 1 ELSE 0 END)
              OVER (PARTITION BY sensor_id ORDER BY time, seq ROWS UNBOUNDED PRECEDING) AS run
    FROM p
),
f AS (SELECT *, row_number() OVER (PARTITION BY sensor_id, run ORDER BY time, seq) AS k FROM r WHERE NOT ok)
SELECT sensor_id, time, seq, error FROM f WHERE k <= 5
"""

COUNTER_RESETS_SQL = """
WITH c AS (
    SELECT sensor_id, time, min(total_energy) AS e FROM live_readings
    WHERE total_energy IS NOT NULL GROUP BY sensor_id, time
), l AS (
    SELECT *, lag(time) OVER w AS pt, lag(e) OVER w AS pe
    FROM c WINDOW w AS (PARTITION BY sensor_id ORDER BY time)
)
SELECT sensor_id, time, e AS total_energy, pt AS prev_time, pe AS prev_energy FROM l WHERE e < pe
"""

_POLLED = [m for m in _MEASURES if m != "efficiency"]
_POLL_STRINGS = _DEVICE + _STATES
_DECIMALS = {m: 2 for m in _MEASURES}
_DECIMALS.update(current_p1=5, current_p2=5, grid_current=5, frequency=3, r_iso=3)
_complete = " AND ".join(f"{c} IS NOT NULL" for c in _STATES + ["part_num", "serial_num", "firmware", "mfg_date", "inverter_type", "grid_standard"] + _POLLED)

COMPLETE_POLLS_SQL = f"""
SELECT sensor_id, time, seq, {", ".join(_POLLED)}, {", ".join(_POLL_STRINGS)}, payment
FROM polls WHERE {_complete}
"""

_reason_cases = "\n".join(
    [f"        WHEN {' OR '.join(f'{f} IS NULL' for f in _STATES)} THEN 'state'"]
    + [f"        WHEN {f} IS NULL THEN '{f}'" for f in ["part_num", "serial_num", "firmware", "mfg_date"]]
    + ["        WHEN inverter_type IS NULL OR grid_standard IS NULL THEN 'version'"]
    + [f"        WHEN {m} IS NULL THEN '{m}'" for m in _POLLED]
    + ["        WHEN power_p1 + power_p2 = 0 THEN 'zero_dc_power'"]
)

POLL_REJECTS_SQL = f"""
SELECT * FROM (
    SELECT sensor_id, time, seq,
    CASE
{_reason_cases}
    END AS reason
    FROM polls
) WHERE reason IS NOT NULL
"""

# Efficiency in 32-bit float arithmetic: DuckDB keeps FLOAT operands FLOAT.
POLL_EFFICIENCY_SQL = f"""
SELECT sensor_id, time, seq, (grid_power / (power_p1 + power_p2))::FLOAT * 100::FLOAT AS efficiency
FROM polls WHERE {_complete} AND power_p1 + power_p2 <> 0
"""

_rounded = ",\n    ".join(
    f"printf('%.{_DECIMALS[m]}f', ({'(grid_power / (power_p1 + power_p2))::FLOAT * 100::FLOAT' if m == 'efficiency' else m})::DOUBLE)::DOUBLE AS {m}"
    for m in _MEASURES
)

QUANTIZE_POLLS_SQL = f"""
SELECT sensor_id, time, seq,
    {_rounded}
FROM polls WHERE {_complete} AND power_p1 + power_p2 <> 0
"""

_payload_numbers = " || ".join(
    f"',\"{m}\":' || printf('%.{_DECIMALS[m]}f', ({'(grid_power / (power_p1 + power_p2))::FLOAT * 100::FLOAT' if m == 'efficiency' else m})::DOUBLE)"
    for m in _MEASURES
)
_payload_device = " || ',' || ".join(f"'\"{f}\":' || coalesce(to_json({f})::VARCHAR, 'null')" for f in _DEVICE)

PUBLISH_LIVE_PAYLOADS_SQL = f"""
SELECT sensor_id, time,
    '[{{"time":' || epoch_ms(time)::VARCHAR || {_payload_numbers}
    || ',"payment":' || coalesce(regexp_replace(payment::VARCHAR, '\\.0$', ''), 'null') || '}},{{'
    || {_payload_device} || '}}]' AS payload
FROM polls WHERE {_complete} AND power_p1 + power_p2 <> 0
"""

_state_json = " || ',' || ".join(f"'\"{f}\":' || coalesce(to_json({f})::VARCHAR, 'null')" for f in _STATES)

EXPORT_STATE_PAYLOADS_SQL = f"""
SELECT sensor_id, received_at, seq, '[{{' || {_state_json} || '}}]' AS payload
FROM ({STATE_CHANGES_SQL})
"""

UNKNOWN_REFERENCES_SQL = """
SELECT 'live_readings' AS source, 'sensor' AS kind, sensor_id AS id, count(*) AS rows FROM live_readings
WHERE sensor_id NOT IN (SELECT id FROM sensors) GROUP BY sensor_id
UNION ALL
SELECT 'live_readings', 'plan', plan_id, count(*) FROM live_readings
WHERE plan_id NOT IN (SELECT id FROM tariff_plans) GROUP BY plan_id
UNION ALL
SELECT 'daily_archive', 'sensor', sensor_id, count(*) FROM daily_archive
WHERE sensor_id NOT IN (SELECT id FROM sensors) GROUP BY sensor_id
UNION ALL
SELECT 'daily_archive', 'plan', plan_id, count(*) FROM daily_archive
WHERE plan_id NOT IN (SELECT id FROM tariff_plans) GROUP BY plan_id
"""

REPEATED_KEYS_SQL = """
SELECT 'live_readings' AS source, sensor_id, time, count(*) AS copies,
       count(DISTINCT l) AS variants
FROM (SELECT sensor_id, time, l FROM live_readings l) GROUP BY sensor_id, time HAVING count(*) > 1
UNION ALL
SELECT 'daily_archive', sensor_id, bucket_1d, count(*), count(DISTINCT a)
FROM (SELECT sensor_id, bucket_1d, a FROM daily_archive a) GROUP BY sensor_id, bucket_1d HAVING count(*) > 1
"""

EXPIRE_LIVE_READINGS_SQL = f"""
SELECT * FROM live_readings WHERE time >= {_NOW} - INTERVAL 10 DAY
"""

EXPIRE_POWER_BUCKETS_SQL = f"""
SELECT * FROM ({POWER_5M_SQL}) WHERE bucket_5m >= {_NOW} - INTERVAL 3 DAY
"""


def _daily_replaced(start: str, end: str) -> str:
    return f"""
WITH fresh AS (
    SELECT
        date_trunc('day', time AT TIME ZONE 'UTC') AT TIME ZONE 'UTC' AS bucket_1d, sensor_id, plan_id,
        min({{'t': time, 'n': total_energy IS NOT NULL, 'v': total_energy}}) AS f,
        max({{'t': time, 'n': total_energy IS NOT NULL, 'v': total_energy}}) AS l,
        avg(grid_power) AS power_avg, max(grid_power) AS power_max
    FROM live_readings
    WHERE time >= TIMESTAMPTZ '{start}' AND time < TIMESTAMPTZ '{end}'
    GROUP BY ALL
)
SELECT bucket_1d, sensor_id, plan_id, energy_1d, total, power_avg, power_max FROM daily_archive
WHERE NOT (bucket_1d >= TIMESTAMPTZ '{start}' AND bucket_1d < TIMESTAMPTZ '{end}')
UNION ALL
SELECT bucket_1d, sensor_id, plan_id, l.v - f.v, f.v, power_avg, power_max FROM fresh
"""


# Stored daily table after refreshing 2023-01-29 and 2023-01-30.
REFRESH_DAILY_ENERGY_SQL = _daily_replaced("2023-01-29 00:00:00+00", "2023-01-31 00:00:00+00")

# Stored daily table after the backfill of 2022-12-25 up to 2023-02-01.
BACKFILL_DAILY_ENERGY_SQL = _daily_replaced("2022-12-25 00:00:00+00", "2023-02-01 00:00:00+00")

REFRESH_REPORTS_SQL = f"""
WITH daily AS ({DAILY_REPORT_SQL}),
monthly AS ({MONTHLY_REPORT_SQL}),
yearly AS ({YEARLY_REPORT_SQL}),
c AS (
    SELECT count(*) AS conflicts FROM (
        SELECT sensor_id, time, payment FROM daily GROUP BY ALL HAVING count(*) > 1
    )
)
SELECT 'daily' AS report, (SELECT count(*) FROM daily) AS rows, conflicts, conflicts = 0 AS published FROM c
UNION ALL
SELECT 'monthly', (SELECT count(*) FROM monthly), conflicts, conflicts = 0 FROM c
UNION ALL
SELECT 'yearly', (SELECT count(*) FROM yearly), conflicts, conflicts = 0 FROM c
"""

DAILY_EFFICIENCY_SQL = """
SELECT date_trunc('day', time AT TIME ZONE 'UTC') AT TIME ZONE 'UTC' AS bucket_1d, sensor_id,
       count(*) AS readings, avg(efficiency) AS efficiency_avg,
       min(efficiency) AS efficiency_min, max(efficiency) AS efficiency_max
FROM live_readings GROUP BY 1, 2
"""

FLEET_DAILY_REPORT_SQL = f"""
WITH daily_report AS ({DAILY_REPORT_SQL})
SELECT time, sum(energy) AS energy, sum(credit) AS credit, count(DISTINCT sensor_id) AS sensors
FROM daily_report GROUP BY time
"""

# Heartbeat sessions (a gap over 90 s starts a new one) ending at the last
# heartbeat + 90 s or at now, split at UTC midnight.
SENSOR_UPTIME_SQL = f"""
WITH h AS (SELECT DISTINCT sensor_id, time FROM heartbeats),
m AS (
    SELECT *, CASE WHEN lag(time) OVER w IS NULL OR time - lag(time) OVER w > INTERVAL 90 SECOND
                   THEN 1 ELSE 0 END AS starts
    FROM h WINDOW w AS (PARTITION BY sensor_id ORDER BY time)
),
n AS (SELECT *, sum(starts) OVER (PARTITION BY sensor_id ORDER BY time ROWS UNBOUNDED PRECEDING) AS session FROM m),
s AS (
    SELECT sensor_id, min(time) AS start, least(max(time) + INTERVAL 90 SECOND, {_NOW}) AS "end"
    FROM n GROUP BY sensor_id, session
),
d AS (
    SELECT sensor_id, start, "end",
           unnest(generate_series((start AT TIME ZONE 'UTC')::DATE,
                                  (("end" - INTERVAL 1 MICROSECOND) AT TIME ZONE 'UTC')::DATE,
                                  INTERVAL 1 DAY))::DATE AS day
    FROM s WHERE "end" > start
)
SELECT day, sensor_id,
       sum(epoch_us(least("end", (day + INTERVAL 1 DAY) AT TIME ZONE 'UTC'))
           - epoch_us(greatest(start, day::TIMESTAMP AT TIME ZONE 'UTC'))) / 1e6 AS uptime_seconds,
       count(*) AS sessions
FROM d GROUP BY day, sensor_id
"""

# History CSV lines: cleaned of one trailing CR and one leading BOM, split
# into quote-aware fields, bound by the file's header names, and checked in
# order (field count, bucket_1d, sensor_id, plan_id).
_CSV_FIELDS = """list_transform(
    regexp_extract_all(',' || {text}, ',("(?:[^"]|"")*"|[^,]*)', 1),
    lambda f: CASE WHEN regexp_matches(f, '^".*"$') THEN replace(f[2:-2], '""', '"') ELSE f END)"""

_CSV_CLASSIFIED = f"""
WITH c AS (
    SELECT file_name, line_no, line,
           regexp_replace(regexp_replace(line, '\\r$', ''), '^\\x{{feff}}', '') AS text
    FROM archive_csv
), h AS (
    SELECT file_name, text AS header_text, {_CSV_FIELDS.format(text="text")} AS header
    FROM c WHERE line_no = 1
), d AS (
    SELECT c.*, h.header_text, h.header, {_CSV_FIELDS.format(text="c.text")} AS fields
    FROM c LEFT JOIN h USING (file_name)
    WHERE c.line_no <> 1 AND c.text <> '' AND c.text IS DISTINCT FROM h.header_text
), v AS (
    SELECT *,
        fields[list_position(header, 'bucket_1d')] AS b,
        fields[list_position(header, 'sensor_id')] AS s,
        fields[list_position(header, 'plan_id')] AS p
    FROM d
)
SELECT *,
    CASE
        WHEN header IS NULL OR len(fields) <> len(header) THEN 'field_count'
        WHEN b IS NULL OR NOT regexp_matches(b, '^\\d{{4}}-\\d{{2}}-\\d{{2}}T\\d{{2}}:\\d{{2}}:\\d{{2}}Z$')
             OR try_strptime(b, '%Y-%m-%dT%H:%M:%SZ') IS NULL THEN 'bad_bucket_1d'
        WHEN s IS NULL OR NOT regexp_matches(s, '^[+-]?\\d+$') OR TRY_CAST(s AS BIGINT) IS NULL THEN 'bad_sensor_id'
        WHEN p IS NULL OR NOT regexp_matches(p, '^[+-]?\\d+$') OR TRY_CAST(p AS BIGINT) IS NULL THEN 'bad_plan_id'
    END AS reason
FROM v
"""


def _csv_number(name: str) -> str:
    value = f"fields[list_position(header, '{name}')]"
    return (
        f"CASE WHEN regexp_matches({value}, '^\\s*[+-]?(\\d+\\.?\\d*|\\.\\d+)([eE][+-]?\\d+)?\\s*$') "
        f"THEN TRY_CAST(trim({value}) AS DOUBLE) END AS {name}"
    )


IMPORT_ARCHIVE_CSV_SQL = f"""
SELECT file_name, line_no,
       try_strptime(b, '%Y-%m-%dT%H:%M:%SZ') AT TIME ZONE 'UTC' AS bucket_1d,
       TRY_CAST(s AS BIGINT) AS sensor_id, TRY_CAST(p AS BIGINT) AS plan_id,
       {", ".join(_csv_number(m) for m in ["energy_1d", "total", "power_avg", "power_max"])}
FROM ({_CSV_CLASSIFIED}) WHERE reason IS NULL
"""

ARCHIVE_CSV_REJECTS_SQL = f"""
SELECT file_name, line_no, line, reason FROM ({_CSV_CLASSIFIED}) WHERE reason IS NOT NULL
"""


YIELD_VS_FLEET_SQL = """
WITH per_time AS (
    SELECT sensor_id, time, MIN(total_energy) AS v
    FROM live_readings WHERE total_energy IS NOT NULL GROUP BY ALL
), days AS (
    SELECT CAST(time AS DATE) AS day, sensor_id, ARG_MAX(v, time) - ARG_MIN(v, time) AS energy
    FROM per_time GROUP BY ALL HAVING energy > 0
), own AS (
    SELECT *, energy / AVG(energy) OVER (PARTITION BY sensor_id) AS own FROM days
), fleet AS (
    SELECT day, MEDIAN(own) AS fleet FROM own GROUP BY day
)
SELECT day, sensor_id, energy, own, fleet, own / fleet AS relative FROM own JOIN fleet USING (day)
"""

# Runs of equal alarm states per sensor, copies of a message counted once.
ALARM_EPISODES_SQL = f"""
WITH s AS (SELECT DISTINCT sensor_id, received_at, seq, alarm_state FROM ({DECODE_STATE_MESSAGES_SQL})),
m AS (
    SELECT *, row_number() OVER w = 1 OR lag(alarm_state) OVER w IS DISTINCT FROM alarm_state AS begins
    FROM s WINDOW w AS (PARTITION BY sensor_id ORDER BY received_at, seq)
), e AS (
    SELECT *, sum(begins::INT) OVER (PARTITION BY sensor_id ORDER BY received_at, seq) AS episode FROM m
), g AS (
    SELECT sensor_id, episode, min({{'r': received_at, 's': seq}}) AS f, max(alarm_state) AS alarm_state, count(*) AS messages
    FROM e GROUP BY sensor_id, episode
)
SELECT sensor_id, f.s AS seq, f.r AS started_at,
       lead(f.r) OVER (PARTITION BY sensor_id ORDER BY episode) AS ended_at, alarm_state, messages
FROM g
"""

_DAILY_COLUMNS = "bucket_1d, sensor_id, plan_id, energy_1d, total, power_avg, power_max"

# Monthly and yearly roll-ups of the daily report over imported history and ingested readings.
BUILD_REPORTS_FROM_SOURCES_SQL = f"""
WITH live_readings AS ({INGESTED_LIVE_SQL}),
daily_archive AS (SELECT {_DAILY_COLUMNS} FROM ({IMPORT_ARCHIVE_CSV_SQL})),
daily_report AS ({DAILY_REPORT_SQL})
SELECT period, date_trunc(period, time AT TIME ZONE 'UTC') AT TIME ZONE 'UTC' AS time, sensor_id,
       count(DISTINCT time) AS days,
{_ROLLUP_MEASURES}
FROM daily_report, (VALUES ('month'), ('year')) AS periods(period)
GROUP BY 1, 2, 3
"""

# Archive days and, from 2023-01-11 to 2023-01-30, days computed from readings; values that are not finite come back empty.
EXPORT_HISTORY_CSV_SQL = f"""
WITH rows AS (
    SELECT {_DAILY_COLUMNS} FROM daily_archive
    UNION
    SELECT {_DAILY_COLUMNS} FROM ({DAILY_ENERGY_SQL})
    WHERE bucket_1d > TIMESTAMPTZ '2023-01-10 00:00:00+00' AND bucket_1d <= TIMESTAMPTZ '2023-01-30 00:00:00+00'
)
SELECT date_trunc('second', bucket_1d) AS bucket_1d, sensor_id, plan_id,
       {", ".join(f"CASE WHEN isfinite({m}) THEN {m} END AS {m}" for m in ("energy_1d", "total", "power_avg", "power_max"))}
FROM rows
"""

_DAY = "date_trunc('day', time AT TIME ZONE 'UTC') AT TIME ZONE 'UTC'"

# Nightly runs close a day 50 hours after its midnight; it counts the readings received until then.
OPERATE_DAILY_STORE_SQL = f"""
WITH live_readings AS (
    SELECT * FROM ({_ACCEPTED})
    WHERE time >= TIMESTAMPTZ '2022-12-24 00:00:00+00' AND time < TIMESTAMPTZ '2023-01-31 00:00:00+00'
      AND received_at <= least({_DAY} + INTERVAL 50 HOUR, TIMESTAMPTZ '2023-01-31 02:00:00+00')
)
SELECT {_DAILY_COLUMNS} FROM ({DAILY_ENERGY_SQL})
"""

# Runs every five minutes refresh a bucket until three hours after its start; three days of buckets stay.
OPERATE_POWER_STORE_SQL = f"""
WITH live_readings AS (
    SELECT * FROM ({_ACCEPTED})
    WHERE time >= TIMESTAMPTZ '2023-01-28 12:00:00+00' AND time < TIMESTAMPTZ '2023-01-31 11:55:00+00'
      AND received_at <= least(to_timestamp((epoch_us(time) // 300000000) * 300) + INTERVAL 3 HOUR, TIMESTAMPTZ '2023-01-31 12:00:00+00')
)
SELECT * FROM ({POWER_5M_SQL})
"""

# Closed days with later readings, computed from all accepted readings, beside the energy stored before.
REPAIR_LATE_DAYS_SQL = f"""
WITH live_readings AS (
    SELECT * FROM ({_ACCEPTED})
    WHERE time >= TIMESTAMPTZ '2022-12-24 00:00:00+00' AND time < TIMESTAMPTZ '2023-01-30 00:00:00+00'
), late AS (
    SELECT {_DAY} AS bucket_1d, sensor_id, plan_id, count(*) AS late_readings
    FROM live_readings WHERE received_at > {_DAY} + INTERVAL 50 HOUR GROUP BY ALL
), whole AS ({DAILY_ENERGY_SQL}),
stored AS ({OPERATE_DAILY_STORE_SQL})
SELECT w.bucket_1d, w.sensor_id, w.plan_id, late_readings, s.energy_1d AS stored_energy,
       w.energy_1d, w.total, w.power_avg, w.power_max
FROM whole w JOIN late USING (bucket_1d, sensor_id, plan_id) LEFT JOIN stored s USING (bucket_1d, sensor_id, plan_id)
"""

MONITOR_FLEET_SQL = f"""
-- One row per sensor: latest status, start of an open outage, latest inverter
-- state, and the reading with the latest device time.
WITH known AS (SELECT DISTINCT sensor_id FROM ({ROUTE_MESSAGES_SQL})),
st AS (SELECT sensor_id, status FROM ({CURRENT_STATUS_SQL})),
al AS (
    SELECT sensor_id, arg_max(CASE WHEN alarm = 1 THEN {{'at': received_at}} ELSE {{'at': NULL}} END, {{'r': received_at, 's': seq}}) AS a
    FROM ({AVAILABILITY_ALERTS_SQL}) GROUP BY ALL
),
iv AS (
    SELECT sensor_id, max({{'r': received_at, 's': seq, 'i': inverter_state, 'a': alarm_state}}) AS v
    FROM ({DECODE_STATE_MESSAGES_SQL}) GROUP BY ALL
),
re AS (
    SELECT sensor_id, max({{'t': time, 'r': received_at, 's': seq, 'e': total_energy, 'p': grid_power}}) AS v
    FROM ({DECODE_LIVE_MESSAGES_SQL}) GROUP BY ALL
)
SELECT sensor_id, st.status, al.a.at AS offline_since, iv.v.i AS inverter_state, iv.v.a AS alarm_state,
       re.v.t AS reading_time, re.v.e AS total_energy, re.v.p AS grid_power
FROM known LEFT JOIN st USING (sensor_id) LEFT JOIN al USING (sensor_id) LEFT JOIN iv USING (sensor_id) LEFT JOIN re USING (sensor_id)
"""

# Monthly and yearly roll-ups of the archive and a store's daily table {stored_daily}.
STORED_REPORTS_SQL = f"""
WITH sides AS (
    SELECT * FROM (SELECT {_DAILY_COLUMNS} FROM daily_archive)
    UNION ALL
    SELECT {_DAILY_COLUMNS} FROM ({{stored_daily}}) WHERE bucket_1d > TIMESTAMPTZ '2023-01-10 00:00:00+00'
), daily_report AS (
    SELECT DISTINCT bucket_1d AS time, sensor_id, energy_1d AS energy, energy_1d * payment AS credit, total, payment, power_avg, power_max
    FROM sides JOIN tariff_plans ON id = plan_id
)
SELECT period, date_trunc(period, time AT TIME ZONE 'UTC') AT TIME ZONE 'UTC' AS time, sensor_id,
       count(DISTINCT time) AS days,
{_ROLLUP_MEASURES.replace("{", "{{").replace("}", "}}")}
FROM daily_report, (VALUES ('month'), ('year')) AS periods(period)
GROUP BY 1, 2, 3
"""

# As above, with the smallest counter wherever readings share a day's first or last time.
OPERATE_REPORT_STORE_SQL = STORED_REPORTS_SQL.format(
    stored_daily=OPERATE_DAILY_STORE_SQL.replace("max({'t': time, 'n': total_energy IS NOT NULL, 'v': total_energy})", "max({'t': time, 'n': total_energy IS NULL, 'v': -total_energy})")
    .replace("l.v - f.v", "-l.v - f.v")
)
