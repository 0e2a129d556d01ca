"""Declared schemas and column lists of the telemetry tables.

Tables are always read with these schemas so that a stray file with an
inferred type fails loudly instead of silently changing a column type.
"""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DoubleType,
    FloatType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# The 15 measures of a stored reading, in table and payload order.
MEASURES = [
    "total_energy",
    "voltage_p1",
    "current_p1",
    "power_p1",
    "voltage_p2",
    "current_p2",
    "power_p2",
    "grid_voltage",
    "grid_current",
    "grid_power",
    "frequency",
    "efficiency",
    "inverter_temp",
    "booster_temp",
    "r_iso",
]

# The 14 measures a device reads itself (efficiency is derived).
POLLED_MEASURES = [m for m in MEASURES if m != "efficiency"]

# Published number of decimals of each measure: currents 5, frequency and
# insulation resistance 3, everything else 2.
DECIMALS = {m: 2 for m in MEASURES}
DECIMALS.update(current_p1=5, current_p2=5, grid_current=5, frequency=3, r_iso=3)

# Device attributes carried in the second object of a live payload.
DEVICE_FIELDS = [
    "serial_num",
    "part_num",
    "mfg_date",
    "firmware",
    "inverter_type",
    "grid_standard",
]

# The five inverter state strings of a state payload.
STATE_FIELDS = [
    "global_state",
    "inverter_state",
    "ch1_state",
    "ch2_state",
    "alarm_state",
]

# Stored live table: time, sensor and plan keys, then the 15 measures.
LIVE_COLUMNS = ["time", "sensor_id", "plan_id"] + MEASURES


def _fields(names, dtype):
    return [StructField(n, dtype, True) for n in names]


LIVE_SCHEMA = StructType(
    [
        StructField("time", TimestampType(), True),
        StructField("sensor_id", LongType(), True),
        StructField("plan_id", LongType(), True),
    ]
    + _fields(MEASURES, DoubleType())
)

TARIFF_SCHEMA = StructType(
    [StructField("id", LongType(), True), StructField("payment", DoubleType(), True)]
)

SENSORS_SCHEMA = StructType(
    [StructField("id", LongType(), True)] + _fields(DEVICE_FIELDS, StringType())
)

MESSAGES_SCHEMA = StructType(
    [
        StructField("sensor_id", LongType(), True),
        StructField("received_at", TimestampType(), True),
        StructField("seq", LongType(), True),
        StructField("topic", StringType(), True),
        StructField("value", StringType(), True),
    ]
)

POLLS_SCHEMA = StructType(
    [
        StructField("sensor_id", LongType(), True),
        StructField("time", TimestampType(), True),
        StructField("seq", LongType(), True),
    ]
    + _fields(POLLED_MEASURES, FloatType())
    + _fields(DEVICE_FIELDS, StringType())
    + _fields(STATE_FIELDS, StringType())
    + [
        StructField("payment", DoubleType(), True),
        StructField("ok", BooleanType(), True),
        StructField("error", StringType(), True),
    ]
)

HEARTBEATS_SCHEMA = StructType(
    [
        StructField("sensor_id", LongType(), True),
        StructField("time", TimestampType(), True),
    ]
)

DAILY_SCHEMA = StructType(
    [
        StructField("bucket_1d", TimestampType(), True),
        StructField("sensor_id", LongType(), True),
        StructField("plan_id", LongType(), True),
    ]
    + _fields(["energy_1d", "total", "power_avg", "power_max"], DoubleType())
)

DAILY_COLUMNS = [f.name for f in DAILY_SCHEMA.fields]

POWER_5M_COLUMNS = ["bucket_5m", "sensor_id", "power_5m", "power_p1", "power_p2"]
POWER_5M_SCHEMA = StructType(
    [StructField("bucket_5m", TimestampType()), StructField("sensor_id", LongType())]
    + [StructField(name, DoubleType()) for name in POWER_5M_COLUMNS[2:]]
)

ARCHIVE_CSV_SCHEMA = StructType(
    [
        StructField("file_name", StringType(), True),
        StructField("line_no", LongType(), True),
        StructField("line", StringType(), True),
    ]
)

# Stored table name -> declared schema.
TABLE_SCHEMAS = {
    "live_readings": LIVE_SCHEMA,
    "tariff_plans": TARIFF_SCHEMA,
    "sensors": SENSORS_SCHEMA,
    "meter_messages": MESSAGES_SCHEMA,
    "polls": POLLS_SCHEMA,
    "heartbeats": HEARTBEATS_SCHEMA,
    "daily_archive": DAILY_SCHEMA,
    "archive_csv": ARCHIVE_CSV_SCHEMA,
}
