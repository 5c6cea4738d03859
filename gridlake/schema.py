"""Declared schemas of the reading record and the landed tables.

Nothing is inferred: the message schema is fixed, and every field is
nullable. The device sends the two percentage fields as ``voltage_fluct_%``
and ``humidity_%``; landed tables store them as ``voltage_fluct_perc`` and
``humidity_perc``.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The sixteen reading fields in message order, with their wire names and types.
READING_FIELDS: list[tuple[str, T.DataType]] = [
    ("timestamp", T.LongType()),
    ("voltage_v", T.DoubleType()),
    ("current_a", T.DoubleType()),
    ("power_kw", T.DoubleType()),
    ("reactive_power_kvar", T.DoubleType()),
    ("power_factor", T.DoubleType()),
    ("solar_kw", T.DoubleType()),
    ("wind_kw", T.DoubleType()),
    ("grid_in_kw", T.DoubleType()),
    ("grid_out_kw", T.DoubleType()),
    ("voltage_fluct_%", T.DoubleType()),
    ("fault_indicator", T.StringType()),
    ("fault_num", T.IntegerType()),
    ("temperature_c", T.DoubleType()),
    ("humidity_%", T.DoubleType()),
    ("electricity_price_gbp_per_kwh", T.DoubleType()),
]

# Series identity sent beside the reading fields.
IDENTITY_FIELDS: list[tuple[str, T.DataType]] = [
    ("meter_id", T.LongType()),
    ("seq", T.LongType()),
]

# Wire name -> landed column name.
WIRE_TO_COLUMN = {"voltage_fluct_%": "voltage_fluct_perc", "humidity_%": "humidity_perc"}
COLUMN_TO_WIRE = {v: k for k, v in WIRE_TO_COLUMN.items()}

MESSAGE_SCHEMA = T.StructType(
    [T.StructField(n, t, True) for n, t in READING_FIELDS + IDENTITY_FIELDS]
)

READING_COLUMNS = ["meter_id", "seq"] + [
    WIRE_TO_COLUMN.get(n, n) for n, _ in READING_FIELDS
] + ["received_at"]

READINGS_SCHEMA = T.StructType(
    [T.StructField("meter_id", T.LongType(), False), T.StructField("seq", T.LongType(), False)]
    + [T.StructField(WIRE_TO_COLUMN.get(n, n), t, True) for n, t in READING_FIELDS]
    + [T.StructField("received_at", T.TimestampType(), False)]
)

TOPIC_SCHEMA = T.StructType(
    [
        T.StructField("kafka_partition", T.IntegerType(), False),
        T.StructField("kafka_offset", T.LongType(), False),
        T.StructField("kafka_timestamp", T.TimestampType(), False),
        T.StructField("value", T.StringType(), True),
    ]
)

METERS_SCHEMA = T.StructType(
    [
        T.StructField("meter_id", T.LongType(), False),
        T.StructField("grid_zone", T.StringType(), True),
        T.StructField("meter_type", T.StringType(), True),
        T.StructField("solar_capacity_kw", T.DoubleType(), True),
        T.StructField("nominal_voltage_v", T.DoubleType(), True),
        T.StructField("installed_at", T.TimestampType(), True),
    ]
)

ZONE_CHANGES_SCHEMA = T.StructType(
    [
        T.StructField("grid_zone", T.StringType(), False),
        T.StructField("location_name", T.StringType(), True),
        T.StructField("changed_at", T.TimestampType(), False),
    ]
)

# The minute fact of the gold layer, as the streaming sink writes it.
FACT_COLUMNS = [
    "time_id",
    "avg_power_kw",
    "max_fault_num",
    "total_solar_generated",
    "avg_temperature_c",
    "event_count",
    "aggregated_timestamp",
]
