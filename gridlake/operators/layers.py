"""Bronze and silver layers: envelopes, range validation and quarantine.

All operators here are narrow (no shuffle): in a plan they fuse with the scan
into one whole-stage-codegen stage, in batch and per micro-batch alike.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridlake.functions.rules import DEFAULT_LIMITS, FLAG_OK, RangeLimits, event_time, is_valid, quality_flag, quality_score
from gridlake.schema import READING_FIELDS, WIRE_TO_COLUMN

# Fields of the bronze record, in order, with the landed column each comes from.
BRONZE_FIELDS = [
    ("timestamp", "timestamp"),
    ("voltage_v", "voltage_v"),
    ("current_a", "current_a"),
    ("power_kw", "power_kw"),
    ("solar_kw", "solar_kw"),
    ("wind_kw", "wind_kw"),
    ("fault_num", "fault_num"),
    ("fault_indicator", "fault_indicator"),
    ("temperature_c", "temperature_c"),
    ("humidity_%", "humidity_perc"),
    ("price", "electricity_price_gbp_per_kwh"),
]

_JSON_KEEP_NULLS = {"ignoreNullFields": "false"}


def with_event_time(r: DataFrame, ts: str = "timestamp", name: str = "event_time") -> DataFrame:
    """Add the reading time as a timestamp, at whole-second precision."""
    return r.withColumn(name, event_time(ts))


def _json(fields: Sequence[tuple[str, str]]) -> Column:
    return F.to_json(F.struct(*[F.col(src).alias(key) for key, src in fields]), _JSON_KEEP_NULLS)


def bronze_envelope(r: DataFrame, keep_source: bool = False, extra: Sequence[str] = ()) -> DataFrame:
    """The bronze record: eleven fields as JSON text, stamped with the reading time.

    The topic position is kept when ``keep_source`` is set and the input has
    it; otherwise ``kafka_offset`` and ``kafka_partition`` are typed NULLs.
    """
    if keep_source and "kafka_offset" in r.columns:
        offset, partition = F.col("kafka_offset"), F.col("kafka_partition")
    else:
        offset, partition = F.lit(None).cast("bigint"), F.lit(None).cast("int")
    return r.select(
        *extra,
        _json(BRONZE_FIELDS).alias("raw_data"),
        event_time("timestamp").alias("ingestion_timestamp"),
        offset.alias("kafka_offset"),
        partition.alias("kafka_partition"),
    )


def valid_readings(r: DataFrame, limits: RangeLimits = DEFAULT_LIMITS) -> DataFrame:
    """Rows whose power, voltage and current lie in range (NULL fails)."""
    return r.filter(is_valid(limits))


def quality_flags(r: DataFrame, limits: RangeLimits = DEFAULT_LIMITS) -> DataFrame:
    """Add the first failed rule (``data_quality_flag``) and ``quality_score``."""
    flagged = r.withColumn("data_quality_flag", quality_flag(limits))
    return flagged.withColumn("quality_score", quality_score("data_quality_flag"))


def rejected_readings(r: DataFrame, limits: RangeLimits = DEFAULT_LIMITS) -> DataFrame:
    """Rows failing a range rule, with ``reject_reason``: the quarantine."""
    return r.withColumn("reject_reason", quality_flag(limits)).filter(F.col("reject_reason") != F.lit(FLAG_OK))


def silver_readings(
    r: DataFrame,
    processed_at: Column | None = None,
    limits: RangeLimits = DEFAULT_LIMITS,
    extra: Sequence[str] = (),
) -> DataFrame:
    """Silver rows: valid readings, renamed, flagged ``OK`` and stamped.

    The flag and score are computed after the filter, so they are always
    ``OK`` and 100, as in the layer's definition; :func:`quality_flags` gives
    the unfiltered labels. ``processed_timestamp`` is one instant per query
    (or per micro-batch) unless ``processed_at`` is given.
    """
    stamp = processed_at if processed_at is not None else F.current_timestamp()
    v = quality_flags(valid_readings(r, limits), limits)
    return v.select(
        *extra,
        "meter_id",
        "seq",
        event_time("timestamp").alias("event_timestamp"),
        "voltage_v",
        "current_a",
        "power_kw",
        "solar_kw",
        "wind_kw",
        "fault_num",
        "fault_indicator",
        "temperature_c",
        "humidity_perc",
        F.col("electricity_price_gbp_per_kwh").alias("price_gbp"),
        "data_quality_flag",
        "quality_score",
        stamp.alias("processed_timestamp"),
    )


def drop_null_violations(df: DataFrame, required: Sequence[str] = ("timestamp",)) -> DataFrame:
    """Drop rows with NULL in a required column instead of failing the load."""
    return df.dropna(subset=list(required))


def encode_messages(r: DataFrame, extra: Sequence[str] = ()) -> DataFrame:
    """Encode readings as topic messages: the sixteen fields plus identity.

    Keys use the wire names; NULLs are written as JSON null. Doubles are
    written in their shortest round-trip form, so decoding gives back each
    stored value exactly.
    """
    fields = [(n, WIRE_TO_COLUMN.get(n, n)) for n, _ in READING_FIELDS] + [("meter_id", "meter_id"), ("seq", "seq")]
    return r.select(*extra, _json(fields).alias("value"))
