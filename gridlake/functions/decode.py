"""Lenient decoding of reading messages.

A message counts only when its body is a JSON object. Every field is read as
text first and then converted with ``try_cast``: a typed ``from_json`` would
turn fractional epoch seconds in a ``BIGINT`` field, or numbers sent as quoted
text, into NULL. A field is NULL when it is missing, JSON null, or neither a
number nor numeric text; integer fields keep the whole part.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gridlake.schema import IDENTITY_FIELDS, READING_FIELDS, WIRE_TO_COLUMN

_ALL_FIELDS = READING_FIELDS + IDENTITY_FIELDS
_TEXT_SCHEMA = T.StructType([T.StructField(n, T.StringType(), True) for n, _ in _ALL_FIELDS])


_NUMBER = r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"


def _as_double(text: Column) -> Column:
    # The pattern keeps out forms that only Java takes for numbers, such as 1.5d.
    d = F.when(text.rlike(_NUMBER), text.try_cast("double"))
    # NaN and infinities are not JSON numbers.
    return F.when(~F.isnan(d) & (F.abs(d) != F.lit(float("inf"))), d)


def _as_integer(text: Column, type_name: str) -> Column:
    exact = F.when(text.rlike(_NUMBER), text.try_cast(type_name))
    whole = _as_double(text).try_cast(type_name)
    return F.coalesce(exact, whole)


def _is_json_string(body: Column, name: str) -> Column:
    """Whether a field was sent as a JSON string; only text that could be another type is looked up."""
    text = F.col(f"_text.`{name}`")
    sent_as = F.schema_of_variant(F.try_variant_get(F.try_parse_json(body), f"$.{name}", "variant"))
    ambiguous = text.rlike(r"^([-0-9\[{]|true$|false$)")
    return F.when(ambiguous, F.coalesce(sent_as == "STRING", F.lit(True))).otherwise(F.lit(True))


def is_json_object(body: Column) -> Column:
    """Whether the whole text is one JSON object; a second value or text after it is not.

    One parse tells: put into an object of its own, the text must be the value of the only key.
    """
    inside = F.json_object_keys(F.concat(F.lit('{"body":'), body, F.lit("}")))
    return F.coalesce(body.rlike(r"^[ \t\r\n]*\{") & (F.size(inside) == 1), F.lit(False))


def _typed(text: Column, dtype: T.DataType) -> Column:
    if isinstance(dtype, T.LongType):
        return _as_integer(text, "bigint")
    if isinstance(dtype, T.IntegerType):
        return _as_integer(text, "int")
    return _as_double(text)


def parse_messages(topic: DataFrame, value_col: str = "value") -> DataFrame:
    """Add ``is_object``, the raw text fields (struct ``_text``) and typed fields.

    Every input row is kept; callers filter on ``is_object``. Source columns
    pass through unchanged.
    """
    v = F.col(value_col)
    parsed = topic.withColumns(
        {
            "is_object": is_json_object(v),
            "_text": F.from_json(v, _TEXT_SCHEMA),
        }
    )
    typed = {}
    for n, t in _ALL_FIELDS:
        text = F.col(f"_text.`{n}`")
        value = F.when(_is_json_string(v, n), text) if isinstance(t, T.StringType) else _typed(text, t)
        typed[WIRE_TO_COLUMN.get(n, n)] = F.when(F.col("is_object"), value)
    return parsed.withColumns(typed)


def bad_field_count() -> Column:
    """Fields present with a non-null value that is not a number or numeric text.

    Needs the columns of :func:`parse_messages`. A JSON string in
    ``fault_indicator`` is never bad.
    """
    terms = []
    for n, t in _ALL_FIELDS:
        raw = F.col(f"_text.`{n}`")
        read = _as_double(raw)
        if isinstance(t, T.StringType):  # a JSON string is right, and so is a number
            read = F.coalesce(F.col(WIRE_TO_COLUMN.get(n, n)), read.cast("string"))
        terms.append(F.when(raw.isNotNull() & read.isNull(), F.lit(1)).otherwise(F.lit(0)))
    total = terms[0]
    for term in terms[1:]:
        total = total + term
    return F.when(F.col("is_object"), total).otherwise(F.lit(0))


def decode_readings(topic: DataFrame, value_col: str = "value") -> DataFrame:
    """Decoded readings: one row per message whose body is a JSON object.

    Columns are the topic position (when present), ``meter_id``, ``seq``, the
    sixteen reading fields under their landed names, and ``event_time``.
    """
    parsed = parse_messages(topic, value_col).filter(F.col("is_object"))
    keep = [c for c in ("kafka_partition", "kafka_offset", "kafka_timestamp") if c in topic.columns]
    fields = ["meter_id", "seq"] + [WIRE_TO_COLUMN.get(n, n) for n, _ in READING_FIELDS]
    return parsed.select(*keep, *fields).withColumn("event_time", F.timestamp_seconds("timestamp"))
