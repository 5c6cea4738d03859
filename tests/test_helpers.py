"""Small operators: surrogate keys with defaults, the late-data selector, time filters."""

import datetime

import pytest
from pyspark.sql import functions as F

from gridlake.operators import gold
from gridlake.streaming import jobs


def test_keys_are_stable_and_defaults_fill(spark):
    df = spark.createDataFrame(
        [(0.12, datetime.datetime(2025, 3, 1, 0, 1), None), (0.13, datetime.datetime(2025, 3, 1, 0, 1), False)],
        "price_value double, effective_date timestamp, is_current boolean",
    )
    out = gold.with_keys_and_defaults(
        df, "price_id", ["price_value", "effective_date"], {"is_current": F.lit(True), "expiry_date": F.lit(None).cast("timestamp")}
    )
    rows = {r["price_value"]: r for r in out.collect()}
    assert rows[0.12]["is_current"] is True and rows[0.13]["is_current"] is False
    assert rows[0.12]["expiry_date"] is None
    assert rows[0.12]["price_id"] != rows[0.13]["price_id"]
    again = gold.with_keys_and_defaults(df, "price_id", ["price_value", "effective_date"]).collect()
    assert {r["price_id"] for r in again} == {r["price_id"] for r in rows.values()}


def test_late_data_selector(spark):
    d = spark.createDataFrame(
        [(1_740_787_200, 1.0)], "timestamp long, power_kw double"
    ).withColumns({"event_time": F.timestamp_seconds("timestamp"), "fault_num": F.lit(0), "solar_kw": F.lit(0.0), "temperature_c": F.lit(20.0)})
    assert jobs.gold_stream(d, "merge")[1] == "update"
    assert jobs.gold_stream(d, "drop")[1] == "append"
    with pytest.raises(ValueError):
        jobs.gold_stream(d, "keep")


def test_time_range_with_equality(spark):
    df = spark.createDataFrame(
        [(datetime.datetime(2025, 3, 10), "A"), (datetime.datetime(2025, 3, 16, 23, 59), "A"), (datetime.datetime(2025, 3, 17), "A"), (datetime.datetime(2025, 3, 12), "B")],
        "ts timestamp, zone string",
    )
    got = gold.time_range(df, "ts", "2025-03-10 00:00:00", "2025-03-17 00:00:00", zone="A").count()
    assert got == 2
