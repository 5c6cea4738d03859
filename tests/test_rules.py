"""Hand-worked edge cases of the range rules, fault rules, measures and decoding."""

import datetime

import pytest
from pyspark.sql import functions as F

from gridlake.functions import measures
from gridlake.functions.decode import decode_readings, parse_messages
from gridlake.functions.rules import quality_flag
from gridlake.operators import gold, layers, sequential


def test_quality_flag_bounds(spark):
    # Made-up readings on and just past each bound.
    rows = [
        (0.0, 100.0, 0.0, "OK"),
        (500.0, 300.0, 1000.0, "OK"),
        (None, 230.0, 400.0, "INVALID_POWER"),
        (-0.01, 230.0, 400.0, "INVALID_POWER"),
        (500.01, 230.0, 400.0, "INVALID_POWER"),
        (80.0, None, 400.0, "INVALID_VOLTAGE"),
        (80.0, 99.99, 400.0, "INVALID_VOLTAGE"),
        (80.0, 300.01, 400.0, "INVALID_VOLTAGE"),
        (80.0, 230.0, None, "INVALID_CURRENT"),
        (80.0, 230.0, -0.01, "INVALID_CURRENT"),
        (80.0, 230.0, 1000.01, "INVALID_CURRENT"),
        (600.0, 50.0, 2000.0, "INVALID_POWER"),
    ]
    df = spark.createDataFrame(rows, "power_kw double, voltage_v double, current_a double, expected string")
    got = df.select(quality_flag().alias("flag"), "expected").collect()
    assert all(r["flag"] == r["expected"] for r in got)


@pytest.mark.parametrize(
    "prev,power,current,fluct,code",
    [
        (None, 100.0, 400.0, -20.0, 0),
        (None, 100.0, 500.01, 0.0, 2),
        (100.0, 100.0, 500.0, -5.0, 0),
        (100.0, 100.0, 400.0, -5.01, 1),
        (100.0, 100.0, 400.0, -10.0, 1),
        (100.0, 100.0, 400.0, -10.01, 3),
        (100.0, 100.0, 400.0, 15.0, 0),
        (100.0, 100.0, 520.0, -7.0, 2),
        (100.0, 150.0, 400.0, 0.0, 0),
        (100.0, 150.01, 520.0, 0.0, 3),
        (100.0, 49.0, 520.0, 0.0, 3),
        (0.0, 0.5, 400.0, 0.0, 0),
    ],
)
def test_fault_rule_cases(spark, prev, power, current, fluct, code):
    # Voltage chosen so that the rounded fluctuation is the case's value.
    volts = 230.0 * (1 + fluct / 100.0)
    df = spark.createDataFrame(
        [(prev, power, current, volts)], "prev_power_kw double, power_kw double, current_a double, voltage_v double"
    )
    assert df.select(sequential.fault_code_expr().alias("c")).first()["c"] == code


def test_measure_examples(spark):
    df = spark.createDataFrame(
        [(230.0, 400.0, 0.8, 73.6, 20.0, 30.0)],
        "voltage_v double, current_a double, power_factor double, power_kw double, solar_kw double, wind_kw double",
    )
    r = measures.grid_flow(measures.power_triangle(df)).first()
    assert (r["apparent_kva"], r["real_kw"], r["reactive_kvar"]) == (92.0, 73.6, 55.2)
    assert (r["import_kw"], r["export_kw"]) == (23.6, 0.0)
    v = spark.createDataFrame([(207.0,), (230.0,)], "voltage_v double")
    assert [x["fluct_pct"] for x in measures.voltage_fluctuation(v).collect()] == [-10.0, 0.0]


def test_clear_sky_examples(spark):
    def ts(h):
        return int(datetime.datetime(2025, 3, 3, h, tzinfo=datetime.timezone.utc).timestamp())

    df = spark.createDataFrame([(ts(12), 150.0), (ts(8), 150.0), (ts(0), 10.0)], "timestamp long, solar_kw double")
    got = [(round(r["clear_sky_kw"], 9), r["yield_ratio"]) for r in measures.solar_yield(df).collect()]
    assert got[0] == (300.0, 0.5)
    assert got[1][0] == 150.0
    assert got[2] == (0.0, None)


def test_decoding_cases(spark):
    # Made-up message bodies covering each decoding rule, including broken ones.
    bodies = [
        '{"timestamp": 1700000000.75}',
        '{"power_kw": "1.5"}',
        '{"timestamp": 1, "power_kw": "x"}',
        "{}",
        '{"fw": "2.1", "site": "Zürich"}',
        "{bad",
        "[1]",
        "",
        None,
    ]
    topic = spark.createDataFrame([(0, i, datetime.datetime(2025, 3, 1), b) for i, b in enumerate(bodies)], "kafka_partition int, kafka_offset long, kafka_timestamp timestamp, value string")
    d = decode_readings(topic).orderBy("kafka_offset").collect()
    assert len(d) == 5
    assert d[0]["timestamp"] == 1700000000
    assert d[1]["power_kw"] == 1.5
    assert d[2]["timestamp"] == 1 and d[2]["power_kw"] is None
    assert all(d[i]["timestamp"] is None and d[i]["power_kw"] is None for i in (3, 4))
    p = parse_messages(topic).agg(F.count_if(~F.col("is_object") & F.col("value").isNotNull())).first()[0]
    assert p == 3


def test_readme_sample(spark):
    """Three sample records: silver drops all of them, gold gets three minutes."""
    rows = [
        (1700000000, 10.5, 5.2, 0, 25.5, 0.15),
        (1700000060, 12.3, 6.1, 1, 26.0, 0.16),
        (1700000120, 11.8, 5.8, 0, 24.5, 0.15),
    ]
    r = spark.createDataFrame(
        rows, "timestamp long, power_kw double, solar_kw double, fault_num int, temperature_c double, electricity_price_gbp_per_kwh double"
    ).withColumns({"voltage_v": F.lit(None).cast("double"), "current_a": F.lit(None).cast("double")})
    assert layers.valid_readings(r).count() == 0
    fact = gold.fact_grid_metrics(r).orderBy("time_id").collect()
    assert [f["time_id"] for f in fact] == [202311142213, 202311142214, 202311142215]
    assert all(f["event_count"] == 1 for f in fact)
    dim = gold.dim_time(r).collect()
    assert {d["day_of_week"] for d in dim} == {3} and not any(d["is_weekend"] for d in dim)
    assert gold.dim_price_observed(r).filter("is_current and expiry_date is null").count() == 3
