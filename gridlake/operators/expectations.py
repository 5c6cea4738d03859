"""Expectations that each day's landed readings are checked against."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridlake.functions.rules import DEFAULT_LIMITS, fault_label

#: Accepted range, bounds included, by expectation and column.
RANGES = {
    "power_range": ("power_kw", DEFAULT_LIMITS.power_kw),
    "voltage_range": ("voltage_v", DEFAULT_LIMITS.voltage_v),
    "current_range": ("current_a", DEFAULT_LIMITS.current_a),
    "solar_range": ("solar_kw", (0.0, 300.0)),
    "wind_range": ("wind_kw", (0.0, 200.0)),
    "humidity_range": ("humidity_perc", (25.0, 98.0)),
    "price_range": ("electricity_price_gbp_per_kwh", (0.06, 0.35)),
    "fault_range": ("fault_num", (0, 3)),
}


def _row_rules() -> dict[str, tuple[Column, Column]]:
    """Per expectation on single readings: where it applies, and what must hold there."""
    rules = {"timestamp_present": (F.lit(True), F.col("timestamp").isNotNull())}
    for name, (column, (low, high)) in RANGES.items():
        rules[name] = (F.col(column).isNotNull(), F.col(column).between(low, high))
    said = F.lower(F.regexp_replace("fault_indicator", r"^\s+|\s+$", ""))
    labelled = F.col("fault_num").between(0, 3) & F.col("fault_indicator").isNotNull()
    return rules | {"fault_label": (labelled, said == fault_label("fault_num"))}


def load_quality_report(r: DataFrame, meters: DataFrame) -> DataFrame:
    """Per landing day and expectation: readings checked, readings that fail, and whether none does.

    Readings are counted per day and meter before the registry is joined, and per day,
    meter and ``seq`` before repeats are looked for across days.
    """
    rules, day = _row_rules(), F.to_date("received_at").alias("load_day")
    results = F.array(*[
        F.struct(F.lit(name).alias("expectation"), F.count_if(applies).alias("checked"), F.count_if(applies & ~holds).alias("failed"))
        for name, (applies, holds) in rules.items()
    ])
    single = r.groupBy(day).agg(results.alias("_r")).select("load_day", F.inline("_r"))

    registered = meters.select("meter_id", F.lit(True).alias("_known")).distinct()
    by_meter = r.groupBy(day, "meter_id").agg(F.count("*").alias("_n")).join(registered, "meter_id", "left")
    known = _counted(by_meter, "known_meter", F.col("_known").isNull())

    by_reading = r.groupBy(day, "meter_id", "seq").agg(F.count("*").alias("_n"))
    everywhere = F.sum("_n").over(Window.partitionBy("meter_id", "seq"))
    unique = _counted(by_reading.withColumn("_all", everywhere), "unique_reading", F.col("_all") > 1)

    return single.unionByName(known).unionByName(unique).withColumn("success", F.col("failed") == 0)


def _counted(groups: DataFrame, name: str, fails: Column) -> DataFrame:
    return groups.groupBy("load_day").agg(
        F.lit(name).alias("expectation"), F.sum("_n").alias("checked"), F.sum(F.when(fails, F.col("_n")).otherwise(0)).alias("failed")
    )
