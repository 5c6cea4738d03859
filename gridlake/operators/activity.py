"""Hourly sketches per network zone, from which any range of hours is answered without the readings.

A zone's hour keeps its number of readings, a HyperLogLog sketch of its meters and a KLL
sketch of its demand. Sketches merge, so a day, a week or any other range reads a few
kilobytes for each zone and hour.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridlake.functions.rules import event_time
from gridlake.operators.summaries import with_zone

#: 2**14 registers: a standard error below 1 %; exact for few meters.
METER_BITS = 14
#: Ranks of quantiles are right within about 0.4 %.
DEMAND_SIZE = 800


def hourly_activity(valid: DataFrame, meters: DataFrame) -> DataFrame:
    """Per zone and UTC hour the readings and the two sketches."""
    hour = F.date_trunc("hour", event_time("timestamp")).alias("hour_start")
    timed = valid.where(F.col("timestamp").isNotNull()).select("meter_id", hour, "power_kw")
    return with_zone(timed, meters).groupBy("grid_zone", "hour_start").agg(
        F.count(F.lit(1)).alias("readings"),
        F.hll_sketch_agg("meter_id", METER_BITS).alias("meters"),
        F.kll_sketch_agg_double("power_kw", DEMAND_SIZE).alias("demand"),
    )


def activity_over(hourly: DataFrame, period: Column) -> DataFrame:
    """Per zone and ``period`` (an expression over ``hour_start``): readings, active meters and demand percentiles."""
    merged = hourly.groupBy("grid_zone", period).agg(
        F.sum("readings").alias("readings"),
        F.hll_sketch_estimate(F.hll_union_agg("meters")).alias("active_meters"),
        F.kll_merge_agg_double("demand", DEMAND_SIZE).alias("_demand"),
    )
    percentiles = {f"p{p}_kw": F.kll_sketch_get_quantile_double("_demand", F.lit(p / 100)) for p in (50, 95, 99)}
    return merged.withColumns(percentiles).drop("_demand")
