"""The dashboards' star schema: zone facts that carry the keys of their time, location and price rows.

Location names and tariffs are looked up once, when facts are loaded. Dashboards then join
stored tables on their keys, and a time range reads only its days of facts.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridlake.functions.rules import event_time, time_id
from gridlake.operators import gold, history
from gridlake.operators.incremental import merged_partials, minute_measures, minute_partials
from gridlake.operators.summaries import registry_zones
from gridlake.session import work_dir
from gridlake.sources import sinks
from gridlake.sources.tables import read_meters, read_readings, read_zone_changes

FACT, TIME, LOCATION, PRICE = "fact_zone_minutes", "dim_time", "dim_location", "dim_price"


def zone_facts(r: DataFrame, meters: DataFrame) -> DataFrame:
    """Per zone and minute the fact measures and the price version in force, all from one pass over the readings.

    Readings collapse to one row per meter and minute before they meet the registry.
    """
    minute = F.date_trunc("minute", event_time("timestamp")).alias("minute_start")
    timed = r.where(F.col("timestamp").isNotNull())
    partials = timed.groupBy("meter_id", minute).agg(*minute_partials(), history.last_price().alias("last"))
    zoned = merged_partials(partials.join(registry_zones(meters), "meter_id"), ["grid_zone", "minute_start"], F.max("last")["price_value"].alias("_price"))
    return history.with_price_in_force(zoned, "grid_zone", "minute_start", "_price").select(
        "grid_zone", F.col("minute_start").alias("aggregated_timestamp"), *minute_measures(), "price_value", "price_effective_date"
    )


def write_star(r: DataFrame, meters: DataFrame, changes: DataFrame, target: str) -> None:
    """Write the four tables under ``target``; a later run replaces the rows that readers see.

    Keys follow from what they stand for, so facts of one run also fit the dimensions of the
    next. The facts come last: whoever reads meanwhile finds all rows that they refer to.
    """
    spark = r.sparkSession
    staged = os.path.join(work_dir(spark, "zone_facts"), "facts")
    zone_facts(r, meters).write.parquet(staged)
    facts = spark.read.parquet(staged)
    price_id = gold.surrogate_key("grid_zone", "price_effective_date")
    prices = facts.where(F.col("price_effective_date").isNotNull()).select(
        price_id.alias("price_id"), "grid_zone", "price_value", F.col("price_effective_date").alias("effective_date")
    )
    sinks.write_version(prices.distinct(), os.path.join(target, PRICE))
    sinks.write_version(facts.select("aggregated_timestamp").distinct().select(*gold.calendar("aggregated_timestamp")), os.path.join(target, TIME))
    sinks.write_version(history.location_history(changes), os.path.join(target, LOCATION))
    locations = sinks.read_latest_version(spark, os.path.join(target, LOCATION))
    placed = history.interval_join(facts, locations, ["grid_zone"], "aggregated_timestamp", ["location_id"])
    keyed = placed.select(
        time_id("aggregated_timestamp").alias("time_id"),
        "location_id",
        F.when(F.col("price_effective_date").isNotNull(), price_id).alias("price_id"),
        "grid_zone",
        "aggregated_timestamp",
        "avg_power_kw",
        "avg_temperature_c",
        "total_solar_generated",
        "max_fault_num",
        "event_count",
        F.to_date("aggregated_timestamp").alias("fact_date"),
    )
    sinks.write_version(keyed, os.path.join(target, FACT), ["fact_date"])


def read_dashboard(spark: SparkSession, target: str, first_day: str | None = None, last_day: str | None = None) -> DataFrame:
    """Zone minutes with calendar, location name and tariff, from the stored tables; both days count."""
    facts, times, locations, prices = (sinks.read_latest_version(spark, os.path.join(target, t)) for t in (FACT, TIME, LOCATION, PRICE))
    if first_day is not None:
        facts = facts.where(F.col("fact_date") >= F.lit(first_day).cast("date"))
    if last_day is not None:
        facts = facts.where(F.col("fact_date") <= F.lit(last_day).cast("date"))
    return (
        facts.join(times.select("time_id", "day_of_week", "is_weekend"), "time_id")
        .join(locations.select("location_id", "location_name"), "location_id", "left")
        .join(prices.select("price_id", "price_value"), "price_id", "left")
        .select(
            "grid_zone", "aggregated_timestamp", "day_of_week", "is_weekend", "avg_power_kw", "avg_temperature_c",
            "total_solar_generated", "max_fault_num", "event_count", "price_value", "location_name",
        )
    )


def dashboard_dataset(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Build or renew the star schema in ``target`` and return the dataset that dashboards read."""
    target = target or work_dir(spark, "dashboard")
    write_star(read_readings(spark, root), read_meters(spark, root), read_zone_changes(spark, root), target)
    return read_dashboard(spark, target)
