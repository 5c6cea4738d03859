"""Jobs over the versioned price and location dimensions, and the as-of joins."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridlake.functions.rules import event_time, time_id
from gridlake.operators import history, layers, summaries
from gridlake.sources.tables import read_meters, read_readings, read_zone_changes


def price_history(spark: SparkSession, root: str) -> DataFrame:
    """Each meter's versioned price history."""
    return history.price_history(read_readings(spark, root))


def price_history_by_zone(spark: SparkSession, root: str) -> DataFrame:
    """Each network zone's versioned price history."""
    return history.zone_price_history(read_readings(spark, root), summaries.registry_zones(read_meters(spark, root)))


def current_prices(spark: SparkSession, root: str) -> DataFrame:
    """The tariff in force for each meter: its open price version."""
    h = history.current_versions(history.price_history(read_readings(spark, root)))
    return h.select("meter_id", "price_value", "effective_date", "is_current")


def location_history(spark: SparkSession, root: str) -> DataFrame:
    """The versioned location dimension from the zone name change feed."""
    return history.location_history(read_zone_changes(spark, root))


def current_locations(spark: SparkSession, root: str) -> DataFrame:
    """Each zone's location name in force now, and since when."""
    h = history.current_versions(history.location_history(read_zone_changes(spark, root)))
    return h.select("grid_zone", "location_name", "effective_date")


def readings_with_location(spark: SparkSession, root: str) -> DataFrame:
    """Valid readings with their zone and the zone's name at the reading time."""
    r = read_readings(spark, root)
    v = layers.valid_readings(r).filter(F.col("timestamp").isNotNull())
    z = summaries.with_zone(v, read_meters(spark, root)).withColumn("event_time", event_time("timestamp"))
    locs = history.location_history(read_zone_changes(spark, root))
    j = history.interval_join(z, locs, ["grid_zone"], "event_time", ["location_name"], bounds=history.reading_bounds(r))
    return j.select("meter_id", "seq", "timestamp", "received_at", "grid_zone", "location_name")


def fact_with_location(spark: SparkSession, root: str) -> DataFrame:
    """Zone minute facts with the location name valid at the minute start."""
    r = read_readings(spark, root).filter(F.col("timestamp").isNotNull())
    facts = summaries.zone_minute_facts(r, read_meters(spark, root))
    locs = history.location_history(read_zone_changes(spark, root))
    j = history.interval_join(facts, locs, ["grid_zone"], "minute_start", ["location_name"], bounds=history.reading_bounds(r))
    return j.select("grid_zone", time_id("minute_start").alias("time_id"), "avg_power_kw", "event_count", "location_name")


def fact_with_price(spark: SparkSession, root: str) -> DataFrame:
    """Each meter's minute facts with the tariff version in force at the minute start."""
    return history.minute_facts_with_price(read_readings(spark, root))
