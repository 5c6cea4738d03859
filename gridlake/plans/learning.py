"""Jobs that learn from the readings: demand forecasts and fault-code checks."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridlake.functions.rules import event_time
from gridlake.operators import hourly, layers, models, patterns
from gridlake.session import work_dir
from gridlake.sources import sinks
from gridlake.sources.tables import read_meters, read_readings


def demand_forecast(
    spark: SparkSession,
    root: str,
    train_end: str = "2025-03-24 00:00:00",
    days: int = 7,
) -> DataFrame:
    """Forecast each zone's mean hourly demand for the week after ``train_end``."""
    v = layers.valid_readings(read_readings(spark, root))
    profile = models.fit_demand_profile(models.zone_hourly_sums(v, read_meters(spark, root)), train_end)
    return models.forecast_hours(profile, train_end, days)


def fault_code_classifier(spark: SparkSession, root: str, cut: str = "2025-03-24 00:00:00") -> DataFrame:
    """Learn device fault codes before ``cut`` and predict them for later readings."""
    v = layers.valid_readings(read_readings(spark, root))
    feats = models.fault_features(v)
    t = event_time("timestamp")
    before = t < F.lit(cut).cast("timestamp")
    model = models.fit_fault_classifier(feats.filter(before & F.col("fault_num").isNotNull()))
    test = feats.filter(~before)
    return models.predict_fault_codes(model, test).select("meter_id", "seq", "received_at", "predicted_fault_num")


def consumption_patterns(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Each meter's typical daily consumption pattern; the patterns' centres and sizes go to ``patterns`` in ``target``."""
    target = target or work_dir(spark, "consumption_patterns")
    found, centres = patterns.consumption_patterns(layers.valid_readings(read_readings(spark, root)))
    sinks.write_version(centres, os.path.join(target, "patterns"))
    return found


def demand_features(spark: SparkSession, root: str) -> DataFrame:
    """The table demand models learn from: hourly zone demand with only what was known before each hour began."""
    return hourly.demand_features(layers.valid_readings(read_readings(spark, root)), read_meters(spark, root))


def price_forecast(spark: SparkSession, root: str, learn_until: str = "2025-03-24 00:00:00") -> DataFrame:
    """Each zone's mean tariff one hour ahead, for every hour of the week after ``learn_until``."""
    return hourly.forecast_prices(hourly.hourly_prices(read_readings(spark, root), read_meters(spark, root)), learn_until)
