"""Learned models: hourly zone demand forecasts and a fault-code classifier.

Both train on Spark: the forecast is a seasonal profile fitted with grouped
aggregates, the classifier a Spark ML decision tree, whose training runs
distributed over the rows.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridlake.functions.measures import fluctuation_expr
from gridlake.functions.rules import event_time
from gridlake.operators.sequential import spike_expr, with_previous
from gridlake.operators.summaries import registry_zones


def hourly_demand(valid_zoned: DataFrame) -> DataFrame:
    """actual(zone, hour): mean demand of valid readings per zone and UTC hour."""
    t = event_time("timestamp")
    return (
        valid_zoned.filter(F.col("timestamp").isNotNull())
        .groupBy("grid_zone", F.date_trunc("hour", t).alias("hour_start"))
        .agg(F.avg("power_kw").alias("actual_kw"), F.count(F.lit(1)).alias("n"))
    )


def zone_hourly_sums(valid: DataFrame, meters: DataFrame) -> DataFrame:
    """Per zone and UTC hour: summed demand ``s`` and readings ``n`` of valid readings.

    Readings are summed per meter and hour before the registry join, so the
    join sees one row per meter-hour.
    """
    t = event_time("timestamp")
    per_meter = (
        valid.filter(F.col("timestamp").isNotNull())
        .groupBy("meter_id", F.date_trunc("hour", t).alias("hour_start"))
        .agg(F.sum("power_kw").alias("s"), F.count(F.lit(1)).alias("n"))
    )
    zoned = per_meter.join(registry_zones(meters), "meter_id", "inner")
    return zoned.groupBy("grid_zone", "hour_start").agg(F.sum("s").alias("s"), F.sum("n").alias("n"))


def fit_demand_profile(hourly: DataFrame, train_end: str, shrink: float = 20.0) -> DataFrame:
    """Per zone and hour of day: mean training demand, shrunk toward the zone mean.

    ``hourly`` holds zone-hour sums (:func:`zone_hourly_sums`); training uses
    hours starting before ``train_end``, which should fall on an hour. The
    shrinkage weighs an hour-of-day cell by its reading count ``n`` as
    ``n / (n + shrink)``, so sparse cells lean on the zone's overall level.
    """
    train = hourly.filter(F.col("hour_start") < F.lit(train_end).cast("timestamp"))
    cells = train.groupBy("grid_zone", F.hour("hour_start").alias("hod")).agg(F.sum("s").alias("s"), F.sum("n").alias("n"))
    zone = cells.groupBy("grid_zone").agg((F.sum("s") / F.sum("n")).alias("zone_mean"))
    j = cells.join(zone, "grid_zone")
    wgt = F.col("n") / (F.col("n") + F.lit(shrink))
    return j.select("grid_zone", "hod", (wgt * (F.col("s") / F.col("n")) + (F.lit(1.0) - wgt) * F.col("zone_mean")).alias("forecast_kw"))


def forecast_hours(profile: DataFrame, start: str, days: int) -> DataFrame:
    """Forecast rows for ``days`` days from ``start``: one per zone and hour.

    Each profile cell (zone, hour of day) expands to its hour on each day,
    so zones without a cell for some hour of day fall back to their mean.
    """
    zones = profile.groupBy("grid_zone").agg(F.avg("forecast_kw").alias("_fallback"))
    hours = zones.select(
        "grid_zone",
        "_fallback",
        F.explode(F.sequence(F.lit(0), F.lit(days * 24 - 1))).alias("_k"),
    ).withColumn("hour_start", F.lit(start).cast("timestamp") + F.make_dt_interval(hours=F.col("_k")))
    hours = hours.withColumn("hod", F.hour("hour_start"))
    cells = profile.withColumnRenamed("forecast_kw", "_cell")
    j = hours.join(cells, ["grid_zone", "hod"], "left")
    return j.select("grid_zone", "hour_start", F.coalesce(F.col("_cell"), F.col("_fallback")).alias("forecast_kw"))


def fault_features(valid: DataFrame) -> DataFrame:
    """Features of each valid reading: measures, voltage drop and power spike."""
    timed = valid.filter(F.col("timestamp").isNotNull())
    prev = with_previous(timed, ["meter_id"], ["power_kw"])
    return prev.withColumns(
        {
            "f_fluct": fluctuation_expr(),
            "f_spike": F.coalesce(spike_expr(), F.lit(0.0)),
            "f_first": F.col("prev_power_kw").isNull().cast("double"),
            "f_pf": F.coalesce(F.col("power_factor"), F.lit(0.9)),
        }
    )


FAULT_FEATURES = ["current_a", "voltage_v", "power_kw", "f_fluct", "f_spike", "f_first", "f_pf"]


def fit_fault_classifier(train: DataFrame, max_depth: int = 8, seed: int = 7):
    """A decision tree predicting the device fault code from the features."""
    assembler = VectorAssembler(inputCols=FAULT_FEATURES, outputCol="features", handleInvalid="keep")
    tree = DecisionTreeClassifier(labelCol="label", featuresCol="features", maxDepth=max_depth, seed=seed, minInstancesPerNode=5)
    data = train.withColumn("label", F.col("fault_num").cast("double"))
    return Pipeline(stages=[assembler, tree]).fit(data)


def predict_fault_codes(model, rows: DataFrame) -> DataFrame:
    """Add ``predicted_fault_num`` (0 to 3)."""
    pred = model.transform(rows)
    return pred.withColumn("predicted_fault_num", F.col("prediction").cast("int")).drop("features", "rawPrediction", "probability", "prediction")
