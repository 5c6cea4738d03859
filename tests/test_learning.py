"""Held-out checks of the learned jobs against simple baselines."""

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from gridlake.operators import hourly, layers, models, summaries
from gridlake.plans import learning
from gridlake.sources.tables import read_meters, read_readings


def test_forecast_beats_weekly_naive(spark, sf01):
    fc = learning.demand_forecast(spark, sf01)
    v = layers.valid_readings(read_readings(spark, sf01))
    actual = models.hourly_demand(summaries.with_zone(v, read_meters(spark, sf01)))
    naive = actual.select(
        "grid_zone", (F.col("hour_start") + F.expr("INTERVAL 7 DAYS")).alias("hour_start"), F.col("actual_kw").alias("naive_kw")
    )
    # Compare on the hours where both forecasts exist.
    j = fc.join(actual, ["grid_zone", "hour_start"]).join(naive, ["grid_zone", "hour_start"])
    m = j.agg(
        F.avg(F.abs(F.col("forecast_kw") - F.col("actual_kw"))).alias("mae"),
        F.avg(F.abs(F.col("naive_kw") - F.col("actual_kw"))).alias("naive_mae"),
    ).first()
    assert m["mae"] <= m["naive_mae"]
    assert fc.groupBy("grid_zone").count().filter("count != 168").count() == 0


def test_classifier_beats_majority(spark, sf01):
    pred = learning.fault_code_classifier(spark, sf01)
    r = read_readings(spark, sf01)
    v = layers.valid_readings(r).filter(F.col("timestamp").isNotNull())
    cut = F.lit("2025-03-24 00:00:00").cast("timestamp")
    test = v.filter(F.timestamp_seconds("timestamp") >= cut)
    assert pred.count() == test.count()
    train = v.filter((F.timestamp_seconds("timestamp") < cut) & F.col("fault_num").isNotNull())
    majority = train.groupBy("fault_num").count().orderBy(F.desc("count")).first()["fault_num"]
    labelled = test.filter(F.col("fault_num").isNotNull()).select("meter_id", "seq", "received_at", "fault_num")
    # Predictions are per row; rows repeated exactly share their prediction.
    j = labelled.join(pred.dropDuplicates(["meter_id", "seq", "received_at"]), ["meter_id", "seq", "received_at"])
    acc = j.agg(F.avg((F.col("predicted_fault_num") == F.col("fault_num")).cast("double"))).first()[0]
    base = labelled.agg(F.avg((F.col("fault_num") == F.lit(majority)).cast("double"))).first()[0]
    assert acc >= base + 0.05


@pytest.mark.parametrize("table", ["sf001", "sf01", "odd"])
def test_price_forecast_beats_carrying_the_last_hour_over(spark, request, table):
    root = request.getfixturevalue(table)
    found = learning.price_forecast(spark, root).collect()
    prices = {(r.grid_zone, r.hour_start): r.price for r in hourly.hourly_prices(read_readings(spark, root), read_meters(spark, root)).collect()}
    learned = {z for z, h in prices if h < datetime(2025, 3, 24)}
    assert len(found) == 168 * len(learned) and all(r.forecast_price is not None for r in found)
    own, plain = [], []
    for r in found:
        if (actual := prices.get((r.grid_zone, r.hour_start))) is not None:
            before = max(h for z, h in prices if z == r.grid_zone and h < r.hour_start)
            own.append(abs(r.forecast_price - actual))
            plain.append(abs(prices[r.grid_zone, before] - actual))
    assert sum(own) <= sum(plain) and len(own) > 100
