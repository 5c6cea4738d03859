"""A meter holding a large share of the rows is split into bounded buckets."""

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from gridlake.operators import sequential


def _skewed(spark):
    # Made-up readings: meter 1 sends 40 % of them, 50 other meters share the rest.
    rng = np.random.default_rng(7)
    n = 20_000
    meters = np.where(rng.random(n) < 0.4, 1, rng.integers(2, 52, n))
    ts = 1_740_787_200 + rng.integers(0, 30 * 86400, n)
    pdf = pd.DataFrame(
        {
            "meter_id": meters.astype("int64"),
            "seq": np.arange(n, dtype="int64"),
            "timestamp": ts.astype("int64"),
            "power_kw": rng.uniform(0, 500, n).round(2),
        }
    )
    df = spark.createDataFrame(pdf).withColumn("received_at", F.timestamp_seconds("timestamp"))
    return df, pdf


def test_hot_meter_buckets_are_bounded(spark):
    df, _ = _skewed(spark)
    target = 500
    hot = sequential.hot_series(df, ["meter_id"], "timestamp", target)
    sizes = sequential.series_buckets(df, ["meter_id"], hot).groupBy("meter_id", sequential.BUCKET).count()
    hot = sizes.filter("meter_id = 1").toPandas()
    assert len(hot) >= 8000 // target
    # Buckets follow time, so random arrival gives some spread around the target.
    assert hot["count"].max() <= 3 * target
    cold = sizes.filter("meter_id != 1").groupBy("meter_id").count().toPandas()
    assert (cold["count"] == 1).all()


def test_previous_reading_on_skewed_meter(spark):
    df, pdf = _skewed(spark)
    got = sequential.with_previous(df, ["meter_id"], ["power_kw"], bucket_seconds=86_400).toPandas()
    exp = pdf.sort_values(["meter_id", "timestamp", "seq"])
    exp["prev"] = exp.groupby("meter_id")["power_kw"].shift(1)
    m = got.merge(exp[["seq", "prev"]], on="seq")
    assert len(m) == len(pdf)
    assert np.allclose(m["prev_power_kw"].to_numpy(), m["prev"].to_numpy(), equal_nan=True)
