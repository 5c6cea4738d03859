"""Sketch-based jobs stay within their stated error against exact answers."""

import math

import numpy as np
from pyspark.sql import functions as F

from gridlake.functions.rules import event_time
from gridlake.operators import layers, summaries
from gridlake.plans import readings
from gridlake.sources.tables import read_meters, read_readings


def test_active_meters_within_bound(spark, sf01):
    got = readings.approx_active_meters(spark, sf01)
    v = layers.valid_readings(read_readings(spark, sf01)).filter(F.col("timestamp").isNotNull())
    z = summaries.with_zone(v, read_meters(spark, sf01))
    exact = z.groupBy("grid_zone", F.date_trunc("hour", event_time("timestamp")).alias("window_start")).agg(
        F.countDistinct("meter_id").alias("exact")
    )
    j = got.join(exact, ["grid_zone", "window_start"], "full").toPandas()
    assert j["active_meters"].notna().all() and j["exact"].notna().all()
    err = (j["active_meters"] - j["exact"]).abs()
    bound = np.where(j["exact"] < 20, 1, 0.05 * j["exact"])
    assert (err <= bound).all()


def _rank_ok(values, estimate, q, tol=0.01):
    s = np.sort(np.asarray(values))
    n = len(s)
    target = math.ceil(q * n)
    ranks = np.nonzero(s == estimate)[0] + 1
    return ranks.size > 0 and np.min(np.abs(ranks - target)) <= tol * n + 1e-9


def test_power_percentiles_within_rank_bound(spark, sf01):
    got = readings.approx_power_percentiles(spark, sf01).toPandas()
    v = layers.valid_readings(read_readings(spark, sf01)).filter(F.col("timestamp").isNotNull())
    z = summaries.with_zone(v, read_meters(spark, sf01)).select(
        "grid_zone", F.to_date(event_time("timestamp")).alias("day"), "power_kw"
    ).toPandas()
    groups = z.groupby(["grid_zone", "day"])["power_kw"].apply(list).to_dict()
    assert len(got) == len(groups)
    for row in got.itertuples(index=False):
        vals = groups[(row.grid_zone, row.day)]
        for q, est in ((0.5, row.p50_kw), (0.95, row.p95_kw), (0.99, row.p99_kw)):
            assert _rank_ok(vals, est, q)


def test_arrival_lag_within_rank_bound(spark, sf01):
    got = readings.arrival_lag_percentiles(spark, sf01).toPandas()
    r = read_readings(spark, sf01).filter(F.col("timestamp").isNotNull())
    lag = (F.unix_micros("received_at") - F.col("timestamp") * 1_000_000) / 1e6
    pdf = r.select(F.to_date("received_at").alias("day"), lag.alias("lag")).toPandas()
    groups = pdf.groupby("day")["lag"].apply(list).to_dict()
    for row in got.itertuples(index=False):
        vals = groups[row.day]
        for q, est in ((0.5, row.p50_s), (0.95, row.p95_s), (0.99, row.p99_s)):
            assert _rank_ok(vals, est, q)
