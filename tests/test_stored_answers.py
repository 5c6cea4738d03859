"""Tables that later jobs read: the dashboards' star schema, hourly sketches and consumption patterns."""

import os
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from gridlake.operators import activity, layers, patterns, summaries
from gridlake.plans import dashboard, learning, pipelines
from gridlake.sources import sinks
from gridlake.sources.tables import read_meters, read_readings

from .compare import same_rows


def test_dashboard_rerun_replaces_rows_and_a_day_reads_its_own_facts(spark, odd, tmp_path):
    target = str(tmp_path)
    first = dashboard.dashboard_dataset(spark, odd, target).toPandas()
    again = dashboard.dashboard_dataset(spark, odd, target)
    assert same_rows(again.toPandas(), first) is None and len(first) > 0
    days = dashboard.read_dashboard(spark, target, "2025-03-03", "2025-03-04")
    assert {str(r[0]) for r in days.select(F.to_date("aggregated_timestamp")).distinct().collect()} == {"2025-03-03", "2025-03-04"}
    assert "PartitionFilters: [isnotnull(fact_date" in days._jdf.queryExecution().executedPlan().toString()
    facts, prices, names = (sinks.read_latest_version(spark, os.path.join(target, t)) for t in (dashboard.FACT, dashboard.PRICE, dashboard.LOCATION))
    assert prices.select("price_id").distinct().count() == prices.count() and names.select("location_id").distinct().count() == names.count()
    assert facts.where("price_id is not null").join(prices, "price_id", "left_anti").count() == 0


@pytest.mark.parametrize("period", ["week", "day"])
def test_sketches_answer_ranges_within_their_bounds(spark, sf01, tmp_path, period):
    valid = layers.valid_readings(read_readings(spark, sf01)).where("timestamp is not null")
    exact = defaultdict(list)
    zoned = summaries.with_zone(valid, read_meters(spark, sf01)).select("grid_zone", F.to_date(F.date_trunc(period, F.timestamp_seconds("timestamp"))), "meter_id", "power_kw")
    for zone, start, meter, power in zoned.collect():
        exact[zone, start].append((meter, power))
    answers = pipelines.zone_activity_summaries(spark, sf01, str(tmp_path))
    if period != "week":
        hourly = sinks.read_latest_version(spark, str(tmp_path / "zone_activity"))
        answers = activity.activity_over(hourly, F.to_date("hour_start").alias("day"))
    found = answers.collect()
    assert len(found) == len(exact) > 0
    for zone, start, readings, meters, *quantiles in found:
        rows = exact[zone, start]
        count, powers = len({m for m, _ in rows}), np.sort([p for _, p in rows])
        assert readings == len(rows) and abs(meters - count) <= (1 if count < 20 else 0.05 * count)
        for q, value in zip((0.5, 0.95, 0.99), quantiles):
            low, high = np.searchsorted(powers, value) + 1, np.searchsorted(powers, value, side="right")
            assert high >= low and low - 0.01 * len(rows) <= np.ceil(q * len(rows)) <= high + 0.01 * len(rows)


def _nearer_elsewhere(shapes: np.ndarray, of: np.ndarray) -> float:
    centres = np.array([shapes[of == n].mean(0) for n in range(of.max() + 1)])
    apart = np.linalg.norm(shapes[:, None] - centres, axis=2)
    return float(np.mean(apart[np.arange(len(of)), of] > apart.min(1) * (1 + 1e-6)))


def test_consumption_patterns_of_the_network(spark, sf01, tmp_path):
    found = {r.meter_id: r.pattern for r in learning.consumption_patterns(spark, sf01, str(tmp_path)).collect()}
    profiles = {r.meter_id: r.profile for r in patterns.daily_profiles(layers.valid_readings(read_readings(spark, sf01))).collect()}
    assert found.keys() == profiles.keys() and set(found.values()) == set(range(5))
    order = sorted(found)
    assert _nearer_elsewhere(np.array([profiles[m] for m in order]), np.array([found[m] for m in order])) <= 0.01
    stored = {r.pattern: r for r in sinks.read_latest_version(spark, str(tmp_path / "patterns")).collect()}
    for n in range(5):
        own = [profiles[m] for m in order if found[m] == n]
        assert stored[n].meters == len(own) and np.allclose(stored[n].centre, np.mean(own, axis=0))


@pytest.mark.parametrize("shapes", [0, 1, 3, 5, 40])
def test_patterns_of_few_different_profiles(spark, shapes):
    """Made-up profiles, each several times: as many patterns have meters as there are different profiles, up to five."""
    rng = np.random.default_rng(2)
    rows = [(n, rng_row) for n, rng_row in enumerate((rng.random((shapes, 24)) + 0.5).tolist() * 3)]
    profiles = spark.createDataFrame(rows, "meter_id long, profile array<double>")
    found = patterns.fit_patterns(profiles)
    if not shapes:
        assert found is None
        return
    of = [r[0] for r in profiles.orderBy("meter_id").select(found.of()).collect()]
    assert len(set(of)) == min(shapes, 5)
    if shapes >= 5:
        assert _nearer_elsewhere(np.array([p for _, p in rows]), np.array(of)) <= 0.01
