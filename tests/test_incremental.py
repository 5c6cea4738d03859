"""Incremental jobs: resume, reruns and partial backfills keep the tables right."""

import os

from pyspark.sql import functions as F

from gridlake.operators import gold, incremental
from gridlake.plans import pipelines
from gridlake.session import work_dir
from gridlake.sources.tables import read_readings


def _facts(df):
    return {r["time_id"]: (r["event_count"], r["max_fault_num"]) for r in df.collect()}


def test_upsert_in_small_runs_equals_one_batch(spark, sf001):
    r = read_readings(spark, sf001)
    target = work_dir(spark, "test_upsert")
    runs = 0
    while incremental.upsert_fact_by_arrival(spark, r, target, 3600, max_batches=150, compact_every=2, final=True):
        runs += 1
    assert runs > 1
    got = incremental.read_fact_log(spark, target)
    assert _facts(got) == _facts(gold.fact_grid_metrics(r))
    # Nothing is pending any more: another run changes nothing.
    assert incremental.upsert_fact_by_arrival(spark, r, target, 3600, final=True) == 0
    assert _facts(incremental.read_fact_log(spark, target)) == _facts(gold.fact_grid_metrics(r))


def test_silver_runs_and_failed_rerun_add_nothing_twice(spark, sf001):
    r = read_readings(spark, sf001)
    target = work_dir(spark, "test_silver")
    incremental.load_since_high_water(spark, r, target, pipelines.silver_transform, "2025-03-15 00:00:00")
    # A run that wrote its folder but failed before committing is simply rerun.
    run_dir = os.path.join(target, "data", "run_id=1")
    rows = r.filter(F.col("received_at") > F.lit("2025-03-15 00:00:00").cast("timestamp"))
    pipelines.silver_transform(rows).write.mode("overwrite").parquet(run_dir)
    incremental.load_since_high_water(spark, r, target, pipelines.silver_transform, None)
    loaded = incremental.read_loaded(spark, target)
    expected = pipelines.silver_transform(r)
    assert loaded.count() == expected.count()
    assert loaded.select("meter_id", "seq", "received_at").exceptAll(expected.select("meter_id", "seq", "received_at")).count() == 0


def test_backfill_replaces_only_the_day(spark, sf001):
    out = pipelines.backfill_gold_range(spark, sf001)
    r = read_readings(spark, sf001)
    early = gold.fact_grid_metrics(r.filter(F.col("received_at") < F.lit("2025-03-20").cast("timestamp")))
    full = gold.fact_grid_metrics(r)
    day = F.to_date("aggregated_timestamp") == F.lit("2025-03-15").cast("date")
    assert _facts(out.filter(day)) == _facts(full.filter(day))
    assert _facts(out.filter(~day)) == _facts(early.filter(~day))


def test_gold_star_rerun_keeps_counts(spark, sf001):
    r = read_readings(spark, sf001)
    target = work_dir(spark, "test_gold_star")
    first = pipelines.table_counts(spark, pipelines.write_gold_star(r, target)).collect()
    second = pipelines.table_counts(spark, pipelines.write_gold_star(r, target)).collect()
    assert sorted(first) == sorted(second)


def test_run_cut_within_an_hour_loses_nothing(spark, sf001):
    r = read_readings(spark, sf001)
    target = "file:" + work_dir(spark, "test_cut").removeprefix("file:")
    early = r.filter(F.col("received_at") < F.lit("2025-03-15 10:30:00").cast("timestamp"))
    assert incremental.upsert_fact_by_arrival(spark, early, target) > 0
    got = pipelines.fact_upsert_by_arrival(spark, sf001, target)
    assert _facts(got) == _facts(gold.fact_grid_metrics(r))


def test_job_called_again_on_a_grown_table_equals_one_batch(spark, sf001, tmp_path):
    """The first call sees a table cut within an hour; the second one the rest of that hour too."""
    r, target = read_readings(spark, sf001), str(tmp_path / "target")
    early = r.filter(F.col("received_at") < F.lit("2025-03-15 10:30:00").cast("timestamp"))
    early.write.parquet(str(tmp_path / "early" / "meter_readings.parquet"))
    first = pipelines.fact_upsert_by_arrival(spark, str(tmp_path / "early"), target)
    assert _facts(first) == _facts(gold.fact_grid_metrics(early))
    assert _facts(pipelines.fact_upsert_by_arrival(spark, sf001, target)) == _facts(gold.fact_grid_metrics(r))
    assert _facts(pipelines.fact_upsert_by_arrival(spark, sf001, target)) == _facts(gold.fact_grid_metrics(r))


def test_later_runs_read_only_what_arrived_since(spark, sf001, tmp_path):
    r, plans = read_readings(spark, sf001), []

    def watched(rows):
        plans.append(rows._jdf.queryExecution().executedPlan().toString())
        return pipelines.silver_transform(rows)

    for until in ("2025-03-15 00:00:00", None):
        incremental.load_since_high_water(spark, r, str(tmp_path), watched, until)
    assert "GreaterThan(received_at,2025-03-1" in plans[1] and "GreaterThan(received_at" not in plans[0]
