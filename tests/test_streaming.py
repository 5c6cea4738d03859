"""Streams equal batch, survive a stop and restart, and handle late data."""

import datetime
import os
import tempfile
import time

import pandas as pd
import pytest
from pyspark.sql import functions as F

from gridlake.functions.decode import decode_readings
from gridlake.operators import gold
from gridlake.sources.tables import read_messages
from gridlake.streaming import jobs


@pytest.fixture(scope="module")
def topic_folder(spark, sf01):
    """The landed topic split into several files in arrival order."""
    folder = tempfile.mkdtemp(prefix="topic-")
    msgs = read_messages(spark, sf01).toPandas().sort_values("kafka_timestamp")
    n = 5
    for i in range(n):
        part = msgs.iloc[i * len(msgs) // n : (i + 1) * len(msgs) // n]
        spark.createDataFrame(part, read_messages(spark, sf01).schema).coalesce(1).write.parquet(os.path.join(folder, f"part{i}"))
    return os.path.join(folder, "*")


def _batch_counts(spark, sf01):
    d = decode_readings(read_messages(spark, sf01))
    fact = gold.fact_grid_metrics(d)
    return {
        "bronze_raw_data": d.count(),
        "silver_validated_data": d.filter(
            F.coalesce(F.col("power_kw").between(0, 500) & F.col("voltage_v").between(100, 300) & F.col("current_a").between(0, 1000), F.lit(False))
        ).count(),
        "fact_grid_metrics": fact.count(),
        "dim_time": fact.count(),
        "dim_price": gold.dim_price_observed(d).count(),
    }


def _counts(spark, target):
    return {n: jobs.read_medallion_table(spark, target, n).count() for n in jobs.LAYER_KEYS.keys() | {"bronze_raw_data", "silver_validated_data"}}


def test_medallion_stop_and_restart_equals_batch(spark, sf01, topic_folder):
    base = tempfile.mkdtemp(prefix="medallion-")
    target, ckpt = os.path.join(base, "t"), os.path.join(base, "c")
    source = os.path.dirname(topic_folder)
    # First run stops after two files per sink, then a restart resumes from the checkpoints.
    started = jobs.run_medallion(spark, source + "/*", target, ckpt, max_files_per_trigger=1, available_now=False, interval="0 seconds")
    for q in started.values():
        while len(q.recentProgress) < 2:
            time.sleep(0.2)
        q.stop()
    jobs.wait_all(jobs.run_medallion(spark, source + "/*", target, ckpt))
    assert _counts(spark, target) == _batch_counts(spark, sf01)
    # A rerun on the same checkpoints adds nothing.
    jobs.wait_all(jobs.run_medallion(spark, source + "/*", target, ckpt))
    assert _counts(spark, target) == _batch_counts(spark, sf01)
    # Message ids stay unique across the stop and restart.
    for layer in ("bronze_raw_data", "silver_validated_data"):
        t = jobs.read_medallion_table(spark, target, layer)
        assert t.select("id").distinct().count() == t.count()


def test_streamed_fact_equals_batch_fact(spark, sf01, topic_folder):
    base = tempfile.mkdtemp(prefix="fact-")
    target, ckpt = os.path.join(base, "t"), os.path.join(base, "c")
    source = os.path.dirname(topic_folder) + "/*"
    # Snapshot every two micro-batches so reads go through the compacted state.
    jobs.wait_all(jobs.run_medallion(spark, source, target, ckpt, max_files_per_trigger=1, layers_to_run=("fact_grid_metrics",), compact_every=2))
    assert os.path.isdir(os.path.join(target, "fact_grid_metrics", "_snapshots"))
    got = jobs.read_medallion_table(spark, target, "fact_grid_metrics").toPandas().sort_values("time_id").reset_index(drop=True)
    exp = gold.fact_grid_metrics(decode_readings(read_messages(spark, sf01))).toPandas().sort_values("time_id").reset_index(drop=True)
    assert list(got["time_id"]) == list(exp["time_id"])
    assert list(got["event_count"]) == list(exp["event_count"])
    pd.testing.assert_series_equal(got["avg_power_kw"], exp["avg_power_kw"], check_exact=False, rtol=1e-9)


def test_late_data_modes(spark):
    """Merge mode counts every late reading; the watermark mode drops a closed minute's."""
    base = 1_740_787_200  # a minute boundary
    # Made-up micro-batches: seconds after the boundary, with late arrivals.
    batches = [[0, 50], [55], [10], [130], [131], [20]]
    folder = tempfile.mkdtemp(prefix="late-")
    for i, secs in enumerate(batches):
        rows = [(0, i * 10 + j, datetime.datetime(2025, 3, 1), f'{{"timestamp": {base + s}, "power_kw": 1.0}}') for j, s in enumerate(secs)]
        spark.createDataFrame(rows, "kafka_partition int, kafka_offset long, kafka_timestamp timestamp, value string").coalesce(1).write.parquet(
            os.path.join(folder, "in", f"b{i}")
        )
        time.sleep(0.05)
    src = os.path.join(folder, "in", "*")
    target, ckpt = os.path.join(folder, "out"), os.path.join(folder, "ck")
    jobs.wait_all(jobs.run_medallion(spark, src, target, ckpt, max_files_per_trigger=1, layers_to_run=("fact_grid_metrics",)))
    merged = {r["aggregated_timestamp"].minute: r["event_count"] for r in jobs.read_medallion_table(spark, target, "fact_grid_metrics").collect()}
    assert merged[0] == 5 and merged[2] == 2
    d = jobs.decoded(jobs.topic_stream(spark, src, max_files_per_trigger=1))
    path = os.path.join(folder, "bounded")
    q = d.transform(jobs.bounded_fact).writeStream.format("parquet").option("path", path).option("checkpointLocation", os.path.join(folder, "bk")).trigger(availableNow=True).start()
    q.awaitTermination()
    dropped = {r["aggregated_timestamp"].minute: r["event_count"] for r in spark.read.parquet(path).collect()}
    assert dropped[0] == 4
    assert 2 not in dropped
