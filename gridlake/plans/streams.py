"""Streaming jobs over the reading topic, run until the topic as it stands is done.

Each job starts its queries with an ``availableNow`` trigger, waits for them,
and returns a batch DataFrame over the table it maintains: the final state
after every message. Checkpoints live beside the tables in ``target``, so
calling a job again with the same ``target`` goes on where it stopped and adds
nothing twice. Without one, a job works in a fresh folder.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridlake.session import prepare, work_dir
from gridlake.sources import sinks
from gridlake.sources.tables import read_meters, table_path
from gridlake.streaming import alerts, ingest, jobs, pricing


def _topic(root: str) -> str:
    return table_path(root, "meter_messages")


def _run_one(spark: SparkSession, root: str, layer: str, name: str, target: str | None):
    prepare(spark)
    base = target or work_dir(spark, name)
    tables, ckpt = os.path.join(base, "tables"), os.path.join(base, "checkpoints")
    jobs.wait_all(jobs.run_medallion(spark, _topic(root), tables, ckpt, layers_to_run=(layer,)))
    return jobs.read_medallion_table(spark, tables, layer)


def bronze_stream_ingest(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Stream the topic into the bronze table."""
    return _run_one(spark, root, "bronze_raw_data", "bronze_stream", target)


def silver_stream_ingest(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Stream the topic into the silver table."""
    return _run_one(spark, root, "silver_validated_data", "silver_stream", target)


def gold_fact_stream(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Keep the minute fact current as messages stream in, late ones included."""
    return _run_one(spark, root, "fact_grid_metrics", "gold_fact_stream", target)


def gold_dim_time_stream(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Keep the time dimension current on the stream."""
    return _run_one(spark, root, "dim_time", "gold_dim_time_stream", target)


def gold_dim_price_stream(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Keep the observed price dimension current on the stream."""
    return _run_one(spark, root, "dim_price", "gold_dim_price_stream", target)


def medallion_run(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Run the five sinks on the topic and report each table's rows."""
    prepare(spark)
    base = target or work_dir(spark, "medallion")
    tables, ckpt = os.path.join(base, "tables"), os.path.join(base, "checkpoints")
    jobs.wait_all(jobs.run_medallion(spark, _topic(root), tables, ckpt))
    parts = []
    for name in ("bronze_raw_data", "silver_validated_data", "dim_time", "dim_price", "fact_grid_metrics"):
        t = jobs.read_medallion_table(spark, tables, name)
        parts.append(t.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("layer"), "row_count"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def gold_fact_stream_bounded_state(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Minute facts with a 5-second watermark; minutes closed by it ignore later readings."""
    prepare(spark)
    base = target or work_dir(spark, "gold_fact_bounded")
    path, ckpt = os.path.join(base, "fact"), os.path.join(base, "checkpoint")
    d = jobs.decoded(jobs.topic_stream(spark, _topic(root)))
    q = sinks.append_stream(jobs.bounded_fact(d), path, ckpt)
    q.awaitTermination()
    return spark.read.parquet(path)


def price_history_stream(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Keep each meter's price versions correct as messages stream in."""
    prepare(spark)
    base = target or work_dir(spark, "price_history_stream")
    d = jobs.decoded(jobs.topic_stream(spark, _topic(root)))
    q = (
        d.writeStream.option("checkpointLocation", os.path.join(base, "checkpoint"))
        .foreachBatch(jobs.price_history_sink(spark, base))
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()
    return jobs.read_price_history(spark, base)


def track_series_stream(
    spark: SparkSession, root: str, target: str | None = None, files_per_trigger: int = 8
) -> DataFrame:
    """Per-meter streaming spikes, rule fault codes and smoothed values.

    One task holds a meter's messages of a micro-batch, so a backlog is taken
    ``files_per_trigger`` landed files at a time.
    """
    prepare(spark)
    base = target or work_dir(spark, "track_series")
    path, ckpt = os.path.join(base, "series"), os.path.join(base, "checkpoint")
    d = jobs.decoded(jobs.topic_stream(spark, _topic(root), files_per_trigger))
    q = sinks.append_stream(jobs.track_series(d), path, ckpt)
    q.awaitTermination()
    return spark.read.parquet(path)


def _run_batches(
    spark: SparkSession,
    root: str,
    name: str,
    target: str | None,
    prepared: Callable[..., DataFrame],
    sink: Callable[[str], Callable[[DataFrame, int], None]],
    files_per_trigger: int | None,
    streams: int = 1,
) -> str:
    """Run a sink that handles micro-batches over the topic, read as so many streams; returns the folder of its tables."""
    prepare(spark)
    base = target or work_dir(spark, name)
    tables = os.path.join(base, "tables")
    topics = [jobs.topic_stream(spark, _topic(root), files_per_trigger) for _ in range(streams)]
    sinks.run_batches(prepared(*topics), os.path.join(base, "checkpoint"), sink(tables)).awaitTermination()
    return tables


def zone_alerts_stream(spark: SparkSession, root: str, target: str | None = None, files_per_trigger: int | None = None) -> DataFrame:
    """One alert for each network zone and spell of blackout-risk reports, with how many meters are affected."""
    meters = read_meters(spark, root)
    tables = _run_batches(
        spark, root, "zone_alerts", target, lambda t: alerts.fault_reports(jobs.decoded(t), meters), alerts.zone_alert_sink, files_per_trigger
    )
    return alerts.read_zone_alerts(spark, tables)


def silent_meter_alarms_stream(spark: SparkSession, root: str, target: str | None = None, files_per_trigger: int | None = None) -> DataFrame:
    """An alarm for every silence of a meter of more than a day, cleared when the meter is heard again."""
    tables = _run_batches(
        spark, root, "silent_meters", target, lambda t: jobs.decoded(t).select("meter_id", "event_time"), alerts.silence_sink, files_per_trigger
    )
    return alerts.read_silence_alarms(spark, tables)


def silver_dedup_stream(spark: SparkSession, root: str, target: str | None = None, files_per_trigger: int | None = None) -> DataFrame:
    """Silver rows without readings that were sent again."""
    tables = _run_batches(spark, root, "silver_dedup", target, jobs.decoded, ingest.dedup_sink, files_per_trigger)
    return ingest.read_deduplicated(spark, tables)


def live_error_rate(spark: SparkSession, root: str, target: str | None = None, files_per_trigger: int | None = None) -> DataFrame:
    """Messages and failures so far, summed from what each batch reported while it loaded."""
    tables = _run_batches(spark, root, "live_errors", target, lambda t: t, ingest.counted_load_sink, files_per_trigger)
    return ingest.read_error_rate(spark, tables)


def late_readings_repair(spark: SparkSession, root: str, target: str | None = None, files_per_trigger: int | None = None) -> DataFrame:
    """Minute facts published as minutes close, put right from the table of late messages."""
    tables = _run_batches(spark, root, "late_repair", target, jobs.decoded, ingest.closing_facts_sink, files_per_trigger)
    return ingest.repaired_facts(spark, tables)


def fact_with_price_stream(spark: SparkSession, root: str, target: str | None = None, files_per_trigger: int | None = None) -> DataFrame:
    """Each meter's minute facts with the tariff in force, put right when a reading or a price comes late."""
    tables = _run_batches(
        spark, root, "fact_with_price", target,
        lambda readings, prices: pricing.demand_and_prices(jobs.decoded(readings), jobs.decoded(prices)),
        pricing.priced_minutes_sink, files_per_trigger, streams=2,
    )
    return pricing.read_priced_minutes(spark, tables)
