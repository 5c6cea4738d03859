"""Jobs that write tables: gold star, quarantine, replay, backfill and incremental loads.

Each job returns a DataFrame over the tables it wrote, so callers see what a
downstream reader would see. Without a ``target`` it writes under a fresh
folder of the session's checkpoint root.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridlake.operators import activity, gold, incremental, layers, summaries
from gridlake.session import work_dir
from gridlake.sources import sinks
from gridlake.sources.sinks import read_layer
from gridlake.sources.tables import read_meters, read_readings


def write_fact(r: DataFrame, path: str) -> DataFrame:
    """Write the minute fact, one row per ``time_id``, by UTC date; returns the stored table.

    A filter on ``fact_date`` reads only the days it names. A rerun writes a new
    version, which replaces the rows readers see.
    """
    fact = gold.fact_grid_metrics(r).withColumn("fact_date", F.to_date("aggregated_timestamp"))
    sinks.write_version(fact, path, ["fact_date"])
    return sinks.read_latest_version(r.sparkSession, path)


def fact_grid_metrics(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Per minute of reading time: demand, solar, temperature, worst fault, count, kept as a table in ``target``."""
    target = target or work_dir(spark, "fact")
    return write_fact(read_readings(spark, root), os.path.join(target, "fact_grid_metrics")).drop("fact_date")


def write_gold_star(r: DataFrame, target: str) -> dict[str, str]:
    """Write the fact, time and observed-price tables under ``target``.

    Each run writes a new version of each table and readers see the newest,
    so a rerun on the same input replaces the rows readers see without
    deleting what an earlier run wrote. The time dimension shares the fact's
    grain and is derived from the written fact instead of a second pass over
    the readings.
    """
    paths = {name: os.path.join(target, name) for name in ("fact_grid_metrics", "dim_time", "dim_price")}
    fact = write_fact(r, paths["fact_grid_metrics"])
    sinks.write_version(gold.dim_time_from_facts(fact), paths["dim_time"])
    sinks.write_version(gold.dim_price_observed(r), paths["dim_price"])
    return paths


def table_counts(spark: SparkSession, paths: dict[str, str]) -> DataFrame:
    """Rows of the newest version of each named table."""
    parts = [
        sinks.read_latest_version(spark, p).agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(n).alias("layer"), "row_count")
        for n, p in paths.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def gold_star_batch(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Build the gold star schema in one batch run and report each table's rows.

    A rerun on the same ``target`` replaces the rows that readers see.
    """
    target = target or work_dir(spark, "gold_star")
    paths = write_gold_star(read_readings(spark, root), target)
    return table_counts(spark, paths)


def silver_rejects_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Write valid rows to silver and failing rows, with the reason, to a quarantine table."""
    target = work_dir(spark, "silver_quarantine")
    r = read_readings(spark, root)
    layers.silver_readings(r).write.mode("errorifexists").parquet(os.path.join(target, "silver_validated_data"))
    quarantine = os.path.join(target, "silver_quarantine")
    layers.rejected_readings(r).write.mode("errorifexists").parquet(quarantine)
    return read_layer(spark, quarantine)


def orphan_readings(spark: SparkSession, root: str) -> DataFrame:
    """Set aside readings of unregistered meters and summarise them per meter."""
    target = os.path.join(work_dir(spark, "orphans"), "orphan_readings")
    summaries.orphan_readings(read_readings(spark, root), read_meters(spark, root)).write.mode("errorifexists").parquet(target)
    return summaries.orphan_summary(read_layer(spark, target))


def replay_readings_to_topic(spark: SparkSession, root: str, target: str | None = None, format: str = "parquet", **options: str) -> DataFrame:
    """Encode every reading as a topic message and write them out.

    ``format="kafka"`` with ``topic`` and ``kafka.bootstrap.servers`` publishes
    to the topic; the default writes a folder of messages.
    """
    messages = layers.encode_messages(read_readings(spark, root))
    if format == "kafka":
        messages.write.format("kafka").options(**options).save()
        return messages
    # A folder given by the caller must not exist yet: nothing there is replaced.
    target = target or os.path.join(work_dir(spark, "replay"), "messages")
    messages.write.mode("errorifexists").format(format).options(**options).save(target)
    return read_layer(spark, target, format)


def backfill_gold_range(
    spark: SparkSession,
    root: str,
    cut: str = "2025-03-20 00:00:00",
    day: str = "2025-03-15",
) -> DataFrame:
    """Rebuild one day of minute facts from all readings in a fact table built earlier.

    The table is partitioned by fact date; the backfill overwrites only the
    day's partition. The day's bound becomes a filter on reading seconds,
    so the scan for the rebuild skips row groups outside the day.
    """
    target = os.path.join(work_dir(spark, "backfill"), "fact_grid_metrics")
    r = read_readings(spark, root)
    early = r.filter(F.col("received_at") < F.lit(cut).cast("timestamp"))
    incremental.write_partitioned_fact(gold.fact_grid_metrics(early), target)
    lo = F.unix_timestamp(F.lit(day).cast("timestamp"))
    day_rows = r.filter((F.col("timestamp") >= lo) & (F.col("timestamp") < lo + F.lit(86400)))
    incremental.replace_fact_days(gold.fact_grid_metrics(day_rows), target)
    return read_layer(spark, target).drop("fact_date")


def fact_upsert_by_arrival(
    spark: SparkSession, root: str, target: str | None = None, max_batches: int = 120
) -> DataFrame:
    """Maintain the minute fact by hourly arrival batches, then show the table with all readings so far.

    The job runs repeatedly, each run folding and committing at most ``max_batches``
    hours, the way a scheduler would catch up. Called again with the same ``target``, it
    goes on after the last committed one. The newest hour may still be filling: its
    readings are shown, and committed once a later hour has begun.
    """
    target = target or work_dir(spark, "fact_upsert")
    r = read_readings(spark, root)
    while incremental.upsert_fact_by_arrival(spark, r, target, 3600, max_batches):
        pass
    return incremental.read_fact_log(spark, target, r)


def silver_transform(rows: DataFrame) -> DataFrame:
    s = layers.silver_readings(rows, extra=["received_at"])
    return s.select(
        "meter_id",
        "seq",
        "received_at",
        "event_timestamp",
        "voltage_v",
        "current_a",
        "power_kw",
        "solar_kw",
        "wind_kw",
        "fault_num",
        "fault_indicator",
        "temperature_c",
        "humidity_perc",
        "price_gbp",
        "data_quality_flag",
        "quality_score",
        "processed_timestamp",
    )


def silver_incremental_load(
    spark: SparkSession,
    root: str,
    cuts: tuple[str | None, ...] = ("2025-03-11 00:00:00", "2025-03-21 00:00:00", None),
    target: str | None = None,
) -> DataFrame:
    """Load silver in arrival order by repeated runs, each after the last mark kept in ``target``."""
    target = target or work_dir(spark, "silver_incremental")
    r = read_readings(spark, root)
    for until in cuts:
        incremental.load_since_high_water(spark, r, target, silver_transform, until)
    return incremental.read_loaded(spark, target).drop("processed_timestamp")


def late_rows_by_watermark(spark: SparkSession, root: str) -> DataFrame:
    """Which readings arrive too late for their minute under a 5-second watermark."""
    return incremental.late_rows_by_watermark(read_readings(spark, root), 5)




def zone_activity_summaries(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Keep small hourly sketches per zone as a table, and answer every week from that table alone."""
    path = os.path.join(target or work_dir(spark, "zone_activity"), "zone_activity")
    hourly = activity.hourly_activity(layers.valid_readings(read_readings(spark, root)), read_meters(spark, root))
    sinks.write_version(hourly.withColumn("day", F.to_date("hour_start")), path, ["day"])
    week = F.to_date(F.date_trunc("week", "hour_start")).alias("week_start")
    return activity.activity_over(sinks.read_latest_version(spark, path), week)
