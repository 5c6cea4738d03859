"""Incremental batch maintenance: arrival-batch upserts, high-water loads, backfills.

State lives in Parquet folders under a caller-given root, written only
through Spark so the same code works on any shared file system:

* **Upsert log.** A keyed table is a log of runs; each row carries the
  ``batch_id`` whose upsert it records. The aggregate state of a key (sums,
  counts, maxima) is mergeable, so a run folds all its pending batches in
  one job: per key, a running merge over the batches that touched it, seeded
  with the key's committed state. A run overwrites only its own folder,
  which makes a rerun harmless, and a commit marker written last records the
  newest batch done. A stopped run resumes at the first batch not committed.
* **High-water loads** append only rows received after the last committed
  mark; a rerun of a failed run overwrites the same run folder.
"""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gridlake.functions.rules import event_time, time_id
from gridlake.schema import FACT_COLUMNS
from gridlake.sources import sinks, storage

_COMMITS = "_commits"


def _commit(spark: SparkSession, root: str, field: str, value, dtype: str) -> None:
    marker = spark.range(0, 1, 1, 1).select(F.lit(value).cast(dtype).alias(field))
    marker.write.mode("append").parquet(os.path.join(root, _COMMITS))


def _commits(spark: SparkSession, root: str, field: str) -> tuple[int | None, int]:
    """The newest committed ``field`` (None before the first commit) and the number of commits."""
    path = os.path.join(root, _COMMITS)
    if not storage.exists(spark, path):
        return None, 0
    newest, runs = spark.read.schema(f"{field} bigint").parquet(path).agg(F.max(field), F.count(F.lit(1))).first()
    return newest, runs


# Minute-fact state ---------------------------------------------------------

def minute_partials() -> list[Column]:
    """Mergeable state of the minute fact's measures."""
    return [
        F.sum("power_kw").alias("power_sum"),
        F.count("power_kw").alias("power_n"),
        F.sum("solar_kw").alias("solar_sum"),
        F.count("solar_kw").alias("solar_n"),
        F.sum("temperature_c").alias("temp_sum"),
        F.count("temperature_c").alias("temp_n"),
        F.max("fault_num").alias("max_fault_num"),
        F.count(F.lit(1)).alias("event_count"),
    ]


_SUMS = ["power_sum", "power_n", "solar_sum", "solar_n", "temp_sum", "temp_n", "event_count"]
_MAXES = ["max_fault_num", "last_received_at"]


def merged_partials(partials: DataFrame, key: Sequence[str], *more: Column) -> DataFrame:
    """One row of state per key, from any number of them."""
    return partials.groupBy(*key).agg(*[F.sum(c).alias(c) for c in _SUMS], F.max("max_fault_num").alias("max_fault_num"), *more)


def minute_measures() -> list[Column]:
    """The fact's measures from merged state; a mean or sum over no values is NULL."""
    return [
        F.when(F.col("power_n") > 0, F.col("power_sum") / F.col("power_n")).alias("avg_power_kw"),
        F.when(F.col("solar_n") > 0, F.col("solar_sum")).alias("total_solar_generated"),
        F.col("max_fault_num").cast("int").alias("max_fault_num"),
        F.when(F.col("temp_n") > 0, F.col("temp_sum") / F.col("temp_n")).alias("avg_temperature_c"),
        F.col("event_count").cast("bigint").alias("event_count"),
    ]


def fact_from_state(state: DataFrame) -> DataFrame:
    """Fact columns from merged state."""
    return state.select(
        time_id("minute_start").alias("time_id"),
        *minute_measures(),
        F.col("minute_start").alias("aggregated_timestamp"),
        "last_received_at",
    ).select(*FACT_COLUMNS, "last_received_at")


def arrival_batch(width_seconds: int = 3600) -> Column:
    """Arrival batch number: whole ``width_seconds`` periods of ``received_at``."""
    return F.floor(F.unix_micros("received_at") / F.lit(width_seconds * 1_000_000)).cast("bigint")


def _received(r: DataFrame, width_seconds: int, first: int | None, stop: int | None = None) -> DataFrame:
    """Rows of the arrival batches from ``first`` up to ``stop``, by bounds on the stored column, so other row groups are skipped."""
    for batch, bound in ((first, F.col("received_at").__ge__), (stop, F.col("received_at").__lt__)):
        if batch is not None:
            r = r.filter(bound(F.timestamp_micros(F.lit(batch * width_seconds * 1_000_000))))
    return r


def upsert_fact_by_arrival(
    spark: SparkSession,
    r: DataFrame,
    root: str,
    width_seconds: int = 3600,
    max_batches: int | None = None,
    compact_every: int = 10,
    final: bool = False,
) -> int:
    """Fold pending arrival batches into the minute-fact log at ``root``.

    Takes at most ``max_batches`` periods from the first one pending and returns how many
    it committed. The newest batch may still be filling, so it waits until a row of a
    later one has arrived; ``final`` folds it too, for a source that is complete.
    """
    log = os.path.join(root, "log")
    committed, run = _commits(spark, root, "batch_id")
    batch = arrival_batch(width_seconds)
    pending = _received(r, width_seconds, None if committed is None else committed + 1)
    first, newest = pending.agg(F.min(batch), F.max(batch)).first()
    if first is None:
        return 0
    stop = newest + 1 if final else newest
    if max_batches is not None:
        stop = min(stop, first + max_batches)
    if stop <= first:
        return 0
    timed = _received(r, width_seconds, first, stop).filter(F.col("timestamp").isNotNull()).withColumn("batch_id", batch)
    partial = timed.groupBy("batch_id", F.date_trunc("minute", event_time("timestamp")).alias("minute_start")).agg(
        *minute_partials(), F.max("received_at").alias("last_received_at")
    )
    if committed is not None and storage.exists(spark, log):
        current = _current_state(_committed_log(spark, root, run))
        touched = partial.select("minute_start").distinct()
        seed = current.join(touched, "minute_start", "left_semi").withColumn("_seed", F.lit(True))
        steps = partial.withColumn("_seed", F.lit(False)).unionByName(seed.select(partial.columns + ["_seed"]))
    else:
        steps = partial.withColumn("_seed", F.lit(False))
    w = Window.partitionBy("minute_start").orderBy("batch_id").rowsBetween(Window.unboundedPreceding, 0)
    merged = steps.select(
        "batch_id",
        "minute_start",
        "_seed",
        *[F.sum(c).over(w).alias(c) for c in _SUMS],
        *[F.max(c).over(w).alias(c) for c in _MAXES],
    ).filter(~F.col("_seed")).drop("_seed")
    target = os.path.join(log, f"run_id={run}")
    merged.write.mode("overwrite").parquet(target)
    _commit(spark, root, "batch_id", int(stop - 1), "bigint")
    if compact_every and run > 0 and run % compact_every == 0:
        # Later runs seed from this snapshot instead of rereading every run.
        sinks.compact(spark, log, _current_state(_committed_log(spark, root, run + 1)), run)
    return int(stop - first)


def _committed_log(spark: SparkSession, root: str, runs: int) -> DataFrame:
    """Log rows of the ``runs`` committed: the newest snapshot plus the runs after it."""
    log = os.path.join(root, "log")
    rows = spark.read.option("basePath", log).parquet(log).filter(F.col("run_id") < F.lit(runs))
    snap_run = sinks.latest_snapshot(spark, log)
    if snap_run is None or snap_run >= runs:
        return rows.drop("run_id")
    snap = spark.read.parquet(os.path.join(log, sinks.SNAPSHOTS, f"upto={snap_run}"))
    return rows.filter(F.col("run_id") > F.lit(snap_run)).drop("run_id").unionByName(snap)


def _current_state(log: DataFrame) -> DataFrame:
    w = Window.partitionBy("minute_start").orderBy(F.col("batch_id").desc())
    return log.withColumn("_rn", F.row_number().over(w)).filter("_rn = 1").drop("_rn")


def read_fact_log(spark: SparkSession, root: str, r: DataFrame | None = None, width_seconds: int = 3600) -> DataFrame:
    """The minute-fact table: the newest committed log row per minute.

    With the readings ``r``, those of batches not committed yet are added to what is shown,
    but not to the log.
    """
    committed, runs = _commits(spark, root, "batch_id")
    state = None if committed is None else _current_state(_committed_log(spark, root, runs)).drop("batch_id")
    if r is not None:
        pending = _received(r, width_seconds, None if committed is None else committed + 1).filter(F.col("timestamp").isNotNull())
        received = F.max("received_at").alias("last_received_at")
        partial = pending.groupBy(F.date_trunc("minute", event_time("timestamp")).alias("minute_start")).agg(*minute_partials(), received)
        both = partial if state is None else partial.unionByName(state)
        state = merged_partials(both, ["minute_start"], F.max("last_received_at").alias("last_received_at"))
    return fact_from_state(state)


# High-water mark loads ------------------------------------------------------

def load_since_high_water(
    spark: SparkSession,
    r: DataFrame,
    root: str,
    transform,
    until=None,
) -> int:
    """Append ``transform`` of the rows received after the last committed mark.

    Rows with ``received_at <= until`` (all rows when ``until`` is None) form
    the run. Returns the number of rows loaded.
    """
    hwm, run = _commits(spark, root, "high_water")
    rows = r
    if hwm is not None:
        rows = rows.filter(F.col("received_at") > F.timestamp_micros(F.lit(hwm)))
    if until is not None:
        rows = rows.filter(F.col("received_at") <= F.lit(until).cast("timestamp"))
    target = os.path.join(root, "data", f"run_id={run}")
    transform(rows).write.mode("overwrite").parquet(target)
    written = spark.read.parquet(target)
    stats = written.agg(F.count(F.lit(1)).alias("n"), F.max(F.unix_micros("received_at")).alias("m")).first()
    mark = stats["m"]
    if mark is None:
        # Nothing arrived in this run: keep the previous mark.
        mark = hwm
    if mark is not None:
        _commit(spark, root, "high_water", mark, "bigint")
    return int(stats["n"])


def read_loaded(spark: SparkSession, root: str, schema: T.StructType | None = None) -> DataFrame:
    """Rows of every committed run."""
    _, runs = _commits(spark, root, "high_water")
    data = os.path.join(root, "data")
    if not storage.exists(spark, data):
        return spark.createDataFrame([], schema) if schema is not None else None
    reader = spark.read.option("basePath", data)
    df = reader.parquet(data)
    return df.filter(F.col("run_id") < F.lit(runs)).drop("run_id")


# Backfill ------------------------------------------------------------------

def write_partitioned_fact(fact: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write minute facts partitioned by UTC date of the minute start."""
    fact.withColumn("fact_date", F.to_date("aggregated_timestamp")).write.mode(mode).partitionBy("fact_date").parquet(path)


def replace_fact_days(fact: DataFrame, path: str) -> None:
    """Overwrite only the date partitions present in ``fact``, leaving others."""
    (
        fact.withColumn("fact_date", F.to_date("aggregated_timestamp"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("fact_date")
        .parquet(path)
    )


# Watermark audit -----------------------------------------------------------

def late_rows_by_watermark(r: DataFrame, delay_seconds: int = 5, width: str = "1 minute", bucket_seconds: int = 10) -> DataFrame:
    """Mark rows that arrive after the watermark has closed their window.

    A row's watermark is the greatest reading time among rows received
    strictly before it, minus the delay. The running maximum over arrival
    order is split by arrival bucket: a prefix maximum over the small table
    of per-bucket maxima (one row per ``bucket_seconds`` of arrival), plus a
    running maximum inside each bucket, so no sort spans more than one
    bucket's rows.
    """
    timed = r.filter(F.col("timestamp").isNotNull()).select(
        "meter_id",
        "seq",
        "received_at",
        F.col("timestamp").alias("_ts"),
        F.unix_micros("received_at").alias("_arr"),
    )
    timed = timed.withColumn("_ab", F.floor(F.col("_arr") / F.lit(bucket_seconds * 1_000_000)).cast("bigint"))
    per_bucket = timed.groupBy("_ab").agg(F.max("_ts").alias("_bmax"))
    # One row per arrival bucket: a global window over it stays small.
    prefix = per_bucket.select(
        "_ab", F.max("_bmax").over(Window.orderBy("_ab").rowsBetween(Window.unboundedPreceding, -1)).alias("_before")
    )
    inner = Window.partitionBy("_ab").orderBy("_arr").rangeBetween(Window.unboundedPreceding, -1)
    within = timed.withColumn("_within", F.max("_ts").over(inner))
    joined = within.join(prefix, "_ab", "left")
    wm_s = F.greatest(F.col("_before"), F.col("_within")) - F.lit(delay_seconds)
    et = F.timestamp_seconds("_ts")
    window_end = F.window(et, width).end
    out = joined.select("meter_id", "seq", "received_at", et.alias("event_time"), F.timestamp_seconds(wm_s).alias("watermark"), window_end.alias("_end"))
    late = F.coalesce(F.col("watermark").isNotNull() & (F.col("_end") <= F.col("watermark")), F.lit(False))
    return out.withColumn("is_late", late).drop("_end")
