"""Structured Streaming jobs from the reading topic to the medallion tables.

One declared schema decodes the topic (:func:`decoded`); the transforms are
the batch operators. Each sink has its own checkpoint:

* bronze and silver are append-only file sinks, exactly-once through the
  checkpoint and the sink's commit log;
* the gold fact is an updating aggregate (no watermark: a late reading still
  updates its minute, and state holds one row per minute) written by
  ``foreachBatch`` into idempotent batch folders of a keyed table;
* the time and price dimensions deduplicate their keys in state and insert
  each key once;
* :func:`bounded_fact` is the variant with a 5-second watermark, whose state
  is dropped once a minute closes (late readings are then ignored);
* :func:`price_history_sink` upserts each meter's last price per minute and
  rebuilds the versions of the meters a micro-batch touched;
* :func:`track_series` carries per-meter state across micro-batches with
  ``applyInPandasWithState``.
"""

from __future__ import annotations

import math
import os
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from gridlake.functions.decode import decode_readings
from gridlake.functions.measures import price_target_expr
from gridlake.functions.rules import fault_label, is_valid
from gridlake.operators import gold, history, layers
from gridlake.operators.sequential import PRICE, SOLAR, SmoothSpec, fault_code_expr, spike_expr
from gridlake.sources import sinks
from gridlake.sources.topic import read_topic_stream

# Message id from its topic position: partition in the high bits, offset below.
_OFFSET_BITS = 40


def message_id():
    return F.shiftleft(F.col("kafka_partition").cast("bigint"), _OFFSET_BITS) + F.col("kafka_offset")


def topic_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None, format: str = "parquet", **options) -> DataFrame:
    """The topic as a stream: a Kafka subscription, a folder, or one landed file."""
    if format == "parquet" and source.endswith(".parquet") and os.path.isfile(source):
        folder, name = os.path.split(source)
        return read_topic_stream(spark, folder, "parquet", max_files_per_trigger=max_files_per_trigger, pathGlobFilter=name, **options)
    return read_topic_stream(spark, source, format, max_files_per_trigger=max_files_per_trigger, **options)


def decoded(topic: DataFrame) -> DataFrame:
    """Decoded readings with their topic position; non-objects are skipped."""
    return decode_readings(topic)


def bronze_rows(d: DataFrame) -> DataFrame:
    """Bronze records with a message id from the topic position."""
    return layers.bronze_envelope(d.withColumn("id", message_id()), extra=["id"])


def silver_rows(d: DataFrame) -> DataFrame:
    """Silver rows with a message id from the topic position."""
    return layers.silver_readings(d.withColumn("id", message_id()), extra=["id"])


def fact_rows(d: DataFrame) -> DataFrame:
    return gold.fact_grid_metrics(d)


def dim_time_rows(d: DataFrame) -> DataFrame:
    minutes = d.select(F.date_trunc("minute", "event_time").alias("minute_start")).filter(F.col("minute_start").isNotNull())
    return minutes.dropDuplicates(["minute_start"]).select(*gold.calendar("minute_start"))


def dim_price_rows(d: DataFrame) -> DataFrame:
    prices = d.filter(F.col("electricity_price_gbp_per_kwh").isNotNull() & F.col("event_time").isNotNull()).select(
        F.col("electricity_price_gbp_per_kwh").alias("price_value"),
        F.date_trunc("minute", "event_time").alias("effective_date"),
    )
    return gold.with_price_keys(prices.dropDuplicates(["price_value", "effective_date"]))


def with_watermark(d: DataFrame, delay: str = "5 seconds", time_col: str = "event_time") -> DataFrame:
    """Declare how far reading times may run behind the newest one seen."""
    return d.withWatermark(time_col, delay)


def bounded_fact(d: DataFrame, delay: str = "5 seconds", width: str = "1 minute") -> DataFrame:
    """Minute facts with a watermark: a minute is final once the watermark passes it."""
    return gold.fact_grid_metrics(with_watermark(d, delay), width)


def gold_stream(d: DataFrame, late: str = "merge", delay: str = "5 seconds") -> tuple[DataFrame, str]:
    """The streaming minute fact and the output mode its late-data policy needs.

    ``merge`` keeps every minute open, so a late reading, however late,
    updates its minute (update mode, one state row per minute). ``drop``
    closes a minute once the watermark passes its end and ignores later
    readings of it (append mode, bounded state).
    """
    if late == "merge":
        return fact_rows(d), "update"
    if late == "drop":
        return bounded_fact(d, delay), "append"
    raise ValueError("late must be 'merge' or 'drop'")


LAYER_KEYS = {"dim_time": ["time_id"], "dim_price": ["price_value", "effective_date"], "fact_grid_metrics": ["time_id"]}


def _trigger(available_now: bool, interval: str) -> dict:
    return {"availableNow": True} if available_now else {"processingTime": interval}


def run_medallion(
    spark: SparkSession,
    source: str,
    target: str,
    checkpoints: str,
    available_now: bool = True,
    interval: str = "10 seconds",
    max_files_per_trigger: int | None = None,
    layers_to_run: tuple[str, ...] = ("bronze_raw_data", "silver_validated_data", "dim_time", "dim_price", "fact_grid_metrics"),
    compact_every: int = 20,
) -> dict:
    """Start the five sinks on the topic, each with its own checkpoint.

    Returns the started queries by table name; with ``available_now`` they
    stop once the topic as it stands is processed.
    """
    trig = _trigger(available_now, interval)
    queries = {}
    for name in layers_to_run:
        d = decoded(topic_stream(spark, source, max_files_per_trigger))
        path, ckpt = os.path.join(target, name), os.path.join(checkpoints, name)
        if name == "bronze_raw_data":
            queries[name] = sinks.append_stream(bronze_rows(d), path, ckpt, trig, name)
        elif name == "silver_validated_data":
            queries[name] = sinks.append_stream(silver_rows(d), path, ckpt, trig, name)
        elif name == "dim_time":
            queries[name] = sinks.upsert_stream(dim_time_rows(d), path, ckpt, trig, "append", LAYER_KEYS[name], compact_every)
        elif name == "dim_price":
            queries[name] = sinks.upsert_stream(dim_price_rows(d), path, ckpt, trig, "append", LAYER_KEYS[name], compact_every)
        elif name == "fact_grid_metrics":
            queries[name] = sinks.upsert_stream(fact_rows(d), path, ckpt, trig, "update", LAYER_KEYS[name], compact_every)
        else:
            raise ValueError(f"unknown layer {name}")
    return queries


def read_medallion_table(spark: SparkSession, target: str, name: str) -> DataFrame | None:
    """Current rows of a medallion table written by :func:`run_medallion`."""
    path = os.path.join(target, name)
    if name in LAYER_KEYS:
        return sinks.read_keyed(spark, path, LAYER_KEYS[name])
    return spark.read.parquet(path)


def wait_all(queries: dict) -> None:
    for q in queries.values():
        q.awaitTermination()


# Price history on the stream -----------------------------------------------

_WHOLE = "1900-01-01 00:00:00"


def price_history_sink(spark: SparkSession, target: str, compact_every: int = 20):
    """``foreachBatch`` function keeping per-meter price versions correct.

    Each micro-batch max-merges its candidates for the last price of every
    (meter, minute) into the minute table, which is partitioned by day. A
    late price can only change the versions from the one before the version
    holding the meter's earliest changed minute, so only that tail is
    rebuilt and written with its start as ``replace_from``. Readers drop a
    meter's older versions at or after the newest ``replace_from``.
    """
    minutes_root = os.path.join(target, "minute_prices")
    versions_root = os.path.join(target, "versions")

    def handle(batch: DataFrame, batch_id: int) -> None:
        priced = batch.filter(
            F.col("timestamp").isNotNull() & F.col("meter_id").isNotNull() & F.col("electricity_price_gbp_per_kwh").isNotNull()
        )
        cand = priced.groupBy("meter_id", F.date_trunc("minute", "event_time").alias("minute")).agg(
            F.max(F.struct("timestamp", "seq", "electricity_price_gbp_per_kwh")).alias("last")
        )
        sinks.write_batch(cand.withColumn("day", F.to_date("minute")), minutes_root, batch_id, ["day"])
        touched = (
            sinks.read_batches(spark, minutes_root)
            .filter(F.col(sinks.BATCH_COL) == F.lit(batch_id))
            .groupBy("meter_id")
            .agg(F.min("minute").alias("m0"))
        )
        current = read_price_history(spark, target)
        if current is None:
            starts = touched.select("meter_id", F.lit(_WHOLE).cast("timestamp").alias("replace_from"))
        else:
            cv = current.join(touched, "meter_id")
            s_tab = cv.filter(F.col("effective_date") <= F.col("m0")).groupBy("meter_id").agg(F.max("effective_date").alias("s"))
            p_tab = cv.join(s_tab, "meter_id").filter(F.col("effective_date") < F.col("s")).groupBy("meter_id").agg(
                F.max("effective_date").alias("p")
            )
            starts = touched.join(s_tab, "meter_id", "left").join(p_tab, "meter_id", "left").select(
                "meter_id", F.coalesce("p", "s", F.lit(_WHOLE).cast("timestamp")).alias("replace_from")
            )
        first_day = starts.agg(F.min(F.to_date("replace_from"))).first()[0]
        minutes = sinks.read_batches(spark, minutes_root)
        if first_day is not None:
            minutes = minutes.filter(F.col("day") >= F.lit(first_day))
        merged = (
            minutes.join(starts, "meter_id")
            .filter(F.col("minute") >= F.col("replace_from"))
            .groupBy("meter_id", "minute", "replace_from")
            .agg(F.max("last").alias("last"))
            .select("meter_id", "minute", "replace_from", F.col("last.electricity_price_gbp_per_kwh").alias("price_value"))
        )
        tail = history.versions(merged, ["meter_id"], "minute", "price_value").join(starts, "meter_id")
        sinks.write_batch(tail, versions_root, batch_id)
        if compact_every and batch_id > 0 and batch_id % compact_every == 0:
            state = sinks.read_batches(spark, minutes_root, below=batch_id).groupBy("meter_id", "minute", "day").agg(F.max("last").alias("last"))
            sinks.compact(spark, minutes_root, state, batch_id, ["day"])
            alive = read_price_history(spark, target, below=batch_id).withColumn("replace_from", F.lit(_WHOLE).cast("timestamp"))
            sinks.compact(spark, versions_root, alive, batch_id)

    return handle


def read_price_history(spark: SparkSession, target: str, below: int | None = None) -> DataFrame | None:
    """Alive price versions: each meter's versions not replaced by a later batch."""
    rows = sinks.read_batches(spark, os.path.join(target, "versions"), below=below)
    if rows is None:
        return None
    marks = rows.select("meter_id", sinks.BATCH_COL, "replace_from").distinct()
    later = Window.partitionBy("meter_id").orderBy(F.col(sinks.BATCH_COL).desc()).rowsBetween(Window.unboundedPreceding, -1)
    cuts = marks.withColumn("_cut", F.min("replace_from").over(later)).drop("replace_from")
    alive = rows.join(cuts, ["meter_id", sinks.BATCH_COL]).filter(F.col("_cut").isNull() | (F.col("effective_date") < F.col("_cut")))
    return alive.select("meter_id", "price_value", "effective_date", "expiry_date", "is_current")


# Per-meter state across micro-batches --------------------------------------

_TRACKED = (
    "meter_id long, seq long, timestamp long, late boolean, valid boolean, power_kw double, current_a double, voltage_v double, "
    "prev_power_kw double, smoothed_solar_kw double, dynamic_price double"
)
TRACK_STATE = T.StructType(
    [
        T.StructField("last_ts", T.LongType()),
        T.StructField("last_seq", T.LongType()),
        T.StructField("prev_power", T.DoubleType()),
        T.StructField("solar", T.DoubleType()),
        T.StructField("price", T.DoubleType()),
    ]
)


def _smoothed(values: pd.Series, y: float, spec: SmoothSpec) -> tuple[list[float], float]:
    """Smoothed values from ``y`` on; each feeds the next, rounded and held to its limits. Missing ones repeat the last."""
    found, scale = [], 10.0**spec.digits
    for x in values:
        if not math.isnan(x):
            v = spec.decay * y + spec.alpha * x
            v = v if spec.hi is None else min(spec.hi, v)
            v = v if spec.lo is None else max(spec.lo, v)
            y = math.floor(v * scale + 0.5) / scale
        found.append(y)
    return found, y


def _track(key, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Adds what depends on earlier batches: the previous valid power, smoothed values, and whether a row comes too late."""
    last_ts, last_seq, prev, solar, price = state.get if state.exists else (None, None, None, SOLAR.seed, PRICE.seed)
    rows = pd.concat(list(batches), ignore_index=True).sort_values(["timestamp", "seq"], kind="stable", ignore_index=True)
    rows["late"] = False
    if last_ts is not None:
        rows["late"] = (rows["timestamp"] < last_ts) | ((rows["timestamp"] == last_ts) & (rows["seq"] < last_seq))
    fresh = rows[~rows["late"]]
    power = fresh["power_kw"].where(fresh["valid"]).ffill()
    if prev is not None:
        power = power.fillna(prev)
    rows["prev_power_kw"] = power.shift(fill_value=math.nan if prev is None else prev)
    if len(fresh):
        smoothed_solar, solar = _smoothed(fresh["solar_kw"].astype(float), solar, SOLAR)
        smoothed_price, price = _smoothed(fresh["target"].astype(float), price, PRICE)
        rows.loc[fresh.index, "smoothed_solar_kw"] = smoothed_solar
        rows.loc[fresh.index, "dynamic_price"] = smoothed_price
        last_ts, last_seq = int(fresh["timestamp"].iloc[-1]), int(fresh["seq"].iloc[-1])
        prev = None if math.isnan(power.iloc[-1]) else float(power.iloc[-1])
    else:
        rows["smoothed_solar_kw"] = rows["dynamic_price"] = math.nan
    state.update((last_ts, last_seq, prev, solar, price))
    yield rows[[c.split()[0] for c in _TRACKED.split(", ")]]


def track_series(d: DataFrame) -> DataFrame:
    """Streaming spikes, rule fault codes and smoothed values per meter.

    Every message with meter, seq and timestamp gives one row. Repeats count as
    readings, as in the batch operators, which the output equals when messages arrive
    in order. A row older than its meter's state (by timestamp and seq) is marked
    ``late``; its spike, fault code and smoothed values are null.
    """
    rows = d.dropna(subset=["timestamp", "meter_id", "seq"]).select(
        "meter_id", "seq", "timestamp", is_valid().alias("valid"), "power_kw", "current_a", "voltage_v", "solar_kw", price_target_expr().alias("target")
    )
    tracked = rows.groupBy("meter_id").applyInPandasWithState(_track, _TRACKED, TRACK_STATE, "append", GroupStateTimeout.NoTimeout)
    # Missing numbers come back from pandas as NaN.
    known = tracked.withColumns({c: F.nanvl(c, F.lit(None)) for c in ("prev_power_kw", "smoothed_solar_kw", "dynamic_price")})
    judged = F.col("valid") & ~F.col("late")
    code = F.when(judged, fault_code_expr())
    return known.select(
        "meter_id", "seq", "timestamp", "late", "valid",
        F.when(judged, spike_expr()).alias("spike_pct"), code.alias("fault_num"), fault_label(code).alias("fault_indicator"),
        "smoothed_solar_kw", "dynamic_price",
    )
