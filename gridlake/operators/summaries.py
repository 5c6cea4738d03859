"""Per-meter, per-zone and per-day summaries, registry checks and sketches.

Readings join the registry on ``meter_id`` with no join hint: Spark
broadcasts the registry only while its measured size stays under
``spark.sql.autoBroadcastJoinThreshold`` and otherwise sort-merge joins,
with adaptive execution splitting the skewed partition of a meter that sends
a large share of the readings. Zone rollups pre-aggregate per meter and
period first, so the join sees one row per meter-period, not per reading.
Aggregates are partial before the shuffle.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridlake.functions.rules import (
    INVALID_CURRENT,
    INVALID_POWER,
    INVALID_VOLTAGE,
    event_time,
    is_valid,
    quality_flag,
    time_id,
    zone_code,
)


def registry_zones(meters: DataFrame) -> DataFrame:
    """``meter_id`` and canonical zone code for meters with a zone."""
    return meters.select("meter_id", zone_code("grid_zone").alias("grid_zone")).filter(F.col("grid_zone").isNotNull())


def with_zone(r: DataFrame, meters: DataFrame) -> DataFrame:
    """Readings of registered meters with a zone, tagged with that zone."""
    return r.join(registry_zones(meters), "meter_id", "inner")


def _meter_period_partials(r: DataFrame, period: Column) -> DataFrame:
    """Mergeable fact state per (meter, period), computed before any join.

    Readings collapse to one row per meter and period, so the registry join
    and the zone aggregate see meter-periods, not readings.
    """
    return r.groupBy("meter_id", period.alias("_p")).agg(
        F.sum("power_kw").alias("_ps"),
        F.count("power_kw").alias("_pn"),
        F.max("fault_num").alias("_fmax"),
        F.sum("solar_kw").alias("_ss"),
        F.count("solar_kw").alias("_sn"),
        F.sum("temperature_c").alias("_ts"),
        F.count("temperature_c").alias("_tn"),
        F.count(F.lit(1)).alias("_n"),
    )


def _zone_facts(partials: DataFrame) -> DataFrame:
    agg = partials.groupBy("grid_zone", "_p").agg(
        F.sum("_ps").alias("_ps"),
        F.sum("_pn").alias("_pn"),
        F.max("_fmax").alias("max_fault_num"),
        F.sum("_ss").alias("_ss"),
        F.sum("_sn").alias("_sn"),
        F.sum("_ts").alias("_ts"),
        F.sum("_tn").alias("_tn"),
        F.sum("_n").alias("event_count"),
    )
    return agg.select(
        "grid_zone",
        "_p",
        F.when(F.col("_pn") > 0, F.col("_ps") / F.col("_pn")).alias("avg_power_kw"),
        "max_fault_num",
        F.when(F.col("_sn") > 0, F.col("_ss")).alias("total_solar_generated"),
        F.when(F.col("_tn") > 0, F.col("_ts") / F.col("_tn")).alias("avg_temperature_c"),
        F.col("event_count").cast("bigint").alias("event_count"),
    )


def zone_minute_facts(r: DataFrame, meters: DataFrame) -> DataFrame:
    """Per zone and minute start (``minute_start``): the fact measures.

    Readings are pre-aggregated per meter and minute before the registry join.
    """
    timed = r.filter(F.col("timestamp").isNotNull())
    partials = _meter_period_partials(timed, F.date_trunc("minute", event_time("timestamp")))
    zoned = partials.join(registry_zones(meters), "meter_id", "inner")
    return _zone_facts(zoned).withColumnRenamed("_p", "minute_start")


def zone_minute_metrics(r: DataFrame, meters: DataFrame) -> DataFrame:
    """Per zone and minute: the fact measures over all readings of the zone."""
    f = zone_minute_facts(r, meters)
    return f.select(
        "grid_zone",
        time_id("minute_start").alias("time_id"),
        "avg_power_kw",
        "max_fault_num",
        "total_solar_generated",
        "avg_temperature_c",
        "event_count",
    )


def orphan_readings(r: DataFrame, meters: DataFrame) -> DataFrame:
    """Readings from meters missing in the registry (a left anti join)."""
    return r.join(meters.select("meter_id"), "meter_id", "left_anti")


def orphan_summary(orphans: DataFrame) -> DataFrame:
    """Per unregistered meter: readings and the span of their reading times."""
    t = event_time("timestamp")
    return orphans.groupBy("meter_id").agg(
        F.count(F.lit(1)).alias("readings"),
        F.min(t).alias("first_event_time"),
        F.max(t).alias("last_event_time"),
    )


def silent_meters(r: DataFrame, meters: DataFrame, start: str, end: str) -> DataFrame:
    """Registered meters with no reading in ``[start, end)``, and when last heard."""
    t = event_time("timestamp")
    per_meter = r.groupBy("meter_id").agg(
        F.max(t).alias("last_event_time"),
        F.count_if((t >= F.lit(start).cast("timestamp")) & (t < F.lit(end).cast("timestamp"))).alias("_recent"),
    )
    joined = meters.select("meter_id").join(per_meter, "meter_id", "left")
    return joined.filter(F.coalesce(F.col("_recent"), F.lit(0)) == 0).select("meter_id", "last_event_time")


def meter_daily_summary(r: DataFrame) -> DataFrame:
    """Per meter and UTC day: readings, valid readings, demand, worst code, solar."""
    t = event_time("timestamp")
    v = is_valid()
    return (
        r.filter(F.col("timestamp").isNotNull())
        .groupBy("meter_id", F.to_date(t).alias("day"))
        .agg(
            F.count(F.lit(1)).alias("readings"),
            F.count_if(v).alias("valid_readings"),
            F.avg(F.when(v, F.col("power_kw"))).alias("avg_power_kw"),
            F.max(F.when(v, F.col("power_kw"))).alias("max_power_kw"),
            F.max("fault_num").alias("max_fault_num"),
            F.sum(F.when(v, F.col("solar_kw"))).alias("total_solar_kw"),
        )
    )


def meter_quality_daily(r: DataFrame) -> DataFrame:
    """Per meter and UTC day: readings and rejections by first failed rule."""
    t = event_time("timestamp")
    flag = quality_flag()
    agg = (
        r.filter(F.col("timestamp").isNotNull())
        .withColumn("_flag", flag)
        .groupBy("meter_id", F.to_date(t).alias("day"))
        .agg(
            F.count(F.lit(1)).alias("total"),
            F.count_if(F.col("_flag") == INVALID_POWER).alias("invalid_power"),
            F.count_if(F.col("_flag") == INVALID_VOLTAGE).alias("invalid_voltage"),
            F.count_if(F.col("_flag") == INVALID_CURRENT).alias("invalid_current"),
        )
    )
    rejected = F.col("invalid_power") + F.col("invalid_voltage") + F.col("invalid_current")
    return agg.withColumn("reject_pct", F.lit(100.0) * rejected / F.col("total"))


def zone_daily_energy_balance(valid: DataFrame, meters: DataFrame) -> DataFrame:
    """Per zone and UTC day: summed grid import and export samples, and net import.

    Valid readings are summed per meter and day before the registry join.
    """
    t = event_time("timestamp")
    per_meter = (
        valid.filter(F.col("timestamp").isNotNull())
        .groupBy("meter_id", F.to_date(t).alias("day"))
        .agg(F.sum("grid_in_kw").alias("_in"), F.sum("grid_out_kw").alias("_out"))
    )
    agg = (
        per_meter.join(registry_zones(meters), "meter_id", "inner")
        .groupBy("grid_zone", "day")
        .agg(F.sum("_in").alias("total_import_kw"), F.sum("_out").alias("total_export_kw"))
    )
    return agg.withColumn("net_import_kw", F.col("total_import_kw") - F.col("total_export_kw"))


def solar_yield_daily(valid: DataFrame, meters: DataFrame, default_capacity: float = 300.0) -> DataFrame:
    """Per meter and day: mean measured/clear-sky ratio at registered capacity."""
    t = event_time("timestamp")
    h = F.hour(t)
    cap = F.coalesce(F.col("solar_capacity_kw"), F.lit(default_capacity))
    clear = cap * F.cos((h - F.lit(12)) * F.lit(math.pi) / F.lit(12.0))
    rows = (
        valid.filter(F.col("timestamp").isNotNull() & F.col("solar_kw").isNotNull() & h.between(7, 17))
        .join(meters.select("meter_id", "solar_capacity_kw"), "meter_id", "inner")
        .withColumn("_ratio", F.when(clear != F.lit(0.0), F.try_divide(F.col("solar_kw"), clear)))
    )
    return rows.groupBy("meter_id", F.to_date(t).alias("day")).agg(
        F.count(F.lit(1)).alias("samples"), F.avg("_ratio").alias("mean_yield_ratio")
    )


def top_fault_meters(valid: DataFrame, n: int = 10, min_code: int = 2) -> DataFrame:
    """The ``n`` meters with most valid readings at or above a fault code."""
    counts = (
        valid.filter(F.col("fault_num") >= F.lit(min_code))
        .groupBy("meter_id")
        .agg(F.count(F.lit(1)).alias("fault_readings"))
    )
    top = counts.orderBy(F.col("fault_readings").desc(), F.col("meter_id").asc()).limit(n)
    w = Window.orderBy(F.col("fault_readings").desc(), F.col("meter_id").asc())
    # The window runs over at most n rows left by the top-k.
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "meter_id", "fault_readings")


def approx_active_meters(valid: DataFrame, meters: DataFrame, width: str = "1 hour") -> DataFrame:
    """Per zone and window: how many meters sent readings.

    Readings first collapse to distinct (meter, window) pairs, so the registry
    join sees one row per meter and hour, and counting the pairs is exact.
    """
    t = event_time("timestamp")
    pairs = valid.filter(F.col("timestamp").isNotNull()).select("meter_id", F.window(t, width).start.alias("window_start")).distinct()
    return pairs.join(registry_zones(meters), "meter_id", "inner").groupBy("grid_zone", "window_start").agg(F.count("meter_id").alias("active_meters"))


def approx_power_percentiles(valid_zoned: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per zone and UTC day: approximate 50th, 95th and 99th demand percentiles."""
    t = event_time("timestamp")
    q = F.percentile_approx("power_kw", [0.5, 0.95, 0.99], accuracy)
    agg = (
        valid_zoned.filter(F.col("timestamp").isNotNull())
        .groupBy("grid_zone", F.to_date(t).alias("day"))
        .agg(q.alias("_q"))
    )
    return agg.select("grid_zone", "day", *[F.col("_q")[i].alias(n) for i, n in enumerate(["p50_kw", "p95_kw", "p99_kw"])])


def arrival_lag_percentiles(r: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per landing day: approximate 50th, 95th and 99th arrival lag in seconds."""
    lag_s = (F.unix_micros("received_at") - F.col("timestamp") * F.lit(1_000_000)) / F.lit(1e6)
    q = F.percentile_approx(lag_s, [0.5, 0.95, 0.99], accuracy)
    agg = r.filter(F.col("timestamp").isNotNull()).groupBy(F.to_date("received_at").alias("day")).agg(q.alias("_q"))
    return agg.select("day", *[F.col("_q")[i].alias(n) for i, n in enumerate(["p50_s", "p95_s", "p99_s"])])


def latest_valid_per_meter(valid: DataFrame, columns: list[str]) -> DataFrame:
    """Each meter's valid reading with the greatest (timestamp, seq); earliest arrival on ties.

    A ``max`` over a struct is a partial aggregate, so a meter with a large
    share of the readings is reduced map-side.
    """
    rest = [c for c in columns if c not in ("meter_id",)]
    ordered = F.struct(
        F.col("timestamp").alias("_ts"),
        F.col("seq").alias("_seq"),
        (-F.unix_micros("received_at")).alias("_arr"),
        *[F.col(c) for c in rest],
    )
    best = valid.filter(F.col("timestamp").isNotNull()).groupBy("meter_id").agg(F.max(ordered).alias("_b"))
    return best.select("meter_id", *[F.col(f"_b.{c}").alias(c) for c in rest])


def dedup_readings(r: DataFrame) -> DataFrame:
    """One reading per (meter, reading second): smallest ``seq``, then earliest arrival.

    The key includes the second, so the shuffle spreads a busy meter over
    many tasks.
    """
    w = Window.partitionBy("meter_id", "timestamp").orderBy("seq", "received_at")
    timed = r.filter(F.col("timestamp").isNotNull())
    return timed.withColumn("_rn", F.row_number().over(w)).filter("_rn = 1").drop("_rn")


def monthly_bill(valid: DataFrame) -> DataFrame:
    """Per meter and UTC month: imported energy and its cost at the tariff in force.

    A half hour imports half its mean ``grid_in_kw``; half hours without a reading add
    nothing. Of several readings for one second only one counts (smallest ``seq``, then
    the greatest import and price), so re-sent readings change no bill.
    """
    usable = valid.dropna(subset=["timestamp", "grid_in_kw", "electricity_price_gbp_per_kwh"])
    first = F.min(F.struct("seq", (-F.col("grid_in_kw")).alias("i"), (-F.col("electricity_price_gbp_per_kwh")).alias("p")))
    counted = usable.groupBy("meter_id", "timestamp").agg(first.alias("_f")).select(
        "meter_id", F.floor(F.col("timestamp") / 1800).alias("_half"), (-F.col("_f.i")).alias("_kw"), (-F.col("_f.p")).alias("_price")
    )
    halves = counted.groupBy("meter_id", "_half").agg(
        (F.avg("_kw") * 0.5).alias("_kwh"), (F.avg(F.col("_kw") * F.col("_price")) * 0.5).alias("_cost")
    )
    month = F.trunc(F.to_date(F.timestamp_seconds(F.col("_half") * 1800)), "month").alias("month")
    return halves.groupBy("meter_id", month).agg(
        F.count("*").alias("half_hours"), F.sum("_kwh").alias("import_kwh"), F.sum("_cost").alias("cost_gbp")
    )


def zone_daily_peak(valid: DataFrame, meters: DataFrame) -> DataFrame:
    """Per zone and UTC day: the quarter hour of greatest load, that load, the mean load and their ratio.

    A zone's load is the sum of its meters' mean demand, so a meter that reports more often
    weighs no more. Of equally loaded quarter hours the first one counts.
    """
    quarter = F.timestamp_seconds(F.floor(F.col("timestamp") / F.lit(900)) * F.lit(900)).alias("quarter")
    per_meter = valid.filter(F.col("timestamp").isNotNull()).groupBy("meter_id", quarter).agg(F.avg("power_kw").alias("kw"))
    load = per_meter.join(registry_zones(meters), "meter_id").groupBy("grid_zone", "quarter").agg(F.round(F.sum("kw"), 6).alias("load_kw"))
    peak = F.max_by("quarter", F.struct("load_kw", -F.unix_seconds("quarter")))
    days = load.groupBy("grid_zone", F.to_date("quarter").alias("day")).agg(
        peak.alias("peak_start"), F.max("load_kw").alias("peak_kw"), F.avg("load_kw").alias("mean_kw")
    )
    return days.withColumn("load_factor", F.try_divide("mean_kw", "peak_kw"))


def solar_self_use_daily(valid: DataFrame) -> DataFrame:
    """Per meter and UTC day with sun: the share of its solar output that its own demand takes up at once."""
    sunny = valid.filter(F.col("timestamp").isNotNull() & (F.col("solar_kw") > 0))
    used = F.sum(F.least("solar_kw", "power_kw")) / F.sum("solar_kw")
    return sunny.groupBy("meter_id", F.to_date(event_time("timestamp")).alias("day")).agg(
        F.count(F.lit(1)).alias("samples"), used.alias("self_use_share")
    )
