"""Jobs over the landed readings: each takes a session and the folder of tables.

Every job reads whole tables and returns a DataFrame; nothing is collected
to the driver. Jobs that must write tables (gold, quarantine) do so under the
session's checkpoint folder and return a DataFrame over what they wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridlake.functions import measures
from gridlake.functions.rules import is_valid
from gridlake.operators import expectations, gold, kpis, layers, summaries
from gridlake.sources.tables import read_meters, read_readings

_ID = ["meter_id", "seq", "timestamp", "received_at"]


# Gold facts and dimensions -------------------------------------------------

def fact_fixed_keys(spark: SparkSession, root: str) -> DataFrame:
    """The documented fact variant with constant keys and no temperature."""
    return gold.fact_fixed_keys(read_readings(spark, root))


def fact_grid_metrics_by_meter_hour(spark: SparkSession, root: str) -> DataFrame:
    """The fact keyed by meter with one-hour windows."""
    f = gold.window_facts(read_readings(spark, root), "1 hour", ["meter_id"])
    return f.select(
        "meter_id", "window_start", "avg_power_kw", "max_fault_num", "total_solar_generated", "avg_temperature_c", "event_count"
    )


def dim_time(spark: SparkSession, root: str) -> DataFrame:
    """One calendar row per minute holding a reading."""
    return gold.dim_time(read_readings(spark, root))


def dim_price_observed(spark: SparkSession, root: str) -> DataFrame:
    """Every distinct (minute, price) seen, open and current."""
    return gold.dim_price_observed(read_readings(spark, root))


def surrogate_keys(spark: SparkSession, root: str) -> DataFrame:
    """Observed price versions keyed by a hash of their natural key."""
    return gold.with_price_keys(gold.observed_prices(read_readings(spark, root)))


def tumbling_windows(spark: SparkSession, root: str) -> DataFrame:
    """Each reading with its aligned one-minute window."""
    r = gold.tumble(read_readings(spark, root))
    return r.select("meter_id", "seq", "received_at", "window_start", "window_end")


def with_event_time(spark: SparkSession, root: str) -> DataFrame:
    """Each reading with its reading time as a timestamp."""
    return layers.with_event_time(read_readings(spark, root)).select(*_ID, "event_time")


def fact_with_time(spark: SparkSession, root: str) -> DataFrame:
    """Minute facts joined to the time dimension built from them."""
    fact = gold.fact_grid_metrics(read_readings(spark, root))
    return gold.fact_with_time(fact, gold.dim_time_from_facts(fact))


def latest_facts(spark: SparkSession, root: str) -> DataFrame:
    """The five newest minute facts."""
    return kpis.latest_facts(gold.fact_grid_metrics(read_readings(spark, root)), 5)


def dashboard_time_range(spark: SparkSession, root: str, start: str = "2025-03-10 00:00:00", end: str = "2025-03-17 00:00:00") -> DataFrame:
    """Minute facts whose minute starts in ``[start, end)``.

    The bound on the minute start becomes a bound on the reading time before
    the aggregate, so the scan skips row groups outside the week.
    """
    r = read_readings(spark, root)
    lo = F.unix_timestamp(F.lit(start).cast("timestamp"))
    hi = F.unix_timestamp(F.lit(end).cast("timestamp"))
    r = r.filter((F.col("timestamp") >= lo) & (F.col("timestamp") < hi))
    return gold.time_range(gold.fact_grid_metrics(r), "aggregated_timestamp", start, end)


# Bronze and silver ---------------------------------------------------------

def bronze_envelope(spark: SparkSession, root: str) -> DataFrame:
    """The bronze record of every reading."""
    return layers.bronze_envelope(read_readings(spark, root))


def valid_readings(spark: SparkSession, root: str) -> DataFrame:
    """Readings within the accepted ranges."""
    return layers.valid_readings(read_readings(spark, root))


def quality_flags(spark: SparkSession, root: str) -> DataFrame:
    """Every reading with its first failed rule and score."""
    f = layers.quality_flags(read_readings(spark, root))
    return f.select("meter_id", "seq", "received_at", "power_kw", "voltage_v", "current_a", "data_quality_flag", "quality_score")


def silver_readings(spark: SparkSession, root: str) -> DataFrame:
    """The silver rows of one batch run."""
    return layers.silver_readings(read_readings(spark, root))


def drop_null_violations(spark: SparkSession, root: str) -> DataFrame:
    """Readings that have a reading time."""
    return layers.drop_null_violations(read_readings(spark, root), ["timestamp"])


def layer_counts(spark: SparkSession, root: str) -> DataFrame:
    """Rows of the bronze and silver layers built from the readings."""
    r = read_readings(spark, root)
    counts = r.agg(F.count(F.lit(1)).alias("bronze"), F.count_if(is_valid()).alias("silver"))
    return counts.select(
        F.explode(
            F.array(
                F.struct(F.lit("bronze_raw_data").alias("layer"), F.col("bronze").alias("row_count")),
                F.struct(F.lit("silver_validated_data").alias("layer"), F.col("silver").alias("row_count")),
            )
        ).alias("_l")
    ).select("_l.*")


# Measures ------------------------------------------------------------------

def power_triangle(spark: SparkSession, root: str) -> DataFrame:
    """Apparent, real and reactive power of every reading."""
    return measures.power_triangle(read_readings(spark, root)).select(*_ID, "apparent_kva", "real_kw", "reactive_kvar")


def grid_flow(spark: SparkSession, root: str) -> DataFrame:
    """Import from and export to the grid of every reading."""
    return measures.grid_flow(read_readings(spark, root)).select(*_ID, "import_kw", "export_kw")


def voltage_fluctuation(spark: SparkSession, root: str) -> DataFrame:
    """Signed voltage deviation from 230 V of every reading."""
    return measures.voltage_fluctuation(read_readings(spark, root)).select(*_ID, "fluct_pct")


def solar_yield(spark: SparkSession, root: str) -> DataFrame:
    """Solar output against clear-sky output at 300 kW, per reading."""
    return measures.solar_yield(read_readings(spark, root)).select(*_ID, "clear_sky_kw", "yield_ratio")


# KPIs ----------------------------------------------------------------------

def kpi_avg_power(spark: SparkSession, root: str) -> DataFrame:
    """Unweighted mean of the minute mean demand."""
    return kpis.kpi_avg_power(gold.fact_grid_metrics(read_readings(spark, root)))


def kpi_power_trend_daily(spark: SparkSession, root: str) -> DataFrame:
    """Per UTC day: the unweighted mean of the minute mean demand."""
    return kpis.kpi_power_trend_daily(gold.fact_grid_metrics(read_readings(spark, root)))


def kpi_total_solar(spark: SparkSession, root: str) -> DataFrame:
    """Sum of minute solar totals."""
    return kpis.kpi_total_solar(gold.fact_grid_metrics(read_readings(spark, root)))


def kpi_peak_fault(spark: SparkSession, root: str) -> DataFrame:
    """Worst minute fault code and the blackout-risk alert."""
    return kpis.kpi_peak_fault(gold.fact_grid_metrics(read_readings(spark, root)))


def kpi_efficiency(spark: SparkSession, root: str) -> DataFrame:
    """Composite efficiency index over valid readings."""
    return kpis.kpi_efficiency(layers.valid_readings(read_readings(spark, root)))


def demand_temperature_corr(spark: SparkSession, root: str) -> DataFrame:
    """Correlation of minute demand and temperature."""
    return kpis.demand_temperature_corr(gold.fact_grid_metrics(read_readings(spark, root)))


def fault_heatmap(spark: SparkSession, root: str) -> DataFrame:
    """Faults by weekday and hour among valid readings."""
    return kpis.fault_heatmap(layers.valid_readings(read_readings(spark, root)))


def ingest_error_rate(spark: SparkSession, root: str) -> DataFrame:
    """Hourly readings, rejections and rejection rate."""
    r = read_readings(spark, root).filter(F.col("timestamp").isNotNull())
    return kpis.ingest_error_rate(r, "1 hour")


def preview_readings(spark: SparkSession, root: str, n: int = 20) -> DataFrame:
    """The newest valid readings, newest first."""
    v = layers.valid_readings(read_readings(spark, root)).filter(F.col("timestamp").isNotNull())
    order = [F.col(c).desc() for c in ("timestamp", "meter_id", "seq", "received_at")]
    return kpis.preview(v, n, order).select(
        "meter_id", "seq", "timestamp", "received_at", "power_kw", "voltage_v", "current_a", "fault_num"
    )


# Registry and summaries ----------------------------------------------------

def zone_minute_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Per zone and minute: the fact measures."""
    return summaries.zone_minute_metrics(read_readings(spark, root), read_meters(spark, root))


def silent_meters(spark: SparkSession, root: str, start: str = "2025-03-30 00:00:00", end: str = "2025-03-31 00:00:00") -> DataFrame:
    """Registered meters silent during the last day of the period."""
    return summaries.silent_meters(read_readings(spark, root), read_meters(spark, root), start, end)


def meter_daily_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per meter and day: readings, valid readings, demand, worst code, solar."""
    return summaries.meter_daily_summary(read_readings(spark, root))


def meter_quality_daily(spark: SparkSession, root: str) -> DataFrame:
    """Per meter and day: rejections by first failed rule."""
    return summaries.meter_quality_daily(read_readings(spark, root))


def zone_daily_energy_balance(spark: SparkSession, root: str) -> DataFrame:
    """Per zone and day: summed import and export samples of valid readings."""
    v = layers.valid_readings(read_readings(spark, root))
    return summaries.zone_daily_energy_balance(v, read_meters(spark, root))


def solar_yield_daily(spark: SparkSession, root: str) -> DataFrame:
    """Per meter and day: mean solar yield at registered capacity."""
    v = layers.valid_readings(read_readings(spark, root))
    return summaries.solar_yield_daily(v, read_meters(spark, root))


def top_fault_meters(spark: SparkSession, root: str) -> DataFrame:
    """Ten meters with most valid overload or blackout-risk readings."""
    return summaries.top_fault_meters(layers.valid_readings(read_readings(spark, root)), 10)


def approx_active_meters(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct sending meters per zone and hour."""
    v = layers.valid_readings(read_readings(spark, root)).filter(F.col("timestamp").isNotNull())
    return summaries.approx_active_meters(v, read_meters(spark, root))


def approx_power_percentiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate demand percentiles per zone and day."""
    v = layers.valid_readings(read_readings(spark, root))
    return summaries.approx_power_percentiles(summaries.with_zone(v, read_meters(spark, root)))


def arrival_lag_percentiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate arrival lag percentiles per landing day."""
    return summaries.arrival_lag_percentiles(read_readings(spark, root))


def latest_reading_per_meter(spark: SparkSession, root: str) -> DataFrame:
    """Every meter's most recent valid reading."""
    cols = ["meter_id", "seq", "timestamp", "received_at", "power_kw", "voltage_v", "current_a", "fault_num", "electricity_price_gbp_per_kwh"]
    return summaries.latest_valid_per_meter(layers.valid_readings(read_readings(spark, root)), cols)


def dedup_readings(spark: SparkSession, root: str) -> DataFrame:
    """One reading per meter and reading second."""
    return summaries.dedup_readings(read_readings(spark, root))


def meter_monthly_bill(spark: SparkSession, root: str) -> DataFrame:
    """Each meter's imported energy and its cost per calendar month."""
    return summaries.monthly_bill(layers.valid_readings(read_readings(spark, root)))


def load_quality_report(spark: SparkSession, root: str) -> DataFrame:
    """Each landing day's readings against the suite of expectations."""
    return expectations.load_quality_report(read_readings(spark, root), read_meters(spark, root))


def zone_daily_peak(spark: SparkSession, root: str) -> DataFrame:
    """When each zone's load peaks each day, how high, and how even the load is."""
    return summaries.zone_daily_peak(layers.valid_readings(read_readings(spark, root)), read_meters(spark, root))


def solar_self_use_daily(spark: SparkSession, root: str) -> DataFrame:
    """Share of each meter's solar output that it uses itself, per day."""
    return summaries.solar_self_use_daily(layers.valid_readings(read_readings(spark, root)))
