"""Dashboard queries over the minute facts and the silver readings.

Each KPI is a global or low-cardinality aggregate, planned as a partial
aggregate per task and a tiny final one, so its cost is one pass over its
input.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridlake.functions.rules import DEFAULT_LIMITS, RangeLimits, event_time, is_valid


def kpi_avg_power(fact: DataFrame, grain: str | None = None) -> DataFrame:
    """Unweighted mean of the minute means; per ``grain`` (e.g. ``day``) for a trend."""
    if grain is None:
        return fact.agg(F.avg("avg_power_kw").alias("avg_power_kw"))
    period = F.date_trunc(grain, "aggregated_timestamp")
    return fact.groupBy(period.alias("period_start")).agg(F.avg("avg_power_kw").alias("avg_power_kw"))


def kpi_power_trend_daily(fact: DataFrame) -> DataFrame:
    """Per UTC day: the unweighted mean of the minute mean demand."""
    return fact.groupBy(F.to_date("aggregated_timestamp").alias("day")).agg(F.avg("avg_power_kw").alias("avg_power_kw"))


def kpi_total_solar(fact: DataFrame) -> DataFrame:
    """Sum of the minute solar totals: kW samples, not an energy."""
    return fact.agg(F.sum("total_solar_generated").alias("total_solar"))


def kpi_peak_fault(fact: DataFrame, alert_at: int = 3) -> DataFrame:
    """Worst minute fault code and whether it reaches the alert level."""
    out = fact.agg(F.max("max_fault_num").alias("peak_fault"))
    return out.withColumn("alert", F.coalesce(F.col("peak_fault") >= F.lit(alert_at), F.lit(False)))


def kpi_efficiency(valid: DataFrame) -> DataFrame:
    """Composite index: ``50*min(1, R/P) + 50*F``.

    R is renewable generation (solar + wind, where both are known), P demand,
    and F the share of readings whose fault code is 0. NULL without readings.
    """
    both = F.col("solar_kw").isNotNull() & F.col("wind_kw").isNotNull()
    agg = valid.agg(
        F.coalesce(F.sum(F.when(both, F.col("solar_kw") + F.col("wind_kw"))), F.lit(0.0)).alias("r"),
        F.sum("power_kw").alias("p"),
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.coalesce(F.col("fault_num") == F.lit(0), F.lit(False))).alias("ok"),
    )
    cover = F.when(F.col("p") == F.lit(0.0), F.lit(0.0)).otherwise(F.least(F.lit(1.0), F.col("r") / F.col("p")))
    index = F.lit(50.0) * cover + F.lit(50.0) * F.col("ok") / F.col("n")
    return agg.select(F.when(F.col("n") > 0, index).alias("efficiency_index"))


def pearson(x: str, y: str):
    """Pearson correlation over complete pairs; NULL for fewer than two pairs or no variance."""
    return F.try_divide(F.covar_samp(x, y), F.stddev_samp(x) * F.stddev_samp(y))


def demand_temperature_corr(fact: DataFrame) -> DataFrame:
    """Correlation of minute demand and minute temperature."""
    pairs = fact.filter(F.col("avg_power_kw").isNotNull() & F.col("avg_temperature_c").isNotNull())
    sd = F.stddev_samp("avg_power_kw") * F.stddev_samp("avg_temperature_c")
    return pairs.agg(
        F.when(sd > F.lit(0.0), pearson("avg_power_kw", "avg_temperature_c")).alias("corr")
    )


def fault_heatmap(valid: DataFrame) -> DataFrame:
    """Per weekday (Sunday = 1) and hour: readings, faulty readings, worst code."""
    t = event_time("timestamp")
    timed = valid.filter(F.col("timestamp").isNotNull())
    return timed.groupBy(F.dayofweek(t).alias("day_of_week"), F.hour(t).alias("hour")).agg(
        F.count(F.lit(1)).alias("readings"),
        F.count_if(F.coalesce(F.col("fault_num") > F.lit(0), F.lit(False))).alias("faulty_readings"),
        F.max("fault_num").alias("worst_fault"),
    )


def ingest_error_rate(r: DataFrame, width: str = "1 hour", limits: RangeLimits = DEFAULT_LIMITS) -> DataFrame:
    """Per window of reading time: readings, range-rule rejections and their rate."""
    t = event_time("timestamp")
    agg = r.groupBy(F.window(t, width).alias("_w")).agg(
        F.count(F.lit(1)).alias("total"), F.count_if(~is_valid(limits)).alias("rejected")
    )
    return agg.select(
        F.col("_w.start").alias("window_start"),
        "total",
        "rejected",
        (F.lit(100.0) * F.col("rejected") / F.col("total")).alias("error_rate_pct"),
    )


def latest_facts(fact: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` newest facts (a top-k, planned as ``TakeOrderedAndProject``)."""
    return fact.orderBy(F.col("aggregated_timestamp").desc()).limit(n)


def preview(df: DataFrame, n: int = 5, order_by: Sequence | None = None) -> DataFrame:
    """First ``n`` rows, optionally in a given order: the dashboard detail table."""
    if order_by:
        df = df.orderBy(*order_by)
    return df.limit(n)
