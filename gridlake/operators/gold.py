"""Gold layer: tumbling windows, the minute fact and the dimensions.

The fact groups by an aligned window of reading time. Spark plans it as a
partial aggregate before the shuffle and a final one after it, so a minute
(or a meter) holding a large share of the rows is combined map-side and
never lands whole in one task. The same functions run on streaming
DataFrames.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridlake.functions.rules import event_time, time_id
from gridlake.schema import FACT_COLUMNS


def _ensure_event_time(r: DataFrame) -> DataFrame:
    return r if "event_time" in r.columns else r.withColumn("event_time", event_time("timestamp"))


def tumble(r: DataFrame, width: str = "1 minute", time_col: str = "event_time") -> DataFrame:
    """Add ``window_start`` and ``window_end`` of the aligned, half-open window.

    Rows without a time are dropped, as no window holds them.
    """
    r = _ensure_event_time(r) if time_col == "event_time" else r
    w = F.window(time_col, width)
    return r.withColumn("_w", w).withColumns(
        {"window_start": F.col("_w.start"), "window_end": F.col("_w.end")}
    ).drop("_w")


def fact_aggregates() -> list[Column]:
    """The measures of the minute fact; NULL measures are skipped, rows counted."""
    return [
        F.avg("power_kw").alias("avg_power_kw"),
        F.max("fault_num").alias("max_fault_num"),
        F.sum("solar_kw").alias("total_solar_generated"),
        F.avg("temperature_c").alias("avg_temperature_c"),
        F.count(F.lit(1)).alias("event_count"),
    ]


def window_facts(r: DataFrame, width: str = "1 minute", key: Sequence[str] = ()) -> DataFrame:
    """Per ``key`` and window: the fact measures and ``window_start``."""
    r = _ensure_event_time(r)
    grouped = r.groupBy(*key, F.window("event_time", width).alias("_w")).agg(*fact_aggregates())
    return grouped.withColumn("window_start", F.col("_w.start")).drop("_w")


def fact_grid_metrics(r: DataFrame, width: str = "1 minute", key: Sequence[str] = ()) -> DataFrame:
    """The minute fact over all readings (not filtered for validity).

    ``time_id`` is the window start as ``yyyyMMddHHmm``; empty windows give
    no row.
    """
    f = window_facts(r, width, key)
    return f.select(
        *key,
        time_id("window_start").alias("time_id"),
        "avg_power_kw",
        "max_fault_num",
        "total_solar_generated",
        "avg_temperature_c",
        "event_count",
        F.col("window_start").alias("aggregated_timestamp"),
    )


def fact_fixed_keys(r: DataFrame) -> DataFrame:
    """The documented fact variant: no temperature, and keys fixed to 1."""
    f = window_facts(r)
    one = F.lit(1).cast("bigint")
    return f.select(
        one.alias("time_id"),
        one.alias("location_id"),
        one.alias("price_id"),
        "avg_power_kw",
        "max_fault_num",
        "total_solar_generated",
        "event_count",
        F.col("window_start").alias("aggregated_timestamp"),
    )


def calendar(minute_start: str | Column = "minute_start") -> list[Column]:
    """Calendar attributes of a minute start; Sunday is day 1."""
    m = F.col(minute_start) if isinstance(minute_start, str) else minute_start
    dow = F.dayofweek(m)
    return [
        time_id(m).alias("time_id"),
        F.year(m).alias("year"),
        F.month(m).alias("month"),
        F.dayofmonth(m).alias("day"),
        F.hour(m).alias("hour"),
        F.minute(m).alias("minute"),
        dow.alias("day_of_week"),
        dow.isin(1, 7).alias("is_weekend"),
    ]


def observed_minutes(r: DataFrame) -> DataFrame:
    """Distinct minute starts holding a reading with a time."""
    r = _ensure_event_time(r)
    return r.select(F.date_trunc("minute", "event_time").alias("minute_start")).filter(
        F.col("minute_start").isNotNull()
    ).distinct()


def dim_time(r: DataFrame) -> DataFrame:
    """One calendar row per observed minute. Rows never change (type 0)."""
    return observed_minutes(r).select(*calendar("minute_start"))


def dim_time_from_facts(fact: DataFrame) -> DataFrame:
    """The time dimension derived from fact rows, which share its grain."""
    return fact.select(*calendar("aggregated_timestamp"))


def surrogate_key(*cols: str | Column) -> Column:
    """Stable 60-bit key from a natural key: the first 15 hex digits of md5.

    The same natural key gets the same id in every run and engine; distinct
    keys collide with probability about n^2 / 2^61.
    """
    parts = [(F.col(c) if isinstance(c, str) else c).cast("string") for c in cols]
    text = F.concat_ws("\u0001", *[F.coalesce(p, F.lit("\u0000")) for p in parts])
    return F.conv(F.substring(F.md5(text), 1, 15), 16, 10).cast("bigint")


def with_keys_and_defaults(
    df: DataFrame,
    id_col: str,
    natural_key: Sequence[str],
    defaults: dict[str, Column] | None = None,
) -> DataFrame:
    """Add a surrogate key from ``natural_key`` and fill columns the writer omits.

    Defaults fill a column only where it is NULL or missing, as a database
    column default would; ``current_timestamp()`` is one instant per query.
    """
    out = df.withColumn(id_col, surrogate_key(*natural_key))
    for c, value in (defaults or {}).items():
        out = out.withColumn(c, F.coalesce(F.col(c), value) if c in df.columns else value)
    return out


def observed_prices(r: DataFrame) -> DataFrame:
    """Distinct (minute, non-NULL price) pairs; prices compare as doubles."""
    r = _ensure_event_time(r)
    return (
        r.filter(F.col("electricity_price_gbp_per_kwh").isNotNull() & F.col("event_time").isNotNull())
        .select(
            F.col("electricity_price_gbp_per_kwh").alias("price_value"),
            F.date_trunc("minute", "event_time").alias("effective_date"),
        )
        .distinct()
    )


def with_price_keys(prices: DataFrame) -> DataFrame:
    """Surrogate ``price_id`` and the defaulted columns of the price dimension."""
    return prices.select(
        surrogate_key("price_value", "effective_date").alias("price_id"),
        "price_value",
        "effective_date",
        F.lit(None).cast("timestamp").alias("expiry_date"),
        F.lit(True).alias("is_current"),
    )


def dim_price_observed(r: DataFrame) -> DataFrame:
    """Every distinct price seen in every minute, all left open and current."""
    return with_price_keys(observed_prices(r))


def fact_with_time(fact: DataFrame, dim: DataFrame) -> DataFrame:
    """Minute facts with calendar attributes (left join on ``time_id``)."""
    return fact.join(dim, "time_id", "left").select(*FACT_COLUMNS, *[c for c in dim.columns if c != "time_id"])


def time_range(df: DataFrame, ts: str, start, end, **equals) -> DataFrame:
    """Dashboard filter ``start <= ts < end`` plus optional equality filters."""
    out = df.filter((F.col(ts) >= F.lit(start).cast("timestamp")) & (F.col(ts) < F.lit(end).cast("timestamp")))
    for c, v in equals.items():
        out = out.filter(F.col(c) == F.lit(v))
    return out
