"""Electrical measures derived from a single reading.

The device computes these while it measures; here they are recomputed from
stored readings so that inconsistent rows can be found. Each function adds
columns to a DataFrame of readings and keeps every row.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridlake.functions.rules import event_time, round_half_up

NOMINAL_VOLTAGE_V = 230.0
DEFAULT_SOLAR_CAPACITY_KW = 300.0


def _all_present(*cols: str) -> Column:
    cond = F.col(cols[0]).isNotNull()
    for c in cols[1:]:
        cond = cond & F.col(c).isNotNull()
    return cond


def power_triangle(r: DataFrame) -> DataFrame:
    """Apparent, real and reactive power from volts, amps and power factor.

    ``S = V*I/1000``; ``P = round2(S*pf)``; ``Q = round2(sqrt(S^2 - P^2))``
    when ``S > P``, else 0. NULL when any input is NULL, and when the root is
    undefined (a negative glitch current can give ``S > P`` with ``S^2 < P^2``).
    """
    present = _all_present("voltage_v", "current_a", "power_factor")
    s = F.col("voltage_v") * F.col("current_a") / F.lit(1000.0)
    p = round_half_up(F.col("voltage_v") * F.col("current_a") * F.col("power_factor") / F.lit(1000.0), 2)
    out = r.withColumns({"apparent_kva": F.when(present, s), "real_kw": F.when(present, p)})
    d = F.col("apparent_kva") * F.col("apparent_kva") - F.col("real_kw") * F.col("real_kw")
    q = F.when(F.col("apparent_kva") > F.col("real_kw"), F.when(d >= F.lit(0.0), round_half_up(F.sqrt(d), 2))).otherwise(F.lit(0.0))
    return out.withColumn("reactive_kvar", F.when(present, q))


def grid_flow(r: DataFrame) -> DataFrame:
    """Import from and export to the grid: demand net of on-site generation.

    ``greatest`` skips NULLs, so the NULL guard is explicit.
    """
    present = _all_present("power_kw", "solar_kw", "wind_kw")
    gen = F.col("solar_kw") + F.col("wind_kw")
    imp = round_half_up(F.greatest(F.col("power_kw") - gen, F.lit(0.0)), 2)
    exp = round_half_up(F.greatest(gen - F.col("power_kw"), F.lit(0.0)), 2)
    return r.withColumns({"import_kw": F.when(present, imp), "export_kw": F.when(present, exp)})


def voltage_fluctuation(r: DataFrame, nominal: float = NOMINAL_VOLTAGE_V, name: str = "fluct_pct") -> DataFrame:
    """Signed deviation from the nominal voltage in percent, 2 dp."""
    return r.withColumn(name, fluctuation_expr(nominal))


def fluctuation_expr(nominal: float = NOMINAL_VOLTAGE_V) -> Column:
    return round_half_up((F.col("voltage_v") - F.lit(nominal)) / F.lit(nominal) * F.lit(100.0), 2)


def clear_sky_expr(hour: Column, capacity: Column | float = DEFAULT_SOLAR_CAPACITY_KW) -> Column:
    """Clear-sky output ``capacity * cos((h - 12) * pi / 12)`` for hours 7 to 17.

    Outside those hours the output is exactly 0 (``cos(pi/2)`` is not).
    """
    cap = capacity if isinstance(capacity, Column) else F.lit(float(capacity))
    daylight = hour.between(7, 17)
    return F.when(hour.isNull(), F.lit(None).cast("double")).when(
        daylight, cap * F.cos((hour - F.lit(12)) * F.lit(math.pi) / F.lit(12.0))
    ).otherwise(F.lit(0.0))


def solar_yield(r: DataFrame, capacity: float = DEFAULT_SOLAR_CAPACITY_KW) -> DataFrame:
    """Clear-sky output for the reading's UTC hour and measured/clear-sky ratio."""
    h = F.hour(event_time("timestamp"))
    clear = clear_sky_expr(h, capacity)
    ratio = F.when(h.between(7, 17), F.try_divide(F.col("solar_kw"), clear))
    return r.withColumns({"clear_sky_kw": clear, "yield_ratio": ratio})


def price_target_expr(
    base: float = 0.11,
    demand_weight: float = 0.08,
    demand_scale: float = 400.0,
    renewable_weight: float = 0.06,
    renewable_scale: float = 250.0,
    peak_uplift: float = 0.04,
    peak_hours: tuple[int, int] = (17, 22),
) -> Column:
    """Target tariff from demand, renewables and the evening peak.

    ``0.11 + 0.08*(P/400) - 0.06*((solar + wind)/250)``, plus 0.04 in the
    peak hours (inclusive). NULL when any input is NULL.
    """
    h = F.hour(event_time("timestamp"))
    t = (
        F.lit(base)
        + F.lit(demand_weight) * (F.col("power_kw") / F.lit(demand_scale))
        - F.lit(renewable_weight) * ((F.col("solar_kw") + F.col("wind_kw")) / F.lit(renewable_scale))
    )
    return t + F.when(h.between(peak_hours[0], peak_hours[1]), F.lit(peak_uplift)).otherwise(F.lit(0.0))
