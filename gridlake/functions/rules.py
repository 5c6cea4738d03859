"""Column expressions shared by every layer: time, rounding and range rules.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation and run the same in batch and streaming plans.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def round_half_up(x: str | Column, digits: int) -> Column:
    """``floor(x * 10^d + 0.5) / 10^d`` in double arithmetic.

    Spark's ``round`` works on the decimal expansion and other engines differ
    on ties, so the network's rounding is spelled out explicitly.
    """
    scale = float(10**digits)
    v = col(x)
    # floor() of NaN would silently give 0; an undefined value stays NULL.
    return F.when(~F.isnan(v), F.floor(v * F.lit(scale) + F.lit(0.5)) / F.lit(scale))


def event_time(ts: str | Column = "timestamp") -> Column:
    """Reading time from whole epoch seconds; NULL stays NULL."""
    return F.timestamp_seconds(col(ts))


def time_id(minute_start: str | Column) -> Column:
    """Minute key ``yyyyMMddHHmm`` as a 64-bit number."""
    return F.date_format(col(minute_start), "yyyyMMddHHmm").cast("long")


@dataclass(frozen=True)
class RangeLimits:
    """Accepted ranges of the silver layer; bounds are inclusive."""

    power_kw: tuple[float, float] = (0.0, 500.0)
    voltage_v: tuple[float, float] = (100.0, 300.0)
    current_a: tuple[float, float] = (0.0, 1000.0)


DEFAULT_LIMITS = RangeLimits()

# Flag values of the quality rules, in the order the rules are tried.
INVALID_POWER = "INVALID_POWER"
INVALID_VOLTAGE = "INVALID_VOLTAGE"
INVALID_CURRENT = "INVALID_CURRENT"
FLAG_OK = "OK"


def _within(c: str, bounds: tuple[float, float]) -> Column:
    # NULL fails the rule.
    return F.coalesce(F.col(c).between(F.lit(bounds[0]), F.lit(bounds[1])), F.lit(False))


def power_ok(limits: RangeLimits = DEFAULT_LIMITS) -> Column:
    return _within("power_kw", limits.power_kw)


def voltage_ok(limits: RangeLimits = DEFAULT_LIMITS) -> Column:
    return _within("voltage_v", limits.voltage_v)


def current_ok(limits: RangeLimits = DEFAULT_LIMITS) -> Column:
    return _within("current_a", limits.current_a)


def is_valid(limits: RangeLimits = DEFAULT_LIMITS) -> Column:
    """True when power, voltage and current all lie in range."""
    return power_ok(limits) & voltage_ok(limits) & current_ok(limits)


def quality_flag(limits: RangeLimits = DEFAULT_LIMITS) -> Column:
    """The first failed rule, or ``OK``."""
    return (
        F.when(~power_ok(limits), F.lit(INVALID_POWER))
        .when(~voltage_ok(limits), F.lit(INVALID_VOLTAGE))
        .when(~current_ok(limits), F.lit(INVALID_CURRENT))
        .otherwise(F.lit(FLAG_OK))
    )


def quality_score(flag: str | Column) -> Column:
    """100 for an ``OK`` flag, otherwise 0."""
    return F.when(col(flag) == F.lit(FLAG_OK), F.lit(100)).otherwise(F.lit(0)).cast("int")


def zone_code(c: str | Column = "grid_zone") -> Column:
    """Registry zone code in canonical form: without surrounding white space, upper case."""
    return F.upper(F.regexp_replace(col(c), r"^\s+|\s+$", ""))


# Fault labels by fault code 0 to 3.
FAULT_LABELS = ["normal", "unstable", "bad", "blackout"]


def fault_label(code: str | Column) -> Column:
    return F.try_element_at(F.array(*[F.lit(x) for x in FAULT_LABELS]), col(code) + 1)
