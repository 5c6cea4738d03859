"""Typical daily consumption patterns: meters grouped by the shape of their demand over the day.

Profiles are clustered by k-means on Spark. Only the centres, a few dozen numbers, pass
through the driver.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridlake.functions.rules import event_time
from gridlake.session import checkpointed

HOURS = 24


def daily_profiles(valid: DataFrame) -> DataFrame:
    """Per meter its mean demand in each UTC hour of the day, divided by the mean of these 24 means.

    Meters without a reading in some hour, or with no demand at all, have no profile.
    """
    hour = F.hour(event_time("timestamp")).alias("hour")
    hourly = valid.where(F.col("timestamp").isNotNull()).groupBy("meter_id", hour).agg(F.avg("power_kw").alias("kw"))
    day = hourly.groupBy("meter_id").agg(F.array_sort(F.collect_list(F.struct("hour", "kw"))).alias("day"), F.avg("kw").alias("mean"))
    full = day.where((F.size("day") == HOURS) & (F.col("mean") > 0))
    return full.select("meter_id", F.transform("day", lambda h: h["kw"] / F.col("mean")).alias("profile"))


@dataclass(frozen=True)
class Patterns:
    """``starts`` assign meters to patterns; ``centres`` are the mean profiles of the meters so assigned."""

    starts: list[list[float]]
    centres: list[list[float]]
    meters: list[int]

    def of(self, profile: str = "profile") -> Column:
        """Number of a profile's pattern."""
        return _nearest(profile, self.starts)["pattern"]


def _nearest(profile: str, centres: list[list[float]]) -> Column:
    """Squared distance and number of the nearest centre; of equally near ones the first."""

    def apart(centre: list[float]) -> Column:
        squares = F.zip_with(F.col(profile), F.array(*[F.lit(x) for x in centre]), lambda a, b: (a - b) * (a - b))
        return F.aggregate(squares, F.lit(0.0), lambda total, x: total + x)

    return F.array_min(F.array(*[F.struct(apart(c).alias("apart"), F.lit(n).alias("pattern")) for n, c in enumerate(centres)]))


def _means(profiles: DataFrame, centres: list[list[float]]) -> tuple[list, list[int]]:
    """Mean profile and number of the meters nearest to each centre.

    A centre that no meter is nearest to moves to a profile far from its own centre.
    """
    near = profiles.select("profile", _nearest("profile", centres).alias("near"))
    hours = [F.avg(F.get("profile", F.lit(h))).alias(f"h{h}") for h in range(HOURS)]
    groups = near.groupBy("near.pattern").agg(*hours, F.count(F.lit(1)).alias("meters"), F.max(F.struct("near.apart", "profile")).alias("farthest"))
    found = {r["pattern"]: r for r in groups.collect()}
    spare = sorted((r["farthest"] for r in found.values()), reverse=True)
    means, meters = [], []
    for n in range(len(centres)):
        if n in found:
            means.append([found[n][f"h{h}"] for h in range(HOURS)])
        else:
            means.append(list(spare.pop(0)["profile"]) if spare else centres[n])
        meters.append(found[n]["meters"] if n in found else 0)
    return means, meters


def _first_centres(profiles: DataFrame, patterns: int, seed: int) -> list[list[float]]:
    """Profiles drawn one after another, each in proportion to its squared distance to those drawn before.

    Every profile gets a waiting time from its own hash, shorter the farther it lies from
    the centres, and the first one is drawn. Fewer different profiles give fewer centres.
    """
    found: list[list[float]] = []
    for n in range(patterns):
        apart = _nearest("profile", found)["apart"] if found else F.lit(1.0)
        drawn = (F.shiftrightunsigned(F.xxhash64("profile", F.lit(seed + n)), 11) + F.lit(1.0)) * F.lit(2.0**-53)
        first = profiles.select("profile", apart.alias("apart"), drawn.alias("drawn")).where("apart > 0").agg(
            F.min(F.struct((-F.log("drawn") / F.col("apart")).alias("wait"), "profile")).alias("first")
        ).first()["first"]
        if first is None:
            break
        found.append(list(first["profile"]))
    return found


def fit_patterns(profiles: DataFrame, patterns: int = 5, tolerated: float = 0.001, max_rounds: int = 100, seed: int = 7) -> Patterns | None:
    """Cluster ``profiles`` until at most the share ``tolerated`` of meters is nearer to another pattern's centre.

    Every pattern has a meter; fewer different profiles give fewer patterns. None without profiles.
    """
    starts = _first_centres(profiles, patterns, seed)
    if not starts:
        return None
    for _ in range(max_rounds):
        centres, meters = _means(profiles, starts)
        elsewhere = F.count_if(_nearest("profile", starts)["pattern"] != _nearest("profile", centres)["pattern"])
        moved = profiles.agg(elsewhere).first()[0]
        if min(meters) > 0 and moved <= tolerated * sum(meters):
            break
        starts = centres
    return Patterns(starts, centres, meters)


def consumption_patterns(valid: DataFrame, patterns: int = 5) -> tuple[DataFrame, DataFrame]:
    """Each meter's pattern, and per pattern its centre (mean profile by hour) and number of meters."""
    spark = valid.sparkSession
    profiles = checkpointed(daily_profiles(valid))
    found = fit_patterns(profiles, patterns)
    schema = "pattern int, meters bigint, centre array<double>"
    if found is None:
        return profiles.select("meter_id", F.lit(0).alias("pattern")), spark.createDataFrame([], schema)
    centres = spark.createDataFrame([(n, m, c) for n, (m, c) in enumerate(zip(found.meters, found.centres))], schema)
    return profiles.select("meter_id", found.of().alias("pattern")), centres
