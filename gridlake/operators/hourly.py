"""What was known before an hour began: features for demand models, and tariffs forecast one hour ahead.

Both start from sums per zone and hour, so what follows works on a few rows per zone and
day, however many readings there are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridlake.functions.rules import event_time
from gridlake.operators.history import last_price
from gridlake.operators.summaries import registry_zones

HOUR = 3600
DAY_HOURS = 24
WEEK_HOURS = 7 * DAY_HOURS


def _hour(seconds: str | Column) -> Column:
    return F.floor((F.col(seconds) if isinstance(seconds, str) else seconds) / F.lit(HOUR))


def demand_features(valid: DataFrame, meters: DataFrame) -> DataFrame:
    """Each zone's mean demand per hour, with means of earlier hours over readings received before the hour began.

    Sums are kept per hour of reading and hour of arrival. Each such sum then counts for the
    later hours that look back at its hour, if it had arrived by then.
    """
    timed = valid.where(F.col("timestamp").isNotNull())
    partial = timed.groupBy("meter_id", _hour("timestamp").alias("h"), _hour(F.unix_micros("received_at") / 1e6).alias("came")).agg(
        F.sum("power_kw").alias("kw"), F.count("power_kw").alias("n"), F.sum("temperature_c").alias("c"), F.count("temperature_c").alias("nc")
    )
    sums = partial.join(registry_zones(meters), "meter_id").groupBy("grid_zone", "h", "came").agg(*[F.sum(x).alias(x) for x in ("kw", "n", "c", "nc")])
    targets = sums.groupBy("grid_zone", "h").agg((F.sum("kw") / F.sum("n")).alias("target_kw"))
    back = F.explode(F.array_append(F.sequence(F.lit(1), F.lit(DAY_HOURS)), F.lit(WEEK_HOURS))).alias("back")
    seen = sums.select("*", back).where(F.col("came") < F.col("h") + F.col("back")).withColumn("h", F.col("h") + F.col("back"))

    def mean(total: str, count: str, when: Column) -> Column:
        return F.try_divide(F.sum(F.when(when, F.col(total))), F.sum(F.when(when, F.col(count))))

    known = seen.groupBy("grid_zone", "h").agg(
        mean("kw", "n", F.col("back") == 1).alias("last_hour_kw"),
        mean("c", "nc", F.col("back") == 1).alias("last_hour_temperature_c"),
        mean("kw", "n", F.col("back") <= DAY_HOURS).alias("last_day_kw"),
        mean("kw", "n", F.col("back") == DAY_HOURS).alias("day_ago_kw"),
        mean("kw", "n", F.col("back") == WEEK_HOURS).alias("week_ago_kw"),
    )
    start = F.timestamp_seconds(F.col("h") * HOUR)
    return targets.join(known, ["grid_zone", "h"], "left").select(
        "grid_zone", start.alias("hour_start"), "target_kw", "last_hour_kw", "last_hour_temperature_c", "last_day_kw", "day_ago_kw", "week_ago_kw",
        F.hour(start).alias("hour"), F.dayofweek(start).alias("day_of_week"),
    )


def hourly_prices(r: DataFrame, meters: DataFrame) -> DataFrame:
    """Per zone and hour: the mean tariff of its readings (``price``) and the last one (``latest``)."""
    priced = r.where(F.col("timestamp").isNotNull() & F.col("electricity_price_gbp_per_kwh").isNotNull())
    price = "electricity_price_gbp_per_kwh"
    partial = priced.groupBy("meter_id", F.date_trunc("hour", event_time("timestamp")).alias("hour_start")).agg(
        F.sum(price).alias("s"), F.count(price).alias("n"), last_price().alias("last")
    )
    return partial.join(registry_zones(meters), "meter_id").groupBy("grid_zone", "hour_start").agg(
        (F.sum("s") / F.sum("n")).alias("price"), F.max("last")["price_value"].alias("latest")
    )


def forecast_prices(hourly: DataFrame, learn_until: str, hours: int = WEEK_HOURS, steps: int = 10) -> DataFrame:
    """Each zone's mean tariff for every hour of a period from ``learn_until`` on, forecast when the hour begins.

    A forecast lies between the mean of the zone's latest hour and the last tariff seen in it.
    How far towards the latter is learned: the share with the least mean error before
    ``learn_until``, out of ``steps`` equal steps. Share 0 is the plain carry-over.
    """
    cut = F.lit(learn_until).cast("timestamp")
    zones = hourly.where(F.col("hour_start") < cut).select("grid_zone").distinct()
    ahead = F.explode(F.sequence(F.lit(0), F.lit(hours - 1))).alias("n")
    period = zones.select("grid_zone", ahead).select("grid_zone", F.timestamp_seconds(F.unix_seconds(cut) + F.col("n") * HOUR).alias("hour_start"))
    grid = hourly.join(period.withColumn("asked", F.lit(True)), ["grid_zone", "hour_start"], "full")
    before = Window.partitionBy("grid_zone").orderBy("hour_start").rowsBetween(Window.unboundedPreceding, -1)
    known = grid.withColumns({"mean": F.last("price", ignorenulls=True).over(before), "last": F.last("latest", ignorenulls=True).over(before)})

    def forecast(share: float | Column) -> Column:
        return F.col("mean") + F.lit(share) * (F.col("last") - F.col("mean"))

    shares = [n / steps for n in range(steps + 1)]
    errors = known.where(F.col("hour_start") < cut).agg(*[F.avg(F.abs(forecast(s) - F.col("price"))).alias(f"e{n}") for n, s in enumerate(shares)]).first()
    best = min((e, s) for e, s in zip(errors, shares))[1] if errors[0] is not None else 0.0
    return known.where("asked").select("grid_zone", "hour_start", forecast(best).alias("forecast_price"))
