"""Ordered per-meter operators that scale past a hot meter.

A meter's readings are taken in (timestamp, seq, received_at) order. A
``Window.partitionBy("meter_id")`` would put one meter in one task, and a
feeder-head meter can send a large share of all readings, so every operator
here cuts each meter's timeline into **time buckets**:

* :func:`in_buckets` gives each row its series and a bucket of fixed width,
  computed from the row alone. Readings are shuffled once, on (series, bucket).
* Values that must cross a bucket edge travel through a small table: the last
  row of each bucket for :func:`with_previous`, the first and last run of each
  bucket for :func:`flag_runs`. Only that table is ordered per series.
* Exponential smoothing with rounding and limits (:func:`smooth`) feeds its
  rounded, clamped output back, so it has no closed form. Only series with very
  many rows are cut (:func:`series_buckets`), and each of their buckets
  computes its **transfer function**: the end state for every possible start
  state. Rounding makes the states a finite grid and the step is monotone,
  so the function is a short step function once paths merge. Functions are
  composed per meter over the summary table, and each bucket then replays
  its rows from its true start state. The result is exact and every step is
  parallel across (meter, bucket).
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gridlake.functions.measures import fluctuation_expr, price_target_expr
from gridlake.functions.rules import fault_label
from gridlake.session import checkpointed

ORDER = ["timestamp", "seq", "received_at"]
SERIES = "_series"
BUCKET = "_bucket"
SPLIT = "_split"
DEFAULT_BUCKET_SECONDS = 3600
DEFAULT_TARGET_ROWS = 250_000
MAX_BROADCAST_SERIES = 100_000
_DAY_SECONDS = 86_400


def _series(key: Sequence[str]) -> Column:
    """The key as one struct, equal to itself even where a key column is NULL; an empty key is one series."""
    return F.struct(*key) if list(key) else F.struct(F.lit(0).alias("all"))


def in_buckets(
    df: DataFrame, key: Sequence[str], ts: str = "timestamp", bucket_seconds: int = DEFAULT_BUCKET_SECONDS
) -> DataFrame:
    """Add ``_series`` and ``_bucket``, the whole ``bucket_seconds`` periods of ``ts`` (epoch seconds)."""
    return df.withColumns({SERIES: _series(key), BUCKET: F.floor(F.col(ts) / F.lit(bucket_seconds)).cast("bigint")})


def with_previous(
    df: DataFrame,
    key: Sequence[str],
    cols: Sequence[str],
    order: Sequence[str] = ORDER,
    bucket_seconds: int = DEFAULT_BUCKET_SECONDS,
    prefix: str = "prev_",
) -> DataFrame:
    """Add ``prev_<c>``: column ``c`` of the series' previous row (NULL for its first).

    Rows need a non-NULL first order column (the bucket's time). Rows equal in
    ``order`` follow each other by ``cols``.
    """
    b = in_buckets(df, key, order[0], bucket_seconds)
    ranked = [*order, *[c for c in cols if c not in order]]
    last = b.groupBy(SERIES, BUCKET).agg(F.max(F.struct(*ranked)).alias("_last"))
    carry = last.select(SERIES, BUCKET, F.lag("_last").over(Window.partitionBy(SERIES).orderBy(BUCKET)).alias("_carry"))
    inner = Window.partitionBy(SERIES, BUCKET).orderBy(*ranked)
    joined = b.withColumn("_lag", F.lag(F.struct(*cols)).over(inner)).join(carry, [SERIES, BUCKET], "left")
    prev = {
        f"{prefix}{c}": F.when(F.col("_lag").isNull(), F.col("_carry")[c]).otherwise(F.col("_lag")[c]) for c in cols
    }
    return joined.withColumns(prev).drop("_lag", "_carry", SERIES, BUCKET)


# Power spikes and fault rules ----------------------------------------------

def spike_expr(power: str | Column = "power_kw", prev: str | Column = "prev_power_kw") -> Column:
    """``abs(P - prev) / max(prev, 1) * 100``; NULL without a previous reading."""
    p = F.col(power) if isinstance(power, str) else power
    q = F.col(prev) if isinstance(prev, str) else prev
    return F.when(q.isNotNull(), F.abs(p - q) / F.greatest(q, F.lit(1.0)) * F.lit(100.0))


def power_spike(valid: DataFrame, key: Sequence[str] = ("meter_id",), bucket_seconds: int = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """Each valid reading's jump in power from the series' previous valid reading."""
    timed = valid.filter(F.col("timestamp").isNotNull())
    out = with_previous(timed, key, ["power_kw"], bucket_seconds=bucket_seconds)
    return out.withColumn("spike_pct", spike_expr())


@dataclass(frozen=True)
class FaultRules:
    """Thresholds of the network's fault rules."""

    max_current_a: float = 500.0
    spike_pct: float = 50.0
    blackout_drop_pct: float = -10.0
    sag_drop_pct: float = -5.0
    nominal_v: float = 230.0


def fault_code_expr(rules: FaultRules = FaultRules()) -> Column:
    """Rule code from current, voltage drop and spike; the first match wins.

    A series' first reading is only tested for overload.
    """
    fl = fluctuation_expr(rules.nominal_v)
    spike = spike_expr()
    first = F.col("prev_power_kw").isNull()
    over = F.col("current_a") > F.lit(rules.max_current_a)
    return (
        F.when(first & over, F.lit(2))
        .when(first, F.lit(0))
        .when((spike > F.lit(rules.spike_pct)) | (fl < F.lit(rules.blackout_drop_pct)), F.lit(3))
        .when(over, F.lit(2))
        .when((fl >= F.lit(rules.blackout_drop_pct)) & (fl < F.lit(rules.sag_drop_pct)), F.lit(1))
        .otherwise(F.lit(0))
        .cast("int")
    )


def classify_faults(
    valid: DataFrame,
    key: Sequence[str] = ("meter_id",),
    rules: FaultRules = FaultRules(),
    bucket_seconds: int = DEFAULT_BUCKET_SECONDS,
    name: str = "rule_fault_num",
) -> DataFrame:
    """Recompute fault codes and labels of valid readings by the rule order.

    Adds ``prev_power_kw``, ``<name>`` and ``<name>`` with ``_label``;
    the device's own code is kept alongside.
    """
    spiked = power_spike(valid, key, bucket_seconds)
    coded = spiked.withColumn(name, fault_code_expr(rules))
    return coded.withColumn(f"{name}_label", fault_label(name))


def fault_rule_disagreement(classified: DataFrame, key: Sequence[str] = ("meter_id",), name: str = "rule_fault_num") -> DataFrame:
    """Per series: readings, readings without device code, and disagreements."""
    return classified.groupBy(*key).agg(
        F.count(F.lit(1)).alias("readings"),
        F.count_if(F.col("fault_num").isNull()).alias("no_device_code"),
        F.count_if(F.col("fault_num").isNotNull() & (F.col("fault_num") != F.col(name))).alias("disagreements"),
    )


# Energy from power samples -------------------------------------------------

def energy_intervals(valid: DataFrame, max_gap_seconds: int = 900, bucket_seconds: int = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """Energy between each valid reading and the meter's previous one.

    The previous reading's power is held until this reading (a left Riemann
    sum): ``kwh = prev_power_kw * gap / 3600``. A gap longer than
    ``max_gap_seconds`` means the meter was not reporting, so that interval's
    energy is unknown and left out (``kwh`` NULL).
    """
    timed = valid.filter(F.col("timestamp").isNotNull()).withColumn("_t", F.col("timestamp"))
    prev = with_previous(timed, ["meter_id"], ["power_kw", "_t"], bucket_seconds=bucket_seconds)
    gap = F.col("timestamp") - F.col("prev__t")
    known = F.col("prev__t").isNotNull() & (gap <= F.lit(max_gap_seconds))
    return prev.withColumns(
        {
            "gap_s": F.when(F.col("prev__t").isNotNull(), gap),
            "kwh": F.when(known, F.col("prev_power_kw") * gap / F.lit(3600.0)),
        }
    ).drop("_t", "prev__t")


def meter_energy_daily(valid: DataFrame, max_gap_seconds: int = 900, bucket_seconds: int = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """Per meter and UTC day: readings, energy in kWh and hours covered.

    An interval that crosses midnight gives each day the part that lies in it.
    """
    iv = energy_intervals(valid, max_gap_seconds, bucket_seconds)
    held = iv.withColumn("_s", F.when(F.col("kwh").isNotNull(), F.col("gap_s")))
    end, start = F.col("timestamp"), F.col("timestamp") - F.coalesce("_s", F.lit(0))
    last = F.floor(end / _DAY_SECONDS)
    parts = held.withColumn("_d", F.explode(F.sequence(F.floor(start / _DAY_SECONDS), last)))
    inside = F.least(end, (F.col("_d") + 1) * _DAY_SECONDS) - F.greatest(start, F.col("_d") * _DAY_SECONDS)
    day = F.to_date(F.timestamp_seconds(F.col("_d") * _DAY_SECONDS)).alias("day")
    return parts.groupBy("meter_id", day).agg(
        F.count_if(F.col("_d") == last).alias("readings"),
        F.sum(F.when(F.col("_s") > 0, F.col("kwh") * inside / F.col("_s")).otherwise(F.col("kwh"))).alias("energy_kwh"),
        (F.coalesce(F.sum(F.when(F.col("_s").isNotNull(), inside)), F.lit(0)) / F.lit(3600.0)).alias("covered_hours"),
    )


# Fault episodes ------------------------------------------------------------

def flag_runs(
    b: DataFrame,
    flag: Column,
    order: Sequence[str],
    highest: dict[str, str],
    lowest: dict[str, str] | None = None,
    key: Sequence[str] = ("meter_id",),
) -> DataFrame:
    """Maximal runs of consecutive rows where ``flag`` holds, per series.

    ``b`` comes from :func:`in_buckets`. Rows equal in all ``order`` columns must
    agree in ``flag``. Returns the key, ``run_start`` (a struct of the run's first
    row's order columns), ``readings`` (its rows) and the largest or smallest value
    of the columns that ``highest`` and ``lowest`` name.

    Each bucket is first reduced to its runs, in one pass over its sorted rows. Only
    its first and last run can go on in another bucket, so these alone are ordered
    per series; neither a hot series nor a long run lands whole in one task.
    """
    lowest = lowest or {}
    inner = Window.partitionBy(SERIES, BUCKET).orderBy(*order)
    so_far = inner.rowsBetween(Window.unboundedPreceding, 0)
    flagged = b.withColumn("_f", F.coalesce(flag, F.lit(False)))
    turns = flagged.withColumns({"_turn": ~F.lag("_f").over(inner).eqNullSafe(F.col("_f")), "_next": F.lead("_f").over(inner)})
    numbered = turns.withColumns({"_run": F.count_if("_turn").over(so_far), "_row": F.row_number().over(inner)})
    # Runs are numbered upwards, so the extreme pair of number and value is that of the latest run.
    values = {n: F.max(F.struct("_run", F.col(c).alias("v"))).over(so_far)["v"] for n, c in highest.items()}
    values |= {
        n: F.min(F.struct(-F.col("_run"), F.col(c).isNull(), F.col(c).alias("v"))).over(so_far)["v"] for n, c in lowest.items()
    }
    first = F.last(F.when(F.col("_turn"), F.struct("_row", F.struct(*order).alias("start"))), ignorenulls=True).over(so_far)
    ends = numbered.withColumns({"_first": first, **values}).filter(~F.col("_next").eqNullSafe(F.col("_f")))
    edge = (F.col("_run") == 1) | F.col("_next").isNull()
    # Inner runs stay with their bucket; edge runs of a series meet in time order.
    kept = ends.filter(F.col("_f") | edge).select(
        SERIES,
        BUCKET,
        F.when(~edge, F.col(BUCKET)).alias("_link"),
        "_run",
        "_f",
        F.col("_first.start").alias("_start"),
        (F.col("_row") - F.col("_first._row") + 1).cast("bigint").alias("readings"),
        *values,
    )
    link = Window.partitionBy(SERIES, "_link").orderBy(BUCKET, "_run")
    goes_on = (F.col("_run") == 1) & F.lag("_f").over(link).eqNullSafe(F.col("_f"))
    linked = kept.withColumn("_own", F.when(~goes_on, F.col("_start"))).withColumn(
        "run_start", F.last("_own", ignorenulls=True).over(link.rowsBetween(Window.unboundedPreceding, 0))
    )
    out = linked.filter("_f").groupBy(SERIES, "_link", "run_start").agg(
        F.sum("readings").alias("readings"), *[F.max(n).alias(n) for n in highest], *[F.min(n).alias(n) for n in lowest]
    )
    return out.select(*[F.col(SERIES)[k].alias(k) for k in key], "run_start", "readings", *values)


def fault_episodes(valid: DataFrame, bucket_seconds: int = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """Maximal runs of consecutive faulty readings per meter.

    Rows equal in meter, seq and timestamp count once with their largest
    code; NULL codes count as 0.
    """
    timed = valid.filter(F.col("timestamp").isNotNull()).select(
        "meter_id", "timestamp", "seq", F.coalesce("fault_num", F.lit(0)).cast("int").alias("code")
    )
    # The last of equal rows has the largest code. The runs need the same order, so rows are sorted once.
    order = ["timestamp", "seq", "code"]
    inner = Window.partitionBy(SERIES, BUCKET).orderBy(*order)
    placed = in_buckets(timed, ["meter_id"], bucket_seconds=bucket_seconds).withColumns(
        {f"_next_{c}": F.lead(c).over(inner) for c in ("timestamp", "seq")}
    )
    repeated = F.col("_next_timestamp").eqNullSafe(F.col("timestamp")) & F.col("_next_seq").eqNullSafe(F.col("seq"))
    rows = placed.filter(~repeated).drop("_next_timestamp", "_next_seq")
    runs = flag_runs(rows, F.col("code") >= F.lit(1), order, {"_t1": "timestamp", "worst_fault": "code"})
    return runs.select(
        "meter_id",
        F.col("run_start.seq").alias("start_seq"),
        F.timestamp_seconds("run_start.timestamp").alias("start_time"),
        F.timestamp_seconds("_t1").alias("end_time"),
        "readings",
        "worst_fault",
    )


def voltage_sag_events(
    valid: DataFrame,
    sag_pct: float = -5.0,
    min_readings: int = 3,
    nominal: float = 230.0,
    bucket_seconds: int = DEFAULT_BUCKET_SECONDS,
) -> DataFrame:
    """Sustained voltage sags: runs of at least ``min_readings`` consecutive
    valid readings whose fluctuation is below ``sag_pct``.

    Returns meter, start and end time, readings, lowest voltage and deepest
    fluctuation of each event.
    """
    rows = valid.filter(F.col("timestamp").isNotNull()).select(
        "meter_id", *ORDER, "voltage_v", fluctuation_expr(nominal).alias("_fl")
    )
    sagging = F.coalesce(F.col("_fl") < F.lit(sag_pct), F.lit(False))
    runs = flag_runs(
        in_buckets(rows.withColumn("_sag", sagging), ["meter_id"], bucket_seconds=bucket_seconds),
        F.col("_sag"),
        [*ORDER, "_sag"],
        {"_t1": "timestamp"},
        {"min_voltage_v": "voltage_v", "deepest_fluct_pct": "_fl"},
    )
    return runs.filter(F.col("readings") >= F.lit(min_readings)).select(
        "meter_id",
        F.col("run_start.seq").alias("start_seq"),
        F.timestamp_seconds("run_start.timestamp").alias("start_time"),
        F.timestamp_seconds("_t1").alias("end_time"),
        "readings",
        "min_voltage_v",
        "deepest_fluct_pct",
    )


# Smoothing with feedback ---------------------------------------------------

@dataclass(frozen=True)
class SmoothSpec:
    """``y = round_d(clamp(keep*y + alpha*x, lo, hi))``, starting at ``seed``.

    A NULL input leaves ``y`` unchanged. ``keep`` defaults to ``1 - alpha``.
    """

    alpha: float
    seed: float
    lo: float | None
    hi: float | None
    digits: int
    keep: float | None = None

    @property
    def decay(self) -> float:
        return self.keep if self.keep is not None else 1.0 - self.alpha


# Presets of the device's smoothed series.
SOLAR = SmoothSpec(alpha=0.4, keep=0.6, seed=0.0, lo=0.0, hi=300.0, digits=2)
WIND = SmoothSpec(alpha=0.1, keep=0.9, seed=100.0, lo=0.0, hi=200.0, digits=2)
TEMPERATURE = SmoothSpec(alpha=0.15, keep=0.85, seed=24.0, lo=None, hi=None, digits=1)
HUMIDITY = SmoothSpec(alpha=0.2, keep=0.8, seed=60.0, lo=25.0, hi=98.0, digits=1)
PRICE = SmoothSpec(alpha=0.15, keep=0.85, seed=0.12, lo=0.06, hi=0.35, digits=3)


def _step(y: np.ndarray, x: float, spec: SmoothSpec, lo: float, hi: float, scale: float) -> np.ndarray:
    v = spec.decay * y + spec.alpha * x
    v = np.minimum(hi, np.maximum(lo, v))
    return np.floor(v * scale + 0.5) / scale


def _grid(spec: SmoothSpec, lo: float, hi: float) -> np.ndarray:
    scale = 10.0**spec.digits
    k = np.arange(math.ceil(lo * scale - 1e-9), math.floor(hi * scale + 1e-9) + 1, dtype=np.float64)
    g = k / scale
    if not np.any(g == spec.seed):
        g = np.sort(np.append(g, spec.seed))
    return g


def _transfer(xs: np.ndarray, starts: np.ndarray, spec: SmoothSpec, lo: float, hi: float) -> tuple[np.ndarray, np.ndarray]:
    """Monotone step function start -> end over ``xs``: (first start of each step, end).

    Once every start state has merged into one path, the rest is a scalar run.
    """
    scale = 10.0**spec.digits
    cur = starts.copy()
    first = starts.copy()
    for i, x in enumerate(xs):
        if cur.shape[0] == 1:
            tail = _run(xs[i:], float(cur[0]), spec, lo, hi)
            return first, tail[-1:] if tail.shape[0] else cur
        if np.isnan(x):
            continue
        cur = _step(cur, x, spec, lo, hi, scale)
        keep = np.empty(cur.shape[0], dtype=bool)
        keep[0] = True
        np.not_equal(cur[1:], cur[:-1], out=keep[1:])
        if not keep.all():
            cur, first = cur[keep], first[keep]
    return first, cur


def _apply_transfer(first: np.ndarray, end: np.ndarray, y: float) -> float:
    i = int(np.searchsorted(first, y, side="right")) - 1
    return float(end[max(i, 0)])


def _run(xs: np.ndarray, y: float, spec: SmoothSpec, lo: float, hi: float) -> np.ndarray:
    scale = 10.0**spec.digits
    out = np.empty(xs.shape[0], dtype=np.float64)
    for i, x in enumerate(xs):
        if not np.isnan(x):
            v = spec.decay * y + spec.alpha * x
            v = min(hi, max(lo, v))
            y = math.floor(v * scale + 0.5) / scale
        out[i] = y
    return out


def hot_series(df: DataFrame, key: Sequence[str], ts: str = "timestamp", target_rows: int = DEFAULT_TARGET_ROWS) -> DataFrame:
    """Series with more than ``target_rows`` rows: ``_hot`` (the key), first time and bucket width.

    A bucket of that width holds about ``target_rows`` rows. Counted once and
    written, as later steps read the table several times.
    """
    stats = df.groupBy(_series(key).alias("_hot")).agg(
        F.count(F.lit(1)).alias("_n"), F.min(ts).alias("_t0"), F.max(ts).alias("_t1")
    )
    span = F.col("_t1") - F.col("_t0") + F.lit(1)
    width = F.greatest(F.lit(1).cast("bigint"), F.floor(span * F.lit(float(target_rows)) / F.col("_n")).cast("bigint"))
    return checkpointed(stats.filter(F.col("_n") > F.lit(target_rows)).select("_hot", "_t0", width.alias("_width")))


def series_buckets(df: DataFrame, key: Sequence[str], hot: DataFrame, ts: str = "timestamp") -> DataFrame:
    """Add ``_bucket``, the time bucket within a ``hot`` series (0 for others), and ``_split``, whether it is hot.

    The table of hot series is broadcast up to ``MAX_BROADCAST_SERIES`` rows, so the
    readings are not shuffled for it; a larger one is joined by a shuffle.
    """
    n = hot.count()
    if n == 0:
        return df.withColumns({BUCKET: F.lit(0).cast("bigint"), SPLIT: F.lit(False)})
    joined = df.join(F.broadcast(hot) if n <= MAX_BROADCAST_SERIES else hot, _series(key) == F.col("_hot"), "left")
    split = F.col("_width").isNotNull()
    bucket = F.when(split, F.floor((F.col(ts) - F.col("_t0")) / F.col("_width"))).otherwise(F.lit(0)).cast("bigint")
    return joined.withColumns({BUCKET: bucket, SPLIT: split}).drop("_hot", "_t0", "_width")


_SINGLE = "_single"


def _keyed(df: DataFrame, key: Sequence[str]) -> tuple[DataFrame, list[str]]:
    """An empty key means one series: give it a constant key column."""
    key = list(key)
    if key:
        return df, key
    return df.withColumn(_SINGLE, F.lit(0)), [_SINGLE]


def smooth(
    df: DataFrame,
    value: str | Column,
    spec: SmoothSpec,
    key: Sequence[str] = ("meter_id",),
    order: Sequence[str] = ORDER,
    out: str = "smoothed",
    target_rows: int = DEFAULT_TARGET_ROWS,
    carry: Sequence[str] = (),
) -> DataFrame:
    """Exponential smoothing with rounding and limits, per series, exactly.

    Returns the key, order and ``carry`` columns and ``out`` for every row
    with a time.
    """
    single = not list(key)
    df, key = _keyed(df, key)
    order = list(order)
    carry = [c for c in carry if c not in key + order]
    x = F.col(value) if isinstance(value, str) else value
    rows = df.filter(F.col(order[0]).isNotNull()).select(*key, *order, *carry, x.cast("double").alias("_x"))
    lo, hi = spec.lo, spec.hi
    if lo is None or hi is None:
        # Without limits the output stays between the seed and the inputs.
        ext = rows.agg(F.min("_x").alias("a"), F.max("_x").alias("b")).first()
        if lo is None:
            lo = float(math.floor(min(spec.seed, ext["a"] if ext["a"] is not None else spec.seed)))
        if hi is None:
            hi = float(math.ceil(max(spec.seed, ext["b"] if ext["b"] is not None else spec.seed)))
    hot = hot_series(rows, key, order[0], target_rows)
    b = series_buckets(rows, key, hot, order[0])
    key_ddl = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in b.schema.fields if f.name in key)
    grid = _grid(spec, lo, hi)
    seed = np.array([spec.seed])

    def summarize(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(order, kind="stable")
        bucket = int(pdf[BUCKET].iloc[0])
        starts = seed if bucket == 0 else grid
        first, end = _transfer(pdf["_x"].to_numpy(dtype=np.float64, na_value=np.nan), starts, spec, lo, hi)
        res = pd.DataFrame({k: [pdf[k].iloc[0]] for k in key})
        res[BUCKET] = [bucket]
        res["first"] = [first.tolist()]
        res["end"] = [end.tolist()]
        return res

    # Only series split into several buckets need transfer functions; a
    # single bucket starts from the seed.
    split = b.filter(F.col(SPLIT))
    summary = split.groupBy(*key, BUCKET).applyInPandas(summarize, f"{key_ddl}, {BUCKET} bigint, first array<double>, end array<double>")

    def compose(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(BUCKET)
        y = spec.seed
        starts = []
        for first, end in zip(pdf["first"], pdf["end"]):
            starts.append(y)
            y = _apply_transfer(np.asarray(first), np.asarray(end), y)
        res = pdf[key + [BUCKET]].copy()
        res["_y0"] = starts
        return res

    starts = summary.groupBy(*key).applyInPandas(compose, f"{key_ddl}, {BUCKET} bigint, _y0 double")

    out_fields = [f for f in b.schema.fields if f.name in key + order + carry]
    b = b.drop(SPLIT)
    out_schema = T.StructType(out_fields + [T.StructField(out, T.DoubleType())])
    out_names = [f.name for f in out_fields]

    def replay(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(order, kind="stable")
        first_y0 = pdf["_y0"].iloc[0]
        y0 = spec.seed if pd.isna(first_y0) else float(first_y0)
        ys = _run(pdf["_x"].to_numpy(dtype=np.float64, na_value=np.nan), y0, spec, lo, hi)
        res = pdf[out_names].copy()
        res[out] = ys
        return res

    if hot.isEmpty():
        joined = b.withColumn("_y0", F.lit(None).cast("double"))
    else:
        joined = b.join(starts, [*key, BUCKET], "left")
    res = joined.groupBy(*key, BUCKET).applyInPandas(replay, out_schema)
    return res.drop(_SINGLE) if single else res


def smooth_solar(r: DataFrame, target_rows: int = DEFAULT_TARGET_ROWS) -> DataFrame:
    """Per meter, smoothed solar output (alpha 0.4, limits 0 to 300 kW, 2 dp)."""
    return smooth(r, "solar_kw", SOLAR, out="smoothed_solar_kw", target_rows=target_rows)


def dynamic_price(r: DataFrame, target_rows: int = DEFAULT_TARGET_ROWS) -> DataFrame:
    """Per meter dynamic tariff: target from demand, renewables and peak, then smoothed."""
    timed = r.filter(F.col("timestamp").isNotNull()).withColumn("target_price", price_target_expr())
    return smooth(timed, "target_price", PRICE, out="dynamic_price", target_rows=target_rows, carry=["target_price"])
