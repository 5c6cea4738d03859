"""Bucketed ordered operators against straightforward sequential versions.

Narrow buckets and a small ``target_rows`` force many buckets per meter, so the
values that cross bucket edges are exercised.
"""

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from gridlake.operators import layers, sequential
from gridlake.sources.tables import read_readings

ORDER = ["timestamp", "seq", "received_at"]


def _round(x, d):
    s = 10.0**d
    return math.floor(x * s + 0.5) / s


@pytest.fixture(scope="module")
def readings(spark, odd):
    return read_readings(spark, odd)


@pytest.fixture(scope="module")
def valid_pdf(readings):
    v = layers.valid_readings(readings).filter(F.col("timestamp").isNotNull())
    return v.toPandas().sort_values(["meter_id"] + ORDER, kind="stable")


def _brute_prev(pdf):
    pdf = pdf.copy()
    pdf["prev"] = pdf.groupby("meter_id")["power_kw"].shift(1)
    return pdf


def test_previous_power_crosses_buckets(readings, valid_pdf):
    v = layers.valid_readings(readings)
    got = sequential.power_spike(v, bucket_seconds=600).select("meter_id", "seq", "timestamp", "received_at", "prev_power_kw", "spike_pct").toPandas()
    exp = _brute_prev(valid_pdf)
    assert len(got) == len(exp)
    # Rows tying on the full order key may come in any order; compare per key.
    got = got.sort_values(["meter_id"] + ORDER).reset_index(drop=True)
    exp = exp.sort_values(["meter_id"] + ORDER).reset_index(drop=True)
    ties = exp.duplicated(["meter_id"] + ORDER, keep=False)
    a = got["prev_power_kw"][~ties].to_numpy()
    b = exp["prev"][~ties].to_numpy()
    assert np.allclose(a, b, equal_nan=True)
    assert got["prev_power_kw"].isna().sum() == exp["meter_id"].nunique()


def _brute_code(pdf):
    out = []
    for _, g in pdf.groupby("meter_id", sort=False):
        prev = None
        for p, v, i in zip(g["power_kw"], g["voltage_v"], g["current_a"]):
            fl = _round((v - 230) / 230 * 100, 2)
            if prev is None:
                c = 2 if i > 500 else 0
            else:
                spike = abs(p - prev) / max(prev, 1) * 100
                if spike > 50 or fl < -10:
                    c = 3
                elif i > 500:
                    c = 2
                elif -10 <= fl < -5:
                    c = 1
                else:
                    c = 0
            out.append(c)
            prev = p
    return out


def test_classify_faults_matches_sequential_rules(readings, valid_pdf):
    v = layers.valid_readings(readings)
    got = sequential.classify_faults(v, bucket_seconds=600).groupBy("rule_fault_num").count().toPandas()
    exp = pd.Series(_brute_code(valid_pdf)).value_counts()
    got = got.set_index("rule_fault_num")["count"]
    for code in range(4):
        assert int(got.get(code, 0)) == int(exp.get(code, 0))


def _brute_smooth(xs, spec):
    y = spec.seed
    out = []
    for x in xs:
        if x is not None and not (isinstance(x, float) and math.isnan(x)):
            v = spec.decay * y + spec.alpha * x
            if spec.hi is not None:
                v = min(spec.hi, v)
            if spec.lo is not None:
                v = max(spec.lo, v)
            y = _round(v, spec.digits)
        out.append(y)
    return out


def test_smooth_solar_exact_across_buckets(readings):
    pdf = readings.filter(F.col("timestamp").isNotNull()).select("meter_id", *ORDER, "solar_kw").toPandas()
    pdf = pdf.sort_values(["meter_id"] + ORDER, kind="stable")
    # Order ties would make the expected path ambiguous; keep untied meters' rows only.
    tied = pdf.duplicated(["meter_id"] + ORDER, keep=False)
    pdf = pdf[~pdf["meter_id"].isin(pdf.loc[tied, "meter_id"])]
    exp = {}
    for m, g in pdf.groupby("meter_id"):
        exp[m] = _brute_smooth(g["solar_kw"].tolist(), sequential.SOLAR)[-1]
    got = sequential.smooth_solar(readings, target_rows=30).toPandas().sort_values(["meter_id"] + ORDER)
    last = got.groupby("meter_id")["smoothed_solar_kw"].last()
    assert exp
    for m, y in exp.items():
        assert last[m] == y


def test_smooth_examples(spark):
    rows = [(1, i, 1_740_000_000 + i, 100.0) for i in range(3)]
    df = spark.createDataFrame(rows, "meter_id long, seq long, timestamp long, solar_kw double").withColumn(
        "received_at", F.current_timestamp()
    )
    got = sequential.smooth_solar(df, target_rows=1).orderBy("seq").select("smoothed_solar_kw").toPandas()
    assert got["smoothed_solar_kw"].tolist() == [40.0, 64.0, 78.4]


def test_dynamic_price_example(spark):
    # Hour 18 UTC, power 100, renewables 125: target 0.14, first price 0.123.
    ts = 1_740_852_000 + 18 * 3600 - (1_740_852_000 % 86400)
    df = spark.createDataFrame(
        [(1, 1, ts, 100.0, 60.0, 65.0)], "meter_id long, seq long, timestamp long, power_kw double, solar_kw double, wind_kw double"
    ).withColumn("received_at", F.current_timestamp())
    row = sequential.dynamic_price(df).first()
    assert abs(row["target_price"] - 0.14) < 1e-12
    assert row["dynamic_price"] == 0.123


def _brute_episodes(pdf):
    rows = pdf.groupby(["meter_id", "seq", "timestamp"], as_index=False)["fault_num"].max()
    rows["code"] = rows["fault_num"].fillna(0)
    rows = rows.sort_values(["meter_id", "timestamp", "seq"])
    eps = []
    for m, g in rows.groupby("meter_id"):
        cur = None
        for s, t, c in zip(g["seq"], g["timestamp"], g["code"]):
            if c >= 1:
                if cur is None:
                    cur = [m, s, t, t, 0, 0]
                cur[3] = t
                cur[4] += 1
                cur[5] = max(cur[5], c)
            elif cur is not None:
                eps.append(cur)
                cur = None
        if cur is not None:
            eps.append(cur)
    return pd.DataFrame(eps, columns=["meter_id", "start_seq", "t0", "t1", "readings", "worst_fault"])


@pytest.mark.parametrize("bucket_seconds", [60, 7200, 10_000_000])
def test_fault_episodes_across_buckets(readings, valid_pdf, bucket_seconds):
    got = sequential.fault_episodes(layers.valid_readings(readings), bucket_seconds).toPandas()
    exp = _brute_episodes(valid_pdf)
    assert len(got) == len(exp)
    got = got.sort_values(["meter_id", "start_seq", "start_time"]).reset_index(drop=True)
    exp = exp.sort_values(["meter_id", "start_seq", "t0"]).reset_index(drop=True)
    assert (got["readings"].to_numpy() == exp["readings"].to_numpy()).all()
    assert (got["worst_fault"].to_numpy() == exp["worst_fault"].to_numpy()).all()


@pytest.mark.parametrize("find_runs", [sequential.fault_episodes, sequential.voltage_sag_events])
def test_runs_need_no_hash_table_of_readings(readings, find_runs):
    """Each bucket becomes runs in one sorted pass; only the runs found are aggregated."""
    plan = find_runs(layers.valid_readings(readings))._jdf.queryExecution().sparkPlan().toString()
    nodes = [x for x in plan.splitlines() if "Window [" in x or "Aggregate(" in x]
    first_window = next(i for i, x in enumerate(nodes) if "Window [" in x)
    assert first_window > 0
    assert not any("Aggregate(" in x for x in nodes[first_window:])


def test_sag_events_keep_their_extremes_across_buckets(spark):
    volts = [230.0, 215.0, 210.0, 216.0, 230.0, 200.0, 201.0, 230.0, 217.0, 216.0, 214.0]
    rows = [(1, i, 3590 + 4 * i, v) for i, v in enumerate(volts)]
    df = spark.createDataFrame(rows, "meter_id long, seq long, timestamp long, voltage_v double").withColumn(
        "received_at", F.timestamp_seconds("timestamp")
    )
    for bucket_seconds in (4, 10, 3600, 100_000):
        got = sequential.voltage_sag_events(df, bucket_seconds=bucket_seconds).orderBy("start_seq").collect()
        assert [(r["start_seq"], r["readings"], r["min_voltage_v"]) for r in got] == [(1, 3, 210.0), (8, 3, 214.0)]
        assert [r["deepest_fluct_pct"] for r in got] == [-8.7, -6.96]


def test_full_readings_are_shuffled_once(spark, readings):
    """Without broadcasts, only one exchange carries columns that no edge table needs."""
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = sequential.power_spike(layers.valid_readings(readings))._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    lines = plan.splitlines()
    below = [next(x for x in lines[i + 1 :] if "Project" in x or "Aggregate" in x or "Sort" in x) for i, x in enumerate(lines) if "Exchange hashpartitioning" in x]
    assert sum("solar_kw" in x for x in below) == 1
