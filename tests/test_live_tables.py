"""Tables kept while the topic streams in equal what all messages together give, in any order, with repeats and after a stop."""

import os
from collections import defaultdict
from datetime import datetime, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from gridlake.functions.decode import decode_readings, parse_messages
from gridlake.functions.rules import is_valid, zone_code
from gridlake.operators import gold
from gridlake.plans import streams
from gridlake.schema import TOPIC_SCHEMA
from gridlake.sources import sinks
from gridlake.sources.tables import read_messages, read_meters


@pytest.fixture(scope="module")
def messages(spark, odd):
    return read_messages(spark, odd).toPandas()


@pytest.fixture(scope="module")
def decoded(spark, odd):
    return decode_readings(read_messages(spark, odd)).collect()


def _streamed(spark, odd, tmp_path, messages, job, parts=5, **options):
    """The job's result after a run over some files and a second one, on the same target, over the rest."""
    root = str(tmp_path / "landed")
    read_meters(spark, odd).write.parquet(os.path.join(root, "meters.parquet"))
    for n, rows in enumerate(np.array_split(np.arange(len(messages)), parts)):
        part = spark.createDataFrame(messages.iloc[rows], TOPIC_SCHEMA).coalesce(1)
        part.write.mode("append").parquet(os.path.join(root, "meter_messages.parquet"))
        if n == parts // 2:
            job(spark, root, target=str(tmp_path / "tables"), files_per_trigger=1, **options)
    found = [tuple(r) for r in job(spark, root, target=str(tmp_path / "tables"), files_per_trigger=1, **options).collect()]
    again = [tuple(r) for r in job(spark, root, target=str(tmp_path / "tables"), **options).collect()]
    assert sorted(again, key=str) == sorted(found, key=str)
    return found


def _with_repeats(messages, seed):
    """All messages in some order, and a fifth of them again."""
    return pd.concat([messages.sample(frac=1, random_state=seed), messages.sample(frac=0.2, random_state=seed + 1)])


def _spells(times, gap):
    found = []
    for t in sorted(times):
        if found and t - found[-1][1] <= gap:
            found[-1][1] = t
        else:
            found.append([t, t])
    return found


@pytest.mark.parametrize("seed", [1, 2])
def test_zone_alerts_do_not_depend_on_the_order_of_messages(spark, odd, tmp_path, messages, decoded, seed):
    zones = {r.meter_id: r.zone for r in read_meters(spark, odd).select("meter_id", zone_code("grid_zone").alias("zone")).collect() if r.zone}
    reports = defaultdict(set)
    for r in decoded:
        if r.event_time and r.fault_num is not None and r.fault_num >= 3 and r.meter_id in zones:
            reports[zones[r.meter_id]].add((r.event_time, r.meter_id))
    expected = set()
    for zone, seen in reports.items():
        for start, end in _spells([t for t, _ in seen], timedelta(minutes=15)):
            expected.add((zone, start, end, len({m for t, m in seen if start <= t <= end})))
    found = _streamed(spark, odd, tmp_path, _with_repeats(messages, seed), streams.zone_alerts_stream)
    assert len(found) == len(expected) > 5 and set(found) == expected


def test_silence_alarms_do_not_depend_on_the_order_of_messages(spark, odd, tmp_path, messages, decoded):
    heard = defaultdict(list)
    for r in decoded:
        if r.meter_id is not None and r.event_time:
            heard[r.meter_id].append(r.event_time)
    now, day, expected = max(max(t) for t in heard.values()), timedelta(days=1), set()
    for meter, times in heard.items():
        spells = _spells(times, day)
        expected |= {(meter, a[1], b[0]) for a, b in zip(spells, spells[1:])}
        if now - spells[-1][1] > day:
            expected.add((meter, spells[-1][1], None))
    found = _streamed(spark, odd, tmp_path, _with_repeats(messages, 3), streams.silent_meter_alarms_stream)
    assert len(found) == len(expected) > 0 and set(found) == expected


def test_readings_sent_again_give_no_row(spark, odd, tmp_path, messages):
    order = ["kafka_timestamp", "kafka_partition", "kafka_offset"]
    valid = decode_readings(read_messages(spark, odd)).where(is_valid()).dropna(subset=["meter_id", "seq"]).toPandas().sort_values(order)
    first = valid.groupby(["meter_id", "seq"], sort=False).head(1)
    known = {(m, s): t for m, s, t in zip(first.meter_id, first.seq, first.kafka_timestamp)}
    found = _streamed(spark, odd, tmp_path, messages.sort_values(order), streams.silver_dedup_stream)
    rows = {(r[0], r[1]) for r in found}
    assert len(rows) == len(found) and rows >= set(zip(first.kafka_partition, first.kafka_offset))
    arrived = {(p, o): t for p, o, t in zip(valid.kafka_partition, valid.kafka_offset, valid.kafka_timestamp)}
    later = [(r[2], r[3], arrived[r[:2]]) for r in found if r[:2] not in set(zip(first.kafka_partition, first.kafka_offset))]
    assert all(t - known[m, s] > timedelta(hours=1) for m, s, t in later)


def test_error_rate_is_summed_from_the_batches_reports(spark, odd, tmp_path, messages):
    parsed = parse_messages(read_messages(spark, odd))
    total, undecoded = parsed.count(), parsed.where(~F.col("is_object")).count()
    valid = parsed.where(F.col("is_object") & is_valid()).count()
    found = _streamed(spark, odd, tmp_path, messages, streams.live_error_rate)
    failed = total - valid
    assert found == [(total, undecoded, failed - undecoded, pytest.approx(100 * failed / total))]
    assert sinks.read_batches(spark, str(tmp_path / "tables" / "tables" / "reports")).count() == 5
    assert sinks.read_batches(spark, str(tmp_path / "tables" / "tables" / "silver")).count() == valid


def test_late_messages_are_set_aside_and_put_facts_right(spark, odd, tmp_path, messages):
    ordered = messages.sort_values("kafka_timestamp")
    found = {r[0]: r[1:] for r in _streamed(spark, odd, tmp_path, ordered, streams.late_readings_repair)}
    facts = gold.fact_grid_metrics(decode_readings(read_messages(spark, odd))).collect()
    assert len(found) == len(facts)
    for r in facts:
        power, solar, fault, temperature, count, late = found[r.aggregated_timestamp]
        assert (fault, count) == (r.max_fault_num, r.event_count) and 0 <= late <= count
        for got, exact in ((power, r.avg_power_kw), (solar, r.total_solar_generated), (temperature, r.avg_temperature_c)):
            assert got == (exact if exact is None else pytest.approx(exact))
    tables = str(tmp_path / "tables" / "tables")
    late = sinks.read_batches(spark, f"{tables}/late")
    published = sinks.read_batches(spark, f"{tables}/facts")
    waiting = sinks.read_newest_batch(spark, f"{tables}/open")
    assert late.count() > 0 and waiting.count() < 10 and published.count() == published.select("minute_start").distinct().count()
    on_time = published.agg(F.sum("event_count")).first()[0] + waiting.agg(F.sum("event_count")).first()[0]
    assert on_time + late.count() == sum(r.event_count for r in facts)


@pytest.mark.parametrize("job", ["fact_with_price_stream", "zone_alerts_stream", "silent_meter_alarms_stream", "silver_dedup_stream", "live_error_rate", "late_readings_repair"])
def test_an_empty_topic_gives_an_empty_table(spark, odd, tmp_path, job):
    read_meters(spark, odd).write.parquet(str(tmp_path / "meters.parquet"))
    spark.createDataFrame([], TOPIC_SCHEMA).write.parquet(str(tmp_path / "meter_messages.parquet"))
    found = getattr(streams, job)(spark, str(tmp_path))
    assert [tuple(r) for r in found.collect()] == ([(0, 0, 0, 0.0)] if job == "live_error_rate" else [])
