"""Replayed messages decode to the stored readings; streamed state equals batch."""

import datetime
import os
import tempfile
import time

import numpy as np
from pyspark.sql import functions as F

from gridlake.functions.decode import decode_readings
from gridlake.operators import layers, sequential
from gridlake.schema import READING_COLUMNS
from gridlake.sources.tables import read_readings
from gridlake.streaming import jobs

FIELDS = [c for c in READING_COLUMNS if c != "received_at"]


def _as_topic(messages):
    return messages.select(
        F.lit(0).alias("kafka_partition"),
        F.monotonically_increasing_id().alias("kafka_offset"),
        F.lit(datetime.datetime(2025, 3, 1)).cast("timestamp").alias("kafka_timestamp"),
        "value",
    )


def test_replayed_messages_decode_exactly(spark, odd):
    r = read_readings(spark, odd)
    # Carry a row identity beside the message to pair input and output; the
    # checkpoint fixes the identities so both sides see the same ones.
    enc = r.select(F.monotonically_increasing_id().alias("rid"), *r.columns).checkpoint()
    msgs = layers.encode_messages(enc, extra=["rid"])
    dec = decode_readings(msgs.withColumn("kafka_offset", F.col("rid"))).withColumnRenamed("kafka_offset", "rid")
    joined = enc.alias("a").join(dec.alias("b"), "rid")
    assert joined.count() == r.count()
    for c in FIELDS:
        diff = joined.filter(~F.col(f"a.{c}").eqNullSafe(F.col(f"b.{c}"))).count()
        assert diff == 0, c


def test_track_series_equals_batch_on_ordered_arrival(spark, sf001):
    r = read_readings(spark, sf001).filter(F.col("timestamp").isNotNull()).dropDuplicates(["meter_id", "timestamp", "seq"])
    folder = tempfile.mkdtemp(prefix="ordered-")
    ts = sorted(x[0] for x in r.select("timestamp").distinct().collect())
    cuts = [ts[0], ts[len(ts) // 3], ts[2 * len(ts) // 3], ts[-1] + 1]
    for i in range(3):
        part = r.filter((F.col("timestamp") >= cuts[i]) & (F.col("timestamp") < cuts[i + 1]))
        _as_topic(layers.encode_messages(part)).coalesce(1).write.parquet(os.path.join(folder, "in", f"p{i}"))
        time.sleep(0.05)
    d = jobs.decoded(jobs.topic_stream(spark, os.path.join(folder, "in", "*"), max_files_per_trigger=1))
    out = os.path.join(folder, "out")
    q = jobs.track_series(d).writeStream.format("parquet").option("path", out).option("checkpointLocation", os.path.join(folder, "ck")).trigger(availableNow=True).start()
    q.awaitTermination()
    got = spark.read.parquet(out).toPandas().set_index(["meter_id", "seq", "timestamp"]).sort_index()
    solar = sequential.smooth_solar(r).toPandas().set_index(["meter_id", "seq", "timestamp"]).sort_index()
    assert len(got) == len(solar)
    assert np.allclose(got["smoothed_solar_kw"], solar.loc[got.index, "smoothed_solar_kw"])
    codes = sequential.classify_faults(layers.valid_readings(r)).toPandas().set_index(["meter_id", "seq", "timestamp"]).sort_index()
    valid = got[got["valid"]]
    assert len(valid) == len(codes)
    assert (valid["fault_num"].astype(int) == codes.loc[valid.index, "rule_fault_num"].astype(int)).all()
    price = sequential.dynamic_price(r).toPandas().set_index(["meter_id", "seq", "timestamp"]).sort_index()
    assert np.allclose(got["dynamic_price"], price.loc[got.index, "dynamic_price"])
