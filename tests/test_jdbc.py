"""The JDBC append sink and layer reader against an in-process Derby database."""

import os
import tempfile
import uuid

import pytest
from pyspark.sql import functions as F

from gridlake.functions.decode import decode_readings
from gridlake.functions.rules import is_valid
from gridlake.sources import sinks
from gridlake.sources.tables import read_messages
from gridlake.streaming import jobs

DRIVER = {"driver": "org.apache.derby.iapi.jdbc.AutoloadedDriver"}


def test_silver_stream_appends_to_jdbc(spark, sf001):
    # An in-memory embedded database lives inside this JVM; nothing listens on a port.
    url = f"jdbc:derby:memory:gridlake_{uuid.uuid4().hex[:8]};create=true"
    base = tempfile.mkdtemp(prefix="jdbc-")
    source = os.path.join(sf001, "meter_messages.parquet")
    d = jobs.decoded(jobs.topic_stream(spark, source))
    rows = jobs.silver_rows(d).drop("processed_timestamp")
    q = sinks.jdbc_append_stream(rows, url, "SILVER_VALIDATED_DATA", os.path.join(base, "ck"), DRIVER, trigger={"availableNow": True})
    q.awaitTermination()
    got = sinks.read_layer(spark, "SILVER_VALIDATED_DATA", "jdbc", url=url, **DRIVER)
    expected = decode_readings(read_messages(spark, sf001)).filter(is_valid())
    assert got.count() == expected.count()
    assert got.select("ID").distinct().count() == got.count()
    assert got.agg(F.sum("POWER_KW")).first()[0] == pytest.approx(expected.agg(F.sum("power_kw")).first()[0], rel=1e-12)
