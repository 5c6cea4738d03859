"""Strict decoding of messages; all bodies here are made up for the test."""

from pyspark.sql import functions as F

from gridlake.functions.decode import bad_field_count, parse_messages
from gridlake.functions.rules import zone_code


def _parsed(spark, *bodies):
    rows = spark.createDataFrame(list(enumerate(bodies)), "n int, value string")
    return parse_messages(rows).withColumn("bad", bad_field_count()).orderBy("n").collect()


def test_only_a_whole_json_object_counts(spark):
    bodies = ['{"meter_id": 1}', '{"meter_id": 1} x', '{"meter_id": 1} {}', '{"meter_id": 1}, "b": {}', "[1]", "null", "", None]
    assert [r["is_object"] for r in _parsed(spark, *bodies)] == [True] + [False] * 7


def test_fault_indicator_is_kept_only_if_sent_as_string(spark):
    sent = ['"bad"', '"3"', "3", "true", '{"a": 1}', "null"]
    found = _parsed(spark, *['{"fault_indicator": %s}' % s for s in sent])
    assert [r["fault_indicator"] for r in found] == ["bad", "3", None, None, None, None]
    assert [r["bad"] for r in found] == [0, 0, 0, 1, 1, 0]


def test_numeric_text_and_large_numbers(spark):
    found = _parsed(spark, *['{"power_kw": %s, "fault_num": %s}' % p for p in [('"1.5"', "2"), ('"1.5d"', "99999999999"), ('"0x1p3"', "1e0")]])
    assert [r["power_kw"] for r in found] == [1.5, None, None]
    assert [r["fault_num"] for r in found] == [2, None, 1]
    assert [r["bad"] for r in found] == [0, 1, 1]


def test_zone_code_loses_all_white_space_around_it(spark):
    assert spark.range(1).select(zone_code(F.lit("\t gz-n-0001 \n"))).first()[0] == "GZ-N-0001"
