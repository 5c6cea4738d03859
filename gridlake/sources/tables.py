"""Readers for the landed tables.

Each reader declares its schema, so the scan never infers one and Spark can
prune columns and push filters into the Parquet reader. ``root`` is the
folder that holds ``<name>.parquet`` (a file or a folder of files).
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from gridlake.schema import METERS_SCHEMA, READINGS_SCHEMA, TOPIC_SCHEMA, ZONE_CHANGES_SCHEMA
from gridlake.session import prepare


def table_path(root: str, name: str) -> str:
    return os.path.join(root, f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str, schema=None) -> DataFrame:
    reader = prepare(spark).read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(root, name))


def read_readings(spark: SparkSession, root: str) -> DataFrame:
    """Readings as landed from the devices, in landing order."""
    return read_table(spark, root, "meter_readings", READINGS_SCHEMA)


def read_messages(spark: SparkSession, root: str) -> DataFrame:
    """The reading topic as landed: partition, offset, append time and body."""
    return read_table(spark, root, "meter_messages", TOPIC_SCHEMA)


def read_meters(spark: SparkSession, root: str) -> DataFrame:
    """The meter registry."""
    return read_table(spark, root, "meters", METERS_SCHEMA)


def read_zone_changes(spark: SparkSession, root: str) -> DataFrame:
    """Change feed of zone location names."""
    return read_table(spark, root, "zone_changes", ZONE_CHANGES_SCHEMA)
