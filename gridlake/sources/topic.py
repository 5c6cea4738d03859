"""The reading topic as a batch or streaming source.

Production reads Kafka (``format="kafka"`` with ``subscribe`` and
``kafka.bootstrap.servers`` among the options); a folder of landed topic
files (``kafka_partition``, ``kafka_offset``, ``kafka_timestamp``, ``value``)
serves replays and tests. Both come out with the same four columns. No
consumer group is set and the start offset is a parameter.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridlake.schema import TOPIC_SCHEMA
from gridlake.session import prepare

TOPIC_COLUMNS = ["kafka_partition", "kafka_offset", "kafka_timestamp", "value"]


def _from_kafka(df: DataFrame) -> DataFrame:
    return df.select(
        F.col("partition").alias("kafka_partition"),
        F.col("offset").alias("kafka_offset"),
        F.col("timestamp").alias("kafka_timestamp"),
        F.col("value").cast("string").alias("value"),
    )


def read_topic_stream(
    spark: SparkSession,
    path: str | None = None,
    format: str = "parquet",
    starting_offsets: str = "latest",
    max_files_per_trigger: int | None = None,
    **options: str,
) -> DataFrame:
    """Subscribe to the reading topic as a streaming DataFrame."""
    reader = prepare(spark).readStream
    if format == "kafka":
        reader = reader.format("kafka").option("startingOffsets", starting_offsets)
        return _from_kafka(reader.options(**options).load())
    reader = reader.format(format).schema(TOPIC_SCHEMA).options(**options)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(path).select(*TOPIC_COLUMNS)


def read_topic_batch(spark: SparkSession, path: str | None = None, format: str = "parquet", **options: str) -> DataFrame:
    """The topic's retained messages as a batch DataFrame."""
    reader = prepare(spark).read
    if format == "kafka":
        reader = reader.format("kafka").option("startingOffsets", "earliest")
        return _from_kafka(reader.options(**options).load())
    return reader.format(format).schema(TOPIC_SCHEMA).options(**options).load(path).select(*TOPIC_COLUMNS)
