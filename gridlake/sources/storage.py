"""Look into folders of any file system that Spark reaches.

Local paths, ``file:`` URIs and object stores all go through Hadoop's ``FileSystem``.
Errors are raised, so an unreachable store never looks like an empty folder.
"""

from __future__ import annotations

from pyspark.sql import SparkSession


def _open(spark: SparkSession, path: str):
    at = spark._jvm.org.apache.hadoop.fs.Path(path)
    return at.getFileSystem(spark._jsc.hadoopConfiguration()), at


def exists(spark: SparkSession, path: str) -> bool:
    store, at = _open(spark, path)
    return store.exists(at)


def children(spark: SparkSession, path: str) -> list[str]:
    """Names of what ``path`` holds; none if there is no such folder."""
    store, at = _open(spark, path)
    return [s.getPath().getName() for s in store.listStatus(at)] if store.exists(at) else []


def numbered(spark: SparkSession, path: str, field: str, complete: bool = False) -> list[int]:
    """Numbers ``n`` of the folders ``field=n`` in ``path``, ascending; ``complete``: only those written to the end."""
    names = [n for n in children(spark, path) if n.startswith(f"{field}=")]
    return sorted(int(n.split("=", 1)[1]) for n in names if not complete or exists(spark, f"{path}/{n}/_SUCCESS"))
