"""Sinks: append tables, keyed upsert tables and the layer reader.

Parquet folders cannot ``MERGE``, so a keyed table is a folder of batch
directories ``batch_id=N``. A batch writes the new versions of the keys it
touched by overwriting its own directory, which makes a replay of the same
batch harmless; readers take the row of the newest batch per key. A table
whose groups are replaced whole (all versions of one meter, say) reads the
rows of each group's newest batch, so versions that a later batch no longer
produces disappear.

Reads would grow with the number of batches, so :func:`compact` writes the
current state as a snapshot ``_snapshots/upto=N``; readers then take that
snapshot (as batch ``N``) plus only the batches after it. Older batch
folders are left in place and no longer read.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridlake.sources import storage

BATCH_COL = "batch_id"


def _batch_dir(root: str, batch_id: int) -> str:
    return os.path.join(root, f"{BATCH_COL}={int(batch_id)}")


def write_batch(df: DataFrame, root: str, batch_id: int, partition_by: Sequence[str] = ()) -> None:
    """Write one batch of a keyed table, replacing an earlier write of it.

    With ``partition_by`` the rows are clustered by those columns first, so
    each partition folder gets one file per batch instead of one per task.
    """
    w = (df.repartition(*partition_by) if partition_by else df).write.mode("overwrite")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(_batch_dir(root, batch_id))


SNAPSHOTS = "_snapshots"


def latest_snapshot(spark: SparkSession, root: str, below: int | None = None) -> int | None:
    """Batch of the newest complete snapshot, older than batch ``below`` if given."""
    done = storage.numbered(spark, os.path.join(root, SNAPSHOTS), "upto", complete=True)
    return max((n for n in done if below is None or n < below), default=None)


def read_batches(
    spark: SparkSession, root: str, schema=None, below: int | None = None, before: int | None = None
) -> DataFrame | None:
    """Rows of the newest snapshot and later batches, with their ``batch_id``.

    Batch folders are read by path, so older ones are never listed. A job that writes
    snapshot ``N`` passes ``below=N`` and thus never reads what it is about to replace;
    one that writes batch ``N`` passes ``before=N`` and sees the table as it was then.
    None when nothing is written yet.
    """
    upto = latest_snapshot(spark, root, below if before is None else before)
    later = [n for n in storage.numbered(spark, root, BATCH_COL) if (upto is None or n > upto) and (before is None or n < before)]
    reader = spark.read if schema is None else spark.read.schema(schema)
    rows = None
    if later:
        rows = reader.option("basePath", root).parquet(*[_batch_dir(root, n) for n in later])
        rows = rows.withColumn(BATCH_COL, F.col(BATCH_COL).cast("bigint"))
    if upto is None:
        return rows
    snap = spark.read.parquet(os.path.join(root, SNAPSHOTS, f"upto={upto}")).withColumn(BATCH_COL, F.lit(upto).cast("bigint"))
    return snap if rows is None else rows.unionByName(snap.select(rows.columns))


def read_newest_batch(spark: SparkSession, root: str, before: int | None = None) -> DataFrame | None:
    """Rows of the newest batch alone, for tables that each batch writes anew; None if there is none."""
    done = [n for n in storage.numbered(spark, root, BATCH_COL, complete=True) if before is None or n < before]
    return spark.read.parquet(_batch_dir(root, done[-1])) if done else None


def compact(spark: SparkSession, root: str, current: DataFrame, upto: int, partition_by: Sequence[str] = ()) -> None:
    """Write ``current`` (the table's state through batch ``upto``) as a snapshot."""
    w = (current.repartition(*partition_by) if partition_by else current).write.mode("overwrite")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(os.path.join(root, SNAPSHOTS, f"upto={int(upto)}"))


def latest_by_key(rows: DataFrame, keys: Sequence[str], order: str = BATCH_COL) -> DataFrame:
    """Newest row per key. One shuffle on the keys."""
    w = Window.partitionBy(*keys).orderBy(F.col(order).desc())
    return rows.withColumn("_rn", F.row_number().over(w)).filter("_rn = 1").drop("_rn")


def read_keyed(
    spark: SparkSession, root: str, keys: Sequence[str], schema=None, below: int | None = None, before: int | None = None
) -> DataFrame | None:
    """Current state of a keyed table: the newest batch's row for every key."""
    rows = read_batches(spark, root, schema, below, before)
    if rows is None:
        return None
    return latest_by_key(rows, keys).drop(BATCH_COL)


def append_stream(df: DataFrame, path: str, checkpoint: str, trigger: dict | None = None, name: str | None = None):
    """Start an append-only file sink; the checkpoint makes it exactly-once."""
    w = df.writeStream.format("parquet").option("path", path).option("checkpointLocation", checkpoint)
    w = w.outputMode("append")
    if name:
        w = w.queryName(name)
    return w.trigger(**(trigger or {"availableNow": True})).start()


def jdbc_append_stream(
    df: DataFrame,
    url: str,
    table: str,
    checkpoint: str,
    properties: dict | None = None,
    batch_size: int = 100,
    trigger: dict | None = None,
):
    """Append each micro-batch to a JDBC table in batched inserts.

    JDBC appends are not idempotent, so a replayed micro-batch may insert
    twice; give the table a unique key on the message id to reject repeats.
    """
    props = dict(properties or {})
    props.setdefault("batchsize", str(batch_size))

    def _write(batch: DataFrame, batch_id: int) -> None:
        batch.write.jdbc(url, table, mode="append", properties=props)

    w = df.writeStream.outputMode("append").option("checkpointLocation", checkpoint).foreachBatch(_write)
    return w.trigger(**(trigger or {"processingTime": "5 seconds"})).start()


def upsert_stream(
    df: DataFrame,
    root: str,
    checkpoint: str,
    trigger: dict | None = None,
    output_mode: str = "update",
    keys: Sequence[str] | None = None,
    compact_every: int = 20,
):
    """Start a keyed sink: every micro-batch becomes one idempotent batch directory.

    With ``keys``, every ``compact_every`` batches the table's state is
    snapshotted, so reads stay proportional to the state, not the history.
    """

    def _write(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, root, batch_id)
        if keys and compact_every and batch_id > 0 and batch_id % compact_every == 0:
            spark = batch.sparkSession
            current = read_keyed(spark, root, keys, below=batch_id)
            compact(spark, root, current, batch_id)

    w = df.writeStream.outputMode(output_mode).option("checkpointLocation", checkpoint).foreachBatch(_write)
    return w.trigger(**(trigger or {"availableNow": True})).start()


#: Marks a row that takes its key out of a merged table.
REMOVED = "removed"


def read_merged(spark: SparkSession, root: str, keys: Sequence[str], before: int | None = None) -> DataFrame | None:
    """Rows of a table kept by :func:`merge_batch`; with ``before`` as they were before that batch. None if it was never written."""
    rows = read_keyed(spark, root, keys, before=before)
    return None if rows is None else rows.where(~F.col(REMOVED)).drop(REMOVED)


def merge_batch(
    changed: DataFrame, root: str, batch_id: int, keys: Sequence[str], compact_every: int = 20, partition_by: Sequence[str] = ()
) -> None:
    """Write the rows of a keyed table that a batch adds, changes or takes out (``removed``).

    What changed may depend on the table itself, read with ``before=batch_id``, so that a
    replayed batch finds the table as it was and gives the same rows again.
    """
    spark = changed.sparkSession
    write_batch(changed, root, batch_id, partition_by)
    if compact_every and batch_id > 0 and batch_id % compact_every == 0:
        compact(spark, root, read_keyed(spark, root, keys, below=batch_id).where(~F.col(REMOVED)), batch_id, partition_by)


def run_batches(df: DataFrame, checkpoint: str, handle: Callable[[DataFrame, int], None], trigger: dict | None = None):
    """Start a stream that hands each micro-batch with its number to ``handle``."""
    w = df.writeStream.option("checkpointLocation", checkpoint).foreachBatch(handle)
    return w.trigger(**(trigger or {"availableNow": True})).start()


def _versions(spark: SparkSession, path: str) -> list[int]:
    return storage.numbered(spark, path, "version", complete=True)


def write_version(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> int:
    """Write ``df`` as the next version of the table at ``path``; returns its number.

    Earlier versions stay in place, so a rerun never deletes what an earlier
    run wrote; readers of :func:`read_latest_version` see only the newest.
    """
    done = _versions(df.sparkSession, path)
    version = (done[-1] + 1) if done else 0
    w = (df.repartition(*partition_by) if partition_by else df).write.mode("errorifexists")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(os.path.join(path, f"version={version}"))
    return version


def read_latest_version(spark: SparkSession, path: str) -> DataFrame:
    """The newest complete version of a table written by :func:`write_version`."""
    done = _versions(spark, path)
    if not done:
        raise FileNotFoundError(f"no complete version under {path}")
    return spark.read.parquet(os.path.join(path, f"version={done[-1]}"))


def read_layer(spark: SparkSession, path: str, format: str = "parquet", **options: str) -> DataFrame:
    """Scan a stored layer (Parquet folder, catalog table or JDBC) for queries."""
    if format == "table":
        return spark.read.table(path)
    if format == "jdbc":
        return spark.read.format("jdbc").options(dbtable=path, **options).load()
    return spark.read.format(format).options(**options).load(path)
