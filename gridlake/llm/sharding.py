"""Assign rows to numbered shards by jump consistent hashing.

A key's shard follows from the key and the number of shards alone, with no ring
table. A key sits in shard 0 of one shard and jumps on as shards are appended:
from shard ``b`` it next moves when ``floor((b + 1) / u) + 1`` shards exist, where
``u`` is a uniform number drawn from the key and ``b``. Appending one shard to
``n`` thus moves one key in ``n + 1``, always into the new shard.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridlake.sources.tables import read_table

#: Each shard is numbered in this many independent blocks, so no task sorts a whole shard.
BLOCKS = 256
_FIRST_JUMPS = 48


def jump_shard(key: Column, shards: int) -> Column:
    """Shard of ``key`` (any atomic type; null is a key like any other), 0 to ``shards - 1``."""
    if shards < 1:
        raise ValueError("there must be at least one shard")

    def jump(at: Column, steps: int, start: Column) -> Column:
        def step(state: Column, _: Column) -> Column:
            draw = (F.shiftrightunsigned(F.xxhash64(key, state["next"]), 11) + F.lit(1.0)) * F.lit(2.0**-53)
            target = F.floor((state["next"] + F.lit(1)) / draw).cast("long")
            moved = F.struct(state["next"].alias("at"), target.alias("next"))
            return F.when(state["next"] < shards, moved).otherwise(state)

        return F.aggregate(F.sequence(F.lit(1), F.lit(steps)), start, step)

    start = F.struct(F.lit(0).cast("long").alias("at"), F.lit(0).cast("long").alias("next"))
    state = jump(key, min(shards, _FIRST_JUMPS), start)
    if shards > _FIRST_JUMPS:  # about ln(shards) jumps are usual; the rare rest goes on until done
        state = F.when(state["next"] < shards, jump(key, shards, state)).otherwise(state)
    return state["at"].cast("int")


def assign_shards(rows: DataFrame, key: str, shards: int, shard: str = "shard", slot: str = "slot") -> DataFrame:
    """``rows`` with its ``shard`` and ``slot``, the row's place in its shard, gapless from 0.

    Rows of equal keys share a shard. Within a shard, rows are numbered in blocks by
    a hash of the whole row, each block starting where the one before ends. An input
    column named like an added one is replaced.
    """
    rows = rows.drop(shard, slot)
    hashed = [F.to_json(F.struct(f.name)) if "map" in f.dataType.simpleString() else F.col(f"`{f.name}`") for f in rows.schema]
    placed = rows.withColumns({
        shard: jump_shard(F.col(key), shards),
        "__block": F.pmod(F.xxhash64(*hashed), F.lit(BLOCKS)).cast("int"),
    })
    before = Window.partitionBy(shard).orderBy("__block").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        placed.groupBy(shard, "__block").agg(F.count("*").alias("__rows"))
        .select(shard, "__block", F.coalesce(F.sum("__rows").over(before), F.lit(0)).alias("__start"))
    )
    if shards * BLOCKS <= 200_000:
        starts = F.broadcast(starts)  # at most one row per shard and block
    inside = Window.partitionBy(shard, "__block").orderBy(key)
    return (
        placed.withColumn("__rank", F.row_number().over(inside))
        .join(starts, [shard, "__block"])
        .withColumn(slot, F.col("__start") + F.col("__rank") - 1)
        .drop("__block", "__rows", "__start", "__rank")
        .select(*rows.columns, shard, slot)
    )


def shard_documents(spark, root: str, shards: int = 40) -> DataFrame:
    """Shard, slot, size and checksum of every document, and its shard once one more is appended."""
    docs = read_table(spark, root, "documents").select(
        "doc_id",
        (F.coalesce(F.octet_length("text"), F.lit(0)) + 16).cast("long").alias("size"),
        F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"),
    )
    return assign_shards(docs, "doc_id", shards).select(
        "doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot",
        jump_shard(F.col("doc_id"), shards + 1).alias("grown_shard"),
    )
