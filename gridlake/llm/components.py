"""Connected components of a graph held as a table of links, and joins that spread frequent keys."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridlake.session import checkpointed


#: Keys with more rows than this, and than one in FREQUENT_SHARE of all, are looked up by broadcast.
FREQUENT_ROWS = 1_000
FREQUENT_SHARE = 100_000


def join_frequent(rows: DataFrame, found: DataFrame, key: str) -> DataFrame:
    """``rows`` with the columns of ``found``, which has one row per ``key`` and in ``times`` how many rows share it.

    Frequent keys, of which there can be but few, are broadcast, so their rows stay where they
    are; all others meet by shuffle. ``rows`` is read twice and should be stored.
    """
    least = max(FREQUENT_ROWS, found.agg(F.coalesce(F.sum("times"), F.lit(0))).first()[0] // FREQUENT_SHARE)
    frequent = F.broadcast(found.where(F.col("times") > least).drop("times"))
    rest = rows.join(frequent.select(key), key, "left_anti").join(found.where(F.col("times") <= least).drop("times"), key)
    return rest.unionByName(rows.join(frequent, key))


def _once(links: DataFrame) -> DataFrame:
    return links.where("node != root").distinct()


def components(links: DataFrame) -> DataFrame:
    """Per linked node its ``root``, the smallest node it can reach. ``links`` has ``node`` and ``root`` (long).

    Alternates two steps until nothing changes: each node hangs its larger
    neighbours, then its smaller ones, under the smallest neighbour. The number of
    links never grows, and each round shuffles links only. Roots have no row.
    """
    found = checkpointed(_once(links))
    state = None
    while True:
        both = found.union(found.select("root", "node").toDF("node", "root"))
        lowest = both.groupBy("node").agg(F.least("node", F.min("root")).alias("lowest"))
        hung = _once(both.join(lowest, "node").where("root > node").select(F.col("root").alias("node"), F.col("lowest").alias("root")))
        down = hung.select(F.greatest("node", "root").alias("node"), F.least("node", "root").alias("root"))
        lowest = down.groupBy("node").agg(F.min("root").alias("lowest"))
        under = down.join(lowest, "node").select(F.col("root").alias("node"), F.col("lowest").alias("root"))
        found = checkpointed(_once(under.union(lowest.select("node", F.col("lowest").alias("root")))))
        now = found.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "root"))).first()
        if now == state:
            return found
        state = now
