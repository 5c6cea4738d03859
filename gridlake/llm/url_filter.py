"""Judge URLs by a list of rules, each a host and the start of a path.

A rule fits its host and all subdomains. Each of a URL's host suffixes is looked up among the
listed hosts; only under those that are listed are starts of its path looked up, as long as the
paths listed for that host. Both times a blocked Bloom filter passes on the few
look-ups that may succeed, and an exact join removes false positives. The longest rule wins.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridlake.session import checkpointed
from gridlake.sources.tables import read_table

#: A rule sets four bits within one block of eight 64-bit words.
_WORDS, _PROBES = 8, 4
_RULES_PER_BLOCK = 32
#: Largest filter that is broadcast, in blocks of 64 bytes; a longer list has several, each for a part of the keys.
MAX_BLOCKS = 1 << 20
#: Listed hosts up to this many are broadcast with the lengths of their paths; more are joined by shuffle.
BROADCAST_HOSTS = 100_000

RULES = [
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
]


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z in lower case) and path of a URL; both empty for null or without ``://``."""
    rest = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)\A.*?://(.*)\z", 1)
    host = F.regexp_extract(rest, r"(?s)\A([^/?#]*)", 1)
    path = F.regexp_extract(rest, r"(?s)\A[^/?#]*([^?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), path


def _bits(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Word and mask of each of a hash's probes, within its block."""
    shifts = np.arange(_PROBES, dtype=np.uint64) * np.uint64(9)
    at = (hashes.astype(np.int64).view(np.uint64)[:, None] >> shifts) & np.uint64(511)
    return (at >> np.uint64(6)).astype(np.int64), np.uint64(1) << (at & np.uint64(63))


def _bloom(rules: DataFrame, blocks: int) -> np.ndarray:
    """The filter's words, set block by block in Spark; at most ``MAX_BLOCKS`` rows reach the driver."""
    key = F.col("key")
    at = [F.shiftrightunsigned(key, 9 * n).bitwiseAND(F.lit(511)).cast("int") for n in range(_PROBES)]

    def word(w: int) -> Column:
        masks = [F.when(F.shiftright(a, 6) == w, F.call_function("shiftleft", F.lit(1).cast("long"), a.bitwiseAND(F.lit(63)))).otherwise(F.lit(0)) for a in at]
        return F.bit_or(masks[0].bitwiseOR(masks[1]).bitwiseOR(masks[2]).bitwiseOR(masks[3])).alias(f"w{w}")

    block = F.pmod(F.shiftrightunsigned(key, 36), F.lit(blocks)).alias("block")
    found = np.zeros((blocks, _WORDS), np.int64)
    for row in rules.groupBy(block).agg(*[word(w) for w in range(_WORDS)]).toLocalIterator():
        found[row[0]] = row[1:]
    return found.view(np.uint64)


def may_be_listed(rows: DataFrame, listed: DataFrame) -> DataFrame:
    """``rows`` whose ``key`` is in ``listed``, and a few more."""
    count = listed.count()
    parts = max(1, -(-count // (_RULES_PER_BLOCK * MAX_BLOCKS)))
    if parts > 1:
        rows = checkpointed(rows)
    blocks = max(1, -(-count // (_RULES_PER_BLOCK * parts)))

    def passed(part: int) -> DataFrame:
        own = F.pmod(F.xxhash64("key"), F.lit(parts)) == part
        shared = rows.sparkSession.sparkContext.broadcast(_bloom(listed.where(own), blocks))

        def hit(keys: pd.Series) -> pd.Series:
            hashes = keys.to_numpy(np.int64)
            block = (hashes.view(np.uint64) >> np.uint64(36)) % np.uint64(blocks)
            words, masks = _bits(hashes)
            return pd.Series(((shared.value[block.astype(np.int64)[:, None], words] & masks) == masks).all(1))

        return (rows.where(own) if parts > 1 else rows).where(F.pandas_udf(hit, "boolean")("key"))

    return reduce(DataFrame.union, [passed(part) for part in range(parts)])


def judge_urls(pages: DataFrame, rules: DataFrame, url: str = "url") -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule`` (host and path, null if none fits) and ``verdict``.

    ``rules`` has ``host``, ``path`` and ``verdict``. What no rule fits is allowed. Of
    clashing verdicts for one rule, block wins. Input columns named like an added one are replaced.
    """
    listed_host, listed = F.xxhash64("listed_host"), F.xxhash64("listed_host", "listed_path")
    rules = rules.groupBy(F.lower("host").alias("listed_host"), F.col("path").alias("listed_path")).agg(F.max("verdict").alias("verdict"))
    rules = rules.where("listed_host is not null and listed_path is not null").withColumn("key", listed)
    listed_hosts = rules.groupBy("listed_host").agg(F.collect_set(F.char_length("listed_path")).alias("lengths")).withColumn("key", listed_host)
    host, path = host_and_path(F.col(url))
    pages = pages.drop("host", "path", "rule", "verdict").withColumns({"host": host, "path": path})
    labels = F.split("host", r"\.")
    suffixes = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda n: F.array_join(F.slice(labels, n, F.size(labels)), "."))
    urls = pages.where("host != ''").select("host", "path").distinct()
    under = may_be_listed(urls.withColumn("listed_host", F.explode(suffixes)).withColumn("key", listed_host), listed_hosts).drop("key")
    few = listed_hosts.count() <= BROADCAST_HOSTS
    known = under.join(F.broadcast(listed_hosts) if few else listed_hosts, "listed_host")
    fitting = F.filter("lengths", lambda n: n <= F.char_length("path"))
    starts = known.select("host", "path", "listed_host", F.explode(fitting).alias("n")).select(
        "host", "path", "listed_host", F.substring("path", F.lit(1), F.col("n")).alias("listed_path")
    )
    lookups = may_be_listed(starts.withColumn("key", listed), rules)
    length = F.char_length("listed_host") + F.char_length("listed_path")
    best = F.max_by(F.struct(F.concat("listed_host", "listed_path").alias("rule"), "verdict"), F.struct(length, "listed_host"))
    found = lookups.join(rules.drop("key"), ["listed_host", "listed_path"]).groupBy("host", "path").agg(best.alias("found"))
    return pages.join(found, ["host", "path"], "left").select(
        *[c for c in pages.columns if c not in ("host", "path")], "host", "path", F.col("found.rule").alias("rule"),
        F.coalesce("found.verdict", F.lit("allow")).alias("verdict"),
    )


def judged_pages(spark: SparkSession, root: str) -> DataFrame:
    """Host, path, deciding rule and verdict of every page."""
    rules = spark.createDataFrame(RULES, "host string, path string, verdict string")
    return judge_urls(read_table(spark, root, "pages").select("page_id", "url"), rules).select("page_id", "host", "path", "rule", "verdict")
