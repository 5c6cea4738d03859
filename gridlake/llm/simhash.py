"""Near-duplicate documents by SimHash and the generalised pigeonhole principle.

A document's fingerprint has 64 bits, each the majority of that bit over the hashes of
its word shingles. Documents link if their fingerprints differ in few bits.

The bits are split into groups of correlated bits, and each group gets its own number
of tolerated bits. If these numbers, each plus one, add up to the allowed distance plus
one, two linked fingerprints must agree within tolerance in at least one group. Dynamic
programming spends the tolerance where the fewest candidates are expected, estimated over
all fingerprints. Each fingerprint is filed under every value its tolerance allows, and
those that meet are verified over all 64 bits.

Only distinct fingerprints are compared, and a bucket passes on a spanning forest of its
links, so a large group of copies costs no pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations
from math import comb

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridlake.llm.components import components, join_frequent
from gridlake.session import checkpointed
from gridlake.sources.tables import read_table

BITS = 64
SHINGLE = 4
DISTANCE = 4
_SEED = 42
#: Fingerprints of one bucket compared in one task; larger buckets are cut into pairs of blocks.
BLOCK = 4096
_ROLLS = 16


def fingerprint(text: str | None, shingle: int = SHINGLE) -> int:
    """SimHash of a text as a signed 64-bit number; 0 without words."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    joined, ends = b" ".join(words), np.cumsum([len(w) + 1 for w in words]) - 1
    n = max(len(words) - shingle + 1, 1)
    starts = np.concatenate([[0], ends[: n - 1] + 1])
    stops = ends[min(shingle, len(words)) - 1 :]
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(joined[a:b], _SEED) for a, b in zip(starts.tolist(), stops.tolist())), np.uint64, n)
    counts = np.zeros(BITS, np.int64)
    for part in np.split(hashes, range(65536, n, 65536)):
        counts += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    bits = np.packbits(counts * 2 > n, bitorder="little")
    return int(bits.view(np.int64)[0])


def with_fingerprints(docs: DataFrame, text: str = "text", shingle: int = SHINGLE, name: str = "simhash") -> DataFrame:
    """``docs`` with the SimHash of each whole text. A null text counts as empty."""

    def hashed(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([fingerprint(t, shingle) for t in texts], dtype="int64")

    return docs.withColumn(name, F.pandas_udf(hashed, "long")(F.col(text)))


def _bits(values: np.ndarray) -> np.ndarray:
    return np.unpackbits(values.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")


def _summed(prints: DataFrame, measure, size: int) -> np.ndarray:
    """Sum over all batches of ``measure``, which gives ``size`` numbers; only the sums reach the driver."""

    def each(batches):
        total = np.zeros(size)
        for batch in batches:
            total += measure(batch.column(0).to_numpy(zero_copy_only=False).astype(np.int64))
        yield pa.RecordBatch.from_arrays([pa.array(range(size), pa.int32()), pa.array(total)], names=["i", "n"])

    found = np.zeros(size)
    for row in prints.select("simhash").mapInArrow(each, "i int, n double").groupBy("i").agg(F.sum("n").alias("n")).collect():
        found[row.i] = row.n
    return found


def group_bits(joint: np.ndarray, total: float, groups: int) -> list[list[int]]:
    """Split the bits into groups of near-equal size, correlated bits together."""
    share = np.diag(joint) / max(total, 1)
    spread = np.sqrt(np.maximum(share * (1 - share), 1e-9))
    alike = np.abs(joint / max(total, 1) - np.outer(share, share)) / np.outer(spread, spread)
    left, found = set(range(BITS)), []
    for g in range(groups):
        size = len(left) // (groups - g)
        group = [max(left, key=lambda b: alike[b, sorted(left)].sum())]
        left.discard(group[0])
        while len(group) < size:
            group.append(max(left, key=lambda b: alike[b, group].sum()))
            left.discard(group[-1])
        found.append(sorted(group))
    return found


def allocate(costs: list[list[float]], units: int) -> list[int]:
    """Units per group (a group with ``u`` tolerates ``u - 1`` bits, 0 leaves it out) of least total cost."""
    best = {0: (0.0, [])}
    for cost in costs:
        best = {
            total: min((best[total - u][0] + cost[u], best[total - u][1] + [u]) for u in range(total + 1) if total - u in best)
            for total in range(units + 1)
        }
    return best[units][1]


def plan_groups(prints: DataFrame, distance: int) -> list[tuple[list[int], int]]:
    """Bit groups and the bits tolerated in each, at the least expected work. ``prints``: distinct fingerprints."""
    joint = _summed(prints, lambda v: np.append((_bits(v).T.astype(np.float32) @ _bits(v).astype(np.float32)).ravel(), len(v)), BITS**2 + 1)
    total, joint = joint[-1], joint[:-1].reshape(BITS, BITS)
    splits = {n: group_bits(joint, total, n) for n in range(2, distance + 2)}
    flat = [g for split in splits.values() for g in split]

    def distances(values: np.ndarray) -> np.ndarray:
        """How often fingerprints differ from others of the batch in 0, 1, ... bits of each group."""
        seen = np.zeros((len(flat), distance + 1))
        bits = _bits(values)
        for step in range(1, min(_ROLLS + 1, len(values))):
            apart = bits ^ np.roll(bits, step, axis=0)
            for n, g in enumerate(flat):
                seen[n] += np.bincount(apart[:, g].sum(1), minlength=BITS + 1)[: distance + 1]
        return seen.ravel()

    seen = _summed(prints, distances, len(flat) * (distance + 1)).reshape(len(flat), -1)
    near = np.cumsum(seen, axis=1) / max(total * _ROLLS, 1)
    choices, at = [], 0
    for n, split in splits.items():
        costs = []
        for g in split:
            filed = np.cumsum([comb(len(g), r) for r in range(distance + 1)])
            costs.append([0.0] + [total * (20 * filed[r] + total * near[at, r]) for r in range(distance + 1)])
            at += 1
        units = allocate(costs, distance + 1)
        choices.append((sum(c[u] for c, u in zip(costs, units)), [(g, u - 1) for g, u in zip(split, units) if u]))
    return min(choices)[1]


def _filed(prints: DataFrame, plan: list[tuple[list[int], int]]) -> DataFrame:
    """Each fingerprint under every bucket its groups' tolerances allow; ``exact`` marks its own value."""
    masks = []
    for n, (group, tolerated) in enumerate(plan):
        whole = sum(1 << b for b in group)
        flips = [sum(1 << b for b in flip) for r in range(tolerated + 1) for flip in combinations(group, r)]
        masks.append((n, whole, np.array(flips, np.uint64)))

    def each(batches):
        for batch in batches:
            values = batch.column(0).to_numpy(zero_copy_only=False).astype(np.int64).view(np.uint64)
            for n, whole, flips in masks:
                for part in np.array_split(values, max(1, len(values) * len(flips) // 500_000)):
                    keys = ((part & np.uint64(whole))[:, None] ^ flips[None, :]).ravel()
                    yield pa.RecordBatch.from_arrays(
                        [
                            pa.array(np.full(len(keys), n, np.int32)),
                            pa.array(keys.view(np.int64)),
                            pa.array(np.repeat(part.view(np.int64), len(flips))),
                            pa.array(np.tile(np.arange(len(flips)) == 0, len(part))),
                        ],
                        names=["part", "bucket", "simhash", "exact"],
                    )

    return prints.select("simhash").mapInArrow(each, "part int, bucket long, simhash long, exact boolean")


def _forest(values: np.ndarray, a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """As few links as join what the links ``a``-``b`` (row numbers) join."""
    if not len(a):
        return a, b
    names, flat = np.unique(np.concatenate([values[a], values[b]]), return_inverse=True)
    a, b, label = flat[: len(a)], flat[len(a) :], np.arange(len(names))
    while True:
        low = np.minimum(label[a], label[b])
        new = label.copy()
        np.minimum.at(new, label[a], low)
        np.minimum.at(new, label[b], low)
        new = new[new[new]]
        if np.array_equal(new, label):
            break
        label = new
    linked = np.flatnonzero(label != np.arange(len(names)))
    return names[linked], names[label[linked]]


def _links(batches, distance: int):
    """Links within each run of equal buckets; a run may go on from one batch to the next."""
    kept = None

    def linked(table: pa.Table):
        part, bucket, side, values = (table.column(c).to_numpy() for c in ("part", "bucket", "side", "simhash"))
        exact = table.column("exact").to_numpy()
        same = np.concatenate([[0], np.cumsum((part[1:] != part[:-1]) | (bucket[1:] != bucket[:-1]) | (side[1:] != side[:-1]))])
        rows, step, pairs, held = np.arange(len(values)), 0, [], 0
        while True:
            step += 1
            rows = rows[rows + step < len(values)]
            rows = rows[same[rows + step] == same[rows]]
            if not len(rows):
                break
            near = (np.bitwise_count(values[rows].view(np.uint64) ^ values[rows + step].view(np.uint64)) <= distance) & (
                exact[rows] | exact[rows + step]
            )
            if near.any():
                pairs.append((values[rows[near]], values[rows[near] + step]))
                held += int(near.sum())
            if held > 1_000_000:  # keep no more links than join the same fingerprints
                pairs = [_joined(pairs)]
                held = len(pairs[0][0])
        a, b = _joined(pairs)
        return pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], names=["node", "root"])

    for batch in batches:
        table = pa.Table.from_batches([batch])
        table = pa.concat_tables([kept, table]) if kept is not None else table
        part, bucket, side = (table.column(c).to_numpy() for c in ("part", "bucket", "side"))
        open_run = (part == part[-1]) & (bucket == bucket[-1]) & (side == side[-1]) if len(part) else np.zeros(0, bool)
        start = len(part) - int(open_run.sum())
        kept = table.slice(start)
        if start:
            yield linked(table.slice(0, start))
    if kept is not None and len(kept):
        yield linked(kept)


def _joined(pairs: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    if not pairs:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    a, b = (np.concatenate([p[n] for p in pairs]) for n in (0, 1))
    both = np.concatenate([a, b])
    return _forest(both, np.arange(len(a)), np.arange(len(a), len(both)))


def link_fingerprints(prints: DataFrame, distance: int = DISTANCE) -> DataFrame:
    """Links (``node``, ``root``) that join all distinct fingerprints at most ``distance`` bits apart."""
    filed = _filed(prints, plan_groups(prints, distance))
    keys = ["part", "bucket"]
    large = filed.groupBy(*keys).count().where(F.col("count") > BLOCK).select(*keys, F.ceil(F.col("count") / BLOCK).cast("int").alias("blocks"))
    own = F.pmod(F.xxhash64("simhash"), F.col("blocks")).cast("int")
    # Every pair of blocks of a large bucket meets on one side: row a holds (a, 0..n-1), unordered.
    sides = F.when(F.col("blocks").isNull(), F.array(F.lit(0))).otherwise(F.transform(
        F.sequence(F.lit(0), F.col("blocks") - 1),
        lambda other: F.least(own, other) * F.col("blocks") + F.greatest(own, other),
    ))
    dealt = filed.join(large, keys, "left").select(*keys, "simhash", "exact", F.explode(sides).alias("side"))
    by_bucket = dealt.repartition(*keys, "side").sortWithinPartitions(*keys, "side")
    return by_bucket.mapInArrow(lambda batches: _links(batches, distance), "node long, root long")


def _grouped(docs: DataFrame, key: str, text: str, shingle: int, distance: int) -> DataFrame:
    """Per document ``key``, ``content`` (a hash of its text), ``simhash`` and ``component_id``."""
    texts = docs.select(F.col(f"`{key}`").alias("key"), F.xxhash64(F.coalesce(F.col(f"`{text}`"), F.lit(""))).alias("content"), F.col(f"`{text}`").alias("text"))
    marked = checkpointed(with_fingerprints(texts, shingle=shingle).drop("text"))
    prints = checkpointed(marked.groupBy("simhash").agg(F.min("key").alias("lowest"), F.count("*").alias("copies")))
    roots = components(link_fingerprints(prints, distance))
    placed = checkpointed(prints.join(roots, prints["simhash"] == roots["node"], "left").select("simhash", "lowest", "copies", F.coalesce("root", "simhash").alias("root")))
    named = checkpointed(placed.groupBy("root").agg(F.min("lowest").alias("component_id"), F.count("*").alias("times")))
    found = join_frequent(placed, named, "root").select("simhash", "component_id", F.col("copies").alias("times"))
    return join_frequent(marked, checkpointed(found), "simhash")


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", shingle: int = SHINGLE, distance: int = DISTANCE) -> DataFrame:
    """Per document: ``key``, ``simhash`` and ``component_id``, the smallest key it reaches over links.

    Null and empty texts share the fingerprint 0. A null key is kept, and names a
    component only if no other key is there. Repeated rows stay. Other columns are ignored.
    """
    return _grouped(docs, key, text, shingle, distance).select(F.col("key").alias(key), "simhash", "component_id")


def drop_near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", shingle: int = SHINGLE, distance: int = DISTANCE) -> DataFrame:
    """``docs`` with one document of each group of near-duplicates: that of the smallest key.

    Keys decide; the texts are only read again at the end. They are shuffled only if rows
    are repeated whole, to keep one of them.
    """
    groups = checkpointed(_grouped(docs, key, text, shingle, distance))
    best = F.min(F.struct(F.col("key").isNull(), "key", "content"))
    kept = groups.groupBy("component_id").agg(best.alias("best")).select(
        F.col("best.key").alias("__key"), F.col("best.content").alias("__content")
    )
    own = F.xxhash64(F.coalesce(F.col(f"`{text}`"), F.lit("")))
    found = docs.join(kept, F.col(f"`{key}`").eqNullSafe(F.col("__key")) & (own == F.col("__content")), "left_semi")
    if groups.groupBy("key", "content").count().where("count > 1").isEmpty():
        return found
    return found.withColumn("__own", own).dropDuplicates([key, "__own"]).drop("__own")


def document_components(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return near_duplicates(read_table(spark, root, "documents")).select(
        "doc_id", F.lower(F.lpad(F.hex("simhash"), 16, "0")).alias("fingerprint"), "component_id"
    )
