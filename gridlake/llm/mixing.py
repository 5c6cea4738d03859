"""Mix corpus sources to target weights by temperature.

A source with share ``p`` of all tokens gets the weight ``p**a``, normalised. The
exponent ``a`` (1: as found, 0: all sources alike) is found by bisection: the
smallest that keeps the most repeated source within a repetition limit, or the one
that gives a target entropy. The budget is set so that every document is used at
least once; smaller sources are repeated in whole passes plus a part of one.

The order is a block permutation: each pass over a source is shuffled by hash, and
its running token count decides the block of a document. So every block holds each
source in its weight, within one document.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridlake.session import checkpointed
from gridlake.sources.tables import read_table

#: Documents of a source whose tokens are summed up in one task.
ROWS_PER_BUCKET = 2000
#: Sources whose weights are looked up from a broadcast table; more are joined by a shuffle.
BROADCAST_SOURCES = 50_000


def _tokens(text: str) -> Column:
    return F.coalesce(F.regexp_count(F.col(text), F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def solve_exponent(shares: DataFrame, max_repeats: float | None = None, entropy: float | None = None) -> float:
    """Exponent for ``shares`` (column ``share``), by bisection in 15 parts a round.

    ``max_repeats``: passes over the most repeated source per pass over the least
    repeated. ``entropy``: of the weights, in nats; what lies out of reach gives 0 or 1.
    """
    if (max_repeats is None) == (entropy is None):
        raise ValueError("give either max_repeats or entropy")
    share = F.col("share")

    def measure(a: float) -> Column:
        if max_repeats is not None:
            return F.pow(F.min(share) / F.max(share), F.lit(a - 1.0))
        total = F.sum(F.pow(share, F.lit(a)))
        return F.log(total) - F.lit(a) * F.sum(F.pow(share, F.lit(a)) * F.log(share)) / total

    target = max_repeats if max_repeats is not None else entropy
    low, high = 0.0, 1.0  # both measures fall as the exponent grows
    for _ in range(6):
        grid = [low + (high - low) * i / 16 for i in range(17)]
        row = shares.where("share > 0").agg(*[measure(a).alias(f"m{i}") for i, a in enumerate(grid)]).first()
        if row[0] is None or row[0] <= target:
            return low
        met = next((i for i in range(17) if row[i] <= target), None)
        if met is None:
            return high
        low, high = grid[met - 1], grid[met]
    return high


def mix_sources(
    docs: DataFrame,
    source: str = "source",
    text: str = "text",
    max_repeats: float | None = 2.0,
    entropy: float | None = None,
    blocks: int = 1000,
) -> DataFrame:
    """``docs`` in the mixed multiplicity, with ``pass_no``, ``block``, ``weight`` and ``tokens``.

    Sort by ``block`` and a hash to read the mixture. A null source is a source of its
    own. Documents without tokens are used once, in their place of the first pass.
    Repeated rows count each. Input columns named like an added one are replaced.
    """
    added = ["pass_no", "block", "weight", "tokens"]
    docs = docs.drop(*added)
    sized = docs.withColumns({"tokens": _tokens(text), "__source": F.coalesce(F.concat(F.lit("="), F.col(source)), F.lit(""))})
    sums = sized.groupBy("__source").agg(F.sum("tokens").alias("__all"), F.count("*").alias("__docs"))
    stats = checkpointed(sums)
    total = stats.agg(F.sum("__all")).first()[0] or 0
    shares = stats.withColumn("share", F.col("__all") / F.lit(float(max(total, 1))))
    exponent = solve_exponent(shares, max_repeats, entropy)
    largest, norm = shares.where("share > 0").agg(F.max("share"), F.sum(F.pow("share", F.lit(exponent)))).first()
    repeats = F.when(F.col("share") > 0, F.pow(F.col("share") / F.lit(largest or 1.0), F.lit(exponent - 1.0))).otherwise(1.0)
    plan = shares.select(
        "__source",
        "__all",
        F.greatest(F.round(repeats, 9), F.lit(1.0)).alias("__repeats"),
        F.when(F.col("share") > 0, F.pow("share", F.lit(exponent)) / F.lit(norm or 1.0)).otherwise(0.0).alias("weight"),
        F.ceil(F.col("__docs") / ROWS_PER_BUCKET).alias("__buckets"),
    )
    if stats.count() <= BROADCAST_SOURCES:
        plan = F.broadcast(plan)  # else every text would be shuffled by source, the largest into one task
    identity = F.xxhash64(*[F.col(f"`{c}`") for c in docs.columns if "map" not in docs.schema[c].dataType.simpleString()])
    passes = sized.join(plan, "__source").withColumn(
        "pass_no", F.explode(F.sequence(F.lit(0), F.ceil("__repeats").cast("int") - 1))
    ).withColumn("__hash", F.xxhash64(identity, "pass_no"))
    passes = passes.withColumn("__bucket", F.pmod(F.col("__hash"), F.col("__buckets")))
    keys = ["__source", "pass_no", "__bucket"]
    before = Window.partitionBy("__source", "pass_no").orderBy("__bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = passes.groupBy(*keys).agg(F.sum("tokens").alias("__sum")).select(
        *keys, F.coalesce(F.sum("__sum").over(before), F.lit(0)).alias("__start")
    )
    inside = Window.partitionBy(*keys).orderBy("__hash").rowsBetween(Window.unboundedPreceding, 0)
    end = F.col("__start") + F.sum("tokens").over(inside) + F.col("pass_no") * F.col("__all")
    budget = F.col("__repeats") * F.col("__all")
    place = (F.col("__end") - F.col("tokens")) / F.greatest(budget, F.lit(1.0))
    return (
        passes.join(starts, keys)
        .withColumn("__end", end)
        .where((F.col("pass_no") < F.floor("__repeats")) | (F.col("__end") <= budget))
        .withColumn("block", F.least(F.floor(place * blocks), F.lit(blocks - 1)).cast("int"))
        .select(*docs.columns, *added)
    )


def mixed_documents(spark: SparkSession, root: str) -> DataFrame:
    """The mixture of all documents, no source repeated more than twice: ids in place of texts."""
    docs = read_table(spark, root, "documents").select("doc_id", "source", "text")
    return mix_sources(docs).select("doc_id", "source", "tokens", "pass_no", "block", "weight")
