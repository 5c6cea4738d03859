"""Document fingerprints by consistent weighted sampling.

A text is a bag of lower-cased words, each weighted by how often it occurs. For
every sample slot, each word draws two gamma variates and a uniform from its own
hash, which give the word a value that depends only on the word and its weight.
The word with the smallest value fills the slot. Two texts fill a slot alike with
a probability equal to their generalised Jaccard similarity, the sum of the
smaller weights over the sum of the larger ones, so the share of equal slots
estimates it (standard error at most 0.06 with 64 slots).

The draws depend on no text. Each is the sum of two parts, one for the upper and one
for the lower half of the word's hash, so that two small tables of fixed size give
every word draws of its own: two exponential variates add up to a gamma variate, the
logs of a Gamma(3) and a Beta(2, 1) variate to that of a Gamma(2) one. Everything runs
as Spark expressions; the texts themselves are never shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SAMPLES = 64
#: Bits in each half of a word's hash; two different words are taken for one with a chance of 2**-30.
HALF_BITS = 15
#: Parts of each table of draws; under 1 MB each, they reach Spark's driver without passing through block storage.
DRAW_PARTITIONS = 64
_SPACE = r"[\x20\x09-\x0D]+"
_VALUE_SCALE = float(1 << 24)
_MARK_MASK = (1 << 31) - 1


def _uniform(seed: int, slot: Column) -> Column:
    """A number strictly between 0 and 1 for each half of a hash and slot."""
    bits = F.shiftrightunsigned(F.xxhash64("half", slot, F.lit(seed)), 12)
    return (bits + F.lit(0.5)) * F.lit(2.0**-52)


def _draws(spark, samples: int, name: str) -> DataFrame:
    """What the ``upper`` or ``lower`` half of a hash adds to a word's draws: a table of fixed size."""
    first = 1 if name == "upper" else 11
    slots = F.sequence(F.lit(0), F.lit(samples - 1))

    def each(draw) -> Column:
        return F.transform(slots, lambda slot: draw(slot).cast("float"))

    def log_cost(slot: Column) -> Column:
        if name == "upper":
            return F.log(-F.log(_uniform(3, slot) * _uniform(4, slot) * _uniform(5, slot)))
        return F.log(_uniform(first + 2, slot)) / 2

    return spark.range(0, 1 << HALF_BITS, 1, DRAW_PARTITIONS).withColumnRenamed("id", "half").select(
        F.col("half").alias(name),
        each(lambda s: -F.log(_uniform(first, s))).alias(f"{name}_scale"),
        each(log_cost).alias(f"{name}_log_cost"),
        each(lambda s: _uniform(first + 1, s)).alias(f"{name}_shift"),
    )


def _slot(i: int) -> Column:
    """Value of a word in slot ``i`` (high bits) and what marks the word and its step (low bits)."""
    scale, shift, log_cost = (F.get(f"upper_{c}", F.lit(i)) + F.get(f"lower_{c}", F.lit(i)) for c in ("scale", "shift", "log_cost"))
    step = F.floor(F.col("log_weight") / scale + shift)
    log_value = log_cost - scale * (step - shift + F.lit(1.0))
    rank = ((log_value + F.lit(128.0)) * F.lit(_VALUE_SCALE)).cast("long")
    mark = (F.col("term") + F.shiftleft(step, HALF_BITS)).bitwiseAND(F.lit(_MARK_MASK))
    return F.min(F.shiftleft(rank, 31).bitwiseOR(mark))


def fingerprints(texts: DataFrame, keys: list[str], text: str = "text", samples: int = SAMPLES) -> DataFrame:
    """One row per distinct ``keys``: them, ``slots`` (array of int) and ``fingerprint`` (hex).

    A null text counts as empty. Texts without words share one fingerprint.
    Rows that repeat their keys count as one longer text, so ``keys``
    should identify a row. Other columns are ignored, whatever their names. If
    ``texts`` is already partitioned by some of ``keys``, no shuffle is added;
    else one row per key and task is shuffled.
    """
    renamed = {k: f"key_{n}" for n, k in enumerate(keys)}
    words = texts.select(
        *[F.col(k).alias(v) for k, v in renamed.items()],
        F.explode(F.split(F.lower(F.coalesce(F.col(text), F.lit(""))), _SPACE)).alias("word"),
    )
    term = F.when(F.col("word") != "", F.xxhash64("word").bitwiseAND(F.lit((1 << 2 * HALF_BITS) - 1)))
    weighted = (
        words.select(*renamed.values(), term.alias("term"))
        .groupBy(*renamed.values(), "term")
        .agg(F.log(F.count("*").cast("double")).alias("log_weight"))
    )
    filled = (
        weighted.withColumns({
            "upper": F.shiftright("term", HALF_BITS), "lower": F.col("term").bitwiseAND(F.lit((1 << HALF_BITS) - 1))
        })
        .join(F.broadcast(_draws(texts.sparkSession, samples, "upper")), "upper", "left")
        .join(F.broadcast(_draws(texts.sparkSession, samples, "lower")), "lower", "left")
        .groupBy(*renamed.values())
        .agg(*[_slot(i).alias(f"slot_{i}") for i in range(samples)])
    )
    # The low bits tell which word won; mixing them spreads words over all 16 bits kept.
    slots = F.array(*[F.coalesce(F.xxhash64(
        F.col(f"slot_{i}").bitwiseAND(F.lit(_MARK_MASK))).bitwiseAND(F.lit(0xFFFF)), F.lit(0)).cast("int")
        for i in range(samples)])
    named = filled.select(*[F.col(v).alias(k) for k, v in renamed.items()], slots.alias("slots"))
    hexed = F.transform("slots", lambda s: F.lpad(F.hex(s), 4, "0"))
    return named.withColumn("fingerprint", F.lower(F.array_join(hexed, "")))


def likeness(left: Column, right: Column) -> Column:
    """Share of slots that two ``slots`` arrays fill alike, 0 to 1."""
    same = F.filter(F.zip_with(left, right, lambda a, b: a == b), lambda x: x)
    return F.size(same) / F.size(left)
