"""Find benchmark passages in documents by winnowing.

Texts are compared as words. Of every window of ten words, the smallest hash of its
5-word grams is kept; a passage that two texts share holds a window, which keeps the
same gram in both. Kept grams of documents meet those of the benchmark in a join, and
each meeting is extended word by word inside the ten-word windows around it. So every
shared span of ten words is found, and nothing shorter counts.

A benchmark item of fewer than ten words must occur as a whole. Its first words are
looked up among all grams of that length, since no window is sure to fit into it.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridlake.sources.tables import read_table

WINDOW = 10
GRAM = 5
_REACH = WINDOW - GRAM
_POSITION_BITS = 30
#: Benchmarks of up to this many words are broadcast; a larger one is joined by shuffle.
BROADCAST_WORDS = 250_000
#: First grams of short items that documents are searched for before their places become rows.
SHORT_GRAMS = 10_000
_NOT_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def words(text: Column) -> Column:
    """Words of ASCII digits and letters and all non-ASCII characters; A-Z in lower case. Null: none."""
    text = F.coalesce(text, F.lit(""))
    plain = F.octet_length(text) == F.char_length(text)
    lower = F.when(plain, F.lower(text)).otherwise(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    )
    return F.filter(F.split(lower, _NOT_WORDS), lambda w: w != "")


def _grams(hashes: str, size: int) -> Column:
    last = F.size(hashes) - size
    return F.when(last >= 0, F.transform(
        F.sequence(F.lit(0), last), lambda i: F.xxhash64(*[F.get(hashes, i + n) for n in range(size)])
    )).otherwise(F.array().cast("array<bigint>"))


def _winnowed(texts: DataFrame, keys: list[str]) -> DataFrame:
    """Per kept gram: ``keys``, ``gram``, ``at`` and the word hashes from ``at - 5`` to ``at + 9``.

    A gram's hash and its position share one number, so a window's minimum tells both;
    of equal grams the first is kept. Windows cut short by the text's end keep one too.
    """
    last = F.size("hashes") - GRAM
    marked = F.when(last >= 0, F.transform(F.sequence(F.lit(0), last), lambda i: F.xxhash64(
        *[F.get("hashes", i + n) for n in range(GRAM)]
    ).bitwiseAND(F.lit(-1 << _POSITION_BITS)).bitwiseOR(i.cast("long"))))
    minima = F.transform("marked", lambda m, i: F.least(m, *[F.get("marked", i + n) for n in range(1, _REACH + 1)]))
    edge = F.array_repeat(F.lit(None).cast("bigint"), _REACH)

    def kept(mark: Column) -> Column:
        at = mark.bitwiseAND(F.lit((1 << _POSITION_BITS) - 1)).cast("int")
        return F.struct(
            F.shiftright(mark, _POSITION_BITS).alias("gram"),
            at.alias("at"),
            F.slice("padded", at + 1, WINDOW + _REACH).alias("around"),
        )

    return (
        texts.select(*keys, "hashes", marked.alias("marked"))
        .select(*keys, F.array_distinct(minima).alias("kept"), F.concat(edge, "hashes", edge).alias("padded"))
        .select(*keys, F.inline(F.transform("kept", kept)))
    )


def _spans_of_windows(texts: DataFrame, listed: DataFrame, keys: list[str]) -> DataFrame:
    met = _winnowed(texts, keys).join(listed, "gram")

    def reach(steps: range) -> Column:
        """Words in a row that agree, counted away from the gram."""
        run = F.lit(0)
        for i in reversed(steps):
            agree = F.coalesce(F.get("around", F.lit(i)) == F.get("listed", F.lit(i)), F.lit(False))
            run = F.when(agree, run + 1).otherwise(0)
        return run

    same_gram = F.slice("around", _REACH + 1, GRAM) == F.slice("listed", _REACH + 1, GRAM)
    return (
        met.where(same_gram)
        .withColumns({"before": reach(range(_REACH - 1, -1, -1)), "after": reach(range(WINDOW, WINDOW + _REACH))})
        .where(F.col("before") + F.col("after") + GRAM >= WINDOW)
        .select(*keys, "item_ids", (F.col("at") - F.col("before")).alias("first"),
                (F.col("at") + GRAM - 1 + F.col("after")).alias("last"))
    )


def _places(gram: int, wanted: list[int] | None) -> Column:
    """Every gram of a text with its place and the words from there on; only the ``wanted`` ones, if given."""
    every = F.transform(_grams("hashes", gram), lambda g, i: F.struct(g.alias("gram"), i.alias("at")))
    if wanted is not None:
        every = F.filter(every, lambda place: place["gram"].isin(wanted))
    return F.transform(every, lambda place: F.struct(
        place["gram"].alias("gram"), place["at"].alias("at"), F.slice("hashes", place["at"] + 1, WINDOW - 1).alias("around")
    ))


def _spans_of_short_items(texts: DataFrame, listed: DataFrame, keys: list[str], places: Column) -> DataFrame:
    met = texts.select(*keys, F.inline(places)).join(listed, "gram")
    return met.where(F.slice("around", F.lit(1), F.size("listed")) == F.col("listed")).select(
        *keys, "item_ids", F.col("at").alias("first"), (F.col("at") + F.size("listed") - 1).alias("last")
    )


def _suspects(texts: DataFrame, grams: DataFrame, keys: list[str], places: Column | None) -> DataFrame:
    """``texts`` that share any gram with a benchmark too large to broadcast. Only hashes are shuffled to find them."""
    own = _winnowed(texts, keys).select(*keys, "gram")
    if places is not None:
        own = own.union(texts.select(*keys, F.inline(places)).select(*keys, "gram"))
    found = own.distinct().join(grams.select("gram").distinct(), "gram", "left_semi").select(*[F.col(k).alias(f"_{k}") for k in keys]).distinct()
    same = [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in keys]
    return texts.join(found, same, "left_semi")


def benchmark_hits(docs: DataFrame, benchmark: DataFrame, keys: list[str], text: str = "text") -> DataFrame:
    """Per contaminated document: ``keys``, ``n_hit`` (words inside shared windows) and ``items`` (sorted ids as text)."""
    texts = docs.select(*keys, F.transform(words(F.col(text)), lambda w: F.xxhash64(w)).alias("hashes"))
    items = benchmark.select("item_id", F.transform(words(F.col("text")), lambda w: F.xxhash64(w)).alias("hashes"))
    long, short = items.where(F.size("hashes") >= WINDOW), items.where((F.size("hashes") > 0) & (F.size("hashes") < WINDOW))
    total, shortest = items.where(F.size("hashes") > 0).agg(F.sum(F.size("hashes")), F.min(F.size("hashes"))).first()
    # Items that share a passage share its row, so a common passage meets each document once.
    ids = F.collect_set(F.coalesce(F.col("item_id").cast("string"), F.lit(""))).alias("item_ids")
    listed = _winnowed(long, ["item_id"]).groupBy("gram", F.col("around").alias("listed")).agg(ids)
    briefly, places = None, None
    if shortest is not None and shortest < WINDOW:
        gram = min(shortest, GRAM)
        briefly = short.groupBy(F.get(_grams("hashes", gram), F.lit(0)).alias("gram"), F.col("hashes").alias("listed")).agg(ids)
        wanted = [r[0] for r in briefly.select("gram").distinct().limit(SHORT_GRAMS + 1).collect()]
        places = _places(gram, wanted if len(wanted) <= SHORT_GRAMS else None)
    if (total or 0) <= BROADCAST_WORDS:
        listed, briefly = F.broadcast(listed), briefly if briefly is None else F.broadcast(briefly)
    else:
        grams = listed.select("gram") if briefly is None else listed.select("gram").union(briefly.select("gram"))
        texts = _suspects(texts, grams, keys, places)
    spans = _spans_of_windows(texts, listed, keys)
    if briefly is not None:
        spans = spans.union(_spans_of_short_items(texts, briefly, keys, places))
    covered = F.array_distinct(F.flatten(F.collect_set(F.sequence("first", "last"))))
    return spans.groupBy(*keys).agg(
        F.size(covered).cast("long").alias("n_hit"),
        F.sort_array(F.array_distinct(F.flatten(F.collect_set("item_ids")))).alias("items"),
    )


def contamination(docs: DataFrame, benchmark: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: ``key``, ``n_words``, ``n_hit``, ``items``.

    Documents are told apart by key and text, so repeated or null keys do no harm. A
    null text has no words. Extra columns are ignored. Repeated and null benchmark items
    count once per id.
    """
    texts = docs.select(F.col(key).alias("key"), F.xxhash64(text).alias("text_hash"), F.col(text).alias("text"))
    hits = benchmark_hits(texts.where("text is not null"), benchmark, ["key", "text_hash"])
    sized = texts.select("key", "text_hash", F.size(words(F.col("text"))).cast("long").alias("n_words"))
    same = sized["key"].eqNullSafe(hits["key"]) & (sized["text_hash"] == hits["text_hash"])
    return sized.join(hits, same, "left").select(
        sized["key"].alias(key),
        "n_words",
        F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"),
    )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` without those that hold a benchmark passage; columns and all other rows stay."""
    texts = docs.select(F.col(key).alias("__key"), F.xxhash64(text).alias("__hash"), F.col(text).alias("text"))
    hits = benchmark_hits(texts.where("text is not null"), benchmark, ["__key", "__hash"])
    same = F.col(f"`{key}`").eqNullSafe(F.col("__key")) & (F.xxhash64(F.col(f"`{text}`")) == F.col("__hash"))
    return docs.join(hits.select("__key", "__hash"), same, "left_anti")


def contaminated_documents(spark: SparkSession, root: str) -> DataFrame:
    """How far each document repeats benchmark items, with a digest of the items' ids."""
    found = contamination(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"),
    )
