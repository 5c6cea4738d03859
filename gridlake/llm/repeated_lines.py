"""Drop lines that many documents repeat, such as menus, notices and signatures.

Each long line becomes a 128-bit hash with its document and place. The hashes are dealt out
by range and sorted by document and place behind them, so one pass over each range meets
the document that keeps a line first and then all others. What returns to the documents is
a bitmap of the lines to keep, not their text.

A few lines can make up a large share of all. Lines with very many occurrences are counted
first; there are few of them by definition. Their keeping documents are found by partial
aggregates and looked up from a small broadcast table, so no task holds all of their rows.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridlake.session import work_dir
from gridlake.sources.tables import read_table

MIN_CHARS = 20
MIN_DOCS = 3
#: Lines with more occurrences than this, and than one in CROWDED_SHARE of all, are handled apart.
CROWDED_ROWS = 2_000
CROWDED_SHARE = 100_000

_HASH = ["high", "low"]
_BITS = 64


def line_key(line: Column) -> Column:
    """The line without ASCII white space at its ends, with A-Z in lower case."""
    line = F.btrim(line, F.lit(" \t\n\x0b\f\r"))
    plain = F.octet_length(line) == F.char_length(line)
    return F.when(plain, F.lower(line)).otherwise(F.translate(line, string.ascii_uppercase, string.ascii_lowercase))


def _lines(text: str) -> Column:
    return F.split(F.coalesce(F.col(text), F.lit("")), "\n")


def _long_lines(docs: DataFrame, min_chars: int) -> DataFrame:
    """Hash, document and place of every line that is long enough. ``docs`` has ``key``, ``of`` and ``text``."""
    each = docs.select("key", "of", F.posexplode(_lines("text")).alias("at", "line"))
    keyed = each.select("key", "of", "at", line_key(F.col("line")).alias("line")).where(F.char_length("line") >= min_chars)
    return keyed.select(F.xxhash64("line").alias("high"), F.xxhash64("line", F.lit(1)).alias("low"), "key", "of", "at")


def _dropped(lines: DataFrame, min_docs: int) -> DataFrame:
    """``key``, ``of`` and ``at`` of the lines that another document keeps."""
    least = max(CROWDED_ROWS, lines.count() // CROWDED_SHARE)
    crowded = F.broadcast(lines.groupBy(*_HASH).count().where(F.col("count") > least).select(*_HASH))
    newest_first = [*_HASH, F.col("key").desc_nulls_last(), "at"]
    same = Window.partitionBy(*_HASH)
    calm = (
        lines.join(crowded, _HASH, "left_anti")
        .repartitionByRange("high").sortWithinPartitions(*newest_first)
        .withColumn("nth", F.dense_rank().over(same.orderBy(F.col("key").desc_nulls_last())))
        .withColumn("docs", F.max("nth").over(same))
        .where((F.col("nth") > 1) & (F.col("docs") >= min_docs))
    )
    holders = lines.join(crowded, _HASH).select(*_HASH, "key").distinct()
    keepers = holders.groupBy(*_HASH).agg(F.count("*").alias("docs"), F.max("key").alias("keeper"))
    busy = lines.join(F.broadcast(keepers.where(F.col("docs") >= min_docs)), _HASH).where(~F.col("key").eqNullSafe(F.col("keeper")))
    return calm.select("key", "of", "at").union(busy.select("key", "of", "at"))


def _bitmaps(dropped: DataFrame) -> DataFrame:
    """Per document with dropped lines ``keep``: bit ``n`` of number ``m`` tells whether line ``64 m + n`` stays.

    Lines behind the last number stay, so a document is as short as its last dropped line demands.
    """
    word = F.floor(F.col("at") / _BITS).cast("int").alias("word")
    bit = F.call_function("shiftleft", F.lit(1).cast("bigint"), F.col("at") % _BITS)
    words = dropped.repartition("key", "of").groupBy("key", "of", word).agg(F.bit_or(bit).alias("gone"))
    found = words.groupBy("key", "of").agg(
        F.map_from_entries(F.collect_list(F.struct("word", F.bitwise_not("gone")))).alias("words"), F.max("word").alias("last")
    )
    every = F.transform(F.sequence(F.lit(0), "last"), lambda n: F.coalesce(F.try_element_at("words", n), F.lit(-1).cast("bigint")))
    return found.select("key", "of", every.alias("keep"))


def drop_repeated_lines(
    docs: DataFrame, key: str = "doc_id", text: str = "text", min_chars: int = MIN_CHARS, min_docs: int = MIN_DOCS
) -> DataFrame:
    """``docs`` without the lines that at least ``min_docs`` documents hold, but for the document of the greatest ``key``.

    Lines are compared by :func:`line_key`; those under ``min_chars`` characters always stay.
    ``n_lines`` counts a text's lines before, ``n_dropped`` those it loses. A null text is an
    empty one, which has one empty line. Rows of one key are one document, also those of a
    null key, which comes before all others. Repeated rows stay. Columns named like an added
    one are replaced.
    """
    whole = F.coalesce(F.col(f"`{text}`").cast("string"), F.lit(""))
    marked = docs.drop("n_lines", "n_dropped").withColumn(text, whole).withColumn("__of", F.xxhash64(text))
    path = f"{work_dir(docs.sparkSession, 'lines')}/lines"
    _long_lines(marked.select(F.col(key).alias("key"), F.col("__of").alias("of"), F.col(text).alias("text")), min_chars).write.parquet(path)
    found = _bitmaps(_dropped(docs.sparkSession.read.parquet(path), min_docs)).toDF("__key", "__text", "__keep")
    same = F.col(key).eqNullSafe(F.col("__key")) & (F.col("__of") == F.col("__text"))

    def stays(_: Column, n: Column) -> Column:
        return F.coalesce(F.getbit(F.get("__keep", F.floor(n / _BITS).cast("int")), n % _BITS), F.lit(1)) == 1

    gone = F.aggregate("__keep", F.lit(0).cast("bigint"), lambda total, bits: total + F.bit_count(F.bitwise_not(bits)))
    return marked.join(found.hint("shuffle_hash"), same, "left").withColumns({
        "n_lines": F.size(_lines(text)).cast("bigint"),
        "n_dropped": F.coalesce(gone, F.lit(0)).cast("bigint"),
        text: F.when(F.col("__keep").isNull(), F.col(text)).otherwise(F.array_join(F.filter(_lines(text), stays), "\n")),
    }).drop("__of", "__key", "__text", "__keep")


def deduplicated_lines(spark: SparkSession, root: str) -> DataFrame:
    """Per document: its lines, those dropped, and a digest of the text that stays."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    return drop_repeated_lines(docs).select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
