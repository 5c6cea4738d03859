"""Quality scores by nearest-neighbour voting over latent-semantic vectors.

A text is counted as hashed byte trigrams and words that repeat the one before, weighted
by how rare each is among all documents, and projected onto the main directions of a labelled sample. Its score is
the vote of the labelled texts nearest by cosine, each weighted by its similarity.

The labelled sample has a fixed upper size, so its vectors are broadcast; cosines
to all of them are computed exactly, one block of documents at a time.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from operator import eq

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridlake.sources.tables import read_table

_TRIGRAMS = 2048
TERMS = _TRIGRAMS + 1
#: Weight of repeated words against a trigram: one term stands for all of them. Chosen by
#: cross-validation among labelled texts to learn from, where 5 and 10 did best.
_REPEAT_WEIGHT = 5.0
DIRECTIONS = 64
#: Labelled texts that the model keeps at most.
MAX_EXAMPLES = 3000
NEIGHBOURS = 15
_BLOCK = 512


def term_counts(text: str | None) -> np.ndarray:
    """Counts of hashed byte trigrams of the whole text, then of words that repeat the one before."""
    encoded = (text or "").encode("utf-8", "surrogatepass")
    data, words = np.frombuffer(encoded, np.uint8), encoded.split()
    found = np.zeros(TERMS, np.int64)
    for start in range(0, max(len(data) - 2, 0), 1 << 20):
        part = data[start : start + (1 << 20) + 2].astype(np.uint32)
        mixed = (part[:-2] * np.uint32(65536) + part[1:-1] * np.uint32(256) + part[2:]) * np.uint32(2654435761)
        found[:_TRIGRAMS] += np.bincount(mixed >> np.uint32(21), minlength=_TRIGRAMS)
    found[_TRIGRAMS] = max(sum(map(eq, words, words[1:])) - 2, 0)  # a doubled word or two is usual
    return found


@dataclass
class QualityModel:
    """What scoring needs; its size is bounded by MAX_EXAMPLES, TERMS and DIRECTIONS."""

    rarity: np.ndarray
    directions: np.ndarray
    examples: np.ndarray
    labels: np.ndarray

    def vectors(self, counts: np.ndarray) -> np.ndarray:
        return _unit(_unit(np.log1p(counts) * self.rarity) @ self.directions)

    def score(self, counts: np.ndarray) -> np.ndarray:
        """Similarity-weighted share of label 1 among the neighbours; without any, that of all examples."""
        if not len(self.labels):
            return np.full(len(counts), 0.5)
        alike = np.maximum(self.vectors(counts) @ self.examples.T, 0)
        near = min(NEIGHBOURS, len(self.labels))
        rows = np.argpartition(-alike, near - 1, axis=1)[:, :near]
        weight = np.take_along_axis(alike, rows, 1).astype(np.float64) ** 4
        total = weight.sum(1)
        voted = (weight * self.labels[rows]).sum(1) / np.where(total > 0, total, 1)
        return np.clip(np.where(total > 0, voted, self.labels.mean()), 0, 1)


def _unit(rows: np.ndarray) -> np.ndarray:
    length = np.linalg.norm(rows, axis=1, keepdims=True)
    return (rows / np.where(length > 0, length, 1)).astype(np.float32)


def _document_frequencies(docs: DataFrame, text: str) -> tuple[np.ndarray, int]:
    """In how many of all documents each term occurs, and the number of documents."""

    def each(batches):
        found = np.zeros(TERMS + 1, np.int64)
        for batch in batches:
            for value in batch.column(0):
                found[:-1] += term_counts(value.as_py()) > 0
                found[-1] += 1
        yield pa.RecordBatch.from_arrays([pa.array(range(TERMS + 1), pa.int32()), pa.array(found)], names=["term", "n"])

    found = np.zeros(TERMS + 1)
    for row in docs.select(text).mapInArrow(each, "term int, n long").groupBy("term").agg(F.sum("n").alias("n")).collect():
        found[row.term] = row.n
    return found[:-1], int(found[-1])


def held_out(key: Column) -> Column:
    """Whether a document is kept from learning: a third of all, told by its key."""
    return F.coalesce(F.pmod(F.crc32(key.cast("string")), F.lit(3)) == 1, F.lit(False))


def fit(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", label: str = "quality") -> QualityModel:
    """Learn from at most MAX_EXAMPLES labelled documents that are not held out, taken by a hash of the key.

    Labels other than 0 and 1, and labels without a document, are ignored.
    """
    usable = labels.where(F.col(label).isin(0, 1) & ~held_out(F.col(key)) & F.col(key).isNotNull())
    usable = usable.groupBy(F.col(key).alias("key")).agg(F.min(label).alias("label"))
    usable = usable.join(docs.select(F.col(key).alias("key")), "key", "left_semi")
    taken = usable.orderBy(F.xxhash64("key"), "key").limit(MAX_EXAMPLES)
    texts = docs.select(F.col(key).alias("key"), F.col(text).alias("text")).join(F.broadcast(taken), "key")

    def each(batches):
        for batch in batches:
            counts = [term_counts(v.as_py()).astype(np.int32).tobytes() for v in batch.column(0)]
            yield pa.RecordBatch.from_arrays([pa.array(counts, pa.binary()), batch.column(1)], names=["counts", "label"])

    rows = texts.select("text", F.col("label").cast("int")).mapInArrow(each, "counts binary, label int").limit(MAX_EXAMPLES).collect()
    seen, total = _document_frequencies(docs, text)
    rarity = np.log((total + 1) / (seen + 1)) + 0.1
    rarity[_TRIGRAMS] *= _REPEAT_WEIGHT
    counts = np.array([np.frombuffer(r.counts, np.int32) for r in rows]).reshape(len(rows), TERMS)
    weighted = _unit(np.log1p(counts) * rarity)
    _, main = np.linalg.eigh(weighted.T.astype(np.float64) @ weighted)
    model = QualityModel(rarity, main[:, ::-1][:, :DIRECTIONS].astype(np.float32), np.zeros((0, DIRECTIONS)), np.array([r.label for r in rows], float))
    model.examples = model.vectors(counts)
    return model


def with_score(docs: DataFrame, model: QualityModel, text: str = "text", name: str = "score") -> DataFrame:
    """``docs`` with the score of each whole text, 0 to 1; a null text counts as empty."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def scored(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            blocks = [texts.iloc[n : n + _BLOCK] for n in range(0, len(texts), _BLOCK)]
            found = [shared.value.score(np.array([term_counts(t) for t in block])) for block in blocks]
            yield pd.Series(np.concatenate(found) if found else np.zeros(0))

    return docs.withColumn(name, F.pandas_udf(scored, "double")(F.col(text)))


def scored_documents(spark: SparkSession, root: str) -> DataFrame:
    """Quality score and verdict of every document, learned from the labelled ones."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    model = fit(docs, read_table(spark, root, "labels"))
    return with_score(docs, model).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )
