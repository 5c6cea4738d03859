"""Compress vectors to a few bytes: each part of a vector becomes the number of its nearest codebook entry.

Components become integers, so sums, means and ties are exact and every run gives the
same codebooks, however the vectors are spread over tasks. The codebooks are learned by
alternating assignments and means over all vectors.

Distances are read from tables. Vectors are stored in blocks, each with the distinct
integers of every dimension and, per component, the place of its integer among them. A
round tabulates the squared difference of each distinct integer to all entries once; the
distance of a part is then a sum of looked-up values.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridlake.session import checkpointed
from gridlake.sources.tables import read_table

PARTS = 8
ENTRIES = 16
ROUNDS = 6
SCALE = 4096
#: Label totals up to this many rows are broadcast; more are joined by shuffle.
BROADCAST_LABELS = 100_000

_BLOCK = "sizes array<int>, known array<bigint>, places binary"


@dataclass(frozen=True)
class Codebooks:
    """``entries`` has one row for each entry number; the columns are the vectors' components, part after part."""

    entries: np.ndarray
    parts: int = PARTS

    def text(self) -> str:
        """All integers by part, entry and position within the part, joined by commas."""
        by_part = self.entries.reshape(len(self.entries), self.parts, -1).transpose(1, 0, 2)
        return ",".join(map(str, by_part.ravel().tolist()))


def _integers(vectors: pa.Array, width: int) -> np.ndarray:
    """``floor(SCALE * x)`` for all components, held to a range in which distances fit 64 bits."""
    values = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, width)
    limit = 2.0**30 // np.sqrt(width)
    return np.clip(np.floor(values * SCALE), -limit, limit).astype(np.int64)


def _dictionaries(whole: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct integers per dimension: how many, all of them in a row, and each component's place in that row."""
    found = [np.unique(column, return_inverse=True) for column in whole.T]
    sizes = np.array([len(known) for known, _ in found], np.int32)
    before = np.cumsum(sizes) - sizes
    places = np.stack([at + start for (_, at), start in zip(found, before)], axis=1).astype(np.int32)
    return sizes, np.concatenate([known for known, _ in found]), places


def _nearest(books: Codebooks, sizes: np.ndarray, known: np.ndarray, places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Per vector and part the nearest entry, of equally near ones the first, and the sum of the squared distances."""
    table = (known[:, None] - np.repeat(books.entries.T, sizes, axis=0)) ** 2
    codes, error = np.empty((len(places), books.parts), np.int64), np.zeros(len(places), np.int64)
    for part, dimensions in enumerate(np.split(np.arange(places.shape[1]), books.parts)):
        apart = table[places[:, dimensions[0]]]
        for dimension in dimensions[1:]:
            apart += table[places[:, dimension]]
        codes[:, part] = apart.argmin(1)
        error += apart.min(1)
    return codes, error


def is_finite(vector: str) -> Column:
    """Whether a vector holds numbers and nothing else: no nulls, NaNs or infinities. Null and empty vectors don't."""
    col = F.col(f"`{vector}`")
    numbers = F.forall(col, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return F.coalesce(numbers & (F.size(col) > 0), F.lit(False))


def _width(vectors: DataFrame, vector: str, parts: int) -> int:
    """The most frequent number of components, of equally frequent ones the greatest; 0 without vectors."""
    size = F.size(F.col(f"`{vector}`")).alias("width")
    first = vectors.groupBy(size).count().orderBy(F.desc("count"), F.desc("width")).first()
    width = first["width"] if first else 0
    if width % parts:
        raise ValueError(f"vectors of {width} components cannot be cut into {parts} equal parts")
    return width


def fit(vectors: DataFrame, vector: str, order: str, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS) -> Codebooks | None:
    """Codebooks learned from all usable ``vectors``, starting at those that come first by ``order``; None without any.

    Usable vectors are finite and of the most frequent length. Fewer than ``entries`` of them
    give as many entries. An entry that no part is nearest to stays as it is.
    """
    finite = vectors.select(order, vector).where(is_finite(vector))
    width = _width(finite, vector, parts)
    kept = finite.where(F.size(vector) == width)
    first = kept.orderBy(F.col(order).asc_nulls_last(), vector).limit(entries).toArrow()
    if not first.num_rows:
        return None
    whole = _integers(first.column(vector).combine_chunks(), width)

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                sizes, known, places = _dictionaries(_integers(batch.column(0), width))
                yield pa.RecordBatch.from_pylist([{"sizes": sizes, "known": known, "places": places.tobytes()}], pa.schema(
                    [("sizes", pa.list_(pa.int32())), ("known", pa.list_(pa.int64())), ("places", pa.binary())]
                ))

    stored = checkpointed(kept.select(vector).mapInArrow(blocks, _BLOCK))
    for _ in range(rounds):
        whole = _means(stored, Codebooks(whole, parts))
    return Codebooks(whole, parts)


def _means(stored: DataFrame, books: Codebooks) -> np.ndarray:
    """The mean, rounded down, of the parts nearest to each entry."""
    entries, width = books.entries.shape

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, count = np.zeros((entries, width), np.int64), np.zeros((entries, books.parts), np.int64)
        for batch in batches:
            for sizes, known, places in zip(*(batch.column(c) for c in range(3))):
                known = known.values.to_numpy()
                at = np.frombuffer(places.as_py(), np.int32).reshape(-1, width)
                codes, _ = _nearest(books, sizes.values.to_numpy(), known, at)
                whole = known[at].reshape(len(at), books.parts, -1)
                for entry in range(entries):
                    chosen = codes == entry
                    count[entry] += chosen.sum(0)
                    total[entry] += np.einsum("np,npw->pw", chosen, whole).ravel()
        sums = np.concatenate([total.ravel(), count.ravel()])
        yield pa.RecordBatch.from_arrays([pa.array(range(len(sums)), pa.int32()), pa.array(sums)], names=["i", "n"])

    # One row for each component and entry reaches the driver, however many vectors there are.
    rows = stored.mapInArrow(each, "i int, n bigint").groupBy("i").agg(F.sum(F.col("n").cast("decimal(38,0)")).alias("n")).collect()
    sums = {row.i: int(row.n) for row in rows}
    means = books.entries.copy()
    for entry in range(entries):
        for d in range(width):
            count = sums.get(entries * width + entry * books.parts + d * books.parts // width, 0)
            if count:
                means[entry, d] = sums[entry * width + d] // count
    return means


def with_codes(vectors: DataFrame, vector: str, books: Codebooks | None) -> DataFrame:
    """``vectors`` with ``code``, one byte for each part, and ``error``, the summed squared distance to the entries.

    Rows are left out if their vector is not finite or has another length than the codebooks.
    Repeated rows stay. Columns named ``code`` and ``error`` are replaced.
    """
    others = vectors.drop("code", "error")
    if books is None:
        return others.where(F.lit(False)).withColumns({"code": F.lit(None).cast("binary"), "error": F.lit(None).cast("bigint")})
    width = books.entries.shape[1]

    def coded(column: pa.Array) -> pa.Array:
        codes, error = _nearest(books, *_dictionaries(_integers(column, width)))
        rows = pa.FixedSizeBinaryArray.from_buffers(pa.binary(books.parts), len(codes), [None, pa.py_buffer(codes.astype(np.uint8).tobytes())])
        return pa.StructArray.from_arrays([rows.cast(pa.binary()), pa.array(error)], names=["code", "error"])

    found = F.arrow_udf(coded, "code binary, error bigint")(F.col(f"`{vector}`"))
    kept = others.where(is_finite(vector) & (F.size(F.col(f"`{vector}`")) == width))
    names = [F.col(f"`{c}`") for c in others.columns]
    return kept.select(*names, found.alias("__found")).select(*names, "__found.code", "__found.error")


def compressed_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Code and error of every finite vector, and the errors summed over all vectors of its label."""
    vectors = read_table(spark, root, "embeddings").select("vec_id", "embedding", "label")
    books = fit(vectors, "embedding", "vec_id")
    coded = checkpointed(with_codes(vectors, "embedding", books).select("vec_id", "label", F.lower(F.hex("code")).alias("code"), "error"))
    totals = coded.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    if totals.count() <= BROADCAST_LABELS:
        totals = F.broadcast(totals)
    text = books.text() if books else ""
    return coded.join(totals, F.col("label").eqNullSafe(F.col("of"))).select(
        "vec_id", "code", "error", "label_error", F.sha2(F.lit(text), 256).alias("codebooks_sha256")
    )
