"""Score documents by prediction by partial matching, learned from the corpus.

Each byte is predicted from the five before it. A context that has not seen the byte
escapes to the next shorter one, and the symbols it had seen are excluded there. To
estimate escapes, each distinct symbol gives up the share ``ESCAPE`` of one occurrence.
A text's score is the log10 probability of its bytes, A-Z in lower case, and an end mark.

Texts are put into packs. A pack lists its distinct strings of six bytes and its distinct
words, and how often each occurs in texts to learn from. These lists are dealt to buckets,
told by the ``SHARED`` bytes before a string's last. A bucket gets its part of every
pack, so it can add up the counts, build its part of the context trie, which keeps every
string, and look up each distinct string once. The trie is never copied and never leaves
its bucket; only strings of up to ``SHARED`` bytes, whose number the alphabet bounds, are
broadcast. What a pack's strings and words are worth returns to it, and its texts are scored.

For comparison, a base score takes every word by itself, with its smoothed share of all words.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridlake.session import work_dir
from gridlake.sources.tables import read_table

ORDER = 5
ESCAPE = 0.3
#: Longest byte strings that are broadcast.
SHARED = 3
#: Bytes of text in a pack; a longer text is a pack of its own or ends one.
PACK = 1 << 25
#: Buckets of strings and words: so many at least, and one for as much text as this.
LEAST_BUCKETS = 64
BUCKET_TEXT = 1 << 24
SMOOTHING = 0.1
_END = b"\xff"
_PIECE = 1 << 21


def _grams(text: bytes) -> Iterator[np.ndarray]:
    """Every byte of the text, and the end mark, with the five before it, in one number each."""
    data = _END * ORDER + text + _END
    for start in range(0, len(data) - ORDER, _PIECE):
        part = np.frombuffer(data, np.uint8, min(_PIECE + ORDER, len(data) - start), start).astype(np.uint64)
        found = part[: len(part) - ORDER].copy()
        for n in range(1, ORDER + 1):
            found <<= np.uint64(8)
            found |= part[n : len(part) - ORDER + n]
        yield found


def _encoded(value) -> bytes:
    """UTF-8 bytes of a text, with A-Z in lower case."""
    return (value.as_py() or "").encode("utf-8", "surrogatepass").lower()


def _suffixes(keys: np.ndarray, n: np.ndarray, lengths: range) -> tuple[list[np.ndarray], list[np.ndarray]]:
    """The distinct last bytes of strings, for each of ``lengths``, and their counts."""
    strings, counts = [], []
    for length in lengths:
        found, at = np.unique(keys & np.uint64((1 << 8 * length) - 1), return_inverse=True)
        strings.append(found)
        counts.append(np.bincount(at, n, len(found)))
    return strings, counts


class Trie:
    """Byte strings of up to ``ORDER + 1`` bytes with their counts, and what follows from them.

    ``strings[k]`` and ``counts[k]`` hold those of ``k + 1`` bytes, sorted. A string's suffixes must be there too.
    With ``shorter``, a trie of short strings, the lists go on where it ends.
    """

    def __init__(self, strings: list[np.ndarray], counts: list[np.ndarray], shorter: Trie | None = None):
        self.strings, self.counts, self.contexts = strings, [c.astype(np.float64) for c in counts], []
        if shorter:
            self.strings, self.counts = shorter.strings + self.strings, shorter.counts + self.counts
            self.contexts = list(shorter.contexts)
        for k in range(len(self.contexts), len(self.strings)):
            keys, n = self.strings[k], self.counts[k]
            contexts, at = np.unique(keys >> np.uint64(8), return_inverse=True)
            total, kinds = np.bincount(at, n, len(contexts)), np.bincount(at, minlength=len(contexts)).astype(np.float64)
            known = np.zeros(len(contexts))  # how often the shorter context has seen this one's symbols
            if k:
                shorter = np.searchsorted(self.strings[k - 1], keys & np.uint64((1 << 8 * k) - 1))
                known = np.bincount(at, self.counts[k - 1][shorter], len(contexts))
            self.contexts.append((contexts, total, kinds, known))

    def log10(self, grams: np.ndarray) -> np.ndarray:
        """log10 probability of the last byte of each string, given those before it."""
        found = np.zeros(len(grams))
        left = np.arange(len(grams))
        seen_total, seen_kinds = np.zeros(len(grams)), np.zeros(len(grams))
        for k in range(ORDER, -1, -1):
            keys = grams[left] & np.uint64((1 << 8 * (k + 1)) - 1)
            contexts, total, kinds, known = self.contexts[k]
            at = np.searchsorted(contexts, keys >> np.uint64(8)).clip(max=max(len(contexts) - 1, 0))
            there = contexts[at] == keys >> np.uint64(8) if len(contexts) else np.zeros(len(keys), bool)
            rows, keys, at = left[there], keys[there], at[there]
            counted, differing = total[at] - seen_total[rows], kinds[at] - seen_kinds[rows]
            place = np.searchsorted(self.strings[k], keys).clip(max=max(len(self.strings[k]) - 1, 0))
            hit = self.strings[k][place] == keys if len(keys) else np.zeros(0, bool)
            found[rows[hit]] += np.log10((self.counts[k][place[hit]] - ESCAPE) / counted[hit])
            missed = ~hit & (differing > 0)
            found[rows[missed]] += np.log10(ESCAPE * differing[missed] / counted[missed])
            seen_total[rows], seen_kinds[rows] = known[at], kinds[at]
            done = np.zeros(len(grams), bool)
            done[rows[hit]] = True
            left = left[~done[left]]
        found[left] -= np.log10(256 - seen_kinds[left])
        return found


def _bucket(grams: np.ndarray, buckets: int) -> np.ndarray:
    """The bucket of each byte string, told by the ``SHARED`` bytes before its last."""
    context = (grams >> np.uint64(8)) & np.uint64((1 << 8 * SHARED) - 1)
    return (context % np.uint64(1_000_003) % np.uint64(buckets)).astype(np.int64)


def _written(batches: list[pa.RecordBatch]) -> bytes:
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, batches[0].schema, options=pa.ipc.IpcWriteOptions(compression=pa.Codec("zstd", 3))) as out:
        for batch in batches:
            out.write_batch(batch)
    return sink.getvalue().to_pybytes()


def _columns(**columns) -> bytes:
    return _written([pa.RecordBatch.from_arrays([pa.array(c) for c in columns.values()], names=list(columns))])


def _read(held: pa.ChunkedArray) -> list[pa.Table]:
    return [pa.ipc.open_stream(one.as_py()).read_all() for one in held]


class _Pack:
    """Texts to score, and the distinct strings and words of all texts with how often they were learned."""

    def __init__(self):
        self.parts, self.size = [], 0
        self.grams, self.n, self.waiting, self.held = np.zeros(0, np.uint64), np.zeros(0, np.int64), ([], []), 0
        self.words: Counter = Counter()

    def add(self, text: bytes, learned: bool) -> None:
        words = [*text.split(), b""]
        if learned:
            self.words.update(words)
        else:
            self.words.update(dict.fromkeys(words, 0))
        for part in _grams(text):
            self.waiting[learned].append(part)
            self.held += len(part)
            if self.held > 2 * _PIECE:
                self.merge()
        self.size += len(text) + 16  # a row without text takes room too

    def merge(self) -> None:
        asked, learned = (np.unique(np.concatenate(w), return_counts=True) if w else (np.zeros(0, np.uint64), np.zeros(0, np.int64)) for w in self.waiting)
        counts = np.concatenate([self.n, np.zeros(len(asked[0]), np.int64), learned[1]])
        self.grams, at = np.unique(np.concatenate([self.grams, asked[0], learned[0]]), return_inverse=True)
        self.n = np.bincount(at, counts, len(self.grams)).astype(np.int64)
        self.waiting, self.held = ([], []), 0

    def rows(self, pack: int, buckets: int) -> pa.RecordBatch:
        """The texts, under no bucket, and for each bucket its strings and words."""
        self.merge()
        own, words = _bucket(self.grams, buckets), np.array([*self.words, b""], dtype=object)[:-1]
        uses, of = np.fromiter(self.words.values(), np.int64, len(words)), np.array([crc32(w) % buckets for w in words], np.int64)
        there, strings, texts = np.union1d(own, of), [], []
        for found, mark, values, n in ((strings, own, self.grams, self.n), (texts, of, words, uses)):
            order = np.argsort(mark, kind="stable")
            cuts = np.searchsorted(mark[order], there[1:])
            found += [_columns(key=k, n=c) for k, c in zip(np.split(values[order], cuts), np.split(n[order], cuts))]
        whole = [_written(self.parts)] if self.parts else []
        first = len(whole)
        return pa.RecordBatch.from_arrays([
            pa.array([pack] * (first + len(there)), pa.int64()),
            pa.array([None] * first + there.tolist(), pa.int64()),
            pa.array(whole + strings, pa.binary()),
            pa.array([None] * first + texts, pa.binary()),
        ], names=["pack", "bucket", "held", "words"])


def _packed(texts: DataFrame, buckets: int) -> DataFrame:
    """Packs of ``texts``, which has ``key``, ``text`` and whether a text is ``scored`` and ``learned`` from."""

    def each(batches):
        number, pack = TaskContext.get().partitionId() << 32, _Pack()
        for batch in batches:
            keys, kept = [], []
            for n in range(len(batch)):
                text = _encoded(batch.column(1)[n])
                pack.add(text, batch.column(3)[n].as_py())
                if batch.column(2)[n].as_py():
                    keys.append(n)
                    kept.append(text)
                if keys and (pack.size >= PACK or n == len(batch) - 1):
                    pack.parts.append(pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(keys)), pa.array(kept, pa.binary())], names=["key", "text"]))
                    keys, kept = [], []
                if pack.size >= PACK:
                    yield pack.rows(number, buckets)
                    number, pack = number + 1, _Pack()
        if pack.size:
            yield pack.rows(number, buckets)

    return texts.mapInArrow(each, "pack long, bucket long, held binary, words binary")


def _short_strings(packed: DataFrame) -> Trie:
    """The trie of all strings of up to ``SHARED`` bytes."""

    def each(batches):
        for batch in batches:
            tables = _read(batch.column(0))
            if tables:
                table = pa.concat_tables(tables)
                (last,), (n,) = _suffixes(table["key"].to_numpy(), table["n"].to_numpy(), range(SHARED, SHARED + 1))
                yield pa.RecordBatch.from_arrays([pa.array(last.view(np.int64)), pa.array(n.astype(np.int64))], names=["gram", "n"])

    sums = packed.where("bucket is not null").select("held").mapInArrow(each, "gram long, n long").groupBy("gram").agg(F.sum("n").alias("n"))
    short = sums.where("n > 0").toArrow()
    return Trie(*_suffixes(short["gram"].to_numpy().astype(np.uint64), short["n"].to_numpy(), range(1, SHARED + 1)))


def _looked_up(packed: DataFrame) -> DataFrame:
    """For each pack and bucket the log10 probabilities of its strings and the uses of its words.

    ``tokens`` and ``kinds`` add up to the words learned from and to how many differ.
    """
    shared = packed.sparkSession.sparkContext.broadcast(_short_strings(packed))

    def each(asked: pa.Table) -> pa.Table:
        strings, words = _read(asked["held"]), _read(asked["words"])
        every = pa.concat_tables(strings)
        grams, at = np.unique(every["key"].to_numpy().astype(np.uint64), return_inverse=True)
        n = np.bincount(at, every["n"].to_numpy(), len(grams))
        trie = Trie(*_suffixes(grams[n > 0], n[n > 0], range(SHARED + 1, ORDER + 2)), shared.value)
        logs = np.split(trie.log10(grams)[at], np.cumsum([len(t) for t in strings])[:-1])
        uses: Counter = Counter()
        for table in words:
            for word, count in zip(table["key"].to_pylist(), table["n"].to_pylist()):
                uses[word] += count
        first = np.arange(len(strings)) == 0
        return pa.table([
            asked["pack"],
            pa.array([_columns(key=t["key"].to_numpy(), log=own) for t, own in zip(strings, logs)], pa.binary()),
            pa.array([_columns(key=t["key"].to_pylist(), n=np.array([uses[w] for w in t["key"].to_pylist()], np.int64)) for t in words], pa.binary()),
            pa.array(first * sum(uses.values())),
            pa.array(first * sum(count > 0 for count in uses.values())),
        ], names=["pack", "held", "words", "tokens", "kinds"])

    asked = packed.where("bucket is not null")
    return asked.groupBy("bucket").applyInArrow(each, "pack long, held binary, words binary, tokens long, kinds long")


def _scored(packs: pa.Table, found: pa.Table, schema: pa.Schema) -> pa.Table:
    """Scores of one pack's texts, none if it holds only texts to learn from."""
    if not len(packs):
        return schema.empty_table()
    table = pa.concat_tables(_read(found["held"]))
    strings, logs = pd.Index(table["key"].to_numpy()), table["log"].to_numpy()
    uses = {w: n for t in _read(found["words"]) for w, n in zip(t["key"].to_pylist(), t["n"].to_pylist())}
    worth = dict(zip(uses, np.log10(np.fromiter(uses.values(), np.float64, len(uses)) + SMOOTHING).tolist()))
    done = []
    for batch in pa.ipc.open_stream(packs["held"][0].as_py()):
        scores, tokens, known, base = [], [], [], []
        for value in batch.column(1):
            text = value.as_py()
            scores.append(sum(float(logs[strings.get_indexer(part)].sum()) for part in _grams(text)))
            words = [*text.split(), b""]
            tokens.append(len(words))
            known.append(sum(uses[w] > 0 for w in words))
            base.append(sum(worth[w] for w in words))
        done.append(pa.RecordBatch.from_arrays([
            batch.column(0), pa.array(scores, pa.float64()), pa.array(tokens, pa.int64()), pa.array(known, pa.int64()), pa.array(base, pa.float64())
        ], schema=schema))
    return pa.Table.from_batches(done, schema)


def held_out(key: Column) -> Column:
    """Whether a document is kept from learning: a tenth of all, told by its key. A null key is learned from."""
    return F.coalesce(F.pmod(F.crc32(key.cast("string")), F.lit(10)) == 0, F.lit(False))


def score_texts(docs: DataFrame, learned: DataFrame | Column, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Per document: ``key``, ``n_tokens``, ``n_known``, ``train_tokens``, ``base_score`` and ``score``.

    Both models learn from all of ``learned``: other texts, or the rows of ``docs`` where a
    condition holds. A null text counts as empty. Words end at ASCII white space and have A-Z
    in lower case; the end counts as a word. Repeated rows stay.
    """
    spark = docs.sparkSession
    kind = docs.select(key).schema[0].dataType.simpleString()
    whole = [F.col(key).alias("key"), F.col(text).alias("text"), F.lit(True).alias("scored")]
    if isinstance(learned, Column):
        texts = docs.select(*whole, F.coalesce(learned, F.lit(False)).alias("learned"))
    else:
        others = learned.select(F.lit(None).cast(kind).alias("key"), F.col(text).alias("text"), F.lit(False).alias("scored"), F.lit(True).alias("learned"))
        texts = docs.select(*whole, F.lit(False).alias("learned")).union(others)
    folder = work_dir(spark, "language_model")
    size = texts.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    _packed(texts, max(LEAST_BUCKETS, size // BUCKET_TEXT)).write.parquet(f"{folder}/packs")
    packed = spark.read.parquet(f"{folder}/packs")
    _looked_up(packed).write.parquet(f"{folder}/found")
    found = spark.read.parquet(f"{folder}/found")
    total, distinct = found.agg(F.coalesce(F.sum("tokens"), F.lit(0)), F.coalesce(F.sum("kinds"), F.lit(0))).first()
    norm = float(np.log10(total + SMOOTHING * (distinct + 1)))
    rows = packed.where("bucket is null").select("pack", "held").groupBy("pack").cogroup(found.select("pack", "held", "words").groupBy("pack"))
    result = pa.schema([
        ("key", docs.select(key).limit(0).toArrow().schema.field(0).type),
        ("score", pa.float64()), ("n_tokens", pa.int64()), ("n_known", pa.int64()), ("base", pa.float64()),
    ])
    scores = rows.applyInArrow(lambda packs, found: _scored(packs, found, result), f"key {kind}, score double, n_tokens long, n_known long, base double")
    return scores.select(
        F.col("key").alias(key),
        "n_tokens",
        "n_known",
        F.lit(total).cast("long").alias("train_tokens"),
        (F.col("base") - F.col("n_tokens") * F.lit(norm)).alias("base_score"),
        "score",
    )


def language_scores(spark: SparkSession, root: str) -> DataFrame:
    """Scores of all documents, learned from those that are not held out."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    scores = score_texts(docs, ~held_out(F.col("doc_id")))
    return scores.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
