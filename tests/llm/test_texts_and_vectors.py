"""Repeated lines, vector codes and periodic runs against brute-force versions, on made-up rows with odd ones among them."""

import string
from collections import defaultdict

import numpy as np
import pytest

from gridlake.llm import periodic_runs, repeated_lines, vector_codes

DOCS = "doc_id long, text string, keep string, n_lines string"


def _letters(rng, n: int, kinds: int) -> str:
    return " ".join(rng.choice(list(string.ascii_lowercase[:kinds]), n))


# Repeated lines


def _without_repeats(docs: list[tuple]) -> list[tuple]:
    def key(line: str) -> str:
        return line.strip(" \t\n\x0b\f\r").translate(str.maketrans(string.ascii_uppercase, string.ascii_lowercase))

    holders = defaultdict(set)
    for doc_id, text, *_ in docs:
        for line in (text or "").split("\n"):
            if len(key(line)) >= 20:
                holders[key(line)].add(-1 if doc_id is None else doc_id)
    found = []
    for doc_id, text, *_ in docs:
        own, lines = -1 if doc_id is None else doc_id, (text or "").split("\n")
        kept = [x for x in lines if len(holders.get(key(x), ())) < 3 or own == max(holders[key(x)])]
        found.append((own, "\n".join(kept), len(lines), len(lines) - len(kept)))
    return sorted(found)


@pytest.mark.parametrize("crowded_rows", [2000, 3])
def test_repeated_lines_stay_in_the_last_document_only(spark, monkeypatch, crowded_rows):
    monkeypatch.setattr(repeated_lines, "CROWDED_ROWS", crowded_rows)
    notice, twice, short = "All rights reserved by Ünit 7.", "Held by two documents only", "too short"
    docs = [(n, f"{notice}\nline {n} is of this text alone\n  {notice.upper().replace('Ü', 'ü')}\t\n{short}", "x", None) for n in range(6)]
    docs += [(n, f"\t{notice.lower().replace('ü', 'Ü')}\n{twice}\n", "x", "y") for n in (20, 21)]
    docs += [(30, "", None, None), (31, None, None, None), (32, "\n\n", None, None), (None, f"{notice}\n{twice} no", None, None)]
    docs += [docs[0], (40, "\n".join(f"the long text's line {n % 150}" for n in range(400)), None, None)]
    docs += [(n, "the long text's line 70\nthe long text's line 140", None, None) for n in (41, 42)]
    rows = spark.createDataFrame(docs, DOCS)
    done = repeated_lines.drop_repeated_lines(rows)
    assert done.columns == ["doc_id", "text", "keep", "n_lines", "n_dropped"]
    found = sorted((-1 if r.doc_id is None else r.doc_id, r.text, r.n_lines, r.n_dropped) for r in done.collect())
    assert found == _without_repeats(docs)
    assert repeated_lines.drop_repeated_lines(rows.limit(0)).count() == 0


# Vector codes


def _coded(rows: list[tuple], parts: int = 8) -> tuple[dict, list[int]]:
    """Codes, errors and codebook integers by comparing every part with every entry."""
    rows = sorted((r for r in rows if r[1] and all(x is not None and np.isfinite(x) for x in r[1])), key=lambda r: r[0])
    whole = np.array([[int(np.floor(4096 * np.float64(np.float32(x)))) for x in v] for _, v in rows])
    codes, errors, books = [], 0, []
    for part in np.split(whole, parts, axis=1):
        entries = part[:16].copy()
        for turn in range(7):
            apart = ((part[:, None] - entries) ** 2).sum(2)
            nearest = apart.argmin(1)
            for e in range(len(entries) if turn < 6 else 0):
                if (nearest == e).any():
                    entries[e] = [int(s) // int((nearest == e).sum()) for s in part[nearest == e].sum(0)]
        codes.append(nearest)
        errors = errors + apart.min(1)
        books += entries.ravel().tolist()
    return {r[0]: (bytes(c), int(e)) for r, c, e in zip(rows, np.array(codes, np.uint8).T.tolist(), errors)}, books


@pytest.mark.parametrize("count", [5, 300])
def test_vector_codes_equal_plain_distances(spark, count):
    rng = np.random.default_rng(3)
    rows = [(n, rng.normal(0, 0.3, 16).round(2).tolist()) for n in range(count)]
    rows += [(1000, rows[0][1]), (1001, None), (1002, [None] + rows[0][1][1:]), (1003, [float("nan")] + rows[0][1][1:])]
    rows += [(1004, [float("-inf")] + rows[0][1][1:]), (1005, [])]
    table = spark.createDataFrame([(*r, "x") for r in rows], "vec_id long, v array<float>, code string").repartition(3)
    books = vector_codes.fit(table, "v", "vec_id")
    found = {r.vec_id: (bytes(r.code), r.error) for r in vector_codes.with_codes(table, "v", books).collect()}
    codes, entries = _coded(rows)
    assert found == codes and books.text() == ",".join(map(str, entries))


def test_vector_codes_without_vectors_and_with_huge_numbers(spark):
    none = spark.createDataFrame([(1, None)], "vec_id long, v array<float>")
    assert vector_codes.fit(none, "v", "vec_id") is None and vector_codes.with_codes(none, "v", None).count() == 0
    huge = spark.createDataFrame([(n, [3e38 * (-1) ** n] * 8) for n in range(20)] + [(99, [0.0] * 16)], "vec_id long, v array<float>")
    coded = vector_codes.with_codes(huge, "v", vector_codes.fit(huge, "v", "vec_id"))
    assert coded.count() == 20 and coded.where("error < 0").count() == 0
    with pytest.raises(ValueError):
        vector_codes.fit(spark.createDataFrame([(1, [1.0] * 9)], "vec_id long, v array<float>"), "v", "vec_id")


# Periodic runs


def _runs(words: list[str]) -> tuple[list[tuple], str]:
    """Runs by walking over the text once for each period."""
    found = {}
    for period in range(1, len(words) // 4 + 1):
        at = 0
        while at + period < len(words):
            start = at
            while at + period < len(words) and words[at] == words[at + period]:
                at += 1
            if at + period - start >= max(6, 4 * period):
                found.setdefault((start, at + period), period)
            at += 1
    runs = sorted((start, end - start, period) for (start, end), period in found.items())
    gone = {n for start, length, period in runs for n in range(start + period, start + length)}
    return sorted(runs, key=lambda r: (r[0], r[2])), " ".join(w for n, w in enumerate(words) if n not in gone)


def test_periodic_runs_equal_a_walk_over_each_period(spark, monkeypatch):
    monkeypatch.setattr(periodic_runs, "_CHUNK", 50)
    monkeypatch.setattr(periodic_runs, "BATCH_BYTES", 2000)
    rng = np.random.default_rng(5)
    texts = [None, "", " \n", "a", "a a a a a", "a a a a a a", "  é é \x1c"]
    for n in range(150):
        words = _letters(rng, int(rng.choice([8, 40, 90, 400])), int(rng.choice([1, 2, 3, 9]))).split()
        if n % 2:
            start, period = int(rng.integers(len(words))), int(rng.integers(1, 12))
            words = [w if i < start else words[start + (i - start) % period] for i, w in enumerate(words + words[:start])][: len(words)] if start + period <= len(words) else words
        texts.append(" ".join(words))
    docs = spark.createDataFrame([(n, t, "x") for n, t in enumerate(texts)], "doc_id long, text string, runs string")
    done = periodic_runs.with_runs(docs)
    assert done.columns == ["doc_id", "text", "runs", "collapsed"] and periodic_runs.with_runs(docs.limit(0)).count() == 0
    for r in done.collect():
        words = [w.decode() for w in (r.text or "").encode().split()]
        assert ([tuple(x) for x in r.runs], r.collapsed) == _runs(words)


def test_common_extensions_equal_a_comparison_word_by_word():
    rng = np.random.default_rng(7)
    words = np.concatenate([np.tile(rng.integers(0, 3, 40), 8), rng.integers(0, 2, 300), [-10_000]])
    one, other = rng.integers(0, 620, (2, 3000))
    one, other = one[one != other], other[one != other]
    found = periodic_runs.CommonExtensions(words)(one, other)
    for a, b, n in zip(one.tolist(), other.tolist(), found.tolist()):
        rest = min(len(words) - a, len(words) - b)
        differ = np.flatnonzero(words[a : a + rest] != words[b : b + rest])
        assert n == (differ[0] if len(differ) else rest)
