"""Corpus operators against plain versions of the same rules, and the pipeline's stages on small made-up tables."""

import math
import struct
from collections import Counter, defaultdict

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

import corpus_pipeline
from gridlake.llm import language_model, quality, sharding, url_filter

WORDS = "grid meter volt storm cable solar relay pole amp watt line fuse surge phase load".split()


def _text(seed: int, n: int) -> str:
    return " ".join(np.random.default_rng(seed).choice(WORDS, n))


def test_jump_hash_equals_its_plain_loop(spark):
    def shard(key: int, shards: int) -> int:
        at, following = 0, 0
        while following < shards:
            at = following
            first = xxhash.xxh64_intdigest(struct.pack("<q", key), 42)
            draw = ((xxhash.xxh64_intdigest(struct.pack("<q", at), first) >> 11) + 1) * 2.0**-53
            following = math.floor((at + 1) / draw)
        return at

    for shards in (1, 2, 40, 300):
        found = spark.range(-50, 400).select("id", sharding.jump_shard(F.col("id"), shards).alias("shard")).collect()
        assert all(r.shard == shard(r.id, shards) for r in found)


def test_long_lists_of_url_rules(spark, monkeypatch):
    """Random rules in several filters; each URL is tried against every rule."""
    monkeypatch.setattr(url_filter, "MAX_BLOCKS", 1)
    rng = np.random.default_rng(4)
    hosts = [".".join(rng.choice(list("abcd"), n)) for n in rng.integers(1, 4, 60)]
    paths = ["/" + "".join(rng.choice(list("xy/"), n)) for n in rng.integers(0, 5, 200)]
    rules = {(str(rng.choice(hosts)), str(rng.choice(paths))): str(rng.choice(["allow", "block"])) for _ in range(150)}
    urls = [(n, "http://" + str(rng.choice(hosts)) + str(rng.choice(paths)) + str(rng.choice(["", "x/y", "?q"]))) for n in range(400)]
    table = spark.createDataFrame([(h, p, v) for (h, p), v in rules.items()], "host string, path string, verdict string")
    found = {r.page_id: r for r in url_filter.judge_urls(spark.createDataFrame(urls, "page_id long, url string"), table).collect()}
    for n, url in urls:
        host, _, path = url[7:].partition("/")
        path = ("/" + path).split("?")[0]
        fitting = [(len(h + p), h, p) for h, p in rules if ("." + host).endswith("." + h) and path.startswith(p)]
        _, h, p = max(fitting, default=(0, "", ""))
        assert (found[n].rule or "", found[n].verdict) == (h + p, rules.get((h, p), "allow"))


def test_quality_votes_equal_a_plain_vote(spark):
    texts = spark.createDataFrame([(n, _text(n, 40) + " $$" * (n % 3)) for n in range(200)], "doc_id long, text string")
    labels = spark.createDataFrame([(n, int(n % 3 > 0)) for n in range(200)], "doc_id long, quality int")
    model = quality.fit(texts, labels)
    for r in quality.with_score(texts, model).limit(40).collect():
        (own,) = model.vectors(quality.term_counts(r.text)[None])
        near = sorted(((max(float(own @ e), 0), n) for n, e in enumerate(model.examples)), reverse=True)[: quality.NEIGHBOURS]
        assert r.score == pytest.approx(sum(w**4 * model.labels[n] for w, n in near) / sum(w**4 for w, _ in near), abs=1e-3)


def test_language_scores_equal_plain_prediction_by_partial_matching(spark):
    """Every byte by itself: dictionaries of contexts, escapes, and exclusion of the symbols that longer contexts had seen."""
    rows = [(n, _text(n, 30)) for n in range(20)] + [(20, "solar ÉT x"), (21, "")]
    seen = defaultdict(Counter)
    for _, text in rows[:15]:
        data = b"\xff" * 5 + text.encode() + b"\xff"
        for at in range(5, len(data)):
            for k in range(6):
                seen[data[at - k : at]][data[at]] += 1
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r.doc_id: r.score for r in language_model.score_texts(docs, F.col("doc_id") < 15).collect()}
    for n, text in rows:
        data, total = b"\xff" * 5 + text.encode().lower() + b"\xff", 0.0
        for at in range(5, len(data)):
            excluded: set = set()
            for k in range(5, -1, -1):
                left = {s: c for s, c in seen.get(data[at - k : at], {}).items() if s not in excluded}
                if data[at] in left:
                    total += math.log10((left[data[at]] - language_model.ESCAPE) / sum(left.values()))
                    break
                if left:
                    total += math.log10(language_model.ESCAPE * len(left) / sum(left.values()))
                excluded |= set(left)
            else:
                total -= math.log10(256 - len(excluded))
        assert found[n] == pytest.approx(total, rel=1e-9)


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    """Good and bad texts (with marks between words), near copies, and one text with a benchmark passage."""
    root = str(tmp_path_factory.mktemp("corpus"))
    rows = [(n, _text(n, 80) if n % 4 else " ".join(w + "$$" for w in _text(n, 80).split()), "en", "big" if n % 10 else "small", 0) for n in range(400)]
    rows += [(1000 + n, rows[n][1], "en", "big", 0) for n in (1, 2, 3)] + [(2000, _text(5000, 40) + " " + _text(1, 40), "en", "big", 0), (2001, None, None, None, None)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{root}/documents.parquet")
    spark.createDataFrame([(n, int(n % 4 > 0), 0) for n in range(400)], "doc_id long, quality int, toxic int").write.parquet(f"{root}/labels.parquet")
    spark.createDataFrame([("b1", _text(5000, 40)), (None, None)], "item_id string, text string").write.parquet(f"{root}/benchmark.parquet")
    return root


def test_each_stage_decides_as_it_should(spark, corpus):
    docs = spark.read.parquet(f"{corpus}/documents.parquet")
    ids = lambda df: {r[0] for r in df.select("doc_id").collect()}
    good = corpus_pipeline.keep_good_quality(spark, docs, corpus)
    assert ids(good) - {2001} == {n for n in ids(docs) if n % 4 or n >= 1000} - {2001}
    single = corpus_pipeline.keep_one_of_each(spark, docs, corpus)
    assert ids(single) == ids(docs) - {1001, 1002, 1003}
    twice = corpus_pipeline.keep_one_of_each(spark, docs.union(docs), corpus)
    assert twice.count() == single.count() and ids(twice) == ids(single)
    clean = corpus_pipeline.keep_unseen_benchmarks(spark, docs, corpus)
    assert ids(clean) == ids(docs) - {2000}
    mixed = corpus_pipeline.mix(spark, docs, corpus)
    assert ids(mixed) == ids(docs) and all(stage.columns == docs.columns for stage in (good, single, clean, mixed))
    times = {r.source: r["count"] for r in mixed.groupBy("source").count().collect()}
    assert times["small"] / 40 > times["big"] / 363 >= 1
    sharded = corpus_pipeline.shard(spark, docs, corpus)
    slots = defaultdict(list)
    for r in sharded.collect():
        slots[r.shard].append(r.slot)
    assert ids(sharded) == ids(docs) and all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_the_pipeline_keeps_what_every_stage_keeps(spark, corpus):
    found = {r.doc_id for r in corpus_pipeline.run(spark, corpus).select("doc_id").collect()}
    assert found - {2001} == {n for n in range(400) if n % 4}
