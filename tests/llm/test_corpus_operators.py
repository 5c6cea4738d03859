"""Corpus operators against brute-force versions, on small made-up rows with odd ones among them."""

import hashlib
import math
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F

from gridlake.llm import chat, components, decontamination, language_model, mixing, quality, sharding, simhash, url_filter, warc, weighted_fingerprints
from gridlake.llm.weighted_fingerprints import fingerprints, likeness
from gridlake.session import work_dir

WORDS = "grid meter volt storm cable solar relay pole amp watt line fuse surge phase load".split()
DOCS = "doc_id long, text string, source string, score string"


def _text(seed: int, n: int) -> str:
    return " ".join(np.random.default_rng(seed).choice(WORDS, n))


@pytest.fixture(scope="module")
def docs(spark):
    """Plain texts, copies, near copies, empty, null and long ones, a repeated row, and a clashing column."""
    rows = [(n, _text(n, 60), f"s{n % 3}", "x") for n in range(30)]
    rows += [(30, rows[0][1], "s0", "x"), (31, rows[1][1] + " end", None, "x"), (32, "", "s1", None), (33, None, "s1", None)]
    rows += [(34, _text(99, 30000), "s2", "x"), (35, "Ünder ÉTÉ a b", "s0", "x"), (35, "Ünder ÉTÉ a b", "s0", "x"), (None, "no key", None, None)]
    return spark.createDataFrame(rows, DOCS)


@pytest.fixture(scope="module")
def no_docs(spark):
    return spark.createDataFrame([], DOCS)


def test_tables_of_draws_reach_the_driver_in_small_parts(spark):
    samples = weighted_fingerprints.SAMPLES
    for name in ("upper", "lower"):
        draws = weighted_fingerprints._draws(spark, samples, name)
        parts = [r["count"] for r in draws.groupBy(F.spark_partition_id()).count().collect()]
        assert sum(parts) == 1 << weighted_fingerprints.HALF_BITS
        assert max(parts) * samples * 3 * 4 < 1 << 20


def test_weighted_fingerprints_estimate_generalised_jaccard(spark, docs, no_docs):
    found = {r.doc_id: r for r in fingerprints(docs, ["doc_id"]).collect()}
    assert len(found) == 37 and fingerprints(no_docs, ["doc_id"]).count() == 0
    assert found[0].fingerprint == found[30].fingerprint and found[32].fingerprint == found[33].fingerprint
    # Each pair has words of its own, so the errors of the estimates are independent.
    texts = [" ".join(np.random.default_rng(n).choice([f"p{n // 2}w{i}" for i in range(80)], 150)) for n in range(60)]
    slots = {r.n: np.array(r.slots) for r in fingerprints(spark.createDataFrame(list(enumerate(texts)), "n int, text string"), ["n"]).collect()}
    errors = []
    for n in range(0, 60, 2):
        x, y = Counter(texts[n].split()), Counter(texts[n + 1].split())
        errors.append(np.mean(slots[n] == slots[n + 1]) - sum((x & y).values()) / sum((x | y).values()))
    assert abs(np.mean(errors)) < 0.04 and np.max(np.abs(errors)) < 0.25
    assert spark.range(1).select(likeness(F.array(F.lit(1), F.lit(2)), F.array(F.lit(1), F.lit(3)))).first()[0] == 0.5


def test_very_long_texts_without_common_words_are_unlike(spark):
    def prints(*texts):
        rows = [(n, " ".join(f"w{i}" for i in text)) for n, text in enumerate(texts)]
        return [np.array(r.slots) for r in fingerprints(spark.createDataFrame(rows, "n int, text string"), ["n"], samples=128).orderBy("n").collect()]

    one, other, half = prints(range(100_000), range(100_000, 200_000), range(50_000, 150_000))
    assert np.mean(one == other) < 0.03
    assert abs(np.mean(one == half) - 1 / 3) < 0.15 and abs(np.mean(other == half) - 1 / 3) < 0.15


def test_quality_votes_learn_a_plain_difference(spark, docs, no_docs):
    rows = [(n, _text(n, 50) if n % 2 else " ".join(w + "$$" for w in _text(n, 50).split())) for n in range(400)]
    texts, labels = spark.createDataFrame(rows, "doc_id long, text string"), spark.createDataFrame([(n, n % 2) for n in range(400)] + [(None, 1), (999, 0), (1, None)], "doc_id long, quality int")
    model = quality.fit(texts, labels)
    scored = quality.with_score(texts, model).where(quality.held_out(F.col("doc_id"))).collect()
    assert len(scored) > 80 and all((r.score >= 0.5) == bool(r.doc_id % 2) for r in scored)
    odd = quality.with_score(docs, model).collect()  # an input column of that name is replaced
    assert len(odd) == 38 and all(0 <= r.score <= 1 for r in odd)
    empty = quality.fit(no_docs, labels)
    assert quality.with_score(docs, empty).where("score != 0.5").count() == 0 and quality.with_score(no_docs, model).count() == 0


def test_quality_sample_is_taken_from_labels_with_a_document(spark, monkeypatch):
    monkeypatch.setattr(quality, "MAX_EXAMPLES", 20)
    texts = spark.createDataFrame([(n, _text(n, 20)) for n in range(60)], "doc_id long, text string")
    labels = spark.createDataFrame([(n, n % 2) for n in range(3000)], "doc_id long, quality int")
    assert len(quality.fit(texts, labels).labels) == 20


def _simhash(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i : i + 4]).encode(), 42) for i in range(max(1, len(words) - 3))] if words else []
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_duplicates_equal_brute_force(spark, docs, no_docs, monkeypatch):
    base = [(100 + n, _text(7, 200) + " " + _text(n, 3), "s", "x") for n in range(40)]
    rows = docs.where("doc_id is not null").union(spark.createDataFrame(base, DOCS))
    prints = {r.doc_id: _simhash(r.text) for r in rows.collect()}
    ids, label = sorted(prints), {i: i for i in prints}
    changed = True
    while changed:
        changed = False
        for a in ids:
            low = min(label[b] for b in ids if (prints[a] ^ prints[b]).bit_count() <= 4)
            changed, label[a] = changed or low < label[a], min(low, label[a])
    for block in (4096, 5):  # the small one cuts buckets into pairs of blocks
        monkeypatch.setattr(simhash, "BLOCK", block)
        monkeypatch.setattr(components, "FREQUENT_ROWS", block)
        found = simhash.near_duplicates(rows).collect()
        assert len(found) == rows.count()
        assert all(r.component_id == label[r.doc_id] and r.simhash % 2**64 == prints[r.doc_id] for r in found)
    kept = simhash.drop_near_duplicates(rows)
    assert kept.columns == rows.columns and sorted(r.doc_id for r in kept.collect()) == sorted(set(label.values()))
    assert simhash.near_duplicates(no_docs).count() == 0


def test_tolerances_cover_the_distance():
    assert sum(simhash.allocate([[0, 9, 99, 999], [0, 1, 2, 3], [0, 5, 50, 500]], 3)) == 3
    assert simhash.allocate([[0, 9, 99, 999], [0, 1, 2, 3], [0, 5, 50, 500]], 3) == [0, 3, 0]


def test_archives_round_trip(spark):
    pages = [(1, "http://a/\r\nX: y", "é" * 80), (2, None, "é" * 80), (3, "u", "tiny"), (4, "u", "tiny"), (5, "u", None), (6, "u", "a\r\n\r\nb" * 300_000)]
    streams, folder = work_dir(spark, "streams"), work_dir(spark, "archives")
    warc.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string"), streams)
    assert warc.normalise(spark, streams, folder) == 6
    found = {r.page_id: r for r in warc.read_records(spark, folder).collect()}
    assert {i: r.record_type for i, r in found.items() if r.record_type == "revisit"} == {2: "revisit"}
    assert found[2].refers_to == 1 and found[2].payload_bytes == 160 and found[2].payload_digest == found[1].payload_digest
    for i, _, html in pages:
        assert i == 2 or bytes(found[i].payload) == (html or "").encode()
    assert found[1].url == "http://a/%0D%0AX: y"


def test_archives_keep_each_payload_of_a_repeated_page_id(spark):
    pages = [(1, "u", "a" * 200), (2, "u", "a" * 200), (2, "u", "b" * 200)]
    streams, folder = work_dir(spark, "streams"), work_dir(spark, "archives")
    warc.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string"), streams)
    assert warc.normalise(spark, streams, folder) == 3
    found = {(r.page_id, r.refers_to, r.payload and bytes(r.payload)) for r in warc.read_records(spark, folder).collect()}
    assert found == {(1, None, b"a" * 200), (2, 1, None), (2, None, b"b" * 200)}


def test_shards_are_gapless_and_grow_by_one(spark, docs, no_docs):
    keys = spark.range(20000).withColumn("shard", F.lit("mine"))
    grown = keys.select(sharding.jump_shard(F.col("id"), 10).alias("a"), sharding.jump_shard(F.col("id"), 11).alias("b"), sharding.jump_shard(F.col("id"), 500).alias("c"))
    assert grown.where("a != b and b != 10").count() == 0 and 1500 < grown.where("b = 10").count() < 2150
    assert grown.select("c").distinct().count() == 500
    for rows in (keys.withColumnRenamed("id", "doc_id"), docs, no_docs):
        slots = defaultdict(list)
        for r in sharding.assign_shards(rows, "doc_id", 7).collect():
            slots[r.shard].append(r.slot)
        assert sum(map(len, slots.values())) == rows.count()
        assert all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_url_rules_equal_brute_force(spark):
    urls = ["http://a.Example.org/es/x?q", "https://example.org/en/12", "http://org", "ftp://x.com/fr/", "http://acom/de/", "x.com/de/", None, "http://com/de/1#/fr/", "http://x.com/de/"]
    rules = spark.createDataFrame(url_filter.RULES + [(None, "/", "block")], "host string, path string, verdict string")
    pages = spark.createDataFrame(list(enumerate(urls)) + [(8, urls[8])], "page_id long, url string").withColumn("host", F.lit("old"))
    found = [(r.page_id, r.rule, r.verdict) for r in url_filter.judge_urls(pages, rules).orderBy("page_id").collect()]
    rule = ["example.org/es/", "example.org/en/1", None, "com/fr/", None, None, None, "com/de/", "com/de/", "com/de/"]
    assert [f[1] for f in found] == rule and [f[2] == "block" for f in found] == [n in (0, 1, 7, 8, 9) for n in range(10)]
    assert {r.verdict for r in url_filter.judge_urls(pages, rules.limit(0)).collect()} == {"allow"}


def test_mixing_meets_its_targets_and_keeps_every_document(spark, docs, no_docs):
    rows = spark.createDataFrame([(n, _text(n, 20), "big" if n % 10 else "small") for n in range(3000)], "doc_id long, text string, source string")
    mixed = mixing.mix_sources(rows, max_repeats=3.0).groupBy("source").agg(F.sum("tokens").alias("t"), F.countDistinct("doc_id").alias("d")).collect()
    used = {r.source: r for r in mixed}
    assert used["small"].d == 300 and used["big"].d == 2700 and used["big"].t == 54000
    assert abs(used["small"].t - 18000) <= 20
    shares = spark.createDataFrame([(0.9,), (0.1,)], "share double")
    a = mixing.solve_exponent(shares, entropy=0.5)
    w = np.array([0.9**a, 0.1**a]) / (0.9**a + 0.1**a)
    assert abs(-(w * np.log(w)).sum() - 0.5) < 1e-5
    assert mixing.mix_sources(docs).where("pass_no = 0").count() == docs.count() and mixing.mix_sources(no_docs).count() == 0


def _tokens(text):
    return [w for w in re.split(r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")) if w]


def test_decontamination_equals_brute_force(spark, docs, no_docs, monkeypatch):
    whole = {r.doc_id: r.text for r in docs.collect()}
    items = [(1, " ".join(whole[3].split()[20:32])), (2, whole[4]), (3, "étÉ a"), (4, "a b"), (5, None), (5, "?"), (6, " ".join(whole[5].split()[:9] + ["never"])), (7, "É")]
    windows = defaultdict(set)
    for i, text in items:
        words = _tokens(text)
        size = min(10, len(words))
        for n in range(len(words) - size + 1) if words else ():
            windows[tuple(words[n : n + size])].add(str(i))
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    for most in (250_000, 20):  # the small one is joined by shuffle
        monkeypatch.setattr(decontamination, "BROADCAST_WORDS", most)
        for r in decontamination.contamination(docs.where("doc_id is not null"), benchmark).collect():
            words, hit, listed = _tokens(whole[r.doc_id]), set(), set()
            for size in {len(w) for w in windows}:
                for n in range(len(words) - size + 1):
                    if found := windows.get(tuple(words[n : n + size])):
                        hit |= set(range(n, n + size))
                        listed |= found
            assert (r.n_words, r.n_hit, r["items"]) == (len(words), len(hit), sorted(listed))
    kept = decontamination.drop_contaminated(docs, benchmark)
    assert kept.columns == docs.columns and {3, 4, 35}.isdisjoint({r.doc_id for r in kept.collect()})
    assert decontamination.drop_contaminated(docs, benchmark.limit(0)).count() == docs.count()
    assert decontamination.contamination(no_docs, benchmark).count() == 0


def test_trie_gives_probabilities_that_add_up():
    grams = np.concatenate([p for n in range(5) for p in language_model._grams(_text(n, 50).encode())])
    levels = [np.unique(grams & np.uint64((1 << 8 * (k + 1)) - 1), return_counts=True) for k in range(6)]
    trie = language_model.Trie([k[c >= 2] for k, c in levels], [c[c >= 2] for _, c in levels])
    for context in (b"meter", b"zzgri", b"\xff" * 5, b"zzzzz"):
        every = np.array([int.from_bytes(context + bytes([b]), "big") for b in range(256)], np.uint64)
        assert math.isclose((10 ** trie.log10(every)).sum(), 1, rel_tol=1e-9)


def test_language_scores(spark, docs, no_docs, monkeypatch):
    monkeypatch.setattr(language_model, "BUCKET_TEXT", 1000)
    learned = docs.where("doc_id < 20")
    counts = Counter(w for r in learned.collect() for w in r.text.split() + [""])
    total, distinct = sum(counts.values()), len(counts)
    found = language_model.score_texts(docs, learned).collect()
    assert len(found) == docs.count()
    whole = {r.doc_id: (r.text or "") for r in docs.collect()}
    for r in found:
        words = re.sub("[A-Z]+", lambda m: m[0].lower(), whole[r.doc_id]).split() + [""]
        base = sum(math.log10((counts[w] + 0.1) / (total + 0.1 * (distinct + 1))) for w in words)
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(words), sum(w in counts for w in words), total)
        assert math.isclose(r.base_score, base, rel_tol=1e-9) and r.score < 0
    assert language_model.score_texts(docs, no_docs).where("score < 0").count() == docs.count()
    assert language_model.score_texts(no_docs, learned).count() == 0


def test_language_model_keeps_every_string(spark, monkeypatch):
    """A long text of random letters, made up for the test, has millions of strings that occur once."""
    monkeypatch.setattr(language_model, "BUCKET_TEXT", 10_000)
    letters = np.frombuffer(b"abcdefghijklmnopqrstuvwxyz0123456789 +-*/=<>()[]{}", np.uint8)
    whole = np.random.default_rng(5).choice(letters, 1_500_000).tobytes().decode()
    rows = [(1, whole), (2, whole[700:900]), (3, "not in it: ÄÖ"), (4, None)]
    grams = np.concatenate(list(language_model._grams(whole.encode())))
    levels = [np.unique(grams & np.uint64((1 << 8 * (k + 1)) - 1), return_counts=True) for k in range(6)]
    assert sum(len(k) for k, _ in levels) > 4_000_000
    trie = language_model.Trie([k for k, _ in levels], [c for _, c in levels])
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    found = {r.doc_id: r.score for r in language_model.score_texts(docs, docs.where("doc_id = 1")).collect()}
    for n, text in rows:
        expected = sum(trie.log10(part).sum() for part in language_model._grams(language_model._encoded(pa.scalar(text, pa.string()))))
        assert math.isclose(found[n], expected, rel_tol=1e-9)


def test_archive_addresses_as_arrow_knows_them():
    same = ["s3://bucket/a b/c", "gs://bucket/x", "hdfs://name:8020/x", "hdfs:///x"]
    assert [warc.store_uri(p) for p in same] == same
    assert warc.store_uri("s3a://bucket/work/x.gz") == warc.store_uri("s3n://bucket/work/x.gz") == "s3://bucket/work/x.gz"
    assert {warc.store_uri(p) for p in ("/tmp/x", "file:/tmp/x", "file:///tmp/x")} == {"file:///tmp/x"}


def test_chat_text_reads_back(spark):
    # Made-up turns that imitate the template's marks.
    turns = [(1, 0, "user", "### user: </turn> \\"), (1, 1, "user", "#####\\#"), (1, 2, "assistant", "<</turn"), (1, 3, "assistant", None)]
    turns += [(2, 0, None, "x"), (2, 1, "a:b", ""), (2, 1, "a:b", ""), (None, None, "assistant", "ü\n")]
    rows = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string").withColumn("pieces", F.lit(1))
    done = chat.format_conversations(rows)
    found = {r.conv_id: r for r in done.select("conv_id", "formatted", chat.read_turns(F.col("formatted")).alias("turns"), chat.learned_text(F.col("pieces")).alias("learned")).collect()}
    for conv in (1, 2, None):
        assert [tuple(t) for t in found[conv].turns] == [(r or "", t or "") for c, _, r, t in turns if c == conv]
    assert found[1].learned == "<</turn" and found[1].formatted.count("### ") == 2 and found[None].learned == "ü\n"
    assert hashlib.sha256(found[2].learned.encode()).hexdigest() == hashlib.sha256(b"").hexdigest()
    assert chat.format_conversations(rows.limit(0)).count() == 0
