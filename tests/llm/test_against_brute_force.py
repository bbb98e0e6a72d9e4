"""Corpus operators compared with plain, slow versions or the libraries they must agree with."""

from __future__ import annotations

import os
import random
import re
from collections import Counter, defaultdict
from hashlib import sha256

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from sensorlake.llm import (byte_bpe, importance_selection, license_scan, main_text,
                            quality_rules, simhash, source_mixing, token_counts, vector_search)

WORD = r"[^\x20\x09-\x0D]+"


@pytest.fixture(scope="module")
def docs(spark, odd):
    return spark.read.parquet(f"{odd}/documents.parquet")


@pytest.fixture(scope="module")
def texts(docs):
    return {r.doc_id: r.text or "" for r in docs.select("doc_id", "text").collect()}


def made_up_texts():
    pick = random.Random(1)
    parts = ["a", "the", "ing", "A", " ", "  ", "\n", "\xa0", "\x1c", "\x85", "é", "Σ", "İ", "中",
             "\U0001f600", "<|endoftext|>", "'s", "'ll", "12", "$$", "aaaa", "\x00"]
    return ["".join(pick.choices(parts, k=pick.randrange(30))) for _ in range(3000)] + ["ab" * 3000, "a" * 5000]


def test_encoding_equals_the_library(texts):
    from tokenizers import Tokenizer
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    own, library = byte_bpe.BytePairCodec(byte_bpe.read_vocabulary(path)), Tokenizer.from_file(path)
    for text in [*texts.values(), *made_up_texts()]:
        ids = own.encode(text)
        assert ids.tolist() == library.encode(text, add_special_tokens=False).ids
        assert own.decode(ids) == text


def test_encoded_tables_decode_to_their_texts(spark, docs, texts):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    decoded = byte_bpe.decode_tokens(byte_bpe.encode_texts(docs, path), path)
    assert {r.doc_id: r.text for r in decoded.collect()} == texts
    digests = byte_bpe.round_trip_digests(docs, path).collect()
    assert all(r.decoded_sha256 == sha256(texts[r.doc_id].encode()).hexdigest() for r in digests)


def test_counts_equal_the_library(texts):
    from tokenizers import Tokenizer
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    own, library = token_counts.TokenCounter(byte_bpe.read_vocabulary(path)), Tokenizer.from_file(path)
    for text in [*texts.values(), *made_up_texts()]:
        assert own.count(text.encode()) == len(library.encode(text, add_special_tokens=False).ids)


def test_quality_measures(spark, odd, docs, texts):
    def measures(text):
        words, places = re.findall(WORD, text), defaultdict(list)
        for i in range(len(words) - 7):
            places[tuple(words[i:i + 8])].append(i)
        repeated = {j for at in places.values() if len(at) > 1 for i in at for j in range(i, i + 8)}
        lines = [x for x in text.split("\n") if re.search(WORD, x)]
        return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)),
                len(repeated), len(words) < 20 or 100 * len(repeated) > 30 * len(words))

    labels = spark.read.parquet(f"{odd}/labels.parquet")
    judged = quality_rules.judge(docs, quality_rules.trusted_documents(labels)).collect()
    assert all(tuple(r[1:7]) == measures(texts[r.doc_id]) for r in judged)
    assert not any(r.kept and r.base_failed for r in judged)


@pytest.mark.parametrize("operator", [quality_rules.judge, importance_selection.select_by_importance])
def test_verdicts_on_documents_held_out(spark, sf001, operator):
    docs, labels = (spark.read.parquet(f"{sf001}/{t}.parquet") for t in ("documents", "labels"))
    seen = labels.filter(F.col("doc_id") % 2 == 0)
    verdicts = operator(docs, quality_rules.trusted_documents(seen)).filter("kept").select("doc_id")
    long = docs.filter(F.size(F.split("text", " ")) > 40)
    held_out = labels.filter(F.col("doc_id") % 2 == 1).join(long, "doc_id", "left_semi")
    kept = {r.quality: r["n"] for r in held_out.join(verdicts, "doc_id").groupBy("quality").agg(F.count("*").alias("n")).collect()}
    every = {r.quality: r["n"] for r in held_out.groupBy("quality").agg(F.count("*").alias("n")).collect()}
    assert kept[1] >= 0.9 * every[1]
    assert kept.get(0, 0) <= 0.1 * every[0]


def test_simhash_groups(docs, texts):
    def fingerprint(text):
        words = re.findall(WORD, re.sub("[A-Z]", lambda m: m[0].lower(), text))
        shingles = [" ".join(words[k:k + 4]) for k in range(max(1, len(words) - 3))] if words else []
        hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    some = sorted(texts)[:60]
    found = {r.doc_id: r for r in simhash.near_duplicates(docs).collect()}
    assert all(found[i].fingerprint == f"{fingerprint(texts[i]):016x}" for i in some)
    ids = sorted(texts)
    bits = np.array([int(found[i].fingerprint, 16) for i in ids], np.uint64)
    group = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for i, x in zip(ids, bits):
            near = [ids[j] for j in np.flatnonzero(np.bitwise_count(bits ^ x) <= 4)]
            least = min(group[j] for j in near)
            for j in near:
                changed |= group[j] != least
                group[j] = least
    assert {i: found[i].component_id for i in ids} == group


def test_crowded_buckets_lose_no_link(spark, monkeypatch):
    """Buckets of four fingerprints are dealt into blocks here; groups stay whole."""
    from sensorlake.llm import buckets
    monkeypatch.setattr(buckets.place_in_buckets, "__defaults__", (4, 1))
    pick = random.Random(5)
    bits = {sum(1 << b for b in pick.sample(range(12), 3)) for _ in range(150)}
    distinct = spark.createDataFrame([(b,) for b in bits], "bits long")
    found = simhash.connected_components(simhash.links(distinct, 4)).collect()
    assert {r.node for r in found} == bits and len({r.component for r in found}) == 1


def targets(sizes, weights=(5, 2, 1)):
    """Share out by weight; cut at three times the size; share the excess again."""
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight, full, total = {s: weights[i % 3] for i, s in enumerate(names)}, {}, sum(sizes.values())
    while True:
        open_ = [s for s in names if s not in full]
        level = (total - sum(full.values())) / max(1, sum(weight[s] for s in open_))
        above = [s for s in open_ if level * weight[s] > 3 * sizes[s]]
        if not above:
            return full | {s: level * weight[s] for s in open_}
        full |= {s: 3 * sizes[s] for s in above}


def test_mix_meets_its_targets(spark):
    pick = random.Random(3)
    rows = [(i, "w " * pick.choice([0, 1, 5, 30]), pick.choice(["big"] * 8 + ["mid", "mid", "small", "Zed", None]))
            for i in range(3000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    mixed = source_mixing.mix_sources(docs).collect()
    source, sizes, taken = {r[0]: r[2] for r in rows}, Counter(), Counter()
    for r in mixed:
        sizes[source[r.doc_id]] += r["size"]
        taken[source[r.doc_id]] += r.taken
        assert r.taken <= 3 * r["size"] and r.taken == r["size"] * r.copies
    expected = targets(sizes)
    for r in mixed:
        assert r.source_size == sizes[source[r.doc_id]]
        assert r.target == pytest.approx(expected[source[r.doc_id]])
    assert all(abs(taken[s] - expected[s]) <= 30 for s in sizes)
    assert sorted(mixed) == sorted(source_mixing.mix_sources(docs.repartition(5)).collect())


def test_importance_selection_draws_exactly_k(spark, monkeypatch):
    monkeypatch.setattr(importance_selection, "RANKED_AT_ONCE", 10)
    pick = random.Random(4)
    scores = [(i, i, pick.choice([0.5, 1.5, pick.random() * 100])) for i in range(2000)]
    df = spark.createDataFrame(scores, "row_id long, doc_id long, score double")
    best = sorted(scores, key=lambda r: (-r[2], r[1]))
    for k in (0, 1, 37, 1500, 2000, 3000):
        kept = importance_selection.take_largest(df, k, "doc_id").filter("kept").collect()
        assert {r.doc_id for r in kept} == {r[1] for r in best[:k]}


def test_licenses_are_found_where_they_stand(spark):
    filler = "plain words about nothing much at all " * 30
    mit = license_scan.NOTICES["MIT"][2]
    texts = [filler, filler + mit + filler, mit.upper().replace("free of charge", "free of any charge"), mit[:60],
             "x Released under the MIT\nLicense. Licensed under CC BY-NC 4.0."]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = license_scan.find_licenses(docs, license_scan.known_notices(spark)).collect()
    assert {(r.doc_id, r.license) for r in found} == {(1, "MIT"), (2, "MIT"), (4, "MIT"), (4, "CC-BY-NC-4.0")} \
        or {(r.doc_id, r.license) for r in found} == {(1, "MIT"), (4, "MIT"), (4, "CC-BY-NC-4.0")}
    assert next(r.first_word for r in found if r.doc_id == 1) == 210


PAGE = """<!DOCTYPE html><html><head><title>T</title></head><body><header><h1>Site</h1></header>
<nav><a href="/">Home, sweet home.</a></nav><div class="cookie-notice"><p>We use cookies, as all do.</p></div>
<div id="sidebar"><p>Other news, shortly.</p></div>%s<form><p>Your mail, please.</p></form>
<section class="comments"><article><p>First! I agree, fully, with all of this.</p></article></section>
<footer>&copy; us, 2026.</footer><script>var t = "<p>no</p>";</script></body></html>"""
ARTICLE = "<h2>A heading</h2><p>Some <b>bo</b>ld text,\n with &amp; more.<p>A second paragraph, with a<br>break.</p><ul><li>One<li>Two</ul>"


@pytest.mark.parametrize("container", ["article", "main", "div"])
def test_main_text(container):
    page = PAGE % f"<{container}>{ARTICLE}</{container}>"
    assert main_text.main_text(page) == "A heading Some bold text, with & more. A second paragraph, with a break. One Two"


def test_vector_search(spark, odd):
    rows = [tuple(r) for r in spark.read.parquet(f"{odd}/embeddings.parquet").select("vec_id", "embedding").collect()]
    good = {i: np.array([int(np.floor(256 * float(x))) for x in v]) for i, v in rows
            if v is not None and all(x is not None and np.isfinite(x) for x in v)}
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    found = defaultdict(list)
    for r in vector_search.top_k(vectors, vectors.filter("vec_id % 50 = 0")).orderBy("query_id", "rank").collect():
        found[r.query_id].append((r.vec_id, r.score))
    for q in (i for i in good if i % 50 == 0):
        best = sorted(((-int(good[q] @ v), i) for i, v in good.items() if i != q))[:5]
        assert found[q] == [(i, -s) for s, i in best]
