"""Groups of similar documents compared with a comparison of all pairs."""

from __future__ import annotations

import random
import re

import numpy as np
import pyarrow as pa
import pytest

from sensorlake.llm import jaccard_join


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i:i + 3]) for i in range(max(1, len(words) - 2))} if words else set()


def plain_groups(docs):
    sets = [(i, shingles(t)) for i, t in docs]
    group = {i: i for i, _ in docs}

    def root(i):
        while group[i] != i:
            i = group[i]
        return i
    for n, (i, a) in enumerate(sets):
        for j, b in sets[:n]:
            if a and b and 100 * len(a & b) >= 90 * len(a | b):
                low, high = sorted((root(i), root(j)))
                group[high] = low
    return {(i, len(s), root(i)) for i, s in sets}


def check(spark, docs):
    frame = spark.createDataFrame(docs, "doc_id long, text string").repartition(3)
    got = jaccard_join.similar_documents(frame).collect()
    assert len(got) == len(docs) and set(map(tuple, got)) == plain_groups(docs)


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_given_documents(spark, data_root, folder):
    docs = spark.read.parquet(f"{data_root}/{folder}/documents.parquet").select("doc_id", "text")
    check(spark, [tuple(r) for r in docs.collect() if r.doc_id is not None])


def near_copies():
    """Made up for the test: chains of texts that lose or change a few words, close to the limit."""
    pick = random.Random(3)
    docs = [(0, None), (1, ""), (2, "a b"), (3, "b a"), (4, "A b"), (5, "a"), (6, " a\n"), (7, "a b c"), (8, "a b c a b c")]
    for size in (9, 12, 21, 22, 40, 60, 150, 400):
        words = [f"w{pick.randrange(10**6)}" for _ in range(size)]
        for _ in range(12):
            docs.append((len(docs), " ".join(words)))
            for _ in range(pick.randrange(1, 2 + size // 60)):
                words[pick.randrange(len(words))] = f"x{pick.randrange(10**6)}"
            words = words[pick.randrange(2):] + [f"y{pick.randrange(99)}"] * pick.randrange(2)
    pick.shuffle(docs)
    return docs


def test_chains_of_near_copies(spark, monkeypatch):
    check(spark, near_copies())
    monkeypatch.setattr(jaccard_join, "SHINGLES_AT_ONCE", 600)  # as if the groups were far larger
    check(spark, near_copies())


def test_linked_sets_have_an_equal_part():
    pick = np.random.default_rng(2)
    for size in [*range(8, 60), 100, 333, 1000, 5000]:
        shared = np.unique(pick.integers(0, 2**64, size, np.uint64))
        for _ in range(10):
            spoiled = int(pick.integers(0, len(shared) // 9 + 1))
            own = int(pick.integers(0, spoiled + 1))
            a, b = (np.unique(np.concatenate([shared, pick.integers(0, 2**64, n, np.uint64)])) for n in (own, spoiled - own))
            assert 100 * len(shared) >= 90 * (len(shared) + spoiled)
            if spoiled:
                assert set(jaccard_join.equal_part_keys(a)) & set(jaccard_join.equal_part_keys(b))


def test_sets_have_the_right_sizes():
    texts = [None, "", "é É", "a b c d", "x x x x x", *[t for _, t in near_copies()]]
    assert [len(s) for s in jaccard_join.shingle_sets(pa.array(texts))] == [len(shingles(t)) for t in texts]


def test_rows_without_an_id(spark):
    docs = spark.createDataFrame([(None, "a b c d"), (4, "a b c d"), (2, "a b c d"), (None, None)], "doc_id long, text string")
    assert sorted(map(tuple, jaccard_join.similar_documents(docs).collect()), key=str) == [
        (2, 2, 2), (4, 2, 2), (None, 0, None), (None, 2, None)]
    assert jaccard_join.similar_documents(docs.limit(0)).count() == 0
