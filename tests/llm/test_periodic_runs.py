"""Runs of words compared with a search of every period."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
from hypothesis import given, settings, strategies as st

from sensorlake.llm import periodic_runs


def plain_runs(words):
    found = {}
    for period in range(1, len(words) // 3 + 1):
        start = None
        for i in range(len(words) - period + 1):
            if i + period < len(words) and words[i] == words[i + period]:
                start = i if start is None else start
            elif start is not None:
                if i + period - start >= max(24, 3 * period):
                    found.setdefault((start, i + period - start), period)
                start = None
    return sorted((start, length, period) for (start, length), period in found.items())


def plain_rest(words, runs):
    gone = {i for start, length, period in runs for i in range(start + period, start + length)}
    return " ".join(w for i, w in enumerate(words) if i not in gone)


def check(texts):
    found, rest = periodic_runs.runs_and_rest(pa.array(texts, pa.string()))
    for text, runs, left in zip(texts, found, rest.to_pylist()):
        words = (text or "").encode().split()
        expected = plain_runs(words)
        assert [(r["start"], r["length"], r["period"]) for r in runs] == expected
        assert left == plain_rest([w.decode() for w in words], expected)


def made_up_texts():
    """Made up for the test: loops of many periods inside other words, some of them broken or nested."""
    pick = random.Random(5)
    for n in range(150):
        words = pick.choices("abcdefgh"[:pick.randrange(1, 9)], k=pick.randrange(60))
        for _ in range(pick.randrange(4)):
            unit = pick.choices([*"abxyz", "é", "\x1c"], k=pick.randrange(1, 90))
            words += unit * pick.randrange(1, 7) + unit[:pick.randrange(len(unit))] + pick.choices("ab", k=3)
        yield " ".join(words)


def test_runs_equal_a_plain_search():
    check([*made_up_texts(), None, "", " \n\t", "a", "a " * 23, "a " * 24, "\n a\t" * 500, "ab ba " * 12])


@settings(max_examples=60, deadline=None)
@given(st.lists(st.lists(st.sampled_from("ab"), max_size=120).map(" ".join), max_size=5))
def test_texts_of_two_words(texts):
    check(texts)


def test_long_periods(monkeypatch):
    monkeypatch.setattr(periodic_runs, "LONGEST_BLOCK", 16)  # as if texts were far longer
    unit = [str(n) for n in np.random.default_rng(1).integers(0, 10**6, 700)]
    check([" ".join(["x", *unit * 3, *unit[:100], "y"]), " ".join(unit * 2)])


def test_transform_is_exact():
    for points in (16, 256, 8192):
        x = np.random.default_rng(points).integers(0, periodic_runs.PRIME, (2, points)).astype(float)
        back = periodic_runs.transform(periodic_runs.transform(x), True)
        assert (back == x * points % periodic_runs.PRIME).all()


def test_table_form(spark):
    docs = spark.createDataFrame([(1, "a b " * 20 + "c", 5), (1, None, None), (None, "x " * 30 + "y", 1)],
                                 "doc_id long, text string, runs int")
    rows = periodic_runs.run_digests(periodic_runs.collapse_runs(docs)).collect()
    assert {(r.doc_id, r.n_runs, r.start, r.length, r.period, r.exponent_milli) for r in rows} == {
        (1, 1, 0, 40, 2, 20000), (1, 0, None, None, None, None), (None, 1, 0, 30, 1, 30000)}
    empty = periodic_runs.run_digests(periodic_runs.collapse_runs(docs.limit(0)))
    assert empty.count() == 0
