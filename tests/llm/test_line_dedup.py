"""Removal of repeated lines compared with a comparison of all lines."""

from __future__ import annotations

import random
import time

import numpy as np
import pyarrow as pa
import pytest

from sensorlake.llm import line_dedup


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        new = [i]
        for j, y in enumerate(b, 1):
            new.append(min(new[-1] + 1, row[j] + 1, row[j - 1] + (x != y)))
        row = new
    return row[-1]


def allowed(a, b):
    return min(len(a) // 12, len(b) // 12, 3)


def plain_dedup(rows):
    first = {}
    for i, text in rows:
        for n, line in enumerate((text or "").split("\n")):
            if line.encode().split():
                first.setdefault(line, (i, n))
    order = sorted(first, key=first.get)
    words = {x: x.encode().split() for x in order}
    near = {x for k, x in enumerate(order) if any(
        min(len(words[x]), len(words[y])) > 0 and abs(len(words[x]) - len(words[y])) <= 3
        and 0 < allowed(words[x], words[y]) >= distance(words[x], words[y]) for y in order[:k])}
    return {i: "\n".join(line for n, line in enumerate((text or "").split("\n")) if not line.encode().split()
                         or first[line] == (i, n) and line not in near) for i, text in rows}


def made_up_rows(seed):
    """Made up for the test: lines that come back with words changed, lost or added."""
    pick = random.Random(seed)
    lines = [pick.choices("abcdefghijklmnop", k=pick.choice([3, 11, 12, 13, 14, 15, 16, 23, 24, 25, 29, 35, 36, 37, 44, 60])) for _ in range(25)]

    def changed(line):
        line = list(line)
        for _ in range(pick.choice([0, 0, 1, 1, 2, 3, 4])):
            line[pick.randrange(len(line))] = pick.choice(["x", "", "y z", "é"])
        return pick.choice([" ", " ", "  "]).join(line)

    return [(i, "\n".join(changed(pick.choice(lines)) if pick.random() < .8 else pick.choice(["", " \t", "ab", "ac"])
                          for _ in range(pick.randrange(8))) or None) for i in range(150)]


@pytest.mark.parametrize("characters", [line_dedup.CHARACTERS_AT_ONCE, 3000])
def test_repeated_lines(spark, monkeypatch, characters):
    monkeypatch.setattr(line_dedup, "CHARACTERS_AT_ONCE", characters)  # small: as if groups were far larger
    rows = made_up_rows(characters)
    found = line_dedup.remove_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string").repartition(3))
    assert {r.doc_id: r.text for r in found.collect()} == plain_dedup(rows)


def test_given_documents(spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet").select("doc_id", "text")
    found = line_dedup.remove_repeated_lines(docs)
    assert {r.doc_id: r.text for r in found.collect()} == plain_dedup([tuple(r) for r in docs.orderBy("doc_id").collect()])


def test_edits_between_lines():
    pick = random.Random(3)
    pairs = []
    for _ in range(3000):
        a = pick.choices(range(3), k=pick.randrange(5, 50))
        b = list(a)
        for _ in range(pick.randrange(6)):
            at = pick.randrange(len(b) + 1)
            b[at:at + pick.randrange(2)] = pick.choices(range(3), k=pick.randrange(2))
        pairs.append((a, b))
    lines = [x for pair in pairs for x in pair]
    lengths = np.array([len(x) for x in lines])
    near = line_dedup.within_edits(np.array([w for x in lines for w in x]), np.cumsum(lengths) - lengths, lengths,
                                   np.arange(0, len(lines), 2), np.arange(1, len(lines), 2))
    assert near.tolist() == [distance(a, b) <= allowed(a, b) for a, b in pairs]


def test_near_lines_share_a_key():
    pick, lines = random.Random(4), []
    for length in [*range(12, 80)] * 12:
        a = [str(pick.randrange(10**6)) for _ in range(length)]
        b = list(a)
        for _ in range(min(length // 12, 3)):
            at = pick.randrange(len(b))
            b[at:at + pick.randrange(2)] = ["x"] * pick.randrange(2)
        lines += [a, b]
    keys, owners = line_dedup.segment_keys(pa.array([" ".join(x) for x in lines]))
    of = [set() for _ in lines]
    for key, owner in zip(keys.tolist(), owners.tolist()):
        of[owner].add(key)
    for i in range(0, len(lines), 2):
        if distance(lines[i], lines[i + 1]) <= allowed(lines[i], lines[i + 1]):
            assert of[i] & of[i + 1]


def test_very_long_lines_take_seconds():
    words = [str(n) for n in np.random.default_rng(1).integers(0, 10**5, 170_000)]
    other = [*words[:1000], "changed", *words[1001:-1]]
    began = time.process_time()
    near = line_dedup.near_earlier(pa.array([" ".join(words), " ".join(words[5:]), " ".join(other)]), np.array([0, 3]))
    assert near.tolist() == [False, False, True] and time.process_time() - began < 60
