"""The filter audit compared with applying the filters one after another."""

from __future__ import annotations

import re
from collections import defaultdict
from itertools import permutations

import pytest

from sensorlake.llm import bitmaps, filter_audit


def plain_audit(docs, labels):
    first = {}
    for doc_id, text, _ in docs:
        if doc_id is not None:
            first[text or ""] = min(doc_id, first.get(text or "", doc_id))
    good, toxic = ({r.doc_id for r in labels if r[k] == 1} for k in ("quality", "toxic"))
    failed = defaultdict(list)
    for doc_id, text, part in docs:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        fails = {"A": len(words) < 100, "B": 100 * len(set(words)) < 80 * len(words),
                 "C": 100 * len(re.findall("[A-Z]", text)) > 10 * len(text), "D": bool(re.search(r"[#$%&*|]", text)),
                 "E": doc_id is not None and first[text] < doc_id}
        failed[part or ""].append((doc_id, {k for k, v in fails.items() if v}))
    rows, shapley = {}, defaultdict(int)
    for part, members in failed.items():
        for order in map("".join, permutations("ABCDE")):
            left = members
            for step, name in enumerate(order, 1):
                here = [d for d, f in left if name in f]
                left = [(d, f) for d, f in left if name not in f]
                shapley[part, name] += len(here)
                rows[part, order, step] = (
                    len(left), len(here), sum(name in f and bool(f & set(order[:step - 1])) for _, f in members),
                    sum(f == {name} for _, f in members), sum(d in good for d in here), sum(d in toxic for d in here))
    return {(*k, *v, shapley[k[0], k[1][k[2] - 1]]) for k, v in rows.items()}


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_audit_equals_a_plain_one(spark, data_root, folder):
    docs = spark.read.parquet(f"{data_root}/{folder}/documents.parquet")
    labels = spark.read.parquet(f"{data_root}/{folder}/labels.parquet")
    got = [tuple(r) for r in filter_audit.audit_filters(docs, labels).collect()]
    assert len(got) == len(set(got))
    assert set(got) == plain_audit([tuple(r) for r in docs.select("doc_id", "text", "lang").collect()], labels.collect())


def test_repeated_texts_and_odd_ids(spark, monkeypatch):
    monkeypatch.setattr(filter_audit, "MOST_CELLS", bitmaps.BLOCK_BITS)  # as if there were far more texts
    docs = [(i, f"text {i % 40000}", "en", 1) for i in range(42000)] + [
        (None, "text 7", None, 1), (None, None, "", 1), (5, "other", "en", 1), (5, "text 1", "en", 1), (9, "", "fr", 1)]
    frame = spark.createDataFrame(docs, "doc_id long, text string, lang string, mask int")
    repeats = filter_audit.failed_filters(frame).filter("mask >= 16").select("id").collect()
    assert sorted(r.id for r in repeats) == [5, *range(40000, 42000)]
    labels = spark.createDataFrame([(1, 1, 0), (1, 0, None), (None, 1, 1)], "doc_id long, quality int, toxic int")
    assert filter_audit.audit_filters(frame.limit(0), labels).count() == 0
    assert filter_audit.audit_filters(frame, labels).filter("filter_order = 'ABCDE' AND step = 1 AND good_lost = 1").count() == 1
