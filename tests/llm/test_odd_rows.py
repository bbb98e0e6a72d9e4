"""Every corpus operator on NULLs, empty and long texts, ties, repeats, empty tables and extra columns."""

from __future__ import annotations

import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from sensorlake.llm import (byte_bpe, filter_audit, importance_selection, jaccard_join, license_scan, line_dedup,
                            main_text, periodic_runs, quality_rules, simhash, source_mixing, token_counts, vector_search)

# Made-up texts.
ROWS = [
    (1, "the quick brown fox jumps over the lazy dog near the river bank " * 4, "a"),
    (2, None, "a"), (3, "", None), (4, " \n\t ", "b"), (5, "word", "b"),
    (6, "the quick brown fox jumps over the lazy dog near the river bank " * 4, None),
    (7, "x" * 50_000, "b"), (8, "one two three four five six\n" * 400, "c"),
    (9, "Licensed under the MIT License", None), (9, "Licensed under the MIT License", None),
    (None, "a row without an id", "a"),
]
CLASHING = ["words", "size", "key", "id", "bits", "doc", "line", "bin", "target", "kept", "row_id", "bucket",
            "n", "at", "shingle", "component", "trusted", "token_ids", "_value", "license", "rest", "copies"]


def vocabulary(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def trusted(spark):
    return spark.createDataFrame([(1,), (6,)], "doc_id long")


OPERATORS = {
    "encode": (lambda s, d: byte_bpe.encode_texts(d, vocabulary("byte_bpe_50k.json")), True),
    "digests": (lambda s, d: byte_bpe.round_trip_digests(d, vocabulary("byte_bpe_50k.json")), True),
    "counts": (lambda s, d: token_counts.count_tokens(d, vocabulary("word_bpe_49k.json")), True),
    "quality": (lambda s, d: quality_rules.judge(d, trusted(s)), True),
    "selection": (lambda s, d: importance_selection.select_by_importance(d, trusted(s)), True),
    "simhash": (lambda s, d: simhash.near_duplicates(d), True),
    "mixing": (lambda s, d: source_mixing.mix_sources(d), True),
    "lines": (lambda s, d: line_dedup.remove_repeated_lines(d), True),
    "similar": (lambda s, d: jaccard_join.similar_documents(d), True),
    "runs": (lambda s, d: periodic_runs.collapse_runs(d), True),
    "masks": (lambda s, d: filter_audit.failed_filters(d, part_col="source"), True),
    "licenses": (lambda s, d: license_scan.find_licenses(d, license_scan.known_notices(s)), False),
    "pages": (lambda s, d: main_text.extract_main_text(d, "doc_id", "source", "text"), True),
}


def rows_of(df):
    return Counter(str([round(x, 9) if isinstance(x, float) else x for x in r]) for r in df.collect())


@pytest.mark.parametrize("name", OPERATORS)
def test_odd_rows_and_clashing_columns(spark, name):
    operator, one_for_one = OPERATORS[name]
    docs = spark.createDataFrame(ROWS, "doc_id long, text string, source string").repartition(3, "text")
    plain = operator(spark, docs)
    found = rows_of(plain)
    if one_for_one:
        assert sum(found.values()) == len(ROWS)
    crowded = docs.withColumns({c: F.lit("extra") for c in CLASHING})
    again = operator(spark, crowded)
    assert again.columns == plain.columns
    assert rows_of(again) == found


@pytest.mark.parametrize("name", OPERATORS)
def test_empty_table(spark, name):
    docs = spark.createDataFrame([], "doc_id long, text string, source string")
    assert OPERATORS[name][0](spark, docs).count() == 0


def test_vector_search_of_odd_vectors(spark):
    rows = [(0, [1.0, 0.0]), (1, [1.0, 0.0]), (2, [1.0, 0.0]), (3, None), (4, [float("nan"), 1.0]), (5, [None, 1.0]),
            (6, [0.5]), (7, [-1e30, 2.0]), (7, [-1e30, 2.0]), (None, [9.0, 9.0]), (8, [])]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>").withColumn("id", F.lit("extra"))
    found = vector_search.top_k(vectors, vectors.filter("vec_id = 0"), k=4).orderBy("rank").collect()
    assert [(r.query_id, r.rank, r.vec_id, r.score) for r in found] == [
        (0, 1, 1, 65536), (0, 2, 2, 65536), (0, 3, 6, 32768), (0, 4, 8, 0)]
    assert vector_search.top_k(vectors.limit(0), vectors.limit(0)).count() == 0
