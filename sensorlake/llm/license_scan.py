"""Find licence notices in documents.

Texts are read in overlapping windows.  MinHash signatures of the windows, in bands, retrieve
the notices that a window may hold; the share of a notice's word shingles found in the window
then decides.  Notices are grouped by length, and windows are twice as long as the longest
notice of a group, so that some window holds all of any notice.  Where notices differ only in a
version or a clause, the one that has most in common with the text counts.  SPDX tags are read
as they are written.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlake.session import saved


SHINGLE = 5  # words
LEAST_CONTAINMENT = 0.8
LEAST_ALIKE = 0.5  # of a notice's shingles, shared with one of another licence that may stand in its place
# One hash a band.  A window that holds 0.8 of a notice shares at least 0.19 of the union of
# both, so 32 bands miss it with a probability of 0.001.
BANDS = 32
MOST_SHINGLES = 200_000  # of all notices together: they are sent to every executor

TAG = "(?i)SPDX-License-Identifier:"
TAG_NAME = "[A-Za-z0-9][A-Za-z0-9.+-]*"


def gnu_notices(name: str, version: str) -> list[str]:
    """The usual ways to name a version of a GNU licence."""
    return [
        f"licensed under the GNU {name}, version {version}",
        f"licensed under the GNU {name} v{version}",
        f"under the terms of the GNU {name} as published by the Free Software Foundation, "
        f"either version {version} of the License",
        f"under the terms of the GNU {name} as published by the Free Software Foundation, "
        f"version {version} of the License",
        f"under the terms of the GNU {name} version {version} as published by the Free Software Foundation",
    ]


def creative_commons_notices() -> dict[str, list[str]]:
    """Short and long names of the Creative Commons licences in all versions."""
    words = {"BY": "Attribution", "SA": "ShareAlike", "NC": "NonCommercial", "ND": "NoDerivatives"}
    found = {}
    for kind in ("BY", "BY-SA", "BY-NC", "BY-ND", "BY-NC-SA", "BY-NC-ND"):
        name = "-".join(words[k] for k in kind.split("-"))
        for version in ("1.0", "2.0", "2.5", "3.0", "4.0"):
            place = {"3.0": "Unported ", "4.0": "International "}.get(version, "")
            found[f"CC-{kind}-{version}"] = [f"licensed under CC {kind} {version}",
                                             f"licensed under a Creative Commons {name} {version} {place}License"]
    return found


BSD = "Redistribution and use in source and binary forms, with or without modification, are permitted " \
      "provided that the following conditions are met"
BSD_CLAUSES = [
    "Redistributions of source code must retain the above copyright notice, this list of conditions and the "
    "following disclaimer.",
    "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the "
    "following disclaimer in the documentation and/or other materials provided with the distribution.",
    "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote "
    "products derived from this software without specific prior written permission.",
]

# Notices as they are usually quoted, by SPDX identifier.
NOTICES = {
    "Apache-2.0": [
        "Licensed under the Apache License, Version 2.0",
        "you may not use this file except in compliance with the License. You may obtain a copy of the License at",
        "distributed under the License is distributed on an \"AS IS\" BASIS, WITHOUT WARRANTIES OR CONDITIONS "
        "OF ANY KIND, either express or implied",
    ],
    "MIT": [
        "Released under the MIT License",
        "Licensed under the MIT License",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
        "associated documentation files (the \"Software\"), to deal in the Software without restriction",
    ],
    **{f"GPL-{v}.0": gnu_notices("General Public License", v) for v in "123"},
    "LGPL-2.0": gnu_notices("Library General Public License", "2"),
    "LGPL-2.1": gnu_notices("Lesser General Public License", "2.1"),
    "LGPL-3.0": gnu_notices("Lesser General Public License", "3"),
    "AGPL-3.0": gnu_notices("Affero General Public License", "3"),
    # The sentence alone names no third clause.
    "BSD-2-Clause": [BSD],
    "BSD-3-Clause": [" ".join([BSD, *BSD_CLAUSES]),
                     " ".join([BSD, *(f"{n}. {clause}" for n, clause in enumerate(BSD_CLAUSES, 1))])],
    "ISC": [
        "Licensed under the ISC License", "Released under the ISC License",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted, provided that the above copyright notice and this permission notice appear in all copies",
    ],
    "MPL-1.1": ["subject to the Mozilla Public License Version 1.1"],
    "MPL-2.0": ["subject to the terms of the Mozilla Public License, v. 2.0",
                "licensed under the Mozilla Public License, version 2.0"],
    "EPL-1.0": ["under the terms of the Eclipse Public License v1.0"],
    "EPL-2.0": ["under the terms of the Eclipse Public License v. 2.0", "under the terms of the Eclipse Public License 2.0"],
    "BSL-1.0": ["Distributed under the Boost Software License, Version 1.0"],
    "Zlib": ["Permission is granted to anyone to use this software for any purpose, including commercial applications, "
             "and to alter it and redistribute it freely"],
    "Unlicense": ["This is free and unencumbered software released into the public domain",
                  "Released under the Unlicense license"],
    "CC0-1.0": ["licensed under CC0 1.0", "CC0 1.0 Universal Public Domain Dedication",
                "CC0 1.0 Universal (CC0 1.0) Public Domain Dedication",
                "has waived all copyright and related or neighboring rights to"],
    **creative_commons_notices(),
}


def known_notices(spark: SparkSession) -> DataFrame:
    """``license`` and ``text`` of the notices above."""
    return spark.createDataFrame([(name, text) for name, texts in NOTICES.items() for text in texts],
                                 "license string, text string")


def words_of(text: Column) -> Column:
    """Runs of letters and digits in lower case."""
    return F.array_remove(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), "")


def shingles(df: DataFrame, text_col: str) -> DataFrame:
    """Other columns of ``df`` with ``at`` and ``shingle``: hashes of ``SHINGLE`` words each.

    Words are runs of letters and digits in lower case.  Shorter texts have no shingles.
    """
    keep = [c for c in df.columns if c != text_col]
    words = words_of(F.coalesce(F.col(text_col), F.lit("")))
    shifted = [F.slice("words", F.lit(k + 1), F.greatest(F.size("words"), F.lit(1))).alias(f"w{k}")
               for k in range(SHINGLE)]
    return (df.select(*keep, words.alias("words")).filter(F.size("words") >= F.lit(SHINGLE))
            .select(*keep, F.posexplode(F.arrays_zip(*shifted)).alias("at", "w"))
            .filter(F.col(f"w.w{SHINGLE - 1}").isNotNull())
            .select(*keep, "at", F.xxhash64(*[f"w.w{k}" for k in range(SHINGLE)]).alias("shingle")))


def signature(prefix: str) -> list:
    """The least hash of the grouped shingles under each of ``BANDS`` hash functions."""
    return [F.min(F.xxhash64("shingle", F.lit(k))).alias(f"{prefix}{k}") for k in range(BANDS)]


def bands(df: DataFrame, prefix: str, *keep: str) -> DataFrame:
    """One row for each band of a signature."""
    return df.select(*keep, F.posexplode(F.array(*[f"{prefix}{k}" for k in range(BANDS)])).alias("band", "least"))


def tagged(texts: DataFrame) -> DataFrame:
    """``id``, ``license`` and ``first_word`` of every licence that an SPDX tag in ``text`` names.

    Names are those of ``NOTICES``, which do not tell "only" from "or later"; exceptions are left out.
    """
    joined = r"[ \t()]+(?:AND|OR)[ \t()]+"
    known = F.create_map(*[F.lit(x) for name in NOTICES for x in (name.lower(), name)])
    name = F.regexp_replace("name", r"(?i)(?:-only|-or-later|\+)?\.*$", "")
    return (texts.filter(F.col("text").rlike(TAG)).select("id", F.split("text", TAG).alias("parts"))
            .withColumn("sizes", F.transform("parts", lambda part: F.size(words_of(part)) + F.lit(3)))
            .select("id", "sizes", F.posexplode("parts").alias("n", "part")).filter("n > 0")
            .select("id", (F.aggregate(F.slice("sizes", F.lit(1), F.col("n")), F.lit(0), lambda a, b: a + b)
                           - F.lit(3)).alias("first_word"),
                    F.regexp_extract("part", rf"^[ \t(]*({TAG_NAME}(?:[ \t()]+(?:AND|OR|WITH)[ \t()]+{TAG_NAME})*)", 1)
                    .alias("names"))
            .select("id", "first_word", F.explode(F.split(
                F.regexp_replace("names", rf"[ \t()]+WITH[ \t()]+{TAG_NAME}", ""), joined)).alias("name"))
            .select("id", F.coalesce(F.try_element_at(known, F.lower(name)), name).alias("license"), "first_word")
            .filter("license != ''"))


def find_licenses(docs: DataFrame, notices: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  least_containment: float = LEAST_CONTAINMENT) -> DataFrame:
    """Licences whose notices a document holds: one row for each document and licence.

    Columns: ``id_col``, ``license``, ``containment`` (the greatest share of a notice's
    shingles that a window holds), ``first_word`` (where the first match starts, from 0).
    ``notices`` has ``license`` and ``text``; all together must have at most ``MOST_SHINGLES``
    shingles.  A licence that an SPDX tag names has containment 1.  NULL texts hold none.  Repeated rows of a document count once.
    """
    texts = notices.select("license", F.col("text").alias("notice")).distinct().withColumn(
        "notice_id", F.xxhash64("license", "notice"))
    known = shingles(texts, "notice").select("license", "notice_id", "shingle").distinct()
    sizes = known.groupBy("license", "notice_id").agg(F.count("*").alias("n"))
    # Length group: notices of up to 1, 2, 4, 8, ... shingles.
    known = known.join(sizes, ["license", "notice_id"]).withColumn(
        "reach", F.pow(F.lit(2), F.ceil(F.log2("n"))).cast("int"))
    if known.count() > MOST_SHINGLES:
        raise ValueError(f"the notices have more than {MOST_SHINGLES} shingles")
    groups = [r["reach"] for r in known.select("reach").distinct().collect()]

    # Shingles that no notice has count for nothing and are dropped before windows are made.
    documents = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    found = (shingles(documents, "text")
             .join(F.broadcast(known.select("shingle").distinct()), "shingle"))
    # Each shingle lies in two windows of every length: they start every ``reach`` words.
    window = F.explode(F.array(*[
        F.struct(F.lit(r).alias("reach"), (F.floor(F.col("at") / F.lit(r)) - F.lit(k)).cast("long").alias("window"))
        for r in groups for k in (0, 1)])) if groups else F.explode(F.array().cast("array<struct<reach:int,window:long>>"))
    held = found.select("id", "at", "shingle", window.alias("w")).select("id", "at", "shingle", "w.reach", "w.window")
    of_windows = bands(held.groupBy("id", "reach", "window").agg(*signature("m")), "m", "id", "reach", "window")
    of_notices = bands(known.groupBy("notice_id", "reach").agg(*signature("m")), "m", "notice_id", "reach")
    candidates = (of_windows.join(F.broadcast(of_notices), ["reach", "band", "least"])
                  .select("id", "reach", "window", "notice_id").distinct())
    shared = (held.join(F.broadcast(known), ["reach", "shingle"])
              .groupBy("id", "reach", "window", "notice_id", "license", "n")
              .agg(F.countDistinct("shingle").alias("shared"), F.min("at").alias("first_word"),
                   F.max("at").alias("last_word")))
    matches = saved(shared.join(candidates, ["id", "reach", "window", "notice_id"], "left_semi")
                    .withColumn("containment", F.col("shared") / F.col("n"))
                    .filter(F.col("containment") >= F.lit(least_containment))
                    .groupBy("id", "license", "notice_id", "first_word", "last_word")
                    .agg(F.max("shared").alias("shared"), F.max("containment").alias("containment")))
    # A notice gives way to a similar one of another licence that shares more with the same place.
    alike = (known.alias("a").join(known.alias("b"), "shingle").filter("a.license != b.license")
             .groupBy(F.col("a.notice_id").alias("notice_id"), F.col("b.notice_id").alias("other"), F.col("a.n").alias("n"))
             .agg(F.count("*").alias("common")).filter(F.col("common") >= F.col("n") * F.lit(LEAST_ALIKE)))
    better = (matches.select("id", F.col("notice_id").alias("other"), F.col("shared").alias("more"),
                             F.col("first_word").alias("start"), F.col("last_word").alias("end"))
              .join(F.broadcast(alike.select("notice_id", "other")), "other").alias("better"))
    best = matches.alias("m").join(
        better, F.expr("m.id <=> better.id AND m.notice_id = better.notice_id AND better.more > m.shared "
                       "AND better.start <= m.last_word AND m.first_word <= better.end"), "left_anti")
    return (best.select("id", "license", "containment", "first_word")
            .unionByName(tagged(documents).withColumn("containment", F.lit(1.0)))
            .groupBy("id", "license")
            .agg(F.max("containment").alias("containment"), F.min("first_word").cast("long").alias("first_word"))
            .select(F.col("id").alias(id_col), "license", "containment", "first_word"))
