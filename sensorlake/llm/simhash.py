"""Near-duplicate documents by SimHash fingerprints that differ in few bits.

Bits that tend to agree with each other are put into the same partition of the fingerprint.
By the general pigeonhole principle two fingerprints within d bits of each other are within
t_i bits in some partition i, for any thresholds that sum to d - m + 1 over m partitions
(-1 leaves a partition out).  Thresholds are chosen by dynamic programming for the fewest
expected candidates.  Fingerprints are probed partition by partition and then compared whole.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorlake.llm.arrow_map import map_column
from sensorlake.llm.buckets import place_in_buckets, whole_buckets
from sensorlake.llm.components import connected_components
from sensorlake.session import saved

BITS = 64
SHINGLE_WORDS = 4
MOST_DIFFERENT_BITS = 4
SEED = 42
PARTITIONS = 3
COSTED = 4096  # fingerprints compared with each other to estimate candidate counts


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """SimHash of a text in UTF-8: each bit as in most of its shingles' hashes.

    Words are runs of other bytes than ASCII white space, A-Z in lower case.  A text of fewer
    words is one shingle; one without words has the fingerprint 0.
    """
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words])
    starts = np.concatenate([[0], ends[:-1]])
    n = max(1, len(words) - shingle_words + 1)
    lasts = ends[min(shingle_words, len(words)) - 1:] - 1
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(joined[a:b], SEED) for a, b in zip(starts[:n].tolist(), lasts.tolist())),
                         np.uint64, n)
    set_in = np.zeros(BITS, np.int64)
    for part in np.array_split(hashes, n // 65536 + 1):
        set_in += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, np.int64)
    return int(np.packbits(2 * set_in > n, bitorder="little").view(np.uint64)[0])


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``id_col`` and ``bits``, the fingerprint as a signed 64-bit number, of every row."""
    def run(texts: list) -> tuple[list]:
        return (np.array([fingerprint(t or b"", shingle_words) for t in texts], np.uint64).view(np.int64),)
    return map_column(docs, [id_col], text_col, "binary", "bits long", lambda: run)


def bit_partitions(distinct: DataFrame, partitions: int) -> list[list[int]]:
    """Group the 64 bits into partitions of like size, correlated bits together.

    How often any two bits agree is added up over all fingerprints, a table of 64 by 64 for
    each task.  Starting from the first free bit, a partition takes the bits that agree, or
    disagree, most with those it has.
    """
    def agree(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((BITS, BITS))
        for batch in batches:
            bits = np.unpackbits(batch["bits"].to_numpy(np.int64).view(np.uint8).reshape(-1, 8),
                                 axis=1, bitorder="little").astype(np.float32) * 2 - 1
            total += bits.T @ bits
        yield pd.DataFrame({"bit": range(BITS), "row": list(total)})

    rows = (distinct.select("bits").mapInPandas(agree, "bit int, row array<double>")
            .select("bit", F.posexplode("row").alias("other", "v")).groupBy("bit", "other").agg(F.sum("v").alias("v")))
    table = np.zeros((BITS, BITS))
    for r in rows.collect():
        table[r["bit"], r["other"]] = abs(r["v"])
    free, groups = set(range(BITS)), []
    for k in range(partitions):
        group = [min(free)]
        free.discard(group[0])
        while len(group) < (BITS - sum(map(len, groups))) // (partitions - k):
            group.append(max(free, key=lambda b: (table[b, group].sum(), -b)))
            free.discard(group[-1])
        groups.append(sorted(group))
    return groups


def allocate(costs: list[list[float]], total: int) -> list[int]:
    """Thresholds, one a partition, that sum to ``total`` at the least cost.

    ``costs[i][t + 1]`` is the cost of threshold t (from -1 on) in partition i.
    """
    best = {0: (0.0, [])}
    for cost in costs:
        step: dict[int, tuple[float, list[int]]] = {}
        for spent, (so_far, chosen) in best.items():
            for t, c in enumerate(cost, -1):
                if (option := (so_far + c, [*chosen, t])) < step.get(spent + t, (float("inf"), [])):
                    step[spent + t] = option
        best = step
    return best[total][1]


def masks(bits: list[int], most: int) -> np.ndarray:
    """Every way to flip up to ``most`` of some bits, as signed 64-bit masks."""
    flips = [sum(1 << b for b in c) for n in range(most + 1) for c in combinations(bits, n)]
    return np.array(flips, np.uint64).view(np.int64)


def thresholds(distinct: DataFrame, groups: list[list[int]], most: int) -> list[int]:
    """Thresholds for the fewest expected candidates and probes.

    Candidates are estimated from the distances among up to ``COSTED`` fingerprints, always
    the same ones.  The estimate decides the cost of the search, never its result.
    """
    n = distinct.count()
    rows = distinct.select("bits").orderBy(F.xxhash64("bits")).limit(COSTED).collect()
    some = np.array([r["bits"] for r in rows], np.int64).view(np.uint64)
    costs = []
    for group in groups:
        mask = np.uint64(sum(1 << b for b in group))
        apart = np.zeros(BITS + 1)
        for x in some & mask:
            apart += np.bincount(np.bitwise_count((some & mask) ^ x), minlength=BITS + 1)
        near = np.cumsum(apart) / max(1, len(some)) ** 2 * n * n
        costs.append([0.0, *(near[t] + 20 * n * len(masks(group, t)) for t in range(most + 1) if t <= 2)])
    return allocate(costs, most - len(groups) + 1)


def link_bucket(bits: np.ndarray, most: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Links that join the fingerprints of a bucket as all pairs within ``most`` bits would.

    Visits them outward from one: each fingerprint visited is linked to all those near it
    that have not been reached yet, so there are fewer links than fingerprints.
    """
    left = bits
    while len(left):
        reached, left = [left[0]], left[1:]
        while reached and len(left):
            x = reached.pop()
            near = np.bitwise_count(left ^ x) <= most
            if near.any():
                found, left = left[near], left[~near]
                yield np.full(len(found), x), found
                reached += list(found)


def links(distinct: DataFrame, most: int = MOST_DIFFERENT_BITS, partitions: int = PARTITIONS) -> DataFrame:
    """Links (``a``, ``b``) that connect fingerprints as all pairs within ``most`` bits do.

    ``distinct`` holds each fingerprint once, in ``bits``.  A bucket is a partition's value.
    Crowded buckets are compared block by block.
    """
    groups = bit_partitions(distinct, partitions)
    chosen = [(i, g, t) for i, (g, t) in enumerate(zip(groups, thresholds(distinct, groups, most))) if t >= 0]

    def probe(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            bits = batch["bits"].to_numpy(np.int64)
            for i, group, most_here in chosen:
                mask = np.array([sum(1 << b for b in group)], np.uint64).view(np.int64)[0]
                for flip in masks(group, most_here):
                    yield pd.DataFrame({"part": np.int32(i), "value": (bits & mask) ^ flip, "bits": bits})

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows, edges in whole_buckets(batches, ["part", "value"]):
            yield linked(rows["bits"].to_numpy(np.int64).view(np.uint64), edges)

    def linked(bits: np.ndarray, edges: np.ndarray) -> pd.DataFrame:
        sizes = np.diff(edges)
        pairs = edges[:-1][sizes == 2]
        near = pairs[np.bitwise_count(bits[pairs] ^ bits[pairs + 1]) <= most]
        found = [(bits[near], bits[near + 1])]
        for start, size in zip(edges[:-1][sizes > 2], sizes[sizes > 2]):
            found += link_bucket(bits[start:start + size], most)
        return pd.DataFrame({"a": np.concatenate([a for a, _ in found]).view(np.int64),
                             "b": np.concatenate([b for _, b in found]).view(np.int64)})

    probes = distinct.select("bits").mapInPandas(probe, "part int, value long, bits long")
    home = F.explode(F.array(*[F.struct(
        F.lit(i).alias("part"), F.col("bits").bitwiseAND(F.lit(
            int(np.array([sum(1 << b for b in g)], np.uint64).view(np.int64)[0]))).alias("value"))
        for i, g, _ in chosen]))
    homes = distinct.select(home.alias("h"), "bits").select("h.part", "h.value", "bits")
    return place_in_buckets(probes, homes, ["part", "value"], ["bits"]).mapInPandas(compare, "a long, b long")


def near_duplicates(docs: DataFrame, most: int = MOST_DIFFERENT_BITS, shingle_words: int = SHINGLE_WORDS,
                    id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Group documents whose fingerprints are linked, directly or through others.

    One row for each row of ``docs``: ``id_col``, ``fingerprint`` (16 hex digits) and
    ``component_id``, the smallest id of the group.  NULL and empty texts have fingerprint 0
    and are linked like any other.  Equal fingerprints are compared once.
    """
    prints = saved(fingerprints(docs, id_col, text_col, shingle_words))
    distinct = saved(prints.groupBy("bits").agg(F.min(id_col).alias("least_id")))
    groups = connected_components(links(distinct, most))
    placed = distinct.join(groups, F.col("bits") == F.col("node"), "left").select(
        "bits", "least_id", F.coalesce("component", "bits").alias("component"))
    least = placed.groupBy("component").agg(F.min("least_id").alias("component_id"))
    classes = saved(placed.join(least, "component").select("bits", "component_id"))
    return prints.join(classes, "bits").select(
        id_col, F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")
