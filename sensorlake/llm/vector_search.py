"""Exact top-k search of vectors by inner product, in three phases with one threshold.

Vectors are cut into slices of their components, and each slice gives every pair of query and
candidate a local score.  First the best local scores are gathered, with the whole scores of
their vectors; the k-th best of those is a cutoff that no result can fall below.  A vector
that reaches the cutoff must have an even share of it in at least one slice.  So, with the
cutoff known everywhere, the second phase takes the vectors that have such a share, and the
third adds up their slices exactly.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sensorlake.session import saved


SLICES = 2
QUERIES_AT_ONCE = 1024
CANDIDATES_AT_ONCE = 4096
EXACT = float(1 << 53)  # sums of whole numbers up to this size are exact in doubles


def whole_vectors(vectors: DataFrame, id_col: str, vector_col: str, scale: int) -> DataFrame:
    """``id`` and ``vector``: floor(scale * x) of every component x, taken as a double.

    Leaves out rows without an id and vectors that are NULL or hold a NULL, NaN or infinite
    component.  Of rows with the same id the greatest vector counts.
    """
    x = F.col(vector_col).cast("array<double>")
    valid = F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < F.lit(float("inf"))))
    return (vectors.filter(F.col(id_col).isNotNull() & x.isNotNull() & valid)
            .select(F.col(id_col).cast("long").alias("id"),
                    F.transform(x, lambda v: F.floor(F.lit(float(scale)) * v)).alias("vector"))
            .groupBy("id").agg(F.max("vector").alias("vector")))


def blocks(rows: DataFrame, size: int, width: int, extra: str = "") -> tuple[DataFrame, int]:
    """Pack rows into blocks of about ``size``: one row a block, its columns as bytes.

    Vectors shorter than ``width`` are filled up with zeros.  ``extra`` names a column that
    holds an array of as many numbers in every row.
    """
    def pack(group: pd.DataFrame) -> pd.DataFrame:
        matrix = np.zeros((len(group), width), np.int64)
        for i, vector in enumerate(group["vector"]):
            matrix[i, :len(vector)] = vector
        more = np.array(group[extra].tolist(), np.float64) if extra else np.zeros((len(group), 0))
        return pd.DataFrame({"block": group["block"].iloc[:1], "ids": [group["id"].to_numpy(np.int64).tobytes()],
                             "vectors": [matrix.tobytes()], "extra": [more.tobytes()]})

    count = max(1, -(-rows.count() // size))
    placed = rows.withColumn("block", F.pmod(F.xxhash64("id"), F.lit(count)).cast("int"))
    return saved(placed.groupBy("block").applyInPandas(
        pack, "block int, ids binary, vectors binary, extra binary")), count


def each_pair(queries: tuple[DataFrame, int], candidates: tuple[DataFrame, int], width: int,
              compare: Callable, schema: str) -> DataFrame:
    """Call ``compare`` for every block of queries with every block of candidates.

    It gets the queries' ids, extra numbers and the candidates' ids, and for each slice the
    matrix of local scores: whole numbers, in doubles where those are exact.
    """
    (left, n_left), (right, n_right) = queries, candidates

    def run(q: pd.DataFrame, c: pd.DataFrame) -> pd.DataFrame:
        if not len(q) or not len(c):
            return compare(*(np.zeros(0),) * 3, [])
        ids = [np.frombuffer(x["ids"].iloc[0], np.int64) for x in (q, c)]
        a, b = (np.frombuffer(x["vectors"].iloc[0], np.int64).reshape(len(i), width) for x, i in zip((q, c), ids))
        most = [float(max(abs(int(x.min(initial=0))), abs(int(x.max(initial=0))))) for x in (a, b)]
        exact = np.float64 if 4 * most[0] * most[1] * width < EXACT else object
        a, b = a.astype(exact), b.astype(exact)
        local = [a[:, s] @ b[:, s].T for s in (slice(width * i // SLICES, width * (i + 1) // SLICES) for i in range(SLICES))]
        extra = np.frombuffer(q["extra"].iloc[0], np.float64)
        return compare(ids[0], extra.reshape(len(ids[0]), -1), ids[1], local)

    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    left = left.withColumnRenamed("block", "q").withColumn("c", every(n_right))
    right = right.withColumnRenamed("block", "c").withColumn("q", every(n_left))
    return left.groupBy("q", "c").cogroup(right.groupBy("q", "c")).applyInPandas(run, schema)


def largest(scores: np.ndarray, k: int) -> np.ndarray:
    """Positions of the k largest scores, in any order."""
    if len(scores) <= k:
        return np.arange(len(scores))
    return np.argsort(-scores)[:k] if scores.dtype == object else np.argpartition(-scores, k - 1)[:k]


def top_k(vectors: DataFrame, queries: DataFrame, k: int = 5, scale: int = 256, id_col: str = "vec_id",
          vector_col: str = "embedding") -> DataFrame:
    """The ``k`` rows of ``vectors`` with the highest inner product with each query.

    ``queries`` has the same columns.  Both are scored as whole numbers, floor(scale * x).  A
    query's own id is no candidate; equal scores go to the smaller id.  Columns: ``query_id``,
    ``rank`` (from 1), ``vec_id`` and ``score``.  A query with fewer candidates gets them all.
    Vectors with a NULL or non-finite component take no part; a shorter vector counts as
    filled up with zeros.  Scores beyond 64 bits are given as the nearest number in range.
    """
    rows = saved(whole_vectors(vectors, id_col, vector_col, scale))
    asked = saved(whole_vectors(queries, id_col, vector_col, scale))
    width = max(r or 0 for r in (d.agg(F.max(F.size("vector"))).first()[0] for d in (rows, asked)))
    candidates = blocks(rows, CANDIDATES_AT_ONCE, width)

    def local_lists(ids, _, others, local) -> pd.DataFrame:
        """The best vectors of each slice with their whole scores, and each slice's least score."""
        out = []
        for i, own in enumerate(ids):
            other = np.flatnonzero(others != own)
            if len(other):
                best = np.unique(np.concatenate([largest(s[i, other], k) for s in local]))
                whole = sum(s[i, other[best]] for s in local)
                out.append((own, [float(x) for x in sorted(whole, reverse=True)[:k]],
                            [float(s[i].min()) for s in local]))
        return pd.DataFrame(out, columns=["id", "scores", "least"])

    lists = saved(each_pair(blocks(asked, QUERIES_AT_ONCE, width), candidates, width, local_lists,
                            "id long, scores array<double>, least array<double>"))
    place = Window.partitionBy("id").orderBy(F.desc("score"))
    cutoff = (lists.select("id", F.explode("scores").alias("score")).withColumn("place", F.row_number().over(place))
              .filter(F.col("place") <= F.lit(k)).groupBy("id")
              .agg(F.when(F.count("*") == F.lit(k), F.min("score")).otherwise(F.lit(float("-inf"))).alias("cutoff")))
    least = lists.groupBy("id").agg(*[F.min(F.get("least", F.lit(i))).alias(f"least{i}") for i in range(SLICES)])
    limits = asked.join(cutoff, "id").join(least, "id").select(
        "id", "vector", F.array("cutoff", *[f"least{i}" for i in range(SLICES)]).alias("limits"))

    def resolve(ids, limits, others, local) -> pd.DataFrame:
        """Vectors that have their share of the cutoff in a slice, and whole scores up to it."""
        found: list[tuple] = []
        for i, own in enumerate(ids):
            cut, lowest = limits[i, 0], limits[i, 1:]
            share = cut - lowest.sum()
            enough = np.flatnonzero(np.any([SLICES * (s[i] - low) >= share for s, low in zip(local, lowest)], 0)
                                    & (others != own))
            whole = sum(s[i, enough] for s in local)
            kept = np.flatnonzero(whole >= cut)
            order = np.lexsort((others[enough[kept]], -whole[kept].astype(np.float64)))[:k] \
                if whole.dtype != object else sorted(range(len(kept)), key=lambda j: (-whole[kept[j]], others[enough[kept[j]]]))[:k]
            limit = (1 << 63) - 1
            found += [(own, others[enough[kept[j]]], max(-limit, min(limit, int(whole[kept[j]])))) for j in order]
        return pd.DataFrame(found, columns=["query_id", "vec_id", "score"])

    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (each_pair(blocks(limits, QUERIES_AT_ONCE, width, "limits"), candidates, width, resolve,
                      "query_id long, vec_id long, score long")
            .withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= F.lit(k))
            .select("query_id", "rank", "vec_id", "score"))
