"""Connected components of a graph of links, by repeated contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorlake.session import saved



def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` of every node of ``links`` (columns ``a`` and ``b``).

    In each round every node moves to its least neighbour if that is less than itself, then
    to where that one moved; links between the places reached form the next, smaller graph.
    A node with links either moves or is moved to, so that at least half of them go in each
    round and few rounds are needed.  Least neighbours are found by partial aggregation, so a
    node with very many links is no burden to one task.  ``component`` is the least of its nodes,
    which never moves.
    """
    links = saved(links.select("a", "b").filter(F.col("a") != F.col("b")).distinct())
    moves = None
    while not links.isEmpty():
        both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        nearest = (both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("to"))
                   .select("node", F.least("node", "to").alias("to")))
        onward = nearest.select(F.col("node").alias("to"), F.col("to").alias("next"))
        step = saved(nearest.join(onward, "to").select("node", F.col("next").alias("to")))
        a, b = (step.select(F.col("node").alias(c), F.col("to").alias(f"{c}_to")) for c in "ab")
        links = saved(links.join(a, "a").join(b, "b").select(F.col("a_to").alias("a"), F.col("b_to").alias("b"))
                      .filter(F.col("a") != F.col("b")).distinct())
        if moves is None:
            moves = step
        else:
            later = step.select(F.col("node").alias("to"), F.col("to").alias("next"))
            moves = saved(moves.join(later, "to", "left")
                          .select("node", F.coalesce("next", "to").alias("to")))
    if moves is None:
        return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return moves.select("node", F.col("to").alias("component"))
