"""Compare the rows of buckets without holding a crowded bucket in one task."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorlake.session import saved


BLOCK = 4096  # rows of a crowded bucket's block
MOST_BROADCAST = 100_000  # rows that are sent to every executor rather than shuffled


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Save ``df``, and mark it for broadcast if it has few rows."""
    df = saved(df)
    return F.broadcast(df) if df.count() <= MOST_BROADCAST else df


def place_in_buckets(rows: DataFrame, homes: DataFrame, bucket: Sequence[str], item: Sequence[str],
                     block: int = BLOCK, counted: int = 1) -> DataFrame:
    """Bring the rows of each bucket together and sort by bucket within partitions.

    ``homes`` has one row for every item at home in a bucket, or for one of ``counted`` items.  The rows of a bucket that is
    home to many are dealt into blocks by ``item``, and every two blocks form a bucket of
    their own (columns ``low`` and ``high``), so that any two rows still meet.
    """
    crowded = broadcast_if_small(
        homes.groupBy(*bucket).agg(F.count("*").alias("n"))
        .filter(F.col("n") * F.lit(counted) > F.lit(block // 2))
        .select(*bucket, F.ceil(F.col("n") * F.lit(4 * counted) / F.lit(block)).cast("int").alias("blocks")))
    own = F.coalesce(F.pmod(F.xxhash64(*item), F.col("blocks")).cast("int"), F.lit(0))
    other = F.explode(F.sequence(F.lit(0), F.coalesce(F.col("blocks"), F.lit(1)) - F.lit(1)))
    return (rows.join(crowded, list(bucket), "left")
            .select(*rows.columns, own.alias("own"), other.alias("other"))
            .select(*rows.columns, F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"))
            .repartition(*bucket, "low", "high").sortWithinPartitions(*bucket, "low", "high"))


def whole_buckets(batches: Iterator[pd.DataFrame], bucket: Sequence[str]) -> Iterator[tuple[pd.DataFrame, np.ndarray]]:
    """Regroup sorted batches so that each holds whole buckets only.

    Yields rows and the positions where buckets start, the end included.  The last bucket of
    a batch waits for the next batch.
    """
    keys, waiting = [*bucket, "low", "high"], []
    for batch in batches:
        values = batch[keys].to_numpy()
        new = np.flatnonzero((values[1:] != values[:-1]).any(1)) + 1
        if waiting and len(batch) and (waiting[-1][keys].iloc[-1].to_numpy() != values[0]).any():
            rows = pd.concat(waiting, ignore_index=True)
            yield rows, np.array([0, len(rows)])
            waiting = []
        if not len(new):
            waiting.append(batch)
            continue
        rows = pd.concat([*waiting, batch.iloc[:new[-1]]], ignore_index=True)
        before = len(rows) - new[-1]
        yield rows, np.concatenate([[0], new + before])
        waiting = [batch.iloc[new[-1]:]]
    if waiting:
        rows = pd.concat(waiting, ignore_index=True)
        yield rows, np.array([0, len(rows)])
