"""Groups of items that have a key in common, in pieces that a task can hold."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorlake.llm import bitmaps
from sensorlake.llm.buckets import broadcast_if_small
from sensorlake.session import saved


def groups_of_similar(items: DataFrame) -> DataFrame:
    """``group`` and ``item`` for all items (numbers) that share one of their ``keys``.

    A group is named after the least item that has a key, so items that share many keys share few
    groups, and any two items with a common key are together in a group at least once.
    Keys are counted by partial aggregation; a bitmap keeps most of those that only one item has
    from being shuffled twice.
    """
    keys = items.select("item", F.explode("keys").alias("key"))
    shared = saved(keys.groupBy("key").agg(F.min("item").alias("group"), F.max("item").alias("last"))
                   .filter(F.col("group") < F.col("last")).select("key", "group"))
    place = bitmaps.bit_of("key", bitmaps.bits_for(shared.count()))
    again = bitmaps.with_bit(keys, place, bitmaps.bitmap(shared.select(place.alias("bit"))), "again").filter("again")
    return again.select("key", "item").distinct().join(shared, "key").select("group", "item").distinct()


def in_blocks(members: DataFrame, weight: Column, most: int, order: Sequence[str] = ()) -> DataFrame:
    """Bring the members of each group together, sorted by ``order`` within it.

    Groups that weigh more than ``most`` are dealt into blocks by item, and every two blocks form a
    piece of their own (columns ``low`` and ``high``), so that any two members still meet.
    """
    heavy = broadcast_if_small(
        members.groupBy("group").agg(F.sum(weight).alias("total")).filter(F.col("total") > F.lit(most // 2))
        .select("group", F.ceil(F.lit(4) * F.col("total") / F.lit(most)).cast("int").alias("blocks")))
    own = F.coalesce(F.pmod(F.xxhash64("item"), F.col("blocks")).cast("int"), F.lit(0))
    other = F.explode(F.sequence(F.lit(0), F.coalesce(F.col("blocks"), F.lit(1)) - F.lit(1)))
    return (members.join(heavy, "group", "left").select(*members.columns, own.alias("own"), other.alias("other"))
            .select(*members.columns, F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"))
            .repartition("group", "low", "high").sortWithinPartitions("group", "low", "high", *order))
