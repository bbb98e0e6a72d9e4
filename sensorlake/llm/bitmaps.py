"""Bitmaps of hashes, small enough for every executor, that tell which rows need not be shuffled."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorlake.session import saved

BLOCK_BITS = 1 << 15  # of the bitmaps that Spark builds
MOST_BITS = 1 << 28  # in all, 32 MB


def bits_for(items: int, each: int = 8, most: int = MOST_BITS) -> int:
    """A power of two of about ``each`` bits for every item, within bounds."""
    return min(most, max(BLOCK_BITS, 1 << (each * items).bit_length()))


def bit_of(key: str, bits: int, shift: int = 0) -> Column:
    """The place of a hash in a bitmap of ``bits`` bits.  Different shifts (0, 32) give independent places."""
    return F.shiftrightunsigned(key, shift).bitwiseAND(F.lit(bits - 1))


def bitmap(places: DataFrame) -> DataFrame:
    """The bitmap, in blocks, that has the bits in column ``bit`` set."""
    return saved(places.groupBy(F.floor(F.col("bit") / F.lit(BLOCK_BITS)).alias("block"))
                 .agg(F.bitmap_construct_agg(F.col("bit") % F.lit(BLOCK_BITS)).alias("bits")))


def with_bit(rows: DataFrame, place: Column, blocks: DataFrame, name: str) -> DataFrame:
    """``rows`` with the boolean column ``name``: whether the bitmap has the bit at ``place`` set."""
    at = place % F.lit(BLOCK_BITS)
    byte = F.conv(F.hex(F.substring("_bits", (F.floor(at / F.lit(8)) + F.lit(1)).cast("int"), F.lit(1))), 16, 10)
    is_set = byte.cast("int").bitwiseAND(F.pow(F.lit(2), at % F.lit(8)).cast("int")) != F.lit(0)
    return (rows.join(F.broadcast(blocks.select(F.col("block").alias("_block"), F.col("bits").alias("_bits"))),
                      F.floor(place / F.lit(BLOCK_BITS)) == F.col("_block"), "left")
            .select(*rows.columns, F.coalesce(is_set, F.lit(False)).alias(name)))
