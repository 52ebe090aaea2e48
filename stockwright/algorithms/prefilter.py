"""Bloom-style prefilter that drops most rows by key before the shuffle for an exact match."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitmap_construct_agg,
    conv,
    getbit,
    lit,
    pmod,
    shiftright,
    substring,
    xxhash64,
)

from stockwright.storage.workspace import staged

# The size of the bitmaps produced by ``bitmap_construct_agg``.
_BITMAP_BITS = 32_768
# The false positive rate is roughly the inverse of this value.
_BITS_PER_KEY = 32


def build_membership_filter(keys: DataFrame, max_bitmaps: int = 2048) -> Column:
    """Build a never-null predicate that matches all of ``keys``, with a few false positives.

    The predicate reads columns with the same names and types as ``keys``; null is treated as a
    regular value. Because it is not a join, Spark pushes it down to the scan, ahead of any shuffle.

    Each key sets one bit across at most ``max_bitmaps`` bitmaps of 4 KB. Exceeding their capacity
    only increases the false positive rate.
    """
    key_hash = xxhash64(*keys.columns)
    hashes = staged(keys.select(key_hash.alias("hash")), "key-hashes")
    num_bitmaps = min(
        max(math.ceil(hashes.count() * _BITS_PER_KEY / _BITMAP_BITS), 1), max_bitmaps
    )
    num_bits = num_bitmaps * _BITMAP_BITS
    set_bits = hashes.selectExpr(
        f"pmod(hash, {num_bits}) div {_BITMAP_BITS} AS number",
        f"pmod(hash, {_BITMAP_BITS}) AS bit",
    )
    bitmap_ids = keys.sparkSession.range(num_bitmaps, numPartitions=1).toDF("number")
    bitset = (
        set_bits.unionByName(bitmap_ids, allowMissingColumns=True)
        # Repartition first, or every task would build and shuffle all the bitmaps.
        .repartition("number")
        .groupBy("number")
        .agg(bitmap_construct_agg("bit").alias("bitmap"))
        .selectExpr("listagg(bitmap) WITHIN GROUP (ORDER BY number)")
    )
    bit_index = pmod(key_hash, lit(num_bits)).cast("int")
    byte = substring(bitset.scalar(), shiftright(bit_index, 3) + 1, 1)
    return getbit(conv(F.hex(byte), 16, 10).cast("int"), bit_index % 8) == 1
