"""FIFO allocation, implemented as a merge of two sorted lists rather than a loop."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, struct, when

from stockwright.algorithms.ordering import GroupOrder
from stockwright.functions.numbers import Amount


def with_cumulative_ranges(df: DataFrame, order: GroupOrder) -> DataFrame:
    """Add ``start`` and ``end``, the running total of packed ``amount`` before and after each row.

    ``df`` must already be sliced with ``order.sliced``.
    """
    amount = Amount.unpack("amount")
    start = Amount(col("_trillionths"), col("_rest"))
    totals = order.total_before(df, _trillionths=amount.trillionths, _rest=amount.rest)
    bounds = {"start": start.packed, "end": (start + amount).packed}
    return totals.withColumns(bounds).drop("_trillionths", "_rest")


def allocate(demands: DataFrame, supplies: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Allocate supplies to demands in FIFO order.

    Both inputs have ``keys``, a positive ``quantity``, and ``place``, a struct of the same type
    that identifies and orders the rows in a group. The result has ``keys``, ``demand`` and
    ``supply`` (the matched ``place`` values), and the allocated ``quantity``. A null ``supply``
    marks unmet demand.

    Running totals map each demand and supply to an interval, and the allocations are the overlaps
    of those intervals. An overlap ends where one of its two intervals ends, so each row only needs
    the next endpoint on the opposite side. This avoids a pairwise join.
    """
    is_supply = col("is_supply")
    combined = (
        demands.select(*keys, "place", "quantity", lit(False).alias("is_supply"))
        .union(supplies.select(*keys, "place", "quantity", lit(True)))
        .withColumn("amount", Amount.of("quantity").packed)
    )
    fifo_order = GroupOrder([*keys, "is_supply"], ["place"])
    combined = fifo_order.sliced(combined)
    intervals = with_cumulative_ranges(combined, fifo_order).select(
        *keys, "is_supply", "place", "quantity", "start", "end"
    )
    # A sentinel supply with a null place absorbs unmet demand, from the total supply to infinity.
    sentinels = (
        combined.withColumn("supplied", when(is_supply, col("amount")))
        .groupBy(*keys)
        .agg(Amount.unpack("supplied").total().packed.alias("start"))
        .withColumns({"is_supply": lit(True), "end": Amount.of(lit(math.inf)).packed})
    )

    end_order = GroupOrder(keys, ["end", "is_supply"])
    interval = struct("end", "start", "place")
    merged = end_order.min_after(
        end_order.sliced(intervals.unionByName(sentinels, allowMissingColumns=True)),
        next_demand=when(~is_supply, interval),
        next_supply=when(is_supply, interval),
    )
    other = when(is_supply, col("next_demand")).otherwise(col("next_supply"))
    partial_qty = (Amount.unpack("end") - Amount.unpack("other.start")).value
    overlap = when(col("start") >= col("other.start"), col("quantity")).otherwise(
        partial_qty
    )
    return (
        merged.withColumn("other", other)
        .filter(col("other").isNotNull() & (overlap > 0))
        .select(
            *keys,
            when(is_supply, col("other.place")).otherwise(col("place")).alias("demand"),
            when(is_supply, col("place")).otherwise(col("other.place")).alias("supply"),
            overlap.alias("quantity"),
        )
    )
