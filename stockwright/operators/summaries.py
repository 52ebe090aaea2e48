"""Aggregate demand, supply and the purchasing lists to one row per material.

``keys`` may include additional grouping columns, such as plant or site. Every summary uses partial
aggregation before the shuffle, so a hot key shuffles only one row per task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, max_by, when

from stockwright.algorithms.lookups import first_rows
from stockwright.functions.numbers import sum_quantities
from stockwright.operators.normalize import filter_has_material

MATERIAL = ("material",)


def _last_non_null(col_name: str) -> Column:
    return max_by(col_name, when(col(col_name).isNotNull(), col("row_seq"))).alias(
        col_name
    )


def reservation_aggregates() -> list[Column]:
    """Return the aggregates for ``summarize_reservations``. All are independent of arrival order."""
    return [
        sum_quantities("required_qty").alias("reserved_qty"),
        _last_non_null("reservation_number"),
        F.max("requirement_date").alias("requirement_date"),
        _last_non_null("cost_center"),
    ]


def summarize_reservations(
    reservations_df: DataFrame, keys: Sequence[str] = MATERIAL
) -> DataFrame:
    """Return total reserved quantity, latest date, and last non-null number and cost center per key.

    The date, number and cost center may come from different rows. Withdrawals are not subtracted.
    """
    return (
        filter_has_material(reservations_df)
        .groupBy(*keys)
        .agg(*reservation_aggregates())
    )


def summarize_stock(stock_df: DataFrame, keys: Sequence[str] = MATERIAL) -> DataFrame:
    """Sum unrestricted stock per key, by default across all plants and storage locations."""
    stock_qty = sum_quantities("unrestricted_stock").alias("stock_qty")
    return filter_has_material(stock_df).groupBy(*keys).agg(stock_qty)


def summarize_open_orders(
    orders_df: DataFrame, keys: Sequence[str] = MATERIAL
) -> DataFrame:
    """Return the total open order quantity and latest delivery date per key."""
    return (
        filter_has_material(orders_df)
        .groupBy(*keys)
        .agg(
            sum_quantities("open_qty").alias("open_qty"),
            F.max("delivery_date").alias("po_delivery_date"),
        )
    )


def first_row_per_material(df: DataFrame, keys: Sequence[str] = MATERIAL) -> DataFrame:
    """Deduplicate to each material's first row in source order. Nulls are not filled from later rows."""
    return first_rows(filter_has_material(df), keys)
