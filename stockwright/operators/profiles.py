"""Build material profiles by joining supply, demand and reference data.

These joins expect a DataFrame with one row per material, so all sides are co-partitioned and free
of skew. The large, skewed requisitions table then needs only a single join with the resulting
profiles.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from stockwright.functions.numbers import zero_if_null
from stockwright.functions.optional import existing_columns
from stockwright.layouts import list_columns
from stockwright.operators.normalize import filter_has_material
from stockwright.operators.summaries import (
    MATERIAL,
    first_row_per_material,
    summarize_open_orders,
    summarize_reservations,
    summarize_stock,
)

# Material master columns included in the plan.
PLANNING_PARAMETERS = (
    "material_type",
    "mrp_type",
    "lead_time",
    "safety_stock",
    "min_lot_size",
    "rounding_value",
    "max_stock",
    "base_uom",
    "material_group",
    "material_group_desc",
)


def _join_summary(
    materials: DataFrame, summary_df: DataFrame, keys: Sequence[str], quantity_col: str
) -> DataFrame:
    return materials.join(summary_df, list(keys), "left").withColumn(
        quantity_col, zero_if_null(quantity_col)
    )


def join_stock(
    materials: DataFrame, stock: DataFrame, keys: Sequence[str] = MATERIAL
) -> DataFrame:
    """Add ``stock_qty``, defaulting to 0 for materials with no stock rows."""
    return _join_summary(materials, summarize_stock(stock, keys), keys, "stock_qty")


def join_reservations(
    materials: DataFrame, reservations: DataFrame, keys: Sequence[str] = MATERIAL
) -> DataFrame:
    """Add ``reserved_qty`` (0 if unmatched) and the reservation number, date and cost center."""
    summary_df = summarize_reservations(reservations, keys)
    return _join_summary(materials, summary_df, keys, "reserved_qty")


def join_open_orders(
    materials: DataFrame, orders: DataFrame, keys: Sequence[str] = MATERIAL
) -> DataFrame:
    """Add ``open_qty`` (0 if unmatched) and ``po_delivery_date``."""
    return _join_summary(
        materials, summarize_open_orders(orders, keys), keys, "open_qty"
    )


def join_material_master(
    materials: DataFrame, master: DataFrame, keys: Sequence[str] = MATERIAL
) -> DataFrame:
    """Left join the planning parameters, which are null for materials with no master row.

    A material with several master rows fans out to one row for each, identified by ``master_seq``.
    """
    parameters_df = filter_has_material(master).select(
        *keys,
        col("row_seq").alias("master_seq"),
        *existing_columns(master, PLANNING_PARAMETERS),
    )
    return materials.join(parameters_df, list(keys), "left")


def join_purchasing_list(
    materials: DataFrame,
    entries: DataFrame | None,
    kind: str,
    keys: Sequence[str] = MATERIAL,
) -> DataFrame:
    """Left join each material's first entry from a supplier-item or item list.

    Unmatched materials get nulls. If ``entries`` is None, the columns are filled with empty
    strings, meaning no supplier and no contract. If the list has no material column, no columns
    are added, which disables the rules that depend on them.
    """
    if entries is None:
        return materials.withColumns({name: lit("") for name in list_columns(kind)})
    if "material" not in entries.columns:
        return materials
    lookup_df = entries.select(
        *keys, "row_seq", *existing_columns(entries, list_columns(kind))
    )
    return materials.join(
        first_row_per_material(lookup_df, keys).drop("row_seq"), list(keys), "left"
    )
