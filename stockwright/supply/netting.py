"""Net supply and demand per material, including materials with no requisitions.

The daily plan evaluates each requisition item against the material's entire stock, so its
suggestions are not additive. These views use each material's first master row and are additive.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import add_months, col, count, greatest, least, lit

from stockwright.functions.cells import parse_number_cell
from stockwright.functions.numbers import sum_quantities
from stockwright.operators import decisions
from stockwright.operators.profiles import (
    join_open_orders,
    join_reservations,
    join_stock,
)
from stockwright.operators.summaries import first_row_per_material


def build_material_positions(
    master: DataFrame, stock: DataFrame, reservations: DataFrame, orders: DataFrame
) -> DataFrame:
    """Return each master material's parameters, stock, reservations, open orders and demand."""
    positions = (
        first_row_per_material(master)
        .transform(join_stock, stock)
        .transform(join_reservations, reservations)
        .transform(join_open_orders, orders)
    )
    supply = col("stock_qty") + col("open_qty")
    return positions.withColumns(
        {"demand": decisions.demand(positions), "supply_qty": supply}
    )


def _with_requisition_totals(
    positions: DataFrame, requisitions: DataFrame
) -> DataFrame:
    positive_requisitions = requisitions.filter(col("requested_qty") > 0)
    requisition_totals = positive_requisitions.groupBy("material").agg(
        sum_quantities("requested_qty").alias("requested_qty"),
        count("*").alias("n_requisitions"),
    )
    with_totals = positions.join(requisition_totals, "material", "left")
    return with_totals.fillna(0, ["requested_qty", "n_requisitions"])


def compute_net_requirements(
    positions: DataFrame, requisitions: DataFrame
) -> DataFrame:
    """What each material still needs after stock, open orders and all its requisitions."""
    netted = (
        _with_requisition_totals(positions, requisitions)
        .withColumn("available_coverage", decisions.available_coverage())
        .withColumn("net_requirement", decisions.shortfall())
    )
    return netted.select(
        "material",
        "stock_qty",
        "reserved_qty",
        "open_qty",
        "requested_qty",
        "available_coverage",
        "demand",
        "net_requirement",
        decisions.lot_size(netted, col("net_requirement")).alias("purchase_suggestion"),
    )


def find_below_reorder_point(
    positions: DataFrame, requisitions: DataFrame
) -> DataFrame:
    """Return reorder-point materials whose supply is below that point, with requisition counts."""
    below_reorder_point = positions.withColumn(
        "reorder_point", parse_number_cell("reorder_point")
    ).filter(
        decisions.has_type(positions, "mrp_type", decisions.MRP_REORDER_POINT)
        & (col("supply_qty") < col("reorder_point"))
    )
    refill_qty = greatest(col("max_stock") - col("supply_qty"), lit(0.0))
    return _with_requisition_totals(below_reorder_point, requisitions).select(
        "material",
        "reorder_point",
        "supply_qty",
        refill_qty.alias("refill_qty"),
        "n_requisitions",
    )


def find_oversupplied_materials(positions: DataFrame, run_date: date) -> DataFrame:
    """Return oversupplied materials with cancellable quantities, flagging stock idle for a year."""
    excess_qty = col("supply_qty") - col("demand")
    recently_required = col("requirement_date") >= add_months(lit(run_date), -12)
    return positions.filter(excess_qty > 0).select(
        "material",
        "stock_qty",
        "open_qty",
        "demand",
        excess_qty.alias("excess_qty"),
        greatest(least(excess_qty, "open_qty"), lit(0.0)).alias("cancellable_qty"),
        col("requirement_date").alias("last_required"),
        ((col("stock_qty") > 0) & ~recently_required.eqNullSafe(True)).alias("idle"),
    )
