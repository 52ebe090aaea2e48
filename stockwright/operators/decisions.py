"""Purchase decisions and lot sizing for requisition items.

A null numeric input yields a NO decision. A missing planning parameter column defaults to 0.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, greatest, lit, try_divide, upper, when

from stockwright.functions.numbers import round_up
from stockwright.functions.optional import column_or

# ERP codes for the material type and the two MRP types that need special handling.
NON_VALUATED = "UNBW"
MRP_REORDER_POINT = "VB"
MRP_REQUIREMENTS_BASED = "PD"

YES = "YES"
NO = "NO"


def _parameter_or_zero(plan_df: DataFrame, col_name: str) -> Column:
    return column_or(plan_df, col_name, 0.0)


def has_type(plan_df: DataFrame, col_name: str, code: str) -> Column:
    """Check whether the uppercased type column equals ``code``. Whitespace is not trimmed."""
    return upper(column_or(plan_df, col_name, "")) == code


def yes_or_no(condition: Column) -> Column:
    """Convert a boolean condition to the YES/NO output format. Null maps to NO."""
    return when(condition, YES).otherwise(NO)


def is_purchase() -> Column:
    """Check whether a row's purchase decision is YES."""
    return col("should_purchase") == YES


def final_requirement_date(plan_df: DataFrame) -> Column:
    """Return the reservation requirement date, falling back to the requisition delivery date."""
    return coalesce("requirement_date", column_or(plan_df, "delivery_date"))


def available_coverage() -> Column:
    """Sum open orders, the row's requested quantity and stock. Other requisitions are excluded."""
    return col("open_qty") + col("requested_qty") + col("stock_qty")


def demand(plan_df: DataFrame) -> Column:
    """Compute demand as the target stock level, plus reservations for valuated materials.

    The target is safety stock for valuated, requirements-based materials, otherwise maximum stock.
    """
    max_stock = _parameter_or_zero(plan_df, "max_stock")
    is_requirements_based = has_type(plan_df, "mrp_type", MRP_REQUIREMENTS_BASED)
    target_stock = when(
        is_requirements_based, _parameter_or_zero(plan_df, "safety_stock")
    ).otherwise(max_stock)
    is_non_valuated = has_type(plan_df, "material_type", NON_VALUATED)
    return when(is_non_valuated, max_stock).otherwise(
        target_stock + col("reserved_qty")
    )


def should_purchase(
    plan_df: DataFrame,
    stock: str = "stock_qty",
    reserved: str = "reserved_qty",
    coverage: str = "available_coverage",
) -> Column:
    """Return YES if coverage is less than safety stock plus reservations, otherwise NO.

    Reorder-point materials ignore reservations and also require stock to be below safety stock.
    The keyword arguments override the input columns for what-if analysis.
    """
    safety_stock = _parameter_or_zero(plan_df, "safety_stock")
    is_below_safety_stock = (col(stock) < safety_stock) & (col(coverage) < safety_stock)
    is_overcommitted = safety_stock + col(reserved) > col(coverage)
    uses_reorder_point = has_type(plan_df, "mrp_type", MRP_REORDER_POINT)
    return yes_or_no(
        when(uses_reorder_point, is_below_safety_stock).otherwise(is_overcommitted)
    )


def shortfall() -> Column:
    """Return demand minus coverage, or 0 if the difference is negative or null."""
    return greatest(col("demand") - col("available_coverage"), lit(0.0))


def _lot_cases(
    plan_df: DataFrame, required_qty: Column
) -> list[tuple[str, Column, Column]]:
    """Return the lot sizing cases as (name, condition, quantity) tuples in order of precedence."""
    min_lot = _parameter_or_zero(plan_df, "min_lot_size")
    rounding_value = _parameter_or_zero(plan_df, "rounding_value")
    return [
        ("none", required_qty <= 0, lit(0.0)),
        ("min_lot", required_qty < min_lot, min_lot),
        (
            "rounded",
            rounding_value > 1,
            round_up(try_divide(required_qty, rounding_value)) * rounding_value,
        ),
    ]


def lot_size(plan_df: DataFrame, required_qty: Column) -> Column:
    """Round ``required_qty`` up to the minimum lot, or else to a multiple of the rounding value."""
    cases = [
        when(condition, quantity)
        for _, condition, quantity in _lot_cases(plan_df, required_qty)
    ]
    return coalesce(*cases, required_qty)


def lot_rule(plan_df: DataFrame, required_qty: Column) -> Column:
    """Return the name of the rule that ``lot_size`` applies: none, min_lot, rounded or exact."""
    cases = [
        when(condition, name)
        for name, condition, _ in _lot_cases(plan_df, required_qty)
    ]
    return coalesce(*cases, lit("exact"))


def add_purchase_decisions(plan_df: DataFrame) -> DataFrame:
    """Add date, coverage, demand, decision and suggestion columns to items joined with profiles."""
    derived_cols = {
        "final_requirement_date": final_requirement_date(plan_df),
        "available_coverage": available_coverage(),
        "demand": demand(plan_df),
    }
    return (
        plan_df.withColumns(derived_cols)
        .withColumn("should_purchase", should_purchase(plan_df))
        .withColumn(
            "theoretical_suggestion", when(is_purchase(), shortfall()).otherwise(0.0)
        )
        .withColumn(
            "purchase_suggestion", lot_size(plan_df, col("theoretical_suggestion"))
        )
    )


def filter_purchases(plan_df: DataFrame) -> DataFrame:
    """Return rows with a YES decision, including those with a suggested quantity of 0."""
    return plan_df.filter(is_purchase())
