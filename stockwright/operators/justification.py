"""Build the justification text shown to approvers for each item."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat, concat_ws, lit, when

from stockwright.functions.numbers import format_integer
from stockwright.functions.optional import column_or
from stockwright.functions.text import strip

# These labels match the wording that approvers see in the purchasing system.
PLANNED_ORIGIN = "Requisition auto-generated by planning engine (MRP)"
MANUAL_ORIGIN = "Manual purchase requisition"
RESERVATION_LABEL = "Reservation: "
MATERIAL_LABEL = "Material "
DESCRIPTION_SEPARATOR = " – "
DATE_LABEL = "Required by: "
STOCK_LABEL = "Current stock: "
PART_SEPARATOR = " | "


def is_mrp_generated(requisitions_df: DataFrame) -> Column:
    """Check whether an MRP run generated the requisition (document type starts with Z)."""
    return column_or(requisitions_df, "doc_type", "").startswith("Z")


def add_justification(plan_df: DataFrame) -> DataFrame:
    """Add ``justification`` from origin, reservation, material, date and stock, where available.

    Runs before validation, so the text contains the requested date rather than the adjusted one.
    """
    reservation = col("reservation_number")
    values_by_label = {
        RESERVATION_LABEL: when(~strip(reservation).isin("", "nan"), reservation),
        MATERIAL_LABEL: concat_ws(
            DESCRIPTION_SEPARATOR, "material", column_or(plan_df, "description")
        ),
        DATE_LABEL: col("final_requirement_date").cast("string"),
        STOCK_LABEL: format_integer(col("stock_qty")),
    }
    origin = when(is_mrp_generated(plan_df), PLANNED_ORIGIN).otherwise(MANUAL_ORIGIN)
    parts = [concat(lit(label), value) for label, value in values_by_label.items()]
    return plan_df.withColumn(
        "justification", concat_ws(PART_SEPARATOR, origin, *parts)
    )
