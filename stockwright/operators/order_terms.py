"""Derive each item's quantity, price and unit status for export to the purchasing system."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, when

from stockwright.functions.optional import column_or, has_column

# Possible values of uom_conversion_status.
UNITS_OK = "ok"
UNITS_TO_REVIEW = "Review Conversion"


def add_order_terms(plan_df: DataFrame, check_units: Column | bool) -> DataFrame:
    """Add ``converted_qty``, ``converted_price`` and ``uom_conversion_status``.

    The order carries the requested quantity and the valuation price as they are. With
    ``check_units``, an item whose unit differs between the ERP and the purchasing system is marked
    for a person to convert.
    """
    erp_uom = column_or(plan_df, "uom_erp", "")
    has_uom_mismatch = has_column(plan_df, "uom_target") & ~erp_uom.eqNullSafe(
        column_or(plan_df, "uom_target")
    )
    status = when(lit(check_units) & has_uom_mismatch, UNITS_TO_REVIEW).otherwise(
        UNITS_OK
    )
    return plan_df.withColumns(
        {
            "converted_qty": col("requested_qty"),
            "converted_price": column_or(plan_df, "valuation_price", 0.0),
            "uom_conversion_status": status,
        }
    )
