"""Trace the plan step by step to explain each item's purchase decision.

Each query takes a SparkSession and a data directory, and returns one step's inputs alongside its
outputs. Spark prunes the tables and rules that the step does not depend on.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from stockwright.algorithms.lookups import compute_per_key
from stockwright.functions.optional import select_existing
from stockwright.layouts import ITEM_LIST, LIST_ROLES, SUPPLIER_ITEM_LIST
from stockwright.operators import profiles
from stockwright.operators.decisions import filter_purchases
from stockwright.operators.records import ITEM_KEY
from stockwright.operators.validation import drop_nonpositive, apply_validation_rules
from stockwright.plans.purchase_plan import enrich
from stockwright.settings import REPORT_SETTINGS, RunSettings
from stockwright.sources.inputs import InputFolder


def _enrich_items(
    folder: InputFolder, join_fn: Callable[..., DataFrame], *join_args: object
) -> DataFrame:
    items_df = folder.requisitions.select("row_seq", "material")
    return compute_per_key(
        items_df, "material", lambda materials_df: join_fn(materials_df, *join_args)
    )


def item_stock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each requisition item to its material's stock."""
    folder = InputFolder(spark, data_dir)
    return _enrich_items(folder, profiles.join_stock, folder.stock)


def item_reservations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each requisition item to its material's reserved demand."""
    folder = InputFolder(spark, data_dir)
    return _enrich_items(folder, profiles.join_reservations, folder.reservations)


def item_open_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each requisition item to its material's open orders."""
    folder = InputFolder(spark, data_dir)
    return _enrich_items(folder, profiles.join_open_orders, folder.orders)


def item_parameters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each requisition item to all matching material master rows."""
    folder = InputFolder(spark, data_dir)
    return _enrich_items(folder, profiles.join_material_master, folder.master)


def item_suppliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the supplier, contract, catalog item and target unit for each requisition item."""
    folder = InputFolder(spark, data_dir)
    supplier_items_df = folder.supplier_items
    return _enrich_items(
        folder, profiles.join_purchasing_list, supplier_items_df, SUPPLIER_ITEM_LIST
    )


def item_commodities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the commodity for each requisition item."""
    folder = InputFolder(spark, data_dir)
    return _enrich_items(folder, profiles.join_purchasing_list, folder.items, ITEM_LIST)


def items_without_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each requisition item with the defaults used when no purchasing list is supplied."""
    items_df = InputFolder(spark, data_dir).requisitions.select("row_seq", "material")
    for kind in LIST_ROLES:
        items_df = profiles.join_purchasing_list(items_df, None, kind)
    return items_df


def _build_trace_plan(
    spark: SparkSession, data_dir: str, settings: RunSettings = REPORT_SETTINGS
) -> DataFrame:
    """Build the plan with validation flags, keeping the pre-validation date as ``asked_date``."""
    plan_df = enrich(InputFolder(spark, data_dir, settings.cells).plan_inputs())
    return apply_validation_rules(
        plan_df.withColumn("asked_date", col("final_requirement_date")), settings
    )


def _select_trace_columns(plan_df: DataFrame, *columns: str) -> DataFrame:
    return select_existing(plan_df, *ITEM_KEY, *columns)


def date_trace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace whether each item's date comes from the reservations or from its requisition."""
    return _select_trace_columns(
        _build_trace_plan(spark, data_dir),
        "requirement_date",
        "delivery_date",
        "asked_date",
    )


def coverage_trace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each item's coverage and the three quantities used to compute it."""
    columns = ("open_qty", "requested_qty", "stock_qty", "available_coverage")
    return _select_trace_columns(_build_trace_plan(spark, data_dir), *columns)


def demand_trace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each item's demand and the material type, MRP type and quantities it depends on."""
    columns = (
        "material_type",
        "mrp_type",
        "safety_stock",
        "max_stock",
        "reserved_qty",
        "demand",
    )
    return _select_trace_columns(_build_trace_plan(spark, data_dir), *columns)


def decision_trace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each item's YES/NO purchase decision and its inputs."""
    input_columns = (
        "mrp_type",
        "stock_qty",
        "safety_stock",
        "reserved_qty",
        "available_coverage",
    )
    return _select_trace_columns(
        _build_trace_plan(spark, data_dir), *input_columns, "should_purchase"
    )


def shortfall_trace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each item's suggested quantity before lot sizing."""
    columns = (
        "should_purchase",
        "demand",
        "available_coverage",
        "theoretical_suggestion",
    )
    return _select_trace_columns(_build_trace_plan(spark, data_dir), *columns)


def lot_size_trace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace how the minimum lot size and rounding value adjust each item's suggested quantity."""
    columns = (
        "theoretical_suggestion",
        "min_lot_size",
        "rounding_value",
        "purchase_suggestion",
    )
    return _select_trace_columns(_build_trace_plan(spark, data_dir), *columns)


def purchase_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all items with a YES purchase decision, including those validation would drop."""
    return _select_trace_columns(
        filter_purchases(_build_trace_plan(spark, data_dir)),
        "material",
        "requested_qty",
        "purchase_suggestion",
    )


def order_terms_trace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each item's order quantity and price alongside the source values."""
    columns = ("requested_qty", "valuation_price", "converted_qty", "converted_price")
    return _select_trace_columns(_build_trace_plan(spark, data_dir), *columns)


def unit_check_trace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each item's ERP and target units of measure and whether they match."""
    return _select_trace_columns(
        _build_trace_plan(spark, data_dir),
        "uom_erp",
        "uom_target",
        "uom_conversion_status",
    )


def past_date_adjustments(
    spark: SparkSession, data_dir: str, settings: RunSettings = REPORT_SETTINGS
) -> DataFrame:
    """Return the original and adjusted dates for items with a requirement date in the past."""
    adjusted_df = _build_trace_plan(spark, data_dir, settings).filter("past_date")
    return _select_trace_columns(adjusted_df, "asked_date", "final_requirement_date")


def spot_date_adjustments(
    spark: SparkSession, data_dir: str, settings: RunSettings = REPORT_SETTINGS
) -> DataFrame:
    """Return the original and adjusted dates for spot buys with insufficient lead time."""
    adjusted_df = _build_trace_plan(spark, data_dir, settings).filter("spot_lead_time")
    return _select_trace_columns(adjusted_df, "asked_date", "final_requirement_date")


def quantity_filter_trace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the items that remain after dropping nonpositive quantities."""
    return _select_trace_columns(
        drop_nonpositive(_build_trace_plan(spark, data_dir)),
        "material",
        "converted_qty",
    )


def unit_review_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the unit-of-measure review flag for each validated item."""
    return _select_trace_columns(
        drop_nonpositive(_build_trace_plan(spark, data_dir)),
        "uom_conversion_status",
        "uom_review",
    )


def supplier_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the missing-supplier flag for each validated item."""
    return _select_trace_columns(
        drop_nonpositive(_build_trace_plan(spark, data_dir)),
        "vendor_number",
        "no_supplier",
    )
