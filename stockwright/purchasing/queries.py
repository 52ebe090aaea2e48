"""Purchasing reports. Each takes a SparkSession and a directory of input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stockwright.layouts import ITEM_LIST, UNIT_CONVERSION
from stockwright.operators.records import select_export_columns
from stockwright.plans.purchase_plan import buy_lines, with_all_text_columns
from stockwright.purchasing import (
    blocks,
    currencies,
    line_checks,
    price_index,
    spend,
    units,
)
from stockwright.settings import REPORT_SETTINGS, RunSettings
from stockwright.sources.inputs import InputFolder
from stockwright.storage.workspace import checkpoint, new_work_dir, staged


def _load_purchase_inputs(
    spark: SparkSession, data_dir: str, settings: RunSettings
) -> tuple[DataFrame, InputFolder]:
    folder = InputFolder(spark, data_dir, settings.cells)
    return with_all_text_columns(buy_lines(folder.plan_inputs(), settings)), folder


def unit_converted_buys(
    spark: SparkSession, data_dir: str, settings: RunSettings = REPORT_SETTINGS
) -> DataFrame:
    """Convert each buy line's quantity and price to the purchasing system's unit of measure."""
    buys, folder = _load_purchase_inputs(spark, data_dir, settings)
    return units.convert_to_target_unit(buys, folder.text(UNIT_CONVERSION))


def unit_conversion_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute transitive conversion factors across each material's packaging levels."""
    return units.conversion_chains(InputFolder(spark, data_dir).text(UNIT_CONVERSION))


def unapproved_supplier_buys(
    spark: SparkSession, data_dir: str, settings: RunSettings = REPORT_SETTINGS
) -> DataFrame:
    """Return buy lines with a missing or unapproved supplier."""
    buys, folder = _load_purchase_inputs(spark, data_dir, settings)
    return line_checks.find_items_without_approved_supplier(
        buys, folder.supplier_items, folder.suppliers
    )


def missed_contracts(
    spark: SparkSession, data_dir: str, settings: RunSettings = REPORT_SETTINGS
) -> DataFrame:
    """Return spot buys that have a contract available in the supplier-item list."""
    buys, folder = _load_purchase_inputs(spark, data_dir, settings)
    return line_checks.spot_buys_with_contracts(buys, folder.supplier_items)


def buyer_group_routing(
    spark: SparkSession, data_dir: str, settings: RunSettings = REPORT_SETTINGS
) -> DataFrame:
    """Assign each buy line to the responsible buyer group."""
    buys, folder = _load_purchase_inputs(spark, data_dir, settings)
    return line_checks.route_to_buyers(buys, folder.commodity_groups)


def lead_time_feasibility(
    spark: SparkSession, data_dir: str, settings: RunSettings = REPORT_SETTINGS
) -> DataFrame:
    """Check each buy line against its material's lead time."""
    buys, _ = _load_purchase_inputs(spark, data_dir, settings)
    return line_checks.check_lead_times(buys, settings)


def requisition_blocks(
    spark: SparkSession,
    data_dir: str,
    settings: RunSettings = REPORT_SETTINGS,
    location: str | None = None,
) -> DataFrame:
    """Write a load file with one block per requisition and return each item's position in it."""
    location = location or new_work_dir(spark, "blocks")
    buys = buy_lines(
        InputFolder(spark, data_dir, settings.cells).plan_inputs(), settings
    )
    buys = staged(select_export_columns(buys, "need_by_date"), "buys")
    block_assignments = checkpoint(blocks.assign_blocks(buys))
    blocks.publish_grouped_load_file(buys, block_assignments, location, settings)
    return block_assignments


def purchase_order_proposals(
    spark: SparkSession, data_dir: str, settings: RunSettings = REPORT_SETTINGS
) -> DataFrame:
    """Consolidate buy lines into one order per supplier, contract, plant, currency and week."""
    buys, _ = _load_purchase_inputs(spark, data_dir, settings)
    return spend.bundle_into_orders(buys)


def spend_by_material_class(
    spark: SparkSession, data_dir: str, settings: RunSettings = REPORT_SETTINGS
) -> DataFrame:
    """Aggregate planned spend by material class and criticality."""
    buys, folder = _load_purchase_inputs(spark, data_dir, settings)
    return spend.by_material_class(buys, folder.text("material_class"))


def spend_rollup(
    spark: SparkSession, data_dir: str, settings: RunSettings = REPORT_SETTINGS
) -> DataFrame:
    """Roll up planned spend by plant, buyer group and commodity, with subtotals per currency."""
    buys, _ = _load_purchase_inputs(spark, data_dir, settings)
    return spend.rollup_spend(buys)


def top_suppliers(
    spark: SparkSession, data_dir: str, settings: RunSettings = REPORT_SETTINGS
) -> DataFrame:
    """Return each commodity's top five suppliers by spend, and its spend concentration."""
    buys, _ = _load_purchase_inputs(spark, data_dir, settings)
    return spend.largest_suppliers(buys)


def commodity_tree_spend(
    spark: SparkSession, data_dir: str, settings: RunSettings = REPORT_SETTINGS
) -> DataFrame:
    """Roll up planned spend through the commodity hierarchy."""
    buys, folder = _load_purchase_inputs(spark, data_dir, settings)
    return spend.rollup_commodity_hierarchy(buys, folder.commodity_groups)


def supplier_group_spend(
    spark: SparkSession, data_dir: str, settings: RunSettings = REPORT_SETTINGS
) -> DataFrame:
    """Aggregate planned spend by each supplier's ultimate owner."""
    buys, folder = _load_purchase_inputs(spark, data_dir, settings)
    return spend.spend_by_ultimate_owner(buys, folder.suppliers)


def spend_in_dollars(
    spark: SparkSession, data_dir: str, settings: RunSettings = REPORT_SETTINGS
) -> DataFrame:
    """Return planned USD spend per commodity and supplier, at request-date and run-date rates."""
    buys, folder = _load_purchase_inputs(spark, data_dir, settings)
    rates = currencies.daily_rates(folder.text("exchange_rates"))
    return currencies.usd_spend(buys, rates, settings.run_date)


def commodity_price_index(
    spark: SparkSession, data_dir: str, settings: RunSettings = REPORT_SETTINGS
) -> DataFrame:
    """Compute each commodity's like-for-like price index over the past 24 months."""
    folder = InputFolder(spark, data_dir, settings.cells)
    items = folder.optional_list(ITEM_LIST)
    return price_index.chained_price_index(
        folder.requisitions, items, settings.run_date
    )
