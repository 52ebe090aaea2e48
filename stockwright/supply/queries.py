"""Supply planning reports. Each takes a SparkSession and a directory of input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stockwright.demand.history import build_demand_series
from stockwright.plans.purchase_plan import consolidate
from stockwright.settings import REPORT_SETTINGS, CellRules, RunSettings
from stockwright.sources.inputs import InputFolder
from stockwright.supply import (
    netting,
    plants,
    replenishment,
    risks,
    time_phasing,
    what_if,
)


def _load_positions(folder: InputFolder) -> DataFrame:
    return netting.build_material_positions(
        folder.master, folder.stock, folder.reservations, folder.orders
    )


def material_net_requirements(spark: SparkSession, data_dir: str) -> DataFrame:
    """One purchase suggestion per material, net of all its supply and requisitions."""
    folder = InputFolder(spark, data_dir)
    return netting.compute_net_requirements(
        _load_positions(folder), folder.requisitions
    )


def reorder_point_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materials whose stock and open orders are below their reorder point."""
    folder = InputFolder(spark, data_dir)
    return netting.find_below_reorder_point(
        _load_positions(folder), folder.requisitions
    )


def excess_supply(
    spark: SparkSession, data_dir: str, settings: RunSettings = REPORT_SETTINGS
) -> DataFrame:
    """Return materials whose stock plus open orders exceeds their demand."""
    positions = _load_positions(InputFolder(spark, data_dir, settings.cells))
    return netting.find_oversupplied_materials(positions, settings.run_date)


def plant_level_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each item's plant-level purchase decision alongside the pooled decision."""
    return plants.decide_by_plant(
        InputFolder(spark, data_dir).erp_inputs(fill_absent=True)
    )


def stock_transfer_proposals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propose transfers of surplus stock between plants to cover reservations."""
    folder = InputFolder(spark, data_dir)
    return plants.propose_transfers(
        plants.build_plant_positions(folder.stock, folder.reservations)
    )


def projected_stock(
    spark: SparkSession, data_dir: str, settings: RunSettings = REPORT_SETTINGS
) -> DataFrame:
    """Project each material's daily stock and identify its first shortage."""
    folder = InputFolder(spark, data_dir, settings.cells)
    return time_phasing.project_stock(
        folder.stock, folder.reservations, folder.orders, settings.run_date
    )


def reservation_pegging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stock and order lines pegged to each reservation, and any remaining shortfall."""
    folder = InputFolder(spark, data_dir)
    return time_phasing.peg_reservations(
        folder.stock, folder.reservations, folder.orders
    )


def order_reschedule(
    spark: SparkSession, data_dir: str, settings: RunSettings = REPORT_SETTINGS
) -> DataFrame:
    """Return open order lines to expedite or postpone, and those not pegged to any reservation."""
    folder = InputFolder(spark, data_dir, settings.cells)
    pegging = time_phasing.peg_reservations(
        folder.stock, folder.reservations, folder.orders
    )
    return time_phasing.reschedule_orders(folder.orders, pegging, settings.run_date)


def planned_order_schedule(
    spark: SparkSession, data_dir: str, settings: RunSettings = REPORT_SETTINGS
) -> DataFrame:
    """Return the planned orders needed to maintain safety stock, with due and release dates."""
    folder = InputFolder(spark, data_dir, settings.cells)
    return replenishment.schedule_orders(
        folder.master,
        folder.stock,
        folder.reservations,
        folder.orders,
        settings.run_date,
    )


def reorder_policy_backtest(
    spark: SparkSession, data_dir: str, settings: RunSettings = REPORT_SETTINGS
) -> DataFrame:
    """Backtest two years of service and stock levels under current and proposed safety stocks."""
    folder = InputFolder(spark, data_dir, settings.cells)
    return replenishment.backtest_policies(
        folder.reservations, folder.master, settings.run_date
    )


def overdue_order_exposure(
    spark: SparkSession, data_dir: str, settings: RunSettings = REPORT_SETTINGS
) -> DataFrame:
    """Return items that would be purchased if overdue orders did not count as coverage."""
    inputs = InputFolder(spark, data_dir, settings.cells).erp_inputs()
    return risks.find_items_relying_on_overdue_orders(inputs, settings.run_date)


def days_of_supply(
    spark: SparkSession, data_dir: str, settings: RunSettings = REPORT_SETTINGS
) -> DataFrame:
    """Return each material's days of supply and whether they cover its lead time."""
    folder = InputFolder(spark, data_dir, settings.cells)
    demand_series = build_demand_series(folder.reservations, settings.run_date)
    return risks.compute_days_of_supply(_load_positions(folder), demand_series)


def rule_variant_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the decisions that would change under each variant of a questionable planning rule."""
    decimal_comma_stock = InputFolder(
        spark, data_dir, CellRules(stock_decimal_comma=True)
    ).stock
    inputs = InputFolder(spark, data_dir).erp_inputs(fill_absent=True)
    return what_if.compare_rule_variants(inputs, decimal_comma_stock)


def safety_stock_scenarios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and value of items to purchase at lower and higher safety stock levels."""
    inputs = InputFolder(spark, data_dir).erp_inputs(fill_absent=True)
    return what_if.compare_safety_levels(consolidate(inputs))


def lot_sizing_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare ordered quantities with lot-sized suggestions by material group and lot rule."""
    inputs = InputFolder(spark, data_dir).erp_inputs(fill_absent=True)
    return what_if.compare_lot_sizes(consolidate(inputs))
