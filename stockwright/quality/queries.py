"""Data quality reports. Each takes a SparkSession and a directory of input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stockwright.layouts import ERP_EXTRACTS, REQUISITIONS
from stockwright.operators.normalize import normalize
from stockwright.quality import (
    cells,
    descriptions,
    master_data,
    requisitions,
    supplier_names,
)
from stockwright.sources.inputs import InputFolder
from stockwright.storage.workspace import new_work_dir


def cell_quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing and unparseable cells in every numeric and date column."""
    folder = InputFolder(spark, data_dir)
    return cells.profile_cells(
        {extract: folder.raw(extract) for extract in ERP_EXTRACTS}
    )


def requisition_quarantine(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Write invalid requisition rows to a quarantine table and return each with its reasons."""
    location = location or new_work_dir(spark, "quarantine")
    raw = InputFolder(spark, data_dir).raw(REQUISITIONS)
    return requisitions.quarantine(raw, location)


def suspected_double_requisitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find items that duplicate a request within a week under a different requisition number."""
    return requisitions.find_suspected_duplicates(
        InputFolder(spark, data_dir).requisitions
    )


def price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find requisition prices far from their material's median price."""
    return requisitions.find_price_outliers(InputFolder(spark, data_dir).requisitions)


def master_data_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate, conflicting and implausible master records."""
    folder = InputFolder(spark, data_dir)
    return master_data.find_master_data_issues(folder.master, folder.requisitions)


def unmatched_materials(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find material codes without a master row, by source table."""
    folder = InputFolder(spark, data_dir)
    sources = {
        "requisitions": folder.requisitions,
        "reservations": folder.reservations,
        "warehouse_stock": folder.stock,
        "open_orders": folder.orders,
        "supplier_item_list": folder.supplier_items,
        "item_list": folder.items,
    }
    return master_data.find_unmatched_codes(sources, folder.master)


def supplier_name_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match supplier names entered on requisitions to approved suppliers."""
    folder = InputFolder(spark, data_dir)
    return supplier_names.match_supplier_names(folder.requisitions, folder.suppliers)


def free_text_material_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propose a material for each free-text requisition."""
    folder = InputFolder(spark, data_dir)
    all_requisitions = normalize(folder.raw(REQUISITIONS), REQUISITIONS)
    return descriptions.match_free_text(all_requisitions, folder.master)


def similar_materials(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of material codes with near-duplicate descriptions."""
    return descriptions.similar_material_pairs(InputFolder(spark, data_dir).master)


def duplicate_material_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group duplicate material codes and report each group's combined stock."""
    folder = InputFolder(spark, data_dir)
    return descriptions.duplicate_groups(folder.master, folder.stock)
