"""Queries for cleaned and aggregated inputs. Each takes a SparkSession and an input data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from stockwright import layouts
from stockwright.functions.optional import select_existing
from stockwright.layouts import CellType
from stockwright.operators import summaries
from stockwright.operators.normalize import (
    parse_cell,
    nullify_missing_markers,
    filter_has_material,
)
from stockwright.sources.inputs import InputFolder


def clean_requisitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return requisition items that have a material, with typed columns."""
    return InputFolder(spark, data_dir).requisitions.drop("loaded_at")


def clean_reservations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all reservation items with typed columns."""
    return InputFolder(spark, data_dir).reservations.drop("loaded_at")


def clean_stock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all stock rows, with unparseable quantities set to 0."""
    return InputFolder(spark, data_dir).stock


def clean_open_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all open order lines, with unparseable quantities set to 0."""
    return InputFolder(spark, data_dir).orders


def clean_material_master(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all material master rows, with unparseable planning parameters set to 0."""
    return InputFolder(spark, data_dir).master


def _raw_and_parsed_cells(
    spark: SparkSession, data_dir: str, cell: CellType
) -> DataFrame:
    raw_df = InputFolder(spark, data_dir).raw(layouts.REQUISITIONS)
    fields = [field for field in layouts.REQUISITIONS.fields if field.cell is cell]
    raw_cols = [col(field.name).alias(f"{field.name}_text") for field in fields]
    return raw_df.select(
        "row_seq", *raw_cols, *[parse_cell(field).alias(field.name) for field in fields]
    )


def parsed_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw and parsed values of each requisition row's numeric fields."""
    return _raw_and_parsed_cells(spark, data_dir, CellType.NUMBER)


def parsed_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw and parsed values of each requisition row's date fields."""
    return _raw_and_parsed_cells(spark, data_dir, CellType.DATE)


def plannable_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return requisition rows that have a material, with values left as strings."""
    raw_df = InputFolder(spark, data_dir).raw(layouts.REQUISITIONS)
    return filter_has_material(nullify_missing_markers(raw_df)).drop("loaded_at")


def reservation_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate confirmed demand to one row per material."""
    return summaries.summarize_reservations(InputFolder(spark, data_dir).reservations)


def stock_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum each material's unrestricted stock across all plants and storage locations."""
    return summaries.summarize_stock(InputFolder(spark, data_dir).stock)


def open_order_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the total open order quantity and latest delivery date per material."""
    return summaries.summarize_open_orders(InputFolder(spark, data_dir).orders)


def supplier_item_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the supplier, contract, catalog item and unit that the plan uses for each material."""
    roles = layouts.LIST_ROLES[layouts.SUPPLIER_ITEM_LIST]
    supplier_items_df = select_existing(
        InputFolder(spark, data_dir).supplier_items, "row_seq", *roles
    )
    return summaries.first_row_per_material(supplier_items_df)
