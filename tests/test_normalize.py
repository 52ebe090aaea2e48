"""Tests for header mapping, required columns and per-material summaries."""

from __future__ import annotations

from datetime import date

import pytest

from stockwright import CellRules, InputError, InputFolder
from stockwright.errors import MissingColumnsError
from stockwright.layouts import (
    ERP_EXTRACTS,
    ITEM_LIST,
    REQUISITIONS,
    STOCK,
    SUPPLIER_ITEM_LIST,
)
from stockwright.operators import summaries
from stockwright.operators.normalize import map_headers, normalize, resolve_headers
from tests.tables import collect_in_source_order, values


def make_df_with_headers(spark, *headers):
    """Build a single-row DataFrame where each value is its column index as a string."""
    return (
        spark.range(1)
        .selectExpr(*[f"'{n}'" for n in range(len(headers))])
        .toDF(*headers)
    )


def test_map_headers_uses_leftmost_exact_match(spark):
    raw_df = make_df_with_headers(
        spark, "MATERIAL", "Material", "Material", "Mat. no `x`", "Quantity "
    )
    assert map_headers(raw_df, REQUISITIONS).first().asDict() == {
        "MATERIAL_1": "0",
        "material": "1",
        "Material_3": "2",
        "Mat. no `x`": "3",
        "Quantity ": "4",
    }


@pytest.mark.parametrize("extract", ERP_EXTRACTS, ids=lambda extract: extract.kind)
def test_error_lists_all_missing_required_columns(spark, extract):
    with pytest.raises(MissingColumnsError) as exc_info:
        normalize(make_df_with_headers(spark, "Created By"), extract)
    assert set(exc_info.value.columns) == {field.name for field in extract.required}


@pytest.mark.parametrize("extract", ERP_EXTRACTS, ids=lambda extract: extract.kind)
def test_normalize_succeeds_with_only_required_columns(spark, extract):
    assert (
        normalize(
            make_df_with_headers(spark, *[f.header for f in extract.required]), extract
        ).count()
        == 1
    )


def test_missing_stock_column_defaults_to_zero(spark):
    stock_df = normalize(make_df_with_headers(spark, "Material"), STOCK)
    assert values(summaries.summarize_stock(stock_df)) == [("0", 0.0)]


def test_role_resolves_to_leftmost_keyword_match(spark):
    raw_df = make_df_with_headers(
        spark, "Material Description", "Material", "Commodity"
    )
    assert values(resolve_headers(raw_df, ITEM_LIST), "material", "commodity_name") == [
        ("0", "2")
    ]


def test_ambiguous_header_resolves_to_last_matching_role(spark):
    raw_df = make_df_with_headers(
        spark, "Material", "Supplier name and number", "Supplier Number"
    )
    resolved_df = resolve_headers(raw_df, SUPPLIER_ITEM_LIST)
    assert resolved_df.columns == [
        "material",
        "vendor_name_platform",
        "Supplier Number",
    ]


def test_raises_when_material_header_resolves_to_another_role(spark):
    with pytest.raises(InputError, match="Material commodity"):
        resolve_headers(
            make_df_with_headers(spark, "Material commodity", "Material"), ITEM_LIST
        )


def test_only_rows_without_a_material_are_dropped(folder_of):
    folder = folder_of(
        requisitions=[{"material": code} for code in [None, "", "NA", " ", "007"]]
    )
    assert collect_in_source_order(folder.requisitions, "material") == [" ", "007"]


def test_reservation_summary_aggregates_columns_independently(folder_of):
    columns = ("reservation_number", "required_qty", "requirement_date", "cost_center")
    rows = [
        ("R9", "5", "01/06/2025", "CC1"),
        ("R2", "x", "01/04/2025", None),
        (None, "2,5", "", ""),
    ]
    folder = folder_of(
        reservations=[{"material": "M", **dict(zip(columns, row))} for row in rows]
    )
    summary_df = summaries.summarize_reservations(folder.reservations)
    assert values(summary_df) == [("M", 7.5, "R2", date(2025, 6, 1), "CC1")]


def test_stock_parses_decimal_comma_only_when_enabled(spark, folder_of):
    cells = ["10", "2.5", "3,5", None]
    folder = folder_of(
        warehouse_stock=[{"material": "M", "unrestricted_stock": c} for c in cells]
    )
    lenient_folder = InputFolder(
        spark, folder.path, CellRules(stock_decimal_comma=True)
    )
    assert values(summaries.summarize_stock(folder.stock), "stock_qty") == [12.5]
    assert values(summaries.summarize_stock(lenient_folder.stock), "stock_qty") == [
        16.0
    ]


def test_latest_order_date_uses_chronological_order(folder_of):
    days = ["31/01/2025", "01/12/2025"]
    folder = folder_of(
        open_orders=[{"material": "M", "delivery_date": day} for day in days]
    )
    assert values(summaries.summarize_open_orders(folder.orders)) == [
        ("M", 0, date(2025, 12, 1))
    ]


def test_deduplication_keeps_first_row_including_nulls(folder_of):
    later_row = {
        "row_seq": 9,
        "material": "M",
        "vendor_number": "V2",
        "contract_name": "K",
    }
    folder = folder_of(
        supplier_item_list=[later_row, {"material": "M", "vendor_number": "V1"}]
    )
    deduplicated_df = summaries.first_row_per_material(folder.supplier_items)
    assert values(deduplicated_df, "vendor_number", "contract_name") == [("V1", None)]
