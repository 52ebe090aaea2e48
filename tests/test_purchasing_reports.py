"""Tests for the purchasing reports against hand-calculated results. The run date is 2 June 2025."""

from __future__ import annotations

from datetime import date
from pathlib import Path

import pytest

from stockwright.purchasing import queries
from tests.export_files import csv_file
from tests.tables import parse_rows, values, write_tables

# Five buy lines with spend of 20, 60, 20, unknown (no price) and 5.
PURCHASE_TABLES = {
    "requisitions": parse_rows("""
        material requested_qty valuation_price currency uom_erp plant buyer_group delivery_date
        A        2             10              EUR      BOX     P1    G1          2025-06-04
        A        6             10              EUR      EA      P1    G9          2025-06-08
        B        4             5               EUR      KG      P1    G2          2025-07-01
        C        1             -               EUR      EA      -     G3          -
        D        5             1               USD      -       P2    -           2025-06-03
    """),
    "material_master": parse_rows(
        "material lead_time \n A 3,2 \n B 40 \n C 1e9 \n D -1", safety_stock="99"
    ),
    "supplier_item_list": parse_rows("""
        material vendor_number contract_name uom_target
        A        V1            K1            EA
        B        V2            -             G
        B        V3            K2            G
        B        V1            K3            G
        C        V3            -             PAL
    """),
    "item_list": parse_rows("material commodity_name \n A Bolts \n B Bolts \n C Metal"),
    "supplier_list": parse_rows(
        "vendor_number parent_number \n V1 V3 \n V3 V1 \n V1 V9"
    ),
    "commodity_groups": parse_rows("""
        commodity_name parent_commodity buyer_group
        Bolts          Metal            G9
        Metal          Bolts            -
        Bolts          -                G8
    """),
    "material_class": parse_rows(
        "material class_name criticality \n A X high \n A Y low \n B X high"
    ),
    "unit_conversion": parse_rows("""
        material from_uom to_uom factor
        -        BOX      EA     99
        A        EA       BOX    0,25
        A        BOX      EA     5
        A        PAL      BOX    10
        -        KG       G      1000
        C        EA       PAL    0
    """),
}


def test_prefers_first_material_specific_conversion_in_either_direction(report):
    assert report(
        "unit_converted_buys",
        "row_seq status target_qty target_price",
        **PURCHASE_TABLES,
    ) == [
        (1, "converted", 8, 2.5),
        (2, "same", 6, 10),
        (3, "converted", 4000, 0.005),
        (4, "unresolved", None, None),
        (5, "same", 5, 1),
    ]


def test_conversion_chains_multiply_factors_and_skip_cycles(report):
    assert report(
        "unit_conversion_chains", "from_uom to_uom hops factor", **PURCHASE_TABLES
    ) == [
        ("BOX", "EA", 1, 5),
        ("EA", "BOX", 1, 0.25),
        ("PAL", "BOX", 1, 10),
        ("PAL", "EA", 2, 50),
    ]


def test_suggests_first_approved_supplier_for_unapproved_buys(report):
    actual = report(
        "unapproved_supplier_buys", "material reason approved_vendor", **PURCHASE_TABLES
    )
    assert actual == [("B", "unapproved", "V3"), ("D", "no_supplier", None)]


@pytest.mark.parametrize("as_file", [False, True])
def test_missed_contracts_offers_first_contract_within_a_batch(
    spark, tmp_path, as_file
):
    data_dir = write_tables(
        tmp_path, ["supplier_item_list"] * as_file, **PURCHASE_TABLES
    )
    columns = ["material", "vendor_number", "contract_name"]
    rows = [map(row.get, columns) for row in PURCHASE_TABLES["supplier_item_list"]]
    Path(data_dir, "supplier_item_list.csv").write_bytes(
        csv_file(columns, *map(list, rows))
    )
    actual_df = queries.missed_contracts(spark, data_dir)
    assert values(actual_df, "material", "offered_contract", "n_contracts") == [
        ("B", "K2", 2)
    ]


def test_routing_falls_back_to_requisition_not_parent_commodity(report):
    assert report(
        "buyer_group_routing", "row_seq routed_group basis rerouted", **PURCHASE_TABLES
    ) == [
        (1, "G9", "commodity", True),
        (2, "G9", "commodity", False),
        (3, "G9", "commodity", True),
        (4, "G3", "requisition", False),
        (5, None, "none", False),
    ]


def test_lead_times_are_rounded_up_and_bounded(report):
    actual = report(
        "lead_time_feasibility", "row_seq lead_days days_late", **PURCHASE_TABLES
    )
    assert actual == [(1, 4, 2), (2, 4, 0), (3, 40, 11), (4, 999, None), (5, 19, 0)]


def test_unclassified_spend_is_grouped_separately(report):
    assert report("spend_by_material_class", **PURCHASE_TABLES) == [
        (None, None, "EUR", 1, 1, 0, 0),
        (None, None, "USD", 1, 1, 1, 5),
        ("X", "high", "EUR", 3, 2, 0, 100),
    ]


def test_rollup_depth_distinguishes_null_plant_from_subtotal(report):
    actual = report(
        "spend_rollup",
        "depth currency plant n_materials spend spot_spend",
        **PURCHASE_TABLES,
    )
    assert actual[:5] == [
        (0, "EUR", None, 3, 100, 20),
        (0, "USD", None, 1, 5, 5),
        (1, "EUR", None, 1, 0, 0),
        (1, "EUR", "P1", 2, 100, 20),
        (1, "USD", "P2", 1, 5, 5),
    ]


def test_top_suppliers_reports_rank_share_and_concentration(report):
    actual = report(
        "top_suppliers", "place vendor_number share concentration", **PURCHASE_TABLES
    )
    assert actual == [
        (1, "V1", 0.8, pytest.approx(0.68)),
        (2, "V2", 0.2, pytest.approx(0.68)),
    ]


def test_commodity_hierarchy_cycle_counts_each_line_once(report):
    actual = report("commodity_tree_spend", **PURCHASE_TABLES)
    assert actual == [("Bolts", "EUR", 4, 100, 100), ("Metal", "EUR", 4, 0, 100)]


def test_ownership_cycle_is_grouped_under_lowest_vendor_number(report):
    actual = report("supplier_group_spend", **PURCHASE_TABLES)
    assert actual == [("V1", "EUR", 2, 3, 80), ("V2", "EUR", 1, 1, 20)]


def test_lines_in_same_week_are_grouped_into_one_order(report):
    assert report(
        "purchase_order_proposals",
        "vendor_number deliver_by n_lines spend",
        **PURCHASE_TABLES,
    ) == [
        ("V1", date(2025, 6, 4), 2, 80),
        ("V2", date(2025, 7, 1), 1, 20),
        ("V3", None, 1, 0),
    ]


def test_usd_spend_uses_as_of_rate_with_latest_correction(report):
    assert (
        report(
            "spend_in_dollars",
            material_master=PURCHASE_TABLES["material_master"],
            requisitions=parse_rows(
                """
            currency request_date
            EUR      2025-03-09
            EUR      2025-02-28
            EUR      -
            USD      -
            -        2025-03-09
            """,
                material="A",
                requested_qty="4",
                valuation_price="10",
            ),
            exchange_rates=parse_rows("""
            currency rate_date  units_per_usd
            EUR      2025-03-01 8
            EUR      01/03/2025 2
            EUR      2025-03-05 0
            EUR      2025-06-02 0,5
            EUR      2025-06-03 9
            USD      2025-01-01 3
        """),
        )
        == [(None, None, 5, 2, 3, 20 + 40, 80 + 40)]
    )


def test_price_index_compares_same_material_and_currency_month_over_month(report):
    actual = report(
        "commodity_price_index",
        "month_start n_matched price_index",
        requisitions=parse_rows("""
            material currency request_date valuation_price
            A        EUR      2023-05-31   1
            A        EUR      2023-06-01   8
            A        EUR      2023-06-30   12
            A        EUR      2023-07-01   20
            A        USD      2023-07-01   999
            B        EUR      2023-06-01   4
            B        EUR      2023-07-01   4
            B        EUR      2023-08-01   2
            B        EUR      2023-10-01   50
        """),
    )
    assert [row[1:] for row in actual] == [(0, 100), (2, 150), (1, 75), *[(0, 75)] * 21]
