"""Tests for the planning, enrichment and validation rules against hand-calculated results."""

from __future__ import annotations

from dataclasses import replace
from datetime import date

import pytest

from stockwright import (
    InputFolder,
    RunSettings,
    buy_lines,
    consolidate,
    enrich,
    validate,
)
from stockwright.catalog import get_query_registry
from stockwright.layouts import ERP_EXTRACTS
from stockwright.operators import records
from stockwright.operators.decisions import add_purchase_decisions
from stockwright.operators.justification import add_justification
from stockwright.operators.order_terms import add_order_terms
from stockwright.operators.validation import (
    count_warnings,
    drop_nonpositive,
    apply_validation_rules,
)
from stockwright.sinks.audit import audit_rows
from tests.comparison import assert_tables_equal
from tests.tables import make_df, collect_in_source_order, values, write_tables

SETTINGS = RunSettings(run_date=date(2025, 3, 1))
MINIMUM_DATE = date(2025, 3, 20)

INPUT_COLUMNS = (
    "material_type mrp_type stock_qty open_qty requested_qty reserved_qty"
    " safety_stock max_stock min_lot_size rounding_value"
)
OUTPUT_COLUMNS = "available_coverage demand should_purchase theoretical_suggestion purchase_suggestion"
CASES = {
    "reorder point": (("ROH", "VB", 2, 1, 2, 4, 10, 50, 0, 12), (5, 54, "YES", 49, 60)),
    "reservations ignored": (
        ("ROH", "vb", 10, 0, 1, 500, 10, 50, 0, 0),
        (11, 550, "NO", 0, 0),
    ),
    "stock not low": (("ROH", "VB", 10, 0, -5, 0, 10, 50, 0, 0), (5, 50, "NO", 0, 0)),
    "minimum lot": (("ROH", "PD", 5, 0, 5, 10, 5, 99, 20, 12), (10, 15, "YES", 5, 20)),
    "equal to minimum lot": (
        ("ROH", "PD", 5, 0, 5, 25, 5, 99, 20, 12),
        (10, 30, "YES", 20, 24),
    ),
    "own quantity covers": (
        ("ROH", "PD", 0, 0, 15, 10, 5, 99, 0, 0),
        (15, 15, "NO", 0, 0),
    ),
    "rounding of one": (
        ("ROH", "PD", 0, 0, 2.5, 10, 0, 0, 0, 1),
        (2.5, 10, "YES", 7.5, 7.5),
    ),
    "other type": (("ROH", "ND", 1, 1, 1, 10, 5, 40, 0, 0), (3, 50, "YES", 47, 47)),
    "padded type": (("ROH", "PD ", 1, 1, 1, 10, 5, 40, 0, 0), (3, 50, "YES", 47, 47)),
    "nothing suggested": (
        ("UNBW", "PD", 10, 0, 5, 30, 0, 8, 20, 0),
        (15, 8, "YES", 0, 0),
    ),
    "no master row": (
        (None, None, 0, 0, 1, 100, None, None, None, None),
        (1, None, "NO", 0, 0),
    ),
    "no quantity": (
        ("ROH", "PD", 0, 0, None, 100, 5, 0, 0, 0),
        (None, 105, "NO", 0, 0),
    ),
}

OPTIONAL_COLUMNS = [
    f"{e.table}.{f.name}" for e in ERP_EXTRACTS for f in e.fields if not f.required
]
ITEM = {
    "material": "M",
    "requested_qty": "1",
    "uom_erp": "EA",
    "vendor_name": "Own",
    "delivery_date": "05/03/2025",
}
SHORTAGE_TABLES = {
    "requisitions": [ITEM],
    "material_master": [{"material": "M", "safety_stock": "9"}],
}


def test_purchase_decisions(spark):
    rows = [(case, *inputs, MINIMUM_DATE) for case, (inputs, _) in CASES.items()]
    plan_df = add_purchase_decisions(
        make_df(spark, f"case {INPUT_COLUMNS} requirement_date", rows)
    )
    actual = {
        row[0]: row[1:] for row in values(plan_df, "case", *OUTPUT_COLUMNS.split())
    }
    assert actual == {case: expected for case, (_, expected) in CASES.items()}


def test_duplicate_master_rows_each_produce_a_plan_row(folder_of):
    master_rows = [{"material": "M", "safety_stock": "9"}, {"material": "M"}]
    plan_df = consolidate(
        folder_of(requisitions=[ITEM], material_master=master_rows).erp_inputs()
    )
    assert values(plan_df, "master_seq", "should_purchase") == [(1, "YES"), (2, "NO")]


def test_floating_point_error_does_not_trigger_purchase(folder_of):
    folder = folder_of(
        requisitions=[{"material": "M", "requested_qty": "0,3"}],
        reservations=[
            {"material": "M", "required_qty": quantity} for quantity in ("0,1", "0,2")
        ],
        material_master=[{"material": "M"}],
    )
    assert values(consolidate(folder.erp_inputs()), "should_purchase") == ["NO"]


def test_justification_text(spark):
    columns = "doc_type reservation_number material description final_requirement_date stock_qty"
    rows = [
        ("ZMRP", "77", "M1", "Bolt", date(2025, 2, 28), 2.5),
        ("z", " nan ", "M1", None, None, 3.5),
    ]
    assert values(
        add_justification(make_df(spark, columns, rows)), "justification"
    ) == [
        "Manual purchase requisition | Material M1 | Current stock: 4",
        "Requisition auto-generated by planning engine (MRP) | Reservation: 77"
        " | Material M1 – Bolt | Required by: 2025-02-28 | Current stock: 2",
    ]


def test_uom_check_requires_exact_match(spark):
    uom_pairs = [("EA", "EA"), ("EA", "ea"), ("EA", None), (None, None)]
    rows = [(n, *pair, 1) for n, pair in enumerate(uom_pairs)]
    plan_df = make_df(spark, "row_seq uom_erp uom_target requested_qty", rows)
    statuses = collect_in_source_order(
        add_order_terms(plan_df, True), "uom_conversion_status"
    )
    assert statuses == ["ok", "Review Conversion", "Review Conversion", "ok"]
    assert (
        values(add_order_terms(plan_df, False), "uom_conversion_status") == ["ok"] * 4
    )


def test_date_validation_rules(spark):
    cases = [
        (date(2025, 2, 28), "K", (MINIMUM_DATE, True, False)),
        (date(2025, 2, 28), None, (MINIMUM_DATE, True, False)),
        (date(2025, 3, 1), "K", (date(2025, 3, 1), False, False)),
        (date(2025, 3, 1), None, (MINIMUM_DATE, False, True)),
        (date(2025, 3, 19), "", (MINIMUM_DATE, False, True)),
        (MINIMUM_DATE, None, (MINIMUM_DATE, False, False)),
        (None, None, (None, False, False)),
    ]
    columns = "row_seq final_requirement_date contract_name converted_qty uom_conversion_status"
    plan_df = make_df(
        spark, columns, [(n, *case[:2], 1, "ok") for n, case in enumerate(cases)]
    )
    result_columns = ("final_requirement_date", "past_date", "spot_lead_time")
    assert collect_in_source_order(
        apply_validation_rules(plan_df, SETTINGS), *result_columns
    ) == [case[2] for case in cases]
    short_lead_time_df = apply_validation_rules(
        plan_df, replace(SETTINGS, spot_lead_time_days=2)
    )
    assert collect_in_source_order(short_lead_time_df, "final_requirement_date")[
        0
    ] == date(2025, 3, 3)


def test_counts_date_warnings_before_filtering_and_flags_after(spark):
    columns = "converted_qty final_requirement_date uom_conversion_status vendor_number"
    rows = [(quantity, date(2024, 1, 1), "ok", "") for quantity in (0, -1, None, 0.25)]
    flagged_df = apply_validation_rules(make_df(spark, columns, rows), SETTINGS)
    assert values(drop_nonpositive(flagged_df), "converted_qty") == [None, 0.25]
    counts = dict(values(count_warnings(flagged_df, SETTINGS), "rule", "n_rows"))
    assert counts == {"past_date": 4, "nonpositive_qty": 2, "no_supplier": 2}


@pytest.mark.parametrize(
    ("listed", "without", "flags", "exported"),
    [
        ("M", [], (False, False, False), ("Listed", "EA")),
        ("other", [], (True, True, True), ("", "")),
        ("M", ["supplier_item_list"], (True, True, True), ("", "")),
        ("M", ["supplier_item_list.material"], (False, False, False), ("Own", "EA")),
        ("other", ["unit_conversion"], (True, True, False), ("", "")),
    ],
    ids=[
        "matched",
        "unmatched",
        "no list",
        "no material header",
        "no conversion table",
    ],
)
def test_supplier_lookup_sets_flags_and_exported_values(
    spark, tmp_path, listed, without, flags, exported
):
    terms = {
        "vendor_number": "V",
        "vendor_name_platform": "Listed",
        "contract_name": "K",
    }
    supplier_item = {"material": listed, "uom_target": "EA", **terms}
    data_dir = write_tables(
        tmp_path, without, supplier_item_list=[supplier_item], **SHORTAGE_TABLES
    )
    folder = InputFolder(spark, data_dir)
    buy_lines_df = buy_lines(folder.plan_inputs(), SETTINGS)
    assert values(buy_lines_df, "spot_lead_time", "no_supplier", "uom_review") == [
        flags
    ]
    assert values(
        records.request_line_records(buy_lines_df, SETTINGS), "c09", "c11"
    ) == [exported]


def test_defaults_apply_to_missing_columns_but_not_null_values(spark, tmp_path):
    tables = {
        "requisitions": [{"material": "M", "requested_qty": "1"}],
        "reservations": [{"material": "M", "required_qty": "5"}],
        "material_master": [{"material": "M"}],
    }
    settings = replace(SETTINGS, default_plant="HOME")

    def get_exported_values(dir_name, omitted_columns):
        folder = InputFolder(
            spark, write_tables(tmp_path / dir_name, omitted_columns, **tables)
        )
        buy_lines_df = buy_lines(folder.plan_inputs(), settings)
        (line,) = values(
            records.request_line_records(buy_lines_df, settings),
            "c06",
            "c14",
            "c16",
            "c25",
        )
        (requisition_type,) = values(
            records.requisition_records(buy_lines_df, settings), "c08"
        )
        return (
            *line,
            requisition_type,
            "plant" in audit_rows(buy_lines_df, settings.run_date).columns,
        )

    assert get_exported_values("bare", OPTIONAL_COLUMNS) == (
        "0.0",
        "USD",
        "HOME",
        "K",
        "STANDARD",
        False,
    )
    assert get_exported_values("full", []) == ("", "", "", "", "", True)


@pytest.mark.parametrize(
    "name", ["clean_requisitions", "clean_material_master", "buy_list"]
)
def test_report_schema_is_unchanged_without_optional_columns(
    spark, awkward_dir, tmp_path, name
):
    query = get_query_registry()[name]
    assert (
        query(spark, write_tables(tmp_path, OPTIONAL_COLUMNS)).dtypes
        == query(spark, awkward_dir).dtypes
    )


def test_validation_is_idempotent(spark, awkward_dir):
    validated_df = validate(InputFolder(spark, awkward_dir).plan_inputs(), SETTINGS)
    revalidated_df = drop_nonpositive(apply_validation_rules(validated_df, SETTINGS))
    columns = ["row_seq", "master_seq", "final_requirement_date"]
    assert_tables_equal(revalidated_df.select(columns), validated_df.select(columns))


def test_enriched_plan_is_independent_of_partitioning(spark, awkward_dir):
    inputs = InputFolder(spark, awkward_dir).plan_inputs()
    tables = {name: df.repartition(7) for name, df in inputs.tables.items()}
    repartitioned_inputs = replace(inputs, **tables)
    assert_tables_equal(enrich(repartitioned_inputs), enrich(inputs))
