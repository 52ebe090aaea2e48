"""Tests for planning from folders with mixed schemas, custom columns and external lookup lists."""

from __future__ import annotations

from pathlib import Path

import pytest

from stockwright import InputError, InputFolder, validate
from stockwright.plans import queries
from stockwright.settings import REPORT_SETTINGS
from stockwright.sources.queries import requisition_workbook_extract
from tests.export_files import (
    csv_file,
    concat_csv_parts,
    make_site_deliveries,
    workbook,
)
from tests.tables import collect_in_source_order, parse_rows, values, write_tables

MASTER = parse_rows("material safety_stock \n M 99")
MINIMAL_ROWS = (["Material", "Quantity"], ["M", "1"])
PRICED_ROWS = (
    [
        "Plant",
        "Currency",
        "Valuation Price",
        "Quantity",
        "Material",
        "demand",
        "catalog_item_name",
    ],
    ["P9", "EUR", "50", "2", "M", " own ", "Bolt"],
    [None, None, None, "3", "M", "NA"],
)
# Expected quantity, price, currency and plant of the request lines for the rows above.
EXPECTED_LINES = [
    ("1.0", "0.0", "USD", "PLANT1"),
    ("2.0", "50.0", "EUR", "P9"),
    ("3.0", "", "", ""),
]
FILE_BUILDERS = {"xlsx": workbook, "csv": csv_file}


def write_tables_with_requisition_files(
    folder: Path, suffix: str, **files: tuple
) -> str:
    (folder / f"requisitions.{suffix}").mkdir()
    for name, rows in files.items():
        (folder / f"requisitions.{suffix}/{name}.{suffix}").write_bytes(
            FILE_BUILDERS[suffix](*rows)
        )
    return write_tables(folder, ["requisitions"], material_master=MASTER)


@pytest.mark.parametrize("suffix", FILE_BUILDERS)
def test_columns_and_defaults_are_resolved_per_file(spark, tmp_path, suffix):
    folder = write_tables_with_requisition_files(
        tmp_path, suffix, a=MINIMAL_ROWS, b=PRICED_ROWS
    )
    lines_df = queries.request_line_records(spark, folder)
    fields = collect_in_source_order(lines_df, "c05", "c06", "c14", "c16", "c03")
    assert fields == [
        (*line, name) for line, name in zip(EXPECTED_LINES, ["", "Bolt", ""])
    ]
    plan_df = validate(InputFolder(spark, folder).plan_inputs(), REPORT_SETTINGS)
    custom_values = [
        dict(pairs)["demand"]
        for pairs in collect_in_source_order(plan_df, "own_columns")
    ]
    assert custom_values == [None, " own ", None]


@pytest.mark.parametrize("suffix", FILE_BUILDERS)
def test_error_lists_every_file_missing_required_header(spark, tmp_path, suffix):
    files = {
        "a": MINIMAL_ROWS,
        "b": (["Materail", "Quantity"], ["M", "1"]),
        "c": (["Material"],),
    }
    folder = write_tables_with_requisition_files(tmp_path, suffix, **files)
    with pytest.raises(
        InputError, match=rf"b\.{suffix}: .* Material; .*c\.{suffix}: .* Quantity"
    ):
        InputFolder(spark, folder).plan_inputs()


def test_plan_preserves_site_specific_columns(spark, tmp_path):
    master_csv = csv_file(["Material", "Safety Stock"], ["M", "99"])
    irregular_rows = (
        ["Material", "Quantity", "", "Note", "Note", "Plant "],
        ["M", "1", "x", "first", "last"],
    )
    deliveries = [
        *make_site_deliveries(
            "a",
            requisitions=workbook(*MINIMAL_ROWS),
            materials=master_csv,
            unit_conversion=b"x",
        ),
        *make_site_deliveries(
            "b", requisitions=csv_file(*PRICED_ROWS[:2]), materials=master_csv
        ),
        *make_site_deliveries(
            "c", requisitions=workbook(*irregular_rows), materials=master_csv
        ),
    ]
    folder = write_tables(tmp_path / "in", export_files=deliveries)
    result_df = queries.site_columns_in_plan(spark, folder, location=f"{tmp_path}/out")
    assert values(result_df, "folder", "header", "cell") == [
        ("a", None, None),
        ("b", "catalog_item_name", "Bolt"),
        ("b", "demand", " own "),
        ("c", "Note", "first"),
        ("c", "Plant ", None),
    ]
    (load_file,) = tmp_path.glob("out/*/*/procurement_load_20250602/folder=b")
    assert concat_csv_parts(load_file).decode().splitlines()[3].split(";")[3] == "Bolt"
    # The unit column and the lookup list are both missing, so source and target units are empty and match.
    (audit_path,) = tmp_path.glob("out/*/*/audit")
    assert (
        values(spark.read.parquet(str(audit_path)), "uom_conversion_status")
        == ["ok"] * 3
    )
