"""Tests for the daily job's output files, logging, and behavior on interruption and rerun."""

from __future__ import annotations

import csv
import io
from dataclasses import replace
from datetime import date
from pathlib import Path

import pytest
from pyspark.sql.functions import col, lit

from stockwright import InputFolder, RunSettings, buy_lines, validate
from stockwright.settings import REPORT_SETTINGS
from stockwright.sinks.audit import publish_audit, read_audit
from stockwright.sinks.load_file import publish_load_file, read_load_file, format_record
from stockwright.sql_statements import build_statement
from tests.comparison import run_sql
from tests.export_files import EDGE_CASE_STRINGS, concat_csv_parts
from tests.tables import make_df, values

MONDAY_SETTINGS = RunSettings(run_date=date(2025, 6, 2))
TUESDAY_SETTINGS = RunSettings(run_date=date(2025, 6, 3))


def make_shortage_tables(*quantities: str) -> dict:
    return {
        "requisitions": [
            {"material": "M", "requested_qty": quantity} for quantity in quantities
        ],
        "material_master": [{"material": "M", "safety_stock": "100"}],
    }


def stop(path: str) -> None:
    raise InterruptedError(path)


def test_concatenated_part_files_match_expected_bytes(spread, awkward_dir, tmp_path):
    items_df = buy_lines(
        InputFolder(spread, awkward_dir).plan_inputs(), REPORT_SETTINGS
    )
    path = publish_load_file(items_df, str(tmp_path), REPORT_SETTINGS)
    lines = []
    expected = run_sql(build_statement("load_file_export"), awkward_dir).sort_by(
        "record_no"
    )
    for record in expected.to_pylist():
        buffer = io.StringIO()
        csv.writer(buffer, delimiter=";").writerow(list(record.values())[1:])
        lines.append(buffer.getvalue().removesuffix("\r\n") + "\n")
    assert len(list(Path(path).glob("*.csv"))) > 2
    assert concat_csv_parts(path) == "".join(lines).encode("utf-8-sig")


@pytest.mark.parametrize(
    ("description", "written"),
    [
        ('Bolt; 1/2"', '"Bolt; 1/2"""'),
        ("a\rb", '"a\rb"'),
        (" #a\\ ", " #a\\ "),
        ('"', '""""'),
    ],
)
def test_fields_are_quoted_only_where_needed(folder_of, tmp_path, description, written):
    tables = make_shortage_tables("1")
    tables["requisitions"][0]["description"] = description
    items_df = buy_lines(folder_of(**tables).plan_inputs(), MONDAY_SETTINGS)
    content = concat_csv_parts(
        publish_load_file(items_df, str(tmp_path), MONDAY_SETTINGS)
    )
    assert f"\nRequisition;{written};Yes;".encode() in content


def test_edge_case_strings_round_trip_through_load_file(spark, folder_of, tmp_path):
    tables = make_shortage_tables(*["1"] * len(EDGE_CASE_STRINGS))
    for row, text in zip(tables["requisitions"], EDGE_CASE_STRINGS):
        row["description"] = text
    items_df = buy_lines(folder_of(**tables).plan_inputs(), MONDAY_SETTINGS)
    records_df = read_load_file(
        spark, publish_load_file(items_df, str(tmp_path), MONDAY_SETTINGS)
    )
    assert values(records_df.filter("c01 = '1'"), "c04") == sorted(EDGE_CASE_STRINGS)


def test_format_record_pads_line_and_quotes_fields_independently(spark):
    texts = [*EDGE_CASE_STRINGS, None, "", "plain", ";", '"', "\r", "\n"]
    pairs_df = make_df(spark, "a b", [(a, b) for a in texts for b in texts])
    record_col = format_record([lit("Kind"), col("a"), lit(None), col("b")])
    for a, b, actual in pairs_df.select("a", "b", record_col).collect():
        buffer = io.StringIO()
        csv.writer(buffer, delimiter=";").writerow(["Kind", a, None, b, *[""] * 30])
        assert actual == buffer.getvalue().removesuffix("\r\n")


def test_load_file_replaces_invalid_utf8(folder_of, tmp_path):
    # The invalid UTF-8 byte in this description is synthetic test data.
    invalid_text = lit(b"Bolt \xff").cast("string")
    items_df = buy_lines(
        folder_of(**make_shortage_tables("1")).plan_inputs(), MONDAY_SETTINGS
    )
    path = publish_load_file(
        items_df.withColumn("description", invalid_text), str(tmp_path), MONDAY_SETTINGS
    )
    assert (
        "\nRequisition;Bolt \N{REPLACEMENT CHARACTER};Yes;"
        in concat_csv_parts(path).decode()
    )


def test_lookup_with_numeric_codes_joins_by_value(spark, folder_of):
    inputs = folder_of(requisitions=[{"material": "007"}]).plan_inputs()
    items_df = make_df(spark, "row_seq material commodity_name", [(1, 7, "Bolts")])
    assert values(
        validate(replace(inputs, items=items_df), MONDAY_SETTINGS), "commodity_name"
    ) == ["Bolts"]


def test_empty_buy_list_writes_headers_and_logs_warning(folder_of, tmp_path, caplog):
    items_df = buy_lines(
        folder_of(**make_shortage_tables("500")).plan_inputs(), MONDAY_SETTINGS
    )
    path = publish_load_file(items_df, str(tmp_path), MONDAY_SETTINGS)
    assert path.endswith("procurement_load_20250602")
    assert [line.count(b";") for line in concat_csv_parts(path).splitlines()] == [
        33,
        33,
    ]
    assert "nothing to buy" in caplog.text


def test_audit_rerun_overwrites_only_its_run_date(spark, folder_of, tmp_path):
    for settings, quantity in [
        (MONDAY_SETTINGS, "1"),
        (TUESDAY_SETTINGS, "2"),
        (MONDAY_SETTINGS, "3"),
    ]:
        plan_df = validate(
            folder_of(**make_shortage_tables(quantity)).plan_inputs(), settings
        )
        publish_audit(plan_df, str(tmp_path), settings.run_date)
    audit_rows = values(read_audit(spark, str(tmp_path)), "run_date", "requested_qty")
    assert audit_rows == [
        (MONDAY_SETTINGS.run_date, 3.0),
        (TUESDAY_SETTINGS.run_date, 2.0),
    ]
