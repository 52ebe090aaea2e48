"""Tests for validating and ingesting site files. The corrupt files are synthetic test data."""

from __future__ import annotations

from datetime import date, datetime

import pytest

from stockwright.sinks.run_log import read_run_log
from stockwright.sources import landing, queries
from tests.export_files import (
    csv_file,
    build_raw_workbook,
    build_rows_xml,
    make_site_deliveries,
    workbook,
)
from tests.tables import values, write_tables

LATER_RECEIVED_AT = datetime(2025, 2, 1)
TRUNCATED_WORKBOOK = build_raw_workbook(
    build_rows_xml(["Material", "Quantity"], *[["M", "1"]] * 2000) + "<row>"
)


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    reordered_workbook = workbook(
        [
            "Quantity",
            "Created By",
            "Material",
            "Material",
            "currency",
            None,
            "Delivery Date",
        ],
        ["2,5", "U1", "007", "second", "EUR", "stray", "03/04/2025"],
        ["1", "U2", "N/A"],
        [],
        ["many", None, " "],
    )
    ragged_csv = csv_file(
        ["Material", "Note", "Material"],
        ["M", "a;\nb", "M2", "beyond"],
        [],
        ["NA", "", "", "x"],
        ["N"],
    )
    files = [
        *make_site_deliveries(
            "sound",
            requisitions=reordered_workbook,
            stock=ragged_csv,
            unit_conversion=b"",
        ),
        *make_site_deliveries(
            "faulty",
            stock=None,
            orders=None,
            requisitions=TRUNCATED_WORKBOOK,
            materials=b"\xff",
        ),
        *make_site_deliveries(
            "headers", orders=csv_file(["Material", "Open quantity", "Delivery Date"])
        ),
        *make_site_deliveries("resent"),
        *make_site_deliveries(
            "lists",
            supplier_item_list=csv_file(
                ["Material Text", "Material", "Supplier name, number"]
            ),
            item_list=workbook([None, "Commodity of material"]),
        ),
        {
            "folder": "resent",
            "file_name": "stock.xlsx",
            "file_bytes": b"",
            "received_at": LATER_RECEIVED_AT,
        },
        {"folder": "resent", "file_name": "item_list.csv", "file_bytes": b""},
        {
            "folder": "resent",
            "file_name": "item_list.csv",
            "file_bytes": b"Material;Commodity",
        },
        {"folder": "notes", "file_name": "Stock.csv", "file_bytes": b"Material"},
    ]
    duplicated_files = [{"file_id": n, **file} for n, file in enumerate(files)] * 2
    return write_tables(
        tmp_path_factory.mktemp("deliveries"), export_files=duplicated_files
    )


def test_preflight_reports_all_errors_together(spark, data_dir):
    assert values(queries.input_preflight(spark, data_dir)) == [
        ("faulty", "stock,orders", "requisitions,materials", "", False),
        ("headers", "", "", "orders", False),
        ("lists", "", "", "", True),
        ("notes", "requisitions,reservations,stock,orders,materials", "", "", False),
        ("resent", "", "stock", "", False),
        ("sound", "", "", "", True),
    ]


def test_misspelled_header_is_reported_as_absent_and_unknown(spark, data_dir):
    drift_df = queries.header_drift_report(spark, data_dir)
    assert values(drift_df.filter("finding <> 'absent_optional'")) == [
        ("orders", "Open Quantity", "absent_required", 1, "headers"),
        ("orders", "Open quantity", "unknown", 1, "headers"),
        ("requisitions", "Created By", "unknown", 1, "sound"),
        ("requisitions", "currency", "unknown", 1, "sound"),
        ("stock", "Note", "unknown", 1, "sound"),
    ]
    assert values(
        drift_df.filter("header = 'Currency'"), "n_files", "first_folder"
    ) == [(4, "headers")]


def test_maps_lookup_headers_to_roles(spark, data_dir):
    roles_df = queries.lookup_header_roles(spark, data_dir)
    assert roles_df.count() == 6 + 2 + 2
    assert values(roles_df.dropna().drop("file_id")) == [
        ("item_list", "commodity_name", "Commodity", 2),
        ("item_list", "commodity_name", "Commodity of material", 2),
        ("item_list", "material", "Material", 1),
        ("supplier_item_list", "material", "Material Text", 1),
        ("supplier_item_list", "vendor_name_platform", "Supplier name, number", 3),
    ]


def test_lookup_without_join_key_logs_error(spark, data_dir, tmp_path):
    queries.lookup_header_roles(spark, data_dir, location=str(tmp_path))
    errors_df = read_run_log(spark, str(tmp_path)).filter("level = 'ERROR'")
    assert values(errors_df, "event", "subject") == [("list_without_key", "lists")]


def test_workbook_ingestion_casts_columns_and_quarantines_corrupt_files(
    spark, data_dir, tmp_path
):
    ingested_df = queries.ingest_requisition_workbooks(spark, data_dir, str(tmp_path))
    assert values(
        ingested_df, "row_no", "material", "requested_qty", "currency", "delivery_date"
    ) == [
        (2, "007", 2.5, None, date(2025, 4, 3)),
        (5, " ", None, None, None),
    ]
    (corrupt_file,) = spark.read.parquet(
        f"{tmp_path}/{landing.DAMAGED_FILES}"
    ).collect()
    assert corrupt_file.folder == "faulty" and "ParseError" in corrupt_file.damage


def test_csv_ingestion_reads_text_and_preserves_unknown_columns(
    spark, data_dir, tmp_path
):
    cells_df = queries.ingest_csv_extracts(spark, data_dir, str(tmp_path))
    assert values(cells_df.drop("file_id", "kind")) == [
        (2, 1, "Material", "material", "M"),
        (2, 2, "Note", None, "a;\nb"),
        (2, 3, "Material", None, "M2"),
        (5, 1, "Material", "material", "N"),
        (5, 2, "Note", None, None),
        (5, 3, "Material", None, None),
    ]
    stock_df = spark.read.parquet(f"{tmp_path}/stock")
    assert values(stock_df, "row_no", "material", "plant", "other_columns") == [
        (2, "M", None, [("Note", "a;\nb"), ("Material", "M2")]),
        (5, "N", None, [("Note", None), ("Material", None)]),
    ]
    corrupt_files_df = spark.read.parquet(f"{tmp_path}/{landing.DAMAGED_FILES}")
    assert values(corrupt_files_df, "file_name") == ["materials.csv"]


def test_workbook_and_csv_produce_identical_cells(spark, folder_of):
    rows = (
        ["Plant", "Material", "Note"],
        [" 01", "NA", 'a;"\r\n😀'],
        ["", "n/a"],
        [None, "M"],
    )
    files = make_site_deliveries("a", stock=workbook(*rows)) + make_site_deliveries(
        "b", stock=csv_file(*rows)
    )
    folder = folder_of(export_files=files)
    workbook_cells = values(queries.workbook_cells(spark, folder.path).drop("file_id"))
    assert [cell[-1] for cell in workbook_cells] == [
        " 01",
        None,
        'a;"\r\n😀',
        None,
        "M",
        None,
    ]
    assert (
        values(queries.ingest_csv_extracts(spark, folder.path).drop("file_id"))
        == workbook_cells
    )
