"""Tests that planning from Excel and CSV files matches planning from tables."""

from __future__ import annotations

from pathlib import Path

import pytest
from pyspark.sql.functions import col

from stockwright import InputFolder, buy_lines, run_sites, validate
from stockwright.layouts import ERP_EXTRACTS, LIST_ROLES
from stockwright.plans.queries import folder_purchase_runs, validation_warnings
from stockwright.settings import REPORT_SETTINGS
from stockwright.sinks.load_file import publish_load_file
from stockwright.sinks.run_log import read_run_log
from stockwright.sources.deliveries import read_deliveries
from tests.awkward_tables import generate_edge_case_tables
from tests.comparison import assert_tables_equal
from tests.export_files import (
    csv_file,
    concat_csv_parts,
    make_site_deliveries,
    workbook,
)
from tests.tables import values, write_tables

COMPARED_COLUMNS = (
    "row_seq master_seq material available_coverage demand should_purchase purchase_suggestion"
    " final_requirement_date justification past_date spot_lead_time uom_review no_supplier"
).split()

# Tables and columns omitted from each site's input.
SITES = {
    "whole": [],
    "no_lists": [
        "supplier_item_list",
        "item_list",
        "requisitions.currency",
        "requisitions.plant",
    ],
    "no_key": ["supplier_item_list.material", "material_master.safety_stock"],
    "few_columns": [
        "unit_conversion",
        "supplier_item_list.contract_name",
        "warehouse_stock.unrestricted_stock",
        "material_master.description",
        "material_master.max_stock",
        "requisitions.valuation_price",
    ],
}
TABLES = {
    name: [{**row, "row_seq": row_no} for row_no, row in enumerate(rows, start=2)]
    for name, rows in generate_edge_case_tables(seed=1).items()
}


def build_export_files(omitted: list[str]) -> dict[str, bytes]:
    """Serialize the test tables as export files, alternating between Excel and CSV."""
    layouts = {
        (e.table, e.kind): {f.name: f.header for f in e.fields} for e in ERP_EXTRACTS
    }
    for kind, roles in LIST_ROLES.items():
        layouts[kind, kind] = {
            role: " ".join(keywords).title() for role, keywords in roles.items()
        }
    layouts["unit_conversion", "unit_conversion"] = {"factor": "Factor"}
    files = {}
    for n, ((table, kind), headers) in enumerate(layouts.items()):
        columns = [
            name for name in reversed(headers) if f"{table}.{name}" not in omitted
        ]
        rows = [
            [row.get(name) for name in columns] for row in [headers, *TABLES[table]]
        ]
        if table not in omitted:
            files[kind] = csv_file(*rows) if n % 2 else workbook(*rows)
    return files


@pytest.fixture(scope="module")
def output_dir(tmp_path_factory):
    return str(tmp_path_factory.mktemp("site-outputs"))


@pytest.fixture(scope="module")
def spilling(spark):
    """Force sorts to spill to disk as they would at scale, where tie order is not preserved."""
    executor_config = spark._jvm.org.apache.spark.SparkEnv.get().conf()
    threshold_key = "spark.shuffle.spill.numElementsForceSpillThreshold"
    executor_config.set(threshold_key, "50")
    yield
    executor_config.remove(threshold_key)


@pytest.fixture(scope="module")
def runs(spread, spilling, tmp_path_factory, output_dir):
    files = [
        file
        for name, omitted in SITES.items()
        for file in make_site_deliveries(name, **build_export_files(omitted))
    ]
    files += make_site_deliveries("idle/1") + make_site_deliveries("late", stock=None)
    data_dir = write_tables(tmp_path_factory.mktemp("sites"), export_files=files)
    return run_sites(read_deliveries(spread, data_dir), output_dir, REPORT_SETTINGS)


@pytest.mark.parametrize("name", SITES)
def test_site_plan_matches_standalone_run(spark, runs, tmp_path, name):
    inputs = InputFolder(
        spark, write_tables(tmp_path, SITES[name], **TABLES)
    ).plan_inputs()
    site_df = runs.plan.filter(col("folder") == name)
    assert_tables_equal(
        site_df.select(COMPARED_COLUMNS),
        validate(inputs, REPORT_SETTINGS).select(COMPARED_COLUMNS),
    )
    standalone_path = publish_load_file(
        buy_lines(inputs, REPORT_SETTINGS), str(tmp_path), REPORT_SETTINGS
    )
    assert concat_csv_parts(f"{runs.load_files}/folder={name}") == concat_csv_parts(
        standalone_path
    )


def test_warnings_are_counted_per_site(spark, runs, tmp_path):
    expected_df = validation_warnings(
        spark, write_tables(tmp_path, SITES["no_lists"], **TABLES)
    )
    assert_tables_equal(
        runs.warnings.filter("folder = 'no_lists'").drop("folder"), expected_df
    )


def test_empty_sites_write_only_headers_and_incomplete_sites_are_logged(
    spark, runs, output_dir
):
    assert len(concat_csv_parts(f"{runs.load_files}/folder=idle%2F1").splitlines()) == 2
    assert not Path(runs.load_files, "folder=late").exists()
    assert set(values(spark.read.parquet(runs.audit), "folder")) == set(SITES)
    log_df = read_run_log(spark, output_dir)
    assert values(log_df.filter("event = 'site_not_ready'"), "subject") == ["late"]
    sites_missing_lists = values(log_df.filter("event = 'absent_list'"), "subject")
    assert sites_missing_lists == ["idle/1", "idle/1", "no_lists", "no_lists"]


def test_daily_job_reads_workbooks_and_csv_files(spark, runs, tmp_path):
    for file in make_site_deliveries("whole", **build_export_files([])):
        is_list = file["file_name"].partition(".")[0] in LIST_ROLES
        folder = tmp_path / ("lists" if is_list else "extracts")
        folder.mkdir(exist_ok=True)
        (folder / file["file_name"]).write_bytes(file["file_bytes"])
    folder = InputFolder(spark, f"{tmp_path}/extracts", lists_path=f"{tmp_path}/lists")
    plan_df = validate(folder.plan_inputs(), REPORT_SETTINGS)
    expected_df = runs.plan.filter("folder = 'whole'")
    assert_tables_equal(
        plan_df.select(COMPARED_COLUMNS[2:]), expected_df.select(COMPARED_COLUMNS[2:])
    )


def test_missing_numeric_master_columns_default_to_zero_without_master_row(
    spark, folder_of
):
    files = make_site_deliveries(
        "bare",
        requisitions=workbook(
            ["Material", "Quantity"], [], ["M", "1"], ["M", "0"], ["NA", "1"]
        ),
        reservations=csv_file(
            [
                "Material",
                "Required Quantity",
                "Requirement Date",
                "Reservation",
                "Cost Center",
            ],
            ["M", "5", "03/06/2025"],
        ),
        materials=csv_file(["Material", "Max Stock"]),
    )
    (row,) = folder_purchase_runs(spark, folder_of(export_files=files).path).collect()
    assert (row.row_no, row.master_row_no, row.demand) == (3, None, None)
    assert (row.should_purchase, row.purchase_suggestion, row.vendor_number) == (
        "YES",
        0,
        "",
    )
    assert (row.spot_lead_time, row.no_supplier, row.uom_review) == (True, True, False)
