"""Tests for the command-line interface."""

from __future__ import annotations

import pyarrow.parquet as pq
import pytest

from stockwright.cli import main
from tests.export_files import (
    csv_file,
    concat_csv_parts,
    make_site_deliveries,
    workbook,
)
from tests.tables import make_raw_table, values

pytestmark = pytest.mark.usefixtures("spark")


@pytest.fixture
def sites_dir(tmp_path):
    files = make_site_deliveries(
        "north",
        requisitions=workbook(
            ["Material", "Quantity", "Delivery Date"], ["M", "2", "01/01/2020"]
        ),
        materials=csv_file(["Material", "Safety Stock"], ["M", "9"]),
    )
    (tmp_path / "sites/north").mkdir(parents=True)
    for file in files:
        (tmp_path / "sites/north" / file["file_name"]).write_bytes(file["file_bytes"])
    return f"{tmp_path}/sites"


def test_run_applies_settings(sites_dir, tmp_path, capsys):
    options = [
        "--run-date",
        "2030-01-01",
        "--spot-lead-time",
        "5",
        "--purchasing-org",
        "ORG9",
    ]
    assert main(["run", f"{sites_dir}/north", f"{tmp_path}/out", *options]) == 0
    load_file = capsys.readouterr().out.strip()
    requisition = concat_csv_parts(load_file).decode().splitlines()[2].split(";")
    assert (requisition[3], requisition[13]) == ("20300106", "ORG9")
    assert main(["outputs", f"{tmp_path}/out"]) == 0
    assert load_file == capsys.readouterr().out.strip() + "/procurement_load_20300101"
    assert main(["log", f"{tmp_path}/out", "--run-date", "2030-01-01"]) == 0
    assert "metric exported_items 1" in capsys.readouterr().out


def test_sites_plans_each_subfolder(sites_dir, tmp_path, capsys):
    assert main(["sites", sites_dir, f"{tmp_path}/out"]) == 0
    assert (
        len(
            concat_csv_parts(
                capsys.readouterr().out.strip() + "/folder=north"
            ).splitlines()
        )
        == 4
    )


def test_missing_extracts_return_exit_code_one(tmp_path, caplog):
    assert main(["run", str(tmp_path), f"{tmp_path}/out"]) == 1
    assert "requisitions, reservations, stock, orders, materials" in caplog.text


def test_lists_queries_and_writes_query_output(spark, sites_dir, tmp_path, capsys):
    assert main(["list"]) == 0
    assert "buy_list" in capsys.readouterr().out
    assert (
        main(
            ["query", f"{sites_dir}/north", "buy_list", "--output", f"{tmp_path}/buys"]
        )
        == 0
    )
    assert values(spark.read.parquet(f"{tmp_path}/buys"), "quantity") == [2.0]


def test_query_reads_lookup_lists_from_separate_folder(
    spark, sites_dir, tmp_path, caplog
):
    (tmp_path / "lists").mkdir()
    suppliers_csv = csv_file(["Material Code", "Supplier Number"], ["M", "V7"])
    (tmp_path / "lists/supplier_item_list.csv").write_bytes(suppliers_csv)
    options = [f"--lists={tmp_path}/lists", f"--output={tmp_path}/buys"]
    assert main(["query", f"{sites_dir}/north", "buy_list", *options]) == 0
    assert values(spark.read.parquet(f"{tmp_path}/buys"), "vendor_number") == ["V7"]
    assert "No item_list found" in caplog.text


def test_stream_resumes_from_saved_state(spark, tmp_path):
    source_dir = tmp_path / "reservations.parquet"
    source_dir.mkdir()
    command = [
        "query",
        str(tmp_path),
        "stream_reservation_summary",
        f"--location={tmp_path}/state",
    ]
    for day in (1, 2):
        table = make_raw_table(
            "reservations", [{"row_seq": day, "material": "M", "required_qty": "4"}]
        )
        pq.write_table(table, source_dir / f"{day}.parquet")
        assert main([*command, f"--output={tmp_path}/day{day}"]) == 0
    assert values(spark.read.parquet(f"{tmp_path}/day2"), "reserved_qty", "n_rows") == [
        (8, 2)
    ]
    assert len(list(tmp_path.glob("state/table/*.published"))) == 2
