"""Tests for incremental jobs under different batch splits, replays and interruptions."""

from __future__ import annotations

import re
from datetime import date, datetime

import pytest
from pyspark.sql.functions import lit, pmod

from stockwright import InputFolder, RunSettings, buy_lines
from stockwright.incremental import queries
from stockwright.incremental.ledger import ExportLedger
from stockwright.incremental.requisition_items import RequisitionItems
from stockwright.incremental.stored_plan import StoredPlan
from stockwright.incremental.supplier_terms import SupplierTermsHistory
from stockwright.sinks.load_file import read_load_file
from stockwright.sources.inputs import landed_before
from stockwright.sql_statements import build_statement
from stockwright.storage.stored_table import StoredTable
from stockwright.storage.workspace import staged
from tests.comparison import assert_tables_equal, run_sql
from tests.tables import values


def test_requisition_upsert_is_idempotent_and_order_independent(
    spark, awkward_dir, tmp_path
):
    requisitions_df = InputFolder(spark, awkward_dir).requisitions
    for batch_id, bucket in [("a", 2), ("b", 0), ("b", 0), ("c", 1), ("again", 2)]:
        items = RequisitionItems(spark, str(tmp_path))
        items.merge(requisitions_df.filter(pmod("row_seq", lit(3)) == bucket), batch_id)
    assert_tables_equal(
        items.current(), run_sql(build_statement("requisition_upsert"), awkward_dir)
    )
    null_key_df = requisitions_df.filter("req_number IS NULL OR req_item IS NULL")
    assert values(items.set_aside(), "row_seq") == values(null_key_df, "row_seq")


def test_backfill_resumes_and_reprocesses_quarter_with_new_rows(
    spark, folder_of, tmp_path
):
    def make_requisition(req_number, quantity, month):
        item = {"req_number": req_number, "req_item": "10", "material": "M"}
        return {
            **item,
            "requested_qty": quantity,
            "loaded_at": datetime(2025, month, 1),
        }

    history = [
        make_requisition("A", "1", 1),
        make_requisition("B", "2", 1),
        make_requisition("A", "0", 4),
        make_requisition("A", "3", 5),
    ]
    items = RequisitionItems(spark, f"{tmp_path}/items")
    items.backfill(folder_of(requisitions=history[:3]).requisitions)
    assert values(items.current(), "req_number", "requested_qty") == [("B", 2)]
    items.backfill(folder_of(requisitions=history).requisitions)
    assert values(items.current(), "req_number", "requested_qty") == [
        ("A", 3),
        ("B", 2),
    ]
    assert len(list(tmp_path.glob("items/*.published"))) == 3


def test_corrected_delivery_of_same_size_is_upserted(spark, folder_of, tmp_path):
    item = {"req_number": "A", "req_item": "10", "material": "M"}
    for quantity in (1, 7, 1):
        folder = folder_of(requisitions=[{**item, "requested_qty": str(quantity)}]).path
        result_df = queries.requisition_upsert(spark, folder, f"{tmp_path}/items")
        assert values(result_df, "requested_qty") == [quantity]


def test_history_with_late_rows_and_new_keys_matches_full_refresh(
    spark, folder_of, tmp_path
):
    def make_supplier_item(material, contract, day):
        key = {"material": material, "vendor_number": "V"}
        return {**key, "contract_name": contract, "loaded_at": datetime(2025, 1, day)}

    initial_rows = [
        make_supplier_item(*row)
        for row in [("M", "K", 1), ("M", "K", 9), ("N", "K", 1), ("N", "L", 9)]
    ]
    late_rows = [
        make_supplier_item(*row)
        for row in [("M", "L", 5), ("N", "L", 5), ("O", "K", 9)]
    ]
    queries.supplier_item_history(
        spark, folder_of(supplier_item_list=initial_rows).path, f"{tmp_path}/h"
    )
    folder = folder_of(supplier_item_list=initial_rows + late_rows).path
    history_df = queries.supplier_item_history(spark, folder, f"{tmp_path}/h")
    assert_tables_equal(
        history_df, run_sql(build_statement("supplier_item_history"), folder)
    )
    assert values(history_df, "material") == list("MMMNNO")


def test_supplier_history_merge_handles_overlapping_and_replayed_batches(
    spark, awkward_dir, tmp_path
):
    supplier_items_df = InputFolder(spark, awkward_dir).supplier_items
    history = SupplierTermsHistory(spark, str(tmp_path))
    history.merge(supplier_items_df.filter(landed_before(date(2025, 5, 15))), "early")
    history.merge(supplier_items_df, "all")
    history.merge(
        supplier_items_df.filter(~landed_before(date(2025, 5, 25))), "late again"
    )
    assert_tables_equal(
        history.versions(),
        run_sql(build_statement("supplier_item_history"), awkward_dir),
    )


def test_incremental_replan_matches_full_refresh(spark, awkward_dir, tmp_path):
    inputs = InputFolder(spark, awkward_dir).erp_inputs()
    plan = StoredPlan(spark, str(tmp_path))
    plan.create(inputs, date(2025, 5, 1))
    plan.replan(inputs.as_of(date(2025, 5, 15)), date(2025, 5, 15))
    report_df = plan.replan(inputs, date(2025, 6, 2))
    assert_tables_equal(plan.replan(inputs, date(2025, 6, 2)), report_df)
    assert plan.replan(inputs, date(2025, 6, 3)).isEmpty()
    assert_tables_equal(
        plan.rows(), run_sql(build_statement("consolidated_plan"), awkward_dir)
    )


def test_failure_between_file_and_ledger_writes_creates_no_duplicates(
    spark, folder_of, tmp_path, monkeypatch
):
    ledger = ExportLedger(spark, str(tmp_path))

    def send_items(day, *items):
        settings = RunSettings(run_date=date(2025, 6, day))
        rows = [
            {
                "req_number": req_number,
                "req_item": "10",
                "material": "M",
                "requested_qty": quantity,
            }
            for req_number, quantity in items
        ]
        material_master = [{"material": "M", "safety_stock": "99"}]
        folder = folder_of(requisitions=rows, material_master=material_master)
        return ledger.send(buy_lines(folder.plan_inputs(), settings), settings)

    def read_request_lines(path):
        return values(read_load_file(spark, path).filter("c01 = '1'"), "c31", "c05")

    def raise_interrupted(*_):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(StoredTable, "write", raise_interrupted)
        send_items(2, ("A", "1"))
    second_path = send_items(3, ("A", "2"), ("B", "3"), ("B", "4"), (None, "5"))
    assert read_request_lines(second_path) == [("B", "4.0")]
    assert read_request_lines(send_items(2, ("C", "6"))) == [("A", "1.0")]
    entries = values(ledger.entries(), "req_number", "sent_on", "quantity")
    assert entries == [("A", date(2025, 6, 2), 1.0), ("B", date(2025, 6, 3), 4.0)]
    assert values(spark.read.parquet(f"{second_path}/../without_key"), "quantity") == [
        5.0
    ]


def test_sent_items_are_filtered_before_text_columns_are_shuffled(
    spark, folder_of, monkeypatch, capsys
):
    def explain_and_stage(df, purpose):
        df.explain()
        return staged(df, purpose)

    common_fields = {"req_item": "10", "material": "M", "description": "Bolt"}
    rows = [
        {
            **common_fields,
            "req_number": req_number,
            "requested_qty": quantity,
            "loaded_at": loaded_at,
        }
        for req_number, quantity, loaded_at in [
            ("A", "1", datetime(2025, 5, 1)),
            ("A", "2", datetime(2025, 5, 20)),
            ("B", "3", datetime(2025, 5, 20)),
        ]
    ]
    folder = folder_of(
        requisitions=rows, material_master=[{"material": "M", "safety_stock": "99"}]
    )
    monkeypatch.setattr("stockwright.incremental.ledger.staged", explain_and_stage)
    entries = values(
        queries.export_ledger(spark, folder.path), "req_number", "sent_on", "quantity"
    )
    assert entries == [("A", date(2025, 5, 19), 1.0), ("B", date(2025, 5, 26), 3.0)]
    # Only a filter directly on the scan can still reference loaded_at.
    assert (
        len(re.findall(r"- Filter .*loaded_at.*getbit", capsys.readouterr().out)) == 2
    )
