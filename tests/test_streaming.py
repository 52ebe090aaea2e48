"""Tests for streaming jobs with out-of-order input, mid-batch failures and restarts."""

from __future__ import annotations

import random
from dataclasses import replace
from datetime import datetime

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from stockwright import InputFolder, validate
from stockwright.layouts import FILE_KINDS, REQUISITIONS, RESERVATIONS
from stockwright.settings import REPORT_SETTINGS
from stockwright.sources.deliveries import DELIVERY_SCHEMA
from stockwright.sql_statements import build_statement
from stockwright.storage.stored_table import StoredTable
from stockwright.streaming import arrivals, followups, requisitions, reservations
from stockwright.streaming.feeds import read_extract_stream, read_parquet_stream
from tests.awkward_tables import generate_edge_case_tables
from tests.comparison import assert_tables_equal, run_sql
from tests.tables import make_raw_table, values, write_tables

SOURCE_TABLES = ("requisitions", "reservations", "export_files")
APPEND_QUERIES = ["stream_purchase_decisions", "stream_requisition_dedup"]
UPSERT_QUERIES = [
    "stream_weekly_requests",
    "stream_reservation_summary",
    "stream_shortage_alerts",
    "stream_reservation_followup",
    "stream_folder_arrivals",
]


@pytest.fixture(scope="module")
def tables():
    rng = random.Random(3)
    tables = generate_edge_case_tables(seed=2)
    re_exports = [
        {**row, "row_seq": n} for n, row in enumerate(tables["requisitions"][:100])
    ]
    deliveries = [
        {
            "file_id": n,
            "folder": rng.choice("aaaabbcde"),
            "file_name": rng.choice([*FILE_KINDS, "notes"]) + ".csv",
            "received_at": datetime(2025, 1, rng.randint(1, 12)),
            "file_bytes": b"",
        }
        for n in range(120)
    ]
    tables["requisitions"] += re_exports
    return {**tables, "export_files": deliveries + deliveries[:30]}


@pytest.fixture(scope="module")
def data_dir(tables, tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("streamed"), **tables)


@pytest.fixture
def land(tables, tmp_path):
    """Return a function that writes one third of each source table to its landing directory."""

    def write_chunk(chunk_index: int) -> None:
        for name in SOURCE_TABLES:
            (tmp_path / name).mkdir(exist_ok=True)
            chunk = make_raw_table(name, tables[name][chunk_index::3])
            pq.write_table(chunk, tmp_path / name / f"{chunk_index}.parquet")

    return write_chunk


@pytest.fixture
def catch_up(spark, data_dir, tmp_path, name):
    """Return a function that rebuilds the job, simulating a restart, and processes available input."""

    def run_job():
        folder = InputFolder(spark, data_dir)
        job_dir = str(tmp_path / "job")
        requisitions_df = read_extract_stream(
            spark, f"{tmp_path}/requisitions", REQUISITIONS, files_per_batch=1
        )
        reservations_df = read_extract_stream(
            spark, f"{tmp_path}/reservations", RESERVATIONS, files_per_batch=1
        )
        deliveries_df = read_parquet_stream(
            spark, f"{tmp_path}/export_files", DELIVERY_SCHEMA, files_per_batch=1
        )
        inputs = replace(folder.plan_inputs(), requisitions=requisitions_df)
        supply_dfs = folder.stock, folder.orders
        build_job, *job_args = {
            "stream_purchase_decisions": (
                requisitions.decide_on_arrival,
                inputs,
                REPORT_SETTINGS,
            ),
            "stream_requisition_dedup": (requisitions.drop_re_exports, requisitions_df),
            "stream_weekly_requests": (requisitions.weekly_totals, requisitions_df),
            "stream_reservation_summary": (
                reservations.running_summary,
                reservations_df,
            ),
            "stream_shortage_alerts": (
                reservations.shortage_alerts,
                reservations_df,
                *supply_dfs,
            ),
            "stream_reservation_followup": (
                followups.follow_up_reservations,
                reservations_df,
                requisitions_df,
            ),
            "stream_folder_arrivals": (arrivals.track_site_deliveries, deliveries_df),
        }[name]
        return build_job(*job_args, job_dir).catch_up()

    return run_job


@pytest.mark.parametrize("name", APPEND_QUERIES)
def test_replayed_batch_is_appended_once(name, land, catch_up, data_dir, tmp_path):
    land(2)
    catch_up()
    # Without its commit log entry, Spark treats the batch as interrupted and replays it.
    for commit_file in (tmp_path / "job/progress/commits").iterdir():
        commit_file.unlink()
    land(0)
    land(1)
    assert_tables_equal(catch_up(), run_sql(build_statement(name), data_dir))


@pytest.mark.parametrize("name", UPSERT_QUERIES)
def test_failure_after_write_does_not_double_count_rows(
    name, land, catch_up, data_dir, monkeypatch
):
    original_write = StoredTable.write

    def write_then_fail(table, df, batch_id):
        original_write(table, df, batch_id)
        if batch_id == "1":
            raise InterruptedError

    land(2)
    land(0)
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(StoredTable, "write", write_then_fail)
        catch_up()
    land(1)
    assert_tables_equal(catch_up(), run_sql(build_statement(name), data_dir))


def test_streaming_decision_matches_batch_for_unknown_material(
    spark, folder_of, tmp_path
):
    folder = folder_of(requisitions=[{"material": "unknown", "requested_qty": "1"}])
    requisitions_df = read_extract_stream(
        spark, f"{folder.path}/requisitions.parquet", REQUISITIONS
    )
    inputs = replace(folder.erp_inputs(), requisitions=requisitions_df)
    streamed_df = requisitions.decide_on_arrival(
        inputs, REPORT_SETTINGS, f"{tmp_path}/job"
    ).catch_up()
    batch_df = validate(folder.erp_inputs(), REPORT_SETTINGS)
    assert_tables_equal(streamed_df, batch_df.select(streamed_df.columns))


def test_shortage_alerts_use_updated_supply_after_restart(spark, folder_of, tmp_path):
    (tmp_path / "feed").mkdir()

    def ingest_and_get_alerts(row_seq, stock):
        row = {"row_seq": row_seq, "material": "M", "required_qty": "0,1"}
        pq.write_table(
            make_raw_table("reservations", [row]), tmp_path / f"feed/{row_seq}.parquet"
        )
        folder = folder_of(
            warehouse_stock=[{"material": "M", "unrestricted_stock": stock}]
        )
        reservations_df = read_extract_stream(spark, f"{tmp_path}/feed", RESERVATIONS)
        job = reservations.shortage_alerts(
            reservations_df, folder.stock, folder.orders, f"{tmp_path}/job"
        )
        return values(job.catch_up(), "row_seq", "reserved_so_far")

    assert ingest_and_get_alerts(1, stock="0") == [(1, 0.1)]
    assert ingest_and_get_alerts(2, stock="0.2") == []
    assert ingest_and_get_alerts(3, stock="0.2") == [(3, 0.3)]
