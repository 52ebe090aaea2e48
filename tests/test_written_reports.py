"""Tests for the files written by the grouped export and the quarantine step."""

from __future__ import annotations

from stockwright import InputFolder, buy_lines
from stockwright.layouts import REQUISITIONS
from stockwright.purchasing.blocks import assign_blocks, publish_grouped_load_file
from stockwright.quality.requisitions import quarantine
from stockwright.settings import REPORT_SETTINGS
from stockwright.sinks.load_file import read_load_file
from tests.tables import values


def test_grouped_file_positions_match_record_and_line_numbers(
    spread, awkward_dir, tmp_path
):
    buy_lines_df = buy_lines(
        InputFolder(spread, awkward_dir).plan_inputs(), REPORT_SETTINGS
    )
    blocks_df = assign_blocks(buy_lines_df)
    path = publish_grouped_load_file(
        buy_lines_df, blocks_df, str(tmp_path), REPORT_SETTINGS
    )
    records = {
        record.record_no: record for record in read_load_file(spread, path).collect()
    }
    lines = blocks_df.collect()
    assert len(records) == 2 + len(lines) + max(line.block_no for line in lines)
    for line in lines:
        detail = records[line.record_no]
        header = records[line.record_no - line.line_no]
        due_date = f"{line.block_need_by:%Y%m%d}" if line.block_need_by else ""
        assert (detail.c00, detail.c01, detail.c31) == (
            "Request Line",
            str(line.line_no),
            header.c15,
        )
        assert (header.c00, header.c03, header.c15) == (
            "Requisition",
            due_date,
            line.req_number or "",
        )


def test_quarantine_preserves_raw_values_and_all_rejection_reasons(
    spark, folder_of, tmp_path
):
    invalid_row = {
        "req_number": "N/A",
        "material": "NA",
        "requested_qty": "5-",
        "request_date": "soon",
    }
    folder = folder_of(
        requisitions=[invalid_row, {"material": "M", "requested_qty": "1"}]
    )
    quarantined_df = quarantine(folder.raw(REQUISITIONS), f"{tmp_path}/quarantine")
    reasons = ["bad_date", "no_material", "unreadable_qty"]
    assert values(quarantined_df) == [(1, reason, None, None) for reason in reasons]
    stored_rows = values(
        spark.read.parquet(f"{tmp_path}/quarantine"), "reason", *invalid_row
    )
    assert stored_rows == [(reason, *invalid_row.values()) for reason in reasons]
