"""Build a load file with one block of numbered lines per requisition instead of per item."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, struct, when

from stockwright.algorithms.lookups import lookup_join
from stockwright.algorithms.ordering import GroupOrder
from stockwright.functions.optional import with_null_columns
from stockwright.operators.records import (
    ITEM_KEY,
    request_line_fields,
    requisition_fields,
)
from stockwright.settings import RunSettings
from stockwright.sinks.load_file import (
    HEADER_RECORD_COUNT,
    load_file_path,
    format_record,
    write_records,
)
from stockwright.storage.versions import DatedOutputs


def assign_blocks(purchases_df: DataFrame) -> DataFrame:
    """Assign each item a block number, a line number within the block and a file record number.

    Blocks are ordered by their first line, and an item without a requisition number gets its own
    block. All numbers are derived from running totals over the whole file, so a requisition of any
    size is numbered in parallel.
    """
    purchases_df = with_null_columns(purchases_df, ["req_number"])
    lines_df = purchases_df.select(
        "req_number", "need_by_date", struct(*ITEM_KEY).alias("line")
    )
    blocks_df = (
        lines_df.dropna(subset="req_number")
        .groupBy("req_number")
        .agg(
            F.min("line").alias("first"),
            count("*").alias("size"),
            F.min("need_by_date").alias("due"),
        )
    )
    block_lines_df = lookup_join(lines_df, blocks_df, "req_number").select(
        "line",
        "req_number",
        coalesce("first", "line").alias("first_line"),
        coalesce("size", lit(1)).alias("n_lines"),
        coalesce("due", "need_by_date").alias("block_need_by"),
    )
    file_order = GroupOrder([], ["first_line", "line"])
    is_block_start = (col("line") == col("first_line")).cast("int")
    running_totals_df = file_order.total_before(
        file_order.sliced(block_lines_df),
        lines_before=lit(1),
        blocks_opened=is_block_start,
        lines_of_opened=is_block_start * col("n_lines"),
    )
    block_no = col("blocks_opened") + is_block_start
    block_offset = col("lines_of_opened") - (1 - is_block_start) * col("n_lines")
    return running_totals_df.select(
        "line.*",
        "req_number",
        block_no.alias("block_no"),
        (col("lines_before") - block_offset + 1).alias("line_no"),
        "n_lines",
        "block_need_by",
        (HEADER_RECORD_COUNT + block_no + col("lines_before") + 1).alias("record_no"),
    )


def publish_grouped_load_file(
    purchases_df: DataFrame,
    blocks_df: DataFrame,
    output_dir: str,
    settings: RunSettings,
) -> str:
    """Write the load file in the order set by ``assign_blocks`` and return its path."""
    items_df = lookup_join(
        purchases_df, blocks_df.drop("req_number"), ITEM_KEY, "inner"
    )
    line_no = col("line_no")
    record_exprs = [
        when(
            line_no == 1,
            format_record(requisition_fields(items_df, settings, "block_need_by")),
        ),
        format_record(request_line_fields(items_df, settings, line_no.cast("string"))),
    ]
    with DatedOutputs(purchases_df.sparkSession, output_dir).replace(
        settings.run_date
    ) as version:
        path = load_file_path(version.path, settings.run_date)
        write_records(items_df, record_exprs, path, order=["record_no"])
    return path
