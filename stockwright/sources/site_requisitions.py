"""Read each site's requisition file using its own headers, preserving site-specific columns."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_compact,
    array_except,
    array_join,
    array_position,
    coalesce,
    col,
    concat,
    concat_ws,
    lit,
    shiftleft,
    size,
    struct,
    transform,
    try_element_at,
    when,
)

from stockwright.algorithms.ordering import number_rows
from stockwright.functions.optional import (
    ABSENT_COLUMNS,
    CATALOG_ITEM_NAME,
    OWN_COLUMNS,
)
from stockwright.layouts import REQUISITIONS
from stockwright.operators.normalize import nullify_missing_markers, normalize
from stockwright.settings import CellRules
from stockwright.sources.decoding import DecodedFiles, decode_files
from stockwright.sources.deliveries import (
    select_latest_files,
    header_positions,
    unmatched_names,
)


def site_requisitions(
    decoded: DecodedFiles, rules: CellRules, **file_columns: Column
) -> DataFrame:
    """Return typed items from all readable files, with ``folder``, ``row_no`` and ``OWN_COLUMNS``.

    ``OWN_COLUMNS`` holds the site-specific columns: those with a non-empty, non-standard header.
    For duplicate headers, the leftmost column is used.
    """

    def locate_header(header: Column) -> Column:
        position = array_position("headers", header).cast("int")
        return struct(header.alias("header"), position.alias("position"))

    def extract_cell(extra_column: Column) -> Column:
        cell = try_element_at("cells", extra_column["position"])
        value = when(~cell.isin("", *rules.missing_markers), cell)
        return struct(extra_column["header"].alias("header"), value.alias("cell"))

    extra_headers = array_except(
        array_compact("headers"), lit(["", *REQUISITIONS.headers])
    )
    raw_df = decoded.table(
        REQUISITIONS.kind,
        [*REQUISITIONS.names, CATALOG_ITEM_NAME],
        header_positions([*REQUISITIONS.headers, CATALOG_ITEM_NAME]),
        **{OWN_COLUMNS: transform(extra_headers, locate_header), **file_columns},
    )
    raw_df = raw_df.withColumn(OWN_COLUMNS, transform(OWN_COLUMNS, extract_cell)).drop(
        "cells", "file_id"
    )
    raw_df = nullify_missing_markers(raw_df, rules, [CATALOG_ITEM_NAME])
    return normalize(raw_df, REQUISITIONS, rules, need_material=True)


def combine_site_requisitions(
    deliveries: DataFrame, rules: CellRules
) -> tuple[DataFrame, DataFrame]:
    """Combine all sites' latest requisition files into one extract, in folder and row order.

    The second DataFrame lists each rejected ``file`` with its ``reason``: the file is corrupt or
    is missing a required header.
    """
    decoded = decode_files(select_latest_files(deliveries, [REQUISITIONS.kind]))
    missing = array_except(
        lit([field.header for field in REQUISITIONS.required]), "headers"
    )
    reason = coalesce(
        concat(lit("Damaged: "), "damage"),
        when(size(missing) > 0, concat(lit("Lacks: "), array_join(missing, ", "))),
    )
    files = decoded.files.withColumn("reason", reason)
    valid_files = number_rows(
        files.filter(col("reason").isNull()), ["folder"], "file_no"
    )
    absent = array_join(
        unmatched_names(REQUISITIONS.names, header_positions(REQUISITIONS.headers)), ","
    )
    file_columns = {"file_no": col("file_no"), ABSENT_COLUMNS: absent}
    items = site_requisitions(
        replace(decoded, files=valid_files), rules, **file_columns
    )
    items = items.withColumn("row_seq", shiftleft("file_no", 32) + col("row_no"))
    file_reasons = files.select(
        concat_ws("/", "folder", "file_name").alias("file"), "reason"
    )
    return items.drop("file_no"), file_reasons.dropna()
