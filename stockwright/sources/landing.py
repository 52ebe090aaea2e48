"""Land the sites' workbooks and CSV files as Parquet tables, so that they are decoded only once."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_contains,
    array_except,
    array_position,
    coalesce,
    col,
    get,
    lit,
    map_from_arrays,
    posexplode,
    size,
    struct,
    transform,
    try_element_at,
    when,
)

from stockwright.functions.cells import parse_text_cell
from stockwright.layouts import ERP_EXTRACTS, ERP_KINDS, Extract
from stockwright.operators.normalize import nullify_missing_markers, normalize
from stockwright.session import run_concurrently
from stockwright.settings import DEFAULT_CELL_RULES, CellRules
from stockwright.sources.decoding import DecodedFiles, cell_at, decode_files
from stockwright.sources.deliveries import select_latest_files, header_positions
from stockwright.storage.workspace import write_table

DAMAGED_FILES = "damaged_files"


def _decode_latest_files(
    deliveries: DataFrame, kinds: tuple[str, ...], suffix: str, output_dir: str
) -> DecodedFiles:
    """Decode the latest files that end in ``suffix``, and write a table of the corrupt ones."""
    files = select_latest_files(deliveries, kinds).filter(
        col("file_name").endswith(suffix)
    )
    decoded = decode_files(files)
    decoded.damaged().write.parquet(f"{output_dir}/{DAMAGED_FILES}")
    return decoded


def land_workbooks(
    deliveries: DataFrame,
    extract: Extract,
    output_dir: str,
    rules: CellRules = DEFAULT_CELL_RULES,
) -> DataFrame:
    """Write all sites' workbooks of one kind as a single typed table, and return it.

    Each row keeps its ``file_id``, ``folder`` and sheet ``row_no``. Rows without a material are
    dropped, and columns missing from a file are null. ``output_dir`` must not exist yet.
    """
    decoded = _decode_latest_files(deliveries, (extract.kind,), ".xlsx", output_dir)
    raw = decoded.table(extract.kind, extract.names, header_positions(extract.headers))
    typed = normalize(raw, extract, rules, need_material=True)
    return write_table(typed, f"{output_dir}/{extract.kind}")


def _drop_empty_rows(df: DataFrame, rules: CellRules) -> DataFrame:
    """Keep only the rows that have a value under at least one of their file's ``headers``."""
    df = df.withColumn("cells", F.slice("cells", 1, size("headers")))
    values = array_except(array_compact("cells"), lit(["", *rules.missing_markers]))
    return df.filter(size(values) > 0)


def _standard_name(header: Column, position: Column) -> Column:
    """Map ``header`` at ``position`` to its standard column name for the row's ``kind``."""
    name_maps = [
        when(
            col("kind") == extract.kind,
            map_from_arrays(lit(extract.headers), lit(extract.names)),
        )
        for extract in ERP_EXTRACTS
    ]
    is_first_occurrence = array_position("headers", header) == position
    return when(is_first_occurrence, try_element_at(coalesce(*name_maps), header))


def explode_cells(
    decoded: DecodedFiles, rules: CellRules = DEFAULT_CELL_RULES
) -> DataFrame:
    """Explode the ERP files into one row per record and column, with missing values as null."""
    records = _drop_empty_rows(decoded.rows(*ERP_KINDS, headers=col("headers")), rules)
    column_no = col("index") + 1
    return (
        records.select("*", posexplode("headers").alias("index", "header"))
        .withColumn("cell", get("cells", "index"))
        .select(
            "file_id",
            "kind",
            "row_no",
            column_no.alias("column_no"),
            "header",
            _standard_name(col("header"), column_no).alias("column_name"),
            parse_text_cell("cell", rules.missing_markers).alias("cell"),
        )
    )


def text_table(
    decoded: DecodedFiles, extract: Extract, rules: CellRules = DEFAULT_CELL_RULES
) -> DataFrame:
    """Return the records of one kind as string columns with standard names.

    Columns that are not in the layout go to ``other_columns`` as (header, cell) pairs.
    """
    missing_markers = lit(["", *rules.missing_markers])

    def pack_unknown_column(header: Column, index: Column) -> Column:
        cell = get("cells", index)
        value = when(~array_contains(missing_markers, cell), cell)
        is_unknown = array_position("positions", index + 1) == 0
        return when(is_unknown, struct(header.alias("header"), value.alias("cell")))

    positions = header_positions(extract.headers)
    rows = decoded.rows(extract.kind, headers=col("headers"), positions=positions)
    records = _drop_empty_rows(rows, rules).select(
        "file_id",
        "folder",
        "row_no",
        *[cell_at(index).alias(name) for index, name in enumerate(extract.names)],
        array_compact(transform("headers", pack_unknown_column)).alias("other_columns"),
    )
    return nullify_missing_markers(records, rules, extract.names)


def land_csv_files(
    deliveries: DataFrame, output_dir: str, rules: CellRules = DEFAULT_CELL_RULES
) -> DataFrame:
    """Write all sites' ERP CSV files as one untyped table per kind, and return the exploded cells.

    ``file_id`` and ``row_no`` preserve the source order. ``output_dir`` must not exist yet.
    """
    decoded = _decode_latest_files(deliveries, ERP_KINDS, ".csv", output_dir)

    def write_extract(extract: Extract) -> None:
        text_table(decoded, extract, rules).write.parquet(
            f"{output_dir}/{extract.kind}"
        )

    run_concurrently(deliveries.sparkSession, write_extract, ERP_EXTRACTS)
    return explode_cells(decoded, rules)
