"""Read an extract from a file or directory in Parquet, CSV or Excel format.

Every scan returns columns named after the source headers, plus ``row_seq``, a sequence number that
increases in source order. Planning uses it to select the first or last row for a material.

Files in a directory may have different layouts: each is read using its own header row. If a file
is missing a column, its rows have null in that column and list it in ``ABSENT_COLUMNS``.
"""

from __future__ import annotations

import csv
from collections import defaultdict
from collections.abc import Callable, Mapping, Sequence
from dataclasses import replace
from functools import partial, reduce
from itertools import chain

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_and,
    broadcast,
    col,
    count,
    isnotnull,
    isnull,
    lit,
    min_by,
    monotonically_increasing_id,
    sha2,
    shiftleft,
    struct,
    to_json,
)

from stockwright.algorithms.lookups import lookup_join
from stockwright.algorithms.ordering import (
    number_rows,
    number_presorted_rows,
    with_run_offsets,
)
from stockwright.errors import InputError
from stockwright.functions.optional import ABSENT_COLUMNS
from stockwright.sources.decoding import DecodedFiles, cell_at, decode_files
from stockwright.sources.deliveries import scan_deliveries
from stockwright.storage.files import literal_path, plain_path
from stockwright.storage.workspace import staged

Headers = tuple[str | None, ...]
# Maps a file's headers to column names, or raises ``InputError`` if they are invalid.
Naming = Callable[[list[str]], list[str]]

# Semicolon-delimited, with quotes escaped by doubling and surrounding whitespace preserved.
CSV_DIALECT = {
    "sep": ";",
    "quote": '"',
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "encoding": "UTF-8",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

_WORKBOOK = "workbook"
_LAYOUTS = pa.schema(
    {
        "layout": pa.string(),
        "positions": pa.list_(pa.int32()),
        ABSENT_COLUMNS: pa.string(),
    }
)
_MAX_HEADER_LINES = 1000
_FIELD_PATTERN = r'(?:"(?:[^"\r]++|"")*+"|[^";\r][^;\r]*+)?+'
_COMPLETE_RECORD_PATTERN = rf"\A{_FIELD_PATTERN}(?:;{_FIELD_PATTERN})*+\r?\z"


def _column_names(headers: Sequence[str | None]) -> list[str]:
    """Make names unique by suffixing empty, reserved or duplicate headers with their position."""
    names: list[str] = []
    used_names = {"", "row_seq", ABSENT_COLUMNS}
    for position, header in enumerate(headers, start=1):
        name = header or ""
        while name.lower() in used_names:
            name = f"{name}_{position}"
        used_names.add(name.lower())
        names.append(name)
    return names


def _map_cells_to_columns(
    df: DataFrame,
    layouts: Mapping[str, Headers],
    header_mapper: Naming,
    describe_files: Callable[[str], str] = str,
) -> DataFrame:
    """Expand each row's ``cells`` array into columns using the headers of its ``layout``.

    ``layouts`` holds the header rows in source order. ``describe_files`` lists a layout's files
    for error messages.
    """
    names, errors = {}, []
    for layout, headers in layouts.items():
        try:
            names[layout] = header_mapper(_column_names(headers))
        except InputError as error:
            errors.append(f"{describe_files(layout)}: {error}")
    if errors:
        raise InputError("; ".join(errors))
    columns = list(dict.fromkeys(chain.from_iterable(names.values())))
    pos_maps = [
        {name: pos for pos, name in enumerate(cols, 1)} for cols in names.values()
    ]
    positions = [list(map(pos_map.get, columns)) for pos_map in pos_maps]
    absent = [
        ",".join(c for c in columns if c not in pos_map and "," not in c)
        for pos_map in pos_maps
    ]
    layout_table = pa.table([list(names), positions, absent], schema=_LAYOUTS)
    cells = [
        cell_at(index).alias(name) for index, name in enumerate(_column_names(columns))
    ]
    joined = lookup_join(
        df, df.sparkSession.createDataFrame(layout_table), "layout", "inner"
    )
    return joined.select(*cells, "row_seq", *[ABSENT_COLUMNS] if any(absent) else [])


def scan_parquet(spark: SparkSession, path: str) -> DataFrame:
    """Read an ingested Parquet table, deriving ``row_seq`` from file order if it is missing."""
    df = spark.read.parquet(path)
    if "row_seq" in df.columns:
        return df
    indexed = df.selectExpr(
        "*", "_metadata.file_path AS _run", "_metadata.row_index AS row_seq"
    )
    offsets = with_run_offsets(indexed.groupBy("_run").agg(count("*").alias("_size")))
    joined = indexed.join(broadcast(offsets), "_run")
    return joined.withColumn("row_seq", col("_start") + col("row_seq")).drop(
        *offsets.columns
    )


def _inspect_csv_files(
    spark: SparkSession, path: str, line_breaks_in_cells: bool
) -> dict[str, tuple[Headers, str | None]]:
    """Return each file's headers and line separator (``None`` if every line is a full record)."""
    lines = spark.read.text(path, lineSep="\n")
    position = struct("_metadata.file_block_start", monotonically_increasing_id())
    is_complete = (
        col("value").rlike(_COMPLETE_RECORD_PATTERN)
        if line_breaks_in_cells
        else lit(True)
    )
    file_summaries = (
        lines.select(
            "_metadata.file_path",
            "value",
            position.alias("place"),
            is_complete.alias("whole"),
        )
        .groupBy("file_path")
        .agg(min_by(struct("value", "whole"), "place"), bool_and("whole"))
    )
    files = {}
    for file, (first_line, header_is_complete), splittable in sorted(
        file_summaries.collect()
    ):
        head = [first_line]
        if not header_is_complete:
            file_lines = spark.read.text(literal_path(file), lineSep="\n")
            head = [line for (line,) in file_lines.take(_MAX_HEADER_LINES)]
        reader = csv.reader(
            [f"{line}\n" for line in head], delimiter=CSV_DIALECT["sep"]
        )
        try:
            headers = tuple(next(reader))
        except csv.Error as error:
            raise InputError(f"unreadable header row in {file}: {error}") from error
        # If Spark auto-detected the line separator, it would convert CRLF inside a cell to LF.
        line_sep = "\r\n" if head[reader.line_num - 1].endswith("\r") else "\n"
        if headers:
            files[file] = headers, None if splittable else line_sep
    empty_files = sorted(
        set(map(plain_path, lines.inputFiles())) - set(map(plain_path, files))
    )
    if empty_files or not files:
        raise InputError(f"no header row in {', '.join(empty_files) or path}")
    return files


def _csv_records(
    spark: SparkSession, files: list[str], n_columns: int, line_sep: str | None
) -> DataFrame:
    """Read CSV files that have ``n_columns`` headers, flagging records with extra fields."""
    fields = [f"c{position}" for position in range(n_columns)]
    schema = ", ".join(f"{name} string" for name in [*fields, "misfit"])
    reader = spark.read.options(
        **CSV_DIALECT, header=True, multiLine=line_sep is not None
    )
    paths = [literal_path(file) for file in files]
    return reader.csv(
        paths, schema, lineSep=line_sep, columnNameOfCorruptRecord="misfit"
    ).select(
        col("_metadata.file_path").alias("file"),
        "_metadata.file_block_start",
        array(*fields).alias("cells"),
        # Short records are just null-padded. Extra fields mean shifted columns or merged records.
        (isnotnull("misfit") & isnotnull(fields[-1])).alias("too_long"),
    )


def scan_csv(
    spark: SparkSession,
    path: str,
    line_breaks_in_cells: bool = True,
    header_mapper: Naming = list,
) -> DataFrame:
    """Read CSV files as strings in file name order, parsing them once into a staging table.

    A parallel pass detects files with multiline cells. Each of these is read by a single task, and
    all its records must use the header row's line separator. Other files are split across tasks and
    may mix LF and CRLF. Pass ``line_breaks_in_cells=False`` only if no file has multiline cells.

    Raises:
        InputError: A header row is missing or rejected by ``header_mapper``, or a record has more
            fields than its header.
    """
    files = _inspect_csv_files(spark, path, line_breaks_in_cells)
    groups = defaultdict(list)
    for file, (headers, line_sep) in files.items():
        groups[len(headers), line_sep].append(file)
    records = reduce(
        DataFrame.union, [_csv_records(spark, groups[key], *key) for key in groups]
    )
    split = struct("file", "file_block_start")
    records = number_presorted_rows(
        records, split, "row_seq", pin=partial(staged, purpose="csv")
    )
    if malformed := records.filter("too_long").select("file", "cells").first():
        preview = ";".join(cell or "" for cell in malformed.cells[:3])
        raise InputError(
            f"record {preview!r} of {malformed.file} has more fields than the header"
        )
    layouts = {file: headers for file, (headers, _) in files.items()}
    return _map_cells_to_columns(
        records.withColumnRenamed("file", "layout"), layouts, header_mapper
    )


def workbook_extract(
    decoded: DecodedFiles, kind: str, header_mapper: Naming = list
) -> DataFrame:
    """Combine the readable files of one ``kind`` into a single string table, in file ID order.

    Only the distinct header rows are collected to the driver, because they determine the schema.
    """
    layout_hash = sha2(to_json("headers"), 256)
    files = number_rows(
        decoded.sound(kind).withColumn("layout", layout_hash), ["file_id"], "file_no"
    )
    distinct_layouts = files.groupBy("layout", "headers").agg(
        F.min("file_no").alias("first")
    )
    layouts = dict(distinct_layouts.orderBy("first").drop("first").collect())

    def describe_files(layout: str) -> str:
        layout_files = files.filter(col("layout") == layout).select(
            "folder", "file_name"
        )
        return ", ".join(sorted(map("/".join, layout_files.collect())))

    file_columns = {name: col(name) for name in ("layout", "file_no")}
    df = replace(decoded, files=files).rows(kind, **file_columns)
    df = df.withColumn("row_seq", shiftleft("file_no", 32) + col("row_no"))
    return _map_cells_to_columns(df, layouts, header_mapper, describe_files)


def scan_workbooks(
    spark: SparkSession, path: str, header_mapper: Naming = list
) -> DataFrame:
    """Read the first sheet of each ``.xlsx`` file as strings, in file name order.

    Raises:
        InputError: No workbook is found, ``header_mapper`` rejects a workbook's headers, or a
            workbook is corrupt, which would leave the extract incomplete.
    """
    files = scan_deliveries(spark, path, "*.xlsx").withColumn("kind", lit(_WORKBOOK))
    decoded = decode_files(files)
    first = decoded.files.orderBy(isnull("damage"), "file_id").first()
    if first is None:
        raise InputError(f"no workbook in {path}")
    if first.damage:
        raise InputError(
            f"damaged workbook {first.file_name} in {path}: {first.damage}"
        )
    return workbook_extract(decoded, _WORKBOOK, header_mapper)
