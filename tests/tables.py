"""Helpers to write small raw tables from dictionaries and collect results as Python values."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from stockwright.layouts import ERP_EXTRACTS, LIST_ROLES

TEXT_COLUMNS = {
    **{extract.table: extract.names for extract in ERP_EXTRACTS},
    **{kind: list(roles) for kind, roles in LIST_ROLES.items()},
    "supplier_list": ["vendor_number", "vendor_name", "parent_number"],
    "unit_conversion": ["material", "from_uom", "to_uom", "factor"],
    "material_class": ["material", "class_name", "criticality"],
    "commodity_groups": ["commodity_name", "parent_commodity", "buyer_group"],
    "exchange_rates": ["currency", "rate_date", "units_per_usd"],
}
DELIVERIES_SCHEMA = pa.schema(
    {
        "file_id": pa.int64(),
        "folder": pa.string(),
        "file_name": pa.string(),
        "received_at": pa.timestamp("us"),
        "file_bytes": pa.binary(),
    }
)
DEFAULT_LOADED_AT = datetime(2025, 1, 1)


def parse_rows(text: str, **defaults: object) -> list[dict]:
    """Parse a whitespace-delimited table with a header row. A lone ``-`` marks a missing value."""
    header, *lines = [line.split() for line in text.strip().splitlines()]
    records = [
        {name: cell for name, cell in zip(header, line) if cell != "-"}
        for line in lines
    ]
    return [{**defaults, **row} for row in records]


def make_raw_table(name: str, rows: Iterable[Mapping]) -> pa.Table:
    """Build a raw Arrow table. Omitted values are null, and ``row_seq`` defaults to input order."""
    if name == "export_files":
        records = [
            {"file_id": n, "received_at": DEFAULT_LOADED_AT, **row}
            for n, row in enumerate(rows, 1)
        ]
        return pa.Table.from_pylist(records, DELIVERIES_SCHEMA)
    fields = {"row_seq": pa.int64(), **dict.fromkeys(TEXT_COLUMNS[name], pa.string())}
    if name in ("requisitions", "reservations", "supplier_item_list"):
        fields["loaded_at"] = pa.timestamp("us")
    records = [
        {"row_seq": n, "loaded_at": DEFAULT_LOADED_AT, **row}
        for n, row in enumerate(rows, 1)
    ]
    return pa.Table.from_pylist(records, pa.schema(fields))


def write_tables(
    folder: Path, without: Sequence[str] = (), **tables: Iterable[Mapping]
) -> str:
    """Write all raw tables as Parquet, excluding any table or ``table.column`` in ``without``."""
    folder.mkdir(exist_ok=True)
    for name in [*TEXT_COLUMNS, "export_files"]:
        if name not in without:
            table = make_raw_table(name, tables.get(name, []))
            columns = [
                column
                for column in table.column_names
                if f"{name}.{column}" not in without
            ]
            pq.write_table(table.select(columns), folder / f"{name}.parquet")
    return str(folder)


def make_df(
    spark: SparkSession, column_names: str, rows: Iterable[Sequence]
) -> DataFrame:
    """Create a DataFrame from space-separated column names and at least one row."""
    return spark.createDataFrame(pa.table(dict(zip(column_names.split(), zip(*rows)))))


def values(df: DataFrame, *columns: str) -> list:
    """Collect rows as sorted tuples, or as scalars if one column is requested. Nulls sort first."""
    rows = [tuple(row) for row in df.select(*columns or "*").collect()]
    rows.sort(key=lambda row: [(value is not None, value) for value in row])
    return [row[0] for row in rows] if len(columns) == 1 else rows


def collect_in_source_order(df: DataFrame, *columns: str) -> list:
    """Collect rows like ``values``, but ordered by ``row_seq``."""
    rows = values(df, "row_seq", *columns)
    return [row[1] if len(columns) == 1 else row[1:] for row in rows]
