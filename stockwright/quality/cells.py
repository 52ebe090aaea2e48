"""Profile the numeric and date cells that parsing coerces to null or zero."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    get,
    lit,
    posexplode,
    struct,
    when,
)

from stockwright.functions.cells import parse_text_cell
from stockwright.layouts import CellType, Extract
from stockwright.operators.normalize import parse_cell
from stockwright.settings import DEFAULT_CELL_RULES, CellRules

# Sentinel for a missing cell. It is unambiguous because an invalid cell is never empty.
_MISSING = ""


def _unreadable_cells(raw: DataFrame, extract: Extract, rules: CellRules) -> DataFrame:
    """Return a row with ``text`` per unparseable cell, plus a row with ``n_rows`` per column."""
    fields = [field for field in extract.fields if field.cell is not CellType.TEXT]
    names = lit([field.name for field in fields])
    unparsed_values = [
        when(
            parse_cell(field, rules).isNull(),
            coalesce(parse_text_cell(field.name, rules.missing_markers), lit(_MISSING)),
        )
        for field in fields
    ]
    cells = (
        raw.select(posexplode(array(*unparsed_values)).alias("index", "text"))
        .filter(col("text").isNotNull())
        .select(get(names, "index").alias("column_name"), "text")
    )
    row_counts = raw.agg(count("*").alias("n_rows")).withColumn(
        "column_name", explode(names)
    )
    combined = cells.unionByName(row_counts, allowMissingColumns=True)
    return combined.withColumn("table_name", lit(extract.table))


def profile_cells(
    raw: Mapping[Extract, DataFrame], rules: CellRules = DEFAULT_CELL_RULES
) -> DataFrame:
    """Count total, missing and invalid cells per numeric or date column.

    The result also includes each column's most frequent invalid value.
    """
    unparseable = [
        _unreadable_cells(table, extract, rules) for extract, table in raw.items()
    ]
    cell_count = col("cells")
    is_invalid = col("text") != _MISSING
    return (
        reduce(DataFrame.unionByName, unparseable)
        .groupBy("table_name", "column_name", "text")
        .agg(count("text").alias("cells"), F.max("n_rows").alias("n_rows"))
        .groupBy("table_name", "column_name")
        .agg(
            F.max("n_rows").alias("n_rows"),
            F.sum(when(is_invalid, 0).otherwise(cell_count)).alias("n_missing"),
            F.sum(when(is_invalid, cell_count).otherwise(0)).alias("n_bad"),
            F.min(when(is_invalid, struct(-cell_count, "text")))["text"].alias(
                "commonest_bad"
            ),
        )
    )
