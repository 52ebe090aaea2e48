"""Helpers for optional extract columns.

A missing column differs from a null value: it disables a rule or triggers a default, whereas a null
stays null. Missing columns are normally detected from the schema. When multiple files are planned
in one DataFrame, ``ABSENT_COLUMNS`` holds a comma-separated list of the columns missing from each
row's source files.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, find_in_set, lit, when

ABSENT_COLUMNS = "absent_columns"

# Site-specific requisition columns are stored as header/value pairs to avoid name collisions with
# plan columns. The load file uses one of them.
OWN_COLUMNS = "own_columns"
CATALOG_ITEM_NAME = "catalog_item_name"


def existing_columns(df: DataFrame, names: Iterable[str]) -> list[str]:
    """Return the ``names`` that are columns of ``df``, in the given order."""
    columns = set(df.columns)
    return [name for name in names if name in columns]


def select_existing(df: DataFrame, *names: str) -> DataFrame:
    """Select ``names`` in the given order, skipping any that are missing from ``df``."""
    return df.select(existing_columns(df, names))


def with_null_columns(df: DataFrame, names: Iterable[str]) -> DataFrame:
    """Add any missing ``names`` as null string columns, for reports with a fixed schema."""
    missing = {
        name: lit(None).cast("string") for name in names if name not in df.columns
    }
    return df.withColumns(missing) if missing else df


def has_column(df: DataFrame, name: str) -> Column:
    """Check whether each row's source has column ``name``."""
    if name in df.columns and ABSENT_COLUMNS in df.columns:
        return find_in_set(lit(name), ABSENT_COLUMNS) == 0
    return lit(name in df.columns)


def column_or(
    df: DataFrame, name: str, fallback: Column | str | float | None = None
) -> Column:
    """Return column ``name``, preserving nulls, or ``fallback`` if the source lacks the column."""
    if name not in df.columns:
        return lit(fallback)
    if ABSENT_COLUMNS not in df.columns or fallback is None:
        return col(name)
    return when(has_column(df, name), col(name)).otherwise(fallback)
