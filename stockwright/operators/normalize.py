"""Convert raw string extracts to typed DataFrames with standard column names."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

from stockwright.errors import InputError, MissingColumnsError
from stockwright.functions.cells import (
    parse_date_cell,
    is_present,
    parse_number_cell,
    parse_text_cell,
)
from stockwright.functions.numbers import zero_if_null
from stockwright.layouts import LIST_ROLES, CellType, Extract, Field
from stockwright.settings import DEFAULT_CELL_RULES, CellRules


def _rename_headers(headers: Sequence[str], renames: dict[int, str]) -> list[str]:
    """Rename headers by position. Other headers get a position suffix if their names collide."""
    used_names = {name.lower() for name in renames.values()}
    result = []
    for position, header in enumerate(headers):
        name = renames.get(position, header)
        while position not in renames and name.lower() in used_names:
            name = f"{name}_{position + 1}"
        used_names.add(name.lower())
        result.append(name)
    return result


def _rename_columns(raw_df: DataFrame, col_names: list[str]) -> DataFrame:
    return raw_df if col_names == raw_df.columns else raw_df.toDF(*col_names)


def standard_names(headers: Sequence[str], extract: Extract) -> list[str]:
    """Map ERP headers to standard column names, passing unknown headers through.

    Matching is exact, and the first occurrence of a duplicate header is used. A column that
    already has its standard name is also accepted.
    """
    renames = {}
    for field in extract.fields:
        source_name = field.header if field.header in headers else field.name
        if source_name in headers:
            renames[headers.index(source_name)] = field.name
    return _rename_headers(headers, renames)


def map_headers(raw_df: DataFrame, extract: Extract) -> DataFrame:
    """Rename the columns of an extract using ``standard_names``."""
    return _rename_columns(raw_df, standard_names(raw_df.columns, extract))


def _role_positions(headers: Sequence[str], kind: str) -> dict[str, int]:
    positions = {}
    for role, keywords in LIST_ROLES[kind].items():
        for position, header in enumerate(headers):
            if header == role or all(keyword in header.lower() for keyword in keywords):
                positions.setdefault(role, position)
    return positions


def role_names(headers: Sequence[str], kind: str) -> list[str]:
    """Map purchasing list headers to role names by keyword matching.

    Each role matches the first header that contains all its keywords or equals the role name.
    If several roles match the same header, the last role takes precedence.

    Raises:
        InputError: The material header was mapped to another role, leaving no join key.
    """
    positions = _role_positions(headers, kind)
    renames = {position: role for role, position in positions.items()}
    if "material" in positions and "material" not in renames.values():
        material_position = positions["material"]
        raise InputError(
            f"the material header {headers[material_position]!r} of the {kind} also reads as {renames[material_position]}"
        )
    return _rename_headers(headers, renames)


def resolve_headers(raw_df: DataFrame, kind: str) -> DataFrame:
    """Rename the columns of a purchasing list using ``role_names``."""
    return _rename_columns(raw_df, role_names(raw_df.columns, kind))


def parse_cell(field: Field, rules: CellRules = DEFAULT_CELL_RULES) -> Column:
    """Parse ``field`` as text, a date or a number. Unparseable values become null."""
    if field.cell is CellType.TEXT:
        return parse_text_cell(field.name, rules.missing_markers)
    if field.cell is CellType.DATE:
        return parse_date_cell(field.name, rules.extra_date_formats)
    decimal_comma = (
        field.cell is not CellType.STOCK_OR_ZERO or rules.stock_decimal_comma
    )
    return parse_number_cell(field.name, decimal_comma)


def _parse_field(field: Field, rules: CellRules) -> Column:
    if field.cell is CellType.NUMBER_KEPT_AS_TEXT:
        return parse_text_cell(field.name, rules.missing_markers)
    if field.cell in (CellType.NUMBER_OR_ZERO, CellType.STOCK_OR_ZERO):
        return zero_if_null(parse_cell(field, rules))
    return parse_cell(field, rules)


def normalize(
    raw_df: DataFrame,
    extract: Extract,
    rules: CellRules = DEFAULT_CELL_RULES,
    need_material: bool = False,
) -> DataFrame:
    """Rename and parse an extract's columns. If ``need_material`` is set, drop rows with no material.

    Missing optional columns are not added, except for stock columns, which default to 0.

    Raises:
        MissingColumnsError: Required columns are missing. The error lists all of them.
    """
    renamed_df = map_headers(raw_df, extract)
    missing_cols = [
        field.name for field in extract.required if field.name not in renamed_df.columns
    ]
    if missing_cols:
        raise MissingColumnsError(extract.kind, missing_cols)
    if need_material:
        renamed_df = renamed_df.filter(is_present("material", rules.missing_markers))
    parsed_cols = {}
    for field in extract.fields:
        if field.name in renamed_df.columns:
            parsed_cols[field.name] = _parse_field(field, rules)
        elif field.cell is CellType.STOCK_OR_ZERO:
            parsed_cols[field.name] = lit(0.0)
    return renamed_df.withColumns(parsed_cols)


def nullify_missing_markers(
    raw_df: DataFrame,
    rules: CellRules = DEFAULT_CELL_RULES,
    columns: Iterable[str] | None = None,
) -> DataFrame:
    """Replace missing-value markers with null in ``columns`` (default: all string columns)."""
    columns = columns or [
        name for name, data_type in raw_df.dtypes if data_type == "string"
    ]
    return raw_df.withColumns(
        {name: parse_text_cell(name, rules.missing_markers) for name in columns}
    )


def filter_has_material(df: DataFrame) -> DataFrame:
    """Return rows with a non-null material. Whitespace-only codes are kept."""
    return df.filter(col("material").isNotNull())
