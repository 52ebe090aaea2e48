"""Parse the raw cells of an export into strings, numbers and dates.

Invalid values become null. Parsing never raises an error or returns NaN, which Spark orders above
every number and which would therefore flip purchase decisions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import expr

from stockwright.functions.text import WHITE_SPACE
from stockwright.settings import MISSING_MARKERS

_YEAR = r"((?!0000)\d{4})"
_ISO_DATE = rf"{_YEAR}-(\d\d)-(\d\d)"
_DAY_FIRST_DATE = rf"(\d\d?)([/.-])(\d\d?)\5{_YEAR}"
_TIME = r" (?:[01]\d|2[0-3]):[0-5]\d(?::[0-5]\d)?"

# Normalize both formats to year-month-day in one pass. The last alternative matches any other
# input, so its replacement contains only the two dashes.
_DATE = rf"(?s)\A(?:{WHITE_SPACE}*(?:{_ISO_DATE}|{_DAY_FIRST_DATE})(?:{_TIME})?{WHITE_SPACE}*\z|.*)"
_YEAR_MONTH_DAY = "$1$7-$2$6-$3$4"
_NO_DATE = "--"


def _sql_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _cast_to_string_sql(name: str) -> str:
    return f"CAST(`{name.replace('`', '``')}` AS STRING)"


def _is_missing_sql(name: str, markers: Sequence[str]) -> str:
    return f"{_cast_to_string_sql(name)} IN ({', '.join(map(_sql_literal, dict.fromkeys(['', *markers])))})"


def is_present(name: str, markers: Sequence[str] = MISSING_MARKERS) -> Column:
    """Check whether column ``name`` has a value, in a form that supports predicate pushdown."""
    return ~expr(_is_missing_sql(name, markers))


def parse_text_cell(name: str, markers: Sequence[str] = MISSING_MARKERS) -> Column:
    """Return the text of column ``name`` unchanged, or null if empty or a missing-value marker."""
    return expr(
        f"if({_is_missing_sql(name, markers)}, NULL, {_cast_to_string_sql(name)})"
    )


def parse_number_cell(name: str, decimal_comma: bool = True) -> Column:
    """Parse column ``name`` as a finite double, with optional sign, decimal separator and exponent.

    With ``decimal_comma``, ``1,234`` parses as 1.234. Thousands separators, trailing signs, ``10d``
    and ``inf`` yield null, although a plain cast would accept some of them.
    """
    cell = _cast_to_string_sql(name)
    separator = "[.,]" if decimal_comma else r"\."
    number_regex = rf"[+-]?(?:\d+(?:{separator}\d*)?|{separator}\d+)(?:[eE][+-]?\d+)?"
    pattern = _sql_literal(rf"\A{WHITE_SPACE}*{number_regex}{WHITE_SPACE}*\z")
    value = f"try_cast(replace({cell}, ',', '.') AS DOUBLE)"
    is_finite = f"abs({value}) < double('Infinity')"
    return expr(f"if({cell} RLIKE {pattern} AND {is_finite}, {value}, NULL)")


def parse_date_cell(name: str, extra_formats: Sequence[str] = ()) -> Column:
    """Parse column ``name`` as an ISO or day-first date, dropping any time component.

    ``03/04/2025`` parses as 3 April. Two-digit years and invalid calendar dates yield null.
    """
    cell = _cast_to_string_sql(name)
    normalized = f"regexp_replace({cell}, {_sql_literal(_DATE)}, '{_YEAR_MONTH_DAY}')"
    parse_exprs = [f"try_cast(nullif({normalized}, '{_NO_DATE}') AS DATE)"]
    parse_exprs += [
        f"try_to_date({cell}, {_sql_literal(pattern)})" for pattern in extra_formats
    ]
    return expr(f"coalesce({', '.join(parse_exprs)})")
