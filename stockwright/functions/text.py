"""Normalize codes, names and descriptions for matching."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_remove,
    btrim,
    lit,
    lower,
    regexp_replace,
    replace,
    sort_array,
    split,
    translate,
)

WHITE_SPACE = r"[ \t\r\n]"

# Legal suffixes that are often omitted or entered inconsistently in supplier names.
LEGAL_FORMS = ("ltda", "ltd", "inc", "sa", "gmbh")


def strip(text: Column) -> Column:
    """Trim leading and trailing spaces, tabs and line breaks from ``text``."""
    return btrim(text, lit(" \t\r\n"))


def is_blank(text: Column) -> Column:
    """Check whether ``text`` is null or empty. The result is never null."""
    return text.isNull() | (text == "")


def _tokenize(text: Column) -> Column:
    return array_remove(split(lower(text), f"{WHITE_SPACE}+"), "")


def distinct_words(description: Column) -> Column:
    """Return a description's distinct lowercase words, sorted so that equal sets compare equal."""
    return sort_array(array_distinct(_tokenize(description)))


def normalize_code(code: Column) -> Column:
    """Trim a material code, uppercase its ASCII letters and remove leading zeros."""
    letters = "abcdefghijklmnopqrstuvwxyz"
    return regexp_replace(translate(strip(code), letters, letters.upper()), r"\A0+", "")


def normalize_company_name(name: Column) -> Column:
    """Lowercase a supplier name and remove periods, extra whitespace and a final legal suffix."""
    normalized = array_join(_tokenize(replace(name, lit("."))), " ")
    return regexp_replace(normalized, rf"(?:\A| )(?:{'|'.join(LEGAL_FORMS)})\z", "")
