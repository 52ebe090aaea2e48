"""Tests for parsing text cells and for summing and formatting quantities."""

from __future__ import annotations

from datetime import date

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from stockwright.functions.cells import (
    parse_date_cell,
    parse_number_cell,
    parse_text_cell,
)
from stockwright.functions.numbers import (
    format_decimal,
    sum_quantities,
    round_up,
    format_integer,
)
from stockwright.functions.text import (
    normalize_code,
    normalize_company_name,
    distinct_words,
)
from stockwright.settings import MISSING_MARKERS
from tests.tables import make_df, values


def assert_parses_to(spark, parse_expr, expected: dict) -> None:
    cells_df = make_df(spark, "cell", [(cell,) for cell in expected])
    assert dict(cells_df.select("cell", parse_expr).collect()) == expected


def test_only_exact_missing_markers_parse_to_null(spark):
    unchanged = {text: text for text in [" ", " NA", "na", "007", "None "]}
    assert_parses_to(
        spark,
        parse_text_cell("cell"),
        {**unchanged, **dict.fromkeys([None, *MISSING_MARKERS])},
    )


def test_missing_markers_are_configurable(spark):
    expected = {"NA": "NA", "it's \\ void": None, "": None}
    assert_parses_to(spark, parse_text_cell("cell", ["it's \\ void"]), expected)


def test_parses_numbers(spark):
    valid = {
        "1,5": 1.5,
        "1,234": 1.234,
        "1e3": 1000,
        "\t-2.\r\n": -2,
        "+,5": 0.5,
        "1E+01": 10,
    }
    invalid = ["1.234,56", "5-", "10d", "1_000", "inf", "NaN", "1e999", "9" * 400]
    invalid += [".", "0x1p3", "٣", " "]
    assert_parses_to(
        spark, parse_number_cell("cell"), {**valid, **dict.fromkeys(invalid)}
    )


def test_parses_numbers_with_decimal_comma_disabled(spark):
    assert_parses_to(
        spark, parse_number_cell("cell", decimal_comma=False), {"3,5": None, "3.5": 3.5}
    )


def test_parses_dates(spark):
    valid = [
        "03/04/2025",
        "3.4.2025",
        "3-04-2025 23:59",
        " 2025-04-03 00:00:00\n",
        "2025-04-03",
    ]
    invalid = [
        "31/02/2025",
        "12/25/2024",
        "03/04/25",
        "45810",
        "3/4.2025",
        "2025-4-3",
        "00.00.0000",
    ]
    invalid += [
        "03/04/2025 24:00",
        "03/04/2025  10:00",
        "2025-04-03T10:00",
        "x\n03/04/2025",
        "",
    ]
    assert_parses_to(
        spark,
        parse_date_cell("cell"),
        {**dict.fromkeys(valid, date(2025, 4, 3)), **dict.fromkeys(invalid)},
    )


def test_extra_date_formats_are_tried_last(spark):
    expected = {
        "12/25/2024": date(2024, 12, 25),
        "03/04/2025": date(2025, 4, 3),
        "soon": None,
    }
    assert_parses_to(spark, parse_date_cell("cell", ["M/d/yyyy"]), expected)


@settings(max_examples=5, deadline=None, database=None)
@given(st.lists(st.dates(date(1000, 1, 1)), min_size=20, max_size=100))
def test_dates_round_trip(spark, dates):
    formats = ["%Y-%m-%d", "%d/%m/%Y", "%-d.%-m.%Y 08:15"]
    assert_parses_to(
        spark,
        parse_date_cell("cell"),
        {day.strftime(fmt): day for day in dates for fmt in formats},
    )


@settings(max_examples=5, deadline=None, database=None)
@given(
    st.lists(
        st.floats(allow_nan=False, allow_infinity=False), min_size=20, max_size=100
    )
)
def test_numbers_round_trip(spark, numbers):
    assert_parses_to(
        spark,
        parse_number_cell("cell"),
        {repr(n).replace(".", ","): n for n in numbers},
    )


def test_format_integer_rounds_half_to_even(spark):
    expected = {2.5: "2", 3.5: "4", -0.25: "-0", 12345678901.0: "12345678901"}
    assert_parses_to(spark, format_integer(col("cell")), expected)


def test_format_decimal_uses_fixed_point_notation(spark):
    expected = {
        10.0: "10.0",
        2.25: "2.25",
        5e-7: "0.000001",
        4e-7: "0.0",
        1e7: "10000000.0",
    }
    assert_parses_to(
        spark,
        format_decimal(col("cell")),
        {**expected, 1e40: f"{10**40}.0", None: None},
    )


def test_formatting_is_consistent_across_scientific_notation_thresholds(spark):
    integers = {
        0.0: "0",
        9999999.4: "9999999",
        9999999.5: "10000000",
        -9999999.5: "-10000000",
    }
    assert_parses_to(spark, format_integer(col("cell")), integers)
    small = {-0.0: "0.0", 0.001: "0.001", 0.000999: "0.000999", 0.1 + 0.2: "0.3"}
    large = {
        -1.234567: "-1.234567",
        1.2345675: "1.234568",
        9999999.9999999: "10000000.0",
    }
    assert_parses_to(spark, format_decimal(col("cell")), {**small, **large})


def test_round_up_does_not_overflow(spark):
    assert_parses_to(spark, round_up(col("cell")), {1.5: 2.0, 3.0: 3.0, 1e300: 1e300})


def test_sum_quantities_is_exact_across_magnitudes(spread):
    rows = [("tenths", 0.1)] * 30 + [("huge", 1e305), ("tiny", 1e-12), ("unread", None)]
    grouped = make_df(spread, "key quantity", rows).repartition(4).groupBy("key")
    expected = {"tenths": 3.0, "huge": 1e305, "tiny": 1e-12, "unread": 0.0}
    assert dict(values(grouped.agg(sum_quantities("quantity")))) == expected


def test_text_normalization(spark):
    cell = col("cell")
    assert_parses_to(
        spark, normalize_code(cell), {" 00mt01\t": "MT01", "000": "", "é": "é"}
    )
    companies = {"Açme  S.A.": "açme", "A Ltd Inc": "a ltd", "Lisa": "lisa"}
    assert_parses_to(spark, normalize_company_name(cell), companies)
    assert_parses_to(
        spark,
        distinct_words(cell),
        {"Nut  bolt\nNUT;": ["bolt", "nut", "nut;"], " ": []},
    )
