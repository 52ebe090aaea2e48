"""Tests for parsing cells from workbook and CSV bytes. The corrupt files are synthetic test data."""

from __future__ import annotations

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from stockwright.sources.file_formats import CORRUPT_FILE_ERRORS, read_file_rows
from tests.export_files import csv_file, build_raw_workbook, workbook

SHARED_STRINGS_XML = "<si><t> a </t></si><si><r><t>two </t></r><r><t>runs</t></r><rPh><t>hint</t></rPh></si>"


@pytest.mark.parametrize(
    ("cell", "text"),
    [
        ('<c t="s"><v>0</v></c>', " a "),
        ('<c t="s" s="1"><v>1</v></c>', "two runs"),
        (
            '<c t="inlineStr"><is><r><t>a_x000D_</t></r><r><t>&amp;</t></r></is></c>',
            "a\r&",
        ),
        ('<c t="str"><f>A1</f><v>computed</v></c>', "computed"),
        ("<c><v>10</v></c>", "10"),
        ('<c s="1"><v>45810</v></c>', "2025-06-02"),
        ('<c s="2"><v>45810.99</v></c>', "2025-06-02"),
        ('<c s="1"><v>1</v></c>', "1900-01-01"),
        ('<c s="1"><v>1e20</v></c>', "1e20"),
        ('<c s="3"><v>45810</v></c>', "45810"),
        ('<c s="1"/>', None),
    ],
)
def test_parses_workbook_cells(cell, text):
    assert list(
        read_file_rows(
            "a.xlsx", build_raw_workbook(f"<row>{cell}</row>", SHARED_STRINGS_XML)
        )
    ) == [(1, [text])]


def test_parses_dates_in_1904_date_system():
    content = build_raw_workbook(
        '<row><c s="1"><v>1</v></c></row>', properties='date1904="1"'
    )
    assert list(read_file_rows("a.xlsx", content)) == [(1, ["1904-01-02"])]


def test_sparse_workbook_preserves_row_and_column_positions():
    content = build_raw_workbook(
        '<row r="5"><c r="B5"><v>1</v></c><c r="AB5"><v>2</v></c></row>'
    )
    assert list(read_file_rows("a.xlsx", content)) == [
        (5, [None, "1", *[None] * 25, "2"])
    ]


def test_csv_row_numbers_count_records_not_lines():
    content = b'a;b\r\n"x\ny";"q"";"\n\n' + b"z" * 200_000
    expected = [(1, ["a", "b"]), (2, ["x\ny", 'q";']), (3, []), (4, ["z" * 200_000])]
    assert list(read_file_rows("a.csv", content)) == expected


@settings(database=None)
@given(
    st.lists(st.lists(st.text(' ;"\r\n\\<&aé😀', min_size=1), min_size=1), min_size=1)
)
def test_text_round_trips_through_csv_and_xlsx(rows):
    assert [cells for _, cells in read_file_rows("a.csv", csv_file(*rows))] == rows
    assert [cells for _, cells in read_file_rows("a.xlsx", workbook(*rows))] == rows


CORRUPT_FILES = {
    "empty.csv": b"",
    "latin.csv": b"a\n" * 10_000 + "Aço".encode("latin-1"),
    "text.xlsx": b"a;b",
    "cut.xlsx": workbook(["a"])[:-40],
    "no sheet.xlsx": build_raw_workbook("", lacking="xl/worksheets/sheet2.xml"),
    "open tag.xlsx": build_raw_workbook("<row>"),
    "no such string.xlsx": build_raw_workbook('<row><c t="s"><v>7</v></c></row>'),
}


@pytest.mark.parametrize("name", CORRUPT_FILES)
def test_corrupt_file_raises_error(name):
    with pytest.raises(CORRUPT_FILE_ERRORS):
        list(read_file_rows(name, CORRUPT_FILES[name]))
