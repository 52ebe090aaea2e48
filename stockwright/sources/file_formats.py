"""Parse the bytes of one Excel workbook or CSV file into rows of string cells.

Spark has no reader for workbooks or for files stored in a column, so this runs on the executors.
It only extracts cells. Headers, missing-value markers and types are handled by Spark expressions.
"""

from __future__ import annotations

import csv
import io
import posixpath
import re
import zipfile
import zlib
from collections.abc import Iterator
from datetime import date, timedelta
from functools import cache, reduce
from xml.etree import ElementTree

Row = tuple[int, list[str | None]]

# Exceptions that the standard library raises for a truncated, mislabelled or corrupt file.
CORRUPT_FILE_ERRORS = (
    csv.Error,
    ElementTree.ParseError,
    EOFError,
    LookupError,
    OSError,
    RuntimeError,
    ValueError,
    zipfile.BadZipFile,
    zlib.error,
)

# IDs of the built-in Office Open XML number formats that display a date.
_BUILT_IN_DATE_FORMATS = {
    *range(14, 18),
    22,
    *range(27, 32),
    *range(34, 37),
    *range(50, 59),
}
_FORMAT_LITERALS = re.compile(r'"[^"]*"|\[[^\]]*\]|[\\_*].')
_ESCAPED_CHARACTER = re.compile(r"_x(00[0-9A-Fa-f]{2})_")


def read_file_rows(name: str, content: bytes) -> Iterator[Row]:
    """Iterate over a file's rows, numbered from 1. Corrupt files raise ``CORRUPT_FILE_ERRORS``."""
    if not content:
        raise EOFError("the file is empty")
    return (
        _read_sheet_rows(content) if name.endswith(".xlsx") else _read_csv_rows(content)
    )


def _read_csv_rows(content: bytes) -> Iterator[Row]:
    csv.field_size_limit(max(len(content), csv.field_size_limit()))
    lines = io.TextIOWrapper(io.BytesIO(content), encoding="utf-8-sig", newline="")
    return enumerate(csv.reader(lines, delimiter=";"), start=1)


def _read_relationships(archive: zipfile.ZipFile, part: str) -> dict[str, str]:
    """Return the relationship targets of ``part``, keyed by both relationship ID and type."""
    folder, name = posixpath.split(part)
    targets = {}
    for rel in ElementTree.fromstring(
        archive.read(posixpath.join(folder, "_rels", f"{name}.rels"))
    ):
        target = posixpath.normpath(
            posixpath.join(folder, rel.attrib["Target"])
        ).lstrip("/")
        targets[rel.attrib["Id"]] = targets[posixpath.basename(rel.attrib["Type"])] = (
            target
        )
    return targets


def _iter_elements(
    archive: zipfile.ZipFile, part: str, tag: str
) -> Iterator[ElementTree.Element]:
    """Stream the ``tag`` elements of a part, freeing each one after use."""
    with archive.open(part) as stream:
        for _, element in ElementTree.iterparse(stream):
            if element.tag == tag:
                yield element
                element.clear()


def _rich_text(element: ElementTree.Element, namespace: str) -> str:
    """Concatenate the text runs of a shared or inline string, excluding phonetic hints."""
    runs = [element, *element.findall(f"{namespace}r")]
    text = "".join([run.findtext(f"{namespace}t", "") for run in runs])
    return _ESCAPED_CHARACTER.sub(lambda match: chr(int(match[1], 16)), text)


def _date_styles(styles: ElementTree.Element) -> set[str]:
    """Return the indexes of the cell styles that use a date format."""
    is_date_format = {str(format_id): True for format_id in _BUILT_IN_DATE_FORMATS}
    for custom_format in styles.iterfind("{*}numFmts/{*}numFmt"):
        code = _FORMAT_LITERALS.sub("", custom_format.attrib["formatCode"]).lower()
        is_date_format[custom_format.attrib["numFmtId"]] = (
            "d" in code or "y" in code or "mmm" in code
        )
    cell_styles = enumerate(styles.iterfind("{*}cellXfs/{*}xf"))
    return {
        str(index)
        for index, style in cell_styles
        if is_date_format.get(style.get("numFmtId"))
    }


def _serial_to_iso_date(serial: str, uses_1904_epoch: bool) -> str:
    """Convert an Excel date serial to an ISO date, or return it unchanged if it is out of range."""
    try:
        days = int(float(serial))
        if uses_1904_epoch:
            return (date(1904, 1, 1) + timedelta(days)).isoformat()
        # Excel's 1900 date system incorrectly treats 1900 as a leap year.
        return (date(1899, 12, 30 if days >= 60 else 31) + timedelta(days)).isoformat()
    except (OverflowError, ValueError):
        return serial


def _column_number(letters: str) -> int:
    if not re.fullmatch("[A-Z]{1,3}", letters):
        raise ValueError(f"not a column: {letters!r}")
    return reduce(lambda acc, letter: acc * 26 + ord(letter) - ord("A") + 1, letters, 0)


def _read_sheet_rows(content: bytes) -> Iterator[Row]:
    """Yield the stored rows of the first sheet in tab order."""
    archive = zipfile.ZipFile(io.BytesIO(content))
    if corrupt_member := archive.testzip():
        raise zipfile.BadZipFile(f"bad checksum of {corrupt_member}")
    workbook_part = _read_relationships(archive, "")["officeDocument"]
    parts = _read_relationships(archive, workbook_part)
    workbook = ElementTree.fromstring(archive.read(workbook_part))
    namespace = workbook.tag.removesuffix("workbook")
    first_sheet = workbook.findall("{*}sheets/{*}sheet")[0]
    (sheet_rel_id,) = [
        value for key, value in first_sheet.items() if key.endswith("}id")
    ]
    uses_1904_epoch = any(
        p.get("date1904") in ("1", "true") for p in workbook.iterfind("{*}workbookPr")
    )
    shared_strings, date_styles = [], set()
    if "sharedStrings" in parts:
        string_elements = _iter_elements(
            archive, parts["sharedStrings"], f"{namespace}si"
        )
        shared_strings = [_rich_text(element, namespace) for element in string_elements]
    if "styles" in parts:
        date_styles = _date_styles(
            ElementTree.fromstring(archive.read(parts["styles"]))
        )

    def read_cell_text(cell: ElementTree.Element) -> str | None:
        cell_type = cell.get("t", "n")
        raw_value = cell.findtext(f"{namespace}v")
        if not raw_value:
            inline_string = cell.find(f"{namespace}is")
            return (
                None if inline_string is None else _rich_text(inline_string, namespace)
            )
        if cell_type == "s":
            return shared_strings[int(raw_value)]
        is_date = cell_type == "n" and cell.get("s", "0") in date_styles
        return _serial_to_iso_date(raw_value, uses_1904_epoch) if is_date else raw_value

    row_no, column_number = 0, cache(_column_number)
    for row in _iter_elements(archive, parts[sheet_rel_id], f"{namespace}row"):
        row_no = int(row.get("r", row_no + 1))
        cells: list[str | None] = []
        for cell in row.findall(f"{namespace}c"):
            if address := cell.get("r"):
                cells += [None] * (
                    column_number(address.rstrip("0123456789")) - 1 - len(cells)
                )
            cells.append(read_cell_text(cell))
        yield row_no, cells
