"""Build XLSX and CSV test files that mimic a site's exports."""

from __future__ import annotations

import csv
import io
import zipfile
from collections.abc import Sequence
from itertools import product
from pathlib import Path
from xml.sax.saxutils import escape

from stockwright.layouts import ERP_EXTRACTS

# Synthetic cell values: every length-3 sequence of characters that CSV readers tend to mishandle.
EDGE_CASE_STRINGS = [
    "".join(chars) for chars in product('a ";\\\r\n\0\ufeff\u2028😀', repeat=3)
]

_SPREADSHEET_XMLNS = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
_RELATIONSHIPS_URI = (
    "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
)
_PACKAGE_XMLNS = 'xmlns="http://schemas.openxmlformats.org/package/2006/relationships"'

# Cell styles 1 and 2 are date formats. Style 3 is numeric, but has date format characters in its
# colour code and string literal.
_STYLES_XML = f"""<styleSheet {_SPREADSHEET_XMLNS}><numFmts>
<numFmt numFmtId="164" formatCode="dd/mm/yyyy"/>
<numFmt numFmtId="165" formatCode="[Red]0 &quot;days&quot;"/></numFmts>
<cellXfs><xf numFmtId="0"/><xf numFmtId="14"/><xf numFmtId="164"/><xf numFmtId="165"/></cellXfs>
</styleSheet>"""


def _build_relationships_xml(*targets: tuple[str, str]) -> str:
    relationships = [
        f'<Relationship Id="r{n}" Type="{_RELATIONSHIPS_URI}/{rel_type}" Target="{target}"/>'
        for n, (rel_type, target) in enumerate(targets)
    ]
    return f"<Relationships {_PACKAGE_XMLNS}>{''.join(relationships)}</Relationships>"


def build_raw_workbook(
    rows_xml: str, strings_xml: str = "", properties: str = "", lacking: str = ""
) -> bytes:
    """Build a workbook with its first tab in ``sheet2.xml``, omitting the part ``lacking``."""
    parts = {
        "_rels/.rels": _build_relationships_xml(("officeDocument", "xl/workbook.xml")),
        "xl/workbook.xml": (
            f'<workbook {_SPREADSHEET_XMLNS} xmlns:r="{_RELATIONSHIPS_URI}"><workbookPr {properties}/><sheets>'
            '<sheet name="Data" r:id="r1"/><sheet name="Notes" r:id="r0"/></sheets></workbook>'
        ),
        "xl/_rels/workbook.xml.rels": _build_relationships_xml(
            ("worksheet", "worksheets/sheet1.xml"),
            ("worksheet", "/xl/worksheets/sheet2.xml"),
            ("styles", "styles.xml"),
            ("sharedStrings", "sharedStrings.xml"),
        ),
        "xl/worksheets/sheet1.xml": f"<worksheet {_SPREADSHEET_XMLNS}><sheetData/></worksheet>",
        "xl/worksheets/sheet2.xml": (
            f"<worksheet {_SPREADSHEET_XMLNS}><sheetData>{rows_xml}</sheetData></worksheet>"
        ),
        "xl/styles.xml": _STYLES_XML,
        "xl/sharedStrings.xml": f"<sst {_SPREADSHEET_XMLNS}>{strings_xml}</sst>",
    }
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for name in parts.keys() - {lacking}:
            archive.writestr(name, parts[name])
    return buffer.getvalue()


def build_rows_xml(*rows: Sequence[str | None]) -> str:
    """Serialize rows as worksheet XML with inline string cells."""

    def build_cell_xml(text: str | None) -> str:
        escaped = escape(text or "", {"\r": "&#13;"})
        return f'<c t="inlineStr"><is><t>{escaped}</t></is></c>' if text else "<c/>"

    return "".join(f"<row>{''.join(map(build_cell_xml, row))}</row>" for row in rows)


def workbook(*rows: Sequence[str | None]) -> bytes:
    """Build an XLSX workbook from rows of strings."""
    return build_raw_workbook(build_rows_xml(*rows))


def csv_file(*rows: Sequence[str | None]) -> bytes:
    """Build a semicolon-delimited CSV file with a UTF-8 BOM and CRLF line endings."""
    buffer = io.StringIO()
    csv.writer(buffer, delimiter=";").writerows(rows)
    return buffer.getvalue().encode("utf-8-sig")


def make_site_deliveries(folder: str, **files: bytes | None) -> list[dict]:
    """Build a site's delivery rows. Omitted ERP extracts default to a CSV of required headers."""
    header_only_files = {
        e.kind: csv_file([field.header for field in e.required]) for e in ERP_EXTRACTS
    }
    return [
        {
            "folder": folder,
            "file_name": f"{kind}.{'xlsx' if content.startswith(b'PK') else 'csv'}",
            "file_bytes": content,
        }
        for kind, content in {**header_only_files, **files}.items()
        if content is not None
    ]


def concat_csv_parts(folder: str | Path) -> bytes:
    """Concatenate the CSV part files in ``folder`` in filename order."""
    return b"".join(
        part_file.read_bytes() for part_file in sorted(Path(folder).glob("*.csv"))
    )
