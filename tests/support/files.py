"""Build CSV files, ZIP archives and XLSX workbooks as in-memory bytes."""

import csv
import io
from string import ascii_uppercase
from xml.sax.saxutils import escape
from zipfile import ZIP_DEFLATED, ZipFile

_SPREADSHEET_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
_RELATIONSHIPS_NS = (
    "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
)
_COLUMN_LETTERS = [
    first + second for first in ["", *ascii_uppercase] for second in ascii_uppercase
]


def make_delimited_bytes(
    rows: list[list[str]],
    delimiter: str = ",",
    line_terminator: str = "\n",
    bom: bool = False,
) -> bytes:
    buffer = io.StringIO(newline="")
    csv.writer(buffer, delimiter=delimiter, lineterminator=line_terminator).writerows(
        rows
    )
    return buffer.getvalue().encode("utf-8-sig" if bom else "utf-8")


def archive(members: dict[str, bytes | str]) -> bytes:
    buffer = io.BytesIO()
    with ZipFile(buffer, "w", ZIP_DEFLATED) as zip_file:
        for name, content in members.items():
            zip_file.writestr(name, content)
    return buffer.getvalue()


def workbook(rows: list[list[str]], use_shared_strings: bool = True) -> bytes:
    """Build an XLSX workbook with the rows in its first sheet, stored as sheet2.xml after a dummy sheet1.xml."""
    shared_strings = []

    def render_cell(cell_ref: str, value: str) -> str:
        if value.isascii() and value.isdigit():
            return f'<c r="{cell_ref}"><v>{value}</v></c>'
        text_xml = f'<t xml:space="preserve">{escape(value, {chr(13): "&#13;"})}</t>'
        if not use_shared_strings:
            return f'<c r="{cell_ref}" t="inlineStr"><is>{text_xml}</is></c>'
        shared_strings.append(f"<si>{text_xml}</si>")
        return f'<c r="{cell_ref}" t="s"><v>{len(shared_strings) - 1}</v></c>'

    def render_sheet(sheet_rows: list[list[str]]) -> str:
        row_elements = (
            f'<row r="{row_num}">{"".join(render_cell(f"{c}{row_num}", v) for c, v in zip(_COLUMN_LETTERS, row) if v)}</row>'
            for row_num, row in enumerate(sheet_rows, 1)
        )
        return f'<worksheet xmlns="{_SPREADSHEET_NS}"><sheetData>{"".join(row_elements)}</sheetData></worksheet>'

    rel_targets = {
        "a": "worksheets/sheet2.xml",
        "b": "/xl/worksheets/sheet1.xml",
        "c": "sharedStrings.xml",
    }
    rel_types = {"a": "worksheet", "b": "worksheet", "c": "sharedStrings"}
    return archive(
        {
            "xl/workbook.xml": f'<workbook xmlns="{_SPREADSHEET_NS}" xmlns:r="{_RELATIONSHIPS_NS}"><sheets>'
            '<sheet name="Data" sheetId="2" r:id="a"/><sheet name="Notes" sheetId="1" r:id="b"/></sheets></workbook>',
            "xl/_rels/workbook.xml.rels": "<Relationships>"
            + "".join(
                f'<Relationship Id="{k}" Type="{_RELATIONSHIPS_NS}/{rel_types[k]}" Target="{rel_targets[k]}"/>'
                for k in rel_targets
            )
            + "</Relationships>",
            "xl/worksheets/sheet1.xml": render_sheet([["decoy"], ["not data"]]),
            "xl/worksheets/sheet2.xml": render_sheet(rows),
            "xl/sharedStrings.xml": f'<sst xmlns="{_SPREADSHEET_NS}">{"".join(shared_strings)}</sst>',
        }
    )
