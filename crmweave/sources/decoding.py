"""Decode the bytes of a landed file into rows of string cells inside a Spark task.

Spark's built-in readers cannot read files stored in a binary column, archives or workbooks.
Column mapping, casting and validation are left to Spark.
"""

import csv
import io
import lzma
import posixpath
import re
import zlib
from collections.abc import Iterator
from typing import IO
from xml.etree import ElementTree
from zipfile import BadZipFile, ZipFile, ZipInfo

import pyarrow as pa

CHUNK_ROWS = 500
BATCH_ROWS = 5_000

DELIMITERS = {"csv": ",", "tsv": "\t"}

# Exceptions that the standard library raises for corrupt or truncated files.
DECODE_ERRORS = (
    BadZipFile,
    csv.Error,
    ElementTree.ParseError,
    EOFError,
    LookupError,
    lzma.LZMAError,
    OSError,
    RuntimeError,
    ValueError,
    zlib.error,
)

_CHUNK_ARROW_SCHEMA = pa.schema(
    [
        ("header", pa.list_(pa.string())),
        ("first_row_no", pa.int32()),
        ("rows", pa.list_(pa.list_(pa.string()))),
        ("error", pa.string()),
    ]
)

# The XLSX escape for characters that XML cannot represent. Surrogates are excluded as invalid characters.
_ESCAPED_CHARACTER = re.compile(r"_x(?![Dd][89A-Fa-f])([0-9A-Fa-f]{4})_")

# (row number, cells) pairs. The header is row 0.
Rows = Iterator[tuple[int, list[str]]]


def _read_delimited_rows(stream: IO[bytes], delimiter: str) -> Rows:
    csv.field_size_limit(2**31 - 1)
    text = io.TextIOWrapper(stream, encoding="utf-8-sig", newline="")
    return enumerate(
        cells or [""] for cells in csv.reader(text, delimiter=delimiter, strict=True)
    )


def _iter_elements(
    workbook: ZipFile, part: str, tag: str
) -> Iterator[ElementTree.Element]:
    """Yield the ``tag`` elements of a workbook part, clearing each after use to free memory."""
    for _, element in ElementTree.iterparse(workbook.open(part)):
        if element.tag.rpartition("}")[2] == tag:
            yield element
            element.clear()


def _unescape(text: str) -> str:
    return _ESCAPED_CHARACTER.sub(lambda match: chr(int(match[1], 16)), text)


def _extract_rich_text(holder: ElementTree.Element) -> str:
    return "".join(
        _unescape(run.text or "")
        for path in ("{*}t", "{*}r/{*}t")
        for run in holder.iterfind(path)
    )


def _column_index(address: str) -> int:
    letters = address.rstrip("0123456789")
    if not 0 < len(letters) <= 3:
        raise ValueError(f"bad cell address {address!r}")
    return (
        sum(
            (ord(letter) - ord("@")) * 26**power
            for power, letter in enumerate(reversed(letters))
        )
        - 1
    )


def _load_first_sheet_info(workbook: ZipFile) -> tuple[str, list[str]]:
    """Return the part path of the first sheet in workbook order, and the shared strings."""
    parts_by_id, shared_strings = {}, []
    for relationship in _iter_elements(
        workbook, "xl/_rels/workbook.xml.rels", "Relationship"
    ):
        part = parts_by_id[relationship.attrib["Id"]] = posixpath.normpath(
            posixpath.join("/xl", relationship.attrib["Target"])
        )[1:]
        if relationship.get("Type", "").endswith("/sharedStrings"):
            shared_strings = [
                _extract_rich_text(item)
                for item in _iter_elements(workbook, part, "si")
            ]
    sheets = _iter_elements(workbook, "xl/workbook.xml", "sheet")
    relationship_ids = [
        value
        for sheet in sheets
        for name, value in sheet.items()
        if name.endswith("}id")
    ]
    return parts_by_id[relationship_ids[0]], shared_strings


def _parse_sheet_row(row: ElementTree.Element, shared: list[str]) -> list[str]:
    cells: list[str] = []
    for cell in row.iterfind("{*}c"):
        if "r" in cell.attrib:
            cells += [""] * (_column_index(cell.attrib["r"]) - len(cells))
        raw_value = _unescape(cell.findtext("{*}v", "")) or "".join(
            map(_extract_rich_text, cell.iterfind("{*}is"))
        )
        cells.append(
            shared[int(raw_value)] if raw_value and cell.get("t") == "s" else raw_value
        )
    return cells


def _read_workbook_rows(workbook: ZipFile) -> Rows:
    """Yield the first sheet's header as row 0, then each non-empty row numbered by its offset from the header."""
    part, shared_strings = _load_first_sheet_info(workbook)
    row_no, has_header = 0, False
    for row in _iter_elements(workbook, part, "row"):
        row_no = int(row.get("r", row_no + 1))
        cells = _parse_sheet_row(row, shared_strings)
        if not 0 < row_no < 2**31:
            raise ValueError(f"bad row number {row_no}")
        if not has_header:
            yield 0, cells if row_no == 1 else []
            has_header = True
        if row_no > 1 and any(cells):
            yield row_no - 1, cells


def is_csv_member(entry: ZipInfo) -> bool:
    """Return whether an archive member is a CSV file; all other members are ignored."""
    return entry.filename.lower().endswith(".csv")


def _iter_row_sets(file_format: str, content: bytes) -> Iterator[Rows]:
    """Yield a file's row sets, each starting with its header. Only ZIP archives can have more than one."""
    stream = io.BytesIO(content)
    if file_format in DELIMITERS:
        yield _read_delimited_rows(stream, DELIMITERS[file_format])
    elif file_format == "xlsx":
        yield _read_workbook_rows(ZipFile(stream))
    elif file_format == "zip":
        archive = ZipFile(stream)
        for entry in filter(is_csv_member, archive.infolist()):
            yield _read_delimited_rows(archive.open(entry), DELIMITERS["csv"])
    else:
        raise ValueError(f"unsupported format {file_format!r}")


def _iter_chunks(file_format: str, content: bytes) -> Iterator[dict]:
    """Yield chunks of consecutive data rows with their header. A header-only row set yields one empty chunk."""
    row_offset = 0
    for row_set in _iter_row_sets(file_format, content):
        row_no, header = next(row_set, (0, None))
        if header is None:
            raise ValueError("no header row")
        first_row_no, rows = 1, []
        for row_no, cells in row_set:
            if rows and (
                len(rows) == CHUNK_ROWS
                or row_offset + row_no != first_row_no + len(rows)
            ):
                yield {"header": header, "first_row_no": first_row_no, "rows": rows}
                rows = []
            first_row_no = row_offset + row_no - len(rows)
            rows.append(cells)
        yield {"header": header, "first_row_no": first_row_no, "rows": rows}
        row_offset += row_no


def decode(file_format: str, content: bytes) -> Iterator[dict]:
    """Decode a file into chunks in a single pass. If decoding fails, a final chunk holds the ``error``."""
    try:
        yield from _iter_chunks(file_format, content)
    except DECODE_ERRORS as error:
        yield {"rows": [], "error": f"{type(error).__name__}: {error}"}


def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Expand ``file_bytes`` into one row per decoded chunk, repeating the other columns. For ``mapInArrow``."""

    def build_output_batch(
        batch: pa.RecordBatch, file_indices: list[int], chunks: list[dict]
    ) -> pa.RecordBatch:
        metadata = batch.drop_columns("file_bytes").take(file_indices)
        decoded = pa.RecordBatch.from_pylist(chunks, _CHUNK_ARROW_SCHEMA)
        return pa.record_batch(
            metadata.columns + decoded.columns,
            metadata.column_names + decoded.column_names,
        )

    for batch in batches:
        file_indices, chunks, buffered_row_count = [], [], 0
        for index, (file_format, content) in enumerate(
            zip(batch["format"], batch["file_bytes"])
        ):
            for chunk in decode(file_format.as_py(), content.as_py()):
                file_indices.append(index)
                chunks.append(chunk)
                buffered_row_count += len(chunk["rows"]) + 1
                if buffered_row_count >= BATCH_ROWS:
                    yield build_output_batch(batch, file_indices, chunks)
                    file_indices, chunks, buffered_row_count = [], [], 0
        if chunks:
            yield build_output_batch(batch, file_indices, chunks)
