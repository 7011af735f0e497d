"""Reference implementations of the file ingestion jobs."""

import csv
import io
import re
from collections import Counter, defaultdict
from datetime import UTC, datetime
from decimal import Decimal
from itertools import zip_longest
from xml.dom.minidom import parseString
from zipfile import BadZipFile, ZipFile

from tests.brute_force.fields import FIELDS, NAME_COLUMN, convert
from tests.support.tables import NOW

_NUMBER_PATTERN = r"-?[0-9]+(\.[0-9]+)?"


def _parse_csv(content, delimiter=","):
    return list(
        csv.reader(
            io.StringIO(content.decode("utf-8-sig"), newline=""), delimiter=delimiter
        )
    )


def _parse_sheet(workbook):
    def find_elements(part, tag):
        return parseString(workbook.read(f"xl/{part}")).getElementsByTagName(tag)

    def get_text(node):
        return "".join(
            child.data
            for tag in "tv"
            for element in node.getElementsByTagName(tag)
            for child in element.childNodes
        )

    target_by_rel_id = {
        rel.getAttribute("Id"): rel.getAttribute("Target")
        for rel in find_elements("_rels/workbook.xml.rels", "Relationship")
    }
    shared_strings = [
        get_text(item) for item in find_elements("sharedStrings.xml", "si")
    ]
    rows = [
        {
            ord(cell.getAttribute("r")[0])
            - ord("A"): (
                shared_strings[int(get_text(cell))]
                if cell.getAttribute("t") == "s"
                else get_text(cell)
            )
            for cell in row.getElementsByTagName("c")
        }
        for row in find_elements(
            target_by_rel_id[
                find_elements("workbook.xml", "sheet")[0].getAttribute("r:id")
            ],
            "row",
        )
    ]
    return [[row.get(index, "") for index in range(len(rows[0]))] for row in rows]


def iter_readable_files(stored, kind=None):
    """Yield (file, header, rows) per readable file in arrival order; rows maps row number to (header, cells)."""
    for file in sorted(
        stored.landed_files, key=lambda file: (file["landed_at"], file["file_id"])
    ):
        extension, content = (
            file["file_name"].lower().rsplit(".")[-1],
            file["file_bytes"],
        )
        try:
            if extension in ("csv", "tsv"):
                tables = [_parse_csv(content, "\t" if extension == "tsv" else ",")]
            else:
                archive = ZipFile(io.BytesIO(content))
                members = (
                    _parse_csv(archive.read(name))
                    for name in archive.namelist()
                    if name.endswith(".csv")
                )
                tables = (
                    [_parse_sheet(archive)] if extension == "xlsx" else list(members)
                )
        except (BadZipFile, UnicodeDecodeError):
            continue
        if kind in (None, file["kind"]):
            rows = enumerate(
                ((table[0], cells) for table in tables for cells in table[1:]), 1
            )
            yield file, tables[0][0], {
                row_no: row
                for row_no, row in rows
                if extension != "xlsx" or any(row[1])
            }


def _parse_export_row(table, cells):
    pattern_by_kind = {
        "int": "[0-9]+",
        "money": _NUMBER_PATTERN,
        "percent": _NUMBER_PATTERN,
        "bool": "true|1|yes|false|0|no",
    }
    values = {}
    for field in FIELDS[table]:
        if any(header in cells for header in field.headers):
            text = next(filter(None, map(cells.get, field.headers)), None)
            if text is None or not re.fullmatch(
                pattern_by_kind.get(field.kind, "(?s).*"), text
            ):
                values[field.column] = None
            elif field.limit and len(text) > field.limit:
                values["invalid"] = values[field.column] = True
            elif field.kind == "bool":
                values[field.column] = text in ("true", "1", "yes")
            else:
                try:
                    values[field.column] = convert(text, field.kind)
                except ValueError:
                    values["invalid"] = True
    return values


def stage_bulk_exports(stored):
    for file, _, rows in iter_readable_files(stored, "export"):
        table = file["target_table"]
        for row_no, (header, cells) in rows.items():
            values = _parse_export_row(table, dict(zip(header, cells)))
            is_name_empty = (
                NAME_COLUMN.get(table) in values and not values[NAME_COLUMN[table]]
            )
            error_flags = {
                "ragged": len(cells) != len(header),
                "no_id": not values.get("source_id"),
                "invalid": "invalid" in values
                or is_name_empty
                or not 0 <= (values.get("probability") or 0) <= 100,
            }
            status = next(
                (name for name, failed in error_flags.items() if failed), "ok"
            )
            row = {
                "file_id": file["file_id"],
                "row_no": row_no,
                "target_table": table,
                "status": status,
            }
            yield row | values | {"values": values} if status == "ok" else row


def _cells(stored, *extensions):
    for file, header, rows in iter_readable_files(stored):
        for row_no, (_, cells) in (
            rows.items() if file["file_name"].lower().endswith(extensions) else []
        ):
            for col_no, (cell, column_header) in enumerate(
                zip_longest(cells, header), 1
            ):
                if cell:
                    yield file | {
                        "row_no": row_no,
                        "col_no": col_no,
                        "header": column_header,
                        "cell_value": cell,
                    }


def read_workbooks(stored):
    return _cells(stored, ".xlsx")


def read_delimited(stored):
    return _cells(stored, ".csv", ".tsv")


def _normalize_header(name):
    return re.sub("[ _-]", "", name.lower())


def _clean_names(header):
    name_counts, names = Counter(), []
    for text in header:
        name = "_".join(re.findall("[a-z0-9]+", text.lower()))
        name = name if name[:1].isalpha() else f"col_{name}"
        name = (
            f"{name}_val"
            if name in "id order group table select where from index user check".split()
            else name
        )[:63]
        name_counts[name] += 1
        names.append(name if name_counts[name] == 1 else f"{name}_{name_counts[name]}")
    return names


def preview_uploads(stored):
    lead_columns = {_normalize_header(column): column for column in stored.leads[0]}
    for file, header, rows in iter_readable_files(stored, "upload"):
        names = (
            [lead_columns.get(_normalize_header(h)) for h in header]
            if file["target_table"] == "leads"
            else _clean_names(header)
        )
        preview_rows = [
            cells for _, cells in rows.values() if len(cells) == len(header)
        ][:10]
        for index, name in enumerate(names):
            column = {"col_no": index + 1, "header": header[index], "column_name": name}
            yield file | column | {
                "data_rows": len(rows),
                "preview": [cells[index] for cells in preview_rows],
            }


def _parse_uploaded_lead(header, cells):
    if len(header) != len(cells):
        raise ValueError("ragged")
    text_by_header = dict(reversed(list(zip(map(_normalize_header, header), cells))))
    lead = {}
    for field in FIELDS["leads"]:
        if text := text_by_header.get(_normalize_header(field.column)):
            if field.limit and len(text) > field.limit:
                raise ValueError("too long")
            lead[field.column] = convert(text, field.kind, _NUMBER_PATTERN)
    return lead


def import_uploads(stored):
    existing_emails = {lead["email"] for lead in stored.leads}
    for file, _, rows in iter_readable_files(stored, "upload"):
        for row_no, (header, cells) in (
            rows.items() if file["target_table"] == "leads" else []
        ):
            row = {"file_id": file["file_id"], "row_no": row_no}
            try:
                lead = _parse_uploaded_lead(header, cells)
            except ValueError:
                yield row | {"outcome": "rejected"}
                continue
            if "email" in lead and lead["email"] in existing_emails:
                yield row | {"outcome": "skipped"}
            else:
                existing_emails.add(lead.get("email"))
                yield row | lead | {"outcome": "inserted", "sync_status": "pending"}


def add_column_between_loads(stored):
    yield from (lead | {"origin": "stored"} for lead in stored.leads)
    uploads_by_id = {
        file["file_id"]: (file["landed_at"], rows)
        for file, _, rows in iter_readable_files(stored, "upload")
    }
    for row in import_uploads(stored):
        landed_at, rows = uploads_by_id[row["file_id"]]
        if row["outcome"] == "inserted" and landed_at < datetime(
            2025, 6, 16, tzinfo=UTC
        ):
            yield row | {"origin": "first_load"}
        elif row["outcome"] == "inserted":
            status = next(
                (
                    cell
                    for name, cell in zip(*rows[row["row_no"]])
                    if _normalize_header(name) == "status"
                ),
                "",
            )
            yield row | {"origin": "second_load", "status": status or None}


def archive_members(stored):
    readable_ids = {file["file_id"] for file, _, _ in iter_readable_files(stored)}
    for file in (
        file
        for file in stored.landed_files
        if file["file_name"].lower().endswith(".zip")
    ):
        try:
            archive, row_offset = ZipFile(io.BytesIO(file["file_bytes"])), 0
        except BadZipFile:
            yield file | {"member_no": 0, "is_damaged": True}
            continue
        for member_no, name in enumerate(
            (name for name in archive.namelist() if name.endswith(".csv")), 1
        ):
            member = file | {
                "member_no": member_no,
                "member_name": name,
                "member_bytes": archive.getinfo(name).file_size,
            }
            try:
                row_count = len(_parse_csv(archive.read(name))) - 1
            except (BadZipFile, UnicodeDecodeError):
                yield member | {"is_damaged": True}
                continue
            row_range = (
                {"first_row_no": row_offset + 1, "data_rows": row_count}
                if file["file_id"] in readable_ids
                else {}
            )
            yield member | row_range | {"is_damaged": False}
            row_offset += row_count


def _parse_mapped_account(header, cells):
    mapping = {
        " Company Name ": "account_name",
        "Yearly Spend ($)": "annual_revenue",
        "Visit Date": "description",
    }
    text_by_column = dict(
        zip(
            [mapping.get(name, name) for name in header[::-1]], cells[::-1], strict=True
        )
    )
    account = {}
    for field in FIELDS["accounts"]:
        text = text_by_column.get(field.column, "")
        if len(text) > (field.limit or len(text)) or (
            field.column == "account_name" and not text
        ):
            raise ValueError("does not fit")
        account[field.column] = (
            convert(text, field.kind, _NUMBER_PATTERN) if text else None
        )
    return account


def import_mapped_uploads(stored):
    for file, _, rows in iter_readable_files(stored, "upload"):
        for row_no, (header, cells) in (
            rows.items() if file["target_table"] == "Trade Fair 2025" else []
        ):
            row = {"file_id": file["file_id"], "row_no": row_no, "outcome": "inserted"}
            try:
                yield row | _parse_mapped_account(header, cells) | {
                    "sync_status": "pending",
                    "created_at": NOW,
                }
            except ValueError:
                yield row | {"outcome": "rejected"}


def _infer_column_type(cells):
    if not cells:
        return "TEXT"
    if all(cell.lower() in ("true", "false") for cell in cells):
        return "BOOLEAN"
    if all(re.fullmatch(_NUMBER_PATTERN, cell) for cell in cells):
        for column_type, low, high in [
            ("INTEGER", -(2**31), 2**31 - 2),
            ("BIGINT", -(2**63), 2**63 - 1),
        ]:
            if all(
                number == int(number) and low <= number <= high
                for number in map(Decimal, cells)
            ):
                return column_type
        return "NUMERIC"
    date_like_count = sum(
        len(cell) >= 8 and ("-" in cell or "/" in cell) for cell in cells
    )
    return (
        "TEXT"
        if 10 * date_like_count > 7 * len(cells) or max(map(len, cells)) > 255
        else "VARCHAR(255)"
    )


def load_new_tables(stored):
    row_counts = Counter()
    cells_by_column = defaultdict(list)
    for file, header, rows in iter_readable_files(stored, "upload"):
        valid_rows = [cells for _, cells in rows.values() if len(cells) == len(header)]
        row_counts[file["target_table"]] += len(valid_rows)
        for index, name in enumerate(
            _clean_names(header) if file["target_table"] != "leads" else []
        ):
            cells_by_column[file["target_table"], name] += [
                cells[index] for cells in valid_rows if cells[index]
            ]
    for (table, name), cells in cells_by_column.items():
        column_type = _infer_column_type(cells)
        total = (
            float(sum(map(Decimal, cells)))
            if column_type in ("INTEGER", "BIGINT", "NUMERIC")
            else None
        )
        stats = {"row_count": row_counts[table], "filled": len(cells), "total": total}
        yield {
            "target_table": table,
            "column_name": name,
            "column_type": column_type,
        } | stats
