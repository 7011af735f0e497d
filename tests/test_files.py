"""Tests for parsing uploads, loading them into tables and exporting tables losslessly."""

import csv
import io
import json
from collections import Counter
from decimal import Decimal

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from crmweave.plans import ingest, uploads
from crmweave.sources import decoding, files, sinks
from crmweave.sources.tables import Output, Tables
from tests.support.files import archive, make_delimited_bytes, workbook
from tests.support.tables import (
    NOW,
    assert_rows_appended,
    assert_same_rows,
    index_by,
    read_table,
    collect_rows,
    write_tables,
)


def upload(file_id, target_table, *rows):
    metadata = {
        "file_id": file_id,
        "kind": "upload",
        "target_table": target_table,
        "file_name": "x.csv",
    }
    return metadata | {"landed_at": NOW, "file_bytes": make_delimited_bytes(list(rows))}


def test_corrupt_file_produces_no_rows(spark, tmp_path):
    # These corrupt files are synthetic test data.
    corrupt_files = {
        "empty.csv": b"",
        "open quote.csv": b'a,b\n1,"cut off',
        "not UTF-8.csv": b"a\n\xff",
        "unknown format.pdf": b"a,b\n",
        "cut archive.zip": archive({"a.csv": "a\n1\n"})[:-5],
        "missing part.xlsx": archive({"xl/workbook.xml": "<workbook/>"}),
        "late damage.csv": b"a\n" + b"1\n" * 60_000 + b'"cut off',
    }
    file_overrides = (
        {"file_name": name, "file_bytes": content}
        for name, content in corrupt_files.items()
    )
    landed_files = [
        upload(file_id, "new") | override
        for file_id, override in enumerate(file_overrides)
    ]
    data_dir = write_tables(tmp_path / "data", landed_files=landed_files, leads=[])
    assert not collect_rows(
        uploads.preview_uploads(spark, data_dir, output=tmp_path / "out")
    )
    assert set(
        index_by(read_table(tmp_path / "out", "unreadable_files"), "file_name")
    ) == set(corrupt_files)


def test_xlsx_import_skips_empty_rows_and_decodes_escapes(spark, tmp_path):
    xlsx_bytes = workbook(
        [["Last Name"], ["a_x000D_b _x005F_x0041_"], *[[]] * 500, ["c"], *[[]] * 500]
    )
    write_tables(
        tmp_path,
        landed_files=[
            upload(1, "leads") | {"file_name": "x.xlsx", "file_bytes": xlsx_bytes}
        ],
        leads=[],
    )
    assert index_by(uploads.import_uploads(spark, tmp_path), "row_no", "last_name") == {
        1: "a\rb _x0041_",
        502: "c",
    }


def test_column_mapping_overrides_suggested_columns(spark, tmp_path):
    landed_files = [
        upload(
            1,
            "leads",
            ["Surname", "First Name", "Phone", "sync_status"],
            ["Ross", "Ann", "5", "synced"],
        )
    ]
    write_tables(tmp_path, landed_files=landed_files, leads=[])
    overrides = {"Surname": "last_name", "Phone": None}
    [lead] = collect_rows(
        uploads.import_uploads(spark, tmp_path, column_mapping=overrides)
    )
    assert (lead["last_name"], lead["first_name"], lead["phone"]) == (
        "Ross",
        "Ann",
        None,
    )

    mapping = (
        index_by(uploads.preview_uploads(spark, tmp_path), "header", "column_name")
        | overrides
    )
    options = {"file_ids": [1], "table": "leads", "column_mapping": mapping}
    [lead] = collect_rows(uploads.import_mapped_uploads(spark, tmp_path, **options))
    assert (lead["last_name"], lead["first_name"]) == ("Ross", "Ann")
    assert (lead["sync_status"], lead["created_at"]) == ("synced", NOW)


def test_mapped_upload_import_is_idempotent(spark, awkward, tmp_path, stop_before):
    with stop_before("accounts.parquet"):
        uploads.import_mapped_uploads(spark, awkward, output=tmp_path)
    rows = collect_rows(uploads.import_mapped_uploads(spark, awkward, output=tmp_path))
    assert_rows_appended(
        tmp_path,
        awkward,
        "accounts",
        [row["new_id"] for row in rows if row["outcome"] == "inserted"],
    )
    rejected_count = sum(
        file["rejected"] for file in read_table(tmp_path, "imported_files.appended")
    )
    assert (
        len(read_table(tmp_path, "upload_quarantine"))
        == rejected_count
        == sum(row["new_id"] is None for row in rows)
    )
    assert not collect_rows(uploads.import_mapped_uploads(spark, [awkward, tmp_path]))


def test_new_table_preserves_duplicate_columns_and_numeric_precision(spark, tmp_path):
    landed_files = [
        upload(
            1,
            "fair",
            ["Phone", "Phone", "Phone 2", "Code"],
            ["a", "b", "c", "1" * 40 + ".5"],
        )
    ]
    uploads.load_new_tables(
        spark,
        write_tables(tmp_path / "data", landed_files=landed_files),
        output=tmp_path / "out",
    )
    [row] = read_table(tmp_path / "out", "fair")
    assert [row[name] for name in ("phone", "phone_2", "phone_2__2", "code")] == [
        "a",
        "b",
        "c",
        "1" * 40 + ".5",
    ]


def test_table_chunks_are_read_with_partition_pruning(spark, tmp_path, capsys):
    write_tables(
        tmp_path,
        landed_files=[
            upload(file_id, f"t{file_id}", ["a"], ["1"]) for file_id in range(3)
        ],
    )
    chunks_df = files.get_table_chunks(
        files.stage_files(Tables(spark, tmp_path)["landed_files"], Output(spark), True),
        "t1",
    )
    chunks_df.explain("formatted")
    assert (
        list(index_by(chunks_df, "file_id")) == [1]
        and "PartitionFilters: [isnotnull(table_key" in capsys.readouterr().out
    )


def test_wide_sheet_preserves_all_columns():
    header = [f"h{n}" for n in range(30)]
    row = [""] * 29 + ["last"]
    assert list(decoding.decode("xlsx", workbook([header, row]))) == [
        {"header": header, "first_row_no": 1, "rows": [row]}
    ]


def test_large_file_is_read_without_truncation(spark, tmp_path):
    rows = [["ragged"]] * 495 + [
        [str(n), "x" * 200_000 if n == 7 else ""] for n in range(60_000)
    ]
    write_tables(
        tmp_path, landed_files=[upload(1, "big", ["n", "note"], *rows)], leads=[]
    )
    column_preview = index_by(uploads.preview_uploads(spark, tmp_path), "header")["n"]
    assert (column_preview["data_rows"], column_preview["preview"]) == (
        60_495,
        list("0123456789"),
    )
    columns = index_by(uploads.load_new_tables(spark, tmp_path), "column_name")
    assert (columns["n"]["total"], columns["note"]["column_type"]) == (
        sum(range(60_000)),
        "TEXT",
    )


def test_upload_import_is_idempotent(spark, awkward, tmp_path, stop_before):
    with stop_before("leads.parquet"):
        uploads.import_uploads(spark, awkward, output=tmp_path)
    outcome_counts = Counter(
        row["outcome"]
        for row in collect_rows(uploads.import_uploads(spark, awkward, output=tmp_path))
    )
    assert (
        len(index_by(read_table(tmp_path, "leads"), "id"))
        == len(read_table(awkward, "leads")) + outcome_counts["inserted"]
    )
    assert len(read_table(tmp_path, "upload_quarantine")) == outcome_counts["rejected"]
    imported_files = read_table(tmp_path, "imported_files.appended")
    assert {
        outcome: sum(file[outcome] for file in imported_files)
        for outcome in outcome_counts
    } == outcome_counts
    assert not collect_rows(uploads.import_uploads(spark, [awkward, tmp_path]))


def test_new_tables_infer_schema_and_never_overwrite_existing_tables(spark, tmp_path):
    landed_files = [
        upload(
            1,
            "Fair 2025",
            ["ID", "Fee ($)", "Came?"],
            ["7.0", "1.25", "TRUE"],
            ["ragged"],
        ),
        upload(2, "Fair 2025", ["Came?", "Rows"], ["false", " x "]),
        upload(3, "../fair-2025", ["a"], ["1"]),
        upload(4, "Deals", ["a"], ["1"]),
    ]
    data_dir = write_tables(tmp_path / "data", landed_files=landed_files, deals=[])
    output_dir = tmp_path / "out"
    uploads.load_new_tables(spark, data_dir, output=output_dir)
    timestamps = {"created_at": NOW, "updated_at": NOW}
    assert_same_rows(
        [
            {name: row[name] for name in row if name != "id"}
            for row in index_by(read_table(output_dir, "fair_2025_2"), "id").values()
        ],
        [
            timestamps
            | {"id_val": 7, "fee": Decimal("1.25"), "came": True, "rows": None},
            timestamps | {"id_val": None, "fee": None, "came": False, "rows": " x "},
        ],
    )
    status_by_table = index_by(
        read_table(output_dir / "notes", "new_tables"), "table_name", "status"
    )
    assert status_by_table == {
        "fair_2025": "created",
        "fair_2025_2": "created",
        "deals": "refused",
    }
    assert not (output_dir / "deals.parquet").exists()
    assert index_by(
        read_table(output_dir / "notes", "upload_quarantine"), "file_id", "row_no"
    ) == {1: 2}


@settings(max_examples=6, deadline=None, derandomize=True, database=None)
@given(st.lists(st.none() | st.text(',"\\\n\r\t #\x00\ufeff\u2028a😀'), min_size=60))
def test_exports_round_trip_arbitrary_text(spark, tmp_path_factory, texts):
    df = spark.createDataFrame(
        pa.table(
            {
                "first": pa.array(texts, pa.string()),
                "last": pa.array(texts[::-1], pa.string()),
            }
        )
    )
    export_dir = tmp_path_factory.mktemp("exports")
    rows = collect_rows(df)
    sinks.write_csv(df, str(export_dir / "csv"))
    sinks.write_json(df, str(export_dir / "json"))
    assert_same_rows(
        sinks.read_json(spark, str(export_dir / "json"), df.schema).drop("key_count"),
        rows,
    )

    expected_csv_rows = [
        {name: text or None for name, text in row.items()} for row in rows
    ]
    assert_same_rows(
        sinks.read_csv(spark, str(export_dir / "csv"), df.schema), expected_csv_rows
    )
    buffers = (
        io.StringIO(file.read_bytes().decode(), newline="")
        for file in (export_dir / "csv").glob("part-*")
    )
    stdlib_csv_rows = [
        {name: text or None for name, text in row.items()}
        for buffer in buffers
        for row in csv.DictReader(buffer)
    ]
    assert_same_rows(stdlib_csv_rows, expected_csv_rows)


def test_csv_export_round_trips_nested_columns(spark, tmp_path):
    df = spark.sql(
        "SELECT 1 AS id, named_struct('codes', array('a', NULL), 'score', 0.5) AS registry"
    )
    sinks.write_csv(df, str(tmp_path / "out"), delimiter="\t")
    assert_same_rows(
        sinks.read_csv(spark, str(tmp_path / "out"), df.schema, delimiter="\t"), df
    )


def test_raw_files_are_landed_once_and_then_imported(spark, tmp_path):
    raw_file = tmp_path / "People.TSV"
    base_dir = write_tables(tmp_path / "base", leads=[])
    landing_dir = tmp_path / "landed"
    raw_file.write_bytes(
        make_delimited_bytes([["Last Name", "Shoe"], ["Ross", "7"]], "\t")
    )
    options = {"path": str(raw_file), "kind": "upload", "target_table": "leads"}
    ingest.land_files(spark, base_dir, output=landing_dir, **options)
    assert not collect_rows(
        ingest.land_files(spark, [base_dir, landing_dir], **options)
    )
    assert index_by(
        uploads.import_uploads(spark, [base_dir, landing_dir]), "last_name", "outcome"
    ) == {"Ross": "inserted"}


def test_raw_pages_are_landed_and_then_flattened(spark, tmp_path):
    (tmp_path / "page.json").write_text(
        json.dumps({"data": [{"id": "7", "Last_Name": "Zoë"}]})
    )
    ingest.land_pages(
        spark,
        tmp_path,
        output=tmp_path / "landed",
        path=str(tmp_path / "page.json"),
        module_name="Leads",
    )
    assert index_by(
        ingest.flatten_records(spark, tmp_path / "landed"), "source_id", "full_name"
    ) == {"7": "Zoë"}
