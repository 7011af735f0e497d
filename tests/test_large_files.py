"""Test that parallel reads of a CSV file or archive match single-task decoding."""

import io
from collections import defaultdict
from itertools import product
from random import Random
from zipfile import ZIP_BZIP2, ZIP_DEFLATED, ZIP_LZMA, ZIP_STORED, ZipFile

import pyarrow as pa
import pytest

from crmweave.plans import ingest, pull, uploads
from crmweave.sources import archives, decoding, files, split_csv
from crmweave.sources.tables import Output, Tables
from tests.support.files import archive, make_delimited_bytes
from tests.support.stages import shuffle_rows_per_task, task_figures
from tests.support.tables import (
    NOW,
    assert_same_rows,
    index_by,
    read_table,
    collect_rows,
    write_tables,
)

SAMPLE_CELL_VALUES = [
    "",
    "x",
    "a,b",
    'say "hi"',
    '"',
    "two\nlines",
    "\n",
    "\r\n\r\n",
    "\r",
    "tab\tbed",
    "é😀",
    "\0",
    "long\n" * 90,
]

# Synthetic files with stray quotes, unusual line endings and several kinds of corruption.
EDGE_CASE_FILES = [
    b"only,a,header",
    b'"a header\nover lines",b\r\n1,2\r\n\r\n\r\n',
    b'size,kind\n5" disk,"old\n""one"""\n3" disk,x"\n' * 40,
    b"a,b\r1,2\r3,4\r",
    b'a,b\n1,"never closed\n' + b"2,3\n" * 99,
    b"a,b\n" + b"1,2\n" * 99 + b'"closed"too soon,2\n',
    b"a,b\n" + b"1,2\n" * 99 + b"\xff,2\n",
    b"\n",
]


def collect_parsed_files(chunks, key):
    """Map each file to its headers and numbered rows, or to None if it is corrupt."""
    parsed = defaultdict(lambda: (set(), []))
    corrupt_keys = set()
    for chunk in chunks:
        if chunk.get("error"):
            corrupt_keys.add(chunk[key])
            continue
        headers, rows = parsed[chunk[key]]
        headers.add(tuple(chunk["header"]))
        rows += [
            (row_no, chunk["header"], row)
            for row_no, row in enumerate(chunk["rows"], chunk["first_row_no"])
        ]
    return {
        name: (headers, sorted(rows)) for name, (headers, rows) in parsed.items()
    } | dict.fromkeys(corrupt_keys)


def create_session_with_split_size(spark, split_bytes):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", split_bytes)
    session.conf.set("spark.sql.files.maxPartitionNum", 12)
    return session


@pytest.mark.parametrize(
    ("kind", "split_bytes", "block_bytes"),
    [("csv", 61, 1_000), ("csv", 9_999, 1), ("tsv", 700, 90)],
)
def test_split_read_matches_single_pass_rows_and_errors(
    spark, tmp_path, kind, split_bytes, block_bytes
):
    rng = Random(split_bytes)
    delimiter = decoding.DELIMITERS[kind]
    tables = (
        [rng.choices(SAMPLE_CELL_VALUES, k=rng.choice([3, 3, 3, 1])) for _ in range(30)]
        for _ in range(6)
    )
    contents = [
        make_delimited_bytes(
            rows, delimiter, rng.choice(["\n", "\r\n"]), bom=rng.random() < 0.5
        )
        for rows in tables
    ]
    contents += [
        bytes(rng.choices(b'aa,,\t""\n\n\r', k=14)) for _ in range(150)
    ] + EDGE_CASE_FILES
    for i, content in enumerate(contents):
        (tmp_path / f"{i} [100%].{kind}").write_bytes(content)

    key = split_csv.FILE_KEY_TEMPLATE.format(
        path="_metadata.file_path", modified="modificationTime"
    )
    file_rows = (
        spark.read.load(str(tmp_path), "binaryFile")
        .selectExpr(key, "_metadata.file_path", "content")
        .collect()
    )
    uris = [uri for _, uri, _ in file_rows]
    chunks = split_csv.read_split_files(
        create_session_with_split_size(spark, split_bytes), uris, delimiter, block_bytes
    )
    expected = (
        chunk | {"file_key": key}
        for key, _, content in file_rows
        for chunk in decoding.decode(kind, content)
    )
    assert collect_parsed_files(
        collect_rows(chunks), "file_key"
    ) == collect_parsed_files(expected, "file_key")


def test_large_export_is_read_in_place_across_tasks(spark, tmp_path):
    rows = [
        ["Id", "Description"],
        *([f"R{i % 2_900}", f'Line "{i}"\nand more'] for i in range(3_000)),
    ]
    (tmp_path / "drop").mkdir()
    (tmp_path / "drop" / "all.CSV").write_bytes(make_delimited_bytes(rows))
    (tmp_path / "drop" / "few.csv").write_bytes(
        make_delimited_bytes([["Id"], ["other"]])
    )
    session = create_session_with_split_size(spark, 8_000)
    base_dir = write_tables(tmp_path / "base", leads=[])
    landed_dir = tmp_path / "landed"
    session.conf.set("spark.sql.sources.binaryFile.maxLength", 1_000)
    options = {
        "path": str(tmp_path / "drop"),
        "kind": "export",
        "target_table": "leads",
        "in_place_bytes": 1_000,
    }
    ingest.land_files(session, base_dir, output=landed_dir, **options)
    assert (
        index_by(
            read_table(landed_dir, "landed_files.appended"), "file_name", "file_bytes"
        )["all.CSV"]
        == b""
    )

    with task_figures(
        session, tmp_path / "log", "Input Metrics", "Records Read"
    ) as stages:
        pull.bulk_pull(
            session, [base_dir, landed_dir], output=tmp_path / "out", modules=["leads"]
        )
    assert index_by(
        read_table(tmp_path / "out", "leads"), "source_id", "description"
    ) == dict(rows[1:]) | {"other": None}
    [lines_per_task] = (tasks for tasks in stages.values() if sum(tasks) == 6_001)
    assert max(lines_per_task) < 6_001 / 5


def test_file_modified_or_deleted_after_landing_is_unreadable(spark, tmp_path):
    (tmp_path / "drop").mkdir()
    for name in ("same", "changed", "gone"):
        (tmp_path / "drop" / f"{name}.tsv").write_text(f"a\tb\n{name}\t\n")
    options = {
        "path": str(tmp_path / "drop"),
        "kind": "upload",
        "target_table": "leads",
        "in_place_bytes": 0,
    }
    ingest.land_files(spark, [], output=tmp_path / "landed", **options)
    (tmp_path / "drop" / "changed.tsv").write_text("a\nother\n")
    (tmp_path / "drop" / "gone.tsv").unlink()
    cells_df = uploads.read_delimited(
        spark, tmp_path / "landed", output=tmp_path / "out"
    )
    assert list(index_by(cells_df, "cell_value")) == ["same"]
    assert sorted(
        index_by(read_table(tmp_path / "out", "unreadable_files"), "file_name")
    ) == ["changed.tsv", "gone.tsv"]


def write_landed_archives(folder, contents):
    metadata = {
        "kind": "export",
        "target_table": "leads",
        "file_name": "x.ZIP",
        "landed_at": NOW,
    }
    rows = [
        metadata | {"file_id": file_id, "file_bytes": content}
        for file_id, content in enumerate(contents)
    ]
    return write_tables(folder, landed_files=rows)


def test_per_member_read_matches_single_pass_row_numbers_and_errors(spark, tmp_path):
    buffer, rng = io.BytesIO(), Random(0)
    with ZipFile(buffer, "w") as zip_file:
        for i, method in enumerate((ZIP_DEFLATED, ZIP_STORED, ZIP_BZIP2, ZIP_DEFLATED)):
            rows = [
                rng.choices(SAMPLE_CELL_VALUES[:-1], k=2)
                for _ in range((700, 1, 5, 3)[i])
            ]
            zip_file.writestr(
                f"größe/{i}.{'csv' if i else 'CSV'}", make_delimited_bytes(rows), method
            )
            zip_file.writestr(f"{i}.txt", b"\xff not a table")
    valid_zip = buffer.getvalue()
    # Deliberately corrupt one byte in each copy of the archive.
    offsets = [
        *rng.sample(range(len(valid_zip)), 60),
        *range(len(valid_zip) - 400, len(valid_zip), 3),
    ]
    corrupt_zips = [
        valid_zip[:pos] + bytes([valid_zip[pos] ^ 0x55]) + valid_zip[pos + 1 :]
        for pos in offsets
    ]
    edge_cases = [
        b"",
        valid_zip[:-30],
        b"a prefix" + valid_zip,
        archive({"a.txt": "x"}),
        archive({"a.csv": "h\n1", "b.csv": ""}),
    ]
    data_dir = write_landed_archives(
        tmp_path / "data", [valid_zip, *corrupt_zips, *edge_cases]
    )

    results = []
    for name, threshold_bytes in (("whole", 10**9), ("by_member", -1)):
        session = spark.newSession()
        session.conf.set(files.LARGE_ARCHIVE_BYTES, threshold_bytes)
        chunks = files.stage_files(
            Tables(session, data_dir)["landed_files"], Output(session, tmp_path / name)
        )
        results.append(
            collect_parsed_files(
                collect_rows(chunks) + read_table(tmp_path / name, "unreadable_files"),
                "file_id",
            )
        )
    assert results[0] == results[1]
    assert len(results[1][0][1]) == 705 and 50 < list(results[1].values()).count(
        None
    ) < len(corrupt_zips)


@pytest.mark.parametrize("method", [ZIP_STORED, ZIP_DEFLATED, ZIP_BZIP2, ZIP_LZMA])
def test_whole_archive_and_per_member_reads_agree_on_any_corrupt_byte(method):
    buffer = io.BytesIO()
    with ZipFile(buffer, "w", method) as zip_file:
        for name in ("a.csv", "b.csv"):
            with zip_file.open(name, "w", force_zip64=True) as member:
                member.write(b"h,i\n" + b"1,2\n" * 50)

    def decode_rows(parts):
        chunks = [chunk for part in parts for chunk in decoding.decode("zip", part)]
        return (
            None
            if any("error" in chunk for chunk in chunks)
            else [chunk["rows"] for chunk in chunks]
        )

    # Deliberately corrupt each byte of the archive in turn.
    valid_zip = buffer.getvalue()
    for pos, mask in product(range(len(valid_zip)), (0x01, 0x55, 0x80, 0xFF)):
        corrupt_zip = (
            valid_zip[:pos] + bytes([valid_zip[pos] ^ mask]) + valid_zip[pos + 1 :]
        )
        members = archives.list_members(
            [pa.record_batch({"file_id": [1], "file_bytes": [corrupt_zip]})]
        )
        assert decode_rows(
            member["file_bytes"][0].as_py() for member in members
        ) == decode_rows([corrupt_zip]), (pos, mask)


def test_archive_members_are_distributed_across_tasks(spark, tmp_path):
    members = {
        f"{n}.csv": make_delimited_bytes(
            [["Id"], *([f"{n}-{row}"] for row in range(n % 5))]
        )
        for n in range(64)
    }
    data_dir = write_landed_archives(tmp_path / "data", [archive(members)])
    session = spark.newSession()
    session.conf.set(files.LARGE_ARCHIVE_BYTES, 1_000)
    with shuffle_rows_per_task(session, tmp_path / "log") as stages:
        staged_df = ingest.stage_bulk_exports(session, data_dir, modules=["leads"])
    assert_same_rows(
        staged_df, ingest.stage_bulk_exports(spark, data_dir, modules=["leads"])
    )
    non_empty_tasks = max(
        sum(map(bool, tasks)) for tasks in stages.values() if sum(tasks) == 64
    )
    assert non_empty_tasks >= min(spark.sparkContext.defaultParallelism, 6)
