import base64
import gzip
import hashlib
import random
from collections import Counter
from datetime import UTC, datetime

import pytest

from crmweave.llm.warc_reader import list_archives, read_archives
from crmweave.llm.warc_writer import write_archives
from tests.llm.corpus import prose

WHEN = datetime(2025, 1, 2, tzinfo=UTC)
SCHEMA = "page_id long, url string, html string"

# Synthetic pages, some containing text that mimics WARC headers.
PAGES = [
    (1, "http://example.com/a", "<p>same</p>"),
    (7, "http://example.com/b", "<p>same</p>"),
    (3, None, "<p>same</p>"),
    (3, None, "<p>same</p>"),
    (None, "", "<p>same</p>"),
    (
        4,
        "http://example.com/\r\nWARC-Type: revisit\r\n\r\né",
        "\r\n\r\nWARC/1.1\r\nContent-Length: 1\r\n\r\n😀",
    ),
    (5, "http://example.com/null", None),
    (-6, "http://example.com/empty", ""),
    (8, "http://example.com/long", prose(0, 200_000)),
]


def make_gzip_member(payload: bytes, level: int = 6) -> bytes:
    header = (
        f"WARC/1.0\r\nWARC-Type: resource\r\nContent-Length: {len(payload)}\r\n\r\n"
    )
    return gzip.compress(header.encode() + payload + b"\r\n\r\n", level)


def read(spark, folder, split_bytes):
    return sorted(
        read_archives(list_archives(spark, folder), split_bytes).collect(),
        key=lambda row: row.offset,
    )


@pytest.mark.parametrize(
    "min_bytes, revisits", [(0, {1: 7, 3: 7, -6: 5}), (1, {1: 7, 3: 7})]
)
def test_pages_round_trip_with_duplicates_as_revisit_records(
    spark, tmp_path, min_bytes, revisits
):
    pages_df = spark.createDataFrame(PAGES, SCHEMA).selectExpr(
        "*", "1 AS payload", "2 AS original", "3 AS digest"
    )
    rows = read_archives(
        write_archives(pages_df, tmp_path / "with space%20", WHEN, min_bytes), 10_000
    ).collect()

    def make_expected_record(page_id, payload):
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        record_fields = (
            ("revisit", revisits[page_id], None)
            if page_id in revisits
            else ("response", None, payload)
        )
        return page_id, len(payload), digest, *record_fields

    actual = (
        (
            r.page_id,
            r.payload_bytes,
            r.payload_digest,
            r.record_type,
            r.refers_to,
            r.payload,
        )
        for r in rows
    )
    assert Counter(actual) == Counter(
        make_expected_record(page_id, (html or "").encode())
        for page_id, _, html in PAGES
    )
    by_page_id = {row.page_id: row for row in rows}
    assert by_page_id[1].headers["warc-refers-to"] == by_page_id[7].record_id
    assert len(read(spark, tmp_path, 1 << 20)) == len(PAGES)
    assert all(
        gzip.decompress(file.read_bytes()).startswith(b"WARC/1.1\r\n")
        for file in tmp_path.glob("*/*")
    )


@pytest.mark.parametrize("split_bytes", [997, 50_000, 1 << 30])
def test_reads_each_record_once_despite_false_magic_bytes_nesting_and_corruption(
    spark, tmp_path, split_bytes
):
    random_bytes = random.Random(0).randbytes
    nested_members = b"".join(make_gzip_member(random_bytes(300)) for _ in range(400))
    payloads = [
        random_bytes(size) + b"\x1f\x8b\x08" + random_bytes(20)
        for size in range(0, 9_000, 150)
    ]
    payloads[20], payloads[-1] = (
        nested_members,
        make_gzip_member(b"small and nested") * 30,
    )
    members = [make_gzip_member(payload, level=0) for payload in payloads]
    # Deliberately corrupt one gzip member.
    members[45] = members[45][:500] + b"?" * 9 + members[45][509:]
    (tmp_path / "one.warc.gz").write_bytes(b"".join(members))
    rows = read(spark, tmp_path, split_bytes)
    assert [row.payload for row in rows] == [*payloads[:45], None, *payloads[46:]]
    assert [row.length for row in rows] == list(map(len, members)) and rows[
        45
    ].record_type == "damaged"


def test_reads_truncated_archive_with_one_byte_splits(spark, tmp_path):
    (tmp_path / "cut.warc.gz").write_bytes(
        make_gzip_member(b"a") + make_gzip_member(b"") + make_gzip_member(b"lost")[:-5]
    )
    (tmp_path / "empty.warc.gz").touch()
    assert [(row.record_type, row.payload) for row in read(spark, tmp_path, 1)] == [
        ("resource", b"a"),
        ("resource", b""),
        ("damaged", None),
    ]


def test_empty_table_writes_no_archives_and_non_empty_folder_raises(spark, tmp_path):
    pages_df = spark.createDataFrame([], SCHEMA)
    assert read_archives(write_archives(pages_df, tmp_path, WHEN)).isEmpty()
    (tmp_path / "other").touch()
    with pytest.raises(FileExistsError):
        write_archives(pages_df, tmp_path, WHEN)
