"""Read gzipped WARC archives in byte-range splits, so that many tasks can read one large archive.

Each task scans its split for the gzip magic bytes and decodes each candidate's header to check that it
is a record. It owns the records that start in its split, and reads past the end to finish the last one.
"""

import re
import zlib
from collections.abc import Iterator
from typing import Any, NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from crmweave.llm.batches import (
    BATCH_BYTES,
    Batches,
    Columns,
    resolve_filesystem,
    map_tasks,
)
from crmweave.llm.warc_writer import payload_digest
from crmweave.operators.frames import with_columns, select_columns
from crmweave.session import get_target_parallelism
from crmweave.sources.storage import PathLike

SPLIT_BYTES = 16 << 20
_MIN_SPLIT_BYTES = 512 << 10
_RANGES_PER_CORE = 4

_GZIP_MAGIC = b"\x1f\x8b\x08"
_READ_BYTES = 16 << 10
_WINDOW_BYTES = 1 << 20

# Maximum size of a stored (uncompressed) deflate block, after which deflate inserts another block header.
_STORED_BLOCK_BYTES = 65_535

_RECORD_COLUMNS = {
    "path": "string",
    "offset": "long",
    "length": "long",
    "record_type": "string",
    "record_id": "string",
    "url": "string",
    "page_id": "long",
    "refers_to": "long",
    "payload_bytes": "long",
    "payload_digest": "string",
    "headers": "map<string,string>",
    "payload": "binary",
}


class _GzipMember(NamedTuple):
    start: int
    end: int
    headers: dict[str, str]
    block: bytes


def _parse_header(message: bytes) -> tuple[dict[str, str], bytes]:
    """Split a WARC or HTTP message into its header fields, keyed by lowercase name, and its body."""
    header, _, body = message.partition(b"\r\n\r\n")
    unfolded = re.sub(r"\r\n[ \t]+", " ", header.decode(errors="replace"))
    fields = (line.partition(":") for line in unfolded.split("\r\n")[1:])
    return {name.lower(): value.strip() for name, _, value in fields}, body


def _number(text: str | None) -> int | None:
    is_int64 = (
        text is not None
        and re.fullmatch(r"-?[0-9]{1,19}", text)
        and -(2**63) <= int(text) < 2**63
    )
    return int(text) if is_int64 else None


class _ArchiveReader:
    """Reads an open archive through a bounded buffer."""

    def __init__(self, file: pa.NativeFile):
        self._file, self.size = file, file.size()
        self._window_start, self._window = 0, b""

    def _read(self, offset: int) -> bytes:
        end = min(offset + _READ_BYTES, self.size)
        if offset < self._window_start or end > self._window_start + len(self._window):
            self._window_start, self._window = offset, self._file.read_at(
                min(_WINDOW_BYTES, self.size - offset), offset
            )
        return self._window[offset - self._window_start : end - self._window_start]

    def _member_at(self, start: int) -> _GzipMember | None:
        """Return the record at offset ``start``, or None if its header, length or checksum is invalid."""
        decompressor = zlib.decompressobj(wbits=31)
        record = bytearray()
        offset = start
        while not decompressor.eof:
            compressed = self._read(offset)
            try:
                record += decompressor.decompress(compressed)
            except zlib.error:
                return None
            if not compressed or not b"WARC/".startswith(record[:5]):
                return None
            offset += len(compressed)
        headers, body = _parse_header(bytes(record))
        length = _number(headers.get("content-length"))
        if (
            "warc-type" not in headers
            or length is None
            or not 0 <= length <= len(body)
            or body[length:].strip()
        ):
            return None
        return _GzipMember(
            start, offset - len(decompressor.unused_data), headers, body[:length]
        )

    def next_member(self, offset: int, end: int) -> _GzipMember | None:
        """Return the first valid record that starts in ``[offset, end)``, if any."""
        while offset < end:
            magic_pos = self._read(offset).find(_GZIP_MAGIC)
            if magic_pos < 0:
                offset += _READ_BYTES - len(_GZIP_MAGIC) + 1
            elif offset + magic_pos < end and (
                member := self._member_at(offset + magic_pos)
            ):
                return member
            else:
                offset += magic_pos + 1
        return None

    def _is_outermost(self, member: _GzipMember) -> bool:
        """Check that consecutive records from ``member`` reach EOF or run too long to be nested in a payload."""
        current: _GzipMember | None = member
        while (
            current
            and current.end < self.size
            and current.end - member.start <= _STORED_BLOCK_BYTES
        ):
            current = self._member_at(current.end)
        return current is not None

    def boundary(self, offset: int, end: int) -> int | None:
        """Return the first confirmed record boundary in ``[offset, end)``, skipping records of nested archives."""
        if offset == 0:
            return 0
        while member := self.next_member(offset, end):
            if self._is_outermost(member):
                return member.start
            offset = member.start + 1
        return None


def _parse_record(member: _GzipMember) -> dict[str, Any]:
    headers = member.headers
    is_http = headers.get("content-type", "").startswith("application/http")
    http_headers, payload = (
        _parse_header(member.block) if is_http else ({}, member.block)
    )
    if headers["warc-type"] == "revisit":
        digest = headers.get("warc-payload-digest", "").rpartition(":")[2] or None
        payload_fields = {
            "payload_bytes": _number(http_headers.get("content-length")),
            "payload_digest": digest,
        }
    else:
        payload_fields = {
            "payload_bytes": len(payload),
            "payload_digest": payload_digest(payload),
            "payload": payload,
        }
    return payload_fields | {
        "offset": member.start,
        "length": member.end - member.start,
        "record_type": headers["warc-type"],
        "record_id": headers.get("warc-record-id"),
        "url": headers.get("warc-target-uri"),
        "page_id": _number(headers.get("page-id")),
        "refers_to": _number(headers.get("refers-to-page-id")),
        "headers": headers,
    }


def _read_split_records(path: str, start: int, end: int) -> Iterator[dict[str, Any]]:
    """Yield the records from the first boundary in a split up to the first boundary after it."""
    filesystem, file_path = resolve_filesystem(path)
    with filesystem.open_input_file(file_path) as file:
        reader = _ArchiveReader(file)
        offset = reader.boundary(start, end)
        if offset is None:
            return
        stop = reader.boundary(end, reader.size) or reader.size
        while offset < stop:
            member = reader.next_member(offset, stop)
            skipped_bytes = (member.start if member else stop) - offset
            if skipped_bytes:
                yield {
                    "path": path,
                    "offset": offset,
                    "length": skipped_bytes,
                    "record_type": "damaged",
                }
            if member:
                yield _parse_record(member) | {"path": path}
            offset = member.end if member else stop


def _read_ranges(batches: Batches) -> Iterator[Columns]:
    rows, buffered_bytes = [], 0
    for split in (split for batch in batches for split in batch.to_pylist()):
        for row in _read_split_records(**split):
            rows.append(row)
            buffered_bytes += row["length"] + len(row.get("payload", b""))
            if buffered_bytes >= BATCH_BYTES:
                yield {
                    name: [row.get(name) for row in rows] for name in _RECORD_COLUMNS
                }
                rows, buffered_bytes = [], 0
    yield {name: [row.get(name) for row in rows] for name in _RECORD_COLUMNS}


def list_archives(spark: SparkSession, folder: PathLike) -> DataFrame:
    """Recursively list the ``path`` and ``length`` of every ``.warc.gz`` file under ``folder``."""
    files = spark.read.load(
        str(folder), "binaryFile", pathGlobFilter="*.warc.gz", recursiveFileLookup=True
    )
    return select_columns(files, "path", "length")


def read_archives(archives: DataFrame, split_bytes: int | None = None) -> DataFrame:
    """Read the archives listed by ``path`` and ``length`` into a DataFrame with one row per record.

    Each row has the record's ``path``, ``offset`` and compressed ``length``, its ``record_type``, ``record_id``,
    ``url`` and all ``headers``, and its ``payload`` with ``payload_bytes`` and ``payload_digest``. A revisit record
    has no payload and reports the size and digest of the payload it references. ``page_id`` and ``refers_to``
    are populated for archives written by ``write_archives``.

    Each byte range that is not a gzip member containing one complete record produces a row of type
    ``damaged``. Empty files, null paths and duplicate listings are ignored. The result does not depend
    on ``split_bytes``, which by default gives each core several splits.
    """
    if split_bytes is not None and split_bytes < 1:
        raise ValueError(f"split_bytes must be positive, not {split_bytes}")
    files = (
        select_columns(archives, "path", "length")
        .filter("path IS NOT NULL AND length > 0")
        .distinct()
    )
    total_bytes = files.selectExpr("coalesce(sum(length), 0)").first()[0]
    num_cores = get_target_parallelism(archives.sparkSession)
    split_size = split_bytes or min(
        max(total_bytes // (_RANGES_PER_CORE * num_cores), _MIN_SPLIT_BYTES),
        SPLIT_BYTES,
    )
    starts = with_columns(
        files, start=f"explode(sequence(0L, length - 1, {split_size:d}L))"
    )
    splits = select_columns(
        starts, "path", "start", end=f"least(start + {split_size:d}L, length)"
    )
    num_partitions = max(num_cores, total_bytes // max(split_size, SPLIT_BYTES))
    schema = ", ".join(
        f"{name} {data_type}" for name, data_type in _RECORD_COLUMNS.items()
    )
    return map_tasks(splits.repartition(num_partitions), _read_ranges, schema)
