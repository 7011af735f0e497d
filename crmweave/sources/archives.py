"""Split ZIP archives into one row per member so that separate tasks can decompress them.

Listing an archive decompresses nothing. Each member's raw bytes are wrapped in a single-member
archive that any task can decode, with the same integrity checks as the original archive.
"""

import io
from bisect import bisect_right
from collections.abc import Iterator
from zipfile import ZipFile

import pyarrow as pa

from crmweave.sources.decoding import DECODE_ERRORS, is_csv_member

_MEMBER_ARROW_SCHEMA = pa.schema(
    [
        ("member_no", pa.int32()),
        ("member_name", pa.string()),
        ("member_bytes", pa.int64()),
        ("file_bytes", pa.binary()),
    ]
)

MEMBER_SCHEMA = (
    "member_no int, member_name string, member_bytes bigint, file_bytes binary"
)


def _iter_csv_members(content: bytes) -> Iterator[dict]:
    """Yield an archive's CSV members, or the whole archive as member 0 if its central directory is unreadable."""
    try:
        archive = ZipFile(io.BytesIO(content))
    except DECODE_ERRORS:
        yield {"member_no": 0, "file_bytes": content}
        return
    offsets = [
        *sorted(
            {archive.start_dir, *(entry.header_offset for entry in archive.infolist())}
        ),
        None,
    ]
    for member_no, entry in enumerate(filter(is_csv_member, archive.infolist()), 1):
        start, buffer = entry.header_offset, io.BytesIO()
        # A corrupt central directory can give a negative offset, which would slice from the end of the archive.
        if start >= 0:
            buffer.write(
                content[
                    start : offsets[bisect_right(offsets, start, hi=len(offsets) - 1)]
                ]
            )
        entry.header_offset = 0
        with ZipFile(buffer, "w") as wrapper:
            wrapper.infolist().append(entry)
        size = min(entry.file_size, 2**63 - 1)
        yield {
            "member_no": member_no,
            "member_name": entry.filename,
            "member_bytes": size,
            "file_bytes": buffer.getvalue(),
        }


def list_members(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Expand ``file_bytes`` into one row per CSV member, repeating the other columns. For ``mapInArrow``."""
    for batch in batches:
        metadata = batch.drop_columns("file_bytes")
        for index, content in enumerate(batch["file_bytes"]):
            for member in _iter_csv_members(content.as_py() or b""):
                member_batch = pa.RecordBatch.from_pylist(
                    [member], _MEMBER_ARROW_SCHEMA
                )
                column_names = metadata.column_names + member_batch.column_names
                yield pa.record_batch(
                    metadata.slice(index, 1).columns + member_batch.columns,
                    column_names,
                )
