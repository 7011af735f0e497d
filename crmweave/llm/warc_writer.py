"""Write pages as WARC 1.1 archives with one gzip member per record, deduplicating identical payloads."""

import base64
import gzip
import hashlib
import string
import uuid
from collections.abc import Iterator, Mapping
from datetime import UTC, datetime
from functools import partial
from itertools import chain
from typing import Any
from urllib.parse import quote

from pyspark import TaskContext
from pyspark.sql import DataFrame

from crmweave.llm.batches import (
    Batches,
    Columns,
    resolve_filesystem,
    map_tasks,
    validate_executor_path,
)
from crmweave.operators.frames import with_columns, select_columns
from crmweave.operators.keyed import lookup, with_group_aggregates
from crmweave.sources.storage import Folder, PathLike, materialize

# WARC profile URI for a revisit record whose payload is identical to an earlier record's.
_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)


def payload_digest(payload: bytes) -> str:
    """Return the Base32-encoded SHA-1 digest of a payload, as used in WARC headers."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _format_header(first_line: str, fields: Mapping[str, Any]) -> bytes:
    lines = (f"{name}: {value}" for name, value in fields.items() if value is not None)
    return "\r\n".join([first_line, *lines, "", ""]).encode()


def _make_record_id(page_id: int | None, digest: str) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{page_id}/{digest}').urn}>"


def _format_target_uri(url: str | None) -> str:
    return quote(url, safe=string.punctuation) if url else "about:blank"


def _record(page: Mapping[str, Any], date: str) -> bytes:
    """Serialize a page as a response record, or as a revisit record with the HTTP header and no body."""
    payload = page["payload"]
    original = page["original"]
    digest = payload_digest(payload)
    http_header = _format_header(
        "HTTP/1.1 200 OK",
        {"Content-Type": "text/html; charset=utf-8", "Content-Length": len(payload)},
    )
    block = http_header if original else http_header + payload
    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _make_record_id(page["page_id"], digest),
        "WARC-Date": date,
        "WARC-Target-URI": _format_target_uri(page["url"]),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Page-ID": page["page_id"],
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if original:
        fields |= {
            "WARC-Profile": _IDENTICAL_PAYLOAD_PROFILE,
            "WARC-Refers-To": _make_record_id(original["page_id"], digest),
            "WARC-Refers-To-Target-URI": _format_target_uri(original["url"]),
            "WARC-Refers-To-Date": date,
            "Refers-To-Page-ID": original["page_id"],
        }
    return _format_header("WARC/1.1", fields) + block + b"\r\n\r\n"


def _write_archive(
    batches: Batches, folder: str, date: str, level: int
) -> Iterator[Columns]:
    """Write a partition to a hidden temporary file and rename it, so a task retry replaces the whole archive."""
    first_batch = next(batches, None)
    if first_batch is None:
        return
    fs, root = resolve_filesystem(folder)
    fs.create_dir(root)
    filename = f"part-{TaskContext.get().partitionId():06d}.warc.gz"
    temp_path = f"{root}/_attempt-{uuid.uuid4().hex}"
    record_count = bytes_written = 0
    with fs.open_output_stream(temp_path, compression=None) as archive:
        for batch in chain([first_batch], batches):
            gzip_members = (
                gzip.compress(_record(page, date), level, mtime=0)
                for page in batch.to_pylist()
            )
            bytes_written += archive.write(b"".join(gzip_members))
            record_count += len(batch)
    fs.move(temp_path, f"{root}/{filename}")
    yield {
        "path": [f"{folder}/{filename}"],
        "length": [bytes_written],
        "records": [record_count],
    }


def _with_revisit_targets(pages: DataFrame, min_bytes: int) -> DataFrame:
    """Add the ``original`` that each duplicate page revisits. Compares digests to avoid shuffling payloads."""
    eligible = pages.filter(f"page_id IS NOT NULL AND length(payload) >= {min_bytes:d}")
    digests = materialize(
        select_columns(
            eligible,
            "page_id",
            "payload_hash",
            "url",
            digest="unhex(sha2(payload, 256))",
        )
    )
    duplicates = with_group_aggregates(
        digests,
        ["digest"],
        "page_id",
        "holders > 1",
        original="max(struct(page_id, url))",
        holders="count(*)",
    )
    revisits = select_columns(
        duplicates.filter("page_id < original.page_id"),
        "page_id",
        "payload_hash",
        "original",
    ).distinct()
    return lookup(pages, materialize(revisits), ["page_id", "payload_hash"])


def write_archives(
    pages: DataFrame,
    folder: PathLike,
    fetched_at: datetime,
    min_revisit_bytes: int = 0,
    level: int = 4,
) -> DataFrame:
    """Write one record per page to a new folder and return each archive's ``path``, ``length`` and ``records``.

    ``pages`` must have ``page_id``, ``url`` and ``html``; other columns are ignored. Identical payloads
    of at least ``min_revisit_bytes`` are deduplicated: the page with the largest id is written as a
    response record and the others as revisit records. A page with a null id is always a response.

    A null ``html`` becomes an empty payload, a missing URL becomes ``about:blank``, and invalid URL
    characters are percent-encoded. Duplicate rows produce duplicate records, pages are never split
    across records, and an empty input produces no archives.
    """
    target = Folder(pages.sparkSession, folder)
    if target.names():
        raise FileExistsError(f"{target.path} is not empty")
    validate_executor_path(target.qualified())
    payloads = select_columns(
        pages, "page_id", "url", payload="binary(coalesce(html, ''))"
    )
    with_revisits = _with_revisit_targets(
        with_columns(payloads, payload_hash="xxhash64(payload)"), min_revisit_bytes
    )
    date = fetched_at.astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    write_partition = partial(
        _write_archive, folder=target.qualified(), date=date, level=level
    )
    return materialize(
        map_tasks(
            with_revisits.drop("payload_hash"),
            write_partition,
            "path string, length long, records long",
        )
    )
