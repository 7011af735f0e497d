"""BPE encoding that deduplicates text chunks, so a chunk shared by documents is encoded once per corpus.

Texts are split by content-defined chunking with a rolling hash, so duplicates and shared passages get the same
chunk boundaries regardless of their offset. The corpus is scanned three times and never shuffled:

1. Each input partition emits its chunk digests, and Spark finds the duplicates.
2. Each repeated chunk is encoded by one partition, and its token ids are sent to all partitions that contain it.
3. Each partition encodes its remaining chunks and fixes the tokenization at chunk boundaries.

Chunks are looked up by digest. If partitioning changes between scans, reuse drops but the token ids stay correct.
"""

from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame
from xxhash import xxh3_64_intdigest, xxh3_128_digest

from crmweave.llm.batches import (
    Batches,
    Columns,
    BatchTransform,
    get_byte_buffer,
    with_batch_columns,
    map_batches,
    map_tasks,
    share,
    read_shared_batches,
    offsets_to_slices,
    values_of,
)
from crmweave.llm.byte_bpe import ID_BYTES, load_byte_bpe, parse_tokenizer_config
from crmweave.operators.frames import aggregate, select_columns
from crmweave.operators.keyed import lookup
from crmweave.sources.storage import PathLike, free_materialized, materialize

CHUNK_BYTES = 512

# Both the rolling hash's width in bits and its window size in bytes.
_GEAR_WINDOW = 16
_GEAR_TABLE = np.array(
    [xxh3_64_intdigest(bytes([byte])) % 2**_GEAR_WINDOW for byte in range(256)],
    np.uint16,
)


def split_into_chunks(texts: pa.Array, chunk_bytes: int) -> list[list[bytes]]:
    """Split each text into UTF-8 chunks of about ``chunk_bytes``, at character boundaries chosen by a gear hash."""
    data, offsets = get_byte_buffer(texts.fill_null(""))
    hashes, shift = _GEAR_TABLE.take(data), 1
    while shift < _GEAR_WINDOW:
        hashes[shift:] += hashes[:-shift] << shift
        shift *= 2
    candidates = np.flatnonzero(hashes <= (2**_GEAR_WINDOW - 1) // chunk_bytes)
    candidates = candidates[data[candidates] & 0xC0 != 0x80]
    # Drop candidates whose window overlaps the previous text, or that are too close together, as in a repeated word.
    candidates = candidates[
        candidates - offsets[np.searchsorted(offsets, candidates, "right") - 1]
        >= _GEAR_WINDOW
    ]
    boundaries = np.union1d(candidates, offsets)
    boundaries = np.union1d(
        boundaries[np.diff(boundaries, prepend=0) > chunk_bytes // 8], offsets
    )
    raw = data.tobytes()
    chunks = [raw[span] for span in offsets_to_slices(boundaries)]
    return [
        chunks[span] for span in offsets_to_slices(np.searchsorted(boundaries, offsets))
    ]


def _read_task_partition(path: str) -> Batches:
    return read_shared_batches(f"{path}/part={TaskContext.get().partitionId()}")


def _encode_repeated_chunks(
    texts: DataFrame, tokenizer_config: Broadcast, chunk_bytes: int
) -> str:
    """Encode each repeated chunk once, and return the path of the token id cache, partitioned by input partition."""

    def list_digests(batch: pa.RecordBatch) -> Columns:
        digests = [
            xxh3_128_digest(chunk)
            for text in split_into_chunks(batch["text"], chunk_bytes)
            for chunk in text
        ]
        return {
            "digest": digests,
            "part": np.full(len(digests), TaskContext.get().partitionId()),
        }

    def encode_assigned_chunks(batches: Batches) -> Iterator[Columns]:
        tokenizer = load_byte_bpe(tokenizer_config.value)
        pending = {
            digest
            for batch in _read_task_partition(assignments_path)
            for digest in values_of(batch["digest"])
        }
        for batch in batches:
            by_digest = {
                xxh3_128_digest(chunk): chunk
                for text in split_into_chunks(batch["text"], chunk_bytes)
                for chunk in text
            }
            matched = list(pending & by_digest.keys())
            pending.difference_update(matched)
            yield {
                "digest": matched,
                "ids": [tokenizer.encode(by_digest[digest]) for digest in matched],
            }

    digests_df = materialize(
        map_batches(texts, list_digests, "digest binary, part int")
    )
    owners_df = aggregate(
        digests_df,
        ["digest"],
        part="min_by(part, xxhash64(digest, part))",
        uses="count(*)",
    )
    assignments_path = share(
        owners_df.filter("uses > 1").drop("uses").hint("rebalance", "part"), "part"
    )
    encoded_df = materialize(
        map_tasks(texts, encode_assigned_chunks, "digest binary, ids binary")
    )
    cache_path = share(
        lookup(digests_df.distinct(), encoded_df, ["digest"], "inner").hint(
            "rebalance", "part"
        ),
        "part",
    )
    free_materialized(digests_df, encoded_df)
    return cache_path


def _broadcast_tokenizer_config(df: DataFrame, tokenizer_file: PathLike) -> Broadcast:
    tokenizer_config = Path(tokenizer_file).read_text(encoding="utf-8")
    parse_tokenizer_config(tokenizer_config)
    return df.sparkSession.sparkContext.broadcast(tokenizer_config)


def encode_documents(
    docs_df: DataFrame, tokenizer_file: PathLike, chunk_bytes: int = CHUNK_BYTES
) -> DataFrame:
    """Replace ``text`` with ``token_ids``, and add ``n_tokens`` and ``reused_bytes`` (the size of the shared chunks).

    The ids match the output of the ``tokenizers`` library for the full text without added special tokens,
    packed as little-endian unsigned 32-bit integers. Null or empty text yields no tokens, and there is no
    length limit. Row order, duplicate rows and other columns are preserved, except that existing columns
    with the same name as an output column are overwritten. Empty input returns an empty result.
    """
    if chunk_bytes < 8:
        raise ValueError(f"chunk_bytes must be at least 8, not {chunk_bytes}")
    tokenizer_config = _broadcast_tokenizer_config(docs_df, tokenizer_file)
    cache_path = _encode_repeated_chunks(
        select_columns(docs_df, "text"), tokenizer_config, chunk_bytes
    )

    def init_task() -> BatchTransform:
        tokenizer = load_byte_bpe(tokenizer_config.value)
        token_cache = {}
        for batch in _read_task_partition(cache_path):
            token_cache.update(zip(values_of(batch["digest"]), values_of(batch["ids"])))

        def encode_batch(batch: pa.RecordBatch) -> Columns:
            token_ids, reused = [], []
            for chunks in split_into_chunks(batch["text"], chunk_bytes):
                lookups = [
                    (chunk, token_cache.get(xxh3_128_digest(chunk))) for chunk in chunks
                ]
                token_ids.append(
                    tokenizer.join(
                        [ids or tokenizer.encode(chunk) for chunk, ids in lookups]
                    )
                )
                reused.append(sum(len(chunk) for chunk, ids in lookups if ids))
            return {
                "token_ids": token_ids,
                "n_tokens": [len(ids) // ID_BYTES for ids in token_ids],
                "reused_bytes": reused,
            }

        return encode_batch

    return with_batch_columns(
        docs_df,
        init_task,
        "token_ids binary, n_tokens long, reused_bytes long",
        consumed=["text"],
    )


def decode_documents(encoded_df: DataFrame, tokenizer_file: PathLike) -> DataFrame:
    """Decode the packed ``token_ids``, including special tokens, into a new or overwritten ``text`` column.

    Null ids decode to an empty string. Unknown ids are skipped, and a truncated character decodes to U+FFFD.
    """
    tokenizer_config = _broadcast_tokenizer_config(encoded_df, tokenizer_file)

    def init_task() -> BatchTransform:
        tokenizer = load_byte_bpe(tokenizer_config.value)
        return lambda batch: {
            "text": tokenizer.decode(batch["token_ids"].fill_null(b""))
        }

    return with_batch_columns(encoded_df, init_task, "text string")
