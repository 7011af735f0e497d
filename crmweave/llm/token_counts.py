"""Count tokens with a finite-state transducer, processing the chunks of a text independently.

A chunk's entry state is not known in advance, so each chunk is reduced to a map from every entry
state to an exit state and a token count. These maps compose associatively, and a work-efficient
parallel prefix scan (Blelloch, 1990) over a text's maps gives the cumulative count after each chunk.
"""

from collections.abc import Sequence
from itertools import batched
from pathlib import Path
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame

from crmweave.llm.batches import (
    Columns,
    BatchTransform,
    with_batch_columns,
    offsets_to_slices,
    flatten_lists,
    values_of,
)
from crmweave.llm.documents import replicate_rows, select_texts
from crmweave.llm.transducer import (
    SEGMENT_PATTERN,
    SPACE_MARK,
    CountingTransducer,
    State,
    load_transducer,
)
from crmweave.operators.frames import aggregate, with_columns, repartition_across_cores
from crmweave.sources.storage import PathLike

CHUNK_CHARS = 4_096

# Texts with roughly this many chunks or more have their chunks repartitioned across the cluster.
_REPARTITION_CHUNK_THRESHOLD = 16

# The transducer's state and the number of tokens emitted so far.
ScanState = tuple[State, int]


class StateMap(NamedTuple):
    """A chunk's mapping from entry state to exit state and token count.

    The transducer resets at segment boundaries, so only the first segment, ``head``, depends on the
    entry state. The ``inner`` segments emit a fixed number of tokens, and the last segment, ``tail``,
    determines the exit state. A chunk that lies within one segment has no tail.
    """

    head: str
    inner: int
    tail: str | None

    @classmethod
    def of(cls, chunk: str, transducer: CountingTransducer) -> "StateMap":
        """Build the state map for one chunk."""
        segments = SEGMENT_PATTERN.findall(chunk.replace(SPACE_MARK, " "))
        if len(segments) < 2:
            return cls("".join(segments), 0, None)
        return cls(
            segments[0], sum(map(transducer.count_word, segments[1:-1])), segments[-1]
        )

    def then(self, other: "StateMap", transducer: CountingTransducer) -> "StateMap":
        """Compose this map with the map of the next chunk."""
        if self.tail is None:
            return other._replace(head=self.head + other.head)
        if other.tail is None:
            return self._replace(tail=self.tail + other.head)
        return StateMap(
            self.head,
            self.inner + transducer.count(self.tail + other.head) + other.inner,
            other.tail,
        )

    def apply(self, initial: ScanState, transducer: CountingTransducer) -> ScanState:
        """Return the state and cumulative token count after this chunk."""
        state, head_tokens = transducer.run(initial[0], self.head)
        if self.tail is None:
            return state, initial[1] + head_tokens
        exit_state, tail_tokens = transducer.run(transducer.start, self.tail)
        return (
            exit_state,
            initial[1] + head_tokens + state.lags[-1] + self.inner + tail_tokens,
        )


def prefix_scan(
    maps: Sequence[StateMap], initial: ScanState, transducer: CountingTransducer
) -> list[ScanState]:
    """Return the scan state after each chunk. The up-sweep composes map pairs; the down-sweep propagates states."""
    if len(maps) < 2:
        return [state_map.apply(initial, transducer) for state_map in maps]
    pairs = [left.then(right, transducer) for left, right in zip(maps[::2], maps[1::2])]
    pair_states = prefix_scan(pairs, initial, transducer)
    states = []
    for i, (prev_state, (left, *_)) in enumerate(
        zip([initial, *pair_states], batched(maps, 2))
    ):
        states += [left.apply(prev_state, transducer), *pair_states[i : i + 1]]
    return states


def _split_into_chunks(texts: DataFrame, chunk_chars: int) -> DataFrame:
    chunk_expr = f"posexplode_outer(regexp_extract_all(text, '(?s).{{1,{chunk_chars:d}}}', 0)) AS (place, chunk)"
    chunks = texts.selectExpr(
        "doc_id", "text_hash", "bigint(octet_length(text)) AS n_bytes", chunk_expr
    )
    is_long = f"n_bytes > {_REPARTITION_CHUNK_THRESHOLD * chunk_chars:d}"
    return chunks.filter(f"NOT ({is_long})").unionByName(
        repartition_across_cores(chunks.filter(is_long), "doc_id", "text_hash", "place")
    )


def count_tokens(
    docs: DataFrame, model_file: PathLike, chunk_chars: int = CHUNK_CHARS
) -> DataFrame:
    """Compute each row's ``n_bytes``, ``n_tokens`` and ``prefix_tokens`` (the counts if truncated after each chunk).

    Counts match SentencePiece for a BPE model with byte fallback, excluding BOS and EOS tokens;
    a literal ``<s>`` is treated as ordinary text. A null or empty text has no chunks and no tokens.
    Very long texts are counted in full across several tasks. Extra columns are ignored, whatever their names.
    Duplicate rows are preserved, and an empty input gives an empty result.
    """
    if chunk_chars < 1:
        raise ValueError(f"chunk_chars must be positive, not {chunk_chars}")
    broadcast_model = docs.sparkSession.sparkContext.broadcast(
        Path(model_file).read_bytes()
    )
    load_transducer(broadcast_model.value)

    def make_map_transform() -> BatchTransform:
        transducer = load_transducer(broadcast_model.value)
        return lambda batch: {
            "map": [
                StateMap.of(chunk or "", transducer)
                for chunk in values_of(batch["chunk"])
            ]
        }

    def make_scan_transform() -> BatchTransform:
        transducer = load_transducer(broadcast_model.value)

        def scan_batch(batch: pa.RecordBatch) -> Columns:
            flat_maps, offsets = flatten_lists(batch["maps"])
            maps = list(map(StateMap, *map(values_of, flat_maps.flatten())))
            initial = transducer.run(transducer.start, " ")
            scans = (
                prefix_scan(maps[span], initial, transducer)
                for span in offsets_to_slices(offsets)
            )
            return {
                "prefix_tokens": [
                    [emitted + state.lags[-1] for state, emitted in states]
                    for states in scans
                ]
            }

        return scan_batch

    chunks = _split_into_chunks(select_texts(docs), chunk_chars)
    mapped = with_batch_columns(
        chunks,
        make_map_transform,
        "map struct<head string, inner long, tail string>",
        ["chunk"],
    )
    maps_per_doc = aggregate(
        mapped,
        ["doc_id", "text_hash", "n_bytes"],
        copies="count_if(coalesce(place, 0) = 0)",
        maps="sort_array(collect_set(struct(place, map)) FILTER (WHERE place IS NOT NULL)).map",
    )
    scanned = with_batch_columns(
        maps_per_doc, make_scan_transform, "prefix_tokens array<long>", ["maps"]
    )
    return replicate_rows(
        with_columns(
            scanned, n_tokens="coalesce(try_element_at(prefix_tokens, -1), 0)"
        ),
        "copies",
    )
