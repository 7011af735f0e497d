"""Parallel reader for large CSV and TSV files whose quoted cells may contain line breaks.

Spark splits a text file at line breaks, so a task cannot know whether its first line starts inside a
quoted cell. Each block of lines is therefore parsed speculatively for both cases, recording how many records
end in it and whether it ends inside quotes. A block preserves, flips or resets the quote state, which
generalizes quote parity to handle literal quotes in unquoted cells, as in ``5" disk``. A prefix scan over
these summaries gives each block its actual start state and first row number. Only records that span a block
boundary are then reassembled with a shuffle.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from crmweave.functions.sql import case_when, let, literal, matches, struct_of
from crmweave.operators.frames import (
    aggregate,
    with_columns,
    with_columns_no_inline,
    select_columns,
    union_all,
)
from crmweave.operators.keyed import lookup
from crmweave.operators.scans import Scan
from crmweave.sources.storage import uri_to_glob, materialize

BLOCK_BYTES = 256 << 10

# Identifies a file version: the key changes when the file is modified.
FILE_KEY_TEMPLATE = "xxhash64({path}, {modified})"

_BLOCK_KEY = ["file_key", "split", "block"]
_LINE_END_PATTERN = r"\r\n|\r|\n"


class _CsvDialect:
    """SQL builders for CSV parsing. Only a leading quote opens a quoted cell, and quotes inside one are doubled."""

    def __init__(self, delimiter: str):
        unclosed_cell = r'"(?:[^"]++|"")*+'
        self._delimiter = delimiter
        self._cell = rf'(?:{unclosed_cell}"|(?!")[^{delimiter}\r\n]*+)'
        leading_cells = f"(?:{self._cell}{delimiter})*+"
        self._record = f"{leading_cells}{self._cell}(?:{_LINE_END_PATTERN})"
        self._unfinished = leading_cells + unclosed_cell

    def pieces(self, in_quotes: str) -> str:
        """Split a block's ``text`` into records plus any remainder, prepending a quote if it starts inside quotes."""
        pattern = literal(rf"\G(?:{self._record}|(?s:.++))")
        return f"""regexp_extract_all(concat(IF({in_quotes}, '"', ''), text), {pattern}, 0)"""

    def outcome(self, in_quotes: str) -> str:
        """Summarize a block: its count of record ``ends``, and whether the last record is ``open`` or ``broken``."""
        is_open = f"NOT {matches('last', self._record)}"
        can_continue = matches("last", self._unfinished)
        summary = struct_of(
            ends="size(pieces) - int(open)",
            open="open",
            broken=f"open AND NOT {can_continue}",
        )
        return let(
            "pieces",
            self.pieces(in_quotes),
            let("last", "element_at(pieces, -1)", let("open", is_open, summary)),
        )

    def cells(self, record: str) -> str:
        """Split a complete record into unquoted cells."""
        pattern = literal(rf"\G({self._cell})(?:{self._delimiter}|{_LINE_END_PATTERN})")
        unquote_expr = """IF(startswith(cell, '"'), replace(substring(cell, 2, length(cell) - 2), '""', '"'), cell)"""
        return f"transform(regexp_extract_all({record}, {pattern}, 1), cell -> {unquote_expr})"


def _read_blocks(
    spark: SparkSession, uris: Sequence[str], block_bytes: int
) -> DataFrame:
    """Concatenate the lines of each input split into numbered blocks of ``text``, without a shuffle."""

    def concat_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first_block = 0
        for batch in batches:
            lines = pc.binary_join_element_wise(batch["line"], b"", b"\n")
            byte_range_ids = (
                np.cumsum(pc.binary_length(lines).to_numpy()) // block_bytes
            )
            diffs = np.diff(
                [
                    batch["file_key"].to_numpy(),
                    batch["split"].to_numpy(),
                    byte_range_ids,
                ]
            )
            starts = np.flatnonzero(np.append(True, diffs.any(axis=0)))
            texts = pc.binary_join(
                pa.ListArray.from_arrays(np.append(starts, len(lines)), lines), b""
            )
            block_ids = pa.array(first_block + np.arange(len(starts)))
            yield batch.drop_columns("line").take(starts).append_column(
                "block", block_ids
            ).append_column("text", texts)
            first_block += len(starts)

    lines = select_columns(
        spark.read.text([uri_to_glob(uri) for uri in uris], lineSep="\n"),
        file_key=FILE_KEY_TEMPLATE.format(
            path="_metadata.file_path", modified="_metadata.file_modification_time"
        ),
        split="_metadata.file_block_start",
        line="binary(value)",
    )
    blocks = lines.mapInArrow(
        concat_lines, "file_key long, split long, block long, text binary"
    )
    return with_columns(blocks, text="string(text)")


def _resolve_block_starts(blocks: DataFrame) -> DataFrame:
    """Resolve each block's initial quote state (``is_inside``), the matching ``outcome`` and its ``first_record``."""
    resets_state = "outside.open = inside.open"
    in_quotes = "(coalesce(flips, 0) ^ coalesce(fixed.state, 0)) = 1"
    scan = (
        Scan.of(blocks.drop("text"), ["file_key"], ["split", "block"])
        .running(exclusive=True, flips="bit_xor(int(outside.open AND NOT inside.open))")
        # A block that resets the quote state also cancels all preceding flips.
        .then(
            lambda df: with_columns(df, state="int(outside.open) ^ coalesce(flips, 0)")
        )
        .running(
            exclusive=True,
            fixed=f"max(IF({resets_state}, struct(split, block, state), NULL))",
        )
        .then(
            lambda df: with_columns(
                df, is_inside=in_quotes, outcome=f"IF({in_quotes}, inside, outside)"
            )
        )
        .running(records="sum(outcome.ends)")
    )
    return select_columns(
        scan.rows,
        *_BLOCK_KEY,
        "is_inside",
        "is_text",
        "outcome",
        first_record="records - outcome.ends",
    )


def _get_file_errors(block_starts: DataFrame) -> DataFrame:
    error_expr = case_when(
        [
            ("NOT bool_and(is_text)", "'the file is not UTF-8'"),
            ("bool_or(outcome.broken)", "'text follows a closing quote'"),
            (
                "max_by(outcome.open, struct(split, block))",
                "'the file ends inside a quoted cell'",
            ),
            (f"sum(outcome.ends) >= {2**31}", "'the file has too many rows to number'"),
        ]
    )
    return aggregate(block_starts, ["file_key"], error=error_expr).filter(
        "error IS NOT NULL"
    )


def read_split_files(
    spark: SparkSession,
    uris: Sequence[str],
    delimiter: str,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Read files as chunks of ``file_key``, ``header``, ``first_row_no`` and ``rows``, or report an ``error``.

    Rows, row numbers and malformed-file detection are the same as if a single task had parsed each
    file. A header-only file yields one chunk with no rows. Each record must fit in a single task.
    """
    dialect = _CsvDialect(delimiter)
    summary_exprs = {
        "outside": dialect.outcome("false"),
        "inside": dialect.outcome("true"),
        "is_text": "is_valid_utf8(text)",
    }
    blocks = materialize(
        with_columns_no_inline(_read_blocks(spark, uris, block_bytes), **summary_exprs)
    )
    block_starts = materialize(_resolve_block_starts(blocks))
    errors = materialize(_get_file_errors(block_starts))
    valid_starts = with_columns(
        lookup(block_starts, errors, ["file_key"], "left_anti"),
        has_head="is_inside OR first_record = 0",
    )

    def split_blocks(selected_starts: DataFrame) -> DataFrame:
        return with_columns_no_inline(
            select_columns(blocks, *_BLOCK_KEY, "text").join(
                selected_starts, _BLOCK_KEY
            ),
            pieces=dialect.pieces("is_inside"),
        )

    # Treat the header like a boundary-spanning record so it can be looked up without splitting the blocks again.
    fragment_indices = "array_distinct(array_compact(array(IF(has_head, 0, NULL), IF(outcome.open, outcome.ends, NULL))))"
    fragments = select_columns(
        with_columns(
            split_blocks(valid_starts.filter("has_head OR outcome.open")),
            slot=f"explode({fragment_indices})",
        ),
        *_BLOCK_KEY,
        record_no="first_record + slot",
        text="substring(pieces[slot], IF(is_inside AND slot = 0, 2, 1))",
    )
    concat_expr = (
        "array_join(sort_array(collect_list(struct(split, block, text))).text, '')"
    )
    reassembled_df = materialize(
        aggregate(fragments, ["file_key", "record_no"], record=concat_expr)
    )

    records_expr = "IF(record_no = 0, array(), array(record))"
    boundary_records = select_columns(
        reassembled_df, "file_key", first="greatest(record_no, 1)", records=records_expr
    )
    interior_records = select_columns(
        split_blocks(valid_starts.filter("outcome.ends > int(has_head)")),
        "file_key",
        first="first_record + int(has_head)",
        records="slice(pieces, 1 + int(has_head), outcome.ends - int(has_head))",
    )
    headers = materialize(
        select_columns(
            reassembled_df.filter("record_no = 0"),
            "file_key",
            header=dialect.cells("record"),
        )
    )
    chunks = select_columns(
        lookup(
            interior_records.unionByName(boundary_records),
            headers,
            ["file_key"],
            "inner",
        ),
        "file_key",
        "header",
        first_row_no="int(first)",
        rows=f"transform(records, record -> {dialect.cells('record')})",
    )
    return union_all([chunks, errors])
