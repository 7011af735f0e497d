"""Decode landed CSV, TSV, ZIP and workbook files into chunks of string rows.

A chunk holds up to a few hundred ``rows`` and their ``header``. Expressions that depend only on
the header are evaluated once per chunk, before the rows are exploded.

Most files are decoded by a single task. Members of a large archive are distributed across separate
tasks, and a large CSV or TSV file that was landed in place is read by one task per split.
"""

from collections.abc import Iterable

from pyspark import cloudpickle
from pyspark.sql import DataFrame

from crmweave.functions.sql import first_matching_label, literal, is_in
from crmweave.operators.frames import (
    aggregate,
    with_columns,
    select_columns,
    repartition_across_cores,
    repartition_small_source,
    union_all,
)
from crmweave.operators.keyed import lookup
from crmweave.operators.scans import Scan
from crmweave.sources import archives, decoding, split_csv
from crmweave.sources.meters import Meter
from crmweave.sources.storage import materialize, get_modified_millis
from crmweave.sources.tables import Output

# Pickle the decoders by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(decoding)
cloudpickle.register_pickle_by_value(archives)

# Session config key for the size above which archive members are unpacked in parallel. Does not affect results.
LARGE_ARCHIVE_BYTES = "spark.crmweave.largeArchiveBytes"
_DEFAULT_LARGE_ARCHIVE = 8 << 20

FILE_FORMAT_EXPR = "lower(substring_index(file_name, '.', -1))"

# Sort columns that put file rows in arrival order.
LANDING_ORDER = ("landed_at", "file_id", "row_no")

# JSON representation of a row, as stored in quarantine tables.
RAW_ROW_EXPR = "to_json(struct(header, cells))"

_FILE_METADATA_COLUMNS = ("file_id", "target_table", "file_name", "landed_at", "format")
_CHUNK_SCHEMA = (
    "header array<string>, first_row_no int, rows array<array<string>>, error string"
)
_MEMBER_KEY = ["file_id", "member_no"]


def filter_by_kind(files: DataFrame, kind: str) -> DataFrame:
    """Filter landed files by kind: a source system ``export`` or a user ``upload``."""
    return files.filter(f"kind = {literal(kind)}")


def filter_by_target_tables(files: DataFrame, table_names: Iterable[str]) -> DataFrame:
    """Return the landed files that target any of the given tables."""
    return files.filter(is_in("target_table", table_names))


def _metadata_ddl(files: DataFrame) -> str:
    return files.drop("file_bytes").schema.toNullable().toDDL()


def _decode_files(files: DataFrame) -> DataFrame:
    """Decode ``file_bytes`` into chunks according to ``format``. The last chunk of a corrupt file has an ``error``."""
    return files.mapInArrow(
        decoding.decode_batches, f"{_metadata_ddl(files)}, {_CHUNK_SCHEMA}"
    )


def unpack_archives(files: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Decode the archives' CSV members in parallel and return a member manifest and the chunks.

    The manifest has each member's row count (``data_rows``), row offset in its archive (``rows_before``) and any ``error``.
    """
    archives_df = select_columns(
        with_columns(files, format=FILE_FORMAT_EXPR),
        *_FILE_METADATA_COLUMNS,
        "file_bytes",
    )
    members = archives_df.mapInArrow(
        archives.list_members, f"{_metadata_ddl(archives_df)}, {archives.MEMBER_SCHEMA}"
    )
    chunks = materialize(
        with_columns(
            _decode_files(repartition_across_cores(members, *_MEMBER_KEY)),
            data_rows="size(rows)",
        )
    )
    member_stats = aggregate(
        chunks,
        [*_MEMBER_KEY, "member_name", "member_bytes"],
        data_rows="sum(data_rows)",
        error="max(error)",
    )
    running_totals = (
        Scan.of(materialize(member_stats), ["file_id"], ["member_no"])
        .running(rows_before="sum(data_rows)")
        .rows
    )
    manifest = materialize(
        with_columns(running_totals, rows_before="int(rows_before - data_rows)")
    )
    chunks_with_offsets = lookup(
        chunks,
        select_columns(manifest, *_MEMBER_KEY, "rows_before"),
        _MEMBER_KEY,
        "inner",
    )
    renumbered_chunks = with_columns(
        chunks_with_offsets, first_row_no="first_row_no + rows_before"
    )
    return manifest, select_columns(
        renumbered_chunks,
        *_FILE_METADATA_COLUMNS,
        "member_no",
        "header",
        "first_row_no",
        "rows",
        "error",
    )


def _read_from_paths(files: DataFrame) -> DataFrame:
    """Read files into chunks from their ``file_path``. As in any Spark read, only file metadata reaches the driver."""
    spark = files.sparkSession
    key_expr = split_csv.FILE_KEY_TEMPLATE.format(
        path="file_path", modified="landed_at"
    )
    metadata_df = materialize(
        select_columns(files, *_FILE_METADATA_COLUMNS, "file_path", file_key=key_expr)
    )
    file_infos = (
        select_columns(
            metadata_df,
            "file_key",
            "file_path",
            "format",
            millis="unix_millis(landed_at)",
        )
        .distinct()
        .collect()
    )
    stale_keys = {
        file.file_key
        for file in file_infos
        if get_modified_millis(spark, file.file_path) != file.millis
    }
    chunk_dfs = [
        with_columns(
            metadata_df.filter(is_in("file_key", stale_keys)),
            error="'the file is gone, or changed after it landed'",
        )
    ]
    for file_format, delimiter in decoding.DELIMITERS.items():
        if uris := [
            file.file_path
            for file in file_infos
            if file.format == file_format and file.file_key not in stale_keys
        ]:
            chunk_dfs.append(
                lookup(
                    split_csv.read_split_files(spark, uris, delimiter),
                    metadata_df,
                    ["file_key"],
                    "inner",
                )
            )
    return union_all(chunk_dfs).drop("file_key", "file_path")


def stage_files(files: DataFrame, out: Output, by_table: bool = False) -> DataFrame:
    """Decode files once, write the failures to ``unreadable_files``, and return the readable files' chunks.

    With ``by_table``, chunks are partitioned by target table so ``get_table_chunks`` can prune partitions.
    """

    def stage_chunks(
        name: str, chunks: DataFrame, metrics: Meter | None = None
    ) -> DataFrame:
        keyed_chunks = with_columns(chunks, table_key="xxhash64(target_table)")
        return out.stage(name, keyed_chunks, ["table_key"] if by_table else [], metrics)

    archive_threshold = int(
        out.spark.conf.get(LARGE_ARCHIVE_BYTES, str(_DEFAULT_LARGE_ARCHIVE))
    )
    readers = {
        "split_chunks": _read_from_paths,
        "member_chunks": lambda archives_df: unpack_archives(archives_df)[1],
    }
    reader_expr = first_matching_label(
        split_chunks=(
            "file_path IS NOT NULL" if "file_path" in files.columns else "false"
        ),
        member_chunks=f"{FILE_FORMAT_EXPR} = 'zip' AND length(file_bytes) > {archive_threshold}",
    )
    routed_files = with_columns(files, format=FILE_FORMAT_EXPR, way=reader_expr)

    # Pass large files through the decoder with empty content to count them, avoiding a second scan if there are none.
    decoder_input = select_columns(
        routed_files,
        *_FILE_METADATA_COLUMNS,
        "way",
        file_bytes="IF(way IS NULL, file_bytes, X'')",
    )
    metrics = Meter(**{name: f"count_if(way = '{name}')" for name in readers})
    first_pass_df = stage_chunks(
        "file_chunks",
        _decode_files(repartition_small_source(decoder_input, "file_id")),
        metrics,
    )
    chunk_dfs = [
        with_columns(first_pass_df.filter("way IS NULL").drop("way"), member_no="0")
    ]
    for name, count in metrics.read(first_pass_df).items():
        if count:
            chunk_dfs.append(
                stage_chunks(
                    name, readers[name](routed_files.filter(f"way = '{name}'"))
                )
            )

    chunks = union_all(chunk_dfs)
    file_columns = ["file_id", "target_table", "file_name"]
    errors = aggregate(
        chunks.filter("error IS NOT NULL"),
        file_columns,
        error="min_by(error, member_no)",
    )
    return lookup(
        chunks.drop("error", "member_no"),
        out.write("unreadable_files", errors),
        ["file_id"],
        "left_anti",
    )


def get_table_chunks(chunks: DataFrame, target_table: str) -> DataFrame:
    """Return the staged chunks for one target table."""
    return chunks.filter(
        f"table_key = xxhash64({literal(target_table)}) AND target_table = {literal(target_table)}"
    )


def is_ragged(cells: str) -> str:
    """Return a SQL predicate for rows whose cell count differs from the header's. Always false for worksheet rows."""
    return f"(format <> 'xlsx' AND size({cells}) <> size(header))"


def cell_at(position: str, cells: str = "cells") -> str:
    """Return SQL for the cell at a 1-based position; null if the cell is empty or the position is 0."""
    return f"nullif(get({cells}, CAST({position} AS int) - 1), '')"


def explode_rows(chunks: DataFrame) -> DataFrame:
    """Explode chunks into data rows, adding ``row_no``, ``cells`` and ``ragged`` to the chunk's columns."""
    exploded_df = chunks.selectExpr(
        "* EXCEPT (rows)", "posexplode(rows) AS (row_no, cells)"
    )
    return with_columns(
        exploded_df, row_no="first_row_no + row_no", ragged=is_ragged("cells")
    ).drop("first_row_no")


def get_rejected_rows(validated_df: DataFrame) -> DataFrame:
    """Return the file rows that failed validation, with their location, rejection reason and raw content."""
    return select_columns(
        validated_df.filter("reason IS NOT NULL"),
        "file_id",
        "row_no",
        "table_name",
        "reason",
        "raw_record",
    )
