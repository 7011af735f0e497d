"""Read directories of raw files and pages into the ``landed_files`` and ``record_pages`` schemas."""

from pyspark.sql import DataFrame, SparkSession

from crmweave.functions.sql import literal, is_in
from crmweave.operators.frames import select_columns, union_all
from crmweave.sources.decoding import DELIMITERS

# The key is stable across reads and changes when the file is replaced.
_FILE_KEY_EXPR = "xxhash64(path, modificationTime)"

# CSV and TSV files above this size are read in place by parallel tasks instead of being copied.
IN_PLACE_THRESHOLD_BYTES = 64 << 20


def _read_binary_files(spark: SparkSession, path: str) -> DataFrame:
    return (
        spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
    )


def read_landed_files(
    spark: SparkSession,
    path: str,
    kind: str,
    target_table: str,
    in_place_bytes: int = IN_PLACE_THRESHOLD_BYTES,
) -> DataFrame:
    """Read the CSV, TSV, ZIP and workbook files under ``path`` as exports or uploads for one table.

    CSV and TSV files larger than ``in_place_bytes`` are not opened. They get a ``file_path`` and empty ``file_bytes``.
    """
    metadata_exprs = {
        "file_id": _FILE_KEY_EXPR,
        "kind": literal(kind),
        "target_table": literal(target_table),
        "file_name": "substring_index(path, '/', -1)",
        "user_id": "CAST(NULL AS string)",
        "landed_at": "modificationTime",
    }
    is_delimited = is_in(
        "lower(substring_index(_metadata.file_name, '.', -1))", DELIMITERS
    )
    files = _read_binary_files(spark, path)
    is_in_place = f"{is_delimited} AND _metadata.file_size > {in_place_bytes:d}"
    copied_files = select_columns(
        files.filter(f"NOT ({is_in_place})"), **metadata_exprs, file_bytes="content"
    )
    return union_all(
        [
            copied_files,
            select_columns(
                files.filter(is_in_place),
                **metadata_exprs,
                file_bytes="X''",
                file_path="_metadata.file_path",
            ),
        ]
    )


def read_landed_pages(spark: SparkSession, path: str, module_name: str) -> DataFrame:
    """Read the JSON files under ``path`` as fetched pages for one module."""
    return select_columns(
        _read_binary_files(spark, path),
        page_id=_FILE_KEY_EXPR,
        module_name=literal(module_name),
        parent_module="CAST(NULL AS string)",
        parent_source_id="CAST(NULL AS string)",
        fetched_at="modificationTime",
        body="CAST(content AS string)",
    )
