"""Run vectorized code on executors over Arrow record batches with a bounded size in bytes."""

import os
from collections.abc import Callable, Iterator, Mapping, Sequence
from itertools import pairwise
from pathlib import Path
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow.fs import FileSelector, FileSystem, LocalFileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from crmweave.session import is_local
from crmweave.sources.storage import Folder, delete_scratch

Batches = Iterator[pa.RecordBatch]
Columns = Mapping[str, Any]
BatchTransform = Callable[[pa.RecordBatch], Columns]

# Keep batches small: vectorized code needs tens of times the batch size in working memory.
BATCH_BYTES = 2 << 20

_MAX_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"

# Maps each path returned by ``share`` to its scratch folder.
_SHARED_FOLDERS: dict[str, Folder] = {}


def _configure_session(spark: SparkSession) -> None:
    """Set the Arrow batch size limit if unset, and add this library to the PYTHONPATH of local workers."""
    if spark.conf.get(_MAX_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_MAX_BATCH_BYTES_CONF, str(BATCH_BYTES))
    if is_local(spark):
        environment = spark.sparkContext.environment
        root = str(Path(__file__).resolve().parents[2])
        python_paths = environment.get("PYTHONPATH", root).split(os.pathsep)
        environment["PYTHONPATH"] = os.pathsep.join(
            dict.fromkeys([*python_paths, root])
        )


def map_tasks(
    df: DataFrame, transform: Callable[[Batches], Iterator[Columns]], schema: str
) -> DataFrame:
    """Apply ``transform`` to each partition's batches. It may yield any number of name-to-column mappings."""
    _configure_session(df.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_partition(batches: Batches) -> Batches:
        for columns in transform(batches):
            yield pa.RecordBatch.from_pydict(columns, arrow_schema)

    return df.mapInArrow(process_partition, schema)


def map_batches(df: DataFrame, transform: BatchTransform, schema: str) -> DataFrame:
    """Apply ``transform`` to each batch, producing one output batch per input batch."""
    return map_tasks(df, lambda batches: map(transform, batches), schema)


def with_batch_columns(
    df: DataFrame,
    transform_factory: Callable[[], BatchTransform],
    added_ddl: str,
    consumed: Sequence[str] = (),
) -> DataFrame:
    """Append columns computed by a batch transform that is created once per task.

    The ``consumed`` columns are dropped, as are input columns with the same name as a new column.
    """
    _configure_session(df.sparkSession)
    added_schema = StructType.fromDDL(added_ddl)
    dropped_names = {name.lower() for name in (*consumed, *added_schema.names)}
    passthrough_fields = [
        field
        for field in df.schema.toNullable()
        if field.name.lower() not in dropped_names
    ]
    names = [field.name for field in passthrough_fields]
    arrow_schema = to_arrow_schema(added_schema)

    def process_partition(batches: Batches) -> Batches:
        transform = transform_factory()
        for batch in batches:
            computed = pa.RecordBatch.from_pydict(transform(batch), arrow_schema)
            yield pa.record_batch(
                [*batch.select(names).columns, *computed.columns],
                [*names, *arrow_schema.names],
            )

    return df.mapInArrow(
        process_partition, StructType([*passthrough_fields, *added_schema])
    )


def resolve_filesystem(path: str) -> tuple[FileSystem, str]:
    """Resolve a Spark path to a PyArrow filesystem and a path within it, for use in tasks."""
    scheme, colon, rest = path.partition(":")
    if not colon or "/" in scheme:
        return LocalFileSystem(), os.path.abspath(path)
    if scheme == "file":
        return LocalFileSystem(), "/" + rest.lstrip("/")
    return FileSystem.from_uri(f"s3:{rest}" if scheme == "s3a" else path)


def validate_executor_path(path: str) -> None:
    """Fail fast on a path that Spark can open but tasks cannot access through PyArrow."""
    try:
        resolve_filesystem(path)
    except (OSError, pa.ArrowInvalid) as error:
        raise OSError(
            f"pyarrow cannot open {path}; use a shared mount, HDFS, S3 or GCS"
        ) from error


def share(df: DataFrame, *partition_by: str) -> str:
    """Write a DataFrame of any size to shared scratch space, for tasks to stream with ``read_shared_batches``."""
    folder = Folder.scratch(df.sparkSession)
    path = f"{folder.qualified()}/rows"
    validate_executor_path(path)
    df.write.parquet(path, partitionBy=list(partition_by))
    _SHARED_FOLDERS[path] = folder
    return path


def release_shared(path: str) -> None:
    """Delete the scratch folder for a path returned by ``share``."""
    delete_scratch(_SHARED_FOLDERS.pop(path))


def read_shared_batches(path: str, batch_size: int = 1_024) -> Batches:
    """Stream a shared DataFrame or one of its partitions within a task. A missing path yields no batches."""
    filesystem, folder = resolve_filesystem(path)
    for entry in filesystem.get_file_info(FileSelector(folder, allow_not_found=True)):
        if entry.extension == "parquet":
            with filesystem.open_input_file(entry.path) as file:
                yield from pq.ParquetFile(file, buffer_size=BATCH_BYTES).iter_batches(
                    batch_size, use_threads=False
                )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert consecutive segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_slices(offsets: np.ndarray) -> Iterator[slice]:
    """Yield a slice for each pair of consecutive offsets."""
    return (slice(start, end) for start, end in pairwise(offsets.tolist()))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by ``starts`` and ``lengths`` into one array."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def flatten_lists(lists: pa.ListArray) -> tuple[pa.Array, np.ndarray]:
    """Flatten a list array into its values and per-list offsets, treating null lists as empty."""
    return lists.flatten(), lengths_to_offsets(
        lists.value_lengths().fill_null(0).to_numpy()
    )


def get_byte_buffer(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the byte buffer and value offsets of a string or binary column, which must not contain nulls."""
    binary_array = column.cast(pa.large_binary())
    _, offsets, data = binary_array.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        binary_array.offset : binary_array.offset + len(binary_array) + 1
    ]
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def values_of(column: pa.Array) -> list:
    """Convert a string or binary column to a Python list. This is much faster than ``to_pylist``."""
    return column.to_numpy(zero_copy_only=False).tolist()
