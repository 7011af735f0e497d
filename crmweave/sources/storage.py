"""Folder access on any Spark-supported file system, and scratch space for intermediate tables."""

import os
import re
import tempfile
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import closing, contextmanager
from contextvars import ContextVar
from urllib.parse import unquote
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, Row, SparkSession

from crmweave.session import is_local

PathLike = str | os.PathLike[str]

# The scratch folder backing each DataFrame returned by ``materialize``.
_MATERIALIZED_FOLDERS: WeakKeyDictionary[DataFrame, "Folder"] = WeakKeyDictionary()

# Scratch folders created within the innermost ``passing_scratch`` context.
_SCOPED_SCRATCH_FOLDERS: ContextVar[list["Folder"]] = ContextVar("passing_scratch")


class Folder:
    """A folder accessed through the session's Hadoop FileSystem client."""

    def __init__(self, spark: SparkSession, path: PathLike):
        self.path = os.fspath(path).rstrip("/")
        self._is_scratch = False
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._files = self._entry(".").getFileSystem(spark._jsc.hadoopConfiguration())

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Folder":
        """Create a folder under ``spark.checkpoint.dir`` that is deleted when the application exits."""
        folder = cls(spark, f"{shared_root(spark)}/crmweave-{uuid.uuid4().hex}")
        hadoop_path, folder._is_scratch = folder._entry("."), True
        folder._files.mkdirs(hadoop_path)
        folder._files.deleteOnExit(hadoop_path)
        _SCOPED_SCRATCH_FOLDERS.get([]).append(folder)
        return folder

    def _entry(self, name: str):
        return self._hadoop_path(self / name)

    def __truediv__(self, name: str) -> str:
        return f"{self.path}/{name}"

    def __contains__(self, name: str) -> bool:
        return self._files.exists(self._entry(name))

    def qualified(self) -> str:
        """Return the fully qualified path, including the scheme, so it resolves identically on every node."""
        return self._files.makeQualified(self._entry(".")).toString().rstrip("/")

    def is_file(self, name: str) -> bool:
        """Return whether an entry is a file rather than a folder."""
        return self._files.getFileStatus(self._entry(name)).isFile()

    def names(self) -> list[str]:
        """Return the sorted entry names, or an empty list if the folder does not exist."""
        if "." not in self:
            return []
        return sorted(
            entry.getPath().getName()
            for entry in self._files.listStatus(self._entry("."))
        )

    def publish(self, name: str, write: Callable[[str], None]) -> str:
        """Publish an entry atomically and return its path.

        ``write`` writes to a hidden temporary path that is then renamed. An existing entry is
        therefore complete and is skipped, which lets an interrupted job resume.
        """
        if name not in self:
            temp_name = f"_attempt-{uuid.uuid4().hex}"
            write(self / temp_name)
            if name in self or not self._files.rename(
                self._entry(temp_name), self._entry(name)
            ):
                raise OSError(
                    f"could not publish {self / name}; is another run writing there?"
                )
        return self / name

    def read_text(self, name: str) -> str:
        """Read a small text file."""
        with closing(self._files.open(self._entry(name))) as stream:
            return bytes(stream.readAllBytes()).decode()

    def write_text(self, name: str, text: str) -> None:
        """Write a small text file atomically, unless it already exists."""

        def write(path: str) -> None:
            with closing(self._files.create(self._hadoop_path(path), False)) as stream:
                stream.write(text.encode())

        self.publish(name, write)


def _escape_glob(path: str) -> str:
    return re.sub(r"[\\{}\[\],*?]", r"\\\g<0>", path)


def uri_to_glob(uri: str) -> str:
    """Convert a file URI reported by Spark to an escaped glob that matches only that file."""
    return _escape_glob(unquote(uri))


def get_modified_millis(spark: SparkSession, uri: str) -> int | None:
    """Return the modification time in epoch milliseconds for a Spark file URI, or None if the file is missing."""
    parent, _, name = unquote(uri).rpartition("/")
    folder = Folder(spark, parent)
    return (
        folder._files.getFileStatus(folder._entry(name)).getModificationTime()
        if name in folder
        else None
    )


def paths_to_glob(paths: Sequence[str]) -> str:
    """Build a single glob that matches exactly the given qualified paths, which must share a file system."""
    roots, relative_paths = zip(
        *(re.fullmatch(r"(\w+:(?://[^/]*)?/)(.*)", path).groups() for path in paths)
    )
    if len(set(roots)) > 1:
        raise ValueError(f"{', '.join(paths)} are not on one file system")
    return roots[0] + "{" + ",".join(map(_escape_glob, relative_paths)) + "}"


def shared_root(spark: SparkSession) -> str:
    """Return the shared folder set by ``spark.checkpoint.dir``. Only local sessions fall back to a temporary one."""
    spark_context = spark.sparkContext
    root = (
        spark.conf.get("spark.checkpoint.dir", None) or spark_context.getCheckpointDir()
    )
    if root is None:
        if not is_local(spark):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        root = tempfile.mkdtemp(prefix="crmweave-")
    if spark_context.getCheckpointDir() is None:
        spark_context.setCheckpointDir(root)
    return root.rstrip("/")


def materialize(frame: DataFrame) -> DataFrame:
    """Write a DataFrame to shared scratch space and read it back.

    This truncates lineage in a way that survives executor loss. It also gives the planner accurate
    size statistics, so later joins broadcast the result only if it really is small.
    """
    spark = frame.sparkSession
    folder = Folder.scratch(spark)
    frame.write.parquet(folder / "rows")
    materialized_df = spark.read.schema(frame.schema).parquet(folder / "rows")
    _MATERIALIZED_FOLDERS[materialized_df] = folder
    return materialized_df


def materialize_measured(frame: DataFrame, /, **measures: str) -> tuple[DataFrame, Row]:
    """Materialize a DataFrame and return it with the given aggregates computed over all its rows."""
    materialized_df = materialize(frame)
    return (
        materialized_df,
        materialized_df.selectExpr(
            *(f"{sql} AS {name}" for name, sql in measures.items())
        ).first(),
    )


def delete_scratch(folder: Folder) -> None:
    """Delete a folder created by ``Folder.scratch``. Raise ValueError for any other folder."""
    if not folder._is_scratch:
        raise ValueError(f"{folder.path} is no scratch folder")
    folder._files.delete(folder._entry("."), True)


def free_materialized(*frames: DataFrame) -> None:
    """Delete the scratch folders of DataFrames returned by ``materialize``. They must not be read afterwards."""
    for frame in frames:
        delete_scratch(_MATERIALIZED_FOLDERS.pop(frame))


@contextmanager
def passing_scratch() -> Iterator[None]:
    """Delete all scratch folders created in this context on exit. Persistent results must be written elsewhere."""
    created_folders: list[Folder] = []
    token = _SCOPED_SCRATCH_FOLDERS.set(created_folders)
    try:
        yield
    finally:
        _SCOPED_SCRATCH_FOLDERS.reset(token)
        for folder in created_folders:
            delete_scratch(folder)
