"""Input table catalog and output writer for jobs.

A data folder holds one ``<table>.parquet`` file or folder per table. Jobs never modify it: they
write to an output folder with the same layout. Given several data folders, later ones override
earlier ones, so ``[base, monday, tuesday]`` is the state after two jobs. Three other entry types
avoid rewriting a large table for a few rows:

- ``<table>.appended.parquet`` appends rows to a log table from earlier folders;
- ``<table>.changed.parquet`` upserts rows by ``id``, or by ``source_id`` if there is no ``id`` column;
- ``<table>.upserts`` is a table maintained by a streaming job.

A table's schema is merged across all its entries and files. A composite job stores the output
folders of its sub-jobs under ``phases``; completed ones are read as data folders just before its own.
"""

import os
import time
from collections.abc import Iterable, Iterator, Mapping, Sequence
from datetime import datetime, timedelta
from functools import partial
from itertools import product

from pyspark.sql import DataFrame, SparkSession

from crmweave.functions.sql import literal
from crmweave.modules import MODULES
from crmweave.operators.frames import union_all
from crmweave.operators.upsert import apply_deltas
from crmweave.session import allow_duplicate_json_keys, run_concurrently
from crmweave.sources.buckets import (
    get_bucket_count,
    repartition_for_buckets,
    read_buckets,
    write_buckets,
)
from crmweave.sources.meters import Meter
from crmweave.sources.runs import is_released, require_complete
from crmweave.sources.schemas import read_with_schema_evolution
from crmweave.sources.storage import Folder, PathLike, paths_to_glob
from crmweave.sources.versions import read_version

DataPaths = PathLike | Sequence[PathLike]

UPSERTS_SUFFIX = ".upserts"
_FULL_SUFFIX = ".parquet"
_APPENDED_SUFFIX = ".appended.parquet"
_CHANGED_SUFFIX = ".changed.parquet"
_PHASES_DIR = "phases"

# Pull jobs tag each mirror row with its sync outcome, and streaming jobs also with its source record.
# These columns describe the run rather than the table, so they are hidden from downstream jobs.
RUN_METADATA_COLUMNS = ("sync_outcome", "fetched_at", "page_id", "pos")

# Set this session config to true to make jobs write only the mirror rows that they change.
CHANGES_ONLY_CONF = "spark.crmweave.writeChangesOnly"

# Set this to a bucket count to make every job bucket its full writes of mirror tables.
MIRROR_BUCKETS_CONF = "spark.crmweave.mirrorBuckets"


def normalize_data_paths(data: DataPaths) -> list[str]:
    """Normalize one or more data folders to a list of path strings."""
    return [
        os.fspath(path)
        for path in ([data] if isinstance(data, str | os.PathLike) else data)
    ]


def live(table: DataFrame) -> DataFrame:
    """Filter out soft-deleted rows. A table with no ``deleted_at`` column is returned unchanged."""
    return (
        table.filter("deleted_at IS NULL") if "deleted_at" in table.columns else table
    )


def _expand_phase_folders(spark: SparkSession, folder: Folder) -> list[Folder]:
    require_complete(folder)
    if _PHASES_DIR not in folder:
        return [folder]
    phases = (
        Folder(spark, folder / f"{_PHASES_DIR}/{name}")
        for name in Folder(spark, folder / _PHASES_DIR).names()
    )
    return [*filter(is_released, phases), folder]


class Tables:
    """Resolves tables by name across one or more data folders."""

    def __init__(self, spark: SparkSession, data: DataPaths):
        allow_duplicate_json_keys(spark)
        self.spark = spark
        self._folders = [
            folder
            for path in normalize_data_paths(data)
            for folder in _expand_phase_folders(spark, Folder(spark, path))
        ]
        self._frames: dict[str, DataFrame | None] = {}
        self._buckets: dict[str, int] = {}

    def _read(self, folder: Folder, name: str, suffix: str) -> DataFrame:
        path = folder / (name + suffix)
        if suffix == UPSERTS_SUFFIX:
            return read_version(self.spark, path)
        if suffix == _FULL_SUFFIX and (
            buckets := get_bucket_count(folder, name + suffix)
        ):
            self._buckets[name] = buckets
            return read_buckets(self.spark, path, buckets)
        return read_with_schema_evolution(self.spark, path)

    def _parts(self, name: str) -> Iterator[tuple[str, DataFrame]]:
        """Yield a table's entries as (suffix, DataFrame) pairs, newest first, back to its latest full snapshot."""
        for folder, suffix in product(
            reversed(self._folders),
            (_APPENDED_SUFFIX, _CHANGED_SUFFIX, _FULL_SUFFIX, UPSERTS_SUFFIX),
        ):
            if name + suffix in folder:
                yield suffix, self._read(folder, name, suffix)
                if suffix in (_FULL_SUFFIX, UPSERTS_SUFFIX):
                    return

    def _assemble(self, name: str) -> DataFrame | None:
        parts = list(self._parts(name))[::-1]
        if not parts:
            return None
        suffixes, dfs = zip(*parts)
        merge_key = "id" if "id" in dfs[-1].columns else "source_id"
        table = (
            apply_deltas(dfs, [merge_key])
            if _CHANGED_SUFFIX in suffixes
            else union_all(dfs)
        )
        return (
            table.drop(*RUN_METADATA_COLUMNS)
            if RUN_METADATA_COLUMNS[0] in table.columns
            else table
        )

    def _missing(self, name: str) -> LookupError:
        return LookupError(
            f"no table {name!r} in {', '.join(f.path for f in self._folders)}"
        )

    def get(self, name: str) -> DataFrame | None:
        """Return a table, including soft-deleted rows, or None if it does not exist."""
        if name not in self._frames:
            self._frames[name] = self._assemble(name)
        return self._frames[name]

    def __getitem__(self, name: str) -> DataFrame:
        table = self.get(name)
        if table is None:
            raise self._missing(name)
        return table

    def buckets(self, name: str) -> int | None:
        """Return the bucket count of a table's latest full snapshot, or None if it is not bucketed."""
        self.get(name)
        return self._buckets.get(name)

    def names(self) -> list[str]:
        """Return the sorted names of all tables."""
        entries = (entry for folder in self._folders for entry in folder.names())
        return sorted(
            {
                entry.partition(".")[0]
                for entry in entries
                if entry.endswith((_FULL_SUFFIX, UPSERTS_SUFFIX))
            }
        )

    def many(self, names: Iterable[str]) -> dict[str, DataFrame]:
        """Load several tables by name, listing their files concurrently."""
        table_names = [names] if isinstance(names, str) else list(names)
        return dict(
            zip(
                table_names,
                run_concurrently(
                    self.spark, *(partial(self.__getitem__, n) for n in table_names)
                ),
            )
        )

    def live(self, name: str) -> DataFrame:
        """Return a table without its soft-deleted rows."""
        return live(self[name])

    def many_live(self, names: Iterable[str]) -> dict[str, DataFrame]:
        """Load several tables without their soft-deleted rows."""
        return {name: live(table) for name, table in self.many(names).items()}

    def stream(
        self, name: str, schema: str, max_files_per_trigger: int | None = None
    ) -> DataFrame:
        """Read a table as a stream of its existing and newly arriving files.

        The latest full snapshot and all later appends form a single source, so a checkpoint
        stays valid when a later run is given additional data folders.
        """
        paths = []
        for folder, entry in product(
            reversed(self._folders), (name + _APPENDED_SUFFIX, name + _FULL_SUFFIX)
        ):
            if entry in folder:
                paths.append(f"{folder.qualified()}/{entry}")
                if entry == name + _FULL_SUFFIX:
                    break
        if not paths:
            raise self._missing(name)
        reader = self.spark.readStream.schema(schema)
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
        # Copied files keep their original modification time and must not be skipped as too old.
        return reader.option("maxFileAge", "36500d").parquet(paths_to_glob(paths))


class Output:
    """Writer for the output folder of a single job run.

    Tables are written atomically and existing ones are reused, so rerunning an interrupted job
    resumes it without repeating a step. Without a path the job is a dry run: its tables go to
    scratch space and are deleted when the application exits. A job that changes mirror rows
    passes ``as_of``, the ``updated_at`` timestamp that identifies the changed rows.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: PathLike | None = None,
        as_of: datetime | None = None,
    ):
        self.spark = spark
        self.folder = Folder.scratch(spark) if path is None else Folder(spark, path)
        self._as_of = as_of
        self._started = time.monotonic()

    def elapsed(self) -> timedelta:
        """Return the time elapsed since the run started."""
        return timedelta(seconds=time.monotonic() - self._started)

    def phase(self, name: str) -> str:
        """Return the output path for a sub-job. Downstream jobs read phases in name order."""
        return self.folder / f"{_PHASES_DIR}/{name}"

    def within(self, name: str) -> "Output":
        """Return an ``Output`` for a subfolder that holds the tables of one phase or micro-batch."""
        return Output(self.spark, self.folder / name, self._as_of)

    def _publish(
        self,
        entry: str,
        df: DataFrame,
        partition_by: Sequence[str] = (),
        meter: Meter | None = None,
        buckets: int | None = None,
    ) -> DataFrame:
        def write(target_path: str) -> None:
            observed_df = meter.attach(df) if meter else df
            if buckets:
                write_buckets(observed_df, target_path, buckets)
            else:
                observed_df.write.parquet(target_path, partitionBy=list(partition_by))

        return self.spark.read.schema(df.schema).parquet(
            self.folder.publish(entry, write)
        )

    def write(
        self,
        name: str,
        df: DataFrame,
        partition_by: Sequence[str] = (),
        meter: Meter | None = None,
        buckets: int | None = None,
    ) -> DataFrame:
        """Write and return a table's new snapshot. With ``CHANGES_ONLY_CONF``, only changed mirror rows are written.

        Pass ``buckets`` if ``df`` is already partitioned into that many buckets and should be stored that way.
        """
        conf = self.spark.conf
        if (
            self._as_of
            and name in MODULES
            and conf.get(CHANGES_ONLY_CONF, "false").lower() == "true"
        ):
            self.write_changes(
                name, df.filter(f"updated_at = {literal(self._as_of)}"), meter
            )
            return df
        if (
            not buckets
            and name in MODULES
            and (buckets := int(conf.get(MIRROR_BUCKETS_CONF, "0")))
        ):
            df = repartition_for_buckets(df, buckets)
        return self._publish(name + _FULL_SUFFIX, df, partition_by, meter, buckets)

    def write_changes(
        self, name: str, df: DataFrame, meter: Meter | None = None
    ) -> DataFrame:
        """Upsert rows into a table without rewriting it, and return the written rows."""
        return self._publish(name + _CHANGED_SUFFIX, df, meter=meter)

    def stage(
        self,
        name: str,
        df: DataFrame,
        partition_by: Sequence[str] = (),
        meter: Meter | None = None,
    ) -> DataFrame:
        """Write an intermediate result for reuse by later steps and restarts. It is not exposed as a table."""
        return self._publish(f"{name}.step", df, partition_by, meter)

    def write_all(
        self,
        snapshots: Mapping[str, DataFrame],
        appends: Mapping[str, DataFrame] | None = None,
    ) -> dict[str, DataFrame]:
        """Write full snapshots and log appends concurrently, and return the results by table name."""
        writers = {
            name: partial(self.write, name, df) for name, df in snapshots.items()
        }
        writers |= {
            name: partial(self.append, name, df) for name, df in (appends or {}).items()
        }
        return dict(zip(writers, run_concurrently(self.spark, *writers.values())))

    def append(self, name: str, df: DataFrame) -> DataFrame:
        """Append rows to a log table without rewriting it, and return the written rows."""
        return self._publish(name + _APPENDED_SUFFIX, df)
