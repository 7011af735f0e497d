"""Exactly-once streaming upserts into a keyed table, without a full rewrite per batch."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from crmweave.operators.frames import align_to_schema
from crmweave.sources import versions
from crmweave.sources.runs import mark_complete
from crmweave.sources.tables import UPSERTS_SUFFIX, Output

# Number of micro-batches after which their changes are compacted into a new snapshot.
BATCHES_PER_SNAPSHOT = 24


class UpsertedTable:
    """A merge-on-read table to which each micro-batch appends only its changed rows.

    A batch reads only earlier versions and commits its changes at most once, so a replay after
    a restart neither loses nor duplicates rows. Batch jobs read the table by name.
    Files are partitioned by the ``partition_by`` columns and sorted by ``source_id``, if present,
    so that a batch can skip most of the data it does not affect.
    """

    def __init__(
        self,
        out: Output,
        name: str,
        keys: Sequence[str],
        template_df: DataFrame,
        batches_per_snapshot: int = BATCHES_PER_SNAPSHOT,
        partition_by: Sequence[str] = (),
    ):
        self._out = out.within(name + UPSERTS_SUFFIX)
        self._like = template_df
        self._batches_per_snapshot = batches_per_snapshot
        self._partition_by = list(partition_by)
        versions.write_table_metadata(self._out.folder, list(keys), template_df.schema)

    def _write(self, version: int, kind: str, df: DataFrame) -> DataFrame:
        df = align_to_schema(df, self._like)
        if self._partition_by:
            df = df.hint("rebalance", *self._partition_by)
        if "source_id" in df.columns:
            df = df.sortWithinPartitions(*self._partition_by, "source_id")
        return self._out.write(
            versions.part_name(version, kind), df, self._partition_by
        )

    def start_from(self, initial_df: DataFrame) -> None:
        """Write the initial snapshot, unless the table already has a version, as in a resumed stream."""
        if not any(versions.list_version_parts(self._out.folder)):
            self._write(0, versions.SNAPSHOT, initial_df)

    def read(self, before_batch: int | None = None) -> DataFrame:
        """Read the latest version of the table, or the version preceding ``before_batch``."""
        return versions.read_version(
            self._out.spark, self._out.folder.path, before_batch
        )

    def upsert(self, batch_id: int, changed_df: DataFrame) -> DataFrame:
        """Write a batch's changed rows, which must be unique per key, and return them as written."""
        version = batch_id + 1
        written_df = self._write(version, versions.CHANGES, changed_df)
        _, uncompacted_parts = versions.list_version_parts(self._out.folder, version)
        if len(uncompacted_parts) >= self._batches_per_snapshot:
            self._write(version, versions.SNAPSHOT, self.read(version))
        return written_df


def run_stream(writer: DataStreamWriter, out: Output, every: str | None) -> None:
    """Process available data and stop, or run until stopped if ``every`` sets a trigger interval (e.g. ``1 hour``)."""
    # The tables are consistent after every batch, so readers need not wait for the stream to terminate.
    mark_complete(out.folder)
    trigger = {"processingTime": every} if every else {"availableNow": True}
    query = (
        writer.option("checkpointLocation", out.folder / "_checkpoint")
        .trigger(**trigger)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()
