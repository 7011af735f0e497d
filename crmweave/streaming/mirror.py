"""Streaming upserts of pulled pages into the mirror tables."""

from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from crmweave.functions.sql import join_identifiers
from crmweave.jobs import DEFAULT_AS_OF, upserting_stream
from crmweave.modules import MIRROR_TABLES, Module, ModuleSelection, resolve_modules
from crmweave.operators.frames import with_columns, create_literal_df
from crmweave.operators.keyed import filter_by_values
from crmweave.operators.marks import count_outcomes
from crmweave.operators.upsert import upsert
from crmweave.plans.pull import (
    build_mirror_view,
    get_latest_remote_rows,
    load_mirror_tables,
)
from crmweave.session import run_concurrently
from crmweave.sources import pages
from crmweave.sources.storage import PathLike
from crmweave.sources.tables import DataPaths, Output, Tables
from crmweave.streaming.upserts import UpsertedTable, run_stream

# Defaults for the provenance columns, which track each mirror row's source record and sync outcome.
_PROVENANCE_DEFAULTS = {
    "fetched_at": "CAST(NULL AS timestamp)",
    "page_id": "CAST(NULL AS bigint)",
    "pos": "CAST(NULL AS int)",
    "sync_outcome": "'kept'",
}

_IS_NEWER = f"struct({', '.join(f'new.{name}' for name in pages.VERSION_ORDER)}) > struct({join_identifiers(pages.VERSION_ORDER)})"


class _MirrorTable:
    """Streaming upsert target for one module. Each batch reads only the rows it may change."""

    def __init__(self, out: Output, module: Module, stored: DataFrame):
        initial_df = with_columns(stored, **_PROVENANCE_DEFAULTS)
        self.module = module
        self.table = UpsertedTable(out, module.table, ["id"], initial_df)
        self.table.start_from(initial_df)
        self._highest_id: int | None = None

    def merge(self, records_df: DataFrame, batch_id: int, as_of: datetime) -> None:
        """Upsert a batch's records. Only the first batch after a start scans the full table for the maximum id."""
        stored_df = self.table.read(batch_id)
        incoming_df = get_latest_remote_rows(
            records_df, self.module, pages.VERSION_ORDER
        )
        if self._highest_id is None:
            self._highest_id = stored_df.selectExpr("coalesce(max(id), 0)").first()[0]
        matched_df = with_columns(
            filter_by_values(stored_df, incoming_df, "source_id"),
            was_inserted="sync_outcome = 'inserted'",
        )
        max_id_df = create_literal_df(
            stored_df.sparkSession, [[self._highest_id]], "id bigint"
        )
        merged_df = upsert(
            matched_df, incoming_df, as_of, accept=_IS_NEWER, taken_ids=max_id_df
        )
        changed_df = merged_df.filter("sync_outcome <> 'kept'")
        cumulative_outcome_expr = "IF(was_inserted, 'inserted', sync_outcome)"
        written_df = self.table.upsert(
            batch_id, with_columns(changed_df, sync_outcome=cumulative_outcome_expr)
        )
        self._highest_id = written_df.selectExpr(
            f"greatest(max(id), {self._highest_id})"
        ).first()[0]


@upserting_stream
def auto_sync_stream(
    spark: SparkSession,
    data: DataPaths,
    *,
    output: PathLike | None = None,
    modules: ModuleSelection = MIRROR_TABLES,
    every: str | None = None,
    files_per_batch: int | None = None,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Upsert incoming pages into the mirror tables, resuming from the checkpoint after a restart.

    A record replaces a row only if it is a newer version, so late and out-of-order pages are
    handled correctly. Writes one folder per mirror table, and one per micro-batch containing its
    ``record_quarantine`` and ``batch_ledger``. Returns every mirror row with its sync outcome.
    When ``every`` is set, rows are timestamped with their batch's processing time.
    To load pages that ``land_pages`` has written since, resume with its output as an additional data folder.
    """
    tables = Tables(spark, data)
    out = Output(spark, output)
    selected_modules = resolve_modules(modules)
    stored_dfs = load_mirror_tables(tables, selected_modules)
    mirrors = run_concurrently(
        spark,
        *(
            partial(_MirrorTable, out, module, stored_dfs[module.table])
            for module in selected_modules
        ),
    )

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_out = out.within(f"batches/{batch_id}")
        validated_df = batch_out.stage(
            "pulled_records",
            pages.read_records(batch_df, selected_modules),
            ["table_name"],
        )
        outcomes_df = with_columns(
            validated_df, outcome="IF(reason IS NULL, 'loaded', 'failed')"
        )
        audit_tables = {
            "record_quarantine": pages.get_quarantined_records(validated_df),
            "batch_ledger": count_outcomes(
                outcomes_df, list(stored_dfs), ["loaded", "failed"]
            ),
        }
        batch_time = datetime.now(UTC) if every else as_of
        merge_tasks = (
            partial(mirror.merge, pages.loadable(validated_df), batch_id, batch_time)
            for mirror in mirrors
        )
        run_concurrently(
            spark, partial(batch_out.write_all, audit_tables), *merge_tasks
        )

    stream_df = tables.stream("record_pages", pages.PAGE_SCHEMA, files_per_batch)
    run_stream(stream_df.writeStream.foreachBatch(merge_batch), out, every)
    return build_mirror_view(
        {mirror.module.table: mirror.table.read() for mirror in mirrors}
    ).drop("last_sync_at")
