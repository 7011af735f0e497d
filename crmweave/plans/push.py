"""Jobs that push local edits to the remote system and resolve sync conflicts.

These jobs write payload files and read stored replies; the HTTP calls are made externally.
"""

from collections.abc import Mapping, Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from crmweave.functions.sql import case_when, literal, is_in
from crmweave.jobs import DEFAULT_AS_OF, job
from crmweave.modules import MIRROR_TABLES, Module, ModuleSelection, resolve_modules
from crmweave.operators import outbound
from crmweave.operators.frames import (
    aggregate,
    with_columns,
    select_columns,
    filter_by_table,
    union_tables,
    union_all,
    update_where,
)
from crmweave.operators.keyed import lookup, top_n_per_key
from crmweave.operators.marks import RUN_STATUS_EXPR, count_outcomes
from crmweave.plans.pull import hold_marks, pull_exports, load_mirror_tables
from crmweave.plans.runlog import log_run
from crmweave.session import run_concurrently
from crmweave.sources import pages
from crmweave.sources.page_index import Feed, PageIndex
from crmweave.sources.storage import PathLike, materialize
from crmweave.sources.tables import DataPaths, Output, Tables, live

IdsByTable = Mapping[str, Sequence[int]]


def _get_outbound_rows(
    mirror: Mapping[str, DataFrame],
    modules: Sequence[Module],
    ids: IdsByTable | None = None,
) -> DataFrame:
    """Return the modules' unsent rows or, if ``ids`` is given, the matching non-deleted rows regardless of status."""

    def get_rows_to_push(name: str) -> DataFrame:
        return live(mirror[name]).filter(
            outbound.IS_UNSENT if ids is None else is_in("id", ids.get(name, ()))
        )

    return union_all(
        outbound.build_outbound_rows(get_rows_to_push(module.table), module)
        for module in modules
    )


def _compare_with_remote(
    tables: Tables, rows: DataFrame, modules: Sequence[Module]
) -> DataFrame:
    """Compare rows with their remote records, parsing only the pages that may contain a newer version."""
    comparable_df = rows.filter("source_id <> '' AND source_modified_time IS NOT NULL")
    local_versions_df = materialize(
        select_columns(comparable_df, "table_name", "source_id", "source_modified_time")
    )
    candidate_pages_df = PageIndex(
        tables, [Feed.of(module) for module in modules]
    ).revising(local_versions_df)
    return outbound.with_remote_state(
        rows,
        pages.loadable(
            pages.read_records(candidate_pages_df, modules, local_versions_df)
        ),
    )


def _write_payloads(out: Output, rows: DataFrame) -> None:
    out.folder.publish(
        "payloads",
        outbound.build_payload_lines(rows).write.partitionBy("table_name").text,
    )


def _run_push(
    tables: Tables,
    out: Output,
    mirror: Mapping[str, DataFrame],
    modules: Sequence[Module],
    as_of: datetime,
    ids: IdsByTable | None = None,
    replies_since: datetime | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Run a push and return its results and ledger. The results are written first, as the other outputs derive from them."""
    replies_df = tables["service_replies"]
    if replies_since is not None:
        replies_df = replies_df.filter(f"called_at >= {literal(replies_since)}")
    compared_df = _compare_with_remote(
        tables, _get_outbound_rows(mirror, modules, ids).drop("fields"), modules
    )
    results_df = out.write(
        "push_results", outbound.push_results(compared_df, replies_df, as_of)
    )

    tables_to_write = {
        name: outbound.apply_push_results(df, filter_by_table(results_df, name), as_of)
        for name, df in mirror.items()
    }
    outcomes_df = select_columns(
        results_df,
        "table_name",
        outcome=f"IF({is_in('outcome', outbound.ACCEPTED_OUTCOMES)}, outcome, 'failed')",
    )
    counts_df = count_outcomes(
        outcomes_df, list(mirror), [*outbound.ACCEPTED_OUTCOMES, "failed"]
    )
    tables_to_write["push_ledger"] = with_columns(
        counts_df, status=RUN_STATUS_EXPR, run_at=literal(as_of)
    )
    tables_to_append = {
        "conflicts": outbound.build_conflict_log(results_df, as_of),
        "change_log": outbound.open_conflicts(
            results_df, tables.get("change_log"), as_of
        ),
    }
    sent_df = results_df.filter("outcome NOT IN ('empty', 'conflict')")
    written_tables, *_ = run_concurrently(
        out.spark,
        partial(out.write_all, tables_to_write, tables_to_append),
        partial(_write_payloads, out, sent_df),
        partial(hold_marks, tables, out, modules),
    )
    return results_df, written_tables["push_ledger"]


@job
def outbound_payloads(
    spark: SparkSession,
    data: DataPaths,
    *,
    output: PathLike | None = None,
    modules: ModuleSelection = MIRROR_TABLES,
) -> DataFrame:
    """Convert pending and modified rows to payloads that use the remote system's field names.

    Writes ``payloads`` as JSON Lines partitioned by table. Returns one row per payload field.
    """
    selected_modules = resolve_modules(modules)
    outbound_df = _get_outbound_rows(
        load_mirror_tables(Tables(spark, data), selected_modules), selected_modules
    )
    _write_payloads(Output(spark, output), outbound_df)
    fields_df = outbound_df.selectExpr(
        "table_name", "id", "push_action", "inline(fields)"
    )
    return select_columns(
        fields_df, "table_name", "id", "field", "push_action", "field_value"
    )


@job
def push_preview(
    spark: SparkSession,
    data: DataPaths,
    *,
    modules: ModuleSelection = MIRROR_TABLES,
    samples: int = 5,
) -> DataFrame:
    """Return the first ``samples`` outbound records per table, with the table's planned create and update counts."""
    selected_modules = resolve_modules(modules)
    outbound_df = select_columns(
        _get_outbound_rows(
            load_mirror_tables(Tables(spark, data), selected_modules), selected_modules
        ),
        "table_name",
        "id",
        "push_action",
        "field_count",
    )
    totals_df = aggregate(
        outbound_df,
        ["table_name"],
        total_records="count(*)",
        creates="count_if(push_action = 'create')",
        updates="count_if(push_action = 'update')",
    )
    return (
        top_n_per_key(outbound_df, ["table_name"], "id", samples, "place")
        .drop("place")
        .join(totals_df, "table_name")
    )


@job
def detect_conflicts(
    spark: SparkSession,
    data: DataPaths,
    *,
    output: PathLike | None = None,
    modules: ModuleSelection = MIRROR_TABLES,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Find unsent local edits whose remote record has also changed, and append them to the ``conflicts`` log."""
    tables = Tables(spark, data)
    selected_modules = resolve_modules(modules)
    compared_df = _compare_with_remote(
        tables,
        _get_outbound_rows(
            load_mirror_tables(tables, selected_modules), selected_modules
        ),
        selected_modules,
    )
    return (
        Output(spark, output)
        .append("conflicts", outbound.build_conflict_log(compared_df, as_of))
        .drop("detected_at")
    )


@job
def push_changes(
    spark: SparkSession,
    data: DataPaths,
    *,
    output: PathLike | None = None,
    modules: ModuleSelection = MIRROR_TABLES,
    ids: IdsByTable | None = None,
    replies_since: datetime | None = None,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Push local edits, skipping conflicts, and apply the remote system's replies to the mirror.

    ``ids`` maps table names to the row ids to push instead of all unsent rows, and ``replies_since``
    filters out replies to earlier pushes. Writes ``payloads``, ``conflicts``, ``push_ledger`` and
    the updated mirror tables, and opens each conflict in ``change_log``. Returns each row's outcome
    (empty, conflict, unanswered, rejected, created or updated) and its resulting sync state.
    """
    tables = Tables(spark, data)
    out = Output(spark, output, as_of)
    selected_modules = resolve_modules(modules)
    results_df, ledger_df = _run_push(
        tables,
        out,
        load_mirror_tables(tables, selected_modules),
        selected_modules,
        as_of,
        ids,
        replies_since,
    )
    log_run(
        tables,
        out,
        "push",
        with_columns(ledger_df, succeeded="created + updated"),
        as_of,
    )
    return results_df.selectExpr("table_name", "id", "outcome", "after.*")


@job
def full_sync(
    spark: SparkSession,
    data: DataPaths,
    *,
    output: PathLike | None = None,
    modules: ModuleSelection = MIRROR_TABLES,
    keep_local_edits: bool = False,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Run a bidirectional sync: pull the bulk exports, then push the remaining local edits.

    Remote data takes precedence unless ``keep_local_edits`` is set; discarded edits count as overwritten.
    Pull outputs go to the ``pull`` subfolder; push outputs and the final mirror go to the output
    root. Writes the row counts per table and outcome to ``sync_report`` and returns them.
    """
    tables = Tables(spark, data)
    out = Output(spark, output, as_of)
    selected_modules = resolve_modules(modules)
    pulled_mirror, pull_ledger_df = pull_exports(
        tables, out.within("pull"), selected_modules, as_of, keep_local_edits
    )
    results_df, push_ledger_df = _run_push(
        tables, out, pulled_mirror, selected_modules, as_of
    )
    combined_ledger_df = union_all(
        [pull_ledger_df.withColumnRenamed("inserted", "created"), push_ledger_df]
    )
    run_counts_df = aggregate(
        combined_ledger_df,
        ["table_name"],
        succeeded="sum(created + updated)",
        failed="sum(failed)",
    )
    log_run(tables, out, "full_sync", run_counts_df, as_of)

    join_keys = ["table_name", "id"]
    unsent_df = union_tables(
        load_mirror_tables(tables, selected_modules), "id", "deleted_at", "sync_status"
    ).filter(outbound.IS_UNSENT)
    row_states_df = (
        union_tables(pulled_mirror, "id", "sync_status", "sync_outcome")
        .join(
            select_columns(unsent_df, *join_keys, was_unsent="true"), join_keys, "left"
        )
        .join(
            select_columns(results_df, *join_keys, "after", pushed="outcome"),
            join_keys,
            "left",
        )
    )
    outcome_expr = case_when(
        [
            ("sync_outcome = 'updated'", "IF(was_unsent, 'overwritten', 'refreshed')"),
            ("pushed IS NOT NULL", "concat('push_', pushed)"),
        ],
        "sync_outcome",
    )
    report_df = aggregate(
        with_columns(row_states_df, outcome=outcome_expr),
        ["table_name", "outcome"],
        records="count(*)",
        synced_records="count_if(coalesce(after.sync_status, sync_status) = 'synced')",
    )
    return out.write("sync_report", report_df)


@job
def resolve_conflicts(
    spark: SparkSession,
    data: DataPaths,
    *,
    output: PathLike | None = None,
    table_names: Sequence[str] = MIRROR_TABLES,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Close the conflicts that users have resolved, and requeue the records resolved as ``local_wins``.

    Writes the updated ``change_log`` and mirror tables. Returns the conflicts that were closed.
    """
    tables = Tables(spark, data)
    change_log_df = tables["change_log"]
    has_pending_resolution = "processing_status = 'conflict' AND processed_at IS NULL AND conflict_resolution IS NOT NULL"
    resolved_df = select_columns(
        change_log_df.filter(has_pending_resolution),
        "table_name",
        "conflict_resolution",
        "new_values",
        change_id="id",
        id="record_id",
    )
    local_wins_df = resolved_df.filter("conflict_resolution = 'local_wins'")
    mirror = {
        name: outbound.apply_local_wins(df, filter_by_table(local_wins_df, name), as_of)
        for name, df in tables.many(table_names).items()
    }
    updated_log_df = update_where(
        change_log_df, has_pending_resolution, processed_at=literal(as_of)
    )
    written_tables = Output(spark, output, as_of).write_all(
        mirror | {"change_log": updated_log_df}
    )

    records_df = with_columns(
        union_tables(
            {name: written_tables[name] for name in mirror}, "id", "sync_status"
        ),
        found="true",
    )
    return select_columns(
        lookup(resolved_df, records_df, ["table_name", "id"]),
        "change_id",
        "table_name",
        record_id="id",
        conflict_resolution="conflict_resolution",
        processed_at=literal(as_of),
        record_found="found IS NOT NULL",
        sync_status="sync_status",
    )
