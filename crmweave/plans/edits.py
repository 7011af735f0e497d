"""Batch edits to the local mirror: patch, create, delete, convert and purge records."""

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from crmweave.functions.sql import (
    case_when,
    first_matching_label,
    literal,
    is_in,
    quoted,
)
from crmweave.jobs import DEFAULT_AS_OF, job
from crmweave.modules import MIRROR_TABLES, resolve
from crmweave.operators import changes, conversion, mutations, patches
from crmweave.operators.frames import (
    aggregate,
    with_columns,
    select_columns,
    select_existing_columns,
    filter_by_table,
    union_tables,
    union_all,
    with_row_counts,
)
from crmweave.operators.keyed import flag_matches
from crmweave.plans.pull import load_mirror_tables
from crmweave.session import run_concurrently
from crmweave.sources.selections import RECORD_KEY, Selection, resolve_selection
from crmweave.sources.storage import PathLike
from crmweave.sources.tables import DataPaths, Output, Tables, live

# Log of processed staged changes, so that later runs skip them.
HANDLED_CHANGES_TABLE = "handled_changes"

_PATCH_TYPES = ("update", "enrich")

# Terminal statuses for staged changes and upload jobs.
_FINISHED_PUSH_STATUSES = ("pushed", "failed")
_FINISHED_JOB_STATUSES = ("completed", "completed_with_errors", "failed", "cancelled")


def _get_approved_changes(
    tables: Tables, change_types: Sequence[str], table: str | None = None
) -> DataFrame:
    """Return the approved, unprocessed staged changes of the given types."""
    approved_df = tables["staged_changes"].filter(
        f"review_status = 'approved' AND {is_in('change_type', change_types)}"
    )
    if table is not None:
        approved_df = approved_df.filter(f"table_name = {literal(table)}")
    return mutations.filter_unprocessed(
        approved_df, tables.get(HANDLED_CHANGES_TABLE), ["id"]
    )


def get_records_to_delete(tables: Tables, selection: Selection | None) -> DataFrame:
    """Return the records in ``selection``, defaulting to those approved for deletion."""
    if selection is None:
        selection = select_columns(
            _get_approved_changes(tables, ["delete"]).filter("record_id IS NOT NULL"),
            "table_name",
            id="record_id",
        )
    return resolve_selection(tables, selection)


def _build_handled_changes(
    validated_df: DataFrame, as_of: datetime
) -> dict[str, DataFrame]:
    return {
        HANDLED_CHANGES_TABLE: select_columns(
            validated_df,
            id="change_id",
            refused_for="reason",
            handled_at=literal(as_of),
        )
    }


def _stage_validated_patches(tables: Tables, out: Output, table: str) -> DataFrame:
    approved_df = _get_approved_changes(tables, _PATCH_TYPES, table)
    return out.stage(
        "checked_patches",
        patches.validate_patches(approved_df, tables[table], resolve(table)),
    )


def _stage_validated_creations(tables: Tables, out: Output, table: str) -> DataFrame:
    approved_df = _get_approved_changes(tables, ["create"], table)
    return out.stage(
        "checked_creations",
        patches.validate_creations(approved_df, tables[table], resolve(table)),
    )


def _stage_new_records(
    out: Output, existing_df: DataFrame, validated_df: DataFrame, as_of: datetime
) -> DataFrame:
    return out.stage(
        "new_records",
        mutations.prepare_new_records(
            patches.build_proposed_rows(validated_df, existing_df),
            existing_df,
            ["change_id"],
            as_of,
        ),
    )


def _log_changed_fields(
    tables: Tables, out: Output, table: str, validated_df: DataFrame, as_of: datetime
) -> DataFrame:
    changed_fields_df = out.write(
        "changed_fields", patches.changed_fields(tables[table], validated_df)
    )
    updates_df = with_columns(
        changes.group_changes_by_patch(changed_fields_df), table_name=literal(table)
    )
    out.append(
        "change_log",
        changes.build_change_log_entries(
            updates_df, ["change_id"], tables.get("change_log"), as_of
        ),
    )
    return changed_fields_df


def _log_differences(
    tables: Tables,
    out: Output,
    table: str,
    before_df: DataFrame,
    after_df: DataFrame,
    as_of: datetime,
) -> DataFrame:
    diff_df = out.write(
        "changed_rows",
        changes.diff_snapshots(before_df, after_df, ignore=["updated_at"]),
    )
    changes_df = with_columns(diff_df, table_name=literal(table), record_id="id")
    out.append(
        "change_log",
        changes.build_change_log_entries(
            changes_df, ["record_id"], tables.get("change_log"), as_of
        ),
    )
    return diff_df


@job
def bulk_update_records(
    spark: SparkSession,
    data: DataPaths,
    *,
    output: PathLike | None = None,
    table: str = "leads",
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Apply approved patches to a mirror table in order, and queue the patched rows for a push.

    A missing key leaves the value unchanged and a null clears it; any invalid value rejects the
    entire patch. Writes the updated table and ``patch_quarantine``, and appends to ``change_log`` and
    ``handled_changes``. Returns every row of the updated table with the number of patches applied to it.
    """
    tables = Tables(spark, data)
    out = Output(spark, output, as_of)
    validated_df = _stage_validated_patches(tables, out, table)
    patched_df = patches.apply_patches(tables[table], validated_df, as_of)
    output_tables = {
        table: patched_df,
        "patch_quarantine": patches.refused(validated_df),
    }
    written_tables, _ = run_concurrently(
        spark,
        lambda: out.write_all(
            output_tables, _build_handled_changes(validated_df, as_of)
        ),
        lambda: _log_changed_fields(tables, out, table, validated_df, as_of),
    )
    return select_existing_columns(
        written_tables[table]
        .join(patches.count_patches(validated_df), "id", "left")
        .fillna(0, "patches"),
        "id patches source_id lead_status title email phone city annual_revenue number_of_employees sync_status "
        "updated_at",
    )


@job
def field_changes(
    spark: SparkSession,
    data: DataPaths,
    *,
    output: PathLike | None = None,
    table: str = "leads",
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """List the old and new value of each field changed by the approved patches, excluding no-ops.

    Appends one entry per effective patch to ``change_log`` without modifying the table itself.
    """
    tables = Tables(spark, data)
    out = Output(spark, output)
    return _log_changed_fields(
        tables, out, table, _stage_validated_patches(tables, out, table), as_of
    )


@job
def create_records(
    spark: SparkSession,
    data: DataPaths,
    *,
    output: PathLike | None = None,
    table: str = "leads",
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Insert approved new records into a mirror table as pending rows.

    Writes the updated table and ``creation_quarantine``, and appends to ``handled_changes``. Returns
    one row per staged change, labeled created (with its new id and main fields) or rejected.
    """
    tables = Tables(spark, data)
    out = Output(spark, output, as_of)
    existing_df = tables[table]
    validated_df = _stage_validated_creations(tables, out, table)
    created_df = _stage_new_records(out, existing_df, validated_df, as_of)
    rejected_df = patches.refused(validated_df)
    out.write_all(
        {
            table: mutations.insert_records(existing_df, created_df),
            "creation_quarantine": rejected_df,
        },
        _build_handled_changes(validated_df, as_of),
    )
    outcome_dfs = [
        with_columns(created_df, outcome="'created'", new_id="id"),
        select_columns(rejected_df, "change_id", outcome="'rejected'"),
    ]
    return select_existing_columns(
        union_all(outcome_dfs),
        "change_id outcome new_id first_name last_name company email phone annual_revenue sync_status created_at",
    )


@job
def delete_records(
    spark: SparkSession,
    data: DataPaths,
    *,
    output: PathLike | None = None,
    selection: Selection | None = None,
    table_names: Sequence[str] = MIRROR_TABLES,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Soft-delete the records in ``selection``, defaulting to those approved for deletion.

    Writes the updated mirror tables. Returns each requested record, labeled deleted, already_deleted or not_found.
    """
    tables = Tables(spark, data)
    mirror_tables = tables.many(table_names)
    requests_df = get_records_to_delete(tables, selection)
    Output(spark, output, as_of).write_all(
        {
            name: mutations.delete(df, filter_by_table(requests_df, name), as_of)
            for name, df in mirror_tables.items()
        }
    )
    before_df = with_columns(
        union_tables(mirror_tables, "id", "deleted_at", "sync_status"), found="true"
    )
    return select_columns(
        aggregate(requests_df, ["table_name", "id"], requests="count(*)").join(
            before_df, ["table_name", "id"], "left"
        ),
        "table_name",
        record_id="id",
        requests="requests",
        outcome=first_matching_label(
            not_found="found IS NULL",
            already_deleted="deleted_at IS NOT NULL",
            otherwise="deleted",
        ),
        deleted_at=f"IF(found, {literal(as_of)}, NULL)",
        sync_status="sync_status",
    )


@job
def row_changes(
    spark: SparkSession,
    data: DataPaths,
    *,
    output: PathLike | None = None,
    table: str = "leads",
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Return full before and after images of the rows that the approved changes create, update or delete.

    Compares the table's live rows with the result of applying all those changes, and appends the
    diff to ``change_log``. ``ref_id`` is the row id, or the staged change id for a new row.
    """
    tables = Tables(spark, data)
    out = Output(spark, output)
    existing_df = tables[table]
    validated_df, created_df = run_concurrently(
        spark,
        lambda: _stage_validated_patches(tables, out, table),
        lambda: _stage_new_records(
            out, existing_df, _stage_validated_creations(tables, out, table), as_of
        ),
    )
    delete_ids_df = select_columns(
        _get_approved_changes(tables, ["delete"], table), id="record_id"
    )
    remaining_df = live(
        mutations.delete(
            patches.apply_patches(existing_df, validated_df, as_of),
            delete_ids_df,
            as_of,
        )
    )
    diff_df = _log_differences(
        tables,
        out,
        table,
        live(existing_df),
        mutations.insert_records(remaining_df, created_df),
        as_of,
    )
    result_df = with_columns(
        diff_df.join(select_columns(created_df, "id", "change_id"), "id", "left"),
        ref_id="coalesce(change_id, id)",
    )
    return select_columns(
        result_df,
        "change_type",
        "ref_id",
        "changed_columns",
        "old_values",
        "new_values",
    )


@job
def compare_snapshots(
    spark: SparkSession,
    data: DataPaths,
    *,
    output: PathLike | None = None,
    earlier: DataPaths,
    table: str = "leads",
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """List the live rows of a table that were created, updated or deleted since the ``earlier`` snapshot.

    Appends their full before and after images to ``change_log``, regardless of which jobs made the changes.
    """
    tables = Tables(spark, data)
    before_df = Tables(spark, earlier).live(table)
    return _log_differences(
        tables, Output(spark, output), table, before_df, tables.live(table), as_of
    )


@job
def set_sync_status(
    spark: SparkSession,
    data: DataPaths,
    *,
    output: PathLike | None = None,
    status: str = "pending",
    selection: Selection | None = None,
    logged_as: str = "error",
    table_names: Sequence[str] = MIRROR_TABLES,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Set the sync status of ``selection``, or of records with a change whose processing status is ``logged_as``.

    By default, requeues records whose changes failed. Writes the updated mirror tables
    and returns every row with its old and new status.
    """
    mutations.require_settable_status(status)
    tables = Tables(spark, data)
    out = Output(spark, output, as_of)
    mirror_tables = tables.many(table_names)
    if selection is None:
        log_entries_df = tables["change_log"].filter(
            f"processing_status = {literal(logged_as)}"
        )
        selection = select_columns(log_entries_df, "table_name", id="record_id")
    before_df = flag_matches(
        union_tables(mirror_tables, "id", "sync_status"),
        resolve_selection(tables, selection),
        RECORD_KEY,
        "chosen",
    )
    selected_df = out.stage(
        "chosen_records",
        select_columns(
            before_df.filter("chosen"), *RECORD_KEY, "chosen", old_status="sync_status"
        ),
    )
    written_tables = out.write_all(
        {
            name: mutations.set_status(
                df, filter_by_table(selected_df, name), status, as_of
            )
            for name, df in mirror_tables.items()
        }
    )
    return select_columns(
        union_tables(written_tables, "id", "sync_status", "updated_at").join(
            selected_df, RECORD_KEY, "left"
        ),
        *RECORD_KEY,
        chosen="chosen IS NOT NULL",
        old_status="IF(chosen, old_status, sync_status)",
        sync_status="sync_status",
        updated_at="updated_at",
    )


@job
def convert_leads(
    spark: SparkSession,
    data: DataPaths,
    *,
    output: PathLike | None = None,
    source: str = "leads",
    target: str = "contacts",
    where: str = "lead_status = 'Qualified'",
    delete_source: bool = False,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Convert qualified leads into pending contacts, linked to their accounts where those exist.

    Use ``source``, ``target`` and the ``where`` predicate for other supported conversions, such as
    lead to account or contact to lead. Rows missing a required target field are left unconverted
    and written to ``conversion_quarantine``. Writes the updated tables and appends to the
    ``conversions`` log; rows already in that log are skipped. Returns the new records.
    """
    column_renames = conversion.get_column_renames(source, target)
    tables = Tables(spark, data)
    out = Output(spark, output, as_of)
    target_df = load_mirror_tables(tables, [resolve(target)])[target]
    lineage_columns = {"from_table": literal(source), "to_table": literal(target)}
    selected_df = with_columns(tables.live(source).filter(where), **lineage_columns)
    unprocessed_df = mutations.filter_unprocessed(
        selected_df, tables.get("conversions"), [*lineage_columns, "id"]
    )
    converted_df = conversion.convert_records(
        unprocessed_df, target_df, column_renames, as_of
    )
    if target == "contacts":
        converted_df = conversion.link_accounts(converted_df, tables.live("accounts"))
    missing_field_expr = case_when(
        (f"{quoted(f.column)} IS NULL", literal(f.column))
        for f in resolve(target).own
        if f.required
    )
    validated_df = out.stage(
        "new_records",
        with_columns(converted_df, _lacking=f"string({missing_field_expr})"),
    )
    valid_df = validated_df.filter("_lacking IS NULL").drop("_lacking")
    rejected_df = select_columns(
        validated_df.filter("_lacking IS NOT NULL"),
        **lineage_columns,
        id="converted_id",
        reason="'missing_required'",
        field="_lacking",
    )

    output_tables = {
        target: mutations.insert_records(target_df, valid_df),
        "conversion_quarantine": rejected_df,
    }
    conversion_log_df = select_columns(
        valid_df,
        **lineage_columns,
        id="converted_id",
        new_id="id",
        converted_at=literal(as_of),
    )
    if delete_source:
        output_tables[source] = mutations.delete(
            tables[source], conversion_log_df, as_of
        )
    out.write_all(output_tables, {"conversions": conversion_log_df})
    return select_existing_columns(
        with_columns(valid_df, lead_id="converted_id", new_id="id"),
        "lead_id new_id account_local_id source_id first_name last_name title email phone lead_source owner_id "
        "sync_status created_at",
    )


@job
def purge_expired(
    spark: SparkSession,
    data: DataPaths,
    *,
    output: PathLike | None = None,
    upload_retention_hours: int = 24,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Remove expired staged changes and upload jobs that have reached a terminal status.

    Writes the updated ``staged_changes`` and ``sync_jobs``, and returns removed and kept row counts per status.
    """
    upload_cutoff = literal(as_of - timedelta(hours=upload_retention_hours))
    retention_policies = {
        "staged_changes": (
            "push_status",
            _FINISHED_PUSH_STATUSES,
            f"expires_at < {literal(as_of)}",
        ),
        "sync_jobs": (
            "status",
            _FINISHED_JOB_STATUSES,
            f"job_type = 'upload' AND created_at < {upload_cutoff}",
        ),
    }
    output_tables, flagged_dfs = {}, []
    for name, df in Tables(spark, data).many(retention_policies).items():
        status_col, terminal_statuses, is_past_retention = retention_policies[name]
        is_expired = f"coalesce({is_in(status_col, terminal_statuses)} AND {is_past_retention}, false)"
        output_tables[name] = df.filter(f"NOT {is_expired}")
        flagged_dfs.append(
            select_columns(
                df, purged_table=literal(name), status=status_col, expired=is_expired
            )
        )
    Output(spark, output).write_all(output_tables)
    return aggregate(
        union_all(flagged_dfs),
        ["purged_table", "status"],
        removed="count_if(expired)",
        kept="count_if(NOT expired)",
    )


@job
def drop_ambiguous_keys(
    spark: SparkSession,
    data: DataPaths,
    *,
    output: PathLike | None = None,
    table: str = "prospects",
    key: str = "contact_email",
) -> DataFrame:
    """Make a column usable as a unique key by removing every row whose value occurs more than once.

    Writes the updated table and ``removal_report``, and returns the remaining rows.
    """
    existing_df = Tables(spark, data)[table]
    out = Output(spark, output)
    remaining_df = out.write(table, mutations.without_ambiguous_keys(existing_df, key))
    counts_df = with_row_counts(
        select_columns(remaining_df, kept="count(*)"), before=existing_df
    )
    out.write(
        "removal_report", select_columns(counts_df, "kept", removed="before - kept")
    )
    output_columns = dict.fromkeys(
        ["id", key, "company_name", "last_name", "list_name"]
    )
    return select_columns(
        remaining_df, *(name for name in output_columns if name in existing_df.columns)
    )
