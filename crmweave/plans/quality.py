"""Data quality checks for the mirror: completeness, validity, referential integrity and drift from the remote system."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from crmweave.functions.sql import literal
from crmweave.jobs import job
from crmweave.modules import (
    METADATA_COLUMNS,
    MIRROR_TABLES,
    MODULES,
    ModuleSelection,
    resolve_modules,
)
from crmweave.operators import quality
from crmweave.operators.changes import find_drifted_fields
from crmweave.operators.frames import aggregate, select_columns, union_tables, union_all
from crmweave.operators.keyed import latest_per_key
from crmweave.sources import pages
from crmweave.sources.storage import PathLike
from crmweave.sources.tables import DataPaths, Output, Tables

# System-populated columns, excluded from completeness checks.
SYSTEM_COLUMNS = (
    *METADATA_COLUMNS,
    "source_created_time",
    "source_modified_time",
    "source_created_by",
    "source_modified_by",
)

# Columns a record needs to be usable: those enforced at load time, plus a few more.
REQUIRED_COLUMNS = {
    **{
        name: tuple(field.column for field in module.own if field.required)
        for name, module in MODULES.items()
    },
    "contacts": ("last_name",),
    "leads": ("last_name", "company"),
    "deals": ("deal_name", "stage"),
}

# Columns that can serve as match keys for duplicate detection.
MATCHING_COLUMNS = (
    "source_id",
    "account_name",
    "company",
    "first_name",
    "last_name",
    "email",
    "phone",
    "website",
)

# Unenforced foreign keys as (table, column, target table). Each column references the target's ``source_id``.
FOREIGN_KEYS = (
    ("accounts", "parent_account_id", "accounts"),
    ("contacts", "account_id", "accounts"),
    ("deals", "account_id", "accounts"),
    ("deals", "contact_id", "contacts"),
)


@job
def field_completeness(
    spark: SparkSession, data: DataPaths, *, table_names: Sequence[str] = MIRROR_TABLES
) -> DataFrame:
    """Return each column's completeness as a percentage of its table's non-deleted rows."""
    tables = Tables(spark, data).many_live(table_names)
    profiles = {
        name: quality.completeness(df, SYSTEM_COLUMNS) for name, df in tables.items()
    }
    return union_tables(
        profiles, "column_name", "filled", "unfilled", "total", "completeness"
    )


@job
def approx_column_profile(
    spark: SparkSession,
    data: DataPaths,
    *,
    table_names: Sequence[str] = ("accounts", "contacts", "leads"),
    columns: Sequence[str] = MATCHING_COLUMNS,
) -> DataFrame:
    """Estimate the cardinality of each matching column, to help choose keys for duplicate detection."""
    profiles = {
        name: quality.profile_cardinality(df, available_columns)
        for name, df in Tables(spark, data).many_live(table_names).items()
        if (available_columns := [column for column in columns if column in df.columns])
    }
    return union_tables(profiles, "column_name", "filled", "distinct_estimate")


@job
def validate_records(
    spark: SparkSession,
    data: DataPaths,
    *,
    output: PathLike | None = None,
    table_names: Sequence[str] = MIRROR_TABLES,
    required: Mapping[str, Sequence[str]] = REQUIRED_COLUMNS,
) -> DataFrame:
    """List malformed emails, missing required values and records not linked to the remote system.

    Writes ``issue_counts`` per table and issue type.
    """
    tables = Tables(spark, data).many_live(table_names)
    issues_by_table = {
        name: quality.issues(df, required.get(name, ())) for name, df in tables.items()
    }
    issues_df = union_tables(issues_by_table, "id", "column_name", "issue", "bad_value")
    Output(spark, output).write(
        "issue_counts", aggregate(issues_df, ["table_name", "issue"], issues="count(*)")
    )
    return issues_df


@job
def orphan_references(
    spark: SparkSession,
    data: DataPaths,
    *,
    links: Sequence[tuple[str, str, str]] = FOREIGN_KEYS,
) -> DataFrame:
    """Find foreign keys in non-deleted records whose target is missing or deleted."""
    tables = Tables(spark, data)
    loaded_tables = tables.many(
        dict.fromkeys(name for table, _, target in links for name in (table, target))
    )
    references_df = union_all(
        select_columns(
            tables.live(table),
            "id",
            table_name=literal(table),
            column_name=literal(column),
            target_table=literal(target),
            target_source_id=column,
        )
        for table, column, target in links
    )
    targets_df = union_tables(
        {target: loaded_tables[target] for _, _, target in links},
        "source_id",
        "deleted_at",
    )
    orphans_df = quality.find_broken_references(
        references_df, targets_df.toDF("target_table", "target_source_id", "deleted_at")
    )
    return select_columns(
        orphans_df, "table_name", "id", "column_name", "target_source_id", "problem"
    )


@job
def mirror_drift(
    spark: SparkSession, data: DataPaths, *, modules: ModuleSelection = MIRROR_TABLES
) -> DataFrame:
    """Compare the rows marked synced with their latest remote version, and list the fields that differ."""
    tables = Tables(spark, data)
    selected_modules = resolve_modules(modules)
    keys = ["table_name", "source_id"]
    column_types = {
        field.column: field.type for module in selected_modules for field in module.own
    }
    mirror = tables.many_live(module.table for module in selected_modules)
    synced_by_table = {
        m.table: select_columns(
            mirror[m.table].filter("sync_status = 'synced'"),
            "id",
            "source_id",
            *(f.column for f in m.own),
        )
        for m in selected_modules
    }
    remote_df = pages.loadable(
        pages.read_records(tables["record_pages"], selected_modules)
    )
    latest_df = latest_per_key(
        select_columns(remote_df, *keys, *column_types, *pages.VERSION_ORDER),
        keys,
        pages.VERSION_ORDER,
    )
    return find_drifted_fields(
        union_tables(synced_by_table, "id", "source_id", *column_types),
        latest_df,
        column_types,
    )
