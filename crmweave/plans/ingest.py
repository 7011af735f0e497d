"""Ingestion jobs that land and parse data from the remote system without modifying the mirror tables."""

from pyspark.sql import DataFrame, SparkSession

from crmweave.functions.text import full_name
from crmweave.jobs import job
from crmweave.modules import MIRROR_TABLES, ModuleSelection, resolve_modules
from crmweave.operators.frames import (
    with_columns,
    select_columns,
    select_existing_columns,
)
from crmweave.operators.keyed import flag_matches
from crmweave.operators.mutations import filter_unprocessed
from crmweave.sources import files, pages
from crmweave.sources.exports import read_exports
from crmweave.sources.landing import (
    IN_PLACE_THRESHOLD_BYTES,
    read_landed_files,
    read_landed_pages,
)
from crmweave.sources.storage import PathLike
from crmweave.sources.tables import DataPaths, Output, Tables


@job
def land_pages(
    spark: SparkSession,
    data: DataPaths,
    *,
    output: PathLike | None = None,
    path: str,
    module_name: str,
) -> DataFrame:
    """Append the JSON files under ``path`` to ``record_pages`` for one module, skipping pages already ingested."""
    new_pages = filter_unprocessed(
        read_landed_pages(spark, path, module_name),
        Tables(spark, data).get("record_pages"),
        ["page_id"],
    )
    return Output(spark, output).append("record_pages", new_pages).drop("body")


@job
def land_files(
    spark: SparkSession,
    data: DataPaths,
    *,
    output: PathLike | None = None,
    path: str,
    kind: str,
    target_table: str,
    in_place_bytes: int = IN_PLACE_THRESHOLD_BYTES,
) -> DataFrame:
    """Append the files under ``path`` to ``landed_files`` as exports or uploads, skipping files already ingested.

    CSV and TSV files larger than ``in_place_bytes`` are registered by reference, so they have no size limit
    but must not be moved. Downstream jobs read them in place with one task per split.
    """
    if kind not in ("export", "upload"):
        raise ValueError(f"kind must be export or upload, not {kind!r}")
    source_files = read_landed_files(spark, path, kind, target_table, in_place_bytes)
    new_files = filter_unprocessed(
        source_files, Tables(spark, data).get("landed_files"), ["file_id"]
    )
    return Output(spark, output).append("landed_files", new_files).drop("file_bytes")


@job
def archive_members(spark: SparkSession, data: DataPaths) -> DataFrame:
    """List the CSV members of all landed archives, to trace a row number to its member or find a corrupt member.

    Returns each member's uncompressed size and, if the whole archive is readable, its data row count and first
    row number. An archive with an unreadable directory is reported as a single corrupt member numbered 0.
    """
    zip_files = Tables(spark, data)["landed_files"].filter(
        f"{files.FILE_FORMAT_EXPR} = 'zip'"
    )
    members, _ = files.unpack_archives(zip_files)
    return select_columns(
        flag_matches(
            members, members.filter("error IS NOT NULL"), ["file_id"], "is_refused"
        ),
        *"file_id member_no member_name member_bytes".split(),
        is_damaged="error IS NOT NULL",
        first_row_no="IF(is_refused, NULL, rows_before + 1)",
        data_rows="IF(is_refused, NULL, data_rows)",
    )


@job
def flatten_records(
    spark: SparkSession, data: DataPaths, *, modules: ModuleSelection = MIRROR_TABLES
) -> DataFrame:
    """Flatten the nested records in pulled pages into typed rows.

    Keeps every version of a record, but deduplicates redelivered pages. Pass
    ``Module`` objects to read other fields or modules. Returns only the main columns;
    use ``sources.pages.read_records`` for the full schema.
    """
    records = pages.loadable(
        pages.read_records(
            Tables(spark, data)["record_pages"], resolve_modules(modules)
        )
    )
    if {"first_name", "last_name"} <= set(records.columns):
        records = with_columns(records, full_name=full_name("first_name", "last_name"))
    return select_existing_columns(
        records,
        "page_id pos table_name source_id owner_id owner_name full_name company account_name account_id "
        "parent_account_id lead_source annual_revenue number_of_employees email_opt_out amount close_date "
        "source_modified_time",
    )


@job
def quarantine_records(
    spark: SparkSession,
    data: DataPaths,
    *,
    output: PathLike | None = None,
    modules: ModuleSelection = MIRROR_TABLES,
) -> DataFrame:
    """List the pulled pages and records that cannot be loaded into the mirror, with the reason for each.

    Writes ``record_quarantine``, which also keeps each raw record so it can be fixed and replayed.
    """
    validated = pages.read_records(
        Tables(spark, data)["record_pages"], resolve_modules(modules)
    )
    return (
        Output(spark, output)
        .write("record_quarantine", pages.get_quarantined_records(validated))
        .drop("raw_record")
    )


@job
def collect_custom_fields(
    spark: SparkSession,
    data: DataPaths,
    *,
    output: PathLike | None = None,
    modules: ModuleSelection = MIRROR_TABLES,
) -> DataFrame:
    """List the pulled fields that are not mapped to a column, so that no remote data is silently dropped.

    Writes ``custom_fields`` with each record's unmapped fields serialized as one JSON object, the
    same format that a pull stores.
    """
    custom_fields = pages.custom_fields(
        Tables(spark, data)["record_pages"], resolve_modules(modules)
    )
    written = Output(spark, output).write("custom_fields", custom_fields)
    fields = written.selectExpr("page_id", "pos", "table_name", "inline(fields)")
    return select_columns(
        fields, "page_id", "pos", "field", "table_name", "json_type", "scalar_value"
    )


@job
def stage_bulk_exports(
    spark: SparkSession,
    data: DataPaths,
    *,
    output: PathLike | None = None,
    modules: ModuleSelection = MIRROR_TABLES,
) -> DataFrame:
    """Read bulk export files into typed rows, each with a status: ok, ragged, no_id or invalid.

    Value columns are null unless the status is ok. Writes ``unreadable_files``.
    """
    chunks = files.stage_files(
        files.filter_by_kind(Tables(spark, data)["landed_files"], "export"),
        Output(spark, output),
    )
    staged = select_existing_columns(
        read_exports(chunks, resolve_modules(modules)),
        "file_id row_no table_name reason source_id owner_id last_name account_name account_id annual_revenue "
        "number_of_employees email_opt_out amount close_date description source_modified_time",
    )
    value_exprs = {
        name: f"IF(reason IS NULL, {name}, NULL)" for name in staged.columns[4:]
    }
    return select_columns(
        staged,
        "file_id",
        "row_no",
        target_table="table_name",
        status="coalesce(reason, 'ok')",
        **value_exprs,
    )
