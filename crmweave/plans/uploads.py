"""Preview uploaded files, append them to existing tables, or load them into new tables."""

import logging
from collections.abc import Sequence
from datetime import datetime
from functools import partial
from itertools import batched

from pyspark.sql import DataFrame, Row, SparkSession

from crmweave.functions.headers import sanitize_column_name
from crmweave.functions.sql import (
    first_matching_label,
    join_identifiers,
    literal,
    is_in,
    quoted,
)
from crmweave.jobs import DEFAULT_AS_OF, job
from crmweave.modules import resolve
from crmweave.operators.frames import (
    aggregate,
    with_columns,
    select_columns,
    get_scalar_column_types,
    require_columns,
    union_all,
)
from crmweave.operators.keyed import with_surrogate_ids
from crmweave.operators.mutations import (
    prepare_new_records,
    flag_key_collisions,
    insert_records,
    filter_unprocessed,
)
from crmweave.plans.runlog import log_run
from crmweave.session import run_concurrently
from crmweave.sources import files, uploads
from crmweave.sources.decoding import DELIMITERS
from crmweave.sources.inference import infer_columns, cast_rows
from crmweave.sources.storage import PathLike
from crmweave.sources.tables import DataPaths, Output, Tables
from crmweave.sources.uploads import HeaderMapping

logger = logging.getLogger(__name__)

# The tables that uploads are appended to; any other target name creates a new table.
APPEND_TARGETS = ("leads",)

# Maps the headers of trade fair lists to account columns.
TRADE_FAIR_HEADERS = {
    " Company Name ": "account_name",
    "Yearly Spend ($)": "annual_revenue",
    "Visit Date": "description",
    "ID": "id",
}

_ROW_KEYS = ["file_id", "row_no"]
_TABLE_BATCH_SIZE = 64

_IMPORT_VIEW_COLUMNS = "first_name last_name company email phone annual_revenue number_of_employees description".split()


def _get_uploaded_files(tables: Tables) -> DataFrame:
    return files.filter_by_kind(tables["landed_files"], "upload")


@job
def preview_uploads(
    spark: SparkSession,
    data: DataPaths,
    *,
    output: PathLike | None = None,
    append_targets: Sequence[str] = APPEND_TARGETS,
    rows: int = 10,
) -> DataFrame:
    """Return each upload's headers, suggested column mapping, first rows and size.

    Writes ``unreadable_files``.
    """
    tables = Tables(spark, data)
    columns_by_table = {
        name: table.columns for name, table in tables.many(append_targets).items()
    }
    return uploads.preview(
        files.stage_files(_get_uploaded_files(tables), Output(spark, output)),
        columns_by_table,
        rows,
    )


@job
def read_workbooks(
    spark: SparkSession, data: DataPaths, *, output: PathLike | None = None
) -> DataFrame:
    """Read the first sheet of every landed workbook into one table of cells.

    Writes corrupt workbooks to ``unreadable_files``.
    """
    workbooks = Tables(spark, data)["landed_files"].filter(
        "endswith(lower(file_name), '.xlsx')"
    )
    return uploads.explode_non_empty_cells(
        files.stage_files(workbooks, Output(spark, output))
    )


@job
def read_delimited(
    spark: SparkSession, data: DataPaths, *, output: PathLike | None = None
) -> DataFrame:
    """Read every landed CSV and TSV file into one table of cells, including ragged rows.

    Writes corrupt files to ``unreadable_files``.
    """
    delimited_files = Tables(spark, data)["landed_files"].filter(
        is_in(files.FILE_FORMAT_EXPR, DELIMITERS)
    )
    return uploads.explode_non_empty_cells(
        files.stage_files(delimited_files, Output(spark, output))
    )


def _classify_rows(
    out: Output, aligned: DataFrame, existing: DataFrame, unique_key: str
) -> DataFrame:
    """Assign each uploaded ``record`` an ``outcome``: rejected, skipped or inserted."""
    key_expr = f"IF(reason IS NULL, record.{quoted(unique_key)}, NULL)"
    keyed = out.stage("uploaded_rows", with_columns(aligned, **{unique_key: key_expr}))
    outcome = first_matching_label(
        rejected="reason IS NOT NULL", skipped="collides", otherwise="inserted"
    )
    return out.stage(
        "judged_rows",
        with_columns(
            flag_key_collisions(keyed, existing, unique_key, files.LANDING_ORDER),
            outcome=outcome,
        ),
    )


def _count_outcomes_per_file(chunks: DataFrame, classified: DataFrame) -> DataFrame:
    """Count rows by outcome for each file, including files with no rows."""
    counts = {
        name: f"count_if(outcome = '{name}')"
        for name in ("inserted", "skipped", "rejected")
    }
    return aggregate(
        union_all(
            [
                select_columns(classified, "file_id", "outcome"),
                select_columns(chunks, "file_id"),
            ]
        ),
        ["file_id"],
        **counts,
    )


def _get_pending_chunks(
    tables: Tables, out: Output, selected_files: DataFrame, table: str
) -> DataFrame:
    """Stage and return the chunks of the selected files not yet imported into ``table``."""
    files_with_target = with_columns(selected_files, table_name=literal(table))
    return files.stage_files(
        filter_unprocessed(
            files_with_target, tables.get("imported_files"), ["file_id", "table_name"]
        ),
        out,
    )


def _align_chunks(
    chunks: DataFrame,
    existing: DataFrame,
    table: str,
    mapping: HeaderMapping,
    guess: bool,
) -> DataFrame:
    if unknown_columns := sorted(
        set(filter(None, mapping.values())) - set(existing.columns)
    ):
        logger.warning(
            "%s has no columns %s; the headers that are mapped to them are dropped",
            table,
            unknown_columns,
        )
    return uploads.align_uploads(
        chunks,
        get_scalar_column_types(existing, excluded=["id"]),
        resolve(table),
        mapping,
        guess,
    )


def _get_accepted_rows(classified: DataFrame) -> DataFrame:
    return classified.filter("outcome = 'inserted'").selectExpr(*_ROW_KEYS, "record.*")


def _write_import(
    tables: Tables,
    out: Output,
    table: str,
    chunks: DataFrame,
    classified: DataFrame,
    records: DataFrame,
    as_of: datetime,
) -> None:
    file_counts = with_columns(
        _count_outcomes_per_file(chunks, classified),
        table_name=literal(table),
        imported_at=literal(as_of),
    )
    output_tables = {
        table: insert_records(tables[table], records),
        "upload_quarantine": files.get_rejected_rows(classified),
    }
    written = out.write_all(output_tables, {"imported_files": file_counts})
    total_aggs = {"succeeded": "sum(inserted + skipped)", "failed": "sum(rejected)"}
    run_counts = aggregate(written["imported_files"], ["table_name"], **total_aggs)
    log_run(tables, out, "upload", run_counts, as_of)


def append_uploads(
    tables: Tables,
    out: Output,
    table: str,
    unique_key: str,
    mapping: HeaderMapping,
    as_of: datetime,
    where: str = "true",
) -> tuple[DataFrame, DataFrame]:
    """Import the table's uploads matching ``where``. Returns all classified rows and the new records."""
    existing = tables[table]
    require_columns(existing, [unique_key])
    chunks = _get_pending_chunks(
        tables,
        out,
        files.filter_by_target_tables(_get_uploaded_files(tables), [table]).filter(
            where
        ),
        table,
    )
    classified = _classify_rows(
        out,
        _align_chunks(chunks, existing, table, mapping, guess=True),
        existing,
        unique_key,
    )
    records = prepare_new_records(
        _get_accepted_rows(classified), existing, _ROW_KEYS, as_of
    )
    _write_import(tables, out, table, chunks, classified, records, as_of)
    return classified, records


@job
def import_uploads(
    spark: SparkSession,
    data: DataPaths,
    *,
    output: PathLike | None = None,
    table: str = "leads",
    unique_key: str = "email",
    column_mapping: HeaderMapping | None = None,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Append the rows of uploaded CSV, TSV and workbook files to a mirror table.

    Headers map to the columns that ``preview_uploads`` suggests, unless ``column_mapping`` overrides them.
    A row is rejected if it fails validation, and skipped if its ``unique_key`` is a duplicate.
    Writes the updated table, ``unreadable_files`` and ``upload_quarantine``, and appends per-file
    counts to the ``imported_files`` log; files listed there are not imported again. Returns every
    row's outcome, with the main column values for inserted rows.
    """
    tables = Tables(spark, data)
    out = Output(spark, output, as_of)
    existing = tables[table]
    classified, _ = append_uploads(
        tables, out, table, unique_key, column_mapping or {}, as_of
    )
    column_exprs = {
        name: f"record.{name}"
        for name in _IMPORT_VIEW_COLUMNS
        if name in existing.columns
    } | {"sync_status": "'pending'"}
    result_exprs = {
        name: f"IF(outcome = 'inserted', {expr}, NULL)"
        for name, expr in column_exprs.items()
    }
    return select_columns(classified, "file_id", "row_no", "outcome", **result_exprs)


@job
def import_mapped_uploads(
    spark: SparkSession,
    data: DataPaths,
    *,
    output: PathLike | None = None,
    uploaded_as: str = "Trade Fair 2025",
    file_ids: Sequence[int] | None = None,
    table: str = "accounts",
    column_mapping: HeaderMapping = TRADE_FAIR_HEADERS,
    accept_suggestions: bool = False,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Append uploads to any mirror table using a user-supplied header-to-column mapping.

    Selects uploads by ``file_ids`` if given, otherwise by the target name ``uploaded_as``.
    An unmapped header maps to the column with the exact same name or, with ``accept_suggestions``, the
    one a preview would suggest; ``id`` is never mapped. Every valid row is inserted, including duplicates,
    with ``sync_status`` defaulting to pending and ``created_at`` to ``as_of``. Writes the same outputs as
    ``import_uploads``, and returns every row's outcome with the new record's id and mapped columns.
    """
    tables = Tables(spark, data)
    out = Output(spark, output, as_of)
    existing = tables[table]
    file_filter = (
        is_in("target_table", [uploaded_as])
        if file_ids is None
        else is_in("file_id", file_ids)
    )
    chunks = _get_pending_chunks(
        tables, out, _get_uploaded_files(tables).filter(file_filter), table
    )
    aligned = with_columns(
        _align_chunks(chunks, existing, table, column_mapping, accept_suggestions),
        table_name=literal(table),
    )
    classified = out.stage(
        "judged_rows",
        with_columns(aligned, outcome="IF(reason IS NULL, 'inserted', 'rejected')"),
    )

    default_columns = ("sync_status", "created_at")
    prepared = prepare_new_records(
        with_columns(
            _get_accepted_rows(classified),
            _stated=f"struct({join_identifiers(default_columns)})",
        ),
        existing,
        _ROW_KEYS,
        as_of,
    )
    with_overrides = with_columns(
        prepared,
        **{name: f"coalesce(_stated.{name}, {name})" for name in default_columns},
    )
    records = out.stage("new_records", with_overrides.drop("_stated"))
    _write_import(tables, out, table, chunks, classified, records, as_of)

    mapped_columns = (
        name
        for name in column_mapping.values()
        if name in existing.columns and name != "id"
    )
    inserted = with_columns(records, outcome="'inserted'", new_id="id")
    rejected = select_columns(
        classified.filter("outcome = 'rejected'"), *_ROW_KEYS, "outcome"
    )
    return union_all(
        [
            select_columns(
                inserted,
                *_ROW_KEYS,
                "outcome",
                "new_id",
                *dict.fromkeys([*mapped_columns, *default_columns]),
            ),
            rejected,
        ]
    )


def _plan_new_tables(columns: DataFrame, existing_names: Sequence[str]) -> DataFrame:
    """Return one row per inferred table with its ``status``. Duplicate sanitized names get a numeric suffix."""
    schema_expr = "sort_array(collect_list(struct(column_name, spark_type)))"
    schemas = aggregate(columns, ["target_table"], columns=schema_expr)
    named = with_columns(schemas, table_name=sanitize_column_name("target_table"))
    # The second pass resolves collisions between a suffixed name and an upload that already uses that name.
    for separator in ("_", "__"):
        ranked = with_columns(
            named,
            nth="row_number() OVER (PARTITION BY table_name ORDER BY target_table)",
        )
        suffixed_name = (
            f"IF(nth = 1, table_name, concat(table_name, '{separator}', nth))"
        )
        named = with_columns(ranked, table_name=suffixed_name).drop("nth")
    return with_columns(
        named, status=f"IF({is_in('table_name', existing_names)}, 'refused', 'created')"
    )


def _write_new_table(out: Output, chunks: DataFrame, new: Row, as_of: datetime) -> None:
    column_types = dict(new.columns)
    rows = cast_rows(files.get_table_chunks(chunks, new.target_table), column_types)
    audit_columns = {
        name: literal(as_of)
        for name in ("created_at", "updated_at")
        if name not in column_types
    }
    out.write(
        new.table_name,
        select_columns(
            with_surrogate_ids(rows, None, ["_file_id", "_row_no"]),
            "id",
            *column_types,
            **audit_columns,
        ),
    )


@job
def load_new_tables(
    spark: SparkSession,
    data: DataPaths,
    *,
    output: PathLike | None = None,
    append_targets: Sequence[str] = APPEND_TARGETS,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Create a typed table from the uploads for each new table name, and describe its columns.

    Names are sanitized, types are inferred from all rows, and ``id``, ``created_at`` and
    ``updated_at`` are added. A table whose name already exists is refused without affecting the others.
    Writes the tables, ``new_tables`` with the status of each, ``unreadable_files``, and the
    ragged rows as ``upload_quarantine``.
    """
    tables = Tables(spark, data)
    out = Output(spark, output)
    # Write metadata to a separate folder so it cannot collide with user-defined table names.
    metadata_out = out.within("notes")
    new_table_files = _get_uploaded_files(tables).filter(
        f"NOT {is_in('target_table', append_targets)}"
    )
    chunks = files.stage_files(new_table_files, metadata_out, by_table=True)
    ragged_rows = with_columns(
        files.explode_rows(chunks).filter("ragged"),
        table_name="target_table",
        reason="'ragged'",
        raw_record=files.RAW_ROW_EXPR,
    )
    written = metadata_out.write_all(
        {
            "new_columns": infer_columns(chunks),
            "upload_quarantine": files.get_rejected_rows(ragged_rows),
        }
    )

    table_plans = metadata_out.write(
        "new_tables", _plan_new_tables(written["new_columns"], tables.names())
    )
    # Each schema needs a separate write. Fetch the schemas to the driver in batches.
    for batch in batched(
        table_plans.filter("status = 'created'").toLocalIterator(), _TABLE_BATCH_SIZE
    ):
        run_concurrently(
            spark,
            *(
                partial(_write_new_table, out, chunks, table_plan, as_of)
                for table_plan in batch
            ),
        )
    return written["new_columns"].drop("spark_type")
