"""Jobs that sync the mirror tables from the remote system."""

from collections.abc import Callable, Sequence
from datetime import UTC, datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from crmweave.functions.sql import all_of, literal, quoted
from crmweave.jobs import DEFAULT_AS_OF, job
from crmweave.modules import (
    MIRROR_TABLES,
    SALES_TABLES,
    Module,
    ModuleSelection,
    resolve_modules,
)
from crmweave.operators.frames import (
    with_columns,
    create_literal_df,
    select_columns,
    filter_by_table,
    union_tables,
    union_all,
    update_where,
)
from crmweave.operators.keyed import latest_per_key, lookup
from crmweave.operators.marks import (
    Watermarks,
    get_current_watermarks,
    create_run_summary_df,
    create_watermarks_df,
    per_table,
)
from crmweave.operators.outbound import IS_UNSENT
from crmweave.operators.upsert import replace_rows, upsert, upsert_partial
from crmweave.plans.runlog import log_run
from crmweave.session import run_concurrently
from crmweave.sources import files, pages
from crmweave.sources.buckets import HAS_SOURCE_ID, repartition_for_buckets
from crmweave.sources.exports import read_exports
from crmweave.sources.intake import EMAIL_RECORD_KIND, RecordKind, ingest_records
from crmweave.sources.meters import Meter
from crmweave.sources.page_index import SUMMARIES_TABLE
from crmweave.sources.storage import PathLike
from crmweave.sources.tables import DataPaths, Output, Tables

# Lookback window before the watermark, to allow for clock skew between the two systems.
OVERLAP_SECONDS = 300

# Mirror columns included in the result of a pull.
_MIRROR_VIEW_COLUMNS = (
    "id source_id sync_outcome last_name account_name account_id phone annual_revenue stage amount owner_name "
    "source_modified_time sync_status last_sync_at deleted_at"
).split()

_SALES_VIEW_COLUMNS = (
    "id source_id sync_outcome subject sales_order_name invoice_name account_id deal_id quote_id sales_order_id "
    "quote_stage status valid_until due_date sub_total grand_total balance_due terms_and_conditions owner_name "
    "source_modified_time sync_status last_sync_at deleted_at"
).split()

_MERGED_OUTCOMES = ("inserted", "updated")

MirrorTables = dict[str, DataFrame]


def load_mirror_tables(tables: Tables, modules: Sequence[Module]) -> MirrorTables:
    """Load each module's mirror table, falling back to an empty DataFrame if it does not exist yet."""
    existing_dfs = run_concurrently(
        tables.spark, *(partial(tables.get, module.table) for module in modules)
    )
    return {
        module.table: (
            create_literal_df(tables.spark, [], module.schema) if df is None else df
        )
        for module, df in zip(modules, existing_dfs)
    }


def get_latest_remote_rows(
    records_df: DataFrame, module: Module, order_by: Sequence[str]
) -> DataFrame:
    """Return the latest version of each record according to ``order_by``, pruned to the module's columns."""
    columns = dict.fromkeys(
        [*(field.column for field in module.fields), "custom_fields", *order_by]
    )
    return latest_per_key(
        select_columns(filter_by_table(records_df, module.table), *columns),
        ["source_id"],
        order_by,
    )


def build_mirror_view(
    mirror: MirrorTables, columns: Sequence[str] = _MIRROR_VIEW_COLUMNS
) -> DataFrame:
    """Union the mirror tables into a pull result. ``id`` is the pre-pull id, so it is null for inserted rows."""
    mirror_df = union_tables(mirror, *columns).withColumnRenamed(
        "sync_outcome", "outcome"
    )
    return with_columns(mirror_df, id="IF(outcome = 'inserted', NULL, id)")


def _write_mirror(
    tables: Tables,
    out: Output,
    modules: Sequence[Module],
    merge: Callable[[Module, int | None], DataFrame],
) -> tuple[MirrorTables, dict[str, dict[str, int]]]:
    """Merge and write the modules' tables concurrently, preserving bucketing and counting outcomes during the write."""

    def merge_and_write(module: Module) -> tuple[DataFrame, dict[str, int]]:
        buckets = tables.buckets(module.table)
        merged_df = merge(module, buckets)
        initial_values = {
            field.column: field.initial for field in module.local if field.initial
        }
        if initial_values.keys() & merged_df.columns:
            merged_df = update_where(
                merged_df, "sync_outcome = 'inserted'", **initial_values
            )
        metrics = Meter(
            **{
                outcome: f"count_if(sync_outcome = '{outcome}')"
                for outcome in _MERGED_OUTCOMES
            }
        )
        written_df = out.write(module.table, merged_df, meter=metrics, buckets=buckets)
        return written_df, metrics.read(written_df)

    table_names = [module.table for module in modules]
    written_dfs, counts = zip(
        *run_concurrently(
            out.spark, *(partial(merge_and_write, module) for module in modules)
        )
    )
    return dict(zip(table_names, written_dfs)), dict(zip(table_names, counts))


def _overwrite_condition(keep_local_edits: bool) -> str:
    return f"{IS_UNSENT} IS NOT TRUE" if keep_local_edits else "true"


def _load_watermarks(tables: Tables, mirror: MirrorTables) -> Watermarks:
    return get_current_watermarks(
        mirror, tables.get("sync_jobs"), tables.get("sync_marks")
    )


def _save_watermarks(tables: Tables, out: Output, marks: DataFrame) -> None:
    existing_df = tables.get("sync_marks")
    out.write(
        "sync_marks",
        (
            marks
            if existing_df is None
            else replace_rows(existing_df, marks, ["table_name"])
        ),
    )


def hold_marks(tables: Tables, out: Output, modules: Sequence[Module]) -> None:
    """Persist the current watermarks unchanged, for a sync that reads no pages.

    Otherwise its job history entry and row timestamps would be mistaken for those of a pull, and
    the next pull would skip records that have not been loaded yet.
    """
    _save_watermarks(
        tables,
        out,
        create_watermarks_df(
            out.spark, _load_watermarks(tables, load_mirror_tables(tables, modules))
        ),
    )


def pull_pages(
    tables: Tables,
    out: Output,
    modules: Sequence[Module],
    as_of: datetime,
    overlap_seconds: int | None,
    keep_local_edits: bool,
    page_tables: Sequence[str] = ("record_pages",),
) -> tuple[MirrorTables, DataFrame]:
    """Run a pull and return the updated mirror tables and the ledger. ``overlap_seconds=None`` forces a full load."""
    current_mirror = load_mirror_tables(tables, modules)
    overwrite_condition = _overwrite_condition(keep_local_edits)
    watermarks = _load_watermarks(tables, current_mirror)
    since = (
        None
        if overlap_seconds is None
        else per_table(watermarks, timedelta(seconds=overlap_seconds))
    )
    ingest_result = ingest_records(
        tables, out, RecordKind.of(modules), since, page_tables=page_tables
    )

    def upsert_module(module: Module, buckets: int | None) -> DataFrame:
        latest_df = get_latest_remote_rows(
            ingest_result.taken, module, pages.ARRIVAL_ORDER
        )
        return upsert(
            current_mirror[module.table],
            latest_df,
            as_of,
            accept=overwrite_condition,
            buckets=buckets,
        )

    (mirror, merge_counts), _ = run_concurrently(
        out.spark,
        partial(_write_mirror, tables, out, modules, upsert_module),
        partial(ingest_result.write_notes, tables, out),
    )
    counts, next_watermarks = {}, {}
    for name, stats in ingest_result.counts.items():
        counts[name] = {
            "taken": stats.taken,
            **merge_counts[name],
            "failed": stats.failed,
            "pages_parsed": stats.pages_parsed,
        }
        next_watermarks[name] = max(
            filter(None, (watermarks[name], stats.newest)), default=None
        )
    ledger_df = select_columns(
        with_columns(
            create_run_summary_df(out.spark, counts),
            since=since or per_table({}),
            next_mark=per_table(next_watermarks),
        ),
        *"table_name since taken inserted updated failed status next_mark pages_parsed".split(),
        run_at=literal(as_of),
    )
    # Save the watermarks after the data: if the run fails in between, the next pull starts from the old ones without data loss.
    run_concurrently(
        out.spark,
        partial(out.write, "pull_ledger", ledger_df),
        partial(
            _save_watermarks,
            tables,
            out,
            create_watermarks_df(out.spark, next_watermarks),
        ),
        partial(
            log_run,
            tables,
            out,
            "incremental_sync",
            with_columns(ledger_df, succeeded="taken"),
            as_of,
        ),
    )
    return mirror, ledger_df


def pull_exports(
    tables: Tables,
    out: Output,
    modules: Sequence[Module],
    as_of: datetime,
    keep_local_edits: bool,
) -> tuple[MirrorTables, DataFrame]:
    """Run a bulk pull and return the updated mirror tables and the ledger."""
    current_mirror = load_mirror_tables(tables, modules)
    exports_df = files.filter_by_target_tables(
        files.filter_by_kind(tables["landed_files"], "export"), current_mirror
    )
    validated_df = out.stage(
        "exported_rows",
        read_exports(files.stage_files(exports_df, out), modules),
        ["table_name"],
    )
    loadable_df = pages.loadable(validated_df)
    overwrite_condition = _overwrite_condition(keep_local_edits)

    def upsert_module(module: Module, buckets: int | None) -> DataFrame:
        source_df = filter_by_table(loadable_df, module.table)
        columns = [field.column for field in module.fields]
        merged_df = upsert_partial(
            current_mirror[module.table],
            source_df,
            columns,
            files.LANDING_ORDER,
            as_of,
            overwrite_condition,
            buckets,
        )
        has_required_fields = all_of(
            f"{quoted(field.column)} IS NOT NULL"
            for field in module.own
            if field.required
        )
        return merged_df.filter(f"sync_outcome <> 'inserted' OR {has_required_fields}")

    mirror, merge_counts = _write_mirror(tables, out, modules, upsert_module)
    update_only_df = validated_df.filter("reason IS NULL AND can_only_update")
    unmatched_df = lookup(
        update_only_df,
        union_tables(mirror, "source_id"),
        ["table_name", "source_id"],
        "left_anti",
    )
    rejected_df = files.get_rejected_rows(
        validated_df.unionByName(
            with_columns(unmatched_df, reason="'missing_required'")
        )
    )
    metrics = Meter(
        **{name: f"count_if(table_name = {literal(name)})" for name in mirror}
    )
    failure_counts = metrics.read(
        out.write("export_quarantine", rejected_df, meter=metrics)
    )
    ledger_df = create_run_summary_df(
        out.spark,
        {
            name: merge_counts[name] | {"failed": failure_counts[name]}
            for name in mirror
        },
    )
    return mirror, out.write(
        "bulk_pull_ledger", with_columns(ledger_df, run_at=literal(as_of))
    )


@job
def incremental_pull(
    spark: SparkSession,
    data: DataPaths,
    *,
    output: PathLike | None = None,
    modules: ModuleSelection = MIRROR_TABLES,
    overlap_seconds: int = OVERLAP_SECONDS,
    keep_local_edits: bool = False,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Upsert the records that changed since each table's watermark into the mirror.

    The last version to arrive overwrites the existing row, including local edits unless ``keep_local_edits``
    is set. Writes the updated mirror tables and ``record_quarantine``, then, once those writes succeed,
    ``pull_ledger`` and ``sync_marks``. Appends to ``page_summaries``, which later pulls use to skip pages
    with no relevant records. Returns every mirror row with its outcome.
    """
    tables = Tables(spark, data)
    out = Output(spark, output, as_of)
    mirror, _ = pull_pages(
        tables, out, resolve_modules(modules), as_of, overlap_seconds, keep_local_edits
    )
    return build_mirror_view(mirror)


@job
def sync_ledger(
    spark: SparkSession,
    data: DataPaths,
    *,
    output: PathLike | None = None,
    modules: ModuleSelection = MIRROR_TABLES,
    overlap_seconds: int = OVERLAP_SECONDS,
    keep_local_edits: bool = False,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Run an incremental pull and return its ledger: watermarks, counts and status per table, plus a total row.

    A watermark advances to the latest loaded change rather than to the run time, so
    late-arriving pages are not skipped.
    """
    tables = Tables(spark, data)
    out = Output(spark, output, as_of)
    _, ledger_df = pull_pages(
        tables, out, resolve_modules(modules), as_of, overlap_seconds, keep_local_edits
    )
    return ledger_df.drop("pages_parsed", "run_at")


@job
def high_water_marks(
    spark: SparkSession,
    data: DataPaths,
    *,
    modules: ModuleSelection = MIRROR_TABLES,
    overlap_seconds: int = OVERLAP_SECONDS,
) -> DataFrame:
    """Return the starting point of the next incremental pull for each table. A null watermark means a full load."""
    tables = Tables(spark, data)
    watermarks = _load_watermarks(
        tables, load_mirror_tables(tables, resolve_modules(modules))
    )
    return with_columns(
        create_watermarks_df(spark, watermarks),
        since=per_table(watermarks, timedelta(seconds=overlap_seconds)),
    )


@job
def pull_module(
    spark: SparkSession,
    data: DataPaths,
    *,
    output: PathLike | None = None,
    module: str | Module = "quotes",
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Run a full load of one module excluded from the regular sync, creating its mirror table if needed.

    Loads the module's pages from ``record_pages`` and ``module_pages``, regardless of the watermark.
    Writes the same outputs as ``incremental_pull`` and returns the module's full updated table.
    """
    tables = Tables(spark, data)
    selected_modules = resolve_modules([module])
    page_tables = [
        name for name in ("record_pages", "module_pages") if name in tables.names()
    ] or ["module_pages"]
    mirror, _ = pull_pages(
        tables,
        Output(spark, output, as_of),
        selected_modules,
        as_of,
        None,
        False,
        page_tables,
    )
    return mirror[selected_modules[0].table]


@job
def pull_sales_modules(
    spark: SparkSession,
    data: DataPaths,
    *,
    output: PathLike | None = None,
    modules: Sequence[str] = SALES_TABLES,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Run a full load of quotes, sales orders and invoices from ``module_pages``, regardless of watermarks.

    The last version to arrive overwrites the existing row's remote columns; local columns are preserved. A new
    invoice's name defaults to its subject, falling back to its remote id. Writes the same outputs as
    ``incremental_pull`` and returns every row of the tables with its outcome.
    """
    selected_modules = resolve_modules(modules)
    if unsupported_tables := [
        module.table for module in selected_modules if module.table not in SALES_TABLES
    ]:
        raise ValueError(
            f"unknown sales modules {unsupported_tables}; choose from {', '.join(SALES_TABLES)}"
        )
    tables = Tables(spark, data)
    out = Output(spark, output, as_of)
    mirror, _ = pull_pages(
        tables, out, selected_modules, as_of, None, False, ["module_pages"]
    )
    return build_mirror_view(mirror, _SALES_VIEW_COLUMNS)


@job
def summarize_pages(
    spark: SparkSession,
    data: DataPaths,
    *,
    output: PathLike | None = None,
    modules: ModuleSelection = MIRROR_TABLES,
) -> DataFrame:
    """Index unprocessed record and email pages so that later jobs can skip most of them.

    Pulls do this automatically; run this job when only pushes and conflict checks read the pages. Appends to
    ``page_summaries`` and the two quarantine tables, and modifies no other table. Returns each new page's
    counts of loadable records, failed records and distinct ids, and its latest modified time (``newest``).
    """
    tables = Tables(spark, data)
    out = Output(spark, output)

    def summarize(kind: RecordKind) -> DataFrame:
        max_timestamp = literal(datetime.max.replace(tzinfo=UTC))
        ingest_result = ingest_records(
            tables, out.within(kind.quarantine), kind, max_timestamp, where="false"
        )
        ingest_result.write_quarantine(tables, out)
        return ingest_result.summaries

    kinds = (RecordKind.of(resolve_modules(modules)), EMAIL_RECORD_KIND)
    summaries_df = out.append(
        SUMMARIES_TABLE,
        union_all(
            run_concurrently(spark, *(partial(summarize, kind) for kind in kinds))
        ),
    )
    return select_columns(
        summaries_df,
        "page_id",
        "table_name",
        "loadable",
        "failed",
        "newest",
        distinct_ids="size(id_hashes)",
    )


@job
def bucket_mirror(
    spark: SparkSession,
    data: DataPaths,
    *,
    output: PathLike | None = None,
    table_names: Sequence[str] = MIRROR_TABLES,
    buckets: int | None = None,
) -> DataFrame:
    """Bucket the mirror tables by remote key so that later pulls do not shuffle them.

    Choose ``buckets`` so that each holds a few hundred megabytes; the default is the session's number of
    shuffle partitions. Pulls preserve the bucketing, as do other jobs if ``spark.crmweave.mirrorBuckets`` is set.
    Writes the tables and returns per-table counts of rows with and without a remote key.
    """
    num_buckets = (
        int(spark.conf.get("spark.sql.shuffle.partitions"))
        if buckets is None
        else buckets
    )
    if num_buckets < 1:
        raise ValueError(f"the number of buckets must be positive, not {num_buckets}")
    out = Output(spark, output)

    def write_bucketed(name: str, df: DataFrame) -> tuple[str, int, int]:
        metrics = Meter(rows="count(*)", linked=f"count_if({HAS_SOURCE_ID})")
        counts = metrics.read(
            out.write(
                name,
                repartition_for_buckets(df, num_buckets),
                meter=metrics,
                buckets=num_buckets,
            )
        )
        return name, counts["linked"], counts["rows"] - counts["linked"]

    row_counts = run_concurrently(
        spark,
        *(
            partial(write_bucketed, *item)
            for item in Tables(spark, data).many(table_names).items()
        ),
    )
    return create_literal_df(
        spark, row_counts, "table_name string, linked_rows bigint, unlinked_rows bigint"
    )


@job
def bulk_pull(
    spark: SparkSession,
    data: DataPaths,
    *,
    output: PathLike | None = None,
    modules: ModuleSelection = MIRROR_TABLES,
    keep_local_edits: bool = False,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Upsert bulk export files, plain or zipped, into the mirror.

    An export sets only the columns it contains and never deletes rows. An export missing a required
    column can update records but not insert them. Writes the updated mirror tables, ``unreadable_files``,
    ``export_quarantine`` and ``bulk_pull_ledger`` without advancing any watermark. Returns every
    mirror row with its outcome.
    """
    tables = Tables(spark, data)
    out = Output(spark, output, as_of)
    selected_modules = resolve_modules(modules)
    (mirror, ledger_df), _ = run_concurrently(
        spark,
        lambda: pull_exports(tables, out, selected_modules, as_of, keep_local_edits),
        lambda: hold_marks(tables, out, selected_modules),
    )
    log_run(
        tables,
        out,
        "bulk_pull",
        with_columns(ledger_df, succeeded="inserted + updated").filter("succeeded > 0"),
        as_of,
    )
    return build_mirror_view(mirror)
