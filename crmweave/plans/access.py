"""Data access jobs: browsing, search, ad-hoc SQL and exports."""

import json
import logging
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from crmweave.functions.sql import literal
from crmweave.jobs import job
from crmweave.operators import browse, console
from crmweave.operators.frames import (
    select_columns,
    require_columns,
    filter_by_table,
    union_all,
)
from crmweave.sources import sinks
from crmweave.sources.selections import Selection, resolve_selection
from crmweave.sources.storage import PathLike
from crmweave.sources.tables import DataPaths, Output, Tables

logger = logging.getLogger(__name__)

DEAL_VALUE_BY_INDUSTRY_AND_STAGE = """
WITH industries AS (
    SELECT source_id AS account_id, min_by(industry, id) AS industry
    FROM accounts WHERE deleted_at IS NULL GROUP BY source_id
), per_account AS (
    SELECT account_id, stage, count(*) AS deals, sum(amount) AS amount
    FROM deals WHERE deleted_at IS NULL GROUP BY account_id, stage
)
SELECT industry, stage, sum(deals) AS deal_count, count(account_id) AS account_count,
    CAST(sum(amount) AS decimal(25, 2)) AS total_amount
FROM per_account LEFT JOIN industries USING (account_id)
GROUP BY industry, stage
ORDER BY deal_count DESC, industry NULLS LAST, stage NULLS LAST
"""


def _select_display_columns(
    df: DataFrame, table: str, columns: Sequence[str] | None, **defaults_by_table: str
) -> DataFrame:
    """Select ``columns``, falling back to the table's default columns, or to all columns if it has no defaults."""
    columns = columns or defaults_by_table.get(table, "").split() or df.columns
    require_columns(df, columns)
    return select_columns(df, *columns)


@job
def browse_page(
    spark: SparkSession,
    data: DataPaths,
    *,
    table: str = "contacts",
    sort_by: str = "last_name",
    descending: bool = True,
    page: int = 2,
    page_size: int = 50,
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """Return one page of a table's live rows, sorted by any column, with total row and page counts."""
    page_df = browse.page(
        Tables(spark, data).live(table), sort_by, descending, page, page_size
    )
    return _select_display_columns(
        page_df,
        table,
        columns,
        contacts="row_no id last_name first_name email total_rows total_pages",
    )


@job
def search_rows(
    spark: SparkSession,
    data: DataPaths,
    *,
    table: str = "contacts",
    pattern: str = "OFF_CE%M",
    sync_status: str | None = "synced",
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """Search every text column of a table's live rows for a pattern, optionally filtering by sync status.

    Matching is case-insensitive; ``%`` matches any sequence of characters and ``_`` matches exactly one.
    """
    df = Tables(spark, data).live(table)
    if sync_status:
        df = df.filter(f"sync_status = {literal(sync_status)}")
    return _select_display_columns(
        browse.search(df, pattern),
        table,
        columns,
        contacts="id first_name last_name title email description",
    )


@job
def lookup_rows(
    spark: SparkSession,
    data: DataPaths,
    *,
    table: str = "contacts",
    selection: Selection | None = None,
    review_status: str = "pending",
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """Fetch the selected records of a table, with no row limit.

    ``selection`` is one id, a list of ids or a table of ids; its records are returned in full, even if soft-deleted.
    Without a selection, returns the live records that have staged changes with the given ``review_status``.
    """
    tables = Tables(spark, data)
    if selection is not None:
        ids = filter_by_table(
            resolve_selection(tables, selection, table), table
        ).distinct()
        return _select_display_columns(
            tables[table].join(ids, "id", "left_semi"), table, columns
        )
    staged = filter_by_table(tables["staged_changes"], table).filter(
        f"review_status = {literal(review_status)}"
    )
    matched = tables.live(table).join(
        select_columns(staged, id="record_id").distinct(), "id", "left_semi"
    )
    default_columns = "id source_id account_id first_name last_name email phone custom_fields sync_status updated_at"
    return _select_display_columns(matched, table, columns, contacts=default_columns)


@job
def sql_console(
    spark: SparkSession,
    data: DataPaths,
    *,
    output: PathLike | None = None,
    statement: str = DEAL_VALUE_BY_INDUSTRY_AND_STAGE,
    max_rows: int = 500,
) -> DataFrame:
    """Run or explain a read-only Spark SQL statement. The default reports deal value by industry and stage.

    Write statements are rejected. ``answer.json`` records whether the result was truncated to ``max_rows``.
    """
    result = console.run_query(Tables(spark, data), statement, max_rows)
    if result.truncated:
        logger.warning("the result was cut to its first %d rows", max_rows)
    summary = {"row_count": result.row_count, "truncated": result.truncated}
    Output(spark, output).folder.write_text("answer.json", json.dumps(summary))
    return result.rows


@job
def export_csv(
    spark: SparkSession,
    data: DataPaths,
    *,
    output: PathLike | None = None,
    table: str = "leads",
    delimiter: str = ",",
) -> DataFrame:
    """Export a full table to the folder ``<table>.csv`` and return the data read back from the export."""
    df = Tables(spark, data)[table]
    path = Output(spark, output).folder.publish(
        f"{table}.csv", partial(sinks.write_csv, df, delimiter=delimiter)
    )
    default_columns = (
        "id company first_name email annual_revenue number_of_employees email_opt_out description custom_fields "
        "created_at deleted_at"
    )
    return _select_display_columns(
        sinks.read_csv(spark, path, df.schema, delimiter),
        table,
        None,
        leads=default_columns,
    )


@job
def export_json(
    spark: SparkSession,
    data: DataPaths,
    *,
    output: PathLike | None = None,
    table: str = "deals",
) -> DataFrame:
    """Export a full table to the folder ``<table>.json`` and return the data read back from the export."""
    df = Tables(spark, data)[table]
    path = Output(spark, output).folder.publish(
        f"{table}.json", partial(sinks.write_json, df)
    )
    default_columns = "id deal_name account_id stage amount close_date description created_at deleted_at key_count"
    return _select_display_columns(
        sinks.read_json(spark, path, df.schema), table, None, deals=default_columns
    )


@job
def snapshot_tables(
    spark: SparkSession, data: DataPaths, *, output: PathLike
) -> DataFrame:
    """Write a snapshot of every table to a single folder that can replace a long list of data folders.

    Returns the row count of each table.
    """
    tables = Tables(spark, data)
    written = Output(spark, output).write_all(tables.many(tables.names()))
    return union_all(
        select_columns(df, table_name=literal(name), row_count="count(*)")
        for name, df in written.items()
    )
