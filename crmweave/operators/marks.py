"""High watermarks for incremental pulls, and per-table run summaries."""

from collections.abc import Mapping, Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from crmweave.functions.sql import case_when, literal, is_in
from crmweave.operators.frames import (
    aggregate,
    with_columns,
    create_literal_df,
    select_columns,
    union_all,
)

Watermarks = dict[str, datetime | None]

FINISHED_PULL_STATUSES = ("completed", "completed_with_errors")

RUN_STATUS_EXPR = "IF(failed = 0, 'completed', 'completed_with_errors')"


def _collect_watermarks(df: DataFrame) -> Watermarks:
    """Collect watermarks to the driver. There is only one per selected module, regardless of data size."""
    return {row["table_name"]: row["mark"] for row in df.toArrow().to_pylist()}


def get_current_watermarks(
    mirror_tables: Mapping[str, DataFrame],
    jobs_df: DataFrame | None,
    saved_watermarks_df: DataFrame | None,
) -> Watermarks:
    """Return each table's watermark, or None if the table needs a full load.

    Uses the watermark saved by the last sync, falling back to the end of the table's last finished
    pull in ``jobs_df``. The table is scanned for its latest ``last_sync_at`` only if neither exists.
    """
    candidate_dfs, watermarks = [], {}
    if jobs_df is not None:
        finished_pulls_df = jobs_df.filter(
            f"direction = 'pull' AND {is_in('status', FINISHED_PULL_STATUSES)} AND completed_at IS NOT NULL"
        )
        candidate_dfs.append(
            select_columns(
                finished_pulls_df, "table_name", mark="completed_at", is_saved="false"
            )
        )
    if saved_watermarks_df is not None:
        candidate_dfs.append(
            select_columns(saved_watermarks_df, "table_name", "mark", is_saved="true")
        )
    if candidate_dfs:
        mirror_watermarks_df = union_all(candidate_dfs).filter(
            is_in("table_name", mirror_tables)
        )
        watermarks = _collect_watermarks(
            aggregate(
                mirror_watermarks_df,
                ["table_name"],
                mark="max(struct(is_saved, mark)).mark",
            )
        )
    last_sync_expr = "max(last_sync_at)"
    fallback_dfs = [
        select_columns(
            mirror_tables[name], table_name=literal(name), mark=last_sync_expr
        )
        for name in mirror_tables.keys() - watermarks
    ]
    return watermarks | (
        _collect_watermarks(union_all(fallback_dfs)) if fallback_dfs else {}
    )


def create_watermarks_df(spark: SparkSession, watermarks: Watermarks) -> DataFrame:
    """Create a DataFrame with one row per table and its watermark in ``mark``."""
    return create_literal_df(
        spark, sorted(watermarks.items()), "table_name string, mark timestamp"
    )


def per_table(watermarks: Watermarks, lookback: timedelta = timedelta(0)) -> str:
    """Return SQL mapping ``table_name`` to its watermark minus ``lookback``. Literals allow predicate pushdown."""
    branches = (
        (f"table_name = {literal(name)}", literal(watermark - lookback))
        for name, watermark in watermarks.items()
        if watermark
    )
    return case_when(branches, "CAST(NULL AS timestamp)")


def count_outcomes(
    events_df: DataFrame,
    table_names: Sequence[str],
    outcomes: Sequence[str],
    **extra_agg_exprs: str,
) -> DataFrame:
    """Count events by ``outcome`` per ``table_name``, including tables with no events, and add a total row."""
    table_names_df = create_literal_df(
        events_df.sparkSession, [[name] for name in table_names], "table_name string"
    )
    agg_exprs = {
        outcome: f"count_if(outcome = '{outcome}')" for outcome in outcomes
    } | extra_agg_exprs
    totals_df = (
        union_all([events_df, table_names_df])
        .rollup("table_name")
        .agg(*(expr(f"{sql} AS {name}") for name, sql in agg_exprs.items()))
    )
    return with_columns(totals_df, table_name="coalesce(table_name, 'total')")


def create_run_summary_df(
    spark: SparkSession, counts: Mapping[str, Mapping[str, int]]
) -> DataFrame:
    """Create per-table and total rows with a ``status`` from precomputed counts, which must include ``failed``."""
    metrics = list(next(iter(counts.values())))
    totals = {
        metric: sum(table_counts[metric] for table_counts in counts.values())
        for metric in metrics
    }
    rows = (
        [name, *map(table_counts.get, metrics)]
        for name, table_counts in (*counts.items(), ("total", totals))
    )
    schema = ", ".join(
        ["table_name string", *(f"{metric} bigint" for metric in metrics)]
    )
    return with_columns(create_literal_df(spark, rows, schema), status=RUN_STATUS_EXPR)
