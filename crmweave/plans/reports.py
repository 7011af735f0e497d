"""Summary reports on the mirror's state and the jobs that run against it."""

from collections.abc import Sequence
from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from crmweave.functions.sql import literal, is_in
from crmweave.functions.times import seconds_between
from crmweave.jobs import DEFAULT_AS_OF, job
from crmweave.modules import MIRROR_TABLES, MODULES
from crmweave.operators.frames import aggregate, with_columns, select_columns, union_all
from crmweave.sources.tables import DataPaths, Tables

SYNC_STATUSES = ("synced", "pending", "modified", "conflict", "error")

# The mirror tables, plus their source and audit tables.
PLATFORM_TABLES = (
    *MIRROR_TABLES,
    *"prospects record_pages visit_feed landed_files staged_changes change_log sync_jobs service_replies".split(),
)

# The request log is separate from the mirror, so it has its own default ``as_of``.
REQUESTS_AS_OF = datetime(2024, 2, 7, tzinfo=UTC)

_IS_SYNC = "job_type <> 'upload'"
_IS_UPLOAD = "kind = 'upload'"


@job
def dashboard_counts(
    spark: SparkSession,
    data: DataPaths,
    *,
    table_names: Sequence[str] = MIRROR_TABLES,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Return each mirror table's row count, sync status counts, 24-hour activity and last sync time, plus grand totals."""
    count_exprs = {
        "records": "count(*)",
        **{
            f"{status}_records": f"count_if(sync_status = '{status}')"
            for status in SYNC_STATUSES
        },
        "recent_24h": f"count_if(updated_at > {literal(as_of - timedelta(hours=24))})",
    }
    table_stats_df = union_all(
        aggregate(
            df, [], name=literal(name), **count_exprs, last_sync="max(last_sync_at)"
        )
        for name, df in Tables(spark, data).many_live(table_names).items()
    )
    return aggregate(
        with_columns(table_stats_df, table_name="explode(array(name, 'total'))"),
        ["table_name"],
        **{name: f"sum({name})" for name in count_exprs},
        last_sync="max(last_sync)",
    )


@job
def table_inventory(
    spark: SparkSession,
    data: DataPaths,
    *,
    table_names: Sequence[str] = PLATFORM_TABLES,
) -> DataFrame:
    """Return each table's row and column counts, and the number of syncs, uploads and staged edits that targeted it."""
    tables = Tables(spark, data)
    sizes_df = union_all(
        select_columns(
            df,
            table_name=literal(name),
            row_count="count(*)",
            column_count=str(len(df.columns)),
        )
        for name, df in tables.many(table_names).items()
    )
    events_by_metric = {
        "sync_count": select_columns(
            tables["sync_jobs"].filter(_IS_SYNC), "table_name"
        ),
        "upload_count": select_columns(
            tables["landed_files"].filter(_IS_UPLOAD), table_name="target_table"
        ),
        "staged_count": select_columns(tables["staged_changes"], "table_name"),
    }
    events_df = union_all(
        with_columns(df, **{name: "1"}) for name, df in events_by_metric.items()
    )
    return aggregate(
        union_all([sizes_df, events_df.filter(is_in("table_name", table_names))]),
        ["table_name"],
        row_count="max(row_count)",
        column_count="max(column_count)",
        is_mirror=is_in("table_name", MODULES),
        **{name: f"count({name})" for name in events_by_metric},
    )


@job
def pending_enrichments(spark: SparkSession, data: DataPaths) -> DataFrame:
    """Count the enrichment results pending review and the distinct records they affect, per table."""
    pending_df = Tables(spark, data)["staged_changes"].filter(
        "change_type = 'enrich' AND review_status = 'pending'"
    )
    return aggregate(
        pending_df,
        ["table_name"],
        pending_count="count(*)",
        unique_records="count(DISTINCT record_id)",
    )


@job
def pending_changes_summary(spark: SparkSession, data: DataPaths) -> DataFrame:
    """Count staged edits by table and by validation, review and push status."""
    group_keys = ["table_name", "validation_status", "review_status", "push_status"]
    return aggregate(
        Tables(spark, data)["staged_changes"], group_keys, change_count="count(*)"
    )


@job
def sync_performance(spark: SparkSession, data: DataPaths) -> DataFrame:
    """Summarise the duration and success rate of completed syncs by table and direction."""
    completed_df = Tables(spark, data)["sync_jobs"].filter(
        f"{_IS_SYNC} AND status = 'completed'"
    )
    durations_df = with_columns(
        completed_df, seconds=seconds_between("started_at", "completed_at")
    ).filter("seconds IS NOT NULL")
    return aggregate(
        durations_df,
        ["table_name", "direction"],
        jobs="count(*)",
        avg_seconds="avg(seconds)",
        min_seconds="min(seconds)",
        max_seconds="max(seconds)",
        success_rate="avg(try_divide(CAST(processed_records AS bigint) - failed_records, total_records))",
        total_records="sum(total_records)",
    )


@job
def job_run_summary(spark: SparkSession, data: DataPaths) -> DataFrame:
    """Return change counts and detection-to-processing wait times for each sync or upload."""
    jobs_df, change_log_df = (
        Tables(spark, data).many(["sync_jobs", "change_log"]).values()
    )
    record_stats_df = aggregate(
        with_columns(
            change_log_df,
            job_id="sync_job_id",
            wait=seconds_between("detected_at", "processed_at"),
        ),
        ["job_id", "table_name", "record_id"],
        changes="count(*)",
        synced="bool_or(processing_status = 'synced')",
        longest_wait="max(wait)",
        total_wait="sum(wait)",
        waits="count(wait)",
    )
    count_exprs = {
        "change_count": "sum(changes)",
        "record_count": "count(*)",
        "synced_records": "count_if(synced)",
    }
    job_stats_df = aggregate(
        record_stats_df,
        ["job_id"],
        **count_exprs,
        max_wait_seconds="max(longest_wait)",
        avg_wait_seconds="try_divide(sum(total_wait), sum(waits))",
    )
    runs_df = jobs_df.selectExpr("id AS job_id", "job_type", "status")
    return runs_df.join(job_stats_df, "job_id", "left").fillna(0, list(count_exprs))


@job
def upload_progress(
    spark: SparkSession, data: DataPaths, *, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Return the progress and age of pending and running uploads."""
    percent_expr = (
        "try_divide(CAST(processed_records AS decimal(10, 0)) * 100, total_records)"
    )
    return select_columns(
        Tables(spark, data)["sync_jobs"].filter(
            "job_type = 'upload' AND status IN ('pending', 'running')"
        ),
        job_id="id",
        table_name="table_name",
        status="status",
        percent_done=f"CAST({percent_expr} AS decimal(15, 2))",
        age_minutes=f"{seconds_between('created_at', literal(as_of))} / 60",
    )


@job
def request_activity(
    spark: SparkSession,
    data: DataPaths,
    *,
    log_table: str = "events",
    days: int = 30,
    as_of: datetime = REQUESTS_AS_OF,
) -> DataFrame:
    """Summarise each user's recent requests: sessions (distinct active days), successes and latency.

    The log has one row per request, with ``user_id``, a UTC timestamp in ``ts``, the latency in ``value``,
    and an ``event_type`` of ``error`` for failed requests.
    """
    window_start = (as_of - timedelta(days=days)).astimezone(UTC).replace(tzinfo=None)
    return aggregate(
        Tables(spark, data)[log_table].filter(f"ts > TIMESTAMP_NTZ '{window_start}'"),
        ["user_id"],
        session_count="count(DISTINCT CAST(ts AS date))",
        first_activity="min(ts)",
        last_activity="max(ts)",
        total_requests="count(*)",
        successful_requests="count_if(event_type <> 'error')",
        avg_response_ms="avg(IF(abs(value) < CAST('Infinity' AS double), value, NULL))",
    )


@job
def user_activity(spark: SparkSession, data: DataPaths) -> DataFrame:
    """Return each user's review, sync and upload counts and latest activity time."""
    staged_df, jobs_df, files_df = (
        Tables(spark, data)
        .many(["staged_changes", "sync_jobs", "landed_files"])
        .values()
    )
    events_by_metric = {
        "reviews": select_columns(
            staged_df, user_id="reviewed_by", done_at="created_at"
        ),
        "syncs": select_columns(
            jobs_df.filter(_IS_SYNC), "user_id", done_at="created_at"
        ),
        "uploads": select_columns(
            files_df.filter(_IS_UPLOAD), "user_id", done_at="landed_at"
        ),
    }
    events_df = union_all(
        with_columns(df, **{name: "1"}) for name, df in events_by_metric.items()
    ).filter("user_id IS NOT NULL")
    return aggregate(
        events_df,
        ["user_id"],
        **{name: f"count({name})" for name in events_by_metric},
        last_activity="max(done_at)",
    )


@job
def platform_totals(spark: SparkSession, data: DataPaths) -> DataFrame:
    """Return a single row of open work item counts across the platform."""
    backlog_filters = {
        "pending_syncs": ("sync_jobs", f"{_IS_SYNC} AND status = 'pending'"),
        "running_uploads": ("sync_jobs", "job_type = 'upload' AND status = 'running'"),
        "pending_reviews": ("staged_changes", "review_status = 'pending'"),
        "open_conflicts": (
            "change_log",
            "processing_status = 'conflict' AND processed_at IS NULL",
        ),
        "new_prospects": ("prospects", "sync_status = 'new'"),
    }
    tables = Tables(spark, data).many({table for table, _ in backlog_filters.values()})
    backlog_df = union_all(
        select_columns(tables[table].filter(is_open), kind=literal(kind))
        for kind, (table, is_open) in backlog_filters.items()
    )
    return aggregate(
        backlog_df,
        [],
        **{kind: f"count_if(kind = '{kind}')" for kind in backlog_filters},
    )
