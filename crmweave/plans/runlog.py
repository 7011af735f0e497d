"""Log this library's job runs to ``sync_jobs`` for use by the history and performance reports."""

from datetime import datetime

from pyspark.sql import DataFrame

from crmweave.functions.sql import literal
from crmweave.operators.frames import with_columns, create_literal_df, select_columns
from crmweave.operators.keyed import with_surrogate_ids
from crmweave.operators.marks import RUN_STATUS_EXPR
from crmweave.sources.tables import Output, Tables

_SYNC_DIRECTIONS = {"push": "push", "full_sync": "bidirectional", "upload": None}


def _append_log_entries(
    out: Output, job_type: str, entries_df: DataFrame, as_of: datetime
) -> None:
    """Append entries that start at ``as_of`` and span the actual elapsed time. A restart keeps entries already written."""
    log_df = with_columns(
        entries_df,
        job_type=literal(job_type),
        direction=f"CAST({literal(_SYNC_DIRECTIONS.get(job_type, 'pull'))} AS string)",
        created_at=literal(as_of),
        started_at=literal(as_of),
        completed_at=literal(as_of + out.elapsed()),
    )
    out.append("sync_jobs", log_df)


def log_run(
    tables: Tables, out: Output, job_type: str, counts: DataFrame, as_of: datetime
) -> None:
    """Log a finished run from its ``succeeded`` and ``failed`` record counts per ``table_name``."""
    total_expr = "succeeded + failed"
    entries_df = select_columns(
        with_surrogate_ids(
            counts.filter("table_name <> 'total'"),
            tables.get("sync_jobs"),
            ["table_name"],
        ),
        "id",
        "table_name",
        status=RUN_STATUS_EXPR,
        total_records=total_expr,
        processed_records=total_expr,
        failed_records="failed",
    )
    _append_log_entries(out, job_type, entries_df, as_of)


def log_failure(
    tables: Tables,
    out: Output,
    job_type: str,
    table_name: str,
    error: Exception,
    as_of: datetime,
) -> None:
    """Log a failed run with the first line of its error message."""
    message = f"{type(error).__name__}: {error}".splitlines()[0]
    schema = "table_name string, status string, error_message string"
    failure_df = create_literal_df(out.spark, [(table_name, "failed", message)], schema)
    _append_log_entries(
        out,
        job_type,
        with_surrogate_ids(
            failure_df, tables.get("sync_jobs"), ["table_name", "status"]
        ),
        as_of,
    )
