"""History jobs: latest changes, conflicts and job runs, and field values over time."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from crmweave.functions.sql import literal
from crmweave.jobs import DEFAULT_AS_OF, job
from crmweave.operators.frames import with_columns, select_columns
from crmweave.operators.keyed import lookup, salted_lookup, top_n_per_key
from crmweave.operators.timeline import build_validity_periods
from crmweave.sources.selections import Selection, resolve_selection
from crmweave.sources.storage import PathLike
from crmweave.sources.tables import DataPaths, Output, Tables

FIELD_HISTORY_TABLE = "field_history"

_RECORD_KEYS = ["table_name", "record_id"]
_NEWEST_CHANGE_FIRST = "detected_at DESC NULLS LAST, change_id DESC"


def _read_change_log(tables: Tables) -> DataFrame:
    return tables["change_log"].withColumnRenamed("id", "change_id")


def get_latest_changes(
    tables: Tables, records: DataFrame | None, count: int
) -> DataFrame:
    """Return the latest changes per record, ranked by ``recency``, optionally filtered to ``records`` (``table_name``, ``id``)."""
    change_log = _read_change_log(tables)
    if records is not None:
        change_log = lookup(
            change_log,
            select_columns(records, "table_name", record_id="id").distinct(),
            _RECORD_KEYS,
            "left_semi",
        )
    return top_n_per_key(
        change_log, _RECORD_KEYS, _NEWEST_CHANGE_FIRST, count, "recency"
    )


@job
def record_history(
    spark: SparkSession,
    data: DataPaths,
    *,
    selection: Selection | None = None,
    count: int = 50,
) -> DataFrame:
    """Return the latest logged changes per record, optionally filtered by a ``selection`` such as ``{"leads": 7}``."""
    tables = Tables(spark, data)
    latest = get_latest_changes(
        tables,
        None if selection is None else resolve_selection(tables, selection),
        count,
    )
    output_columns = "recency change_id change_type change_source old_values new_values detected_at processing_status"
    return select_columns(latest, *_RECORD_KEYS, *output_columns.split())


@job
def recent_changes(
    spark: SparkSession,
    data: DataPaths,
    *,
    hours: int = 24,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """List changes from the last ``hours`` hours, each with the status of the sync job that processed it."""
    tables = Tables(spark, data)
    recent = _read_change_log(tables).filter(
        f"detected_at > {literal(as_of - timedelta(hours=hours))}"
    )
    statuses = select_columns(
        tables["sync_jobs"], sync_job_id="id", sync_job_status="status"
    )
    output_columns = "change_id table_name record_id source_id change_type change_source detected_at processing_status"
    return select_columns(
        salted_lookup(recent, statuses, ["sync_job_id"], "change_id"),
        *output_columns.split(),
        "sync_job_status",
    )


@job
def latest_changes(
    spark: SparkSession, data: DataPaths, *, count: int = 50
) -> DataFrame:
    """List the latest changes overall and per table."""
    per_table = top_n_per_key(
        _read_change_log(Tables(spark, data)),
        ["table_name"],
        _NEWEST_CHANGE_FIRST,
        count,
        "recency",
    )
    # The overall top N is a subset of the per-table top N, so the change log is scanned only once.
    scoped = with_columns(
        per_table.drop("recency"), list_scope="explode(array('overall', 'per_table'))"
    )
    keyed = with_columns(
        scoped, list_table="IF(list_scope = 'per_table', table_name, NULL)"
    )
    ranked = top_n_per_key(
        keyed, ["list_scope", "list_table"], _NEWEST_CHANGE_FIRST, count, "recency"
    )
    return select_columns(
        ranked,
        *"list_scope change_id recency table_name record_id change_type new_values detected_at".split(),
    )


@job
def list_conflicts(
    spark: SparkSession, data: DataPaths, *, count: int = 100
) -> DataFrame:
    """List the latest unresolved and the latest resolved sync conflicts."""
    conflicts = with_columns(
        _read_change_log(Tables(spark, data)).filter("processing_status = 'conflict'"),
        conflict_state="IF(processed_at IS NULL, 'unresolved', 'resolved')",
    )
    latest = top_n_per_key(
        conflicts, ["conflict_state"], _NEWEST_CHANGE_FIRST, count, "recency"
    )
    output_columns = "conflict_state recency change_id table_name record_id conflict_resolution detected_at processed_at"
    return select_columns(latest, *output_columns.split())


@job
def job_history(spark: SparkSession, data: DataPaths, *, count: int = 20) -> DataFrame:
    """List the most recently started syncs and the most recently created uploads."""
    runs = with_columns(
        Tables(spark, data)["sync_jobs"],
        job_id="id",
        job_group="IF(job_type = 'upload', 'upload', 'sync')",
        listed_at="IF(job_type = 'upload', created_at, started_at)",
    )
    latest = top_n_per_key(
        runs, ["job_group"], "listed_at DESC NULLS LAST, job_id DESC", count, "recency"
    )
    output_columns = "job_group recency job_id job_type table_name status total_records failed_records started_at completed_at"
    return select_columns(latest, *output_columns.split())


@job
def field_timeline(
    spark: SparkSession, data: DataPaths, *, output: PathLike | None = None
) -> DataFrame:
    """Build a field-level SCD Type 2 history of each record from the change log.

    Each log entry sets the scalar fields in its ``new_values`` verbatim, and a deletion closes all of
    a record's validity periods. An unchanged value does not start a new period, and ``valid_to`` is null
    for open periods. Writes and returns ``field_history``.
    """
    return Output(spark, output).write(
        FIELD_HISTORY_TABLE, build_validity_periods(Tables(spark, data)["change_log"])
    )


@job
def field_values_at(
    spark: SparkSession, data: DataPaths, *, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Return a point-in-time snapshot of each record's field values, with the time each became valid.

    Reads the latest ``field_history`` from ``field_timeline``, or derives it from the change log if it is missing.
    """
    tables = Tables(spark, data)
    as_of_sql = literal(as_of)
    periods = tables.get(FIELD_HISTORY_TABLE) or build_validity_periods(
        tables["change_log"].filter(f"detected_at <= {as_of_sql}")
    )
    snapshot = periods.filter(
        f"valid_from <= {as_of_sql} AND (valid_to IS NULL OR valid_to > {as_of_sql})"
    )
    return select_columns(
        snapshot, "table_name", "record_id", "field", "field_value", "valid_from"
    )
