"""Hourly job that syncs the mirror, email and visit tables."""

import logging
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from crmweave.jobs import DEFAULT_AS_OF, Job, job, writing_to
from crmweave.modules import MIRROR_TABLES, ModuleSelection
from crmweave.operators.frames import (
    with_columns,
    create_literal_df,
    select_columns,
    select_existing_columns,
    union_tables,
    union_all,
)
from crmweave.operators.keyed import flag_matches, split_by_bloom_filter
from crmweave.operators.upsert import REMOTE_KEY, replace_rows
from crmweave.operators.visits import FEED_SCHEMA, VISITS_TABLE
from crmweave.plans import activity
from crmweave.plans.pull import OVERLAP_SECONDS, incremental_pull
from crmweave.plans.runlog import log_failure
from crmweave.sources.emails import EMAIL_SCHEMA, EMAIL_TABLE
from crmweave.sources.storage import PathLike
from crmweave.sources.tables import DataPaths, Output, Tables, normalize_data_paths

logger = logging.getLogger(__name__)

_MIRROR_VIEW_COLUMNS = (
    "table_name id source_id outcome sync_status modified_time phone amount"
)
_ACTIVITY_VIEW_COLUMNS = "parent_module parent_source_id status open_count visited_page no_of_pages time_spent"


@dataclass(frozen=True)
class _RefreshPhase:
    """A single-table refresh whose failures are isolated from the other phases."""

    phase: str
    refresh: Job
    job_type: str
    table: str
    schema: str

    def run(
        self, out: Output, data: list[str], look_back_minutes: int, as_of: datetime
    ) -> DataFrame:
        """Refresh the table and return all of its rows with an ``outcome`` column."""
        spark = out.spark
        tables = Tables(out.spark, data)
        empty_df = create_literal_df(out.spark, [], self.schema)
        existing_df = empty_df
        refreshed_df = empty_df
        failure_out = Output(spark, out.phase(f"{self.phase}-failure"))
        try:
            existing_df = tables.get(self.table) or empty_df
            refreshed_df = self.refresh(
                spark,
                data,
                output=out.phase(self.phase),
                look_back_minutes=look_back_minutes,
                as_of=as_of,
            )
        except Exception as error:
            logger.exception("%s was not refreshed", self.table)
            with writing_to(
                spark, failure_out.folder.path, self.job_type, {"data": data}
            ):
                log_failure(
                    tables, failure_out, self.job_type, self.table, error, as_of
                )
        candidates_df, unchanged_df = split_by_bloom_filter(
            with_columns(existing_df, outcome="'kept'"), refreshed_df, "source_id"
        )
        flagged_df = flag_matches(
            refreshed_df,
            select_columns(candidates_df, *REMOTE_KEY),
            REMOTE_KEY,
            "was_stored",
        )
        incoming_df = with_columns(
            flagged_df, outcome="IF(was_stored, 'updated', 'inserted')"
        )
        return union_all(
            [replace_rows(candidates_df, incoming_df, REMOTE_KEY), unchanged_df]
        )


_REFRESH_PHASES = (
    _RefreshPhase(
        "2-emails",
        activity.refresh_recent_emails,
        activity.EMAIL_JOB,
        EMAIL_TABLE,
        EMAIL_SCHEMA,
    ),
    _RefreshPhase(
        "3-visits",
        activity.refresh_recent_visits,
        activity.VISITS_JOB,
        VISITS_TABLE,
        FEED_SCHEMA,
    ),
)


@job
def hourly_sync_cycle(
    spark: SparkSession,
    data: DataPaths,
    *,
    output: PathLike | None = None,
    modules: ModuleSelection = MIRROR_TABLES,
    overlap_seconds: int = OVERLAP_SECONDS,
    look_back_minutes: int = activity.LOOKBACK_MINUTES,
    keep_local_edits: bool = False,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Incrementally pull the mirror, refresh emails, then refresh visits using the post-pull contacts.

    Each phase writes the same outputs as its standalone job and logs its counts and duration to ``sync_jobs``.
    Pass the output folder to the next cycle so that it only parses pages that can still produce changes.

    If a refresh fails, its table is left unchanged, the failure is logged to ``sync_jobs``, and the cycle
    continues; rerunning with the same output retries only that phase. Returns every row of the
    mirror, ``email_tracking`` and ``visits``, labeled inserted, updated or kept.
    """
    out = Output(spark, output)
    pull_options = {
        "modules": modules,
        "overlap_seconds": overlap_seconds,
        "keep_local_edits": keep_local_edits,
    }
    mirror_df = incremental_pull(
        spark, data, output=out.phase("1-pull"), as_of=as_of, **pull_options
    )
    post_pull_paths = [*normalize_data_paths(data), out.phase("1-pull")]
    refreshed_tables = {
        phase.table: phase.run(out, post_pull_paths, look_back_minutes, as_of)
        for phase in _REFRESH_PHASES
    }
    events_df = union_tables(
        refreshed_tables,
        "source_id",
        "outcome",
        "modified_time",
        *_ACTIVITY_VIEW_COLUMNS.split(),
    )
    combined_df = union_all(
        [with_columns(mirror_df, modified_time="source_modified_time"), events_df]
    )
    return select_existing_columns(
        combined_df, f"{_MIRROR_VIEW_COLUMNS} {_ACTIVITY_VIEW_COLUMNS}"
    )
