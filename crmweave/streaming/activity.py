"""Streaming upserts of emails, visits and hourly traffic that handle duplicate and late-arriving data.

Neither job uses a watermark. The target table holds the state, and an incoming row replaces a stored
row only if it is a newer version, so late data is handled correctly regardless of the delay.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from crmweave.jobs import upserting_stream
from crmweave.operators import visits
from crmweave.operators.frames import (
    with_columns,
    create_literal_df,
    select_columns,
    union_all,
)
from crmweave.operators.keyed import latest_per_key, lookup, filter_by_values
from crmweave.operators.upsert import filter_newer_rows, semi_join_null_safe
from crmweave.session import run_concurrently
from crmweave.sources import pages
from crmweave.sources.emails import EMAIL_SCHEMA, EMAIL_TABLE, read_emails
from crmweave.sources.storage import PathLike
from crmweave.sources.tables import DataPaths, Output, Tables
from crmweave.streaming.upserts import UpsertedTable, run_stream

_UPSERT_KEY = ["source_id"]

# Visits are partitioned by UTC day, expressed as days since the Unix epoch.
_VISIT_DAY_EXPR = "floor(unix_seconds(visited_time) / 86400)"


def _upsert_latest(
    table: UpsertedTable,
    batch_out: Output,
    batch_id: int,
    incoming_df: DataFrame,
    arrival_order: Sequence[str],
) -> tuple[DataFrame, DataFrame]:
    """Upsert the latest version per key. Return the existing rows matching the batch's keys, and the changed rows."""
    version_order = ["modified_time", *arrival_order]
    latest_df = batch_out.stage(
        "latest_rows", latest_per_key(incoming_df, _UPSERT_KEY, version_order)
    )
    existing_df = batch_out.stage(
        "known_rows", filter_by_values(table.read(batch_id), latest_df, "source_id")
    )
    return existing_df, table.upsert(
        batch_id, filter_newer_rows(latest_df, existing_df, _UPSERT_KEY, version_order)
    )


@upserting_stream
def stream_email_tracking(
    spark: SparkSession,
    data: DataPaths,
    *,
    output: PathLike | None = None,
    every: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Upsert incoming pages into the email tracking table; late pages never overwrite newer counts.

    Writes the ``email_tracking`` folder, and one ``email_quarantine`` per micro-batch.
    """
    tables = Tables(spark, data)
    out = Output(spark, output)
    email_table = UpsertedTable(
        out, EMAIL_TABLE, _UPSERT_KEY, create_literal_df(spark, [], EMAIL_SCHEMA)
    )
    if (stored_df := tables.get(EMAIL_TABLE)) is not None:
        email_table.start_from(stored_df)

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_out = out.within(f"batches/{batch_id}")
        validated_df = batch_out.stage("checked_emails", read_emails(batch_df))
        run_concurrently(
            spark,
            lambda: _upsert_latest(
                email_table,
                batch_out,
                batch_id,
                pages.loadable(validated_df),
                pages.ARRIVAL_ORDER,
            ),
            lambda: batch_out.write(
                "email_quarantine", pages.get_quarantined_records(validated_df)
            ),
        )

    stream_df = tables.stream("record_pages", pages.PAGE_SCHEMA, files_per_batch)
    run_stream(stream_df.writeStream.foreachBatch(merge_batch), out, every)
    columns = "source_id parent_module parent_source_id status open_count click_count last_open sent_time modified_time"
    return select_columns(email_table.read(), *columns.split())


def _recompute_hourly_traffic(
    previous_df: DataFrame, changed_df: DataFrame, current_df: DataFrame
) -> DataFrame:
    """Recompute traffic for the old and new hours of changed visits, with zeros where no visits remain.

    Distinct visitor counts cannot be decremented, so the affected hours are re-aggregated from
    their visits. Only the day partitions containing those hours are read.
    """
    affected_df = visits.with_visit_hour(
        union_all(
            [semi_join_null_safe(previous_df, changed_df, _UPSERT_KEY), changed_df]
        )
    )
    affected_keys_df = select_columns(affected_df, *visits.TRAFFIC_KEY).distinct()
    day_visits_df = visits.with_visit_hour(
        filter_by_values(current_df, affected_df, "visit_day")
    )
    hour_visits_df = lookup(
        day_visits_df,
        select_columns(affected_keys_df, "visit_hour").distinct(),
        ["visit_hour"],
        "left_semi",
    )
    return visits.hourly_traffic(union_all([hour_visits_df, affected_keys_df]))


@upserting_stream
def stream_visit_traffic(
    spark: SparkSession,
    data: DataPaths,
    *,
    output: PathLike | None = None,
    every: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Incrementally update the visits table and the traffic per hour and source from the visit feed.

    An updated visit replaces its previous contribution, even if it moves to another hour. Writes the
    ``visits`` and ``hourly_traffic`` folders, and returns the hourly traffic.
    """
    tables = Tables(spark, data)
    out = Output(spark, output)
    empty_visits_df = with_columns(
        create_literal_df(spark, [], visits.FEED_SCHEMA), visit_day=_VISIT_DAY_EXPR
    )
    visits_table = UpsertedTable(
        out,
        visits.VISITS_TABLE,
        _UPSERT_KEY,
        empty_visits_df,
        partition_by=["visit_day"],
    )
    empty_traffic_df = visits.hourly_traffic(visits.with_visit_hour(empty_visits_df))
    traffic_table = UpsertedTable(
        out, "hourly_traffic", visits.TRAFFIC_KEY, empty_traffic_df
    )
    if (stored_df := tables.get(visits.VISITS_TABLE)) is not None:
        visits_table.start_from(with_columns(stored_df, visit_day=_VISIT_DAY_EXPR))
        traffic_table.start_from(
            visits.hourly_traffic(visits.with_visit_hour(stored_df))
        )

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        incoming_df = with_columns(
            batch_df.filter("source_id <> ''"), visit_day=_VISIT_DAY_EXPR
        )
        batch_out = out.within(f"batches/{batch_id}")
        existing_df, changed_df = _upsert_latest(
            visits_table, batch_out, batch_id, incoming_df, visits.DELIVERY_ORDER
        )
        traffic_table.upsert(
            batch_id,
            _recompute_hourly_traffic(
                existing_df, changed_df, visits_table.read(batch_id + 1)
            ),
        )

    stream_df = tables.stream("visit_feed", visits.FEED_SCHEMA, files_per_batch)
    run_stream(stream_df.writeStream.foreachBatch(merge_batch), out, every)
    return traffic_table.read().filter("visits > 0")
