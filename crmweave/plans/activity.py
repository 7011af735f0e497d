"""Email and site visit jobs: full imports, incremental refreshes and reports."""

from datetime import UTC, datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from crmweave.functions.sql import literal
from crmweave.functions.times import truncate_to_utc_month
from crmweave.jobs import DEFAULT_AS_OF, job
from crmweave.modules import resolve
from crmweave.operators import visits
from crmweave.operators.frames import (
    aggregate,
    with_columns,
    create_literal_df,
    select_columns,
    union_all,
)
from crmweave.operators.keyed import flag_matches, latest_per_key, split_by_bloom_filter
from crmweave.operators.mutations import evolve_schema
from crmweave.operators.quality import approx_distinct_expr
from crmweave.operators.timeline import as_of_join
from crmweave.plans.runlog import log_run
from crmweave.session import run_concurrently
from crmweave.sources.emails import EMAIL_COLUMNS, EMAIL_TABLE, read_emails
from crmweave.sources.intake import EMAIL_RECORD_KIND, IngestResult, ingest_records
from crmweave.sources.meters import Meter
from crmweave.sources.pages import ARRIVAL_ORDER, loadable
from crmweave.sources.storage import PathLike
from crmweave.sources.tables import DataPaths, Output, Tables

# Default start date for a full email import.
EMAIL_HISTORY_START = datetime(2010, 1, 1, tzinfo=UTC)

# Incremental refreshes run hourly; the lookback window is longer so that a late run leaves no gap.
LOOKBACK_MINUTES = 90

# Job names recorded in the job history.
EMAIL_JOB = "email_tracking_import"
VISITS_JOB = "visits_import"

_VISIT_VIEW_COLUMNS = (
    "source_id parent_module se_module parent_source_id visited_page visited_page_url visit_source time_spent "
    "no_of_pages visited_time modified_time"
).split()


def _upsert_table(
    tables: Tables, out: Output, name: str, rows: DataFrame
) -> tuple[DataFrame, int]:
    """Upsert rows by ``source_id`` without reading the stored table; return the written rows and their count."""
    write = out.write_changes if name in tables.names() else out.write
    metrics = Meter(rows="count(*)")
    written = write(name, rows, meter=metrics)
    return written, metrics.read(written)["rows"]


def _created_since_expr(start: datetime) -> str:
    return f"coalesce(created_time >= {literal(start)}, true)"


def _fetched_before_expr(end: datetime | None) -> str:
    return "true" if end is None else f"fetched_at < {literal(end)}"


def _get_latest_emails(
    records: DataFrame, columns: tuple[str, ...] = EMAIL_COLUMNS
) -> DataFrame:
    return latest_per_key(
        select_columns(records, *columns, *ARRIVAL_ORDER), ["source_id"], ARRIVAL_ORDER
    )


def get_importable_emails(
    tables: Tables, *columns: str, created_since: datetime = EMAIL_HISTORY_START
) -> DataFrame:
    """Return ``source_id`` and the requested columns for the emails that a full import would load."""
    records = loadable(read_emails(tables["record_pages"])).filter(
        _created_since_expr(created_since)
    )
    return _get_latest_emails(records, ("source_id", *columns))


def _load_emails(
    tables: Tables, out: Output, ingest_result: IngestResult, as_of: datetime
) -> DataFrame:
    (loaded, row_count), _ = run_concurrently(
        out.spark,
        partial(
            _upsert_table,
            tables,
            out,
            EMAIL_TABLE,
            _get_latest_emails(ingest_result.taken),
        ),
        partial(ingest_result.write_notes, tables, out),
    )
    ingest_counts = ingest_result.counts[EMAIL_TABLE]
    ledger = create_literal_df(
        out.spark,
        [
            (
                row_count,
                ingest_counts.failed,
                ingest_counts.pages_parsed,
                EMAIL_TABLE,
                as_of,
            )
        ],
        "loaded bigint, failed bigint, pages_parsed bigint, table_name string, run_at timestamp",
    )
    run_concurrently(
        out.spark,
        partial(out.write, "email_ledger", ledger),
        partial(
            log_run,
            tables,
            out,
            EMAIL_JOB,
            with_columns(ledger, succeeded="loaded"),
            as_of,
        ),
    )
    return loaded.drop("created_time", *ARRIVAL_ORDER)


def _load_visits(
    tables: Tables,
    out: Output,
    feed: DataFrame,
    parents: DataFrame,
    parent_table: str,
    selective: bool = False,
) -> tuple[DataFrame, int]:
    latest = visits.get_latest_deliveries(
        visits.filter_deliveries_by_parent(feed, parents, selective),
        resolve(parent_table),
    )
    loaded, row_count = _upsert_table(tables, out, visits.VISITS_TABLE, latest)
    return select_columns(loaded, *_VISIT_VIEW_COLUMNS), row_count


@job
def import_emails(
    spark: SparkSession,
    data: DataPaths,
    *,
    output: PathLike | None = None,
    created_since: datetime = EMAIL_HISTORY_START,
    fetched_before: datetime | None = None,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Build the email tracking table from pages of flat and nested email records.

    Keeps the latest record of each email by arrival order; ``fetched_before`` defers later pages to a future run.
    Writes ``email_tracking``, ``email_quarantine`` and ``email_ledger``, appends to ``page_summaries``, and
    returns the loaded emails.
    """
    tables = Tables(spark, data)
    out = Output(spark, output)
    record_filter = _created_since_expr(created_since)
    page_filter = _fetched_before_expr(fetched_before)
    return _load_emails(
        tables,
        out,
        ingest_records(
            tables, out, EMAIL_RECORD_KIND, None, record_filter, pages_where=page_filter
        ),
        as_of,
    )


@job
def refresh_recent_emails(
    spark: SparkSession,
    data: DataPaths,
    *,
    output: PathLike | None = None,
    look_back_minutes: int = LOOKBACK_MINUTES,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Upsert recently modified emails into the email tracking table.

    Other stored emails are unchanged, and overlapping runs add no duplicates. A previously processed page is
    parsed again only if it contains a recently modified email. Produces the same outputs as ``import_emails``.
    """
    tables = Tables(spark, data)
    out = Output(spark, output)
    modified_since = literal(as_of - timedelta(minutes=look_back_minutes))
    return _load_emails(
        tables,
        out,
        ingest_records(tables, out, EMAIL_RECORD_KIND, modified_since),
        as_of,
    )


@job
def email_engagement(
    spark: SparkSession,
    data: DataPaths,
    *,
    created_since: datetime = EMAIL_HISTORY_START,
) -> DataFrame:
    """Count opened, clicked and bounced emails per sender and month; each email counts once."""
    required_columns = (
        "from_email",
        "sent_time",
        "open_count",
        "click_count",
        "bounce_type",
        "parent_source_id",
    )
    emails = get_importable_emails(
        Tables(spark, data), *required_columns, created_since=created_since
    )
    return aggregate(
        with_columns(emails, sent_month=truncate_to_utc_month("sent_time")),
        ["from_email", "sent_month"],
        emails="count(*)",
        opened="count_if(open_count > 0)",
        clicked="count_if(click_count > 0)",
        bounced="count(bounce_type)",
        recipients="count(DISTINCT nullif(parent_source_id, ''))",
        open_rate="count_if(open_count > 0) / count(*)",
    )


@job
def import_visits(
    spark: SparkSession,
    data: DataPaths,
    *,
    output: PathLike | None = None,
    parent_table: str = "contacts",
    fetched_before: datetime | None = None,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Build the site visits table for all live contacts that have a remote ``source_id``.

    Keeps the latest delivery of each visit; ``fetched_before`` defers later deliveries to a future run. Writes
    ``visits`` and ``visit_ledger``, which counts the deliveries dropped for a missing id or an unknown visitor.
    Returns the loaded visits with their delivery counts.
    """
    tables = Tables(spark, data)
    out = Output(spark, output)
    parents, feed = tables.many_live([parent_table, "visit_feed"]).values()
    feed = feed.filter(_fetched_before_expr(fetched_before))
    (loaded, row_count), delivery_counts = run_concurrently(
        spark,
        lambda: _load_visits(tables, out, feed, parents, parent_table),
        lambda: out.stage("delivery_counts", visits.delivery_counts(feed, parents)),
    )
    drop_count_exprs = {
        reason: f"coalesce(sum(IF(dropped = '{reason}', deliveries, 0)), 0)"
        for reason in ("missing_id", "unknown_parent")
    }
    ledger = out.write(
        "visit_ledger",
        select_columns(
            delivery_counts,
            **drop_count_exprs,
            run_at=literal(as_of),
            visits=f"{row_count}L",
        ),
    )
    run_stats = select_columns(
        ledger,
        table_name=literal(visits.VISITS_TABLE),
        succeeded="visits",
        failed="missing_id",
    )
    log_run(tables, out, VISITS_JOB, run_stats, as_of)
    duplicate_counts = select_columns(
        delivery_counts.filter("dropped IS NULL"), "source_id", "deliveries"
    )
    return loaded.join(duplicate_counts, "source_id", "left").fillna(1, "deliveries")


@job
def refresh_recent_visits(
    spark: SparkSession,
    data: DataPaths,
    *,
    output: PathLike | None = None,
    parent_table: str = "contacts",
    look_back_minutes: int = LOOKBACK_MINUTES,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Upsert all visits of recently modified contacts into the visits table.

    Other stored visits are unchanged, and overlapping runs add no duplicates. Writes ``visits``
    and ``visit_refresh_ledger``, and returns the loaded visits.
    """
    tables = Tables(spark, data)
    out = Output(spark, output)
    modified_since = literal(as_of - timedelta(minutes=look_back_minutes))
    parents = tables.live(parent_table).filter(
        f"source_modified_time > {modified_since}"
    )
    loaded, row_count = _load_visits(
        tables, out, tables["visit_feed"], parents, parent_table, selective=True
    )
    counts = select_columns(
        visits.get_parent_keys(parents),
        parents="count(*)",
        run_at=literal(as_of),
        visits=f"{row_count}L",
    )
    ledger = out.write("visit_refresh_ledger", counts)
    run_stats = select_columns(
        ledger, table_name=literal(visits.VISITS_TABLE), succeeded="visits", failed="0L"
    )
    log_run(tables, out, VISITS_JOB, run_stats, as_of)
    return loaded


@job
def email_visit_attribution(
    spark: SparkSession, data: DataPaths, *, parent_table: str = "contacts"
) -> DataFrame:
    """Attribute each site visit to the latest preceding email sent to that visitor (last-touch attribution).

    Uses the same emails and visits as the import jobs. Bounced emails are excluded, and ties on send time
    go to the email with the highest id. ``visit_no`` numbers each email's visits chronologically.
    Visits with no preceding email are returned with null email columns.
    """
    tables = Tables(spark, data)
    display_columns = ("from_email", "category", "sent_time")
    emails = get_importable_emails(
        tables, "parent_source_id", "bounce_type", *display_columns
    )
    delivered = emails.filter("bounce_type IS NULL AND parent_source_id <> ''").drop(
        "bounce_type", *ARRIVAL_ORDER
    )
    current_visits = visits.get_current_visits(
        tables["visit_feed"], tables.live(parent_table), "visited_time"
    )
    attributed = as_of_join(
        select_columns(
            current_visits, "parent_source_id", "visited_time", visit_id="source_id"
        ),
        delivered,
        "parent_source_id",
        ["visited_time", "visit_id"],
        ["sent_time", "source_id"],
    )
    email_exprs = {"email_id": "event.source_id"} | {
        name: f"event.{name}" for name in display_columns
    }
    return select_columns(
        attributed,
        "visit_id",
        "parent_source_id",
        "visited_time",
        **email_exprs,
        visit_no="int(place)",
    )


@job
def backfill_visit_parents(
    spark: SparkSession, data: DataPaths, *, output: PathLike | None = None
) -> DataFrame:
    """Migrate the visit feed schema: add ``visitor_type`` and backfill ``parent_module`` from ``se_module``.

    Writes a new, deduplicated version of ``visit_feed``. Returns the deliveries with a ``backfilled`` flag.
    Duplicates are detected from the ids, to avoid shuffling deliveries that appear only once.
    """
    new_columns = {"parent_module": "string", "visitor_type": "string"}
    evolved = evolve_schema(
        Tables(spark, data)["visit_feed"], new_columns, parent_module="lower(se_module)"
    )
    out = Output(spark, output)
    display_columns = (
        "delivery_id",
        "source_id",
        "se_module",
        "parent_module",
        "visitor_type",
    )
    id_counts = aggregate(
        evolved, ["delivery_id"], copies="count(*)", backfilled="bool_or(backfilled)"
    )
    # Rows with a null id are treated as duplicates. They match no id, so they are not reported as backfilled.
    duplicate_ids = out.stage(
        "repeated_ids", id_counts.filter("copies > 1 OR delivery_id IS NULL")
    )
    possible_duplicates, unique_rows = split_by_bloom_filter(
        evolved, duplicate_ids, "delivery_id"
    )
    deduplicated = out.stage(
        "kept_copies", possible_duplicates.dropDuplicates(["delivery_id"])
    )
    out.write("visit_feed", unique_rows.unionByName(deduplicated).drop("backfilled"))
    # Bloom filter false positives are not in duplicate_ids, so their backfilled flag must come from their own rows.
    backfilled = union_all([duplicate_ids, deduplicated]).filter("backfilled")
    flagged = flag_matches(
        select_columns(deduplicated, *display_columns),
        backfilled,
        ["delivery_id"],
        "backfilled",
    )
    return select_columns(unique_rows, *display_columns, "backfilled").unionByName(
        flagged
    )


@job
def approx_visit_reach(
    spark: SparkSession, data: DataPaths, *, parent_table: str = "contacts"
) -> DataFrame:
    """Estimate each page's distinct visitors and its median and 95th percentile visit duration.

    Both estimates use mergeable sketches, so memory use stays low even for the busiest page.
    """
    tables = Tables(spark, data)
    current_visits = visits.get_current_visits(
        tables["visit_feed"], tables.live(parent_table), "visited_page", "time_spent"
    )
    percentiles_expr = "percentile_approx(time_spent, array(0.5, 0.95), 1000)"
    return aggregate(
        current_visits,
        ["visited_page"],
        visits="count(*)",
        visitors_estimate=approx_distinct_expr("parent_source_id"),
        median_seconds=f"{percentiles_expr}[0]",
        p95_seconds=f"{percentiles_expr}[1]",
    )
