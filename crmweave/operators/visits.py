"""Deduplicate and aggregate site visits from a feed with duplicate, revised and out-of-order deliveries."""

from pyspark.sql import DataFrame

from crmweave.functions.sql import first_matching_label, literal
from crmweave.functions.text import is_empty
from crmweave.functions.times import truncate_to_utc_hour
from crmweave.modules import Module
from crmweave.operators.frames import aggregate, with_columns, select_columns
from crmweave.operators.keyed import (
    flag_matches_by_distinct_keys,
    latest_per_key,
    split_by_bloom_filter,
)
from crmweave.sources.storage import materialize

FEED_SCHEMA = (
    "delivery_id bigint, source_id string, parent_source_id string, parent_module string, se_module string, "
    "ip_address string, visited_page string, visited_page_url string, referrer string, visit_source string, "
    "browser string, device_type string, time_spent double, no_of_pages int, visited_time timestamp, "
    "modified_time timestamp, fetched_at timestamp"
)

VISITS_TABLE = "visits"

# Columns that sort deliveries in arrival order.
DELIVERY_ORDER = ("fetched_at", "delivery_id")

TRAFFIC_KEY = ("visit_hour", "visit_source")


def get_parent_keys(parents: DataFrame) -> DataFrame:
    """Return the distinct non-empty ``source_id`` values of ``parents`` as ``parent_source_id``."""
    return select_columns(
        parents.filter("source_id <> ''"), parent_source_id="source_id"
    ).distinct()


def _flag_known_parents(
    feed: DataFrame, parents: DataFrame, selective: bool = False
) -> DataFrame:
    return flag_matches_by_distinct_keys(
        feed,
        get_parent_keys(parents),
        "parent_source_id",
        "delivery_id",
        "_known",
        selective,
    )


def filter_deliveries_by_parent(
    feed: DataFrame, parents: DataFrame, selective: bool = False
) -> DataFrame:
    """Return the deliveries that have a visit id and whose visitor is in ``parents``.

    With ``selective``, they are materialized in a single scan, which is faster if they are a small part of the feed.
    """
    matched = _flag_known_parents(
        feed.filter("source_id <> ''"), parents, selective
    ).filter("_known")
    return select_columns(matched, *dict.fromkeys(["parent_source_id", *feed.columns]))


def get_latest_deliveries(deliveries: DataFrame, parent_module: Module) -> DataFrame:
    """Return the latest delivery of each visit, with its module columns set from ``parent_module``.

    Duplicates are detected from the ids alone, to avoid shuffling visits that were delivered only once.
    """
    duplicate_ids = aggregate(deliveries, ["source_id"], copies="count(*)").filter(
        "copies > 1"
    )
    possible_duplicates, unique_rows = split_by_bloom_filter(
        deliveries.drop("parent_module", "se_module"),
        materialize(duplicate_ids),
        "source_id",
    )
    latest = latest_per_key(
        possible_duplicates, ["source_id"], DELIVERY_ORDER
    ).unionByName(unique_rows)
    return with_columns(
        latest,
        parent_module=literal(parent_module.table),
        se_module=literal(parent_module.name),
    )


def get_current_visits(feed: DataFrame, parents: DataFrame, *columns: str) -> DataFrame:
    """Return the latest delivery of each visit by ``parents``.

    Only the visit and visitor ids, the ordering columns and ``columns`` are read or shuffled.
    """
    projected = select_columns(
        feed, "source_id", "parent_source_id", *DELIVERY_ORDER, *columns
    )
    return latest_per_key(
        filter_deliveries_by_parent(projected, parents), ["source_id"], DELIVERY_ORDER
    )


def delivery_counts(feed: DataFrame, parents: DataFrame) -> DataFrame:
    """Count distinct ``deliveries`` for each visit delivered more than once and for each ``dropped`` reason."""
    projected = select_columns(feed, "delivery_id", "source_id", "parent_source_id")
    with_drop_reason = with_columns(
        _flag_known_parents(projected, parents),
        dropped=first_matching_label(
            missing_id=is_empty("source_id"), unknown_parent="NOT _known"
        ),
    )
    with_group_key = with_columns(
        with_drop_reason, source_id="IF(dropped IS NULL, source_id, NULL)"
    )
    counts = aggregate(
        with_group_key,
        ["source_id", "dropped"],
        deliveries="count(DISTINCT delivery_id)",
    )
    return counts.filter("deliveries > 1 OR dropped IS NOT NULL")


def with_visit_hour(visits: DataFrame) -> DataFrame:
    """Add ``visit_hour``, the visit time truncated to the UTC hour, and drop visits with a null time."""
    return with_columns(
        visits.filter("visited_time IS NOT NULL"),
        visit_hour=truncate_to_utc_hour("visited_time"),
    )


def hourly_traffic(visits: DataFrame) -> DataFrame:
    """Aggregate visits, visitors, pages and seconds by ``TRAFFIC_KEY``. Null visit ids do not count as visits."""
    per_visitor = aggregate(
        visits,
        [*TRAFFIC_KEY, "parent_source_id"],
        visits="count(source_id)",
        pages="sum(no_of_pages)",
        seconds_spent="sum(time_spent)",
    )
    return aggregate(
        per_visitor,
        TRAFFIC_KEY,
        visits="sum(visits)",
        visitors="count(parent_source_id)",
        pages="coalesce(sum(pages), 0)",
        seconds_spent="coalesce(sum(seconds_spent), 0D)",
    )
