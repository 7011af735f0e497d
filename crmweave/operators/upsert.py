"""Upsert incoming rows into a stored table. Tables are immutable, so each merge returns a new version."""

from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from crmweave.functions.json_values import merge_json_fields
from crmweave.functions.sql import all_of, join_identifiers, literal, quoted
from crmweave.operators.frames import (
    aggregate,
    with_columns,
    select_columns,
    union_all,
    update_where,
)
from crmweave.operators.keyed import (
    latest_per_key,
    lookup,
    split_by_bloom_filter,
    with_surrogate_ids,
)
from crmweave.sources.buckets import UNLINKED_CONDITION, partition_linked_rows

REMOTE_KEY = ["source_id"]


def _match_incoming(
    stored: DataFrame, incoming: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the stored rows left-joined to their ``new`` versions, and the unmatched incoming rows."""
    candidates, unaffected = split_by_bloom_filter(stored, incoming, "source_id")
    joined = union_all([lookup(candidates, incoming, REMOTE_KEY), unaffected])
    return joined, incoming.join(
        select_columns(candidates, "source_id").distinct(), REMOTE_KEY, "left_anti"
    )


def _match_incoming_bucketed(
    stored: DataFrame, incoming: DataFrame, buckets: int
) -> tuple[DataFrame, DataFrame]:
    """Match rows like ``_match_incoming``, shuffling only the incoming side to align with the stored buckets."""
    joined = partition_linked_rows(stored, buckets).join(incoming, REMOTE_KEY, "left")
    unmatched = incoming.join(
        partition_linked_rows(select_columns(stored, "source_id"), buckets),
        REMOTE_KEY,
        "left_anti",
    )
    return union_all([joined, stored.filter(UNLINKED_CONDITION)]), unmatched


def upsert(
    stored: DataFrame,
    incoming: DataFrame,
    as_of: datetime,
    *,
    accept: str = "true",
    values: Mapping[str, str] | None = None,
    taken_ids: DataFrame | None = None,
    buckets: int | None = None,
) -> DataFrame:
    """Upsert remote rows, one per ``source_id``, into a mirror table and set each row's ``sync_outcome``.

    A matched row is ``updated`` if ``accept`` is true and ``kept`` otherwise; an unmatched incoming row
    is ``inserted`` with a new id. Updated and inserted rows are marked as synced. By default, all columns
    common to both sides are overwritten, even with nulls. The ``accept`` and ``values`` expressions can
    reference the remote row as ``new``.

    Uses a left join plus an anti join on the keys instead of a full outer join, so a small batch is
    broadcast and the stored table is not shuffled. For a large batch, only the stored rows that may match
    are shuffled. ``stored`` can be prefiltered to the incoming keys, provided that ``taken_ids`` contains
    the maximum ``id`` of the full table. A table stored in ``buckets`` is never shuffled, and the result
    keeps the same bucketing.
    """
    if values is None:
        values = {
            name: f"new.{quoted(name)}"
            for name in incoming.columns
            if name in stored.columns
        }
    # Only one of the joins implies this null filter; making it explicit lets both reuse the upstream shuffles.
    incoming_structs = select_columns(
        incoming.filter("source_id IS NOT NULL"),
        "source_id",
        new=f"struct({join_identifiers(incoming.columns)})",
    )
    joined, unmatched = (
        _match_incoming_bucketed(stored, incoming_structs, buckets)
        if buckets
        else _match_incoming(stored, incoming_structs)
    )
    existing = with_columns(
        joined, sync_outcome=f"IF(new IS NOT NULL AND ({accept}), 'updated', 'kept')"
    )
    now = literal(as_of)
    new_rows = with_surrogate_ids(
        unmatched, stored if taken_ids is None else taken_ids, REMOTE_KEY
    )
    if buckets:
        new_rows = partition_linked_rows(new_rows, buckets)
    inserted = with_columns(
        new_rows, sync_outcome="'inserted'", created_at=now, sync_version="1"
    )
    sync_metadata = {"sync_status": "'synced'", "last_sync_at": now, "updated_at": now}
    merged = update_where(
        union_all([existing, inserted]),
        "sync_outcome <> 'kept'",
        **{**values, **sync_metadata},
    )
    return select_columns(merged, *dict.fromkeys([*stored.columns, "sync_outcome"]))


def upsert_partial(
    stored: DataFrame,
    updates: DataFrame,
    columns: Sequence[str],
    order_by: Sequence[str],
    as_of: datetime,
    accept: str = "true",
    buckets: int | None = None,
) -> DataFrame:
    """Upsert partial rows, allowing multiple rows per key that each set a subset of ``columns``.

    The ``exported`` struct flags the columns that a row sets, and each column takes the latest such value
    by ``order_by``. Entries of the ``extra`` map are merged into ``custom_fields`` in the same way.
    """
    columns = [
        name for name in columns if name in stored.columns and name not in REMOTE_KEY
    ]
    # Wrap each value in a struct to distinguish an exported null from a column that no row exported.
    latest_exprs = {
        name: f"max_by(struct({quoted(name)} AS value), IF(exported.{quoted(name)}, struct({join_identifiers(order_by)}), NULL))"
        for name in columns
    }
    extra_cells = updates.selectExpr(
        "source_id", *order_by, "explode(extra) AS (heading, cell)"
    )
    extra_fields = aggregate(
        latest_per_key(extra_cells, ["source_id", "heading"], order_by),
        REMOTE_KEY,
        extra="map_from_entries(sort_array(collect_list(struct(heading, cell))))",
    )
    values = {
        name: f"IF(new.{quoted(name)} IS NULL, {quoted(name)}, new.{quoted(name)}.value)"
        for name in columns
    }
    values["custom_fields"] = merge_json_fields("custom_fields", "new.extra")
    incoming = aggregate(updates, REMOTE_KEY, **latest_exprs).join(
        extra_fields, REMOTE_KEY, "left"
    )
    return upsert(
        stored, incoming, as_of, accept=accept, values=values, buckets=buckets
    )


def _null_safe_key_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    join_condition = all_of(f"l.{quoted(key)} <=> r.{quoted(key)}" for key in keys)
    return left.alias("l").join(
        select_columns(right, *keys).alias("r"), expr(join_condition), how
    )


def semi_join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows of ``left`` whose key exists in ``right``, using null-safe equality."""
    return _null_safe_key_join(left, right, keys, "left_semi")


def replace_rows(
    stored: DataFrame, incoming: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Add the incoming rows to the stored ones, replacing any stored row with the same key."""
    return union_all(
        [_null_safe_key_join(stored, incoming, keys, "left_anti"), incoming]
    )


def apply_deltas(layers: Sequence[DataFrame], keys: Sequence[str]) -> DataFrame:
    """Apply the deltas in ``layers[1:]`` to the base table ``layers[0]`` in order. Only deltas are aggregated."""
    base, *deltas = layers
    if len(deltas) > 1:
        all_deltas = union_all(
            with_columns(delta, _layer=str(index)) for index, delta in enumerate(deltas)
        )
        deltas = [latest_per_key(all_deltas, keys, ["_layer"]).drop("_layer")]
    return replace_rows(base, deltas[0], keys) if deltas else base


def filter_newer_rows(
    incoming: DataFrame,
    stored: DataFrame,
    keys: Sequence[str],
    version_columns: Sequence[str],
) -> DataFrame:
    """Return the incoming rows that have a new key or a later version. Both sides must have one row per key."""
    version_expr = f"struct({join_identifiers(version_columns)})"
    joined = incoming.join(
        select_columns(stored, *keys, _stored=version_expr), list(keys), "left"
    )
    return joined.filter(f"_stored IS NULL OR {version_expr} > _stored").drop("_stored")
