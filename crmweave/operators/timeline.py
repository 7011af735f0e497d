"""Temporal operators: as-of joins and field validity periods.

Both use skew-aware running aggregates, so a hot key (say, a third of all rows) is range-partitioned.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from crmweave.functions.json_values import (
    members,
    quote_numbers,
    parse_variant,
    cast_variant,
)
from crmweave.functions.sql import join_identifiers, quoted
from crmweave.operators.frames import (
    with_columns,
    with_columns_no_inline,
    select_columns,
    union_all,
)
from crmweave.operators.scans import Scan
from crmweave.sources.storage import materialize

_RECORD_KEYS = ("table_name", "record_id")


def as_of_join(
    df: DataFrame,
    events_df: DataFrame,
    join_key: str,
    row_order: Sequence[str],
    event_order: Sequence[str],
) -> DataFrame:
    """Add an ``event`` struct holding the latest event with the same key at or before each row's timestamp.

    ``row_order`` and ``event_order`` each name a timestamp and a tiebreaker column, whose types must match
    on both sides. ``place`` is the one-based row number among rows matched to the same event. A null key
    or timestamp never matches, leaving ``event`` and ``place`` null.
    """

    def align_for_union(
        input_df: DataFrame, order_by: Sequence[str], struct_name: str
    ) -> DataFrame:
        time_column, tiebreaker = map(quoted, order_by)
        return select_columns(
            input_df,
            key=quoted(join_key),
            time=time_column,
            tie=tiebreaker,
            **{struct_name: f"struct({join_identifiers(input_df.columns)})"},
        )

    valid_events_df = align_for_union(events_df, event_order, "event").filter(
        "key IS NOT NULL AND time IS NOT NULL"
    )
    combined_df = materialize(
        with_columns(
            union_all([valid_events_df, align_for_union(df, row_order, "row")]),
            is_row="event IS NULL",
        )
    )
    matched_scan = (
        Scan.of(combined_df, ["key"], ["time", "is_row", "tie"])
        .running(latest="max(IF(is_row, NULL, struct(time, tie, event)))")
        .then(
            lambda scanned_df: with_columns(
                scanned_df.filter("is_row"),
                event_time="latest.time",
                event_tie="latest.tie",
            )
        )
        .running(within=["event_time", "event_tie"], place="sum(1)")
    )
    return matched_scan.rows.selectExpr(
        "row.*", "latest.event", "IF(latest IS NULL, NULL, place) AS place"
    )


def _explode_field_values(entries: DataFrame) -> DataFrame:
    """Return one row per ``field`` that an entry sets to a scalar or null, keeping its original text in ``value``."""
    fields_expr = members(parse_variant(quote_numbers("new_values")))
    is_scalar = "schema_of_variant(held) IN ('STRING', 'BOOLEAN', 'VOID')"
    scalars_expr = f"map_filter({fields_expr}, (_, held) -> {is_scalar})"
    strings_expr = f"transform_values({scalars_expr}, (_, held) -> {cast_variant('held', 'string')})"
    parsed_df = with_columns_no_inline(
        entries.filter("NOT is_deletion"), texts=strings_expr
    )
    return parsed_df.selectExpr(
        "* EXCEPT (new_values, texts)", "explode(texts) AS (field, value)"
    )


def build_validity_periods(change_log_df: DataFrame) -> DataFrame:
    """Build field-level SCD Type 2 history from a change log, with one row per period of unchanged value.

    A period ends at the next entry that changes the value or deletes the record. Entries with a null
    ``detected_at`` are dropped, and timestamp ties are broken by id.
    """
    timestamped_df = change_log_df.filter("detected_at IS NOT NULL")
    entries_df = select_columns(
        timestamped_df,
        *_RECORD_KEYS,
        "detected_at",
        "id",
        "new_values",
        is_deletion="change_type <=> 'deleted'",
    )
    # Entries between two deletions form one record lifetime, identified by the deletion that ends it.
    lifetime_keys = ["field", "deletion"]
    periods_scan = (
        Scan.of(entries_df, _RECORD_KEYS, ["detected_at", "id"])
        .running(
            backward=True,
            deletion="min(IF(is_deletion, struct(detected_at, id), NULL))",
        )
        .then(_explode_field_values)
        .running(
            within=lifetime_keys,
            exclusive=True,
            previous="max(struct(detected_at, id, value))",
        )
        .then(
            lambda df: df.filter(
                "previous IS NULL OR previous.value IS DISTINCT FROM value"
            )
        )
        .running(
            within=lifetime_keys,
            backward=True,
            exclusive=True,
            replaced_at="min(detected_at)",
        )
    )
    return periods_scan.rows.selectExpr(
        "id AS change_id",
        "field",
        *_RECORD_KEYS,
        "value AS field_value",
        "detected_at AS valid_from",
        "coalesce(replaced_at, deletion.detected_at) AS valid_to",
    )
