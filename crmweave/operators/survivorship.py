"""Merge each duplicate group into one surviving record, filling its missing values from the others (donors).

A merge plan has one row per donor: its ``donor_id``, the ``keep_id`` of the survivor it merges
into, and its ``position``. When donor values conflict, the highest position takes precedence.
"""

from datetime import datetime

from pyspark.sql import DataFrame

from crmweave.functions.sql import literal, quoted, struct_of
from crmweave.functions.text import is_empty
from crmweave.operators.duplicates import find_duplicate_records
from crmweave.operators.frames import aggregate, select_columns, union_all, update_where
from crmweave.operators.keyed import salted_lookup

_EXCLUDED_COLUMNS = ("id", "source_id", "created_at", "deleted_at")


def plan_merge_by_key(df: DataFrame, key_expr: str) -> DataFrame:
    """Build a plan that merges records sharing a non-empty ``key_expr`` value into the oldest record."""
    duplicates_df = find_duplicate_records(
        select_columns(df, "id", merge_key=key_expr).filter("merge_key <> ''"),
        ["merge_key"],
    )
    return select_columns(
        duplicates_df.filter("id <> group_id"),
        keep_id="group_id",
        donor_id="id",
        position="id",
    )


def validate_merge_plan(plan_df: DataFrame, df: DataFrame) -> None:
    """Raise ValueError if the plan would lose data: an unknown id, a repeated donor, or a survivor used as a donor."""
    roles_df = union_all(
        [
            select_columns(plan_df, id="keep_id", role="'keeper'"),
            select_columns(plan_df, id="donor_id", role="'donor'"),
            select_columns(df, "id", role="'stored'"),
        ]
    )
    count_exprs = {
        f"{role}s": f"count_if(role = '{role}')" for role in ("keeper", "donor")
    }
    role_counts_df = aggregate(
        roles_df, ["id"], known="bool_or(role = 'stored')", **count_exprs
    )
    invalid_rows = role_counts_df.filter(
        "NOT known OR donors > 1 OR (donors > 0 AND keepers > 0)"
    ).take(5)
    if invalid_rows:
        raise ValueError(
            f"the merge plan has unknown, repeated or chained ids, such as {[row.id for row in invalid_rows]}"
        )


def with_merge_roles(df: DataFrame, plan_df: DataFrame) -> DataFrame:
    """Add each row's ``merge_role`` (keeper, donor or untouched) and ``keep_id`` from the merge plan."""
    survivors_df = select_columns(
        plan_df, id="keep_id", merge_role="'keeper'", keep_id="keep_id"
    ).distinct()
    roles_df = survivors_df.unionByName(
        select_columns(plan_df, "keep_id", id="donor_id", merge_role="'donor'")
    )
    return df.join(roles_df, "id", "left").fillna("untouched", "merge_role")


def merge(df: DataFrame, plan_df: DataFrame, as_of: datetime) -> DataFrame:
    """Apply a merge plan and return the updated table.

    Each survivor's null or empty columns are filled with the last non-null donor value, and the
    record is queued for the next push. Donors are soft-deleted. Donor values are combined with an
    aggregation, so a survivor can have any number of donors.
    """
    column_types = {
        name: dtype for name, dtype in df.dtypes if name not in _EXCLUDED_COLUMNS
    }
    donors_df = select_columns(
        plan_df, id="donor_id", _keep_id="keep_id", _position="position"
    )
    donor_value_exprs = {
        name: f"max_by({quoted(name)}, IF({quoted(name)} IS NULL, NULL, struct(_position, id)))"
        for name in column_types
    }
    survivors_df = aggregate(
        df.join(donors_df, "id"), ["_keep_id"], offer=struct_of(**donor_value_exprs)
    )
    roles_df = union_all(
        [
            select_columns(survivors_df, "offer", id="_keep_id", merge_role="'keeper'"),
            select_columns(donors_df, "id", merge_role="'donor'"),
        ]
    )

    def fill_missing_expr(name: str) -> str:
        column = quoted(name)
        is_missing = (
            is_empty(column) if column_types[name] == "string" else f"{column} IS NULL"
        )
        return f"IF({is_missing}, coalesce(offer.{column}, {column}), {column})"

    as_of_expr = literal(as_of)
    updates = {name: fill_missing_expr(name) for name in column_types} | {
        "sync_status": "'modified'",
        "updated_at": as_of_expr,
    }
    merged_df = update_where(
        df.join(roles_df, "id", "left"), "merge_role = 'keeper'", **updates
    )
    merged_df = update_where(
        merged_df, "merge_role = 'donor'", deleted_at=as_of_expr, updated_at=as_of_expr
    )
    return select_columns(merged_df, *df.columns)


def build_redirects(df: DataFrame, plan_df: DataFrame) -> DataFrame:
    """Map each donor's ``source_id`` to its survivor's, for updating references after a merge.

    If several donors share a ``source_id``, the one with the lowest id determines the target.
    """
    donors_df = plan_df.join(
        select_columns(df, donor_id="id", old_source_id="source_id"), "donor_id"
    )
    first_donors_df = aggregate(
        donors_df,
        ["old_source_id"],
        donor_id="min(donor_id)",
        keep_id="min_by(keep_id, donor_id)",
    )
    return salted_lookup(
        first_donors_df,
        select_columns(df, keep_id="id", new_source_id="source_id"),
        ["keep_id"],
        "donor_id",
        "inner",
    )
