"""Data quality metrics. Each scans a table once, regardless of how many columns it checks."""

from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame

from crmweave.functions.sql import array_of, literal, quoted, struct_of
from crmweave.functions.text import folded, is_empty, is_valid_email
from crmweave.operators.frames import (
    aggregate,
    with_columns,
    select_columns,
    require_columns,
)
from crmweave.operators.keyed import salted_lookup

# HyperLogLog sketches with 2^14 buckets are nearly exact at low cardinality and accurate to about 1% otherwise.
SKETCH_BITS = 14


def approx_distinct_expr(value_expr: str) -> str:
    """Return an aggregate expression that estimates the distinct count in fixed memory."""
    return f"hll_sketch_estimate(hll_sketch_agg({value_expr}, {SKETCH_BITS}))"


def _aggregate_per_column(df: DataFrame, metric_exprs: Sequence[str]) -> DataFrame:
    return aggregate(df, [], columns=array_of(metric_exprs)).selectExpr(
        "inline(columns)"
    )


def completeness(df: DataFrame, excluded_columns: Collection[str] = ()) -> DataFrame:
    """Return the count and percentage of non-null, non-empty values per column. Empty input yields no rows."""
    counts_df = _aggregate_per_column(
        df,
        [
            struct_of(
                column_name=literal(name),
                filled=(
                    f"count_if({quoted(name)} <> '')"
                    if dtype == "string"
                    else f"count({quoted(name)})"
                ),
                total="count(*)",
            )
            for name, dtype in df.dtypes
            if name not in excluded_columns
        ],
    )
    percent_expr = (
        "CAST(100 * filled AS decimal(18, 0)) / CAST(total AS decimal(16, 0))"
    )
    return select_columns(
        counts_df.filter("total > 0"),
        "column_name",
        "filled",
        unfilled="total - filled",
        total="total",
        completeness=f"CAST(bround({percent_expr}, 1) AS decimal(4, 1))",
    )


def profile_cardinality(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the count and approximate distinct count of non-empty normalized values per column."""
    normalized_df = select_columns(
        df,
        **{
            name: f"nullif({folded(f'CAST({quoted(name)} AS string)')}, '')"
            for name in columns
        },
    )
    return _aggregate_per_column(
        normalized_df,
        [
            struct_of(
                column_name=literal(name),
                filled=f"count({quoted(name)})",
                distinct_estimate=approx_distinct_expr(quoted(name)),
            )
            for name in columns
        ],
    )


def issues(df: DataFrame, required_columns: Sequence[str] = ()) -> DataFrame:
    """Return one row per record and column with an ``issue``: invalid_email, missing_required or unlinked."""
    require_columns(df, required_columns)
    checks = [
        (name, "missing_required", is_empty(f"CAST({quoted(name)} AS string)"))
        for name in required_columns
    ]
    if "email" in df.columns:
        checks.append(
            ("email", "invalid_email", f"email <> '' AND NOT {is_valid_email('email')}")
        )
    if "source_id" in df.columns and "source_id" not in required_columns:
        checks.append(("source_id", "unlinked", is_empty("source_id")))
    results_expr = array_of(
        struct_of(
            column_name=literal(name),
            issue=literal(issue),
            bad_value=f"CAST({quoted(name)} AS string)",
            fails=condition,
        )
        for name, issue, condition in checks
    )
    return df.selectExpr("id", f"inline({results_expr})").filter("fails").drop("fails")


def find_broken_references(
    references_df: DataFrame, targets_df: DataFrame
) -> DataFrame:
    """Return references with no active target, with ``problem`` set to ``missing`` or ``deleted``.

    Both DataFrames identify a target by ``target_table`` and ``target_source_id``.
    ``references_df`` also needs the ``id`` of the referencing record.
    """
    join_keys = ["target_table", "target_source_id"]
    has_target_id = "target_source_id <> ''"
    target_status_df = aggregate(
        targets_df.filter(has_target_id),
        join_keys,
        is_live="bool_or(deleted_at IS NULL)",
    )
    broken_df = salted_lookup(
        references_df.filter(has_target_id), target_status_df, join_keys, "id"
    ).filter("is_live IS NOT TRUE")
    return with_columns(
        broken_df, problem="IF(is_live IS NULL, 'missing', 'deleted')"
    ).drop("is_live")
