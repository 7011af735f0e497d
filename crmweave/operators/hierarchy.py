"""Compute each node's root, depth and subtree totals in a parent-child hierarchy."""

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame

from crmweave.operators.frames import aggregate, select_columns, union_all
from crmweave.operators.keyed import salted_lookup
from crmweave.session import run_concurrently
from crmweave.sources.storage import (
    free_materialized,
    materialize,
    materialize_measured,
)


def _aggregate_by_node(df: DataFrame, sum_types: Mapping[str, str]) -> DataFrame:
    """Aggregate to one row per ``id``, keeping its ancestor path (if any) and adding up its partial sums."""
    sum_exprs = {
        name: f"try_cast(sum({name}) AS {data_type})"
        for name, data_type in sum_types.items()
    }
    return aggregate(
        df,
        ["id"],
        **{name: f"max({name})" for name in ("root_id", "depth", "next_id")},
        **sum_exprs,
    )


def _pointer_jump(
    paths_df: DataFrame, resolved_dfs: Sequence[DataFrame], sum_types: Mapping[str, str]
) -> DataFrame:
    """Extend each unresolved node's ancestor path with the path that starts at its ``next_id``."""
    unresolved_df = paths_df.filter("next_id IS NOT NULL")
    all_paths_df = union_all([paths_df, *resolved_dfs]).filter("depth IS NOT NULL")
    ancestors_df = select_columns(
        all_paths_df, next_id="id", upper="struct(root_id, depth, next_id)"
    )
    extended_df = select_columns(
        salted_lookup(unresolved_df, ancestors_df, ["next_id"], "id", "inner"),
        "id",
        *sum_types,
        root_id="upper.root_id",
        depth="depth + upper.depth",
        next_id="upper.next_id",
    )
    if not sum_types:
        return extended_df
    # A node's sums cover as many levels down as its path covers up. Nodes that point to it contribute
    # the same number of levels below those. For a resolved node, this yields a row with sums but no path.
    return _aggregate_by_node(
        union_all(
            [extended_df, select_columns(unresolved_df, *sum_types, id="next_id")]
        ),
        sum_types,
    )


def rollup_hierarchy(nodes_df: DataFrame, sum_columns: Sequence[str] = ()) -> DataFrame:
    """Find each node's ``root_id`` and ``depth``, and total ``sum_columns`` over its subtree.

    ``nodes_df`` has an ``id`` and a ``parent_id`` that is null or another node's id. A root has
    depth 1. Nodes in or below a cycle have no root, and all their results are null.

    Each iteration doubles the distance covered (pointer jumping), so a tree of depth d takes log d
    iterations. Nodes that have reached their root are materialized separately and not rewritten,
    and the join is salted because many nodes can point to one ancestor. Once an iteration resolves
    no new nodes, only those in or below a cycle remain.
    """
    sum_types = {name: dict(nodes_df.dtypes)[name] for name in sum_columns}
    materialize_paths = partial(materialize_measured, climbing="count(next_id)")
    paths_df, (unresolved_count,) = materialize_paths(
        select_columns(
            nodes_df, "id", *sum_columns, root_id="id", depth="1L", next_id="parent_id"
        )
    )
    resolved_dfs, previous_count = [], None
    while unresolved_count not in (0, previous_count):
        previous_df = paths_df
        previous_count = unresolved_count
        (paths_df, (unresolved_count,)), newly_resolved_df = run_concurrently(
            nodes_df.sparkSession,
            partial(
                materialize_paths, _pointer_jump(previous_df, resolved_dfs, sum_types)
            ),
            partial(materialize, previous_df.filter("next_id IS NULL")),
        )
        resolved_dfs.append(newly_resolved_df)
        free_materialized(previous_df)
    result_df = (
        _aggregate_by_node(union_all([paths_df, *resolved_dfs]), sum_types)
        if sum_columns
        else union_all([paths_df, *resolved_dfs])
    )
    return select_columns(
        result_df,
        "id",
        **{
            name: f"IF(next_id IS NULL, {name}, NULL)"
            for name in ("root_id", "depth", *sum_columns)
        },
    )
