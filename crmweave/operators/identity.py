"""Identity resolution: group records that are transitively connected by shared keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from crmweave.functions.sql import array_of, quoted, struct_of
from crmweave.operators.frames import aggregate, select_columns
from crmweave.operators.keyed import salted_lookup, with_group_aggregates
from crmweave.sources.storage import free_materialized, materialize


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Replace each edge's lower endpoint with the minimum of that endpoint and its neighbours."""
    min_neighbours_df = aggregate(
        edges_df, ["high"], lowest="min(low)"
    ).withColumnRenamed("high", "low")
    return select_columns(
        salted_lookup(edges_df, min_neighbours_df, ["low"], "high"),
        "high",
        low="coalesce(lowest, low)",
    )


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Link each node and all its lower neighbours to its lowest neighbour."""
    edges_with_min_df = with_group_aggregates(
        edges_df, ["high"], "low", lowest="min(low)"
    )
    return select_columns(
        edges_with_min_df, high="IF(low = lowest, high, low)", low="lowest"
    ).distinct()


def _is_star_forest(edges_df: DataFrame) -> bool:
    endpoints_df = edges_df.selectExpr(
        "inline(array(struct(high AS node, true AS is_high), struct(low AS node, false AS is_high)))"
    )
    return (
        aggregate(endpoints_df, ["node"], is_inner="bool_or(is_high) AND count(*) > 1")
        .filter("is_inner")
        .isEmpty()
    )


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Rewrite ``high``-to-``low`` edges until each points to the lowest node in its component.

    Alternates the large-star and small-star steps of Kiveris, Lattanzi, Mirrokni, Rastogi and
    Vassilvitskii (SoCC 2014). The edge count never increases, and the number of iterations grows
    logarithmically with path length.
    """
    edges_df = materialize(edges_df.distinct())
    while not _is_star_forest(edges_df):
        previous_df = edges_df
        edges_df = materialize(_small_star(_large_star(edges_df)))
        free_materialized(previous_df)
    return edges_df


def resolve_identities(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return each record's ``node`` with its ``entity`` (the lowest connected node) and ``entity_size``.

    Records are linked if they have the same non-null value in any key column. Instead of linking
    records pairwise, each key value uses its lowest node as a representative. Only records whose
    keys have different representatives produce an edge, which keeps the graph small.
    """
    key_structs = array_of(
        struct_of(key_no=str(index), value=quoted(key))
        for index, key in enumerate(keys)
    )
    keyed_df = df.selectExpr("node", f"inline({key_structs})").filter(
        "value IS NOT NULL"
    )
    shared_keys_df = with_group_aggregates(
        keyed_df,
        ["value", "key_no"],
        "node",
        "holders > 1",
        leader="min(node)",
        holders="count(*)",
    )
    linked_df = materialize(
        aggregate(
            shared_keys_df, ["node"], leaders="collect_list(leader)", low="min(leader)"
        )
    )

    edges_df = linked_df.selectExpr("explode(leaders) AS high", "low").filter(
        "high <> low"
    )
    roots_df = select_columns(connected_components(edges_df), low="high", root="low")
    members_df = select_columns(
        salted_lookup(linked_df, roots_df, ["low"], "node"),
        "node",
        entity="coalesce(root, low)",
    )
    members_with_size_df = with_group_aggregates(
        members_df, ["entity"], "node", entity_size="count(*)"
    )
    all_nodes_df = select_columns(df, "node").join(members_with_size_df, "node", "left")
    return select_columns(
        all_nodes_df,
        "node",
        entity="coalesce(entity, node)",
        entity_size="coalesce(entity_size, 1)",
    )
