"""Longest paths, shortest paths and cycle detection in a graph whose nodes may have multiple parents.

An edge points from a ``source`` to a ``node``. Nodes may be of any orderable type. Joins on a node are
salted, so a hub with a third of all edges is split across tasks. Every iteration is materialized to shared storage.
"""

from functools import partial

from pyspark.sql import DataFrame

from crmweave.functions.sql import join_identifiers
from crmweave.operators.frames import aggregate, with_columns, select_columns, union_all
from crmweave.operators.keyed import (
    join_salted,
    salted_lookup,
    collect_salts_expr,
    with_group_aggregates,
)
from crmweave.session import run_concurrently
from crmweave.sources.meters import Meter
from crmweave.sources.storage import free_materialized, materialize

# Finding the longest path through a cycle requires enumerating all paths. Fail if one iteration exceeds this many.
MAX_WALKS = 100_000_000


def _materialize_with_counts(
    df: DataFrame, *conditions: str
) -> tuple[DataFrame, list[int]]:
    """Materialize a DataFrame, counting the rows that satisfy each condition during the write."""
    metrics = Meter(
        **{
            str(index): f"count_if({condition})"
            for index, condition in enumerate(conditions)
        }
    )
    materialized = materialize(metrics.attach(df))
    return materialized, list(metrics.read(materialized).values())


def relax_edges(
    nodes: DataFrame, edges: DataFrame, weight_agg: str = "max", /, **measures: str
) -> DataFrame:
    """Propagate values along edges until convergence, and add an ``is_settled`` flag to each ``node``.

    A measure such as ``depth="max(depth + weight)"`` or ``label="min(label)"`` defines the message a source
    sends along an edge and how messages are aggregated; ``nodes`` holds its initial values. A measure must
    not grow around a cycle. ``weight_agg`` chooses between parallel paths. All nodes settle except those
    in or downstream of a cycle.

    An edge is dropped once its source has settled. If the source depends on just one other node, the edge
    is rewired to that node (pointer jumping), and parallel edges are merged. The edge count therefore never
    grows, and trees, chains and nested diamonds converge in O(log depth) iterations. Settled nodes with no
    remaining outgoing edges are excluded from later iterations.
    """
    measure_aggs = {
        name: f"{expr.partition('(')[0]}({name})" for name, expr in measures.items()
    }
    state_expr = f"struct(awaited = 0 AS is_settled, {join_identifiers(measures)})"

    def aggregate_messages(
        node_values: DataFrame, messages: DataFrame
    ) -> tuple[DataFrame, list[int]]:
        """Aggregate each node's best values, its pending incoming edges and the salts of its dependents."""
        dependents = select_columns(
            messages.filter("source IS NOT NULL"), node="source", asker="node"
        )
        state = aggregate(
            union_all([node_values, messages, dependents]),
            ["node"],
            **measure_aggs,
            before="max(before)",
            awaited="count(source)",
            next_source="max(source)",
            next_weight="max(weight)",
            salts=f"{collect_salts_expr('asker')} FILTER (WHERE asker IS NOT NULL)",
        )
        return _materialize_with_counts(
            state, "awaited > 0", f"before IS DISTINCT FROM {state_expr}"
        )

    messages = materialize(
        select_columns(
            edges,
            "node",
            "source",
            weight="bigint(weight)" if "weight" in edges.columns else "0L",
        )
    )
    state, (pending_count, changed_count) = aggregate_messages(
        select_columns(nodes, "node", *measures, before="NULL"), messages
    )
    settled = []
    is_done = "awaited = 0 AND salts IS NULL"
    while pending_count and changed_count:
        source_state = select_columns(
            state,
            *measures,
            "awaited",
            "next_source",
            "next_weight",
            "salts",
            source="node",
        )
        pending_edges = select_columns(
            messages.filter("source IS NOT NULL"), "node", "source", "weight"
        )
        joined = join_salted(
            pending_edges,
            source_state.filter("salts IS NOT NULL"),
            ["source"],
            "node",
            "salts",
            "left",
        )
        rewired = with_columns(
            joined,
            source="IF(awaited > 1, source, next_source)",
            gained="IF(awaited > 1, 0, next_weight)",
        )
        merged = aggregate(
            rewired,
            ["node", "source"],
            **measures,
            weight=f"{weight_agg}(weight + gained)",
        )
        stale_checkpoints = state, messages
        messages, newly_settled = run_concurrently(
            nodes.sparkSession,
            partial(materialize, merged),
            partial(materialize, state.filter(is_done)),
        )
        settled.append(newly_settled)
        active = select_columns(
            state.filter(f"NOT ({is_done})"), "node", *measures, before=state_expr
        )
        state, (pending_count, changed_count) = aggregate_messages(active, messages)
        free_materialized(*stale_checkpoints)
    free_materialized(messages)
    return union_all(
        select_columns(part, "node", *measures, is_settled="awaited = 0")
        for part in (state, *settled)
    )


def _join_edge_endpoints(
    edges: DataFrame, nodes: DataFrame, column: str, how: str = "inner"
) -> DataFrame:
    """Join a node column onto edges, as ``own`` for the target node and ``upper`` for the source."""
    with_target = salted_lookup(
        edges, select_columns(nodes, "node", own=column), ["node"], "source", how
    )
    return salted_lookup(
        with_target,
        select_columns(nodes, source="node", upper=column),
        ["source"],
        "node",
        how,
    )


def _filter_intra_group_edges(
    edges: DataFrame, nodes: DataFrame, group_column: str
) -> DataFrame:
    return materialize(
        select_columns(
            _join_edge_endpoints(edges, nodes, group_column).filter("own = upper"),
            "node",
            "source",
        )
    )


def find_cycles(edges: DataFrame) -> DataFrame:
    """Return each ``node`` in a cycle, with the smallest node of its strongly connected component as ``ring``.

    Each node is labeled with a pivot (``head``), its first ancestor in hash order. Nodes that share a pivot
    and can reach it form one component. Nodes that are not both downstream and upstream of a cycle are
    pruned, so another iteration is needed only when one cycle is downstream of another.
    """
    cycle_members = [select_columns(edges.limit(0), "node", found="node")]
    while not edges.isEmpty():
        endpoints = select_columns(
            edges, node="explode(array(node, source))"
        ).distinct()
        ranked = with_columns(endpoints, head="struct(xxhash64(node) AS rank, node)")
        unsettled = relax_edges(ranked, edges, head="min(head)").filter(
            "NOT is_settled"
        )
        labeled = materialize(select_columns(unsettled, "node", head="head.node"))
        internal_edges = _filter_intra_group_edges(edges, labeled, "head")
        back_edges = salted_lookup(
            internal_edges, labeled.filter("node = head"), ["node"], "source", "inner"
        )
        seeds = union_all(
            [
                select_columns(labeled, "node"),
                select_columns(back_edges, node="source", found="head"),
            ]
        )
        backward_labels = relax_edges(
            seeds,
            select_columns(internal_edges, node="source", source="node"),
            found="max(found)",
        )
        cycle_members.append(
            select_columns(backward_labels.filter("found IS NOT NULL"), "node", "found")
        )
        unassigned = backward_labels.filter("found IS NULL AND NOT is_settled").join(
            labeled.filter("node <> head"), "node"
        )
        edges = _filter_intra_group_edges(internal_edges, unassigned, "head")
        free_materialized(labeled, internal_edges)
    return select_columns(
        with_group_aggregates(
            union_all(cycle_members), ["found"], "node", ring="min(node)"
        ),
        "node",
        "ring",
    )


def _build_edges_through_cycles(
    entry_edges: DataFrame, internal_edges: DataFrame, max_walks: int
) -> DataFrame:
    """Build edges from a cycle's external sources to each of its nodes, weighted by the longest simple path."""
    walks, (walk_count,) = _materialize_with_counts(
        select_columns(
            entry_edges, "node", entry="node", seen="array(node)"
        ).distinct(),
        "true",
    )
    lengths = [select_columns(walks, "entry", "node", weight="1")]
    while walk_count:
        if walk_count > max_walks:
            raise ValueError(
                f"there are over {max_walks} ways through the rings; cut some of their links"
            )
        next_hops = salted_lookup(
            walks.withColumnRenamed("node", "source"),
            internal_edges,
            ["source"],
            "seen",
            "inner",
        )
        unvisited = next_hops.filter("NOT array_contains(seen, node)")
        extended_walks = select_columns(
            unvisited, "node", "entry", seen="sort_array(array_append(seen, node))"
        ).distinct()
        walks, (walk_count,) = _materialize_with_counts(extended_walks, "true")
        lengths.append(select_columns(walks, "entry", "node", weight="size(seen)"))
    longest_paths = aggregate(
        union_all(lengths), ["entry", "node"], weight="max(weight)"
    )
    return salted_lookup(
        select_columns(entry_edges, "source", entry="node"),
        longest_paths,
        ["entry"],
        "source",
        "inner",
    ).drop("entry")


def compute_longest_paths(
    nodes: DataFrame,
    edges: DataFrame,
    cycle_edge_filter: str = "true",
    max_walks: int = MAX_WALKS,
) -> DataFrame:
    """Return each ``node`` with its ``depth``, cycle ID (``ring``) and ``below_ring`` flag (in or downstream of a cycle).

    Depth is the number of nodes on the longest simple path from a root, which is a node with no incoming
    edges. It is null if no root reaches the node. Both endpoints of every edge must be in ``nodes``. Cycle
    detection only considers edges that satisfy ``cycle_edge_filter``.
    """
    edges = select_columns(edges, "node", "source")
    cycles = materialize(find_cycles(edges.filter(cycle_edge_filter)))
    labeled_edges = materialize(_join_edge_endpoints(edges, cycles, "ring", "left"))
    entry_edges = labeled_edges.filter("own IS NOT NULL AND own IS DISTINCT FROM upper")
    internal_edges = labeled_edges.filter("own = upper")
    shortcut_edges = _build_edges_through_cycles(
        entry_edges, select_columns(internal_edges, "node", "source"), max_walks
    )
    acyclic_edges = union_all(
        [
            select_columns(
                labeled_edges.filter("own IS NULL"), "node", "source", weight="1"
            ),
            shortcut_edges,
        ]
    )

    children = select_columns(edges, "node", is_child="true").distinct()
    flagged = (
        select_columns(nodes, "node")
        .join(children, "node", "left")
        .join(cycles, "node", "left")
    )
    initial_state = with_columns(
        flagged, depth="IF(is_child, NULL, 1L)", below_ring="ring IS NOT NULL"
    )
    final_state = relax_edges(
        initial_state,
        acyclic_edges,
        depth="max(depth + weight)",
        below_ring="max(below_ring)",
    )
    free_materialized(labeled_edges)
    return final_state.drop("is_settled").join(cycles, "node", "left")


def find_nearest_origins(origins: DataFrame, edges: DataFrame) -> DataFrame:
    """Return each ``node`` at or downstream of an origin, with the nearest ``origin`` and its ``distance`` in edges.

    Ties go to the smallest origin. Cycles are supported. Each node tracks only its nearest origin so far,
    so the cost does not grow with the number of upstream origins.
    """
    seeds = select_columns(
        origins, "node", nearest="struct(0L AS distance, node AS origin)"
    )
    message_expr = "IF(nearest IS NULL, NULL, struct(nearest.distance + weight AS distance, nearest.origin AS origin))"
    final_state = relax_edges(
        seeds,
        select_columns(edges, "node", "source", weight="1"),
        "min",
        nearest=f"min({message_expr})",
    )
    return final_state.filter("nearest IS NOT NULL").select("node", "nearest.*")
