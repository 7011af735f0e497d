"""Analyze cross-table record dependencies, which determine the order for creating or pushing records."""

import logging
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from crmweave.functions.sql import any_of, array_of, literal, quoted, struct_of
from crmweave.jobs import job
from crmweave.modules import SALES_TABLES
from crmweave.operators.frames import (
    aggregate,
    create_literal_df,
    select_columns,
    union_all,
)
from crmweave.operators.keyed import salted_lookup
from crmweave.operators.paths import compute_longest_paths, find_nearest_origins
from crmweave.plans.edits import get_records_to_delete
from crmweave.sources.meters import Meter
from crmweave.sources.selections import RECORD_KEY, Selection
from crmweave.sources.storage import PathLike, materialize
from crmweave.sources.tables import DataPaths, Output, Tables

logger = logging.getLogger(__name__)

LINKED_TABLES = ("accounts", "contacts", "deals", *SALES_TABLES)

# Maps each foreign key column to the table whose source_id it references.
FOREIGN_KEY_TARGETS = {
    "parent_account_id": "accounts",
    "account_id": "accounts",
    "contact_id": "contacts",
    "deal_id": "deals",
    "quote_id": "quotes",
    "sales_order_id": "sales_orders",
}


def _find_cyclic_table_links(table_edges: set[tuple[int, int]]) -> set[tuple[int, int]]:
    """Return the table-level edges that are part of a cycle. Only these can produce record-level cycles."""
    reachable = set(table_edges)
    while (
        new_pairs := {
            (src, dst)
            for src, end in reachable
            for start, dst in table_edges
            if start == end
        }
        - reachable
    ):
        reachable |= new_pairs
    return {
        (child, parent) for child, parent in table_edges if (parent, child) in reachable
    }


def _build_dependency_graph(
    tables: Mapping[str, DataFrame], links: Mapping[str, str]
) -> tuple[DataFrame, DataFrame, str]:
    """Return the nodes (keyed by table index and id), the edges, and a predicate that all cycle edges satisfy."""
    table_indexes = {name: index for index, name in enumerate(tables)}
    node_dfs, reference_dfs, table_edges = [], [], set()
    for name, df in tables.items():
        node_expr = struct_of(id="bigint(id)", kind=str(table_indexes[name]))
        target_indexes = {
            column: table_indexes[target]
            for column, target in links.items()
            if column in df.columns and target in table_indexes
        }
        foreign_keys_expr = array_of(
            struct_of(kind=str(index), source_id=quoted(column))
            for column, index in target_indexes.items()
        )
        node_dfs.append(
            select_columns(
                df, "source_id", kind=str(table_indexes[name]), node=node_expr
            )
        )
        reference_dfs.append(
            df.selectExpr(
                f"{node_expr} AS node",
                f"inline(CAST({foreign_keys_expr} AS array<struct<kind:int,source_id:string>>))",
            )
        )
        table_edges |= {
            (table_indexes[name], index) for index in target_indexes.values()
        }
    join_keys = ["kind", "source_id"]
    parent_ids_df = aggregate(
        union_all(node_dfs).filter("source_id <> ''"), join_keys, id="min(node.id)"
    )
    resolved_df = salted_lookup(
        union_all(reference_dfs).filter("source_id <> ''"),
        parent_ids_df,
        join_keys,
        "node",
        "inner",
    )
    edges_df = materialize(
        select_columns(resolved_df, "node", source="struct(id, kind)").distinct()
    )
    cycle_predicate = any_of(
        f"node.kind = {child} AND source.kind = {parent}"
        for child, parent in _find_cyclic_table_links(table_edges)
    )
    return union_all(node_dfs), edges_df, cycle_predicate


@job
def dependency_paths(
    spark: SparkSession,
    data: DataPaths,
    *,
    output: PathLike | None = None,
    table_names: Sequence[str] = LINKED_TABLES,
    links: Mapping[str, str] = FOREIGN_KEY_TARGETS,
) -> DataFrame:
    """Compute the longest dependency path to each live record, allowing multiple parents, and detect cycles.

    ``links`` maps foreign key columns to the table whose ``source_id`` they reference. If several records share
    that key, the lowest id is the parent. References that match no record in ``table_names`` are ignored.
    ``depth`` is the number of records on the longest path from a root, or null if no root reaches the record.
    ``via_table`` and ``via_id`` identify the deepest parent, with ties broken by table name, then id. ``ring_id``
    is the lowest id in the record's cycle, and ``below_ring`` flags records with an ancestor in a cycle.

    Writes and returns ``record_depths``. ``depth_report`` contains the maximum depth, or 0 if there are no roots.
    """
    live_tables = Tables(spark, data).many_live(table_names)
    sorted_names = sorted(live_tables)
    nodes_df, edges_df, cycle_predicate = _build_dependency_graph(
        {name: live_tables[name] for name in sorted_names}, links
    )
    depths_df = materialize(compute_longest_paths(nodes_df, edges_df, cycle_predicate))
    parents_df = salted_lookup(
        edges_df,
        select_columns(depths_df, "depth", source="node"),
        ["source"],
        "node",
        "inner",
    )
    deepest_parent_expr = "min_by(source, IF(depth IS NULL, NULL, struct(-depth, source.kind, source.id)))"
    table_names_expr = array_of(map(literal, sorted_names))
    record_depths_df = select_columns(
        depths_df.join(
            aggregate(
                parents_df, ["node"], parents="count(*)", via=deepest_parent_expr
            ),
            "node",
            "left",
        ),
        table_name=f"get({table_names_expr}, node.kind)",
        id="node.id",
        parents="int(coalesce(parents, 0))",
        depth="int(depth)",
        via_table=f"get({table_names_expr}, via.kind)",
        via_id="via.id",
        ring_id="ring.id",
        below_ring="below_ring",
    )
    out = Output(spark, output)
    metrics = Meter(
        greatest_depth="coalesce(max(depth), 0)",
        roots="count_if(parents = 0)",
        in_rings="count(ring_id)",
    )
    written_df = out.write("record_depths", record_depths_df, meter=metrics)
    report = metrics.read(written_df)
    logger.info(
        "the longest chain has %(greatest_depth)d records, and %(in_rings)d records are in rings",
        report,
    )
    out.write(
        "depth_report",
        create_literal_df(
            spark, [report.values()], ", ".join(f"{name} bigint" for name in report)
        ),
    )
    return written_df


@job
def deletion_impact(
    spark: SparkSession,
    data: DataPaths,
    *,
    output: PathLike | None = None,
    selection: Selection | None = None,
    table_names: Sequence[str] = LINKED_TABLES,
    links: Mapping[str, str] = FOREIGN_KEY_TARGETS,
) -> DataFrame:
    """List the live records that depend, directly or transitively, on records selected for deletion.

    See ``delete_records`` for ``selection`` and ``dependency_paths`` for ``links``. Selected records that are
    unknown, already deleted or outside the linked tables have no impact. Each surviving descendant is
    listed once, with its nearest selected ancestor; ties are broken by table name, then lowest id.
    A ``distance`` of 1 means the record itself would have a dangling foreign key.

    Writes and returns ``affected_records``. ``impact_report`` counts them per selected record and table.
    Nothing is deleted.
    """
    tables = Tables(spark, data)
    out = Output(spark, output)
    live_tables = tables.many_live(table_names)
    sorted_names = sorted(live_tables)
    nodes_df, edges_df, _ = _build_dependency_graph(
        {name: live_tables[name] for name in sorted_names}, links
    )
    table_names_expr = array_of(map(literal, sorted_names))

    def build_sort_key(node_col: str) -> str:
        return struct_of(kind=f"{node_col}.kind", id=f"{node_col}.id")

    keyed_nodes_df = select_columns(
        nodes_df,
        table_name=f"get({table_names_expr}, node.kind)",
        id="node.id",
        node=build_sort_key("node"),
    )
    selected_df = keyed_nodes_df.join(
        get_records_to_delete(tables, selection).distinct(), RECORD_KEY, "left_semi"
    )
    reachable_df = find_nearest_origins(
        selected_df,
        select_columns(
            edges_df, node=build_sort_key("node"), source=build_sort_key("source")
        ),
    )
    affected_df = select_columns(
        reachable_df.filter("distance > 0"),
        table_name=f"get({table_names_expr}, node.kind)",
        id="node.id",
        deleted_table=f"get({table_names_expr}, origin.kind)",
        deleted_id="origin.id",
        distance="int(distance)",
    )
    written_df = out.write("affected_records", affected_df)
    aggregations = {
        "affected": "count(*)",
        "directly": "count_if(distance = 1)",
        "farthest": "max(distance)",
    }
    out.write(
        "impact_report",
        aggregate(
            written_df, ["deleted_table", "deleted_id", "table_name"], **aggregations
        ),
    )
    return written_df
