"""Skew-resistant many-to-many joins that bound the number of pairs a task processes per key.

Adaptive query execution detects skew by input size, but a few megabytes of rows with one key can
produce billions of pairs. Each hot key is therefore split into a grid of tiles, which distributes
its pairs across the cluster and still produces each pair exactly once.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from crmweave.functions.sql import join_identifiers
from crmweave.operators.frames import (
    aggregate,
    with_columns,
    select_columns,
    repartition_across_cores,
)
from crmweave.operators.keyed import lookup
from crmweave.session import get_target_parallelism
from crmweave.sources.storage import materialize

# Rows per side of a tile, chosen so that each tile has millions of pairs to compare.
TILE_ROWS = 4_096

_TILE_KEYS = ("block", "tile_row", "tile_column")


@dataclass(frozen=True)
class SelfJoinSpec:
    """The right side of a self-join: rows that satisfy ``where`` and whose ``order`` is at most the left row's.

    Both fields are SQL expressions. Unlike a second DataFrame, this side needs no separate shuffle.
    """

    where: str
    order: str


def plan_skewed_block_grids(block_sizes: DataFrame, tile_rows: int) -> DataFrame | None:
    """Return grid dimensions for the blocks that exceed one tile, or None if there are none.

    ``block_sizes`` has one row per ``block`` with its ``left_rows`` and ``right_rows`` counts.
    """
    grids = materialize(
        select_columns(
            block_sizes.filter(f"greatest(left_rows, right_rows) > {tile_rows:d}"),
            "block",
            grid_rows=f"ceil(left_rows / {tile_rows:d})",
            grid_columns=f"ceil(right_rows / {tile_rows:d})",
        )
    )
    return None if grids.isEmpty() else grids


def _place(
    df: DataFrame, grids: DataFrame, hash_axis: str, replication_axis: str
) -> DataFrame:
    """Assign rows to tiles by hashing along one axis of their block's grid and replicating along the other.

    ``_crossing`` is the index the row would hash to on the other side of the join.
    """
    joined = lookup(df, grids, ["block"]).filter(
        "least(grid_rows, grid_columns) IS DISTINCT FROM 0"
    )
    return joined.selectExpr(
        *df.columns,
        f"pmod(xxhash64(id), coalesce(grid_{hash_axis}s, 1)) AS tile_{hash_axis}",
        f"pmod(xxhash64(id), coalesce(grid_{replication_axis}s, 1)) AS _crossing",
        f"explode(sequence(0L, coalesce(grid_{replication_axis}s, 1) - 1)) AS tile_{replication_axis}",
    )


def _self_join_tiles(
    df: DataFrame, right: SelfJoinSpec, grids: DataFrame | None
) -> DataFrame:
    """Pair each row ``l`` with earlier rows ``r`` in its block. A row on both sides is shuffled only once per tile."""
    tagged = with_columns(df, _left="true", _right=right.where)
    keys = _TILE_KEYS[:1]
    if grids is not None:
        left_replicas = with_columns(
            _place(tagged, grids, "row", "column"),
            _right="_right AND tile_column = _crossing",
        )
        right_replicas = _place(tagged.filter("_right"), grids, "column", "row").filter(
            "tile_row <> _crossing"
        )
        tagged = left_replicas.unionByName(with_columns(right_replicas, _left="false"))
        keys = _TILE_KEYS
    spark = df.sparkSession
    row_struct = f"struct({join_identifiers(df.columns)})"
    num_partitions = max(
        get_target_parallelism(spark),
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )
    # Pre-sort so rows are held in memory only once; the window's own sort would also buffer them as structs.
    tiles = tagged.repartition(num_partitions, *keys).sortWithinPartitions(
        *keys, expr(right.order)
    )
    window_spec = f"PARTITION BY {join_identifiers(keys)} ORDER BY {right.order}"
    windowed = with_columns(
        tiles,
        _partners=f"collect_list(IF(_right, {row_struct}, NULL)) OVER ({window_spec})",
    )
    return select_columns(
        windowed.filter("_left AND block IS NOT NULL"),
        l=row_struct,
        r="explode(_partners)",
    )


def join_tiles(
    left: DataFrame,
    right: DataFrame | SelfJoinSpec,
    grids: DataFrame | None,
    condition: str,
) -> DataFrame:
    """Return the pairs of rows ``l`` and ``r`` that share a ``block`` and satisfy ``condition``.

    The condition is evaluated inside the join, so non-matching pairs are never materialized.
    """
    if isinstance(right, SelfJoinSpec):
        return _self_join_tiles(left, right, grids).filter(condition)
    keys = _TILE_KEYS[:1]
    if grids is not None:
        left, right, keys = (
            _place(left, grids, "row", "column"),
            _place(right, grids, "column", "row"),
            _TILE_KEYS,
        )
    same_tile = " AND ".join(f"l.{key} = r.{key}" for key in keys)
    # A sort-merge join scans a block's rows sequentially, which is much faster than traversing hash chains.
    left = repartition_across_cores(left, *keys).hint("merge")
    right = repartition_across_cores(right, *keys)
    return left.alias("l").join(right.alias("r"), expr(f"{same_tile} AND {condition}"))


def compute_block_sizes(left: DataFrame, right: DataFrame) -> DataFrame:
    """Count the ``left_rows`` and ``right_rows`` in each ``block`` of two DataFrames."""
    combined = select_columns(left, "block", is_left="true").unionByName(
        select_columns(right, "block", is_left="false")
    )
    return aggregate(
        combined,
        ["block"],
        left_rows="count_if(is_left)",
        right_rows="count_if(NOT is_left)",
    )


def join_blocks(
    left: DataFrame, right: DataFrame, condition: str, tile_rows: int = TILE_ROWS
) -> DataFrame:
    """Compute block sizes for two DataFrames with ``block`` and ``id`` columns, then run a tiled join."""
    return join_tiles(
        left,
        right,
        plan_skewed_block_grids(compute_block_sizes(left, right), tile_rows),
        condition,
    )
