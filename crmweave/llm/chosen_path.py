"""Tree construction for the chosen-path similarity join (Christiani, Pagh and Sivertsen, 2018).

Each node samples 1 / threshold MinHash functions on average and, for each one, assigns its sets to
children keyed by their MinHash value. A pair at the threshold therefore collides in one child on
average, while less similar pairs are eventually separated. A node is just a hash of its path, so
expanding a level is a projection, and only computing node sizes requires a shuffle.
"""

import math
from itertools import count

from pyspark.sql import DataFrame

from crmweave.functions.sql import literal
from crmweave.llm.documents import hash_uniform
from crmweave.llm.shingles import MINHASH_BYTES, NUM_MINHASHES
from crmweave.operators.frames import (
    with_columns,
    force_shuffle_join,
    select_columns,
    union_all,
)
from crmweave.operators.keyed import with_group_aggregates
from crmweave.sources.storage import (
    free_materialized,
    materialize,
    materialize_measured,
)

LEAF_SIZE = 256

# Number of levels to expand before recomputing node sizes.
_LEVELS_PER_ROUND = 4

# Depth assumed for the initial tree count. More trees are added if any leaf is deeper.
_PLANNED_DEPTH = 3 * _LEVELS_PER_ROUND

# Nodes whose average similarity exceeds this fraction of the threshold are not worth splitting.
_HIGH_SIMILARITY = 0.9


def pair_recall(
    similarity: float, threshold: float, depth: int, num_trees: int
) -> float:
    """Return the probability that a pair shares a node at ``depth`` in at least one tree."""
    extra_prob, fanout = math.modf(1 / threshold)
    miss_prob = 0.0
    for matches in range(NUM_MINHASHES + 1):
        collision_prob = 1.0
        for _ in range(depth):
            split_prob = 1 - collision_prob * matches / NUM_MINHASHES
            collision_prob = 1 - split_prob**fanout * (
                1 - extra_prob + extra_prob * split_prob
            )
        binomial_prob = (
            math.comb(NUM_MINHASHES, matches)
            * similarity**matches
            * (1 - similarity) ** (NUM_MINHASHES - matches)
        )
        miss_prob += binomial_prob * (1 - collision_prob) ** num_trees
    return 1 - miss_prob


def required_tree_count(threshold: float, depth: int, recall: float) -> int:
    """Return the number of independent trees needed to reach ``recall`` at ``depth`` for a pair at the threshold."""
    return next(
        num_trees
        for num_trees in count(1)
        if pair_recall(threshold, threshold, depth, num_trees) >= recall
    )


def _expand_nodes(paths: DataFrame, threshold: float) -> DataFrame:
    """Expand each row from its ``node`` to its descendants ``_LEVELS_PER_ROUND`` levels down."""
    minhash = f"substring(signature, int(pmod(xxhash64(node, way), {NUM_MINHASHES})) * {MINHASH_BYTES} + 1, {MINHASH_BYTES})"
    for _ in range(_LEVELS_PER_ROUND):
        branches = with_columns(
            paths,
            way=f"explode(sequence(1, int({literal(1 / threshold)} + {hash_uniform('node')})))",
        )
        paths = with_columns(branches, node=f"xxhash64(node, way, {minhash})").drop(
            "way"
        )
    return paths.drop("signature")


def _build_trees(
    sets: DataFrame, tree_ids: range, threshold: float, leaf_size: int
) -> list[DataFrame]:
    """Build the given trees and return their nodes with at least two sets, as one DataFrame per round."""
    roots = f"explode(sequence({tree_ids.start}L, {tree_ids.stop - 1}L))"
    paths = select_columns(
        sets, "id", "signature", parent_size="bigint(NULL)", node=roots
    )
    layers = []
    is_highly_similar = f"size > parent_size * {literal((_HIGH_SIMILARITY * threshold) ** _LEVELS_PER_ROUND)}"
    while True:
        expanded = force_shuffle_join(_expand_nodes(paths, threshold))
        nodes = with_group_aggregates(
            expanded, ["node"], "id", "size > 1", size="count(*)", first_id="min(id)"
        )
        flagged = with_columns(
            nodes,
            is_leaf=f"size <= {leaf_size:d} OR coalesce({is_highly_similar}, false)",
        )
        layer, (non_leaf_count,) = materialize_measured(
            flagged, open_rows="count_if(NOT is_leaf)"
        )
        layers.append(layer)
        if not non_leaf_count:
            return layers
        internal_nodes = select_columns(
            layer.filter("NOT is_leaf"), "id", "node", parent_size="size"
        )
        paths = force_shuffle_join(internal_nodes).join(
            select_columns(sets, "id", "signature"), "id"
        )


def assign_candidate_leaves(
    sets: DataFrame, threshold: float, recall: float, leaf_size: int = LEAF_SIZE
) -> DataFrame:
    """Group sets (``id``, ``signature``) into leaves of candidates to compare, returning ``id`` and ``leaf``.

    A node stops branching when it is small, or when its sets are too similar for branching to separate
    them, in which case the leaf size is unbounded. Trees are added until a pair at the threshold shares
    a leaf with probability ``recall``, even at the maximum depth reached. Leaves with the same minimum
    id are merged, since different trees find largely the same groups.
    """
    layers, num_built, depth = [], 0, _PLANNED_DEPTH
    while num_built < (num_required := required_tree_count(threshold, depth, recall)):
        new_layers = _build_trees(
            sets, range(num_built, num_required), threshold, leaf_size
        )
        layers = layers + new_layers
        num_built = num_required
        depth = max(depth, _LEVELS_PER_ROUND * len(new_layers))
    leaves = materialize(
        select_columns(
            union_all(layers).filter("is_leaf"), "id", leaf="first_id"
        ).distinct()
    )
    free_materialized(*layers)
    return leaves
