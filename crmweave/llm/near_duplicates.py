"""Group near-duplicate documents by a chosen-path similarity join over MinHash signatures.

Documents with identical shingle sets are deduplicated first. Chosen-path trees bucket similar sets
into leaves, where all pairs are compared using small bitmaps that give an upper bound on similarity.
Candidate pairs are verified against the full sets in passes, so that the number of verifications
for a group of near duplicates is roughly its size:

1. the highest-scoring pairs that would connect each leaf, or each overlapping tile of a multi-tile leaf;
2. in multi-tile leaves, the highest-scoring pairs that would connect the remaining components;
3. every remaining candidate pair in a leaf whose two sets are not yet connected.

An oversized leaf that stays disconnected after the first pass, such as templated pages just under the threshold, skips
the all-pairs comparison. It is split by prefix filtering on the rarest shingles, which never separates a similar pair.
The resulting components are therefore the same as if every pair in every leaf had been verified.
"""

from collections.abc import Callable, Iterator
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from xxhash import xxh3_128_digest

from crmweave.llm.batches import (
    Batches,
    Columns,
    with_batch_columns,
    map_batches,
    map_tasks,
    offsets_to_slices,
    flatten_lists,
    values_of,
)
from crmweave.llm.chosen_path import LEAF_SIZE, assign_candidate_leaves
from crmweave.llm.confirmation import (
    BUNDLE_SCHEMA,
    bundle_pairs,
    verify_candidate_edges,
)
from crmweave.llm.documents import broadcast_keys_if_small, select_texts, drop_rejected
from crmweave.llm.shingles import (
    hash_shingle_sets,
    parity_bitmap,
    signature,
    similarity_upper_bounds,
)
from crmweave.operators.frames import (
    aggregate,
    with_columns,
    force_shuffle_join,
    select_columns,
    repartition_across_cores,
)
from crmweave.operators.identity import connected_components
from crmweave.operators.keyed import (
    join_salted,
    salted_lookup,
    collect_salts_expr,
    with_group_aggregates,
)
from crmweave.sources.storage import (
    free_materialized,
    materialize,
    materialize_measured,
)

# Approximate number of sets on each side of a tile, the block of pairs that a task compares at once.
TILE_SIZE = 1_024

# One in this many sets of a multi-tile leaf is also assigned to a second tile.
_TILE_OVERLAP = 8

# Approximate limit on the shingles in a bundle of texts verified together. A single pair may exceed it.
BUNDLE_SHINGLES = 1_000_000

# Approximate number of edges each task contracts locally before the distributed connected components step.
LINKS_PER_TASK = 250_000

# Takes a matrix of similarity upper bounds and each row's component, and returns a mask of the pairs to verify.
PairSelector = Callable[[np.ndarray, np.ndarray], np.ndarray]

_EDGE_SCHEMA = "high long, low long"


def _compute_signatures(batch: pa.RecordBatch, width: int) -> Columns:
    shingle_sets = list(hash_shingle_sets(batch["text"], width))
    return {
        "n_shingles": [len(shingles) for shingles in shingle_sets],
        "digest": [
            xxh3_128_digest(shingles) if len(shingles) else None
            for shingles in shingle_sets
        ],
        "signature": [signature(shingles) for shingles in shingle_sets],
    }


def _compute_bitmaps(batch: pa.RecordBatch, width: int) -> Columns:
    shingle_sets = list(hash_shingle_sets(batch["text"], width))
    return {
        "n_shingles": [len(shingles) for shingles in shingle_sets],
        "bitmap": list(map(parity_bitmap, shingle_sets)),
    }


def _select_spanning_pairs(bounds: np.ndarray, components: np.ndarray) -> np.ndarray:
    """Select the pairs that form a maximum spanning forest over the components, using Prim's algorithm."""
    unvisited = bounds.any(axis=1)
    selected = np.zeros(bounds.shape, bool)
    best_weights = np.where(unvisited, 0.0, -1.0)
    parents = np.zeros(len(bounds), int)
    for _ in range(unvisited.sum()):
        row = best_weights.argmax()
        if 0 < best_weights[row] < np.inf:
            selected[row, parents[row]] = selected[parents[row], row] = True
        unvisited[row], best_weights[row] = False, -1
        edge_weights = np.where(components == components[row], np.inf, bounds[row])
        is_better = unvisited & (edge_weights > best_weights)
        best_weights[is_better], parents[is_better] = edge_weights[is_better], row
    return selected


def _select_all_candidate_pairs(
    bounds: np.ndarray, components: np.ndarray
) -> np.ndarray:
    return bounds > 0


def _compare_tiles(
    batches: Batches, least: Fraction, choose: PairSelector, budget: int
) -> Iterator[Columns]:
    for batch in batches:
        members, offsets = flatten_lists(batch["members"])
        columns = [
            column.to_numpy(zero_copy_only=False) for column in members.flatten()
        ]
        bundles = {"bundle": [], "id": []}
        for tile_slice in offsets_to_slices(offsets):
            sizes, ids, components, is_probe, is_target, bitmaps = (
                column[tile_slice] for column in columns
            )
            pair_mask = np.outer(is_probe, is_target)
            bounds = similarity_upper_bounds(
                sizes,
                bitmaps,
                (pair_mask | pair_mask.T) & (components[:, None] != components),
                least,
            )
            for bundle_id, member_ids in bundle_pairs(
                choose(bounds, components), sizes, ids, budget
            ):
                bundles["bundle"] += [bundle_id] * len(member_ids)
                bundles["id"] += member_ids.tolist()
        yield bundles


def _contract_edges(batches: Batches) -> Iterator[Columns]:
    """Replace a task's edges with edges to the minimum id of each local component, using union-find."""
    parents: dict[int, int] = {}

    def find_root(node: int) -> int:
        while (parent := parents.setdefault(node, node)) != node:
            parents[node] = node = parents[parent]
        return node

    for batch in batches:
        for edge in zip(values_of(batch["high"]), values_of(batch["low"])):
            low, high = sorted(map(find_root, edge))
            parents[high] = low
    non_roots = [node for node in list(parents) if find_root(node) != node]
    yield {"high": non_roots, "low": list(map(find_root, non_roots))}


def _compute_connected_components(links: DataFrame) -> DataFrame:
    """Map each ``high`` id to the minimum id in its connected component."""
    edges, (num_edges,) = materialize_measured(links, links="count(*)")
    component_map = connected_components(
        map_tasks(
            edges.coalesce(num_edges // LINKS_PER_TASK + 1),
            _contract_edges,
            _EDGE_SCHEMA,
        )
    )
    free_materialized(edges)
    return component_map


def _with_component(rows: DataFrame, component_map: DataFrame) -> DataFrame:
    joined = rows.join(
        select_columns(component_map, id="high", component="low"), "id", "left"
    )
    return with_columns(joined, component="coalesce(component, id)")


def _build_overlapping_tiles(leaves: DataFrame) -> DataFrame:
    """Split each leaf into independently compared ``tiles``, which overlap to keep duplicate groups connected."""
    primary, secondary = (
        f"pmod(xxhash64(id, leaf, {seed}), tiles)" for seed in range(2)
    )
    tile_expr = f"explode(array_distinct(array({primary}, IF(pmod(xxhash64(id), {_TILE_OVERLAP}) = 0, {secondary}, {primary}))))"
    return select_columns(
        leaves,
        "leaf",
        "id",
        tile=tile_expr,
        component="id",
        is_probe="true",
        is_target="true",
    )


def _build_cross_tiles(members: DataFrame, tile_size: int) -> DataFrame:
    """Build tiles that pair each set outside its leaf's largest component with every set in the leaf."""
    component_sizes = aggregate(members, ["leaf", "component"], size="count(*)")
    # Union the component sizes with the members, so that leaf statistics are computed and attached in one salted join.
    with_leaf_stats = with_group_aggregates(
        members.unionByName(
            with_columns(component_sizes, id="component"), allowMissingColumns=True
        ),
        ["leaf"],
        "id",
        "grid_rows > 0",
        largest="max(struct(size, component)).component",
        grid_rows=f"ceil((sum(size) - max(size)) / {tile_size:d})",
        grid_columns=f"ceil(sum(size) / {tile_size:d})",
    )
    grid_positions = with_columns(
        with_leaf_stats.filter("size IS NULL"),
        own_row="IF(component = largest, -1, pmod(xxhash64(id), grid_rows))",
        own_column="pmod(xxhash64(id), grid_columns)",
    )
    column_tiles = "sequence(own_column, grid_rows * grid_columns - 1, grid_columns)"
    row_tiles = "IF(own_row < 0, array(), sequence(own_row * grid_columns, (own_row + 1) * grid_columns - 1))"
    return with_columns(
        with_columns(
            grid_positions, tile=f"explode(array_union({column_tiles}, {row_tiles}))"
        ),
        is_probe="tile DIV grid_columns = own_row",
        is_target="tile % grid_columns = own_column",
    )


def _find_verified_edges(
    tiles: DataFrame,
    texts: DataFrame,
    choose: PairSelector,
    width: int,
    least: Fraction,
) -> DataFrame:
    """Compare the bitmaps within each tile, then verify the selected pairs against their full texts."""
    tile_bitmaps = repartition_across_cores(
        force_shuffle_join(tiles).join(texts.drop("text"), "id"), "leaf", "tile"
    )
    member_struct = "struct(n_shingles, id, component, is_probe, is_target, bitmap)"
    tile_members = aggregate(
        tile_bitmaps,
        ["leaf", "tile"],
        members=f"sort_array(collect_list({member_struct}))",
    )
    compare = partial(
        _compare_tiles, least=least, choose=choose, budget=BUNDLE_SHINGLES
    )
    return verify_candidate_edges(
        map_tasks(select_columns(tile_members, "members"), compare, BUNDLE_SCHEMA),
        texts,
        width,
        least,
    )


def _explode_shingles(batch: pa.RecordBatch, width: int) -> Columns:
    shingle_sets = list(hash_shingle_sets(batch["text"], width))
    row_indices = np.repeat(np.arange(len(shingle_sets)), list(map(len, shingle_sets)))
    return {name: batch[name].take(row_indices) for name in ("id", "text_hash")} | {
        "shingle": np.concatenate(shingle_sets).view("i8")
    }


def _build_prefix_filter_leaves(
    texts: DataFrame, width: int, least: Fraction
) -> DataFrame:
    """Assign texts to leaves by prefix filtering (Xiao et al., 2008), so that every similar pair shares a leaf.

    With shingles sorted rarest first and threshold t, a similar pair's first shared shingle lies in the first 1 - t of
    the larger set and the first (1 - t) / (1 + t) of the smaller. Common template shingles fall outside these prefixes.
    """

    def in_prefix_expr(overlap: Fraction) -> str:
        return (
            f"(size - rank + 1) * {overlap.denominator} >= size * {overlap.numerator}"
        )

    explode_shingles = partial(_explode_shingles, width=width)
    shingles = map_batches(
        with_columns(texts, text_hash="xxhash64(text)"),
        explode_shingles,
        "id long, text_hash long, shingle long",
    )
    frequencies = with_group_aggregates(
        force_shuffle_join(shingles), ["shingle"], "id", holders="count(*)"
    )
    text_window = "PARTITION BY id, text_hash"
    ranked = with_columns(
        frequencies,
        size=f"count(*) OVER ({text_window})",
        rank=f"row_number() OVER ({text_window} ORDER BY holders, shingle)",
    )
    prefix_shingles = ranked.filter(f"holders > 1 AND {in_prefix_expr(least)}")
    prefixes = materialize(
        select_columns(
            prefix_shingles,
            "id",
            "shingle",
            leads=in_prefix_expr(2 * least / (1 + least)),
        )
    )
    agg_exprs = {"size": "count(*)", "is_led": "any(leads)", "leaf": "min(id)"}
    candidates = with_group_aggregates(
        force_shuffle_join(prefixes),
        ["shingle"],
        "id",
        "size > 1 AND is_led",
        **agg_exprs,
    )
    return select_columns(candidates, "leaf", "id").distinct()


def _with_tile_counts(leaves: DataFrame, tile_size: int) -> tuple[DataFrame, bool]:
    """Return the rows with their leaf's number of ``tiles``, and whether any leaf needs more than one."""
    tile_counts = with_group_aggregates(
        force_shuffle_join(leaves),
        ["leaf"],
        "id",
        tiles=f"ceil(count(*) / {tile_size:d})",
    )
    sized_leaves, (has_multi_tile_leaf,) = materialize_measured(
        tile_counts, crowded="any(tiles > 1)"
    )
    return sized_leaves, has_multi_tile_leaf


def _find_oversized_leaves(members: DataFrame, tile_size: int) -> DataFrame:
    """Return each ``leaf`` with more than ``tile_size`` sets outside its largest component."""
    component_sizes = aggregate(members, ["leaf", "component"], size="count(*)")
    return select_columns(
        aggregate(component_sizes, ["leaf"], outside="sum(size) - max(size)").filter(
            f"outside > {tile_size:d}"
        ),
        "leaf",
    )


def _cluster_leaves(
    leaves: DataFrame, texts: DataFrame, tile_size: int, width: int, least: Fraction
) -> DataFrame:
    """Map each ``high`` id to the minimum id reachable through similar pairs that share a leaf."""
    find_edges = partial(_find_verified_edges, texts=texts, width=width, least=least)

    def merge_components(
        component_map: DataFrame, tiles: DataFrame, choose: PairSelector
    ) -> DataFrame:
        merged = _compute_connected_components(
            component_map.unionByName(find_edges(tiles, choose=choose))
        )
        free_materialized(component_map)
        return merged

    sized_leaves, has_multi_tile_leaf = _with_tile_counts(leaves, tile_size)
    component_map = _compute_connected_components(
        find_edges(
            _build_overlapping_tiles(sized_leaves), choose=_select_spanning_pairs
        )
    )
    oversized = has_multi_tile_leaf and materialize(
        _find_oversized_leaves(
            _with_component(sized_leaves.filter("tiles > 1"), component_map), tile_size
        )
    )
    if oversized and not oversized.isEmpty():
        oversized_members, other_members = (
            salted_lookup(leaves, oversized, ["leaf"], "id", how)
            for how in ("left_semi", "left_anti")
        )
        prefix_leaves = _build_prefix_filter_leaves(
            texts.join(
                broadcast_keys_if_small(select_columns(oversized_members, "id")),
                "id",
                "left_semi",
            ),
            width,
            least,
        )
        free_materialized(sized_leaves)
        sized_leaves, has_multi_tile_leaf = _with_tile_counts(
            materialize(other_members.unionByName(prefix_leaves).distinct()), tile_size
        )
        component_map = merge_components(
            component_map,
            _build_overlapping_tiles(sized_leaves),
            _select_spanning_pairs,
        )
    cross_tile_passes = (
        [(sized_leaves.filter("tiles > 1"), _select_spanning_pairs)]
        if has_multi_tile_leaf
        else []
    )
    for members, choose in [
        *cross_tile_passes,
        (sized_leaves, _select_all_candidate_pairs),
    ]:
        component_map = merge_components(
            component_map,
            _build_cross_tiles(
                _with_component(members.drop("tiles"), component_map), tile_size
            ),
            choose,
        )
    free_materialized(sized_leaves)
    return component_map


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    recall: float = 0.99,
    leaf_size: int = LEAF_SIZE,
    tile_size: int = TILE_SIZE,
) -> DataFrame:
    """Return each row's ``n_shingles``, its group's minimum id (``component_id``), and whether it has that id (``kept``).

    Two documents match if the Jaccard similarity of their shingle sets (``shingle_words`` words per shingle,
    ASCII letters lowercased) is at least ``threshold``. There are no false positives. A pair exactly at the
    threshold is found with probability at least ``recall``, and more similar pairs with higher probability.

    A text with too few words forms a single shingle. Rows with a null or empty text or a null id
    never match and are always kept. Rows that share an id count as one document with several
    texts, and each gets an output row. Texts are never truncated, and other columns are ignored
    regardless of their names. Empty input returns an empty result.
    """
    if shingle_words < 1 or not 0 < threshold <= 1 or not 0 < recall < 1:
        raise ValueError(
            "shingle_words must be positive, threshold in (0, 1] and recall in (0, 1)"
        )
    min_similarity = Fraction(threshold).limit_denominator(1_000_000)
    compute_signatures = partial(_compute_signatures, width=shingle_words)
    compute_bitmaps = partial(_compute_bitmaps, width=shingle_words)
    sketches = materialize(
        with_batch_columns(
            select_texts(docs),
            lambda: compute_signatures,
            "n_shingles long, digest binary, signature binary",
            ["text"],
        )
    )
    valid_sketches = sketches.filter("doc_id IS NOT NULL AND digest IS NOT NULL")
    distinct_sets = materialize(
        aggregate(
            valid_sketches,
            ["digest", "signature"],
            id="min(doc_id)",
            salts=collect_salts_expr("doc_id"),
        )
    )

    leaves = assign_candidate_leaves(distinct_sets, threshold, recall, leaf_size)
    candidate_texts = select_columns(select_texts(docs), "text", id="doc_id").join(
        broadcast_keys_if_small(select_columns(leaves, "id")), "id", "left_semi"
    )
    texts = materialize(
        with_batch_columns(
            candidate_texts.distinct(),
            lambda: compute_bitmaps,
            "n_shingles long, bitmap binary",
        )
    )
    component_map = _cluster_leaves(
        leaves, texts, tile_size, shingle_words, min_similarity
    )
    free_materialized(leaves, texts)

    components = select_columns(
        _with_component(distinct_sets, component_map), "digest", "component", "salts"
    )
    doc_digests = select_columns(
        sketches,
        "doc_id",
        "text_hash",
        "n_shingles",
        digest="nvl2(doc_id, digest, NULL)",
    )
    return select_columns(
        join_salted(doc_digests, components, ["digest"], "doc_id", "salts", "left"),
        "doc_id",
        "text_hash",
        "n_shingles",
        component_id="coalesce(component, doc_id)",
        kept="coalesce(component = doc_id, true)",
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Return the full row of the document with the minimum id in each group. Repeated rows are deduplicated."""
    kept_docs = drop_rejected(
        docs, find_near_duplicate_groups(docs, shingle_words, threshold)
    )
    has_duplicate_ids = (
        not aggregate(docs, ["doc_id"], copies="count(*)")
        .filter("copies > 1")
        .isEmpty()
    )
    return (
        kept_docs.dropDuplicates(["doc_id", "text"]) if has_duplicate_ids else kept_docs
    )
