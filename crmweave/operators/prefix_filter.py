"""Generate candidate pairs for a text similarity join without comparing all pairs.

Two similar texts must share one of their rarest trigrams, so they are only compared in *blocks* keyed
on those (prefix filtering: Chaudhuri, Ganti and Kaushik, ICDE 2006, with the positional bound of
Xiao, Wang, Lin and Yu, WWW 2008). An *entry* is a text's row in one block.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, desc

from crmweave.functions.sql import all_of, array_of
from crmweave.functions.trigrams import jaccard_similarity
from crmweave.operators.frames import aggregate, with_columns, select_columns, union_all
from crmweave.operators.keyed import lookup, top_n_per_key
from crmweave.operators.pairing import (
    SelfJoinSpec,
    compute_block_sizes,
    plan_skewed_block_grids,
    join_blocks,
    join_tiles,
)
from crmweave.operators.trigram_sets import (
    BITMAP_EXPRS,
    BITMAP_OVERLAP_BOUND,
    PAIR_SIZE_SUM,
    SimilarityThreshold,
    explode_tokens,
)
from crmweave.sources.storage import materialize, materialize_measured

# Only this many of the most frequent trigrams are ranked, which bounds the broadcast size. All others
# are treated as equally rare; the ranking affects performance but never the result.
MAX_RANKED_TRIGRAMS = 200_000

# A skewed block is split by the next shared trigram until its blocking key has this many trigrams.
MAX_BLOCK_DEPTH = 3

_OVERLAP_UPPER_BOUND = f"least({BITMAP_OVERLAP_BOUND}, l.reach, r.reach)"

# Canonical pair ordering: keeps only one of (a, b) and (b, a).
_RIGHT_IS_SMALLER = "r.size < l.size OR (r.size = l.size AND r.id < l.id)"

_ENTRY_COLUMNS = ("block", "id", "size", "reach", "last_skipped", *BITMAP_EXPRS)


def _sort_tokens_by_frequency(token_sets: DataFrame) -> DataFrame:
    """Compute each text's bitmap and sort its tokens by global frequency, rarest first."""
    frequencies = aggregate(
        token_sets.selectExpr("explode(tokens) AS token"),
        ["token"],
        frequency="count(*)",
    )
    ranked = frequencies.orderBy(desc("frequency"), "token").limit(MAX_RANKED_TRIGRAMS)
    return materialize(
        aggregate(
            explode_tokens(token_sets, "scope").join(
                broadcast(ranked), "token", "left"
            ),
            ["id"],
            block="first(xxhash64(scope))",
            size="CAST(count(*) AS int)",
            tokens="sort_array(collect_list(struct(frequency, token))).token",
            **BITMAP_EXPRS,
        )
    )


def _extend_blocks(
    entries: DataFrame, depth: int, threshold: SimilarityThreshold
) -> DataFrame:
    """Extend each entry's blocking key from ``depth`` to ``depth`` + 1 trigrams.

    Two texts are compared in the block of their first shared trigrams. Each trigram that an entry
    skips is therefore not shared and lowers its ``reach``, the upper bound on its overlap. Skipping
    stops when that bound is too low to pass the threshold. Two entries with the same
    ``last_skipped`` have already been compared in another block.
    """
    offset = f"size - reach + {depth}"
    prefix_tokens = (
        f"slice(tokens, {offset} + 1, reach - {threshold.most_shared_in_vain('size')})"
    )
    return with_columns(
        entries.selectExpr("*", f"posexplode({prefix_tokens}) AS (skipped, token)"),
        block="xxhash64(block, token)",
        reach="reach - skipped",
        last_skipped=f"IF(skipped = 0, last_skipped, tokens[{offset} + skipped - 1])",
    ).drop("skipped", "token")


def _crowded(
    entries: DataFrame, threshold: SimilarityThreshold, tile_rows: int
) -> DataFrame | None:
    right_count_expr = f"IF(min(last_skipped) = max(last_skipped), 0, count_if({threshold.can_be_smaller_side()}))"
    return plan_skewed_block_grids(
        aggregate(
            entries, ["block"], left_rows="count(*)", right_rows=right_count_expr
        ),
        tile_rows,
    )


def _split_skewed_blocks(
    entries: DataFrame, grids: DataFrame, depth: int, threshold: SimilarityThreshold
) -> tuple[DataFrame, DataFrame]:
    """Return the entries that keep their block, and the entries of skewed blocks rekeyed with one more trigram."""
    joined = lookup(entries, grids, ["block"]).filter("grid_columns IS DISTINCT FROM 0")
    # Very short texts can be similar without sharing another trigram, so they also keep their current block.
    retained = joined.filter(
        f"grid_rows IS NULL OR {threshold.most_shared_in_vain('size')} < {depth}"
    )
    skewed = select_columns(joined.filter("grid_rows IS NOT NULL"), *entries.columns)
    return select_columns(retained, *entries.columns), _extend_blocks(
        skewed, depth, threshold
    )


def _compute_similarity_lower_bounds(token_sets: DataFrame, top_k: int) -> DataFrame:
    """Compute a similarity lower bound (``floor``) for the ``top_k`` matches of each ``id`` from its alphabetical neighbors."""
    partitioned = with_columns(
        select_columns(token_sets, "id", "scope", "text", "tokens").repartitionByRange(
            "text"
        ),
        part="spark_partition_id()",
    )
    over_clause = "OVER (PARTITION BY part, scope ORDER BY text, id)"
    neighbors = array_of(
        f"{window_func}(tokens, {offset + 1}) {over_clause}"
        for window_func in ("lag", "lead")
        for offset in range(top_k)
    )
    similarities = (
        f"transform(neighbors, other -> {jaccard_similarity('tokens', 'other')})"
    )
    return materialize(
        select_columns(
            with_columns(partitioned, neighbors=neighbors),
            "id",
            floor=f"sort_array({similarities})[{top_k}]",
        )
    )


def _candidate_condition(threshold: SimilarityThreshold, *extra_conditions: str) -> str:
    return all_of(
        [
            threshold.passed_by(_OVERLAP_UPPER_BOUND, PAIR_SIZE_SUM),
            "l.last_skipped <> r.last_skipped",
            *extra_conditions,
        ]
    )


def _find_all_candidates(
    entries: DataFrame,
    grids: DataFrame | None,
    threshold: SimilarityThreshold,
    tile_rows: int,
) -> DataFrame:
    """Return candidate entry pairs covering every similar pair. Blocks that remain skewed after splitting are tiled."""
    retained_parts = []
    while grids is not None and len(retained_parts) + 1 < MAX_BLOCK_DEPTH:
        retained, entries = _split_skewed_blocks(
            entries, grids, len(retained_parts) + 1, threshold
        )
        retained_parts.append(retained)
        grids = _crowded(entries, threshold, tile_rows)
    entries = select_columns(union_all([*retained_parts, entries]), *_ENTRY_COLUMNS)
    smaller_side = SelfJoinSpec(
        threshold.can_be_smaller_side(), threshold.largest_partner()
    )
    return join_tiles(
        entries, smaller_side, grids, _candidate_condition(threshold, _RIGHT_IS_SMALLER)
    )


def _find_top_k_candidates(
    entries: DataFrame, grids: DataFrame, threshold: SimilarityThreshold, tile_rows: int
) -> DataFrame:
    """Return candidate entry pairs covering every similar pair that meets either text's lower bound (``floor``).

    Near-duplicates skew the blocks of their shared trigrams, and nearly all their pairs are similar.
    However, most have closer matches under rarer trigrams, which only a shorter text could outscore.
    A skewed block is therefore split by set size first, and each entry probes only the sizes that could
    meet its lower bound. Only blocks with many probes and many targets are split by further trigrams.
    """
    joined = lookup(entries, grids, ["block"]).filter("grid_columns IS DISTINCT FROM 0")
    entries, (max_set_size,) = materialize_measured(
        select_columns(joined, *entries.columns, crowded="grid_rows IS NOT NULL"),
        largest="coalesce(max(size), 0)",
    )
    max_match_size = f"least({max_set_size}, floor(reach - size + try_divide(reach, greatest(floor, {threshold.value})) + 1e-6))"
    min_match_size = f"greatest({threshold.most_shared_in_vain('size')} + 1, ceil(floor * size - 1e-6))"
    match_sizes = f"IF({min_match_size} <= {max_match_size}, sequence(int({min_match_size}), int({max_match_size})), array())"
    probes = with_columns(
        entries, sought=f"explode(IF(crowded, {match_sizes}, array(0)))"
    )
    probes = with_columns(probes, block="xxhash64(block, sought)")
    targets = with_columns(
        entries.filter(f"crowded OR {threshold.can_be_smaller_side()}"),
        block="xxhash64(block, IF(crowded, size, 0))",
    )
    left, right = [], []
    for depth in range(1, MAX_BLOCK_DEPTH):
        block_sizes = compute_block_sizes(
            probes.filter("crowded"), targets.filter("crowded")
        )
        dense_grids = plan_skewed_block_grids(
            block_sizes.filter(f"least(left_rows, right_rows) > {tile_rows:d}"),
            tile_rows,
        )
        if dense_grids is None:
            break
        (retained_probes, probes), (retained_targets, targets) = (
            _split_skewed_blocks(side, dense_grids, depth, threshold)
            for side in (probes, targets)
        )
        left, right, probes = (
            [*left, retained_probes],
            [*right, retained_targets],
            probes.filter(f"sought <= {max_match_size}"),
        )
    lower_bound = "IF(l.crowded, l.floor, least(l.floor, r.floor))"
    meets_lower_bound = f"{_OVERLAP_UPPER_BOUND} / ({PAIR_SIZE_SUM} - {_OVERLAP_UPPER_BOUND}) >= {lower_bound}"
    join_condition = _candidate_condition(
        threshold,
        "l.id <> r.id",
        f"l.crowded OR {_RIGHT_IS_SMALLER}",
        meets_lower_bound,
    )
    return join_blocks(
        union_all([*left, probes]),
        union_all([*right, targets]),
        join_condition,
        tile_rows,
    )


def _cap_duplicate_sets(
    token_sets: DataFrame, top_k: int
) -> tuple[DataFrame, DataFrame]:
    """Return the first ``top_k`` + 1 texts per trigram set, and pairs linking each remaining duplicate to them.

    A remaining duplicate cannot be in any text's top k, and its own best matches are the representatives of its set.
    """
    normalized = with_columns(token_sets, tokens="sort_array(tokens)")
    representatives = materialize(
        top_n_per_key(normalized, ["scope", "tokens"], "text, id", top_k + 1, "place")
    )
    capped_groups = aggregate(
        representatives, ["scope", "tokens"], leaders="collect_list(id)"
    ).filter(f"size(leaders) > {top_k:d}")
    duplicates = lookup(normalized, capped_groups, ["scope", "tokens"], "inner").filter(
        "NOT array_contains(leaders, id)"
    )
    return representatives, select_columns(
        duplicates, l_id="id", r_id="explode(leaders)"
    )


def find_candidate_pairs(
    token_sets: DataFrame,
    threshold: SimilarityThreshold,
    tile_rows: int,
    top_k: int | None = None,
) -> DataFrame:
    """Return (``l_id``, ``r_id``) candidates, possibly with duplicates, covering all similar pairs within a ``scope``.

    If ``top_k`` is set, only each text's ``top_k`` most similar matches are guaranteed to be included.
    """
    id_exprs = {"l_id": "least(l.id, r.id)", "r_id": "greatest(l.id, r.id)"}
    entries = _extend_blocks(
        with_columns(
            _sort_tokens_by_frequency(token_sets), reach="size", last_skipped="id"
        ),
        0,
        threshold,
    )
    grids = _crowded(entries, threshold, tile_rows)
    if top_k is None or grids is None:
        return select_columns(
            _find_all_candidates(entries, grids, threshold, tile_rows), **id_exprs
        )
    representatives, duplicate_pairs = _cap_duplicate_sets(token_sets, top_k)
    bounded_entries = entries.join(
        _compute_similarity_lower_bounds(representatives, top_k), "id"
    )
    return select_columns(
        _find_top_k_candidates(bounded_entries, grids, threshold, tile_rows), **id_exprs
    ).unionByName(duplicate_pairs)
