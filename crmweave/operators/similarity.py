"""Trigram similarity joins: exact self-joins, and approximate two-table joins using MinHash (Broder, 1997)."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from crmweave.functions.sql import array_of, join_identifiers, quoted
from crmweave.operators.frames import aggregate, with_columns, select_columns, union_all
from crmweave.operators.keyed import top_n_per_key
from crmweave.operators.pairing import TILE_ROWS, join_blocks
from crmweave.operators.prefix_filter import find_candidate_pairs
from crmweave.operators.trigram_sets import (
    BITMAP_EXPRS,
    BITMAP_OVERLAP_BOUND,
    PAIR_SIZE_SUM,
    SimilarityThreshold,
    explode_tokens,
    build_trigram_sets,
    verified,
)
from crmweave.sources.storage import materialize

# A pair with similarity s shares an LSH bucket with probability 1 - (1 - s^4)^32: 98.8% at 0.6, 99.98% at 0.7.
MINHASH_BANDS = 32
MINHASH_ROWS = 4
_BANDS_PER_ROW = 8


def _find_pairs_exact(
    df: DataFrame,
    text_column: str,
    cutoff: SimilarityThreshold,
    blocking_keys: Sequence[str],
    tile_rows: int,
    best: int | None = None,
) -> DataFrame:
    """Return all similar pairs or, if ``best`` is set, at least the top ``best`` pairs for each row."""
    scope_expr = f"struct({join_identifiers(blocking_keys)})" if blocking_keys else "0"
    trigram_sets = build_trigram_sets(
        select_columns(df, row="struct(*)", scope=scope_expr, text=quoted(text_column))
    )
    pairs_df = verified(
        find_candidate_pairs(trigram_sets, cutoff, tile_rows, best),
        trigram_sets,
        cutoff,
    ).filter("l.scope = r.scope")
    return select_columns(
        pairs_df, "exact_similarity", "similarity", a="l.row", b="r.row"
    )


def find_similar_pairs(
    df: DataFrame,
    text_column: str,
    threshold: float,
    blocking_keys: Sequence[str] = (),
    tile_rows: int = TILE_ROWS,
    inclusive: bool = False,
) -> DataFrame:
    """Return each unordered pair of rows whose ``text_column`` similarity exceeds ``threshold``, exactly once.

    Rows are paired only if they match on ``blocking_keys``. The result contains both rows as
    structs ``a`` and ``b``, their ``exact_similarity``, and ``similarity`` to three decimals.
    If ``inclusive`` is set, pairs exactly at the threshold are included.
    Deduplicate the input strings first, or all copies of a string will pair with each other.
    """
    return _find_pairs_exact(
        df,
        text_column,
        SimilarityThreshold(threshold, inclusive),
        blocking_keys,
        tile_rows,
    )


def find_nearest_neighbors(
    df: DataFrame,
    text_column: str,
    threshold: float,
    k: int,
    blocking_keys: Sequence[str] = (),
    tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """For each row ``a``, return the ``k`` most similar rows ``b`` above the threshold, with their ``rank``.

    Ties are broken by ``text_column``.
    """
    pairs_df = _find_pairs_exact(
        df,
        text_column,
        SimilarityThreshold(threshold),
        blocking_keys,
        tile_rows,
        best=k,
    )
    directed_df = pairs_df.selectExpr(
        "exact_similarity",
        "similarity",
        "inline(array(struct(a, b), struct(b AS a, a AS b)))",
    )
    return top_n_per_key(
        directed_df, ["a"], f"exact_similarity DESC, b.{quoted(text_column)}", k, "rank"
    )


def _build_minhash_entries(trigram_sets: DataFrame) -> DataFrame:
    """Return one row per string and LSH band. Bands are computed a few per row to keep generated code small."""
    first_bands_expr = array_of(map(str, range(0, MINHASH_BANDS, _BANDS_PER_ROW)))
    tokens_df = with_columns(
        explode_tokens(trigram_sets, "is_left"),
        first_band=f"explode({first_bands_expr})",
    )

    def band_hash_expr(band_expr: str) -> str:
        minhash_exprs = (
            f"min(hash(({band_expr}) * {MINHASH_ROWS} + {row}, mixed))"
            for row in range(MINHASH_ROWS)
        )
        return f"xxhash64({', '.join(minhash_exprs)})"

    blocks_expr = array_of(
        band_hash_expr(f"first_band + {offset}") for offset in range(_BANDS_PER_ROW)
    )
    signatures_df = aggregate(
        tokens_df,
        ["id", "is_left", "first_band"],
        size="CAST(count(*) AS int)",
        blocks=blocks_expr,
        **BITMAP_EXPRS,
    )
    return with_columns(materialize(signatures_df), block="explode(blocks)").drop(
        "blocks", "first_band"
    )


def find_approximate_matches(
    left_df: DataFrame,
    left_column: str,
    right_df: DataFrame,
    right_column: str,
    threshold: float,
    tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """Use MinHash LSH to find nearly all pairs of left row ``a`` and right row ``b`` above ``threshold``.

    Candidates are verified, so there are no false positives. Identical trigram sets always match.
    The bands are tuned for thresholds of 0.6 and above; recall drops below that.
    """
    cutoff = SimilarityThreshold(threshold)
    input_dfs = [
        select_columns(
            left_df, a="struct(*)", text=quoted(left_column), is_left="true"
        ),
        select_columns(
            right_df, b="struct(*)", text=quoted(right_column), is_left="false"
        ),
    ]
    trigram_sets = build_trigram_sets(union_all(input_dfs))
    entries_df = _build_minhash_entries(trigram_sets)
    candidate_filter = cutoff.passed_by(BITMAP_OVERLAP_BOUND, PAIR_SIZE_SUM)
    candidates_df = join_blocks(
        entries_df.filter("is_left"),
        entries_df.filter("NOT is_left"),
        candidate_filter,
        tile_rows,
    )
    pairs_df = verified(
        select_columns(candidates_df, l_id="l.id", r_id="r.id"), trigram_sets, cutoff
    )
    return select_columns(pairs_df, "exact_similarity", "similarity", a="l.a", b="r.b")
