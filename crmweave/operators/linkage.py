"""Unsupervised record linkage: estimate the probability that an external and a stored record are the same person.

Implements the Fellegi-Sunter model (JASA 1969), fitted by expectation maximization. Each field
of a candidate pair is assigned an agreement level. The model learns the frequency of each level
among matches and non-matches, and derives the level's match weight from the two.
"""

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame

from crmweave.functions.sql import any_of, array_of, case_when, literal, struct_of
from crmweave.functions.trigrams import jaccard_similarity, trigrams
from crmweave.operators.candidates import (
    MATCH_FIELDS,
    SIMILARITY_THRESHOLD,
    FUZZY_MATCH_FIELDS,
    Blocks,
)
from crmweave.operators.frames import aggregate, with_columns, select_columns, union_all
from crmweave.operators.keyed import lookup
from crmweave.sources.storage import materialize

logger = logging.getLogger(__name__)

AGREEMENT_LEVELS = ("missing", "different", "vague", "similar", "common", "equal")

# A value whose frequency exceeds this multiple of its field's median may be a placeholder.
# Agreement on such a value is only rated ``common``, and disagreement only ``vague``.
COMMON_VALUE_RATIO = 10

# Pseudocounts per agreement level for matches and non-matches. They initialize the model and
# smooth the estimates for levels that are rare in the data.
_MATCH_PRIOR = np.array([0.0, 0.5, 1.0, 1.5, 0.5, 7.5])
_NON_MATCH_PRIOR = np.array([0.0, 7.5, 1.0, 0.5, 1.5, 0.5])
_MAX_ITERATIONS = 5_000


def _agreement_level_expr(field: str) -> str:
    external_value = f"own.{field}"
    stored_value = f"other.{field}"
    is_common = f"{field}_rarity < 1"
    conditions = {
        "missing": f"{external_value} IS NULL OR {stored_value} IS NULL",
        "common": f"{external_value} = {stored_value} AND {is_common}",
        "equal": f"{external_value} = {stored_value}",
    }
    if field in FUZZY_MATCH_FIELDS:
        conditions["similar"] = (
            f"{jaccard_similarity(trigrams(external_value), trigrams(stored_value))} > {SIMILARITY_THRESHOLD}"
        )
    conditions["vague"] = is_common
    return case_when(
        (
            (condition, str(AGREEMENT_LEVELS.index(level)))
            for level, condition in conditions.items()
        ),
        str(AGREEMENT_LEVELS.index("different")),
    )


def _block_baseline_level_expr(field: str) -> str:
    """Return SQL for the agreement level between a row and an unrelated profile in its oversized block."""
    conditions = {
        "common": f"array_contains(fields, '{field}')",
        "missing": f"own.{field} IS NULL",
        "vague": f"{field}_rarity < 1",
    }
    return case_when(
        (
            (condition, str(AGREEMENT_LEVELS.index(level)))
            for level, condition in conditions.items()
        ),
        str(AGREEMENT_LEVELS.index("different")),
    )


def _with_value_frequencies(people_df: DataFrame, blocks_df: DataFrame) -> DataFrame:
    """Add a ``holders`` struct with the number of profiles that share the person's value in each field."""
    counts_expr = struct_of(
        **{
            field: f"max(IF(fields[0] = '{field}', holders, 0))"
            for field in MATCH_FIELDS
        }
    )
    return people_df.join(
        aggregate(blocks_df.filter("size(fields) = 1"), ["id"], holders=counts_expr),
        "id",
    )


def compare_candidates(
    external_df: DataFrame, profiles_df: DataFrame, blocks: Blocks
) -> DataFrame:
    """Compute per-field agreement levels for each candidate pair of external ``id`` and profile ``match_id``.

    A field's ``rarity`` is 1 for ordinary values and decreases with frequency for common ones. It is
    relative to the field's median, so it is unchanged when all frequencies scale with the table.
    An oversized block (``crowd``) has one row with no ``match_id``, representing the ``links`` to all its profiles.
    """
    profile_frequencies_df = _with_value_frequencies(profiles_df, blocks.stored)
    # Exclude placeholders, so that one shared by most profiles cannot determine the median.
    frequency_range = f"BETWEEN 1 AND {blocks.placeholder_above:d}"
    median_exprs = {
        field: f"coalesce(percentile_approx(holders.{field}, 0.5) FILTER (WHERE holders.{field} {frequency_range}), 1)"
        for field in MATCH_FIELDS
    }
    median_frequencies = select_columns(profile_frequencies_df, **median_exprs).first()
    external_structs_df = select_columns(
        _with_value_frequencies(external_df, blocks.outside), "id", own="struct(*)"
    )
    pairs_df = lookup(
        blocks.candidates().join(external_structs_df, "id"),
        select_columns(profile_frequencies_df, match_id="id", other="struct(*)"),
        ["match_id"],
    )

    def compute_agreement_levels(
        df: DataFrame,
        sides: Sequence[str],
        build_level_expr: Callable[[str], str],
        **extra_columns: str,
    ) -> DataFrame:
        count_exprs = (
            f"greatest({', '.join(f'{side}.holders.{field}' for side in sides)}, 1)"
            for field in MATCH_FIELDS
        )
        rarity_exprs = {
            f"{field}_rarity": f"least(1D, {COMMON_VALUE_RATIO * median} / {count_expr})"
            for field, median, count_expr in zip(
                MATCH_FIELDS, median_frequencies, count_exprs
            )
        }
        return select_columns(
            with_columns(df, **rarity_exprs),
            "id",
            *rarity_exprs,
            **extra_columns,
            **{field: build_level_expr(field) for field in MATCH_FIELDS},
        )

    pair_levels_df = compute_agreement_levels(
        pairs_df,
        ["own", "other"],
        _agreement_level_expr,
        match_id="match_id",
        equal_rows="other.equal_rows",
        links="1L",
    )
    block_levels_df = compute_agreement_levels(
        blocks.crowds().join(external_structs_df, "id"),
        ["own"],
        _block_baseline_level_expr,
        crowd="crowd",
        links="holders",
    )
    return materialize(union_all([pair_levels_df, block_levels_df]))


@dataclass(frozen=True)
class LinkageModel:
    """The prior log odds of a match, and the match weight for each field and agreement level."""

    base: float
    weights: dict[str, dict[str, float]]

    def confidence(self) -> str:
        """Return SQL for the match probability of a row from ``compare_candidates``.

        The weight for agreement on a common value decreases towards zero as its frequency grows.
        """
        field_terms = []
        for field, level_weights in self.weights.items():
            weight_exprs = {
                level: literal(weight) for level, weight in level_weights.items()
            }
            weight_exprs["common"] = (
                f"log1p(expm1({weight_exprs['common']}) * {field}_rarity)"
            )
            field_terms.append(f"{array_of(weight_exprs.values())}[{field}]")
        return f"1 / (1 + exp(-({literal(self.base)} + {' + '.join(field_terms)})))"


def _compute_level_weights(
    match_counts: np.ndarray, non_match_counts: np.ndarray
) -> np.ndarray:
    """Compute the match/non-match log likelihood ratio per field and level. Missing values get zero weight."""
    smoothed_matches = (match_counts + _MATCH_PRIOR)[:, 1:]
    smoothed_non_matches = (non_match_counts + _NON_MATCH_PRIOR)[:, 1:]
    likelihood_ratios = (
        smoothed_matches / smoothed_matches.sum(axis=1, keepdims=True)
    ) / (smoothed_non_matches / smoothed_non_matches.sum(axis=1, keepdims=True))
    return np.pad(np.log(likelihood_ratios), ((0, 0), (1, 0)))


def fit_linkage_model(comparisons_df: DataFrame) -> LinkageModel:
    """Fit the model to the output of ``compare_candidates``.

    Spark counts the pairs per agreement pattern. There are at most 6^4 patterns regardless of the
    number of pairs, and the EM iterations need only those counts.

    Pairs that agree only on common values are weighted by rarity. Otherwise they can be numerous
    enough to dominate one class, leaving colleagues in the other class with the true matches.
    """
    has_strong_agreement = any_of(
        f"{field} IN ({AGREEMENT_LEVELS.index('similar')}, {AGREEMENT_LEVELS.index('equal')})"
        for field in MATCH_FIELDS
    )
    rarity_expr = " * ".join(
        f"IF({field} = {AGREEMENT_LEVELS.index('common')}, {field}_rarity, 1)"
        for field in MATCH_FIELDS
    )
    # Cast to decimal so the sum does not depend on row order.
    weight_expr = (
        f"CAST(links * IF({has_strong_agreement}, 1, {rarity_expr}) AS decimal(26, 12))"
    )
    pattern_rows = (
        aggregate(
            comparisons_df, MATCH_FIELDS, pairs=f"bigint(ceil(sum({weight_expr})))"
        )
        .orderBy(*MATCH_FIELDS)
        .collect()
    )
    pattern_matrix = np.array(pattern_rows, dtype=np.int64).reshape(
        -1, len(MATCH_FIELDS) + 1
    )
    one_hot_levels = np.eye(len(AGREEMENT_LEVELS))[pattern_matrix[:, :-1]]
    pair_counts = pattern_matrix[:, -1]
    zero_counts = np.zeros(one_hot_levels.shape[1:])
    prior_log_odds, weights = 0.0, _compute_level_weights(zero_counts, zero_counts)
    for _ in range(_MAX_ITERATIONS):
        expected_matches = pair_counts / (
            1 + np.exp(-prior_log_odds - (one_hot_levels * weights).sum(axis=(1, 2)))
        )
        expected_non_matches = pair_counts - expected_matches
        prior_log_odds = float(
            np.log((expected_matches.sum() + 1) / (expected_non_matches.sum() + 1))
        )
        previous_weights, weights = weights, _compute_level_weights(
            np.tensordot(expected_matches, one_hot_levels, 1),
            np.tensordot(expected_non_matches, one_hot_levels, 1),
        )
        if np.allclose(previous_weights, weights, atol=1e-6):
            break
    else:
        logger.warning(
            "the linkage model had not settled after %d rounds", _MAX_ITERATIONS
        )
    return LinkageModel(
        prior_log_odds,
        {
            field: dict(zip(AGREEMENT_LEVELS, row.tolist()))
            for field, row in zip(MATCH_FIELDS, weights)
        },
    )
