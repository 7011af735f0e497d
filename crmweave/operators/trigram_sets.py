"""Trigram sets and Jaccard similarity predicates for text similarity joins.

Cheap overlap bounds prune most candidate pairs in the join condition; the bitmap filter follows Sandes,
Teodoro and Melo, Information Systems 2020. Only the remaining pairs need an exact set intersection.
"""

from fractions import Fraction

from pyspark.sql import DataFrame

from crmweave.functions.sql import literal
from crmweave.functions.trigrams import rounded_similarity, trigrams
from crmweave.operators.frames import (
    with_columns,
    with_columns_no_inline,
    select_columns,
    repartition_across_cores,
)
from crmweave.operators.keyed import lookup
from crmweave.sources.storage import materialize

# Aggregate expressions that hash a text's trigrams into a 256-bit bitmap (four 64-bit words).
BITMAP_EXPRS = {
    f"bits_{word}": f"bit_or(IF(shiftright(mixed, 6) & 3 = {word}, shiftleft(1L, mixed & 63), 0L))"
    for word in range(4)
}

# Upper bound on the overlap of entries ``l`` and ``r``: each differing bit implies a trigram in only one set.
_HAMMING_DISTANCE = " + ".join(
    f"bit_count(l.{word} ^ r.{word})" for word in BITMAP_EXPRS
)
PAIR_SIZE_SUM = "l.size + r.size"
BITMAP_OVERLAP_BOUND = f"shiftright({PAIR_SIZE_SUM} - ({_HAMMING_DISTANCE}), 1)"


class SimilarityThreshold:
    """SQL expressions for a Jaccard similarity threshold, using integer arithmetic so that ties are exact.

    A similarity passes if it is above the threshold or, with ``inclusive``, equal to it.
    """

    def __init__(self, threshold: float, inclusive: bool = False):
        if not (0 < threshold <= 1 if inclusive else 0 <= threshold < 1):
            raise ValueError(
                f"the threshold must lie between 0 and 1 and exclude something, not {threshold}"
            )
        self._slack = int(inclusive)
        self._top, self._bottom = (
            Fraction(threshold).limit_denominator(10**6).as_integer_ratio()
        )
        self.value = literal(self._top / self._bottom)

    def most_shared_in_vain(self, size: str) -> str:
        """Return an expression for the largest overlap at which a set of ``size`` can never pass the threshold."""
        return (
            f"CAST(({self._top}L * {size} - {self._slack}) DIV {self._bottom} AS int)"
        )

    def passed_by(self, overlap: str, size_sum: str) -> str:
        """Return a predicate for whether two sets pass the threshold, given their overlap and summed sizes."""
        return f"({self._top + self._bottom}L * ({overlap}) + {self._slack} > {self._top}L * ({size_sum}))"

    def can_be_smaller_side(self) -> str:
        """Return a predicate for whether an entry's overlap bound (``reach``) can match an equal or larger set."""
        return self.passed_by("reach", "2 * size")

    def largest_partner(self) -> str:
        """Return a sort key that never orders an entry before a smaller one that it could match.

        The key is a fixed multiple of the lesser of the entry's size and the size of the other set
        at which the entry's overlap bound (``reach``) stops passing the threshold.
        """
        return f"least({self._top}L * size, {self._top + self._bottom}L * reach + {self._slack} - {self._top}L * size)"


def build_trigram_sets(df: DataFrame) -> DataFrame:
    """Add an ``id`` and the trigrams of ``text`` as 64-bit ``tokens``, then materialize to keep the ids stable."""
    tokens_expr = f"transform({trigrams('text')}, piece -> xxhash64(piece))"
    return materialize(
        with_columns(
            repartition_across_cores(df, "text"),
            id="monotonically_increasing_id()",
            tokens=tokens_expr,
        )
    )


def explode_tokens(trigram_sets: DataFrame, passthrough_column: str) -> DataFrame:
    """Explode to one row per trigram, partitioned by ``id`` so that regrouping by text needs no shuffle."""
    tokens = repartition_across_cores(
        select_columns(trigram_sets, "id", passthrough_column, "tokens"), "id"
    ).selectExpr("id", passthrough_column, "explode(tokens) AS token")
    return with_columns(tokens, mixed="hash(token)")


def verified(
    candidates: DataFrame, trigram_sets: DataFrame, threshold: SimilarityThreshold
) -> DataFrame:
    """Return the distinct candidate pairs (``l_id``, ``r_id``) whose exact similarity passes the threshold.

    Each pair includes its rows from ``trigram_sets`` as the structs ``l`` and ``r``.
    """
    pairs = candidates.distinct()
    for side in "lr":
        pairs = lookup(
            pairs,
            select_columns(
                trigram_sets.drop("text"), **{f"{side}_id": "id", side: "struct(*)"}
            ),
            [f"{side}_id"],
            "inner",
        )
    with_overlap = with_columns_no_inline(
        pairs,
        shared="size(array_intersect(l.tokens, r.tokens))",
        both_sizes="size(l.tokens) + size(r.tokens)",
    )
    return with_columns(
        with_overlap.filter(threshold.passed_by("shared", "both_sizes")),
        exact_similarity="shared / (both_sizes - shared)",
        similarity=rounded_similarity("shared", "(both_sizes - shared)"),
    )
