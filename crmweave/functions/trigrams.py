"""String similarity based on the overlap of character trigrams."""

from crmweave.functions.sql import literal


def trigrams(text: str) -> str:
    """Extract distinct trigrams, padding each word with two leading spaces and one trailing space."""
    word_pattern = literal(r"[\p{L}\p{N}]+")
    padded = f"concat('  ', array_join(regexp_extract_all({text}, {word_pattern}, 0), '  '), ' ')"
    # Match a trigram at every position, except where it would end in a word's two-space leading padding.
    trigram_pattern = literal(r"(?!.  )(?=(...)).")
    return f"array_distinct(regexp_extract_all({padded}, {trigram_pattern}, 1))"


def jaccard_similarity(left: str, right: str) -> str:
    """Compute the Jaccard similarity of two arrays, returning 0 if both are empty."""
    intersection_size = f"array_size(array_intersect({left}, {right}))"
    return f"coalesce(try_divide({intersection_size}, array_size(array_union({left}, {right}))), 0D)"


def rounded_similarity(intersection_size: str, union_size: str) -> str:
    """Round intersection over union to three decimals, using decimal arithmetic for exact half-even rounding."""
    return f"CAST(bround(CAST({intersection_size} AS decimal(10, 0)) / {union_size}, 3) AS double)"
