"""Reject documents that are statistical outliers for their language and source, using only Spark SQL."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from crmweave.functions.sql import literal
from crmweave.llm.documents import WORD_PATTERN, select_texts
from crmweave.llm.robust import CovarianceFit
from crmweave.operators.frames import with_columns, select_columns
from crmweave.sources.storage import materialize

_SYMBOL_PATTERN = literal("[#*$%&|<>]")
# Matches a word from its first character that is not a lowercase letter, caseless letter or combining mark.
_MARKED_WORD_PATTERN = literal(
    r"[^a-z\x20\x09-\x0D\p{Ll}\p{Lo}\p{M}][^\x20\x09-\x0D]*+"
)

# Repetition ratios are noisy for short texts: one duplicate is already a third of a three-line text.
# Smooth them by adding this many lines and words to the denominators.
_SMOOTHING_LINES = 10
_SMOOTHING_WORDS = 100

# Features of the outlier model. A log transform and a smoothed logit make the first two approximately normal.
QUALITY_METRICS = {
    "word_length": "ln(try_divide(word_chars, n_words))",
    "marked_words": "ln(try_divide(n_marked_words + n_words / 100, n_words - n_marked_words + n_words / 100))",
    "symbols": "log1p(try_divide(n_symbols, n_words))",
    "dup_lines": f"n_dup_lines / (n_lines + {_SMOOTHING_LINES})",
    "repeat_words": f"n_repeat_words / (n_words + {_SMOOTHING_WORDS})",
}

# Resolution (minimum scale) of each metric. The first two vary far more than this in any source. The others are
# zero in most plain prose, which leaves no spread to estimate; the resolutions only matter in that case.
DEFAULT_FIT = CovarianceFit(
    {
        "word_length": 0.01,
        "marked_words": 0.05,
        "symbols": 0.025,
        "dup_lines": 0.04,
        "repeat_words": 0.04,
    }
)


def _filter_duplicate_keys(array_expr: str, key: Callable[[str], str]) -> str:
    """Build a SQL expression that filters a sorted array to the items whose key occurs more than once."""
    prev_key = key(f"get({array_expr}, i - 1)")
    next_key = key(f"get({array_expr}, i + 1)")
    return f"filter({array_expr}, (item, i) -> {key('item')} = {prev_key} OR {key('item')} = {next_key})"


def _with_repeated_trigrams(df: DataFrame) -> DataFrame:
    """Add ``repeats``: the trigrams of ``words`` that occur more than once, each with its position (``place``).

    Candidates are found by sorting longs that pack a trigram's hash and position. Only those are sorted as strings.
    """
    positions = "IF(size(words) < 3, array(), sequence(0, size(words) - 3))"
    trigram = "words[at], words[at + 1], words[at + 2]"
    df = with_columns(
        df,
        hashed=f"sort_array(transform({positions}, at -> shiftleft(bigint(hash({trigram})), 32) | at))",
    )
    candidates = _filter_duplicate_keys(
        "hashed", lambda item: f"shiftright({item}, 32)"
    )
    candidate_positions = (
        f"transform({candidates}, suspect -> int(suspect & 2147483647))"
    )
    candidate_trigrams = f"transform({candidate_positions}, at -> struct(concat_ws(' ', {trigram}) AS spelling, at AS place))"
    df = with_columns(df, spelled=f"sort_array({candidate_trigrams})")
    return with_columns(
        df, repeats=_filter_duplicate_keys("spelled", lambda item: f"{item}.spelling")
    )


def text_statistics(docs: DataFrame, passthrough_cols: Sequence[str] = ()) -> DataFrame:
    """Compute counts over each full text, preserving ``passthrough_cols``. All counts are 0 for a null or empty text.

    ``n_lines`` counts lines that contain a word, and ``n_dup_lines`` those that duplicate an earlier line.
    ``n_repeat_words`` counts the words covered by trigrams that occur more than once in the text,
    and ``n_marked_words`` counts words that contain an uppercase letter, a digit or punctuation.
    """
    tokenized = with_columns(
        select_texts(docs, *passthrough_cols),
        words=f"regexp_extract_all(text, {WORD_PATTERN}, 0)",
        lines=f"filter(split(text, '\\n'), line -> line RLIKE {WORD_PATTERN})",
    )
    return select_columns(
        _with_repeated_trigrams(tokenized),
        "doc_id",
        "text_hash",
        *passthrough_cols,
        n_words="bigint(size(words))",
        word_chars="bigint(length(concat_ws('', words)))",
        n_symbols=f"bigint(regexp_count(text, {_SYMBOL_PATTERN}))",
        n_marked_words=f"bigint(regexp_count(text, {_MARKED_WORD_PATTERN}))",
        n_lines="bigint(size(lines))",
        n_dup_lines="bigint(size(lines) - size(array_distinct(lines)))",
        n_repeat_words="bigint(size(array_distinct(flatten(transform(repeats.place, at -> sequence(at, at + 2))))))",
    )


def apply_quality_rules(
    docs: DataFrame,
    groups: Sequence[str] = ("lang", "source"),
    min_words: int = 50,
    max_repeat_percent: int = 50,
    fit: CovarianceFit = DEFAULT_FIT,
) -> DataFrame:
    """Return each row's ``text_statistics`` with ``base_failed``, its squared robust ``distance`` and ``kept``.

    A text fails the base rules if it is too short or too repetitive; null and empty texts always fail.
    A model is fitted per group on the remaining texts, and those strictly above ``fit.limit`` are rejected.
    The smaller a source is, the more its model is shrunk toward its language's, and likewise a language's
    toward the corpus model. A null language or source forms its own group. Texts are never truncated, and
    other columns are ignored regardless of their names. Duplicate texts within a group count once in the
    fit and get the same result. Empty input returns an empty result.
    """
    statistics = with_columns(
        materialize(text_statistics(docs, groups)),
        base_failed=f"n_words < {max(min_words, 1):d} OR 100 * n_repeat_words > {max_repeat_percent:d} * n_words",
        **QUALITY_METRICS,
    )
    scored = fit.distances(
        statistics,
        groups,
        "NOT base_failed",
        "xxhash64(doc_id, text_hash)",
        "text_hash",
    )
    return with_columns(
        scored.drop(*QUALITY_METRICS),
        kept=f"NOT base_failed AND distance <= {literal(fit.limit)}",
    )
