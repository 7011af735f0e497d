"""Match records between two tables on equal keys."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from crmweave.functions.names import COMPANY_COLUMNS, normalize_company_name
from crmweave.functions.sql import array_of, literal, quoted, struct_of
from crmweave.functions.text import folded
from crmweave.operators.frames import aggregate, with_columns, require_columns
from crmweave.operators.keyed import salted_lookup
from crmweave.operators.pairing import TILE_ROWS, join_blocks

MATCH_MODES = ("exact", "normalized")

# The (left field, right field) pairs to compare.
FieldPairs = Sequence[tuple[str, str]]

_MATCH_KEYS = ["rule", "key"]


def validate_field_pairs(
    left_df: DataFrame, right_df: DataFrame, field_pairs: FieldPairs, mode: str
) -> None:
    """Raise ``ValueError`` if the mode or any field is unknown, or if no field pairs are given."""
    if mode not in MATCH_MODES:
        raise ValueError(f"mode must be one of {', '.join(MATCH_MODES)}, not {mode!r}")
    if not field_pairs:
        raise ValueError("choose at least one pair of fields")
    require_columns(left_df, [pair[0] for pair in field_pairs])
    require_columns(right_df, [pair[1] for pair in field_pairs])


def is_company_comparison(field_pair: tuple[str, str], mode: str) -> bool:
    """Return whether a pair of fields is compared as normalized company names."""
    return mode == "normalized" and any(
        field in COMPANY_COLUMNS for field in field_pair
    )


def match_key_expr(field: str, as_company: bool = False) -> str:
    """Return SQL for a field's normalized match key. Empty keys become null so they never match."""
    string_expr = f"CAST({quoted(field)} AS string)"
    return f"nullif({normalize_company_name(string_expr) if as_company else folded(string_expr)}, '')"


def build_match_keys(
    df: DataFrame,
    rules: Mapping[str, Sequence[str]],
    passthrough_columns: Sequence[str] = (),
) -> DataFrame:
    """Return one row per record and ``rule``, with the rule's expressions evaluated into a ``key`` array.

    Rows are dropped if any part of the key is null.
    """
    key_structs = array_of(
        struct_of(rule=literal(name), key=array_of(key_exprs))
        for name, key_exprs in rules.items()
    )
    keyed_df = df.selectExpr(
        *map(quoted, dict.fromkeys(["id", *passthrough_columns])),
        f"inline({key_structs})",
    )
    return keyed_df.filter("forall(key, part -> part IS NOT NULL)")


def find_matching_pairs(
    left_df: DataFrame, right_df: DataFrame, tile_rows: int = TILE_ROWS
) -> DataFrame:
    """Join two ``build_match_keys`` results on rule and key, returning each pair of rows as ``l`` and ``r``.

    A key repeated on both sides yields the Cartesian product of its rows. That work is distributed evenly,
    but when placeholders are common, ``count_matches`` summarizes the same matches in one row per record.
    """
    block_expr = "xxhash64(rule, key)"
    # Plain equality predicates would become join keys and add a shuffle on top of the one into tiles.
    join_condition = "coalesce(l.rule = r.rule AND l.key = r.key, false)"
    return join_blocks(
        with_columns(left_df, block=block_expr),
        with_columns(right_df, block=block_expr),
        join_condition,
        tile_rows,
    )


def count_matches(left_df: DataFrame, right_df: DataFrame) -> DataFrame:
    """Return left rows that have a match on the right, with the count of ``matches`` and the lowest ``match_id``."""
    counts_df = aggregate(right_df, _MATCH_KEYS, matches="count(*)", match_id="min(id)")
    return salted_lookup(left_df, counts_df, _MATCH_KEYS, "id", "inner")
