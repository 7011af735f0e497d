"""Check an external list for duplicates against a master table before import."""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from crmweave.functions.sql import (
    any_of,
    coalesce_of,
    first_matching_label,
    literal,
    quoted,
)
from crmweave.functions.text import is_blank
from crmweave.operators.frames import aggregate, with_columns, select_columns
from crmweave.operators.keyed import lookup
from crmweave.operators.matching import (
    FieldPairs,
    validate_field_pairs,
    match_key_expr,
    is_company_comparison,
)

DEDUP_STATUSES = ("unique", "duplicate", "skipped")
DEDUP_COLUMNS = ("dedup_status", "dedup_match_id", "dedup_match_table")


@dataclass(frozen=True)
class DuplicateScreener:
    """Flag duplicates by comparing input fields with the fields of a master table.

    In ``exact`` mode, a row is a duplicate if a single master row matches on all fields. In
    ``normalized`` mode, it is a duplicate if a master row matches on all fields other than
    company names, or on the significant tokens of any company name.
    """

    master_name: str
    pairs: FieldPairs
    mode: str = "exact"

    def _rules(self) -> list[FieldPairs]:
        company_pairs = [
            pair for pair in self.pairs if is_company_comparison(pair, self.mode)
        ]
        other_pairs = [pair for pair in self.pairs if pair not in company_pairs]
        return ([other_pairs] if other_pairs else []) + [
            [pair] for pair in company_pairs
        ]

    def _keys(self, rule: FieldPairs, side: int) -> dict[str, str]:
        key_exprs = (
            match_key_expr(pair[side], is_company_comparison(pair, self.mode))
            for pair in rule
        )
        return {f"_key_{i}": expr for i, expr in enumerate(key_exprs)}

    def indexes(self, df: DataFrame, master_df: DataFrame) -> list[DataFrame]:
        """Build a lookup table per rule, keeping the lowest master id for each key to prevent join fan-out."""
        validate_field_pairs(df, master_df, self.pairs, self.mode)
        keyed_dfs = (
            select_columns(master_df, "id", **self._keys(rule, 1)).dropna()
            for rule in self._rules()
        )
        return [
            aggregate(keyed_df, keyed_df.columns[1:], _found="min(id)")
            for keyed_df in keyed_dfs
        ]

    def label(self, df: DataFrame, index_dfs: list[DataFrame]) -> DataFrame:
        """Add ``DEDUP_COLUMNS``, marking a row skipped if any compared field is blank, else duplicate or unique.

        ``df`` may be a streaming DataFrame.
        """
        columns = [name for name in df.columns if name not in DEDUP_COLUMNS]
        for i, (rule, index_df) in enumerate(
            zip(self._rules(), index_dfs, strict=True)
        ):
            key_exprs = self._keys(rule, 0)
            lookup_df = index_df.withColumnRenamed("_found", f"_found_{i}")
            df = lookup(with_columns(df, **key_exprs), lookup_df, list(key_exprs)).drop(
                *key_exprs
            )
        match_id_expr = coalesce_of(f"_found_{i}" for i in range(len(index_dfs)))
        status_expr = first_matching_label(
            skipped=any_of(
                is_blank(f"CAST({quoted(field)} AS string)") for field, _ in self.pairs
            ),
            duplicate=f"{match_id_expr} IS NOT NULL",
            otherwise="unique",
        )
        return select_columns(
            with_columns(df, dedup_status=status_expr),
            *columns,
            "dedup_status",
            dedup_match_id=f"IF(dedup_status = 'duplicate', {match_id_expr}, NULL)",
            dedup_match_table=f"IF(dedup_status = 'duplicate', {literal(self.master_name)}, NULL)",
        )

    def apply(self, df: DataFrame, master_df: DataFrame) -> DataFrame:
        """Label each input row with its deduplication status against the master table."""
        return self.label(df, self.indexes(df, master_df))
