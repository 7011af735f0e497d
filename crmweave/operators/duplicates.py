"""Key-based duplicate detection. Results have one row per group member, so groups can be any size."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from crmweave.functions.names import COMPANY_COLUMNS
from crmweave.functions.sql import (
    all_of,
    array_of,
    join_identifiers,
    literal,
    quoted,
    struct_of,
)
from crmweave.functions.text import (
    email_local_part,
    folded,
    fully_folded,
    normalize_phone,
    concat_with_space,
)
from crmweave.operators.frames import (
    aggregate,
    with_columns,
    select_columns,
    require_columns,
    union_all,
)
from crmweave.operators.keyed import with_group_aggregates
from crmweave.operators.standardize import with_normalized_company_names


@dataclass(frozen=True)
class DuplicateRule:
    """A duplicate detection rule that applies to tables containing all of its ``columns``.

    Records match if they have the same non-empty ``key`` and the same ``qualifier``.
    """

    name: str
    columns: tuple[str, ...]
    key: str
    qualifier: str = "0"


def _exact_match_rule(column: str) -> DuplicateRule:
    return DuplicateRule(column, (column,), column)


_NAME_COLUMNS = ("first_name", "last_name")

EXACT_RULES = (
    _exact_match_rule("email"),
    _exact_match_rule("phone"),
    _exact_match_rule("account_name"),
    _exact_match_rule("deal_name"),
    _exact_match_rule("subject"),
    # The first name's length distinguishes "Ann Lee" + "Ross" from "Ann" + "Lee Ross".
    DuplicateRule(
        "name",
        _NAME_COLUMNS,
        "concat(first_name, ' ', last_name)",
        qualifier="length(first_name)",
    ),
)

NEAR_MATCH_RULES = (
    DuplicateRule("phone_normalized", ("phone",), normalize_phone("phone")),
    DuplicateRule("email_local_part", ("email",), email_local_part("email")),
    DuplicateRule(
        "exact_name", _NAME_COLUMNS, folded(concat_with_space(*_NAME_COLUMNS))
    ),
    DuplicateRule("exact_account", ("account_name",), folded("account_name")),
    DuplicateRule("exact_company", ("company",), folded("company")),
)


def find_duplicate_records(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return records with duplicate keys, adding ``group_id`` (the group's lowest id) and ``group_size``."""
    return with_group_aggregates(
        df, keys, "id", "group_size > 1", group_id="min(id)", group_size="count(*)"
    )


def find_duplicates_by_rule(
    tables: Mapping[str, DataFrame], rules: Sequence[DuplicateRule]
) -> DataFrame:
    """Return one row per table, ``rule`` and duplicate record. All tables and rules share one shuffle."""
    keyed_dfs = []
    for table_name, df in tables.items():
        applicable_rules = [
            rule for rule in rules if set(rule.columns) <= set(df.columns)
        ]
        if applicable_rules:
            keys = (
                struct_of(rule=literal(r.name), match_key=r.key, qualifier=r.qualifier)
                for r in applicable_rules
            )
            keyed_dfs.append(
                df.selectExpr(
                    f"{literal(table_name)} AS table_name",
                    "id",
                    f"inline({array_of(keys)})",
                )
            )
    if not keyed_dfs:
        raise ValueError(f"no rule fits the columns of {', '.join(tables)}")
    duplicates_df = find_duplicate_records(
        union_all(keyed_dfs).filter("match_key <> ''"),
        ["table_name", "rule", "match_key", "qualifier"],
    )
    return select_columns(
        duplicates_df, "table_name", "rule", "id", "match_key", "group_id", "group_size"
    )


def with_composite_keys(
    df: DataFrame, fields: Sequence[str], normalized: bool = False
) -> DataFrame:
    """Return ``id``, ``fields`` and a ``<field>_key`` per field for rows where all fields are populated.

    Each key is the case-folded value. If ``normalized``, all kinds of leading and trailing whitespace
    are stripped, and the first field is reduced to its identifying words if it is a company name.
    """
    if not fields:
        raise ValueError("choose at least one field")
    require_columns(df, fields)
    string_exprs = {field: f"CAST({quoted(field)} AS string)" for field in fields}
    complete_df = select_columns(df, *dict.fromkeys(["id", *fields])).filter(
        all_of(f"trim({expr}) <> ''" for expr in string_exprs.values())
    )
    normalize = fully_folded if normalized else folded
    keyed_df = with_columns(
        complete_df,
        **{f"{field}_key": normalize(expr) for field, expr in string_exprs.items()},
    )
    if not (normalized and fields[0] in COMPANY_COLUMNS):
        return keyed_df
    company_key = {f"{fields[0]}_key": "IF(stripped = '', normalized, stripped)"}
    return select_columns(
        with_columns(with_normalized_company_names(keyed_df, fields[0]), **company_key),
        *keyed_df.columns,
    )


def summarize_duplicate_groups(
    keyed_df: DataFrame, keys: Sequence[str], field: str
) -> DataFrame:
    """Return the row count, id range and distinct values of ``field`` for each group of two or more rows.

    Rows are pre-aggregated by ``field``, so the collected list grows with the number of distinct
    values rather than the number of rows.
    """
    value_counts_df = aggregate(
        keyed_df,
        [*keys, field],
        records="count(*)",
        first_id="min(id)",
        last_id="max(id)",
    )
    groups_df = aggregate(
        value_counts_df,
        keys,
        records="sum(records)",
        first_id="min(first_id)",
        last_id="max(last_id)",
        **{f"{field}_values": f"sort_array(collect_list({join_identifiers([field])}))"},
    )
    return groups_df.filter("records > 1")
