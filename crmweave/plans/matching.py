"""Entity resolution jobs that match people and companies across tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from crmweave.functions.sql import array_of, literal, quoted
from crmweave.functions.text import email_key, folded, normalize_phone
from crmweave.jobs import job
from crmweave.operators.frames import (
    with_columns,
    select_columns,
    union_tables,
    union_all,
)
from crmweave.operators.identity import resolve_identities
from crmweave.operators.keyed import salted_lookup
from crmweave.operators.matching import (
    MATCH_MODES,
    FieldPairs,
    validate_field_pairs,
    match_key_expr,
    is_company_comparison,
    count_matches,
    find_matching_pairs,
    build_match_keys,
)
from crmweave.plans.duplicates import PERSON_TABLES
from crmweave.sources.storage import materialize
from crmweave.sources.tables import DataPaths, Tables

MatchRules = dict[str, list[str]]

_PERSON_RULES = {
    "email": [match_key_expr("email")],
    "phone": [match_key_expr("phone")],
    "name": [folded("first_name"), folded("last_name")],
}
_COMPANY_RULE = {"company": [match_key_expr("company")]}
_NORMALIZED_RULE = {"company_normalized": [match_key_expr("company", as_company=True)]}
_TARGET_TABLE_EXPR = "IF(startswith(rule, 'company'), 'accounts', 'contacts')"


def _keys(
    tables: Tables, person_rules: MatchRules, company_rules: MatchRules
) -> tuple[DataFrame, DataFrame]:
    """Return match keys for leads (all rules) and for the union of contacts (person rules) and accounts (company rules)."""
    leads, contacts, accounts = tables.many_live(
        ["leads", "contacts", "accounts"]
    ).values()
    customer_keys = [
        build_match_keys(
            with_columns(accounts, company="account_name"), company_rules, ["company"]
        )
    ]
    if person_rules:
        customer_keys.append(build_match_keys(contacts, person_rules))
    return build_match_keys(
        leads, person_rules | company_rules, ["company"]
    ), union_all(customer_keys)


def _build_spelling_variant_keys(tables: Tables) -> tuple[DataFrame, DataFrame]:
    """Build join keys that match a lead only to accounts that spell its company name differently.

    Leads are joined to the distinct account spellings first, which avoids generating pairs
    for companies that are always spelled the same way.
    """
    leads, accounts = _keys(tables, {}, _NORMALIZED_RULE)
    accounts = with_columns(accounts, spelling=folded("company"))
    lead_spellings = salted_lookup(
        leads,
        select_columns(accounts, "key", "spelling").distinct(),
        ["key"],
        "id",
        "inner",
    )
    join_sides = (lead_spellings.filter(f"spelling <> {folded('company')}"), accounts)
    lead_keys, account_keys = (
        select_columns(df, "id", "rule", key="array_append(key, spelling)")
        for df in join_sides
    )
    return materialize(lead_keys), account_keys


@job
def cross_module_duplicates(spark: SparkSession, data: DataPaths) -> DataFrame:
    """Match leads to contacts by email, phone or name, and to accounts by company name.

    The ``company_normalized`` rule returns only the pairs that the ``company`` rule misses.
    """
    tables = Tables(spark, data)
    lead_keys, customer_keys = map(
        union_all,
        zip(
            _keys(tables, _PERSON_RULES, _COMPANY_RULE),
            _build_spelling_variant_keys(tables),
        ),
    )
    pairs = select_columns(
        find_matching_pairs(lead_keys, customer_keys),
        rule="l.rule",
        lead_id="l.id",
        other_id="r.id",
    )
    return with_columns(pairs, other_table=_TARGET_TABLE_EXPR)


@job
def cross_module_match_counts(spark: SparkSession, data: DataPaths) -> DataFrame:
    """Return the number of matching contacts or accounts, and the first match, per lead and rule.

    Unlike ``cross_module_duplicates``, the output grows only with the number of leads, regardless of
    key skew. Here ``company_normalized`` also includes the plain ``company`` matches.
    """
    match_counts = count_matches(
        *_keys(Tables(spark, data), _PERSON_RULES, _COMPANY_RULE | _NORMALIZED_RULE)
    )
    return select_columns(
        match_counts,
        "rule",
        lead_id="id",
        other_table=_TARGET_TABLE_EXPR,
        matches="matches",
        first_other_id="match_id",
    )


@job
def cross_match_fields(
    spark: SparkSession,
    data: DataPaths,
    *,
    left: str = "leads",
    right: str = "contacts",
    pairs: FieldPairs = (("email", "email"), ("company", "account_name")),
    modes: Sequence[str] = MATCH_MODES,
) -> DataFrame:
    """Match the records of two tables on all of the given field pairs, once per mode.

    Mode ``exact`` ignores case and surrounding spaces; ``normalized`` also canonicalizes company
    names. A field with the same name on both sides is returned trimmed and case-folded as ``<field>_key``;
    other fields are returned as stored.
    """
    if not modes:
        raise ValueError("choose at least one mode")
    tables = Tables(spark, data).many_live([left, right])
    for mode in modes:
        validate_field_pairs(tables[left], tables[right], pairs, mode)

    def build_side_keys(table: str, side: int) -> DataFrame:
        rules = {
            mode: [
                match_key_expr(pair[side], is_company_comparison(pair, mode))
                for pair in pairs
            ]
            for mode in modes
        }
        return build_match_keys(tables[table], rules, [pair[side] for pair in pairs])

    left_id, right_id = (
        f"{name.removesuffix('s')}_id"
        for name in (left, right if right != left else "other")
    )
    output_columns = {"match_mode": "l.rule", left_id: "l.id", right_id: "r.id"}
    for left_field, right_field in pairs:
        value_exprs = {
            left_field: f"l.{quoted(left_field)}",
            right_field: f"r.{quoted(right_field)}",
        }
        output_columns |= (
            {f"{left_field}_key": folded(value_exprs[left_field])}
            if left_field == right_field
            else value_exprs
        )
    return select_columns(
        find_matching_pairs(build_side_keys(left, 0), build_side_keys(right, 1)),
        **output_columns,
    )


@job
def resolve_people(
    spark: SparkSession, data: DataPaths, *, table_names: Sequence[str] = PERSON_TABLES
) -> DataFrame:
    """Resolve contacts and leads into entities: the connected components formed by shared emails or phones.

    Each entity is identified by its first member, ordered by position in ``table_names`` and then by id.
    """
    table_order = array_of(map(literal, table_names))
    records = select_columns(
        union_tables(
            Tables(spark, data).many_live(table_names), "id", "email", "phone"
        ),
        node=f"struct(array_position({table_order}, table_name) - 1 AS table_no, id)",
        email=email_key("email"),
        phone=normalize_phone("phone"),
    )
    return select_columns(
        resolve_identities(records, ["email", "phone"]),
        table_name=f"{table_order}[node.table_no]",
        id="node.id",
        entity_table=f"{table_order}[entity.table_no]",
        entity_id="entity.id",
        entity_size="entity_size",
    )
