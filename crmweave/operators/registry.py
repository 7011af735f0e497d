"""Match company registry responses to accounts and aggregate them per company."""

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import DataFrame

from crmweave.functions.casts import JSON_FORMAT, cast_from_string
from crmweave.functions.sql import array_of, case_when, struct_of
from crmweave.functions.text import is_empty
from crmweave.operators.frames import aggregate, with_columns, select_columns
from crmweave.operators.keyed import latest_per_key, lookup
from crmweave.operators.mutations import attach
from crmweave.operators.standardize import with_normalized_company_names
from crmweave.sources.replies import (
    CALL_ORDER,
    about,
    typed_body_expr,
    get_valid_replies,
    parse_replies,
)

# Maximum search hits to consider, and the score for each normalized form that matches the account name.
MAX_SEARCH_HITS = 5
MATCH_SCORES = {"stripped": "1.0", "canonical": "0.9"}
FIRST_HIT_SCORE = "0.5"

# Maximum items per list in a company summary; ``explode_list_items`` applies no limit.
MAX_SNAPSHOT_OFFICERS = 50
MAX_SNAPSHOT_CONTROLLERS = 50
MAX_SNAPSHOT_CHARGES = 20
MAX_ATTACHED_OFFICERS = 10

ADDRESS_PARTS = (
    "address_line_1",
    "address_line_2",
    "locality",
    "region",
    "postal_code",
)

# Per endpoint, the item fields that map to label, category, start date and end date.
LIST_ITEM_FIELDS = {
    "officers": ("name", "officer_role", "appointed_on", "resigned_on"),
    "controllers": ("name", "kind", "notified_on", "ceased_on"),
    "filings": ("description", "category", "date", None),
}


def _first_items_expr(endpoint: str, limit: int) -> str:
    return f"coalesce(slice({typed_body_expr(endpoint)}.items, 1, {limit}), array())"


def _aggregate_responses_by_company(
    responses_df: DataFrame, endpoint_exprs: Mapping[str, str]
) -> DataFrame:
    """Return one row per company with a value extracted from each endpoint's latest valid response.

    ``asked_<endpoint>`` flags whether the endpoint was called. Values are extracted before
    the shuffle, which all endpoints share.
    """
    parsed_df = parse_replies(
        responses_df.filter("company_number IS NOT NULL"), endpoint_exprs
    )
    extracted_df = with_columns(
        parsed_df,
        **{
            name: f"IF(endpoint = '{name}' AND document IS NOT NULL, {expr}, NULL)"
            for name, expr in endpoint_exprs.items()
        },
    )
    order_expr = f"struct({', '.join(CALL_ORDER)})"
    latest_exprs = {
        name: f"max_by({name}, IF({name} IS NULL, NULL, {order_expr}))"
        for name in endpoint_exprs
    }
    requested_exprs = {
        f"asked_{name}": f"bool_or(endpoint = '{name}')" for name in endpoint_exprs
    }
    return aggregate(
        extracted_df, ["company_number"], **latest_exprs, **requested_exprs
    )


def build_company_snapshots(responses_df: DataFrame) -> DataFrame:
    """Build one row per company from its valid responses, listing the endpoints where every call failed."""
    endpoint_exprs = {
        "charges": f"{_first_items_expr('charges', MAX_SNAPSHOT_CHARGES)}.status",
        "controllers": f"{_first_items_expr('controllers', MAX_SNAPSHOT_CONTROLLERS)}.name",
        "officers": f"{_first_items_expr('officers', MAX_SNAPSHOT_OFFICERS)}.name",
        "profile": struct_of(body=typed_body_expr("profile")),
    }
    failed_expr = array_of(
        f"IF(asked_{name} AND {name} IS NULL, '{name}', NULL)"
        for name in sorted(endpoint_exprs)
    )
    return select_columns(
        # The insolvency endpoint returns 404 for a solvent company, so it never counts as failed.
        _aggregate_responses_by_company(
            responses_df, endpoint_exprs | {"insolvency": "true"}
        ),
        "company_number",
        company_name="profile.body.company_name",
        company_status="profile.body.company_status",
        officer_names="officers",
        controller_names="controllers",
        charge_statuses="charges",
        has_insolvency="insolvency IS NOT NULL",
        failed_endpoints=f"array_compact({failed_expr})",
    )


def _list_entries_expr(endpoint: str) -> str:
    label, category, start, end = (
        f"item.{name}" if name else "''" for name in LIST_ITEM_FIELDS[endpoint]
    )
    entry_expr = struct_of(
        label=label,
        category=category,
        start_date=cast_from_string(start, "date", JSON_FORMAT),
        end_date=cast_from_string(end, "date", JSON_FORMAT),
    )
    return f"transform({typed_body_expr(endpoint)}.items, item -> {entry_expr})"


def explode_list_items(responses_df: DataFrame) -> DataFrame:
    """Return one row per officer, controlling person and filing in each company's latest valid responses."""
    keys = ["company_number", "endpoint"]
    entries_expr = case_when(
        (f"endpoint = '{endpoint}'", _list_entries_expr(endpoint))
        for endpoint in LIST_ITEM_FIELDS
    )
    valid_df = get_valid_replies(
        responses_df.filter("company_number IS NOT NULL"), LIST_ITEM_FIELDS
    )
    counted_df = with_columns(
        latest_per_key(
            select_columns(valid_df, *keys, *CALL_ORDER, entries=entries_expr),
            keys,
            CALL_ORDER,
        ),
        total_items="CAST(size(entries) AS bigint)",
        active_items="CAST(size(filter(entries, entry -> entry.end_date IS NULL)) AS bigint)",
    )
    items_df = counted_df.selectExpr(
        *keys, "total_items", "active_items", "posexplode(entries) AS (pos, entry)"
    )
    return items_df.selectExpr(*keys, "pos", "entry.*", "total_items", "active_items")


def find_best_matches(accounts_df: DataFrame, responses_df: DataFrame) -> DataFrame:
    """Return the best name match, or ``no_match``, for each account with a valid search response."""
    searches_df = select_columns(
        get_valid_replies(about(responses_df, "accounts"), ["search"]),
        "id",
        *CALL_ORDER,
        hits=_first_items_expr("search", MAX_SEARCH_HITS),
    )
    names_df = select_columns(
        accounts_df.filter("account_name <> ''"), "id", "account_name"
    )
    normalized_df = with_normalized_company_names(
        names_df.join(latest_per_key(searches_df, ["id"], CALL_ORDER), "id"),
        "account_name",
    )
    hits_df = select_columns(
        normalized_df, "id", "hits", account="struct(stripped, canonical)"
    ).selectExpr("id", "account", "posexplode_outer(hits) AS (place, hit)")
    score_cases = [
        (f"{form} <> '' AND {form} = account.{form}", score)
        for form, score in MATCH_SCORES.items()
    ]
    scored_df = select_columns(
        with_normalized_company_names(
            with_columns(hits_df, title="hit.title"), "title"
        ),
        "id",
        outcome="IF(place IS NULL, 'no_match', 'matched')",
        company_number="hit.company_number",
        matched_name="title",
        hit_rank="place + 1",
        match_score=f"CAST({case_when([*score_cases, ('place IS NOT NULL', FIRST_HIT_SCORE)])} AS decimal(2, 1))",
        earliness="-place",
    )
    return latest_per_key(scored_df, ["id"], ["match_score", "earliness"]).drop(
        "earliness"
    )


def build_registry_enrichment(
    matches_df: DataFrame, responses_df: DataFrame
) -> DataFrame:
    """Build the ``registry`` struct for each matched account; it is null if the company has no profile."""
    endpoint_exprs = {
        "profile": struct_of(body=typed_body_expr("profile")),
        "officers": _first_items_expr("officers", MAX_ATTACHED_OFFICERS),
    }
    joined_df = lookup(
        matches_df.filter("company_number IS NOT NULL"),
        _aggregate_responses_by_company(responses_df, endpoint_exprs),
        ["company_number"],
    )
    registry_expr = struct_of(
        company_number="company_number",
        matched_name="matched_name",
        match_score="match_score",
        profile="profile.body",
        officers="coalesce(officers, array())",
    )
    return select_columns(
        joined_df,
        "id",
        "company_number",
        registry=f"IF(profile IS NULL, NULL, {registry_expr})",
    )


def attach_registry(
    accounts_df: DataFrame, enrichment_df: DataFrame, as_of: datetime
) -> DataFrame:
    """Enrich accounts with registry data.

    The registered address fills the first empty column of ``billing_street`` and ``shipping_street``.
    """
    part_exprs = (
        f"nullif(found.profile.registered_office_address.{part}, '')"
        for part in ADDRESS_PARTS
    )
    address_expr = f"nullif(concat_ws(', ', {', '.join(part_exprs)}), '')"
    is_billing_empty = is_empty("billing_street")
    is_shipping_empty = is_empty("shipping_street")
    return attach(
        accounts_df,
        enrichment_df,
        "registry",
        as_of,
        billing_street=f"coalesce(IF({is_billing_empty}, {address_expr}, NULL), billing_street)",
        shipping_street=f"coalesce(IF({is_shipping_empty} AND NOT {is_billing_empty}, {address_expr}, NULL), shipping_street)",
    )
