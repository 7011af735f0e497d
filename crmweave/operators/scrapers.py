"""Plan web scraper calls for each account and aggregate the responses."""

from collections.abc import Sequence
from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import DataFrame

from crmweave.functions.json_values import (
    get_json_field,
    parse_variant,
    cast_variant,
    get_string_value,
)
from crmweave.functions.sql import (
    any_of,
    array_of,
    coalesce_of,
    first_matching_label,
    literal,
    struct_of,
)
from crmweave.functions.text import extract_url_host
from crmweave.operators.frames import aggregate, with_columns_no_inline, select_columns
from crmweave.operators.keyed import latest_per_key
from crmweave.sources.replies import (
    CALL_ORDER,
    about,
    typed_body_expr,
    get_valid_replies,
)


@dataclass(frozen=True)
class Provider:
    """A scraper's name, price per 100 calls and input configuration.

    The input is the URL in ``link_column`` or in the ``link_key`` custom field. It falls back to
    the account name followed by ``name_suffix``; a suffix of None disables the fallback.
    """

    name: str
    price: Decimal
    link_column: str | None = None
    link_key: str | None = None
    name_suffix: str | None = ""


# Supported scrapers and their prices, in the order their results are merged.
PROVIDERS = {
    provider.name: provider
    for provider in (
        Provider(
            "website_contact", Decimal("0.30"), link_column="website", name_suffix=None
        ),
        Provider("pronet_company", Decimal("3.00"), link_key="Pronet"),
        Provider("pronet_people", Decimal("3.00"), name_suffix=" employees"),
        Provider("snaps", Decimal("1.00"), link_key="Snaps"),
        Provider("pals", Decimal("0.50"), link_key="Pals"),
        Provider("maps", Decimal("1.50")),
    )
}

# The domains of each social network.
SOCIAL_NETWORK_DOMAINS = {
    "pronet": ("pronet.example",),
    "pals": ("pals.example",),
    "snaps": ("snaps.example",),
    "chirp": ("chirp.example", "c.example"),
}

# Scraper results are ranked, so keep only the first contact values from the top items of each response.
MAX_RESPONSE_ITEMS = 20
MAX_CONTACT_VALUES = 10


def _provider_call_expr(provider: Provider) -> str:
    link_expr = "CAST(NULL AS string)"
    if provider.link_column:
        link_expr = f"nullif({provider.link_column}, '')"
    elif provider.link_key:
        field_expr = coalesce_of(
            get_json_field("custom", key)
            for key in (provider.link_key, provider.link_key.lower())
        )
        link_expr = f"nullif({get_string_value(field_expr)}, '')"
    return struct_of(
        provider=literal(provider.name),
        link=link_expr,
        name=f"concat(nullif(account_name, ''), {literal(provider.name_suffix)})",
        price=f"CAST({provider.price / 100} AS decimal(6, 4))",
    )


def plan_calls(accounts_df: DataFrame, providers: Sequence[str]) -> DataFrame:
    """Return the call input and cost per account and provider. Calls with no input are skipped at zero cost."""
    unknown_providers = [name for name in providers if name not in PROVIDERS]
    if unknown_providers or not providers:
        raise ValueError(
            f"choose among the providers {', '.join(PROVIDERS)}, not {unknown_providers}"
        )
    calls_df = with_columns_no_inline(
        accounts_df, custom=parse_variant("custom_fields")
    ).selectExpr(
        "id",
        f"inline({array_of(_provider_call_expr(PROVIDERS[name]) for name in providers)})",
    )
    return select_columns(
        calls_df,
        "id",
        "provider",
        input_kind=first_matching_label(
            link="link IS NOT NULL", name="name IS NOT NULL", otherwise="skipped"
        ),
        input_value="coalesce(link, name)",
        cost="IF(coalesce(link, name) IS NULL, CAST(0 AS decimal(6, 4)), price)",
    )


def _extract_strings_expr(field_expr: str) -> str:
    """Return an expression for the non-empty strings in an array field of a response's top items, in order."""
    values_expr = f"coalesce({cast_variant(field_expr, 'array<variant>')}, array())"
    flattened_expr = f"flatten(transform(slice(items, 1, {MAX_RESPONSE_ITEMS}), item -> {values_expr}))"
    return f"filter(transform({flattened_expr}, value -> {get_string_value('value')}), text -> text <> '')"


def _first_distinct_expr(texts: str) -> str:
    return f"slice(array_distinct({texts}), 1, {MAX_CONTACT_VALUES})"


def _last_link_expr(domains: Sequence[str]) -> str:
    matches_domain = any_of(
        f"endswith(link.host, {literal('.' + domain)})" for domain in domains
    )
    return f"try_element_at(filter(links, link -> {matches_domain}), -1).text"


def aggregate_scraper_results(responses_df: DataFrame) -> DataFrame:
    """Return the first distinct emails and phones, and the last link to each social network, per account ``id``.

    Each response is reduced to these values before any shuffle.
    """
    link_expr = struct_of(text="text", host=f"concat('.', {extract_url_host('text')})")
    parsed_df = with_columns_no_inline(
        get_valid_replies(about(responses_df, "accounts"), PROVIDERS),
        items=f"coalesce({typed_body_expr('scraper')}, array())",
    )
    summaries_df = select_columns(
        with_columns_no_inline(
            parsed_df,
            links=f"transform({_extract_strings_expr('coalesce(item.links, item.socialLinks)')}, text -> {link_expr})",
        ),
        "id",
        *CALL_ORDER,
        turn=f"array_position({array_of(map(literal, PROVIDERS))}, endpoint)",
        digest=struct_of(
            emails=_first_distinct_expr(_extract_strings_expr("item.emails")),
            phones=_first_distinct_expr(
                _extract_strings_expr("coalesce(item.phones, item.phoneNumbers)")
            ),
            **{
                network: _last_link_expr(domains)
                for network, domains in SOCIAL_NETWORK_DOMAINS.items()
            },
        ),
        item_count="size(items)",
    )
    accounts_df = aggregate(
        latest_per_key(summaries_df, ["id", "turn"], CALL_ORDER),
        ["id"],
        digests="sort_array(collect_list(struct(turn, digest))).digest",
        total_items="sum(item_count)",
    )
    return select_columns(
        accounts_df,
        "id",
        emails=_first_distinct_expr("flatten(digests.emails)"),
        phones=_first_distinct_expr("flatten(digests.phones)"),
        **{
            f"{network}_link": f"try_element_at(array_compact(digests.{network}), -1)"
            for network in SOCIAL_NETWORK_DOMAINS
        },
        total_items="total_items",
    )
