"""Reference implementations that process registry and scraper responses one account at a time."""

from decimal import Decimal
from operator import itemgetter
from urllib.parse import urlsplit

from tests.brute_force.fields import MALFORMED, convert, get_nested, live, parse
from tests.brute_force.names import company_forms

_SCRAPERS = [
    "website_contact",
    "pronet_company",
    "pronet_people",
    "snaps",
    "pals",
    "maps",
]


def _get_latest_valid_replies(stored, *subject):
    """Return the parsed body of the latest well-formed HTTP 200 response per endpoint and ``subject`` columns."""
    replies = sorted(stored.service_replies, key=itemgetter("called_at", "reply_id"))
    parsed = (
        (reply, parse(reply["body"]))
        for reply in replies
        if reply["http_status"] == 200
    )
    return {
        itemgetter("endpoint", *subject)(reply): body
        for reply, body in parsed
        if body is not MALFORMED
    }


def _as_list(value):
    return value if isinstance(value, list) else []


def _pluck_items(body, name, limit):
    return [
        get_nested(item, name) for item in _as_list(get_nested(body, "items"))[:limit]
    ]


def _parse_date(text):
    try:
        return convert(text or "", "date")
    except ValueError:
        return None


def flatten_registry(stored):
    fields_by_endpoint = {
        "officers": "name officer_role appointed_on resigned_on",
        "controllers": "name kind notified_on ceased_on",
        "filings": "description category date never",
    }
    for (endpoint, company_number), body in _get_latest_valid_replies(
        stored, "company_number"
    ).items():
        if endpoint in fields_by_endpoint and company_number is not None:
            items = list(
                zip(
                    *(
                        _pluck_items(body, name, None)
                        for name in fields_by_endpoint[endpoint].split()
                    )
                )
            )
            summary = {
                "company_number": company_number,
                "endpoint": endpoint,
                "total_items": len(items),
            }
            summary["active_items"] = sum(
                _parse_date(item[3]) is None for item in items
            )
            for pos, (label, category, start, end) in enumerate(items):
                yield summary | {
                    "pos": pos,
                    "label": label,
                    "category": category,
                    "start_date": _parse_date(start),
                    "end_date": _parse_date(end),
                }


def registry_snapshot(stored):
    endpoints = ["charges", "controllers", "officers", "profile"]
    replies = _get_latest_valid_replies(stored, "company_number")
    requested = {
        (reply["endpoint"], reply["company_number"]) for reply in stored.service_replies
    }
    array_columns = {
        "officer_names": ("officers", "name", 50),
        "controller_names": ("controllers", "name", 50),
        "charge_statuses": ("charges", "status", 20),
    }
    for company_number in {
        number
        for endpoint, number in requested
        if endpoint in [*endpoints, "insolvency"]
    } - {None}:
        row = {
            name: get_nested(replies.get(("profile", company_number)), name)
            for name in ("company_name", "company_status")
        }
        for column, (endpoint, name, limit) in array_columns.items():
            row[column] = (
                _pluck_items(replies[endpoint, company_number], name, limit)
                if (endpoint, company_number) in replies
                else None
            )
        row["failed_endpoints"] = [
            e
            for e in endpoints
            if (e, company_number) in requested and (e, company_number) not in replies
        ]
        yield row | {
            "company_number": company_number,
            "has_insolvency": ("insolvency", company_number) in replies,
        }


def registry_best_match(stored):
    replies = _get_latest_valid_replies(stored, "table_name", "record_id")
    for account in live(stored.accounts):
        if account["account_name"] and ("search", "accounts", account["id"]) in replies:
            hits = list(
                enumerate(
                    _as_list(
                        get_nested(
                            replies["search", "accounts", account["id"]], "items"
                        )
                    )[:5],
                    1,
                )
            )
            name_forms = company_forms(account["account_name"])
            candidates = [
                (score, rank, hit)
                for score, form in [
                    ("1.0", "stripped"),
                    ("0.9", "canonical"),
                    ("0.5", None),
                ]
                for rank, hit in hits
                if form is None
                or ""
                != name_forms[form]
                == company_forms(get_nested(hit, "title"))[form]
            ]
            if not candidates:
                yield account | {"outcome": "no_match", "company_number": None}
            for score, rank, hit in candidates[:1]:
                match = {
                    "company_number": get_nested(hit, "company_number"),
                    "matched_name": get_nested(hit, "title"),
                }
                yield account | match | {
                    "outcome": "matched",
                    "hit_rank": rank,
                    "match_score": Decimal(score),
                }


def registry_enrich_accounts(stored):
    replies = _get_latest_valid_replies(stored, "company_number")
    for account in registry_best_match(stored):
        company_number = account["company_number"]
        if company_number is None:
            continue
        if ("profile", company_number) not in replies:
            yield account | {"outcome": "no_profile"}
            continue
        profile, address_fields = (
            replies["profile", company_number],
            "address_line_1 address_line_2 locality region postal_code".split(),
        )
        address = ", ".join(
            filter(
                None,
                (
                    get_nested(profile, "registered_office_address", field)
                    for field in address_fields
                ),
            )
        )
        for street_column in [
            column
            for column in ("billing_street", "shipping_street")
            if address and not account[column]
        ][:1]:
            account[street_column] = address
        yield account | {
            "outcome": "enriched",
            "sync_status": "modified",
            "company_status": get_nested(profile, "company_status"),
            "sic_codes": _as_list(get_nested(profile, "sic_codes")),
            "officer_names": _pluck_items(
                replies.get(("officers", company_number)), "name", 10
            ),
        }


def _extract_scraped_texts(items, key, fallback_key=None):
    value_lists = (
        item[key] if key in item else item.get(fallback_key)
        for item in items
        if isinstance(item, dict)
    )
    return [
        value
        for values in value_lists
        for value in _as_list(values)
        if type(value) is str and value
    ]


def scrape_enrich_accounts(stored):
    replies = _get_latest_valid_replies(stored, "table_name", "record_id")
    network_by_domain = {
        f"{name}.example": name for name in ("pronet", "pals", "snaps", "chirp")
    } | {"c.example": "chirp"}
    for account in live(stored.accounts):
        bodies = [
            _as_list(replies[key])
            for scraper in _SCRAPERS
            if (key := (scraper, "accounts", account["id"])) in replies
        ]
        items = [item for body in bodies for item in body[:20]]
        row = {"id": account["id"], "total_items": sum(map(len, bodies))}
        row["emails"] = list(dict.fromkeys(_extract_scraped_texts(items, "emails")))[
            :10
        ]
        row["phones"] = list(
            dict.fromkeys(_extract_scraped_texts(items, "phones", "phoneNumbers"))
        )[:10]
        for link in _extract_scraped_texts(items, "links", "socialLinks"):
            row[
                f"{network_by_domain.get('.'.join((urlsplit(link).hostname or '').split('.')[-2:]))}_link"
            ] = link
        if bodies:
            yield row


def plan_enrichment(stored):
    prices = dict(zip(_SCRAPERS, ["0.30", "3.00", "3.00", "1.00", "0.50", "1.50"]))
    for account in live(stored.accounts):
        custom_fields, name = parse(account["custom_fields"]), account["account_name"]
        custom_fields = custom_fields if isinstance(custom_fields, dict) else {}
        link_keys = {"pronet_company": "Pronet", "snaps": "Snaps", "pals": "Pals"}
        links = {
            provider: custom_fields.get(key, custom_fields.get(key.lower()))
            for provider, key in link_keys.items()
        }
        links["website_contact"] = account["website"]
        name_overrides = {
            "website_contact": None,
            "pronet_people": name and f"{name} employees",
        }
        for provider, price in prices.items():
            value = links.get(provider) or name_overrides.get(provider, name) or None
            kind = "link" if links.get(provider) else "name" if value else "skipped"
            cost = Decimal(price) / 100 if value else Decimal(0)
            yield {
                "id": account["id"],
                "provider": provider,
                "input_kind": kind,
                "input_value": value,
                "cost": cost,
            }
