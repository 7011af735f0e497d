"""Brute-force reference implementations of the record matching jobs."""

import re
from decimal import Decimal
from fractions import Fraction
from functools import cache
from itertools import combinations
from operator import itemgetter

from tests.brute_force.fields import FIELDS, fold, groups, live
from tests.brute_force.names import COMPANY_COLUMNS, stripped, whole_name
from tests.support.tables import NOW


@cache
def _trigrams(name):
    return frozenset(
        f"  {word} "[i : i + 3]
        for word in re.findall(r"[^\W_]+", name)
        for i in range(len(word) + 1)
    )


def similarity_above(one, other, threshold: Fraction):
    """Return the trigram Jaccard similarity of two names if it exceeds the threshold, otherwise None."""
    intersection = len(_trigrams(one) & _trigrams(other))
    union = len(_trigrams(one)) + len(_trigrams(other)) - intersection
    return (
        Fraction(intersection, union)
        if intersection * threshold.denominator > union * threshold.numerator
        else None
    )


def nearest(name, names, threshold: Fraction, limit):
    scored = (
        (similarity_above(name, other, threshold), other)
        for other in names
        if other != name
    )
    return [
        (other, float(round(-neg_score, 3)))
        for neg_score, other in sorted((-s, other) for s, other in scored if s)[:limit]
    ]


def _find_neighbors(table, rows_by_name, is_query_name):
    rows_by_name.pop("", None)
    for name in filter(is_query_name, rows_by_name):
        for rank, (other, similarity) in enumerate(
            nearest(name, rows_by_name, Fraction("0.6"), 3), 1
        ):
            ids = [row["id"] for row in rows_by_name[other]]
            neighbor = {
                "neighbor": other,
                "neighbor_rank": rank,
                "neighbor_records": len(ids),
                "neighbor_id": min(ids),
            }
            yield neighbor | {
                "table_name": table,
                "name": name,
                "similarity": similarity,
            }


def fuzzy_company_neighbors(stored):
    for table, column in COMPANY_COLUMNS.items():
        rows_by_name = groups(
            live(stored[table]), lambda row, column=column: fold(row[column])
        )
        yield from _find_neighbors(table, rows_by_name, lambda name: len(name) >= 3)


def fuzzy_person_neighbors(stored):
    for table in ("contacts", "leads"):
        people = live(stored[table])
        query_names = {
            fold(whole_name(row)) for row in people if len(row["first_name"] or "") >= 2
        }
        yield from _find_neighbors(
            table,
            groups(people, lambda row: fold(whole_name(row))),
            query_names.__contains__,
        )


def oldest_per_name(rows, column):
    return {
        fold(row[column]): row
        for row in sorted(rows, key=itemgetter("id"), reverse=True)
        if fold(row[column])
    }


def fuzzy_pairs(stored):
    oldest = oldest_per_name(live(stored.accounts), "account_name")
    threshold = Fraction("0.4")
    for name_a, name_b in combinations(
        sorted(oldest, key=lambda name: oldest[name]["id"]), 2
    ):
        if similarity := similarity_above(name_a, name_b, threshold):
            a, b = oldest[name_a], oldest[name_b]
            names = {"name_a": a["account_name"], "name_b": b["account_name"]}
            yield names | {
                "id_a": a["id"],
                "id_b": b["id"],
                "similarity": float(round(similarity, 3)),
            }


def _join_on_key(leads, right_rows, key):
    """Inner join leads to right_rows on the given key. Null keys never match."""
    rows_by_key = groups(right_rows, key)
    return [
        (lead, other)
        for lead in leads
        if key(lead) is not None
        for other in rows_by_key.get(key(lead), ())
    ]


def _get_company_name(row):
    return row["company"] if "company" in row else row["account_name"]


def _find_rule_matches(stored):
    def get_name_key(row):
        parts = row["first_name"], row["last_name"]
        return None if None in parts else tuple(map(fold, parts))

    rules = {
        "email": ("contacts", lambda row: fold(row["email"]) or None),
        "phone": ("contacts", lambda row: fold(row["phone"]) or None),
        "name": ("contacts", get_name_key),
        "company": ("accounts", lambda row: fold(_get_company_name(row)) or None),
        "company_normalized": (
            "accounts",
            lambda row: stripped(_get_company_name(row)) or None,
        ),
    }
    for rule, (table, key) in rules.items():
        for lead, other in _join_on_key(live(stored.leads), live(stored[table]), key):
            is_exact_company_match = rule == "company_normalized" and fold(
                _get_company_name(lead)
            ) == fold(_get_company_name(other))
            yield {
                "rule": rule,
                "lead_id": lead["id"],
                "other_id": other["id"],
                "other_table": table,
                "plain": is_exact_company_match,
            }


def cross_module_duplicates(stored):
    return [pair for pair in _find_rule_matches(stored) if not pair["plain"]]


def cross_module_match_counts(stored):
    for pairs in groups(
        _find_rule_matches(stored), itemgetter("rule", "lead_id")
    ).values():
        yield pairs[0] | {
            "matches": len(pairs),
            "first_other_id": min(pair["other_id"] for pair in pairs),
        }


def cross_match_fields(stored):
    for mode, normalize_company in [("exact", fold), ("normalized", stripped)]:

        def get_join_key(row, normalize_company=normalize_company):
            parts = fold(row["email"]), normalize_company(_get_company_name(row))
            return parts if all(parts) else None

        for lead, contact in _join_on_key(
            live(stored.leads), live(stored.contacts), get_join_key
        ):
            ids = {"lead_id": lead["id"], "contact_id": contact["id"]}
            yield contact | lead | ids | {
                "match_mode": mode,
                "email_key": fold(lead["email"]),
            }


def resolve_people(stored):
    match_keys = {}
    for table in ("contacts", "leads"):
        for row in live(stored[table]):
            phone = re.sub("[^0-9+]", "", row["phone"] or "")
            key_validity = {
                fold(row["email"]): "@" in fold(row["email"]),
                phone: len(phone.replace("+", "")) >= 6,
            }
            match_keys[table, row["id"]] = [
                key for key, is_valid in key_validity.items() if is_valid
            ]
    nodes_by_key = groups(
        ((key, node) for node in match_keys for key in match_keys[node]), itemgetter(0)
    )
    visited = set()
    for root in sorted(match_keys):
        component, frontier = [], [root]
        while frontier:
            node = frontier.pop()
            if node not in visited:
                visited.add(node)
                component.append(node)
                frontier += [
                    neighbor
                    for key in match_keys[node]
                    for _, neighbor in nodes_by_key.pop(key, ())
                ]
        entity = {
            "entity_table": root[0],
            "entity_id": root[1],
            "entity_size": len(component),
        }
        yield from (
            entity | {"table_name": table, "id": record_id}
            for table, record_id in component
        )


def _is_missing_required_fields(prospect):
    return not all(
        (prospect[column] or "").strip() for column in ("contact_email", "company_name")
    )


def screen_prospects_normalized(stored):
    leads = live(stored.leads)
    by_email = groups(leads, lambda lead: fold(lead["email"]))
    by_company = groups(leads, lambda lead: stripped(lead["company"]))
    by_company.pop("", None)
    for prospect in stored.prospects:
        matched_leads = by_email.get(fold(prospect["contact_email"])) or by_company.get(
            stripped(prospect["company_name"])
        )
        if _is_missing_required_fields(prospect) or not matched_leads:
            yield prospect | {
                "dedup_status": (
                    "skipped" if _is_missing_required_fields(prospect) else "unique"
                )
            }
        else:
            match = {
                "dedup_match_id": min(lead["id"] for lead in matched_leads),
                "dedup_match_table": "leads",
            }
            yield prospect | match | {"dedup_status": "duplicate"}


stream_screen_prospects = screen_prospects_normalized


def screening_summary(stored):
    prospects_by_list = groups(
        screen_prospects_normalized(stored),
        lambda row: "null" if row["list_name"] is None else row["list_name"],
    )
    for name, prospects in prospects_by_list.items():
        for status, rows in groups(prospects, itemgetter("dedup_status")).items():
            counts = {
                "records": len(rows),
                "promoted": sum(row["sync_status"] == "inserted" for row in rows),
            }
            yield counts | {
                "list_name": name,
                "dedup_status": status,
                "list_total": len(prospects),
            }


def promote_prospects(stored):
    existing_keys = {
        (fold(lead["email"]), fold(lead["company"])) for lead in live(stored.leads)
    }
    for row in stored.prospects:
        lead = row | {
            "company": row["company_name"],
            "email": row["contact_email"],
            "number_of_employees": row["company_size"],
        }
        is_new = (
            not _is_missing_required_fields(row)
            and (fold(lead["email"]), fold(lead["company"])) not in existing_keys
        )
        within_limits = all(
            len(lead.get(field.column) or "") <= field.limit
            for field in FIELDS["leads"]
            if field.limit
        )
        if is_new and within_limits and row["sync_status"] != "inserted":
            yield lead | {
                "prospect_id": row["id"],
                "sync_status": "pending",
                "created_at": NOW,
            }


def promote_by_label(stored):
    accounts_by_name = groups(
        live(stored.accounts), lambda account: stripped(account["account_name"])
    )
    accounts_by_name.pop("", None)
    for row in stored.prospects:
        account_id = min(
            (
                account["id"]
                for account in accounts_by_name.get(stripped(row["company_name"]), [])
            ),
            default=None,
        )
        label = (
            "skipped"
            if not (row["company_name"] or "").strip()
            else "unique" if account_id is None else "duplicate"
        )
        dedup_result = {
            "prospect_id": row["id"],
            "dedup_status": label,
            "account_local_id": account_id,
        }
        contact = row | {
            "account_name": row["company_name"],
            "email": row["contact_email"],
        }
        contact["description"] = row["notes"]
        if label != "duplicate" or row["sync_status"] == "inserted":
            yield dedup_result | {
                "outcome": "already_inserted" if label == "duplicate" else "other_label"
            }
        elif any(
            len(contact.get(field.column) or "") > field.limit
            for field in FIELDS["contacts"]
            if field.limit
        ):
            yield dedup_result | {"outcome": "rejected"}
        else:
            yield contact | dedup_result | {
                "outcome": "inserted",
                "sync_status": "pending",
                "created_at": NOW,
            }


def apply_enrichment_rule(stored):
    by_company = groups(stored.prospects, lambda row: stripped(row["company_name"]))
    threshold = Fraction("0.8499999999")

    def is_populated(value):
        return value is not None and str(value).strip(" ")

    for company, leads in groups(
        live(stored.leads), lambda lead: stripped(lead["company"])
    ).items():
        scored = (
            (similarity_above(company, other, threshold), rows)
            for other, rows in by_company.items()
        )
        matches = sorted(
            (-similarity, row["id"], row)
            for similarity, rows in scored
            if similarity
            for row in rows
        )
        for column, source_column in (
            ("industry", "industry"),
            ("number_of_employees", "company_size"),
        ):
            for neg_score, prospect_id, row in [
                match for match in matches if is_populated(match[2][source_column])
            ][:1]:
                suggestion = {
                    "column_name": column,
                    "prospect_id": prospect_id,
                    "new_value": str(row[source_column]),
                }
                suggestion |= {
                    "match_confidence": Decimal(round(-neg_score * 10_000)) / 100,
                    "review_status": "pending",
                }
                yield from (
                    suggestion | {"lead_id": lead["id"]}
                    for lead in leads
                    if not is_populated(lead[column])
                )
