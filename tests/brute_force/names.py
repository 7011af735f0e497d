"""Reference implementations of name normalization and duplicate clustering."""

import re
import unicodedata
from collections import Counter
from functools import cache
from itertools import groupby
from operator import itemgetter

from tests.brute_force.fields import groups, live

_ABBREVIATIONS = dict(
    pair.split("=")
    for pair in "limited=ltd incorporated=inc corporation=corp company=co ооо=ooo зао=zao оао=oao ип=ip".split()
)
_LEGAL_SUFFIXES = {
    *_ABBREVIATIONS,
    *_ABBREVIATIONS.values(),
    *"llc plc gmbh sarl bv nv sa ag srl pty llp".split(),
}
_STOP_WORDS = set("the of in for to an at by with from a".split())
_TITLES = set(
    "mr mrs ms miss dr prof sir lord lady duke baron earl count countess rev fr".split()
)
_SOUNDEX_CODES = {
    letter: str(code)
    for code, letters in enumerate("bfpv cgjkqsxz dt l mn r".split(), 1)
    for letter in letters
}

COMPANY_COLUMNS = {"accounts": "account_name", "leads": "company"}


@cache
def company_forms(name):
    text = re.sub(
        r"\([a-z0-9]+\)", " ", unicodedata.normalize("NFKC", name or "").lower()
    )
    words = "".join(
        " and " if c == "&" else c if c.isalnum() or c == "_" else " " for c in text
    ).split()
    tokens = [word for word in words if word not in _LEGAL_SUFFIXES | _STOP_WORDS]
    suffix = [
        _ABBREVIATIONS.get(word, word) for word in words if word in _LEGAL_SUFFIXES
    ][-1:]
    letters = re.findall("[a-z]", "".join(tokens))
    codes = [
        code
        for code, _ in groupby(
            _SOUNDEX_CODES[letter] for letter in letters if letter in _SOUNDEX_CODES
        )
    ]
    return {
        "stripped": " ".join(tokens),
        "canonical": " ".join(sorted(tokens)),
        "normalized": " ".join([" ".join(tokens), *suffix]),
        "legal_suffix": "".join(suffix),
        "phonetic": (
            (
                letters[0].upper()
                + "".join(codes[letters[0] in _SOUNDEX_CODES :])
                + "000"
            )[:4]
            if letters
            else ""
        ),
    }


def stripped(name):
    return company_forms(name)["stripped"]


def _tokenize_person_name(first, last):
    parts = (
        unicodedata.normalize("NFKC", part or "").lower() for part in (first, last)
    )
    cleaned = (
        "".join(c for c in part if c.isalnum() or c.isspace() or c in "_-")
        for part in parts
    )
    return [word for part in cleaned for word in part.split() if word not in _TITLES]


def whole_name(row):
    return f"{row['first_name'] or ''} {row['last_name'] or ''}"


def standardize_companies(stored):
    name_counts = Counter(
        row[column]
        for table, column in COMPANY_COLUMNS.items()
        for row in live(stored[table])
    )
    return [
        {"name": name, "records": count} | company_forms(name)
        for name, count in name_counts.items()
        if name is not None
    ]


def standardize_people(stored):
    name_counts = Counter(
        (row["first_name"] or "", row["last_name"] or "")
        for row in live(stored.contacts + stored.leads)
    )
    for (first, last), count in name_counts.items():
        tokens = _tokenize_person_name(first, last)
        if first or last:
            forms = {
                "normalized": " ".join(tokens),
                "canonical": " ".join(sorted(tokens)),
            }
            yield {"first_name": first, "last_name": last, "records": count} | forms


def phonetic_blocks(stored):
    names = [account["account_name"] for account in live(stored.accounts)]
    for key, block in groups(
        names, lambda name: company_forms(name)["phonetic"]
    ).items():
        for name in set(block) if key else ():
            yield {
                "name": name,
                "phonetic": key,
                "block_names": len(set(block)),
                "block_records": len(block),
            }


def _has_distinct_names(names):
    return len({name.strip().lower() for name in names}) > 1


def _cluster_around_anchor(block):
    anchor, *candidates = sorted(block)
    anchor_tokens = set(stripped(anchor).split())
    overlap = {
        candidate: len(anchor_tokens & set(stripped(candidate).split()))
        for candidate in candidates
    }
    matches = [
        c
        for c in candidates
        if overlap[c] >= 2
        and overlap[c] / len(anchor_tokens | set(stripped(c).split())) >= 0.5
    ]
    return [anchor, *matches] if matches else []


def smart_company_duplicates(stored):
    for table, column in COMPANY_COLUMNS.items():
        rows_by_name = groups(
            (row for row in live(stored[table]) if row[column]), itemgetter(column)
        )
        unclustered = set(rows_by_name)
        for tier, form in [
            ("suffix_stripped", "stripped"),
            ("canonical_reorder", "canonical"),
            ("phonetic_match", "phonetic"),
        ]:
            eligible = [
                name
                for name in unclustered
                if form != "phonetic" or len(stripped(name).split()) > 1
            ]
            for key, block in groups(
                eligible, lambda name, form=form: company_forms(name)[form]
            ).items():
                if key and _has_distinct_names(block):
                    names = (
                        _cluster_around_anchor(block) if form == "phonetic" else block
                    )
                    unclustered -= set(names)
                    members = [
                        {"id": row["id"], "name": name}
                        for name in names
                        for row in rows_by_name[name]
                    ]
                    sizes = {
                        "cluster_records": len(members),
                        "cluster_names": len(names),
                    }
                    yield from (
                        m
                        | sizes
                        | {"table_name": table, "tier": tier, "cluster_key": key}
                        for m in members
                    )


def smart_person_duplicates(stored):
    get_name_parts = itemgetter("first_name", "last_name")
    for table in ("contacts", "leads"):
        for key, rows in groups(
            live(stored[table]),
            lambda row: " ".join(sorted(_tokenize_person_name(*get_name_parts(row)))),
        ).items():
            if key and _has_distinct_names(map(whole_name, rows)):
                cluster = {
                    "table_name": table,
                    "tier": "normalized_person",
                    "cluster_key": key,
                }
                cluster |= {
                    "cluster_records": len(rows),
                    "cluster_names": len(set(map(get_name_parts, rows))),
                }
                yield from (
                    cluster | {"id": row["id"], "name": whole_name(row).strip()}
                    for row in rows
                )


def largest_duplicate_clusters(stored):
    members = [*smart_company_duplicates(stored), *smart_person_duplicates(stored)]
    for table_members in groups(members, itemgetter("table_name")).values():
        clusters = sorted(
            groups(table_members, itemgetter("tier", "cluster_key")).items(),
            key=lambda c: (-len(c[1]), c[0]),
        )
        for rank, (_, rows) in enumerate(clusters[:100], 1):
            variants = sorted({row["name"] for row in rows})[:10]
            yield rows[0] | {
                "cluster_rank": rank,
                "first_id": min(row["id"] for row in rows),
                "variants": variants,
            }


def composite_normalized_duplicates(stored):
    def get_composite_key(lead):
        return (
            stripped(lead["company"]) or company_forms(lead["company"])["normalized"],
            lead["city"].strip().lower(),
        )

    complete_leads = [
        lead
        for lead in live(stored.leads)
        if all((lead[c] or "").strip(" ") for c in ("company", "city"))
    ]
    for (company, city), leads in groups(complete_leads, get_composite_key).items():
        ids = sorted(lead["id"] for lead in leads)
        if len(ids) > 1:
            group = {
                "company_key": company,
                "city_key": city,
                "records": len(ids),
                "first_id": ids[0],
                "last_id": ids[-1],
            }
            yield group | {
                "company_values": sorted({lead["company"] for lead in leads})
            }


def consolidate_accounts(stored):
    survivors, reassignments = {}, {}
    for account in sorted(live(stored.accounts), key=itemgetter("id")):
        if account["source_id"] and (
            key := company_forms(account["account_name"])["canonical"]
        ):
            survivor = survivors.setdefault(key, account)
            if survivor is not account:
                reassignment = {
                    "donor_id": account["id"],
                    "keep_id": survivor["id"],
                    "new_account_id": survivor["source_id"],
                }
                reassignments.setdefault(
                    account["source_id"],
                    reassignment | {"old_account_id": account["source_id"]},
                )
    for table in ("contacts", "deals"):
        for row in live(stored[table]):
            if row["account_id"] in reassignments:
                yield reassignments[row["account_id"]] | {
                    "table_name": table,
                    "id": row["id"],
                    "sync_status": "modified",
                }
