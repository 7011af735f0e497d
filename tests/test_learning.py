"""Evaluate the lead conversion and match confidence models against held-out labels."""

from itertools import product
from operator import itemgetter
from random import Random

import pytest

from crmweave.operators.candidates import Blocks, normalize_people
from crmweave.plans.learning import lead_conversion_scores, learned_match_confidence
from tests.brute_force.fields import groups
from tests.support.tables import (
    NOW,
    index_by,
    read_table,
    collect_rows,
    sample_folder,
    write_tables,
)


def test_conversion_score_auc_and_calibration_on_holdout_leads(spark, tmp_path):
    scored = collect_rows(
        lead_conversion_scores(spark, sample_folder("sf0.1"), output=tmp_path)
    )
    positives, negatives = (
        [row["score"] for row in scored if row["converted"] is label]
        for label in (True, False)
    )
    auc = (
        sum((pos > neg) + (pos == neg) / 2 for pos in positives for neg in negatives)
        / len(positives)
        / len(negatives)
    )
    assert auc >= 0.72
    assert (
        abs(sum(positives + negatives) - len(positives)) / len(positives + negatives)
        <= 0.06
    )
    [metrics] = read_table(tmp_path, "score_quality")
    assert (metrics["labelled"], metrics["auc"]) == (
        len(positives + negatives),
        pytest.approx(auc, abs=1e-3),
    )


def test_holdout_labels_do_not_leak_into_scores(spark, awkward, tmp_path):
    scores = index_by(lead_conversion_scores(spark, awkward), "id", "score")
    leads = [
        lead | {"converted": True} if lead["id"] in scores else lead
        for lead in read_table(awkward, "leads")
    ]
    rescored = index_by(
        lead_conversion_scores(spark, write_tables(tmp_path, leads=leads)),
        "id",
        "score",
    )
    assert rescored == pytest.approx(scores)
    assert all(0 <= score <= 1 for score in scores.values())


def test_scores_default_to_one_half_without_training_data(spark, tmp_path):
    write_tables(
        tmp_path,
        leads=[
            {"id": 1, "created_at": NOW, "title": "Unseen"},
            {"id": 2, "number_of_employees": -5},
        ],
    )
    assert index_by(
        lead_conversion_scores(spark, tmp_path), "id", "score"
    ) == pytest.approx({1: 0.5, 2: 0.5})


def generate_people(rng: Random, count: int) -> list[dict]:
    """Generate synthetic people. Colleagues share a company name, and some also share its email or phone number."""

    def random_word() -> str:
        return "".join(
            rng.choice("bdfgklmnprstvz") + rng.choice("aeiou") for _ in range(4)
        ).title()

    companies = [f"{random_word()} {random_word()}" for _ in range(count // 4)]
    people = []
    for i in range(count):
        company_id = rng.randrange(len(companies))
        person = {
            "id": i,
            "first_name": random_word(),
            "last_name": random_word(),
            "company": companies[company_id],
        }
        person["email"] = rng.choice(
            [f"p{i}@firm{company_id}.example"] * 8 + [f"info@firm{company_id}.example"]
        )
        person["phone"] = rng.choice([f"555 1{i:05}"] * 8 + [f"555 2{company_id:05}"])
        people.append(person)
    return people


def make_noisy_record(rng: Random, person: dict) -> dict:
    """Return a copy of a person record with random nulls, placeholders, titles and typos."""
    return person | {
        "first_name": rng.choice(["", "", "Dr. "]) + person["first_name"],
        "last_name": person["last_name"] + rng.choice([""] * 5 + ["x"]),
        "company": rng.choice(
            [person["company"]] * 6 + [f"{person['company']} Ltd", "Unknown"]
        ),
        "email": rng.choice([person["email"]] * 8 + [None, "none@unknown.example"]),
        "phone": rng.choice([person["phone"]] * 6 + [None, "000 000 0000"]),
    }


def test_applied_matches_have_high_precision_and_recall(spark, tmp_path):
    rng = Random(0)
    people = generate_people(rng, 1500)
    column_map = {"company": "company_name", "email": "contact_email"}
    prospects = [
        {
            column_map.get(name, name): value
            for name, value in make_noisy_record(rng, person).items()
        }
        for person in people[500:]
    ]
    write_tables(
        tmp_path,
        leads=[make_noisy_record(rng, person) for person in people[:1000]],
        prospects=prospects,
    )

    candidates = collect_rows(learned_match_confidence(spark, tmp_path))
    is_correct = [
        row["prospect_id"] == row["lead_id"]
        for row in candidates
        if row["decision"] == "apply"
    ]
    assert sum(is_correct) >= 0.99 * len(is_correct) and sum(is_correct) >= 0.9 * 500
    assert sum(row["prospect_id"] == row["lead_id"] for row in candidates) >= 0.98 * 500


def test_match_confidence_handles_edge_cases_and_empty_input(spark, awkward, tmp_path):
    assert all(
        0 <= row["confidence"] <= 1
        for row in collect_rows(learned_match_confidence(spark, awkward))
    )
    assert not collect_rows(
        learned_match_confidence(
            spark, write_tables(tmp_path, leads=[], prospects=[{"id": 1}])
        )
    )


def test_all_leads_sharing_a_value_are_scored_and_ties_require_review(spark, tmp_path):
    # These person records are synthetic.
    duplicate_lead = {
        "first_name": "Ann",
        "last_name": "Ross",
        "phone": "555 0202",
        "email": "ann@a.example",
    }
    leads = [
        {"id": 1, "first_name": "Zed", "last_name": "Quux", "phone": "555 0101"},
        {
            "id": 2,
            "first_name": "Jonathan",
            "last_name": "Richardson",
            "phone": "555 0101",
        },
        duplicate_lead | {"id": 3},
        duplicate_lead | {"id": 4},
    ]
    prospects = [
        {
            "id": 1,
            "first_name": "Jonathon",
            "last_name": "Richardsen",
            "phone": "555 0101",
        },
        {
            "id": 2,
            "first_name": "Ann",
            "last_name": "Ross",
            "phone": "555 0202",
            "contact_email": "ann@a.example",
        },
    ]
    data_dir = write_tables(tmp_path / "data", leads=leads, prospects=prospects)
    rows = index_by(
        learned_match_confidence(spark, data_dir, output=tmp_path / "out"), "lead_id"
    )
    assert (rows[2]["match_rank"], rows[1]["match_rank"]) == (1, 2)
    assert (rows[3]["equal_leads"], rows[3]["decision"]) == (2, "review") and rows[3][
        "confidence"
    ] > 0.95
    assert index_by(
        read_table(tmp_path / "out", "lead_profiles"), "id", "profile_id"
    ) == {1: 1, 2: 2, 3: 3, 4: 3}


def test_candidates_include_all_exact_email_and_name_matches(spark, tmp_path):
    data_dir = sample_folder("sf0.1")
    candidates = collect_rows(
        learned_match_confidence(spark, data_dir, output=tmp_path)
    )
    scored_pairs = {(row["prospect_id"], row["lead_id"]) for row in candidates}
    leads = groups(read_table(tmp_path, "lead_profiles"), itemgetter("email", "name"))
    prospects_df = normalize_people(
        spark.read.parquet(str(data_dir / "prospects.parquet")),
        "contact_email",
        "company_name",
    )
    exact_matches = [
        (prospect["id"], lead["profile_id"])
        for prospect in collect_rows(prospects_df.dropna(subset=["email", "name"]))
        for lead in leads[prospect["email"], prospect["name"]]
    ]
    assert len(exact_matches) > 1_000 and set(exact_matches) <= scored_pairs


def test_placeholder_requires_second_matching_field_to_limit_pairs(spark, tmp_path):
    leads = [
        person | {"phone": "000 000 0000"}
        for person in generate_people(Random(1), 2_000)
    ]
    prospects = [
        {"id": lead["id"], "phone": "0000000000"}
        | {"first_name": lead["first_name"] + "h", "last_name": lead["last_name"] + "s"}
        for lead in leads[:1_000]
    ]
    data_dir = write_tables(
        tmp_path / "data",
        leads=leads,
        prospects=[*prospects, {"id": -1, "phone": "0000000000"}],
    )
    rows = collect_rows(
        learned_match_confidence(spark, data_dir, output=tmp_path / "out")
    )
    assert (
        len(rows) < 1_100
        and sum(row["prospect_id"] == row["lead_id"] for row in rows) == 1_000
    )
    ambiguous = index_by(read_table(tmp_path / "out", "ambiguous_prospects"), "id")
    assert ambiguous[-1] == {"id": -1, "holders": 2_000, "fields": ["phone"]}
    members = read_table(tmp_path / "out", "placeholder_holders")
    [placeholder] = (row["placeholder"] for row in members if row["prospect_id"] == -1)
    assert {
        row["profile_id"] for row in members if row["placeholder"] == placeholder
    } == {None, *range(2_000)}


@pytest.mark.parametrize("count", [26, 300])
def test_pairs_with_second_matching_field_are_scored_at_any_block_size(
    spark, tmp_path, count
):
    # These person records are synthetic.
    name = {"first_name": "Jonathan", "last_name": "Richardson"}
    email = "jon@a.example"
    leads = [
        name | {"id": i, "email": email, "phone": f"555 1{i:05}"} for i in range(count)
    ]
    prospect = name | {"id": 1, "contact_email": email, "phone": "555 999999"}
    misspelled = prospect | {
        "id": 2,
        "first_name": "Jonathanh",
        "last_name": "Richardsons",
    }
    data_dir = write_tables(
        tmp_path / "data", leads=leads, prospects=[prospect, misspelled]
    )
    rows = collect_rows(
        learned_match_confidence(spark, data_dir, output=tmp_path / "out")
    )
    assert sorted((row["prospect_id"], row["lead_id"]) for row in rows) == list(
        product([1, 2], range(count))
    )
    assert all(
        row["decision"] == "review" and 0 < row["confidence"] <= 1 for row in rows
    )
    assert not read_table(tmp_path / "out", "ambiguous_prospects")


def test_multi_tile_block_yields_each_pair_once(spark):
    # These person records are synthetic.
    values = [
        "'Ann' AS first_name",
        "'Ross' AS last_name",
        "'ann@a.example' AS email",
        "'' AS company",
    ]
    people_df = normalize_people(
        spark.range(40).selectExpr("id", "'555 01' || id AS phone", *values),
        "email",
        "company",
    )
    pairs = Blocks.of(people_df, people_df, 0.01).candidates(tile_rows=16).collect()
    assert sorted(map(tuple, pairs)) == list(product(range(40), repeat=2))


def test_large_block_with_two_placeholders_is_scored_without_biasing_model(
    spark, tmp_path
):
    rng = Random(0)
    placeholders = {"email": "none@unknown.example", "phone": "000 000 0000"}
    people = [
        person | placeholders if person["id"] % 3 == 0 else person
        for person in generate_people(rng, 1500)
    ]
    column_map = {"company": "company_name", "email": "contact_email"}
    prospects = [
        {
            column_map.get(name, name): value
            for name, value in make_noisy_record(rng, person).items()
        }
        for person in people[500:]
    ]
    write_tables(
        tmp_path,
        leads=[make_noisy_record(rng, person) for person in people[:1000]],
        prospects=prospects,
    )

    candidates_df = learned_match_confidence(spark, tmp_path)
    assert sum(row["links"] for row in collect_rows(candidates_df)) > 200**2
    is_correct = [
        row["prospect_id"] == row["lead_id"]
        for row in collect_rows(candidates_df.filter("decision = 'apply'"))
    ]
    assert sum(is_correct) >= 0.99 * len(is_correct) and sum(is_correct) >= 0.9 * 500


def test_placeholder_block_yields_one_row_per_prospect_that_expands_to_all_pairs(
    spark, tmp_path
):
    placeholders = {"company": "Unknown", "phone": "0000000000"}
    people = [
        person | (placeholders if person["id"] % 3 == 0 else {})
        for person in generate_people(Random(2), 3_000)
    ]
    shared_columns = ("id", "last_name", "phone")
    prospects = [
        {"company_name": row["company"]} | {name: row[name] for name in shared_columns}
        for row in people[1_500:]
    ]
    data_dir = write_tables(
        tmp_path / "data", leads=people[:1_500], prospects=prospects
    )
    rows = collect_rows(
        learned_match_confidence(spark, data_dir, output=tmp_path / "out")
    )
    assert len(rows) < 3 * 1_500

    members = groups(
        read_table(tmp_path / "out", "placeholder_holders"), itemgetter("placeholder")
    )
    block_rows = [row for row in rows if row["crowd"]]
    assert {(row["lead_id"], row["links"], row["decision"]) for row in block_rows} == {
        (None, 500, "review")
    }
    pairs = {
        (row["prospect_id"], member["profile_id"])
        for row in block_rows
        for member in members[row["crowd"]]
    }
    assert {pair for pair in pairs if pair[1] is not None} == set(
        product(range(1_500, 3_000, 3), range(0, 1_500, 3))
    )
