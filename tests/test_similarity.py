"""Tests that compare similarity joins to brute force, using tiles small enough to trigger every skew mitigation."""

from fractions import Fraction
from itertools import combinations, product
from random import Random

import pyarrow as pa
import pytest

from crmweave.operators.frames import select_columns
from crmweave.operators.pairing import (
    SelfJoinSpec,
    compute_block_sizes,
    plan_skewed_block_grids,
    join_tiles,
)
from crmweave.operators.similarity import (
    find_approximate_matches,
    find_nearest_neighbors,
    find_similar_pairs,
)
from crmweave.plans.fuzzy import approx_company_matches, fuzzy_pairs
from tests.brute_force.fields import live
from tests.brute_force.matching import nearest, oldest_per_name, similarity_above
from tests.support.tables import StoredTables, collect_rows, write_tables


def generate_similar_names(seed: int) -> list[str]:
    """Generate names from a three-letter alphabet, near duplicates, and names with identical or empty trigram sets."""
    rng = Random(seed)

    def generate_word() -> str:
        return "".join(rng.choices("abc", k=rng.randint(1, 6)))

    names = {
        " ".join(generate_word() for _ in range(rng.randint(1, 3))) for _ in range(150)
    }
    names |= {
        f"global holdings {suffix}"
        for suffix in [*range(60), *(generate_word() for _ in range(20))]
    }
    names |= {f"global holdings{'!' * suffix_length}" for suffix_length in range(12)}
    return sorted(names | {"a", "a!", "a a", "ab", "ab?", "?!", "--"})


def create_names_df(spark, names):
    return spark.createDataFrame(pa.table({"name": list(names)}))


@pytest.mark.parametrize(
    ("threshold", "tile_rows"),
    [("0", 16), ("0.2", 8), ("0.4", 4), ("0.5", 4096), ("0.8", 2)],
)
def test_every_similar_pair_is_found_once(spark, threshold, tile_rows):
    names = generate_similar_names(tile_rows)
    pairs = collect_rows(
        find_similar_pairs(
            create_names_df(spark, names), "name", float(threshold), tile_rows=tile_rows
        )
    )
    actual = sorted(
        (*sorted([pair["a"]["name"], pair["b"]["name"]]), pair["exact_similarity"])
        for pair in pairs
    )
    scored_pairs = (
        (a, b, similarity_above(a, b, Fraction(threshold)))
        for a, b in combinations(names, 2)
    )
    assert actual == [
        (a, b, float(similarity)) for a, b, similarity in scored_pairs if similarity
    ]


def test_self_join_shuffles_blocks_once(many_tasks, capsys):
    find_similar_pairs(
        create_names_df(many_tasks, ["acme steel", "acme steels"]), "name", 0.4
    ).explain()
    assert capsys.readouterr().out.count("Exchange hashpartitioning(block") == 1


@pytest.mark.parametrize("tile_rows", [7, 4096])
def test_self_join_pairs_row_once_with_itself_and_earlier_rows_in_block(
    spark, tile_rows
):
    df = select_columns(spark.range(120), "id", block="nullif(least(id DIV 5, 3), 0)")
    join_spec = SelfJoinSpec("id % 3 > 0", "id")
    grids = plan_skewed_block_grids(
        compute_block_sizes(df, df.filter(join_spec.where)), tile_rows
    )
    actual = sorted(
        map(
            tuple,
            join_tiles(df, join_spec, grids, "true")
            .selectExpr("r.id", "l.id")
            .collect(),
        )
    )
    blocks = (range(5, 10), range(10, 15), range(15, 120))
    assert actual == [
        (a, b) for block in blocks for a, b in product(block, block) if a <= b and a % 3
    ]


def test_pairs_exactly_at_an_inclusive_threshold_are_found(spark):
    names = generate_similar_names(1)
    pairs = collect_rows(
        find_similar_pairs(create_names_df(spark, names), "name", 0.5, inclusive=True)
    )
    actual = sorted(
        tuple(sorted([pair["a"]["name"], pair["b"]["name"]])) for pair in pairs
    )
    assert 0.5 in {pair["exact_similarity"] for pair in pairs}
    assert actual == [
        pair
        for pair in combinations(names, 2)
        if similarity_above(*pair, Fraction("0.4999"))
    ]


def test_null_empty_and_duplicate_names_produce_no_extra_pairs(spark, tmp_path):
    names = [
        None,
        None,
        "",
        " ",
        "?!",
        "!?",
        "Acme Steel",
        " ACME STEEL",
        "Acme Steels",
    ]
    accounts = [
        {"id": account_id, "account_name": name}
        for account_id, name in enumerate(names)
    ]
    pairs = fuzzy_pairs(
        spark, write_tables(tmp_path / "odd", accounts=accounts * 2)
    ).collect()
    assert list(map(tuple, pairs)) == [(6, 8, "Acme Steel", "Acme Steels", 0.769)]
    assert fuzzy_pairs(spark, write_tables(tmp_path / "empty", accounts=[])).isEmpty()


@pytest.mark.parametrize(
    ("threshold", "count", "tile_rows"),
    [("0.6", 3, 4), ("0.3", 1, 8), ("0.5", 5, 16), ("0", 2, 8)],
)
def test_nearest_neighbors_among_near_duplicates(spark, threshold, count, tile_rows):
    names = generate_similar_names(count)
    actual = collect_rows(
        find_nearest_neighbors(
            create_names_df(spark, names),
            "name",
            float(threshold),
            count,
            tile_rows=tile_rows,
        )
    )
    assert sorted(
        (row["a"]["name"], row["rank"], row["b"]["name"], row["similarity"])
        for row in actual
    ) == [
        (name, rank, *neighbor)
        for name in names
        for rank, neighbor in enumerate(
            nearest(name, names, Fraction(threshold), count), 1
        )
    ]


@pytest.mark.parametrize("threshold", [-0.1, 1])
def test_out_of_range_threshold_is_rejected(spark, threshold):
    with pytest.raises(ValueError, match="threshold"):
        find_similar_pairs(create_names_df(spark, ["a"]), "name", threshold)


def test_approximate_matches_find_pairs_just_above_the_threshold(spark):
    rng = Random(0)
    left = [
        "".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=25)) for _ in range(1000)
    ]
    right = [name[:20] + "12345" for name in left]
    true_pairs = {
        pair for pair in zip(left, right) if similarity_above(*pair, Fraction("0.6"))
    }
    matches = collect_rows(
        find_approximate_matches(
            create_names_df(spark, left),
            "name",
            create_names_df(spark, right),
            "name",
            0.6,
            tile_rows=2,
        )
    )
    actual = [(match["a"]["name"], match["b"]["name"]) for match in matches]
    assert (
        len(true_pairs) > 900
        and len(actual) == len(set(actual))
        and set(actual) <= true_pairs
    )
    assert len(actual) >= 0.97 * len(true_pairs)


def test_company_matches_have_high_recall_and_no_false_positives(spark, data):
    tables = StoredTables(data)
    accounts = oldest_per_name(live(tables.accounts), "account_name")
    true_pairs = {
        (
            prospect_name,
            account_name,
            float(round(similarity, 3)),
            accounts[account_name]["id"],
        )
        for prospect_name, account_name in product(
            oldest_per_name(tables.prospects, "company_name"), accounts
        )
        if (
            similarity := similarity_above(prospect_name, account_name, Fraction("0.6"))
        )
    }
    actual = [
        tuple(row.values()) for row in collect_rows(approx_company_matches(spark, data))
    ]
    false_negatives = true_pairs - set(actual)
    assert actual and len(actual) == len(set(actual)) and set(actual) <= true_pairs
    assert all(pair[2] < 1 for pair in false_negatives)
    assert len(false_negatives) <= max(
        2, 0.05 * sum(pair[2] < 1 for pair in true_pairs)
    )
