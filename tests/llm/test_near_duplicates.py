from collections import Counter
from fractions import Fraction
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from crmweave.llm import confirmation, near_duplicates
from crmweave.llm.batches import map_tasks
from crmweave.llm.chosen_path import (
    assign_candidate_leaves,
    pair_recall,
    required_tree_count,
)
from crmweave.llm.near_duplicates import (
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from crmweave.llm.queries import duplicate_components
from crmweave.llm.shingles import (
    hash_shingle_sets,
    parity_bitmap,
    signature,
    similarity_upper_bounds,
)
from crmweave.sources.storage import materialize
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    mutate_text,
    make_docs_df,
    prose,
    split_words,
)
from tests.support.stages import broadcast_rows, shuffle_rows_per_task
from tests.support.tables import sample_folder


def shingle_set(text, width):
    words = split_words(text)
    return {
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, bool(words)))
    }


def brute_force_clusters(texts, width):
    shingle_sets, component_ids = [shingle_set(text, width) for text in texts], list(
        range(len(texts))
    )
    for i, j in combinations(range(len(texts)), 2):
        sizes = sorted([len(shingle_sets[i]), len(shingle_sets[j])])
        if component_ids[i] != component_ids[j] and 5 * sizes[0] >= 4 * sizes[1] > 0:
            if 9 * len(shingle_sets[i] & shingle_sets[j]) >= 4 * sum(sizes):
                low, high = sorted([component_ids[i], component_ids[j]])
                component_ids = [
                    low if label == high else label for label in component_ids
                ]
    return {
        doc_id: (len(shingle_sets[doc_id]), label, label == doc_id)
        for doc_id, label in enumerate(component_ids)
    }


def outcome(df):
    return {
        doc_id: (row["n_shingles"], row["component_id"], row["kept"])
        for doc_id, row in collect_by_doc_id(df).items()
    }


def numbered(start, end, prefix="w"):
    return " ".join(f"{prefix}{i}" for i in range(start, end))


@pytest.fixture
def fixed_plans(spark):
    """Return a session with AQE (including skew handling) and automatic broadcast joins disabled."""
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.shuffle.partitions", "16")
    return session


@pytest.fixture
def confirmations(monkeypatch):
    """Return a list that records how many texts each task receives for candidate pair verification."""
    texts_per_task = []

    def map_tasks_spy(texts, *args):
        texts_per_task.extend(
            Counter(texts.selectExpr("spark_partition_id()").collect()).values()
        )
        return map_tasks(texts, *args)

    monkeypatch.setattr(confirmation, "map_tasks", map_tasks_spy)
    return texts_per_task


def test_sample_document_clusters_match_brute_force(spark):
    texts = (
        pq.read_table(sample_folder("sf0.01") / "documents.parquet")
        .sort_by("doc_id")["text"]
        .to_pylist()
    )
    assert outcome(
        duplicate_components(spark, sample_folder("sf0.01"))
    ) == brute_force_clusters(texts, 2)


def test_oversized_leaves_chains_ties_and_edge_cases_match_brute_force(
    spark, monkeypatch
):
    monkeypatch.setattr(near_duplicates, "LINKS_PER_TASK", 50)
    variants = [mutate_text(prose(0, 200), seed, seed % 7) for seed in range(300)]
    shared_prefix_texts = [
        f"{prose(1, 80)} {prose(seed, 30)}" for seed in range(2, 150)
    ]
    chain = [numbered(start, start + 100) for start in range(200, 0, -5)]
    threshold_cases = [
        numbered(0, 44, "a"),
        numbered(0, 54, "a"),
        numbered(0, 43, "b"),
        numbered(0, 54, "b"),
    ]
    long_texts = [prose(3, 80_000), mutate_text(prose(3, 80_000), 0, 500)]
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "ONE\ttwo",
        *variants[::-1],
        *shared_prefix_texts,
        *chain,
        *threshold_cases,
        *long_texts,
    ]
    groups = find_near_duplicate_groups(
        make_docs_df(spark, texts), leaf_size=30, tile_size=40
    )
    assert outcome(groups) == brute_force_clusters(texts, 5)


def test_trees_meet_target_recall_at_similarity_threshold(spark):
    texts = [
        numbered(start, start + 90, f"p{pair}w")
        for pair in range(1_000)
        for start in (0, 10)
    ]
    signatures = list(map(signature, hash_shingle_sets(pa.array(texts), 1)))
    leaves = assign_candidate_leaves(
        spark.createDataFrame(pa.table({"id": range(2_000), "signature": signatures})),
        0.8,
        0.99,
    )
    assert leaves.filter("id = leaf + 1").count() >= 995
    assert pair_recall(0.8, 0.8, 12, required_tree_count(0.8, 12, 0.99) - 1) < 0.99


def test_bitmap_bounds_never_underestimate_similar_pairs():
    texts = [
        mutate_text(prose(0, 256 + seed % 9), seed, seed // 2) for seed in range(40)
    ]
    shingle_sets = sorted(hash_shingle_sets(pa.array(texts), 2), key=len)
    sizes = np.array(list(map(len, shingle_sets)))
    bitmaps = list(map(parity_bitmap, shingle_sets))
    assert len(set(map(len, bitmaps))) == 2
    bounds = similarity_upper_bounds(
        sizes, bitmaps, np.ones((40, 40), bool), Fraction(4, 5)
    )
    for i, j in combinations(range(40), 2):
        similarity = len(np.intersect1d(shingle_sets[i], shingle_sets[j])) / len(
            np.union1d(shingle_sets[i], shingle_sets[j])
        )
        assert bounds[i, j] >= similarity - 1e-6 or similarity < 0.8
        assert bounds[i, j] == 0 or similarity > 0.75


def test_heavily_duplicated_text_does_not_cause_task_skew(fixed_plans, tmp_path):
    docs = fixed_plans.range(6_000).selectExpr(
        "id AS doc_id", "IF(id % 3 = 0, 'the same', md5(string(id))) AS text"
    )
    with shuffle_rows_per_task(fixed_plans, tmp_path / "log") as stages:
        groups = outcome(find_near_duplicate_groups(docs))
    assert groups == {
        doc_id: (1, doc_id, True) if doc_id % 3 else (1, 0, doc_id == 0)
        for doc_id in range(6_000)
    }
    assert (
        max(
            max(task_rows) / sum(task_rows)
            for task_rows in stages.values()
            if sum(task_rows) >= 4_000
        )
        <= 1 / 5
    )


def test_tree_paths_are_not_broadcast(spark, tmp_path):
    docs = spark.range(2_000).selectExpr(
        "id AS doc_id", "md5(string(id DIV 2)) AS text"
    )
    with broadcast_rows(spark, tmp_path / "log") as broadcast_sizes:
        deduplicated = collect_by_doc_id(drop_near_duplicates(docs))
    assert sorted(deduplicated) == list(range(0, 2_000, 2))
    assert max(broadcast_sizes) <= 2_000


def test_highly_compressible_texts_are_not_broadcast(spark, tmp_path):
    texts = materialize(
        spark.range(200, numPartitions=1).selectExpr(
            "id", "repeat('one two ', 500) AS text"
        )
    )
    bundles = spark.range(1_000).selectExpr(
        "xxhash64(id DIV 2) AS bundle", "id % 200 AS id"
    )
    with broadcast_rows(spark, tmp_path / "log") as broadcast_sizes:
        edges = confirmation.verify_candidate_edges(
            bundles, texts, 2, Fraction(4, 5)
        ).collect()
    assert set(edges) == {(low + 1, low) for low in range(0, 200, 2)}
    assert not broadcast_sizes


def test_near_duplicates_with_equal_signatures_need_few_verifications(
    spark, confirmations
):
    page = numbered(0, 400)
    texts = [page, *(f"{page} visitor{i}" for i in range(599))]
    groups = outcome(
        find_near_duplicate_groups(
            make_docs_df(spark, texts), leaf_size=30, tile_size=50
        )
    )
    assert {component for _, component, _ in groups.values()} == {0}
    assert sum(confirmations) < 3 * len(texts)


def test_near_miss_against_large_cluster_is_verified_across_tasks(
    fixed_plans, confirmations, monkeypatch
):
    monkeypatch.setattr(near_duplicates, "BUNDLE_SHINGLES", 20_000)
    texts = [numbered(0, 324), *(f"{numbered(0, 404)} visitor{i}" for i in range(600))]
    groups = outcome(find_near_duplicate_groups(make_docs_df(fixed_plans, texts)))
    assert Counter(component for _, component, _ in groups.values()) == {0: 1, 1: 600}
    assert max(confirmations) < len(texts) / 2


@pytest.mark.parametrize("width", [1, 2, 5])
def test_find_similar_pairs_matches_exact_jaccard(width):
    variants = [
        mutate_text(prose(0, 1_500), seed, seed * 6 // width) for seed in range(40)
    ]
    texts = [
        *variants,
        *(mutate_text(prose(1, 1_500), seed, seed) for seed in range(20)),
        *EDGE_CASE_TEXTS[1:],
        "one two",
        "ONE",
    ]
    shingle_sets = [shingle_set(text, width) for text in texts]
    expected = [
        [5 * len(left & right) >= 4 * len(left | right) > 0 for right in shingle_sets]
        for left in shingle_sets
    ]
    assert (
        confirmation.find_similar_pairs(pa.array(texts), width, Fraction(4, 5)).tolist()
        == expected
    )


def test_templated_pages_just_below_threshold_avoid_all_pairs_comparison(
    spark, confirmations
):
    # The shared template gives each pair a Jaccard similarity of 0.79; a few pages overlap enough to pass the threshold.
    texts = [
        f"{numbered(0, 158)} {numbered(0, 21, f'page{page}w')}" for page in range(1_200)
    ]
    texts += [
        " ".join([*texts[page].split()[:162], numbered(0, 17, f"other{page}w")])
        for page in range(40)
    ]
    groups = outcome(
        find_near_duplicate_groups(
            make_docs_df(spark, texts), leaf_size=30, tile_size=50
        )
    )
    assert (
        groups == brute_force_clusters(texts, 5)
        and sum(not kept for _, _, kept in groups.values()) == 40
    )
    assert sum(confirmations) < 25 * len(texts)


def test_drop_near_duplicates_keeps_one_full_row_per_group(spark):
    texts = [
        prose(0),
        mutate_text(prose(0), 1, 1),
        prose(2),
        prose(2),
        prose(0),
        None,
        "",
    ]
    docs = make_docs_df(spark, texts, ids=[5, 3, 8, 8, None, 1, 2])
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert Counter(row.doc_id for row in deduplicated.collect()) == Counter(
        [3, 8, None, 1, 2]
    )


def test_handles_empty_input_and_rejects_invalid_recall(spark):
    assert find_near_duplicate_groups(make_docs_df(spark, [])).isEmpty()
    with pytest.raises(ValueError, match="recall"):
        find_near_duplicate_groups(make_docs_df(spark, []), recall=1)
