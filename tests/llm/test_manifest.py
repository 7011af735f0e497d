from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from crmweave.llm.manifest import Manifest, TreeShape, build_manifest
from crmweave.llm.tree_blocks import Block, node_positions, tree_height, node_count
from tests.llm import brute_force
from tests.llm.corpus import EDGE_CASE_TEXTS, make_docs_df, make_docs_table
from tests.support.stages import shuffle_rows_per_task
from tests.support.tables import assert_same_rows, index_by, collect_rows

# Row counts per source, chosen to straddle the block and tier boundaries for 9-leaf blocks.
SIZES = {
    None: 2,
    "": 1,
    "a": 9,
    "B": 10,
    "é": 82,
    "￿": 3,
    "😀": 28,
    **{f"tiny{n}": 1 for n in range(4)},
}
SOURCES = [source for source, size in SIZES.items() for _ in range(size)]
COLUMNS = {"ids": [i * 37 % 139 - 50 for i in range(len(SOURCES))], "sources": SOURCES}
TEXTS = [
    *EDGE_CASE_TEXTS,
    "long " * 400_000,
    *(f"text\n{n}" for n in range(len(SOURCES) - len(EDGE_CASE_TEXTS) - 1)),
]
DOCS = make_docs_table(TEXTS, **COLUMNS).to_pylist()


@pytest.fixture(scope="module")
def docs(spark):
    conflicting_columns = (
        f"'x' AS {name}"
        for name in ("tree", "digest", "place", "block", "leaf", "proof")
    )
    return make_docs_df(spark, TEXTS, **COLUMNS).selectExpr("*", *conflicting_columns)


@pytest.fixture(scope="module")
def manifest(spark, docs, tmp_path_factory):
    path = tmp_path_factory.mktemp("manifest")
    build_manifest(docs, path, shape=TreeShape(block_height=2))
    return Manifest(spark, path)


def expected_subtree_layout(
    arity: int, levels: int, depth: int = 0, index: int = 0
) -> list[tuple[int, int]]:
    """Return a subtree's ``(depth, index)`` nodes in recursive van Emde Boas order."""
    if levels == 1:
        return [(depth, index)]
    top_levels = levels // 2
    bottom_roots = range(index * arity**top_levels, (index + 1) * arity**top_levels)
    bottom_nodes = (
        node
        for root in bottom_roots
        for node in expected_subtree_layout(
            arity, levels - top_levels, depth + top_levels, root
        )
    )
    return [*expected_subtree_layout(arity, top_levels, depth, index), *bottom_nodes]


@pytest.mark.parametrize(
    "arity, levels", [(2, 1), (2, 4), (2, 7), (3, 5), (3, 8), (5, 3)]
)
def test_node_positions_match_recursive_layout(arity, levels):
    actual = [
        node_positions(arity, levels, depth, np.array([index]))[0]
        for depth, index in expected_subtree_layout(arity, levels)
    ]
    assert actual == list(range(node_count(arity, levels)))


@pytest.mark.parametrize("arity", [2, 3, 4])
def test_blocks_of_every_size_match_reference_merkle_tree(arity):
    for size in range(1, 70):
        leaves = [brute_force.hashed(str(i)) for i in range(size)]
        block = Block.build(
            arity, tree_height(arity, size), bytes.fromhex("".join(leaves))
        )
        steps, step_indices = block.paths(np.arange(size))
        proofs = [
            [dict(zip(("before", "after"), steps[i])) for i in path]
            for path in step_indices
        ]
        assert (block.root.hex(), proofs) == brute_force.merkle_tree(leaves, arity)


def test_proofs_match_reference_across_blocks_and_tiers(manifest):
    expected = brute_force.manifest_proofs(DOCS)
    assert_same_rows(manifest.proofs(), expected)
    subroots = index_by(expected, "doc_id", "subroot")
    assert index_by(manifest.subroots(), "source", "subroot") == {
        doc["source"]: subroots[doc["doc_id"]] for doc in DOCS
    }
    assert manifest.root == expected[0]["root"]


def test_returns_proofs_for_requested_documents(spark, manifest):
    requested_ids = spark.createDataFrame(
        [(7,), (7,), (-50,), (10**9,), (None,)], "doc_id long"
    )
    expected = [
        row for row in brute_force.manifest_proofs(DOCS) if row["doc_id"] in (7, -50)
    ]
    assert_same_rows(manifest.proofs(requested_ids), expected)


def test_audit_detects_modified_missing_and_added_rows(manifest, docs):
    modified_docs = docs.filter("doc_id <> 3").selectExpr(
        "IF(doc_id = 4, 999, doc_id) AS doc_id",
        "IF(doc_id = 5, 'de', lang) AS lang",
        "source",
        "n_chars",
        "text",
    )
    audit_rows = index_by(manifest.audit(modified_docs), "doc_id")
    assert {doc_id for doc_id, row in audit_rows.items() if not row["verified"]} == {
        3,
        4,
        5,
    }
    assert audit_rows[3]["folded_root"] is None
    modified_leaf = brute_force.leaf_hash(index_by(DOCS, "doc_id")[5] | {"lang": "de"})
    assert audit_rows[5]["folded_root"] == brute_force.root_from_proof(
        modified_leaf, audit_rows[5]["proof"]
    )
    assert set(index_by(manifest.unlisted(modified_docs), "doc_id")) == {5, 999}


def test_manifest_diff_matches_row_level_diff(spark, manifest):
    updated_docs = [
        doc for doc in DOCS if doc["source"] != "a" and doc["doc_id"] not in (3, 5)
    ]
    updated_docs += [
        index_by(DOCS, "doc_id")[5] | {"text": None},
        DOCS[0],
        DOCS[0],
        DOCS[20] | {"source": "new", "doc_id": None},
    ]
    updated_df = spark.createDataFrame(
        pa.Table.from_pylist(updated_docs, make_docs_table([]).schema)
    )
    count_deltas, old_counts = (
        Counter(
            (doc["source"], doc["doc_id"], brute_force.leaf_hash(doc))
            for doc in snapshot
        )
        for snapshot in (updated_docs, DOCS)
    )
    count_deltas.subtract(old_counts)
    changes = (
        build_manifest(updated_df, shape=TreeShape(block_height=2))
        .changes_since(manifest)
        .collect()
    )
    assert Counter(map(tuple, changes)) == Counter(
        (*leaf, delta) for leaf, delta in count_deltas.items() if delta
    )
    assert manifest._leaves_outside(manifest).isEmpty()


def test_duplicate_rows_duplicate_ids_and_null_ids_each_get_a_leaf(spark):
    texts = ["a", "a", "b", "c", "d", None]
    ids = [1, 1, 1, None, None, 0]
    docs = make_docs_df(spark, texts, ids=ids, langs=[None] * 6)
    audit_rows = collect_rows(
        build_manifest(docs, shape=TreeShape(arity=2)).audit(docs)
    )
    expected = brute_force.manifest_proofs(
        make_docs_table(texts, ids, langs=[None] * 6).to_pylist(), arity=2
    )
    assert_same_rows(
        audit_rows,
        [row | {"folded_root": row["root"], "verified": True} for row in expected],
    )


@pytest.mark.parametrize("texts", [[], ["alone"]])
def test_root_is_leaf_hash_for_single_row_and_none_for_empty_input(spark, texts):
    manifest = build_manifest(make_docs_df(spark, texts))
    leaves = [brute_force.leaf_hash(doc) for doc in make_docs_table(texts).to_pylist()]
    assert manifest.root == next(iter(leaves), None)
    assert [
        (row["folded_root"], row["proof"])
        for row in collect_rows(manifest.audit(make_docs_df(spark, texts)))
    ] == [(leaf, []) for leaf in leaves]


def test_skewed_source_is_split_across_tasks(many_tasks, tmp_path):
    docs = many_tasks.range(40_000).selectExpr(
        "id AS doc_id", "string(IF(id % 2 = 0, 0, id % 400)) AS source"
    )
    with shuffle_rows_per_task(many_tasks, tmp_path / "log") as stages:
        manifest = build_manifest(
            docs, columns=docs.columns, shape=TreeShape(block_height=5)
        )
        assert manifest.audit(docs).filter("verified").count() == 40_000
    assert (
        max(
            max(task_rows) / sum(task_rows)
            for task_rows in stages.values()
            if sum(task_rows) >= 15_000
        )
        < 1 / 5
    )
