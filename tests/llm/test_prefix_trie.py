"""Tests for the conversation prefix trie. All conversations are synthetic."""

from random import Random

import pyarrow as pa

from crmweave.llm import prefix_trie
from crmweave.llm.prefix_trie import build_trie, with_end_digests, with_turn_texts
from tests.llm.brute_force import hashed, trie_nodes
from tests.support.stages import shuffle_rows_per_task
from tests.support.tables import assert_same_rows, index_by, collect_rows

SCHEMA = pa.schema(
    {"conv_id": "int64", "turn": "int64", "role": "string", "text": "string"}
)


def make_turns_df(spark, rows):
    turns_df = spark.createDataFrame(
        pa.Table.from_pylist([dict(zip(SCHEMA.names, row)) for row in rows], SCHEMA)
    )
    return turns_df.selectExpr(
        "*",
        *(f"'x' AS {name}" for name in ("depth", "node", "digest", "tokens", "high")),
    )


def build_trie_nodes(turns_df, conversations_df=None):
    return with_end_digests(build_trie(turns_df, conversations_df)).drop("node")


def test_nodes_sequences_and_end_lists_match_reference_trie(spark, monkeypatch):
    monkeypatch.setattr(prefix_trie, "END_LIST_IDS", 4)
    rng = Random(0)
    turn_pool = [("user", "hi"), ("assistant", "hi"), ("user", "😀 é"), ("use", "rhi")]
    conversations = {
        i * 7 - 900: rng.choices(turn_pool, [6, 3, 1, 1], k=rng.randrange(8))
        for i in range(400)
    }
    rows = [
        (conv_id, 3 * i, *turn)
        for conv_id, turns in conversations.items()
        for i, turn in enumerate(turns)
    ]
    rng.shuffle(rows)
    trie = build_trie(
        make_turns_df(spark, rows),
        spark.createDataFrame(pa.table({"conv_id": list(conversations)})),
    )
    assert_same_rows(with_end_digests(trie).drop("node"), trie_nodes(conversations))

    end_lists = collect_rows(
        trie.end_lists.join(trie.sequences, "node").orderBy("conv_id", "part")
    )
    assert sorted(
        conv_id for row in end_lists for conv_id in row["conv_ids"]
    ) == sorted(conversations)
    for row in end_lists:
        sequence = conversations[row["conv_id"]]
        duplicate_ids = [
            conv_id for conv_id, turns in conversations.items() if turns == sequence
        ]
        assert (row["weight"], row["conv_ids"]) == (
            len(duplicate_ids),
            duplicate_ids[4 * row["part"] :][:4],
        )
        assert row["is_leaf"] == all(
            turns == sequence or turns[: len(sequence)] != sequence
            for turns in conversations.values()
        )


def test_handles_nulls_ties_duplicates_and_long_texts(spark):
    long_text = "word " * 400_000
    rows = [
        *[(1, None, None, "first"), (1, 0, "user", None), (1, 1, "user", long_text)],
        *[
            (2, 5, "", "first"),
            (2, 6, "user", ""),
            (2, 7, "user", long_text),
            (2, 8, "user", long_text + "!"),
        ],
        *[
            (3, 0, "user", "again"),
            (3, 0, "user", "again"),
            (None, 0, "user", "nobody"),
        ],
    ]
    prefix = [("", "first"), ("user", ""), ("user", long_text)]
    conversations = {
        1: prefix,
        2: [*prefix, ("user", long_text + "!")],
        3: [("user", "again")] * 2,
    }
    # Ties on the turn number must break the same way in both conversations, regardless of input order.
    rows += [
        (4, 0, "user", "x"),
        (4, 0, "user", "y"),
        (5, 0, "user", "y"),
        (5, 0, "user", "x"),
    ]
    conversations |= dict.fromkeys((4, 5), [("user", "x"), ("user", "y")])
    assert_same_rows(
        build_trie_nodes(make_turns_df(spark, rows)), trie_nodes(conversations)
    )


def test_node_texts_reconstruct_every_conversation(spark):
    rng = Random(1)
    turn_pool = [("user", "hi"), ("assistant", "hi"), (None, "😀"), ("user", None)]
    conversations = {
        conv_id: rng.choices(turn_pool, [6, 3, 1, 1], k=rng.randint(1, 5))
        for conv_id in range(150)
    }
    rows = [
        (conv_id, i or None, *turn)
        for conv_id, turns in conversations.items()
        for i, turn in enumerate(turns)
    ]
    trie = build_trie(make_turns_df(spark, rows))
    nodes = collect_rows(
        with_turn_texts(trie, make_turns_df(spark, rows)).join(
            trie.end_lists, "node", "left"
        )
    )
    nodes_by_key = {(node["conv_id"], node["depth"]): node for node in nodes}

    def reconstruct_turns(node):
        if node["depth"] == 0:
            return []
        return [
            *reconstruct_turns(nodes_by_key[node["parent_conv_id"], node["depth"] - 1]),
            (node["role"], node["text"]),
        ]

    expected = {
        conv_id: [(role or "", text or "") for role, text in turns]
        for conv_id, turns in conversations.items()
    }
    assert {
        conv_id: reconstruct_turns(node)
        for node in nodes
        for conv_id in node["conv_ids"] or []
    } == expected
    assert len(nodes_by_key) == len(nodes) < len(rows) / 2


def test_empty_input_yields_no_nodes_and_empty_conversations_yield_only_root(spark):
    assert build_trie_nodes(make_turns_df(spark, [])).isEmpty()
    conversations_df = spark.range(9, 11).toDF("conv_id")
    assert_same_rows(
        build_trie_nodes(make_turns_df(spark, []), conversations_df),
        trie_nodes({9: [], 10: []}),
    )


def test_long_conversation_and_many_duplicates_do_not_skew_tasks(many_tasks, tmp_path):
    turns_df = many_tasks.range(60_000).selectExpr(
        "IF(id % 3 = 0, 0, id) AS conv_id",
        "id AS turn",
        "'user' AS role",
        "IF(id % 3 = 2, string(id), 'hi') AS text",
    )
    with shuffle_rows_per_task(many_tasks, tmp_path / "log") as stages:
        nodes = collect_rows(build_trie_nodes(turns_df))
    assert (
        max(
            max(row_counts) / sum(row_counts)
            for row_counts in stages.values()
            if sum(row_counts) >= 15_000
        )
        < 1 / 4
    )
    by_depth = index_by([node for node in nodes if node["conv_id"] == 0], "depth")
    assert (len(nodes), len(by_depth)) == (40_001, 20_001)
    assert (
        by_depth[0]["n_children"],
        by_depth[0]["n_leaves"],
        by_depth[0]["saved_tokens"],
    ) == (20_001, 20_001, 40_000)
    assert by_depth[1]["ends_sha256"] == hashed(",".join(map(str, range(1, 60_000, 3))))
