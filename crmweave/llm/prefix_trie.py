"""Build a prefix trie of conversation turns and compute the tokens saved by caching each shared prefix.

Identical conversations are deduplicated into one weighted sequence, with a list of the conversations that
end there. An anti join drops the sequences that are a proper prefix of another; the rest are the leaves.
The weighted prefixes of the sequences are then aggregated into nodes, so the number of passes does
not depend on the depth.

Each prefix has a 128-bit id: the XOR of the hashes of its (turn, depth) pairs. Because this is a running
aggregate, no text is shuffled and even a single very long conversation is split across tasks.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from hashlib import sha256
from itertools import batched, groupby
from operator import itemgetter

from pyspark.sql import DataFrame

from crmweave.llm.batches import Batches, Columns, map_tasks, values_of
from crmweave.operators.frames import aggregate, with_columns, select_columns, union_all
from crmweave.operators.keyed import join_salted, salted_lookup, collect_salts_expr
from crmweave.operators.scans import Scan, with_row_index
from crmweave.sources.storage import free_materialized, materialize

# Maximum number of conversation ids per row of ``Trie.end_lists``.
END_LIST_IDS = 4_096

_ROOT_NODE = "named_struct('high', 0L, 'low', 0L)"
_TURN_DIGEST = "unhex(left(sha2(concat(octet_length(role), ':', role, text), 256), 32))"
_TURN_ORDER = ["turn", "digest"]


@dataclass(frozen=True)
class Trie:
    """The DataFrames that make up a trie. In each of them, ``node`` identifies a prefix."""

    nodes: DataFrame
    """One row per node: its minimum member ``conv_id``, ``depth``, ``parent_conv_id``, ``n_convs`` and ``n_children``,
    plus the subtree totals ``n_leaves`` and ``saved_tokens``. Use ``with_turn_texts`` to add the role and text."""
    sequences: DataFrame
    """One row per distinct conversation: its minimum ``conv_id``, occurrence count (``weight``) and ``is_leaf`` flag."""
    end_lists: DataFrame
    """The sorted ``conv_ids`` of all copies of each distinct conversation, chunked into rows indexed by ``part``."""


def _normalize_turns(turns: DataFrame, /, **columns: str) -> DataFrame:
    """Select each turn's ``conv_id``, sort keys and the given ``columns``, treating a null role or text as empty."""
    filled = with_columns(
        turns.filter("conv_id IS NOT NULL"),
        role="coalesce(role, '')",
        text="coalesce(text, '')",
    )
    return select_columns(
        filled,
        "turn",
        conv_id="CAST(conv_id AS bigint)",
        digest=_TURN_DIGEST,
        **columns,
    )


def _compute_prefixes(turns: DataFrame, tokens: str) -> DataFrame:
    """Compute each turn's ``depth``, ``tokens``, and prefix hashes including (``node``) and excluding (``parent``) it."""
    digests = materialize(
        _normalize_turns(turns, tokens=f"coalesce(bigint({tokens}), 0)")
    )
    high, low = (f"xxhash64({seed}, depth, digest)" for seed in range(2))
    scan = Scan.of(digests, ["conv_id"], _TURN_ORDER).running(depth="sum(1)")
    hashed = scan.running(high=f"bit_xor({high})", low=f"bit_xor({low})").rows
    parent_expr = f"named_struct('high', high ^ {high}, 'low', low ^ {low})"
    prefixes = materialize(
        select_columns(
            hashed,
            "conv_id",
            "depth",
            "tokens",
            node="struct(high, low)",
            parent=parent_expr,
        )
    )
    free_materialized(digests)
    return prefixes


def _deduplicate_conversations(ends: DataFrame, prefixes: DataFrame) -> DataFrame:
    """Return one weighted sequence per distinct conversation, flagged as a leaf unless it is a prefix of another."""
    sequences = aggregate(
        ends, ["node"], conv_id="min(conv_id)", weight="count(*)", salts="bit_or(salts)"
    )
    leaves = sequences.join(
        select_columns(prefixes, node="parent").distinct(), "node", "left_anti"
    )
    return materialize(
        sequences.join(
            select_columns(leaves, "node", is_leaf="true"), "node", "left"
        ).fillna(False, "is_leaf")
    )


def _aggregate_nodes(sequences: DataFrame, prefixes: DataFrame) -> DataFrame:
    weights = sequences.drop("node")
    paths = join_salted(prefixes, weights, ["conv_id"], "stretch", "salts")
    root_rows = with_columns(weights, node=_ROOT_NODE, depth="0L", tokens="0L")
    return aggregate(
        union_all([paths, root_rows]),
        ["node", "parent", "depth"],
        conv_id="min(conv_id)",
        n_convs="sum(weight)",
        n_leaves="count_if(is_leaf)",
        saved="(sum(weight) - 1) * max(tokens)",
    )


def _compute_subtree_savings(nodes: DataFrame, prefixes: DataFrame) -> DataFrame:
    """Compute ``saved_tokens`` for each subtree with nonzero savings.

    Each node's savings are assigned to the path of its minimum ``conv_id``. A reverse cumulative sum
    along that path counts them exactly once for the node and for each of its ancestors.
    """
    node_savings = select_columns(
        nodes.filter("saved > 0"), "conv_id", "depth", "saved"
    )
    max_depths = aggregate(node_savings, ["conv_id"], deepest="max(depth)")
    paths = salted_lookup(
        prefixes.drop("tokens", "parent"), max_depths, ["conv_id"], "stretch", "inner"
    )
    path_savings = materialize(
        paths.filter("depth <= deepest").join(
            node_savings, ["conv_id", "depth"], "left"
        )
    )
    cumulative = (
        Scan.of(path_savings, ["conv_id"], ["depth"])
        .running(backward=True, saved="sum(saved)")
        .rows
    )
    return aggregate(
        union_all([cumulative, with_columns(node_savings, node=_ROOT_NODE)]),
        ["node"],
        saved_tokens="sum(saved)",
    )


def _with_node_statistics(
    nodes: DataFrame, sequences: DataFrame, prefixes: DataFrame
) -> DataFrame:
    """Add each node's parent id, child count and subtree savings. Only terminal and branching nodes need a lookup."""
    children_and_ends = union_all(
        [
            select_columns(nodes, "conv_id", node="parent", is_child="true"),
            select_columns(sequences, "conv_id", "node"),
        ]
    )
    branch_or_end_nodes = materialize(
        aggregate(
            children_and_ends.filter("node IS NOT NULL"),
            ["node"],
            smallest="min(conv_id)",
            n_children="count(is_child)",
            n_exits="count(*)",
            salts=collect_salts_expr("conv_id"),
        ).filter("n_children <> 1 OR n_exits > 1")
    )
    branch_nodes = select_columns(
        branch_or_end_nodes.filter("n_exits > 1"), "smallest", "salts", parent="node"
    )
    joined = (
        join_salted(nodes, branch_nodes, ["parent"], "conv_id", "salts", "left")
        .join(select_columns(branch_or_end_nodes, "node", "n_children"), "node", "left")
        .join(_compute_subtree_savings(nodes, prefixes), "node", "left")
    )
    return select_columns(
        joined,
        "node",
        "conv_id",
        "depth",
        parent_conv_id="IF(depth > 0, coalesce(smallest, conv_id), NULL)",
        n_convs="n_convs",
        n_children="coalesce(n_children, 1)",
        n_leaves="n_leaves",
        saved_tokens="coalesce(saved_tokens, 0)",
    )


def build_trie(
    turns: DataFrame,
    conversations: DataFrame | None = None,
    tokens: str = "length(text)",
) -> Trie:
    """Build a conversation trie from rows of ``conv_id``, ``turn``, ``role`` and ``text``.

    A node at depth d is a distinct prefix of d turns, compared by role and full text, and its members
    are the conversations that start with it. Caching it saves its last turn's ``tokens``, a SQL expression
    that counts code points by default, for every member after the first. ``conversations`` may supply
    additional ids; those without turns end at the root.

    A null role or text is treated as empty, and rows with a null ``conv_id`` are ignored. Null turn numbers sort
    first, and ties are broken by content digest. Duplicate rows count as separate turns. Texts and conversations
    may have any length, and other columns are ignored. If there are no conversations, the trie has no nodes.
    """
    # Salt by blocks of consecutive turns, so that a typical conversation needs only one salt.
    prefixes = with_columns(_compute_prefixes(turns, tokens), stretch="depth DIV 256")
    extra_id_dfs = (
        []
        if conversations is None
        else [select_columns(conversations, conv_id="CAST(conv_id AS bigint)").dropna()]
    )
    end_node_exprs = {
        field: f"coalesce(max_by(node.{field}, depth), 0)" for field in ("high", "low")
    }
    end_hashes = aggregate(
        union_all([prefixes, *extra_id_dfs]),
        ["conv_id"],
        **end_node_exprs,
        salts=collect_salts_expr("stretch"),
    )
    end_nodes = materialize(
        select_columns(end_hashes, "conv_id", "salts", node="struct(high, low)")
    )
    sequences = _deduplicate_conversations(end_nodes, prefixes)
    nodes = _with_node_statistics(
        materialize(_aggregate_nodes(sequences, prefixes)), sequences, prefixes
    )
    parts = with_columns(
        with_row_index(end_nodes.drop("salts"), ["node"], ["conv_id"]),
        part=f"place DIV {END_LIST_IDS}",
    )
    end_lists = aggregate(
        parts, ["node", "part"], conv_ids="sort_array(collect_list(conv_id))"
    )
    return Trie(nodes, sequences.drop("salts"), end_lists)


def with_turn_texts(trie: Trie, turns: DataFrame) -> DataFrame:
    """Return the nodes with the ``role`` and ``text`` of their last turn, from the ``turns`` used to build the trie.

    Both are null only at the root. Each shared turn is stored once, and every conversation can be reconstructed
    from the result and ``end_lists``. Turn depths are computed for only one copy of each conversation.
    """
    normalized = _normalize_turns(
        turns, role="role", text="text", salt_key="xxhash64(turn, text)"
    )
    canonical_turns = materialize(
        salted_lookup(
            normalized,
            select_columns(trie.sequences, "conv_id"),
            ["conv_id"],
            "salt_key",
            "inner",
        )
    )
    numbered = (
        Scan.of(canonical_turns, ["conv_id"], _TURN_ORDER).running(depth="sum(1)").rows
    )
    return trie.nodes.join(
        select_columns(numbered, "conv_id", "depth", "role", "text"),
        ["conv_id", "depth"],
        "left",
    )


def _hash_sorted_ids(batches: Batches) -> Iterator[Columns]:
    def hash_parts(parts: Iterator[tuple]) -> str:
        hasher = sha256()
        for *_, text in parts:
            hasher.update(text)
        return hasher.hexdigest()

    rows = (
        row
        for batch in batches
        for row in zip(*(values_of(batch[name]) for name in ("high", "low", "text")))
    )
    digests = (
        (*node, hash_parts(parts)) for node, parts in groupby(rows, itemgetter(0, 1))
    )
    for chunk in batched(digests, END_LIST_IDS):
        yield dict(zip(("high", "low", "ends_sha256"), zip(*chunk)))


def with_end_digests(trie: Trie) -> DataFrame:
    """Return the nodes with ``ends_sha256``: the hex SHA-256 of the sorted, comma-separated ids that end at each node.

    SHA-256 is sequential, so all parts of a list stream through a single task, one batch in memory at a time.
    """
    text_expr = "CAST(concat(IF(part = 0, '', ','), array_join(CAST(conv_ids AS array<string>), ',')) AS binary)"
    parts = trie.end_lists.repartition("node").sortWithinPartitions("node", "part")
    serialized = select_columns(parts, high="node.high", low="node.low", text=text_expr)
    digests = map_tasks(
        serialized, _hash_sorted_ids, "high long, low long, ends_sha256 string"
    )
    joined = trie.nodes.join(
        select_columns(digests, "ends_sha256", node="struct(high, low)"), "node", "left"
    )
    return with_columns(joined, ends_sha256="coalesce(ends_sha256, sha2('', 256))")
