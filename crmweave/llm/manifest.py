"""A Merkle manifest of a corpus, with one root hash for all documents and a short inclusion proof for each.

Each source has a tree over its documents, and a top-level tree combines the sources' subroots. A tree is
stored as tiers of bounded-size blocks (see ``tree_blocks``), where the block roots of one tier are the
entries of the next. Only digests are shuffled, and no task holds more than a few blocks. Proofs are
propagated top-down between blocks, so the documents are never gathered at the root of a tree.
"""

import json
from collections.abc import Iterator, Sequence
from dataclasses import asdict, dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from crmweave.functions.sql import join_identifiers, literal, quoted
from crmweave.llm.batches import Batches, Columns, map_tasks
from crmweave.llm.tree_blocks import DIGEST_BYTES, Block, tree_height
from crmweave.operators.frames import (
    aggregate,
    with_columns,
    create_literal_df,
    select_columns,
    repartition_across_cores,
    union_all,
)
from crmweave.operators.keyed import flag_matches, lookup
from crmweave.operators.scans import with_row_index
from crmweave.sources.storage import Folder, PathLike, free_materialized, materialize

LEAF_COLUMNS = ("doc_id", "source", "lang", "n_chars", "text")

# Tree keys are never null and preserve the sort order of the sources, with the null source first.
_SOURCE_TO_TREE_KEY = "coalesce(concat('1', source), '0')"
_TREE_KEY_TO_SOURCE = "IF(tree = '0', NULL, substring(tree, 2))"
_TOP_TREE_KEY = ""

_BLOCK_KEY = ["tree", "tier", "block"]
_BLOCK_SCHEMA = "tree string, tier int, block long, is_top boolean, height int, size int, nodes binary, digest binary"
_PROOF_TYPE = "array<struct<before:string,after:string>>"
_METADATA_FILE = "manifest.json"


def compute_leaf_hash(columns: Sequence[str] = LEAF_COLUMNS) -> str:
    """Return SQL for a leaf hash: the hex SHA-256 of a row's values, each as ``<bytes>:<text>``, or ``-`` if null."""
    texts = (f"CAST({quoted(name)} AS string)" for name in columns)
    length_prefixed = (
        f"coalesce(concat(octet_length({text}), ':', {text}), '-')" for text in texts
    )
    return f"sha2(concat({', '.join(length_prefixed)}), 256)"


def compute_root_from_proof(leaf: str, proof: str) -> str:
    """Return SQL that recomputes the root from a hex leaf hash and its proof. No manifest is required."""
    return f"aggregate({proof}, {leaf}, (node, step) -> sha2(concat(step.before, node, step.after), 256))"


def _hex(digest: str) -> str:
    return f"lower(hex({digest}))"


@dataclass(frozen=True)
class TreeShape:
    """Merkle tree layout: children per node and levels per block. Only the arity affects the digests."""

    arity: int = 3
    block_height: int = 7

    def __post_init__(self) -> None:
        if self.arity < 2 or self.block_height < 1:
            raise ValueError(
                "the arity must be at least 2 and the block height at least 1"
            )

    @property
    def width(self) -> int:
        """The number of entries in a full block."""
        return self.arity**self.block_height

    def _build_blocks(self, batches: Batches) -> Iterator[Columns]:
        for batch in batches:
            blocks = []
            for entries, is_top in zip(
                batch["entries"].to_pylist(), batch["is_top"].to_pylist()
            ):
                height = (
                    tree_height(self.arity, len(entries) // DIGEST_BYTES)
                    if is_top
                    else self.block_height
                )
                blocks.append(Block.build(self.arity, height, entries))
            yield {name: batch[name] for name in (*_BLOCK_KEY, "is_top")} | {
                "height": [block.height for block in blocks],
                "size": [block.size for block in blocks],
                "nodes": [block.nodes.tobytes() for block in blocks],
                "digest": [block.root for block in blocks],
            }

    def tier(self, entries_df: DataFrame, tier_index: int) -> DataFrame:
        """Build one tier of blocks from entries with ``tree``, ``place`` (index within the tree) and ``digest``."""
        # Also route the first entry of a tree's second block to the first block, to mark that it is not the top.
        routed_df = with_columns(
            entries_df,
            block=f"explode(IF(place = {self.width}, array(0, 1), array(place DIV {self.width})))",
        )
        entries_expr = f"collect_list(IF(place DIV {self.width} = block, struct(place, digest), NULL))"
        grouped_df = aggregate(
            routed_df,
            ["tree", "block"],
            is_top=f"max(place) < {self.width}",
            entries=f"unhex(array_join(transform(sort_array({entries_expr}), entry -> hex(entry.digest)), ''))",
        )
        return map_tasks(
            with_columns(grouped_df, tier=str(tier_index)),
            self._build_blocks,
            _BLOCK_SCHEMA,
        )

    def grow(self, entries_df: DataFrame, path: str) -> int:
        """Write tiers bottom-up until every tree has a top block, and return the number of tiers."""
        spark, num_tiers = entries_df.sparkSession, 0
        while num_tiers == 0 or not entries_df.isEmpty():
            self.tier(entries_df, num_tiers).drop("tier").write.parquet(
                f"{path}/tier={num_tiers}"
            )
            children_df = _read_blocks(spark, path).filter(
                f"tier = {num_tiers} AND NOT is_top"
            )
            entries_df = select_columns(children_df, "tree", "digest", place="block")
            num_tiers = num_tiers + 1
        return num_tiers

    def _read_paths(self, batches: Batches) -> Iterator[Columns]:
        for batch in batches:
            for row in range(len(batch)):
                block = Block.load(
                    self.arity,
                    *(batch[name][row].as_py() for name in ("height", "size", "nodes")),
                )
                requested, block_proof = (
                    batch["asked"][row].values,
                    batch["proof"][row].values,
                )
                steps, local_indices = block.paths(
                    requested.field("place").to_numpy() % self.width
                )
                shared_indices = np.broadcast_to(
                    len(steps) + np.arange(len(block_proof)),
                    (len(requested), len(block_proof)),
                )
                step_indices = np.hstack([local_indices, shared_indices])
                all_steps = pa.concat_arrays(
                    [pa.array(steps, block_proof.type), block_proof]
                )
                offsets = (
                    np.arange(len(requested) + 1, dtype=np.int32)
                    * step_indices.shape[1]
                )
                proofs = pa.ListArray.from_arrays(
                    offsets, all_steps.take(step_indices.ravel())
                )
                repeated_cols = {
                    name: pa.repeat(batch[name][row], len(requested))
                    for name in ("tree", "subroot")
                }
                yield repeated_cols | {"asked": requested, "proof": proofs}

    def prove(self, blocks_df: DataFrame) -> DataFrame:
        """Extend each block root's ``proof`` down to the entries requested in ``asked``, identified by ``place``."""
        request_type = blocks_df.schema["asked"].dataType.elementType.simpleString()
        schema = (
            f"tree string, subroot binary, asked {request_type}, proof {_PROOF_TYPE}"
        )
        input_df = select_columns(
            blocks_df,
            "tree",
            "subroot",
            "height",
            "size",
            "nodes",
            "proof",
            asked=f"CAST(asked AS array<{request_type}>)",
        )
        return map_tasks(input_df, self._read_paths, schema).selectExpr(
            "tree", "subroot", "asked.*", "proof"
        )

    def descend(
        self, blocks_df: DataFrame, proofs_df: DataFrame, tiers: range
    ) -> DataFrame:
        """Propagate proofs top-down through ``tiers``, replacing each block's proof with those of its entries."""
        all_entries = f"transform(sequence(0, size - 1), slot -> struct(block * {self.width} + slot AS place))"
        for tier in reversed(tiers):
            entries_df = self.prove(
                with_columns(
                    blocks_df.filter(f"tier = {tier}").join(proofs_df, _BLOCK_KEY),
                    asked=all_entries,
                )
            )
            children_df = select_columns(
                entries_df,
                "tree",
                "subroot",
                "proof",
                tier=str(tier - 1),
                block="place",
            )
            proofs_df = materialize(
                proofs_df.filter(f"tier < {tier}").unionByName(children_df)
            )
        return proofs_df


def _read_blocks(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(_BLOCK_SCHEMA).parquet(path)


class Manifest:
    """Reads a manifest written by ``build_manifest``. ``root`` is the hex root hash, or None for an empty corpus."""

    def __init__(self, spark: SparkSession, path: PathLike):
        self._spark = spark
        self._folder = Folder(spark, path)
        metadata = json.loads(self._folder.read_text(_METADATA_FILE))
        self.root: str | None = metadata["root"]
        self._shape = TreeShape(**metadata["shape"])
        self._tiers = metadata["tiers"]
        self._digest = f"unhex({compute_leaf_hash(metadata['columns'])})"
        self._leaves = spark.read.parquet(self._folder / "leaves")
        self._subroots = spark.read.parquet(self._folder / "subroots")

    def subroots(self) -> DataFrame:
        """Return each ``source`` and its ``subroot``. A source differs between manifests exactly when its subroot does."""
        return select_columns(
            self._subroots, source=_TREE_KEY_TO_SOURCE, subroot=_hex("digest")
        )

    def _block_proofs(self, blocks_df: DataFrame) -> DataFrame:
        """Return the subroot and proof of each leaf block."""
        shape = self._shape
        num_top_tiers = self._tiers["corpus_blocks"]
        root_df = create_literal_df(
            self._spark,
            [(_TOP_TREE_KEY, num_top_tiers - 1, 0)],
            "tree string, tier int, block long",
        )
        seed_df = with_columns(
            root_df,
            subroot="CAST(NULL AS binary)",
            proof=f"CAST(array() AS {_PROOF_TYPE})",
        )
        proofs_df = shape.descend(
            _read_blocks(self._spark, self._folder / "corpus_blocks"),
            seed_df,
            range(num_top_tiers),
        )
        subroots_df = self._subroots.join(
            select_columns(proofs_df, "proof", place="block"), "place"
        )
        source_proofs_df = select_columns(
            subroots_df, "tree", "tier", "proof", subroot="digest", block="0L"
        )
        return shape.descend(
            blocks_df, source_proofs_df, range(1, self._tiers["source_blocks"])
        )

    def _proved(self, leaves_df: DataFrame, *extra_cols: str) -> DataFrame:
        leaves_expr = f"collect_list(struct({join_identifiers(['place', 'doc_id', 'digest', *extra_cols])}))"
        keyed_df = with_columns(leaves_df, block=f"place DIV {self._shape.width}")
        requests_df = aggregate(
            repartition_across_cores(keyed_df, "tree", "block"),
            ["tree", "block"],
            asked=leaves_expr,
        )
        blocks_df = _read_blocks(self._spark, self._folder / "source_blocks")
        for lookup_df in (blocks_df.filter("tier = 0"), self._block_proofs(blocks_df)):
            requests_df = requests_df.join(lookup_df.drop("tier"), ["tree", "block"])
        proofs_df = with_columns(
            self._shape.prove(requests_df),
            leaf=_hex("digest"),
            subroot=_hex("subroot"),
            root=f"string({literal(self.root)})",
        )
        return select_columns(
            proofs_df, "doc_id", "leaf", "subroot", "root", "proof", *extra_cols
        )

    def proofs(self, ids_df: DataFrame | None = None) -> DataFrame:
        """Return ``doc_id``, ``leaf``, ``subroot``, ``root`` and ``proof`` per leaf, optionally filtered by ``doc_id``.

        A proof has one step per level, bottom-up, holding the hex sibling digests ``before`` and ``after`` the node.
        """
        if ids_df is None:
            return self._proved(self._leaves)
        distinct_ids_df = select_columns(
            ids_df, doc_id="CAST(doc_id AS bigint)"
        ).distinct()
        return self._proved(
            lookup(self._leaves, distinct_ids_df, ["doc_id"], "left_semi")
        )

    def audit(self, docs_df: DataFrame) -> DataFrame:
        """Verify all leaves against ``docs_df``, returning their ``proofs`` plus ``folded_root`` and ``verified``.

        ``folded_root`` is the root recomputed from the matching row. Rows are matched by content, falling
        back to the row with the same ``doc_id`` and the smallest digest. If neither exists, ``folded_root``
        is null and the leaf fails verification.
        """
        hashed_df = materialize(
            select_columns(
                docs_df, doc_id="CAST(doc_id AS bigint)", digest=self._digest
            )
        )
        fallback_df = aggregate(hashed_df, ["doc_id"], other="min(digest)")
        joined_df = lookup(
            flag_matches(self._leaves, hashed_df, ["digest"], "is_intact"),
            fallback_df,
            ["doc_id"],
        )
        proofs_df = self._proved(
            with_columns(joined_df, offered="IF(is_intact, digest, other)"), "offered"
        )
        recomputed_df = with_columns(
            proofs_df, folded_root=compute_root_from_proof(_hex("offered"), "proof")
        ).drop("offered")
        return with_columns(recomputed_df, verified="folded_root <=> root")

    def unlisted(self, docs_df: DataFrame) -> DataFrame:
        """Return the ``doc_id`` and ``leaf`` of rows added or modified since the manifest was built."""
        hashed_df = select_columns(docs_df, "doc_id", digest=self._digest)
        unmatched_df = lookup(
            hashed_df,
            select_columns(self._leaves, "digest").distinct(),
            ["digest"],
            "left_anti",
        )
        return select_columns(unmatched_df, "doc_id", leaf=_hex("digest"))

    def _leaves_outside(self, other: "Manifest") -> DataFrame:
        """Return the leaves of blocks whose root is different or missing in the other manifest."""
        join_keys = ["tree", "block", "digest"]
        roots_df, other_roots_df = (
            select_columns(
                _read_blocks(self._spark, manifest._folder / "source_blocks").filter(
                    "tier = 0"
                ),
                *join_keys,
            )
            for manifest in (self, other)
        )
        changed_blocks_df = materialize(
            roots_df.join(other_roots_df, join_keys, "left_anti").drop("digest")
        )
        keyed_df = with_columns(self._leaves, block=f"place DIV {self._shape.width}")
        return keyed_df.join(changed_blocks_df, ["tree", "block"], "left_semi")

    def changes_since(self, previous: "Manifest") -> DataFrame:
        """Return ``source``, ``doc_id`` and ``leaf`` of changed rows, with the signed row count delta in ``gained``.

        A modified row appears as one removed leaf and one added leaf. Neither corpus is read, and blocks with
        equal roots are skipped. Inserting or deleting a row shifts the subsequent blocks of its source.
        """
        if (self._shape, self._digest) != (previous._shape, previous._digest):
            raise ValueError(
                "only manifests with the same columns and shape can be compared"
            )
        deltas = with_columns(self._leaves_outside(previous), gained="1"), with_columns(
            previous._leaves_outside(self), gained="-1"
        )
        changes_df = aggregate(
            union_all(deltas), ["tree", "doc_id", "digest"], gained="sum(gained)"
        ).filter("gained <> 0")
        return select_columns(
            changes_df,
            source=_TREE_KEY_TO_SOURCE,
            doc_id="doc_id",
            leaf=_hex("digest"),
            gained="gained",
        )


def build_manifest(
    docs_df: DataFrame,
    path: PathLike | None = None,
    columns: Sequence[str] = LEAF_COLUMNS,
    shape: TreeShape = TreeShape(),
) -> Manifest:
    """Hash the ``columns`` of every row and write the manifest to a new directory, by default in scratch space.

    Within a ``source``, leaves are sorted by ascending ``doc_id``, nulls first, with ties broken by digest.
    Each group of ``shape.arity`` consecutive nodes is hashed into a parent until one node remains; a single
    leaf is its own subroot. The subroots, sorted by source bytes with null first, form the root the same way.

    Nulls and empty strings hash differently, and texts are never truncated. Each duplicate row gets its own
    leaf. Other columns are not read, regardless of their names. Empty input has no root.
    """
    spark = docs_df.sparkSession
    folder = Folder.scratch(spark) if path is None else Folder(spark, path)
    hashed_df = materialize(
        select_columns(
            docs_df,
            tree=_SOURCE_TO_TREE_KEY,
            doc_id="CAST(doc_id AS bigint)",
            digest=f"unhex({compute_leaf_hash(columns)})",
        )
    )

    def write_indexed(
        name: str, df: DataFrame, partition_by: list[str], order_by: list[str]
    ) -> DataFrame:
        indexed_df = with_row_index(df, partition_by, order_by)
        indexed_df.write.parquet(folder / name)
        return spark.read.schema(indexed_df.schema).parquet(folder / name)

    def build_trees(entries_df: DataFrame, name: str) -> DataFrame:
        tier_counts[name] = shape.grow(entries_df, folder / name)
        return select_columns(
            _read_blocks(spark, folder / name).filter("is_top"),
            "tree",
            "tier",
            "digest",
        )

    tier_counts: dict[str, int] = {}
    sources_df = build_trees(
        write_indexed("leaves", hashed_df, ["tree"], ["doc_id", "digest"]),
        "source_blocks",
    )
    free_materialized(hashed_df)
    subroots_df = write_indexed(
        "subroots",
        with_columns(sources_df, upper_tree=literal(_TOP_TREE_KEY)),
        ["upper_tree"],
        ["tree"],
    )
    root_row = build_trees(
        select_columns(subroots_df, "place", "digest", tree="upper_tree"),
        "corpus_blocks",
    ).first()
    metadata = {
        "root": root_row and root_row.digest.hex(),
        "columns": list(columns),
        "shape": asdict(shape),
        "tiers": tier_counts,
    }
    folder.write_text(_METADATA_FILE, json.dumps(metadata, indent=2))
    return Manifest(spark, folder.path)
