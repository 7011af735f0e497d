"""Shared helpers for document operators: row keys, word tokenization and filtering of rejected rows."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr
from xxhash import xxh3_64_intdigest

from crmweave.functions.sql import literal
from crmweave.llm.batches import values_of
from crmweave.operators.frames import select_columns
from crmweave.operators.keyed import salted_lookup
from crmweave.sources.storage import materialize_measured

TEXT = "coalesce(text, '')"
TEXT_HASH = f"xxhash64({TEXT})"

# A word is a run of characters other than ASCII whitespace.
WORD_PATTERN = literal(r"[^\x20\x09-\x0D]+")

# Maximum row count for broadcasting a table with a few hundred bytes per row.
BROADCAST_ROWS = 50_000

# Maximum row count for broadcasting a table that contains only keys.
MAX_BROADCAST_KEYS = 1_000_000


def select_texts(docs: DataFrame, *extra_columns: str) -> DataFrame:
    """Select ``extra_columns``, ``doc_id``, ``text_hash`` and ``text``, treating null text as empty."""
    return select_columns(
        docs,
        *extra_columns,
        doc_id="CAST(doc_id AS bigint)",
        text_hash=TEXT_HASH,
        text=TEXT,
    )


def hash_uniform(*seeds: str) -> str:
    """Return a SQL expression that hashes ``seeds`` to a deterministic uniform value in [0, 1)."""
    return (
        f"(shiftrightunsigned(xxhash64({', '.join(seeds)}), 11) / {literal(2.0**53)})"
    )


def broadcast_or_salted_join(
    rows: DataFrame, table: DataFrame, key: str, table_rows: int, salt_by: str
) -> DataFrame:
    """Inner join ``rows`` to ``table``, using a broadcast join if it is small and salting on ``salt_by`` otherwise."""
    if table_rows <= BROADCAST_ROWS:
        return rows.join(broadcast(table), key)
    return salted_lookup(rows, table, [key], salt_by, "inner")


def broadcast_keys_if_small(keys: DataFrame) -> DataFrame:
    """Deduplicate and materialize filter keys, broadcasting them if small enough to avoid shuffling the texts."""
    distinct_keys, (num_keys,) = materialize_measured(keys.distinct(), keys="count(*)")
    return broadcast(distinct_keys) if num_keys <= MAX_BROADCAST_KEYS else distinct_keys


def drop_rejected(docs: DataFrame, filter_results: DataFrame) -> DataFrame:
    """Drop rows of ``docs`` whose ``kept`` flag is false in ``filter_results``, matching on id and text hash."""
    rejected = broadcast_keys_if_small(
        select_columns(filter_results.filter("NOT kept"), "doc_id", "text_hash")
    )
    join_condition = (
        f"docs.doc_id <=> rejected.doc_id AND {TEXT_HASH} = rejected.text_hash"
    )
    return docs.alias("docs").join(
        rejected.alias("rejected"), expr(join_condition), "left_anti"
    )


def replicate_rows(rows: DataFrame, count_column: str) -> DataFrame:
    """Repeat each row the number of times given in ``count_column``, then drop that column."""
    return rows.selectExpr("*", f"explode(sequence(1, {count_column})) AS _copy").drop(
        count_column, "_copy"
    )


@dataclass(frozen=True)
class Words:
    """Dictionary-encoded words for a batch of texts, with ASCII letters lowercased."""

    vocabulary: pa.StringArray
    codes: np.ndarray
    """Vocabulary index of each word, in text order."""
    rows: np.ndarray
    """Row index of the text that each word belongs to."""
    lengths: np.ndarray
    """Word count of each text."""

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        """Tokenize texts on ASCII whitespace."""
        token_lists = pc.ascii_split_whitespace(pc.ascii_lower(texts))
        tokens = token_lists.flatten()
        is_word = pc.not_equal(tokens, "")
        encoded = tokens.filter(is_word).dictionary_encode()
        rows = pc.list_parent_indices(token_lists).filter(is_word).to_numpy()
        return cls(
            encoded.dictionary,
            encoded.indices.to_numpy(),
            rows,
            np.bincount(rows, minlength=len(texts)),
        )

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word that is stable across batches."""
        vocab_bytes = values_of(self.vocabulary.cast(pa.binary()))
        return np.fromiter(
            map(xxh3_64_intdigest, vocab_bytes), np.uint64, len(vocab_bytes)
        )[self.codes]

    def bags(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each text's bag of words as (row index, vocabulary index, count) arrays, sorted by row."""
        pairs, counts = np.unique(self.rows << 32 | self.codes, return_counts=True)
        return pairs >> 32, pairs & 0xFFFFFFFF, counts
