"""Jobs that apply each operator to a full table in a data directory, with settings suited to a training corpus."""

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from crmweave.jobs import DEFAULT_AS_OF
from crmweave.llm.chat import expand_examples
from crmweave.llm.cotraining import classify_quality
from crmweave.llm.encoding import decode_documents, encode_documents
from crmweave.llm.fingerprints import Fingerprinter
from crmweave.llm.lattice import UnigramModel
from crmweave.llm.likelihood import score_documents
from crmweave.llm.manifest import build_manifest
from crmweave.llm.mixing import mix_sources
from crmweave.llm.near_duplicates import find_near_duplicate_groups
from crmweave.llm.prefix_trie import build_trie, with_end_digests
from crmweave.llm.quality_rules import apply_quality_rules
from crmweave.llm.token_counts import count_tokens
from crmweave.llm.warc_reader import read_archives
from crmweave.llm.warc_writer import write_archives
from crmweave.operators.frames import select_columns, repartition_small_source
from crmweave.sources.storage import Folder, PathLike
from crmweave.sources.tables import DataPaths, Tables

BYTE_BPE_FILE = "byte_bpe_50k.json"
PIECE_BPE_FILE = "piece_bpe_32k.model"

CONTEXT_TOKENS = 4_096


def resolve_tokenizer_path(filename: str, folder: PathLike | None = None) -> Path:
    """Return the path of a tokenizer file in ``folder``, which defaults to the TOKENIZER_DIR environment variable."""
    return Path(folder or os.environ["TOKENIZER_DIR"], filename)


def documents(spark: SparkSession, data: DataPaths) -> DataFrame:
    """Load the documents table, repartitioning it if it has too few files to use all cores."""
    return repartition_small_source(Tables(spark, data)["documents"], "doc_id")


def token_digests(
    spark: SparkSession, data: DataPaths, tokenizers: PathLike | None = None
) -> DataFrame:
    """Encode and decode each document, returning its token count and digests of the token ids and decoded text."""
    tokenizer_path = resolve_tokenizer_path(BYTE_BPE_FILE, tokenizers)
    decoded = decode_documents(
        encode_documents(
            select_columns(documents(spark, data), "doc_id", "text"), tokenizer_path
        ),
        tokenizer_path,
    )
    return select_columns(
        decoded,
        "doc_id",
        "n_tokens",
        ids_sha256="sha2(token_ids, 256)",
        decoded_sha256="sha2(text, 256)",
    )


def document_likelihoods(
    spark: SparkSession, data: DataPaths, tokenizers: PathLike | None = None
) -> DataFrame:
    """Score each document's likelihood under a subword model and a word model, both fitted on a 90% training split."""
    vocabulary = UnigramModel.from_sentencepiece(
        resolve_tokenizer_path(PIECE_BPE_FILE, tokenizers)
    )
    return score_documents(documents(spark, data), vocabulary).drop("text_hash")


def quality_scores(spark: SparkSession, data: DataPaths) -> DataFrame:
    """Train on the labelled documents, then return each document's quality probability and whether it is kept."""
    return classify_quality(documents(spark, data), Tables(spark, data)["labels"]).drop(
        "text_hash"
    )


def archived_pages(spark: SparkSession, data: DataPaths) -> DataFrame:
    """Write all pages to WARC archives in scratch space, read them back, and return each page's record metadata."""
    archives = write_archives(
        Tables(spark, data)["pages"], Folder.scratch(spark) / "archives", DEFAULT_AS_OF
    )
    return select_columns(
        read_archives(archives),
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
    )


def source_mix(spark: SparkSession, data: DataPaths) -> DataFrame:
    """Sample one shuffled epoch, weighting each source by the square root of its document count."""
    return mix_sources(Tables(spark, data)["documents"], annotate=True)


def document_token_counts(
    spark: SparkSession, data: DataPaths, tokenizers: PathLike | None = None
) -> DataFrame:
    """Count each document's bytes and tokens, and flag documents that exceed the context window."""
    counts = count_tokens(
        documents(spark, data), resolve_tokenizer_path(PIECE_BPE_FILE, tokenizers)
    )
    return select_columns(
        counts,
        "doc_id",
        "n_bytes",
        "n_tokens",
        over_limit=f"n_tokens > {CONTEXT_TOKENS}",
    )


def chat_examples(spark: SparkSession, data: DataPaths) -> DataFrame:
    """Build one formatted training example, with its loss mask, per assistant reply in each conversation."""
    return expand_examples(Tables(spark, data)["conversations"])


def duplicate_components(spark: SparkSession, data: DataPaths) -> DataFrame:
    """Group near-duplicate documents using two-word shingles, and flag the one to keep in each group."""
    return find_near_duplicate_groups(documents(spark, data), shingle_words=2).drop(
        "text_hash"
    )


def quality_verdicts(spark: SparkSession, data: DataPaths) -> DataFrame:
    """Return each document's statistics, and whether it passes the base rules and its source's outlier check."""
    count_cols = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return select_columns(
        apply_quality_rules(documents(spark, data)),
        "doc_id",
        *count_cols,
        "base_failed",
        "kept",
        "distance",
    )


def document_proofs(spark: SparkSession, data: DataPaths) -> DataFrame:
    """Return each document's leaf and inclusion proof in a Merkle tree over the corpus."""
    return build_manifest(Tables(spark, data)["documents"]).proofs()


def conversation_trie(spark: SparkSession, data: DataPaths) -> DataFrame:
    """Return each distinct conversation prefix with its conversation count and the tokens saved by caching it."""
    return with_end_digests(build_trie(Tables(spark, data)["conversations"]))


def document_fingerprints(spark: SparkSession, data: DataPaths) -> DataFrame:
    """Compute a 128-byte fingerprint per document for estimating pairwise similarity."""
    return Fingerprinter().add_to(
        select_columns(documents(spark, data), "doc_id", "text")
    )


CORPUS_JOBS = (
    quality_verdicts,
    quality_scores,
    duplicate_components,
    source_mix,
    token_digests,
    document_token_counts,
    document_likelihoods,
    chat_examples,
    archived_pages,
    document_proofs,
    conversation_trie,
    document_fingerprints,
)
