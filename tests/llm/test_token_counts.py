import random
from collections import Counter

import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from crmweave.llm import transducer
from crmweave.llm.queries import (
    PIECE_BPE_FILE,
    document_token_counts,
    resolve_tokenizer_path,
)
from crmweave.llm.token_counts import StateMap, count_tokens, prefix_scan
from tests.llm.corpus import EDGE_CASE_TEXTS, collect_by_doc_id, make_docs_df, prose
from tests.support.tables import sample_folder

TOKENIZER_PATH = resolve_tokenizer_path(PIECE_BPE_FILE)
REFERENCE_TOKENIZER = SentencePieceProcessor(model_file=str(TOKENIZER_PATH))
TRANSDUCER = transducer.CountingTransducer(TOKENIZER_PATH.read_bytes())
PIECES = sorted(transducer.get_piece_scores(REFERENCE_TOKENIZER))

FRAGMENTS = ["a", "aa", "th", "e", " ", " " * 7, "▁", "\n", "\r", "-", "=", ");", "😀"]
CHUNKS = (
    st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=2), min_size=1)
    .map("".join)
    .filter(bool)
)


def test_random_piece_sequence_counts_match_sentencepiece():
    rng = random.Random(0)
    for _ in range(3_000):
        text = "".join(rng.choices(PIECES, k=3))
        assert TRANSDUCER.count(f" {text}") == len(
            REFERENCE_TOKENIZER.encode(text)
        ), text


@pytest.mark.parametrize("char", " -=*.a\r")
def test_tie_breaking_in_repeated_character_runs(char):
    for length in range(1, 100):
        assert TRANSDUCER.count(f" x{char * length}y") == len(
            REFERENCE_TOKENIZER.encode(f"x{char * length}y")
        )


@settings(max_examples=500, deadline=None)
@given(st.lists(CHUNKS, max_size=11))
def test_prefix_scan_counts_tokens_for_every_prefix(chunks):
    scan_results = prefix_scan(
        [StateMap.of(chunk, TRANSDUCER) for chunk in chunks],
        TRANSDUCER.run(TRANSDUCER.start, " "),
        TRANSDUCER,
    )
    expected = [
        len(REFERENCE_TOKENIZER.encode("".join(chunks[: end + 1])))
        for end in range(len(chunks))
    ]
    assert [emitted + state.lags[-1] for state, emitted in scan_results] == expected


def test_state_cache_eviction_does_not_change_count(monkeypatch):
    monkeypatch.setattr(transducer, "MAX_STATES", 50)
    assert transducer.CountingTransducer(TOKENIZER_PATH.read_bytes()).count(
        f" {prose(0)}"
    ) == len(REFERENCE_TOKENIZER.encode(prose(0)))


@pytest.mark.parametrize("chunk_chars", [7, 4_096])
def test_handles_edge_case_texts_and_null_or_duplicate_ids(spark, chunk_chars):
    texts = [*EDGE_CASE_TEXTS, prose(1, 15_000), prose(2), prose(2), prose(3), prose(4)]
    ids = [*range(len(texts) - 4), 99, 99, 99, None]
    rows = count_tokens(
        make_docs_df(spark, texts, ids=ids), TOKENIZER_PATH, chunk_chars
    ).collect()
    expected = [
        (
            doc_id,
            len((text or "").encode()),
            len(REFERENCE_TOKENIZER.encode(text or "")),
        )
        for doc_id, text in zip(ids, texts)
    ]
    assert Counter((row.doc_id, row.n_bytes, row.n_tokens) for row in rows) == Counter(
        expected
    )


def test_empty_table(spark):
    assert count_tokens(make_docs_df(spark, []), TOKENIZER_PATH).isEmpty()


def test_sample_document_counts_match_sentencepiece(spark):
    rows = collect_by_doc_id(document_token_counts(spark, sample_folder("sf0.01")))
    for doc in pq.read_table(sample_folder("sf0.01") / "documents.parquet").to_pylist():
        n_tokens = len(REFERENCE_TOKENIZER.encode(doc["text"]))
        assert (rows[doc["doc_id"]]["n_tokens"], rows[doc["doc_id"]]["over_limit"]) == (
            n_tokens,
            n_tokens > 4_096,
        )
