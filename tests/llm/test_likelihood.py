import math
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from crmweave.llm.lattice import Lattice, UnigramModel
from crmweave.llm.likelihood import score_documents
from crmweave.llm.queries import PIECE_BPE_FILE, resolve_tokenizer_path
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    run_duckdb_statement,
    make_docs_df,
    prose,
    make_docs_table,
    split_words,
)

SCORES = {
    " ": -2.0,
    " a": -1.0,
    "a": -2.5,
    "n": -3.0,
    "an": -1.5,
    " an": -2.2,
    "nan": -4.0,
    "é": -3.0,
    "the": -9.0,
}
MODEL = UnigramModel.from_scores(SCORES)
WEIGHTS = dict.fromkeys([b"", *(bytes([byte]) for byte in range(256))], math.exp(-9))
WEIGHTS |= {piece.encode(): math.exp(score) for piece, score in SCORES.items()}
PROBABILITIES = {
    piece: weight / sum(WEIGHTS.values()) for piece, weight in WEIGHTS.items()
}


def segmentations(text: bytes):
    if not text:
        yield []
    for length in range(1, len(text) + 1):
        if text[:length] in PROBABILITIES:
            yield from ([text[:length], *rest] for rest in segmentations(text[length:]))


def chance(pieces):
    return math.prod(PROBABILITIES[piece] for piece in pieces)


def test_document_score_marginalizes_over_all_segmentations(spark):
    texts = [None, "", "an", "ANan  é\nthe", "nanan a 😀"]
    rows = collect_by_doc_id(
        score_documents(make_docs_df(spark, texts), MODEL, rounds=0)
    )
    for doc_id, text in enumerate(texts):
        all_segmentations = segmentations(
            "".join(f" {word}" for word in split_words(text)).encode()
        )
        assert rows[doc_id]["score"] == pytest.approx(
            math.log10(sum(map(chance, all_segmentations)) * PROBABILITIES[b""])
        )


def test_expected_counts_weight_segmentations_by_probability():
    all_segmentations = list(segmentations(b" ananan"))
    mean_pieces = sum(
        len(pieces) * chance(pieces) for pieces in all_segmentations
    ) / sum(map(chance, all_segmentations))
    counts = Lattice(MODEL, pa.array(["ananan", "x"])).expected_counts(np.array([3, 5]))
    assert counts.sum() == pytest.approx(3 * mean_pieces + 5 * 2)


def test_long_word_does_not_underflow():
    (score,) = Lattice(MODEL, pa.array(["x" * 70_000])).log_likelihoods()
    assert score == pytest.approx(
        math.log(PROBABILITIES[b" "]) + 70_000 * math.log(PROBABILITIES[b"x"])
    )


def test_text_without_spaces_needs_few_lattice_levels():
    lattice = Lattice(MODEL, pa.array(["nanan-é" * 50_000, "an"]))
    pattern_prob, short_word_prob = (
        sum(map(chance, segmentations(text.encode()))) for text in ("nanan-é", " an")
    )
    expected = [
        math.log(PROBABILITIES[b" "]) + 50_000 * math.log(pattern_prob),
        math.log(short_word_prob),
    ]
    assert lattice.log_likelihoods() == pytest.approx(expected)
    assert len(lattice._levels) < 10


def test_word_scores_match_count_based_reference(spark):
    texts = [*EDGE_CASE_TEXTS, *(prose(seed, 30) for seed in range(40))]
    tokens = [[*split_words(text), None] for text in texts]
    counts = Counter(
        token
        for doc_id, doc_tokens in enumerate(tokens)
        if zlib.crc32(str(doc_id).encode()) % 10
        for token in doc_tokens
    )
    rows = collect_by_doc_id(
        score_documents(make_docs_df(spark, texts), MODEL, rounds=0)
    )
    for doc_id, doc_tokens in enumerate(tokens):
        probs = (
            (counts[token] + 0.1) / (counts.total() + 0.1 * (len(counts) + 1))
            for token in doc_tokens
        )
        expected = [
            len(doc_tokens),
            sum(token in counts for token in doc_tokens),
            counts.total(),
            sum(map(math.log10, probs)),
        ]
        actual = [
            rows[doc_id][name]
            for name in ("n_tokens", "n_known", "train_tokens", "base_score")
        ]
        assert actual == pytest.approx(expected)


def test_word_scores_match_sql_regardless_of_broadcast_size(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        prose(0, 20_000),
        *(prose(seed) for seed in range(1, 40)),
    ]
    held_out = [
        doc_id
        for doc_id in range(len(texts))
        if zlib.crc32(str(doc_id).encode()) % 10 == 0
    ]
    expected = run_duckdb_statement(
        "word_model_scores",
        documents=make_docs_table(texts),
        held_out_ids=pa.table({"doc_id": held_out}),
    )
    results = [
        collect_by_doc_id(
            score_documents(make_docs_df(spark, texts), MODEL, frequent_bytes=size)
        )
        for size in (0, 5_000)
    ]
    for doc_id, row in expected.items():
        assert {name: results[0][doc_id][name] for name in row} == pytest.approx(row)
        assert results[1][doc_id] == pytest.approx(results[0][doc_id])


def test_fitting_improves_held_out_score_without_leakage(spark):
    model = UnigramModel.from_sentencepiece(resolve_tokenizer_path(PIECE_BPE_FILE))
    assert np.exp(model.log_probs).sum() == pytest.approx(1)

    def score_first_doc(other_held_out, rounds):
        docs = make_docs_df(
            spark,
            [prose(0), other_held_out, *(prose(seed, 500) for seed in range(2, 60))],
        )
        return collect_by_doc_id(score_documents(docs, model, "doc_id < 2", rounds))[0][
            "score"
        ]

    fitted_score = score_first_doc(prose(0), 2)
    assert score_first_doc(prose(0), 0) < 1.3 * fitted_score < 0
    assert score_first_doc("zzz " * 50_000, 2) == pytest.approx(fitted_score)


def test_handles_duplicate_rows_and_null_ids(spark):
    docs = make_docs_df(spark, ["a b", "a b", "c", "a"], ids=[1, 1, 1, None])
    rows = (
        score_documents(docs, MODEL, "doc_id > 1", frequent_bytes=0)
        .orderBy("n_tokens")
        .collect()
    )
    assert [(row.n_tokens, row.n_known, row.train_tokens) for row in rows] == [
        (2, 2, 10)
    ] * 2 + [(3, 3, 10)] * 2
    assert rows[3].base_score == pytest.approx(math.log10(3.1 * 2.1 * 4.1 / 10.5**3))


def test_handles_empty_training_set_and_empty_input(spark):
    (row,) = score_documents(make_docs_df(spark, ["a b"]), MODEL, "true").collect()
    assert (row.n_known, row.train_tokens, row.base_score) == (
        0,
        0,
        0,
    ) and -math.inf < row.score < 0
    assert score_documents(make_docs_df(spark, []), MODEL).isEmpty()
