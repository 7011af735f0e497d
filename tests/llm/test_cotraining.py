import logging
from itertools import permutations

import numpy as np
from xxhash import xxh3_64_intdigest

from crmweave.llm import cotraining
from crmweave.llm.cotraining import classify_quality
from tests.llm.brute_force import cotrained_scores
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    make_docs_df,
    junk,
    prose,
)
from tests.support.tables import sample_folder


def make_labels_df(spark, labels):
    return spark.createDataFrame(labels, "doc_id long, quality int")


def test_held_out_predictions_are_accurate_and_calibrated(spark, caplog):
    docs, labels = (
        spark.read.parquet(f"{sample_folder('sf0.01')}/{name}.parquet")
        for name in ("documents", "labels")
    )
    with caplog.at_level(logging.INFO, "crmweave.llm.cotraining"):
        rows = collect_by_doc_id(
            classify_quality(docs, labels.filter("doc_id % 3 > 0"), per_round=100)
        )
    true_labels = {
        row.doc_id: row.quality for row in labels.filter("doc_id % 3 = 0").collect()
    }
    assert len(rows) == docs.count()
    assert sum(
        rows[doc_id]["kept"] == bool(label) for doc_id, label in true_labels.items()
    ) >= 0.97 * len(true_labels)
    assert sum(
        (rows[doc_id]["score"] - label) ** 2 for doc_id, label in true_labels.items()
    ) <= 0.02 * len(true_labels)
    pseudo_label_counts = [
        record.args for record in caplog.records if "pseudo-labels" in record.msg
    ]
    assert [view for view, count in pseudo_label_counts if count] == [
        "content",
        "metadata",
    ] * 3


def make_drifting_spam_corpus(spark):
    """Build synthetic documents and 120 labels. The spam vocabulary drifts, and the last 10 documents use it in another source."""
    old_terms = "casino jackpot " * 9
    new_terms = "lottery winnings " * 9
    spam = [
        f"{prose(seed, 20)} {old_terms if seed < 120 else new_terms}"
        for seed in range(260)
    ]
    cases = [
        (spam[seed], "spam") if seed % 2 else (prose(seed, 38), "news")
        for seed in range(240)
    ]
    cases += [(prose(seed, 38), "blog") for seed in range(240, 250)]
    cases += [(text, "blog") for text in spam[250:]]
    texts, sources = map(list, zip(*cases))
    return make_docs_df(spark, texts, sources=sources), make_labels_df(
        spark, [(doc_id, 1 - doc_id % 2) for doc_id in range(120)]
    )


def test_spam_with_unseen_vocabulary_is_detected_only_with_cotraining(spark):
    docs, labels = make_drifting_spam_corpus(spark)
    options = {"metadata": ["source"], "confidence": 0.8}
    baseline, cotrained = (
        collect_by_doc_id(classify_quality(docs, labels, rounds=rounds, **options))
        for rounds in (0, 1)
    )
    assert all(baseline[doc_id]["kept"] for doc_id in range(240, 260))
    assert [cotrained[doc_id]["kept"] for doc_id in range(240, 260)] == [True] * 10 + [
        False
    ] * 10


def test_scores_match_dense_reference_implementation(spark):
    docs, labels = make_drifting_spam_corpus(spark)
    features = (
        cotraining._with_view_features(docs, ["source"]).toArrow().sort_by("doc_id")
    )
    views = []
    for view in cotraining.VIEWS:
        _, sparse = cotraining._Sparse.of(features[view].combine_chunks()).narrowed()
        dense = np.zeros(sparse.shape)
        np.add.at(dense, (sparse.rows, sparse.columns), sparse.values)
        # Ridge regression is rotation invariant, so use QR to cap the column count at the row count.
        views.append(np.linalg.qr(dense.T, "r").T)
    options = {"rounds": 2, "per_round": 20, "confidence": 0.8}
    expected = cotrained_scores(
        views, cotraining._L2_PENALTIES.values(), 1 - np.arange(120) % 2, **options
    )
    rows = collect_by_doc_id(
        classify_quality(docs, labels, metadata=["source"], **options)
    )
    np.testing.assert_allclose(
        [rows[doc_id]["score"] for doc_id in range(260)], expected, atol=0.01
    )


def test_learns_minority_class_from_small_sample(spark):
    n_labelled = 4_000
    is_low_quality = lambda doc_id: doc_id % 200 == 7
    docs = make_docs_df(
        spark,
        [
            junk(doc_id) if is_low_quality(doc_id) else prose(doc_id, 30)
            for doc_id in range(n_labelled + 600)
        ],
    )
    unmatched_labels = [(-doc_id, 1) for doc_id in range(1, 20_000)]
    labels = make_labels_df(
        spark,
        [(doc_id, int(not is_low_quality(doc_id))) for doc_id in range(n_labelled)]
        + unmatched_labels,
    )
    rows = collect_by_doc_id(classify_quality(docs, labels, max_labelled=100, rounds=0))
    assert [doc_id for doc_id in sorted(rows) if not rows[doc_id]["kept"]] == list(
        filter(is_low_quality, range(n_labelled + 600))
    )

    at_threshold = collect_by_doc_id(
        classify_quality(
            docs, labels, max_labelled=100, rounds=0, threshold=rows[7]["score"]
        )
    )
    assert at_threshold[7]["kept"]


def test_learns_single_discriminative_word(spark):
    # Two synthetic anagrams whose hashes share the same low byte.
    anagrams = map("".join, permutations("abcdefg"))
    negative_word, positive_word, *_ = (
        word for word in anagrams if xxh3_64_intdigest(word.encode()) % 256 == 0
    )
    docs = make_docs_df(
        spark,
        [
            f"{prose(seed, 50)} {positive_word if seed % 2 else negative_word}"
            for seed in range(800)
        ],
    )
    rows = collect_by_doc_id(
        classify_quality(
            docs,
            make_labels_df(spark, [(seed, seed % 2) for seed in range(600)]),
            rounds=1,
        )
    )
    assert sum(rows[seed]["kept"] == seed % 2 for seed in range(600, 800)) >= 198


def test_distinguishes_high_cardinality_sources(spark):
    ids = range(16_000)
    docs = make_docs_df(
        spark,
        ["the same text"] * len(ids),
        sources=[f"site{doc_id // 8}" for doc_id in ids],
    )
    rows = collect_by_doc_id(
        classify_quality(
            docs,
            make_labels_df(
                spark, [(doc_id, doc_id // 8 % 2) for doc_id in ids if doc_id % 8]
            ),
            rounds=0,
        )
    )
    assert (
        sum(
            (rows[doc_id]["metadata_score"] > 0.5) == doc_id // 8 % 2
            for doc_id in ids[::8]
        )
        >= 1_990
    )


def test_handles_edge_case_rows_and_labels(spark):
    texts = [junk(seed) if seed % 4 == 0 else prose(seed) for seed in range(160)]
    labels = [(seed, int(seed % 4 > 0)) for seed in range(100)] + [
        (1, 1),
        (2, 0),
        (3, None),
        (None, 1),
        (9_999, 0),
    ]
    edge_cases = [*EDGE_CASE_TEXTS, prose(0, 30_000), prose(5), prose(5), prose(6)]
    ids = [*range(len(texts) + len(edge_cases) - 3), 5, 5, None]
    docs = make_docs_df(
        spark,
        texts + edge_cases,
        ids=ids,
        langs=["en" if doc_id in range(160) else None for doc_id in ids],
    )
    rows = classify_quality(
        docs, make_labels_df(spark, labels), max_labelled=90, rounds=1
    ).collect()
    assert len(rows) == len(ids) and all(0 <= row.score <= 1 for row in rows)
    assert all(
        row.kept == (row.doc_id % 4 > 0) for row in rows if row.doc_id in range(160)
    )
    assert len({round(row.score, 9) for row in rows if row.doc_id == 5}) == 1


def test_accepts_labelled_documents_from_separate_table(spark):
    labelled_docs = make_docs_df(
        spark, [junk(seed) if seed % 2 else prose(seed) for seed in range(60)]
    )
    labels = make_labels_df(spark, [(seed, 1 - seed % 2) for seed in range(60)])
    rows = collect_by_doc_id(
        classify_quality(
            make_docs_df(spark, [junk(70), prose(71)]), labels, labelled_docs, rounds=1
        )
    )
    assert [rows[0]["kept"], rows[1]["kept"]] == [False, True]
    assert classify_quality(
        make_docs_df(spark, []), labels, labelled_docs, rounds=1
    ).isEmpty()


def test_keeps_all_documents_when_a_class_is_missing(spark):
    rows = classify_quality(
        make_docs_df(spark, [prose(0), junk(1)]),
        make_labels_df(spark, [(0, 0), (1, 0)]),
    ).collect()
    assert [(row.score, row.kept) for row in rows] == [(None, True)] * 2
    assert classify_quality(
        make_docs_df(spark, []), make_labels_df(spark, [])
    ).isEmpty()
