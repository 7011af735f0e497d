import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from crmweave.llm import documents
from crmweave.llm.documents import drop_rejected
from crmweave.llm.quality_rules import (
    DEFAULT_FIT,
    QUALITY_METRICS,
    apply_quality_rules,
    text_statistics,
)
from crmweave.llm.robust import CovarianceFit, chi_square_quantile
from crmweave.operators.frames import select_columns
from tests.llm.brute_force import robust_distances
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    run_duckdb_statement,
    make_docs_df,
    junk,
    prose,
    make_docs_table,
)
from tests.support.tables import sample_folder


def test_text_statistics_match_worked_example(spark, capsys):
    stats_df = text_statistics(
        spark.sql(r"SELECT 1 AS doc_id, 'a b c 😀#\n \na b c 😀#\n \nA b c' AS text")
    )
    row = stats_df.first()
    assert (
        row.n_words,
        row.word_chars,
        row.n_symbols,
        row.n_dup_lines,
        row.n_repeat_words,
    ) == (11, 13, 2, 1, 8)
    stats_df.explain()
    assert "Python" not in capsys.readouterr().out


def test_base_rules_match_reference_sql(spark):
    rng = random.Random(0)
    random_texts = [
        " ".join(rng.choices("abcdefg\n"[length % 6 :], k=length))
        for length in range(120)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        prose(0, 30_000),
        "same " * 30_000,
        prose(1, 49),
        prose(1, 50),
        *random_texts,
    ]
    rows = collect_by_doc_id(apply_quality_rules(make_docs_df(spark, texts)))
    expected = run_duckdb_statement("text_statistics", documents=make_docs_table(texts))
    assert {
        doc_id: {name: rows[doc_id][name] for name in row}
        for doc_id, row in expected.items()
    } == expected
    assert not any(row["kept"] and row["base_failed"] for row in rows.values())


def test_outliers_are_detected_per_source(spark):
    cases = [(prose(seed), "web", True) for seed in range(150)]
    cases += [(junk(seed), "web", False) for seed in range(40)]
    cases += [(junk(3 * seed), "tables", True) for seed in range(50)] + [
        (prose(0), "tables", False)
    ]
    cases += [
        (prose(1), "small", True),
        (junk(0), "small", False),
        (junk(3), "small", False),
    ]
    cases += [(prose(2), None, True), (junk(1), None, False), (None, None, False)]
    texts, sources, expected_kept = map(list, zip(*cases))
    rows = collect_by_doc_id(
        apply_quality_rules(make_docs_df(spark, texts, sources=sources))
    )
    assert [rows[doc_id]["kept"] for doc_id in range(len(cases))] == expected_kept


def test_results_are_stable_when_source_grows_by_one_document(spark):
    sizes = (38, 39, 40, 41)
    cases = [(prose(seed), "web") for seed in range(600)]
    cases += [(junk(3 * seed), f"of {size}") for size in sizes for seed in range(size)]
    texts, sources = map(list, zip(*cases))
    rows = collect_by_doc_id(
        apply_quality_rules(make_docs_df(spark, texts, sources=sources))
    )
    assert all(row["kept"] for row in rows.values())
    same_text_distances = [
        rows[sources.index(f"of {size}")]["distance"] for size in sizes
    ]
    assert all(
        0.85 < current / previous < 1
        for previous, current in zip(same_text_distances, same_text_distances[1:])
    )


def test_rejects_multivariate_outlier_with_typical_individual_metrics(spark):
    def make_text(seed, long_word_ratio, capitalized_ratio):
        """Generate synthetic text for a source in which word length and capitalization are correlated."""
        rng = random.Random(seed)
        words = [
            "".join(rng.choices("abcdefghij", k=9 if i < 400 * long_word_ratio else 4))
            for i in range(400)
        ]
        return " ".join(
            word.title() if i < 400 * capitalized_ratio else word
            for i, word in enumerate(words)
        )

    ratios = np.random.default_rng(0).normal(0.4, 0.08, 300).clip(0.2, 0.6)
    texts = [
        make_text(0, 0.48, 0.32),
        *(make_text(seed, ratio, ratio) for seed, ratio in enumerate(ratios, 1)),
    ]
    rows = collect_by_doc_id(apply_quality_rules(make_docs_df(spark, texts)))
    assert [doc_id for doc_id, row in rows.items() if not row["kept"]] == [0]


def test_sample_document_distances_match_reference_fit(spark):
    docs_df = spark.read.parquet(str(sample_folder("sf0.01") / "documents.parquet"))
    scored_df = (
        apply_quality_rules(docs_df, groups=[])
        .filter("NOT base_failed")
        .dropDuplicates(["text_hash"])
    )
    distances, *metrics = np.array(
        select_columns(scored_df, "distance", **QUALITY_METRICS).collect()
    ).T
    expected = robust_distances(np.column_stack(metrics), DEFAULT_FIT)
    np.testing.assert_allclose(distances, expected, rtol=0.05, atol=0.05)


def test_many_duplicates_do_not_shrink_fitted_covariance(spark):
    texts = [*map(prose, range(100)), *[prose(100)] * 400]
    assert all(
        row["kept"]
        for row in collect_by_doc_id(
            apply_quality_rules(make_docs_df(spark, texts))
        ).values()
    )


def test_keeps_text_exactly_at_distance_threshold(spark, monkeypatch):
    monkeypatch.setattr(CovarianceFit, "limit", 0.0)
    [row] = apply_quality_rules(make_docs_df(spark, [prose(0)])).collect()
    assert (row.distance, row.kept) == (0, True)


def test_rejects_heavy_repetition_but_keeps_short_text_with_one_repeat(spark):
    # Synthetic texts with deliberately repeated lines and passages.
    boilerplate = prose(200, 10)
    passage = prose(201, 80)
    line = prose(202, 10)
    repeated_lines = "\n".join(
        f"{prose(seed, 30).replace('\n', ' ')}\n{boilerplate}"
        for seed in range(300, 305)
    )
    repeated_words = " ".join([passage, prose(203, 240), passage]).replace("\n", " ")
    short_text = "\n".join([line, prose(204, 50).replace("\n", " "), line])
    rows = collect_by_doc_id(
        apply_quality_rules(
            make_docs_df(
                spark,
                [repeated_lines, repeated_words, short_text, *map(prose, range(150))],
            )
        )
    )
    assert [
        rows[0][name]
        for name in ("n_dup_lines", "n_lines", "n_repeat_words", "n_words")
    ] == [4, 10, 52, 200]
    assert not any(row["base_failed"] for row in rows.values())
    assert {doc_id for doc_id, row in rows.items() if not row["kept"]} == {0, 1}


def test_drop_rejected_handles_null_and_duplicate_ids(spark):
    texts = [*map(prose, range(50)), prose(7), junk(0), prose(60), junk(1)]
    docs_df = make_docs_df(
        spark, texts, ids=[*range(50), 7, 8, None, None], langs=[None] * len(texts)
    )
    filtered_df = drop_rejected(docs_df, apply_quality_rules(docs_df))
    assert filtered_df.columns == docs_df.columns
    assert Counter(row.text for row in filtered_df.collect()) == Counter(
        texts
    ) - Counter([junk(0), junk(1)])


@pytest.mark.parametrize("broadcast_rows", [0, 100])
def test_fit_is_robust_to_one_third_outliers(spark, monkeypatch, broadcast_rows):
    monkeypatch.setattr(documents, "BROADCAST_ROWS", broadcast_rows)
    rng = np.random.default_rng(0)
    covariance = np.array([[1, 0.95], [0.95, 1]])
    # These outliers look typical in each dimension alone, and a classical fit would miss them due to masking.
    points = np.vstack(
        [
            rng.multivariate_normal([0, 0], covariance, 4_000),
            rng.normal([1.5, -1.5], 0.2, (2_000, 2)),
        ]
    )
    points_df = spark.createDataFrame(
        pa.table({"key": range(6_000), "a": points[:, 0], "b": points[:, 1]})
    )
    fit = CovarianceFit({"a": 0.001, "b": 0.001}, support=0.5)
    distances = (
        fit.distances(points_df, []).toArrow().sort_by("key")["distance"].to_numpy()
    )
    threshold = chi_square_quantile(0.999, 2)
    assert threshold == pytest.approx(13.8155, abs=1e-3)
    assert (distances[:4_000] > threshold).mean() < 0.005 and (
        distances[4_000:] > threshold
    ).all()
    true_distances = (points @ np.linalg.inv(covariance) * points).sum(axis=1)
    assert np.corrcoef(distances[:4_000], true_distances[:4_000])[0, 1] > 0.98


def test_distances_do_not_depend_on_partitioning(spark):
    points = np.random.default_rng(1).gamma(2, size=(20_000, 2))
    points_df = spark.createDataFrame(
        pa.table({"key": range(20_000), "a": points[:, 0], "b": points[:, 1]})
    )
    fit = CovarianceFit({"a": 0.05, "b": 0.05})
    first, second = (
        fit.distances(points_df.repartition(n_partitions), []).toArrow().sort_by("key")
        for n_partitions in (2, 7)
    )
    np.testing.assert_allclose(first["distance"], second["distance"], rtol=1e-8)


def test_empty_table(spark):
    assert apply_quality_rules(make_docs_df(spark, [])).isEmpty()
