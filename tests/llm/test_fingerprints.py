import numpy as np
import pyarrow as pa
import pytest

from crmweave.llm.fingerprints import Fingerprinter, fingerprint_to_hex
from crmweave.llm.shingles import hash_shingle_sets
from tests.llm.brute_force import one_permutation_values, shingle_set
from tests.llm.corpus import EDGE_CASE_TEXTS, mutate_text, make_docs_df, prose
from tests.support.tables import collect_rows


def estimate_similarities(spark, pairs, fingerprinter=Fingerprinter()) -> np.ndarray:
    left_texts, right_texts = zip(*pairs)
    pairs_df = spark.createDataFrame(
        pa.table({"row": range(len(pairs)), "one": left_texts, "other": right_texts})
    )
    similarities = (
        fingerprinter.add_to(pairs_df, a="one", b="other")
        .orderBy("row")
        .selectExpr(fingerprinter.likeness("a", "b"))
    )
    return similarities.toArrow().column(0).to_numpy()


def jaccard(left_text: str, right_text: str) -> float:
    left = shingle_set(left_text, 5)
    right = shingle_set(right_text, 5)
    return len(left & right) / len(left | right)


@pytest.mark.parametrize("bins, bits", [(64, 1), (64, 16), (256, 4)])
def test_packed_bits_match_reference_one_permutation_hashing(bins, bits):
    texts = pa.array([prose(words, words) for words in (2, 9, 40, 300, 4_000)])
    for packed, shingles in zip(
        Fingerprinter(bins, bits).of(texts).tolist(), hash_shingle_sets(texts, 5)
    ):
        values = [
            word >> shift & 2**bits - 1
            for word in packed
            for shift in range(0, 64, bits)
        ]
        assert values == one_permutation_values(shingles.tolist(), bins, bits)


@pytest.mark.parametrize("words, bits", [(20, 4), (1_000, 4), (100, 1)])
def test_estimates_are_unbiased_for_sparse_and_full_bins(spark, words, bits):
    pairs = [
        (prose(seed, words), mutate_text(prose(seed, words), seed, words // 20))
        for seed in range(400)
    ]
    errors = estimate_similarities(spark, pairs, Fingerprinter(bits=bits)) - [
        jaccard(*pair) for pair in pairs
    ]
    assert abs(errors.mean()) < 0.01
    assert errors.std() < (0.045 if bits == 4 else 0.06)


def test_unrelated_short_texts_have_low_similarity(spark):
    assert (
        estimate_similarities(
            spark, [(f"word{i}", f"other{i}") for i in range(500)]
        ).max()
        < 0.08
    )


def test_similarity_is_one_for_equal_texts_and_zero_for_blank_vs_nonblank(spark):
    pairs = [
        *zip(EDGE_CASE_TEXTS, EDGE_CASE_TEXTS),
        (None, " \n"),
        ("One  TWO", "one two"),
    ]
    assert set(estimate_similarities(spark, pairs)) == {1.0}
    assert set(
        estimate_similarities(spark, [("", prose(seed)) for seed in range(20)])
    ) == {0.0}


def test_long_text_is_not_truncated(spark):
    prefix = prose(0, 150_000)
    pair = (f"{prefix} {prose(1, 150_000)}", f"{prefix} {prose(2, 150_000)}")
    assert estimate_similarities(spark, [pair])[0] == pytest.approx(1 / 3, abs=0.1)


def test_preserves_rows_and_non_text_columns_without_shuffle(spark, capsys):
    docs = make_docs_df(spark, ["same", "same", None], ids=[1, 1, None]).selectExpr(
        "*", "'old' AS fingerprint"
    )
    result = Fingerprinter().add_to(docs)
    result.explain()
    assert "Exchange" not in capsys.readouterr().out
    assert result.columns == [name for name in docs.columns if name != "text"]
    first, second, blank = (
        row["hex"]
        for row in collect_rows(
            result.selectExpr(f"{fingerprint_to_hex('fingerprint')} AS hex")
        )
    )
    assert first == second != blank == "0" * 256
    assert Fingerprinter().add_to(make_docs_df(spark, [])).isEmpty()


def test_rejects_non_power_of_two_bin_count():
    with pytest.raises(ValueError, match="power of two"):
        Fingerprinter(bins=100)
