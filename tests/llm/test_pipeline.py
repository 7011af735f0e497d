from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from crmweave.llm.encoding import decode_documents
from crmweave.llm.queries import BYTE_BPE_FILE, resolve_tokenizer_path
from crmweave.sources import storage
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    SCHEMA,
    mutate_text,
    make_docs_df,
    junk,
    prose,
    make_docs_table,
)

LABELS_SCHEMA = pa.schema({"doc_id": "int64", "quality": "int32"})


def write_corpus(folder, texts, labels):
    folder.mkdir()
    pq.write_table(make_docs_table(texts), folder / "documents.parquet")
    pq.write_table(
        pa.table([list(labels), list(labels.values())], schema=LABELS_SCHEMA),
        folder / "labels.parquet",
    )
    return folder


def test_applies_each_stage_and_resumes_interrupted_run(spark, tmp_path, stop_before):
    clean_texts = [prose(seed, 200) for seed in range(100)]
    # Synthetic gibberish with the same text statistics as prose, so only the classifier can detect it.
    gibberish = [
        prose(seed, 200).translate(str.maketrans("aeiou", "xzqwv"))
        for seed in range(100, 140)
    ]
    texts = [
        *clean_texts,
        *gibberish,
        clean_texts[0],
        mutate_text(clean_texts[1], 0, 1),
        junk(0),
        junk(1),
        *EDGE_CASE_TEXTS,
    ]
    data_dir = write_corpus(
        tmp_path / "data",
        texts,
        {doc_id: int(doc_id < 100) for doc_id in range(0, 140, 2)},
    )

    with stop_before("source_mix.parquet"):
        corpus_pipeline.run(spark, data_dir, tmp_path / "run")
    completed_files = sorted(tmp_path.glob("run/*.parquet/part-*"))
    tokens = corpus_pipeline.run(spark, data_dir, tmp_path / "run")
    assert all(file.exists() for file in completed_files)

    stage_outputs = (
        pq.read_table(tmp_path / f"run/{name}.parquet")
        for name, _ in corpus_pipeline.STAGES
    )
    rule_filtered, classified, deduplicated, mixed, _ = stage_outputs
    assert all(
        table.column_names == SCHEMA.names
        for table in (rule_filtered, classified, deduplicated, mixed)
    )
    assert sorted(rule_filtered["doc_id"].to_pylist()) == list(range(142))
    assert sorted(classified["doc_id"].to_pylist()) == [*range(100), 140, 141]
    assert sorted(deduplicated["doc_id"].to_pylist()) == list(range(100))
    decoded = decode_documents(tokens, resolve_tokenizer_path(BYTE_BPE_FILE)).collect()
    expected = [(doc_id, clean_texts[doc_id]) for doc_id in mixed["doc_id"].to_pylist()]
    assert sorted((row.doc_id, row.text) for row in decoded) == sorted(expected)
    assert len({row.doc_id for row in decoded}) < len(decoded)


def test_handles_empty_input(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(tmp_path / "data", [], {})).isEmpty()


def test_completed_run_cleans_up_scratch_directory(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(storage, "shared_root", lambda _: str(tmp_path / "scratch"))
    corpus_pipeline.run(
        spark,
        write_corpus(tmp_path / "data", [prose(0), prose(1)], {}),
        tmp_path / "run",
    )
    assert not list((tmp_path / "scratch").iterdir())


@pytest.fixture(scope="module")
def odd_input(spark, tmp_path_factory):
    """Build a corpus of clean, corrupted, edge-case and very long texts, plus a duplicate row and a row with a null ID."""
    texts = [
        *map(prose, range(40)),
        *map(junk, range(12)),
        *EDGE_CASE_TEXTS,
        prose(0, 30_000),
        prose(7),
        prose(99),
    ]
    ids = [*range(len(texts) - 2), 7, None]
    data_dir = write_corpus(
        tmp_path_factory.mktemp("odd") / "data",
        texts,
        {doc_id: int(doc_id < 40) for doc_id in range(52)},
    )
    nullable_values = [None if i % 9 == 0 else "known" for i in range(len(texts))]
    return (
        make_docs_df(
            spark, texts, ids=ids, sources=nullable_values, langs=nullable_values[::-1]
        ),
        data_dir,
    )


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_each_stage_handles_edge_case_rows_and_conflicting_columns(
    spark, odd_input, name, stage
):
    docs, data_dir = odd_input
    assert stage(spark, docs.limit(0), data_dir).isEmpty()
    result = stage(spark, docs, data_dir)
    input_counts = Counter(docs.collect())
    if name == "bpe_encoding":
        decoded = decode_documents(
            result, resolve_tokenizer_path(BYTE_BPE_FILE)
        ).select(docs.columns)
        assert Counter(decoded.collect()) == Counter(docs.fillna("", "text").collect())
        return
    rows = result.collect()
    assert result.columns == docs.columns and set(rows) <= set(input_counts)
    output_counts = Counter(row.doc_id for row in rows)
    null_text_id = 52
    long_text_id = 52 + len(EDGE_CASE_TEXTS)
    if name == "source_mix":
        assert output_counts[7] % 2 == 0 and len(rows) == pytest.approx(
            input_counts.total(), rel=0.4
        )
    elif name == "near_dedup":
        assert set(rows) == set(input_counts) and output_counts[7] == 1
    else:
        assert (output_counts[7], output_counts[None], output_counts[long_text_id]) == (
            2,
            1,
            1,
        ) and not output_counts.keys() & range(40, 52)
        assert name != "quality_rules" or not output_counts[null_text_id]
