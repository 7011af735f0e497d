"""Retrying a task that fails after producing all its output must not change the result."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark import TaskContext

from crmweave.llm import queries
from tests.llm.corpus import mutate_text, junk, prose, make_docs_table
from tests.support.tables import assert_same_rows, collect_rows, write_tables


@pytest.fixture(scope="module")
def corpus(tmp_path_factory):
    folder = tmp_path_factory.mktemp("corpus")
    texts = [
        *map(prose, range(30)),
        *map(junk, range(12)),
        prose(0),
        mutate_text(prose(1), 0, 1),
        None,
    ]
    pq.write_table(make_docs_table(texts), folder / "documents.parquet")
    labelled_ids = range(0, 42, 2)
    pq.write_table(
        pa.table(
            {
                "doc_id": labelled_ids,
                "quality": [doc_id < 30 for doc_id in labelled_ids],
            }
        ),
        folder / "labels.parquet",
    )
    # Build the conversations from the same texts.
    turns = [
        {"conv_id": i // 3, "turn": i % 3, "role": "user", "text": texts[i % 7]}
        for i in range(60)
    ]
    pages = [{"page_id": page_id, "html": text} for page_id, text in enumerate(texts)]
    return write_tables(folder, pages=pages, conversations=turns)


@pytest.mark.parametrize(
    "job",
    [
        queries.archived_pages,
        queries.token_digests,
        queries.duplicate_components,
        queries.document_likelihoods,
        queries.document_token_counts,
        queries.quality_scores,
        queries.document_proofs,
        queries.conversation_trie,
        queries.document_fingerprints,
    ],
)
def test_results_are_unchanged_when_every_python_task_fails_once(
    spark, corpus, tmp_path, monkeypatch, job
):
    expected = collect_rows(job(spark, corpus))
    dataframe_cls = type(spark.range(0))
    original_map_in_arrow = dataframe_cls.mapInArrow

    def flaky_map_in_arrow(df, func, schema):
        def run_and_fail_first_attempt(batches):
            yield from func(batches)
            if TaskContext.get().attemptNumber() == 0:
                (tmp_path / "lost").touch()
                raise OSError("the task was lost")

        return original_map_in_arrow(df, run_and_fail_first_attempt, schema)

    monkeypatch.setattr(dataframe_cls, "mapInArrow", flaky_map_in_arrow)
    assert_same_rows(job(spark, corpus), expected)
    assert expected and (tmp_path / "lost").exists()
