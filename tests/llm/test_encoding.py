import hashlib
import struct
from itertools import pairwise

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from crmweave.llm.byte_bpe import ByteBpeTokenizer
from crmweave.llm.encoding import split_into_chunks, decode_documents, encode_documents
from crmweave.llm.queries import BYTE_BPE_FILE, token_digests, resolve_tokenizer_path
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    make_docs_df,
    prose,
)
from tests.support.tables import sample_folder

TOKENIZER_PATH = resolve_tokenizer_path(BYTE_BPE_FILE)
REFERENCE_TOKENIZER = Tokenizer.from_file(str(TOKENIZER_PATH))
TOKENIZER_UNDER_TEST = ByteBpeTokenizer(TOKENIZER_PATH.read_text())

FRAGMENTS = [
    "a",
    "the",
    "ing",
    " ",
    "  ",
    "\n",
    "\t",
    "'",
    "s",
    "ll",
    "1",
    "!",
    "é",
    "Ѕ",
    " ",
    "<|endoftext|>",
]


def packed(text):
    ids = REFERENCE_TOKENIZER.encode(text or "", add_special_tokens=False).ids
    return struct.pack(f"<{len(ids)}I", *ids)


@settings(max_examples=1_000, deadline=None)
@given(
    st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=2), min_size=1).map("".join),
    st.sets(st.integers(1, 40)),
)
def test_joined_chunks_match_reference_for_any_split(text, split_offsets):
    boundaries = sorted(
        {0, len(text), *(offset for offset in split_offsets if offset < len(text))}
    )
    assert TOKENIZER_UNDER_TEST.join(
        [
            TOKENIZER_UNDER_TEST.encode(text[start:end].encode())
            for start, end in pairwise(boundaries)
        ]
    ) == packed(text)


def test_chunk_boundaries_are_content_defined():
    passage = prose(0, 2_000)
    texts = [passage, None, f"{prose(1, 33)} {passage} {prose(2)}"]
    passage_chunks, null_chunks, embedded_chunks = split_into_chunks(
        pa.array(texts), 256
    )
    assert [b"".join(passage_chunks), null_chunks, b"".join(embedded_chunks)] == [
        texts[0].encode(),
        [],
        texts[2].encode(),
    ]
    assert (
        len(passage_chunks) > 20
        and len(set(passage_chunks) - set(embedded_chunks)) <= 3
    )


@pytest.mark.parametrize("chunk_bytes", [16, 512])
def test_edge_case_rows_match_reference_tokenizer_and_round_trip(spark, chunk_bytes):
    texts = [
        *EDGE_CASE_TEXTS,
        prose(1, 30_000),
        " " * 1_100_000 + "end",
        prose(2),
        prose(2),
        prose(3),
    ]
    ids = [*range(len(texts) - 3), 99, 99, None]
    encoded = encode_documents(
        make_docs_df(spark, texts, ids=ids).selectExpr("*", "1 AS n_tokens"),
        TOKENIZER_PATH,
        chunk_bytes,
    )
    rows = decode_documents(encoded, TOKENIZER_PATH).collect()
    assert [row.doc_id for row in rows] == ids
    assert [row.token_ids for row in rows] == list(map(packed, texts))
    assert [row.text for row in rows] == [text or "" for text in texts]
    assert all(
        row.n_tokens * 4 == len(row.token_ids) and row[name] == "x"
        for row in rows
        for name in CONFLICTING_COLUMNS
    )


def test_chunks_are_reused_across_partitions(spark):
    passage = prose(0, 3_000)
    texts = [
        f"{prose(seed)} {passage}" if seed % 2 else prose(seed, 500)
        for seed in range(1, 9)
    ]
    rows = collect_by_doc_id(
        encode_documents(
            make_docs_df(spark, texts).repartition(8, "doc_id"), TOKENIZER_PATH
        )
    )
    for doc_id, text in enumerate(texts):
        assert rows[doc_id]["token_ids"] == packed(text)
        assert rows[doc_id]["reused_bytes"] == pytest.approx(
            len(passage.encode()) * (passage in text), rel=0.15
        )


def test_decoding_handles_nulls_unknown_ids_and_invalid_utf8(spark):
    ids = [*REFERENCE_TOKENIZER.encode("😀").ids[:1], 64, 70_000]
    df = spark.createDataFrame(
        [(None,), (struct.pack("<3I", *ids),)], "token_ids binary"
    )
    assert [row.text for row in decode_documents(df, TOKENIZER_PATH).collect()] == [
        "",
        REFERENCE_TOKENIZER.decode(ids),
    ]


def test_handles_empty_input(spark):
    assert decode_documents(
        encode_documents(make_docs_df(spark, []), TOKENIZER_PATH), TOKENIZER_PATH
    ).isEmpty()


def test_rejects_non_byte_level_tokenizer(spark):
    with pytest.raises(ValueError, match="byte-level"):
        encode_documents(
            make_docs_df(spark, ["text"]), resolve_tokenizer_path("word_bpe_49k.json")
        )


def test_sample_document_digests_match_reference(spark):
    rows = collect_by_doc_id(token_digests(spark, sample_folder("sf0.01")))
    for doc in pq.read_table(sample_folder("sf0.01") / "documents.parquet").to_pylist():
        assert (
            rows[doc["doc_id"]]["ids_sha256"]
            == hashlib.sha256(packed(doc["text"])).hexdigest()
        )
        assert (
            rows[doc["doc_id"]]["decoded_sha256"]
            == hashlib.sha256(doc["text"].encode()).hexdigest()
        )
