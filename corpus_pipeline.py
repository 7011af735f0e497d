"""Pipeline that turns raw documents into a shuffled, tokenized training mix.

Each stage takes a SparkSession, the output of the previous stage, and the data directory.
Every stage except the last preserves its input columns, including extra columns with arbitrary
names. No stage truncates long texts, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession

from crmweave.jobs import writing_to
from crmweave.llm.cotraining import classify_quality
from crmweave.llm.documents import drop_rejected
from crmweave.llm.encoding import encode_documents
from crmweave.llm.mixing import mix_sources
from crmweave.llm.near_duplicates import drop_near_duplicates
from crmweave.llm.quality_rules import apply_quality_rules
from crmweave.llm.queries import BYTE_BPE_FILE, documents, resolve_tokenizer_path
from crmweave.sources.storage import PathLike, passing_scratch
from crmweave.sources.tables import DataPaths, Output, Tables


def drop_outliers(spark: SparkSession, docs: DataFrame, sf_dir: DataPaths) -> DataFrame:
    """Drop documents that are too short, too repetitive, or outliers for their language and source.

    Null and empty texts are dropped. A null language or source forms its own group. Duplicate rows
    get the same result, and documents exactly at the distance threshold are kept.
    """
    return drop_rejected(docs, apply_quality_rules(docs))


def drop_low_quality(
    spark: SparkSession, docs: DataFrame, sf_dir: DataPaths
) -> DataFrame:
    """Drop documents rejected by the quality classifier.

    The training data includes labelled documents dropped by earlier stages. Null text is scored as
    an empty string, and null metadata is its own category. Duplicate rows get the same result, and
    documents scoring exactly 0.5 are kept. If a class is missing from the labels, nothing is dropped.
    """
    tables = Tables(spark, sf_dir)
    return drop_rejected(
        docs,
        classify_quality(docs, tables["labels"], labelled_docs=tables["documents"]),
    )


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: DataPaths) -> DataFrame:
    """Drop near-duplicates, keeping the document with the lowest ID in each cluster.

    Clusters are connected components of documents with similarity >= 0.8 over five-word shingles.
    Rows with no words or no ID are kept without clustering. Duplicate rows are reduced to one.
    """
    return drop_near_duplicates(docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: DataPaths) -> DataFrame:
    """Resample and shuffle documents so each source's share is proportional to the square root of its size.

    A null source forms its own group, and null or empty texts are sampled like any other. Duplicate
    rows get the same repeat count.
    """
    return mix_sources(docs)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: DataPaths) -> DataFrame:
    """Replace the text column with ``token_ids`` and ``n_tokens``, overwriting any columns with those names.

    Null or empty text produces no tokens. All rows are preserved, including duplicates.
    """
    return encode_documents(docs, resolve_tokenizer_path(BYTE_BPE_FILE))


STAGES = [
    ("quality_rules", drop_outliers),
    ("quality_classifier", drop_low_quality),
    ("near_dedup", deduplicate),
    ("source_mix", mix),
    ("bpe_encoding", tokenize),
]


def run(
    spark: SparkSession, sf_dir: DataPaths, output: PathLike | None = None
) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each result as Parquet.

    If ``output`` is set, results are stored there and an interrupted run resumes after the last
    completed stage. Otherwise they are written to shared scratch space. Each stage's own scratch
    space is released once its result is written.
    """
    with writing_to(spark, output, "corpus_pipeline", {"data": sf_dir}):
        docs, folder = documents(spark, sf_dir), Output(spark, output).folder
        for name, stage in STAGES:
            with passing_scratch():
                path = folder.publish(
                    f"{name}.parquet",
                    lambda dest: stage(spark, docs, sf_dir).write.parquet(dest),
                )
            docs = spark.read.parquet(path)
    return docs
