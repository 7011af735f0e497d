"""Streaming duplicate detection for externally sourced prospects."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from crmweave.jobs import job
from crmweave.operators.frames import select_columns
from crmweave.operators.matching import FieldPairs
from crmweave.operators.screening import DEDUP_COLUMNS, DuplicateScreener
from crmweave.plans.prospects import SCREENED_FIELDS
from crmweave.session import run_concurrently
from crmweave.sources.storage import PathLike, materialize
from crmweave.sources.tables import DataPaths, Output, Tables
from crmweave.streaming.upserts import run_stream

PROSPECT_SCHEMA = (
    "id bigint, list_name string, company_name string, first_name string, last_name string, contact_email string, "
    "phone string, industry string, company_size int, notes string, sync_status string, created_at timestamp"
)


@job
def stream_screen_prospects(
    spark: SparkSession,
    data: DataPaths,
    *,
    output: PathLike | None = None,
    target: str = "leads",
    pairs: FieldPairs = SCREENED_FIELDS,
    mode: str = "normalized",
    every: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Check incoming prospects for duplicates in the target table, and partition them by ``dedup_status``.

    Appends to ``screened_prospects``, whose ``dedup_status=unique`` partition holds the rows for
    downstream use. The target's match keys are computed once at startup rather than per micro-batch,
    and Spark's file sink guarantees exactly-once output.
    """
    tables = Tables(spark, data)
    out = Output(spark, output)
    screener = DuplicateScreener(target, pairs, mode)
    stream_df = tables.stream("prospects", PROSPECT_SCHEMA, files_per_batch)
    indexes = run_concurrently(
        spark,
        *(
            partial(materialize, index)
            for index in screener.indexes(stream_df, tables.live(target))
        ),
    )
    labelled_df = screener.label(stream_df, indexes)
    path = out.folder / "screened_prospects.parquet"
    run_stream(
        labelled_df.writeStream.format("parquet")
        .partitionBy("dedup_status")
        .option("path", path),
        out,
        every,
    )
    return select_columns(
        spark.read.schema(labelled_df.schema).parquet(path),
        "id",
        "list_name",
        *DEDUP_COLUMNS,
    )
