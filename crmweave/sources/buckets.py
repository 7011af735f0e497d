"""Read and write mirror tables bucketed by ``source_id``, so that merges of any size avoid shuffling them.

Spark stores bucketing metadata in its catalog. Data folders have no catalog, so the bucket count is
kept in a sidecar file, and the table is registered temporarily for each read or write.
"""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from crmweave.functions.sql import literal
from crmweave.sources.storage import Folder

# Rows that were never pushed have no remote key. They all hash to one bucket and never match in a merge.
HAS_SOURCE_ID = "source_id <> ''"
UNLINKED_CONDITION = "source_id IS NULL OR source_id = ''"

_BUCKET_COUNT_KEY = "_buckets"


def partition_linked_rows(df: DataFrame, num_buckets: int) -> DataFrame:
    """Return rows with a remote key, in one partition per bucket. Rows already bucketed this way are not shuffled."""
    return df.filter(HAS_SOURCE_ID).repartition(num_buckets, "source_id")


def repartition_for_buckets(df: DataFrame, num_buckets: int) -> DataFrame:
    """Repartition for ``write_buckets``. Unlinked rows keep their partitioning, so they go to files that a merge skips."""
    return partition_linked_rows(df, num_buckets).unionByName(
        df.filter(UNLINKED_CONDITION)
    )


@contextmanager
def _temp_table_name(spark: SparkSession) -> Iterator[str]:
    """Yield a unique name for an external table, and drop the table on exit without deleting its files."""
    name = f"crmweave_{uuid.uuid4().hex}"
    try:
        yield name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")


def write_buckets(df: DataFrame, path: str, num_buckets: int) -> None:
    """Write a bucketed table without shuffling: each task writes one file per bucket that it has rows for."""
    folder = Folder(df.sparkSession, path)
    with _temp_table_name(df.sparkSession) as name:
        df.write.bucketBy(num_buckets, "source_id").saveAsTable(
            name, "parquet", path=folder.qualified()
        )
    folder.write_text(_BUCKET_COUNT_KEY, str(num_buckets))


def get_bucket_count(folder: Folder, entry: str) -> int | None:
    """Return the bucket count of a folder entry, or None if it is not bucketed."""
    if folder.is_file(entry) or f"{entry}/{_BUCKET_COUNT_KEY}" not in folder:
        return None
    return int(folder.read_text(f"{entry}/{_BUCKET_COUNT_KEY}"))


def read_buckets(spark: SparkSession, path: str, num_buckets: int) -> DataFrame:
    """Read a table written by ``write_buckets``, exposing its bucketing to the query planner."""
    schema_ddl = spark.read.parquet(path).schema.toDDL()
    location = literal(Folder(spark, path).qualified())
    with _temp_table_name(spark) as name:
        bucket_clause = f"CLUSTERED BY (source_id) INTO {num_buckets:d} BUCKETS"
        spark.sql(
            f"CREATE TABLE {name} ({schema_ddl}) USING parquet {bucket_clause} LOCATION {location}"
        )
        return spark.table(name).select("*")
