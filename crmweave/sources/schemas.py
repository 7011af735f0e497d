"""Schema evolution for Parquet tables whose files were written with different schemas."""

from collections.abc import Sequence

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from crmweave.sources.storage import uri_to_glob

# The Parquet reader can losslessly widen each type to any later type in the same chain.
_TYPE_WIDENING_CHAINS = (
    ("tinyint", "smallint", "int", "bigint"),
    ("tinyint", "smallint", "int", "double"),
    ("float", "double"),
)


def _try_read_merged_schema(
    spark: SparkSession, table_path: str, paths: Sequence[str] = ()
) -> DataFrame | None:
    """Read a table, or a subset of its files, with schema merging. Return None if column types conflict."""
    reader = spark.read.option("mergeSchema", True)
    try:
        return (
            reader.option("basePath", table_path).parquet(*paths)
            if paths
            else reader.parquet(table_path)
        )
    except (Py4JJavaError, PySparkException) as error:
        if "CANNOT_MERGE" not in str(error):
            raise
        return None


def _can_widen(from_type: str, to_type: str) -> bool:
    if (
        from_type == to_type
        or from_type.startswith("decimal")
        and to_type.startswith("decimal")
    ):
        return True
    return any(
        from_type in chain and to_type in chain[chain.index(from_type) :]
        for chain in _TYPE_WIDENING_CHAINS
    )


def _resolve_widest_schema(
    spark: SparkSession, table_path: str, paths: Sequence[str]
) -> StructType:
    """Find a common schema for files with conflicting types by bisecting them until each subset merges."""
    halves = []
    for subset in (paths[: len(paths) // 2], paths[len(paths) // 2 :]):
        merged_df = _try_read_merged_schema(spark, table_path, subset)
        halves.append(
            spark.read.schema(
                merged_df.schema
                if merged_df
                else _resolve_widest_schema(spark, table_path, subset)
            ).parquet()
        )
    union_df = halves[0].unionByName(halves[1], allowMissingColumns=True)
    widest_types = {name.lower(): dtype for name, dtype in union_df.dtypes}
    for name, dtype in halves[0].dtypes + halves[1].dtypes:
        if not _can_widen(dtype, widest_types[name.lower()]):
            raise TypeError(
                f"the files of {table_path} give the column {name} types that no single one can hold"
            )
    return union_df.schema


def read_with_schema_evolution(spark: SparkSession, table_path: str) -> DataFrame:
    """Read a Parquet table with the union of its files' columns, filling missing columns with null.

    Footers are read on the executors. A numeric column that was widened over time gets its widest
    type; any other type change raises an error instead of being coerced.
    """
    merged_df = _try_read_merged_schema(spark, table_path)
    if merged_df is not None:
        return merged_df
    files = (
        spark.read.format("binaryFile")
        .load(table_path)
        .selectExpr("modificationTime", "_metadata.file_path")
    )
    # Sorting by modification time tends to keep files with the same schema adjacent.
    paths = [uri_to_glob(uri) for _, uri in sorted(files.collect())]
    return spark.read.schema(_resolve_widest_schema(spark, table_path, paths)).parquet(
        table_path
    )
