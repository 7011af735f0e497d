"""DataFrame helpers for projections, aggregations and unions, using SQL expression strings."""

from collections.abc import Collection, Iterable, Mapping
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit
from pyspark.sql.types import AtomicType

from crmweave.functions.sql import Scalar, array_of, literal, quoted, struct_of
from crmweave.session import get_target_parallelism


def select_columns(df: DataFrame, /, *names: str, **exprs: str) -> DataFrame:
    """Select the named columns, followed by the aliased SQL expressions."""
    return df.selectExpr(
        *map(quoted, names),
        *(f"{sql} AS {quoted(name)}" for name, sql in exprs.items()),
    )


def select_existing_columns(df: DataFrame, names: str) -> DataFrame:
    """Select the space-separated columns that exist in ``df``, for results built from optional tables."""
    return select_columns(df, *(name for name in names.split() if name in df.columns))


def with_columns(df: DataFrame, /, **exprs: str) -> DataFrame:
    """Add or replace columns. Every expression is evaluated against the input values."""
    return df.withColumns({name: expr(sql) for name, sql in exprs.items()})


def with_columns_no_inline(df: DataFrame, /, **exprs: str) -> DataFrame:
    """Add expensive columns, such as parsed JSON, without letting Catalyst inline their expressions.

    Catalyst copies a regular column's expression into every pushed-down filter, but it does not
    push filters through a generator. The lambda keeps the expressions out of whole-stage code
    generation, which would fuse them into one method too large for the JVM to compile.
    """
    return df.selectExpr("*", f"inline(transform(array(0), _ -> {struct_of(**exprs)}))")


def update_where(df: DataFrame, condition: str, /, **values: str) -> DataFrame:
    """Update columns in rows that match ``condition``, leaving other rows unchanged."""
    return with_columns(
        df,
        **{
            name: f"IF({condition}, {sql}, {quoted(name)})"
            for name, sql in values.items()
        },
    )


def aggregate(df: DataFrame, keys: Iterable[str], /, **agg_exprs: str) -> DataFrame:
    """Group by ``keys`` and compute the named aggregate expressions."""
    grouped = df.groupBy(*(expr(quoted(key)) for key in keys))
    return grouped.agg(
        *(expr(f"{sql} AS {quoted(name)}") for name, sql in agg_exprs.items())
    )


def with_row_counts(df: DataFrame, /, **dfs_to_count: DataFrame) -> DataFrame:
    """Add the row counts of other DataFrames as columns, for single-row reports."""
    return df.withColumns(
        {
            name: other_df.selectExpr("count(*)").scalar()
            for name, other_df in dfs_to_count.items()
        }
    )


def union_all(frames: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), frames)


def union_tables(tables: Mapping[str, DataFrame], /, *names: str) -> DataFrame:
    """Union the named columns of several tables, tagging each row with its ``table_name``.

    A column is null for tables that lack it, and omitted if no table has it.
    """
    combined_df = union_all(
        select_columns(
            df,
            *(name for name in names if name in df.columns),
            table_name=literal(table_name),
        )
        for table_name, df in tables.items()
    )
    return select_columns(
        combined_df,
        "table_name",
        *(name for name in names if name in combined_df.columns),
    )


def filter_by_table(df: DataFrame, table_name: str) -> DataFrame:
    """Return the rows for one table, dropping the ``table_name`` column."""
    return df.filter(f"table_name = {literal(table_name)}").drop("table_name")


def align_to_schema(df: DataFrame, reference_df: DataFrame) -> DataFrame:
    """Select exactly the columns of ``reference_df``, filling missing ones with null."""
    existing_columns = set(df.columns)
    missing_columns = {
        field.name: lit(None).cast(field.dataType)
        for field in reference_df.schema
        if field.name not in existing_columns
    }
    return select_columns(
        df.withColumns(missing_columns) if missing_columns else df,
        *reference_df.columns,
    )


def create_literal_df(
    spark: SparkSession, rows: Iterable[Iterable[Scalar]], schema: str
) -> DataFrame:
    """Create a small or empty DataFrame from literals. Unlike ``createDataFrame``, it needs no Python worker.

    If there are no rows, the optimizer detects the empty relation and eliminates joins against it.
    """
    structs = [f"struct({', '.join(map(literal, row))})" for row in rows]
    seed_df = spark.range(1, numPartitions=1).limit(1 if structs else 0)
    return seed_df.selectExpr(
        f"inline(CAST({array_of(structs)} AS array<struct<{schema}>>))"
    )


def get_scalar_column_types(
    df: DataFrame, excluded: Collection[str] = ()
) -> dict[str, str]:
    """Return a mapping of scalar (non-nested) column names to their types."""
    scalar_fields = (
        field for field in df.schema if isinstance(field.dataType, AtomicType)
    )
    return {
        field.name: field.dataType.simpleString()
        for field in scalar_fields
        if field.name not in excluded
    }


def require_columns(df: DataFrame, names: Iterable[str]) -> None:
    """Raise ``ValueError`` if any user-supplied column is missing from ``df``."""
    missing_columns = [name for name in names if name not in df.columns]
    if missing_columns:
        raise ValueError(
            f"unknown fields {missing_columns}; the table has {df.columns}"
        )


def repartition_across_cores(df: DataFrame, /, *keys: str) -> DataFrame:
    """Hash-partition rows across all cores before work that is expensive relative to the data size.

    Adaptive query execution sizes partitions by bytes and would coalesce such work into a few tasks.
    """
    return df.repartition(
        get_target_parallelism(df.sparkSession), *(expr(quoted(key)) for key in keys)
    )


def force_shuffle_join(df: DataFrame) -> DataFrame:
    """Force the next join to use sort-merge, so neither side is collected on the driver for a broadcast.

    The planner estimates each side from the size of its source files. It does not account for
    decompression, or for the extra rows produced by a generator or a Python function.
    """
    return df.hint("merge")


def is_small_source(df: DataFrame) -> bool:
    """Return whether ``df`` has fewer input files than there are cores."""
    return len(df.inputFiles()) < df.sparkSession.sparkContext.defaultParallelism


def repartition_small_source(df: DataFrame, /, *keys: str) -> DataFrame:
    """Apply ``repartition_across_cores`` to a small source. Large sources are already read in parallel."""
    return repartition_across_cores(df, *keys) if is_small_source(df) else df
