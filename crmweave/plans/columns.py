"""Schema evolution jobs that add a column to a table with ongoing loads."""

import re
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from crmweave.functions.headers import sanitize_column_name
from crmweave.functions.sql import literal
from crmweave.jobs import DEFAULT_AS_OF, job, writing_to
from crmweave.operators.frames import (
    with_columns,
    create_literal_df,
    select_columns,
    select_existing_columns,
    union_all,
)
from crmweave.plans.uploads import append_uploads
from crmweave.sources.storage import PathLike
from crmweave.sources.tables import (
    RUN_METADATA_COLUMNS,
    DataPaths,
    Output,
    Tables,
    normalize_data_paths,
)

# Supported type names and the Spark SQL types they map to. decimal(p,s) is also accepted.
COLUMN_TYPES = {
    "text": "string",
    "string": "string",
    "integer": "int",
    "int": "int",
    "bigint": "bigint",
    "numeric": "decimal(38,10)",
    "double": "double",
    "boolean": "boolean",
    "date": "date",
    "timestamp": "timestamp",
}

# Loads use these columns to identify rows and would not preserve user values in them.
_RESERVED_COLUMNS = (*RUN_METADATA_COLUMNS, "table_name", "file_id", "row_no")

DEFAULT_ADDED_AT = datetime(2025, 6, 16, tzinfo=UTC)


def _resolve_column_type(column_type: str) -> str:
    normalized_type = column_type.lower().replace(" ", "")
    decimal_match = re.fullmatch(
        r"(?:decimal|numeric)\(([1-9]\d?),(\d\d?)\)", normalized_type
    )
    if decimal_match and int(decimal_match[2]) <= int(decimal_match[1]) <= 38:
        return f"decimal({decimal_match[1]},{decimal_match[2]})"
    if normalized_type not in COLUMN_TYPES:
        raise ValueError(
            f"unknown type {column_type!r}; choose from {', '.join(COLUMN_TYPES)} and decimal(p,s)"
        )
    return COLUMN_TYPES[normalized_type]


def _validate_new_column(
    tables: Tables, table: str, column: str, column_type: str
) -> tuple[str, str]:
    """Check that the column can be added to the table, and return its sanitized name and Spark SQL type."""
    existing_columns = [name.lower() for name in tables[table].columns]
    spark_type = _resolve_column_type(column_type)
    name = tables.spark.sql(f"SELECT {sanitize_column_name(literal(column))}").first()[
        0
    ]
    if name in existing_columns:
        raise ValueError(f"{table} already has a column {name}")
    if name in _RESERVED_COLUMNS:
        raise ValueError(f"the column name {name} is reserved")
    return name, spark_type


@job
def add_column(
    spark: SparkSession,
    data: DataPaths,
    *,
    output: PathLike | None = None,
    table: str,
    column: str,
    column_type: str = "text",
) -> DataFrame:
    """Add a column to any table without rewriting the table. The column is null in existing rows.

    The name is sanitized like an upload header. An unknown table or type, or a name already in use, is
    rejected. Appends an empty batch whose schema includes the new column. Uploads and patches can
    then populate it, and all jobs preserve it. Returns the table's column names and types.
    """
    tables = Tables(spark, data)
    name, spark_type = _validate_new_column(tables, table, column, column_type)
    written = Output(spark, output).append(
        table,
        with_columns(tables[table].limit(0), **{name: f"CAST(NULL AS {spark_type})"}),
    )
    return create_literal_df(
        spark, written.dtypes, "column_name string, column_type string"
    )


@job
def add_column_between_loads(
    spark: SparkSession,
    data: DataPaths,
    *,
    output: PathLike | None = None,
    table: str = "leads",
    column: str = "Status?",
    column_type: str = "text",
    added_at: datetime = DEFAULT_ADDED_AT,
    unique_key: str = "email",
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Import a table's uploads in order as two loads, adding a new column between them.

    Imports the files that landed before ``added_at`` as ``import_uploads`` does, runs ``add_column``, and then
    imports the remaining files, whose headers may map to the new column. Each step is written before the next
    begins. Returns every row of the final table with its ``origin``: stored, first_load or second_load.
    New rows are identified by file and row number instead of by id.
    """
    out = Output(spark, output)
    data_paths = normalize_data_paths(data)
    name, _ = _validate_new_column(Tables(spark, data), table, column, column_type)

    def load_uploads(phase: str, origin: str, file_filter: str) -> DataFrame:
        folder = out.phase(phase)
        with writing_to(
            spark, folder, "import_uploads", {"data": data_paths, "where": file_filter}
        ):
            tables = Tables(spark, data_paths)
            _, records = append_uploads(
                tables,
                Output(spark, folder, as_of),
                table,
                unique_key,
                {},
                as_of,
                file_filter,
            )
        data_paths.append(folder)
        return select_columns(
            records, "id", "file_id", "row_no", _origin=literal(origin)
        )

    first_load = load_uploads(
        "1-load", "first_load", f"landed_at < {literal(added_at)}"
    )
    add_column(
        spark,
        data_paths,
        output=out.phase("2-column"),
        table=table,
        column=column,
        column_type=column_type,
    )
    data_paths.append(out.phase("2-column"))
    second_load = load_uploads(
        "3-load", "second_load", f"landed_at >= {literal(added_at)}"
    )

    load_catalogs = [Tables(spark, out.phase(phase)) for phase in ("1-load", "3-load")]
    out.write_all(
        {
            log_table: union_all(catalog[log_table] for catalog in load_catalogs)
            for log_table in ("upload_quarantine", "unreadable_files")
        }
    )
    with_lineage = Tables(spark, data_paths)[table].join(
        first_load.unionByName(second_load), "id", "left"
    )
    result = select_existing_columns(
        with_columns(
            with_lineage,
            id="IF(_origin IS NULL, id, NULL)",
            _origin="coalesce(_origin, 'stored')",
        ),
        f"id file_id row_no _origin last_name company email lead_status annual_revenue {name} sync_status deleted_at",
    )
    return result.withColumnRenamed("_origin", "origin")
