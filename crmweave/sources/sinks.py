"""Full-table CSV and JSON Lines exports for external tools, with no loss of text or precision."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, from_json, to_json
from pyspark.sql.types import ArrayType, MapType, StringType, StructField, StructType

from crmweave.functions.sql import quoted
from crmweave.functions.times import TIMESTAMP_FORMAT

_TIMESTAMP_OPTIONS = {
    "timeZone": "UTC",
    "timestampFormat": TIMESTAMP_FORMAT,
    "timestampNTZFormat": TIMESTAMP_FORMAT.removesuffix("XXX"),
}
# With default options, the CSV parser rewrites line breaks inside cells and drops NUL characters.
_CSV_OPTIONS = _TIMESTAMP_OPTIONS | {
    "header": "true",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
}
_JSON_OPTIONS = _TIMESTAMP_OPTIONS | {"ignoreNullFields": "false"}

# Multiline CSV files are not splittable on read, so cap their size.
MAX_ROWS_PER_CSV = 1_000_000


def _get_nested_columns(schema: StructType) -> list[str]:
    return [
        field.name
        for field in schema
        if isinstance(field.dataType, ArrayType | MapType | StructType)
    ]


def write_csv(table: DataFrame, path: str, delimiter: str = ",") -> None:
    """Write a folder of UTF-8 CSV files, each with a header. Nested columns are serialized as JSON."""
    flat_df = table.withColumns(
        {
            name: to_json(quoted(name), _JSON_OPTIONS)
            for name in _get_nested_columns(table.schema)
        }
    )
    flat_df.write.options(**_CSV_OPTIONS, maxRecordsPerFile=MAX_ROWS_PER_CSV).csv(
        path,
        sep=delimiter,
        quoteAll=True,
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )


def read_csv(
    spark: SparkSession, path: str, schema: StructType, delimiter: str = ","
) -> DataFrame:
    """Read the output of ``write_csv``. CSV cannot distinguish empty strings from nulls; both are read as null."""
    nested_columns = _get_nested_columns(schema)
    flat_schema = StructType(
        [
            StructField(
                f.name, StringType() if f.name in nested_columns else f.dataType
            )
            for f in schema
        ]
    )
    df = spark.read.options(**_CSV_OPTIONS).csv(
        path, flat_schema, sep=delimiter, multiLine=True, mode="FAILFAST"
    )
    return df.withColumns(
        {
            name: from_json(quoted(name), schema[name].dataType, _TIMESTAMP_OPTIONS)
            for name in nested_columns
        }
    )


def write_json(table: DataFrame, path: str) -> None:
    """Write a folder of JSON Lines files, including null fields."""
    table.write.options(**_JSON_OPTIONS).json(path)


def read_json(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read the output of ``write_json``, adding each object's number of keys as ``key_count``."""
    parsed_df = spark.read.text(path).select(
        from_json("value", schema, _TIMESTAMP_OPTIONS | {"mode": "FAILFAST"}).alias(
            "record"
        ),
        expr("size(json_object_keys(value)) AS key_count"),
    )
    return parsed_df.selectExpr("record.*", "key_count")
