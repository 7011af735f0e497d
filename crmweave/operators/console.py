"""Read-only ad hoc SQL queries over the stored tables."""

import re
from dataclasses import dataclass

from pyspark.errors import ParseException
from pyspark.sql import DataFrame, SparkSession

from crmweave.functions.sql import quoted
from crmweave.sources.storage import shared_root
from crmweave.sources.tables import Tables

# Matches whitespace and SQL comments.
_WHITESPACE_OR_COMMENTS = r"(?:\s|--[^\r\n]*+|/\*.*?\*/)*+"
_EXPLAIN_PATTERN = re.compile(
    rf"{_WHITESPACE_OR_COMMENTS}EXPLAIN\b{_WHITESPACE_OR_COMMENTS}((?:EXTENDED|CODEGEN|COST|FORMATTED)\b|)",
    re.IGNORECASE | re.DOTALL,
)

# Matches query plan nodes that execute arbitrary code and could therefore write data.
_CODE_EXECUTION_PATTERN = re.compile(
    r'"class":"[\w.]+\.(ScriptTransformation|CallMethodViaReflection|TryReflect)"'
)


class NotReadOnlyError(ValueError):
    """Raised when a statement is not a read-only query."""


@dataclass(frozen=True)
class QueryResult:
    """The first rows of a query result, and whether the result was truncated."""

    rows: DataFrame
    row_count: int
    truncated: bool


def read_only_query(spark: SparkSession, statement: str) -> DataFrame:
    """Run a query or an ``EXPLAIN`` of one. Any other statement is rejected before it has side effects.

    Checking the first keyword is not enough, since ``WITH ... INSERT`` starts like a query. Spark's
    grammar allows only queries inside parentheses, so the statement is always wrapped in them.
    """
    explain_match = _EXPLAIN_PATTERN.match(statement)
    query = (
        "("
        + statement[explain_match.end() if explain_match else 0 :].rstrip().rstrip(";")
        + "\n)"
    )
    try:
        df = spark.sql(query)
    except ParseException as error:
        raise NotReadOnlyError(f"not a single well-formed query: {error}") from error
    # Inspect the JSON plan, because the text plan is truncated for wide queries.
    if _CODE_EXECUTION_PATTERN.search(df._jdf.queryExecution().analyzed().toJSON()):
        raise NotReadOnlyError("queries may not call scripts or Java methods")
    return spark.sql(f"EXPLAIN {explain_match[1]} {query}") if explain_match else df


def run_query(catalog: Tables, statement: str, max_rows: int) -> QueryResult:
    """Run a read-only statement that references catalog tables by name, returning at most ``max_rows`` rows."""
    referenced_tables = [
        name for name in catalog.names() if name.lower() in statement.lower()
    ]
    for name, df in catalog.many(referenced_tables).items():
        df.createOrReplaceTempView(quoted(name))
    shared_root(catalog.spark)
    # Fetch one extra row to detect truncation. A checkpoint preserves row order and arbitrary column names.
    result = read_only_query(catalog.spark, statement).limit(max_rows + 1).checkpoint()
    row_count = result.count()
    return QueryResult(
        result.limit(max_rows), min(row_count, max_rows), row_count > max_rows
    )
