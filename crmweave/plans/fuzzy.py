"""Fuzzy name matching using trigram similarity."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from crmweave.functions.sql import quoted
from crmweave.functions.text import folded, concat_with_space
from crmweave.jobs import job
from crmweave.operators.frames import (
    aggregate,
    with_columns,
    select_columns,
    require_columns,
)
from crmweave.operators.similarity import (
    find_approximate_matches,
    find_nearest_neighbors,
    find_similar_pairs,
)
from crmweave.plans.duplicates import (
    COMPANY_NAME_COLUMNS,
    PERSON_TABLES,
    get_company_records,
    get_person_records,
)
from crmweave.sources.tables import DataPaths, Tables

# Shorter names are too ambiguous to use as queries, but can still be returned as matches.
MIN_COMPANY_LENGTH = 3
MIN_FIRST_NAME_LENGTH = 2


def _get_distinct_names(
    records: DataFrame,
    name_expr: str,
    group_columns: Sequence[str] = (),
    /,
    **aggregations: str,
) -> DataFrame:
    """Return each distinct non-empty normalized ``name`` with its lowest ``id``, so duplicates are never compared."""
    normalized_df = with_columns(records, name=folded(name_expr)).filter("name <> ''")
    return aggregate(
        normalized_df, [*group_columns, "name"], id="min(id)", **aggregations
    )


def _find_name_neighbors(
    records: DataFrame,
    name_expr: str,
    query_predicate: str,
    threshold: float,
    count: int,
) -> DataFrame:
    names_df = _get_distinct_names(
        records,
        name_expr,
        ["table_name"],
        records="count(*)",
        sought=f"bool_or({query_predicate})",
    )
    return select_columns(
        find_nearest_neighbors(
            names_df, "name", threshold, count, ["table_name"]
        ).filter("a.sought"),
        table_name="a.table_name",
        name="a.name",
        neighbor_rank="rank",
        neighbor="b.name",
        similarity="similarity",
        neighbor_records="b.records",
        neighbor_id="b.id",
    )


@job
def fuzzy_company_neighbors(
    spark: SparkSession,
    data: DataPaths,
    *,
    columns: Mapping[str, str] = COMPANY_NAME_COLUMNS,
    threshold: float = 0.6,
    count: int = 3,
) -> DataFrame:
    """Find each company name's nearest neighbors within the same table, with no false negatives."""
    records_df = get_company_records(Tables(spark, data), columns)
    return _find_name_neighbors(
        records_df, "name", f"length(name) >= {MIN_COMPANY_LENGTH}", threshold, count
    )


@job
def fuzzy_person_neighbors(
    spark: SparkSession,
    data: DataPaths,
    *,
    table_names: Sequence[str] = PERSON_TABLES,
    threshold: float = 0.6,
    count: int = 3,
) -> DataFrame:
    """Find each person name's nearest neighbors within the same table, with no false negatives."""
    records_df = get_person_records(Tables(spark, data), table_names)
    query_predicate = f"length(first_name) >= {MIN_FIRST_NAME_LENGTH}"
    return _find_name_neighbors(
        records_df,
        concat_with_space("first_name", "last_name"),
        query_predicate,
        threshold,
        count,
    )


@job
def fuzzy_pairs(
    spark: SparkSession,
    data: DataPaths,
    *,
    table: str = "accounts",
    field: str = "account_name",
    threshold: float = 0.4,
) -> DataFrame:
    """List all fuzzy-matching pairs of values in a field. Each value is represented by its lowest-id record."""
    records_df = Tables(spark, data).live(table)
    require_columns(records_df, [field])
    values_df = select_columns(records_df, "id", raw=f"CAST({quoted(field)} AS string)")
    pairs_df = find_similar_pairs(
        _get_distinct_names(values_df, "raw", raw="min_by(raw, id)"), "name", threshold
    )
    ordered_pairs_df = with_columns(
        pairs_df, a="IF(a.id < b.id, a, b)", b="IF(a.id < b.id, b, a)"
    )
    return select_columns(
        ordered_pairs_df,
        id_a="a.id",
        id_b="b.id",
        name_a="a.raw",
        name_b="b.raw",
        similarity="similarity",
    )


@job
def approx_company_matches(
    spark: SparkSession,
    data: DataPaths,
    *,
    list_table: str = "prospects",
    field: str = "company_name",
    threshold: float = 0.6,
) -> DataFrame:
    """Fuzzy-match an external company list to accounts by name, with a worst-case false negative rate of about 1%."""
    tables = Tables(spark, data).many_live([list_table, "accounts"])
    require_columns(tables[list_table], [field])
    external_names_df = _get_distinct_names(tables[list_table], quoted(field))
    account_names_df = _get_distinct_names(tables["accounts"], "account_name")
    return select_columns(
        find_approximate_matches(
            external_names_df, "name", account_names_df, "name", threshold
        ),
        company_name="a.name",
        account_name="b.name",
        similarity="similarity",
        account_local_id="b.id",
    )
