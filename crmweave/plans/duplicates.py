"""Detect duplicate company and person records within a table."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from crmweave.functions.names import phonetic_key, normalize_company_name
from crmweave.functions.sql import literal, quoted
from crmweave.jobs import job
from crmweave.modules import MIRROR_TABLES
from crmweave.operators import clusters, duplicates
from crmweave.operators.frames import (
    aggregate,
    with_columns,
    select_columns,
    union_tables,
    union_all,
)
from crmweave.operators.keyed import with_group_aggregates
from crmweave.operators.standardize import (
    with_normalized_company_names,
    with_normalized_person_names,
)
from crmweave.session import run_concurrently
from crmweave.sources.tables import DataPaths, Tables

# Mirror tables and columns that contain company and person names.
COMPANY_NAME_COLUMNS = {"accounts": "account_name", "leads": "company"}
PERSON_TABLES = ("contacts", "leads")

_MEMBER_VIEW_COLUMNS = ("cluster_key", "cluster_records", "cluster_names")


def get_company_records(tables: Tables, columns: Mapping[str, str]) -> DataFrame:
    """Return ``table_name``, ``id`` and ``name`` for live rows with a non-null company name."""
    return union_all(
        select_columns(
            df, "id", table_name=literal(table_name), name=quoted(columns[table_name])
        )
        for table_name, df in tables.many_live(columns).items()
    ).filter("name IS NOT NULL")


def get_person_records(tables: Tables, table_names: Sequence[str]) -> DataFrame:
    """Return ``table_name``, ``id``, ``first_name`` and ``last_name`` for live rows."""
    return union_tables(tables.many_live(table_names), "id", "first_name", "last_name")


@job
def exact_duplicates(
    spark: SparkSession, data: DataPaths, *, table_names: Sequence[str] = MIRROR_TABLES
) -> DataFrame:
    """Find records within each table that match exactly on email, phone, name or subject.

    Returns one row per field and group member, with the group's lowest id and size.
    """
    members_df = duplicates.find_duplicates_by_rule(
        Tables(spark, data).many_live(table_names), duplicates.EXACT_RULES
    )
    return members_df.withColumnsRenamed({"rule": "field", "match_key": "match_value"})


@job
def near_duplicate_groups(
    spark: SparkSession,
    data: DataPaths,
    *,
    table_names: Sequence[str] = ("accounts", *PERSON_TABLES),
) -> DataFrame:
    """Find records that match when ignoring phone punctuation, email domains, case and surrounding spaces.

    Returns one row per rule and group member, with the group's lowest id and size.
    """
    return duplicates.find_duplicates_by_rule(
        Tables(spark, data).many_live(table_names), duplicates.NEAR_MATCH_RULES
    )


@job
def composite_duplicates(
    spark: SparkSession,
    data: DataPaths,
    *,
    table: str = "leads",
    fields: Sequence[str] = ("email", "company"),
) -> DataFrame:
    """List groups of records that match on all ``fields``, ignoring case and surrounding spaces.

    Each group's ids and distinct field values are collected into arrays, so they must fit in a single
    row. If placeholder values could produce very large groups, use ``composite_duplicate_members``.
    """
    keyed_df = duplicates.with_composite_keys(Tables(spark, data).live(table), fields)
    variant_exprs = {
        f"{field}_values": f"sort_array(collect_set({quoted(field)}))"
        for field in fields
    }
    groups_df = aggregate(
        keyed_df,
        [f"{field}_key" for field in fields],
        records="count(*)",
        ids="sort_array(collect_list(id))",
        **variant_exprs,
    )
    return groups_df.filter("records > 1")


@job
def composite_duplicate_members(
    spark: SparkSession,
    data: DataPaths,
    *,
    table: str = "leads",
    fields: Sequence[str] = ("email", "company"),
    normalized: bool = False,
) -> DataFrame:
    """List records that match another record on all ``fields``, one row per record.

    Supports groups of any size. Each row includes its group's lowest id, so the result can serve as a merge plan.
    """
    key_columns = [f"{field}_key" for field in fields]
    keyed_df = duplicates.with_composite_keys(
        Tables(spark, data).live(table), fields, normalized
    )
    return duplicates.find_duplicate_records(
        select_columns(keyed_df, "id", *key_columns), key_columns
    )


@job
def composite_normalized_duplicates(
    spark: SparkSession,
    data: DataPaths,
    *,
    table: str = "leads",
    fields: Sequence[str] = ("company", "city"),
) -> DataFrame:
    """List groups of records that match on a normalized company name and additional fields.

    Returns each group's size, id range and variants of the first field.
    """
    keyed_df = duplicates.with_composite_keys(
        Tables(spark, data).live(table), fields, normalized=True
    )
    return duplicates.summarize_duplicate_groups(
        keyed_df, [f"{field}_key" for field in fields], fields[0]
    )


@job
def standardize_companies(
    spark: SparkSession,
    data: DataPaths,
    *,
    columns: Mapping[str, str] = COMPANY_NAME_COLUMNS,
) -> DataFrame:
    """Build a lookup table of distinct company names with their record counts and normalized forms."""
    names_df = aggregate(
        get_company_records(Tables(spark, data), columns), ["name"], records="count(*)"
    )
    return select_columns(
        with_normalized_company_names(names_df, "name"),
        "name",
        "records",
        "stripped",
        "canonical",
        "normalized",
        "legal_suffix",
    )


@job
def standardize_people(
    spark: SparkSession, data: DataPaths, *, table_names: Sequence[str] = PERSON_TABLES
) -> DataFrame:
    """Build a lookup table of distinct person names with titles removed and a key that ignores word order."""
    people_df = get_person_records(Tables(spark, data), table_names)
    names_df = select_columns(
        people_df,
        first_name="coalesce(first_name, '')",
        last_name="coalesce(last_name, '')",
    )
    non_empty_df = names_df.filter("first_name <> '' OR last_name <> ''")
    return with_normalized_person_names(
        aggregate(non_empty_df, names_df.columns, records="count(*)")
    )


@job
def phonetic_blocks(
    spark: SparkSession,
    data: DataPaths,
    *,
    table: str = "accounts",
    column: str = "account_name",
) -> DataFrame:
    """Return each company name with its phonetic blocking key and block size."""
    names_df = aggregate(
        get_company_records(Tables(spark, data), {table: column}),
        ["name"],
        records="count(*)",
    )
    keyed_df = with_columns(
        with_columns(names_df, stripped=normalize_company_name("name")),
        phonetic=phonetic_key("stripped"),
    )
    keyed_df = keyed_df.filter("stripped RLIKE '[a-z]'")
    blocks_df = with_group_aggregates(
        keyed_df,
        ["phonetic"],
        "name",
        block_names="count(*)",
        block_records="sum(records)",
    )
    return select_columns(blocks_df, "name", "phonetic", "block_names", "block_records")


@job
def smart_company_duplicates(
    spark: SparkSession,
    data: DataPaths,
    *,
    columns: Mapping[str, str] = COMPANY_NAME_COLUMNS,
) -> DataFrame:
    """Cluster company name variants in three matching tiers: legal suffix, word order, then phonetic.

    Returns one row per clustered record.
    """
    members_df = clusters.cluster_companies(
        get_company_records(Tables(spark, data), columns)
    )
    return select_columns(
        members_df, "table_name", "id", "name", "tier", *_MEMBER_VIEW_COLUMNS
    )


@job
def smart_person_duplicates(
    spark: SparkSession, data: DataPaths, *, table_names: Sequence[str] = PERSON_TABLES
) -> DataFrame:
    """Cluster person name variants that differ in titles, punctuation or word order.

    Returns one row per clustered record.
    """
    members_df = clusters.cluster_people(
        get_person_records(Tables(spark, data), table_names)
    )
    return select_columns(members_df, "table_name", "id", *_MEMBER_VIEW_COLUMNS)


@job
def largest_duplicate_clusters(
    spark: SparkSession,
    data: DataPaths,
    *,
    kinds: Sequence[str] = ("company", "person"),
    count: int = 100,
    variants: int = 10,
) -> DataFrame:
    """List each table's largest clusters of companies, people or both with their name variants, for review."""
    tables = Tables(spark, data)
    cluster_fns = {
        "company": lambda: clusters.cluster_companies(
            get_company_records(tables, COMPANY_NAME_COLUMNS)
        ),
        "person": lambda: clusters.cluster_people(
            get_person_records(tables, PERSON_TABLES)
        ),
    }
    if not kinds or not set(kinds) <= set(cluster_fns):
        raise ValueError(
            f"kinds must be a list of some of {', '.join(cluster_fns)}, not {kinds!r}"
        )
    members_df = union_all(
        run_concurrently(
            spark, *(fn for kind, fn in cluster_fns.items() if kind in kinds)
        )
    )
    largest_df = clusters.get_largest_clusters(members_df, count, variants)
    return select_columns(
        largest_df,
        "table_name",
        "cluster_rank",
        "tier",
        *_MEMBER_VIEW_COLUMNS,
        "first_id",
        "variants",
    )
