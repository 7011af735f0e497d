"""Search and pagination for any table."""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, asc_nulls_last, desc_nulls_last

from crmweave.functions.sql import any_of, literal, is_in, quoted
from crmweave.operators.frames import (
    aggregate,
    with_columns,
    select_columns,
    require_columns,
    with_row_counts,
)
from crmweave.sources.storage import materialize

# Maximum page offset for which the preceding rows are skipped in a single task.
SHALLOW_PAGE_MAX_ROWS = 10_000


def search(
    df: DataFrame, pattern: str, excluded_columns: Collection[str] = ("custom_fields",)
) -> DataFrame:
    """Return the rows in which any string column contains ``pattern``, ignoring case.

    ``%`` matches any sequence of characters and ``_`` matches one; backslashes are matched literally.
    """
    like_pattern = literal("%" + pattern.replace("\\", "\\\\") + "%")
    string_columns = (
        name
        for name, dtype in df.dtypes
        if dtype == "string" and name not in excluded_columns
    )
    return df.filter(
        any_of(f"{quoted(name)} ILIKE {like_pattern}" for name in string_columns)
    )


def _get_page_candidate_ids(
    df: DataFrame, sort_by: str, order: list[Column], offset: int, page_size: int
) -> tuple[DataFrame, int]:
    """Return the ids in the range partitions that overlap a page, and the row count of the preceding partitions."""
    sort_keys = select_columns(df, *dict.fromkeys(["id", sort_by])).repartitionByRange(
        *order
    )
    partitioned_ids = materialize(
        select_columns(sort_keys, "id", part="spark_partition_id()")
    )
    page_partitions, skipped_rows, end = [], 0, 0
    for partition_id, row_count in sorted(
        aggregate(partitioned_ids, ["part"], rows="count(*)").collect()
    ):
        start, end = end, end + row_count
        if end <= offset:
            skipped_rows = end
        elif start < offset + page_size:
            page_partitions.append(partition_id)
    return partitioned_ids.filter(is_in("part", page_partitions)), skipped_rows


def page(
    df: DataFrame, sort_by: str, descending: bool, page_number: int, page_size: int
) -> DataFrame:
    """Return one page of a table, adding ``row_no`` (overall position), ``total_rows`` and ``total_pages``.

    Nulls sort last and ties are broken by ``id``. For a shallow page, each task keeps only its top rows
    up to the end of the page. A deep page is first located by counting the rows in each range partition.
    """
    require_columns(df, [sort_by, "id"])
    if page_number < 1 or page_size < 1:
        raise ValueError("the page number and the page size count from 1")
    order = [
        (desc_nulls_last if descending else asc_nulls_last)(quoted(sort_by)),
        asc("id"),
    ]
    offset = (page_number - 1) * page_size
    candidates = df
    skipped_rows = 0
    if offset > SHALLOW_PAGE_MAX_ROWS:
        candidate_ids, skipped_rows = _get_page_candidate_ids(
            df, sort_by, order, offset, page_size
        )
        candidates = df.join(candidate_ids, "id", "left_semi")
    page_rows = with_row_counts(
        candidates.orderBy(*order).offset(offset - skipped_rows).limit(page_size),
        total_rows=df,
    )
    row_number = (
        F.row_number()
        .over(Window.partitionBy("total_rows").orderBy(*order))
        .cast("bigint")
    )
    return with_columns(
        page_rows.withColumn("row_no", row_number + offset),
        total_pages=f"(total_rows + {page_size - 1:d}) DIV {page_size:d}",
    )
