"""Data-skipping index of per-page summaries, so jobs parse only the relevant landed pages.

Pages accumulate for years, but an hourly job needs only the latest few. The first load to parse a page
appends a row to ``page_summaries`` with its valid and failed record counts, the latest modified time,
and a hash of each id. Records without a modified time are included in every pull, so the summary also
stores their typed values.

Each summary is keyed by a fingerprint of the page's validation rules, so changing a module's fields
invalidates its summaries. The table can be dropped at any time, at the cost of one full parse.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from hashlib import sha256

from pyspark.sql import DataFrame

from crmweave.functions.sql import case_when, literal, is_in, quoted
from crmweave.modules import Module
from crmweave.operators.frames import aggregate, with_columns, select_columns
from crmweave.operators.keyed import lookup
from crmweave.operators.mutations import filter_unprocessed
from crmweave.sources.storage import materialize_measured
from crmweave.sources.tables import Tables

SUMMARIES_TABLE = "page_summaries"

_PAGE_KEY = ["reading", "page_id", "fetched_at"]


@dataclass(frozen=True)
class Feed:
    """A source module, its target table, and the fields used to validate its pages."""

    module_name: str
    table_name: str
    fields: tuple

    @classmethod
    def of(cls, module: Module) -> "Feed":
        """Create the feed for a module's mirror table."""
        return cls(module.name, module.table, module.fields)

    def reading(self, page_table: str) -> str:
        """Return a fingerprint of this feed, its current rules and ``page_table`` as a SQL bigint literal."""
        return (
            f"{int.from_bytes(sha256(repr((page_table, self)).encode()).digest()[:7])}L"
        )


def _serialize_expr(column_types: Mapping[str, str]) -> str:
    """Return SQL that serializes a row to a string map, which ``_deserialize_expr`` restores losslessly."""
    entries = (
        f"{literal(name)}, string({'unix_micros' if data_type == 'timestamp' else ''}({quoted(name)}))"
        for name, data_type in column_types.items()
    )
    return f"map_filter(map({', '.join(entries)}), (_, text) -> text IS NOT NULL)"


def _deserialize_expr(name: str, data_type: str) -> str:
    value_expr = f"packed[{literal(name)}]"
    return (
        f"timestamp_micros(bigint({value_expr}))"
        if data_type == "timestamp"
        else f"CAST({value_expr} AS {data_type})"
    )


@dataclass(frozen=True)
class PageSelection:
    """The ``pages`` to parse, plus summary data for the skipped pages."""

    pages: DataFrame
    skipped_failures: Mapping[str, int] = field(default_factory=dict)
    _skipped: DataFrame | None = None

    def undated_records(self, column_types: Mapping[str, str]) -> DataFrame | None:
        """Return the skipped pages' records that have no modified time, or None if no summaries exist."""
        if self._skipped is None:
            return None
        serialized_df = select_columns(self._skipped, packed="explode(undated)")
        return select_columns(
            serialized_df,
            **{
                name: _deserialize_expr(name, data_type)
                for name, data_type in column_types.items()
            },
        )


class PageIndex:
    """Index over the given feeds' pages in one page table, backed by summaries from earlier loads."""

    def __init__(
        self,
        tables: Tables,
        feeds: Sequence[Feed],
        page_table: str = "record_pages",
        where: str = "true",
    ):
        self.feeds = feeds
        self._readings = [feed.reading(page_table) for feed in feeds]
        self.pages = tables[page_table].filter(
            f"{is_in('module_name', (f.module_name for f in feeds))} AND ({where})"
        )
        summaries = tables.get(SUMMARIES_TABLE)
        self._summaries = summaries and summaries.filter(
            f"reading IN ({', '.join(self._readings)})"
        )

    def reading(self, column: str) -> str:
        """Return SQL for a row's feed fingerprint, looked up by ``column`` (``module_name`` or ``table_name``)."""
        return case_when(
            zip(
                (f"{column} = {literal(getattr(feed, column))}" for feed in self.feeds),
                self._readings,
            )
        )

    def _listing(self) -> DataFrame:
        """Return the page keys without reading the page bodies."""
        return select_columns(
            self.pages, "page_id", "fetched_at", reading=self.reading("module_name")
        )

    def _narrowed(
        self, flagged_df: DataFrame, **metric_exprs: str
    ) -> tuple[DataFrame, DataFrame, list]:
        """Return the pages flagged ``is_due``, the materialized ``flagged_df``, and the requested metrics over it.

        The earliest flagged page sets a lower bound on the scan, so predicate pushdown skips older Parquet files.
        """
        bound_columns = {"earliest": "unix_micros(fetched_at)", "lowest": "page_id"}
        min_exprs = {
            name: f"min({expr}) FILTER (WHERE is_due)"
            for name, expr in bound_columns.items()
        }
        materialized_df, (min_fetched_at, min_page_id, *metric_values) = (
            materialize_measured(flagged_df, **min_exprs, **metric_exprs)
        )
        scan_filter = (
            "false"
            if min_page_id is None
            else f"fetched_at >= timestamp_micros({min_fetched_at}) AND page_id >= {min_page_id}"
        )
        selected_ids = select_columns(materialized_df.filter("is_due"), "page_id")
        return (
            self.pages.filter(scan_filter).join(selected_ids, "page_id", "left_semi"),
            materialized_df,
            metric_values,
        )

    def modified_since(self, since: str) -> PageSelection:
        """Select the pages that are new or contain a record modified at or after ``since``.

        ``since`` is a SQL expression that may reference ``table_name``; a null value matches any record.
        """
        if self._summaries is None:
            return PageSelection(self.pages)
        page_stats = (
            self._listing()
            .join(self._summaries.drop("id_hashes"), _PAGE_KEY, "left")
            .dropDuplicates(_PAGE_KEY)
        )
        flagged_df = with_columns(
            page_stats,
            is_due=f"failed IS NULL OR coalesce(newest >= {since}, newest IS NOT NULL)",
        )
        table_names = [feed.table_name for feed in self.feeds]
        failure_metrics = {
            f"failed_{index}": f"coalesce(sum(failed) FILTER (WHERE table_name = {literal(name)} AND NOT is_due), 0)"
            for index, name in enumerate(table_names)
        }
        pages, materialized_df, failure_counts = self._narrowed(
            flagged_df.filter("is_due OR failed + size(undated) > 0"), **failure_metrics
        )
        return PageSelection(
            pages,
            dict(zip(table_names, failure_counts)),
            materialized_df.filter("NOT is_due"),
        )

    def revising(self, records: DataFrame) -> DataFrame:
        """Return the pages that are new or may contain versions of ``records`` newer than their ``source_modified_time``."""
        if self._summaries is None:
            return self.pages
        join_keys = ["table_name", "id_hash"]
        known_versions = aggregate(
            with_columns(records, id_hash="xxhash64(source_id)"),
            join_keys,
            seen="min(source_modified_time)",
        )
        indexed_ids = select_columns(
            self._summaries,
            *_PAGE_KEY,
            "table_name",
            "newest",
            id_hash="explode(id_hashes)",
        )
        candidate_keys = select_columns(
            lookup(indexed_ids, known_versions, join_keys, "inner").filter(
                "newest > seen"
            ),
            *_PAGE_KEY,
        )
        selected_keys = candidate_keys.unionByName(
            self._listing().join(self._summaries, _PAGE_KEY, "left_anti")
        ).distinct()
        return self._narrowed(with_columns(selected_keys, is_due="true"))[0]


def build_new_summaries(
    tables: Tables,
    records: DataFrame,
    modified_column: str,
    undated_types: Mapping[str, str],
) -> DataFrame:
    """Build the page summaries that are not stored yet.

    ``records`` must contain every record of each page, valid or not, with its ``reading`` fingerprint.
    An empty page is a row with a null ``pos``. Undated records are stored if ``undated_types`` gives their schema.
    """
    is_loadable = "reason IS NULL AND pos IS NOT NULL"
    serialized_record = (
        _serialize_expr(undated_types)
        if undated_types
        else "CAST(NULL AS map<string,string>)"
    )
    summaries = aggregate(
        records.filter("reading IS NOT NULL"),
        [*_PAGE_KEY, "table_name"],
        loadable=f"count_if({is_loadable})",
        failed="count(reason)",
        newest=f"max({modified_column}) FILTER (WHERE {is_loadable})",
        id_hashes=f"sort_array(collect_set(IF({is_loadable}, xxhash64(source_id), NULL)))",
        undated=f"collect_list(IF({is_loadable} AND {modified_column} IS NULL, {serialized_record}, NULL))",
    )
    return filter_unprocessed(summaries, tables.get(SUMMARIES_TABLE), _PAGE_KEY)
