"""First step of every page-based load: parse the relevant pages, filter their records, and collect metrics."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import datetime
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame

from crmweave.functions.sql import literal, quoted
from crmweave.functions.times import from_micros
from crmweave.modules import Module
from crmweave.operators.frames import with_columns, union_all
from crmweave.operators.mutations import filter_unprocessed
from crmweave.session import run_concurrently
from crmweave.sources import emails, pages
from crmweave.sources.meters import Meter
from crmweave.sources.page_index import (
    SUMMARIES_TABLE,
    Feed,
    PageSelection,
    PageIndex,
    build_new_summaries,
)
from crmweave.sources.tables import Output, Tables


@dataclass(frozen=True)
class RecordKind:
    """Ingestion settings for a group of feeds, including the parser, modified-time column and quarantine table."""

    feeds: Sequence[Feed]
    parse: Callable[..., DataFrame]
    modified: str
    quarantine: str
    takes_undated: bool

    @classmethod
    def of(cls, modules: Sequence[Module]) -> "RecordKind":
        """Create the settings for the given modules' mirror tables."""
        feeds = [Feed.of(module) for module in modules]
        parse = partial(pages.read_records, modules=modules)
        return cls(
            feeds,
            parse,
            "source_modified_time",
            "record_quarantine",
            takes_undated=True,
        )


_EMAIL_FEED = Feed(emails.EMAIL_MODULE, emails.EMAIL_TABLE, emails.EMAIL_FIELDS)
EMAIL_RECORD_KIND = RecordKind(
    [_EMAIL_FEED],
    emails.read_emails,
    "modified_time",
    "email_quarantine",
    takes_undated=False,
)


class LoadCounts(NamedTuple):
    """Load metrics for one table. ``failed`` includes skipped pages, and ``newest`` is the latest modified time ingested."""

    pages_parsed: int
    taken: int
    failed: int
    newest: datetime | None


@dataclass(frozen=True)
class IngestResult:
    """A load's ingested records (``taken``), per-table ``counts``, validation failures and new page summaries."""

    taken: DataFrame
    counts: dict[str, LoadCounts]
    failures: DataFrame
    summaries: DataFrame
    quarantine: str

    def write_quarantine(self, tables: Tables, out: Output) -> None:
        """Append failures that are not yet quarantined, so the quarantine table covers all pages."""
        existing_df = tables.get(self.quarantine)
        if existing_df is None:
            out.write(self.quarantine, self.failures)
        else:
            out.append(
                self.quarantine,
                filter_unprocessed(
                    self.failures, existing_df, ["page_id", "pos", "table_name"]
                ),
            )

    def write_notes(self, tables: Tables, out: Output) -> None:
        """Write the quarantined records and the new page summaries concurrently."""
        run_concurrently(
            out.spark,
            partial(self.write_quarantine, tables, out),
            partial(out.append, SUMMARIES_TABLE, self.summaries),
        )


def _build_load_metrics(kind: RecordKind) -> Meter:
    """Build write metrics with one struct of ``LoadCounts`` values per table."""

    def table_metrics_expr(table_name: str) -> str:
        table_filter = f"table_name = {literal(table_name)}"
        count_conditions = (
            "reading IS NOT NULL AND coalesce(pos, 0) <= 0",
            "is_taken",
            "reason IS NOT NULL",
        )
        max_modified = (
            f"max(IF({table_filter} AND is_taken, unix_micros({kind.modified}), NULL))"
        )
        return f"struct({', '.join(f'count_if({table_filter} AND {condition})' for condition in count_conditions)}, {max_modified})"

    return Meter(
        **{feed.table_name: table_metrics_expr(feed.table_name) for feed in kind.feeds}
    )


def ingest_records(
    tables: Tables,
    out: Output,
    kind: RecordKind,
    since: str | None,
    where: str = "true",
    page_tables: Sequence[str] = ("record_pages",),
    pages_where: str = "true",
) -> IngestResult:
    """Stage the valid records that were modified at or after ``since`` and match the ``where`` predicate.

    ``since`` is a SQL expression that may reference ``table_name``. If it is None, every page matching
    ``pages_where`` is parsed; otherwise, pages ruled out by their summary are skipped. Skipping does not
    affect the result. For filtered-out records, only the values needed for the page summary are written.
    """
    record_dfs, selections = [], []
    for page_table in page_tables:
        index = PageIndex(tables, kind.feeds, page_table, pages_where)
        selections.append(
            PageSelection(index.pages) if since is None else index.modified_since(since)
        )
        parsed_df = kind.parse(selections[-1].pages, mark_empty=True)
        record_dfs.append(
            with_columns(
                parsed_df,
                reading=index.reading("table_name"),
                reason="IF(pos IS NULL, NULL, reason)",
            )
        )
    column_types = dict(pages.loadable(record_dfs[0]).drop("reading").dtypes)
    undated_types = column_types if kind.takes_undated else {}
    if undated_types:
        record_dfs += filter(
            None, (selection.undated_records(undated_types) for selection in selections)
        )

    is_recent = (
        "true"
        if since is None
        else f"coalesce({kind.modified} >= {since}, {literal(kind.takes_undated)})"
    )
    flagged_df = with_columns(
        union_all(record_dfs),
        is_taken=f"reason IS NULL AND pos IS NOT NULL AND {is_recent} AND ({where})",
    )
    value_columns = column_types.keys() - {
        "table_name",
        *pages.ARRIVAL_ORDER,
        "source_id",
        kind.modified,
    }
    needs_values = (
        f"is_taken OR {kind.modified} IS NULL" if undated_types else "is_taken"
    )
    pruned_df = with_columns(
        flagged_df,
        **{name: f"IF({needs_values}, {quoted(name)}, NULL)" for name in value_columns},
    )
    metrics = _build_load_metrics(kind)
    staged_df = out.stage("pulled_records", pruned_df, ["table_name"], metrics)

    counts = {}
    for table_name, (*table_counts, failed, max_modified) in metrics.read(
        staged_df
    ).items():
        skipped_failures = sum(
            selection.skipped_failures.get(table_name, 0) for selection in selections
        )
        counts[table_name] = LoadCounts(
            *table_counts, failed + skipped_failures, from_micros(max_modified)
        )
    ingested_df = pages.loadable(staged_df.filter("is_taken")).drop(
        "reading", "is_taken"
    )
    summaries = build_new_summaries(tables, staged_df, kind.modified, undated_types)
    return IngestResult(
        ingested_df,
        counts,
        pages.get_quarantined_records(staged_df),
        summaries,
        kind.quarantine,
    )
