"""Convert between quotes, sales orders and invoices, and report quote-to-cash totals."""

from collections.abc import Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from crmweave.functions.rules import first_violation
from crmweave.functions.sql import first_matching_label, literal, quoted
from crmweave.functions.times import utc_date_literal
from crmweave.jobs import DEFAULT_AS_OF, job
from crmweave.modules import MODULES, resolve_modules
from crmweave.operators import conversion
from crmweave.operators.frames import (
    aggregate,
    align_to_schema,
    with_columns,
    create_literal_df,
    select_columns,
    union_all,
)
from crmweave.operators.keyed import flag_matches
from crmweave.operators.mutations import prepare_new_records, delete, insert_records
from crmweave.plans.pull import MirrorTables, load_mirror_tables
from crmweave.session import run_concurrently
from crmweave.sources.storage import PathLike
from crmweave.sources.tables import DataPaths, Output, Tables, live

# The name column of each document table.
DOCUMENT_NAME_COLUMNS = {
    "quotes": "subject",
    "sales_orders": "sales_order_name",
    "invoices": "invoice_name",
}

# (source table, target table, SQL predicate selecting the rows to convert)
ConversionRoute = Sequence[str]

SALES_ROUTES = (
    ("quotes", "sales_orders", "quote_stage = 'Confirmed'"),
    ("quotes", "invoices", "quote_stage = 'Closed Won'"),
    ("sales_orders", "invoices", "status = 'Delivered'"),
)

# Maps each document table to its downstream table and the foreign key that references it.
_DOWNSTREAM_DOCUMENTS = {
    "quotes": ("sales_orders", "quote_id"),
    "sales_orders": ("invoices", "sales_order_id"),
}

_CONVERSION_KEYS = ["from_table", "from_id", "to_table"]
_DOCUMENT_VIEW_SCHEMA = (
    "from_table string, from_id bigint, to_table string, outcome string, "
    "new_id bigint, source_id string, document_name string, subject string, account_id string, contact_id string, "
    "deal_id string, status string, due_date date, sub_total decimal(15,2), tax decimal(15,2), "
    "grand_total decimal(15,2), terms_and_conditions string, owner_id string, sync_status string, created_at timestamp"
)


def _evaluate_route(
    mirror: MirrorTables,
    log: DataFrame | None,
    source: str,
    target: str,
    condition: str,
) -> DataFrame:
    """Map the matching ``source`` rows to the ``target`` columns and assign each an ``outcome``."""
    route = {"from_table": literal(source), "to_table": literal(target)}
    downstream_table, foreign_key = _DOWNSTREAM_DOCUMENTS[source]
    referenced_ids = select_columns(
        live(mirror[downstream_table]).filter(f"{foreign_key} <> ''"),
        source_id=foreign_key,
    )
    candidates = flag_matches(
        with_columns(live(mirror[source]).filter(condition), **route),
        referenced_ids,
        ["source_id"],
        "followed",
    )
    candidates = (
        with_columns(candidates, logged="false")
        if log is None
        else flag_matches(candidates, log, [*route, "id"], "logged")
    )
    conversion_exprs = conversion.build_conversion_exprs(
        mirror[source], mirror[target], conversion.get_column_renames(source, target)
    )
    mapped = select_columns(
        candidates,
        *route,
        from_id="id",
        is_done="followed OR logged",
        **conversion_exprs,
    )

    module = MODULES[target]
    name_fields = [
        field
        for field in module.own + module.local
        if field.column == DOCUMENT_NAME_COLUMNS[target]
    ]
    validated = with_columns(
        mapped,
        violation=first_violation(name_fields, lambda field: quoted(field.column)),
    )
    outcome = first_matching_label(
        skipped="is_done", rejected="violation IS NOT NULL", otherwise="created"
    )
    return with_columns(validated, outcome=outcome)


@job
def convert_sales_documents(
    spark: SparkSession,
    data: DataPaths,
    *,
    output: PathLike | None = None,
    routes: Sequence[ConversionRoute] = SALES_ROUTES,
    delete_source: bool = False,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Convert confirmed quotes into sales orders, and won quotes and delivered orders into invoices.

    Each entry in ``routes`` gives a source table, a target table and a filter on the live source rows.
    A row is skipped if a downstream document references it or it is already in the ``conversions`` log,
    and rejected if its name is missing or too long. Otherwise a pending document is created from the
    shared columns; the target table need not exist yet. Writes the updated tables and
    ``conversion_quarantine``, and appends to the log. Returns each row's outcome with the new document.
    """
    if not routes or any(
        not {source, target} <= set(DOCUMENT_NAME_COLUMNS)
        for source, target, _ in routes
    ):
        raise ValueError(
            f"choose at least one route, and only between {', '.join(DOCUMENT_NAME_COLUMNS)}"
        )
    for source, target, _ in routes:
        conversion.get_column_renames(source, target)
    tables = Tables(spark, data)
    out = Output(spark, output, as_of)
    mirror = load_mirror_tables(tables, resolve_modules(DOCUMENT_NAME_COLUMNS))
    candidates = union_all(
        _evaluate_route(mirror, tables.get("conversions"), *route) for route in routes
    )
    classified = out.stage(
        "judged_sources", candidates.dropDuplicates(_CONVERSION_KEYS)
    )

    def stage_new_documents(target: str) -> DataFrame:
        accepted = classified.filter(
            f"outcome = 'created' AND to_table = {literal(target)}"
        )
        records = prepare_new_records(accepted, mirror[target], _CONVERSION_KEYS, as_of)
        return out.stage(
            f"new_{target}",
            with_columns(
                records, new_id="id", document_name=DOCUMENT_NAME_COLUMNS[target]
            ),
        )

    targets = sorted({target for _, target, _ in routes})
    created = dict(
        zip(
            targets,
            run_concurrently(
                spark, *(partial(stage_new_documents, target) for target in targets)
            ),
        )
    )
    documents = union_all(created.values())
    log_entries = select_columns(
        documents,
        "from_table",
        "to_table",
        id="from_id",
        new_id="new_id",
        converted_at=literal(as_of),
    )
    output_tables = {
        target: insert_records(mirror[target], records)
        for target, records in created.items()
    }
    if delete_source:
        for source in {source for source, _, _ in routes}:
            output_tables[source] = delete(
                (mirror | output_tables)[source],
                log_entries.filter(f"from_table = {literal(source)}"),
                as_of,
            )
    output_tables["conversion_quarantine"] = classified.filter(
        "outcome = 'rejected'"
    ).selectExpr(*_CONVERSION_KEYS, "violation.*")
    out.write_all(output_tables, {"conversions": log_entries})

    schema_template = create_literal_df(spark, [], _DOCUMENT_VIEW_SCHEMA)
    return align_to_schema(
        union_all(
            [
                documents,
                select_columns(
                    classified.filter("outcome <> 'created'"),
                    *_CONVERSION_KEYS,
                    "outcome",
                ),
            ]
        ),
        schema_template,
    )


@job
def quote_to_cash(
    spark: SparkSession, data: DataPaths, *, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Return the ordered, invoiced and overdue totals for each quote.

    Cancelled orders and invoices are excluded. All others count exactly once: under the oldest document
    matching their foreign key, or in an extra row with a null ``id`` if they resolve to no quote. Each
    level is aggregated by join key first, so one-to-many relationships and duplicate keys cause no fan-out.
    """
    quotes, orders, invoices = map(
        live,
        load_mirror_tables(
            Tables(spark, data), resolve_modules(DOCUMENT_NAME_COLUMNS)
        ).values(),
    )
    orders, invoices = (
        documents.filter("status IS DISTINCT FROM 'Cancelled'")
        for documents in (orders, invoices)
    )

    def get_oldest_per_key(
        documents: DataFrame, join_key: str, value_column: str
    ) -> DataFrame:
        keyed = documents.filter("source_id <> ''").withColumnRenamed(
            "source_id", join_key
        )
        return aggregate(
            keyed, [join_key], **{value_column: f"min_by({value_column}, id)"}
        )

    order_aggs = {"order_count": "count(*)", "ordered_total": "sum(grand_total)"}
    invoice_aggs = {
        "invoice_count": "count(*)",
        "invoiced_total": "sum(grand_total)",
        "open_balance": "sum(balance_due)",
        "overdue_balance": f"sum(IF(due_date < {utc_date_literal(as_of)}, balance_due, NULL))",
    }
    invoice_totals = aggregate(invoices, ["sales_order_id"], **invoice_aggs)
    invoice_totals = invoice_totals.join(
        get_oldest_per_key(orders, "sales_order_id", "quote_id"),
        "sales_order_id",
        "left",
    )
    total_aggs = {
        name: f"CAST(coalesce(sum({name}), 0) AS {'bigint' if name.endswith('_count') else 'decimal(25, 2)'})"
        for name in order_aggs | invoice_aggs
    }
    totals_by_quote = aggregate(
        union_all([aggregate(orders, ["quote_id"], **order_aggs), invoice_totals]),
        ["quote_id"],
        **total_aggs,
    )
    report_parts = [
        totals_by_quote.join(
            get_oldest_per_key(quotes, "quote_id", "id"), "quote_id", "left"
        ),
        select_columns(quotes, "id", "account_id", "grand_total"),
        create_literal_df(spark, [[None]], "id bigint"),
    ]
    return aggregate(
        union_all(report_parts),
        ["id"],
        account_id="max(account_id)",
        quoted_total="max(grand_total)",
        **total_aggs,
    )
