"""Parse pages of nested JSON records from the source system into typed rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from crmweave.functions.casts import JSON_FORMAT
from crmweave.functions.json_values import (
    variant_to_struct,
    json_type,
    may_lose_number_format,
    get_json_field,
    members,
    quote_numbers,
    parse_json_as,
    parse_variant,
    cast_variant,
)
from crmweave.functions.sql import (
    case_when,
    coalesce_of,
    first_matching_label,
    let,
    literal,
    is_in,
    quoted,
    struct_of,
)
from crmweave.functions.text import is_empty
from crmweave.modules import REMOTE_ID, Field, Module
from crmweave.operators.frames import (
    aggregate,
    with_columns,
    with_columns_no_inline,
    is_small_source,
    select_columns,
    repartition_across_cores,
)
from crmweave.operators.keyed import lookup
from crmweave.session import allow_duplicate_json_keys
from crmweave.sources.layout import UnionLayout
from crmweave.sources.storage import materialize

PAGE_SCHEMA = (
    "page_id bigint, module_name string, parent_module string, parent_source_id string, "
    "fetched_at timestamp, body string"
)

# JSON keys that may hold a page's record array, in order of preference.
RECORD_LIST_KEYS = ("data", "email_related_list")

# Sort columns that put records in arrival order.
ARRIVAL_ORDER = ("fetched_at", "page_id", "pos")

# Sort columns for the versions of a record; arrival order only breaks ties.
VERSION_ORDER = ("source_modified_time", *ARRIVAL_ORDER)

# Rejection reasons and their predicates for ``explode_records`` rows that have no record.
UNREADABLE_CONDITIONS = {"bad_page": "pos < 0", "too_large": "record IS NULL"}


def get_unique_pages(pages: DataFrame, module_names: Sequence[str]) -> DataFrame:
    """Return the given modules' pages, deduplicated by ``page_id``.

    Duplicates are detected from the ids alone to avoid shuffling the other pages. The whole source
    is repartitioned only when it has too few files to use all cores.
    """
    module_pages = pages.filter(is_in("module_name", module_names))
    if is_small_source(pages):
        return repartition_across_cores(module_pages, "page_id").dropDuplicates(
            ["page_id"]
        )
    duplicate_ids = materialize(
        aggregate(module_pages, ["page_id"], copies="count(*)").filter("copies > 1")
    )
    deduplicated_pages = module_pages.join(
        duplicate_ids, "page_id", "left_semi"
    ).dropDuplicates(["page_id"])
    return module_pages.join(duplicate_ids, "page_id", "left_anti").unionByName(
        deduplicated_pages
    )


def _record_list_expr(body: str) -> str:
    """Return SQL that parses a page's records into an array of variants; records too large for a variant are null."""

    def parse_records_as(element_type: str) -> str:
        page = parse_json_as(
            body,
            f"struct<{','.join(f'{key}:array<{element_type}>' for key in RECORD_LIST_KEYS)}>",
        )
        return let("page", page, coalesce_of(f"page.{key}" for key in RECORD_LIST_KEYS))

    variant_expr = parse_variant("IF(startswith(text, '{'), text, 'null')")
    return f"coalesce({parse_records_as('variant')}, transform({parse_records_as('string')}, text -> {variant_expr}))"


def explode_records(
    pages: DataFrame, quote_numbers_when: str = "false", mark_empty: bool = False
) -> DataFrame:
    """Explode pages into one row per ``record``, with its ``pos`` in the page and the page's other columns.

    A page without a parsable record array yields one row with ``pos`` -1 and its ``bad_body``.
    ``UNREADABLE_CONDITIONS`` identifies these rows and oversized records. For duplicate JSON keys,
    the last value is used. ``spelled`` is a copy of the record; in pages matching ``quote_numbers_when``,
    its numbers are strings in their original format, at the cost of a second parse. With
    ``mark_empty``, a page with no records yields one row with a null ``pos``.
    """
    allow_duplicate_json_keys(pages.sparkSession)
    passthrough_columns = [name for name in pages.columns if name != "body"]
    quoted_records = (
        f"IF({quote_numbers_when}, {_record_list_expr(quote_numbers('body'))}, NULL)"
    )
    parsed_df = with_columns_no_inline(
        pages,
        record=_record_list_expr("body"),
        spelled=f"coalesce({quoted_records}, array())",
    )
    flagged_df = with_columns(
        parsed_df, is_bad="record IS NULL", bad_body="IF(record IS NULL, body, NULL)"
    )
    generator = "posexplode_outer" if mark_empty else "posexplode"
    explode_expr = f"{generator}(coalesce(arrays_zip(record, spelled), array(NULL))) AS (pos, entry)"
    exploded_df = flagged_df.selectExpr(
        *passthrough_columns, "is_bad", "bad_body", explode_expr
    )
    return select_columns(
        exploded_df,
        *passthrough_columns,
        "bad_body",
        pos="IF(is_bad, -1, pos)",
        record="entry.record",
        spelled="coalesce(entry.spelled, entry.record)",
    )


def raw_payload_expr(reason: str) -> str:
    """Return SQL for the raw payload of a quarantined ``explode_records`` row; null for valid rows."""
    return f"IF({reason} IS NULL, NULL, coalesce(to_json(record), bad_body))"


def _needs_number_quoting(module: Module) -> str:
    """Return a SQL predicate for the rare pages where a number may be read as a string. Decimal fields are excluded."""
    string_fields = {
        field.remote_name for field in module.fields if field.type == "string"
    }
    decimal_fields = {
        field.remote_name for field in module.fields if field.type.startswith("decimal")
    }
    return may_lose_number_format("body", sorted(decimal_fields - string_fields))


def _explode_module_records(
    pages: DataFrame, modules: Sequence[Module], mark_empty: bool = False
) -> DataFrame:
    unique_pages = get_unique_pages(pages, [module.name for module in modules])
    table_pages = select_columns(
        unique_pages, "page_id", "fetched_at", "body", table_name="lower(module_name)"
    )
    quote_numbers_when = case_when(
        (f"table_name = {literal(module.table)}", _needs_number_quoting(module))
        for module in modules
    )
    return explode_records(table_pages, quote_numbers_when, mark_empty)


def _field_text_expr(field: Field) -> str:
    """Return SQL that extracts a source field as a string; a lookup object resolves to its id or name."""
    lookup_expr = f"lookups.{quoted(field.remote_name)}"
    name_or_id = f"coalesce(nullif({lookup_expr}.name, ''), {lookup_expr}.id)"
    lookup_value = (
        f"{lookup_expr}.{field.lookup_member}" if field.lookup_member else name_or_id
    )
    return f"IF({lookup_expr} IS NULL, {get_json_field('spelled', field.remote_name, 'string')}, {lookup_value})"


def _custom_fields_expr(modules: Sequence[Module]) -> str:
    """Return SQL for a map of the record's fields that are neither system keys nor mapped to a column."""
    is_mapped = case_when(
        (
            f"table_name = {literal(module.table)}",
            is_in("key", sorted({f.remote_name for f in module.fields})),
        )
        for module in modules
    )
    return f"map_filter({members('record')}, (key, _) -> NOT (startswith(key, '$') OR {is_mapped}))"


def _with_lookups(records: DataFrame, fields: Sequence[Field]) -> DataFrame:
    keys = [field.remote_name for field in fields]
    return with_columns_no_inline(
        records,
        lookups=variant_to_struct("spelled", keys, "struct<id:string,name:string>"),
    )


def _checked(
    records: DataFrame, layout: UnionLayout, only: DataFrame | None = None
) -> DataFrame:
    if only is not None:
        keyed_records = with_columns(
            _with_lookups(records, [REMOTE_ID]), source_id=_field_text_expr(REMOTE_ID)
        )
        records = select_columns(
            lookup(keyed_records, only, ["table_name", "source_id"], "left_semi"),
            *records.columns,
        )
    records = _with_lookups(records, layout.fields)
    raw_df = with_columns_no_inline(records, **layout.raw_columns(_field_text_expr))
    reason = first_matching_label(
        **UNREADABLE_CONDITIONS,
        no_id=is_empty("source_id"),
        missing_required=layout.breaks("missing_required"),
        too_long=layout.breaks("too_long"),
        bad_value=layout.unconverted(lambda text, _: f"{text} <> ''"),
        out_of_range=layout.breaks("out_of_range"),
    )
    return with_columns_no_inline(
        with_columns_no_inline(raw_df, **layout.typed_columns(JSON_FORMAT)),
        reason=reason,
    )


def read_records(
    pages: DataFrame,
    modules: Sequence[Module],
    only: DataFrame | None = None,
    mark_empty: bool = False,
) -> DataFrame:
    """Parse every record in the modules' pages into a typed row, in a single pass.

    Each row has the union of the modules' columns, plus its unmapped fields as a JSON object in
    ``custom_fields``. Invalid rows have a ``reason`` and retain their ``raw_record``. Use ``loadable``
    and ``get_quarantined_records`` to split the result. If ``only`` is given, just the records that
    match it on ``table_name`` and ``source_id`` are cast and validated.
    """
    layout = UnionLayout(modules)
    return select_columns(
        _checked(_explode_module_records(pages, modules, mark_empty), layout, only),
        "table_name",
        *ARRIVAL_ORDER,
        *layout.types,
        "reason",
        custom_fields=f"to_json({_custom_fields_expr(modules)})",
        raw_record=raw_payload_expr("reason"),
    )


def loadable(validated_df: DataFrame) -> DataFrame:
    """Return the rows that passed validation."""
    return validated_df.filter("reason IS NULL").drop("reason", "raw_record")


def get_quarantined_records(validated_df: DataFrame) -> DataFrame:
    """Return the pages and records that failed validation, with their location, rejection reason and raw content."""
    return select_columns(
        validated_df.filter("reason IS NOT NULL"),
        "page_id",
        "pos",
        "table_name",
        "reason",
        "raw_record",
    )


def custom_fields(pages: DataFrame, modules: Sequence[Module]) -> DataFrame:
    """Extract each valid record's unmapped fields, both as a JSON object and as a ``fields`` array.

    Each array element has the field's name, its JSON type and, for scalars, the value in its original format.
    """
    validated_df = _checked(
        _explode_module_records(pages, modules), UnionLayout(modules)
    )
    records = with_columns_no_inline(
        loadable(validated_df),
        custom=_custom_fields_expr(modules),
        written=members("spelled"),
    )
    scalar_expr = f"IF(json_type IN ('string', 'number', 'boolean'), {cast_variant('written[entry.key]', 'string')}, NULL)"
    field_struct = let(
        "json_type",
        json_type("entry.value"),
        struct_of(field="entry.key", json_type="json_type", scalar_value=scalar_expr),
    )
    return select_columns(
        records,
        "page_id",
        "pos",
        "table_name",
        "source_id",
        custom_fields="to_json(custom)",
        fields=f"transform(map_entries(custom), entry -> {field_struct})",
    )
