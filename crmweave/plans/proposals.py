"""Jobs that propose rule-based edits for review and validate staged changes before they are pushed."""

from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from crmweave.functions.json_values import members, parse_variant, cast_variant
from crmweave.functions.sql import (
    any_of,
    array_of,
    case_when,
    literal,
    quoted,
    struct_of,
)
from crmweave.functions.text import is_empty, is_valid_email
from crmweave.jobs import DEFAULT_AS_OF, job
from crmweave.modules import MIRROR_TABLES, resolve
from crmweave.operators import patches
from crmweave.operators.frames import (
    aggregate,
    with_columns,
    with_columns_no_inline,
    select_columns,
    require_columns,
    union_tables,
    update_where,
)
from crmweave.operators.gap_filling import find_fill_values
from crmweave.operators.keyed import lookup
from crmweave.operators.matching import (
    validate_field_pairs,
    match_key_expr,
    is_company_comparison,
)
from crmweave.operators.mutations import evolve_schema, filter_unprocessed
from crmweave.sources.storage import PathLike
from crmweave.sources.tables import DataPaths, Output, Tables

# Maps each lead column to enrich to its source column in prospects.
ENRICHED_FIELDS = {"industry": "industry", "number_of_employees": "company_size"}

# Rules that a record must pass before it is pushed, keyed by table and column.
ValidationRules = Mapping[str, Mapping[str, Sequence[str]]]

VALIDATION_RULES = {
    "accounts": {"account_name": ["required"]},
    "contacts": {
        "first_name": ["required"],
        "last_name": ["required"],
        "email": ["email"],
    },
    "leads": {"last_name": ["required"], "email": ["email"]},
}

# Maps each rule to a builder for the SQL predicate that is true when a string value violates it.
_VIOLATION_EXPRS = {
    "required": is_empty,
    "email": lambda text: f"{text} <> '' AND NOT {is_valid_email(text)}",
}

_PROPOSAL_COLUMNS = [
    "table_name",
    "record_id",
    "column_name",
    "from_table",
    "from_id",
    "new_value",
    "review_status",
]


def _apply_proposals(
    out: Output, target_df: DataFrame, table: str, proposals: DataFrame, as_of: datetime
) -> DataFrame:
    """Apply proposals as one patch per record, write the table, and return them marked as applied or rejected."""
    patch_expr = "to_json(map_from_entries(sort_array(collect_list(struct(column_name, new_value)))))"
    edits = aggregate(
        proposals,
        ["record_id"],
        proposed_data=patch_expr,
        id="record_id",
        created_at=literal(as_of),
    )
    validated = out.stage(
        "checked_patches", patches.validate_patches(edits, target_df, resolve(table))
    )
    patched = patches.apply_patches(target_df, validated, as_of)
    out.write_all({table: patched, "patch_quarantine": patches.refused(validated)})
    results = proposals.join(
        select_columns(validated, "record_id", "reason"), "record_id"
    )
    return with_columns(
        results, review_status="IF(reason IS NULL, 'applied', 'rejected')"
    ).drop("reason")


@job
def apply_enrichment_rule(
    spark: SparkSession,
    data: DataPaths,
    *,
    output: PathLike | None = None,
    table: str = "leads",
    list_table: str = "prospects",
    match_fields: Sequence[str] = ("company", "company_name"),
    fields: Mapping[str, str] = ENRICHED_FIELDS,
    min_confidence: float = 85,
    apply: bool = False,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Propose values for missing fields in a mirror table by fuzzy matching company names to an external list.

    Match confidence is 100 times the trigram similarity of the two ``match_fields``, with company names
    canonicalized first; the search has no false negatives. ``fields`` maps target columns to list columns.
    Each null or blank value is filled from the best matching row that has a value; ties go to the oldest row.

    Appends new proposals to the ``enrichment_proposals`` log and writes ``enrichment_report``. With ``apply``,
    also writes the enriched table with the updated rows marked as modified, and ``patch_quarantine``
    for values that fail validation. Returns the proposals.
    """
    tables = Tables(spark, data)
    out = Output(spark, output, as_of)
    target_df = tables[table]
    source_df = tables[list_table]
    for pairs in ([match_fields], list(fields.items())):
        validate_field_pairs(target_df, source_df, pairs, "normalized")
    target_key, source_key = (
        match_key_expr(field, is_company_comparison(match_fields, "normalized"))
        for field in match_fields
    )
    fill_values = out.stage(
        "matched_gaps",
        find_fill_values(
            tables.live(table),
            target_key,
            source_df,
            source_key,
            fields,
            min_confidence / 100,
        ),
    )
    proposals = select_columns(
        fill_values.filter("offer IS NOT NULL"),
        table_name=literal(table),
        record_id="id",
        column_name="column_name",
        from_table=literal(list_table),
        from_id="offer.id",
        match_confidence="CAST(bround(CAST(100 * offer.similarity AS decimal(13, 10)), 2) AS decimal(5, 2))",
        new_value="offer.value",
        review_status="'pending'",
    )
    if apply:
        proposals = _apply_proposals(out, target_df, table, proposals, as_of)
    new_proposals = filter_unprocessed(
        proposals, tables.get("enrichment_proposals"), _PROPOSAL_COLUMNS
    )
    out.write_all(
        {
            "enrichment_report": select_columns(
                fill_values,
                matched_records="count(DISTINCT id)",
                proposals="count(offer)",
            )
        },
        {
            "enrichment_proposals": with_columns(
                new_proposals, proposed_at=literal(as_of)
            )
        },
    )
    table_aliases = (table, list_table if list_table != table else "other")
    target_id_column, source_id_column = (
        f"{name.removesuffix('s')}_id" for name in table_aliases
    )
    renamed = proposals.withColumnsRenamed(
        {"record_id": target_id_column, "from_id": source_id_column}
    )
    return select_columns(
        renamed,
        target_id_column,
        "column_name",
        source_id_column,
        "match_confidence",
        "new_value",
        "review_status",
    )


def _failing_columns_expr(rules: Mapping[str, Sequence[str]]) -> str:
    """Build a SQL array of the columns that fail validation after applying the ``proposed`` map to the ``stored`` struct."""
    error_exprs = ["string(NULL)"]
    for column, rule_names in sorted(rules.items()):
        if unknown := set(rule_names) - set(_VIOLATION_EXPRS):
            raise ValueError(
                f"unknown rules {sorted(unknown)}; there are {' and '.join(_VIOLATION_EXPRS)}"
            )
        proposed = cast_variant(f"proposed[{literal(column)}]", "string")
        value = f"IF(map_contains_key(proposed, {literal(column)}), {proposed}, stored.{quoted(column)})"
        error_exprs.append(
            f"IF({any_of(_VIOLATION_EXPRS[name](value) for name in rule_names)}, {literal(column)}, NULL)"
        )
    return f"array_compact({array_of(error_exprs)})"


def _with_errors(
    changes: DataFrame, mirror_tables: Mapping[str, DataFrame], rules: ValidationRules
) -> DataFrame:
    """Add an ``errors`` column to the staged changes, reading only ``id`` and the mirror columns that have rules."""
    for name, table_rules in rules.items():
        require_columns(mirror_tables[name], table_rules)
    columns = sorted(
        {"id", *(column for table_rules in rules.values() for column in table_rules)}
    )
    stored_struct = struct_of(
        **{column: f"string({quoted(column)})" for column in columns}
    )
    stored = select_columns(
        union_tables(mirror_tables, *columns),
        "table_name",
        edited_id="id",
        stored=stored_struct,
    )
    keyed_changes = with_columns(
        changes, edited_id="IF(change_type = 'create', NULL, record_id)"
    )
    joined = lookup(keyed_changes, stored, ["table_name", "edited_id"])
    errors = case_when(
        [
            ("change_type <> 'create' AND stored IS NULL", "array('not_found')"),
            ("change_type = 'delete'", "array()"),
            ("proposed IS NULL", "array('bad_data')"),
            *(
                (f"table_name = {literal(name)}", _failing_columns_expr(table_rules))
                for name, table_rules in rules.items()
            ),
        ],
        "array()",
    )
    return with_columns_no_inline(
        with_columns_no_inline(
            joined, proposed=members(parse_variant("proposed_data"))
        ),
        errors=errors,
    )


@job
def validate_staged_changes(
    spark: SparkSession,
    data: DataPaths,
    *,
    output: PathLike | None = None,
    table_names: Sequence[str] = MIRROR_TABLES,
    rules: ValidationRules = VALIDATION_RULES,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Validate the record that each pending staged change would produce, and queue valid, approved changes.

    Each change is validated independently. Its errors are ``not_found`` if a required live record is missing,
    ``bad_data`` if the payload is not a JSON object, or otherwise the columns that violate ``rules``, including
    unchanged ones. Writes ``staged_changes`` with the updated statuses and ``validation_errors``, and appends to
    the ``push_queue`` log. Returns the validation results.
    """
    tables = Tables(spark, data)
    out = Output(spark, output)
    staged = evolve_schema(
        tables["staged_changes"], {"validation_errors": "array<string>"}
    ).drop("backfilled")
    mirror_tables = tables.many_live(dict.fromkeys([*table_names, *rules]))
    validated = with_columns(
        _with_errors(staged.filter("push_status = 'pending'"), mirror_tables, rules),
        change_id="id",
        validation_status="IF(size(errors) = 0, 'valid', 'invalid')",
        push_status="IF(size(errors) = 0 AND review_status = 'approved', 'queued', 'pending')",
    )
    output_columns = "change_id table_name record_id change_type errors validation_status push_status"
    results = out.stage("verdicts", select_columns(validated, *output_columns.split()))

    joined = staged.join(
        select_columns(results, id="change_id", verdict="struct(*)"), "id", "left"
    )
    updated = update_where(
        joined,
        "verdict IS NOT NULL",
        validation_status="verdict.validation_status",
        validation_errors="verdict.errors",
        push_status="verdict.push_status",
    )
    to_enqueue = filter_unprocessed(
        joined.filter("verdict.push_status = 'queued'"),
        tables.get("push_queue"),
        ["id"],
    )
    queue_entries = select_columns(
        to_enqueue,
        "id",
        "table_name",
        "record_id",
        "change_type",
        "proposed_data",
        queued_at=literal(as_of),
    )
    out.write_all(
        {"staged_changes": select_columns(updated, *staged.columns)},
        {"push_queue": queue_entries},
    )
    return results
