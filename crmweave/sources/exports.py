"""Parse bulk exports from the source system into typed, validated rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from crmweave.functions.casts import EXPORT_FORMAT, matches_type_format
from crmweave.functions.sql import (
    any_of,
    array_of,
    case_when,
    coalesce_of,
    first_matching_label,
    literal,
    struct_of,
)
from crmweave.modules import Field, Module
from crmweave.operators.frames import (
    with_columns,
    with_columns_no_inline,
    select_columns,
)
from crmweave.sources.files import LANDING_ORDER, RAW_ROW_EXPR, cell_at, explode_rows
from crmweave.sources.layout import UnionLayout


def _get_export_headers(fields: Sequence[Field]) -> list[str]:
    return list(
        dict.fromkeys(header for field in fields for header in field.export_headers)
    )


def _header_array_expr(fields: Sequence[Field]) -> str:
    return array_of(map(literal, _get_export_headers(fields)))


def _requires_valid_cast(text: str, data_type: str) -> str:
    """Return a SQL predicate for values whose failed cast makes the row invalid.

    Malformed numbers and booleans just become null; overflows and invalid dates are errors.
    """
    if data_type in ("date", "timestamp"):
        return f"{text} IS NOT NULL"
    return matches_type_format(text, data_type, EXPORT_FORMAT)


def _is_exported(field: Field) -> str:
    return f"arrays_overlap(header, {_header_array_expr([field])})"


def read_exports(chunks: DataFrame, modules: Sequence[Module]) -> DataFrame:
    """Parse and validate every data row of the export files, using the union of the modules' columns.

    Exports contain varying subsets of the fields, so the ``exported`` struct flags which columns
    were present in the row's header. ``extra`` maps the unmapped headers to their non-empty cells.
    Rejected rows have a ``reason`` (ragged, no_id or invalid) and retain their ``raw_record``.
    A row whose header lacks a required column is valid, but is flagged ``can_only_update``.
    """
    layout = UnionLayout(modules)
    header_indexes = {
        header: index for index, header in enumerate(_get_export_headers(layout.fields))
    }
    mapped_headers = case_when(
        (
            (f"table_name = {literal(m.table)}", _header_array_expr(m.fields))
            for m in modules
        ),
        "header",
    )
    annotated_chunks = with_columns(
        chunks.withColumnRenamed("target_table", "table_name"),
        positions=f"transform({_header_array_expr(layout.fields)}, known -> array_position(header, known))",
        exported=struct_of(**layout.per_column(_is_exported)),
        unmapped=f"array_except(header, {mapped_headers})",
    )
    raw_df = with_columns_no_inline(
        explode_rows(annotated_chunks),
        **layout.raw_columns(
            lambda f: coalesce_of(
                cell_at(f"positions[{header_indexes[h]}]") for h in f.export_headers
            )
        ),
    )
    rule_violations = [
        layout.breaks("missing_required", _is_exported),
        *map(layout.breaks, ("too_long", "out_of_range")),
    ]
    invalid_conditions = [layout.unconverted(_requires_valid_cast), *rule_violations]
    validated_df = with_columns_no_inline(
        with_columns_no_inline(raw_df, **layout.typed_columns(EXPORT_FORMAT)),
        reason=first_matching_label(
            ragged="ragged",
            no_id="source_id IS NULL",
            invalid=any_of(invalid_conditions),
        ),
        can_only_update=layout.breaks("missing_required"),
    )
    extra_cells = (
        f"transform(unmapped, heading -> {cell_at('array_position(header, heading)')})"
    )
    return select_columns(
        validated_df,
        "table_name",
        *LANDING_ORDER,
        *layout.types,
        "exported",
        "reason",
        "can_only_update",
        extra=f"map_filter(map_from_arrays(unmapped, {extra_cells}), (_, cell) -> cell IS NOT NULL)",
        raw_record=f"IF(reason IS NULL AND NOT can_only_update, NULL, {RAW_ROW_EXPR})",
    )
