"""Preview user-uploaded files and align them with the schema of an existing table."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from crmweave.functions.casts import UPLOAD_FORMAT, cast_from_string
from crmweave.functions.headers import sanitize_column_names, loose_name
from crmweave.functions.rules import first_violation
from crmweave.functions.sql import (
    any_of,
    array_of,
    case_when,
    first_matching_label,
    literal,
    quoted,
    struct_of,
)
from crmweave.modules import Module
from crmweave.operators.frames import (
    aggregate,
    with_columns,
    with_columns_no_inline,
    select_columns,
)
from crmweave.operators.keyed import top_n_per_key
from crmweave.sources.files import (
    LANDING_ORDER,
    RAW_ROW_EXPR,
    cell_at,
    explode_rows,
    is_ragged,
)

# Maps exact source headers to target columns; None drops the source column.
HeaderMapping = Mapping[str, str | None]


def align_uploads(
    chunks: DataFrame,
    column_types: Mapping[str, str],
    module: Module,
    mapping: HeaderMapping,
    normalize_headers: bool = True,
) -> DataFrame:
    """Convert each uploaded data row to a ``record`` struct with the given columns.

    A header maps to the column given in ``mapping``, or else to the column of the same name. With
    ``normalize_headers``, matching ignores case, spaces, hyphens and underscores. The leftmost match
    is used and other headers are dropped. A row that is ragged, fails a cast or violates one of the
    module's field rules gets a rejection ``reason`` and keeps its ``raw_record``.
    """
    normalize = loose_name if normalize_headers else str
    mapped_header = case_when(
        (
            (f"heading = {literal(header)}", literal(column))
            for header, column in mapping.items()
        ),
        "heading",
    )
    target_columns = array_of(normalize(literal(column)) for column in column_types)
    positions_df = with_columns(
        with_columns_no_inline(
            chunks, feeds=f"transform(header, heading -> {normalize(mapped_header)})"
        ),
        positions=f"transform({target_columns}, wanted -> array_position(feeds, wanted))",
    )
    raw_df = with_columns_no_inline(
        explode_rows(positions_df),
        texts=f"transform(positions, place -> {cell_at('place')})",
    )
    raw_exprs = {column: f"texts[{index}]" for index, column in enumerate(column_types)}
    record_expr = struct_of(
        **{
            c: cast_from_string(raw_exprs[c], dtype, UPLOAD_FORMAT)
            for c, dtype in column_types.items()
        }
    )
    reason_expr = first_matching_label(
        ragged="ragged",
        bad_value=any_of(
            f"{raw_exprs[column]} IS NOT NULL AND record.{quoted(column)} IS NULL"
            for column, dtype in column_types.items()
            if dtype != "string"
        ),
    )
    fields = [
        field for field in module.fields + module.local if field.column in column_types
    ]
    violation_expr = first_violation(
        fields, lambda field: f"record.{quoted(field.column)}"
    )
    return select_columns(
        with_columns_no_inline(
            with_columns_no_inline(raw_df, record=record_expr),
            reason=f"coalesce({reason_expr}, ({violation_expr}).reason)",
        ),
        *LANDING_ORDER,
        "record",
        "reason",
        table_name="target_table",
        raw_record=f"IF(reason IS NULL, NULL, {RAW_ROW_EXPR})",
    )


def _suggested_columns_expr(columns_by_table: Mapping[str, Sequence[str]]) -> str:
    """Build SQL that maps each header to its column in an existing table, or to a sanitized name for a new table."""

    def match_headers(columns: Sequence[str]) -> str:
        predicate = f"known -> {loose_name('known')} = {loose_name('heading')}"
        return f"transform(header, heading -> get(filter({array_of(map(literal, columns))}, {predicate}), 0))"

    branches = (
        (f"target_table = {literal(name)}", match_headers(columns))
        for name, columns in columns_by_table.items()
    )
    return case_when(branches, sanitize_column_names("header"))


def preview(
    chunks: DataFrame, columns_by_table: Mapping[str, Sequence[str]], num_rows: int
) -> DataFrame:
    """Return one row per column of each upload, with its suggested name, first values and the file's row count."""
    valid_rows_expr = f"filter(rows, cells -> NOT {is_ragged('cells')})"
    chunk_samples = with_columns(
        chunks,
        head=f"slice({valid_rows_expr}, 1, {num_rows:d})",
        data_rows="size(rows)",
    ).drop("rows")
    files = aggregate(
        chunk_samples,
        ["file_id"],
        target_table="first(target_table)",
        header="min_by(header, struct(first_row_no, data_rows = 0, header))",
        data_rows="sum(data_rows)",
    )
    file_samples = aggregate(
        top_n_per_key(
            chunk_samples.filter("size(head) > 0"),
            ["file_id"],
            "first_row_no",
            num_rows,
            "place",
        ),
        ["file_id"],
        sample=f"slice(flatten(sort_array(collect_list(struct(place, head))).head), 1, {num_rows:d})",
    )
    columns_df = with_columns(
        files.join(file_samples, "file_id", "left"),
        names=_suggested_columns_expr(columns_by_table),
    ).selectExpr(
        "file_id",
        "data_rows",
        "sample",
        "names",
        "posexplode(header) AS (slot, header)",
    )
    return select_columns(
        columns_df,
        "file_id",
        col_no="slot + 1",
        header="header",
        column_name="names[slot]",
        data_rows="data_rows",
        preview="coalesce(transform(sample, cells -> coalesce(get(cells, slot), '')), array())",
    )


def explode_non_empty_cells(chunks: DataFrame) -> DataFrame:
    """Return one row per non-empty data cell, with its row number, column number and header."""
    cells = explode_rows(chunks).selectExpr(
        "file_id", "row_no", "header", "posexplode(cells) AS (slot, cell_value)"
    )
    return select_columns(
        cells.filter("cell_value <> ''"),
        "file_id",
        "row_no",
        col_no="slot + 1",
        header="get(header, slot)",
        cell_value="cell_value",
    )
