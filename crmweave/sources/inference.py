"""Infer schemas for new tables from uploads: column names from the headers, types from all cell values."""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from crmweave.functions.casts import (
    UPLOAD_FORMAT,
    cast_from_string,
    matches_type_format,
)
from crmweave.functions.headers import sanitize_column_names
from crmweave.functions.sql import array_of, case_when, let, literal, matches, struct_of
from crmweave.operators.frames import (
    aggregate,
    with_columns,
    with_columns_no_inline,
    select_columns,
)
from crmweave.sources.files import cell_at, explode_rows, is_ragged

# Integers in this range are inferred as INTEGER rather than BIGINT.
INTEGER_RANGE = (-2_147_483_648, 2_147_483_646)
# String columns are VARCHAR up to this length, unless more than this percentage of values look like dates.
VARCHAR_LENGTH = 255
DATE_LIKE_PERCENT = 70

_MAX_DECIMAL_DIGITS = 38


def _with_column_names(chunks: DataFrame) -> DataFrame:
    """Add sanitized column ``names``. If a numbered duplicate collides with another header, the later one gets ``__2``."""
    unique_names = "transform(numbered, (name, place) -> IF(array_position(numbered, name) > place, name, concat(name, '__2')))"
    return with_columns_no_inline(
        chunks, names=let("numbered", sanitize_column_names("header"), unique_names)
    )


def _profile_cells(chunks: DataFrame) -> DataFrame:
    """Compute the statistics used for type inference, per table and column."""
    positions = "transform(array_distinct(names), name -> struct(name, array_position(names, name) AS place))"
    column_cells = f"transform(rows, cells -> {cell_at('slot.place')})"
    column_structs = f"transform({positions}, slot -> {struct_of(column_name='slot.name', cells=column_cells)})"
    columns_df = _with_column_names(chunks).selectExpr(
        "target_table", f"inline({column_structs})"
    )
    cells_df = columns_df.selectExpr(
        "target_table", "column_name", "explode_outer(cells) AS cell"
    )
    is_integer = matches("cell", r"-?[0-9]+(\.0+)?")
    parsed_df = with_columns(
        cells_df,
        number=f"IF({matches_type_format('cell', 'double', UPLOAD_FORMAT)}, cell, NULL)",
        whole=f"IF({is_integer}, try_cast(substring_index(cell, '.', 1) AS bigint), NULL)",
    )
    return aggregate(
        parsed_df,
        ["target_table", "column_name"],
        filled="count(cell)",
        booleans=f"count_if({matches_type_format('cell', 'boolean', UPLOAD_FORMAT)})",
        integers=f"count_if(whole BETWEEN {INTEGER_RANGE[0]} AND {INTEGER_RANGE[1]})",
        wholes="count(whole)",
        numbers="count(number)",
        date_like="count_if(length(cell) >= 8 AND (contains(cell, '-') OR contains(cell, '/')))",
        longest="max(length(cell))",
        whole_digits="max(length(split_part(number, '.', 1)))",
        scale="max(length(split_part(number, '.', 2)))",
        whole_total="sum(CAST(whole AS decimal(28, 0)))",
        other_total="sum(IF(whole IS NULL, CAST(number AS double), 0D))",
    )


def infer_columns(chunks: DataFrame) -> DataFrame:
    """Infer the narrowest type that fits all values, returning one row per ``target_table`` and column.

    Files for the same table are unioned by column name, and ragged rows are excluded. ``column_type``
    is the user-facing type, ``spark_type`` the storage type, and ``total`` a control total.
    Numbers that exceed the maximum decimal precision are stored as strings to avoid losing digits.
    """
    valid_chunks = with_columns(
        chunks, rows=f"filter(rows, cells -> NOT {is_ragged('cells')})"
    )
    column_type = case_when(
        [
            ("filled = 0", "'TEXT'"),
            ("booleans = filled", "'BOOLEAN'"),
            ("integers = filled", "'INTEGER'"),
            ("wholes = filled", "'BIGINT'"),
            ("numbers = filled", "'NUMERIC'"),
            (f"100 * date_like > {DATE_LIKE_PERCENT} * filled", "'TEXT'"),
            (f"longest <= {VARCHAR_LENGTH}", f"'VARCHAR({VARCHAR_LENGTH})'"),
        ],
        "'TEXT'",
    )
    decimal_type = f"concat('decimal({_MAX_DECIMAL_DIGITS},', scale, ')')"
    spark_type = case_when(
        [
            ("column_type = 'BOOLEAN'", "'boolean'"),
            ("column_type = 'INTEGER'", "'int'"),
            ("column_type = 'BIGINT'", "'bigint'"),
            (
                "column_type = 'NUMERIC'",
                f"IF(whole_digits + scale <= {_MAX_DECIMAL_DIGITS}, {decimal_type}, 'string')",
            ),
        ],
        "'string'",
    )
    row_counts = aggregate(valid_chunks, ["target_table"], row_count="sum(size(rows))")
    return select_columns(
        with_columns(_profile_cells(valid_chunks), column_type=column_type).join(
            row_counts, "target_table"
        ),
        "target_table",
        "column_name",
        "column_type",
        "row_count",
        "filled",
        total="IF(filled > 0 AND numbers = filled, coalesce(whole_total, 0) + coalesce(other_total, 0D), NULL)",
        spark_type=spark_type,
    )


def cast_rows(chunks: DataFrame, column_types: Mapping[str, str]) -> DataFrame:
    """Cast one table's rows to ``column_types``, dropping ragged rows and adding ``_file_id`` and ``_row_no``."""
    target_columns = array_of(map(literal, column_types))
    indexed_chunks = with_columns(
        _with_column_names(chunks),
        positions=f"transform({target_columns}, wanted -> array_position(names, wanted))",
    )
    cast_exprs = {
        column: cast_from_string(
            cell_at(f"positions[{index}]"), data_type, UPLOAD_FORMAT
        )
        for index, (column, data_type) in enumerate(column_types.items())
    }
    return select_columns(
        explode_rows(indexed_chunks).filter("NOT ragged"),
        _file_id="file_id",
        _row_no="row_no",
        **cast_exprs,
    )
