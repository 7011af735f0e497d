"""Helpers to write job inputs, read job outputs and compare tables represented as lists of dicts."""

import math
import os
from collections import Counter
from collections.abc import Iterable
from datetime import UTC, datetime
from functools import cache
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

NOW = datetime(2025, 7, 1, tzinfo=UTC)


def sample_folder(name: str) -> Path:
    return Path(os.environ["TEST_DATA_DIR"]) / name


@cache
def schema_of(table: str) -> pa.Schema:
    return pq.read_schema(
        sample_folder("sf0.001") / f"{table}.parquet"
    ).remove_metadata()


def write_file(path: Path, table: str, rows: list[dict]) -> None:
    """Write rows to Parquet using a sample table's schema. Omitted columns default to null."""
    unknown_columns = {name for row in rows for name in row} - set(
        schema_of(table).names
    )
    assert not unknown_columns, f"{table} has no columns {unknown_columns}"
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(rows, schema_of(table)), path)


def write_tables(folder: Path, **tables: list[dict]) -> Path:
    for table, rows in tables.items():
        write_file(folder / f"{table}.parquet", table, rows)
    return folder


def read_table(folder: Path, table: str) -> list[dict]:
    return pq.read_table(folder / f"{table}.parquet").to_pylist()


class StoredTables:
    """Expose a folder's tables as attributes. Each access rereads the table, so the rows are safe to mutate."""

    def __init__(self, folder: Path):
        self._folder = folder

    def __getitem__(self, table: str) -> list[dict]:
        return read_table(self._folder, table)

    __getattr__ = __getitem__


def collect_rows(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def index_by(rows: DataFrame | list[dict], key: str, value: str | None = None) -> dict:
    """Map a unique key column to each row, or to the row's `value` column if given."""
    rows = collect_rows(rows) if isinstance(rows, DataFrame) else rows
    index = {row[key]: row if value is None else row[value] for row in rows}
    assert len(index) == len(rows), f"{key} is not unique"
    return index


def _to_comparable(value):
    if isinstance(value, dict):
        return tuple((name, _to_comparable(value[name])) for name in sorted(value))
    if isinstance(value, list | tuple):
        return tuple(map(_to_comparable, value))
    if isinstance(value, float):
        # Shift decimal ties off the rounding boundary so the result does not depend on summation order.
        return "nan" if math.isnan(value) else float(f"{value * (1 + 1e-12):.9g}")
    return value


def assert_same_rows(
    actual: DataFrame | list[dict], expected: DataFrame | list[dict]
) -> None:
    """Assert that two results contain the same rows, ignoring order but counting duplicates."""
    actual_counts, expected_counts = (
        Counter(
            map(
                _to_comparable,
                collect_rows(rows) if isinstance(rows, DataFrame) else rows,
            )
        )
        for rows in (actual, expected)
    )
    unexpected = sorted(actual_counts - expected_counts, key=repr)
    missing = sorted(expected_counts - actual_counts, key=repr)
    if unexpected or missing:
        raise AssertionError(
            f"{len(unexpected)} unexpected, e.g. {unexpected[:2]}\n{len(missing)} missing, e.g. {missing[:2]}"
        )


def assert_rows_match_ignoring_nulls(
    actual_df: DataFrame, expected: Iterable[dict]
) -> None:
    """Assert that rows match on the DataFrame's columns. Expected rows may have extra columns or omit null ones."""
    assert_same_rows(
        actual_df,
        [{name: row.get(name) for name in actual_df.columns} for row in expected],
    )


def assert_rows_appended(folder, base_folder, table, new_ids):
    """Assert that the output table is the unchanged base table plus exactly one row for each of `new_ids`."""
    base_rows = index_by(read_table(base_folder, table), "id")
    written_rows = index_by(read_table(folder, table), "id")
    assert new_ids and sorted(written_rows) == sorted([*base_rows, *new_ids])
    assert_same_rows(
        [written_rows[row_id] for row_id in base_rows], list(base_rows.values())
    )
