"""Supported formats for user-specified record selections."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from crmweave.functions.sql import literal
from crmweave.operators.frames import (
    with_columns,
    create_literal_df,
    select_columns,
    require_columns,
)
from crmweave.sources.tables import Tables

Ids = int | Sequence[int]

# IDs keyed by table name, or a DataFrame or named table with ``table_name`` and ``id`` columns.
# The table name is optional for jobs that operate on a single table.
Selection = Ids | Mapping[str, Ids] | DataFrame | str

RECORD_KEY = ["table_name", "id"]


def resolve_selection(
    catalog: Tables, selection: Selection, default_table: str | None = None
) -> DataFrame:
    """Return the ``table_name`` and ``id`` of each selected record, preserving duplicates."""
    if isinstance(selection, str | DataFrame):
        df = catalog[selection] if isinstance(selection, str) else selection
        if default_table is not None and "table_name" not in df.columns:
            df = with_columns(df, table_name=literal(default_table))
        require_columns(df, RECORD_KEY)
        return select_columns(df, "table_name", id="bigint(id)")
    if not isinstance(selection, Mapping):
        if default_table is None:
            raise ValueError(
                'say which table the ids belong to, as in {"leads": [7, 9]}'
            )
        selection = {default_table: selection}
    record_keys = (
        (name, key)
        for name, ids in selection.items()
        for key in ([ids] if isinstance(ids, int) else ids)
    )
    return create_literal_df(catalog.spark, record_keys, "table_name string, id bigint")
