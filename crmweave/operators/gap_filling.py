"""Suggest values for a table's empty fields by fuzzy matching names against another table."""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from crmweave.functions.sql import array_of, literal, quoted, struct_of
from crmweave.functions.trigrams import trigrams
from crmweave.operators.frames import (
    aggregate,
    with_columns_no_inline,
    select_columns,
    union_all,
)
from crmweave.operators.keyed import salted_lookup
from crmweave.operators.similarity import find_similar_pairs
from crmweave.session import run_concurrently
from crmweave.sources.storage import materialize

_IS_POPULATED = "coalesce(trim(value) <> '', false)"
_FILL_KEYS = ["form", "column_name"]


def _cells(
    df: DataFrame, key_expr: str, column_mapping: Mapping[str, str]
) -> DataFrame:
    """Unpivot to one string ``value`` per ``id`` and ``column_name``, skipping rows with a null match key (``form``)."""
    cell_structs = (
        struct_of(column_name=literal(name), value=f"string({quoted(source_column)})")
        for name, source_column in column_mapping.items()
    )
    keyed_df = with_columns_no_inline(df, _form=key_expr).filter("_form IS NOT NULL")
    return keyed_df.selectExpr(
        "id", "_form AS form", f"inline({array_of(cell_structs)})"
    )


def find_fill_values(
    target_df: DataFrame,
    target_key_expr: str,
    external_df: DataFrame,
    external_key_expr: str,
    column_mapping: Mapping[str, str],
    threshold: float,
) -> DataFrame:
    """Return one row per matched target ``id`` and each ``column_name`` mapped to an external column.

    Rows match if ``target_key_expr`` and ``external_key_expr`` have a trigram similarity of at least
    ``threshold``. For a null or blank value, ``offer`` holds the ``similarity``, ``id`` and ``value``
    of the most similar external row with a value, preferring the oldest on ties; otherwise it is null.

    Only distinct match keys are compared, and each yields one suggestion per column. A placeholder
    repeated on both sides therefore costs no more than any other name.
    """
    external_cells_df = _cells(external_df, external_key_expr, column_mapping)
    target_cells_df, suggestions_df = run_concurrently(
        target_df.sparkSession,
        lambda: materialize(
            select_columns(
                _cells(target_df, target_key_expr, {c: c for c in column_mapping}),
                "id",
                *_FILL_KEYS,
                is_filled=_IS_POPULATED,
            )
        ),
        lambda: materialize(
            aggregate(
                external_cells_df,
                _FILL_KEYS,
                first=f"min(IF({_IS_POPULATED}, struct(id, value), NULL))",
            )
        ),
    )
    distinct_keys_df = select_columns(
        union_all([target_cells_df, suggestions_df]), "form"
    ).distinct()
    fuzzy_matches_df = find_similar_pairs(
        distinct_keys_df, "form", threshold, inclusive=True
    ).selectExpr(
        "stack(2, a.form, b.form, b.form, a.form) AS (own_form, form)",
        "exact_similarity AS similarity",
    )
    exact_matches_df = select_columns(
        distinct_keys_df.filter(f"size({trigrams('form')}) > 0"),
        "form",
        own_form="form",
        similarity="1D",
    )
    best_suggestions_df = aggregate(
        fuzzy_matches_df.unionByName(exact_matches_df).join(suggestions_df, "form"),
        ["own_form", "column_name"],
        offer="min_by(struct(similarity, first.*), IF(first IS NULL, NULL, struct(-similarity, first.id)))",
    )
    matched_df = salted_lookup(
        target_cells_df,
        best_suggestions_df.withColumnRenamed("own_form", "form"),
        _FILL_KEYS,
        "id",
        "inner",
    )
    return select_columns(
        matched_df, "id", "column_name", offer="IF(is_filled, NULL, offer)"
    )
