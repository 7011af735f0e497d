"""Add normalized company and person name columns."""

from pyspark.sql import DataFrame

from crmweave.functions import names
from crmweave.functions.sql import quoted
from crmweave.operators.frames import with_columns


def with_normalized_company_names(df: DataFrame, column: str) -> DataFrame:
    """Add the normalized forms of the company name in ``column``. Missing forms are empty strings.

    For ``The Red Fox (UK) Limited``, ``stripped`` is ``red fox``, ``canonical`` is ``fox red``,
    ``legal_suffix`` is ``ltd`` and ``normalized`` is ``red fox ltd``.
    """
    words_df = with_columns(df, _words=names.split_company_name(quoted(column)))
    tokens_df = with_columns(
        words_df,
        _tokens=names.filter_company_tokens("_words"),
        legal_suffix=names.legal_suffix("_words"),
    )
    name_forms_df = with_columns(
        tokens_df,
        stripped=names.join_tokens("_tokens"),
        canonical=names.join_sorted_tokens("_tokens"),
    )
    normalized_expr = (
        "IF(legal_suffix = '', stripped, concat(stripped, ' ', legal_suffix))"
    )
    return with_columns(name_forms_df, normalized=normalized_expr).drop(
        "_words", "_tokens"
    )


def with_normalized_person_names(df: DataFrame) -> DataFrame:
    """Join the tokens of ``first_name`` and ``last_name`` into ``normalized`` (in order) and ``canonical`` (sorted)."""
    tokens_df = with_columns(
        df, _tokens=names.tokenize_person_name("first_name", "last_name")
    )
    return with_columns(
        tokens_df,
        normalized=names.join_tokens("_tokens"),
        canonical=names.join_sorted_tokens("_tokens"),
    ).drop("_tokens")
