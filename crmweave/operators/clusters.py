"""Cluster spelling variants of the same company or person name.

Both operators take records from any number of tables, cluster each ``table_name`` independently, and
return one row per clustered record with ``CLUSTER_COLUMNS``, its ``id`` and its ``name``.
Variants that differ only in case or surrounding whitespace do not form a cluster.
"""

from pyspark.sql import DataFrame

from crmweave.functions import names
from crmweave.functions.sql import first_matching_label
from crmweave.functions.text import fully_folded, concat_with_space, trim_whitespace
from crmweave.operators.frames import (
    aggregate,
    with_columns,
    with_columns_no_inline,
    select_columns,
)
from crmweave.operators.keyed import (
    join_salted,
    collect_salts_expr,
    top_n_per_key,
    with_group_aggregates,
)
from crmweave.sources.storage import materialize

CLUSTER_COLUMNS = (
    "table_name",
    "tier",
    "cluster_key",
    "cluster_records",
    "cluster_names",
    "first_id",
)

# Phonetic matches must also share at least this many tokens and have a token Jaccard similarity of at least 0.5.
MIN_SHARED_TOKENS = 2

_CASEFOLDED_NAMES_DIFFER = "min(least_fold) <> max(greatest_fold)"


def _get_name_variants(
    records: DataFrame, variant_column: str, form_expr: str
) -> DataFrame:
    """Return one row per table and name variant with a non-empty ``form``, normalizing only distinct variants."""
    variants = aggregate(
        records,
        ["table_name", variant_column],
        records="count(*)",
        first_id="min(id)",
        record_salts=collect_salts_expr("id"),
    )
    return with_columns_no_inline(variants, form=form_expr).filter("form <> ''")


def _aggregate_by_form(
    variants: DataFrame, variant_column: str, name_expr: str
) -> DataFrame:
    return aggregate(
        with_columns(variants, fold=fully_folded(name_expr)),
        ["form", "table_name"],
        records="sum(records)",
        names="count(*)",
        first_id="min(first_id)",
        first_spelling=f"min({name_expr})",
        least_fold="min(fold)",
        greatest_fold="max(fold)",
        spelling_salts=collect_salts_expr(variant_column),
    )


def _with_lexical_tiers(forms: DataFrame) -> DataFrame:
    """Assign a tier to forms whose variants differ in legal suffixes, then to those that differ in token order."""
    unassigned_name_expr = "IF(least_fold = greatest_fold, least_fold, NULL)"
    is_reordered = f"min({unassigned_name_expr}) <> max({unassigned_name_expr})"
    flagged = with_group_aggregates(
        forms,
        ["canonical", "table_name"],
        "form",
        "reordered",
        "left",
        reordered=is_reordered,
    )
    tier = first_matching_label(
        suffix_stripped="least_fold <> greatest_fold", canonical_reorder="reordered"
    )
    return with_columns(flagged, tier=tier)


def _with_phonetic_tier(forms: DataFrame) -> DataFrame:
    """Assign the phonetic tier to remaining forms that share enough tokens with their phonetic block's anchor.

    The anchor is the form whose variant sorts first. Comparing only against it keeps the cost linear in block size.
    """
    block_keys = ["phonetic", "table_name"]
    block_aggs = {
        "anchor": "min_by(form, first_spelling)",
        "varied": _CASEFOLDED_NAMES_DIFFER,
    }
    with_anchors = with_group_aggregates(
        forms, block_keys, "form", "phonetic <> '' AND varied", "left", **block_aggs
    )
    form_tokens = "split(form, ' ')"
    anchor_tokens = "split(anchor, ' ')"
    shared_count = f"size(array_intersect({form_tokens}, {anchor_tokens}))"
    is_similar = f"{shared_count} >= {MIN_SHARED_TOKENS} AND 2 * {shared_count} >= size(array_union({form_tokens}, {anchor_tokens}))"
    return with_columns(
        with_anchors, tier=f"coalesce(tier, IF({is_similar}, 'phonetic_match', NULL))"
    )


def _assign_cluster_members(
    records: DataFrame,
    variants: DataFrame,
    clustered_forms: DataFrame,
    variant_column: str,
) -> DataFrame:
    """Propagate cluster assignments from normalized forms to their name variants, and then to the records."""
    variant_forms = variants.drop("records", "first_id")
    variant_clusters = join_salted(
        variant_forms,
        clustered_forms,
        ["form", "table_name"],
        variant_column,
        "spelling_salts",
    )
    record_variants = select_columns(records, "table_name", "id", variant_column)
    members = join_salted(
        record_variants,
        variant_clusters,
        [variant_column, "table_name"],
        "id",
        "record_salts",
    )
    return select_columns(members, *CLUSTER_COLUMNS, "id", "name")


def cluster_companies(records: DataFrame) -> DataFrame:
    """Cluster records by company ``name`` in three tiers, each applied to the names that are still unmatched.

    ``suffix_stripped`` ignores legal suffixes and filler words, ``canonical_reorder`` also ignores token
    order, and ``phonetic_match`` tolerates spelling differences. Matches are not transitive.
    """
    variants = _get_name_variants(records, "name", names.normalize_company_name("name"))
    forms = _aggregate_by_form(variants, "name", "name")
    forms = _with_lexical_tiers(
        materialize(
            with_columns(forms, canonical=names.join_sorted_tokens("split(form, ' ')"))
        )
    )
    phonetic_expr = (
        f"IF(tier IS NULL AND contains(form, ' '), {names.phonetic_key('form')}, NULL)"
    )
    matched_forms = _with_phonetic_tier(
        materialize(with_columns(forms, phonetic=phonetic_expr))
    ).filter("tier IS NOT NULL")
    cluster_key = "CASE tier WHEN 'suffix_stripped' THEN form WHEN 'canonical_reorder' THEN canonical ELSE phonetic END"
    matched_forms = with_columns(matched_forms, cluster_key=cluster_key)

    group_keys = ["cluster_key", "tier", "table_name"]
    cluster_aggs = {
        "cluster_records": "sum(records)",
        "cluster_names": "sum(names)",
        "first_id": "min(lowest_id)",
    }
    form_counts = select_columns(
        matched_forms,
        *group_keys,
        "form",
        "records",
        "names",
        "spelling_salts",
        lowest_id="first_id",
    )
    clustered_forms = with_group_aggregates(
        form_counts, group_keys, "form", "cluster_names > 1", **cluster_aggs
    )
    return _assign_cluster_members(records, variants, clustered_forms, "name")


def cluster_people(records: DataFrame) -> DataFrame:
    """Cluster records whose ``first_name`` and ``last_name`` differ in titles, punctuation or order."""
    # Use a struct as the join key so that names with a null part still match.
    records = with_columns(records, spelling="struct(first_name, last_name)")
    name_parts = ("spelling.first_name", "spelling.last_name")
    name_expr = trim_whitespace(concat_with_space(*name_parts))
    variants = _get_name_variants(
        records, "spelling", names.canonicalize_person_name(*name_parts)
    )
    clusters = select_columns(
        _aggregate_by_form(variants, "spelling", name_expr).filter(
            "least_fold <> greatest_fold"
        ),
        "table_name",
        "form",
        "first_id",
        "spelling_salts",
        tier="'normalized_person'",
        cluster_key="form",
        cluster_records="records",
        cluster_names="names",
    )
    return _assign_cluster_members(
        records, with_columns(variants, name=name_expr), clusters, "spelling"
    )


def get_largest_clusters(
    members: DataFrame, max_clusters: int, max_variants: int
) -> DataFrame:
    """Return each table's ``max_clusters`` largest clusters, with ``cluster_rank`` and the first ``max_variants`` names."""
    variants = select_columns(members, *CLUSTER_COLUMNS, "name").distinct()
    top_variants = top_n_per_key(
        variants, ["cluster_key", "tier", "table_name"], "name", max_variants, "place"
    )
    clusters = aggregate(
        top_variants, CLUSTER_COLUMNS, variants="sort_array(collect_list(name))"
    )
    return top_n_per_key(
        clusters,
        ["table_name"],
        "cluster_records DESC, tier, cluster_key",
        max_clusters,
        "cluster_rank",
    )
