"""Machine learning jobs for lead conversion scoring and probabilistic record linkage."""

import json
from dataclasses import asdict
from datetime import UTC, datetime

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession

from crmweave.functions.sql import array_of, literal
from crmweave.jobs import job
from crmweave.operators import linkage, scoring
from crmweave.operators.candidates import (
    MATCH_FIELDS,
    Blocks,
    normalize_people,
    with_profile_ids,
)
from crmweave.operators.frames import with_columns, select_columns
from crmweave.session import run_concurrently
from crmweave.sources.storage import PathLike
from crmweave.sources.tables import DataPaths, Output, Tables

# Leads created before this cutoff have had enough time to convert, so they form the training set.
TRAINING_CUTOFF = datetime(2025, 1, 1, tzinfo=UTC)


@job
def lead_conversion_scores(
    spark: SparkSession,
    data: DataPaths,
    *,
    output: PathLike | None = None,
    history_end: datetime = TRAINING_CUTOFF,
) -> DataFrame:
    """Train a model on historical leads and predict the conversion probability of each newer lead.

    Writes the Spark ML model as ``conversion_model`` and scores with that saved copy, so the
    scores are reproducible. ``score_quality`` evaluates them on the newer leads with a known outcome.
    """
    leads = Tables(spark, data).live("leads")
    out = Output(spark, output)
    is_historical = f"coalesce(created_at < {literal(history_end)}, false)"
    training_data = leads.filter(f"{is_historical} AND converted IS NOT NULL")
    model_path = out.folder.publish(
        "conversion_model",
        lambda path: scoring.fit_conversion_model(training_data).save(path),
    )
    scored = scoring.score_leads(
        PipelineModel.load(model_path), leads.filter(f"NOT {is_historical}")
    )
    scores = out.write(
        "lead_scores", select_columns(scored, "id", "score", "converted")
    )
    out.write("score_quality", scoring.score_quality(scores))
    return scores


@job
def learned_match_confidence(
    spark: SparkSession,
    data: DataPaths,
    *,
    output: PathLike | None = None,
    apply_from: float = 0.95,
    placeholder_share: float = 0.01,
) -> DataFrame:
    """Score candidate matches between prospects and leads, so that only uncertain matches need review.

    Leads with identical values are deduplicated into one profile, reported with its lowest ``lead_id`` and the
    count ``equal_leads``; the output table ``lead_profiles`` lists them all. Any profile that shares a value with a
    prospect is a candidate, unless that value is a placeholder: far more frequent than most, and present in more
    than ``placeholder_share`` of the profiles. Placeholders require a second matching field, after which there is
    no limit on the profiles scored. Prospects that match leads only on a placeholder are written to
    ``ambiguous_prospects``, and ``placeholder_holders`` lists each placeholder's prospects and profiles.

    If that many profiles share two placeholders, a prospect with both gets one aggregate row for the block.
    It has no ``lead_id``, only the number of ``links`` and the ``crowd`` key under which ``placeholder_holders``
    lists the profiles. Profiles in the block that match on an additional field also get their own row.

    The model learns agreement weights for email, phone, name and company from the candidate pairs
    themselves, and is written as ``match_model.json``. A prospect's top candidate gets the decision
    ``apply`` if its confidence is at least ``apply_from`` and no other lead ties with it; all
    others get ``review``.
    """
    tables = Tables(spark, data)
    out = Output(spark, output)
    prospects, leads = run_concurrently(
        spark,
        lambda: normalize_people(tables["prospects"], "contact_email", "company_name"),
        lambda: out.write(
            "lead_profiles",
            with_profile_ids(
                normalize_people(tables.live("leads"), "email", "company")
            ),
        ),
    )
    profiles = leads.filter("id = profile_id")
    blocks = Blocks.of(prospects, profiles, placeholder_share)
    comparisons, _ = run_concurrently(
        spark,
        lambda: linkage.compare_candidates(prospects, profiles, blocks),
        lambda: out.write(
            "placeholder_holders",
            blocks.placeholder_holders().withColumnRenamed("id", "prospect_id"),
        ),
    )
    out.write("ambiguous_prospects", blocks.ambiguous(comparisons))
    model = linkage.fit_linkage_model(comparisons)
    out.folder.write_text("match_model.json", json.dumps(asdict(model), indent=2))
    # Each prospect-profile pair occurs at most once, so partitioning by prospect splits up a skewed block's pairs.
    rank_window = (
        "OVER (PARTITION BY id ORDER BY confidence DESC, match_id NULLS LAST, crowd)"
    )
    ranked = with_columns(
        with_columns(comparisons, confidence=model.confidence()),
        match_rank=f"row_number() {rank_window}",
        is_tied=f"crowd IS NOT NULL OR equal_rows > 1 OR confidence <=> lead(confidence) {rank_window}",
    )
    agreement_levels = array_of(map(literal, linkage.AGREEMENT_LEVELS))
    return select_columns(
        ranked,
        prospect_id="id",
        lead_id="match_id",
        equal_leads="equal_rows",
        match_rank="match_rank",
        confidence="confidence",
        decision=f"IF(match_rank = 1 AND NOT is_tied AND confidence >= {literal(apply_from)}, 'apply', 'review')",
        **{
            f"{field}_agreement": f"{agreement_levels}[{field}]"
            for field in MATCH_FIELDS
        },
        crowd="crowd",
        links="links",
    )
