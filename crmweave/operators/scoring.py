"""Predict lead conversion probability with a Spark ML model trained on labelled leads."""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame

from crmweave.functions.sql import struct_of
from crmweave.functions.text import folded
from crmweave.operators.frames import aggregate, with_columns, select_columns, union_all
from crmweave.sources.storage import materialize

CATEGORICAL_FEATURES = ("lead_source", "industry", "title", "country")
NUMERIC_FEATURES = ("number_of_employees", "annual_revenue")

# Feature hashing needs no fitted vocabulary and handles unseen categories.
NUM_HASHED_FEATURES = 2**14

# L2 regularization strength, in units of leads. Limits the influence of rare values.
PRIOR_STRENGTH = 4.0

# Number of score buckets used to compute AUC.
_SCORE_STEPS = 100_000


def _build_feature_exprs() -> dict[str, str]:
    """Build the feature expressions.

    Numeric features span orders of magnitude, so they are log-transformed. Each has a missing-value indicator.
    """
    feature_exprs = {
        f"_{name}": f"coalesce({folded(name)}, '')" for name in CATEGORICAL_FEATURES
    }
    for name in NUMERIC_FEATURES:
        feature_exprs[f"_log_{name}"] = (
            f"round(log1p(greatest(CAST({name} AS double), 0D)), 1)"
        )
        feature_exprs[f"_no_{name}"] = f"CAST({name} IS NULL AS double)"
    return feature_exprs


def fit_conversion_model(labelled_df: DataFrame) -> PipelineModel:
    """Fit a logistic regression on leads with a known ``converted`` label.

    Identical examples are aggregated into weighted rows so the optimizer does not scan every
    lead on each iteration. One synthetic example per class keeps the model well defined when
    the training data is empty or has a single class.
    """
    feature_exprs = _build_feature_exprs()
    synthetic_df = labelled_df.sparkSession.range(2, numPartitions=1).selectExpr(
        "id = 1 AS converted"
    )
    training_df = union_all(
        [
            select_columns(
                labelled_df, *CATEGORICAL_FEATURES, *NUMERIC_FEATURES, "converted"
            ),
            synthetic_df,
        ]
    )
    examples_df = select_columns(
        training_df, label="CAST(converted AS double)", **feature_exprs
    )
    weighted_df = materialize(
        aggregate(examples_df, examples_df.columns, weight="count(*)")
    )
    total_weight = weighted_df.selectExpr("sum(weight)").first()[0]
    hasher = FeatureHasher(
        inputCols=list(feature_exprs),
        outputCol="features",
        numFeatures=NUM_HASHED_FEATURES,
    )
    regression = LogisticRegression(
        weightCol="weight",
        regParam=PRIOR_STRENGTH / total_weight,
        standardization=False,
        family="binomial",
        tol=1e-4,
    )
    return Pipeline(stages=[hasher, regression]).fit(weighted_df)


def score_leads(model: PipelineModel, leads_df: DataFrame) -> DataFrame:
    """Add a ``score`` column with the predicted conversion probability, from 0 to 1."""
    predictions_df = model.transform(with_columns(leads_df, **_build_feature_exprs()))
    return select_columns(
        predictions_df.withColumn("score", vector_to_array("probability")[1]),
        *leads_df.columns,
        "score",
    )


def score_quality(scored_df: DataFrame) -> DataFrame:
    """Return one row of evaluation metrics for the labelled leads: AUC, calibration and Brier score."""
    labelled_df = with_columns(
        scored_df.filter("converted IS NOT NULL"), step=f"floor(score * {_SCORE_STEPS})"
    )
    buckets_df = aggregate(
        labelled_df,
        ["step"],
        won="count_if(converted)",
        lost="count_if(NOT converted)",
        scores="sum(score)",
        squared_error="sum(pow(score - CAST(converted AS double), 2))",
    )
    # Each positive outranks the negatives in lower buckets; negatives in its own bucket are ties and count as half.
    sorted_buckets_expr = "sort_array(collect_list(struct(step, won, lost)))"
    merge_expr = struct_of(
        pairs="sofar.pairs + here.won * (sofar.below + here.lost / 2)",
        below="sofar.below + here.lost",
    )
    concordance_expr = f"aggregate({sorted_buckets_expr}, {struct_of(pairs='0D', below='0D')}, (sofar, here) -> {merge_expr})"
    return aggregate(
        buckets_df,
        [],
        labelled="coalesce(sum(won + lost), 0)",
        auc=f"try_divide({concordance_expr}.pairs, CAST(sum(won) AS double) * sum(lost))",
        mean_score="sum(scores) / sum(won + lost)",
        converted_share="sum(won) / sum(won + lost)",
        brier_score="sum(squared_error) / sum(won + lost)",
    )
