"""Claim fraud probability model trained on investigators' verdicts.

The model is a logistic regression. Its optimum is unique, so scores do not depend on how rows
are partitioned, and its coefficients are interpretable.
"""

import logging
from datetime import datetime

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, greatest, least, lit

from claimwright.fraud.verdicts import get_latest_verdicts
from claimwright.models.evaluation import compute_auc
from claimwright.models.features import build_behaviour_and_policy_features
from claimwright.operators.sieve import KeySieve, split_by_filters
from claimwright.sources.lake import Lake
from claimwright.storage import materialize

log = logging.getLogger(__name__)

# More claimants than this on one policy indicate a group plan rather than improper policy sharing.
_GROUP_PLAN_CLAIMANTS = 8


def build_model_inputs(bronze: DataFrame, policy_raw: DataFrame) -> DataFrame:
    """Return `claim_id` and the model's feature columns for the latest version of each claim."""
    features = build_behaviour_and_policy_features(bronze, policy_raw)
    excess = col("amount_excess")
    claimants = col("claimants")
    derived_cols = {
        "mild_excess": _ramp(excess, 0.0, 0.5),
        "strong_excess": _ramp(excess, 0.5, 1.5),
        "mild_burst": _ramp(col("burst"), 0.0, 0.8),
        "strong_burst": _ramp(col("burst"), 0.8, 1.6),
        "is_repeated": (col("repeats") > 0).cast("double"),
        "personal_activity": _ramp(col("activity"), 0.0, 3.5),
        "account_activity": _ramp(col("activity"), 3.5, 5.0),
        "slow_reporting": _ramp(col("delay"), 1.5, 3.5),
        "very_slow_reporting": _ramp(col("delay"), 3.5, 4.5),
        "is_lent_policy": claimants.between(2, _GROUP_PLAN_CLAIMANTS).cast("double"),
        "is_group_plan": (claimants > _GROUP_PLAN_CLAIMANTS).cast("double"),
    }
    passthrough_cols = ("no_policy", "not_holder", "not_covered", "share_of_sum")
    return features.withColumns(derived_cols).select(
        "claim_id", *derived_cols, *passthrough_cols
    )


def train(inputs: DataFrame, labels: DataFrame) -> PipelineModel:
    """Fit the model on the claims in `inputs` that have an `is_fraud` label in `labels`."""
    feature_cols = inputs.drop("claim_id").columns
    examples = inputs.join(labels, "claim_id").select(
        *feature_cols, expr("double(is_fraud) AS label")
    )
    # Add one all-zero example per class so the fit is defined with few labels or a single class.
    prior = inputs.sparkSession.range(0, 2, numPartitions=1).select(
        *(lit(0.0) for _ in feature_cols), col("id").cast("double")
    )
    stages = [
        VectorAssembler(inputCols=feature_cols, outputCol="features"),
        LogisticRegression(regParam=0.01, tol=1e-9),
    ]
    return Pipeline(stages=stages).fit(materialize(examples.union(prior)))


def score(model: PipelineModel, inputs: DataFrame) -> DataFrame:
    """Return `claim_id` and the predicted `fraud_probability` for each claim."""
    probability = vector_to_array(col("probability"))[1]
    return model.transform(inputs).select(
        "claim_id", probability.alias("fraud_probability")
    )


def train_and_score(
    lake: Lake, inputs: DataFrame, reviews: DataFrame, cutoff: datetime
) -> DataFrame:
    """Train on the reviews before `cutoff`, save the model and score all claims with it.

    Later reviews are used only for evaluation. The metrics are logged and written to
    `fraud_model_quality`.
    """
    inputs = materialize(inputs)
    labels = materialize(
        get_latest_verdicts(reviews.filter(col("reviewed_at") < cutoff))
    )
    claim_id = col("claim_id").cast(inputs.schema["claim_id"].dataType)
    reviewed_filter = KeySieve.of(reviews.select(claim_id)).stored()
    candidates, unreviewed = split_by_filters(inputs, reviewed_filter)
    model_path = lake.new_model_path("fraud")
    train(candidates, labels).save(model_path)

    training_ids = labels.select("claim_id", lit(True).alias("in_training"))
    model = PipelineModel.load(model_path)
    scored = score(model, candidates).join(training_ids, "claim_id", "left")
    scored = scored.unionByName(score(model, unreviewed), allowMissingColumns=True)
    scores = lake.publish(
        "fraud_scores",
        scored.select("claim_id", "in_training", "fraud_probability").fillna(False),
    )

    holdout_candidates, _ = split_by_filters(
        scores.filter("NOT in_training"), reviewed_filter
    )
    holdout = holdout_candidates.join(get_latest_verdicts(reviews), "claim_id")
    metrics = lake.publish(
        "fraud_model_quality", compute_auc(holdout, "fraud_probability")
    )
    log.info(
        "Fraud model %s on held-out verdicts: %s", model_path, metrics.first().asDict()
    )
    return scores


def _ramp(value: Column, low: float, high: float) -> Column:
    """Scale [low, high] to [0, 1] and clip, allowing piecewise-linear effects that saturate."""
    return least(greatest((value - low) / (high - low), lit(0.0)), lit(1.0))
