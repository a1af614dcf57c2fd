"""Queries that train and apply models on a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession

from claimwright.fraud.verdicts import compute_rule_overlap
from claimwright.layers.versions import current_claims
from claimwright.layers.views import current_gold
from claimwright.models import amounts, fraud_probability, segments
from claimwright.models.anomalies import compute_anomaly_scores
from claimwright.models.calibration import calibrate_rules
from claimwright.models.features import build_behaviour_features
from claimwright.models.forecast import forecast_volumes
from claimwright.periods import start_of_day
from claimwright.sources.dataset import Dataset
from claimwright.sources.lake import Lake


def fraud_model_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Train and save a model on earlier verdicts, then predict each claim's fraud probability."""
    data = Dataset(spark, sf_dir)
    lake = Lake.for_results(spark)
    inputs = fraud_probability.build_model_inputs(data.claims_bronze, data.policy_raw)
    cutoff = start_of_day(data.period.holdout_start)
    return fraud_probability.train_and_score(lake, inputs, data.claim_reviews, cutoff)


def risk_score_calibration(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate fraud probability per rule combination for comparison with the fixed risk scores."""
    data = Dataset(spark, sf_dir)
    gold = current_gold(data)
    return calibrate_rules(compute_rule_overlap(gold, data.claim_reviews))


def claim_anomaly_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute an unsupervised anomaly score for each claim from claims data only."""
    return compute_anomaly_scores(
        build_behaviour_features(Dataset(spark, sf_dir).claims_bronze)
    )


def claim_amount_model(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Train and save a model on earlier claims, then predict the amount of each holdout claim."""
    data = Dataset(spark, sf_dir)
    claims = current_claims(
        data.claims_bronze, "claim_amount", "claim_date", *amounts.FACTORS
    )
    return amounts.train_and_predict(
        Lake.for_results(spark), claims, data.period.holdout_start
    )


def customer_segments(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cluster customers into five segments by claim behaviour."""
    bronze = Dataset(spark, sf_dir).claims_bronze
    claims = current_claims(bronze, "customer_id", "claim_amount", "hospital_id")
    return segments.segment_customers(
        Lake.for_results(spark), segments.aggregate_customer_claims(claims)
    )


def claim_volume_forecast(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Forecast daily claim counts per type four weeks ahead, alongside the actual counts."""
    data = Dataset(spark, sf_dir)
    claims = current_claims(data.claims_bronze, "claim_date", "claim_type")
    period = data.period
    return forecast_volumes(
        claims, period.training_start, period.holdout_start, days_ahead=28
    )
