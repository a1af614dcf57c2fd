"""Fraud reports over a directory of input tables."""

from itertools import product

from pyspark.sql import DataFrame, SparkSession

from claimwright.fraud import duplicates, outliers, profiles, verdicts, worklists
from claimwright.functions.rules import FULL_HISTORY_RULES, STANDARD_RULES, FraudRules
from claimwright.layers.gold import with_fraud_flags
from claimwright.layers.versions import current_claims
from claimwright.layers.views import current_gold, unscored_view
from claimwright.operators.skew import HotKeys
from claimwright.schemas import CLAIMS_GOLD
from claimwright.sources.dataset import Dataset

# Thresholds to backtest: multiples of the customer's mean amount, and 30-day claim count limits.
_AMOUNT_FACTORS = (2, 3, 4, 5)
_COUNT_LIMITS = (2, 3, 5, 8)


def customer_rolling_metrics(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the customer's rolling 7, 30 and 90-day claim count and mean amount per claim."""
    bronze = Dataset(spark, sf_dir).claims_bronze
    claims = current_claims(bronze, "customer_id", "claim_amount", "claim_date")
    return profiles.compute_rolling_metrics(
        claims, (7, 30, 90), HotKeys.of(bronze, "customer_id")
    )


def gold_full_history_scoring(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score claims against the customer's full prior history, alongside the 30-day flag."""
    data = Dataset(spark, sf_dir)
    frame_days = [STANDARD_RULES.frame_days, FULL_HISTORY_RULES.frame_days]
    claims = unscored_view(
        data.claims_bronze, data.policy_raw, data.period.now, frame_days
    )
    scored_30d = with_fraud_flags(claims).withColumnRenamed(
        "fraud_flag", "fraud_flag_30d"
    )
    return with_fraud_flags(scored_30d, FULL_HISTORY_RULES).select(
        *CLAIMS_GOLD.names, "fraud_flag_30d"
    )


def fraud_rule_overlap(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the claim count and confirmed fraud rate per combination of triggered rules."""
    data = Dataset(spark, sf_dir)
    return verdicts.compute_rule_overlap(current_gold(data), data.claim_reviews)


def fraud_threshold_sweep(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Backtest a grid of rule thresholds against verdicts, reporting precision and recall."""
    data = Dataset(spark, sf_dir)
    candidates = [
        FraudRules(*thresholds)
        for thresholds in product(_AMOUNT_FACTORS, _COUNT_LIMITS)
    ]
    return verdicts.backtest_thresholds(
        current_gold(data), data.claim_reviews, candidates
    )


def investigation_queue(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the 20 highest-risk unreviewed flagged claims per day."""
    data = Dataset(spark, sf_dir)
    return worklists.build_daily_queue(
        current_gold(data), data.claim_reviews, per_day=20
    )


def audit_sample(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Draw a deterministic, weighted stratified sample: 10% of flagged claims, 1% of the rest."""
    return worklists.stratified_sample(current_gold(Dataset(spark, sf_dir)))


def hospital_risk_ranking(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rank hospitals with at least 20 claims by flagged rate."""
    scored_claims = current_gold(Dataset(spark, sf_dir), "hospital_id")
    return profiles.rank_hospitals(scored_claims, min_claims=20)


def customer_risk_profile(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Aggregate scored claims into one serving row per customer."""
    return profiles.build_customer_profiles(current_gold(Dataset(spark, sf_dir)))


def diagnosis_amount_outliers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find high-amount outliers per treatment, which a per-customer baseline can miss."""
    bronze = Dataset(spark, sf_dir).claims_bronze
    return outliers.find_peer_outliers(
        current_claims(bronze, *outliers.TREATMENT_KEYS, "claim_amount")
    )


def hospital_price_levels(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compare each hospital's prices with treatment baselines to detect systematic overbilling."""
    columns = ("hospital_id", *outliers.TREATMENT_KEYS, "claim_amount")
    return outliers.compute_price_levels(
        current_claims(Dataset(spark, sf_dir).claims_bronze, *columns)
    )


def duplicate_claim_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find exact duplicates billed under different claim ids, with the excess amount per group."""
    columns = ("customer_id", "hospital_id", "claim_date", "claim_amount")
    bronze = Dataset(spark, sf_dir).claims_bronze
    return duplicates.find_exact_duplicates(current_claims(bronze, *columns))


def near_duplicate_claims(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find claims resubmitted under a new id with a slightly changed date or amount."""
    columns = (
        "customer_id",
        "hospital_id",
        "diagnosis_code",
        "claim_date",
        "claim_amount",
    )
    bronze = Dataset(spark, sf_dir).claims_bronze
    return duplicates.find_near_duplicates(current_claims(bronze, *columns))
