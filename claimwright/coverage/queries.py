"""Coverage reports over a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession

from claimwright.coverage import continuity, history, limits, mismatches
from claimwright.coverage.continuity import PERIOD
from claimwright.layers.versions import current_claims, get_current_policies
from claimwright.operators.skew import HotKeys
from claimwright.sources.dataset import Dataset
from claimwright.sources.lake import Lake


def policy_version_history(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Publish the SCD Type 2 policy history table, with one row per change of terms."""
    versions = history.build_version_history(Dataset(spark, sf_dir).policy_raw)
    return Lake.for_results(spark).publish("policy_history", versions)


def claims_policy_as_of(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Evaluate each claim's coverage against the policy version as of its landing time."""
    data = Dataset(spark, sf_dir)
    return history.evaluate_coverage_as_of_ingestion(
        data.claims_bronze, data.policy_raw
    )


def late_arriving_policies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find policies whose claims landed first, causing stale joins the freshness check misses."""
    data = Dataset(spark, sf_dir)
    return history.find_late_arriving_policies(data.claims_bronze, data.policy_raw)


def customer_coverage_spans(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each customer's continuous coverage spans and the lapses between them."""
    policies = get_current_policies(
        Dataset(spark, sf_dir).policy_raw, "customer_id", *PERIOD
    )
    return continuity.build_coverage_spans(policies)


def claims_on_new_cover(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find claims in the first 30 days of new coverage, a possible sign of adverse selection."""
    bronze = Dataset(spark, sf_dir).claims_bronze
    claims = current_claims(bronze, "customer_id", "claim_date", "claim_amount")
    spans = customer_coverage_spans(spark, sf_dir)
    return continuity.find_early_claims(
        claims, spans, HotKeys.of(bronze, "customer_id")
    )


def policy_renewal_chains(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Trace renewals across policy ids to find each policy's original coverage start date."""
    policy_raw = Dataset(spark, sf_dir).policy_raw
    policies = get_current_policies(policy_raw, "customer_id", *PERIOD)
    return continuity.build_renewal_chains(
        policies, HotKeys.of(policy_raw, "customer_id")
    )


def policies_in_force_daily(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return daily claim counts with the number of policies and total sum insured in force."""
    data = Dataset(spark, sf_dir)
    return continuity.compute_daily_exposure(
        current_claims(data.claims_bronze, "claim_date"),
        get_current_policies(data.policy_raw, *PERIOD, "sum_insured"),
    )


def outside_policy_causes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Classify claims without active coverage by cause: bad data, coverage gap or later expiry."""
    data = Dataset(spark, sf_dir)
    return mismatches.classify_uncovered_claims(
        data.claims_bronze, data.policy_raw, data.period.today
    )


def claim_owner_mismatch(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find claimants who are not the current policyholder."""
    data = Dataset(spark, sf_dir)
    return mismatches.find_owner_mismatches(data.claims_bronze, data.policy_raw)


def uncovered_claim_reassignment(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Suggest another of the customer's policies for claims their own policy does not cover."""
    data = Dataset(spark, sf_dir)
    return mismatches.suggest_reassignments(data.claims_bronze, data.policy_raw)


def policy_id_repair(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Suggest repairs for unmatched policy ids on claims by normalizing case and padding."""
    data = Dataset(spark, sf_dir)
    return mismatches.suggest_policy_id_repairs(data.claims_bronze, data.policy_raw)


def policy_limit_exhaustion(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compare each policy's running total of covered claims with its sum insured."""
    data = Dataset(spark, sf_dir)
    return limits.compute_limit_usage(data.claims_bronze, data.policy_raw)
