"""Approximate reports over a folder of input tables."""

from pyspark.sql import DataFrame, SparkSession

from claimwright.layers.versions import current_claims
from claimwright.sketches import distinct, distributions, membership
from claimwright.sources.dataset import Dataset
from claimwright.sources.lake import Lake


def approx_distinct_claimants(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate distinct claimants and policies per hospital."""
    return distinct.hospital_reach(Dataset(spark, sf_dir).claims_bronze)


def approx_rolling_claimants(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate daily and trailing 30-day distinct claimants from persisted daily sketches."""
    sketches = distinct.build_daily_sketches(Dataset(spark, sf_dir).claims_bronze)
    return distinct.estimate_rolling_claimants(
        Lake.for_results(spark).publish("daily_claimants", sketches)
    )


def approx_amount_quantiles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate median and tail amounts per claim type, for setting high-amount thresholds."""
    claims = current_claims(
        Dataset(spark, sf_dir).claims_bronze, "claim_type", "claim_amount"
    )
    return distributions.estimate_amount_quantiles(claims)


def approx_heavy_hitters(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find frequent IDs and codes: all that occur in at least 1% of rows, and none below 0.5%."""
    columns = ("customer_id", "policy_id", "hospital_id", "diagnosis_code")
    return distributions.find_heavy_hitters(
        Dataset(spark, sf_dir).claims_bronze, columns, 0.0075
    )


def approx_unknown_policy_screen(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find policy IDs referenced by claims but never loaded, using a persisted Bloom filter."""
    dataset = Dataset(spark, sf_dir)
    bloom_filter = membership.build_policy_bloom_filter(dataset.policy_raw)
    stored_filter = Lake.for_results(spark).publish("known_policy_filter", bloom_filter)
    return membership.screen_unknown_ids(dataset.claims_bronze, stored_filter)
