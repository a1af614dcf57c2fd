"""KPI reports over a folder of input tables."""

from pyspark.sql import DataFrame, SparkSession

from claimwright.layers.kpi import daily_kpi
from claimwright.layers.views import (
    current_gold,
    gold_view,
    gold_view_at_close,
    merged_view,
    build_duplicate_key_filters,
)
from claimwright.operators.skew import scale_shuffle_partitions
from claimwright.reporting import dashboards, development, restatement
from claimwright.sources.dataset import Dataset
from claimwright.sources.lake import Lake


def fraud_kpi_cube(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Publish the dashboard cube: KPIs by month, claim type and fraud flag, with all subtotals."""
    dataset = Dataset(spark, sf_dir)
    scored = current_gold(dataset, "claim_type")
    return Lake.for_results(spark).publish("kpi_cube", dashboards.kpi_cube(scored))


def daily_kpi_anomalies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Flag days whose claim count deviates from the recent baseline for the same weekday."""
    return dashboards.detect_daily_anomalies(
        merged_view(Dataset(spark, sf_dir).claims_bronze)
    )


def gold_flag_changes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return claims whose fraud flag has changed since the previous close."""
    return restatement.find_flag_changes(
        *_get_previous_and_current_gold(Dataset(spark, sf_dir))
    )


def kpi_restatement(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Restate the daily KPIs published at the previous close using current data."""
    dataset = Dataset(spark, sf_dir)
    lake = Lake.temporary(spark)
    with scale_shuffle_partitions(dataset.claims_bronze, dataset.policy_raw):
        old_kpi, new_kpi = map(daily_kpi, _get_previous_and_current_gold(dataset))
        restatement.published_kpi(lake).replace(old_kpi)
        return restatement.restate_kpi(lake, new_kpi)


def claim_development_triangle(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build the monthly claim development triangle, which shows how incomplete recent KPIs are."""
    return development.build_development_triangle(Dataset(spark, sf_dir).claims_bronze)


def claim_reserve_estimates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate the incurred but not reported (IBNR) reserve for each treatment month."""
    dataset = Dataset(spark, sf_dir)
    triangle = development.build_development_triangle(dataset.claims_bronze)
    return development.estimate_reserves(triangle, dataset.period.today)


def _get_previous_and_current_gold(dataset: Dataset) -> tuple[DataFrame, DataFrame]:
    bronze = dataset.claims_bronze
    policy_raw = dataset.policy_raw
    duplicate_filters = build_duplicate_key_filters(bronze)
    return (
        gold_view_at_close(
            bronze, policy_raw, dataset.period.previous_close, duplicate_filters
        ),
        gold_view(bronze, policy_raw, dataset.period.now, rivals=duplicate_filters),
    )
