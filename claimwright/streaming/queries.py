"""Streaming job entry points. Each reads the input directory and resumes from its checkpoint."""

from pyspark.sql import DataFrame, SparkSession

from claimwright.layers.policy_silver import active_policies
from claimwright.sources.dataset import Dataset
from claimwright.sources.lake import Lake
from claimwright.storage import materialize
from claimwright.streaming import (
    alerts,
    lateness,
    latest,
    monitors,
    resends,
    reviews,
    sessions,
)


def stream_claim_latest_state(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each claim's latest version and record count, regardless of arrival order."""
    return latest.track_latest_versions(
        *_open_bronze_stream(spark, sf_dir, "latest_claims")
    )


def stream_daily_totals(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return daily totals, retracting a claim's previous contribution when it is corrected."""
    return latest.track_daily_totals(
        *_open_bronze_stream(spark, sf_dir, "daily_totals")
    )


def stream_resend_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Deduplicate claim records, removing resends that per-delivery deduplication misses."""
    return resends.drop_resends(*_open_bronze_stream(spark, sf_dir, "resends"))


def stream_intake_windows(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return claim volumes and reject counts per ten-minute event-time window."""
    return monitors.monitor_intake(*_open_bronze_stream(spark, sf_dir, "intake"))


def stream_hospital_surges(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return hospitals with at least five claim records in a sliding seven-day window."""
    lake, records = _open_bronze_stream(spark, sf_dir, "hospital_surges")
    record_count = Dataset(spark, sf_dir).claims_bronze.count()
    return monitors.monitor_hospital_surges(
        lake, records, expected_records=record_count
    )


def stream_customer_sessions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Sessionize each customer's submissions with a 24-hour inactivity gap."""
    return sessions.track_sessions(
        *_open_bronze_stream(spark, sf_dir, "customer_sessions")
    )


def stream_coverage_alerts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return alerts for incoming claims that are not fully covered by an active policy."""
    dataset = Dataset(spark, sf_dir)
    active_policies_df = materialize(
        active_policies(dataset.policy_raw, dataset.period.today)
    )
    return alerts.alert_on_coverage(
        *_open_bronze_stream(spark, sf_dir, "coverage_alerts"), active_policies_df
    )


def stream_frequent_claim_alerts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return customers who trigger the frequent-claims rule, keeping state across batches."""
    return alerts.alert_on_frequent_claims(
        *_open_bronze_stream(spark, sf_dir, "frequent_claim_alerts")
    )


def stream_claim_review_join(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Join each review to its claim's submissions from the preceding thirty days."""
    dataset = Dataset(spark, sf_dir)
    lake = Lake.for_results(spark)
    tables = "claims_bronze", "claim_reviews"
    streams = (
        dataset.stream(table, lake.bookmark(f"reviewed_{table}")) for table in tables
    )
    return reviews.join_with_reviews(lake, *streams)


def stream_late_claims(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return claim records that arrived more than 24 hours behind the high watermark."""
    return lateness.route_late_records(
        *_open_bronze_stream(spark, sf_dir, "claims_late")
    ).select(
        "claim_id",
        "source_file",
        "landed_at",
        "created_timestamp",
        "high_mark",
        "hours_behind",
    )


def _open_bronze_stream(
    spark: SparkSession, sf_dir: str, consumer: str
) -> tuple[Lake, DataFrame]:
    lake = Lake.for_results(spark)
    return lake, Dataset(spark, sf_dir).stream("claims_bronze", lake.bookmark(consumer))
