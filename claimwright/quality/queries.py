"""Data quality reports over a folder of input tables."""

from pyspark.sql import DataFrame, SparkSession

from claimwright.layers.policy_silver import active_policies
from claimwright.layers.views import current_gold
from claimwright.quality import (
    attrition,
    backlog,
    corrections,
    feed,
    files,
    loads,
    records,
)
from claimwright.sources.dataset import Dataset
from claimwright.sources.lake import Lake


def claims_csv_type_inference(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Infer column types per claim file to identify senders with type mismatches."""
    inferred_types = files.infer_column_types(Dataset(spark, sf_dir).claim_files.read())
    return Lake.for_results(spark).publish("inferred_schemas", inferred_types)


def claims_schema_drift_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report the columns added to or removed from each claim file's header."""
    return files.audit_headers(Dataset(spark, sf_dir).claim_files.read())


def claims_parse_failures(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quarantine claim lines and values that fail to parse, with their location and raw text."""
    failures = files.find_claim_parse_failures(Dataset(spark, sf_dir).claim_files)
    return Lake.for_results(spark).publish("claim_line_quarantine", failures)


def policy_parse_failures(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quarantine policy lines that are malformed or have an unparseable date or sum insured."""
    failures = files.find_policy_parse_failures(
        Dataset(spark, sf_dir).policy_files.read()
    )
    return Lake.for_results(spark).publish("policy_line_quarantine", failures)


def claim_file_redelivery_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report claim files skipped because of their path or loaded twice under different paths."""
    return files.audit_redeliveries(Dataset(spark, sf_dir).claim_files.read())


def claims_strict_validation(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quarantine bronze rows that fail any quality rule, with all failure reasons."""
    failures = records.find_strict_validation_failures(
        Dataset(spark, sf_dir).claims_bronze
    )
    return Lake.for_results(spark).publish("claims_quarantine", failures)


def policy_rejects(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Publish the raw policy rows dropped by cleaning and whether a valid version exists."""
    rejects = records.find_rejected_policies(Dataset(spark, sf_dir).policy_raw)
    return Lake.for_results(spark).publish("policy_rejects", rejects)


def claims_column_profile(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Profile nulls, distinct values, padding and length per claim column and arrival month."""
    return records.profile_columns(Dataset(spark, sf_dir).claims_bronze)


def claim_mix_drift(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Measure month-over-month distribution drift in claim types, hospitals and diagnoses."""
    columns = ["claim_type", "hospital_id", "diagnosis_code"]
    return feed.compute_distribution_drift(
        Dataset(spark, sf_dir).claims_bronze, columns
    )


def claim_arrival_delays(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report typical and maximum latency from record creation to landing, per arrival month."""
    return feed.compute_arrival_delays(Dataset(spark, sf_dir).claims_bronze)


def delivery_quality_scorecard(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count superseded, rejected and accepted records per delivered claim file."""
    return attrition.build_delivery_scorecard(Dataset(spark, sf_dir).claims_bronze)


def dedup_lost_claims(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find valid claims missing from silver because deduplication kept another same-day record."""
    return attrition.lost_claims(Dataset(spark, sf_dir).claims_bronze)


def layer_row_reconciliation(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Reconcile claim and policy row counts from the raw tables through to the enriched table."""
    dataset = Dataset(spark, sf_dir)
    return attrition.reconcile_layers(
        dataset.claims_bronze, dataset.policy_raw, dataset.period.today
    )


def claim_revision_history(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report the corrections made in each version of a claim."""
    return corrections.build_revision_history(Dataset(spark, sf_dir).claims_bronze)


def rejected_claim_recovery(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report whether and how quickly rejected claims were resubmitted as valid records."""
    return corrections.track_rejected_claim_recovery(
        Dataset(spark, sf_dir).claims_bronze
    )


def latest_claims_preview(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the ten most recently landed bronze rows as a post-load sanity check."""
    return loads.get_latest_arrivals(Dataset(spark, sf_dir).claims_bronze, 10)


def policy_load_history(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report policy loads per day, including days with no load."""
    return loads.build_load_history(Dataset(spark, sf_dir).policy_raw)


def freshness_gate_backlog(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report how long each claim delivery was blocked by missing or late policy loads."""
    dataset = Dataset(spark, sf_dir)
    return backlog.compute_delivery_waits(
        dataset.claims_bronze, dataset.policy_raw, dataset.period.now
    )


def policy_file_lineage(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Summarize the gold claims downstream of each policy file to assess a bad file's impact."""
    dataset = Dataset(spark, sf_dir)
    scored = current_gold(dataset, "source_file")
    return loads.build_file_lineage(
        dataset.policy_raw,
        active_policies(dataset.policy_raw, dataset.period.today),
        scored.withColumnRenamed("source_file", "claim_source_file"),
    )
