"""Standalone pipeline steps that read a folder of input tables and write to a temporary lake."""

from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from claimwright.layers import (
    claims_bronze,
    claims_silver,
    policy_bronze,
    policy_silver,
)
from claimwright.layers.enriched import merge_enriched
from claimwright.layers.export import Export
from claimwright.layers.freshness import forecast_freshness
from claimwright.layers.gold import write_gold
from claimwright.layers.incremental import refresh_gold_incrementally
from claimwright.layers.kpi import refresh_kpi
from claimwright.layers.loads import apply_quarterly_loads
from claimwright.layers.versions import get_current_policies
from claimwright.layers.views import current_gold
from claimwright.operators.skew import scale_shuffle_partitions
from claimwright.periods import end_of_day, make_run_id
from claimwright.sources.dataset import Dataset
from claimwright.sources.lake import Lake

# A date by which all current policies will have expired.
_FAR_FUTURE_DATE = date(2040, 1, 1)


def claims_bronze_ingest(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Stream all claim files into bronze and return it, quarantining files with changed headers."""
    lake = Lake.temporary(spark)
    landing = Dataset(spark, sf_dir).claim_files
    try:
        claims_bronze.ingest_claims(lake, landing)
    except claims_bronze.HeaderChangedError:
        claims_bronze.quarantine_rejected_files(lake)
        claims_bronze.ingest_claims(lake, landing)
    return lake.claims_bronze.read()


def claims_header_recovery(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Add two columns to bronze and return the quarantined rows recovered by column name."""
    lake = Lake.temporary(spark)
    landing = Dataset(spark, sf_dir).claim_files
    claims_bronze.ingest_claims(lake, landing, set_aside_changed=True)
    return claims_bronze.recover_quarantined_files(
        lake, landing, ["channel", "provider_id"]
    )


def policy_bronze_load(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the daily policy load and return the rows appended to the raw policy table."""
    dataset = Dataset(spark, sf_dir)
    lake = Lake.temporary(spark)
    lake.policy_raw.append(dataset.policy_raw)
    return policy_bronze.load_policies(lake, dataset.policy_files, dataset.period.now)


def policy_folder_backfill(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Backfill all dated policy folders and return the rows appended to the raw policy table."""
    dataset = Dataset(spark, sf_dir)
    lake = Lake.temporary(spark)
    lake.policy_raw.append(dataset.policy_raw)
    return policy_bronze.backfill_policies(
        lake, dataset.policy_files, dataset.period.now.time()
    )


def claims_silver_stream(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Stream bronze, deduplicating within each delivery, and return silver and rejects."""
    dataset = Dataset(spark, sf_dir)
    lake = Lake.temporary(spark)
    bronze = dataset.stream("claims_bronze", lake.bookmark("claims_silver"))
    claims_silver.stream_silver(lake, bronze, dataset.period.now)
    return claims_silver.read_silver_and_rejects(lake)


def claims_silver_backfill(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rebuild and return silver and rejects from all of bronze, deduplicating across deliveries."""
    dataset = Dataset(spark, sf_dir)
    lake = Lake.temporary(spark)
    claims_silver.backfill_silver(lake, dataset.claims_bronze, dataset.period.now)
    return claims_silver.read_silver_and_rejects(lake)


def policy_silver_refresh(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rebuild the active and inactive policy tables from the raw rows and return their union."""
    dataset = Dataset(spark, sf_dir)
    lake = Lake.temporary(spark)
    policy_silver.rebuild_policy_tables(lake, dataset.policy_raw, dataset.period.today)
    return policy_silver.read_stored_policies(lake)


def policy_incremental_refresh(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply changes since the previous close and return each policy with its `change_kind`."""
    dataset = Dataset(spark, sf_dir)
    lake = Lake.temporary(spark)
    raw = dataset.policy_raw
    period = dataset.period
    run_id = make_run_id(dataset.period.now)
    is_new = col("ingestion_date") >= end_of_day(period.previous_close)
    policy_silver.rebuild_policy_tables(
        lake, raw.filter(~is_new), period.previous_close
    )
    changes = policy_silver.update_policy_tables(
        lake, raw.filter(is_new), period.today, run_id
    )
    change_kinds = changes.select("policy_id", "change_kind")
    policies = policy_silver.read_stored_policies(lake).join(
        change_kinds, "policy_id", "left"
    )
    return policies.fillna({"change_kind": "unchanged"})


def policy_freshness_gate(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Evaluate the freshness check for today, tomorrow and a date after all policies expire."""
    dataset = Dataset(spark, sf_dir)
    policies = get_current_policies(
        dataset.policy_raw, "policy_end_date", "ingestion_date"
    )
    today = dataset.period.today
    return forecast_freshness(
        policies, [today, today + timedelta(days=1), _FAR_FUTURE_DATE]
    )


def claims_policy_merge(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return claims enriched with policy, coverage, quality and lineage columns after one run."""
    dataset = Dataset(spark, sf_dir)
    lake = Lake.temporary(spark)
    with scale_shuffle_partitions(dataset.claims_bronze, dataset.policy_raw):
        refined = claims_silver.refine_claims(dataset.claims_bronze, dataset.period.now)
        silver = lake.claims_silver.append(refined.filter("is_valid"))
        active = policy_silver.active_policies(dataset.policy_raw, dataset.period.today)
        merge_enriched(
            lake, silver, active, dataset.period.now, make_run_id(dataset.period.now)
        )
    return lake.claims_enriched.read()


def claims_successive_upserts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Upsert each quarterly batch in order into a table keyed by claim id and return it."""
    return apply_quarterly_loads(
        Lake.temporary(spark), Dataset(spark, sf_dir).claims_bronze
    )


def claims_gold_scoring(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the gold table after one run: 30-day customer metrics, fraud flag and risk score."""
    dataset = Dataset(spark, sf_dir)
    lake = Lake.temporary(spark)
    run_id = make_run_id(dataset.period.now)
    write_gold(lake, current_gold(dataset), run_id)
    gold = lake.claims_gold.read()
    Export(spark, lake.path("export")).add_gold(gold, run_id)
    return gold


def gold_incremental_refresh(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build gold as of the previous close, then apply later claims and policies incrementally."""
    dataset = Dataset(spark, sf_dir)
    lake = Lake.temporary(spark)
    period = dataset.period
    export = Export(spark, lake.path("export"))
    cutoff = end_of_day(period.previous_close)
    silver = claims_silver.refine_claims(dataset.claims_bronze, period.now).filter(
        "is_valid"
    )
    initial_claims, new_claims = lake.claims_silver.stage_split(
        silver, col("landed_at") < cutoff
    )
    for valid_claims, policy_raw, run_date in (
        (
            initial_claims,
            dataset.policy_raw.filter(col("ingestion_date") < cutoff),
            period.previous_close,
        ),
        (new_claims, dataset.policy_raw, period.today),
    ):
        lake.policy_active.replace(policy_silver.active_policies(policy_raw, run_date))
        lake.claims_silver.append(valid_claims)
        refresh_gold_incrementally(
            lake, export, datetime.combine(run_date, period.now.timetz())
        )
    return lake.claims_gold.read().drop("ingestion_time")


def claims_daily_kpi(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Export and return the claim count, amount and fraud cases per treatment date."""
    dataset = Dataset(spark, sf_dir)
    lake = Lake.temporary(spark)
    export = Export(spark, lake.path("export"))
    lake.gold_snapshot.replace(current_gold(dataset))
    export.replace_kpi(refresh_kpi(lake))
    return export.read_kpi()


def gold_serving_export(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the export folders' contents per day after two runs and a retry of the second."""
    dataset = Dataset(spark, sf_dir)
    lake = Lake.temporary(spark)
    export = Export(spark, lake.path("export"))
    gold = lake.gold_snapshot.replace(current_gold(dataset))
    kpi = refresh_kpi(lake)
    now = dataset.period.now
    for run_time in (now - timedelta(minutes=10), now, now):
        export.add_gold(gold, make_run_id(run_time))
        export.replace_kpi(kpi)
    return export.daily_contents()
