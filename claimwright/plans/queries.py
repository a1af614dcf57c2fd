"""Queries that run the scheduled pipelines from a folder of input tables into a temporary lake."""

import logging
from datetime import datetime
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, lit

from claimwright.functions.times import utc_date
from claimwright.layers.claims_bronze import import_history
from claimwright.layers.export import Export
from claimwright.layers.freshness import StalePoliciesError
from claimwright.layers.kpi import refresh_kpi
from claimwright.layers.loads import split_deliveries
from claimwright.layers.policy_silver import (
    active_policies,
    rebuild_policy_tables,
    read_stored_policies,
)
from claimwright.periods import end_of_day, make_run_id
from claimwright.plans import upkeep
from claimwright.plans.claims_run import bronze_to_gold, bronze_to_silver, run_claims
from claimwright.plans.policy_run import run_policies
from claimwright.plans.recovery import simulate_restart
from claimwright.sources.dataset import Dataset
from claimwright.sources.lake import Lake
from claimwright.storage import scratch_folder

log = logging.getLogger(__name__)


def policy_daily_run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the daily policy pipeline and return the active and inactive policies."""
    return read_stored_policies(_build_lake_with_policies(Dataset(spark, sf_dir)))


def claims_scheduled_run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the KPIs exported by a full claims run, or no rows if the freshness check fails."""
    dataset = Dataset(spark, sf_dir)
    lake = _build_lake_with_policies(dataset)
    import_history(lake, dataset.claims_bronze)
    export = Export(spark, lake.path("export"))
    try:
        run_claims(
            lake,
            dataset.claim_files,
            export,
            dataset.period.now,
            set_aside_changed=True,
        )
    except StalePoliciesError as error:
        log.warning("The claims run did not start: %s", error)
    return export.read_kpi()


def claims_run_restart(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return gold after two runs on the same tables, the second interrupted and restarted."""
    dataset = Dataset(spark, sf_dir)
    lake = Lake.temporary(spark)
    active_df = lake.policy_active.replace(
        active_policies(dataset.policy_raw, dataset.period.today)
    )
    cutoff = end_of_day(dataset.period.previous_close)
    simulate_restart(lake, dataset.claims_bronze, active_df, cutoff, dataset.period.now)
    return lake.claims_gold.read().filter(isnotnull("claim_id"))


def claims_table_compaction(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Summarize the claims tables by landing date after two loads with a compaction in between."""
    dataset = Dataset(spark, sf_dir)
    lake = Lake.temporary(spark)
    earlier, later = split_deliveries(
        dataset.claims_bronze, end_of_day(dataset.period.previous_close)
    )
    lake.claims_bronze.append(
        lake.claims_bronze.stage_apart(earlier, utc_date("landed_at"))
    )
    bronze_to_silver(lake, dataset.period.now)
    upkeep.compact_claims(lake)
    lake.claims_bronze.append(later)
    bronze_to_silver(lake, dataset.period.now)
    return upkeep.summarise_by_landing_day(lake)


def catalog_table_handoff(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Summarize the catalog tables as read from a separate session after each of two runs."""
    dataset = Dataset(spark, sf_dir)
    lake = Lake(spark, scratch_folder(spark), f"claims_{uuid4().hex}")
    period = dataset.period
    cutoff = end_of_day(dataset.period.previous_close)
    earlier, later = split_deliveries(dataset.claims_bronze, cutoff)
    for bronze, policy_raw, run_date in (
        (
            earlier,
            dataset.policy_raw.filter(col("ingestion_date") < cutoff),
            period.previous_close,
        ),
        (later, dataset.policy_raw, period.today),
    ):
        run_time = datetime.combine(run_date, period.now.timetz())
        rebuild_policy_tables(lake, policy_raw, run_date)
        lake.claims_bronze.append(bronze)
        bronze_to_gold(lake, lake.policy_active.read(), run_time, make_run_id(run_time))
        refresh_kpi(lake)

        inventory = upkeep.build_catalog_inventory(spark.newSession(), lake.namespace)
        inventory = inventory.select(lit(run_date).alias("run_date"), "*")
        inventory_table = lake.table("catalog_inventories", inventory.schema)
        inventory_table.append(inventory)
    return inventory_table.read()


def _build_lake_with_policies(dataset: Dataset) -> Lake:
    lake = Lake.temporary(dataset.spark)
    lake.policy_raw.append(dataset.policy_raw)
    run_policies(lake, dataset.policy_files, dataset.period.now)
    return lake
