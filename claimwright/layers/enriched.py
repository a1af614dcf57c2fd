"""Join silver claims to their active policy, producing one row per claim id."""

import logging
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull, lit

from claimwright.functions.rules import coverage_columns
from claimwright.layers.versions import newest_stored_claims
from claimwright.operators.joins import lookup
from claimwright.operators.skew import SALTED_KEY, HotKeys, scale_shuffle_partitions
from claimwright.periods import to_utc
from claimwright.schemas import CLAIMS_ENRICHED
from claimwright.sources.lake import Lake

log = logging.getLogger(__name__)


class MergeCounts(NamedTuple):
    """Row counts before and after deduplication by claim id."""

    silver_rows: int
    merged_rows: int


def select_policy_terms(policies: DataFrame) -> DataFrame:
    """Select the policy columns used to enrich claims, plus the salted join key if present."""
    return policies.select(
        *(name for name in policies.columns if name == SALTED_KEY),
        "policy_id",
        "policy_start_date",
        "policy_end_date",
        "sum_insured",
        "policy_status",
        col("source_file").alias("policy_source_file"),
    )


def with_policy(
    claims: DataFrame, active_policies: DataFrame, hot_keys: HotKeys
) -> DataFrame:
    """Add policy terms and coverage columns by policy id, regardless of the policyholder.

    Claims without an active policy are kept. Policies in `hot_keys` are salted to reduce skew.
    """
    joined = lookup(
        claims,
        select_policy_terms(active_policies),
        ["policy_id"],
        hot=hot_keys,
        in_bulk=True,
    )
    return joined.withColumns(coverage_columns())


def enrich_claims(
    silver: DataFrame,
    active_policies: DataFrame,
    run_time: datetime,
    hot_keys: HotKeys | None = None,
) -> DataFrame:
    """Return the latest silver row per claim id with policy, data quality and lineage columns.

    Null ids count as a single id. Hot policy keys are detected from `silver` unless provided.
    """
    claims = newest_stored_claims(silver, ["claim_id"])
    has_policy = isnotnull("policy_status")
    audit_columns = {
        "is_valid_claim": col("is_valid"),
        "is_valid_policy": has_policy,
        "is_joined_successfully": has_policy,
        "claim_source_file": col("source_file"),
        "ingestion_time": lit(to_utc(run_time)),
    }
    joined = with_policy(
        claims, active_policies, hot_keys or HotKeys.of(silver, "policy_id")
    )
    return joined.withColumns(audit_columns).select(CLAIMS_ENRICHED.names)


def merge_enriched(
    lake: Lake,
    silver: DataFrame,
    active_policies: DataFrame,
    run_time: datetime,
    run_id: str,
    hot_keys: HotKeys | None = None,
) -> MergeCounts:
    """Enrich all of `silver` and upsert it by claim id. Idempotent per `run_id`."""
    lake.claims_enriched.create()
    with scale_shuffle_partitions(silver):
        enriched = enrich_claims(silver, active_policies, run_time, hot_keys)
        merged = lake.claims_enriched.upsert(
            enriched, run_id, check_keys=False, covers_most=True
        )
    counts = MergeCounts(silver.count(), merged.count())
    log.info("Merged claims: %d rows before deduplication, %d after", *counts)
    return counts
