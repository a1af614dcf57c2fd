"""Policy version history and point-in-time coverage evaluation."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, isnull, lit, struct

from claimwright.functions.rules import coverage_columns, is_usable_policy
from claimwright.functions.times import hours_between
from claimwright.layers.policy_silver import POLICY_TERMS
from claimwright.layers.versions import current_claims, get_latest_policy_rows
from claimwright.operators.joins import lookup
from claimwright.operators.running import (
    Timeline,
    accumulate,
    max_before,
    min_after,
    total,
)
from claimwright.operators.skew import HotKeys


def build_version_history(policy_raw: DataFrame) -> DataFrame:
    """Build SCD Type 2 history: one row per change of terms, valid from ingestion to the next."""
    timeline = Timeline(policy_raw, ["policy_id"], ["ingestion_date"])
    loaded_at = col("ingestion_date")
    terms = struct(*POLICY_TERMS)
    previous = max_before(struct(loaded_at, terms.alias("terms")))
    loads = timeline.accumulate(
        _deduplicate_per_load(policy_raw), {"previous": previous}
    )
    changes = loads.filter(~terms.eqNullSafe(col("previous.terms")))
    version_aggs = {"version": total(lit(1)), "valid_to": min_after(loaded_at)}
    return timeline.accumulate(changes, version_aggs).select(
        "policy_id",
        col("version").cast("int"),
        *POLICY_TERMS,
        loaded_at.alias("valid_from"),
        "valid_to",
    )


def evaluate_coverage_as_of_ingestion(
    bronze: DataFrame, policy_raw: DataFrame
) -> DataFrame:
    """Evaluate each claim's coverage against the latest policy version as of its landing time.

    The as-of join unions claims and versions into one timeline per policy, where each claim takes
    the latest preceding version. This avoids fan-out, as a claim matches at most one version.
    """
    claims = current_claims(
        bronze, "policy_id", "claim_amount", "claim_date", "landed_at"
    )
    timeline = accumulate(
        _build_event_timeline(claims, _deduplicate_per_load(policy_raw)),
        ["policy_id"],
        ["at", "is_claim", "claim_id"],
        {"known": max_before(col("version"))},
        profile=_build_event_timeline(bronze, policy_raw),
    )
    claims_with_policy = timeline.filter("is_claim").select("*", "known.*")
    return claims_with_policy.select(
        "claim_id",
        "policy_id",
        col("ingestion_date").alias("policy_loaded_at"),
        "sum_insured",
        *(column.alias(name) for name, column in coverage_columns().items()),
    )


def find_late_arriving_policies(bronze: DataFrame, policy_raw: DataFrame) -> DataFrame:
    """Return policies whose first usable row is missing or was loaded after a claim landed."""
    first_loads = (
        policy_raw.filter(is_usable_policy())
        .groupBy("policy_id")
        .agg(F.min("ingestion_date").alias("first_loaded_at"))
    )
    claim_arrivals = (
        bronze.filter(isnotnull("policy_id")).groupBy("policy_id", "landed_at").count()
    )
    is_early = isnull("first_loaded_at") | (col("landed_at") < col("first_loaded_at"))
    return (
        lookup(
            claim_arrivals,
            first_loads,
            ["policy_id"],
            hot=HotKeys.of(bronze, "policy_id"),
        )
        .filter(is_early)
        .groupBy("policy_id")
        .agg(
            F.sum("count").alias("early_records"),
            F.min("landed_at").alias("first_claim_at"),
            F.min("first_loaded_at").alias("first_loaded_at"),
        )
        .withColumn("wait_hours", hours_between("first_claim_at", "first_loaded_at"))
    )


def _build_event_timeline(claims: DataFrame, policy_loads: DataFrame) -> DataFrame:
    claim_events = claims.withColumns({"at": col("landed_at"), "is_claim": lit(True)})
    policy_events = policy_loads.select(
        "policy_id",
        col("ingestion_date").alias("at"),
        lit(False).alias("is_claim"),
        struct("ingestion_date", *POLICY_TERMS).alias("version"),
    )
    return claim_events.unionByName(policy_events, allowMissingColumns=True)


def _deduplicate_per_load(policy_raw: DataFrame) -> DataFrame:
    """Deduplicate usable rows to one per policy and ingestion date."""
    keys = ["policy_id", "ingestion_date"]
    usable = policy_raw.filter(is_usable_policy())
    return get_latest_policy_rows(usable.select(*keys, *POLICY_TERMS), keys)
