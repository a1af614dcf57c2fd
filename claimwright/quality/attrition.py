"""Row count reconciliation between the raw tables and the enriched table."""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count_if,
    explode,
    isnotnull,
    isnull,
    lit,
    map_from_arrays,
    xxhash64,
)

from claimwright.functions import rules
from claimwright.layers.claims_silver import WITHIN_DELIVERY_KEYS
from claimwright.layers.policy_silver import ACTIVE, policy_status
from claimwright.layers.versions import get_known_policies, summarize_claim_rows
from claimwright.operators.joins import lookup
from claimwright.operators.skew import HotKeys


def build_delivery_scorecard(bronze: DataFrame) -> DataFrame:
    """Count the superseded, rejected (by reason) and accepted records in each delivered file."""
    reason = col("error_reason")
    deduped_count = F.count("*")
    return (
        _summarise_dedup_groups(bronze)
        .groupBy("source_file")
        .agg(
            F.sum("records").alias("received"),
            (F.sum("records") - deduped_count).alias("superseded"),
            count_if(reason == rules.INVALID_AMOUNT).alias("invalid_amount"),
            count_if(reason == rules.MISSING_POLICY).alias("missing_policy"),
            count_if(reason.isNull()).alias("accepted"),
            (F.count(reason) / deduped_count).alias("reject_rate"),
        )
    )


def lost_claims(bronze: DataFrame) -> DataFrame:
    """Find claims whose valid records were all dropped by deduplication on customer and day."""
    valid_df = bronze.filter(isnotnull("claim_id") & rules.is_valid_claim())
    candidates = valid_df.groupBy(*WITHIN_DELIVERY_KEYS, "claim_id").agg(
        F.count("*").alias("valid_rows"), F.max("claim_amount").alias("max_amount")
    )
    hot_keys = HotKeys.of(bronze, WITHIN_DELIVERY_KEYS)
    is_accepted = col("survivor_id").eqNullSafe(col("claim_id")) & isnull(
        "error_reason"
    )
    return (
        lookup(
            candidates,
            _summarise_dedup_groups(bronze),
            WITHIN_DELIVERY_KEYS,
            nulls_match=True,
            hot=hot_keys,
        )
        .groupBy(xxhash64("claim_id").alias("hash"), "claim_id")
        .agg(
            F.sum("valid_rows").alias("valid_rows"),
            F.max("max_amount").alias("max_amount"),
            F.min("survivor_id").alias("displaced_by"),
            bool_or(is_accepted).alias("reaches_silver"),
        )
        .filter("NOT reaches_silver")
        .drop("hash", "reaches_silver")
    )


def reconcile_layers(
    bronze: DataFrame, policy_raw: DataFrame, run_date: date
) -> DataFrame:
    """Return the `row_count` per `stage`, accounting for every raw row in one scan per table."""
    return _count_claim_stages(bronze).unionByName(
        _count_policy_stages(policy_raw, run_date)
    )


def _summarise_dedup_groups(bronze: DataFrame) -> DataFrame:
    """Return each deduplication group's size and its surviving record's ID and error reason."""
    cols = ["claim_id", "policy_id", "claim_amount"]
    groups = summarize_claim_rows(
        bronze, WITHIN_DELIVERY_KEYS, cols, F.count("*").alias("records")
    )
    return groups.select(
        *WITHIN_DELIVERY_KEYS,
        "records",
        col("claim_id").alias("survivor_id"),
        rules.claim_error().alias("error_reason"),
    )


def _count_claim_stages(bronze: DataFrame) -> DataFrame:
    per_claim = _summarise_dedup_groups(bronze).groupBy("survivor_id")
    counts = per_claim.agg(
        F.sum("records").alias("received"),
        count_if(isnull("error_reason")).alias("accepted"),
        F.count("error_reason").alias("rejected"),
    )
    received, accepted, rejected = map(F.sum, ("received", "accepted", "rejected"))
    merged = count_if(col("accepted") > 0)
    stage_counts = {
        "claims_bronze": received,
        "claims_silver": accepted,
        "claims_rejects": rejected,
        "claims_superseded": received - accepted - rejected,
        "claims_enriched": merged,
        "merge_duplicates": accepted - merged,
    }
    return _count_rows_by_stage(counts, stage_counts)


def _count_policy_stages(policy_raw: DataFrame, run_date: date) -> DataFrame:
    policies = get_known_policies(policy_raw, "policy_end_date")
    is_active = policy_status(run_date) == ACTIVE
    stage_counts = {
        "policy_raw": F.sum("records"),
        "policy_invalid": F.sum("records") - F.sum("usable_records"),
        "policy_active": count_if(col("is_usable") & is_active),
        "policy_inactive": count_if(col("is_usable") & ~is_active),
        "policy_superseded": F.sum("usable_records") - count_if("is_usable"),
    }
    return _count_rows_by_stage(policies, stage_counts)


def _count_rows_by_stage(
    df: DataFrame, stage_counts: Mapping[str, Column]
) -> DataFrame:
    counts = array(*(coalesce(count, lit(0)) for count in stage_counts.values()))
    by_stage = df.agg(map_from_arrays(lit(list(stage_counts)), counts).alias("counts"))
    return by_stage.select(explode("counts").alias("stage", "row_count"))
