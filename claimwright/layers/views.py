"""Compute gold directly from the raw tables, for analyses that persist no intermediate layer."""

from collections.abc import Sequence
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from claimwright.functions.rules import STANDARD_RULES, is_valid_claim
from claimwright.layers.claims_silver import WITHIN_DELIVERY_KEYS
from claimwright.layers.enriched import with_policy
from claimwright.layers.gold import with_customer_history, with_fraud_flags
from claimwright.layers.policy_silver import filter_active_policies
from claimwright.layers.versions import (
    CLAIM_PRECEDENCE,
    get_ordering_columns,
    newest_claim_rows,
    get_routed_policies,
)
from claimwright.operators.sieve import KeySieve, split_by_filters
from claimwright.operators.skew import HotKeys
from claimwright.periods import end_of_day, to_utc
from claimwright.sources.dataset import Dataset

_SCORING_INPUTS = ("claim_id", "policy_id", "customer_id", "claim_amount", "claim_date")


def build_duplicate_key_filters(bronze: DataFrame) -> list[KeySieve]:
    """Build filters for duplicate delivery keys and claim ids, valid for any subset of `bronze`."""
    return [
        KeySieve.of_repeats(bronze, keys).stored()
        for keys in (WITHIN_DELIVERY_KEYS, ["claim_id"])
    ]


def merged_view(
    bronze: DataFrame, extra_cols: Sequence[str] = (), rivals: Sequence[KeySieve] = ()
) -> DataFrame:
    """Return the claims for gold: deduplicated per delivery, then the latest valid row per id.

    Only the bronze columns needed for scoring and `extra_cols` are read and shuffled. If `rivals`
    holds the filters from `build_duplicate_key_filters`, records with unique keys skip the shuffle,
    and those that are unique only within their delivery are shuffled once.
    """
    output_cols = [*_SCORING_INPUTS, *extra_cols]
    ordering_cols = get_ordering_columns(CLAIM_PRECEDENCE, output_cols)
    claims = bronze.select(*dict.fromkeys([*ordering_cols, *WITHIN_DELIVERY_KEYS]))

    def get_latest_valid_claims(deduplicated: DataFrame) -> DataFrame:
        silver = deduplicated.filter(is_valid_claim()).select(ordering_cols)
        return newest_claim_rows(silver, ["claim_id"]).select(output_cols)

    if not rivals:
        return get_latest_valid_claims(newest_claim_rows(claims, WITHIN_DELIVERY_KEYS))
    delivery_filter, id_filter = rivals
    delivery_duplicates, unique_in_delivery = split_by_filters(claims, delivery_filter)
    id_duplicates, unique_claims = split_by_filters(unique_in_delivery, id_filter)
    deduplicated = id_duplicates.unionByName(
        newest_claim_rows(delivery_duplicates, WITHIN_DELIVERY_KEYS)
    )
    return (
        unique_claims.filter(is_valid_claim())
        .select(output_cols)
        .union(get_latest_valid_claims(deduplicated))
    )


def unscored_view(
    bronze: DataFrame,
    policy_raw: DataFrame,
    run_time: datetime,
    frame_days: Sequence[int],
    extra_cols: Sequence[str] = (),
    rivals: Sequence[KeySieve] = (),
) -> DataFrame:
    """Enrich `merged_view` with policies and customer history, ready for `with_fraud_flags`.

    The steps match a persisted run, except that history is computed first. That step scans the
    claims of hot customer keys twice, which would recompute the policy join when no intermediate
    layer is persisted.
    """
    run_time = to_utc(run_time)
    hot_keys = HotKeys.of(bronze, "customer_id", "policy_id")
    claims = with_customer_history(
        merged_view(bronze, extra_cols, rivals), frame_days, hot_keys
    )
    active = filter_active_policies(
        get_routed_policies(policy_raw, hot_keys), run_time.date()
    )
    return with_policy(claims, active, hot_keys).withColumn(
        "ingestion_time", lit(run_time)
    )


def gold_view(
    bronze: DataFrame,
    policy_raw: DataFrame,
    run_time: datetime,
    extra_cols: Sequence[str] = (),
    rivals: Sequence[KeySieve] = (),
) -> DataFrame:
    """Return the gold rows an initial run would produce, plus policy terms and `extra_cols`."""
    frame_days = [STANDARD_RULES.frame_days]
    return with_fraud_flags(
        unscored_view(bronze, policy_raw, run_time, frame_days, extra_cols, rivals)
    )


def current_gold(dataset: Dataset, *extra_cols: str) -> DataFrame:
    """Return the `gold_view` of `dataset` at its report time."""
    return gold_view(
        dataset.claims_bronze, dataset.policy_raw, dataset.period.now, extra_cols
    )


def gold_view_at_close(
    bronze: DataFrame,
    policy_raw: DataFrame,
    as_of_date: date,
    rivals: Sequence[KeySieve] = (),
) -> DataFrame:
    """Return `gold_view` at the end of `as_of_date`, using only rows that had arrived by then."""
    cutoff = end_of_day(as_of_date)
    return gold_view(
        bronze.filter(col("landed_at") < cutoff),
        policy_raw.filter(col("ingestion_date") < cutoff),
        cutoff - timedelta(seconds=1),
        rivals=rivals,
    )
