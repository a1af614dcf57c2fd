"""Diagnose mismatches between claims and their policies, and suggest corrections."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    isnotnull,
    isnull,
    lit,
    struct,
    unix_date,
    when,
)

from claimwright.coverage.continuity import PERIOD
from claimwright.functions.money import positive_amount, sum_or_zero
from claimwright.functions.rules import (
    all_present,
    first_match,
    is_covered,
    is_usable_policy,
)
from claimwright.functions.text import canonical_code
from claimwright.layers.policy_silver import INACTIVE, policy_status
from claimwright.layers.versions import (
    current_claims,
    get_current_policies,
    get_known_policies,
)
from claimwright.operators.intervals import aggregate_covering
from claimwright.operators.joins import lookup
from claimwright.operators.skew import HotKeys
from claimwright.storage import materialize


def classify_uncovered_claims(
    bronze: DataFrame, policy_raw: DataFrame, run_date: date
) -> DataFrame:
    """Classify claims without active coverage by cause: bad data, coverage gap or later expiry."""
    claims = current_claims(bronze, "policy_id", "claim_date")
    policies = get_known_policies(policy_raw, *PERIOD)
    joined = lookup(
        claims, policies, ["policy_id"], hot=HotKeys.of(bronze, "policy_id")
    )
    causes = {
        "no_policy_id": isnull("policy_id"),
        "unknown_policy": isnull("is_usable"),
        "invalid_policy": ~col("is_usable"),
        "no_claim_date": isnull("claim_date"),
        "before_start": col("claim_date") < col("policy_start_date"),
        "after_end": col("claim_date") > col("policy_end_date"),
        "expired_since": policy_status(run_date) == INACTIVE,
    }
    classified = joined.select(*claims.columns, first_match(causes).alias("cause"))
    return classified.filter(isnotnull("cause"))


def find_owner_mismatches(bronze: DataFrame, policy_raw: DataFrame) -> DataFrame:
    """Find claimants who are not the current policyholder, and flag any who ever were."""
    join_keys = ["policy_id", "claimant_id"]
    claimant = col("customer_id").alias("claimant_id")
    claim_totals = (
        current_claims(bronze, "policy_id", "customer_id", "claim_amount")
        .groupBy("policy_id", claimant)
        .agg(
            count("*").alias("claims"),
            sum_or_zero(positive_amount()).alias("claim_amount"),
        )
    )
    holders = get_current_policies(policy_raw, "customer_id").toDF(
        "policy_id", "holder_id"
    )
    joined = lookup(
        claim_totals,
        holders,
        ["policy_id"],
        "inner",
        hot=HotKeys.of(bronze, "policy_id"),
    )
    holder_history = policy_raw.groupBy("policy_id", claimant).agg(
        lit(True).alias("ever_holder")
    )
    return (
        joined.filter("claimant_id != holder_id")
        .join(holder_history, join_keys, "left")
        .select(*join_keys, "holder_id", "claims", "claim_amount", "ever_holder")
        .fillna({"ever_holder": False})
    )


def suggest_reassignments(bronze: DataFrame, policy_raw: DataFrame) -> DataFrame:
    """Match uncovered claims to the customer's other policies in force on the claim date.

    Suggests the candidate with the latest start date, breaking ties by the smallest policy id.
    """
    policies = materialize(get_current_policies(policy_raw, "customer_id", *PERIOD))
    claims = current_claims(bronze, "policy_id", "customer_id", "claim_date")
    join_keys = ["customer_id", "claim_date"]
    hot_keys = HotKeys.of(bronze, "policy_id", "customer_id")
    joined = lookup(claims, policies.drop("customer_id"), ["policy_id"], hot=hot_keys)
    uncovered = materialize(
        joined.filter(all_present(*join_keys) & ~is_covered()).drop(*PERIOD)
    )

    claimants = uncovered.select("customer_id").distinct()
    holder_hot_keys = HotKeys.of(policies, "customer_id")
    sort_key = struct((-unix_date("policy_start_date")).alias("age"), "policy_id")
    alternatives = aggregate_covering(
        uncovered.select(join_keys).distinct(),
        lookup(policies, claimants, ["customer_id"], "left_semi", hot=holder_hot_keys),
        ["customer_id"],
        "claim_date",
        PERIOD,
        {"candidates": (F.sum, lit(1)), "best": (F.min, sort_key)},
    )
    return lookup(
        uncovered,
        alternatives.filter("candidates > 0"),
        join_keys,
        "inner",
        hot=hot_keys,
    ).select(
        "claim_id",
        "policy_id",
        "candidates",
        col("best.policy_id").alias("suggested_policy_id"),
    )


def suggest_policy_id_repairs(bronze: DataFrame, policy_raw: DataFrame) -> DataFrame:
    """Suggest repairs for unmatched policy ids that match one policy ignoring case and padding."""
    policies = policy_raw.filter(is_usable_policy()).select("policy_id").distinct()
    claims = current_claims(bronze, "policy_id").filter(isnotnull("policy_id"))
    normalized_id = canonical_code("policy_id").alias("code")
    hot_keys = HotKeys.of(
        bronze.select("policy_id", normalized_id), "policy_id", "code"
    )
    unmatched = lookup(claims, policies, ["policy_id"], "left_anti", hot=hot_keys)
    candidates = policies.groupBy(normalized_id).agg(
        count("*").alias("candidates"),
        when(count("*") == 1, F.min("policy_id")).alias("repaired_policy_id"),
    )
    repairs = lookup(
        unmatched.select("*", normalized_id), candidates, ["code"], hot=hot_keys
    )
    return repairs.drop("code").fillna({"candidates": 0})
