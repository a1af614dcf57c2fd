"""Risk summaries per customer and per hospital."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    floor,
    isnotnull,
    lit,
    struct,
    try_divide,
    when,
    xxhash64,
)

from claimwright.functions import rules
from claimwright.functions.money import positive_amount, sum_or_zero
from claimwright.operators.frames import non_null_indicator, with_frame_totals
from claimwright.operators.joins import lookup
from claimwright.operators.running import accumulate_in_blocks, total
from claimwright.operators.skew import HotKeys
from claimwright.storage import materialize

_RATE_BLOCKS = 4_096


def build_customer_profiles(gold: DataFrame) -> DataFrame:
    """Build one serving row per customer with claim totals, flag counts and the latest claim."""
    flag = col("fraud_flag")
    latest_claim = F.max(struct("claim_date", "claim_id", "fraud_flag"))
    profiles = gold.groupBy(xxhash64("customer_id").alias("hash"), "customer_id").agg(
        count("*").alias("claims"),
        count_distinct("policy_id").alias("policies"),
        F.sum("claim_amount").alias("total_amount"),
        count_if(flag == rules.HIGH_AMOUNT).alias("high_amount_claims"),
        count_if(flag == rules.FREQUENT_CLAIMS).alias("frequent_claims"),
        count_if(flag == rules.OUTSIDE_POLICY).alias("outside_policy_claims"),
        F.max("risk_score").alias("max_risk_score"),
        latest_claim["claim_date"].alias("last_claim_date"),
        latest_claim["fraud_flag"].alias("last_fraud_flag"),
    )
    return profiles.filter(isnotnull("customer_id")).drop("hash")


def rank_hospitals(scored_claims: DataFrame, min_claims: int) -> DataFrame:
    """Rank hospitals with at least `min_claims` claims by flagged rate; ties get the same rank."""
    hospitals = materialize(
        scored_claims.groupBy("hospital_id")
        .agg(
            count("*").alias("claims"),
            count_distinct("customer_id").alias("customers"),
            count_if(rules.is_flagged()).alias("flagged"),
            sum_or_zero(when(rules.is_flagged(), col("claim_amount"))).alias(
                "flagged_amount"
            ),
        )
        .filter(isnotnull("hospital_id") & (col("claims") >= min_claims))
        .withColumn("flagged_rate", col("flagged") / col("claims"))
    )
    rate_counts = (
        hospitals.groupBy("flagged_rate")
        .count()
        .withColumn("order", -col("flagged_rate"))
    )
    cumulative_counts = accumulate_in_blocks(
        rate_counts,
        [],
        ["order"],
        {"reached": total(col("count"))},
        block=floor(col("order") * _RATE_BLOCKS),
    )
    ranks = cumulative_counts.selectExpr(
        "flagged_rate", "reached - count + 1 AS risk_rank"
    )
    return lookup(hospitals, ranks, ["flagged_rate"])


def compute_rolling_metrics(
    claims: DataFrame, frame_days: Sequence[int], hot_keys: HotKeys
) -> DataFrame:
    """Compute the customer's rolling claim count and mean positive amount for each claim."""
    measures = {
        "claim_count": lit(1),
        "billed": positive_amount(),
        "bills": non_null_indicator(positive_amount()),
    }
    frames = {f"{days}d": (-days, 0) for days in frame_days}
    columns = ["claim_id", "customer_id", "claim_date"]
    for frame in frames:
        mean = try_divide(f"billed_{frame}", f"bills_{frame}")
        columns += [f"claim_count_{frame}", mean.alias(f"avg_amount_{frame}")]
    totals = with_frame_totals(
        claims, ["customer_id"], "claim_date", measures, frames, hot_keys
    )
    return totals.select(columns)
