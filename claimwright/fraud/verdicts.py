"""Resolve investigator verdicts and evaluate the fraud rules against them."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    inline,
    isnotnull,
    lit,
    struct,
    try_divide,
)

from claimwright.functions.rules import NORMAL, STANDARD_RULES, FraudRules
from claimwright.operators.joins import lookup
from claimwright.operators.latest import latest_per_key, lookup_latest
from claimwright.operators.skew import HotKeys

RULE_NAMES = ("high_amount", "frequent", "outside_policy")
_REVIEW_ORDER = ("reviewed_at", "review_id")


def get_latest_verdicts(reviews: DataFrame) -> DataFrame:
    """Return `claim_id` and `is_fraud` from each claim's latest decided review."""
    latest = latest_per_key(
        _filter_decided_reviews(reviews), ["claim_id"], _REVIEW_ORDER
    )
    return latest.select("claim_id", "is_fraud")


def with_verdicts(claims: DataFrame, reviews: DataFrame) -> DataFrame:
    """Add the latest verdict as `is_fraud`, or null if there is none. Expects one row per claim."""
    labeled = lookup_latest(
        claims, _filter_decided_reviews(reviews), ["claim_id"], _REVIEW_ORDER
    )
    return labeled.drop(*_REVIEW_ORDER)


def find_confirmed_fraud_customers(
    claims: DataFrame, reviews: DataFrame, hot_keys: HotKeys
) -> DataFrame:
    """Return the distinct `customer_id` values of `claims` whose latest verdict is fraud."""
    claim_customers = claims.select("claim_id", "customer_id").filter(
        isnotnull("customer_id")
    )
    fraud_verdicts = get_latest_verdicts(reviews).filter("is_fraud")
    confirmed = lookup(
        claim_customers, fraud_verdicts, ["claim_id"], "left_semi", hot=hot_keys
    )
    return confirmed.select("customer_id").distinct()


def compute_rule_overlap(gold: DataFrame, reviews: DataFrame) -> DataFrame:
    """Compute the claim count and confirmed fraud rate per combination of triggered rules."""
    rules = zip(RULE_NAMES, STANDARD_RULES.conditions().values(), strict=True)
    return (
        with_verdicts(gold, reviews)
        .groupBy(*(condition.alias(name) for name, condition in rules))
        .agg(
            count("*").alias("claims"),
            count("is_fraud").alias("reviewed"),
            count_if("is_fraud").alias("confirmed"),
        )
        .withColumn("confirmed_rate", try_divide("confirmed", "reviewed"))
    )


def backtest_thresholds(
    gold: DataFrame, reviews: DataFrame, candidates: Sequence[FraudRules]
) -> DataFrame:
    """Compute each candidate's flagged count, precision and recall in a single pass over gold."""

    def build_metrics(rules: FraudRules) -> Column:
        is_flagged = rules.flag() != NORMAL
        is_fraud = col("is_fraud")
        return struct(
            lit(rules.amount_factor).alias("amount_factor"),
            lit(rules.count_limit).alias("count_limit"),
            count_if(is_flagged).alias("flagged"),
            count_if(is_fraud & is_flagged).alias("true_positives"),
            count_if(~is_fraud & is_flagged).alias("false_positives"),
            count_if(is_fraud & ~is_flagged).alias("false_negatives"),
        )

    labeled = with_verdicts(gold, reviews)
    metrics = labeled.agg(array(*map(build_metrics, candidates)).alias("outcomes"))
    true_positives = col("true_positives")
    return metrics.select(inline("outcomes")).withColumns(
        {
            "precision_rate": try_divide(
                true_positives, true_positives + col("false_positives")
            ),
            "recall_rate": try_divide(
                true_positives, true_positives + col("false_negatives")
            ),
        }
    )


def _filter_decided_reviews(reviews: DataFrame) -> DataFrame:
    return reviews.filter(isnotnull("is_fraud"))
