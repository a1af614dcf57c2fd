"""Claim features derived from treatment, customer and policy context. Features are never null."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    datediff,
    isnotnull,
    isnull,
    least,
    lit,
    log,
    log1p,
    when,
    zeroifnull,
)

from claimwright.functions.money import positive_amount
from claimwright.functions.rules import is_covered
from claimwright.functions.times import utc_date
from claimwright.layers.versions import current_claims, get_current_policies
from claimwright.models.amounts import AmountModel, find_hot_factor_values
from claimwright.operators.frames import with_frame_totals
from claimwright.operators.joins import lookup
from claimwright.operators.skew import NO_HOT_KEYS, HotKeys, task_count
from claimwright.schemas import CLAIM_RECORD, POLICY_RECORD
from claimwright.storage import materialize

_BURST_DAYS = 7
_BASELINE_DAYS = 182
_REPEAT_DAYS = 3
_CASE_KEYS = ["customer_id", "hospital_id", "diagnosis_code"]


def build_behaviour_features(bronze: DataFrame) -> DataFrame:
    """Return the latest version of each claim with features derived from claims data only.

    amount_excess  log ratio of the amount to the expected cost of the treatment
    activity       log of the customer's claim count in a centred one-year window
    burst          log ratio of the customer's claim count in a centred two-week window to baseline
    repeats        log of the customer's claim count for this diagnosis and hospital within 3 days
    claimants      number of distinct customers claiming on the policy
    delay          log of the days between treatment and the claim being recorded
    """
    return _with_context(bronze).select(
        *CLAIM_RECORD.names, *_fill_missing_features(_behaviour_feature_exprs())
    )


def build_behaviour_and_policy_features(
    bronze: DataFrame, policy_raw: DataFrame
) -> DataFrame:
    """Extend `build_behaviour_features` with policy features, including for expired policies.

    no_policy      1 if no usable policy matches the claim's policy id
    not_holder     1 if the claimant is not the policyholder
    not_covered    1 if the claim date is outside the policy period
    share_of_sum   claim amount as a fraction of the sum insured, capped at 1
    """
    policies = get_current_policies(policy_raw, *POLICY_RECORD.names[1:])
    df = _with_context(bronze, policies.withColumnRenamed("customer_id", "holder_id"))
    features = {
        "no_policy": isnull("holder_id"),
        "not_holder": col("holder_id") != col("customer_id"),
        "not_covered": isnotnull("holder_id") & isnotnull("claim_date") & ~is_covered(),
        "share_of_sum": least(
            zeroifnull(positive_amount() / col("sum_insured")), lit(1.0)
        ),
    }
    return df.select(
        *CLAIM_RECORD.names,
        *_fill_missing_features(_behaviour_feature_exprs() | features)
    )


def _with_context(bronze: DataFrame, policies: DataFrame | None = None) -> DataFrame:
    """Enrich the latest version of each claim with customer, treatment and policy context.

    Policy-level data is combined first so that the claims are shuffled only once to join it.
    """
    claims = materialize(current_claims(bronze, *CLAIM_RECORD.names[1:], sifted=True))
    hot = HotKeys.of(claims, "customer_id", _CASE_KEYS, "policy_id")
    amount_model = AmountModel.fit(claims, ("claim_type", "diagnosis_code"))
    df = amount_model.predict(
        _with_nearby_claim_counts(claims, hot), find_hot_factor_values(claims)
    )
    days_to_record = datediff(utc_date("created_timestamp"), "claim_date")
    policy_context = claims.groupBy("policy_id").agg(
        count_distinct("customer_id").alias("claimants")
    )
    if policies is not None:
        policy_context = policy_context.join(policies, "policy_id", "left")
    return lookup(
        df.withColumn("days_to_record", days_to_record),
        policy_context,
        ["policy_id"],
        hot=hot,
    )


def _with_nearby_claim_counts(claims: DataFrame, hot: HotKeys) -> DataFrame:
    """Add rolling claim counts. All window frames share one shuffle, except for hot customer keys."""
    count = {"claims": lit(1)}
    frames = {
        "near": (-_BURST_DAYS, _BURST_DAYS),
        "usual": (-_BASELINE_DAYS, _BASELINE_DAYS),
    }
    repeat_frame = {"alike": (-_REPEAT_DAYS, _REPEAT_DAYS)}

    def with_counts(df: DataFrame, hot_keys: HotKeys) -> DataFrame:
        df = with_frame_totals(
            df, ["customer_id"], "claim_date", count, frames, hot_keys
        )
        return with_frame_totals(
            df, _CASE_KEYS, "claim_date", count, repeat_frame, hot_keys
        )

    is_hot = hot.parts(["customer_id"]) > 1
    num_partitions = task_count(claims.sparkSession, claims.count())
    non_hot_claims = claims.filter(~is_hot).repartition(num_partitions, "customer_id")
    return with_counts(non_hot_claims, NO_HOT_KEYS).union(
        with_counts(claims.filter(is_hot), hot)
    )


def _behaviour_feature_exprs() -> dict[str, Column]:
    expected_count = 1 + (col("claims_usual") - 1) * _BURST_DAYS / _BASELINE_DAYS
    return {
        "amount_excess": log(positive_amount()) - log("expected_amount"),
        "activity": log("claims_usual"),
        "burst": log(col("claims_near") / expected_count),
        "repeats": log("claims_alike"),
        "claimants": col("claimants"),
        "delay": log1p(F.abs("days_to_record")),
    }


def _fill_missing_features(features: dict[str, Column]) -> list[Column]:
    """Cast features to double, replacing null, NaN and infinite values with 0."""
    double_cols = {name: column.cast("double") for name, column in features.items()}
    return [
        when(F.abs(column) < float("inf"), column).otherwise(0.0).alias(name)
        for name, column in double_cols.items()
    ]
