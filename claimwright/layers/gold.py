"""Score enriched claims against each customer's recent claim history."""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull, isnull, try_divide

from claimwright.functions.rules import STANDARD_RULES, FraudRules, risk_score
from claimwright.operators.frames import non_null_indicator, with_frame_totals
from claimwright.operators.latest import latest_per_key
from claimwright.operators.skew import HotKeys
from claimwright.schemas import CLAIMS_GOLD
from claimwright.sources.lake import Lake


def with_customer_history(
    claims: DataFrame, frame_days: Iterable[int], hot_keys: HotKeys
) -> DataFrame:
    """Add per-customer rolling totals for each trailing window length in `frame_days`."""
    measures = {
        "claims": non_null_indicator("claim_id"),
        "billed": col("claim_amount"),
        "bills": non_null_indicator("claim_amount"),
    }
    frames = {f"{days}d": (-days, 0) for days in frame_days}
    return with_frame_totals(
        claims, ["customer_id"], "claim_date", measures, frames, hot_keys
    )


def with_fraud_flags(
    claims: DataFrame, rules: FraudRules = STANDARD_RULES
) -> DataFrame:
    """Add metrics, fraud flag and risk score. Requires policy and customer history columns."""
    suffix = f"{rules.frame_days}d"
    metrics = {
        "avg_claim_amount": try_divide(f"billed_{suffix}", f"bills_{suffix}"),
        "claim_count_30d": col(f"claims_{suffix}"),
    }
    flagged = claims.withColumns(metrics).withColumn("fraud_flag", rules.flag())
    return flagged.withColumn("risk_score", risk_score(col("fraud_flag")))


def score_claims(
    enriched: DataFrame,
    rules: FraudRules = STANDARD_RULES,
    hot_keys: HotKeys | None = None,
) -> DataFrame:
    """Return one gold row per enriched row. Hot customer keys are detected unless provided."""
    hot_keys = hot_keys or HotKeys.of(enriched, "customer_id")
    history = with_customer_history(enriched, [rules.frame_days], hot_keys)
    return with_fraud_flags(history, rules).select(CLAIMS_GOLD.names)


def write_gold(lake: Lake, scored: DataFrame, run_id: str) -> None:
    """Replace the snapshot with `scored` and upsert one row per claim id into the gold table."""
    snapshot = lake.gold_snapshot.replace(scored, run_id)
    # Non-null ids are already unique. Only null-id rows accumulate, so only they need a shuffle.
    latest_null_id_row = latest_per_key(
        snapshot.filter(isnull("claim_id")), ["claim_id"], CLAIMS_GOLD.names[::-1]
    )
    deduplicated = snapshot.filter(isnotnull("claim_id")).unionByName(
        latest_null_id_row
    )
    lake.claims_gold.upsert(deduplicated, run_id, check_keys=False, covers_most=True)
