"""Policy limit usage: cumulative claim amounts against the sum insured."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from claimwright.coverage.continuity import PERIOD
from claimwright.functions.money import HALF_A_CENT
from claimwright.functions.rules import is_covered
from claimwright.layers.versions import current_claims, get_current_policies
from claimwright.operators.joins import lookup
from claimwright.operators.running import accumulate, total
from claimwright.operators.skew import HotKeys


def compute_limit_usage(bronze: DataFrame, policy_raw: DataFrame) -> DataFrame:
    """Return covered claims with their policy's running total by date and an over-limit flag."""
    claims = current_claims(bronze, "policy_id", "claim_date", "claim_amount")
    policies = get_current_policies(policy_raw, *PERIOD, "sum_insured")
    joined = lookup(
        claims, policies, ["policy_id"], "inner", hot=HotKeys.of(bronze, "policy_id")
    )
    with_totals = accumulate(
        joined.filter(is_covered() & (col("claim_amount") > 0)),
        ["policy_id"],
        ["claim_date", "claim_id"],
        {"running_total": total(col("claim_amount"))},
        profile=bronze,
    )
    running_total = col("running_total")
    limit = col("sum_insured")
    return with_totals.select(
        *claims.columns,
        running_total,
        (running_total / limit).alias("used_share"),
        (running_total - limit > HALF_A_CENT).alias("over_limit"),
    )
