"""Business rules for record validation, policy coverage and fraud detection."""

from collections.abc import Mapping
from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, concat_ws, lit, try_divide, when

# Reasons recorded with rejected claims.
INVALID_AMOUNT = "Invalid claim amount"
MISSING_POLICY = "Missing policy_id"

# Fraud flags in order of precedence, and the risk score of each.
HIGH_AMOUNT = "HIGH_AMOUNT"
FREQUENT_CLAIMS = "FREQUENT_CLAIMS"
OUTSIDE_POLICY = "OUTSIDE_POLICY"
NORMAL = "NORMAL"
RISK_SCORES = {HIGH_AMOUNT: 90, FREQUENT_CLAIMS: 75, OUTSIDE_POLICY: 95, NORMAL: 10}


def first_match(rules: Mapping[str, Column], default: str | None = None) -> Column:
    """Return the name of the first matching rule. A null condition does not match."""
    names = (when(condition, name) for name, condition in rules.items())
    return coalesce(*names, lit(default))


def all_matches(rules: Mapping[str, Column], separator: str) -> Column:
    """Concatenate the names of matching rules in order, or return an empty string if none match."""
    return concat_ws(
        separator, *(when(condition, name) for name, condition in rules.items())
    )


def all_present(*columns: str) -> Column:
    """Check that all the given columns are non-null."""
    return reduce(and_, (col(name).isNotNull() for name in columns))


def claim_error() -> Column:
    """Return a claim's rejection reason, or null if it is valid. Null amounts and blank ids pass."""
    return first_match(
        {
            INVALID_AMOUNT: col("claim_amount") <= 0,
            MISSING_POLICY: col("policy_id").isNull(),
        }
    )


def is_valid_claim() -> Column:
    """Check whether a claim record passes standard validation."""
    return claim_error().isNull()


def _policy_requirements() -> dict[str, Column]:
    return {
        "Missing policy_id": all_present("policy_id"),
        "Missing customer_id": all_present("customer_id"),
        "Invalid sum_insured": all_present("sum_insured") & (col("sum_insured") > 0),
        "Missing policy_start_date": all_present("policy_start_date"),
        "Missing policy_end_date": all_present("policy_end_date"),
    }


def policy_error() -> Column:
    """Return a policy record's first validation error, or null if it is valid."""
    return first_match(
        {reason: ~condition for reason, condition in _policy_requirements().items()}
    )


def is_usable_policy() -> Column:
    """Check that a policy is complete with a positive sum insured. Supports predicate pushdown."""
    return reduce(and_, _policy_requirements().values())


def is_covered() -> Column:
    """Check whether the claim date is within the policy period, inclusive. Never null."""
    in_period = col("claim_date").between(
        col("policy_start_date"), col("policy_end_date")
    )
    return coalesce(in_period, lit(False))


def coverage_columns() -> dict[str, Column]:
    """Return the coverage flag and claim-to-sum-insured ratio for a claim joined to its policy."""
    return {
        "claim_within_policy": when(is_covered(), "YES").otherwise("NO"),
        "claim_to_sum_ratio": try_divide("claim_amount", "sum_insured"),
    }


@dataclass(frozen=True)
class FraudRules:
    """Thresholds for the three fraud rules.

    Each claim is compared with its customer's claims in a window from `frame_days` days earlier
    through the claim date. It is flagged if its amount exceeds `amount_factor` times the window
    mean, if the window has more than `count_limit` claims, or if no active policy covers it.
    """

    amount_factor: float = 3
    count_limit: int = 3
    frame_days: int = 30

    def conditions(self) -> dict[str, Column]:
        """Map each fraud flag to its non-null condition, in order of precedence."""
        is_high = col("claim_amount") > self.amount_factor * col("avg_claim_amount")
        return {
            HIGH_AMOUNT: coalesce(is_high, lit(False)),
            FREQUENT_CLAIMS: col("claim_count_30d") > self.count_limit,
            OUTSIDE_POLICY: col("claim_within_policy") == "NO",
        }

    def flag(self) -> Column:
        """Return the first matching fraud flag, or `NORMAL` if none match."""
        return first_match(self.conditions(), NORMAL)


STANDARD_RULES = FraudRules()

# This window frame is long enough to cover any claim history.
FULL_HISTORY_RULES = FraudRules(frame_days=2_592_000)


def risk_score(flag: Column) -> Column:
    """Map a fraud flag to its risk score."""
    return coalesce(*(when(flag == name, score) for name, score in RISK_SCORES.items()))


def is_flagged() -> Column:
    """Check whether a scored claim triggered any fraud rule."""
    return col("fraud_flag") != NORMAL
