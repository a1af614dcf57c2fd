"""Restatement of published results after late claims, corrections and policy expirations."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, isnull, lit, when, zeroifnull

from claimwright.functions.money import HALF_A_CENT
from claimwright.functions.rules import first_match
from claimwright.operators.joins import lookup
from claimwright.schemas import DAILY_KPI
from claimwright.sources.lake import Lake
from claimwright.sources.tables import KeyedTable

_SIDES = ("old", "new")
_KPI_COLUMNS = {
    "claims": "total_claims",
    "amount": "total_claim_amount",
    "fraud_cases": "fraud_cases",
}
_SCORING_COLUMNS = {
    "flag": "fraud_flag",
    "risk_score": "risk_score",
    "within_policy": "claim_within_policy",
}


def find_flag_changes(old_gold: DataFrame, new_gold: DataFrame) -> DataFrame:
    """Return claims in both tables whose fraud flag differs, with old and new scoring columns."""
    old, new = (
        gold.select(
            "claim_id",
            *(col(c).alias(f"{side}_{n}") for n, c in _SCORING_COLUMNS.items()),
        )
        for side, gold in zip(_SIDES, (old_gold, new_gold), strict=True)
    )
    changed = lookup(old, new, ["claim_id"], "inner").filter("old_flag != new_flag")
    return changed.select(
        "claim_id", *(f"{side}_{name}" for name in _SCORING_COLUMNS for side in _SIDES)
    )


def compare_kpi(old_kpi: DataFrame, new_kpi: DataFrame) -> DataFrame:
    """Compare KPIs per day, setting `change_kind` to added, removed, restated or unchanged."""
    combined = old_kpi.withColumn("side", lit("old")).unionByName(
        new_kpi.withColumn("side", lit("new"))
    )
    comparison = combined.groupBy("claim_date").agg(
        *(
            F.max(when(col("side") == side, col(column))).alias(f"{side}_{name}")
            for name, column in _KPI_COLUMNS.items()
            for side in _SIDES
        )
    )
    amount_changed = (
        F.abs(zeroifnull("new_amount") - zeroifnull("old_amount")) > HALF_A_CENT
    )
    count_changed = expr(
        "old_claims != new_claims OR old_fraud_cases != new_fraud_cases"
    )
    change_conditions = {
        "added": isnull("old_claims"),
        "removed": isnull("new_claims"),
        "restated": amount_changed | count_changed,
    }
    return comparison.withColumn(
        "change_kind", first_match(change_conditions, "unchanged")
    )


def published_kpi(lake: Lake) -> KeyedTable:
    """Return the published KPI table, keyed by `claim_date` with null-safe matching."""
    return lake.keyed("published_kpi", DAILY_KPI, ["claim_date"], nulls_match=True)


def restate_kpi(lake: Lake, new_kpi: DataFrame) -> DataFrame:
    """Merge only the changed days into the published table and return the comparison."""
    target = published_kpi(lake)
    diff = lake.publish("kpi_restatement", compare_kpi(target.read(), new_kpi))
    updates = diff.withColumnsRenamed(
        {f"new_{n}": column for n, column in _KPI_COLUMNS.items()}
    )
    target.upsert(
        updates.filter(col("change_kind").isin("added", "restated")),
        remove=diff.filter(col("change_kind") == "removed"),
        check_keys=False,
    )
    return diff
