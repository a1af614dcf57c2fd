"""Daily claim KPIs."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if

from claimwright.functions.rules import is_flagged
from claimwright.sources.lake import Lake


def kpi_measures() -> list[Column]:
    """Return the KPI aggregates. Rows with a null claim id are excluded only from `total_claims`."""
    return [
        count("claim_id").alias("total_claims"),
        F.sum("claim_amount").alias("total_claim_amount"),
        count_if(is_flagged()).alias("fraud_cases"),
    ]


def daily_kpi(scored: DataFrame) -> DataFrame:
    """Aggregate KPIs by treatment date. Claims with a null date are grouped into one row."""
    return scored.groupBy("claim_date").agg(*kpi_measures())


def refresh_kpi(lake: Lake) -> DataFrame:
    """Rebuild the KPI table from the gold snapshot and return it."""
    return lake.daily_kpi.replace(daily_kpi(lake.gold_snapshot.read()))
