"""Freshness check that prevents claims from being scored against stale policies."""

from collections.abc import Sequence
from datetime import UTC, date, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, inline, lit, struct, unix_seconds, when

from claimwright.functions.rules import first_match
from claimwright.functions.times import utc_date
from claimwright.layers.policy_silver import ACTIVE, policy_status

EMPTY, STALE, FRESH = "empty", "stale", "fresh"


class StalePoliciesError(RuntimeError):
    """Raised when the active policies are missing or were last loaded before the run date."""


def require_fresh_policies(active_policies: DataFrame, run_date: date) -> None:
    """Raise `StalePoliciesError` unless an active policy was loaded on or after `run_date`."""
    latest_load = F.max("ingestion_date")
    status, epoch_seconds = active_policies.agg(
        _freshness_status(latest_load, lit(run_date)), unix_seconds(latest_load)
    ).first()
    if status == EMPTY:
        raise StalePoliciesError("The active policy table is empty")
    if status == STALE:
        raise StalePoliciesError(
            f"Policies were not updated on {run_date}; "
            f"the latest load is from {datetime.fromtimestamp(epoch_seconds, UTC):%Y-%m-%d %H:%M} UTC"
        )


def forecast_freshness(policies: DataFrame, run_dates: Sequence[date]) -> DataFrame:
    """Return the freshness status for each of `run_dates`, assuming no further policy loads."""

    def latest_active_load(run_date: date) -> Column:
        latest_load = F.max(
            when(policy_status(run_date) == ACTIVE, col("ingestion_date"))
        )
        return struct(
            lit(run_date).alias("run_date"), latest_load.alias("latest_ingestion")
        )

    loads = policies.agg(array(*map(latest_active_load, run_dates)).alias("loads"))
    status = _freshness_status(col("latest_ingestion"), col("run_date"))
    return loads.select(inline("loads")).withColumn("outcome", status)


def _freshness_status(latest_load: Column, run_date: Column) -> Column:
    failure_conditions = {
        EMPTY: latest_load.isNull(),
        STALE: utc_date(latest_load) < run_date,
    }
    return first_match(failure_conditions, FRESH)
