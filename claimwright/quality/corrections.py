"""Audits of claim corrections: revision history and resubmission of rejected claims."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, lit, struct

from claimwright.functions.rules import all_matches, is_valid_claim
from claimwright.functions.times import hours_between
from claimwright.operators.joins import lookup
from claimwright.operators.running import accumulate, max_before, total
from claimwright.operators.skew import HotKeys
from claimwright.schemas import CLAIM_RECORD

_CONTENT_COLUMNS = [
    name for name in CLAIM_RECORD.names if name not in ("claim_id", "created_timestamp")
]


def build_revision_history(bronze: DataFrame) -> DataFrame:
    """Return each claim version after the first with its changed columns, ignoring duplicates."""
    order_by = ["created_timestamp", *_CONTENT_COLUMNS]
    records = bronze.filter(isnotnull("claim_id")).select("claim_id", *order_by)
    aggs = {"version": total(lit(1)), "previous": max_before(struct(*order_by))}
    versions = accumulate(
        records.distinct(), ["claim_id"], order_by, aggs, profile=records
    )
    changes = {
        name: ~col(name).eqNullSafe(col("previous")[name]) for name in _CONTENT_COLUMNS
    }
    return versions.filter("version > 1").select(
        "claim_id",
        col("version").cast("int"),
        "created_timestamp",
        all_matches(changes, ",").alias("changed_columns"),
        col("previous.claim_amount").alias("old_amount"),
        col("claim_amount").alias("new_amount"),
    )


def track_rejected_claim_recovery(bronze: DataFrame) -> DataFrame:
    """Return the first rejection and next valid arrival for each claim with an invalid record."""
    records = bronze.filter(isnotnull("claim_id"))
    rejected = (
        records.filter(~is_valid_claim())
        .groupBy("claim_id")
        .agg(count("*").alias("invalid_rows"), F.min("landed_at").alias("rejected_at"))
    )
    valid_arrivals = records.filter(is_valid_claim()).select("claim_id", "landed_at")
    recovered = (
        lookup(
            valid_arrivals,
            rejected,
            ["claim_id"],
            "inner",
            hot=HotKeys.of(bronze, "claim_id"),
        )
        .filter(col("landed_at") > col("rejected_at"))
        .groupBy("claim_id")
        .agg(F.min("landed_at").alias("recovered_at"))
    )
    outcomes = rejected.join(recovered, "claim_id", "left")
    return outcomes.withColumn(
        "hours_to_recover", hours_between("rejected_at", "recovered_at")
    )
