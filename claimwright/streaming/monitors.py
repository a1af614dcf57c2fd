"""Windowed aggregations for monitoring the claims stream.

No watermark is set because records can arrive weeks late and must still be counted. Each
micro-batch is pre-aggregated map-side, and only the updated windows are written.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    floor,
    isnotnull,
    unix_seconds,
    when,
    window,
)

from claimwright.functions import rules
from claimwright.functions.money import sum_or_zero
from claimwright.operators.skew import ROWS_PER_TASK, task_count
from claimwright.session import overriding
from claimwright.sources.lake import Lake
from claimwright.sources.streams import drain_into

_SHUFFLE_PARTITIONS_SETTING = "spark.sql.shuffle.partitions"
_SECONDS_PER_WEEK = 7 * 86_400


def monitor_intake(
    lake: Lake, records: DataFrame, length: str = "10 minutes"
) -> DataFrame:
    """Update and return the table of claim volumes and reject counts per event-time window."""
    reject_reason = rules.claim_error()
    window_metrics = records.groupBy(
        window("created_timestamp", length)["start"].alias("window_start")
    ).agg(
        count("*").alias("records"),
        count_if(reject_reason == rules.INVALID_AMOUNT).alias("invalid_amount"),
        count_if(reject_reason == rules.MISSING_POLICY).alias("missing_policy"),
        sum_or_zero(when(reject_reason.isNull(), col("claim_amount"))).alias(
            "valid_amount"
        ),
    )
    table = lake.keyed("intake_windows", window_metrics.schema, ["window_start"])
    drain_into(window_metrics, lake.checkpoint("intake_windows"), table)
    return table.read()


def monitor_hospital_surges(
    lake: Lake, records: DataFrame, min_records: int = 5, expected_records: int = 0
) -> DataFrame:
    """Update and return hospitals with at least `min_records` in a sliding seven-day window.

    Counts only increase, so a window written to the table never needs to be deleted.

    A task holds every window its records fall into, so large inputs are first repartitioned by
    hospital and week. The task count scales with `expected_records`, and a new state store gets at
    least as many partitions.
    """
    spark = records.sparkSession
    num_tasks = task_count(spark, expected_records)
    hospital_claims = records.filter(
        isnotnull("hospital_id") & (col("claim_amount") > 0)
    )
    if expected_records > ROWS_PER_TASK:
        week_bucket = floor(unix_seconds("created_timestamp") / _SECONDS_PER_WEEK)
        hospital_claims = hospital_claims.repartition(
            num_tasks, "hospital_id", week_bucket
        )
    sliding_window = window("created_timestamp", "7 days", "1 day")
    surges = (
        hospital_claims.groupBy(
            "hospital_id", sliding_window["start"].alias("window_start")
        )
        .agg(
            count("*").alias("records"),
            F.sum("claim_amount").alias("total_amount"),
            F.max("claim_amount").alias("max_amount"),
        )
        .filter(col("records") >= min_records)
    )
    table = lake.keyed(
        "hospital_surges", surges.schema, ["hospital_id", "window_start"]
    )
    num_partitions = max(num_tasks, int(spark.conf.get(_SHUFFLE_PARTITIONS_SETTING)))
    with overriding(spark, _SHUFFLE_PARTITIONS_SETTING, num_partitions):
        drain_into(surges, lake.checkpoint("hospital_surges"), table)
    return table.read()
