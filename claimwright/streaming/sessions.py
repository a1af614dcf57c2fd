"""Sessionize claim submissions with a 24-hour inactivity gap."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, unix_micros

from claimwright.functions.money import positive_amount, sum_or_zero
from claimwright.functions.rules import all_present
from claimwright.functions.times import MICROS_PER_HOUR, utc_date
from claimwright.operators.intervals import sessionize_intervals
from claimwright.sources.lake import Lake
from claimwright.sources.streams import drain_into

_SESSION_GAP_MICROS = 24 * MICROS_PER_HOUR


def track_sessions(lake: Lake, records: DataFrame) -> DataFrame:
    """Update and return the table of customer sessions.

    Spark's session windows either drop late rows or re-emit every session in every batch. Records
    from the same UTC day always share a session, so the stream keeps one aggregate per customer
    and day instead. Sessions are recomputed from these aggregates for the customers in each
    micro-batch, which may merge two existing sessions.
    """
    daily_activity = (
        records.filter(all_present("customer_id", "created_timestamp"))
        .groupBy("customer_id", utc_date("created_timestamp").alias("day"))
        .agg(
            F.min("created_timestamp").alias("first_at"),
            F.max("created_timestamp").alias("last_at"),
            count("*").alias("records"),
            sum_or_zero(positive_amount()).alias("total_amount"),
        )
    )
    activity_table = lake.keyed(
        "customer_active_days", daily_activity.schema, ["customer_id", "day"]
    )
    sessions_table = lake.keyed(
        "customer_sessions", daily_activity.drop("day").schema, ["customer_id"]
    )

    def update_sessions(changed: DataFrame, token: str) -> None:
        history = activity_table.read_matching(changed.select("customer_id").distinct())
        sessions_table.upsert(_merge_sessions(history), token, check_keys=False)

    drain_into(
        daily_activity,
        lake.checkpoint("customer_sessions"),
        activity_table,
        then=update_sessions,
    )
    return sessions_table.read()


def _merge_sessions(daily_activity: DataFrame) -> DataFrame:
    start = unix_micros("first_at")
    end = unix_micros("last_at")
    return (
        sessionize_intervals(
            daily_activity, "customer_id", start, end, _SESSION_GAP_MICROS
        )
        .groupBy("customer_id", "run")
        .agg(
            F.min("first_at").alias("first_at"),
            F.max("last_at").alias("last_at"),
            F.sum("records").alias("records"),
            F.sum("total_amount").alias("total_amount"),
        )
        .drop("run")
    )
