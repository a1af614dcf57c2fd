"""Replay the ten-minute schedule to measure how long the freshness check delayed each delivery.

Runs are indexed by ten-minute intervals since the Unix epoch, so the date range bounds the size of
every table of runs.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    floor,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    timestamp_seconds,
    unix_date,
    unix_micros,
)

from claimwright.functions.rules import is_usable_policy
from claimwright.functions.times import SECONDS_PER_DAY, hours_between, utc_date
from claimwright.layers.versions import (
    POLICY_PRECEDENCE,
    get_ordering_columns,
    get_latest_policy_rows,
)
from claimwright.operators.joins import lookup
from claimwright.operators.running import accumulate, accumulate_in_blocks, min_after
from claimwright.operators.skew import HotKeys
from claimwright.periods import to_utc
from claimwright.storage import materialize

_RUN_INTERVAL_SECONDS = 600
_RUNS_PER_DAY = SECONDS_PER_DAY // _RUN_INTERVAL_SECONDS


def compute_delivery_waits(
    bronze: DataFrame, policy_raw: DataFrame, now: datetime
) -> DataFrame:
    """Return each delivery's first run with fresh policies and blocked run count, as of `now`."""
    last_run = int(to_utc(now).timestamp()) // _RUN_INTERVAL_SECONDS
    deliveries = bronze.groupBy("source_file", "landed_at").agg(
        count("*").alias("records")
    )
    deliveries = materialize(
        deliveries.withColumn("run", _first_run_at_or_after("landed_at"))
    )

    passing_runs = find_runs_with_fresh_policies(policy_raw).filter(
        col("run") <= last_run
    )
    runs = passing_runs.withColumn("passing", col("run"))
    runs = runs.unionByName(deliveries.select("run"), allowMissingColumns=True)
    runs = accumulate_in_blocks(
        materialize(runs.groupBy("run").agg(F.max("passing").alias("passing"))),
        [],
        ["run"],
        {"next_passing": min_after(col("passing"))},
        block=floor(col("run") / _RUNS_PER_DAY),
    )
    release_runs = runs.select(
        "run", coalesce("passing", "next_passing").alias("release")
    )

    released_at = timestamp_seconds(col("release") * _RUN_INTERVAL_SECONDS)
    blocked_count = coalesce("release", lit(last_run + 1)) - col("run")
    return lookup(
        deliveries, release_runs, ["run"], hot=HotKeys.of(deliveries, "run")
    ).select(
        "source_file",
        "landed_at",
        "records",
        released_at.alias("released_at"),
        greatest(blocked_count, lit(0)).alias("blocked_runs"),
        hours_between("landed_at", released_at).alias("wait_hours"),
    )


def find_runs_with_fresh_policies(policy_raw: DataFrame) -> DataFrame:
    """Return each `run` that passes the freshness check, given the policies loaded as of that run.

    A policy version that is active on its ingestion date satisfies the check until that day ends
    or the policy's next version arrives.
    """
    columns = get_ordering_columns(POLICY_PRECEDENCE, ["policy_end_date"])
    usable_policies = policy_raw.filter(is_usable_policy()).select(columns)
    versions = accumulate(
        get_latest_policy_rows(usable_policies, ["policy_id", "ingestion_date"]),
        ["policy_id"],
        ["ingestion_date"],
        {"replaced_at": min_after(col("ingestion_date"))},
        profile=usable_policies,
    )
    load_date = utc_date("ingestion_date")
    end_run = least(
        _first_run_at_or_after("replaced_at"),
        (unix_date(load_date) + 1) * _RUNS_PER_DAY,
    )
    return (
        versions.filter(col("policy_end_date") >= load_date)
        .groupBy(_first_run_at_or_after("ingestion_date").alias("opens"))
        .agg(F.max(end_run).alias("closes"))
        .filter("opens < closes")
        .select(explode(sequence("opens", col("closes") - 1)).alias("run"))
        .distinct()
    )


def _first_run_at_or_after(timestamp_col: str) -> Column:
    micros = unix_micros(timestamp_col)
    interval_micros = _RUN_INTERVAL_SECONDS * 1_000_000
    return ((micros + pmod(-micros, lit(interval_micros))) / interval_micros).cast(
        "long"
    )
