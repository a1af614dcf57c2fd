"""Claim feed monitoring: arrival latency and distribution drift over time."""

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    count_if,
    explode,
    floor,
    lit,
    unix_micros,
    when,
)

from claimwright.functions.times import utc_month
from claimwright.operators.joins import lookup
from claimwright.operators.quantiles import exact_quantiles
from claimwright.storage import materialize

_MICROS_PER_MINUTE = 60_000_000
_DELAY_QUANTILES = {
    "median_minutes": Fraction(1, 2),
    "p95_minutes": Fraction(95, 100),
    "p99_minutes": Fraction(99, 100),
    "max_minutes": Fraction(1),
}


def compute_arrival_delays(bronze: DataFrame) -> DataFrame:
    """Compute exact quantiles of creation-to-landing delay in whole minutes, per landing month.

    They show how long a stream must wait for late-arriving data. Delays can be negative if a
    sender's clock runs ahead. Records without a timestamp are excluded.
    """
    delay_micros = unix_micros("landed_at") - unix_micros("created_timestamp")
    delays = bronze.select(
        utc_month("landed_at").alias("landed_month"),
        floor(delay_micros / _MICROS_PER_MINUTE).alias("minutes"),
    )
    quantiles = exact_quantiles(delays, ["landed_month"], "minutes", _DELAY_QUANTILES)
    return quantiles.withColumnRenamed("size", "records")


def compute_distribution_drift(bronze: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute month-over-month drift in the value distribution of the string `columns`.

    `drift` is the total variation distance: the fraction of the month's records that would have to
    change value to match the previous distribution. Null counts as a value. A month is omitted if
    the previous month has no records.
    """
    group_keys = ["landed_month", "column_name"]
    unpivoted = bronze.unpivot(
        utc_month("landed_at").alias("month"), columns, "column_name", "value"
    )
    is_current_month = col("age") == 0
    value_counts = materialize(
        unpivoted.groupBy(unpivoted.columns)
        .count()
        .withColumn("age", explode(lit([0, 1])))
        .groupBy(
            add_months("month", "age").alias("landed_month"), "column_name", "value"
        )
        .agg(
            F.sum(when(is_current_month, col("count")).otherwise(0)).alias("now"),
            F.sum(when(is_current_month, 0).otherwise(col("count"))).alias("before"),
        )
    )
    totals = value_counts.groupBy(group_keys).agg(
        F.sum("now").alias("records"), F.sum("before").alias("base")
    )
    share_delta = col("now") / col("records") - col("before") / col("base")
    return (
        lookup(
            value_counts, totals.filter("records > 0 AND base > 0"), group_keys, "inner"
        )
        .groupBy(*group_keys, "records")
        .agg(
            count_if(col("before") == 0).alias("new_values"),
            count_if(col("now") == 0).alias("vanished_values"),
            (F.sum(F.abs(share_delta)) / 2).alias("drift"),
        )
    )
