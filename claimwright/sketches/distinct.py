"""Approximate distinct claimant counts using theta and HyperLogLog (HLL) sketches."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_add,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    lit,
    sequence,
    theta_sketch_agg,
    theta_sketch_estimate,
    when,
    xxhash64,
)

from claimwright.functions.rules import all_present

# Log2 of the sketch sizes, giving standard errors of about 1.1% and 0.8% respectively.
_THETA_BITS = 13
_HLL_BITS = 14


def hospital_reach(bronze: DataFrame) -> DataFrame:
    """Return the exact record count and estimated distinct claimants and policies per hospital.

    A theta sketch depends only on the set of values, so row order and duplicates have no effect.
    """

    def estimate_distinct(column: str) -> Column:
        return theta_sketch_estimate(
            theta_sketch_agg(_hash_column(column), _THETA_BITS)
        )

    return bronze.groupBy("hospital_id").agg(
        count("*").alias("records"),
        estimate_distinct("customer_id").alias("claimants"),
        estimate_distinct("policy_id").alias("policies"),
    )


def build_daily_sketches(bronze: DataFrame) -> DataFrame:
    """Build a `records` count and an HLL `sketch` of claimants (at most 17 kB) per claim date."""
    by_date = bronze.filter(all_present("claim_date", "customer_id")).groupBy(
        "claim_date"
    )
    sketch = hll_sketch_agg(_hash_column("customer_id"), _HLL_BITS)
    return by_date.agg(count("*").alias("records"), sketch.alias("sketch"))


def estimate_distinct_claimants(
    daily_sketches: DataFrame, start_date: date, end_date: date
) -> int:
    """Estimate distinct claimants in an inclusive date range using only the daily sketches."""
    in_range = daily_sketches.filter(col("claim_date").between(start_date, end_date))
    return in_range.agg(_hll_union_estimate(col("sketch"))).first()[0]


def estimate_rolling_claimants(
    daily_sketches: DataFrame, lookback_days: int = 30
) -> DataFrame:
    """Estimate distinct claimants per sketch date, alone and with the preceding `lookback_days`."""
    is_current_day = col("age") == 0
    return (
        daily_sketches.withColumn("age", explode(sequence(lit(0), lit(lookback_days))))
        .groupBy(date_add("claim_date", "age").alias("claim_date"))
        .agg(
            F.max(when(is_current_day, col("records"))).alias("records"),
            _hll_union_estimate(when(is_current_day, col("sketch"))).alias(
                "claimants_day"
            ),
            _hll_union_estimate(col("sketch")).alias(f"claimants_{lookback_days}d"),
        )
        .filter(isnotnull("records"))
    )


def _hash_column(column: str) -> Column:
    """Hash non-null values so that empty-string IDs, which sketches ignore, are still counted."""
    return when(isnotnull(column), xxhash64(column))


def _hll_union_estimate(sketch: Column) -> Column:
    return hll_sketch_estimate(hll_union_agg(sketch))
