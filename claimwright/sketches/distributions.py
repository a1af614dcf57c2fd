"""Approximate quantiles and heavy hitters in a single pass with bounded memory."""

from collections.abc import Sequence
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    count,
    explode,
    inline,
    isnotnull,
    lit,
    map_from_arrays,
    percentile_approx,
    spark_partition_id,
)

_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

# Relative to the row count, rank error is at most 1/2,000 and frequency error is under 1/1,000.
_RANK_ACCURACY = 2_000
_TRACKED_VALUES = 4_096

# Pre-merge per-partition sketches into this many groups, so no single task has to merge them all.
_MERGE_GROUPS = 512


def estimate_amount_quantiles(claims: DataFrame) -> DataFrame:
    """Estimate p50, p90 and p99 of positive amounts per claim type. Each is an observed value."""
    quantiles = percentile_approx(
        "claim_amount", list(_QUANTILES.values()), _RANK_ACCURACY
    )
    return (
        claims.filter(col("claim_amount") > 0)
        .groupBy("claim_type")
        .agg(
            count("*").alias("claims"),
            *(quantiles[i].alias(name) for i, name in enumerate(_QUANTILES)),
        )
    )


def find_heavy_hitters(
    df: DataFrame, columns: Sequence[str], min_share: float
) -> DataFrame:
    """Find non-null values of string `columns` estimated to be in at least `min_share` of rows."""

    def build_sketch(column: str) -> Column:
        max_items = lit(_TRACKED_VALUES)
        return call_function("approx_top_k_accumulate", col(column), max_items).alias(
            column
        )

    def estimate_top_k(column: str) -> Column:
        merged = call_function(
            "approx_top_k_combine", col(column), lit(_TRACKED_VALUES)
        )
        return call_function(
            "approx_top_k_estimate", merged, lit(ceil(1 / min_share) + 1)
        )

    top_k_map = map_from_arrays(
        lit(list(columns)), array(*map(estimate_top_k, columns))
    )
    return (
        df.groupBy(spark_partition_id() % _MERGE_GROUPS)
        .agg(count("*").alias("rows"), *map(build_sketch, columns))
        # Spark cannot combine zero sketches. Group by a constant so empty input yields no rows.
        .groupBy(lit("all"))
        .agg(F.sum("rows").alias("total"), top_k_map.alias("by_column"))
        .select("total", explode("by_column").alias("column_name", "items"))
        .select("total", "column_name", inline("items"))
        .filter(isnotnull("item") & (col("count") >= col("total") * min_share))
        .selectExpr("column_name", "item AS column_value", "count AS records")
    )
