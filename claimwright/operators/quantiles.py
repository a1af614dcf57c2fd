"""Exact quantiles for groups of any size."""

from collections.abc import Mapping, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, when

from claimwright.operators.joins import lookup
from claimwright.operators.running import accumulate, total
from claimwright.operators.skew import HotKeys
from claimwright.storage import materialize


def exact_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    quantiles: Mapping[str, Fraction],
) -> DataFrame:
    """Return each key's `size` n and, for each quantile q, the value at ascending rank ceil(q * n).

    Spark's exact percentile holds a group's values in one task's memory. This instead counts each
    distinct value and computes cumulative counts in blocks. Null values are ignored.
    """
    counts = materialize(
        df.filter(isnotnull(value_col)).groupBy(*keys, value_col).count()
    )
    group_sizes = counts.groupBy(*keys).agg(F.sum("count").alias("size"))
    cumulative_counts = accumulate(
        counts, keys, [value_col], {"reached": total(col("count"))}
    )

    def build_quantile_expr(quantile: Fraction) -> Column:
        reaches_quantile = (
            col("reached") * quantile.denominator >= col("size") * quantile.numerator
        )
        return F.min(when(reaches_quantile, col(value_col)))

    return (
        lookup(
            cumulative_counts,
            group_sizes,
            keys,
            "inner",
            nulls_match=True,
            hot=HotKeys.of(counts, keys),
        )
        .groupBy(*keys, "size")
        .agg(
            *(
                build_quantile_expr(quantile).alias(name)
                for name, quantile in quantiles.items()
            )
        )
    )
