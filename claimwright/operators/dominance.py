"""Two-dimensional dominance counting without a pairwise join."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, col, explode, lit, shiftright, when

from claimwright.operators.joins import lookup
from claimwright.operators.running import accumulate, min_before, total
from claimwright.operators.skew import HotKeys
from claimwright.storage import materialize


def count_dominated(
    points: DataFrame, probes: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """For each probe, count points with the same keys, a smaller `id` and a smaller or equal `value`.

    Returns the count (`matches`) and `first_match_id` for each probe `id` with at least one match.

    Values are replaced by their rank among the key's points. A rank is less than another exactly
    when it has a 0 at the highest bit where they differ. Points and probes are therefore grouped by
    bit position and higher-bit prefix, and matches are found with a running count in id order. The
    cost is O(n log d) for n rows and d distinct values.
    """
    tagged = materialize(
        points.withColumn("is_point", lit(1)).unionByName(
            probes.withColumn("is_point", lit(0))
        )
    )
    value_keys = [*keys, "value"]
    distinct_values = materialize(
        tagged.groupBy(value_keys).agg(F.max("is_point").alias("has_point"))
    )
    ranks = materialize(
        accumulate(distinct_values, keys, ["value"], {"rank": total(col("has_point"))})
    )
    max_rank = ranks.agg(F.max("rank")).first()[0] or 1

    positive_ranks = ranks.filter("rank > 0").drop("has_point")
    ranked = lookup(
        tagged, positive_ranks, value_keys, "inner", hot=HotKeys.of(tagged, value_keys)
    )
    higher_bits = _shift_right(col("rank") - col("is_point"), col("bit"))
    bit_groups = materialize(
        ranked.withColumn("bit", explode(lit(list(range(max_rank.bit_length())))))
        .filter(higher_bits % 2 != col("is_point"))
        .select(
            *keys, "bit", shiftright(higher_bits, 1).alias("prefix"), "id", "is_point"
        )
    )
    running_aggregates = {
        "matches": total(col("is_point")),
        "first_match_id": min_before(when(col("is_point") == 1, col("id"))),
    }
    return (
        accumulate(
            bit_groups, [*keys, "bit", "prefix"], ["id", "is_point"], running_aggregates
        )
        .filter("is_point = 0 AND matches > 0")
        .groupBy("id")
        .agg(
            F.sum("matches").alias("matches"),
            F.min("first_match_id").alias("first_match_id"),
        )
    )


def _shift_right(value: Column, n_bits: Column) -> Column:
    return call_function("shiftright", value, n_bits)
