"""Deduplication to the latest row per key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import desc_nulls_last, row_number, struct, xxhash64

from claimwright.operators.joins import lookup
from claimwright.operators.sieve import KeySieve, split_by_filters
from claimwright.operators.skew import NO_HOT_KEYS, SALTED_KEY, HotKeys


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the latest row for each key (null-safe) by `order`, with nulls sorting lowest.

    `order` must break all ties between a key's distinct rows, or the result depends on input order.

    Spark keeps only the top row per key in each map task, so even a heavily skewed key reaches its
    reducer as one row per task. The hash is the first partition column because Spark's sort is fast
    only when keys differ in their first eight bytes, and business ids share a long prefix.
    """
    return latest_per_key_salted(df, keys, order).drop(SALTED_KEY)


def latest_per_key_prefiltered(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Compute `latest_per_key` for a materialized `df`, which is scanned three times.

    Rows with a unique key need no deduplication, so only the rest are sorted and shuffled.
    """
    possible_duplicates, unique_rows = split_by_filters(
        df, KeySieve.of_repeats(df, keys).stored()
    )
    return unique_rows.unionByName(latest_per_key(possible_duplicates, keys, order))


def latest_per_key_salted(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], hot: HotKeys = NO_HOT_KEYS
) -> DataFrame:
    """Return `latest_per_key` plus the `SALTED_KEY` that `lookup` joins on for the same `hot` keys.

    Without hot keys, the ranking and the join share one shuffle. Otherwise the deduplicated rows are
    shuffled again, which is cheaper than a second scan for the versions of the hot keys.
    """
    window = Window.partitionBy(SALTED_KEY, *keys).orderBy(*map(desc_nulls_last, order))
    ranked = NO_HOT_KEYS.route(df, keys).withColumn("_rank", row_number().over(window))
    latest = ranked.filter("_rank = 1").drop("_rank")
    return hot.route_copies(latest, keys) if hot.has_any(keys) else latest


def lookup_latest(
    facts: DataFrame, versions: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Left join `facts`, assumed to have no hot keys, to the latest row per key in `versions`.

    The join reuses the partitioning of the ranking window, so `versions` is shuffled only once.
    """
    return lookup(facts, latest_per_key_salted(versions, keys, order), keys)


def latest_with_totals(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], *agg_exprs: Column
) -> DataFrame:
    """Return the keys and `order` columns of `latest_per_key`, plus aggregates over each key's rows.

    This is an aggregation, so it also works on a stream, where it keeps one row of state per key.
    """
    grouped = df.groupBy(xxhash64(*keys).alias("_hash"), *keys)
    summary = grouped.agg(F.max(struct(*order)).alias("_latest"), *agg_exprs)
    return summary.select("*", "_latest.*").drop("_hash", "_latest")
