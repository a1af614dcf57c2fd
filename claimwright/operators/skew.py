"""Skew handling: detect hot keys that are too large for one task and split them into salt buckets.

Key frequencies are estimated from a fixed-size sample. They affect only partitioning, never
results, so any cheaper table with a similar key distribution can be profiled instead.
"""

import math
from collections import defaultdict
from collections.abc import Mapping, Sequence
from contextlib import AbstractContextManager, nullcontext
from itertools import starmap

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    lit,
    pmod,
    posexplode,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

from claimwright.session import overriding

SALTED_KEY = "_route"
SAMPLE_ROWS_PER_PART = 32
ROWS_PER_TASK = 250_000

_SHUFFLE_PARTITIONS_SETTING = "spark.sql.shuffle.partitions"
_PARTS_PER_TASK = 4
_MIN_PARTS = 128
_MAX_PARTS = 32_768


def part_count(spark: SparkSession) -> int:
    """Return the number of equal-sized buckets needed to give each shuffle task a few."""
    n_partitions = int(spark.conf.get(_SHUFFLE_PARTITIONS_SETTING))
    return min(max(_PARTS_PER_TASK * n_partitions, _MIN_PARTS), _MAX_PARTS)


def task_count(spark: SparkSession, n_rows: int) -> int:
    """Return a task count that uses all cores, with at most about `ROWS_PER_TASK` rows each."""
    return max(math.ceil(n_rows / ROWS_PER_TASK), spark.sparkContext.defaultParallelism)


def scale_shuffle_partitions(*tables: DataFrame) -> AbstractContextManager:
    """Temporarily raise shuffle partitions so any of the materialized `tables` sorts in memory.

    Affects only jobs that run inside the context. A no-op if the session has enough partitions.
    """
    spark = tables[0].sparkSession
    n_tasks = _increased_partition_count(spark, max(table.count() for table in tables))
    return (
        overriding(spark, _SHUFFLE_PARTITIONS_SETTING, n_tasks)
        if n_tasks
        else nullcontext()
    )


def sample_for_sizing(df: DataFrame, n_rows: int | None = None) -> DataFrame:
    """Sample about `SAMPLE_ROWS_PER_PART` rows per bucket, capped at twice the target size."""
    sample_size = SAMPLE_ROWS_PER_PART * part_count(df.sparkSession)
    n_rows = df.count() if n_rows is None else n_rows
    return df.sample(sample_size / max(n_rows, sample_size), seed=0).limit(
        2 * sample_size
    )


def toggle_key_hash(keys: Sequence[str]) -> Column:
    """XOR `SALTED_KEY` with the hash of `keys`, which removes the hash or restores it.

    Hashes do not compress, whereas the remaining salt adds almost nothing to the shuffle size.
    """
    return col(SALTED_KEY).bitwiseXOR(xxhash64(*keys))


class HotKeys:
    """The skewed values of key columns and the number of salt buckets for each.

    A composite key that was not profiled falls back to the profile of its first column. `tasks`
    is the partition count that the profiled table needs, if the session's setting is too low.
    """

    def __init__(
        self,
        sample_counts: Mapping[tuple[str, ...], Mapping[int, int]],
        tasks: int | None = None,
    ):
        self._parts = {
            key: _parts_by_hash(key, counts) for key, counts in sample_counts.items()
        }
        self.tasks = tasks

    @classmethod
    def of(cls, df: DataFrame, *keys: str | Sequence[str]) -> "HotKeys":
        """Profile several keys, each a column or a list of columns, in a single pass.

        Only hashes are collected to the driver, at most two per bucket for each key.
        """
        key_tuples = [(key,) if isinstance(key, str) else tuple(key) for key in keys]
        n_rows = df.count()
        sample = sample_for_sizing(
            df.select(sorted({name for cols in key_tuples for name in cols})), n_rows
        )
        hashes = sample.select(
            posexplode(array(*(xxhash64(*cols) for cols in key_tuples)))
        )
        skewed = (
            hashes.groupBy("pos", "col")
            .count()
            .filter(col("count") > SAMPLE_ROWS_PER_PART)
        )
        sample_counts = {cols: {} for cols in key_tuples}
        for key_index, key_hash, count in skewed.collect():
            sample_counts[key_tuples[key_index]][key_hash] = count
        return cls(sample_counts, _increased_partition_count(df.sparkSession, n_rows))

    @classmethod
    def of_shares(cls, totals: DataFrame, key: str, share: Column) -> "HotKeys":
        """Derive hot keys from a table with one row per `key`, whose `share` values sum to 1."""
        count = (share * SAMPLE_ROWS_PER_PART * part_count(totals.sparkSession)).cast(
            "long"
        )
        skewed = totals.filter(count > SAMPLE_ROWS_PER_PART).select(
            xxhash64(key), count
        )
        return cls({(key,): dict(skewed.collect())})

    def has_any(self, keys: Sequence[str]) -> bool:
        """Return whether these key columns have any hot values."""
        return self._find(keys) is not None

    def parts(self, keys: Sequence[str]) -> Column:
        """Return the number of salt buckets for each row's key: 1 unless the key is hot."""
        return self._find(keys) if self.has_any(keys) else lit(1)

    def route(self, df: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Add a `SALTED_KEY` column that assigns each row to one of its key's salt buckets.

        The salt is derived from the row's values and, to spread exact duplicates, its partition
        ID. Both are stable across task retries.
        """
        salted_key = xxhash64(*keys)
        if self.has_any(keys):
            salt = xxhash64(
                spark_partition_id(), *starmap(_to_hashable_column, df.dtypes)
            )
            salted_key = salted_key.bitwiseXOR(pmod(salt, self.parts(keys)))
        return df.withColumn(SALTED_KEY, salted_key)

    def route_copies(self, df: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Replicate each row once per salt bucket of its key, with that bucket's `SALTED_KEY`."""
        if not self.has_any(keys):
            return self.route(df, keys)
        replicas = df.withColumn(
            SALTED_KEY, explode(sequence(lit(0), self.parts(keys) - 1))
        )
        return replicas.withColumn(
            SALTED_KEY, xxhash64(*keys).bitwiseXOR(col(SALTED_KEY))
        )

    def deal(
        self, salted_df: DataFrame, keys: Sequence[str], *extra_cols: Column
    ) -> DataFrame:
        """Repartition by `SALTED_KEY`, `keys` and `extra_cols`, into `tasks` partitions if set."""
        toggled = toggle_key_hash(keys)
        compact = salted_df.withColumn(SALTED_KEY, toggled)
        cols = [toggled, *keys, *extra_cols]
        shuffled = (
            compact.repartition(self.tasks, *cols)
            if self.tasks
            else compact.repartition(*cols)
        )
        return shuffled.withColumn(SALTED_KEY, toggled)

    def deal_if_large(self, salted_df: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Repartition with `deal` only if Spark's default shuffle has too few partitions."""
        return self.deal(salted_df, keys) if self.tasks else salted_df

    def _find(self, keys: Sequence[str]) -> Column | None:
        return self._parts.get(tuple(keys), self._parts.get((keys[0],)))


def _increased_partition_count(spark: SparkSession, n_rows: int) -> int | None:
    n_partitions = min(math.ceil(n_rows / ROWS_PER_TASK), _MAX_PARTS)
    return (
        n_partitions
        if n_partitions > int(spark.conf.get(_SHUFFLE_PARTITIONS_SETTING))
        else None
    )


def _to_hashable_column(name: str, kind: str) -> Column:
    """Quote the column name and cast types with maps or variants (unhashable in Spark) to string."""
    column = col("`" + name.replace("`", "``") + "`")
    return column.cast("string") if "map<" in kind or "variant" in kind else column


def _parts_by_hash(
    key: Sequence[str], sample_counts: Mapping[int, int]
) -> Column | None:
    """Build the bucket count expression, rounding up to powers of two to limit `isin` checks."""
    hash_groups = defaultdict(list)
    for key_hash, count in sorted(sample_counts.items()):
        hash_groups[1 << (count // SAMPLE_ROWS_PER_PART).bit_length()].append(key_hash)
    cases = [
        when(xxhash64(*key).isin(hashes), n_buckets)
        for n_buckets, hashes in hash_groups.items()
    ]
    return coalesce(*cases, lit(1)) if cases else None


NO_HOT_KEYS = HotKeys({})
