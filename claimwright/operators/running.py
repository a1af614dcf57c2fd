"""Skew-aware running totals, row numbers and previous values.

Each key's rows are split into consecutive blocks, so no single task has to process a whole key. A
window runs within each block, and the result is merged with the aggregate of the preceding blocks,
taken from a small table of block summaries.
"""

from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    broadcast,
    col,
    collect_list,
    desc,
    get,
    greatest,
    isnotnull,
    least,
    lit,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from claimwright.operators.joins import (
    MAX_BROADCAST_BYTES,
    equi_join,
    estimate_row_bytes,
)
from claimwright.operators.skew import SAMPLE_ROWS_PER_PART, sample_for_sizing
from claimwright.storage import materialize


class RunningAggregate(NamedTuple):
    """A running aggregate's input, aggregate function, merge function and window frame."""

    value: Column
    aggregate: Callable[[Column], Column]
    merge: Callable[[Column, Column], Column]
    includes_own_row: bool = False
    backwards: bool = False

    def over_rows(self, keys: Sequence[str], order: Sequence[str]) -> Column:
        """Return the window expression that computes the running aggregate for each row."""
        frame_end = Window.currentRow if self.includes_own_row else -1
        return self.aggregate(self.value).over(self._frame(keys, order, frame_end))

    def over_blocks(self, keys: Sequence[str], block: str) -> Column:
        """Return the aggregate of all preceding blocks, for use when grouping by keys and block."""
        return self.aggregate(self.aggregate(self.value)).over(
            self._frame(keys, [block], -1)
        )

    def _frame(
        self, keys: Sequence[str], order: Sequence[str], frame_end: int
    ) -> WindowSpec:
        direction = desc if self.backwards else asc
        window = Window.partitionBy(*keys).orderBy(*map(direction, order))
        return window.rowsBetween(Window.unboundedPreceding, frame_end)


def total(value: Column) -> RunningAggregate:
    """Define a running sum up to and including the current row. `value` must not be null."""
    return RunningAggregate(
        value,
        F.sum,
        lambda partial, carry: partial + zeroifnull(carry),
        includes_own_row=True,
    )


def max_before(value: Column) -> RunningAggregate:
    """Define a running maximum over the preceding rows, ignoring nulls."""
    return RunningAggregate(value, F.max, greatest)


def min_before(value: Column) -> RunningAggregate:
    """Define a running minimum over the preceding rows, ignoring nulls."""
    return RunningAggregate(value, F.min, least)


def min_after(value: Column) -> RunningAggregate:
    """Define a running minimum over the following rows, ignoring nulls."""
    return RunningAggregate(value, F.min, least, backwards=True)


class Timeline:
    """A sort `order` within each key (ascending, nulls first), with block boundaries for hot keys.

    Boundaries come from a sample of `profile` and affect only load balancing, so any table that is
    cheap to read and has similar keys and `order` columns can be used.
    """

    def __init__(self, profile: DataFrame, keys: Sequence[str], order: Sequence[str]):
        self.keys, self.order = keys, order
        boundaries = materialize(_compute_block_boundaries(profile, keys, order))
        max_boundaries, n_bytes = boundaries.agg(
            F.max(size("_cuts")), F.sum(estimate_row_bytes(boundaries))
        ).first()
        self._search_steps = (max_boundaries or 0).bit_length()
        self._cuts = (
            broadcast(boundaries)
            if (n_bytes or 0) <= MAX_BROADCAST_BYTES
            else boundaries
        )

    def accumulate(
        self, df: DataFrame, aggregates: Mapping[str, RunningAggregate]
    ) -> DataFrame:
        """Add a column to `df` for each of the running `aggregates`."""
        if not self._search_steps:
            return _apply_running_aggregates(df, self.keys, self.order, aggregates)
        joined = equi_join(df, self._cuts, self.keys, "left", nulls_match=True)

        # Binary search for the block index: the number of boundaries at or before the row.
        block = col("_found")
        is_split = col("_is_cut")
        search_cols = {
            "_found": lit(0),
            "_at": struct(*self.order),
            "_is_cut": isnotnull("_cuts"),
        }
        joined = joined.withColumns(search_cols)
        for bit in reversed(range(self._search_steps)):
            reaches_boundary = get("_cuts", block + (1 << bit) - 1) <= col("_at")
            joined = joined.withColumn(
                "_found", block + when(reaches_boundary, 1 << bit).otherwise(0)
            )
        result = accumulate_in_blocks(
            joined, self.keys, self.order, aggregates, block, is_split
        )
        return result.drop("_cuts", *search_cols)


def accumulate(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    aggregates: Mapping[str, RunningAggregate],
    profile: DataFrame | None = None,
) -> DataFrame:
    """Add running `aggregates` using a `Timeline` built from `profile`, which defaults to `df`."""
    return Timeline(df if profile is None else profile, keys, order).accumulate(
        df, aggregates
    )


def accumulate_in_blocks(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    aggregates: Mapping[str, RunningAggregate],
    block: Column,
    is_split: Column | None = None,
) -> DataFrame:
    """Add running `aggregates` like `accumulate`, using an explicit `block` such as the month.

    `block` must be non-decreasing in `order`. Block summaries are materialized, so Spark knows their
    size and broadcasts them if they are small. If most keys have a single block, flag the others
    with `is_split`.
    """
    with_block = df.withColumn("_block", block)
    block_keys = [*keys, "_block"]
    partial = _apply_running_aggregates(with_block, block_keys, order, aggregates)

    grouped = (with_block if is_split is None else with_block.filter(is_split)).groupBy(
        block_keys
    )
    block_summaries = grouped.agg(
        *(
            spec.over_blocks(keys, "_block").alias(f"_carried_{n}")
            for n, spec in aggregates.items()
        )
    )

    joined = equi_join(
        partial, materialize(block_summaries), block_keys, "left", nulls_match=True
    )
    merged_cols = [
        spec.merge(col(name), col(f"_carried_{name}")).alias(name)
        for name, spec in aggregates.items()
    ]
    return joined.select(*df.columns, *merged_cols)


def _apply_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    aggregates: Mapping[str, RunningAggregate],
) -> DataFrame:
    """Add running `aggregates` using windows partitioned by `keys`.

    The hash speeds up the sort. The shuffle is on the keys alone, so a second pass can reuse it.
    """
    hashed = df.repartition(*keys).withColumn("_hash", xxhash64(*keys))
    running_cols = {
        name: spec.over_rows(["_hash", *keys], order)
        for name, spec in aggregates.items()
    }
    return hashed.withColumns(running_cols).drop("_hash")


def _compute_block_boundaries(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return sorted boundaries (`_cuts`) that split each hot key into roughly partition-sized blocks."""
    boundaries = F.filter(
        sort_array(collect_list(struct(*order))),
        lambda _, i: (i + 1) % SAMPLE_ROWS_PER_PART == 0,
    )
    sample = sample_for_sizing(df.select(*keys, *order))
    return (
        sample.groupBy(*keys).agg(boundaries.alias("_cuts")).filter(size("_cuts") > 0)
    )
