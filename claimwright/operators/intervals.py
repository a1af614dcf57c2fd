"""Interval operators: sessionization, and aggregation over the intervals that cover a date."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    count,
    explode,
    isnotnull,
    length,
    lit,
    sequence,
    unix_date,
    when,
    xxhash64,
)

from claimwright.operators.joins import lookup

# Aligned tiles of 2**0 to 2**21 days can cover any interval within the years 1 to 9999.
_TOP_LEVEL = 21


def sessionize_intervals(
    intervals: DataFrame, key: str, start: Column, end: Column, max_gap: int
) -> DataFrame:
    """Add `run`, a session number for each key's intervals.

    A new session begins when an interval starts more than `max_gap` after all earlier ones end.
    That interval also gets `gap`, its distance from the previous session. `start` and `end` must be
    numeric. One task processes all of a key's intervals, so pre-aggregate them to one per day.
    """
    window = Window.partitionBy("_hash", key).orderBy("_start")
    max_previous_end = F.max(end).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        intervals.withColumns({"_hash": xxhash64(key), "_start": start})
        .withColumn("gap", col("_start") - max_previous_end)
        .withColumn("gap", when(col("gap") > max_gap, col("gap")))
        .withColumn("run", count("gap").over(window))
        .drop("_hash", "_start")
    )


def aggregate_covering(
    dates: DataFrame,
    intervals: DataFrame,
    keys: Sequence[str],
    date_col: str,
    bound_cols: tuple[str, str],
    measures: Mapping[str, tuple[Callable[[Column], Column], Column]],
) -> DataFrame:
    """For each distinct row of `dates`, aggregate its key's `intervals` that contain the date.

    `bound_cols` names the inclusive start and end date columns. Each measure pairs a re-aggregatable
    function, such as sum or max, with its input. The result is null if no interval covers the date.

    A range join would pair every date with every covering interval. Instead, each interval is split
    into aligned power-of-two tiles (dyadic intervals), measures are aggregated per tile, and each
    date is joined to the one tile per level that contains it.
    """
    start, end = (unix_date(name) for name in bound_cols)
    tile_keys = [*keys, "_level", "_tile"]
    merge_exprs = [
        aggregate(col(name)).alias(name) for name, (aggregate, _) in measures.items()
    ]
    tiles = (
        intervals.filter(start <= end)
        .groupBy(*keys, *bound_cols)
        .agg(
            *(
                aggregate(value).alias(name)
                for name, (aggregate, value) in measures.items()
            )
        )
        .withColumn(
            "_level", explode(sequence(lit(0), _bit_length(end - start + 1) - 1))
        )
        .withColumn("_tile", explode(_boundary_tiles(start, end + 1)))
        .filter(isnotnull("_tile"))
        .groupBy(xxhash64(*tile_keys).alias("_hash"), *tile_keys)
        .agg(*merge_exprs)
        .drop("_hash")
    )
    probes = dates.withColumn("_level", explode(sequence(lit(0), lit(_TOP_LEVEL))))
    probes = probes.withColumn("_tile", _tile_index(unix_date(date_col)))
    return lookup(probes, tiles, tile_keys).groupBy(dates.columns).agg(*merge_exprs)


def _bit_length(value: Column) -> Column:
    return length(F.bin(value))


def _tile_index(epoch_day: Column) -> Column:
    return call_function("shiftright", epoch_day, col("_level"))


def _boundary_tiles(start: Column, stop: Column) -> Column:
    """Return a level's two tiles, or nulls, that lie in [start, stop) while their parent does not."""
    low = _tile_index(start - 1) + 1
    high = _tile_index(stop)
    return array(
        when((low < high) & (low % 2 != 0), low),
        when((low < high) & (high % 2 != 0), high - 1),
    )
