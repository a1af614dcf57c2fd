"""Rolling sums over date-range window frames."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    first,
    isnotnull,
    isnull,
    struct,
    unix_date,
    when,
)

from claimwright.operators.skew import SALTED_KEY, HotKeys


def non_null_indicator(value: Column | str) -> Column:
    """Return 1 for non-null values and 0 otherwise, so that summing the result gives a count."""
    return isnotnull(value).cast("long")


def with_frame_totals(
    df: DataFrame,
    keys: Sequence[str],
    date_col: str,
    measures: Mapping[str, Column],
    frames: Mapping[str, tuple[int, int]],
    hot: HotKeys,
) -> DataFrame:
    """Add a `<measure>_<frame>` column with the rolling sum of each measure over each frame.

    A frame of `(-30, 0)` covers rows with the same keys (null-safe) dated from 30 days before the
    current row through its own date. Rows with a null date are summed only with each other.

    Uses one range window after a single shuffle of the rows. Totals for `hot` keys are precomputed
    from daily sums, which have at most one row per key and date. A hot key's rows are salted across
    many window partitions, each of which receives the precomputed totals for its date. The number
    of window tasks scales with the size of the table that `hot` was measured on.
    """
    is_hot = hot.parts(keys) > 1
    epoch_day = unix_date(date_col).cast("long")
    day_number = epoch_day.alias("_day")
    measure_cols = [value.alias(f"_{name}") for name, value in measures.items()]

    def sum_over_frames(*partition_cols: str) -> Column:
        window = Window.partitionBy(*partition_cols).orderBy("_day")
        return struct(
            *(
                F.sum(f"_{measure}")
                .over(window.rangeBetween(*bounds))
                .alias(f"{measure}_{frame}")
                for frame, bounds in frames.items()
                for measure in measures
            )
        )

    salted = hot.route(df, keys)
    if not hot.has_any(keys):
        window_input = hot.deal_if_large(salted, keys).select(
            "*", day_number, *measure_cols
        )
        with_totals = window_input.withColumn(
            "_totals", sum_over_frames(SALTED_KEY, *keys)
        )
        return with_totals.select(*df.columns, "_totals.*")

    hot_totals = (
        df.filter(is_hot)
        .groupBy(*keys, date_col, day_number)
        .agg(*(F.sum(value).alias(f"_{name}") for name, value in measures.items()))
        .select(*keys, date_col, sum_over_frames(*keys).alias("_finished"))
    )
    combined = salted.unionByName(
        hot.route_copies(hot_totals, keys), allowMissingColumns=True
    )
    hot_day = when(is_hot, epoch_day)
    partition_cols = [SALTED_KEY, *keys, "_hot_day"]
    precomputed = first("_finished", True).over(
        Window.partitionBy(partition_cols).orderBy("_day")
    )
    return (
        hot.deal(combined, keys, hot_day)
        .select("*", day_number, *measure_cols, hot_day.alias("_hot_day"))
        .withColumn("_totals", coalesce(precomputed, sum_over_frames(*partition_cols)))
        .filter(isnull("_finished"))
        .select(*df.columns, "_totals.*")
    )
