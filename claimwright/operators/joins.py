"""Skew-aware joins from fact tables to dimension tables."""

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_from_unix_date,
    lit,
    octet_length,
    struct,
    unix_date,
)
from pyspark.sql.types import DateType

from claimwright.operators.skew import NO_HOT_KEYS, SALTED_KEY, HotKeys, toggle_key_hash

MAX_BROADCAST_BYTES = 64 << 20

_MAX_LISTED_VALUES = 512
# Parquet checks file statistics against each value of a short IN list, but only against the min/max
# range of a longer one.
_VALUES_PER_LIST = 10


def lookup(
    facts: DataFrame,
    dimension: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    nulls_match: bool = False,
    hot: HotKeys = NO_HOT_KEYS,
    in_bulk: bool = False,
) -> DataFrame:
    """Join `facts` to a `dimension` that has few rows per key, keeping one copy of the join keys.

    `how` is left, inner, left_semi or left_anti. Facts with a `hot` key are salted across many
    tasks, and only those keys' dimension rows are replicated.

    Adaptive query execution handles any remaining skew. It can do so only for a join directly on
    top of two shuffles, and joining on a computed salted key stops Spark from reusing either side's
    existing partitioning. No hints are used: a side is broadcast only if Spark measures it as small.

    A dimension from `latest_per_key_salted` with the same `hot` keys is already salted and is used
    as is.

    Use `in_bulk` for short keys when `facts` is about the size of the table `hot` was measured on.
    Facts are then shuffled without their key hash. If the session has too few shuffle partitions for
    them, the dimension is repartitioned into more and the facts are co-partitioned with it, unless
    it is broadcast. In that case only salting mitigates skew.
    """
    salted_dim = (
        dimension
        if SALTED_KEY in dimension.columns
        else hot.route_copies(dimension, keys)
    )
    facts, key_exprs = hot.route(facts, keys), {}
    if in_bulk:
        key_exprs = {SALTED_KEY: toggle_key_hash(keys)}
        facts = facts.withColumns(key_exprs)
        salted_dim = hot.deal_if_large(salted_dim, keys)
    return equi_join(
        facts, salted_dim, [SALTED_KEY, *keys], how, nulls_match, key_exprs
    ).drop(SALTED_KEY)


def equi_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str,
    nulls_match: bool = False,
    key_exprs: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Join on identically named `keys`, optionally null-safe, keeping the left key columns.

    A left key in `key_exprs` is compared using that expression, whose result is not shuffled.
    """
    left_keys = {key: col(key) for key in keys} | dict(key_exprs or {})
    right_aliases = {key: f"_right_{key}" for key in keys}
    condition = [
        (
            left_keys[key].eqNullSafe(col(alias))
            if nulls_match
            else left_keys[key] == col(alias)
        )
        for key, alias in right_aliases.items()
    ]
    return left.join(right.withColumnsRenamed(right_aliases), condition, how).drop(
        *right_aliases.values()
    )


def estimate_row_bytes(df: DataFrame) -> Column:
    """Estimate the in-memory size of a broadcast row in bytes, erring on the high side."""
    return octet_length(struct(*df.columns).cast("string")) + 16 * (1 + len(df.columns))


def build_pushdown_filter(df: DataFrame, col_name: str) -> Column:
    """Build a predicate on `col_name` that matches all of its values in `df`, including null.

    Unlike a join, the predicate lets a Parquet scan skip files. It uses IN lists if there are few
    distinct values, and a min/max range otherwise.
    """
    # Collect dates as epoch days, because bad dates can fall outside Python's supported range.
    column = col(col_name)
    is_date = df.schema[col_name].dataType == DateType()
    value_expr = unix_date(column) if is_date else column

    def to_literals(values: Sequence) -> list[Column]:
        return [date_from_unix_date(lit(v)) if is_date else lit(v) for v in values]

    values = [
        row[0] for row in df.select(value_expr).distinct().take(_MAX_LISTED_VALUES + 1)
    ]
    if len(values) > _MAX_LISTED_VALUES:
        bounds = df.agg(F.min(value_expr), F.max(value_expr)).first()
        return column.isNull() | column.between(*to_literals(bounds))
    literals = to_literals([value for value in values if value is not None])
    chunk_size = _VALUES_PER_LIST
    in_predicates = (
        column.isin(literals[i : i + chunk_size])
        for i in range(0, len(literals), chunk_size)
    )
    return reduce(or_, in_predicates, column.isNull() if None in values else lit(False))
