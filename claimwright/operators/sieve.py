"""Bloom filter pre-filtering, applied at scan time to reduce the number of shuffled rows.

The filters have a fixed size and return false positives but no false negatives, so an exact check
must follow. Too many keys raise the false positive rate, which affects only performance.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    col,
    expr,
    isnull,
    lit,
    shiftright,
    shiftrightunsigned,
    xxhash64,
)

from claimwright.operators.joins import lookup
from claimwright.operators.skew import NO_HOT_KEYS, HotKeys
from claimwright.storage import materialize

# A key's hash code selects one of 2^20 words and three of the 64 bits in that word.
_WORD_BITS, _PLACE_BITS, _PLACES = 20, 6, 3


class KeySieve:
    """A broadcastable Bloom filter over the `keys` columns. Null is treated as a regular value."""

    def __init__(self, keys: Sequence[str], words: DataFrame):
        self.keys = list(keys)
        self.words = words

    @classmethod
    def of(cls, keys_df: DataFrame) -> "KeySieve":
        """Build a filter over all columns of `keys_df`. Probed columns must have the same types."""
        return cls(
            keys_df.columns, _build_bitset_words(keys_df.select(_code(keys_df.columns)))
        )

    @classmethod
    def of_repeats(cls, df: DataFrame, keys: Sequence[str]) -> "KeySieve":
        """Build a filter of the duplicate keys in `df`, shuffling only short hashes."""
        duplicate_hashes = df.groupBy(_code(keys)).count().filter(col("count") > 1)
        return cls(keys, _build_bitset_words(duplicate_hashes))

    def stored(self) -> "KeySieve":
        """Return an eagerly materialized copy of this filter for reuse."""
        return KeySieve(self.keys, materialize(self.words))


def split_by_filters(
    df: DataFrame, *bloom_filters: KeySieve
) -> tuple[DataFrame, DataFrame]:
    """Split `df` into rows that match any filter and the rest. Each result rescans `df`."""
    flagged = df.withColumn("_is_caught", lit(False))
    is_match = col("_is_caught")
    for bloom_filter in bloom_filters:
        hashed = flagged.select("*", _code(bloom_filter.keys)).select(
            "*", _word(), _mask()
        )
        all_bits_set = col("_bits").bitwiseAND(col("_mask")).eqNullSafe(col("_mask"))
        probed = hashed.join(broadcast(bloom_filter.words), "_word", "left")
        flagged = probed.withColumn("_is_caught", is_match | all_bits_set)
        flagged = flagged.drop("_code", "_word", "_mask", "_bits")
    return flagged.filter(is_match).drop("_is_caught"), flagged.filter(~is_match).drop(
        "_is_caught"
    )


def bloom_semi_join(
    df: DataFrame, keys_df: DataFrame, hot: HotKeys = NO_HOT_KEYS
) -> DataFrame:
    """Null-safe semi join `df` with `keys_df`, using a Bloom filter to reduce the shuffle."""
    # Use an inner join, because Spark would push a semi or anti join below the Bloom filter.
    keys_df = keys_df.distinct()
    candidates, _ = split_by_filters(df, KeySieve.of(keys_df))
    return lookup(
        candidates, keys_df, keys_df.columns, "inner", nulls_match=True, hot=hot
    )


def bloom_anti_join(
    df: DataFrame, keys_df: DataFrame, hot: HotKeys = NO_HOT_KEYS
) -> DataFrame:
    """Return the rows that `bloom_semi_join` excludes, shuffling only Bloom filter matches."""
    keys_df = keys_df.distinct()
    candidates, unmatched = split_by_filters(df, KeySieve.of(keys_df))
    flagged_keys = keys_df.withColumn("_is_gone", lit(True))
    joined = lookup(
        candidates, flagged_keys, keys_df.columns, nulls_match=True, hot=hot
    )
    return unmatched.unionByName(joined.filter(isnull("_is_gone")).drop("_is_gone"))


def _code(keys: Sequence[str]) -> Column:
    unused_bits = 64 - _WORD_BITS - _PLACES * _PLACE_BITS
    return shiftrightunsigned(xxhash64(*keys), unused_bits).alias("_code")


def _word() -> Column:
    return shiftright("_code", _PLACES * _PLACE_BITS).alias("_word")


def _mask() -> Column:
    bit_offsets = (
        f"int(shiftright(_code, {n * _PLACE_BITS}) & 63)" for n in range(_PLACES)
    )
    return expr(" | ".join(f"shiftleft(1L, {offset})" for offset in bit_offsets)).alias(
        "_mask"
    )


def _build_bitset_words(hashes: DataFrame) -> DataFrame:
    return (
        hashes.select(_word(), _mask())
        .groupBy("_word")
        .agg(bit_or("_mask").alias("_bits"))
    )
