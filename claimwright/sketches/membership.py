"""Detection of unknown policy IDs using a blocked Bloom filter of known IDs.

The filter is a table of 64-bit words, with all bits for an ID in a single word. It uses under three
bytes per ID, is built by an aggregation and is probed by a join, so it never has to fit in one
process. The false positive rate is about 1 in 500, and there are no false negatives.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    bit_or,
    broadcast,
    call_function,
    col,
    count,
    isnotnull,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

_IDS_PER_WORD = 3
_BITS_PER_ID = 8
_MAX_BROADCAST_WORDS = 1 << 22


def build_policy_bloom_filter(policy_raw: DataFrame) -> DataFrame:
    """Build the policy ID filter: each populated `word` index, its `bits` and the total `words`."""
    ids = policy_raw.select("policy_id").filter(isnotnull("policy_id"))
    num_words = (
        ids.agg(approx_count_distinct("policy_id")).first()[0] // _IDS_PER_WORD + 1
    )
    bloom_filter = ids.groupBy(_word(num_words).alias("word")).agg(
        bit_or(_bits()).alias("bits")
    )
    return bloom_filter.withColumn("words", lit(num_words).cast("long"))


def screen_unknown_ids(
    bronze: DataFrame,
    bloom_filter: DataFrame,
    max_broadcast_words: int = _MAX_BROADCAST_WORDS,
) -> DataFrame:
    """Return claims' policy IDs that are definitely not in the filter, with exact record counts.

    A filter of up to `max_broadcast_words` is broadcast and probed map-side, so only unknown IDs
    are shuffled. For a larger filter, claims are first aggregated to one row per ID.
    """
    num_words = bloom_filter.agg(F.max("words")).first()[0] or 1

    def find_unknown(df: DataFrame, filter_df: DataFrame) -> DataFrame:
        joined = df.withColumn("word", _word(num_words)).join(filter_df, "word", "left")
        might_contain = col("bits").bitwiseAND(_bits()).eqNullSafe(_bits())
        return joined.filter(~might_contain).select(df.columns)

    claims = bronze.filter(isnotnull("policy_id")).select("policy_id", "landed_at")
    agg_exprs = count("*").alias("records"), F.min("landed_at").alias("first_landed_at")
    if num_words <= max_broadcast_words:
        return (
            find_unknown(claims, broadcast(bloom_filter))
            .groupBy("policy_id")
            .agg(*agg_exprs)
        )
    return find_unknown(claims.groupBy("policy_id").agg(*agg_exprs), bloom_filter)


def _word(num_words: int) -> Column:
    return pmod(xxhash64("policy_id"), lit(num_words))


def _bits() -> Column:
    """Build the ID's bitmask, using each 6-bit chunk of a second hash as a bit offset."""
    hashed = xxhash64(lit(1), "policy_id")
    offsets = (
        shiftright(hashed, 6 * i).bitwiseAND(63).cast("int")
        for i in range(_BITS_PER_ID)
    )
    one = lit(1).cast("long")
    masks = (call_function("shiftleft", one, offset) for offset in offsets)
    return reduce(lambda acc, mask: acc.bitwiseOR(mask), masks)
