"""Detect exact and near-duplicate claims billed under different claim ids."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    expr,
    floor,
    greatest,
    lit,
    log,
    sequence,
    unix_date,
    when,
    xxhash64,
)

from claimwright.functions.rules import all_present
from claimwright.operators.dominance import count_dominated
from claimwright.operators.joins import lookup
from claimwright.operators.skew import NO_HOT_KEYS, HotKeys
from claimwright.storage import materialize

_EXACT_MATCH_KEYS = ["customer_id", "hospital_id", "claim_date", "claim_amount"]
_NEAR_MATCH_KEYS = ["customer_id", "hospital_id", "diagnosis_code"]
_BLOCKING_KEYS = [*_NEAR_MATCH_KEYS, "week"]
_OUTPUT_COLUMNS = ["claim_id", "customer_id", "claim_date", "claim_amount"]

# Near duplicates are at most three days apart and differ by at most 1/50 of the larger amount.
_MAX_DAYS = 3
_TOLERANCE_DIVISOR = 50

# Log-scale band width, slightly narrower than an amount's tolerance range.
_BAND_WIDTH = 2 / _TOLERANCE_DIVISOR

# Multiplying a double by this gives the next lower double.
_NEXT_DOWN_FACTOR = 1 - 2**-53


def find_exact_duplicates(claims: DataFrame) -> DataFrame:
    """Return duplicate groups by customer, hospital, date and amount, with the excess billed."""
    return (
        claims.filter(all_present(*_EXACT_MATCH_KEYS) & (col("claim_amount") > 0))
        .groupBy(xxhash64(*_EXACT_MATCH_KEYS), *_EXACT_MATCH_KEYS)
        .agg(F.min("claim_id").alias("first_claim_id"), count("*").alias("claims"))
        .filter("claims > 1")
        .select("first_claim_id", *_EXACT_MATCH_KEYS, "claims")
        .withColumn("excess_amount", col("claim_amount") * (col("claims") - 1))
    )


def find_near_duplicates(
    claims: DataFrame, max_pairwise_block_size: int = 64
) -> DataFrame:
    """Return near duplicates of lower-id claims, with the match count and smallest matching id.

    Claims match if they share customer, hospital and diagnosis and are within the date and amount
    tolerances. They are blocked by those keys and week, and each claim probes the one or two blocks
    its date range overlaps. Blocks of up to `max_pairwise_block_size` claims are compared pairwise.
    Matches in larger blocks are counted exactly without generating pairs.
    """
    eligible = claims.filter(
        all_present(*_NEAR_MATCH_KEYS, "claim_date") & (col("claim_amount") > 0)
    )
    with_day = materialize(eligible).withColumn("day", unix_date("claim_date"))
    day = col("day")
    candidates = with_day.withColumn("week", _week(day))
    probe_weeks = sequence(_week(day - _MAX_DAYS), _week(day + _MAX_DAYS))
    probes = with_day.withColumn("week", explode(probe_weeks))

    block_sizes = candidates.groupBy(_BLOCKING_KEYS).count()
    large_blocks = materialize(
        block_sizes.filter(col("count") > max_pairwise_block_size).drop("count")
    )
    if large_blocks.isEmpty():
        matches = _compare_pairwise(probes, candidates, NO_HOT_KEYS)
    else:
        hot_keys = HotKeys.of(candidates, _BLOCKING_KEYS)
        matches = _compare_pairwise(
            probes,
            lookup(candidates, large_blocks, _BLOCKING_KEYS, "left_anti", hot=hot_keys),
            hot_keys,
        )
        band_matches = _count_matches_by_band(
            *(
                lookup(df, large_blocks, _BLOCKING_KEYS, "left_semi", hot=hot_keys)
                for df in (probes, candidates)
            )
        )
        matches = matches.unionByName(
            with_day.select(_OUTPUT_COLUMNS).join(band_matches, "claim_id")
        )
    return matches.groupBy(_OUTPUT_COLUMNS).agg(
        F.sum("matches").alias("matches"),
        F.min("first_match_id").alias("first_match_id"),
    )


def _week(day: Column) -> Column:
    return floor(day / (2 * _MAX_DAYS + 1))


def _are_close(amount: Column, other: Column) -> Column:
    return F.abs(amount - other) * _TOLERANCE_DIVISOR <= greatest(amount, other)


def _compare_pairwise(
    probes: DataFrame, candidates: DataFrame, hot_keys: HotKeys
) -> DataFrame:
    aliased_candidates = candidates.selectExpr(
        *_BLOCKING_KEYS,
        "claim_id AS first_match_id",
        "day AS other_day",
        "claim_amount AS other_amount"
    )
    return (
        lookup(probes, aliased_candidates, _BLOCKING_KEYS, "inner", hot=hot_keys)
        .filter(col("first_match_id") < col("claim_id"))
        .filter(F.abs(col("day") - col("other_day")) <= _MAX_DAYS)
        .filter(_are_close(col("claim_amount"), col("other_amount")))
        .select(
            *_OUTPUT_COLUMNS, lit(1).cast("long").alias("matches"), "first_match_id"
        )
    )


def _count_matches_by_band(probes: DataFrame, candidates: DataFrame) -> DataFrame:
    """Count matches per day and amount band using dominance counting.

    A band is narrower than a claim's tolerance range, so only one bound of that range needs
    checking within a band. Negating the amounts turns a lower bound into an upper bound.
    """
    amount = col("claim_amount")
    day = col("day")
    sign = col("sign")
    keys = [*_NEAR_MATCH_KEYS, "day", "band", "sign"]
    id_col = col("claim_id").alias("id")
    points = (
        candidates.withColumn("band", _band(amount))
        .withColumn("sign", explode(lit([-1, 1])))
        .select(*keys, id_col, (sign * amount).alias("value"))
    )
    band_probes = (
        probes.withColumns(_close_range(amount))
        .withColumn("day", explode(sequence(day - _MAX_DAYS, day + _MAX_DAYS)))
        .filter(_week(day) == col("week"))
        .withColumn(
            "band", explode(sequence(_band(col("lowest")), _band(col("highest"))))
        )
        .withColumn("sign", when(col("band") == _band(col("lowest")), -1).otherwise(1))
        .select(*keys, id_col, expr("if(sign < 0, -lowest, highest) AS value"))
    )
    return count_dominated(points, band_probes, keys).withColumnRenamed(
        "id", "claim_id"
    )


def _band(amount: Column) -> Column:
    return floor(log(amount) / _BAND_WIDTH)


def _close_range(amount: Column) -> dict[str, Column]:
    """Return the exact lowest and highest doubles that `_are_close` accepts for `amount`."""
    low = amount - amount / _TOLERANCE_DIVISOR
    high = amount + amount / (_TOLERANCE_DIVISOR - 1)
    return {
        "lowest": when(_are_close(amount, low), low).otherwise(low / _NEXT_DOWN_FACTOR),
        "highest": when(_are_close(amount, high), high).otherwise(
            high * _NEXT_DOWN_FACTOR
        ),
    }
