"""Detect claims and hospitals with unusually high amounts for their treatment peer group."""

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, exp, isnotnull, log, sqrt, var_pop

from claimwright.functions.money import HALF_A_CENT
from claimwright.functions.rules import all_present
from claimwright.operators.joins import lookup
from claimwright.operators.quantiles import exact_quantiles
from claimwright.operators.skew import HotKeys
from claimwright.storage import materialize

TREATMENT_KEYS = ("diagnosis_code", "claim_type")
_QUARTILES = {"q1": Fraction(1, 4), "q3": Fraction(3, 4)}

# Treatments with a log-amount variance below this are considered fixed-price.
_VARIANCE_EPSILON = 1e-12


def find_peer_outliers(
    claims: DataFrame, min_peers: int = 20, iqr_multiplier: float = 3
) -> DataFrame:
    """Return claims whose amount exceeds Q3 + `iqr_multiplier` * IQR for their treatment."""
    eligible = _select_comparable_claims(claims, "claim_id")
    quartiles = exact_quantiles(eligible, TREATMENT_KEYS, "claim_amount", _QUARTILES)
    peer_stats = quartiles.filter(col("size") >= min_peers).withColumnRenamed(
        "size", "peers"
    )
    upper_fence = col("q3") + iqr_multiplier * (col("q3") - col("q1"))
    return _join_peer_stats(eligible, peer_stats).filter(
        col("claim_amount") - upper_fence > HALF_A_CENT
    )


def compute_price_levels(
    claims: DataFrame, min_peers: int = 20, max_z_score: float = 3
) -> DataFrame:
    """Compute each hospital's price level relative to all claims for the same treatments.

    `price_level` is a geometric mean of price ratios, so 1.2 means 20% higher. `z_score`
    standardizes it using the hospital's claim count and the variance of the treatments billed.
    """
    eligible = _select_comparable_claims(claims, "hospital_id")
    log_amount = log("claim_amount")
    peer_stats = eligible.groupBy(*TREATMENT_KEYS).agg(
        count("*").alias("peers"),
        avg(log_amount).alias("usual"),
        var_pop(log_amount).alias("variance"),
    )
    is_valid_baseline = (col("peers") >= min_peers) & (
        col("variance") > _VARIANCE_EPSILON
    )
    log_residual = log_amount - col("usual")
    return (
        _join_peer_stats(eligible, peer_stats.filter(is_valid_baseline))
        .filter(isnotnull("hospital_id"))
        .groupBy("hospital_id")
        .agg(
            count("*").alias("claims"),
            exp(avg(log_residual)).alias("price_level"),
            (F.sum(log_residual) / sqrt(F.sum("variance"))).alias("z_score"),
        )
        .withColumn("is_overbilling", col("z_score") > max_z_score)
    )


def _join_peer_stats(claims: DataFrame, peer_stats: DataFrame) -> DataFrame:
    """Join claims to their treatment's peer statistics.

    Materializing the statistics gives Spark their size, so it shuffles the claims only if the
    statistics are too large to broadcast.
    """
    return lookup(
        claims,
        materialize(peer_stats),
        TREATMENT_KEYS,
        "inner",
        hot=HotKeys.of(claims, TREATMENT_KEYS),
    )


def _select_comparable_claims(claims: DataFrame, id_col: str) -> DataFrame:
    eligible = claims.filter(all_present(*TREATMENT_KEYS) & (col("claim_amount") > 0))
    return materialize(eligible.select(id_col, *TREATMENT_KEYS, "claim_amount"))
