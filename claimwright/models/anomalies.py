"""Unsupervised anomaly scoring for claims.

A feature's surprisal is the negative log of the fraction of claims with an equal or higher value.
A claim's score is the sum of its surprisals (Li et al., "ECOD: unsupervised outlier detection
using empirical cumulative distribution functions", 2022).
"""

from itertools import groupby
from operator import itemgetter

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    col,
    exp,
    floor,
    get,
    least,
    lit,
    posexplode,
    when,
)

from claimwright.storage import materialize

# Features are log-scaled, so this width yields few bins even over a wide range of values.
_BIN_WIDTH = 0.05

# Low amounts are rarely harmful, so they must be this many times rarer than high ones to score equally.
_LOW_BILL_RARITY = 100


def compute_anomaly_scores(features: DataFrame) -> DataFrame:
    """Compute `anomaly_score` from behaviour features for each claim with a positive amount."""
    # Down-weight repeats and shared policies for high-volume accounts, where they are normal.
    activity_weight = least(lit(1.0), exp(3 - col("activity")))
    signals = {
        "amount": col("amount_excess"),
        "burst": col("burst"),
        "repeats": col("repeats") * activity_weight,
        "sharing": when(col("claimants") > 1, 2 / col("claimants")).otherwise(0.0)
        * activity_weight,
    }
    bin_cols = [
        floor(value / _BIN_WIDTH).cast("int").alias(name)
        for name, value in signals.items()
    ]
    positive_claims = features.filter("claim_amount > 0")
    claims = materialize(positive_claims.select("claim_id", "claim_amount", *bin_cols))

    score = lit(0.0)
    for name, (min_bin, counts) in _build_histograms(claims, list(signals)).items():
        surprisals = _tail_surprisal(counts)
        if name == "amount":
            lower_tail_surprisals = _tail_surprisal(counts[::-1])[::-1] - np.log(
                _LOW_BILL_RARITY
            )
            surprisals = np.maximum(surprisals, lower_tail_surprisals)
        score += get(lit(surprisals), col(name) - min_bin)
    return claims.select("claim_id", "claim_amount", score.alias("anomaly_score"))


def _build_histograms(
    claims: DataFrame, bin_cols: list[str]
) -> dict[str, tuple[int, np.ndarray]]:
    """Return each feature's lowest bin and the claim counts per bin, starting from that bin."""
    bin_counts = (
        claims.select(posexplode(array(*bin_cols)))
        .groupBy("pos", "col")
        .count()
        .collect()
    )
    histograms = {}
    for feature_index, rows in groupby(sorted(bin_counts), itemgetter(0)):
        _, bins, counts = np.array(list(rows)).T
        histograms[bin_cols[feature_index]] = int(bins[0]), np.bincount(
            bins - bins[0], counts
        )
    return histograms


def _tail_surprisal(counts: np.ndarray) -> np.ndarray:
    """Return the negative log of the fraction of claims in or above each bin."""
    tail_counts = 1 + counts[::-1].cumsum()[::-1]
    return np.log(tail_counts[0] / tail_counts)
