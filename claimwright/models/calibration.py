"""Calibration of fraud rule combinations against review verdicts."""

from itertools import product

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrays_zip, inline, lit

from claimwright.fraud.verdicts import RULE_NAMES

_MAX_NEWTON_STEPS = 100
_TOLERANCE = 1e-12


def calibrate_rules(overlap: DataFrame) -> DataFrame:
    """Estimate fraud probability for all eight combinations of the three rules by logistic regression.

    The counts in `overlap`, the output of `compute_rule_overlap`, are sufficient statistics for the
    likelihood, so the claims are scanned only once and the fit uses at most eight rows.
    """
    observed = {
        tuple(row[name] for name in RULE_NAMES): row for row in overlap.collect()
    }
    combinations = list(product((False, True), repeat=len(RULE_NAMES)))
    reviewed, confirmed = (
        np.array(
            [
                observed[flags][name] if flags in observed else 0
                for flags in combinations
            ]
        )
        for name in ("reviewed", "confirmed")
    )
    inputs = np.array([(True, *flags) for flags in combinations], dtype=float)
    probabilities = _sigmoid(inputs @ fit_ridge_logistic(inputs, reviewed, confirmed))

    columns = (*zip(*combinations, strict=True), reviewed, probabilities)
    column_names = (*RULE_NAMES, "training_claims", "fraud_probability")
    rows = inline(arrays_zip(*(lit(np.array(column)) for column in columns)))
    return overlap.sparkSession.range(1).select(rows).toDF(*column_names)


def fit_ridge_logistic(
    inputs: np.ndarray, trials: np.ndarray, successes: np.ndarray
) -> np.ndarray:
    """Return the weights that minimise the total log loss plus half their squared L2 norm."""

    def loss(weights: np.ndarray) -> float:
        logits = inputs @ weights
        return (
            trials @ np.logaddexp(0, logits)
            - successes @ logits
            + weights @ weights / 2
        )

    weights = np.zeros(inputs.shape[1])
    for _ in range(_MAX_NEWTON_STEPS):
        probs = _sigmoid(inputs @ weights)
        gradient = inputs.T @ (trials * probs - successes) + weights
        hessian = inputs.T * (trials * probs * (1 - probs)) @ inputs + np.eye(
            len(weights)
        )
        step = np.linalg.solve(hessian, gradient)
        while loss(weights - step) > loss(weights) * (1 + _TOLERANCE):
            step /= 2
        weights -= step
        if np.abs(step).max() < _TOLERANCE:
            break
    return weights


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))
