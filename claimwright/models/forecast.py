"""Daily claim volume forecasts over a horizon of several weeks."""

from collections import Counter
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    datediff,
    explode,
    get,
    lit,
    sequence,
    zeroifnull,
)

from claimwright.functions.text import canonical_code
from claimwright.operators.joins import equi_join
from claimwright.storage import materialize

# Half-life of a day's weight in the exponentially smoothed level.
_HALF_LIFE_DAYS = 14


def forecast_volumes(
    claims: DataFrame, start: date, cutoff: date, days_ahead: int
) -> DataFrame:
    """Return daily forecast and actual counts per type from `cutoff`, trained on [start, cutoff).

    Each forecast is the claim type's exponentially smoothed level times a weekday factor. The
    factors are pooled across all types, which keeps them stable for rare types.
    """
    claim_date = col("claim_date")
    end_date = cutoff + timedelta(days=days_ahead - 1)
    counts = materialize(
        claims.filter(claim_date.between(start, end_date))
        .groupBy(canonical_code("claim_type").alias("claim_type"), claim_date)
        .agg(count("*").alias("claims"))
    )
    history = counts.filter(claim_date < cutoff)
    history_dates = [start + timedelta(days=n) for n in range((cutoff - start).days)]
    factors = _weekday_factors(history, history_dates)

    # Days without claims have no row, so sum the weights over all calendar dates.
    exposure = sum(
        _decay_weight((cutoff - d).days) * factors[d.weekday()] for d in history_dates
    )
    level = (
        F.sum(_decay_weight(datediff(lit(cutoff), claim_date)) * col("claims"))
        / exposure
    )
    levels = history.groupBy("claim_type").agg(level.alias("level"))

    horizon = levels.withColumn(
        "claim_date", explode(sequence(lit(cutoff), lit(end_date)))
    )
    return equi_join(
        horizon, counts, ["claim_type", "claim_date"], "left", nulls_match=True
    ).select(
        "claim_type",
        claim_date.alias("forecast_date"),
        zeroifnull("claims").alias("actual_claims"),
        (col("level") * get(lit(factors), F.weekday(claim_date))).alias(
            "forecast_claims"
        ),
    )


def _decay_weight(age_in_days: Column | int) -> Column | float:
    return 0.5 ** (age_in_days / _HALF_LIFE_DAYS)


def _weekday_factors(history: DataFrame, history_dates: list[date]) -> list[float]:
    """Return mean claim counts per weekday, Monday first, with add-one smoothing to avoid zeros."""
    totals = dict(
        history.groupBy(F.weekday("claim_date")).agg(F.sum("claims")).collect()
    )
    occurrences = Counter(day.weekday() for day in history_dates)
    return [
        (totals.get(weekday, 0) + 1) / max(occurrences[weekday], 1)
        for weekday in range(7)
    ]
