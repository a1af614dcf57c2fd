"""Claim development triangles and chain-ladder reserve estimates."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    coalesce,
    col,
    count,
    explode,
    greatest,
    lit,
    product,
    sequence,
    trunc,
    when,
    zeroifnull,
)

from claimwright.functions.times import calendar_months_between, utc_date
from claimwright.layers.versions import summarize_claim_rows
from claimwright.storage import materialize


def build_development_triangle(bronze: DataFrame) -> DataFrame:
    """Aggregate claim counts and amounts by treatment month and reporting lag in months."""
    reported_at = F.min("landed_at").alias("reported_at")
    value_cols = ["claim_amount", "claim_date"]
    claims = summarize_claim_rows(bronze, ["claim_id"], value_cols, reported_at)
    lag = greatest(
        calendar_months_between("claim_date", utc_date("reported_at")), lit(0)
    )
    triangle = (
        claims.filter(
            "claim_id IS NOT NULL AND claim_date IS NOT NULL AND claim_amount > 0"
        )
        .groupBy(
            trunc("claim_date", "month").alias("claim_month"), lag.alias("lag_months")
        )
        .agg(count("*").alias("claims"), F.sum("claim_amount").alias("claim_amount"))
    )
    month_window = Window.partitionBy("claim_month")
    cumulative = col("cumulative_amount")
    return triangle.withColumn(
        "cumulative_amount",
        F.sum("claim_amount").over(month_window.orderBy("lag_months")),
    ).withColumn("reported_share", cumulative / F.max(cumulative).over(month_window))


def estimate_reserves(triangle: DataFrame, today: date) -> DataFrame:
    """Estimate the incurred but not reported (IBNR) amount per treatment month by chain ladder.

    Each lag's development factor is derived from the months that have reached that lag and applied
    to those that have not. Lags are whole months, so `valued_on` is the latest month end on or
    before `today`, and only claims treated and reported by then are included.

    Months before the first report have incomplete history, and their claims are often misdated.
    They appear in the output but are excluded from factor estimation (`shapes_factors` is false).
    """
    valued_on = (today + timedelta(days=1)).replace(day=1) - timedelta(days=1)
    amount = col("claim_amount")
    lag = col("lag")
    age = col("age_months")
    months = calendar_months_between("claim_month", lit(valued_on))
    cells = materialize(
        triangle.withColumn("age_months", months).filter(col("lag_months") <= age)
    )
    first_report = cells.agg(
        F.min(add_months("claim_month", col("lag_months")))
    ).first()[0]
    cells = cells.withColumn("shapes_factors", col("claim_month") >= lit(first_report))

    incremental = F.sum(when(col("lag_months") == lag, amount))
    prior_cumulative = F.sum(when(col("lag_months") < lag, amount))
    development_factors = (
        cells.filter("shapes_factors")
        .withColumn("lag", explode(sequence("lag_months", age)))
        .filter(lag > 0)
        .groupBy(lag)
        .agg((1 + zeroifnull(incremental / prior_cumulative)).alias("growth"))
        .withColumn("age_months", explode(sequence(lit(0), lag - 1)))
        .groupBy(age)
        .agg(product("growth").alias("development_factor"))
    )
    reported = col("reported_amount")
    factor = coalesce("development_factor", lit(1.0))
    by_month = cells.groupBy("claim_month", age, "shapes_factors")
    reported_to_date = by_month.agg(F.sum(amount).alias("reported_amount"))
    return reported_to_date.join(development_factors, "age_months", "left").select(
        lit(valued_on).alias("valued_on"),
        *reported_to_date.columns,
        factor.alias("development_factor"),
        (reported * factor).alias("ultimate_amount"),
        (reported * (factor - 1)).alias("reserve"),
    )
