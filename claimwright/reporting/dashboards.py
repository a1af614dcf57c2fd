"""KPI views for dashboards and monitoring."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_repeat,
    col,
    collect_list,
    concat,
    count,
    grouping_id,
    isnotnull,
    lit,
    sqrt,
    trunc,
    unix_date,
    weekday,
)

from claimwright.layers.kpi import kpi_measures
from claimwright.schemas import DAILY_KPI


def kpi_cube(scored: DataFrame) -> DataFrame:
    """Aggregate KPIs by month, claim type and fraud flag, with all subtotals.

    `rolled_up` is the grouping ID that distinguishes subtotal nulls from nulls in the data. Its
    bits are 4 for month, 2 for type and 1 for flag. Claims are pre-aggregated so that the cube's
    8x row expansion applies only to the aggregates.
    """
    dimensions = ["claim_month", "claim_type", "fraud_flag"]
    measures = DAILY_KPI.names[1:]
    with_month = scored.withColumn("claim_month", trunc("claim_date", "month"))
    pre_aggregated = with_month.groupBy(dimensions).agg(*kpi_measures())
    cube = pre_aggregated.cube(*dimensions).agg(
        grouping_id().cast("int").alias("rolled_up"),
        *(F.sum(name).alias(name) for name in measures),
    )
    return cube.select("rolled_up", *dimensions, *measures)


def detect_daily_anomalies(
    claims: DataFrame, weeks: int = 8, z_threshold: float = 3
) -> DataFrame:
    """Flag daily claim counts that are outliers for their weekday over the previous `weeks`.

    Days without claims count as 0 in the baseline. A zero-variance baseline never flags an anomaly.
    """
    weekday_window = Window.partitionBy(weekday("claim_date")).orderBy(
        unix_date("claim_date")
    )
    history = collect_list("total_claims").over(
        weekday_window.rangeBetween(-7 * weeks, -7)
    )
    baseline = F.slice(
        concat(history, array_repeat(lit(0).cast("long"), weeks)), 1, weeks
    )
    mean = col("baseline_mean")
    stddev = col("baseline_stddev")
    baseline_sum = aggregate("baseline", lit(0.0), lambda acc, x: acc + x)
    sum_of_squares = aggregate(
        "baseline", lit(0.0), lambda acc, x: acc + (x - mean) ** 2
    )
    exceeds_threshold = F.abs(col("total_claims") - mean) > z_threshold * stddev
    return (
        claims.filter(isnotnull("claim_date"))
        .groupBy("claim_date")
        .agg(count("claim_id").alias("total_claims"))
        .select("claim_date", "total_claims", baseline.alias("baseline"))
        .withColumn("baseline_mean", baseline_sum / weeks)
        .withColumn("baseline_stddev", sqrt(sum_of_squares / (weeks - 1)))
        .withColumn("is_anomaly", (stddev > 0) & exceeds_threshold)
        .drop("baseline")
    )
