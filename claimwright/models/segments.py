"""Customer segmentation by claim behaviour."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_distinct,
    isnotnull,
    lit,
    log,
    log1p,
    posexplode,
    stddev_pop,
)

from claimwright.sources.lake import Lake
from claimwright.storage import materialize

# A standard deviation below this is floating-point error on a constant feature.
_MIN_STDDEV = 1e-12


def aggregate_customer_claims(claims: DataFrame) -> DataFrame:
    """Aggregate positive-amount claims per customer: count, mean amount and distinct hospitals."""
    positive_claims = claims.filter(
        isnotnull("customer_id") & (col("claim_amount") > 0)
    )
    return positive_claims.groupBy("customer_id").agg(
        count("*").alias("claims"),
        avg("claim_amount").alias("mean_amount"),
        count_distinct("hospital_id").alias("hospitals"),
    )


def segment_customers(
    lake: Lake, customer_stats: DataFrame, num_segments: int = 5, seed: int = 0
) -> DataFrame:
    """Assign each customer a k-means `segment` and write the centroids to `segment_centres`.

    Features are log-transformed and standardised so that neither amounts nor the few very large
    accounts dominate the distances. The table also stores the means and standard deviations used.
    """
    customers = materialize(customer_stats)
    features = [log("claims"), log("mean_amount"), log1p("hospitals")]
    moments = customers.agg(
        array(*map(avg, features)), array(*map(stddev_pop, features))
    )
    means, stddevs = moments.first()
    if means[0] is None:
        return customers.withColumn("segment", lit(0))

    scaled_features = array(*map(_standardise, features, means, stddevs))
    features_df = customers.withColumn("features", array_to_vector(scaled_features))
    k_means = KMeans(
        k=num_segments, seed=seed, maxIter=100, tol=1e-3, predictionCol="segment"
    )
    model = k_means.fit(features_df)

    centres = posexplode(array(*map(lit, model.clusterCenters()))).alias(
        "segment", "centre"
    )
    scaling_cols = lit(means).alias("means"), lit(stddevs).alias("spreads")
    lake.publish("segment_centres", lake.spark.range(1).select(centres, *scaling_cols))
    return model.transform(features_df).drop("features")


def _standardise(axis: Column, mean: float, spread: float) -> Column:
    return (axis - mean) / spread if spread > _MIN_STDDEV else lit(0.0)
