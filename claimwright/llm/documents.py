"""Helpers for reading corpus tables, selecting holdout rows and building document keys."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, crc32, struct, xxhash64


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read `<name>.parquet`, repartitioning across all cores if it has too few partitions."""
    df = spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")
    parallelism = spark.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() * 2 > parallelism:
        return df
    # Sort so that a retried task sees the same rows in the same order.
    return df.repartition(parallelism, df[0]).sortWithinPartitions(df[0])


def is_holdout(folds: int, test_fold: int = 2) -> Column:
    """Return whether the CRC32 of `doc_id` assigns a row to `test_fold`. False for null ids."""
    return (crc32(col("doc_id").cast("string")) % folds).eqNullSafe(test_fold)


def document_key() -> Column:
    """Return a non-null key shared only by rows with the same `doc_id` and `text`."""
    return concat_ws(":", F.hex(xxhash64("doc_id", "text")), "doc_id")


def with_keys(docs: DataFrame) -> DataFrame:
    """Add `key` and nest each row in a `doc` struct to avoid name clashes with helper columns."""
    return docs.select(document_key().alias("key"), struct("*").alias("doc"))
