"""Streaming file sources with size-limited micro-batches."""

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from claimwright.session import BATCH_BYTES_SETTING, DEFAULT_BATCH_BYTES


def file_stream_reader(spark: SparkSession) -> DataStreamReader:
    """Return a stream reader for files of any age; Spark's default `maxFileAge` is one week."""
    max_bytes = spark.conf.get(BATCH_BYTES_SETTING, str(DEFAULT_BATCH_BYTES))
    return spark.readStream.options(maxFileAge="36500d", maxBytesPerTrigger=max_bytes)


def stream_parquet(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Stream a single Parquet file or a directory of incoming Parquet files."""
    # The file source treats a plain path as a directory, so use a glob to also match a single file.
    parent, sep, name = path.rstrip("/").rpartition("/")
    escaped_name = re.sub(r"([\\{}\[\]*?,])", r"\\\1", name)
    return (
        file_stream_reader(spark)
        .schema(schema)
        .parquet(f"{parent}{sep}{{{escaped_name}}}")
    )
