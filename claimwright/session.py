"""SparkSession creation and recommended configuration."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Config keys for the built-in queries: the report time, and the lake that stores their tables,
# models and streaming checkpoints. If no lake is set, they use temporary storage.
REPORT_TIME_SETTING = "spark.claimwright.reportTime"
RESULTS_LAKE_SETTING = "spark.claimwright.resultsLake"
DEFAULT_REPORT_TIME = "2025-12-31T23:50Z"

# Streams process a backlog in micro-batches of this many bytes, so a failure replays only one.
BATCH_BYTES_SETTING = "spark.claimwright.maxBatchBytes"
DEFAULT_BATCH_BYTES = 256 << 30

SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Runs repeat many small query plans, and each stream has its own session. Share the codegen
    # cache across them to avoid recompilation.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.ui.enabled": "false",
}


def build_session(
    app_name: str = "claimwright", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. Results do not depend on `SETTINGS`, so any session can be used."""
    options = {**SETTINGS, **(settings or {})}
    return SparkSession.builder.appName(app_name).config(map=options).getOrCreate()


@contextmanager
def overriding(spark: SparkSession, name: str, value: int) -> Iterator[None]:
    """Temporarily override a session config value and restore it on exit."""
    previous_value = spark.conf.get(name, None)
    spark.conf.set(name, str(value))
    try:
        yield
    finally:
        if previous_value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, previous_value)


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is in local mode, with all tasks running in the driver JVM."""
    master = spark.sparkContext.master
    return master == "local" or master.startswith("local[")
