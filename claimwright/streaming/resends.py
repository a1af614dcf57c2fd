"""Deduplicate resent records across the full history of the stream."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import current_timestamp

from claimwright.schemas import CLAIM_RECORD
from claimwright.sources.lake import Lake
from claimwright.sources.streams import drain_into


def deduplicate_stream(stream: DataFrame) -> DataFrame:
    """Emit each distinct row once, in the first micro-batch containing it. Requires update mode.

    Streaming `dropDuplicates` shuffles every duplicate to the task that owns its state, whereas an
    aggregation combines duplicates map-side. The state holds each row's first and last batch
    timestamps, which are deterministic on replay and are equal only while the row is new.
    """
    grouped = stream.withColumn("_batch_time", current_timestamp()).groupBy(
        stream.columns
    )
    is_new = F.min("_batch_time") == F.max("_batch_time")
    return grouped.agg(is_new.alias("_is_new")).filter("_is_new").drop("_is_new")


def drop_resends(lake: Lake, records: DataFrame) -> DataFrame:
    """Update and return the table of claim records, deduplicated across source files."""
    table = lake.table("distinct_claim_records", CLAIM_RECORD)
    deduplicated = deduplicate_stream(records.select(CLAIM_RECORD.names))
    drain_into(deduplicated, lake.checkpoint("distinct_claim_records"), table)
    return table.read()
