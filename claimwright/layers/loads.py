"""Replay the claim history as a sequence of incremental loads."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull, trunc
from pyspark.sql.types import DateType

from claimwright.functions.times import utc_date
from claimwright.layers.versions import newest_stored_claims
from claimwright.operators.sieve import bloom_semi_join, bloom_anti_join
from claimwright.operators.skew import HotKeys
from claimwright.schemas import CLAIMS_BRONZE, build_schema
from claimwright.sources.lake import Lake
from claimwright.storage import (
    materialize,
    scratch_folder,
    use_concurrent_writers,
    parquet_writer,
)

_LOADED_CLAIMS = build_schema(CLAIMS_BRONZE, load_quarter=DateType())

# Limit concurrent writers per task, since each open file buffers a Parquet row group.
_OPEN_QUARTERS = 4


def split_deliveries(
    bronze: DataFrame, cutoff: datetime
) -> tuple[DataFrame, DataFrame]:
    """Split bronze into rows from files that fully landed before `cutoff`, and all other rows.

    The first file after an outage can be huge, so it is spread across tasks to reduce skew.
    """
    is_later = (col("landed_at") >= cutoff) & isnotnull("source_file")
    later_files = materialize(bronze.filter(is_later).select("source_file").distinct())
    hot_keys = HotKeys.of(bronze, "source_file")
    return bloom_anti_join(bronze, later_files, hot_keys), bloom_semi_join(
        bronze, later_files, hot_keys
    )


def apply_quarterly_loads(lake: Lake, bronze: DataFrame) -> DataFrame:
    """Upsert the rows landed in each quarter by claim id, oldest first, and return the table.

    A later load takes precedence even if its record is older. A single pass deduplicates all loads
    and partitions them by quarter, so each upsert reads only its own partition. Compaction is
    deferred until the last load.
    """
    table = lake.keyed("claims_by_load", _LOADED_CLAIMS, ["claim_id"])
    table.create()

    staging = f"{scratch_folder(lake.spark)}/loads"
    with_quarter = bronze.withColumn(
        "load_quarter", trunc(utc_date("landed_at"), "quarter")
    )
    deduplicated = newest_stored_claims(with_quarter, ["claim_id", "load_quarter"])
    with use_concurrent_writers(bronze.sparkSession, _OPEN_QUARTERS):
        parquet_writer(deduplicated).partitionBy("load_quarter").parquet(staging)
    loads = lake.spark.read.schema(_LOADED_CLAIMS).parquet(staging)

    quarters = sorted(
        quarter for (quarter,) in loads.select("load_quarter").distinct().collect()
    )
    for quarter in quarters:
        load = loads.filter(col("load_quarter") == quarter)
        table.upsert(load, more_follow=quarter != quarters[-1])
    return table.read()
