"""Table maintenance: small-file compaction and summary statistics."""

import logging
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, count_if, lit

from claimwright.functions.times import utc_date
from claimwright.layers.claims_silver import read_silver_and_rejects
from claimwright.sources.lake import CATALOG_NAMES, Lake
from claimwright.storage import Folder

log = logging.getLogger(__name__)

# The first of these columns present in a table is its amount column, and determines its key column.
_KEY_BY_AMOUNT_COLUMN = {
    "claim_amount": "claim_id",
    "sum_insured": "policy_id",
    "total_claim_amount": "claim_date",
}


class FileCounts(NamedTuple):
    """The number of data files in a table `before` and `after` compaction."""

    before: int
    after: int


def compact_claims(lake: Lake) -> dict[str, FileCounts]:
    """Compact the small files of bronze, silver and rejects. Call once the streams have caught up.

    Superseded files are deleted only in a temporary lake. Otherwise they are left for the retention
    job, which finds them through `Table.superseded_folders`.
    """
    file_counts = {}
    for table_name in ("claims_bronze", "claims_silver", "claims_rejects"):
        table = getattr(lake, table_name)
        count_before = table.file_count()
        table.compact()
        for path in table.superseded_folders():
            Folder(lake.spark, path).remove_if_scratch()
        file_counts[table_name] = FileCounts(count_before, table.file_count())
        log.info(
            "Compacted %s from %d files to %d", table_name, *file_counts[table_name]
        )
    return file_counts


def summarise_by_landing_day(lake: Lake) -> DataFrame:
    """Summarize the bronze, silver and rejects tables by UTC landing date."""
    landing_date = utc_date("landed_at").alias("landing_date")
    bronze = lake.claims_bronze.read().groupBy(landing_date)
    bronze = bronze.agg(
        F.count("*").alias("bronze_rows"),
        count_distinct("source_file").alias("deliveries"),
        F.sum("claim_amount").alias("bronze_amount"),
    )
    counts = {
        "silver_rows": count_if("is_valid"),
        "reject_rows": count_if(~col("is_valid")),
    }
    validated = read_silver_and_rejects(lake).groupBy(landing_date)
    validated = validated.agg(*(count.alias(name) for name, count in counts.items()))
    summary = bronze.join(validated, "landing_date", "left").fillna(0, list(counts))
    return summary.select(
        "landing_date", "bronze_rows", *counts, "deliveries", "bronze_amount"
    )


def build_catalog_inventory(spark: SparkSession, namespace: str) -> DataFrame:
    """Read each catalog table by name and return its row count, key count and total amount."""

    def summarize_table(table_name: str) -> DataFrame:
        df = spark.table(f"`{namespace}`.{table_name}")
        amount_col = next(
            column for column in _KEY_BY_AMOUNT_COLUMN if column in df.columns
        )
        return df.agg(
            lit(table_name).alias("table_name"),
            F.count("*").alias("row_count"),
            count_distinct(_KEY_BY_AMOUNT_COLUMN[amount_col]).alias("key_count"),
            F.sum(amount_col).alias("total_amount"),
        )

    return reduce(DataFrame.union, map(summarize_table, CATALOG_NAMES.values()))
