"""Load history and source file lineage reports."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    date_add,
    datediff,
    desc_nulls_last,
    explode,
    lead,
    lit,
    posexplode,
    sequence,
    sort_array,
    struct,
    when,
    zeroifnull,
)

from claimwright.functions.rules import is_flagged
from claimwright.functions.times import utc_date


def get_latest_arrivals(bronze: DataFrame, limit: int) -> DataFrame:
    """Return the `limit` most recently landed rows, ranked by `position`."""
    sort_cols = ["landed_at", *(name for name in bronze.columns if name != "landed_at")]
    latest = bronze.orderBy(*map(desc_nulls_last, sort_cols)).limit(limit)
    ranked = latest.agg(
        sort_array(collect_list(struct(*sort_cols)), asc=False).alias("rows")
    )
    return ranked.select(posexplode("rows")).select(
        (col("pos") + 1).alias("position"), *(f"col.{name}" for name in bronze.columns)
    )


def build_load_history(policy_raw: DataFrame) -> DataFrame:
    """Summarize policy loads per UTC day, filling gaps with zero counts and `days_stale`."""
    daily_loads = policy_raw.groupBy(utc_date("ingestion_date").alias("day")).agg(
        count_distinct("ingestion_date").alias("loads"),
        count_distinct("source_file").alias("files"),
        count("*").alias("records"),
        count_distinct("policy_id").alias("policies"),
    )
    # The unpartitioned window is safe: it has at most one row per day, regardless of load size.
    days_to_next_load = datediff(lead("day").over(Window.orderBy("day")), "day")
    stale = col("days_stale")
    return (
        daily_loads.withColumn("missed", coalesce(days_to_next_load - 1, lit(0)))
        .withColumn("days_stale", explode(sequence(lit(0), "missed")))
        .select(
            date_add("day", stale).alias("load_date"),
            *(
                when(stale == 0, col(c)).otherwise(0).alias(c)
                for c in daily_loads.columns[1:]
            ),
            stale,
        )
    )


def build_file_lineage(
    policy_raw: DataFrame, active: DataFrame, scored: DataFrame
) -> DataFrame:
    """Summarize the raw records, active policies and downstream claims of each policy file.

    `scored` must contain gold rows with `policy_source_file` and `claim_source_file` columns.
    """
    policy_file = col("source_file").alias("policy_source_file")
    record_counts = policy_raw.groupBy(policy_file).agg(count("*").alias("records"))
    active_counts = active.groupBy(policy_file).agg(count("*").alias("active_policies"))
    claim_stats = scored.groupBy("policy_source_file").agg(
        count("*").alias("claims"),
        count_distinct("claim_source_file").alias("claim_deliveries"),
        F.sum("claim_amount").alias("claim_amount"),
        count_if(is_flagged()).alias("flagged_claims"),
    )
    file_stats = record_counts.join(active_counts, "policy_source_file", "left")
    lineage = file_stats.join(claim_stats, "policy_source_file", "left")
    return lineage.withColumns({name: zeroifnull(name) for name in lineage.columns[1:]})
