"""Select claims for manual review: the daily queue and the audit sample."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    count,
    desc,
    desc_nulls_last,
    isnotnull,
    lit,
    row_number,
    shiftright,
    when,
    xxhash64,
)

from claimwright.functions.rules import all_present, is_flagged
from claimwright.operators.joins import lookup
from claimwright.operators.running import accumulate_in_blocks, total
from claimwright.operators.skew import part_count
from claimwright.storage import materialize


def build_daily_queue(gold: DataFrame, reviews: DataFrame, per_day: int) -> DataFrame:
    """Return each day's top `per_day` flagged claims by risk with no open or completed review."""
    flagged = gold.filter(all_present("claim_id", "claim_date") & is_flagged())
    risk_window = Window.partitionBy("claim_date").orderBy(
        desc("risk_score"), desc_nulls_last("claim_amount"), "claim_id"
    )
    return (
        lookup(
            flagged, reviews.select("claim_id").distinct(), ["claim_id"], "left_anti"
        )
        .select(
            "claim_date",
            row_number().over(risk_window).alias("position"),
            *("claim_id", "customer_id", "claim_amount", "fraud_flag", "risk_score"),
        )
        .filter(col("position") <= per_day)
    )


def stratified_sample(
    gold: DataFrame, flagged_one_in: int = 10, normal_one_in: int = 100, seed: int = 0
) -> DataFrame:
    """Sample an exact fraction of claims per fraud flag, rounded up, with a sampling `weight`.

    Claims are ranked by a seeded hash of their id, and the lowest hashes are selected, so the
    sample is deterministic for a given `seed`.
    """
    columns = ["claim_id", "fraud_flag", "claim_date", "claim_amount"]
    claims = materialize(gold.select(columns)).filter(isnotnull("claim_id"))
    one_in = when(is_flagged(), flagged_one_in).otherwise(normal_one_in)
    sample_size = ceil(count("*") / one_in)
    strata = claims.groupBy("fraud_flag").agg(
        sample_size.alias("quota"), (count("*") / sample_size).alias("weight")
    )
    ranked = accumulate_in_blocks(
        claims.withColumn("lot", xxhash64("claim_id", lit(seed))),
        ["fraud_flag"],
        ["lot", "claim_id"],
        {"turn": total(lit(1))},
        block=shiftright("lot", 64 - part_count(gold.sparkSession).bit_length()),
    )
    # Safe to broadcast: there is one stratum per fraud flag, so at most four rows.
    sample = ranked.join(broadcast(strata), "fraud_flag").filter("turn <= quota")
    return sample.select(*columns, "weight")
