"""Maintain the latest version of each claim and daily totals that reflect corrections."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, lit, when

from claimwright.functions.money import decimal_part, overflow_part, recombine
from claimwright.functions.rules import is_valid_claim
from claimwright.layers.versions import summarize_claim_rows
from claimwright.schemas import CLAIMS_BRONZE
from claimwright.sources.lake import Lake
from claimwright.sources.streams import drain_into

_KPI_INPUT_COLUMNS = ("claim_id", "policy_id", "claim_amount", "claim_date")


def track_latest_versions(lake: Lake, records: DataFrame) -> DataFrame:
    """Upsert each claim's latest version and return the table.

    A late-arriving older version never overwrites a newer one.
    """
    latest = _get_latest_versions(records, CLAIMS_BRONZE.names)
    table = lake.keyed("latest_claims", latest.schema, ["claim_id"])
    drain_into(latest, lake.checkpoint("latest_claims"), table)
    return table.read()


def track_daily_totals(lake: Lake, records: DataFrame) -> DataFrame:
    """Update and return the daily count and total amount of currently valid claims.

    For each claim in a micro-batch, its previous contribution is retracted and its latest version
    is added. The totals table has one row per day, so it is cheap to overwrite.
    """
    latest = _get_latest_versions(records, _KPI_INPUT_COLUMNS)
    claims_table = lake.keyed("counted_claims", latest.schema, ["claim_id"])
    totals_table = lake.table(
        "daily_totals", _sum_deltas_by_date(_compute_kpi_deltas(latest, 1)).schema
    )

    def update_totals(changed: DataFrame, token: str) -> None:
        previous = claims_table.read_matching(changed.select("claim_id"), before=token)
        deltas = _compute_kpi_deltas(changed, 1).unionByName(
            _compute_kpi_deltas(previous, -1)
        )
        totals_table.replace(
            _sum_deltas_by_date(
                totals_table.read(before=token).unionByName(_sum_deltas_by_date(deltas))
            ),
            token,
        )

    drain_into(
        latest, lake.checkpoint("daily_totals"), claims_table, then=update_totals
    )
    amount = when(col("amounts") > 0, recombine(col("exact"), col("oversize")))
    daily_totals = totals_table.read().filter("total_claims > 0")
    return daily_totals.select(
        "claim_date", "total_claims", amount.alias("total_claim_amount")
    )


def _get_latest_versions(records: DataFrame, columns: Sequence[str]) -> DataFrame:
    with_claim_id = records.filter(isnotnull("claim_id"))
    latest = summarize_claim_rows(
        with_claim_id, ["claim_id"], columns, count("*").alias("records")
    )
    return latest.select(*columns, "records")


def _compute_kpi_deltas(claims: DataFrame, sign: int) -> DataFrame:
    signed_amount = col("claim_amount") * sign
    return claims.filter(is_valid_claim()).select(
        "claim_date",
        lit(sign).alias("total_claims"),
        when(signed_amount.isNotNull(), sign).otherwise(0).alias("amounts"),
        decimal_part(signed_amount).alias("exact"),
        overflow_part(signed_amount).alias("oversize"),
    )


def _sum_deltas_by_date(deltas: DataFrame) -> DataFrame:
    return deltas.groupBy("claim_date").agg(
        *(F.sum(c).alias(c) for c in deltas.columns[1:])
    )
