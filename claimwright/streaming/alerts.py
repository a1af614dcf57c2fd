"""Streaming alerts raised as claims arrive, without waiting for the next gold-layer run."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    coalesce,
    col,
    collect_set,
    count,
    date_add,
    get,
    inline,
    isnotnull,
    isnull,
    least,
    lit,
    posexplode,
    size,
    sort_array,
    struct,
)
from pyspark.sql.types import ArrayType, DateType, LongType, StringType

from claimwright.functions import rules
from claimwright.functions.rules import STANDARD_RULES, FraudRules
from claimwright.layers.enriched import with_policy
from claimwright.operators.skew import HotKeys
from claimwright.schemas import build_schema
from claimwright.sources.lake import Lake
from claimwright.sources.streams import drain

_CLAIM_KEYS = ["customer_id", "claim_id"]
_CLAIM_DATES_SCHEMA = build_schema(
    customer_id=StringType(),
    claim_id=StringType(),
    dates=ArrayType(DateType()),
    earlier_dates=ArrayType(DateType()),
)
_COUNT_DELTAS_SCHEMA = build_schema(
    customer_id=StringType(), day=DateType(), step=LongType(), claims=LongType()
)
_FREQUENT_CLAIMANTS_SCHEMA = build_schema(
    customer_id=StringType(),
    first_alert_date=DateType(),
    alert_days=LongType(),
    peak_claims=LongType(),
)


def alert_on_coverage(
    lake: Lake, records: DataFrame, active_policies_df: DataFrame
) -> DataFrame:
    """Append an alert for each valid record that is not fully covered by an active policy.

    Returns the full alerts table.
    """
    claims = records.filter(rules.is_valid_claim()).select(
        "claim_id", "policy_id", "claim_date", "claim_amount", "source_file"
    )
    alerts_table = lake.table(
        "coverage_alerts", build_schema(claims.schema, alert=StringType())
    )
    alert_conditions = {
        "no_active_policy": isnull("policy_status"),
        "outside_period": ~rules.is_covered(),
        "above_sum_insured": col("claim_amount") > col("sum_insured"),
    }

    def check_coverage(batch_df: DataFrame, token: str) -> None:
        enriched = with_policy(
            batch_df, active_policies_df, HotKeys.of(batch_df, "policy_id")
        )
        checked = enriched.withColumn("alert", rules.first_match(alert_conditions))
        alerts_table.append(checked.filter(isnotnull("alert")), token)

    drain(claims, lake.checkpoint("coverage_alerts"), check_coverage)
    alerts_table.compact_if_due()
    return alerts_table.read()


def alert_on_frequent_claims(
    lake: Lake, records: DataFrame, thresholds: FraudRules = STANDARD_RULES
) -> DataFrame:
    """Update and return the table of customers with too many distinct claims in a rolling window.

    Each customer's rolling claim count is stored as deltas: +1 on the day a claim enters the
    window and -1 on the day it leaves. A micro-batch updates only the deltas of its own claims,
    so re-evaluating a customer reads one row per calendar day, regardless of their claim count.
    """
    dates_table = lake.keyed("claim_dates", _CLAIM_DATES_SCHEMA, _CLAIM_KEYS)
    deltas_table = lake.keyed(
        "claim_count_steps", _COUNT_DELTAS_SCHEMA, ["customer_id"]
    )
    alerts_table = lake.keyed(
        "frequent_claim_alerts", _FREQUENT_CLAIMANTS_SCHEMA, ["customer_id"]
    )

    def update_alerts(batch_df: DataFrame, token: str) -> None:
        incoming = batch_df.groupBy(_CLAIM_KEYS).agg(
            collect_set("claim_date").alias("arrived")
        )
        existing = dates_table.read_matching(incoming.select(_CLAIM_KEYS), before=token)
        changed = dates_table.upsert(
            _find_claims_with_new_dates(incoming, existing), token, check_keys=False
        )
        previous_deltas = deltas_table.read_matching(
            changed.select("customer_id").distinct(), before=token
        )
        updated_deltas = _update_count_deltas(
            previous_deltas, changed, thresholds.frame_days
        )
        deltas = deltas_table.upsert(updated_deltas, token, check_keys=False)
        alerts_table.upsert(
            _build_frequency_alerts(deltas, thresholds.count_limit),
            token,
            check_keys=False,
        )

    valid_df = records.filter(
        rules.is_valid_claim() & rules.all_present(*_CLAIM_KEYS, "claim_date")
    )
    drain(
        valid_df.select(*_CLAIM_KEYS, "claim_date"),
        lake.checkpoint("frequent_claim_alerts"),
        update_alerts,
    )
    return alerts_table.read()


def _find_claims_with_new_dates(incoming: DataFrame, existing: DataFrame) -> DataFrame:
    """Return claims that have a new date, with their current and previous sorted dates."""
    previous_dates = coalesce("dates", array().cast("array<date>"))
    dates = sort_array(array_union(previous_dates, "arrived"))
    merged = incoming.join(existing, _CLAIM_KEYS, "left").select(
        *_CLAIM_KEYS, dates.alias("dates"), previous_dates.alias("earlier_dates")
    )
    return merged.filter(size("dates") > size("earlier_dates"))


def _update_count_deltas(
    deltas: DataFrame, changed: DataFrame, window_days: int
) -> DataFrame:
    additions = _compute_count_deltas(changed, "dates", 1, window_days)
    retractions = _compute_count_deltas(changed, "earlier_dates", -1, window_days)
    by_day = (
        deltas.unionByName(additions)
        .unionByName(retractions)
        .groupBy("customer_id", "day")
    )
    net_deltas = by_day.agg(
        F.sum("step").alias("step"), F.sum("claims").alias("claims")
    )
    return net_deltas.filter("step != 0 OR claims != 0")


def _compute_count_deltas(
    claims: DataFrame, dates_col: str, sign: int, window_days: int
) -> DataFrame:
    """Emit a window entry delta and a window exit delta for each claim date.

    A date stops counting when it leaves the window or is superseded by the same claim's next date.
    """

    def build_delta(day: Column, window_delta: int, daily_delta: int) -> Column:
        return struct(
            day.alias("day"),
            lit(window_delta).alias("step"),
            lit(daily_delta).alias("claims"),
        )

    entry_date = col("entry")
    exit_date = least(
        date_add(entry_date, window_days + 1), get(dates_col, col("at") + 1)
    )
    exploded = claims.select(
        "customer_id", dates_col, posexplode(dates_col).alias("at", "entry")
    )
    deltas = array(
        build_delta(entry_date, sign, sign), build_delta(exit_date, -sign, 0)
    )
    return exploded.select("customer_id", inline(deltas))


def _build_frequency_alerts(deltas: DataFrame, count_limit: int) -> DataFrame:
    rolling_count = F.sum("step").over(Window.partitionBy("customer_id").orderBy("day"))
    return (
        deltas.withColumn("in_frame", rolling_count)
        .filter((col("claims") > 0) & (col("in_frame") > count_limit))
        .groupBy("customer_id")
        .agg(
            F.min("day").alias("first_alert_date"),
            count("*").alias("alert_days"),
            F.max("in_frame").alias("peak_claims"),
        )
    )
