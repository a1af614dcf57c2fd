"""Incrementally refresh the enriched, gold and KPI tables.

A full run shuffles and rewrites the entire history every ten minutes. This module instead streams
new silver rows, together with claims whose policy has changed. History scans are pruned to the
months and key ranges that a batch touches, and rows are filtered map-side, so little more than
the affected claims is shuffled.

The resulting tables match those of an initial full run, which treats records with a null id as
versions of one claim. Only `ingestion_time` differs: it reflects the last run that touched the
claim. The gold snapshot is not maintained.
"""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    date_add,
    date_from_unix_date,
    explode,
    explode_outer,
    floor,
    lit,
    sequence,
    struct,
    unix_date,
)

from claimwright.functions.rules import STANDARD_RULES, FraudRules
from claimwright.functions.times import calendar_months_between
from claimwright.layers.enriched import enrich_claims, select_policy_terms
from claimwright.layers.export import Export
from claimwright.layers.gold import with_customer_history, with_fraud_flags
from claimwright.layers.kpi import daily_kpi
from claimwright.operators.joins import lookup
from claimwright.operators.sieve import KeySieve, bloom_semi_join, split_by_filters
from claimwright.operators.skew import HotKeys
from claimwright.schemas import CLAIM_DELIVERED, CLAIMS_ENRICHED, CLAIMS_GOLD
from claimwright.sources.lake import Lake
from claimwright.sources.streams import drain
from claimwright.sources.tables import Snapshot
from claimwright.storage import materialize, release, rematerialize

_CUSTOMER_DAY_KEYS = ["customer_id", "claim_date"]
_PASSTHROUGH_COLUMNS = [
    name for name in CLAIMS_GOLD.names if name in CLAIMS_ENRICHED.names
]


def refresh_gold_incrementally(
    lake: Lake,
    export: Export,
    run_time: datetime,
    rules: FraudRules = STANDARD_RULES,
    policies: Snapshot | None = None,
) -> None:
    """Apply all unprocessed silver rows and policy changes, and export the rescored gold rows.

    Claims are scored against `policies`, which defaults to the active policies. If silver has been
    replaced, for example by a backfill, gold is rebuilt from it. Safe to retry after an
    interruption at any point. Applying changed `rules` to existing claims requires a full run.
    """
    policy_version, active_policies = policies or lake.policy_active.snapshot()
    stream_name = _reset_if_silver_replaced(lake, export)
    _queue_outdated_claims(lake, active_policies, f"policies_{policy_version}")
    # An upsert never matches a null id, so each batch deletes and reinserts that claim.
    null_id = lake.spark.sql("SELECT CAST(NULL AS string) AS claim_id")

    def process_batch(batch: DataFrame, token: str) -> None:
        hot_keys = HotKeys.of(batch, "policy_id", *_CUSTOMER_DAY_KEYS)

        ids = batch.select("claim_id").union(null_id).distinct()
        existing = materialize(
            _to_delivered_schema(lake.claims_enriched.read_many(ids, before=token))
        )
        versions = batch.unionByName(existing).withColumn("is_valid", lit(True))
        enriched = enrich_claims(versions, active_policies, run_time, hot_keys)
        upserted = lake.claims_enriched.upsert(
            enriched, token, remove=null_id, check_keys=False
        )

        materialized_dfs = [existing]
        if lake.claims_enriched.is_blank(before=token):
            context = upserted.select(
                *_PASSTHROUGH_COLUMNS, lit(True).alias("is_affected")
            )
        else:
            changed_keys = upserted.select(_CUSTOMER_DAY_KEYS).union(
                existing.select(_CUSTOMER_DAY_KEYS)
            )
            context = _read_rescoring_context(
                lake, changed_keys, rules.frame_days, hot_keys
            )
            materialized_dfs.append(context)
        affected = _rescore(context, rules)
        rescored = lake.claims_gold.upsert(
            affected, token, remove=null_id, check_keys=False
        )

        affected_dates = existing.select("claim_date").union(
            rescored.select("claim_date")
        )
        affected_dates = materialize(affected_dates.distinct())
        lake.daily_kpi.replace(
            _recompute_daily_kpis(lake, affected_dates, hot_keys), token
        )
        export.add_gold_changes(rescored, token)
        release(*materialized_dfs, affected_dates)

    silver_stream = lake.claims_silver.stream(lake.bookmark(stream_name))
    outdated_stream = lake.claims_to_rejudge.stream(
        lake.bookmark(f"{stream_name}_outdated")
    )
    claims = silver_stream.select(CLAIM_DELIVERED.names).unionByName(outdated_stream)
    drain(claims, lake.checkpoint(stream_name), process_batch)


def _reset_if_silver_replaced(lake: Lake, export: Export) -> str:
    """Reset the downstream tables once per silver replacement and return the stream name."""
    generation = lake.claims_silver.generation()
    if not generation:
        return "claims_gold"
    stream_name = f"claims_gold_{generation}"
    for table in (
        lake.claims_to_rejudge,
        lake.claims_enriched,
        lake.claims_gold,
        lake.daily_kpi,
    ):
        table.reset(stream_name)
    export.restart_gold_changes(stream_name)
    return stream_name


def _queue_outdated_claims(lake: Lake, active_policies: DataFrame, token: str) -> None:
    """Queue claims with outdated policy terms for rescoring, once per policy refresh."""
    if lake.claims_to_rejudge.has_write(token):
        return
    terms = select_policy_terms(active_policies)
    terms_struct = struct(*terms.drop("policy_id").columns)
    claims = lake.claims_enriched.read()
    applied = (
        claims.select(terms.columns)
        .distinct()
        .select("policy_id", terms_struct.alias("applied"))
    )
    changed = lookup(applied, terms, ["policy_id"]).filter(
        col("applied") != terms_struct
    )
    outdated = materialize(changed.select("policy_id", "applied.*"))
    hot_keys = HotKeys.of(lake.claims_silver.read(), "policy_id")
    lake.claims_to_rejudge.append(
        _to_delivered_schema(bloom_semi_join(claims, outdated, hot_keys)), token
    )
    release(outdated)


def _to_delivered_schema(enriched: DataFrame) -> DataFrame:
    renamed = enriched.withColumnRenamed("claim_source_file", "source_file")
    return renamed.select(CLAIM_DELIVERED.names)


def _read_rescoring_context(
    lake: Lake, changed_keys: DataFrame, frame_days: int, hot_keys: HotKeys
) -> DataFrame:
    """Read claims whose window may include `changed_keys` (`is_affected`), plus their lookback rows.

    Dates are bucketed by window length. A change affects claims in its own bucket and the next,
    and their windows extend back no further than the preceding bucket.
    """
    bucket = floor(unix_date("claim_date") / (frame_days + 1))
    offset = col("offset")
    context_buckets = materialize(
        changed_keys.withColumn("offset", explode(lit([-1, 0, 1])))
        .groupBy("customer_id", (bucket + offset).alias("stretch"))
        .agg((F.max(offset) >= 0).alias("is_affected"))
    )

    def filter_to_context_buckets(claims: DataFrame) -> DataFrame:
        bucketed = claims.withColumn("stretch", bucket)
        join_keys = ["customer_id", "stretch"]
        candidates, _ = split_by_filters(
            bucketed, KeySieve.of(context_buckets.select(join_keys))
        )
        return lookup(
            candidates,
            context_buckets,
            join_keys,
            "inner",
            nulls_match=True,
            hot=hot_keys,
        )

    months = _expand_buckets_to_months(
        context_buckets.select("stretch").distinct(), frame_days + 1
    )
    context = lake.claims_enriched.read_filtered(filter_to_context_buckets, months)
    return rematerialize(
        context_buckets, context.select(*_PASSTHROUGH_COLUMNS, "is_affected")
    )


def _expand_buckets_to_months(buckets: DataFrame, bucket_days: int) -> DataFrame:
    """Return a `claim_date` in each month that a bucket overlaps, or null for undated claims."""
    start = date_from_unix_date((col("stretch") * bucket_days).cast("int"))
    month_offsets = sequence(
        lit(0), calendar_months_between(start, date_add(start, bucket_days - 1))
    )
    exploded = buckets.withColumn("months", explode_outer(month_offsets))
    return exploded.select(add_months(start, col("months")).alias("claim_date"))


def _rescore(context: DataFrame, rules: FraudRules) -> DataFrame:
    history = with_customer_history(
        context, [rules.frame_days], HotKeys.of(context, "customer_id")
    )
    return with_fraud_flags(history, rules).filter("is_affected")


def _recompute_daily_kpis(lake: Lake, dates: DataFrame, hot_keys: HotKeys) -> DataFrame:
    unchanged = lookup(
        lake.daily_kpi.read(), dates, ["claim_date"], "left_anti", nulls_match=True
    )
    return unchanged.unionByName(
        daily_kpi(lake.claims_gold.read_matching(dates, hot=hot_keys))
    )
