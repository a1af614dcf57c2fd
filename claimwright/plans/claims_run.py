"""The claims pipeline, scheduled every ten minutes."""

from datetime import datetime

from pyspark.sql import DataFrame

from claimwright.functions.rules import STANDARD_RULES, FraudRules
from claimwright.layers.claims_bronze import ingest_claims
from claimwright.layers.claims_silver import stream_silver
from claimwright.layers.enriched import merge_enriched
from claimwright.layers.export import Export
from claimwright.layers.freshness import require_fresh_policies
from claimwright.layers.gold import score_claims, write_gold
from claimwright.layers.incremental import refresh_gold_incrementally
from claimwright.layers.kpi import refresh_kpi
from claimwright.operators.skew import HotKeys
from claimwright.periods import to_utc, make_run_id
from claimwright.sources.lake import Lake
from claimwright.sources.landing import LandingZone


def run_claims(
    lake: Lake,
    landing: LandingZone,
    export: Export,
    run_time: datetime,
    rules: FraudRules = STANDARD_RULES,
    set_aside_changed: bool = False,
) -> None:
    """Process new claim files through bronze, silver, enrichment and gold, then export the results.

    Raises `StalePoliciesError` before writing anything unless policies were loaded on the run
    date, and `HeaderChangedError` for files with a changed header unless `set_aside_changed`.
    Idempotent: after any failure, rerunning with the same `run_time` loses or duplicates no data.
    """
    run_id = make_run_id(run_time)
    active_policies = lake.policy_active.read()
    require_fresh_policies(active_policies, to_utc(run_time).date())
    ingest_claims(lake, landing, set_aside_changed)
    bronze_to_gold(lake, active_policies, run_time, run_id, rules)
    export.add_gold(lake.claims_gold.read(), run_id)
    export.replace_kpi(refresh_kpi(lake))
    _compact_if_due(lake)


def run_claims_incrementally(
    lake: Lake,
    landing: LandingZone,
    export: Export,
    run_time: datetime,
    rules: FraudRules = STANDARD_RULES,
    set_aside_changed: bool = False,
) -> None:
    """Like `run_claims`, but rescore and export only the claims affected by changes."""
    policy_snapshot = lake.policy_active.snapshot()
    require_fresh_policies(policy_snapshot.rows, to_utc(run_time).date())
    ingest_claims(lake, landing, set_aside_changed)
    bronze_to_silver(lake, run_time)
    refresh_gold_incrementally(lake, export, run_time, rules, policy_snapshot)
    export.replace_kpi(lake.daily_kpi.read())
    _compact_if_due(lake)


def bronze_to_silver(lake: Lake, run_time: datetime) -> None:
    """Stream the lake's new bronze rows into silver and rejects."""
    stream_silver(
        lake, lake.claims_bronze.stream(lake.bookmark("claims_silver")), run_time
    )


def bronze_to_gold(
    lake: Lake,
    active_policies: DataFrame,
    run_time: datetime,
    run_id: str,
    rules: FraudRules = STANDARD_RULES,
) -> None:
    """Stream new bronze rows into silver, then enrich and score all silver claims."""
    bronze_to_silver(lake, run_time)
    silver = lake.claims_silver.read()
    hot_keys = HotKeys.of(silver, "policy_id", "customer_id")
    merge_enriched(lake, silver, active_policies, run_time, run_id, hot_keys)
    write_gold(lake, score_claims(lake.claims_enriched.read(), rules, hot_keys), run_id)


def _compact_if_due(lake: Lake) -> None:
    state_tables = lake.claim_files_seen, lake.claims_to_rejudge
    for table in (
        *state_tables,
        lake.claims_bronze,
        lake.claims_silver,
        lake.claims_rejects,
    ):
        table.compact_if_due()
