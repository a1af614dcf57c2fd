"""Tests for each pipeline layer's business rules, using small inputs."""

from datetime import date

import pytest

from claimwright.functions.rules import FULL_HISTORY_RULES, STANDARD_RULES
from claimwright.layers import claims_silver, policy_silver
from claimwright.layers.enriched import enrich_claims, merge_enriched
from claimwright.layers.freshness import StalePoliciesError, require_fresh_policies
from claimwright.layers.gold import score_claims
from claimwright.layers.kpi import daily_kpi
from claimwright.layers.views import current_gold
from claimwright.sources.dataset import Dataset
from tests.support.comparing import (
    assert_same_rows,
    index_by_key,
    column,
    to_sorted_tuples,
)
from tests.support.faults import (
    Stopped,
    FaultInjectingLake,
    restart_until_done,
    crash_before_rename,
)
from tests.support.rows import at, claim, make_claims_df, make_policies_df, policy

NOW = at("2025-07-01 12:00")
TODAY = NOW.date()
LATER = at("2025-06-20 08:00")


def build_silver_claims(spark, *claims):
    """Build silver claims with one source file each, so per-file deduplication drops none."""
    bronze_rows = (row | {"source_file": f"{n}.csv"} for n, row in enumerate(claims))
    return claims_silver.refine_claims(make_claims_df(spark, *bronze_rows), NOW)


def build_active_policies(spark, *policies):
    return policy_silver.active_policies(make_policies_df(spark, *policies), TODAY)


def build_gold_claims(spark, *claims, rules=STANDARD_RULES):
    enriched_df = enrich_claims(
        build_silver_claims(spark, *claims), build_active_policies(spark, policy()), NOW
    )
    return score_claims(enriched_df, rules)


def get_window_aggregates(gold_df):
    rows = index_by_key(gold_df, "claim_id")
    return {
        claim_id: (row["claim_count_30d"], row["avg_claim_amount"])
        for claim_id, row in rows.items()
    }


def test_newer_invalid_record_supersedes_valid_record_in_same_file(spark):
    bronze_df = make_claims_df(
        spark,
        claim("older"),
        claim("newer", claim_amount=-1.0, created_timestamp=LATER),
        claim("elsewhere", source_file="b.csv"),
    )
    refined_df = claims_silver.refine_claims(bronze_df, NOW).select(
        "claim_id", "error_reason"
    )
    assert to_sorted_tuples(refined_df) == [
        ("elsewhere", None),
        ("newer", "Invalid claim amount"),
    ]


def test_backfill_overwrites_silver_and_rejects_and_deduplicates_across_files(
    spark, lake
):
    claims_silver.backfill_silver(
        lake, make_claims_df(spark, claim("gone", policy_id=None)), NOW
    )
    history_df = make_claims_df(spark, claim("c1"), claim("c2", source_file="b.csv"))
    claims_silver.backfill_silver(lake, history_df, NOW)
    assert column(lake.claims_silver.read(), "claim_id") == ["c2"]
    assert lake.claims_rejects.read().isEmpty()


def test_invalid_amendment_does_not_supersede_valid_policy(spark):
    active_df = build_active_policies(
        spark, policy(), policy(sum_insured=0.0, ingestion_date=LATER)
    )
    assert column(active_df, "sum_insured") == [1000.0]


def test_rebuild_overwrites_existing_policies(spark, lake):
    policy_silver.rebuild_policy_tables(
        lake, make_policies_df(spark, policy("gone")), TODAY
    )
    raw_df = make_policies_df(
        spark,
        policy("ends_today", policy_end_date=TODAY),
        policy("ended", policy_end_date=date(2025, 6, 30)),
    )
    policy_silver.rebuild_policy_tables(lake, raw_df, TODAY)
    assert column(lake.policy_active.read(), "policy_id") == ["ends_today"]
    assert column(lake.policy_inactive.read(), "policy_id") == ["ended"]


@pytest.mark.parametrize("rename, expected", [(1, "old"), (2, "new")])
def test_rebuild_replaces_active_policies_atomically(spark, lake, rename, expected):
    policy_silver.rebuild_policy_tables(
        lake, make_policies_df(spark, policy("old")), TODAY
    )
    with pytest.raises(Stopped), crash_before_rename(rename):
        policy_silver.rebuild_policy_tables(
            lake, make_policies_df(spark, policy("new")), TODAY
        )
    assert column(lake.policy_active.read(), "policy_id") == [expected]


def test_retried_policy_update_matches_full_rebuild(spark, lake):
    old_policies = [
        policy("amended"),
        policy("untouched"),
        policy("expired", policy_end_date=date(2025, 6, 15)),
        policy("reinstated", policy_end_date=date(2025, 2, 1)),
    ]
    new_policies = [
        policy(policy_id, sum_insured=5.0, ingestion_date=LATER)
        for policy_id in ("amended", "new", "reinstated")
    ]
    policy_silver.rebuild_policy_tables(
        lake, make_policies_df(spark, *old_policies), date(2025, 6, 1)
    )
    faulty_lake = FaultInjectingLake(spark, lake.root)
    updates_df = make_policies_df(spark, *new_policies)

    def run_update():
        return policy_silver.update_policy_tables(
            faulty_lake, updates_df, TODAY, "july"
        )

    assert restart_until_done(run_update) == 3
    changes = to_sorted_tuples(run_update().select("policy_id", "change_kind"))
    assert changes == [
        (kind, kind) for kind in ("amended", "expired", "new", "reinstated")
    ]
    assert_same_rows(
        lake.policy_active.read(),
        build_active_policies(spark, *old_policies, *new_policies),
    )
    assert column(lake.policy_inactive.read(), "policy_id") == ["expired"]


def test_freshness_check_rejects_stale_or_empty_policy_table(spark):
    require_fresh_policies(
        build_active_policies(spark, policy(ingestion_date=at("2025-07-01 00:00"))),
        TODAY,
    )
    with pytest.raises(StalePoliciesError, match="2025-06-30 23:59"):
        require_fresh_policies(
            build_active_policies(spark, policy(ingestion_date=at("2025-06-30 23:59"))),
            TODAY,
        )
    lapsed_policy = policy(policy_end_date=date(2025, 1, 2), ingestion_date=NOW)
    with pytest.raises(StalePoliciesError, match="empty"):
        require_fresh_policies(build_active_policies(spark, lapsed_policy), TODAY)


def test_enrichment_keeps_claims_without_a_policy(spark):
    silver_df = build_silver_claims(
        spark, claim("lent", customer_id="u2"), claim("orphan", policy_id="P1")
    )
    enriched_df = enrich_claims(
        silver_df, build_active_policies(spark, policy()), NOW
    ).select(
        "claim_id",
        "claim_within_policy",
        "claim_to_sum_ratio",
        "is_joined_successfully",
    )
    assert to_sorted_tuples(enriched_df) == [
        ("lent", "YES", 0.1, True),
        ("orphan", "NO", None, False),
    ]


def test_repeated_merge_reinserts_only_null_id_row(spark, lake):
    silver_df = build_silver_claims(
        spark, claim(), claim(created_timestamp=LATER), claim(None), claim(None)
    )
    active_df = build_active_policies(spark, policy())
    for run_id in ("first", "first", "second"):
        assert merge_enriched(lake, silver_df, active_df, NOW, run_id) == (4, 2)
    assert column(lake.claims_enriched.read(), "claim_id") == ["c1", None, None]


def test_window_spans_30_days_and_groups_null_dates_separately(spark):
    claims = [
        claim("first", claim_date=date(2025, 1, 1), claim_amount=10.0),
        claim("day_30", claim_date=date(2025, 1, 31), claim_amount=20.0),
        claim("same_day", claim_date=date(2025, 1, 31), claim_amount=None),
        claim("day_31", claim_date=date(2025, 2, 1), claim_amount=60.0),
        claim("undated", claim_date=None, claim_amount=7.0),
    ]
    common_expected = {
        "first": (1, 10),
        "day_30": (3, 15),
        "same_day": (3, 15),
        "undated": (1, 7),
    }
    assert get_window_aggregates(
        build_gold_claims(spark, *claims)
    ) == common_expected | {"day_31": (3, 40)}
    full_history_df = build_gold_claims(spark, *claims, rules=FULL_HISTORY_RULES)
    assert get_window_aggregates(full_history_df) == common_expected | {
        "day_31": (4, 30)
    }


def test_daily_kpi_includes_null_id_row_in_amount_and_flags_but_not_claim_count(spark):
    gold_df = build_gold_claims(spark, claim(), claim(None, policy_id="unknown"))
    assert to_sorted_tuples(daily_kpi(gold_df)) == [(date(2025, 6, 1), 1, 200.0, 1)]


def test_gold_view_matches_gold_built_layer_by_layer(spark, folders):
    dataset = Dataset(spark, folders["awkward"])
    silver_df = claims_silver.refine_claims(
        dataset.claims_bronze, dataset.period.now
    ).filter("is_valid")
    active_df = policy_silver.active_policies(dataset.policy_raw, dataset.period.today)
    expected_df = score_claims(enrich_claims(silver_df, active_df, dataset.period.now))
    assert_same_rows(current_gold(dataset).select(expected_df.columns), expected_df)
