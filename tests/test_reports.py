"""Tests for report queries, using small inputs with hand-calculated expected results."""

from datetime import date, timedelta
from math import log, sqrt

import pytest

from claimwright.coverage.queries import claims_on_new_cover
from claimwright.fraud.queries import hospital_price_levels
from claimwright.quality import queries as quality
from claimwright.reporting.queries import claim_reserve_estimates
from claimwright.session import REPORT_TIME_SETTING
from tests.support.comparing import index_by_key, to_sorted_tuples
from tests.support.rows import at, claim, policy, write_dataset


@pytest.fixture
def run(spark, tmp_path):
    def run_query(query, claims, policies=()):
        return query(
            spark, write_dataset(tmp_path, claims_bronze=claims, policy_raw=policies)
        )

    return run_query


@pytest.mark.parametrize("now", ["2025-12-31T23:50", "2026-01-01T00:10"])
def test_reserves_match_chain_ladder_across_year_boundary(run, configured, now):
    configured({REPORT_TIME_SETTING: now})
    # Keyed by (treatment month, report month). Cumulative amounts grow by 50%, then by 10%.
    amounts = {(10, 10): 100, (10, 11): 40, (10, 12): 14}
    amounts |= {(11, 11): 200, (11, 12): 110, (12, 12): 400}
    claims = [
        claim(
            f"{month}-{report_month}",
            claim_date=date(2025, month, 1),
            landed_at=at(f"2025-{report_month}-09"),
            claim_amount=amount,
        )
        for (month, report_month), amount in amounts.items()
    ]
    claims.append(
        claim("misdated", claim_date=date(2025, 9, 1), landed_at=at("2025-11-09"))
    )
    reserves_df = run(claim_reserve_estimates, claims).select(
        "claim_month", "shapes_factors", "reserve"
    )
    assert sorted(to_sorted_tuples(reserves_df)) == [
        (date(2025, 9, 1), False, 0),
        (date(2025, 10, 1), True, 0),
        (date(2025, 11, 1), True, pytest.approx(310 * 0.1)),
        (date(2025, 12, 1), True, pytest.approx(400 * (1.5 * 1.1 - 1))),
    ]


def test_hospital_charging_double_is_flagged_as_overbilling(run):
    prices = {"costly": 200.0, "fair1": 100.0, "fair2": 100.0, "fair3": 100.0}
    claims = [
        claim(f"{hospital_id}-{n}", hospital_id=hospital_id, claim_amount=price)
        for hospital_id, price in prices.items()
        for n in range(9)
    ]
    hospitals = index_by_key(run(hospital_price_levels, claims), "hospital_id")
    assert [
        hospital_id for hospital_id, row in hospitals.items() if row["is_overbilling"]
    ] == ["costly"]
    assert log(hospitals["costly"]["price_level"], 2) == pytest.approx(3 / 4)
    assert hospitals["costly"]["z_score"] == pytest.approx(sqrt(27))


def test_cover_is_new_after_first_policy_or_lapse_but_not_renewal(run):
    periods = [((1, 1), (3, 31)), ((4, 1), (5, 31)), ((6, 11), (12, 31))]
    policies = [
        policy(
            f"p{start}",
            policy_start_date=date(2025, *start),
            policy_end_date=date(2025, *end),
        )
        for start, end in periods
    ]
    claim_dates = dict(
        day_30=(1, 30), day_31=(1, 31), renewed=(4, 2), lapsed=(6, 5), back=(6, 11)
    )
    claims = [
        claim(claim_id, claim_date=date(2025, *month_day))
        for claim_id, month_day in claim_dates.items()
    ]
    early_claims_df = run(claims_on_new_cover, claims, policies)
    actual = to_sorted_tuples(
        early_claims_df.select("claim_id", "days_insured", "lapse_days")
    )
    assert actual == [("back", 0, 10), ("day_30", 29, None)]


def test_drift_equals_total_variation_distance(run):
    types_by_date = {"2025-05-09": "AAAB", "2025-06-09": "AACC"}
    claims = [
        claim(claim_type=claim_type, landed_at=at(day))
        for day in types_by_date
        for claim_type in types_by_date[day]
    ]
    drift = index_by_key(run(quality.claim_mix_drift, claims), "column_name")
    type_metrics = [
        drift["claim_type"][name] for name in ("drift", "new_values", "vanished_values")
    ]
    assert type_metrics == [0.5, 1, 1] and drift["hospital_id"]["drift"] == 0


def test_arrival_delays_are_exact_quantiles(run):
    landed_at = claim()["landed_at"]
    claims = [
        claim(created_timestamp=landed_at - timedelta(minutes=n)) for n in range(1, 101)
    ]
    (monthly_stats,) = run(
        quality.claim_arrival_delays, [*claims, claim(created_timestamp=None)]
    ).collect()
    quantiles = [
        monthly_stats[f"{name}_minutes"] for name in ("median", "p95", "p99", "max")
    ]
    assert (monthly_stats.records, quantiles) == (100, [50, 95, 99, 100])


def test_deliveries_are_blocked_until_fresh_active_policy_is_loaded(run):
    policies = [
        policy(ingestion_date=at("2025-12-29 06:05")),
        policy(
            ingestion_date=at("2025-12-29 12:00"), policy_end_date=date(2025, 12, 1)
        ),
        policy("p2", ingestion_date=at("2025-12-30 00:00")),
    ]
    arrival_times = dict(a="29 05:00", b="29 11:50", c="29 11:51", d="31 23:00")
    claims = [
        claim(source_file=path, landed_at=at(f"2025-12-{day_time}"))
        for path, day_time in arrival_times.items()
    ]
    backlog_df = run(quality.freshness_gate_backlog, claims, policies)
    assert to_sorted_tuples(
        backlog_df.select("source_file", "released_at", "blocked_runs")
    ) == [
        ("a", at("2025-12-29 06:10"), 7),
        ("b", at("2025-12-29 11:50"), 0),
        ("c", at("2025-12-30 00:00"), 72),
        ("d", None, 6),
    ]
