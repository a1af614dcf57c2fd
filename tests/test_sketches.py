"""Tests that sketch estimates are within tolerance of the exact results."""

from math import ceil, floor

import pytest

from claimwright.sketches import distinct, queries
from claimwright.sources.dataset import Dataset
from tests.support.comparing import (
    assert_same_rows,
    index_by_key,
    run_sql,
    run_reference_query,
)
from tests.support.rows import at

with_large_and_edge_case_data = pytest.mark.parametrize("tables", ["large", "awkward"])


def assert_close_counts(estimated, exact, *column_names):
    """Assert that record counts match exactly and estimates are within tolerance.

    Every error must be within max(15%, 5), and at least 95% of them within max(5%, 2).
    """
    assert {k: row["records"] for k, row in estimated.items()} == {
        k: row["records"] for k, row in exact.items()
    }
    pairs = [
        (estimated[key][name], row[name])
        for key, row in exact.items()
        for name in column_names
    ]
    assert all(
        abs(estimate - expected) <= max(0.15 * expected, 5)
        for estimate, expected in pairs
    )
    num_close = sum(
        abs(estimate - expected) <= max(0.05 * expected, 2)
        for estimate, expected in pairs
    )
    assert num_close >= 0.95 * len(pairs)


@with_large_and_edge_case_data
def test_claimants_per_hospital(result, folders, tables):
    exact = run_sql(
        """SELECT hospital_id, count(*) AS records, count(DISTINCT customer_id) AS claimants,
                  count(DISTINCT policy_id) AS policies
           FROM claims_bronze GROUP BY ALL""",
        folders[tables],
    )
    estimated = index_by_key(result(queries.approx_distinct_claimants), "hospital_id")
    assert_close_counts(
        estimated, index_by_key(exact, "hospital_id"), "claimants", "policies"
    )


def test_distinct_estimates_ignore_duplicates_and_row_order(spark, folders):
    bronze_df = Dataset(spark, folders["large"]).claims_bronze
    hospital_df = bronze_df.selectExpr(
        "'chain' AS hospital_id", "customer_id", "policy_id"
    )
    expected_df, actual_df = map(
        distinct.hospital_reach,
        (hospital_df, hospital_df.union(hospital_df).repartition(7)),
    )
    assert_same_rows(actual_df.drop("records"), expected_df.drop("records"))


@with_large_and_edge_case_data
def test_rolling_claimants(result, folders, tables):
    exact = run_sql(
        """WITH dated AS (FROM claims_bronze WHERE customer_id IS NOT NULL)
           SELECT day AS claim_date, count(*) FILTER (claim_date = day) AS records,
                  count(DISTINCT customer_id) FILTER (claim_date = day) AS claimants_day,
                  count(DISTINCT customer_id) AS claimants_30d
           FROM (SELECT DISTINCT claim_date AS day FROM dated)
           JOIN dated ON claim_date BETWEEN day - 30 AND day
           GROUP BY day""",
        folders[tables],
    )
    estimated = index_by_key(result(queries.approx_rolling_claimants), "claim_date")
    assert_close_counts(
        estimated, index_by_key(exact, "claim_date"), "claimants_day", "claimants_30d"
    )


def test_stored_daily_sketches_support_arbitrary_date_ranges(spark, lake, folders):
    bronze_df = Dataset(spark, folders["medium"]).claims_bronze
    sketches_df = lake.publish("summaries", distinct.build_daily_sketches(bronze_df))
    start_date = at("2025-02-10").date()
    end_date = at("2025-08-20").date()
    claimants_df = (
        bronze_df.filter(bronze_df.claim_date.between(start_date, end_date))
        .select("customer_id")
        .dropna()
    )
    expected = pytest.approx(claimants_df.distinct().count(), rel=0.03)
    assert (
        distinct.estimate_distinct_claimants(sketches_df, start_date, end_date)
        == expected
    )
    assert distinct.estimate_distinct_claimants(sketches_df, end_date, start_date) == 0


@with_large_and_edge_case_data
def test_quantiles_are_observed_amounts_within_rank_tolerance(result, folders, tables):
    claims = run_reference_query("current_claims", folders[tables]).select(
        ["claim_type", "claim_amount"]
    )
    billed_claims = [
        row for row in claims.to_pylist() if (row["claim_amount"] or 0) > 0
    ]
    estimated = index_by_key(result(queries.approx_amount_quantiles), "claim_type")
    assert set(estimated) == {row["claim_type"] for row in billed_claims}
    for claim_type, estimate in estimated.items():
        amounts = sorted(
            row["claim_amount"]
            for row in billed_claims
            if row["claim_type"] == claim_type
        )
        assert estimate["claims"] == len(amounts)
        for name, quantile in {"p50": 0.5, "p90": 0.9, "p99": 0.99}.items():
            low = floor((quantile - 0.002) * len(amounts))
            high = ceil((quantile + 0.002) * len(amounts))
            assert estimate[name] in amounts[max(low - 1, 0) : high + 1]


@with_large_and_edge_case_data
def test_heavy_hitters_include_all_frequent_values_and_no_rare_values(
    result, folders, tables
):
    exact = run_sql(
        """SELECT column_name, column_value, count(*) AS records,
                  (SELECT count(*) FROM claims_bronze) AS total
           FROM claims_bronze UNPIVOT (
               column_value FOR column_name IN (customer_id, policy_id, hospital_id, diagnosis_code)
           )
           GROUP BY ALL""",
        folders[tables],
    )
    estimated = index_by_key(
        result(queries.approx_heavy_hitters), "column_name", "column_value"
    )
    exact_counts = index_by_key(exact, "column_name", "column_value")
    total = exact["total"][0].as_py()
    assert {
        key for key, row in exact_counts.items() if row["records"] >= total / 100
    } <= set(estimated)
    for key, estimate in estimated.items():
        assert exact_counts[key]["records"] >= total / 200
        assert abs(estimate["records"] - exact_counts[key]["records"]) <= total / 200


@with_large_and_edge_case_data
def test_bloom_filter_reports_most_unknown_and_no_known_policies(
    result, folders, tables
):
    exact = run_sql(
        """SELECT policy_id, count(*) AS records, min(landed_at) AS first_landed_at
           FROM claims_bronze ANTI JOIN policy_raw USING (policy_id)
           WHERE policy_id IS NOT NULL GROUP BY ALL""",
        folders[tables],
    )
    unknown = index_by_key(exact, "policy_id")
    reported = index_by_key(result(queries.approx_unknown_policy_screen), "policy_id")
    assert all(unknown.get(policy_id) == row for policy_id, row in reported.items())
    assert len(unknown) - len(reported) <= max(0.02 * len(unknown), 3)
