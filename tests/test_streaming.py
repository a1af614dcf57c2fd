"""Tests that streaming results are independent of arrival order, batch boundaries and restarts."""

from random import Random

import pytest

from claimwright.layers import claims_silver
from claimwright.layers.policy_silver import active_policies
from claimwright.streaming import (
    alerts,
    lateness,
    latest,
    monitors,
    resends,
    reviews,
    sessions,
)
from tests.support.comparing import column
from tests.support.rows import (
    REPORT_DATE,
    REPORT_TIME,
    SCHEMAS,
    at,
    claim,
    make_claims_df,
    write_rows,
)

BATCHES = 3


def records(lake, feed, table_name="claims_bronze"):
    return feed.stream(table_name, lake.bookmark(table_name))


def read_bronze_stream(lake):
    return lake.claims_bronze.stream(lake.bookmark("claims_bronze"))


def with_claims_source(job):
    return lambda lake, feed: job(lake, records(lake, feed))


def silver(lake, feed):
    claims_silver.stream_silver(lake, records(lake, feed), REPORT_TIME)
    return claims_silver.read_silver_and_rejects(lake)


def coverage_alerts(lake, feed):
    active_policies_df = active_policies(feed.policy_raw, REPORT_DATE)
    return alerts.alert_on_coverage(lake, records(lake, feed), active_policies_df)


def review_pairs(lake, feed):
    reviews_stream = records(lake, feed, "claim_reviews")
    return reviews.join_with_reviews(lake, records(lake, feed), reviews_stream)


JOBS = {
    "claims_silver_stream": silver,
    "stream_claim_latest_state": with_claims_source(latest.track_latest_versions),
    "stream_daily_totals": with_claims_source(latest.track_daily_totals),
    "stream_resend_dedup": with_claims_source(resends.drop_resends),
    "stream_intake_windows": with_claims_source(monitors.monitor_intake),
    "stream_hospital_surges": with_claims_source(monitors.monitor_hospital_surges),
    "stream_customer_sessions": with_claims_source(sessions.track_sessions),
    "stream_coverage_alerts": coverage_alerts,
    "stream_frequent_claim_alerts": with_claims_source(alerts.alert_on_frequent_claims),
    "stream_claim_review_join": review_pairs,
    "stream_late_claims": with_claims_source(lateness.route_late_records),
}


def cut(rows):
    return [
        rows[len(rows) * i // BATCHES : len(rows) * (i + 1) // BATCHES]
        for i in range(BATCHES)
    ]


def make_claim_batches(job_name, rows):
    """Shuffle `rows` in place and split them into batches.

    The silver job keeps each source file in one batch, and the late-claims job gets rows
    ordered by `landed_at`.
    """
    Random(job_name).shuffle(rows)
    if job_name == "claims_silver_stream":
        file_batches = cut(list(dict.fromkeys(row["source_file"] for row in rows)))
        return [
            [row for row in rows if row["source_file"] in files]
            for files in file_batches
        ]
    if job_name == "stream_late_claims":
        rows.sort(key=lambda row: row["landed_at"])
    return cut(rows)


def test_out_of_order_records_are_classified_in_landing_order(spark, lake):
    def append_and_route(*arrivals):
        rows = [
            claim(claim_id, landed_at=at(landed), created_timestamp=at(created))
            for claim_id, landed, created in arrivals
        ]
        lake.claims_bronze.append(make_claims_df(spark, *rows))
        late_df = lateness.route_late_records(lake, read_bronze_stream(lake))
        on_time_df = lake.table("claims_on_time", SCHEMAS["claims_bronze"]).read()
        return column(late_df, "claim_id"), column(on_time_df, "claim_id")

    first = ("a", "2025-02-01", "2025-02-01")
    last = ("d", "2025-03-01", "2025-02-05")
    assert append_and_route(first, last) == ([], ["a", "d"])
    assert append_and_route(("b", "2025-02-10", "2025-01-01")) == (["b"], ["a", "d"])
    assert append_and_route(("c", "2025-02-20", "2025-02-20")) == (
        ["b", "d"],
        ["a", "c"],
    )


def test_late_record_merges_two_sessions(spark, lake):
    def append_and_get_session_sizes(*timestamps):
        claims = (claim(created_timestamp=at(timestamp)) for timestamp in timestamps)
        lake.claims_bronze.append(make_claims_df(spark, *claims))
        return column(
            sessions.track_sessions(lake, read_bronze_stream(lake)), "records"
        )

    assert append_and_get_session_sizes("2025-06-01 10:00", "2025-06-03 10:00") == [
        1,
        1,
    ]
    assert append_and_get_session_sizes("2025-06-02 10:00") == [3]


def test_daily_total_is_removed_when_correction_invalidates_its_only_claim(spark, lake):
    def append_and_get_totals(record):
        lake.claims_bronze.append(make_claims_df(spark, record))
        totals_df = latest.track_daily_totals(lake, read_bronze_stream(lake))
        return column(totals_df, "total_claim_amount")

    assert append_and_get_totals(claim()) == [100.0]
    assert (
        append_and_get_totals(claim(policy_id=None, created_timestamp=REPORT_TIME))
        == []
    )
