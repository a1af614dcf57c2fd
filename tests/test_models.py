"""Tests for the machine learning jobs, evaluated on held-out data."""

from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest

from claimwright.models import queries
from claimwright.models.amounts import AmountModel
from claimwright.models.anomalies import compute_anomaly_scores
from claimwright.models.evaluation import compute_auc
from claimwright.models.forecast import forecast_volumes
from claimwright.periods import start_of_day
from tests.support.awkward import make_edge_case_tables
from tests.support.comparing import (
    assert_same_rows,
    index_by_key,
    run_reference_query,
    to_sorted_tuples,
)
from tests.support.rows import (
    HOLDOUT_START,
    TRAINING_START,
    claim,
    make_claims_df,
    make_df,
    write_dataset,
)

with_real_and_edge_case_data = pytest.mark.parametrize(
    "tables", ["medium", "large", "awkward"]
)


@pytest.fixture
def claims(folders, tables):
    return run_reference_query("current_claims", folders[tables]).to_pandas()


@pytest.fixture
def verdicts(folders, tables):
    return run_reference_query("claim_verdicts", folders[tables]).to_pandas()


@pytest.fixture
def has_patterns(tables):
    """Return False for the edge-case dataset: jobs must handle it, but it has no signal to learn."""
    return tables != "awkward"


def auc(labelled, score_col):
    n_positive = labelled.is_fraud.sum()
    n_negative = (~labelled.is_fraud).sum()
    positive_rank_sum = labelled[score_col].rank()[labelled.is_fraud].sum()
    return (
        (positive_rank_sum - n_positive * (n_positive + 1) / 2)
        / n_positive
        / n_negative
    )


@with_real_and_edge_case_data
def test_fraud_model_meets_auc_threshold_on_holdout(
    result, claims, verdicts, has_patterns
):
    scores = result(queries.fraud_model_scores).to_pandas()
    assert sorted(scores.claim_id) == sorted(claims.claim_id)
    assert scores.fraud_probability.between(0, 1).all()
    assert set(scores[scores.in_training].claim_id) < set(verdicts.claim_id)
    if has_patterns:
        assert (
            auc(scores[~scores.in_training].merge(verdicts), "fraud_probability")
            >= 0.75
        )


def test_holdout_reviews_do_not_leak_into_fraud_scores(spark, folders, tmp_path):
    tables = make_edge_case_tables(seed=1)
    cutoff = start_of_day(HOLDOUT_START)
    tables["claim_reviews"] = [
        r for r in tables["claim_reviews"] if r["reviewed_at"] < cutoff
    ]
    assert_same_rows(
        queries.fraud_model_scores(spark, folders["awkward"]),
        queries.fraud_model_scores(spark, write_dataset(tmp_path, **tables)),
    )


def test_auc_counts_ties_as_half(spark):
    rows = [(0.9, True), (0.5, True), (0.5, False), (0.1, False), (0.95, False)]
    labelled_df = make_df(spark, rows, "score double, is_fraud boolean")
    assert to_sorted_tuples(compute_auc(labelled_df, "score")) == [
        (2, 3, pytest.approx(3.5 / 6))
    ]


@with_real_and_edge_case_data
def test_unsupervised_anomaly_scores_meet_auc_threshold(
    result, claims, verdicts, has_patterns
):
    scores = result(queries.claim_anomaly_scores).to_pandas()
    assert sorted(scores.claim_id) == sorted(claims[claims.claim_amount > 0].claim_id)
    assert np.isfinite(scores.anomaly_score).all()
    if has_patterns:
        assert auc(scores.merge(verdicts), "anomaly_score") >= 0.7


def test_anomaly_score_increases_with_amount_deviation(spark):
    amount_expr = (
        "CASE id WHEN 0 THEN 1e4 WHEN 1 THEN 200 WHEN 2 THEN 1e-4 ELSE 1 + id % 3 END"
    )
    features_df = spark.range(5000).selectExpr(
        "id AS claim_id",
        f"{amount_expr} AS claim_amount",
        "ln(claim_amount) AS amount_excess",
        *(f"0D AS {name}" for name in ("activity", "burst", "repeats", "claimants")),
    )
    scores = dict(
        to_sorted_tuples(compute_anomaly_scores(features_df).drop("claim_amount"))
    )
    assert scores[0] > scores[1] > scores[2] > max(scores[3], scores[4], scores[5])


@with_real_and_edge_case_data
def test_amount_model_beats_global_mean_baseline(result, claims, has_patterns):
    billed_claims = claims[claims.claim_amount > 0].dropna(subset="claim_date")
    is_holdout = billed_claims.claim_date >= HOLDOUT_START
    predictions = result(queries.claim_amount_model).to_pandas()
    assert sorted(predictions.claim_id) == sorted(billed_claims[is_holdout].claim_id)
    assert np.isfinite(np.log(predictions.expected_amount)).all()
    if has_patterns:
        log_actual = np.log(predictions.claim_amount)
        log_mae = (np.log(predictions.expected_amount) - log_actual).abs().mean()
        assert (
            log_mae
            <= 0.7
            * (np.log(billed_claims[~is_holdout].claim_amount).mean() - log_actual)
            .abs()
            .mean()
        )


def test_saved_amount_model_falls_back_to_baseline_for_unseen_categories(spark, lake):
    training_claims = [claim(claim_amount=10.0)] * 50 + [
        claim(claim_amount=1000.0, claim_type="X")
    ] * 50
    AmountModel.fit(make_claims_df(spark, *training_claims)).save(lake, "amounts")
    unseen_claim = claim(
        "unseen", claim_type="Y", diagnosis_code=None, hospital_id="h9"
    )
    holdout_df = make_claims_df(spark, unseen_claim, claim("costly", claim_type=" x"))
    predictions = index_by_key(
        AmountModel.load(lake, "amounts").predict(holdout_df), "claim_id"
    )
    assert predictions["unseen"]["expected_amount"] == pytest.approx(100)
    assert 700 < predictions["costly"]["expected_amount"] < 1000


@with_real_and_edge_case_data
def test_segments_are_compact_and_assigned_by_nearest_centroid(
    result, claims, has_patterns
):
    customers = (
        result(queries.customer_segments)
        .to_pandas()
        .set_index("customer_id")
        .sort_index()
    )
    claims_by_customer = claims[claims.claim_amount > 0].groupby("customer_id")
    assert customers.claims.to_dict() == claims_by_customer.size().to_dict()
    assert (
        customers.hospitals.to_dict()
        == claims_by_customer.hospital_id.nunique().to_dict()
    )
    assert np.allclose(customers.mean_amount, claims_by_customer.claim_amount.mean())
    if has_patterns:
        features = np.log(customers[["claims", "mean_amount", "hospitals"]] + [0, 0, 1])
        features = (features - features.mean()) / features.std(ddof=0)
        centroids = features.groupby(customers.segment).mean()
        sq_distances = ((features.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(
            axis=2
        )
        assigned_sq_distances = sq_distances[
            np.arange(len(features)), customers.segment
        ]
        assert list(centroids.index) == [0, 1, 2, 3, 4]
        assert (assigned_sq_distances == sq_distances.min(axis=1)).mean() >= 0.97
        assert assigned_sq_distances.sum() <= 0.45 * features.size


@with_real_and_edge_case_data
def test_forecast_beats_daily_mean_baseline(result, claims, has_patterns):
    forecast = result(queries.claim_volume_forecast).to_pandas()
    daily_totals = forecast.groupby("forecast_date")[
        ["actual_claims", "forecast_claims"]
    ].sum()
    counts = claims.claim_date.value_counts()
    assert list(daily_totals.index) == [HOLDOUT_START + timedelta(n) for n in range(28)]
    assert list(daily_totals.actual_claims) == list(
        counts.reindex(daily_totals.index, fill_value=0)
    )
    assert (forecast.forecast_claims >= 0).all()
    if has_patterns:
        training_dates = pd.date_range(
            TRAINING_START, HOLDOUT_START, inclusive="left"
        ).date
        daily_mean = counts.reindex(training_dates, fill_value=0).mean()
        total_abs_error = (
            (daily_totals.forecast_claims - daily_totals.actual_claims).abs().sum()
        )
        assert (
            total_abs_error
            <= 0.8 * (daily_mean - daily_totals.actual_claims).abs().sum()
        )


def test_forecast_captures_weekly_seasonality(spark):
    monday = date(2025, 1, 6)
    days = [monday + timedelta(n) for n in range(70)]
    rows = [
        ("DENTAL", day) for day in days for _ in range(5 if day.weekday() > 4 else 20)
    ]
    history_df = make_df(spark, rows, "claim_type string, claim_date date")
    forecast = forecast_volumes(history_df, monday, days[63], days_ahead=7).collect()
    assert len(forecast) == 7
    for row in forecast:
        assert row.forecast_claims == pytest.approx(row.actual_claims, rel=0.03)
