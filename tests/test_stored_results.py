"""Tests for the outputs that queries persist to the lake."""

import numpy as np
import pytest

from claimwright.catalog import get_all_queries
from claimwright.layers.export import Export
from claimwright.plans.upkeep import compact_claims, summarise_by_landing_day
from claimwright.reporting.restatement import published_kpi
from claimwright.sketches.membership import screen_unknown_ids
from claimwright.sources.dataset import Dataset
from claimwright.sources.lake import Lake
from tests.support.comparing import assert_same_rows, run_reference_query

QUERIES = get_all_queries()

OUTPUT_TABLE_BY_QUERY = {
    "claims_csv_type_inference": "inferred_schemas",
    "claims_parse_failures": "claim_line_quarantine",
    "policy_parse_failures": "policy_line_quarantine",
    "claims_strict_validation": "claims_quarantine",
    "policy_rejects": "policy_rejects",
    "policy_version_history": "policy_history",
    "fraud_kpi_cube": "kpi_cube",
}


@pytest.fixture
def lake(spark, monkeypatch):
    """Create a temporary lake and patch `Lake.temporary` so that queries use it."""
    temp_lake = Lake.temporary(spark)
    monkeypatch.setattr(Lake, "temporary", lambda spark: temp_lake)
    return temp_lake


@pytest.fixture
def run(spark, lake, folders):
    return lambda name: QUERIES[name](spark, folders["awkward"])


def stored(spark, root, table_name):
    return spark.read.parquet(f"{root}/{table_name}").drop("write")


def test_scoring_writes_snapshot_and_export(spark, lake, run):
    gold_df = run("claims_gold_scoring")
    assert_same_rows(lake.gold_snapshot.read(), gold_df)
    assert_same_rows(Export(spark, lake.path("export")).read_gold(), gold_df)


def test_compaction_merges_files_and_deletes_superseded_folders(lake, run):
    run("claims_table_compaction")
    assert (
        sum("-merged-" in file for file in lake.claims_bronze.read().inputFiles()) == 1
    )
    assert not lake.claims_bronze.superseded_folders()

    summary_before = summarise_by_landing_day(lake).toArrow()
    assert all(
        file_counts.before > file_counts.after == 1
        for file_counts in compact_claims(lake).values()
    )
    assert (
        not lake.claims_silver.superseded_folders()
        + lake.claims_rejects.superseded_folders()
    )
    assert_same_rows(summarise_by_landing_day(lake), summary_before)


def test_stored_bloom_filter_can_be_reused(spark, lake, run, folders):
    unknown_df = run("approx_unknown_policy_screen")
    dataset = Dataset(spark, folders["awkward"])
    bloom_filter_df = stored(spark, lake.root, "known_policy_filter")
    assert_same_rows(
        screen_unknown_ids(dataset.claims_bronze, bloom_filter_df), unknown_df
    )


def test_stored_centroids_reproduce_customer_segments(spark, lake, run):
    customers = run("customer_segments").toPandas()
    centroids = stored(spark, lake.root, "segment_centres").orderBy("segment").collect()
    features = np.log(
        customers[["claims", "mean_amount", "hospitals"]].to_numpy() + [0, 0, 1]
    )
    features = (features - centroids[0].means) / centroids[0].spreads
    distances = ((features[:, None] - [row.centre for row in centroids]) ** 2).sum(
        axis=2
    )
    assert distances.argmin(axis=1).tolist() == customers.segment.tolist()


def test_amount_model_reports_mean_absolute_log_error(spark, lake, run):
    predictions = run("claim_amount_model").toPandas()
    metrics = stored(spark, lake.root, "amount_model_quality").first()
    log_error = np.abs(
        np.log(predictions.expected_amount) - np.log(predictions.claim_amount)
    ).mean()
    assert (metrics.claims, metrics.log_error) == (
        len(predictions),
        pytest.approx(log_error),
    )


def test_fraud_model_is_saved_and_reports_holdout_auc(spark, lake, run, folders):
    labels = run_reference_query("claim_verdicts", folders["awkward"]).to_pandas()
    holdout = (
        run("fraud_model_scores").where("NOT in_training").toPandas().merge(labels)
    )
    scores = holdout.fraud_probability.to_numpy()
    is_fraud = holdout.is_fraud.to_numpy()
    auc = (
        1 + np.sign(np.subtract.outer(scores[is_fraud], scores[~is_fraud])).mean()
    ) / 2
    metrics = stored(spark, lake.root, "fraud_model_quality").first()
    assert tuple(metrics) == (is_fraud.sum(), (~is_fraud).sum(), pytest.approx(auc))
    assert len(lake.model_paths("fraud")) == 1
