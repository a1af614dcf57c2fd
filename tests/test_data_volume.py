"""Tests for shuffle volume, write volume and partition sizing. All claims here are synthetic."""

from datetime import date

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import col, expr, lit

from claimwright.layers.claims_silver import refine_claims
from claimwright.layers.enriched import merge_enriched
from claimwright.layers.export import Export
from claimwright.layers.incremental import refresh_gold_incrementally
from claimwright.layers.loads import apply_quarterly_loads, split_deliveries
from claimwright.layers.policy_silver import active_policies
from claimwright.layers.queries import claims_policy_merge
from claimwright.layers.views import gold_view, merged_view, build_duplicate_key_filters
from claimwright.models.fraud_probability import build_model_inputs
from claimwright.network import communities
from claimwright.operators import sieve, skew
from claimwright.operators.latest import latest_per_key, latest_per_key_prefiltered
from claimwright.plans.claims_run import bronze_to_gold
from claimwright.quality.records import profile_columns
from claimwright.reporting.queries import kpi_restatement
from claimwright.session import RESULTS_LAKE_SETTING
from claimwright.sources.tables import KeyedTable
from claimwright.storage import materialize
from claimwright.streaming.queries import stream_hospital_surges
from tests.support.comparing import assert_same_rows, column
from tests.support.rows import (
    REPORT_TIME,
    claim,
    make_claims_df,
    make_df,
    make_policies_df,
    policy,
    write_dataset,
)

NUM_ROWS = 1000


@pytest.fixture
def bronze(spark):
    """Return `NUM_ROWS` bronze claims, one per customer."""
    claims = (claim(f"c{n}", customer_id=f"u{n}") for n in range(NUM_ROWS))
    return materialize(make_claims_df(spark, *claims).coalesce(1))


@pytest.fixture
def active(spark):
    return materialize(
        active_policies(make_policies_df(spark, policy()), date(2025, 6, 1))
    )


@pytest.fixture
def as_if_large(configured):
    """Disable automatic broadcast joins and adaptive query execution to simulate large inputs."""
    configured({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    configured({"spark.sql.adaptive.enabled": "false"})


@pytest.fixture
def written(as_if_large, monkeypatch):
    """Return a list that collects the executed plan nodes of every Parquet write."""
    nodes = []
    original_write = DataFrameWriter.parquet

    def write_spy(writer, *args, **options):
        writer._df.sparkSession.conf.set("spark.sql.adaptive.enabled", "false")
        nodes.extend(get_executed_plan_nodes(writer._df))
        original_write(writer, *args, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", write_spy)
    return nodes


def get_executed_plan_nodes(df):
    """Execute `df` and return the nodes of its physical plan."""
    execution = df.select("*")._jdf.queryExecution()
    execution.toRdd().count()
    nodes = [execution.executedPlan()]
    for node in nodes:
        children = node.children()
        nodes.extend(children.apply(n) for n in range(children.size()))
    return nodes


def count_shuffled_rows(nodes, col_name):
    """Count the rows written by shuffles that include the column `col_name`."""
    shuffles = [node for node in nodes if node.nodeName() == "Exchange"]
    matching_shuffles = [
        node for node in shuffles if f"{col_name}#" in node.output().toString()
    ]
    return sum(
        node.metrics().apply("shuffleRecordsWritten").value()
        for node in matching_shuffles
    )


def get_shuffles_with_column(nodes, col_name):
    """Return the partition count and column names of each shuffle that includes `col_name`."""
    shuffles = [
        (node.numPartitions(), set(node.schema().fieldNames()))
        for node in nodes
        if node.nodeName() == "Exchange"
    ]
    return [
        (num_partitions, cols) for num_partitions, cols in shuffles if col_name in cols
    ]


def make_skewed_claims(num_skewed):
    """Build one claim per source file. The first `num_skewed` share a customer and a policy."""
    keys = [1 if n < num_skewed else n + 1 for n in range(NUM_ROWS)]
    return [
        claim(
            f"c{n}", customer_id=f"u{key}", policy_id=f"p{key}", source_file=f"{n}.csv"
        )
        for n, key in enumerate(keys)
    ]


@pytest.mark.parametrize("word_bits", [0, 20])
def test_prefiltering_is_exact_even_with_saturated_bloom_filter(
    spark, monkeypatch, word_bits
):
    monkeypatch.setattr(sieve, "_WORD_BITS", word_bits)
    df = spark.range(600).selectExpr("nullif(id % 400, 0) AS key", "id")
    assert_same_rows(
        latest_per_key_prefiltered(df, ["key"], ["id"]),
        latest_per_key(df, ["key"], ["id"]),
    )
    is_match = expr("key IS NULL OR key % 3 = 0")
    keys_df = df.filter(is_match).select("key")
    assert_same_rows(sieve.bloom_semi_join(df, keys_df), df.filter(is_match))
    assert_same_rows(sieve.bloom_anti_join(df, keys_df), df.filter(~is_match))


def test_tables_use_zstd_unless_session_sets_codec(lake, bronze, configured):
    files = [*bronze.inputFiles(), *lake.claims_bronze.append(bronze).inputFiles()]
    assert all(".zstd." in file for file in files)
    configured({"spark.sql.parquet.compression.codec": "snappy"})
    assert ".snappy." in lake.claims_bronze.append(bronze).inputFiles()[0]


def test_large_upserts_do_not_shuffle_unchanged_rows(spark, lake, as_if_large):
    df = spark.range(NUM_ROWS).selectExpr("nullif(id, 0) AS key", "1 AS value")
    table = lake.keyed("values", df.schema, ["key"])
    table.MIN_BYTES_TO_SIFT = 0
    table.upsert(df)
    table.upsert(
        make_df(spark, [(1, 2), (None, 3)], df.schema), remove=df.filter("key = 2")
    )
    assert column(table.read(), "value") == [*[1] * (NUM_ROWS - 2), 2, 3]
    assert (
        count_shuffled_rows(get_executed_plan_nodes(table.read()), "value")
        < NUM_ROWS / 10
    )


def test_late_arriving_claim_does_not_shuffle_history(
    spark, lake, bronze, active, request
):
    export = Export(spark, lake.path("export"))
    lake.policy_active.replace(active)
    lake.claims_silver.append(refine_claims(bronze, REPORT_TIME))
    refresh_gold_incrementally(lake, export, REPORT_TIME)

    lake.policy_active.replace(active)
    lake.claims_silver.append(
        refine_claims(make_claims_df(spark, claim("late")), REPORT_TIME)
    )
    nodes = request.getfixturevalue("written")
    refresh_gold_incrementally(lake, export, REPORT_TIME)
    assert 0 < count_shuffled_rows(nodes, "customer_id") < NUM_ROWS / 2
    assert column(lake.claims_gold.read(), "claim_count_30d") == [
        *[1] * (NUM_ROWS - 1),
        2,
        2,
    ]


def test_community_move_shuffles_each_edge_once(spark, written, monkeypatch):
    edges_df = spark.range(NUM_ROWS).selectExpr(
        "string(id DIV 2) AS customer",
        "concat('hospital:', id % 500) AS venue",
        "100L AS weight",
    )
    shuffled_rows_per_move = []

    def materialize_spy(df):
        written.clear()
        materialized_df = materialize(df)
        if "gain" in df.columns:
            shuffled_rows_per_move.append(count_shuffled_rows(written, df.columns[0]))
        return materialized_df

    monkeypatch.setattr(communities, "materialize", materialize_spy)
    communities_df = communities.find_communities(
        edges_df.withColumn("community", col("venue"))
    )
    assert column(communities_df, "community_hospitals") == [2] * NUM_ROWS
    assert set(shuffled_rows_per_move) == {NUM_ROWS}


def test_second_upsert_does_not_shuffle_replaced_rows(spark, lake, written):
    df = spark.range(NUM_ROWS).selectExpr("nullif(id, 0) AS key", "1 AS value")
    table = lake.keyed("values", df.schema, ["key"])
    table.upsert(df)
    table.upsert(
        df.filter("NOT key <=> 1").withColumn("value", lit(2)), covers_most=True
    )
    assert column(table.read(), "value") == [1, 1, *[2] * (NUM_ROWS - 1)]
    assert count_shuffled_rows(written, "value") < NUM_ROWS / 10


def test_split_deliveries_does_not_shuffle_earlier_deliveries(
    spark, bronze, as_if_large
):
    late_claims = [
        claim(name, source_file=name, landed_at=REPORT_TIME) for name in ("b.csv", None)
    ]
    df = bronze.union(
        make_claims_df(spark, claim("early", source_file="b.csv"), *late_claims)
    )
    earlier_df, later_df = split_deliveries(df, REPORT_TIME)
    assert (earlier_df.count(), column(later_df, "claim_id")) == (
        NUM_ROWS + 1,
        ["b.csv", "early"],
    )
    assert (
        count_shuffled_rows(
            [*get_executed_plan_nodes(earlier_df), *get_executed_plan_nodes(later_df)],
            "claim_amount",
        )
        < NUM_ROWS / 10
    )


def test_model_inputs_count_all_neighbours_in_one_shuffle(spark, bronze, configured):
    configured({"spark.sql.adaptive.enabled": "false"})
    inputs_df = build_model_inputs(bronze, make_policies_df(spark, policy()))
    assert (
        count_shuffled_rows(get_executed_plan_nodes(inputs_df), "hospital_id")
        == NUM_ROWS
    )
    assert column(inputs_df, "not_holder") == [0.0, *[1.0] * (NUM_ROWS - 1)]


def test_pipeline_shuffles_full_claim_rows_only_for_policy_join(
    lake, bronze, active, written
):
    lake.claims_bronze.append(bronze)
    bronze_to_gold(lake, active, REPORT_TIME, "run")
    assert (
        lake.claims_gold.read().count()
        == count_shuffled_rows(written, "diagnosis_code")
        == NUM_ROWS
    )


def test_merged_view_ranks_only_records_with_duplicate_keys(spark, bronze, as_if_large):
    overrides = {"created_timestamp": REPORT_TIME}
    withdrawn = claim("other", customer_id="u1", claim_amount=-1.0, **overrides)
    corrected = claim(
        "c2", customer_id="u2", claim_amount=5.0, source_file="b.csv", **overrides
    )
    df = bronze.union(make_claims_df(spark, withdrawn, corrected))
    merged_df = merged_view(df, rivals=build_duplicate_key_filters(df))
    assert_same_rows(merged_df, merged_view(df))
    assert (
        count_shuffled_rows(get_executed_plan_nodes(merged_df), "claim_amount")
        < NUM_ROWS / 10
    )


def test_restatement_ranks_only_records_with_duplicate_keys(spark, tmp_path, written):
    claims = [claim(f"c{n}", customer_id=f"u{n}") for n in range(NUM_ROWS)]
    late = {
        "created_timestamp": REPORT_TIME,
        "landed_at": REPORT_TIME,
        "source_file": "b.csv",
    }
    data_dir = write_dataset(
        tmp_path, claims_bronze=[*claims, claim(claim_amount=150.0, **late)]
    )
    (row,) = kpi_restatement(spark, data_dir).collect()
    assert (row.change_kind, row.new_amount - row.old_amount) == ("restated", 50)
    assert count_shuffled_rows(written, "created_timestamp") < NUM_ROWS / 10


def test_correction_from_another_delivery_is_ranked_only_by_claim_id(
    bronze, as_if_large
):
    overrides = {
        "source_file": "b.csv",
        "claim_amount": 5.0,
        "created_timestamp": REPORT_TIME,
    }
    df = bronze.union(
        bronze.withColumns({name: lit(value) for name, value in overrides.items()})
    )
    merged_df = merged_view(df, rivals=build_duplicate_key_filters(df))
    assert column(merged_df, "claim_amount") == [5.0] * NUM_ROWS
    assert (
        count_shuffled_rows(get_executed_plan_nodes(merged_df), "source_file")
        < NUM_ROWS / 10
    )


@pytest.mark.parametrize("members", [0, NUM_ROWS // 3])
def test_gold_sorts_claims_in_bounded_partitions(
    spark, as_if_large, monkeypatch, members
):
    bronze_df = materialize(make_claims_df(spark, *make_skewed_claims(members)))
    policies_df = make_policies_df(spark, policy(), policy(f"p{NUM_ROWS}"))
    expected = gold_view(bronze_df, policies_df, REPORT_TIME).toArrow()
    monkeypatch.setattr(skew, "ROWS_PER_TASK", NUM_ROWS // 10)
    gold_df = gold_view(bronze_df, policies_df, REPORT_TIME)
    assert_same_rows(gold_df, expected)
    shuffles = get_shuffles_with_column(get_executed_plan_nodes(gold_df), "claim_id")
    scoring_shuffles = [
        (num_partitions, cols)
        for num_partitions, cols in shuffles
        if "created_timestamp" not in cols
    ]
    assert [num_partitions for num_partitions, _ in scoring_shuffles] == [10, 10]
    assert all(cols.isdisjoint({"_day", "_billed"}) for _, cols in scoring_shuffles)


def test_restatement_sizes_shuffles_by_claim_count(
    spark, tmp_path, written, monkeypatch
):
    monkeypatch.setattr(skew, "ROWS_PER_TASK", NUM_ROWS // 10)
    original_partitions = spark.conf.get("spark.sql.shuffle.partitions")
    data_dir = write_dataset(
        tmp_path, claims_bronze=make_skewed_claims(3), policy_raw=[policy()]
    )
    (row,) = kpi_restatement(spark, data_dir).collect()
    assert (row.change_kind, row.new_claims, row.new_fraud_cases) == (
        "unchanged",
        NUM_ROWS,
        NUM_ROWS - 3,
    )
    assert {
        num_partitions
        for num_partitions, _ in get_shuffles_with_column(written, "policy_id")
    } == {10}
    assert spark.conf.get("spark.sql.shuffle.partitions") == original_partitions


def test_replayed_loads_shuffle_only_once_for_compaction(
    lake, bronze, written, monkeypatch
):
    monkeypatch.setattr(KeyedTable, "MIN_BYTES_TO_FOLD", 0)
    monkeypatch.setattr(KeyedTable, "MIN_BYTES_TO_SIFT", 0)
    landed_at = expr("landed_at + make_interval(0, 3 * length(claim_id))")
    loaded_df = apply_quarterly_loads(lake, bronze.withColumn("landed_at", landed_at))
    assert all("-merged-" in file for file in loaded_df.inputFiles())
    assert loaded_df.count() == count_shuffled_rows(written, "claim_amount") == NUM_ROWS


def test_profile_counts_values_in_bounded_partitions(bronze, as_if_large, monkeypatch):
    monkeypatch.setattr(skew, "ROWS_PER_TASK", NUM_ROWS // 20)
    profile_df = profile_columns(bronze)
    partition_counts = [
        node.execute().getNumPartitions()
        for node in get_executed_plan_nodes(profile_df)
        if node.nodeName() == "HashAggregate"
        and " value#" in node.groupingExpressions().toString()
    ]
    assert set(partition_counts) == {20}
    assert column(profile_df, "distinct_values") == [*[1] * 7, NUM_ROWS, NUM_ROWS]


def test_surge_state_store_partitions_scale_with_input_size(
    spark, tmp_path, configured, monkeypatch
):
    monkeypatch.setattr(skew, "ROWS_PER_TASK", 1)
    configured({RESULTS_LAKE_SETTING: str(tmp_path / "results")})
    original_partitions = spark.conf.get("spark.sql.shuffle.partitions")
    data_dir = write_dataset(tmp_path / "tables", claims_bronze=[claim()] * 10)
    assert column(stream_hospital_surges(spark, data_dir), "records") == [10] * 7
    assert (
        len(list(tmp_path.glob("results/checkpoints/hospital_surges/state/0/[0-9]*")))
        == 10
    )
    assert spark.conf.get("spark.sql.shuffle.partitions") == original_partitions


def test_merge_ranks_only_claims_with_multiple_versions(
    spark, lake, bronze, active, written
):
    resent_df = make_claims_df(spark, claim(source_file="b.csv"))
    silver_df = lake.claims_silver.append(
        refine_claims(bronze.union(resent_df), REPORT_TIME)
    )
    assert merge_enriched(lake, silver_df, active, REPORT_TIME, "run") == (
        NUM_ROWS + 1,
        NUM_ROWS,
    )
    assert count_shuffled_rows(written, "landed_at") < NUM_ROWS / 10


def test_merge_sizes_shuffles_by_silver_row_count(
    lake, bronze, active, request, monkeypatch
):
    silver_df = lake.claims_silver.append(refine_claims(bronze, REPORT_TIME))
    monkeypatch.setattr(skew, "ROWS_PER_TASK", NUM_ROWS // 10)
    nodes = request.getfixturevalue("written")
    assert merge_enriched(lake, silver_df, active, REPORT_TIME, "run") == (
        NUM_ROWS,
        NUM_ROWS,
    )
    assert {
        num_partitions
        for num_partitions, _ in get_shuffles_with_column(nodes, "policy_id")
    } == {10}


def test_initial_merge_sizes_shuffles_by_larger_input(
    spark, tmp_path, written, monkeypatch
):
    monkeypatch.setattr(skew, "ROWS_PER_TASK", NUM_ROWS // 10)
    original_partitions = spark.conf.get("spark.sql.shuffle.partitions")
    policies = [policy(f"p{n}") for n in range(NUM_ROWS)]
    data_dir = write_dataset(tmp_path, claims_bronze=[claim()], policy_raw=policies)
    assert column(claims_policy_merge(spark, data_dir), "claim_within_policy") == [
        "YES"
    ]
    assert {
        num_partitions
        for num_partitions, _ in get_shuffles_with_column(written, "policy_id")
    } == {10}
    assert spark.conf.get("spark.sql.shuffle.partitions") == original_partitions
