"""Tests for query plan scalability: skew handling, pruning and shuffle counts."""

import re
from datetime import date

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    create_map,
    length,
    lit,
    spark_partition_id,
    to_variant_object,
)

from claimwright.layers.loads import split_deliveries
from claimwright.layers.versions import current_claims, get_current_policies
from claimwright.layers.views import current_gold
from claimwright.network import communities, sharing, visits
from claimwright.operators.frames import with_frame_totals
from claimwright.operators.joins import lookup
from claimwright.operators.latest import (
    latest_per_key,
    lookup_latest,
    latest_per_key_salted,
)
from claimwright.operators.running import Timeline, accumulate, total
from claimwright.operators.skew import NO_HOT_KEYS, HotKeys
from claimwright.sketches.membership import (
    build_policy_bloom_filter,
    screen_unknown_ids,
)
from claimwright.sources import landing
from claimwright.sources.dataset import Dataset
from claimwright.storage import materialize, rematerialize
from tests.support.comparing import assert_same_rows
from tests.support.rows import at, make_df, write_landing_file

NUM_ROWS = 60_000


@pytest.fixture
def lopsided(spark, configured):
    """Disable auto-broadcast and return skewed data: a third of the rows share a key and day."""
    configured(
        {
            "spark.sql.shuffle.partitions": "16",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
    return spark.range(NUM_ROWS, numPartitions=16).selectExpr(
        "id", "if(id % 3 = 0, -1, id) AS key", "DATE '2025-06-01' AS day"
    )


def get_largest_task_share(df, computed_col):
    partition_stats_df = df.groupBy(spark_partition_id()).agg(
        count(computed_col), F.sum(computed_col)
    )
    partition_sizes = [size for _, size, _ in partition_stats_df.collect()]
    assert sum(partition_sizes) == NUM_ROWS
    return max(partition_sizes) / NUM_ROWS


def get_query_plan(df, capsys):
    df.explain("formatted")
    return capsys.readouterr().out


def test_salting_distributes_hot_join_key(lopsided):
    counts_df = lopsided.groupBy("key").count()
    assert get_largest_task_share(lookup(lopsided, counts_df, ["key"]), "count") > 1 / 3
    salted_df = lookup(lopsided, counts_df, ["key"], hot=HotKeys.of(lopsided, "key"))
    assert get_largest_task_share(salted_df, "count") < 0.12


def test_salting_distributes_composite_key_with_skewed_first_column(lopsided):
    counts_df = lopsided.groupBy("key", "day").count()
    salted_df = lookup(
        lopsided, counts_df, ["key", "day"], hot=HotKeys.of(lopsided, "key")
    )
    assert get_largest_task_share(salted_df, "count") < 0.12


def test_salting_distributes_duplicate_rows(lopsided):
    duplicates_df = lopsided.select("key")
    counts_df = lopsided.groupBy("key").count()
    salted_df = lookup(
        duplicates_df, counts_df, ["key"], hot=HotKeys.of(duplicates_df, "key")
    )
    assert get_largest_task_share(salted_df, "count") < 0.2


def test_salting_supports_maps_variants_and_special_column_names(lopsided):
    tags = create_map(lit("id"), "id")
    facts_df = lopsided.select(
        "key", tags.alias("a.`b"), to_variant_object(tags).alias("raw")
    )
    salted_df = lookup(
        facts_df,
        lopsided.groupBy("key").count(),
        ["key"],
        hot=HotKeys.of(facts_df, "key"),
    )
    assert get_largest_task_share(salted_df, "count") < 0.12


def test_aqe_splits_skewed_join_against_aggregate(lopsided, configured):
    configured(
        {
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
            "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
        }
    )
    joined_df = lookup(lopsided, lopsided.groupBy("key").count(), ["key"])
    # Skew is measured in compressed bytes, so the hot key's rows need a high-cardinality column.
    assert get_largest_task_share(joined_df, col("id") + col("count")) < 0.2


def test_frame_totals_distribute_hot_key(lopsided):
    measures = {"ids": col("id")}
    frames = {"past": (-30, 0)}
    hot_keys = HotKeys.of(lopsided, "key")
    totals_df = with_frame_totals(lopsided, ["key"], "day", measures, frames, hot_keys)
    assert get_largest_task_share(totals_df, "ids_past") < 0.12


def test_running_totals_distribute_hot_key(lopsided):
    totals_df = accumulate(lopsided, ["key"], ["id"], {"so_far": total(col("id"))})
    assert get_largest_task_share(totals_df, "so_far") < 0.12


def test_two_window_passes_without_hot_keys_share_one_shuffle(lopsided, capsys):
    df = lopsided.filter("key >= 0")
    timeline = Timeline(df, ["key"], ["id"])
    first_pass_df = timeline.accumulate(df, {"first": total(col("id"))})
    second_pass_df = timeline.accumulate(
        first_pass_df.filter("first > 5"), {"second": total(col("first"))}
    )
    assert (
        len(
            re.findall(
                r"^\(\d+\) Exchange$",
                get_query_plan(second_pass_df, capsys),
                re.MULTILINE,
            )
        )
        == 1
    )


def test_all_frames_share_one_shuffle_and_one_sort(lopsided, capsys):
    frames = {"week": (-7, 0), "month": (-30, 0)}
    totals_df = with_frame_totals(
        lopsided, ["key"], "day", {"ids": col("id")}, frames, NO_HOT_KEYS
    )
    operators = re.findall(
        r"^\(\d+\) (Exchange|Sort|Window)$",
        get_query_plan(totals_df, capsys),
        re.MULTILINE,
    )
    assert operators == ["Exchange", "Sort", "Window"]


def test_current_claims_prunes_columns_and_versions_before_shuffle(
    spark, folders, capsys
):
    bronze_df = Dataset(spark, folders["small"]).claims_bronze
    plan = get_query_plan(current_claims(bronze_df, "policy_id"), capsys)
    assert (
        "struct<claim_id:string,policy_id:string,created_timestamp:timestamp>" in plan
    )
    assert "row_number(), 1, Partial" in plan


def test_join_to_latest_versions_reuses_deduplication_shuffle(lopsided, capsys):
    facts_df = lopsided.selectExpr("id AS key")
    plan = get_query_plan(lookup_latest(facts_df, lopsided, ["key"], ["id"]), capsys)
    assert len(re.findall(r"^\(\d+\) Exchange$", plan, re.MULTILINE)) == 2


def test_join_to_latest_versions_distributes_hot_key(lopsided):
    facts_df = lopsided.selectExpr("id AS fact", "key")
    hot_keys = HotKeys.of(lopsided, "key")
    joined_df = lookup(
        facts_df,
        latest_per_key_salted(lopsided, ["key"], ["id"], hot_keys),
        ["key"],
        hot=hot_keys,
    )
    assert get_largest_task_share(joined_df, "id") < 0.12
    assert_same_rows(
        joined_df, lookup(facts_df, latest_per_key(lopsided, ["key"], ["id"]), ["key"])
    )


def test_policy_filter_is_pushed_down_to_scan(spark, folders, capsys):
    plan = get_query_plan(
        get_current_policies(Dataset(spark, folders["small"]).policy_raw), capsys
    )
    assert re.search(r"PushedFilters: .*GreaterThan\(sum_insured,0\.0\)", plan)


def test_gold_avoids_broadcast_cartesian_single_partition_and_python_udfs(
    spark, folders, configured, capsys
):
    configured({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    plan = get_query_plan(current_gold(Dataset(spark, folders["small"])), capsys)
    assert not re.search("Broadcast|Cartesian|SinglePartition|EvalPython", plan)


def test_gold_without_hot_keys_uses_five_shuffles(
    spark, folders, configured, capsys, monkeypatch
):
    configured({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr(HotKeys, "of", lambda *_: NO_HOT_KEYS)
    plan = get_query_plan(current_gold(Dataset(spark, folders["awkward"])), capsys)
    # Claims shuffle by delivery, claim, customer and policy. Policies shuffle once for both
    # ranking and joining.
    assert len(re.findall(r"^\(\d+\) Exchange$", plan, re.MULTILINE)) == 5


def count_scanned_rows(df):
    """Execute the query and return the number of rows output by its Parquet scans."""
    df.collect()
    leaves = df._jdf.queryExecution().executedPlan().collectLeaves()
    scans = [leaves.apply(i) for i in range(leaves.size())]
    scans = [scan for scan in scans if "parquet" in scan.nodeName()]
    return sum(scan.metrics().apply("numOutputRows").value() for scan in scans)


def get_shuffled_columns(df, capsys):
    return " ".join(re.findall(r"\) Exchange\nInput .*", get_query_plan(df, capsys)))


def test_small_batch_lookup_avoids_full_table_scan(spark, lake, configured):
    configured(
        {"spark.sql.adaptive.enabled": "false", "spark.sql.shuffle.partitions": "12"}
    )
    history_df = spark.range(36_000).selectExpr(
        "id", "DATE '2025-01-01' + int(id / 100) AS day"
    )
    table = lake.keyed("history", history_df.schema, ["id"], month_of="day")
    table.upsert(history_df.repartition(4))
    table.compact()
    table.upsert(make_df(spark, [(3100, date(2025, 9, 9))], "id long, day date"))

    by_key_df = table.read_matching(
        make_df(spark, [(n,) for n in (*range(20), 35_999)], "id long")
    )
    by_day_df = table.read_matching(make_df(spark, [(date(2025, 2, 1),)], "day date"))
    assert (by_key_df.count(), by_day_df.count()) == (21, 99)
    assert (
        0 < count_scanned_rows(by_key_df) < 7000
        and 0 < count_scanned_rows(by_day_df) < 3000
    )


def test_file_contents_are_not_shuffled(spark, folders, configured, capsys):
    configured({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    zone = Dataset(spark, folders["awkward"]).claim_files
    files_df = zone.files(zone.read())
    lines_df = zone.lines(zone.read(), materialize(files_df), ~col("is_repeat"))
    shuffled_columns = get_shuffled_columns(files_df, capsys)
    assert "header" in shuffled_columns and "file_text" not in shuffled_columns
    assert not get_shuffled_columns(lines_df, capsys)


def test_large_delivery_lines_are_distributed_across_partitions(
    spark, lopsided, monkeypatch
):
    monkeypatch.setattr(landing, "LARGE_FILE_BYTES", 1000)
    file_rows = [(1, "line\n" * (NUM_ROWS - 10)), (2, "line\n" * 10)]
    lines_df = landing.split_numbered_lines(
        make_df(spark, file_rows, "file_id long, file_text string")
    )
    assert get_largest_task_share(lines_df, "line_no") < 0.12


def test_large_file_on_disk_is_distributed_across_partitions(
    spark, lopsided, configured, tmp_path
):
    configured({"spark.sql.files.maxPartitionBytes": "5000"})
    write_landing_file(tmp_path / "huge.csv", "line\n" * NUM_ROWS)
    zone = landing.LandingFolder(spark, str(tmp_path))
    lines_df = zone.lines(zone.read(), materialize(zone.files(zone.read())), lit(True))
    assert get_largest_task_share(lines_df, length("header")) < 0.2


def test_split_deliveries_distributes_large_backlog_file(lopsided):
    bronze_df = lopsided.selectExpr(
        "id", "key AS source_file", "timestamp(day) AS landed_at"
    )
    _, later_df = split_deliveries(bronze_df, at("2025-01-01"))
    assert get_largest_task_share(later_df, "id") < 0.12


def test_salting_with_known_key_frequencies_distributes_hot_key(lopsided):
    counts_df = lopsided.groupBy("key").count()
    hot_keys = HotKeys.of_shares(counts_df, "key", col("count") / NUM_ROWS)
    assert (
        get_largest_task_share(
            lookup(lopsided, counts_df, ["key"], hot=hot_keys), "count"
        )
        < 0.12
    )


def test_large_community_is_salted_in_every_iteration(spark, monkeypatch):
    salted_flags = []

    def lookup_spy(facts_df, dimension_df, keys, *args, hot):
        if "volume" in dimension_df.columns:
            salt_counts_df = dimension_df.filter("community = 'hospital:chain'").select(
                hot.parts(keys)
            )
            salted_flags.append(salt_counts_df.first()[0] > 8)
        return lookup(facts_df, dimension_df, keys, *args, hot=hot)

    monkeypatch.setattr(communities, "lookup", lookup_spy)
    venues = [f"hospital:{n if n % 3 else 'chain'}" for n in range(300)]
    edges = [(f"u{n}", venue, 100, venue) for n, venue in enumerate(venues)]
    schema = "customer string, venue string, weight long, community string"
    communities.find_communities(make_df(spark, edges, schema))
    assert len(salted_flags) >= 4 and all(salted_flags)


def track_materialized_sizes(module, column_name, monkeypatch):
    """Spy on `module.rematerialize` and return a list that collects row counts.

    Only DataFrames containing `column_name` are counted.
    """
    row_counts = []

    def rematerialize_spy(previous_df, df):
        materialized_df = rematerialize(previous_df, df)
        row_counts.extend(
            [materialized_df.count()] if column_name in df.columns else []
        )
        return materialized_df

    monkeypatch.setattr(module, "rematerialize", rematerialize_spy)
    return row_counts


def test_link_traversal_prunes_edges_between_hops(spark, monkeypatch):
    row_counts = track_materialized_sizes(sharing, "policy_id", monkeypatch)
    chain_edges = [(f"u{n + offset}", f"p{n}") for n in range(3) for offset in (0, 1)]
    hub_edges = [(f"near{n}", "p0") for n in range(50)]
    edges_df = make_df(
        spark, chain_edges + hub_edges, "customer_id string, policy_id string"
    )
    distances_df = sharing.compute_link_distances(
        edges_df, make_df(spark, [("u0",)], "customer_id string")
    )
    assert distances_df.count() == 54 and row_counts[0] == 3


def test_k_core_prunes_edges_between_iterations(spark, monkeypatch):
    row_counts = track_materialized_sizes(visits, "partner", monkeypatch)
    core_edges = [
        (f"u{customer}", f"h{hospital}", 2)
        for customer in range(3)
        for hospital in range(3)
    ]
    leaf_edges = [(f"once{n}", "chain", 2) for n in range(50)]
    edges_df = make_df(
        spark,
        core_edges + leaf_edges,
        "customer_id string, hospital_id string, claims long",
    )
    assert visits.find_k_core(edges_df).count() == 6 and row_counts == [
        2 * len(core_edges)
    ]


def test_policy_bloom_filter_shuffles_only_unknown_ids(
    spark, folders, configured, capsys
):
    configured({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    dataset = Dataset(spark, folders["awkward"])
    bloom_filter_df = materialize(build_policy_bloom_filter(dataset.policy_raw))
    unknown_df = screen_unknown_ids(dataset.claims_bronze, bloom_filter_df)
    operators = re.findall(
        r"^\(\d+\) (Exchange|\w+Join)$",
        get_query_plan(unknown_df, capsys),
        re.MULTILINE,
    )
    assert operators == ["BroadcastHashJoin", "Exchange"]
    assert_same_rows(
        screen_unknown_ids(
            dataset.claims_bronze, bloom_filter_df, max_broadcast_words=0
        ),
        unknown_df,
    )
