"""Tests for stored tables, exports and scratch space."""

import time
from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col, lit, raise_error, when
from pyspark.sql.types import IntegerType, StringType

from claimwright import storage
from claimwright.layers.export import Export
from claimwright.schemas import DAILY_KPI, build_schema
from claimwright.session import BATCH_BYTES_SETTING
from claimwright.sources.lake import Lake
from claimwright.sources.streams import drain_into
from claimwright.sources.tables import DuplicateKeyError, TableReplacedError
from tests.support.comparing import column, to_sorted_tuples
from tests.support.faults import Stopped, crash_before_rename
from tests.support.rows import make_df, make_policies_df, policy

KEY_VALUE_SCHEMA = build_schema(key=StringType(), value=IntegerType())


@pytest.fixture
def pairs(spark):
    return lambda *rows: make_df(spark, list(rows), KEY_VALUE_SCHEMA)


@pytest.fixture
def plain(lake):
    return lake.table("plain", KEY_VALUE_SCHEMA)


@pytest.fixture
def keyed(lake):
    return lake.keyed("keyed", KEY_VALUE_SCHEMA, ["key"])


def test_new_table_is_empty_with_declared_schema(plain, keyed):
    plain.create()
    for table in (plain, keyed):
        assert table.read().schema == KEY_VALUE_SCHEMA
        assert table.read().isEmpty()


def test_append_is_idempotent_per_token(plain, pairs):
    plain.append(pairs(("a", 1)), "first")
    assert to_sorted_tuples(plain.append(pairs(("a", 2)), "first")) == [("a", 1)]
    plain.append(pairs(("a", 1)), "second")
    assert to_sorted_tuples(plain.read()) == [("a", 1), ("a", 1)]
    assert to_sorted_tuples(plain.read(before="second")) == [("a", 1)]


def test_replace_and_reset_preserve_existing_read_snapshots(plain, pairs):
    plain.append(pairs(("a", 1)))
    snapshot_df = plain.read()
    plain.replace(snapshot_df.withColumn("value", col("value") + 1))
    assert to_sorted_tuples(plain.read()) == [("a", 2)]
    assert len(plain.superseded_folders()) == 1
    plain.reset()
    assert plain.read().isEmpty()
    assert to_sorted_tuples(snapshot_df) == [("a", 1)]


def test_superseded_folders_exclude_active_reset_marker(plain, pairs):
    plain.append(pairs(("a", 1)), "old")
    plain.reset()
    plain.append(pairs(("b", 2)))
    assert [folder.rpartition("-")[2] for folder in plain.superseded_folders()] == [
        "old"
    ]


def test_failed_write_leaves_table_unchanged(plain, pairs):
    plain.append(pairs(("a", 1)))
    failing_col = when(col("key") == "c", raise_error("lost")).otherwise(0)
    with pytest.raises(Exception, match="lost"):
        plain.replace(
            pairs(("b", 2), ("c", 3)).repartition(2).withColumn("value", failing_col),
            "run",
        )
    assert not plain.has_write("run")
    assert to_sorted_tuples(plain.read()) == [("a", 1)]


@pytest.mark.parametrize("limit", [0, 1, 2])
def test_stage_split_routes_each_row_to_exactly_one_table(plain, keyed, pairs, limit):
    df = pairs(("a", 1), ("b", 2), ("c", None))
    matched, unmatched = plain.stage_split(df, col("value") > limit)
    assert plain.read().isEmpty()
    keyed.upsert(matched)
    plain.append(unmatched)
    assert column(keyed.read(), "value") == [1, 2][limit:]
    assert column(plain.read(), "value") == [*[1, 2][:limit], None]


def test_backlog_is_streamed_in_bounded_batches(lake, plain, pairs, configured):
    configured({BATCH_BYTES_SETTING: "1"})
    for value in range(3):
        plain.append(pairs(("a", value)).coalesce(1))
    sink = lake.table("copy", KEY_VALUE_SCHEMA)
    drain_into(
        plain.stream(lake.bookmark("copy")),
        lake.checkpoint("copy"),
        sink,
        mode="append",
    )
    assert (sink.version(), column(sink.read(), "value")) == (3, [0, 1, 2])


def test_append_rejects_schema_mismatch(plain, pairs):
    with pytest.raises(TypeError, match="value:int"):
        plain.append(pairs(("a", 1)).withColumn("value", lit("one")))


def test_upsert_replaces_whole_rows_and_never_matches_null_keys(keyed, pairs):
    keyed.upsert(pairs(("a", 1), ("b", 2), (None, 3)))
    keyed.upsert(pairs(("b", 20), ("c", 30), (None, 40)))
    keyed.upsert(pairs(("b", None), (None, 50), (None, 60)))
    assert to_sorted_tuples(keyed.read().filter("key IS NOT NULL")) == [
        ("a", 1),
        ("b", None),
        ("c", 30),
    ]
    assert column(keyed.read().filter("key IS NULL"), "value") == [3, 40, 50, 60]


def test_upsert_supports_null_safe_key_matching(lake, pairs):
    table = lake.keyed("days", KEY_VALUE_SCHEMA, ["key"], nulls_match=True)
    for value in range(3):
        table.upsert(pairs((None, value)))
    assert to_sorted_tuples(table.read()) == [(None, 2)]


def test_upsert_rejects_duplicate_source_keys(keyed, pairs):
    keyed.upsert(pairs(("a", 1)))
    with pytest.raises(DuplicateKeyError, match="'b'"):
        keyed.upsert(pairs(("a", 2), ("b", 1), ("b", 1)))
    assert to_sorted_tuples(keyed.read()) == [("a", 1)]


def test_deleted_keys_remain_absent_until_upserted_again(keyed, pairs):
    keyed.upsert(pairs(("a", 1), ("b", 2)))
    keyed.upsert(pairs(("b", 3)), remove=pairs(("a", 0), ("b", 0)))
    assert to_sorted_tuples(keyed.read()) == [("b", 3)]
    keyed.upsert(pairs(("a", 4)))
    assert to_sorted_tuples(keyed.read()) == [("a", 4), ("b", 3)]


def test_read_matching_excludes_superseded_rows(keyed, pairs):
    keyed.upsert(pairs(("a", 1), ("b", 1), ("c", 2)))
    keyed.upsert(pairs(("a", 2), ("c", 1)))
    lookup_df = pairs(("a", 1))
    assert to_sorted_tuples(keyed.read_matching(lookup_df.select("key"))) == [("a", 2)]
    assert to_sorted_tuples(keyed.read_matching(lookup_df.select("value"))) == [
        ("b", 1),
        ("c", 1),
    ]


def test_small_upserts_are_auto_compacted_and_remain_idempotent(keyed, pairs):
    keyed.MAX_CHANGE_WRITES = 2
    for value in range(4):
        keyed.upsert(pairs(("a", value), (f"k{value}", 0)), f"load_{value}")
    assert len(keyed.superseded_folders()) == 4
    keyed.upsert(pairs(("a", 0)), "load_0")
    assert to_sorted_tuples(keyed.read()) == [
        ("a", 3),
        ("k0", 0),
        ("k1", 0),
        ("k2", 0),
        ("k3", 0),
    ]


def test_batches_from_different_streams_are_not_treated_as_replays(lake, plain, pairs):
    for name in ("a", "b"):
        source = lake.table(name, KEY_VALUE_SCHEMA)
        source.append(pairs((name, 1)))
        drain_into(
            source.stream(lake.bookmark(name)),
            lake.checkpoint(name),
            plain,
            mode="append",
        )
    assert column(plain.read(), "key") == ["a", "b"]


def collect_streamed_values(lake, table, consumer_name):
    sink = lake.table(consumer_name, KEY_VALUE_SCHEMA)
    drain_into(
        table.stream(lake.bookmark(consumer_name)),
        lake.checkpoint(consumer_name),
        sink,
        mode="append",
    )
    return column(sink.read(), "value")


def test_compaction_preserves_rows_for_batch_and_streaming_readers(lake, plain, pairs):
    for value in range(2):
        plain.append(pairs(("a", value)), f"load_{value}")
    assert collect_streamed_values(lake, plain, "old") == [0, 1]
    plain.append(pairs(("a", 2)))
    with pytest.raises(Stopped), crash_before_rename(1):
        plain.compact()
    for _ in range(2):
        plain.compact()
    assert (plain.version(), plain.file_count(), len(plain.superseded_folders())) == (
        4,
        1,
        3,
    )

    plain.append(pairs(("a", 9)), "load_1")
    plain.append(pairs(("a", 3)))
    assert column(plain.read(), "value") == [0, 1, 2, 3]
    assert (
        collect_streamed_values(lake, plain, "old")
        == collect_streamed_values(lake, plain, "new")
        == [0, 1, 2, 3]
    )


def test_compaction_skips_large_older_write(spark, plain, pairs):
    plain.FILE_BYTES = 10_000
    plain.append(
        spark.range(20_000).selectExpr("string(id) AS key", "int(id) AS value"), "large"
    )
    for value in range(2):
        plain.append(pairs(("a", value)), f"small_{value}")
    plain.compact()
    compacted_tokens = [
        folder.rpartition("-")[2] for folder in plain.superseded_folders()
    ]
    assert (compacted_tokens, plain.read().count()) == (["small_0", "small_1"], 20_002)


def test_table_opens_quickly_after_thousands_of_compacted_writes(plain, pairs):
    for version in range(1, 5001):
        suffix = f"part-run_{version}" if version % 50 else "merged-1"
        Path(plain.folder.path, f"write={version:010d}-{suffix}").mkdir(parents=True)
    plain.append(pairs(("a", 1)).coalesce(1), "latest")
    start = time.perf_counter()
    df = plain.read()
    assert time.perf_counter() - start < 2
    assert (to_sorted_tuples(df), len(df.inputFiles())) == ([("a", 1)], 1)


def test_stream_never_reads_replaced_rows(lake, plain, pairs):
    plain.append(pairs(("a", 1)))
    assert collect_streamed_values(lake, plain, "old") == [1]
    plain.replace(pairs(("b", 2)))
    assert collect_streamed_values(lake, plain, "new") == [2]
    with pytest.raises(TableReplacedError):
        collect_streamed_values(lake, plain, "old")


@pytest.mark.parametrize("covers_most", [False, True])
def test_deleting_null_key_removes_earlier_null_key_rows(keyed, pairs, covers_most):
    keyed.upsert(pairs((None, 1), ("a", 2)))
    keyed.upsert(pairs((None, 3)))
    keyed.upsert(pairs((None, 4)), remove=pairs((None, 0)), covers_most=covers_most)
    keyed.upsert(pairs((None, 5)))
    assert column(keyed.read(), "value") == [2, 4, 5]


def test_upsert_of_most_keys_rewrites_table_in_single_write(keyed, pairs):
    keyed.upsert(pairs(("a", 1), ("b", 2), (None, 3)))
    for _ in range(2):
        upserted_df = keyed.upsert(pairs(("a", 4), (None, 5)), "all", covers_most=True)
        assert column(upserted_df, "value") == [4, 5]
    assert column(keyed.read(), "value") == [2, 3, 4, 5]
    assert (keyed.version(), len(keyed.superseded_folders())) == (2, 1)


def test_catalog_table_exposes_only_current_rows_to_other_sessions(
    spark, tmp_path, pairs
):
    namespaced_lake = Lake(spark, str(tmp_path / "it's here"), "handed_over")
    table = namespaced_lake.keyed("claims_gold", KEY_VALUE_SCHEMA, ["key"])

    def read_from_new_session():
        return to_sorted_tuples(spark.newSession().table("handed_over.claims_gold"))

    table.create()
    assert read_from_new_session() == []
    table.upsert(pairs(("a", 1), ("b", 2), ("c", 3)))
    table.upsert(pairs(("a", 4)), remove=pairs(("b", 0)))
    assert (
        read_from_new_session()
        == to_sorted_tuples(table.read())
        == [("a", 4), ("c", 3)]
    )


def test_cleanup_removes_only_scratch_folders(spark, tmp_path, pairs):
    materialized_df = storage.materialize(pairs(("a", 1)))
    files = materialized_df.inputFiles()
    assert to_sorted_tuples(
        storage.rematerialize(materialized_df, materialized_df)
    ) == [("a", 1)]
    assert not any(Path.from_uri(file).exists() for file in files)
    storage.Folder(spark, str(tmp_path)).remove_if_scratch()
    assert tmp_path.exists()


@pytest.mark.parametrize("rename", [1, 2])
def test_interrupted_kpi_export_leaves_previous_export_readable(
    spark, tmp_path, rename
):
    def export_kpi(claim_count):
        export.replace_kpi(
            make_df(spark, [(date(2025, 1, 1), claim_count, 1.0, 0)], DAILY_KPI)
        )

    export = Export(spark, str(tmp_path))
    for claim_count in (1, 2):
        export_kpi(claim_count)
    with pytest.raises(Stopped), crash_before_rename(rename):
        export_kpi(3)
    assert column(export.read_kpi(), "total_claims") == [2]
    export_kpi(4)
    assert column(export.read_kpi(), "total_claims") == [4]


def test_tables_can_be_queried_by_name(spark, lake):
    lake.policy_raw.append(make_policies_df(spark, policy()))
    lake.register_views()
    assert to_sorted_tuples(spark.sql("SELECT policy_id FROM policy_raw")) == [("p1",)]


def test_kpi_export_is_replaced_atomically(spark, tmp_path):
    export = Export(spark, str(tmp_path))
    for day in (1, 2):
        export.replace_kpi(
            make_df(spark, [(date(2025, 1, day), day, 1.0, 0)], DAILY_KPI)
        )
    with pytest.raises(Exception, match="lost"):
        failing_col = raise_error("lost").cast("long")
        export.replace_kpi(export.read_kpi().withColumn("fraud_cases", failing_col))
    assert column(spark.read.parquet(str(tmp_path / "claims_kpi")), "total_claims") == [
        2
    ]


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    cluster_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=r"spark\.checkpoint\.dir"):
        storage.scratch_folder(SimpleNamespace(conf={}, sparkContext=cluster_context))


def test_scratch_space_uses_configured_checkpoint_dir(configured, tmp_path, pairs):
    configured({"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"})
    configured({"spark.checkpoint.dir": str(tmp_path)})
    materialized_df = storage.materialize(pairs(("a", 1)))
    assert to_sorted_tuples(materialized_df) == [("a", 1)]
    assert all(
        Path.from_uri(file).is_relative_to(tmp_path)
        for file in materialized_df.inputFiles()
    )
