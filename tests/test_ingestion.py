"""Tests for file ingestion from landing folders. All file contents are synthetic."""

import os
from datetime import time
from pathlib import Path

import pytest
from pyspark.sql.functions import substring_index

from claimwright.layers import claims_bronze
from claimwright.layers.claims_bronze import (
    HeaderChangedError,
    ingest_claims,
    recover_quarantined_files,
)
from claimwright.layers.policy_bronze import backfill_policies, load_policies
from claimwright.schemas import DELIVERIES
from claimwright.session import BATCH_BYTES_SETTING
from claimwright.sources.lake import Lake
from claimwright.sources.landing import DeliveryTable, LandingFolder
from tests.support import rows
from tests.support.awkward import make_edge_case_tables
from tests.support.comparing import (
    assert_same_rows,
    column,
    run_reference_query,
    to_sorted_tuples,
)
from tests.support.faults import Stopped, crash_before_rename
from tests.support.rows import (
    HEADER,
    REPORT_TIME,
    at,
    claim,
    to_csv_text,
    to_json_text,
    write_landing_file,
    policy,
)


@pytest.fixture
def inbox(tmp_path):
    (tmp_path / "inbox").mkdir()
    return tmp_path / "inbox"


@pytest.fixture
def landing(spark, inbox):
    return LandingFolder(spark, str(inbox))


def ingested_ids(lake, landing, **options):
    ingest_claims(lake, landing, **options)
    return column(lake.claims_bronze.read(), "claim_id")


def land_first_deliveries(inbox, deliveries):
    for delivery in sorted(deliveries, key=lambda row: -row["file_id"]):
        write_landing_file(inbox / delivery["file_path"], delivery["file_text"])
        os.utime(inbox / delivery["file_path"], (0, delivery["landed_at"].timestamp()))


def with_relative_paths(df):
    return df.withColumn("source_file", substring_index("source_file", "/inbox/", -1))


def test_each_claim_file_is_ingested_once(lake, landing, inbox):
    assert ingested_ids(lake, landing) == []
    write_landing_file(inbox / "day1/a.csv", to_csv_text(claim("c1"), claim("c2")))
    assert ingested_ids(lake, landing) == ["c1", "c2"]
    assert ingested_ids(lake, landing) == ["c1", "c2"]

    write_landing_file(inbox / "day1/a.csv", to_csv_text(claim("overwritten")))
    write_landing_file(inbox / "day2/b.csv", to_csv_text(claim("c1")))
    os.utime(inbox / "day2/b.csv", (0, at("2020-01-01").timestamp()))
    assert ingested_ids(lake, landing) == ["c1", "c1", "c2"]


def test_changed_header_blocks_ingestion_until_file_is_quarantined(
    lake, landing, inbox
):
    write_landing_file(inbox / "good.csv", to_csv_text(claim("c1")))
    write_landing_file(
        inbox / "wider.csv", to_csv_text(claim("c2"), header=f"{HEADER},channel")
    )
    write_landing_file(
        inbox / "renamed.csv", to_csv_text(claim("c3"), header=HEADER.upper())
    )
    for _ in range(2):
        with pytest.raises(
            HeaderChangedError, match=r"2 claim file.*renamed\.csv.*wider\.csv"
        ):
            ingest_claims(lake, landing)
    assert lake.claims_bronze.read().isEmpty()

    claims_bronze.quarantine_rejected_files(lake)
    assert ingested_ids(lake, landing) == ["c1"]
    assert (inbox / "wider.csv").exists()


def test_files_with_changed_headers_can_be_quarantined_without_failing(
    lake, landing, inbox
):
    write_landing_file(inbox / "good.csv", to_csv_text(claim("c1")))
    write_landing_file(
        inbox / "wider.csv", to_csv_text(claim("c2"), header=f"{HEADER},channel")
    )
    assert ingested_ids(lake, landing, set_aside_changed=True) == ["c1"]
    assert column(lake.claim_files_refused.read(), "header") == [f"{HEADER},channel"]


def test_header_changed_error_includes_all_rejected_files(spark, lake, inbox):
    invalid_deliveries = [
        rows.make_delivery(n, f"{n}.csv", to_csv_text(header="id")) for n in range(60)
    ]
    rows.write_rows(inbox / "all.parquet", invalid_deliveries, DELIVERIES)
    with pytest.raises(HeaderChangedError) as exc_info:
        ingest_claims(lake, DeliveryTable(spark, str(inbox)))
    assert exc_info.value.files.count() == 60


def test_quarantined_files_are_recovered_once_by_column_name(
    spark, lake, landing, inbox, caplog
):
    write_landing_file(inbox / "good.csv", to_csv_text(claim("c1")))
    write_landing_file(
        inbox / "wider.csv", "channel,claim_amount,claim_id\nweb,12.5,c2\n"
    )
    write_landing_file(inbox / "twice.csv", "claim_id,claim_id\nc3,c3\n")
    ingest_claims(lake, landing, set_aside_changed=True)
    with pytest.raises(Stopped), crash_before_rename(2):
        recover_quarantined_files(lake, landing, ["channel"])
    assert recover_quarantined_files(lake, landing, ["channel"]).isEmpty()
    assert column(lake.claim_files_refused.read(), "header") == ["claim_id,claim_id"]
    assert "twice.csv" in caplog.text

    write_landing_file(inbox / "later.csv", "claim_id,channel\nc4,post\n")
    reopened_lake = Lake(spark, lake.root)
    ingest_claims(reopened_lake, landing)
    bronze_df = reopened_lake.claims_bronze.read().select(
        "claim_id", "claim_amount", "channel"
    )
    assert to_sorted_tuples(bronze_df) == [
        ("c1", 100, None),
        ("c2", 12.5, "web"),
        ("c4", None, "post"),
    ]


def test_lowest_file_id_per_path_is_ingested_even_from_later_batch(
    spark, lake, inbox, configured
):
    configured({BATCH_BYTES_SETTING: "1"})
    for age_seconds, file_id in enumerate([1, 2]):
        delivery = rows.make_delivery(
            file_id, "a.csv", to_csv_text(claim(f"c{file_id}"))
        )
        rows.write_rows(inbox / f"{file_id}.parquet", [delivery], DELIVERIES)
        os.utime(
            inbox / f"{file_id}.parquet", (0, REPORT_TIME.timestamp() - age_seconds)
        )
    assert ingested_ids(lake, DeliveryTable(spark, str(inbox))) == ["c1"]
    assert lake.claims_bronze.version() == 2


def test_file_split_across_partitions_skips_only_header(
    lake, landing, inbox, configured
):
    configured({"spark.sql.files.maxPartitionBytes": "2000"})
    ids = [f"c{number:03d}" for number in range(200)]
    write_landing_file(inbox / "large.csv", to_csv_text(*map(claim, ids)))
    assert ingested_ids(lake, landing) == ids


def test_path_redelivered_in_later_batch_is_skipped(spark, lake, inbox):
    landing = DeliveryTable(spark, str(inbox))
    for file_id, (path, expected) in enumerate(
        [("a", ["c0"]), ("a", ["c0"]), ("b", ["c0", "c2"])]
    ):
        delivery = rows.make_delivery(file_id, path, to_csv_text(claim(f"c{file_id}")))
        rows.write_rows(inbox / f"{file_id}.parquet", [delivery], DELIVERIES)
        assert ingested_ids(lake, landing) == expected


def test_claims_from_landing_folder_match_delivery_table(lake, landing, inbox, folders):
    land_first_deliveries(inbox, make_edge_case_tables(seed=1)["claim_files"])
    ingest_claims(lake, landing, set_aside_changed=True)
    expected = run_reference_query("claims_bronze_ingest", folders["awkward"])
    assert_same_rows(with_relative_paths(lake.claims_bronze.read()), expected)


def test_policies_from_landing_folder_match_delivery_table(
    spark, lake, inbox, tmp_path
):
    deliveries = make_edge_case_tables(seed=1)["policy_files"]
    land_first_deliveries(inbox, deliveries)
    dataset_path = rows.write_dataset(tmp_path / "tables", policy_files=deliveries)
    loaded_df = load_policies(
        lake, LandingFolder(spark, str(inbox / "policy")), REPORT_TIME
    )
    assert_same_rows(
        with_relative_paths(loaded_df),
        run_reference_query("policy_bronze_load", dataset_path),
    )


def test_daily_load_ingests_only_new_files_for_run_date(lake, landing, inbox, caplog):
    assert load_policies(lake, landing, at("2025-03-02 05:00")).isEmpty()
    assert "ingestion_20250302" in caplog.text
    write_landing_file(
        inbox / "ingestion_20250301/a.json", to_json_text(policy("missed"))
    )
    write_landing_file(
        inbox / "ingestion_20250302/a.json", to_json_text(policy("early"))
    )
    load_policies(lake, landing, at("2025-03-02 06:00:59"))
    write_landing_file(
        inbox / "ingestion_20250302/b.json", to_json_text(policy("late"))
    )
    load_policies(lake, landing, at("2025-03-02 18:30"))

    assert column(backfill_policies(lake, landing, time(23, 50)), "policy_id") == [
        "missed"
    ]
    assert backfill_policies(lake, landing, time(23, 50)).isEmpty()
    assert to_sorted_tuples(
        lake.policy_raw.read().select("policy_id", "ingestion_date")
    ) == [
        ("early", at("2025-03-02 06:00")),
        ("late", at("2025-03-02 18:30")),
        ("missed", at("2025-03-01 23:50")),
    ]


def test_daily_load_does_not_scan_existing_raw_rows(lake, landing, inbox):
    write_landing_file(inbox / "ingestion_20250301/a.json", to_json_text(policy()))
    stored_df = load_policies(lake, landing, at("2025-03-01 06:00"))
    load_policies(lake, landing, at("2025-03-01 07:00"))
    for file_uri in stored_df.inputFiles():
        Path.from_uri(file_uri).write_text(
            "Spoilt for the test, so that any read would fail."
        )
    assert load_policies(lake, landing, at("2025-03-01 08:00")).isEmpty()
