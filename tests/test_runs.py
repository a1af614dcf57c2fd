"""The scheduled runs from end to end. All file contents are made up for the tests."""

from datetime import date
from pathlib import Path
from random import Random

import pytest

from claimwright.catalog import get_all_queries
from claimwright.cli import main
from claimwright.layers.claims_silver import (
    backfill_silver,
    refine_claims,
    read_silver_and_rejects,
)
from claimwright.layers.export import Export
from claimwright.layers.incremental import refresh_gold_incrementally
from claimwright.layers.policy_silver import active_policies
from claimwright.periods import ReportPeriod
from claimwright.plans.claims_run import run_claims, run_claims_incrementally
from claimwright.plans.policy_run import run_policies
from claimwright.sources.lake import Lake
from claimwright.sources.landing import LandingFolder
from tests.support.comparing import column, to_sorted_tuples
from tests.support.faults import FaultInjectingLake, restart_until_done
from tests.support.rows import (
    REPORT_DATE,
    REPORT_TIME,
    at,
    claim,
    make_claims_df,
    to_csv_text,
    to_json_text,
    write_landing_file,
    make_policies_df,
    policy,
)

JUNE_1 = date(2025, 6, 1)
EXPECTED_KPI = [(JUNE_1, 2, 200.0, 1)]


def land_first_files(root):
    write_landing_file(
        root / "policies/ingestion_20250602/a.json", to_json_text(policy())
    )
    uninsured = claim("uninsured", customer_id="u2", policy_id="p2")
    rejected = claim("rejected", customer_id="u3", claim_amount=0.0)
    write_landing_file(root / "claims/a.csv", to_csv_text(claim(), uninsured, rejected))


@pytest.mark.parametrize("run", [run_claims, run_claims_incrementally])
def test_a_run_killed_after_every_write_loses_and_doubles_nothing(
    in_parallel, tmp_path, run
):
    def interrupted_run(spark, run):
        root = tmp_path / run.__name__
        land_first_files(root)
        lake = Lake(spark, f"{root}/lake")
        export = Export(spark, f"{root}/export")
        run_policies(
            lake, LandingFolder(spark, f"{root}/policies"), at("2025-06-02 06:00")
        )
        stopping = FaultInjectingLake(spark, lake.root)
        landing = LandingFolder(spark, f"{root}/claims")
        stops = restart_until_done(
            lambda: run(stopping, landing, export, at("2025-06-02 12:00"))
        )
        return lake, export, stops

    lake, export, stops = in_parallel(interrupted_run)
    assert stops >= 7
    assert lake.claims_bronze.read().count() == 3
    assert column(lake.claims_rejects.read(), "claim_id") == ["rejected"]
    for table in (lake.claims_silver, lake.claims_enriched, lake.claims_gold):
        assert column(table.read(), "claim_id") == ["c1", "uninsured"]
    assert to_sorted_tuples(export.read_kpi()) == EXPECTED_KPI


def test_incremental_gold_rewrites_only_what_is_affected(spark, lake):
    export = Export(spark, lake.path("export"))

    def rescored_after(*claims):
        if claims:
            lake.claims_silver.append(
                refine_claims(make_claims_df(spark, *claims), REPORT_TIME)
            )
        refresh_gold_incrementally(lake, export, REPORT_TIME)
        changes = spark.read.parquet(lake.path("export/claims_gold_changes"))
        return column(
            changes.filter(changes["write"] == max(column(changes, "write"))),
            "claim_id",
        )

    def insure(*policies):
        lake.policy_active.replace(
            active_policies(make_policies_df(spark, *policies), REPORT_DATE)
        )

    insure(policy())
    distant = claim("distant", claim_date=date(2025, 1, 1))
    stranger = claim(
        "stranger", customer_id="u2", policy_id="p2", claim_date=date(2025, 3, 1)
    )
    assert rescored_after(claim(), distant, stranger) == ["c1", "distant", "stranger"]
    assert rescored_after(claim("eve", claim_date=date(2025, 5, 31))) == ["c1", "eve"]

    insure(policy(), policy("p2"))
    assert rescored_after() == ["stranger"]

    moved = claim(claim_date=date(2025, 11, 1), created_timestamp=REPORT_TIME)
    assert "c1" in rescored_after(moved)
    assert JUNE_1 not in column(lake.daily_kpi.read(), "claim_date")


def test_incremental_gold_is_rebuilt_after_a_backfill(spark, lake):
    export = Export(spark, lake.path("export"))
    bronze = make_claims_df(spark, claim("a"), claim("b", source_file="b.csv"))
    lake.claims_silver.append(refine_claims(bronze, REPORT_TIME))
    refresh_gold_incrementally(lake, export, REPORT_TIME)
    assert column(lake.claims_gold.read(), "claim_id") == ["a", "b"]

    backfill_silver(lake, bronze, REPORT_TIME)
    for _ in range(2):
        refresh_gold_incrementally(lake, export, REPORT_TIME)
    assert column(lake.claims_gold.read(), "claim_id") == ["b"]
    assert column(lake.daily_kpi.read(), "total_claims") == [1]


def test_the_command_line_runs_a_working_day(spark, tmp_path, capsys):
    def command(line):
        return main(line.format(root=tmp_path).split(), spark.newSession())

    land_first_files(tmp_path)
    write_landing_file(
        tmp_path / "claims/b.csv", to_csv_text(claim("lost"), header="id,amount")
    )
    common = " --lake {root}/lake --namespace insurance --run-time 2025-06-02T12:00"
    policy_run = "policy-run --landing {root}/policies" + common
    claims_run = "claims-run --landing {root}/claims --export {root}/export" + common

    assert command(claims_run) == 1
    assert "policy table is empty" in capsys.readouterr().err
    assert not (tmp_path / "lake").exists()

    assert command(policy_run) == 0
    assert command(claims_run) == 1
    assert "b.csv" in capsys.readouterr().err

    assert command("set-aside --lake {root}/lake") == 0
    assert command(claims_run) == 0
    assert command(claims_run) == 0
    assert (
        to_sorted_tuples(spark.read.parquet(f"{tmp_path}/export/claims_kpi"))
        == EXPECTED_KPI
    )
    assert spark.read.parquet(f"{tmp_path}/export/claims_gold").count() == 2

    assert to_sorted_tuples(spark.table("insurance.claims_kpi_gold")) == EXPECTED_KPI
    assert command("compact --lake {root}/lake") == 0

    causes = "query outside_policy_causes --data {root}/lake --output {root}/"
    assert command(causes + "causes --as-of 2025-12-31") == 0
    assert column(spark.read.parquet(f"{tmp_path}/causes"), "cause") == [
        "unknown_policy"
    ]
    assert command(causes + "causes_since_expiry") == 0
    assert "c1" in column(
        spark.read.parquet(f"{tmp_path}/causes_since_expiry"), "claim_id"
    )

    recover = (
        "recover --lake {root}/lake --landing {root}/claims --add-columns id amount"
    )
    assert command(recover) == 0
    assert "lost" in column(Lake(spark, f"{tmp_path}/lake").claims_bronze.read(), "id")


def test_a_policy_run_can_backfill_missed_days(spark, lake, tmp_path):
    land_first_files(tmp_path)
    landing = LandingFolder(spark, f"{tmp_path}/policies")
    run_policies(lake, landing, at("2025-06-05 06:00"), backfill=True)
    assert column(lake.policy_active.read(), "ingestion_date") == [
        at("2025-06-02 06:00")
    ]


def test_a_stream_query_with_a_lake_resumes_where_it_stopped(spark, lake, tmp_path):
    def alerts_as_of(day):
        line = f"query stream_coverage_alerts --data {lake.root} --lake {lake.root} --as-of {day}"
        assert (
            main([*line.split(), "--output", f"{tmp_path}/{day}"], spark.newSession())
            == 0
        )
        return column(spark.read.parquet(f"{tmp_path}/{day}"), "claim_id")

    lake.policy_raw.append(make_policies_df(spark, policy()))
    lake.claims_bronze.append(make_claims_df(spark, claim("before_expiry")))
    assert alerts_as_of("2025-07-01") == []
    lake.claims_bronze.append(make_claims_df(spark, claim("after_expiry")))
    assert alerts_as_of("2026-01-01") == ["after_expiry"]


def test_report_dates_follow_from_the_report_time():
    period = ReportPeriod(at("2024-03-15 08:00"))
    assert (period.previous_close, period.holdout_start) == (
        date(2024, 2, 29),
        date(2024, 1, 1),
    )
    assert ReportPeriod(REPORT_TIME).training_start == date(2025, 1, 1)


def test_the_command_line_and_the_manual_describe_every_query(capsys):
    assert main(["list"]) == 0
    listing = capsys.readouterr().out
    manual = (Path(__file__).parents[1] / "docs/queries.md").read_text(encoding="utf-8")
    for name, query in get_all_queries().items():
        assert query.__doc__ and f"{name}: {query.__doc__}" in listing
        assert f"| `{name}` | {query.__doc__} |" in manual
