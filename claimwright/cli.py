"""Command-line interface for scheduled pipeline runs and built-in queries."""

import argparse
import logging
import sys
from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import SparkSession

from claimwright import catalog
from claimwright.functions.rules import STANDARD_RULES, FraudRules
from claimwright.layers.claims_bronze import (
    HeaderChangedError,
    recover_quarantined_files,
    quarantine_rejected_files,
)
from claimwright.layers.export import Export
from claimwright.layers.freshness import StalePoliciesError
from claimwright.plans.claims_run import run_claims, run_claims_incrementally
from claimwright.plans.policy_run import run_policies
from claimwright.plans.upkeep import compact_claims
from claimwright.session import REPORT_TIME_SETTING, RESULTS_LAKE_SETTING, build_session
from claimwright.sources.lake import Lake
from claimwright.sources.landing import DeliveryTable, LandingZone, LandingFolder


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run a command and return its exit code: 1 if a freshness or header check fails, else 0."""
    args = _build_parser().parse_args(argv)
    if args.command == "list":
        _list_queries()
        return 0
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("claimwright").setLevel(logging.INFO)
    try:
        args.run(spark or build_session(f"claimwright {args.command}"), args)
    except (StalePoliciesError, HeaderChangedError) as error:
        print(error, file=sys.stderr)
        return 1
    return 0


def _run_policies(spark: SparkSession, args: argparse.Namespace) -> None:
    run_policies(
        _create_lake(spark, args),
        _create_landing(spark, args),
        args.run_time,
        args.backfill,
    )


def _run_claims(spark: SparkSession, args: argparse.Namespace) -> None:
    rules = FraudRules(args.amount_factor, args.count_limit, args.frame_days)
    lake = _create_lake(spark, args)
    export = Export(spark, args.export)
    run_pipeline = run_claims_incrementally if args.incremental else run_claims
    run_pipeline(
        lake,
        _create_landing(spark, args),
        export,
        args.run_time,
        rules,
        args.set_aside_changed,
    )


def _quarantine(spark: SparkSession, args: argparse.Namespace) -> None:
    quarantine_rejected_files(_create_lake(spark, args))


def _recover(spark: SparkSession, args: argparse.Namespace) -> None:
    recover_quarantined_files(
        _create_lake(spark, args), _create_landing(spark, args), args.add_columns
    )


def _compact(spark: SparkSession, args: argparse.Namespace) -> None:
    compact_claims(_create_lake(spark, args))


def _run_query(spark: SparkSession, args: argparse.Namespace) -> None:
    spark.conf.set(REPORT_TIME_SETTING, args.as_of.isoformat())
    if args.lake:
        spark.conf.set(RESULTS_LAKE_SETTING, args.lake)
    result = catalog.get_all_queries()[args.name](spark, args.data)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(truncate=40)


def _list_queries() -> None:
    for area in catalog.AREAS:
        print(area)
        for name, query in catalog.get_area_queries(area).items():
            print(f"  {name}: {query.__doc__}")


def _create_lake(spark: SparkSession, args: argparse.Namespace) -> Lake:
    return Lake(spark, args.lake, args.namespace)


def _create_landing(spark: SparkSession, args: argparse.Namespace) -> LandingZone:
    if args.deliveries:
        return DeliveryTable(spark, args.deliveries)
    return LandingFolder(spark, args.landing)


def _build_parser() -> argparse.ArgumentParser:
    lake_options = argparse.ArgumentParser(add_help=False)
    lake_options.add_argument("--lake", required=True, help="root folder of the tables")
    lake_options.add_argument(
        "--namespace", help="catalog namespace in which to name the tables"
    )

    load_options = argparse.ArgumentParser(add_help=False, parents=[lake_options])
    source_group = load_options.add_mutually_exclusive_group(required=True)
    source_group.add_argument("--landing", help="folder in which files arrive")
    source_group.add_argument(
        "--deliveries", help="Parquet table with one row per arrived file"
    )

    run_options = argparse.ArgumentParser(add_help=False, parents=[load_options])
    run_options.add_argument(
        "--run-time",
        type=datetime.fromisoformat,
        default=datetime.now(UTC),
        help="ISO time of the run, UTC unless it names a zone; repeat it to retry a run",
    )

    parser = argparse.ArgumentParser(prog="claimwright", description=__doc__)
    add_command = parser.add_subparsers(dest="command", required=True).add_parser

    policies = add_command(
        "policy-run", parents=[run_options], help="load the day's policy files"
    )
    policies.add_argument(
        "--backfill", action="store_true", help="also load other days' folders"
    )
    policies.set_defaults(run=_run_policies)

    claims = add_command(
        "claims-run",
        parents=[run_options],
        help="carry new claim files through to the exports",
    )
    claims.add_argument(
        "--export", required=True, help="folder for the warehouse exports"
    )
    claims.add_argument(
        "--incremental", action="store_true", help="redo only affected claims"
    )
    claims.add_argument(
        "--set-aside-changed", action="store_true", help="skip changed headers"
    )
    claims.add_argument(
        "--amount-factor", type=float, default=STANDARD_RULES.amount_factor
    )
    claims.add_argument("--count-limit", type=int, default=STANDARD_RULES.count_limit)
    claims.add_argument("--frame-days", type=int, default=STANDARD_RULES.frame_days)
    claims.set_defaults(run=_run_claims)

    quarantine = add_command(
        "set-aside", parents=[lake_options], help="skip the claim files last refused"
    )
    quarantine.set_defaults(run=_quarantine)

    recover = add_command(
        "recover",
        parents=[load_options],
        help="load set-aside claim files by column name",
    )
    recover.add_argument(
        "--add-columns", nargs="+", default=[], help="new text columns to accept"
    )
    recover.set_defaults(run=_recover)

    compact = add_command(
        "compact",
        parents=[lake_options],
        help="merge the small files of the claims tables",
    )
    compact.set_defaults(run=_compact)

    query = add_command("query", help="run a ready-made query")
    query.add_argument("name", choices=catalog.get_all_queries(), metavar="NAME")
    query.add_argument(
        "--data", required=True, help="folder of input tables, or a lake"
    )
    query.add_argument(
        "--as-of",
        type=datetime.fromisoformat,
        default=datetime.now(UTC),
        help="ISO time to report on, by default now",
    )
    query.add_argument(
        "--lake", help="where to keep its tables, models and stream progress"
    )
    query.add_argument(
        "--output", help="new Parquet folder for the result; else it is previewed"
    )
    query.set_defaults(run=_run_query)

    add_command("list", help="name the ready-made queries")
    return parser
