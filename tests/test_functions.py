"""Tests for string parsing, UTC date arithmetic and business rules."""

from datetime import date

from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws

from claimwright.functions import casts, money, rules, text, times
from tests.support.rows import at, make_df


def assert_evaluates_to(spark, expression, schema, cases):
    """Assert that `expression` maps each input in `cases` (scalar or row) to its expected value."""
    rows = [case if isinstance(case, tuple) else (case,) for case in cases]
    actual = (
        make_df(spark, rows, schema).select(expression).toArrow().column(0).to_pylist()
    )
    assert dict(zip(cases, actual, strict=True)) == cases


def test_parse_number_accepts_only_finite_decimals(spark):
    valid = {"12": 12.0, " -3.5 ": -3.5, "+.5": 0.5, "7.": 7.0, "1.2e+03": 1200.0}
    invalid = dict.fromkeys(
        ["", "N/A", "$12", "1,200", "NaN", "inf", "1e999", "12d", "0x1p3", "1\n"]
    )
    assert_evaluates_to(
        spark, casts.parse_number(col("t")), "t string", valid | invalid
    )


def test_parse_date_accepts_only_valid_full_iso_dates(spark):
    valid = {"2024-02-29": date(2024, 2, 29), " 1970-01-01 ": date(1970, 1, 1)}
    invalid = dict.fromkeys(
        ["2025-02-29", "2025-1-5", "2025", "31/12/2025", "2025-01-05 10:00", None]
    )
    assert_evaluates_to(spark, casts.parse_date(col("t")), "t string", valid | invalid)


def test_parse_timestamp_defaults_to_utc(spark):
    valid = {
        "2025-03-09 02:30:00": at("2025-03-09 02:30"),
        "2025-06-01T10:00:00.25Z": at("2025-06-01 10:00:00.250"),
        "2025-06-01T00:15:00+05:30": at("2025-05-31 18:45"),
    }
    invalid = dict.fromkeys(
        ["2025-06-01", "2025-06-01 24:00:00", "2025-06-01 10:00:00 CET", "now"]
    )
    assert_evaluates_to(
        spark, casts.parse_timestamp(col("t")), "t string", valid | invalid
    )


def test_csv_fields_keep_spaces_and_quoted_commas(spark):
    cases = {
        "a, b ,,": ["a", " b ", "", ""],
        '"a,b",c,""': ["a,b", "c", ""],
        '"say ""hi""",x': ['say "hi"', "x"],
        '5" nail,x': ['5" nail', "x"],
    }
    assert_evaluates_to(spark, text.csv_fields(col("t")), "t string", cases)


def test_header_is_first_nonblank_line(spark):
    cases = {"a\r\nb": "a", "\n  \r\n a \nb": " a ", "a": "a", " \n ": None, "": None}
    assert_evaluates_to(spark, text.first_nonblank_line("t"), "t string", cases)


def test_canonical_code_only_uppercases_ascii_and_trims_spaces(spark):
    cases = {" pol-1 ": "POL-1", "straße é": "STRAßE é", "\ta": "\tA"}
    assert_evaluates_to(spark, text.canonical_code("t"), "t string", cases)


def test_dates_use_utc_day_boundaries(spark):
    cases = {
        at("2025-01-01 00:00"): date(2025, 1, 1),
        at("1969-12-31 23:59"): date(1969, 12, 31),
    }
    assert_evaluates_to(spark, times.utc_date("t"), "t timestamp", cases)


def test_claim_error_reports_first_failed_validation(spark):
    cases = {
        (None, "p"): None,
        (5.0, " "): None,
        (0.0, "p"): "Invalid claim amount",
        (-1.0, None): "Invalid claim amount",
        (None, None): "Missing policy_id",
    }
    assert_evaluates_to(
        spark, rules.claim_error(), "claim_amount double, policy_id string", cases
    )


def test_coverage_includes_start_and_end_dates(spark):
    start, end = date(2025, 1, 1), date(2025, 1, 31)
    cases = {
        (start, start, end): True,
        (end, start, end): True,
        (date(2025, 2, 1), start, end): False,
        (None, start, end): False,
        (start, None, None): False,
    }
    schema = "claim_date date, policy_start_date date, policy_end_date date"
    assert_evaluates_to(spark, rules.is_covered(), schema, cases)


def test_first_matching_fraud_rule_sets_flag_and_score(spark):
    cases = {
        (301.0, 100.0, 4, "NO"): "HIGH_AMOUNT 90",
        (300.0, 100.0, 4, "NO"): "FREQUENT_CLAIMS 75",
        (None, None, 3, "NO"): "OUTSIDE_POLICY 95",
        (300.0, 100.0, 3, "YES"): "NORMAL 10",
    }
    schema = (
        "claim_amount double, avg_claim_amount double, "
        "claim_count_30d long, claim_within_policy string"
    )
    flag = rules.STANDARD_RULES.flag()
    assert_evaluates_to(
        spark, concat_ws(" ", flag, rules.risk_score(flag)), schema, cases
    )


def test_reversed_amounts_cancel_without_rounding_error(spark):
    amounts_df = make_df(
        spark, [(1e15,), (0.01,), (1e30,), (-1e15,), (-1e30,)], "a double"
    )
    parts = F.sum(money.decimal_part(col("a"))), F.sum(money.overflow_part(col("a")))
    assert amounts_df.agg(money.recombine(*parts)).first()[0] == 0.01
