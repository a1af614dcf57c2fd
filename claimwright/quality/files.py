"""Audits of delivered files: headers, column types, parse failures and duplicate deliveries."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_except,
    array_join,
    bool_and,
    col,
    count,
    explode,
    isnotnull,
    lit,
    map_from_arrays,
    min_by,
    posexplode,
    sha2,
    size,
    split,
    when,
)
from pyspark.sql.types import StringType, StructField, StructType

from claimwright.functions import casts
from claimwright.functions.rules import first_match
from claimwright.functions.text import csv_fields, first_nonblank_line, null_if_empty
from claimwright.layers.claims_bronze import EXPECTED_HEADER, extract_raw_fields
from claimwright.layers.policy_bronze import with_json_fields
from claimwright.operators.joins import lookup
from claimwright.operators.skew import HotKeys
from claimwright.schemas import CLAIM_RECORD, POLICY_RECORD
from claimwright.sources.landing import DeliveryTable, split_numbered_lines
from claimwright.storage import materialize


def infer_column_types(deliveries: DataFrame) -> DataFrame:
    """Infer the narrowest type that fits all values of each header column in each CSV file."""
    text = col("text")
    type_checks = {
        "bigint": casts.is_integer(text),
        "double": casts.parse_number(text).isNotNull(),
        "date": casts.parse_date(text).isNotNull(),
        "timestamp": casts.parse_timestamp(text).isNotNull(),
    }
    inferred_type = first_match(
        {name: bool_and(check) for name, check in type_checks.items()}
    )
    column_stats = (
        _explode_fields(split_numbered_lines(deliveries).filter(~col("is_first")))
        .filter(text.isNotNull())
        .groupBy("file_id", "position")
        .agg(count("*").alias("value_count"), inferred_type.alias("inferred_type"))
    )
    headers = _explode_fields(
        deliveries.withColumn("line", first_nonblank_line("file_text"))
    )
    columns = headers.withColumnRenamed("text", "column_name")
    return columns.join(column_stats, ["file_id", "position"], "left").fillna(
        {"value_count": 0, "inferred_type": "string"}
    )


def audit_headers(deliveries: DataFrame) -> DataFrame:
    """Compare each claim file's header with the expected schema. Names must match exactly."""
    actual = col("names")
    expected = lit(CLAIM_RECORD.names)
    added = F.filter(actual, lambda name: ~array_contains(expected, name))
    missing = array_except(expected, actual)
    differences = {
        "empty": actual.isNull(),
        "new_columns": size(added) > 0,
        "missing_columns": size(missing) > 0,
        "reordered": actual != expected,
    }
    return deliveries.withColumn(
        "names", split(first_nonblank_line("file_text"), ",")
    ).select(
        "file_id",
        "file_path",
        first_match(differences, "ok").alias("status"),
        when(differences["new_columns"], array_join(added, ",")).alias("new_columns"),
        when(differences["missing_columns"], array_join(missing, ",")).alias(
            "missing_columns"
        ),
    )


def find_claim_parse_failures(landing: DeliveryTable) -> DataFrame:
    """Find loaded claim lines with the wrong field count, and values that fail to cast."""
    deliveries = landing.read()
    is_loaded = ~col("is_repeat") & (col("header") == EXPECTED_HEADER)
    lines = landing.lines(deliveries, materialize(landing.files(deliveries)), is_loaded)
    lines = lines.filter(~col("is_first"))
    raw_fields = extract_raw_fields(col("fields"))
    bad_values = {"field_count": when(size("fields") != len(CLAIM_RECORD), col("line"))}
    for field in _non_string_fields(CLAIM_RECORD):
        raw_value = raw_fields[field.name]
        bad_values[field.name] = when(
            casts.is_unparseable(raw_value, field.dataType), raw_value
        )
    failures = _unpivot_parse_failures(
        lines.withColumn("fields", csv_fields(col("line"))), bad_values
    )
    return failures.selectExpr(
        "file_id", "line_no", "problem", "file_path", "evidence raw_value"
    )


def find_policy_parse_failures(deliveries: DataFrame) -> DataFrame:
    """Find policy lines that are not a single JSON object, and fields that fail to cast."""
    json_fields = col("members")
    line = col("line")
    bad_values = {"not_json": when(json_fields.isNull(), line)}
    for field in _non_string_fields(POLICY_RECORD):
        is_unparseable = casts.is_unparseable(json_fields[field.name], field.dataType)
        bad_values[field.name] = when(is_unparseable, line)
    failures = _unpivot_parse_failures(
        with_json_fields(split_numbered_lines(deliveries)), bad_values
    )
    return failures.selectExpr("file_id", "line_no", "problem", "evidence raw_line")


def audit_redeliveries(deliveries: DataFrame) -> DataFrame:
    """Flag files skipped for a duplicate path, and duplicate content loaded under different paths.

    Contents are compared by SHA-256 digest, so they are read once and never shuffled.
    """
    digest = sha2("file_text", 256).alias("digest")
    files = materialize(deliveries.select("file_id", "file_path", digest))
    hot_keys = HotKeys.of(
        files.withColumnRenamed("digest", "first_digest"), "file_path", "first_digest"
    )
    first_by_path = files.groupBy("file_path").agg(
        F.min("file_id").alias("first_id"),
        min_by("digest", "file_id").alias("first_digest"),
    )
    originals = first_by_path.groupBy("first_digest").agg(
        F.min("first_id").alias("original_id")
    )
    path_lookup = lookup(first_by_path, originals, ["first_digest"], hot=hot_keys)
    joined = lookup(files, path_lookup, ["file_path"], hot=hot_keys)

    is_redelivery = col("file_id") != col("first_id")
    is_duplicate = col("file_id") != col("original_id")
    statuses = {
        "repeated_path": is_redelivery & (col("digest") == col("first_digest")),
        "overwritten_path": is_redelivery,
        "repeated_text": is_duplicate,
    }
    original_id = when(is_redelivery, col("first_id")).when(
        is_duplicate, col("original_id")
    )
    status = first_match(statuses, "new").alias("status")
    return joined.select(
        "file_id", "file_path", status, original_id.alias("original_file_id")
    )


def _explode_fields(lines: DataFrame) -> DataFrame:
    fields = lines.select("file_id", posexplode(csv_fields(col("line"))))
    position = col("pos") + 1
    text = null_if_empty(col("col"))
    return fields.select("file_id", position.alias("position"), text.alias("text"))


def _non_string_fields(schema: StructType) -> list[StructField]:
    return [field for field in schema if field.dataType != StringType()]


def _unpivot_parse_failures(
    lines: DataFrame, bad_values: dict[str, Column]
) -> DataFrame:
    failure_map = map_from_arrays(lit(list(bad_values)), array(*bad_values.values()))
    exploded = lines.select("*", explode(failure_map).alias("problem", "evidence"))
    return exploded.filter(isnotnull("evidence"))
