"""Record-level quality checks: strict validation, rejected policies and column profiling."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    get,
    isnull,
    length,
    lit,
    pmod,
    posexplode,
    spark_partition_id,
    unix_micros,
    when,
    xxhash64,
)
from pyspark.sql.types import DoubleType, StringType, StructField, TimestampType

from claimwright.functions import rules
from claimwright.functions.text import is_blank
from claimwright.functions.times import utc_month
from claimwright.operators.joins import lookup
from claimwright.operators.skew import HotKeys, task_count
from claimwright.schemas import CLAIM_RECORD


def find_strict_validation_failures(bronze: DataFrame) -> DataFrame:
    """Return rows that fail any rule, including missing-value checks, with all `error_reasons`."""
    checks = {rules.INVALID_AMOUNT: col("claim_amount") <= 0}
    for name in ("policy_id", "claim_id", "customer_id"):
        checks[f"Missing {name}"] = is_blank(name)
    for name in ("claim_amount", "claim_date", "created_timestamp"):
        checks[f"Missing {name}"] = isnull(name)
    checked = bronze.withColumn("error_reasons", rules.all_matches(checks, "; "))
    return checked.filter(col("error_reasons") != "")


def find_rejected_policies(policy_raw: DataFrame) -> DataFrame:
    """Return rows dropped by cleaning, with the reason and whether a valid version exists."""
    valid_ids = (
        policy_raw.filter(rules.is_usable_policy()).select("policy_id").distinct()
    )
    rejects = policy_raw.filter(~rules.is_usable_policy())
    return lookup(
        rejects.withColumn("error_reason", rules.policy_error()),
        valid_ids.withColumn("has_valid_version", lit(True)),
        ["policy_id"],
        hot=HotKeys.of(rejects, "policy_id"),
    ).fillna({"has_valid_version": False})


def profile_columns(bronze: DataFrame) -> DataFrame:
    """Profile nulls, exact distinct counts, padding and length per claim column and arrival month.

    Values are counted in two stages: within salt buckets, then across them. The partition count of
    both stages scales with the row count, so distinct values per task do not grow with the table.
    """
    num_partitions = task_count(bronze.sparkSession, bronze.count())
    records = bronze.select(
        utc_month("landed_at").alias("landed_month"), *CLAIM_RECORD.names
    )
    salt = xxhash64(spark_partition_id(), *records.columns)
    salted = records.withColumn("share", pmod(salt, lit(num_partitions)).cast("int"))
    group_keys = ["landed_month", "at", "value"]
    unpivoted = salted.repartition(num_partitions, "share", "landed_month").select(
        "share",
        "landed_month",
        posexplode(array(*map(_to_canonical_string, CLAIM_RECORD))).alias(
            "at", "value"
        ),
    )
    value, count = col("value"), col("count")
    name = get(lit(CLAIM_RECORD.names), col("at"))
    is_string = name.isin(
        [field.name for field in CLAIM_RECORD if field.dataType == StringType()]
    )
    is_padded = value.startswith(" ") | value.endswith(" ")
    return (
        unpivoted.groupBy("share", *group_keys)
        .count()
        .repartition(num_partitions, *group_keys)
        .groupBy(group_keys)
        .agg(F.sum(count).alias("count"))
        .groupBy("landed_month", "at")
        .agg(
            name.alias("column_name"),
            F.sum(count).alias("records"),
            F.sum(when(value.isNull(), count).otherwise(0)).alias("null_values"),
            F.count(value).alias("distinct_values"),
            when(is_string, F.sum(when(is_padded, count).otherwise(0))).alias(
                "padded_values"
            ),
            when(is_string, F.max(length(value))).alias("max_length"),
        )
        .drop("at")
    )


def _to_canonical_string(field: StructField) -> Column:
    """Cast to strings that match exactly when the values do, even for -0.0 and DST transitions."""
    value = col(field.name)
    if field.dataType == TimestampType():
        value = unix_micros(value)
    elif field.dataType == DoubleType():
        value = value + 0.0
    return value.cast("string")
