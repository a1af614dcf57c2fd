"""Deduplicate claims and policies to their latest version.

Versions are ordered by timestamp, with ties broken by the remaining columns in schema order, so
the result is deterministic regardless of row order or partitioning.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import count, count_if, isnotnull

from claimwright.functions.rules import is_usable_policy
from claimwright.operators.latest import (
    latest_per_key,
    latest_with_totals,
    latest_per_key_salted,
    latest_per_key_prefiltered,
)
from claimwright.operators.skew import NO_HOT_KEYS, HotKeys
from claimwright.schemas import CLAIMS_BRONZE, POLICY_RAW


def _build_precedence(columns: Sequence[str], timestamp_col: str) -> list[str]:
    return [timestamp_col, *(name for name in columns if name != timestamp_col)]


CLAIM_PRECEDENCE = _build_precedence(CLAIMS_BRONZE.names, "created_timestamp")
POLICY_PRECEDENCE = _build_precedence(POLICY_RAW.names, "ingestion_date")


def get_ordering_columns(
    precedence: Sequence[str], output_cols: Sequence[str]
) -> list[str]:
    """Return the shortest prefix of `precedence` that contains all `output_cols`.

    Later columns only break ties between rows with identical `output_cols`, so they need not
    be read or shuffled.
    """
    return list(precedence[: 1 + max(precedence.index(name) for name in output_cols)])


def newest_claim_rows(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the latest claim row per key, ordered by the available bronze columns.

    Null is treated like any other key value.
    """
    return latest_per_key(rows, keys, _resolve_precedence(rows, keys, CLAIM_PRECEDENCE))


def newest_stored_claims(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Like `newest_claim_rows`, but shuffle only duplicate keys. Use when rescans are cheap."""
    return latest_per_key_prefiltered(
        rows, keys, _resolve_precedence(rows, keys, CLAIM_PRECEDENCE)
    )


def summarize_claim_rows(
    bronze: DataFrame,
    keys: Sequence[str],
    output_cols: Sequence[str],
    *aggregates: Column
) -> DataFrame:
    """Return at least `output_cols` of each key's latest row, plus `aggregates` over all its rows."""
    order_by = [
        name
        for name in get_ordering_columns(CLAIM_PRECEDENCE, output_cols)
        if name not in keys
    ]
    return latest_with_totals(bronze, keys, order_by, *aggregates)


def get_latest_policy_rows(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the latest policy row per key, ordered by the available raw columns."""
    return latest_per_key(
        rows, keys, _resolve_precedence(rows, keys, POLICY_PRECEDENCE)
    )


def current_claims(bronze: DataFrame, *columns: str, sifted: bool = False) -> DataFrame:
    """Return `claim_id` and `columns` of the latest version per non-null id, valid or not.

    If `sifted`, bronze is prefiltered: it is scanned three times, but only claims with multiple
    versions are shuffled.
    """
    output_cols = ["claim_id", *columns]
    versions = bronze.select(get_ordering_columns(CLAIM_PRECEDENCE, output_cols))
    deduplicate = newest_stored_claims if sifted else newest_claim_rows
    return deduplicate(versions.filter(isnotnull("claim_id")), ["claim_id"]).select(
        output_cols
    )


def get_current_policies(policy_raw: DataFrame, *columns: str) -> DataFrame:
    """Return `policy_id` and `columns` (all by default) of each policy's latest usable version.

    Unusable rows are dropped first, so an invalid amendment never hides the previous version.
    """
    output_cols = ["policy_id", *columns] if columns else POLICY_RAW.names
    return get_routed_policies(policy_raw, NO_HOT_KEYS, output_cols).select(output_cols)


def get_routed_policies(
    policy_raw: DataFrame,
    hot_keys: HotKeys,
    output_cols: Sequence[str] = tuple(POLICY_RAW.names),
) -> DataFrame:
    """Like `get_current_policies`, but partitioned for a `lookup` with `hot_keys`.

    The result contains at least `output_cols`.
    """
    ordering_cols = get_ordering_columns(POLICY_PRECEDENCE, output_cols)
    versions = policy_raw.filter(is_usable_policy()).select(ordering_cols)
    order_by = [name for name in ordering_cols if name != "policy_id"]
    return latest_per_key_salted(versions, ["policy_id"], order_by, hot_keys)


def get_known_policies(policy_raw: DataFrame, *columns: str) -> DataFrame:
    """Like `get_current_policies`, but include ids that have no usable version.

    `is_usable` distinguishes the two; `records` and `usable_records` count each id's raw rows.
    """
    ordering_cols = get_ordering_columns(POLICY_PRECEDENCE, columns)
    policies = latest_with_totals(
        policy_raw.withColumn("is_usable", is_usable_policy()),
        ["policy_id"],
        ["is_usable", *(name for name in ordering_cols if name != "policy_id")],
        count("*").alias("records"),
        count_if("is_usable").alias("usable_records"),
    )
    return policies.select(
        "policy_id", *columns, "is_usable", "records", "usable_records"
    )


def _resolve_precedence(
    rows: DataFrame, keys: Sequence[str], precedence: Sequence[str]
) -> list[str]:
    non_key_cols = set(rows.columns) - set(keys)
    return [name for name in precedence if name in non_key_cols]
