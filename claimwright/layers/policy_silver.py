"""Load raw policies into the active and inactive tables, by full refresh or incrementally."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, greatest, isnull, lit, struct, when
from pyspark.sql.types import StringType

from claimwright.functions.rules import first_match
from claimwright.layers.versions import POLICY_PRECEDENCE, get_current_policies
from claimwright.schemas import POLICY_RECORD, POLICY_SILVER, build_schema
from claimwright.sources.lake import Lake
from claimwright.sources.tables import KeyedTable

ACTIVE, INACTIVE = "active", "inactive"
POLICY_TERMS = POLICY_RECORD.names[1:]
_CHANGE_LOG = build_schema(
    POLICY_SILVER, old_status=StringType(), change_kind=StringType()
)


def policy_status(run_date: date) -> Column:
    """Return the status on `run_date`: active through the end date, even before the start date."""
    return when(col("policy_end_date") < lit(run_date), INACTIVE).otherwise(ACTIVE)


def refine_policies(policy_raw: DataFrame, run_date: date) -> DataFrame:
    """Return each policy's latest usable version with its status on `run_date`."""
    return get_current_policies(policy_raw).withColumn(
        "policy_status", policy_status(run_date)
    )


def active_policies(policy_raw: DataFrame, run_date: date) -> DataFrame:
    """Return the rows the active table would hold after a refresh on `run_date`."""
    return filter_active_policies(get_current_policies(policy_raw), run_date)


def filter_active_policies(policies: DataFrame, run_date: date) -> DataFrame:
    """Add `policy_status` to the current `policies` and keep those active on `run_date`."""
    with_status = policies.withColumn("policy_status", policy_status(run_date))
    return with_status.filter(col("policy_status") == ACTIVE)


def read_stored_policies(lake: Lake) -> DataFrame:
    """Return the union of the active and inactive tables."""
    return lake.policy_active.read().unionByName(lake.policy_inactive.read())


def rebuild_policy_tables(lake: Lake, policy_raw: DataFrame, run_date: date) -> None:
    """Fully refresh both tables from all raw rows.

    The new rows are staged first, then each table is replaced with one atomic rename. Readers see
    either the old or the new policies, never an empty table in between.
    """
    policies = refine_policies(policy_raw, run_date)
    staged_splits = lake.policy_active.stage_split(
        policies, col("policy_status") == ACTIVE
    )
    for table, df in zip(
        (lake.policy_active, lake.policy_inactive), staged_splits, strict=True
    ):
        table.replace(df)


def update_policy_tables(
    lake: Lake, new_rows: DataFrame, run_date: date, run_id: str
) -> DataFrame:
    """Upsert newly loaded raw rows and return this run's change log.

    Only policies with a new version or status are written. The log is persisted before either
    table, so a run that fails between the two writes can be completed by retrying with the same id.
    """
    changes = policy_changes(read_stored_policies(lake), new_rows, run_date)
    changes = lake.table("policy_changes", _CHANGE_LOG).append(changes, run_id)
    for status, table in _tables_by_status(lake).items():
        matches_status = col("policy_status") == status
        deletes = changes.filter((col("old_status") == status) & ~matches_status)
        table.upsert(
            changes.filter(matches_status), run_id, remove=deletes, check_keys=False
        )
    return changes


def policy_changes(stored: DataFrame, new_rows: DataFrame, run_date: date) -> DataFrame:
    """Return the new state of each policy with a new version or a new status on `run_date`.

    `change_kind` is new, expired, reinstated, amended, or unchanged if resent with the same terms.
    """
    version = struct(*POLICY_PRECEDENCE)
    existing = stored.select(
        "policy_id", version.alias("old"), expr("policy_status AS old_status")
    )
    incoming = get_current_policies(new_rows).select("policy_id", version.alias("new"))
    policies = (
        existing.join(incoming, "policy_id", "full")
        .withColumn("winner", greatest("old", "new"))
        .select("winner.*", "winner", "old", "old_status")
        .withColumn("policy_status", policy_status(run_date))
    )
    status_changed = col("policy_status") != col("old_status")
    old_terms = struct(*(col("old")[name].alias(name) for name in POLICY_TERMS))
    change_conditions = {
        "new": isnull("old"),
        "expired": status_changed & (col("policy_status") == INACTIVE),
        "reinstated": status_changed,
        "amended": struct(*POLICY_TERMS) != old_terms,
    }
    affected = policies.filter(status_changed | ~col("winner").eqNullSafe(col("old")))
    changes = affected.withColumn(
        "change_kind", first_match(change_conditions, "unchanged")
    )
    return changes.select(_CHANGE_LOG.names)


def _tables_by_status(lake: Lake) -> dict[str, KeyedTable]:
    return {ACTIVE: lake.policy_active, INACTIVE: lake.policy_inactive}
