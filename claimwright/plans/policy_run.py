"""The daily policy pipeline."""

from datetime import datetime

from claimwright.layers.policy_bronze import backfill_policies, load_policies
from claimwright.layers.policy_silver import rebuild_policy_tables
from claimwright.periods import to_utc
from claimwright.sources.lake import Lake
from claimwright.sources.landing import LandingZone


def run_policies(
    lake: Lake, landing: LandingZone, run_time: datetime, backfill: bool = False
) -> None:
    """Load the day's new policy files and rebuild the active and inactive tables.

    With `backfill`, also ingest files that earlier loads missed. Safe to rerun after a failure at
    any point: no file is loaded twice.
    """
    load_policies(lake, landing, run_time)
    if backfill:
        backfill_policies(lake, landing, to_utc(run_time).time())
    rebuild_policy_tables(lake, lake.policy_raw.read(), to_utc(run_time).date())
    lake.policy_raw.compact_if_due()
    lake.policy_files_seen.compact_if_due()
