"""Recovery simulation: inject a failure between the claims run's writes, then restart it."""

from contextlib import suppress
from copy import copy
from datetime import datetime

from pyspark.sql import DataFrame

from claimwright.layers.loads import split_deliveries
from claimwright.plans.claims_run import bronze_to_gold, bronze_to_silver
from claimwright.sources.lake import Lake
from claimwright.sources.tables import StagedWrite, Table


class SimulatedFailure(RuntimeError):
    """The failure injected during a recovery simulation."""


class _UnavailableTable(Table):
    def append(
        self, data: DataFrame | StagedWrite, token: str | None = None
    ) -> DataFrame:
        raise SimulatedFailure(
            f"Stopped on purpose before writing to {self.folder.path}"
        )


def simulate_restart(
    lake: Lake,
    bronze: DataFrame,
    active_policies: DataFrame,
    cutoff: datetime,
    run_time: datetime,
) -> None:
    """Process `bronze` in two runs, failing the second once and restarting it.

    The first run processes deliveries completed before `cutoff`. The second fails after writing
    silver, before writing rejects or checkpointing. The failure does not affect the final state.
    """
    earlier, later = split_deliveries(bronze, cutoff)

    lake.claims_bronze.append(earlier)
    bronze_to_gold(lake, active_policies, run_time, "first_run")

    lake.claims_bronze.append(later)
    with suppress(SimulatedFailure):
        bronze_to_silver(_with_unavailable_rejects(lake), run_time)
    bronze_to_gold(lake, active_policies, run_time, "second_run")


def _with_unavailable_rejects(lake: Lake) -> Lake:
    failing_lake = copy(lake)
    rejects = lake.claims_rejects
    failing_lake.claims_rejects = _UnavailableTable(
        lake.spark, rejects.folder.path, rejects.schema
    )
    return failing_lake
