"""Export plain Parquet folders for loading into a data warehouse."""

from itertools import chain, islice

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if, isnull, lit

from claimwright.schemas import CLAIMS_GOLD, DAILY_KPI
from claimwright.sources.tables import Table
from claimwright.storage import Folder


class Export:
    """The folders `claims_gold`, `claims_gold_changes` and `claims_kpi` below a location."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self._root = Folder(spark, root)
        self._gold = Table(spark, f"{self._root.path}/claims_gold", CLAIMS_GOLD)
        self._gold_changes = Table(
            spark, f"{self._root.path}/claims_gold_changes", CLAIMS_GOLD
        )
        self._kpi = self._root / "claims_kpi"
        self._kpi_history = self._root / "_kpi_history"

    def add_gold(self, gold: DataFrame, run_id: str) -> None:
        """Append a full gold snapshot in its own subfolder. Idempotent per `run_id`."""
        self._gold.append(gold, run_id)

    def add_gold_changes(self, rescored: DataFrame, token: str) -> None:
        """Append rows for the warehouse to merge by claim id (null-safe), in subfolder order."""
        self._gold_changes.append(rescored, token)

    def restart_gold_changes(self, token: str) -> None:
        """Add an empty `reset` subfolder, which tells the warehouse to discard its merged rows."""
        self._gold_changes.reset(token)

    def replace_kpi(self, kpi: DataFrame) -> None:
        """Overwrite the exported KPIs.

        Spark's overwrite mode empties the folder before the job runs, so the new files are fully
        staged first and then swapped in. The previous files are archived in `_kpi_history`.
        """
        versions = [int(name) for name in self._kpi_history.names() if len(name) == 10]
        version_dir = self._kpi_history / f"{max(versions, default=0) + 1:010d}"
        pending = version_dir / "pending"
        kpi.select(DAILY_KPI.names).write.parquet(pending.path)
        if self._kpi.exists():
            self._kpi.rename_to(version_dir / "replaced")
        pending.rename_to(self._kpi)

    def read_gold(self) -> DataFrame:
        """Read all exported gold snapshots."""
        return self._gold.read()

    def read_kpi(self) -> DataFrame:
        """Read the exported KPIs: empty before the first export, the previous version mid-swap."""
        backups = (
            self._kpi_history / f"{n}/replaced"
            for n in reversed(self._kpi_history.names())
        )
        paths = islice(
            (folder.path for folder in chain([self._kpi], backups) if folder.exists()),
            1,
        )
        return self.spark.read.schema(DAILY_KPI).parquet(*paths)

    def daily_contents(self) -> DataFrame:
        """Compute gold and KPI control totals per claim date for reconciling a warehouse load."""
        gold = self.read_gold().select(
            "claim_date", "claim_amount", lit(True).alias("is_gold")
        )
        exported = gold.unionByName(self.read_kpi(), allowMissingColumns=True)
        return exported.groupBy("claim_date").agg(
            count("is_gold").alias("gold_rows"),
            F.sum("claim_amount").alias("gold_amount"),
            count_if(isnull("is_gold")).alias("kpi_rows"),
            *(F.sum(name).alias(name) for name in DAILY_KPI.names[1:]),
        )
