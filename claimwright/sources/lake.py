"""Pipeline tables and streaming checkpoints, stored under a single root directory."""

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructType

from claimwright import schemas
from claimwright.session import RESULTS_LAKE_SETTING
from claimwright.sources.names import CatalogEntry
from claimwright.sources.tables import KeyedTable, Table
from claimwright.storage import Folder, scratch_folder

# Tables exposed to downstream jobs, mapped to their catalog names.
CATALOG_NAMES = {
    "policy_active": "policy_silver",
    "policy_inactive": "policy_inactive",
    "claims_silver": "claims_silver",
    "claims_rejects": "claims_rejects",
    "claims_enriched": "claims_policy_silver",
    "claims_gold": "claims_gold",
    "gold_snapshot": "claims_gold_temp",
    "daily_kpi": "claims_kpi_gold",
}


class Lake:
    """Registry of the pipeline's tables. Nothing is written until a job runs.

    If `namespace` is set, tables in `CATALOG_NAMES` are registered in the catalog and read by name.
    """

    def __init__(self, spark: SparkSession, root: str, namespace: str | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.namespace = namespace
        claim_opts = {"keys": ["claim_id"], "month_of": "claim_date"}
        self.policy_files_seen = self.table("policy_files_seen", schemas.LOADED_FILES)
        self.policy_raw = self.table("policy_raw", schemas.POLICY_RAW)
        self.policy_active = self.keyed(
            "policy_active", schemas.POLICY_SILVER, ["policy_id"]
        )
        self.policy_inactive = self.keyed(
            "policy_inactive", schemas.POLICY_SILVER, ["policy_id"]
        )
        self.claim_files_seen = self.table("claim_files_seen", schemas.FILE_LEDGER)
        self.claim_files_refused = self.table(
            "claim_files_refused", schemas.FILE_HEADERS
        )
        self.claims_bronze = self._bronze()
        self.claims_silver = self.table("claims_silver", schemas.CLAIMS_SILVER)
        self.claims_rejects = self.table("claims_rejects", schemas.CLAIMS_SILVER)
        self.claims_to_rejudge = self.table(
            "claims_to_rejudge", schemas.CLAIM_DELIVERED
        )
        self.claims_enriched = self.keyed(
            "claims_enriched", schemas.CLAIMS_ENRICHED, **claim_opts
        )
        self.claims_gold = self.keyed("claims_gold", schemas.CLAIMS_GOLD, **claim_opts)
        self.gold_snapshot = self.table("gold_snapshot", schemas.CLAIMS_GOLD)
        self.daily_kpi = self.table("daily_kpi", schemas.DAILY_KPI)

    @classmethod
    def temporary(cls, spark: SparkSession) -> "Lake":
        """Create an empty lake in shared scratch space, deleted when the application exits."""
        return cls(spark, scratch_folder(spark))

    @classmethod
    def for_results(cls, spark: SparkSession) -> "Lake":
        """Return the lake configured for results and checkpoints, or a temporary one if unset."""
        root = spark.conf.get(RESULTS_LAKE_SETTING, None)
        return cls(spark, root) if root else cls.temporary(spark)

    def path(self, name: str) -> str:
        """Return the path of a table, model or export in this lake."""
        return f"{self.root}/{name}"

    def checkpoint(self, stream_name: str) -> str:
        """Return the checkpoint location for a stream."""
        return self.path(f"checkpoints/{stream_name}")

    def bookmark(self, stream_name: str) -> str:
        """Return the path where a stream records the initial snapshot of its source table."""
        return self.path(f"bookmarks/{stream_name}")

    def added_claim_columns(self) -> list[str] | None:
        """Return the claim columns allowed beyond the pinned schema, or None if never extended."""
        folder = Folder(self.spark, self.path("claim_columns"))
        return (
            [name.partition("-")[2] for name in folder.names()]
            if folder.exists()
            else None
        )

    def extend_claim_columns(self, columns: Sequence[str]) -> None:
        """Add zero or more string columns to the bronze schema. They are null in existing rows."""
        existing = self.added_claim_columns() or []
        new = [name for name in dict.fromkeys(columns) if name not in existing]
        lowered = [
            name.lower() for name in [*schemas.CLAIMS_BRONZE.names, *existing, *new]
        ]
        if len(set(lowered)) < len(lowered) or not all(
            re.fullmatch(r"\w+", name) for name in new
        ):
            raise ValueError(
                f"These are not all new and plain column names: {', '.join(new)}"
            )
        folder = Folder(self.spark, self.path("claim_columns"))
        folder.create()
        for position, name in enumerate(new, len(existing)):
            (folder / f"{position:04d}-{name}").create()
        self.claims_bronze = self._bronze()

    def model_paths(self, name: str) -> list[str]:
        """Return the paths of a model's saved versions, oldest first."""
        folder = Folder(self.spark, self.path(f"models/{name}"))
        return [f"{folder.path}/{version}" for version in folder.names()]

    def new_model_path(self, name: str) -> str:
        """Return the path for a model's next version. Earlier versions are retained."""
        versions = [int(path.rpartition("/")[2]) for path in self.model_paths(name)]
        return self.path(f"models/{name}/{max(versions, default=0) + 1:06d}")

    def table(self, name: str, schema: StructType) -> Table:
        """Return a table that supports appends and overwrites."""
        return Table(self.spark, self.path(name), schema, self._entry(name))

    def keyed(
        self, name: str, schema: StructType, keys: Sequence[str], **options
    ) -> KeyedTable:
        """Return a table that supports upserts. `options` are passed to `KeyedTable`."""
        entry = self._entry(name)
        return KeyedTable(
            self.spark, self.path(name), schema, keys, entry=entry, **options
        )

    def publish(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite the table `name` with `df` and return the written rows."""
        return self.table(name, df.schema).replace(df)

    def register_views(self) -> None:
        """Register the current snapshot of each pipeline table as a temp view of the same name."""
        for name, table in vars(self).items():
            if isinstance(table, Table):
                table.read().createOrReplaceTempView(name)

    def _entry(self, name: str) -> CatalogEntry | None:
        if not self.namespace or name not in CATALOG_NAMES:
            return None
        return CatalogEntry(
            self.spark, self.namespace, CATALOG_NAMES[name], self.path("catalog")
        )

    def _bronze(self) -> Table:
        added_columns = dict.fromkeys(self.added_claim_columns() or [], StringType())
        schema = schemas.build_schema(schemas.CLAIM_RECORD, **added_columns)
        return self.table(
            "claims_bronze", schemas.build_schema(schema, schemas.FILE_LINEAGE)
        )
