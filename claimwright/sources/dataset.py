"""Access to the folder of input tables used by the built-in queries."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from claimwright import schemas
from claimwright.periods import ReportPeriod, to_utc
from claimwright.session import DEFAULT_REPORT_TIME, REPORT_TIME_SETTING
from claimwright.sources.files import stream_parquet
from claimwright.sources.landing import DeliveryTable
from claimwright.sources.tables import Table

_SCHEMAS = {
    "claims_bronze": schemas.CLAIMS_BRONZE,
    "policy_raw": schemas.POLICY_RAW,
    "claim_reviews": schemas.CLAIM_REVIEWS,
}


class Dataset:
    """Read-only input tables, each a Parquet file or folder named `<table>.parquet`.

    `folder` can also be a lake root, in which case pipeline-managed tables take precedence.
    `period` holds the reporting dates configured for the session.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = str(folder).rstrip("/")
        report_time = spark.conf.get(REPORT_TIME_SETTING, DEFAULT_REPORT_TIME)
        self.period = ReportPeriod(to_utc(datetime.fromisoformat(report_time)))

    @property
    def claims_bronze(self) -> DataFrame:
        """All ingested claim records, before validation and deduplication."""
        return self._read("claims_bronze")

    @property
    def policy_raw(self) -> DataFrame:
        """All loaded policy records, including every version."""
        return self._read("policy_raw")

    @property
    def claim_reviews(self) -> DataFrame:
        """Claim review outcomes from fraud investigators."""
        return self._read("claim_reviews")

    @property
    def claim_files(self) -> DeliveryTable:
        """The landing zone for claim CSV files."""
        return DeliveryTable(self.spark, self._path("claim_files"))

    @property
    def policy_files(self) -> DeliveryTable:
        """The landing zone for policy JSON files."""
        return DeliveryTable(self.spark, self._path("policy_files"))

    def stream(self, table_name: str, bookmark: str) -> DataFrame:
        """Read a table as a file stream. See `Table.stream` for how `bookmark` is used."""
        if lake_table := self._maintained(table_name):
            return lake_table.stream(bookmark)
        return stream_parquet(self.spark, self._path(table_name), _SCHEMAS[table_name])

    def _path(self, table_name: str) -> str:
        return f"{self.folder}/{table_name}.parquet"

    def _read(self, table_name: str) -> DataFrame:
        if lake_table := self._maintained(table_name):
            return lake_table.read()
        return self.spark.read.schema(_SCHEMAS[table_name]).parquet(
            self._path(table_name)
        )

    def _maintained(self, table_name: str) -> Table | None:
        lake_table = Table(
            self.spark, f"{self.folder}/{table_name}", _SCHEMAS[table_name]
        )
        return lake_table if lake_table.folder.exists() else None
