"""Catalog entries that expose a table's current files to other jobs and sessions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


class CatalogEntry:
    """An external Parquet table registered as `namespace.name` in the session catalog.

    A missing namespace is created at `database_path`. Dropping the table or namespace does not
    delete any data.
    """

    def __init__(
        self, spark: SparkSession, namespace: str, name: str, database_path: str
    ):
        self.spark = spark
        self._namespace = _quote_identifier(namespace)
        self._home = database_path
        self._name = f"{self._namespace}.{_quote_identifier(name)}"
        self._location: str | None = None

    def point_at(self, location: str, schema: StructType) -> None:
        """Atomically set the table location to a path or glob, creating the table if needed."""
        if location == self._location:
            return
        sql = self.spark.sql
        location_clause = f"LOCATION {_quote_literal(location)}"
        sql(
            f"CREATE DATABASE IF NOT EXISTS {self._namespace} LOCATION {_quote_literal(self._home)}"
        )
        if self.spark.catalog.tableExists(self._name):
            sql(f"ALTER TABLE {self._name} SET {location_clause}")
        else:
            using_clause = "USING parquet OPTIONS (recursiveFileLookup true)"
            sql(
                f"CREATE TABLE {self._name} ({schema.toDDL()}) {using_clause} {location_clause}"
            )
        self._location = location

    def read(self) -> DataFrame:
        """Read the table through the catalog."""
        return self.spark.table(self._name)


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _quote_literal(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
