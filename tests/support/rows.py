"""Builders for small test tables. All claims, policies and findings here are synthetic."""

import json
from datetime import UTC, date, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from claimwright import schemas

# The default report time, hardcoded in the SQL specifications, and the dates derived from it.
REPORT_TIME = datetime(2025, 12, 31, 23, 50, tzinfo=UTC)
REPORT_DATE = REPORT_TIME.date()
TRAINING_START = date(2025, 1, 1)
HOLDOUT_START = date(2025, 10, 1)

HEADER = ",".join(schemas.CLAIM_RECORD.names)

SCHEMAS = {
    "claims_bronze": schemas.CLAIMS_BRONZE,
    "policy_raw": schemas.POLICY_RAW,
    "claim_files": schemas.DELIVERIES,
    "policy_files": schemas.DELIVERIES,
    "claim_reviews": schemas.CLAIM_REVIEWS,
}


def at(text: str) -> datetime:
    """Parse an ISO timestamp as UTC."""
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def claim(claim_id: str | None = "c1", **changes) -> dict:
    """Build a bronze claim row that by default is valid and covered by `policy()`."""
    return {
        "claim_id": claim_id,
        "policy_id": "p1",
        "customer_id": "u1",
        "claim_amount": 100.0,
        "claim_date": date(2025, 6, 1),
        "claim_type": "DENTAL",
        "hospital_id": "h1",
        "diagnosis_code": "d1",
        "created_timestamp": at("2025-06-02 10:00"),
        "source_file": "a.csv",
        "landed_at": at("2025-06-02 11:00"),
    } | changes


def policy(policy_id: str | None = "p1", **changes) -> dict:
    """Build a raw policy row that by default is valid and covers all of 2025."""
    return {
        "policy_id": policy_id,
        "customer_id": "u1",
        "policy_start_date": date(2025, 1, 1),
        "policy_end_date": date(2025, 12, 31),
        "sum_insured": 1000.0,
        "ingestion_date": at("2025-01-01 06:00"),
        "source_file": "a.json",
    } | changes


def to_csv_text(*claims: dict, header: str = HEADER) -> str:
    """Serialize claims as CSV with a header row."""
    names = schemas.CLAIM_RECORD.names
    lines = [
        ",".join("" if row[n] is None else str(row[n]) for n in names) for row in claims
    ]
    return "\n".join([header, *lines]) + "\n"


def to_json_text(*policies: dict) -> str:
    """Serialize policies as JSON Lines."""
    names = schemas.POLICY_RECORD.names
    return "".join(
        json.dumps({n: row[n] for n in names}, default=str) + "\n" for row in policies
    )


def make_delivery(file_id: int, file_path: str, file_text: str) -> dict:
    """Build a row for a file delivery table."""
    landed_at = at("2025-12-31 12:00")
    return dict(
        file_id=file_id, file_path=file_path, landed_at=landed_at, file_text=file_text
    )


def write_landing_file(path: Path, text: str) -> None:
    """Write a file to a landing directory, creating parent directories as needed."""
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(text.encode())


def make_df(spark: SparkSession, rows: list, schema: StructType | str) -> DataFrame:
    """Create a DataFrame from dicts or tuples."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(_to_arrow_table(rows, schema), schema)


def make_claims_df(spark: SparkSession, *rows: dict) -> DataFrame:
    """Create a DataFrame with the bronze claims schema."""
    return make_df(spark, list(rows), schemas.CLAIMS_BRONZE)


def make_policies_df(spark: SparkSession, *rows: dict) -> DataFrame:
    """Create a DataFrame with the raw policy schema."""
    return make_df(spark, list(rows), schemas.POLICY_RAW)


def write_rows(path: Path, rows: list, schema: StructType) -> None:
    """Write the rows to a single Parquet file."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(_to_arrow_table(rows, schema), path)


def write_dataset(data_dir: Path, **tables: list[dict]) -> str:
    """Write all input tables to `data_dir` and return its path. Omitted tables are empty."""
    for name, schema in SCHEMAS.items():
        write_rows(data_dir / f"{name}.parquet", tables.get(name, []), schema)
    return str(data_dir)


def _to_arrow_table(rows: list, schema: StructType) -> pa.Table:
    records = [
        r if isinstance(r, dict) else dict(zip(schema.names, r, strict=True))
        for r in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))
