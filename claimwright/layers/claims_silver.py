"""Deduplicate and validate bronze claims into the silver and rejects tables.

One record is kept per customer and treatment date. Deduplication runs before validation, so an
invalid correction withdraws the claim instead of leaving the outdated version in place.
"""

from collections.abc import Sequence
from datetime import datetime
from uuid import uuid4

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, pmod, xxhash64
from pyspark.sql.types import LongType

from claimwright.functions.rules import claim_error, is_valid_claim
from claimwright.layers.versions import newest_stored_claims
from claimwright.periods import to_utc
from claimwright.schemas import CLAIMS_SILVER, build_schema
from claimwright.sources.lake import Lake
from claimwright.sources.streams import drain
from claimwright.sources.tables import StagedWrite, get_staged_splits
from claimwright.storage import Folder, parquet_writer

CROSS_DELIVERY_KEYS = ("customer_id", "claim_date")
WITHIN_DELIVERY_KEYS = ("source_file", *CROSS_DELIVERY_KEYS)


def refine_claims(
    bronze: DataFrame, run_time: datetime, keys: Sequence[str] = WITHIN_DELIVERY_KEYS
) -> DataFrame:
    """Keep the latest record per key and add ingestion time, validity flag and rejection reason."""
    return newest_stored_claims(bronze, keys).withColumns(
        {
            "ingestion_time": lit(to_utc(run_time)),
            "is_valid": is_valid_claim(),
            "error_reason": claim_error(),
        }
    )


def stream_silver(lake: Lake, bronze_stream: DataFrame, run_time: datetime) -> None:
    """Append all unprocessed bronze rows to silver or rejects, then stop.

    Records are deduplicated per source file, and a file may span several micro-batches of a
    backlog. Batches are therefore staged and appended once the stream has caught up. A single
    batch is appended as is; multiple batches go through `_rebatch_by_dedup_key` first. Each step
    processes one batch and is skipped on retry if already complete.
    """
    staging = Folder(lake.spark, lake.path("claims_staging"))
    incoming_dir = staging / "arriving"
    complete_dir = staging / "complete"

    def stage_batch(batch: DataFrame, token: str) -> None:
        if not (target := incoming_dir / f"batches/{token}").exists():
            accepted, _ = _stage_by_validity(lake, refine_claims(batch, run_time))
            accepted.folder.parent.rename_to(target)

    lake.claims_silver.create()
    lake.claims_rejects.create()
    drain(bronze_stream, lake.checkpoint("claims_silver"), stage_batch)
    if incoming_dir.exists():
        incoming_dir.rename_to(complete_dir / uuid4().hex)
    for name in complete_dir.names():
        _append_backlog(lake, complete_dir / name)
        (complete_dir / name).rename_to(staging / f"appended/{name}")


def backfill_silver(lake: Lake, bronze: DataFrame, run_time: datetime) -> None:
    """Rebuild silver and rejects from the full history, deduplicating across source files."""
    accepted, rejected = _stage_by_validity(
        lake, refine_claims(bronze, run_time, CROSS_DELIVERY_KEYS)
    )
    lake.claims_silver.replace(accepted)
    lake.claims_rejects.replace(rejected)


def read_silver_and_rejects(lake: Lake) -> DataFrame:
    """Return the union of silver and rejects, distinguished by `is_valid`."""
    return lake.claims_silver.read().unionByName(lake.claims_rejects.read())


def _stage_by_validity(
    lake: Lake, refined: DataFrame
) -> tuple[StagedWrite, StagedWrite]:
    return lake.claims_silver.stage_split(refined, col("is_valid"))


def _append_backlog(lake: Lake, backlog: Folder) -> None:
    tokens = (backlog / "batches").names()
    rebatched = _rebatch_by_dedup_key(backlog, tokens) if len(tokens) > 1 else None
    for batch_index, token in enumerate(tokens):
        if lake.claims_rejects.has_write(token):
            continue
        if rebatched is None:
            accepted, rejected = get_staged_splits(backlog / f"batches/{token}")
        else:
            batch = rebatched.filter(col("batch") == batch_index)
            accepted, rejected = _stage_by_validity(
                lake, newest_stored_claims(batch, WITHIN_DELIVERY_KEYS)
            )
        lake.claims_silver.append(accepted, token)
        lake.claims_rejects.append(rejected, token)


def _rebatch_by_dedup_key(backlog: Folder, tokens: Sequence[str]) -> DataFrame:
    """Hash-partition staged rows into one `batch` per token so that duplicates share a batch."""
    spark = backlog.spark
    output_dir = backlog / "regrouped"
    batch_col = pmod(xxhash64(*WITHIN_DELIVERY_KEYS), lit(len(tokens))).alias("batch")
    for token in tokens:
        if not (target := output_dir / f"origin={token}").exists():
            staged = spark.read.schema(CLAIMS_SILVER).parquet(
                f"{backlog.path}/batches/{token}"
            )
            rebatched = staged.select(*CLAIMS_SILVER.names, batch_col).hint(
                "rebalance", "batch"
            )
            pending = backlog / f"_pending/{uuid4().hex}"
            parquet_writer(rebatched).partitionBy("batch").parquet(pending.path)
            pending.rename_to(target)
    return spark.read.schema(build_schema(CLAIMS_SILVER, batch=LongType())).parquet(
        output_dir.path
    )
