"""Ingest claim CSV files into bronze once per path, with typed columns and lineage."""

import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_intersect,
    array_position,
    bool_and,
    col,
    expr,
    get,
    isnull,
    lit,
    size,
    split,
)
from pyspark.sql.types import StringType

from claimwright.functions.casts import parse_as
from claimwright.functions.rules import first_match
from claimwright.functions.text import csv_fields, null_if_empty
from claimwright.operators.joins import build_pushdown_filter
from claimwright.schemas import CLAIM_RECORD, build_schema
from claimwright.sources.lake import Lake
from claimwright.sources.landing import LandingZone
from claimwright.sources.streams import drain
from claimwright.storage import materialize

log = logging.getLogger(__name__)

EXPECTED_HEADER = ",".join(CLAIM_RECORD.names)
LOADED = "loaded"
EMPTY = "empty"
SET_ASIDE = "set_aside"
_SKIPPED = "skipped"
_PATHS_IN_MESSAGE = 50


class HeaderChangedError(RuntimeError):
    """Raised when claim files have unexpected headers. `files` has each `file_path` and `header`."""

    def __init__(self, files: DataFrame):
        self.files = files
        self.count = files.count()
        sample_rows = (
            files.select("file_path").orderBy("file_path").take(_PATHS_IN_MESSAGE)
        )
        super().__init__(
            f"{self.count} claim file(s) have a changed header; the table claim_files_refused "
            f"lists them all. Set them aside to resume: {', '.join(path for (path,) in sample_rows)}"
        )


def extract_raw_fields(fields: Column) -> dict[str, Column]:
    """Map each `CLAIM_RECORD` column to its raw field by position, or null if empty or missing."""
    return {
        name: null_if_empty(get(fields, i)) for i, name in enumerate(CLAIM_RECORD.names)
    }


def parse_claim_lines(
    lines: DataFrame, added_columns: Sequence[str] | None = None
) -> DataFrame:
    """Parse claim file lines into bronze rows. Unparseable values become null.

    Fields are resolved by position, or by their name in the `header` if `added_columns` is given.
    """
    split_df = lines.filter(~col("is_first")).withColumn(
        "fields", csv_fields(col("line"))
    )
    schema = build_schema(
        CLAIM_RECORD, **dict.fromkeys(added_columns or [], StringType())
    )
    raw_fields = extract_raw_fields(col("fields"))
    if added_columns is not None:
        split_df = split_df.withColumn("names", split("header", ","))
        indices = {
            name: array_position("names", name).cast("int") - 1 for name in schema.names
        }
        raw_fields = {
            name: null_if_empty(get("fields", i)) for name, i in indices.items()
        }
    return split_df.select(
        *(
            parse_as(raw_fields[field.name], field.dataType).alias(field.name)
            for field in schema
        ),
        col("file_path").alias("source_file"),
        "landed_at",
    )


def ingest_claims(
    lake: Lake, landing: LandingZone, set_aside_changed: bool = False
) -> None:
    """Stream all new claim files into bronze, then stop.

    A changed header would put values into the wrong columns, so it raises `HeaderChangedError`
    before any of the batch is written. After `quarantine_rejected_files`, the stream resumes where
    it stopped. With `set_aside_changed`, such files are quarantined without stopping the stream.
    """

    def process_batch(batch: DataFrame, token: str) -> None:
        files = _with_outcome(
            landing.files(batch), lake.claim_files_seen.read(), added_columns
        )
        changed_files = files.filter(outcome == SET_ASIDE)
        if not changed_files.isEmpty():
            rejected = lake.claim_files_refused.replace(changed_files)
            if not set_aside_changed:
                raise HeaderChangedError(rejected)
            log.warning(
                "Set aside %d claim file(s) with a changed header", rejected.count()
            )
        lines = landing.lines(batch, files, outcome == LOADED)
        lake.claims_bronze.append(parse_claim_lines(lines, added_columns), token)
        lake.claim_files_seen.append(files.filter(outcome != _SKIPPED), token)

    added_columns = lake.added_claim_columns()
    outcome = col("outcome")
    lake.claims_bronze.create()
    drain(landing.stream(), lake.checkpoint("claims_bronze"), process_batch)


def recover_quarantined_files(
    lake: Lake, landing: LandingZone, new_columns: Sequence[str] = ()
) -> DataFrame:
    """Add `new_columns` to bronze, load quarantined files that now match, and return their rows.

    In this and later loads, a header is valid if it contains only known columns, in any order and
    without duplicates. Files that still fail remain in `claim_files_refused`. Previously recovered
    paths are read from bronze itself, so retrying after an interruption creates no duplicates.
    """
    lake.extend_claim_columns(new_columns)
    added_columns = lake.added_claim_columns()
    outcome = col("outcome")
    by_path = lake.claim_files_seen.read().groupBy("file_path")
    quarantined = by_path.agg(bool_and(outcome == SET_ASIDE).alias("waits")).filter(
        "waits"
    )
    quarantined = materialize(quarantined)

    path_filter = build_pushdown_filter(quarantined, "file_path")
    candidates = landing.read().filter(path_filter)
    files = landing.files(candidates).join(quarantined, "file_path", "left")
    files = files.withColumn("is_repeat", col("is_repeat") | isnull("waits"))
    bronze_paths = lake.claims_bronze.read().select(
        col("source_file").alias("file_path")
    )
    files = _with_outcome(files, bronze_paths.filter(path_filter), added_columns)

    lines = landing.lines(candidates, files, outcome == LOADED)
    recovered = lake.claims_bronze.append(parse_claim_lines(lines, added_columns))
    resolved = files.filter(~col("is_repeat") & (outcome != SET_ASIDE))
    lake.claim_files_seen.append(resolved.withColumn("outcome", lit(LOADED)))
    rejected = lake.claim_files_refused.replace(files.filter(outcome == SET_ASIDE))
    if (
        sample_rows := rejected.select("file_path")
        .orderBy("file_path")
        .take(_PATHS_IN_MESSAGE)
    ):
        paths = ", ".join(path for (path,) in sample_rows)
        log.warning(
            "The files in claim_files_refused stay set aside, among them: %s", paths
        )
    return recovered


def quarantine_rejected_files(lake: Lake) -> None:
    """Quarantine the last rejected files so ingestion skips them. The files are not moved."""
    rejected = lake.claim_files_refused.read()
    lake.claim_files_seen.append(rejected.withColumn("outcome", lit(SET_ASIDE)))


def import_history(lake: Lake, history: DataFrame) -> None:
    """Seed bronze with rows ingested elsewhere and exclude their files from future loads."""
    imported = lake.claims_bronze.append(history, "history")
    paths = imported.select(col("source_file").alias("file_path")).distinct()
    lake.claim_files_seen.append(paths.withColumn("outcome", lit(LOADED)), "history")


def _with_outcome(
    files: DataFrame, seen: DataFrame, added_columns: Sequence[str] | None
) -> DataFrame:
    header = col("header")
    is_valid = header == EXPECTED_HEADER
    if added_columns is not None:
        header_columns = split(header, ",")
        known_columns = array_intersect(
            header_columns, lit([*CLAIM_RECORD.names, *added_columns])
        )
        is_valid = size(known_columns) == size(header_columns)
    seen = seen.select("file_path", lit(True).alias("is_seen")).distinct()
    outcomes = {
        _SKIPPED: expr("is_repeat OR is_seen"),
        EMPTY: header.isNull(),
        LOADED: is_valid,
    }
    joined = files.join(seen, "file_path", "left")
    return materialize(joined.withColumn("outcome", first_match(outcomes, SET_ASIDE)))
