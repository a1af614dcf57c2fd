"""Ingest policy JSON files into the raw policy table, typed and timestamped, once per path."""

from datetime import date, datetime, time

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    from_json,
    get,
    isnull,
    lit,
    regexp_replace,
    size,
    when,
    zeroifnull,
)
from pyspark.sql.types import ArrayType, StringType

from claimwright.functions.casts import parse_as, parse_date
from claimwright.functions.times import utc_instant
from claimwright.periods import to_utc
from claimwright.schemas import POLICY_RECORD, build_schema
from claimwright.sources.lake import Lake
from claimwright.sources.landing import LandingZone
from claimwright.storage import materialize

_RAW_FIELDS_SCHEMA = build_schema(**dict.fromkeys(POLICY_RECORD.names, StringType()))
_STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_DATED_FOLDER = r"(?s)\A(?:.*/)?ingestion_([0-9]{4})([0-9]{2})([0-9]{2})/[^/]*\z"


def daily_folder(day: date) -> str:
    """Return the landing folder name for `day`."""
    return f"ingestion_{day:%Y%m%d}"


def with_json_fields(lines: DataFrame) -> DataFrame:
    """Add `members`, the schema's fields as strings; null unless `line` is a single JSON object."""
    # Spark stops after the first JSON value. Wrapping it in an array makes trailing text an error.
    wrapped = concat(lit("["), col("line"), lit(",null]"))
    parsed = lines.withColumn(
        "values", from_json(wrapped, ArrayType(_RAW_FIELDS_SCHEMA), _STRICT_JSON)
    )
    is_single_object = (size("values") == 2) & col("line").rlike(r"\}\s*\z")
    return parsed.withColumn("members", when(is_single_object, get("values", 0))).drop(
        "values"
    )


def parse_policy_lines(lines: DataFrame, ingestion_date: Column) -> DataFrame:
    """Parse JSON lines into raw policy rows. A malformed line yields null policy fields."""
    json_fields = col("members")
    return with_json_fields(lines).select(
        *(
            parse_as(json_fields[f.name], f.dataType).alias(f.name)
            for f in POLICY_RECORD
        ),
        ingestion_date.alias("ingestion_date"),
        col("file_path").alias("source_file"),
    )


def load_policies(lake: Lake, landing: LandingZone, run_time: datetime) -> DataFrame:
    """Load new files from the run date's folder and return the appended rows.

    The ingestion timestamp is `run_time` truncated to the minute.
    """
    run_minute = to_utc(run_time).replace(second=0, microsecond=0)
    return _load_new_files(
        lake, landing, landing.read(daily_folder(run_minute.date())), lit(run_minute)
    )


def backfill_policies(lake: Lake, landing: LandingZone, load_time: time) -> DataFrame:
    """Load new files from all dated folders and return the appended rows.

    Rows are timestamped with their folder's date at `load_time` UTC, matching the daily load, so
    backfilling an old folder never overrides a later day's version.
    """
    path = col("file_path")
    folder_date = parse_date(regexp_replace(path, _DATED_FOLDER, "$1-$2-$3"))
    landing_df = landing.read().filter(
        path.rlike(_DATED_FOLDER) & folder_date.isNotNull()
    )
    ingestion_date = utc_instant(
        folder_date, 3600 * load_time.hour + 60 * load_time.minute
    )
    return _load_new_files(lake, landing, landing_df, ingestion_date)


def _load_new_files(
    lake: Lake, landing: LandingZone, landing_df: DataFrame, ingestion_date: Column
) -> DataFrame:
    lake.policy_raw.create()
    loaded_paths = _sync_loaded_paths(lake).withColumn("is_loaded", lit(True))
    files = materialize(
        landing.files(landing_df).join(loaded_paths, "file_path", "left")
    )
    lines = landing.lines(landing_df, files, ~col("is_repeat") & isnull("is_loaded"))
    return lake.policy_raw.append(parse_policy_lines(lines, ingestion_date))


def _sync_loaded_paths(lake: Lake) -> DataFrame:
    """Sync the file manifest with newly written raw rows and return all loaded paths.

    The manifest is derived from the raw table rather than written alongside it, so a crash cannot
    leave the two inconsistent.
    """
    manifest = lake.policy_files_seen
    raw_table = lake.policy_raw
    synced_version = (
        manifest.version()
        and manifest.read().agg(zeroifnull(F.max("table_version"))).first()[0]
    )
    if synced_version < (raw_version := raw_table.version()):
        paths = (
            raw_table.read_since(synced_version)
            .select(col("source_file").alias("file_path"))
            .distinct()
        )
        write = (
            manifest.replace
            if synced_version < raw_table.generation()
            else manifest.append
        )
        write(paths.withColumn("table_version", lit(raw_version).cast("long")))
    return manifest.read().select("file_path").distinct()
