"""Landing zones for incoming CSV and JSON files.

Files arrive either in a directory or as rows of a Parquet table with one whole file per row. Both
sources expose non-blank lines to the loaders, so record parsing is implemented only once. In both
cases, only the first delivery of a path is ingested.
"""

import logging
from typing import Protocol

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    broadcast,
    col,
    collect_set,
    count_if,
    explode,
    lit,
    min_by,
    monotonically_increasing_id,
    octet_length,
    posexplode,
    regexp_count,
    regexp_extract,
    regexp_replace,
    struct,
)

from claimwright.functions.text import first_nonblank_line, is_blank, split_lines
from claimwright.operators.joins import lookup
from claimwright.schemas import DELIVERIES
from claimwright.sources.files import file_stream_reader, stream_parquet
from claimwright.storage import Folder

log = logging.getLogger(__name__)

LARGE_FILE_BYTES = 16 << 20

_MAX_BROADCAST_IDS = 2_000_000


class LandingZone(Protocol):
    """Landing zone interface used by the loaders."""

    def read(self, folder: str | None = None) -> DataFrame:
        """Read all deliveries, or only those under `folder`, in the zone's native schema."""

    def stream(self) -> DataFrame:
        """Read deliveries as a stream."""

    def files(self, raw_df: DataFrame) -> DataFrame:
        """Return one row per file with `file_path`, `header` (first non-blank line), `is_repeat`.

        The result may include additional columns required by `lines`.
        """

    def lines(
        self, raw_df: DataFrame, files_df: DataFrame, condition: Column
    ) -> DataFrame:
        """Return the non-blank lines of files in the persisted `files_df` that match `condition`.

        Each row has `file_path`, `landed_at`, `header`, `line` and `is_first`.
        """


def split_numbered_lines(deliveries: DataFrame) -> DataFrame:
    """Explode `file_text` into one row per non-blank line, with `line_no`, `line` and `is_first`.

    Line numbers are 1-based and count blank lines. Lines of very large files are repartitioned so
    that parsing is not bottlenecked on the task that read the file. Other files are not shuffled.
    """
    large_df = _explode_lines(deliveries.filter(_is_large_file())).repartition(
        "file_id", "line_no"
    )
    return _explode_lines(deliveries.filter(~_is_large_file())).union(large_df)


def _is_large_file() -> Column:
    return octet_length("file_text") > LARGE_FILE_BYTES


def _explode_lines(deliveries: DataFrame) -> DataFrame:
    leading_blanks = regexp_extract("file_text", r"\A(?:[ ]*+\r?\n)*+", 0)
    metadata_cols = [name for name in deliveries.columns if name != "file_text"]
    lines_df = deliveries.withColumn(
        "first", regexp_count(leading_blanks, lit("\n"))
    ).select(
        *metadata_cols,
        "first",
        posexplode(split_lines("file_text")).alias("index", "line"),
    )
    return lines_df.filter(~is_blank("line")).select(
        *metadata_cols,
        (col("index") + 1).alias("line_no"),
        "line",
        (col("index") == col("first")).alias("is_first"),
    )


class DeliveryTable:
    """A Parquet table with one row per delivered file. Redeliveries have a higher `file_id`."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def read(self, folder: str | None = None) -> DataFrame:
        """Read all deliveries, or only those under `folder`."""
        deliveries = self.spark.read.schema(DELIVERIES).parquet(self.path)
        if folder is None:
            return deliveries
        return deliveries.filter(col("file_path").contains(f"/{folder}/"))

    def stream(self) -> DataFrame:
        """Read deliveries as a stream."""
        return stream_parquet(self.spark, self.path, DELIVERIES)

    def files(self, raw_df: DataFrame) -> DataFrame:
        """Return one row per delivery, with `is_repeat` set if its path has a lower ID in the table.

        Only headers are shuffled, not file contents.
        """
        first_df = (
            self.read().groupBy("file_path").agg(F.min("file_id").alias("file_id"))
        )
        header = first_nonblank_line("file_text").alias("header")
        return (
            raw_df.select(
                "file_id", "file_path", header, _is_large_file().alias("is_large")
            )
            .join(
                first_df.select("file_id", lit(False).alias("is_repeat")),
                "file_id",
                "left",
            )
            .fillna({"is_repeat": True})
        )

    @staticmethod
    def lines(raw_df: DataFrame, files_df: DataFrame, condition: Column) -> DataFrame:
        """Return the lines of files that match `condition`, including `file_id` and `line_no`.

        Usually few files are excluded, so a broadcast anti join avoids shuffling file contents.
        """
        is_excluded = ~condition.eqNullSafe(True)
        n_excluded, any_large = files_df.agg(
            count_if(is_excluded), bool_or("is_large")
        ).first()
        excluded_df = files_df.filter(is_excluded).select("file_id")
        excluded_df = (
            broadcast(excluded_df) if n_excluded <= _MAX_BROADCAST_IDS else excluded_df
        )
        selected_df = raw_df.join(excluded_df, "file_id", "left_anti")
        selected_df = selected_df.withColumn("header", first_nonblank_line("file_text"))
        return (
            split_numbered_lines(selected_df)
            if any_large
            else _explode_lines(selected_df)
        )


class LandingFolder:
    """A directory of files, read recursively. Large files are split across tasks."""

    _OPTIONS = {"lineSep": "\n", "recursiveFileLookup": "true"}

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.root = Folder(spark, path)

    def read(self, folder: str | None = None) -> DataFrame:
        """Read all lines, or only those under the direct subdirectory `folder`, if it exists."""
        source = self.root if folder is None else self.root / folder
        paths = [source.path] if folder is None or source.exists() else []
        if not paths:
            log.warning("Nothing to load: there is no folder %s", source.path)
        return self._with_origin(self.spark.read.options(**self._OPTIONS).text(paths))

    def stream(self) -> DataFrame:
        """Read the lines of newly arriving files as a stream."""
        reader = file_stream_reader(self.spark).options(**self._OPTIONS)
        return self._with_origin(reader.text(self.root.path))

    @classmethod
    def files(cls, raw_df: DataFrame) -> DataFrame:
        """Return one row per non-blank file, with its header position and block offsets."""
        return (
            cls._with_position(raw_df)
            .groupBy("file_path")
            .agg(
                min_by("line", "position").alias("header"),
                lit(False).alias("is_repeat"),
                F.min("position").alias("first"),
                collect_set("block_start").alias("blocks"),
            )
        )

    @classmethod
    def lines(
        cls, raw_df: DataFrame, files_df: DataFrame, condition: Column
    ) -> DataFrame:
        """Return the lines of matching files, joining by block to avoid skew from large files."""
        block = explode("blocks").alias("block_start")
        blocks_df = files_df.filter(condition).select(
            "file_path", block, "header", "first"
        )
        df = lookup(
            cls._with_position(raw_df), blocks_df, ["file_path", "block_start"], "inner"
        )
        is_first = col("position") == col("first")
        return df.select(
            "file_path", "landed_at", "header", "line", is_first.alias("is_first")
        )

    @staticmethod
    def _with_origin(text: DataFrame) -> DataFrame:
        return text.select(
            col("_metadata.file_path").alias("file_path"),
            col("_metadata.file_modification_time").alias("landed_at"),
            col("_metadata.file_block_start").alias("block_start"),
            regexp_replace("value", r"\r\z", "").alias("line"),
        ).filter(~is_blank("line"))

    @staticmethod
    def _with_position(raw_df: DataFrame) -> DataFrame:
        # A single task reads each block sequentially, so IDs increase in line order within a block.
        # A micro-batch has fixed partitions, so the IDs are stable across scans and retries.
        line_id = monotonically_increasing_id().alias("line_id")
        return raw_df.withColumn("position", struct("block_start", line_id))
