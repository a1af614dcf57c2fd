"""Parquet tables with idempotent appends, overwrites and upserts.

Each write is a regular Parquet write to a hidden staging directory, committed by renaming it to
`write=<number>-<kind>-<token>`. A table consists of its latest `full` or `reset` write and all
subsequent `part` writes. A `merged` write supersedes the writes it was compacted from.
Committed files are immutable, so a failed job leaves the table unchanged and previously read
DataFrames remain valid. A write whose idempotency token is already committed is skipped, which
makes micro-batch replays and job retries safe.

A table supports one writer at a time and, like a streaming checkpoint, requires atomic renames.
"""

import json
import math
from collections.abc import Callable, Sequence
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, desc, isnull, lit, trunc
from pyspark.sql.types import BooleanType, DateType, StringType, StructType

from claimwright.functions.rules import all_present
from claimwright.operators.joins import equi_join, lookup, build_pushdown_filter
from claimwright.operators.sieve import (
    KeySieve,
    bloom_semi_join,
    split_by_filters,
    bloom_anti_join,
)
from claimwright.operators.skew import NO_HOT_KEYS, HotKeys
from claimwright.schemas import build_schema
from claimwright.sources.files import file_stream_reader
from claimwright.sources.names import CatalogEntry
from claimwright.storage import (
    Folder,
    materialize,
    use_concurrent_writers,
    parquet_writer,
)

_RESET = "reset"
_FULL = "full"
_PART = "part"
_MERGED = "merged"
_MONTH_COLUMN = "stored_month"

_Filter = Callable[[DataFrame], DataFrame]


class DuplicateKeyError(ValueError):
    """Raised when an upsert source has duplicate keys, making the result ambiguous."""


class TableReplacedError(RuntimeError):
    """Raised when a stream cannot resume because its source table was overwritten or reset."""


class StagedWrite(NamedTuple):
    """Data that is written but not yet committed. The directory may not exist if it has no rows."""

    folder: Folder


class Snapshot(NamedTuple):
    """A table's `rows` at a specific `version`."""

    version: int
    rows: DataFrame


class _Write(NamedTuple):
    """A committed write. A merged write's token is the number of the first write it supersedes."""

    number: int
    kind: str
    token: str

    @classmethod
    def named(cls, name: str) -> "_Write":
        number, kind, token = name.removeprefix("write=").split("-", 2)
        return cls(int(number), kind, token)

    @property
    def name(self) -> str:
        return f"write={self.number:010d}-{self.kind}-{self.token}"


class Table:
    """A fixed-schema table that supports appends and overwrites.

    If `entry` is set, every write updates the catalog and the table is read by its catalog name.
    """

    MAX_CHANGE_WRITES = 48
    FILE_BYTES = 128 << 20

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        entry: CatalogEntry | None = None,
    ):
        self.spark = spark
        self.folder = Folder(spark, path)
        self.schema = schema
        self.entry = entry

    def create(self) -> None:
        """Create an empty table if it does not exist, and sync its catalog entry."""
        self.folder.create()
        if self.entry:
            active = self._live_writes()
            empty_dir = self.folder / "empty"
            empty_dir.create()
            self.entry.point_at(
                self._pattern(active) if active else empty_dir.path, self.schema
            )

    def read(self, before: str | None = None) -> DataFrame:
        """Read the table, optionally as it was just before the write with token `before`."""
        if self.entry and before is None and self.folder.exists():
            self.create()
            return self.entry.read()
        return self._resolve(self._live_writes(before))

    def snapshot(self) -> Snapshot:
        """Return the current rows and version from a single, consistent directory listing."""
        writes = self._writes()
        return Snapshot(
            writes[-1].number if writes else 0,
            self._resolve(_get_active_writes(writes)),
        )

    def read_since(self, version: int) -> DataFrame:
        """Read rows appended after `version`, plus any older rows compacted since then."""
        return self._scan(
            [write for write in self._live_writes() if write.number > version]
        )

    def stream(self, bookmark_path: str) -> DataFrame:
        """Stream the table's current rows and all subsequent appends.

        `bookmark_path` is a per-stream directory that records the initial set of files, so that
        compaction never causes rows to be reprocessed. A stream cannot retract rows, so this raises
        `TableReplacedError` if the table has since been overwritten or reset.
        """
        bookmark = Folder(self.spark, bookmark_path)
        if not bookmark.exists():
            active = self._live_writes()
            staging_dir = bookmark.parent / f"_pending/{uuid4().hex}"
            start = max(
                self.generation(), *(w.number for w in active if w.kind == _MERGED), 0
            )
            pattern = self._pattern(
                [w for w in active if w.number <= start], parts_after=start
            )
            staging_dir.write_file(
                "start.json", json.dumps([self.generation(), pattern]).encode()
            )
            staging_dir.rename_to(bookmark)
        generation, pattern = json.loads(bookmark.read_file("start.json"))
        if generation != self.generation():
            raise TableReplacedError(
                f"{self.folder.path} was replaced; start the stream afresh"
            )
        reader = file_stream_reader(self.spark).schema(self.schema)
        return reader.parquet(pattern, recursiveFileLookup=True)

    def append(
        self, source: DataFrame | StagedWrite, token: str | None = None
    ) -> DataFrame:
        """Append `source` at most once per `token` and return the written rows."""
        return self._scan(
            [self._find(token) or self._publish(self._stage(source), _PART, token)]
        )

    def replace(
        self, source: DataFrame | StagedWrite, token: str | None = None
    ) -> DataFrame:
        """Overwrite with `source` at most once per `token` and return the written rows."""
        return self._scan(
            [self._find(token) or self._publish(self._stage(source), _FULL, token)]
        )

    def stage_split(
        self, df: DataFrame, condition: Column
    ) -> tuple[StagedWrite, StagedWrite]:
        """Stage the rows that match `condition` and the rest in a single job, without caching.

        Each split can then be committed to one table with this schema on the same file system.
        """
        flagged_df = self._conform(df).withColumn("met", condition.eqNullSafe(True))
        with use_concurrent_writers(df.sparkSession, subfolders=2):
            return get_staged_splits(self._write_out(flagged_df, "met").folder)

    def stage_apart(self, df: DataFrame, partition_col: Column) -> StagedWrite:
        """Stage `df` partitioned by `partition_col`, so that no file mixes partition values."""
        partitioned_df = self._conform(df).withColumn("apart", partition_col)
        return self._write_out(partitioned_df.hint("rebalance", "apart"), "apart")

    def reset(self, token: str | None = None) -> None:
        """Truncate the table at most once per `token`."""
        if not self._find(token):
            self._publish(StagedWrite(self._new_pending()), _RESET, token)

    def compact(self) -> None:
        """Compact the most recent writes into a few large files without changing the data.

        An older write is skipped while it exceeds both `FILE_BYTES` and all later writes combined,
        so large writes are only rewritten once the data has doubled in size.
        """
        writes = self._live_writes()
        sizes = [(self.folder / write.name).size() for write in writes]
        while writes and sizes[0] > max(sum(sizes[1:]), self.FILE_BYTES):
            writes, sizes = writes[1:], sizes[1:]
        df = self._scan(writes)
        n_files = max(math.ceil(sum(sizes) / self.FILE_BYTES), 1)
        if len(writes) > 1 or len(df.inputFiles()) > n_files:
            self._publish(
                self._write_out(df.coalesce(n_files)), _MERGED, str(writes[0].number)
            )

    def compact_if_due(self) -> None:
        """Compact the table if enough writes have accumulated to slow down reads."""
        if len(self._live_writes()) > 1 + self.MAX_CHANGE_WRITES:
            self.compact()

    def file_count(self) -> int:
        """Return the number of data files in the current snapshot."""
        return len(self._scan(self._live_writes()).inputFiles())

    def version(self) -> int:
        """Return the table version, which starts at 0 and increases with every write."""
        return max((write.number for write in self._writes()), default=0)

    def generation(self) -> int:
        """Return the version of the latest overwrite or reset, or 0 if there is none."""
        return max(
            (w.number for w in self._writes() if w.kind in (_FULL, _RESET)), default=0
        )

    def is_blank(self, before: str | None = None) -> bool:
        """Return whether there are no writes since the last reset, up to the token `before`."""
        return not self._live_writes(before)

    def has_write(self, token: str) -> bool:
        """Return whether a write with this token has been committed."""
        return self._find(token) is not None

    def superseded_folders(self) -> list[str]:
        """Return directories the current snapshot no longer needs, for a retention job to delete.

        Streams still need any directories they have not read, so let all streams catch up first.
        """
        writes = self._writes()
        retained = {
            self.generation(),
            *(write.number for write in _get_active_writes(writes)),
        }
        return [self._path(write) for write in writes if write.number not in retained]

    def _conform(self, df: DataFrame) -> DataFrame:
        actual_fields = {field.simpleString() for field in df.schema}
        missing = sorted(
            {field.simpleString() for field in self.schema} - actual_fields
        )
        if missing:
            raise TypeError(
                f"Rows for {self.folder.path} lack the columns {', '.join(missing)}"
            )
        return df.select(self.schema.names)

    def _writes(self) -> list[_Write]:
        return [
            _Write.named(name)
            for name in self.folder.names()
            if name.startswith("write=")
        ]

    def _find(self, token: str | None) -> _Write | None:
        writes = self._writes() if token else []
        return next((w for w in writes if w.token == token and w.kind != _MERGED), None)

    def _live_writes(self, before: str | None = None) -> list[_Write]:
        end = self._find(before)
        return _get_active_writes(
            [write for write in self._writes() if not end or write.number < end.number]
        )

    def _path(self, write: _Write) -> str:
        return f"{self.folder.path}/{write.name}"

    def _pattern(self, writes: Sequence[_Write], parts_after: int | None = None) -> str:
        """Build a glob that matches `writes` and all appends after version `parts_after`."""
        patterns = [f"{write.number:010d}" for write in writes]
        if parts_after is not None:
            digits = f"{parts_after:010d}"
            prefixes = (
                f"{digits[:i]}[{int(d) + 1}-9]"
                for i, d in enumerate(digits)
                if d != "9"
            )
            patterns += [f"{prefix}*-{_PART}" for prefix in prefixes]
        return f"{self.folder.path}/write={{{','.join(patterns)}}}-*"

    def _scan(self, writes: Sequence[_Write]) -> DataFrame:
        reader = self.spark.read.schema(self.schema)
        return reader.parquet(*map(self._path, writes), recursiveFileLookup=True)

    def _resolve(self, writes: Sequence[_Write]) -> DataFrame:
        return self._scan(writes)

    def _new_pending(self) -> Folder:
        return self.folder / f"_pending/{uuid4().hex}"

    def _stage(self, source: DataFrame | StagedWrite) -> StagedWrite:
        return (
            source
            if isinstance(source, StagedWrite)
            else self._write_out(self._conform(source))
        )

    def _write_out(self, df: DataFrame, *partition_cols: str) -> StagedWrite:
        staging_dir = self._new_pending()
        parquet_writer(df).partitionBy(*partition_cols).parquet(staging_dir.path)
        return StagedWrite(staging_dir)

    def _publish(self, staged: StagedWrite, kind: str, token: str | None) -> _Write:
        staged.folder.create()
        write = _Write(self.version() + 1, kind, token or uuid4().hex)
        staged.folder.rename_to(self.folder / write.name)
        self.create()
        return write


class KeyedTable(Table):
    """A merge-on-read table that supports upserts by key.

    An upsert writes only its source rows, so a small load into a large table is cheap. Reads
    resolve each key to its latest write. When the deltas outgrow the base data or become too
    numerous, the table is compacted into files sorted by key and partitioned by the month of the
    date column `month_of`. Filtered reads can then skip most files.

    As in SQL, a null key never matches and is always inserted, unless `nulls_match` is set.
    """

    MIN_BYTES_TO_FOLD = 64 << 20
    # Smaller deltas need no Bloom filter because Spark broadcasts their keys automatically.
    MIN_BYTES_TO_SIFT = 256 << 10

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        keys: Sequence[str],
        nulls_match: bool = False,
        month_of: str | None = None,
        entry: CatalogEntry | None = None,
    ):
        super().__init__(spark, path, schema, entry)
        self.keys = list(keys)
        self.nulls_match = nulls_match
        self.month_of = month_of

    def read_filtered(self, filter_fn: _Filter, within: DataFrame) -> DataFrame:
        """Read the rows that pass `filter_fn`, applying it first so only matches are shuffled.

        `within` contains the keys or dates those rows can have and is used for data skipping.
        """
        return self._resolve(self._live_writes(), by_value=filter_fn, within=within)

    def read_matching(
        self, match_df: DataFrame, before: str | None = None, hot: HotKeys = NO_HOT_KEYS
    ) -> DataFrame:
        """Like `read`, but return only rows that match a row of `match_df` on all its columns."""

        def semi_join(df: DataFrame) -> DataFrame:
            return lookup(
                df, match_df, match_df.columns, "left_semi", nulls_match=True, hot=hot
            )

        writes = self._live_writes(before)
        if set(match_df.columns) <= set(self.keys):
            return self._resolve(writes, by_key=semi_join, within=match_df)
        return self._resolve(writes, by_value=semi_join, within=match_df)

    def read_many(self, match_df: DataFrame, before: str | None = None) -> DataFrame:
        """Like `read_matching`, for too many keys to broadcast. A Bloom filter limits shuffling."""
        keys = match_df.select(
            *(col(key).cast(self.schema[key].dataType) for key in self.keys)
        )
        writes = self._live_writes(before)
        return self._resolve(
            writes, by_key=lambda df: bloom_semi_join(df, keys), within=keys
        )

    def upsert(
        self,
        source: DataFrame | StagedWrite,
        token: str | None = None,
        remove: DataFrame | None = None,
        check_keys: bool = True,
        covers_most: bool = False,
        more_follow: bool = False,
    ) -> DataFrame:
        """Upsert `source` by key and return its rows as written.

        Duplicate source keys raise `DuplicateKeyError`. Pass `check_keys=False` if keys are unique
        by construction or each key's rows should be replaced as a group. Unless `source` is already
        staged, `remove` can list other keys to delete in the same commit. A null key in `remove`
        deletes existing rows with a null key.

        Set `covers_most` if the source contains most of the table's keys. The few unmatched rows
        are then copied into the new write (copy-on-write), leaving nothing to compact. Tables with
        a catalog entry are always written this way.

        Set `more_follow` if more upserts follow immediately. Compaction is then triggered only by
        the number of writes, not their size.
        """
        write = self._find(token)
        is_rewrite = covers_most or self.entry is not None
        if write is None:
            skip_tombstones = remove is None or is_rewrite
            staged = (
                self._stage(source)
                if skip_tombstones
                else self._stage_changes(source, remove)
            )
            staged.folder.create()
            if check_keys:
                self._refuse_repeated_keys(staged.folder)
            if is_rewrite and self._live_writes():
                self._add_unmatched(staged.folder, remove, covers_most)
            write = self._publish(staged, _FULL if is_rewrite else _PART, token)
            if more_follow:
                super().compact_if_due()
            else:
                self.compact_if_due()
        upserted_df = self._changes([write]).filter(
            "is_removal IS NULL AND is_unmatched IS NULL"
        )
        return upserted_df.select(self.schema.names)

    def compact(self) -> None:
        """Merge all deltas into the base data and write the result sorted for data skipping."""
        writes = self._live_writes()
        if writes and writes[-1].kind != _MERGED:
            df = self._resolve(writes)
            partition_cols = [_MONTH_COLUMN] if self.month_of else []
            if self.month_of:
                df = df.withColumn(_MONTH_COLUMN, trunc(self.month_of, "month"))
            sort_cols = [*partition_cols, *self.keys]
            df = df.repartitionByRange(*sort_cols).sortWithinPartitions(*sort_cols)
            self._publish(
                self._write_out(df, *partition_cols), _MERGED, str(writes[0].number)
            )

    def compact_if_due(self) -> None:
        """Compact the table if its deltas are too numerous or have outgrown the base data."""
        sizes = [(self.folder / write.name).size() for write in self._live_writes()]
        deltas_too_large = sum(sizes[1:]) > max([*sizes[:1], self.MIN_BYTES_TO_FOLD])
        if deltas_too_large or len(sizes) > 1 + self.MAX_CHANGE_WRITES:
            self.compact()

    def _stage_changes(self, df: DataFrame, remove: DataFrame) -> StagedWrite:
        tombstones = remove.select(*self.keys, lit(True).alias("is_removal"))
        return self._write_out(
            self._conform(df).unionByName(tombstones, allowMissingColumns=True)
        )

    def _add_unmatched(
        self, staging_dir: Folder, remove: DataFrame | None, covers_most: bool
    ) -> None:
        source_df = self.spark.read.schema(self.schema).parquet(staging_dir.path)
        changed_keys = source_df.filter(self._can_match()).select(self.keys)
        changed_keys = (
            changed_keys
            if remove is None
            else changed_keys.union(remove.select(self.keys))
        )
        target_df = self.read()
        if covers_most:
            # Anti join on the key columns alone to avoid shuffling rows that will be replaced.
            keys = equi_join(
                target_df.select(self.keys), changed_keys, self.keys, "left_anti", True
            )
            unmatched_df = bloom_semi_join(target_df, materialize(keys))
        else:
            unmatched_df = lookup(
                target_df, changed_keys, self.keys, "left_anti", nulls_match=True
            )
        parquet_writer(unmatched_df.withColumn("is_unmatched", lit(True))).parquet(
            staging_dir.path, "append"
        )

    def _can_match(self) -> Column:
        return lit(True) if self.nulls_match else all_present(*self.keys)

    def _changes(self, writes: Sequence[_Write]) -> DataFrame:
        flags = dict.fromkeys(["is_removal", "is_unmatched"], BooleanType())
        schema = build_schema(
            self.schema, **flags, write=StringType(), **{_MONTH_COLUMN: DateType()}
        )
        reader = self.spark.read.schema(schema).option("basePath", self.folder.path)
        return reader.parquet(*map(self._path, writes))

    def _resolve(
        self,
        writes: Sequence[_Write],
        by_key: _Filter = lambda df: df,
        by_value: _Filter = lambda df: df,
        within: DataFrame | None = None,
    ) -> DataFrame:
        """Merge base and deltas. A change filtered out by `by_value` still replaces the old row."""
        if not writes:
            return by_value(self._scan([]))
        df = self._changes(writes[:1])
        if within is not None and writes[0].kind == _MERGED:
            df = self._narrowed(df, within)
        df = by_value(by_key(df))
        if len(writes) > 1:
            delta_df = by_key(self._changes(writes[1:]))
            changed_keys = delta_df.filter(
                self._can_match() | col("is_removal")
            ).select(self.keys)
            delta_bytes = sum((self.folder / write.name).size() for write in writes[1:])
            if is_large := delta_bytes > self.MIN_BYTES_TO_SIFT:
                unchanged_df = bloom_anti_join(df, changed_keys)
            else:
                unchanged_df = lookup(
                    df, changed_keys, self.keys, "left_anti", nulls_match=True
                )
            latest_df = (
                self._newest(delta_df, is_large and within is None)
                if len(writes) > 2
                else delta_df
            )
            df = unchanged_df.unionByName(by_value(latest_df))
        return df.filter("is_removal IS NULL").drop(
            "is_removal", "is_unmatched", "write", _MONTH_COLUMN
        )

    def _narrowed(self, compacted_df: DataFrame, within: DataFrame) -> DataFrame:
        if self.keys[0] in within.columns:
            compacted_df = compacted_df.filter(
                build_pushdown_filter(within, self.keys[0])
            )
        if self.month_of in within.columns:
            months_df = within.select(
                trunc(self.month_of, "month").alias(_MONTH_COLUMN)
            )
            compacted_df = compacted_df.filter(
                build_pushdown_filter(months_df, _MONTH_COLUMN)
            )
        return compacted_df

    def _newest(self, delta_df: DataFrame, use_bloom_filter: bool) -> DataFrame:
        rank = F.rank().over(Window.partitionBy(*self.keys).orderBy(desc("write")))
        to_rank_df = delta_df.filter(self._can_match())
        unique_df = delta_df.limit(0)
        if use_bloom_filter:
            to_rank_df, unique_df = split_by_filters(
                to_rank_df, KeySieve.of_repeats(to_rank_df, self.keys)
            )
        latest_df = (
            to_rank_df.withColumn("age", rank)
            .filter("age = 1")
            .drop("age")
            .unionByName(unique_df)
        )
        null_key_df = delta_df.filter(~self._can_match())
        last_delete = (
            null_key_df.filter("is_removal")
            .agg(coalesce(F.max("write"), lit("")))
            .scalar()
        )
        return latest_df.unionByName(null_key_df.filter(col("write") >= last_delete))

    def _refuse_repeated_keys(self, staging_dir: Folder) -> None:
        schema = build_schema(self.schema, is_removal=BooleanType())
        df = self.spark.read.schema(schema).parquet(staging_dir.path)
        counts_df = (
            df.filter(self._can_match() & isnull("is_removal"))
            .groupBy(self.keys)
            .count()
        )
        duplicate_key = counts_df.filter(col("count") > 1).select(self.keys).first()
        if duplicate_key:
            raise DuplicateKeyError(
                f"The source holds {duplicate_key.asDict()} more than once"
            )


def get_staged_splits(staging_dir: Folder) -> tuple[StagedWrite, StagedWrite]:
    """Return the matching and non-matching splits written by `Table.stage_split`."""
    return StagedWrite(staging_dir / "met=true"), StagedWrite(staging_dir / "met=false")


def _get_active_writes(writes: Sequence[_Write]) -> list[_Write]:
    active: list[_Write] = []
    for write in writes:
        if write.kind != _PART:
            first_superseded = int(write.token) if write.kind == _MERGED else 0
            active = [w for w in active if w.number < first_superseded]
        if write.kind != _RESET:
            active.append(write)
    return active
