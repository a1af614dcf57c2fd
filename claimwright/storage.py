"""Helpers for the cluster's shared file system and scratch space that survives executor loss."""

import tempfile
from contextlib import AbstractContextManager, closing
from uuid import uuid4
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from claimwright.session import is_local, overriding

# Scratch directories created by this process, and therefore safe for it to delete.
_scratch_paths: set[str] = set()
_materialized: WeakKeyDictionary[DataFrame, "Folder"] = WeakKeyDictionary()


class Folder:
    """A directory on any Hadoop-compatible file system accessible to Spark."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self._location = spark._jvm.org.apache.hadoop.fs.Path(self.path)
        self._files = self._location.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> "Folder":
        return Folder(self.spark, f"{self.path}/{name}")

    @property
    def parent(self) -> "Folder":
        """The parent directory."""
        return Folder(self.spark, self.path.rpartition("/")[0])

    def exists(self) -> bool:
        """Return whether the path exists."""
        return self._files.exists(self._location)

    def create(self) -> None:
        """Create the directory if it does not exist."""
        self._files.mkdirs(self._location)

    def names(self) -> list[str]:
        """Return the sorted entry names, or an empty list if the directory does not exist."""
        if not self.exists():
            return []
        # Join the paths in the JVM; fetching thousands of them one by one via Py4J takes seconds.
        jvm = self.spark._jvm
        statuses = self._files.listStatus(self._location)
        paths = jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(statuses)
        listing = jvm.scala.Predef.genericWrapArray(paths).mkString("\0")
        return sorted(path.rpartition("/")[2] for path in listing.split("\0") if path)

    def size(self) -> int:
        """Return the total size in bytes of all files under the directory."""
        return self._files.getContentSummary(self._location).getLength()

    def write_file(self, name: str, content: bytes) -> str:
        """Write a small file and return its fully qualified path. Fails if it already exists."""
        location = self._files.makeQualified((self / name)._location)
        with closing(self._files.create(location, False)) as stream:
            stream.write(content)
        return location.toString()

    def read_file(self, name: str) -> bytes:
        """Read a small file into memory."""
        with closing(self._files.open((self / name)._location)) as stream:
            return bytes(stream.readAllBytes())

    def rename_to(self, target: "Folder") -> None:
        """Rename the directory to `target`, which must not already exist."""
        target.parent.create()
        if target.exists() or not self._files.rename(self._location, target._location):
            raise OSError(f"Could not rename {self.path} to {target.path}")

    def temporary_child(self, prefix: str) -> "Folder":
        """Create a uniquely named subdirectory that is deleted when the application exits."""
        child = self / f"{prefix}-{uuid4().hex}"
        child.create()
        child._files.deleteOnExit(child._location)
        _scratch_paths.add(child.path)
        return child

    def remove_if_scratch(self) -> None:
        """Delete the directory if it is, or is under, a `temporary_child` of this process."""
        parts = self.path.split("/")
        ancestors = ("/".join(parts[: depth + 1]) for depth in range(len(parts)))
        if ".." not in parts and not _scratch_paths.isdisjoint(ancestors):
            self._files.delete(self._location, True)
            self._files.cancelDeleteOnExit(self._location)
            _scratch_paths.discard(self.path)


def scratch_folder(spark: SparkSession) -> str:
    """A new folder inside `spark.checkpoint.dir` that lasts as long as the application."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not is_local(spark):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="claimwright-"))
        checkpoint_dir = sc.getCheckpointDir()
    return Folder(spark, checkpoint_dir).temporary_child("claimwright").path


def parquet_writer(df: DataFrame) -> DataFrameWriter:
    """Return a writer that uses the session's Parquet codec, defaulting to Zstandard."""
    codec = df.sparkSession.conf.get("spark.sql.parquet.compression.codec", "zstd")
    return df.write.option("compression", codec)


def use_concurrent_writers(
    spark: SparkSession, subfolders: int
) -> AbstractContextManager:
    """Temporarily let tasks write `subfolders` partitions concurrently, sorting only the rest."""
    return overriding(spark, "spark.sql.maxConcurrentOutputFileWriters", subfolders + 1)


def materialize(df: DataFrame) -> DataFrame:
    """Write `df` to shared scratch space and read it back.

    This truncates the lineage, survives executor loss and gives later joins accurate size estimates.
    """
    spark = df.sparkSession
    folder = Folder(spark, scratch_folder(spark))
    parquet_writer(df).parquet(f"{folder.path}/rows")
    materialized_df = spark.read.schema(df.schema).parquet(f"{folder.path}/rows")
    _materialized[materialized_df] = folder
    return materialized_df


def release(*dfs: DataFrame) -> None:
    """Delete the scratch files backing results of `materialize`. They must not be read again."""
    for df in dfs:
        _materialized.pop(df).remove_if_scratch()


def rematerialize(previous: DataFrame, df: DataFrame) -> DataFrame:
    """Materialize the next iteration's result and release the `previous` one."""
    materialized_df = materialize(df)
    release(previous)
    return materialized_df
