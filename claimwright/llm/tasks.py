"""Helpers for running NumPy code on bounded-size slices inside Spark tasks."""

import io
import math
import zipfile
from collections.abc import Callable, Iterable, Iterator
from functools import cache, reduce
from pathlib import Path
from threading import Lock

import numpy as np
import pyarrow as pa
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, lit

from claimwright.storage import Folder, scratch_folder

Batches = Iterator[pa.RecordBatch]

# Intermediate arrays are many times larger than the text; these limits keep them in the CPU cache.
SLICE_BYTES = 256 << 10
SLICE_TEXTS = 1024

_FAN_IN = 16
_add_py_file_lock = Lock()


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Apply `func` with `mapInArrow`, shipping this library so executors need not install it."""

    def apply_and_release_memory(batches: Batches) -> Batches:
        yield from func(batches)
        # Workers are reused across tasks, and Arrow would otherwise retain its peak allocation.
        pa.default_memory_pool().release_unused()

    _distribute_library(df.sparkSession)
    return df.mapInArrow(apply_and_release_memory, schema)


def map_texts(
    text: Column | str, func: Callable[[list[bytes]], pa.Array], return_type: str
) -> Column:
    """Apply `func` to slices of whole texts as an Arrow UDF, treating null text as empty."""

    def apply(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(text_slice) for text_slice in iter_text_slices(texts)]
        )

    _distribute_library(SparkSession.active())
    # Mark the UDF nondeterministic so Spark does not evaluate it again for a filter on its result.
    return arrow_udf(apply, return_type).asNondeterministic()(to_utf8_bytes(text))


def to_utf8_bytes(text: Column | str) -> Column:
    """Cast a text column to UTF-8 bytes, treating null as empty."""
    return coalesce(text, lit("")).cast("binary")


def iter_text_slices(
    texts: pa.Array, max_bytes: int = SLICE_BYTES
) -> Iterator[list[bytes]]:
    """Yield consecutive slices of about `max_bytes` each, without splitting any text."""
    return chunk_by_size((text.as_py() for text in texts), len, max_bytes, SLICE_TEXTS)


def chunk_by_size(
    items: Iterable, size_func: Callable, max_size: int, max_items: float = math.inf
) -> Iterator[list]:
    """Yield consecutive chunks, each ending at the item that reaches `max_size` or `max_items`."""
    chunk, chunk_size = [], 0
    for item in items:
        chunk.append(item)
        chunk_size += size_func(item)
        if chunk_size >= max_size or len(chunk) >= max_items:
            yield chunk
            chunk, chunk_size = [], 0
    if chunk:
        yield chunk


def tree_reduce_arrays(
    df: DataFrame,
    map_func: Callable[[Batches], Iterable[np.ndarray]],
    merge: np.ufunc,
    dtype: type,
) -> np.ndarray | None:
    """Reduce the equal-length arrays from `map_func` to one, or return None if there are none.

    Tree reduction limits how many arrays each process receives, regardless of the partition count.
    """

    def combine(arrays: Iterable[np.ndarray]) -> Batches:
        arrays = iter(arrays)
        if (first := next(arrays, None)) is not None:
            yield pa.record_batch(
                {"array": [reduce(merge, arrays, first).astype(dtype).tobytes()]}
            )

    def decode(batches: Batches) -> Iterator[np.ndarray]:
        return (
            np.frombuffer(blob.as_py(), dtype)
            for batch in batches
            for blob in batch["array"]
        )

    partials = map_batches(
        df, lambda batches: combine(map_func(batches)), "array binary"
    )
    n_partitions = df.rdd.getNumPartitions()
    while n_partitions > 1:
        n_partitions = math.ceil(n_partitions / _FAN_IN)
        shuffled = partials.repartition(n_partitions)
        partials = map_batches(
            shuffled, lambda batches: combine(decode(batches)), "array binary"
        )
    return next(
        (np.frombuffer(row["array"], dtype) for row in partials.collect()), None
    )


def _distribute_library(spark: SparkSession) -> None:
    with _add_py_file_lock:
        _add_py_file_once(spark.sparkContext)


@cache
def _add_py_file_once(context: SparkContext) -> None:
    package = Path(__file__).resolve().parents[1]
    if not package.is_dir():
        return  # Imported from an archive that was already submitted with the application.
    archive = io.BytesIO()
    with zipfile.ZipFile(archive, "w") as zip_file:
        for source in sorted(package.rglob("*.py")):
            zip_file.writestr(
                source.relative_to(package.parent).as_posix(), source.read_bytes()
            )
    spark = SparkSession.active()
    folder = Folder(spark, scratch_folder(spark))
    context.addPyFile(folder.write_file(f"{package.name}.zip", archive.getvalue()))
