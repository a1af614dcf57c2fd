"""Remove boilerplate lines shared by many documents, such as menus, notices and licence lines.

Distinct line hashes are counted across the corpus and partitioned into shards. Each shard is a
minimal perfect hash with a fingerprint and a count per line, four to five bytes in total. Documents
then probe these arrays for their lines; lines are never joined, and line text is never shuffled.
Nearly all lines in a large corpus are rare, so pruning them keeps the index small enough to
broadcast.

A line's key is the line with surrounding whitespace stripped and ASCII letters lowercased. Blank
lines have no key and are always kept. Null text is treated as one empty line. Every row counts as
a document, including duplicates and rows with a null ID.

Texts and lines are never truncated. Other columns pass through regardless of their names, and
empty input produces empty output.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    get,
    isnotnull,
    isnull,
    length,
    lit,
    pmod,
    sequence,
    sort_array,
    split,
    struct,
    transform,
    when,
)
from xxhash import xxh3_128_digest

from claimwright.llm.documents import document_key, with_keys
from claimwright.llm.perfect_hash import CountShard
from claimwright.llm.tasks import (
    Batches,
    map_batches,
    map_texts,
    iter_text_slices,
    to_utf8_bytes,
)
from claimwright.operators.joins import lookup
from claimwright.operators.skew import SALTED_KEY, HotKeys
from claimwright.storage import materialize, rematerialize

MAX_BROADCAST_BYTES = 32 << 20

_SLICE_BYTES = 4 << 20
_MAX_BYTES_PER_LINE = 7


@dataclass(frozen=True)
class LineIndex:
    """An index of each line's document frequency, stored as one row of arrays per `shard`.

    Lines in fewer than `min_documents` documents are omitted and treated as having frequency 0.
    """

    shards: DataFrame
    n_shards: int
    min_documents: int = 1

    def size(self) -> int:
        """Return the total size of the shard arrays in bytes."""
        row_bytes = sum(length(name).cast("long") for name in CountShard.COLUMNS)
        return self.shards.agg(F.sum(row_bytes)).first()[0] or 0


def index_lines(
    docs: DataFrame,
    lines_per_shard: int = 1 << 19,
    min_documents: int = 1,
    max_lines: int = 0,
) -> LineIndex:
    """Compute the document frequency of each distinct line in `text` and build shards in parallel.

    Above `max_lines` distinct lines, those in fewer than `min_documents` documents are pruned.
    Pruned lines are still probed, so fingerprints grow from 16 to 64 bits to limit false positives.
    """
    texts = docs.select(to_utf8_bytes("text").alias("text"))
    partial_counts = map_batches(texts, _count_lines, "high long, low long, n long")
    counts = materialize(
        partial_counts.groupBy("high", "low").agg(F.sum("n").alias("n"))
    )
    n_lines, n_indexed = counts.agg(
        count("*"), count_if(col("n") >= min_documents)
    ).first()
    if n_lines <= max_lines:
        n_indexed, min_documents = n_lines, 1
    n_shards = max(math.ceil(n_indexed / lines_per_shard), 1)
    fingerprint_bytes = 8 if min_documents > 1 else 2

    indexed = counts.filter(col("n") >= min_documents)
    sharded = indexed.withColumn("shard", pmod("high", lit(n_shards))).groupBy("shard")
    schema = ", ".join(
        ["shard long", *(f"{name} binary" for name in CountShard.COLUMNS)]
    )
    shards = sharded.applyInArrow(
        lambda group: _build_shard(group, fingerprint_bytes), schema
    )
    return LineIndex(rematerialize(counts, shards), n_shards, min_documents)


def clean_lines(
    docs: DataFrame,
    min_documents: int = 10,
    index: LineIndex | None = None,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Drop every line whose key occurs in at least `min_documents` documents.

    Returns each input row as the struct `doc`, with `n_lines`, the zero-based `dropped` line
    numbers, and the remaining `text`. By default, `index` is built from `docs`, with rare lines
    pruned if they might make it too large to broadcast.

    An index of up to `max_broadcast_bytes` is broadcast. For a larger index, line hashes are
    shuffled to the matching shards instead. Both strategies produce the same result.
    """
    if min_documents < 1:
        raise ValueError("min_documents must be at least 1")
    max_lines = max_broadcast_bytes // _MAX_BYTES_PER_LINE
    index = index or index_lines(docs, min_documents=min_documents, max_lines=max_lines)
    if min_documents < index.min_documents:
        raise ValueError(
            f"The index lacks the lines of fewer than {index.min_documents} documents"
        )
    probe = (
        _probe_with_broadcast
        if index.size() <= max_broadcast_bytes
        else _probe_with_shuffle
    )
    probed = probe(docs, index, min_documents)
    probed = probed.withColumn("lines", split(coalesce("doc.text", lit("")), "\n"))
    retained_indices = array_except(sequence(lit(0), F.size("lines") - 1), "dropped")
    text = array_join(transform(retained_indices, lambda i: get("lines", i)), "\n")
    return probed.select(
        "doc", F.size("lines").alias("n_lines"), "dropped", text.alias("text")
    )


def drop_common_lines(docs: DataFrame, min_documents: int = 10) -> DataFrame:
    """Return all rows of `docs` with common lines removed from `text`. Null text stays null."""
    text = when(isnotnull("doc.text"), col("text"))
    cleaned = col("doc").withField("text", text).alias("doc")
    return clean_lines(docs, min_documents).select(cleaned).select("doc.*")


class _Lines(NamedTuple):
    """The text index, line number and key hash of each non-blank line in a batch of texts."""

    owners: np.ndarray
    numbers: np.ndarray
    hashes: np.ndarray

    @classmethod
    def of(cls, texts: Sequence[bytes]) -> "_Lines":
        text_indices = []
        line_numbers = []
        digests = bytearray()
        for text_index, text in enumerate(texts):
            for line_number, line in enumerate(text.lower().split(b"\n")):
                if key := line.strip():
                    text_indices.append(text_index)
                    line_numbers.append(line_number)
                    digests += xxh3_128_digest(key)
        hashes = np.frombuffer(digests, "<u8").reshape(-1, 2)
        return cls(
            np.array(text_indices, np.int32), np.array(line_numbers, np.int32), hashes
        )

    def columns(self) -> dict[str, np.ndarray]:
        high, low = self.hashes.view(np.int64).T
        return {"high": high, "low": low}


def _hashes(rows: pa.Table | pa.RecordBatch) -> np.ndarray:
    return np.column_stack([rows["high"].to_numpy(), rows["low"].to_numpy()]).view(
        np.uint64
    )


def _count_lines(batches: Batches) -> Batches:
    for batch in batches:
        for texts in iter_text_slices(batch["text"], _SLICE_BYTES):
            lines = _Lines.of(texts)
            occurrences = pa.table({**lines.columns(), "n": lines.owners})
            grouped = occurrences.group_by(["high", "low"], use_threads=False)
            counts = grouped.aggregate([("n", "count_distinct")])
            yield from counts.rename_columns({"n_count_distinct": "n"}).to_batches()


def _build_shard(counts: pa.Table, fingerprint_bytes: int) -> pa.Table:
    shard = CountShard.build(_hashes(counts), counts["n"].to_numpy(), fingerprint_bytes)
    return pa.Table.from_pylist(
        [{"shard": counts["shard"][0].as_py(), **shard.to_row()}]
    )


def _probe_with_broadcast(
    docs: DataFrame, index: LineIndex, min_documents: int
) -> DataFrame:
    shards = {
        row.shard: CountShard.from_row(row.asDict()) for row in index.shards.collect()
    }
    broadcast_shards = docs.sparkSession.sparkContext.broadcast(shards)
    n_shards = index.n_shards

    def find_common_lines(texts: list[bytes]) -> pa.Array:
        lines = _Lines.of(texts)
        shard_ids = lines.columns()["high"] % n_shards
        is_common = np.zeros(len(shard_ids), bool)
        for shard_id in broadcast_shards.value.keys() & set(shard_ids.tolist()):
            indices = np.flatnonzero(shard_ids == shard_id)
            is_common[indices] = (
                broadcast_shards.value[shard_id].probe(lines.hashes[indices])
                >= min_documents
            )
        offsets = np.searchsorted(lines.owners[is_common], np.arange(len(texts) + 1))
        return pa.ListArray.from_arrays(
            offsets.astype(np.int32), lines.numbers[is_common]
        )

    dropped = map_texts("doc.text", find_common_lines, "array<int>")
    return docs.select(struct("*").alias("doc")).withColumn("dropped", dropped)


def _probe_with_shuffle(
    docs: DataFrame, index: LineIndex, min_documents: int
) -> DataFrame:
    """Co-partition shards and probes so each task loads a shard and then streams its probes.

    Shards skewed by a very common line are salted across tasks, each receiving a copy of the shard.
    """
    texts = docs.select(
        document_key().alias("key"), to_utf8_bytes("text").alias("text")
    )
    probes = map_batches(
        texts, _generate_probes, "key string, number int, high long, low long"
    )
    probes = materialize(probes.withColumn("shard", pmod("high", lit(index.n_shards))))
    hot_keys = HotKeys.of(probes, "shard", "key")
    shard_replicas = hot_keys.route_copies(index.shards, ["shard"])
    combined = hot_keys.route(probes, ["shard"]).unionByName(
        shard_replicas, allowMissingColumns=True
    )
    combined = combined.repartition(SALTED_KEY).sortWithinPartitions(
        "shard", isnull("bits")
    )

    matches = map_batches(
        combined,
        lambda batches: _resolve_probes(batches, min_documents),
        "key string, number int",
    )
    dropped = matches.groupBy("key").agg(
        sort_array(collect_set("number")).alias("dropped")
    )
    probed = lookup(with_keys(docs), dropped, ["key"], hot=hot_keys)
    return probed.select("doc", coalesce("dropped", array()).alias("dropped"))


def _generate_probes(batches: Batches) -> Batches:
    for batch in batches:
        row_offset = 0
        for texts in iter_text_slices(batch["text"], _SLICE_BYTES):
            lines = _Lines.of(texts)
            keys = batch["key"].take(lines.owners + row_offset)
            yield pa.record_batch(
                {"key": keys, "number": lines.numbers, **lines.columns()}
            )
            row_offset += len(texts)


def _resolve_probes(batches: Batches, min_documents: int) -> Batches:
    shard, shard_id = None, None
    for batch in batches:
        is_shard_row = batch["bits"].is_valid().to_numpy(zero_copy_only=False)
        starts = np.flatnonzero(is_shard_row | np.append(True, is_shard_row[:-1]))
        for start, end in zip(starts, [*starts[1:], len(batch)], strict=True):
            rows = batch[start:end]
            if is_shard_row[start]:
                shard = CountShard.from_row(rows.to_pylist()[0])
                shard_id = rows["shard"][0]
            elif shard:
                rows = rows.filter(
                    pc.equal(rows["shard"], shard_id)
                )  # Skip probes of empty shards.
                is_common = shard.probe(_hashes(rows)) >= min_documents
                yield rows.select(["key", "number"]).filter(is_common)
