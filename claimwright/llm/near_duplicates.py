"""Detect near-duplicate documents using SimHash over word shingles and Golay-code blocking keys.

A text shorter than the shingle size forms a single shingle. Null or blank text has fingerprint 0
and is matched like any other text. Grouping shuffles only fingerprints, not document text.

Texts are never truncated, and a tied SimHash bit is set to 0. Other columns never cause name
collisions, and empty input produces empty output.
"""

from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, struct, to_json
from xxhash import xxh64_intdigest

from claimwright.llm.documents import document_key, with_keys
from claimwright.llm.golay import MAX_DISTANCE, golay_keys
from claimwright.llm.hamming import group_fingerprints
from claimwright.llm.simhash import compute_fingerprints
from claimwright.llm.tasks import map_texts
from claimwright.llm.words import Words, concat_ranges
from claimwright.storage import materialize

_SEED = 42


def shingle_fingerprint(text: Column | str, shingle_words: int = 3) -> Column:
    """Compute SimHash as the bitwise majority of XXH64 shingle hashes, including duplicates."""
    if shingle_words < 1:
        raise ValueError("A shingle needs at least one word")
    return map_texts(text, lambda texts: _fingerprints(texts, shingle_words), "long")


def find_near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Return `doc_id`, `fingerprint` and `component_id` for every row, including duplicates.

    Documents are linked if their fingerprints are within Hamming distance `max_distance`. Each
    connected component is labelled with its smallest non-null `doc_id`.
    """
    grouped = _group_documents(docs, col("doc_id"), shingle_words, max_distance)
    renamed = grouped.withColumnsRenamed({"rank": "doc_id", "leader": "component_id"})
    return renamed.select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Keep exactly one row per group, the one with the smallest `doc_id`, with all its columns.

    Null IDs sort last. Ties on ID and text are broken by sorting the remaining columns as JSON, so
    the result is deterministic regardless of row order or task retries.
    """
    rank = struct(
        isnull("doc_id").alias("has_no_id"), "doc_id", document_key().alias("key")
    )
    grouped = _group_documents(docs, rank, shingle_words, max_distance)
    canonical_keys = (
        grouped.filter("rank.key = leader.key").select("rank.key").distinct()
    )
    tiebreaker = to_json(col("doc").dropFields("text"))
    # Spark partially deduplicates rows before the shuffle, and the join reuses that partitioning.
    row_number = F.row_number().over(Window.partitionBy("key").orderBy(tiebreaker))
    deduplicated = with_keys(docs).withColumn("copy", row_number).filter("copy = 1")
    return deduplicated.join(canonical_keys, "key", "left_semi").select("doc.*")


def _group_documents(
    docs: DataFrame, rank: Column, shingle_words: int, max_distance: int
) -> DataFrame:
    if not 0 <= max_distance <= MAX_DISTANCE:
        raise ValueError(f"Golay keys cover distances from 0 to {MAX_DISTANCE} bits")
    fingerprint = shingle_fingerprint("text", shingle_words)
    fingerprints = materialize(
        docs.select(rank.alias("rank"), fingerprint.alias("fingerprint"))
    )
    return group_fingerprints(fingerprints, golay_keys, max_distance, "rank")


def _fingerprints(texts: list[bytes], shingle_words: int) -> pa.Array:
    words = Words([b" ".join(text.split()) for text in texts])
    widths = np.minimum(words.per_text, shingle_words)
    n_shingles = np.where(widths > 0, words.per_text - widths + 1, 0)
    word_offsets = concat_ranges(np.cumsum(words.per_text) - words.per_text, n_shingles)
    text_indices = words.owners[word_offsets]
    starts = words.starts[word_offsets]
    ends = words.ends[word_offsets + widths[text_indices] - 1]
    shingles = map(
        words.data.__getitem__, map(slice, memoryview(starts), memoryview(ends))
    )
    hashes = np.fromiter(
        map(xxh64_intdigest, shingles, repeat(_SEED)), np.uint64, len(word_offsets)
    )
    return compute_fingerprints(hashes, text_indices, len(texts))
