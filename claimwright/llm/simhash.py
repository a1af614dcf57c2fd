"""SimHash document fingerprints and near-duplicate search using permuted block tables.

For each of the 64 bits, a term adds its weight if its hash has that bit set and subtracts it
otherwise. Similar texts get fingerprints with a small Hamming distance (Charikar, 2002). To find
them, fingerprints are split into blocks. Two that differ in r bits differ in at most r blocks, so
they share a prefix in a table that puts the matching blocks first (Manku, Jain and Das Sarma,
"Detecting near-duplicates for web crawling", 2007).

Texts are never truncated, and a bit whose weights sum to zero is cleared. Duplicate rows belong to
the same cluster, and empty input produces an empty result.
"""

from collections.abc import Sequence
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    coalesce,
    col,
    explode,
    lit,
    lower,
    lpad,
    shiftleft,
    shiftrightunsigned,
    struct,
    xxhash64,
)

from claimwright.llm.hamming import KeyScheme, group_fingerprints
from claimwright.llm.tasks import map_texts
from claimwright.llm.words import Words
from claimwright.storage import materialize

# Lookup table by byte value: +1 for set bits and -1 for unset bits, least significant bit first.
_SIGNS = (np.arange(256)[:, None] >> np.arange(8) & 1) * 2.0 - 1


def fingerprint(text: Column | str) -> Column:
    """Compute the SimHash of all words in a text as a long, or 0 if it is null or has no words.

    Longer and repeated words have higher weights. Fingerprints do not depend on the corpus.
    """
    return map_texts(text, _compute_weighted_fingerprints, "long")


def fingerprint_similarity(left: Column, right: Column) -> Column:
    """Return the fraction of matching bits in two fingerprints; about 0.5 for unrelated texts."""
    return 1 - bit_count(left.bitwiseXOR(right)) / 64


def to_hex(fingerprint_col: Column | str) -> Column:
    """Format a fingerprint as 16 lowercase hexadecimal digits."""
    return lpad(lower(F.hex(fingerprint_col)), 16, "0")


def cluster_near_duplicates(
    df: DataFrame, radius: int = 3, key_blocks: int = 3
) -> DataFrame:
    """Set `class_id` to the smallest `doc_id` in each row's connected component.

    Rows are connected if their `fingerprint` values are within Hamming distance `radius`. Null
    fingerprints are treated as 0, and null ids are ignored when choosing the `class_id`. All rows
    and other columns are preserved.
    """
    fingerprint_col = coalesce("fingerprint", lit(0)).alias("fingerprint")
    inputs = materialize(df.select("doc_id", fingerprint_col, struct("*").alias("row")))
    grouped = group_fingerprints(
        inputs, build_permuted_tables(radius, key_blocks), radius, "doc_id"
    )
    row_with_class_id = col("row").withField("class_id", col("leader"))
    return grouped.select(row_with_class_id.alias("row")).select("row.*")


def build_permuted_tables(radius: int, key_blocks: int) -> KeyScheme:
    """Build a key scheme with one table per choice of `key_blocks` of `radius + key_blocks` blocks.

    More key blocks mean more tables and smaller buckets. Three key blocks at radius 3 give 20
    tables with keys of about 32 bits, which is suitable for billions of documents.
    """
    n_blocks = radius + key_blocks
    if radius < 0 or key_blocks < 1 or not 2 <= n_blocks <= 64:
        raise ValueError(
            "The radius and the key blocks must make between 2 and 64 blocks"
        )
    blocks = list(pairwise(64 * block // n_blocks for block in range(n_blocks + 1)))

    def build_key(prefix: Sequence[tuple[int, int]]) -> Column:
        key = lit(0).cast("long")
        for start, end in prefix:
            block = shiftrightunsigned("fingerprint", start).bitwiseAND(
                (1 << end - start) - 1
            )
            key = shiftleft(key, end - start).bitwiseOR(block)
        return key

    def assign_buckets(df: DataFrame) -> DataFrame:
        prefixes = enumerate(combinations(blocks, key_blocks))
        keys = array(
            *(xxhash64(lit(table), build_key(prefix)) for table, prefix in prefixes)
        )
        return df.select("fingerprint", explode(keys).alias("bucket"))

    return assign_buckets


def compute_fingerprints(
    hashes: np.ndarray,
    text_indexes: np.ndarray,
    n_texts: int,
    weights: np.ndarray | None = None,
) -> pa.Array:
    """Compute each text's SimHash, setting each bit by strict weighted majority of its hashes."""
    bits = np.empty((n_texts, 8, 8), bool)
    hash_bytes = hashes.astype("<u8").view(np.uint8).reshape(-1, 8)
    bin_offsets = text_indexes * 256
    for byte in range(8):
        histogram = np.bincount(
            bin_offsets + hash_bytes[:, byte], weights, n_texts * 256
        )
        bits[:, byte] = histogram.reshape(n_texts, 256) @ _SIGNS > 0
    return pa.array(np.packbits(bits, bitorder="little").view("<i8"))


def _compute_weighted_fingerprints(texts: list[bytes]) -> pa.Array:
    terms = Words(texts).terms()
    return compute_fingerprints(terms.hashes, terms.owners, len(texts), terms.weights())
