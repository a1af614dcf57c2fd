"""Locality-sensitive hash keys for 64-bit fingerprints, based on the binary Golay code.

The Golay code is a perfect code: every 23-bit word is within Hamming distance 3 of exactly one of
its 4,096 codewords. Decoding a word and its 23 neighbours gives one or six codeword indices. Two
words within distance 2 have a common neighbour and therefore share an index.

A fingerprint is split into three segments, and each key combines a codeword index from one segment
with exact-match bits from the others. By the pigeonhole principle, three differing bits leave two
cases:

* One segment matches exactly, and the next one (cyclically) differs in at most two bits.
* Each segment differs in one bit, so the second and third each have a half that matches exactly.

Covering every variant takes seven hash tables, with about 37 keys of 33 bits per fingerprint.
"""

from functools import cache
from itertools import combinations, product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from claimwright.llm.tasks import Batches, map_batches
from claimwright.llm.words import splitmix64

MAX_DISTANCE = 3

_WORD_BITS, _CHECK_BITS = 23, 11
_GENERATOR = 0b1100_0111_0101  # x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1
_NEIGHBOURS = np.array([0, *(1 << bit for bit in range(_WORD_BITS))], np.uint32)

_FIRST = range(0, 22)
_SECOND = range(22, 43)
_THIRD = range(43, 64)

# One entry per hash table: (bits to decode, bits that must match exactly).
_TABLES = [
    (_SECOND, _FIRST),
    (_THIRD, _SECOND),
    (_FIRST, _THIRD),
    *(
        (_FIRST, [*second_bits, *third_bits])
        for second_bits, third_bits in product(
            (_SECOND[:10], _SECOND[10:]), (_THIRD[:11], _THIRD[11:])
        )
    ),
]


def golay_keys(fingerprints: DataFrame) -> DataFrame:
    """Return (`fingerprint`, `bucket`) rows; fingerprints within distance 3 share a bucket."""

    def explode_buckets(batches: Batches) -> Batches:
        for batch in batches:
            row_indices, keys = fuzzy_keys(
                batch["fingerprint"].to_numpy().view(np.uint64)
            )
            yield batch.take(row_indices).append_column(
                "bucket", pa.array(keys.view(np.int64))
            )

    return map_batches(
        fingerprints.select("fingerprint"),
        explode_buckets,
        "fingerprint long, bucket long",
    )


def fuzzy_keys(fingerprints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return parallel arrays of fingerprint row indices and their bucket keys."""
    row_indices, keys = [], []
    for table_idx, (segment, exact_bits) in enumerate(_TABLES):
        words = (fingerprints >> segment.start & (1 << len(segment)) - 1).astype(
            np.uint32
        )
        row_idx, codeword_idx = nearby_codewords(words)
        masked = fingerprints[row_idx] & sum(1 << bit for bit in exact_bits)
        row_indices.append(row_idx)
        keys.append(
            splitmix64(masked | codeword_idx.astype(np.uint64) << segment.start)
            + table_idx
        )
    return np.concatenate(row_indices), np.concatenate(keys)


def nearby_codewords(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Decode words and their neighbours; return word positions and distinct codeword indices."""
    syndromes = _syndromes(words)[:, None] ^ _syndromes(_NEIGHBOURS)
    indices = np.sort(
        (words[:, None] ^ _NEIGHBOURS ^ _error_patterns()[syndromes]) >> _CHECK_BITS
    )
    is_distinct = np.diff(indices.astype(np.int32), prepend=-1) != 0
    return np.nonzero(is_distinct)[0], indices[is_distinct]


def _syndromes(words: np.ndarray) -> np.ndarray:
    """Return each word's syndrome: its remainder modulo the generator polynomial."""
    for bit in reversed(range(_CHECK_BITS, _WORD_BITS)):
        words = words ^ (words >> bit & 1) * (_GENERATOR << bit - _CHECK_BITS)
    return words


@cache
def _error_patterns() -> np.ndarray:
    """Build a lookup table from each syndrome to its unique error pattern of at most three bits."""
    error_bits = (
        bits for count in range(4) for bits in combinations(range(_WORD_BITS), count)
    )
    patterns = np.array(
        [sum(1 << bit for bit in bits) for bits in error_bits], np.uint32
    )
    return patterns[np.argsort(_syndromes(patterns))]
