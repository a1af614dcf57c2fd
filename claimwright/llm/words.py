"""Vectorised word splitting, hashing and counting for batches of texts, using NumPy.

A word is a sequence of bytes other than space, tab, line feed, vertical tab, form feed and carriage
return. ASCII letters are lowercased.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
from xxhash import xxh3_64_intdigest

_LOW_BYTE_MASKS = np.array([(1 << 8 * n_bytes) - 1 for n_bytes in range(9)], np.uint64)
_SHORT_WORD_BYTES = 32
_TERM_BITS = 52
_MAX_TERM_LENGTH = 15


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective hash of unsigned 64-bit integers."""
    values = (values ^ values >> 30) * 0xBF58476D1CE4E5B9
    values = (values ^ values >> 27) * 0x94D049BB133111EB
    return values ^ values >> 31


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the index ranges defined by `starts` and `lengths`."""
    return np.repeat(starts - (np.cumsum(lengths) - lengths), lengths) + np.arange(
        lengths.sum()
    )


class Terms(NamedTuple):
    """The distinct words of each text, ordered by text index. Lengths are capped at 15 bytes."""

    owners: np.ndarray
    hashes: np.ndarray
    counts: np.ndarray
    lengths: np.ndarray

    def weights(self) -> np.ndarray:
        """Return an integer-valued importance weight for each term.

        Term frequency is log-scaled. Word length is a proxy for inverse document frequency, so a
        weight depends only on its own text and stays valid as the corpus grows.
        """
        return np.rint(4 * (1 + np.log(self.counts))) * self.lengths**2


class Words:
    """Word offsets into `data` for a batch of texts, with each word's text index in `owners`."""

    def __init__(self, texts: Sequence[bytes]):
        self.data = b" ".join([b"", *texts, b" " * 8]).lower()
        self.bytes = np.frombuffer(self.data, np.uint8)
        is_whitespace = (self.bytes == 0x20) | (self.bytes - 0x09 <= 0x0D - 0x09)
        boundaries = np.flatnonzero(is_whitespace[1:] != is_whitespace[:-1]) + 1
        self.starts = boundaries[::2]
        self.ends = boundaries[1::2]
        self.lengths = self.ends - self.starts
        text_ends = np.cumsum([len(text) + 1 for text in texts])
        self.per_text = np.diff(np.searchsorted(self.starts, text_ends), prepend=0)
        self.owners = np.repeat(np.arange(len(texts)), self.per_text)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word. Short words are hashed in bulk, 8 bytes at a time."""
        blocks = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))
        first_block = blocks[self.starts] & _LOW_BYTE_MASKS.take(
            self.lengths, mode="clip"
        )
        hashes = splitmix64(
            first_block + self.lengths.astype(np.uint64) * 0x9E3779B97F4A7C15
        )
        pending = np.flatnonzero(self.lengths > 8)
        for offset in range(8, _SHORT_WORD_BYTES, 8):
            remaining = self.lengths[pending] - offset
            block = blocks[self.starts[pending] + offset] & _LOW_BYTE_MASKS.take(
                remaining, mode="clip"
            )
            hashes[pending] = splitmix64(hashes[pending] ^ block)
            pending = pending[remaining > 8]
        for i in pending:
            hashes[i] = xxh3_64_intdigest(self.data[self.starts[i] : self.ends[i]])
        return hashes

    def terms(self) -> Terms:
        """Compute term frequencies for each text with a single sort of bit-packed keys."""
        if len(self.per_text) > 1 << 64 - _TERM_BITS:
            raise ValueError("Too many texts for one slice")
        lengths = np.minimum(self.lengths, _MAX_TERM_LENGTH).astype(np.uint64)
        term_keys = self.hashes() >> 64 - _TERM_BITS + 4 << 4 | lengths
        keys = self.owners.astype(np.uint64) << _TERM_BITS | term_keys
        keys, counts = np.unique(keys, return_counts=True)
        return Terms(
            owners=(keys >> _TERM_BITS).astype(np.int64),
            hashes=splitmix64(keys & (1 << _TERM_BITS) - 1),
            counts=counts,
            lengths=(keys & _MAX_TERM_LENGTH).astype(np.int64),
        )
