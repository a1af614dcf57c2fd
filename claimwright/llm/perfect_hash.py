"""A count table shard that uses a minimal perfect hash and two arrays instead of storing keys.

The hash is a cascade of bit arrays (Limasset et al., "Fast and scalable minimal perfect hashing
for massive key sets", 2017). At each level, a key without a collision sets its bit, and colliding
keys move on to the next level. A key's slot is its rank: the number of set bits before its own.

Keys are 128-bit hashes, passed as an (n, 2) array of unsigned 64-bit integers.
"""

from dataclasses import dataclass
from functools import cached_property

import numpy as np

from claimwright.llm.words import splitmix64

_POSITIONS_PER_KEY = 2


@dataclass
class PerfectHash:
    """Minimal perfect hash that maps n keys one-to-one to 0..n-1, using about 3.3 bits per key."""

    bits: np.ndarray
    level_sizes: np.ndarray

    @classmethod
    def build(cls, keys: np.ndarray) -> "PerfectHash":
        """Build a minimal perfect hash from distinct keys."""
        levels = []
        while len(keys):
            if len(levels) == 256:
                raise ValueError("The keys of a perfect hash must be distinct")
            size = -(-_POSITIONS_PER_KEY * len(keys) // 64) * 64
            positions = _positions(keys, len(levels), size)
            is_unique = np.bincount(positions, minlength=size) == 1
            levels.append(is_unique)
            keys = keys[~is_unique[positions]]
        bits = np.packbits(
            np.concatenate([np.zeros(0, bool), *levels]), bitorder="little"
        )
        return cls(bits.view("<u8"), np.array([len(level) for level in levels], "<i8"))

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """Return the slot of each key. Unknown keys map to an arbitrary slot or -1."""
        slots = np.full(len(keys), -1)
        pending = np.arange(len(keys))
        offset = 0
        for level, size in enumerate(self.level_sizes.tolist()):
            word, bit = np.divmod(offset + _positions(keys[pending], level, size), 64)
            prefix_bits = self.bits[word] << (63 - bit).astype(np.uint64)
            is_set = prefix_bits >> 63 == 1
            slots[pending[is_set]] = (
                self._ranks[word] + np.bitwise_count(prefix_bits) - 1
            )[is_set]
            pending, offset = pending[~is_set], offset + size
            if not len(pending):
                break
        return slots

    @cached_property
    def _ranks(self) -> np.ndarray:
        popcounts = np.bitwise_count(self.bits).astype(np.int64)
        return np.cumsum(popcounts) - popcounts


@dataclass
class CountShard:
    """Key-to-count lookup. A b-bit fingerprint per slot bounds the false positive rate at 1/2^b."""

    slot_of: PerfectHash
    fingerprints: np.ndarray
    counts: np.ndarray

    COLUMNS = ("bits", "level_sizes", "fingerprints", "counts")

    @classmethod
    def build(
        cls, keys: np.ndarray, counts: np.ndarray, check_bytes: int = 2
    ) -> "CountShard":
        """Build a shard from one or more distinct keys, using `check_bytes` per fingerprint.

        Counts are stored in the narrowest unsigned type that fits the largest count.
        """
        perfect_hash = PerfectHash.build(keys)
        slot_order = np.argsort(perfect_hash.slots(keys))
        count_bytes = np.min_scalar_type(counts.max()).itemsize
        fingerprints = _fingerprints(keys[slot_order], check_bytes)
        return cls(
            perfect_hash, fingerprints, counts[slot_order].astype(f"<u{count_bytes}")
        )

    @classmethod
    def from_row(cls, row: dict[str, bytes]) -> "CountShard":
        """Deserialize a shard written by `to_row`."""
        bits, level_sizes, *buffers = (row[name] for name in cls.COLUMNS)
        perfect_hash = PerfectHash(
            np.frombuffer(bits, "<u8"), np.frombuffer(level_sizes, "<i8")
        )
        n_keys = int(np.bitwise_count(perfect_hash.bits).sum())
        return cls(
            perfect_hash,
            *(np.frombuffer(buf, f"<u{len(buf) // n_keys}") for buf in buffers),
        )

    def to_row(self) -> dict[str, bytes]:
        """Serialize the shard's arrays to binary values keyed by `COLUMNS`."""
        arrays = (
            self.slot_of.bits,
            self.slot_of.level_sizes,
            self.fingerprints,
            self.counts,
        )
        return {
            name: array.tobytes()
            for name, array in zip(self.COLUMNS, arrays, strict=True)
        }

    def probe(self, keys: np.ndarray) -> np.ndarray:
        """Look up the count of each key. Unknown keys return 0, except for false positives."""
        slots = self.slot_of.slots(keys)
        expected = _fingerprints(keys, self.fingerprints.itemsize)
        is_match = (slots >= 0) & (self.fingerprints[slots] == expected)
        return np.where(is_match, self.counts[slots], 0).astype(np.int64)


def _positions(keys: np.ndarray, level: int, size: int) -> np.ndarray:
    return (splitmix64(splitmix64(keys[:, 0] + level) ^ keys[:, 1]) % size).astype(
        np.int64
    )


def _fingerprints(keys: np.ndarray, n_bytes: int) -> np.ndarray:
    return (keys[:, 1] >> 64 - 8 * n_bytes).astype(f"<u{n_bytes}")
