"""Encode whole texts as token ids using a `tokenizers` vocabulary file.

A byte-level tokenizer never merges a word with the preceding word or with trailing punctuation.
Texts are split into segments at these boundaries, and only segments missing from the worker's cache
are tokenized. This gives the same ids as the unsplit text, in a fraction of the time and memory.
"""

import json
import os
import string
from collections.abc import Sequence
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

DEFAULT_VOCABULARY = "byte_bpe_50k.json"

_TOKEN_IDS_TYPE = pa.list_(pa.uint32())
_SEGMENTS_PER_CALL = 4096
_MAX_CACHE_BYTES = 48 << 20

_BEFORE, _BETWEEN = 1, 2
_SPACES, _MARKS = b" \t\n", b'.,;:!?)"'
# UTF-8 lead bytes of the non-ASCII whitespace characters.
_UNICODE_SPACE_LEAD_BYTES = [0xC2, 0xE1, 0xE2, 0xE3]


def read_vocabulary(path: str | None = None) -> str:
    """Read a vocabulary file, defaulting to `DEFAULT_VOCABULARY` in `$TOKENIZER_DIR`."""
    file = Path(path) if path else Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
    return file.read_text(encoding="utf-8")


class Encoder:
    """A tokenizer with a size-bounded cache of encoded text segments."""

    def __init__(self, vocabulary: str, memory_bytes: int = _MAX_CACHE_BYTES):
        self._tokenizer = Tokenizer.from_str(vocabulary)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._cuts = _build_safe_split_table(json.loads(vocabulary))
        self._memory_bytes = memory_bytes
        self._known = pa.array([], pa.large_binary())
        self._known_ids = pa.array([], _TOKEN_IDS_TYPE)

    def encode(self, texts: Sequence[bytes]) -> list[np.ndarray]:
        """Return the token ids of each text, without adding special tokens."""
        data = b"".join(texts)
        byte_values = np.frombuffer(data, np.uint8)
        text_offsets = np.cumsum([0, *map(len, texts)])
        is_split = np.zeros(len(data) + 1, bool)
        split_types = self._cuts.take(
            byte_values[:-1].astype(np.uint16) << 8 | byte_values[1:]
        )
        is_split[:-2] = split_types == _BEFORE
        is_split[1:-1] |= split_types == _BETWEEN
        is_split[text_offsets - 1] = (
            False  # The byte pair at the end of a text spans two texts.
        )
        is_split[text_offsets] = True
        split_offsets = np.flatnonzero(is_split)

        buffers = [None, pa.py_buffer(split_offsets), pa.py_buffer(data)]
        segments = pa.Array.from_buffers(
            pa.large_binary(), len(split_offsets) - 1, buffers
        )
        segments = segments.dictionary_encode()
        ids = self._recall(segments.dictionary).take(segments.indices)
        id_offsets = ids.offsets.to_numpy()[
            np.searchsorted(split_offsets, text_offsets)
        ]
        return np.split(ids.values.to_numpy(), id_offsets[1:-1])

    def _recall(self, segments: pa.Array) -> pa.ListArray:
        """Return the token ids of distinct segments, tokenizing any cache misses.

        When the cache exceeds its size limit, all entries except this call's hits are evicted.
        """
        segment_indexes = pc.index_in(self._known, segments).fill_null(-1).to_numpy()
        hits = np.flatnonzero(segment_indexes >= 0)
        cache_indexes = np.full(len(segments), -1)
        cache_indexes[segment_indexes[hits]] = hits
        misses = segments.filter(cache_indexes < 0)
        cache_indexes[cache_indexes < 0] = len(self._known) + np.arange(len(misses))

        self._known = pa.concat_arrays([self._known, misses])
        self._known_ids = pa.concat_arrays([self._known_ids, *self._tokenize(misses)])
        ids = self._known_ids.take(cache_indexes)
        if self._known.nbytes + self._known_ids.nbytes > self._memory_bytes:
            self._known, self._known_ids = self._known.take(hits), self._known_ids.take(
                hits
            )
        pa.default_memory_pool().release_unused()
        return ids

    def _tokenize(self, segments: pa.Array) -> list[pa.ListArray]:
        id_chunks = []
        for start in range(0, len(segments), _SEGMENTS_PER_CALL):
            chunk = segments.slice(start, _SEGMENTS_PER_CALL).to_pylist()
            strings = [segment.decode(errors="replace") for segment in chunk]
            encodings = self._tokenizer.encode_batch_fast(
                strings, add_special_tokens=False
            )
            id_chunks.append(
                pa.array([encoding.ids for encoding in encodings], _TOKEN_IDS_TYPE)
            )
        return id_chunks


@lru_cache(maxsize=1)
def worker_encoder(vocabulary: str) -> Encoder:
    """Return the encoder shared by all tasks in a worker process, single-threaded by default."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return Encoder(vocabulary)


def _build_safe_split_table(config: dict) -> np.ndarray:
    """Build a lookup table of the byte pairs that are safe to split `_BEFORE` or `_BETWEEN`."""
    pre_tokenizer = config["pre_tokenizer"] or {}
    added_tokens = [token["content"].encode() for token in config["added_tokens"]]
    split_table = np.zeros((256, 256), np.uint8)
    if (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and config["normalizer"] is None
        and not any(
            token["rstrip"] or token["single_word"] for token in config["added_tokens"]
        )
        and set(b"".join(added_tokens)).isdisjoint(_SPACES + _MARKS)
    ):
        split_table[list(_SPACES), 0x21:] = _BEFORE
        split_table[
            :, _UNICODE_SPACE_LEAD_BYTES + [token[0] for token in added_tokens]
        ] = 0
        split_table[np.ix_(list(string.ascii_letters.encode()), list(_MARKS))] = (
            _BETWEEN
        )
    return split_table.ravel()
