"""Language identification with bit-sliced Bloom filters of character n-grams.

Each language has a Bloom filter of its characteristic n-grams. The filters share hash functions
and are stored with one bit per language in each slot, so ANDing an n-gram's slots gives a bitmask
of the languages that contain it. A text's hits are counted per language and corrected for expected
false positives, and the highest-scoring language is selected.

Texts are never truncated. Rows are classified independently, so duplicate rows get the same
prediction and null ids have no effect. Other columns pass through regardless of their names, and
empty input produces empty output.
"""

import sys
import unicodedata
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, struct

from claimwright.llm.tasks import (
    Batches,
    chunk_by_size,
    map_batches,
    map_texts,
    tree_reduce_arrays,
    iter_text_slices,
    to_utf8_bytes,
)
from claimwright.llm.words import splitmix64
from claimwright.storage import materialize, release

UNDETERMINED = "und"
MAX_LANGUAGES = 4096

# Odd multipliers: one for the rolling n-gram hash, the others to map hashes to filter slots.
_ROLLING_HASH_MULTIPLIER = 0x9E3779B97F4A7C15
_PROBES = (0xBF58476D1CE4E5B9, 0x94D049BB133111EB)
_SLOTS_PER_GRAM = 16
_WINDOW_CHARS = 1 << 16
_GRAMS_PER_COUNT = 1 << 21
_SPACE, _TEXT_END = 0x20, 0
_BITS = (
    np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little")
    * 1.0
)


@dataclass(frozen=True)
class LanguageFilters:
    """Bloom filters for all `languages`: bit b of `planes[p, slot]` belongs to language 8p + b."""

    languages: Sequence[str]
    orders: Sequence[int]
    planes: np.ndarray
    false_positive_rates: np.ndarray

    def predict(self, text: Column | str) -> Column:
        """Return a struct column with the most likely `lang` of the full text and its `score`.

        The score is the estimated fraction of the text's n-grams found in the language. Ties go to
        the language that sorts first. The result is `und` with score 0 if the text is null or has
        no letters, or if no languages were learned.
        """
        broadcast = SparkSession.active().sparkContext.broadcast(self)
        return map_texts(
            text,
            lambda texts: broadcast.value._decide(texts),
            "lang string, score double",
        )

    def shares(self, texts: Sequence[bytes]) -> np.ndarray:
        """Return the n-gram hit rate per text and language, corrected for false positives."""
        mask_counts = np.zeros((len(self.planes), len(texts) * 256))
        for hashes, text_indices in ngrams(texts, self.orders):
            first_slots, second_slots = _slots(hashes, self.planes.shape[1])
            for plane, plane_counts in zip(self.planes, mask_counts, strict=True):
                masks = plane.take(first_slots) & plane.take(second_slots)
                plane_counts += np.bincount(
                    text_indices * 256 + masks, minlength=len(plane_counts)
                )
        mask_counts = mask_counts.reshape(len(self.planes), len(texts), 256)
        hits = np.hstack(mask_counts @ _BITS)[:, : len(self.languages)]
        hit_rates = hits / np.maximum(mask_counts[0].sum(axis=1, keepdims=True), 1)
        return (hit_rates - self.false_positive_rates) / np.maximum(
            1 - self.false_positive_rates, 1e-9
        )

    def _decide(self, texts: Sequence[bytes]) -> pa.Array:
        langs = np.full(len(texts), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        if self.languages:
            has_letters = [
                any(map(str.isalpha, text.decode(errors="replace"))) for text in texts
            ]
            hit_rates = self.shares(texts)[has_letters]
            langs[has_letters] = np.array(self.languages, object)[
                hit_rates.argmax(axis=1)
            ]
            scores[has_letters] = hit_rates.max(axis=1).clip(0, 1)
        return pa.StructArray.from_arrays(
            [pa.array(langs, pa.string()), scores], ["lang", "score"]
        )


def learn_languages(
    docs: DataFrame,
    orders: Sequence[int] = (3, 5),
    min_relative_rate: float = 0.25,
    max_bytes: int = 64 << 20,
) -> LanguageFilters:
    """Build Bloom filters from the full `text` of all rows with a `lang`, including duplicates.

    An n-gram is added to a language's filter if its frequency there is at least `min_relative_rate`
    times its highest frequency in any language, which excludes quotations and label noise. The
    filters never exceed `max_bytes`; extra n-grams raise the measured false positive rates instead.
    A language with more n-grams than slots would saturate its filter and never match, so it keeps
    only n-grams with a frequency of at least 1 / n_slots, which always fit.
    """
    labelled = docs.filter(isnotnull("lang")).select(
        "lang", to_utf8_bytes("text").alias("text")
    )
    schema = "lang string, gram long, n long"
    partial_counts = map_batches(
        labelled, lambda batches: _count_ngrams(batches, orders), schema
    )
    counts = materialize(
        partial_counts.groupBy("gram", "lang").agg(F.sum("n").alias("n"))
    )
    totals = counts.groupBy("lang").agg(
        F.sum("n").alias("n"), count("*").alias("grams")
    )
    totals = totals.orderBy("lang").limit(MAX_LANGUAGES + 1).collect()
    if len(totals) > MAX_LANGUAGES:
        raise ValueError(f"The column lang has more than {MAX_LANGUAGES} values")
    if not totals:
        return LanguageFilters([], orders, np.zeros((1, 2), np.uint8), np.zeros(0))

    n_planes = (len(totals) + 7) // 8
    target_slots = 2 * _SLOTS_PER_GRAM * max(row.grams for row in totals)
    n_slots = 1 << max(min(target_slots, max_bytes // n_planes).bit_length() - 1, 1)
    shape = n_planes, n_slots

    language_stats = docs.sparkSession.createDataFrame(
        [
            (row.lang, bit, row.n, row.grams <= n_slots)
            for bit, row in enumerate(totals)
        ],
        "lang string, bit int, total long, all_fit boolean",
    )
    frequency = col("n") / col("total")
    entries = (
        counts.join(F.broadcast(language_stats), "lang")
        .withColumn(
            "relative", frequency / F.max(frequency).over(Window.partitionBy("gram"))
        )
        .filter(col("relative") >= min_relative_rate)
        .filter(col("all_fit") | (frequency >= 1 / n_slots))
        .select("gram", "bit")
    )
    planes = tree_reduce_arrays(
        entries,
        lambda batches: [_build_filter_planes(batches, shape)],
        np.bitwise_or,
        np.uint8,
    )
    release(counts)
    planes = np.zeros(shape, np.uint8) if planes is None else planes.reshape(shape)
    bits_set = [
        np.count_nonzero(planes[bit // 8] & 1 << bit % 8) for bit in range(len(totals))
    ]
    false_positive_rates = (np.array(bits_set) / shape[1]) ** len(_PROBES)
    return LanguageFilters(
        [row.lang for row in totals], orders, planes, false_positive_rates
    )


def filter_by_language_score(
    docs: DataFrame, filters: LanguageFilters, min_score: float = 0.2
) -> DataFrame:
    """Keep rows with a detected language scoring at least `min_score`, and set `lang` to it."""
    scored = docs.select(
        struct("*").alias("doc"), filters.predict("text").alias("guess")
    )
    is_confident = (col("guess.lang") != UNDETERMINED) & (
        col("guess.score") >= min_score
    )
    relabelled = col("doc").withField("lang", col("guess.lang"))
    return scored.filter(is_confident).select(relabelled.alias("doc")).select("doc.*")


def ngrams(
    texts: Sequence[bytes], orders: Sequence[int]
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield all n-gram hashes and their source text indices in bounded-size chunks.

    Letters are lower-cased, and anything between or around words is normalised to a single space.
    """
    padded = [f" {text.decode(errors='replace')}  " for text in texts]
    code_points = np.frombuffer("".join(padded).encode("utf-32-le"), np.uint32)
    letters = _letter_table().take(code_points)
    letters[np.cumsum([len(text) for text in padded]) - 1] = _TEXT_END
    is_space = letters == _SPACE
    letters = letters[np.append(True, ~(is_space[1:] & is_space[:-1]))]
    lengths = np.diff(np.flatnonzero(letters == _TEXT_END), prepend=-1)
    text_indices = np.repeat(np.arange(len(texts), dtype=np.int32), lengths)

    for start in range(0, len(letters), _WINDOW_CHARS):
        window = letters[start : start + _WINDOW_CHARS + max(orders) - 1]
        char_hashes = splitmix64(window.astype(np.uint64))
        is_text = window != _TEXT_END
        hashes, is_valid = char_hashes, is_text
        for order in range(1, max(orders) + 1):
            if order in orders:
                positions = np.flatnonzero(is_valid[:_WINDOW_CHARS])
                yield hashes.take(positions), text_indices[start:].take(positions)
            hashes = hashes[:-1] * _ROLLING_HASH_MULTIPLIER + char_hashes[order:]
            is_valid = is_valid[:-1] & is_text[order:]


@cache
def _letter_table() -> np.ndarray:
    """Build a table mapping letters and combining marks to lower case, and all else to a space."""
    table = np.full(sys.maxunicode + 1, _SPACE, np.uint32)
    for char in filter(str.isprintable, map(chr, range(sys.maxunicode + 1))):
        if unicodedata.category(char)[0] in "LM":
            table[ord(char)] = ord(char.lower()[0])
    return table


def _slots(hashes: np.ndarray, n_slots: int) -> list[np.ndarray]:
    return [
        (hashes * probe >> 65 - n_slots.bit_length()).view(np.int64)
        for probe in _PROBES
    ]


def _count_ngrams(batches: Batches, orders: Sequence[int]) -> Batches:
    for batch in batches:
        for lang in batch["lang"].unique():
            texts = batch["text"].filter(pc.equal(batch["lang"], lang))
            hash_arrays = (
                hashes
                for part in iter_text_slices(texts)
                for hashes, _ in ngrams(part, orders)
            )
            for chunk in chunk_by_size(hash_arrays, len, _GRAMS_PER_COUNT):
                counts = pa.chunked_array(
                    [hashes.view(np.int64) for hashes in chunk]
                ).value_counts()
                columns = [pa.repeat(lang, len(counts)), *counts.flatten()]
                yield pa.record_batch(columns, ["lang", "gram", "n"])
                pa.default_memory_pool().release_unused()


def _build_filter_planes(batches: Batches, shape: tuple[int, int]) -> np.ndarray:
    planes = np.zeros(shape, np.uint8)
    for batch in batches:
        plane, bit = np.divmod(batch["bit"].to_numpy(), 8)
        for slots in _slots(batch["gram"].to_numpy().view(np.uint64), shape[1]):
            np.bitwise_or.at(planes, (plane, slots), (1 << bit).astype(np.uint8))
    return planes
