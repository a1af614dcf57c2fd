"""Score document quality with a factorisation machine.

The features are hashed words, structural text statistics, and hashed metadata. The model captures
all pairwise interactions, so it can learn, for example, that repetition is bad only in long texts.

Texts are never truncated. Duplicate rows get identical scores, other columns are ignored, and
empty input produces an empty result.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, avg, broadcast, col, lit, pmod, xxhash64

from claimwright.llm.factorization import FactorizationMachine, SparseRows
from claimwright.llm.tasks import Batches, map_batches, iter_text_slices, to_utf8_bytes
from claimwright.llm.words import Terms, Words, concat_ranges
from claimwright.operators.latest import latest_per_key
from claimwright.storage import materialize

_WORD_HASH_BUCKETS = 1 << 14
_METADATA_HASH_BUCKETS = 1 << 10
_N_STATISTICS, _BINS = 12, 10
_STATISTICS_OFFSET = _WORD_HASH_BUCKETS + _METADATA_HASH_BUCKETS
_N_FEATURES = _STATISTICS_OFFSET + _N_STATISTICS * (_BINS + 1)

_WORD_PENALTY, _OTHER_PENALTY = 3e-3, 3e-4
_EXAMPLE_SCHEMA = "doc_id long, label double, indexes binary, values binary"

# Uppercase letters, digits, sentence punctuation, other symbols, newlines, and non-ASCII bytes.
_BYTE_CLASSES = [
    bytes(range(0x41, 0x5B)),
    b"0123456789",
    b".,;:?'\"",
    b"!#$%&()*+-/<=>@[\\]^_`{|}~",
    b"\n",
    bytes(range(0x80, 0x100)),
]
_BYTE_CLASS_MATRIX = np.array(
    [[byte in chars for chars in _BYTE_CLASSES] for byte in range(256)], float
)


@dataclass(frozen=True)
class QualityModel:
    """A trained factorisation machine and the categorical `metadata` columns used with `text`."""

    machine: FactorizationMachine
    metadata: Sequence[Column | str]

    def score(self, docs: DataFrame) -> DataFrame:
        """Return each row's `doc_id` and `score`, the probability that its text is high quality.

        The full text is scored. Null text is treated as empty, and null metadata as its own category.
        """
        model_bc = docs.sparkSession.sparkContext.broadcast(self.machine)

        def score_batches(batches: Batches) -> Batches:
            for batch in batches:
                scores = [
                    model_bc.value.probabilities(rows)
                    for rows in _iter_feature_slices(batch)
                ]
                yield pa.record_batch(
                    {"doc_id": batch["doc_id"], "score": np.concatenate(scores)}
                )

        return map_batches(
            _select_inputs(docs, self.metadata),
            score_batches,
            "doc_id long, score double",
        )


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    metadata: Sequence[Column | str] = (),
    rank: int = 4,
    max_examples: int = 20_000,
) -> QualityModel:
    """Train a model on `docs` joined on `doc_id` to `labels`, whose `quality` is 0 or 1.

    Training runs in a single task, on the `max_examples` labelled documents with the lowest id
    hashes. Null ids and labels are skipped, multiple labels per id are averaged, and documents are
    deduplicated by id, keeping the text that sorts last. With no examples, every score is 0.5.
    """
    inputs = _select_inputs(docs, metadata)
    sampled_labels = (
        labels.groupBy("doc_id")
        .agg(avg("quality").alias("label"))
        .dropna()
        .join(inputs.select("doc_id").distinct(), "doc_id")
        .orderBy(xxhash64("doc_id"))
        .limit(max_examples)
    )
    examples = inputs.join(broadcast(materialize(sampled_labels)), "doc_id")
    examples = latest_per_key(examples, ["doc_id"], ["text", "metadata"])
    examples = map_batches(examples, _build_examples, _EXAMPLE_SCHEMA)
    train_df = examples.repartition(1).sortWithinPartitions("doc_id")
    results = map_batches(
        train_df, lambda batches: _fit(batches, rank), "weights binary"
    ).collect()
    weights = np.frombuffer(results[0].weights, np.float32) if results else None
    return QualityModel(FactorizationMachine(_N_FEATURES, rank, weights), metadata)


def features(texts: Sequence[bytes], metadata: np.ndarray) -> SparseRows:
    """Build sparse feature vectors from texts and their metadata hash buckets.

    Word features are L2-normalised. Each statistic is encoded as a value and as a one-hot bin.
    """
    words = Words(texts)
    terms = words.terms()
    tf_weights = 1 + np.log(terms.counts)
    tf_weights /= np.sqrt(np.bincount(terms.owners, tf_weights**2))[terms.owners]

    statistics = np.sqrt(_compute_text_statistics(texts, words, terms))
    stat_indexes = _STATISTICS_OFFSET + (_BINS + 1) * np.arange(_N_STATISTICS)
    bin_indexes = (
        stat_indexes + 1 + np.minimum(statistics * _BINS, _BINS - 1).astype(int)
    )
    category_indexes = np.hstack([bin_indexes, _WORD_HASH_BUCKETS + metadata])
    dense_indexes = np.hstack(
        [np.broadcast_to(stat_indexes, bin_indexes.shape), category_indexes]
    )
    dense_values = np.hstack([statistics, np.full(category_indexes.shape, 0.25)])

    n_terms = np.bincount(terms.owners, minlength=len(texts))
    n_dense = dense_indexes.shape[1]
    offsets = np.append(0, np.cumsum(n_terms + n_dense))
    rows = SparseRows(
        offsets, np.empty(offsets[-1], np.intp), np.empty(offsets[-1], np.float32)
    )
    word_pos = concat_ranges(offsets[:-1] + n_dense, n_terms)
    dense_pos = offsets[:-1, None] + np.arange(n_dense)
    rows.indexes[word_pos], rows.values[word_pos] = (
        terms.hashes % _WORD_HASH_BUCKETS,
        tf_weights,
    )
    rows.indexes[dense_pos], rows.values[dense_pos] = dense_indexes, dense_values
    return rows


def _compute_text_statistics(
    texts: Sequence[bytes], words: Words, terms: Terms
) -> np.ndarray:
    """Compute twelve structural statistics per text, each in the range [0, 1]."""

    def mean_per_word(
        text_indexes: np.ndarray, weights: np.ndarray | None = None
    ) -> np.ndarray:
        return np.bincount(text_indexes, weights, len(texts)) / np.maximum(
            words.per_text, 1
        )

    byte_arrays = (np.frombuffer(text, np.uint8) for text in texts)
    byte_counts = np.array([np.bincount(text, minlength=256) for text in byte_arrays])
    hashes = words.hashes()
    max_repeats = np.zeros(len(texts), np.int64)
    is_adjacent_repeat = (hashes[1:] == hashes[:-1]) & (
        words.owners[1:] == words.owners[:-1]
    )
    np.maximum.at(max_repeats, terms.owners, terms.counts - 1)
    return np.column_stack(
        [
            byte_counts
            @ _BYTE_CLASS_MATRIX
            / np.maximum(byte_counts.sum(axis=1, keepdims=True), 1),
            mean_per_word(terms.owners, terms.counts - 1),
            mean_per_word(np.arange(len(texts)), max_repeats),
            mean_per_word(words.owners[1:][is_adjacent_repeat]),
            mean_per_word(words.owners[words.lengths <= 3]),
            mean_per_word(words.owners[words.lengths >= 12]),
            np.minimum(np.log1p(words.per_text) / 12, 1) ** 2,
        ]
    )


def _select_inputs(docs: DataFrame, metadata: Sequence[Column | str]) -> DataFrame:
    hashes = (xxhash64(lit(i), column) for i, column in enumerate(metadata))
    buckets = array(
        *(pmod(hash_col, lit(_METADATA_HASH_BUCKETS)) for hash_col in hashes)
    )
    return docs.select(
        col("doc_id").cast("long"),
        to_utf8_bytes("text").alias("text"),
        buckets.cast("array<long>").alias("metadata"),
    )


def _iter_feature_slices(batch: pa.RecordBatch) -> Iterator[SparseRows]:
    metadata = batch["metadata"].flatten().to_numpy().reshape(len(batch), -1)
    offset = 0
    for texts in iter_text_slices(batch["text"]):
        yield features(texts, metadata[offset : offset + len(texts)])
        offset += len(texts)


def _build_examples(batches: Batches) -> Batches:
    """Build training examples, summing features in the same bucket to bound each example's size."""
    for batch in batches:
        indexes, values = [], []
        for rows in _iter_feature_slices(batch):
            for start, end in pairwise(rows.bounds):
                unique_indexes, inverse = np.unique(
                    rows.indexes[start:end], return_inverse=True
                )
                indexes.append(unique_indexes.astype(np.uint16).tobytes())
                sums = np.bincount(inverse, rows.values[start:end])
                values.append(sums.astype(np.float16).tobytes())
        passthrough_cols = {name: batch[name] for name in ("doc_id", "label")}
        yield pa.record_batch(
            {**passthrough_cols, "indexes": indexes, "values": values}
        )


def _fit(batches: Batches, rank: int) -> Batches:
    examples = [row for batch in batches for row in batch.to_pylist()]
    if not examples:
        return
    rows = SparseRows(
        np.cumsum([0, *(len(row["indexes"]) // 2 for row in examples)]),
        np.frombuffer(b"".join(row["indexes"] for row in examples), np.uint16),
        np.frombuffer(b"".join(row["values"] for row in examples), np.float16),
    )
    penalties = np.where(
        np.arange(_N_FEATURES) < _WORD_HASH_BUCKETS, _WORD_PENALTY, _OTHER_PENALTY
    )
    model = FactorizationMachine(_N_FEATURES, rank)
    model.fit(
        rows, np.array([row["label"] for row in examples]), penalties.astype(np.float32)
    )
    yield pa.record_batch({"weights": [model.weights.tobytes()]})
