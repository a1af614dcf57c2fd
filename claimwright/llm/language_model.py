"""Score whole documents with a gated recurrent unit (GRU) language model trained on Spark.

Each text is tokenized into its words followed by an end-of-document token. The network predicts
symbols: the end token and the most frequent words have dedicated symbols, and all other words are
hashed into pools by prefix and trailing punctuation. A word's probability within its pool uses
add-one smoothing, with one pseudocount reserved for all unseen words. This keeps the network small
while the vocabulary grows with the corpus.

Counting and training both use every training document. Words are identified by 64-bit hashes.
Null text is treated as empty, and duplicate rows are counted separately.
Texts are never truncated, other columns are ignored, and empty input produces empty output.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    count,
    desc,
    explode,
    lit,
    log10,
    monotonically_increasing_id,
    pmod,
    size,
    when,
    xxhash64,
    zeroifnull,
)

from claimwright.llm.gru import END, Gru
from claimwright.llm.tasks import (
    Batches,
    chunk_by_size,
    map_batches,
    tree_reduce_arrays,
    iter_text_slices,
    to_utf8_bytes,
)
from claimwright.llm.training import Adam
from claimwright.llm.words import Words
from claimwright.operators.joins import lookup
from claimwright.operators.skew import HotKeys
from claimwright.storage import materialize

_END_TOKEN = 0
_TOKENS_PER_CHUNK = 3 << 20
_PUNCTUATION = np.array(
    [0 if chr(b).isalpha() or b > 0x7F else b for b in range(256)], np.uint32
)


@dataclass(frozen=True)
class ModelSettings:
    """Network size and training hyperparameters.

    There are `classes` squared symbols, of which `pools` are shared by the less frequent words.
    Backpropagation is truncated to `window` tokens. Training runs for one epoch, split into phases
    at the cumulative corpus fractions in `phase_ends`. In each phase, every task trains a replica
    of the network on its own documents, and the replicas are then averaged. Counts for up to
    `max_shared_words` of the most frequent words are broadcast; the remaining counts are joined.
    """

    hidden: int = 16
    classes: int = 20
    pools: int = 336
    window: int = 16
    learning_rate: float = 0.03
    phase_ends: Sequence[float] = (0.1, 0.25, 0.5, 1.0)
    max_shared_words: int = 1 << 19

    def __post_init__(self):
        if not 0 < self.pools < self.classes**2 <= 1 << 15:
            raise ValueError(
                "There must be more symbols than pools, and at most 32,768"
            )


@dataclass(frozen=True)
class Vocabulary:
    """Tokens with dedicated symbols (`own`, end token first) and add-one symbol counts (`mass`)."""

    own: pd.Index
    pools: int
    mass: np.ndarray

    def of(self, tokens: np.ndarray) -> np.ndarray:
        """Map each token to its symbol ID. Pools use the highest IDs."""
        dedicated_ids = self.own.get_indexer(tokens)
        pooled_ids = len(self.mass) - self.pools + (tokens & _pool_mask(self.pools))
        return np.where(dedicated_ids < 0, pooled_ids, dedicated_ids).astype(np.int16)


@dataclass(frozen=True)
class LanguageModel:
    """A trained network with its token `counts` (`token`, `n`) and their most `frequent` subset."""

    settings: ModelSettings
    network: Gru
    symbols: Vocabulary
    counts: DataFrame
    frequent: pd.Series
    n_tokens: int
    n_distinct: int


def train_language_model(
    docs: DataFrame, settings: ModelSettings = ModelSettings()
) -> LanguageModel:
    """Count the tokens in `text` and train the network. Empty input leaves it untrained."""
    texts = docs.select(to_utf8_bytes("text").alias("text"))
    partial_counts = map_batches(
        texts,
        lambda batches: _count_tokens(batches, settings.pools),
        "token long, n long",
    )
    counts = materialize(partial_counts.groupBy("token").agg(F.sum("n").alias("n")))

    # Safe to collect: a corpus of N tokens has fewer than sqrt(2N) distinct count values.
    histogram = counts.groupBy("n").count().toPandas().sort_values("n", ascending=False)
    excluded_counts = histogram["n"][
        histogram["count"].cumsum() > settings.max_shared_words
    ]
    top_counts = counts.where(col("n") > int(max(excluded_counts, default=0))).toArrow()
    top_counts = top_counts.sort_by([("n", "descending"), ("token", "ascending")])
    frequent_counts = pd.Series(
        top_counts["n"].to_numpy(), top_counts["token"].to_numpy()
    )
    vocab = _build_vocabulary(counts, settings)

    network = Gru.untrained(settings.hidden, settings.classes, vocab.mass)
    split_key = pmod(xxhash64("doc_id"), lit(1 << 20)) / (1 << 20)
    for start, end in pairwise([0, *settings.phase_ends]):
        phase_texts = docs.where((split_key >= start) & (split_key < end)).select(
            to_utf8_bytes("text").alias("text")
        )
        learning_rate = settings.learning_rate * (1 - start) ** 2
        network = _train_phase(
            phase_texts, network, vocab, settings.window, learning_rate
        )
    totals = int(histogram["n"] @ histogram["count"]), int(histogram["count"].sum())
    return LanguageModel(settings, network, vocab, counts, frequent_counts, *totals)


def score_documents(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Compute the log10 probability of each row's full `text`, regardless of its `doc_id`.

    Returns `doc_id`, `n_tokens`, `n_known` (tokens seen in training), `score` and `base_score`,
    a baseline from a unigram model with add-one smoothing over the same counts.
    """
    model_state = model.network, model.symbols, model.frequent, model.settings.window
    broadcast_state = docs.sparkSession.sparkContext.broadcast(model_state)
    scored = map_batches(
        docs.select(col("doc_id").cast("long"), to_utf8_bytes("text").alias("text")),
        lambda batches: _score_batches(batches, *broadcast_state.value),
        "doc_id long, n_tokens long, log_counts double, log_rest double, rare array<long>",
    )
    scored = materialize(scored.withColumn("row", monotonically_increasing_id()))

    rare_tokens = scored.select("row", explode("rare").alias("token"))
    known_tokens = lookup(
        rare_tokens,
        model.counts,
        ["token"],
        "inner",
        hot=HotKeys.of(rare_tokens, "token"),
    )
    rare_stats = known_tokens.groupBy("row").agg(
        count("*").alias("n_rare"), F.sum(log10(col("n") + 1)).alias("log_rare")
    )
    doc_stats = scored.withColumn("n_frequent", col("n_tokens") - size("rare")).drop(
        "rare"
    )
    log_counts = col("log_counts") + zeroifnull("log_rare")
    log_total = math.log10(model.n_tokens + model.n_distinct + 1)
    return doc_stats.join(rare_stats, "row", "left").select(
        "doc_id",
        "n_tokens",
        (col("n_frequent") + zeroifnull("n_rare")).alias("n_known"),
        (log_counts - col("n_tokens") * log_total).alias("base_score"),
        (log_counts + col("log_rest")).alias("score"),
    )


def tokenize(texts: Sequence[bytes], n_pools: int) -> np.ndarray:
    """Tokenize texts into a flat array. A word token is a hash with the pool ID in its low bits."""
    words = Words(texts)
    first, second = (
        words.bytes[words.starts + offset].astype(np.uint32) for offset in (0, 1)
    )
    second[words.lengths == 1] = 0
    word_shapes = first << 16 | second << 8 | _PUNCTUATION[words.bytes[words.ends - 1]]
    pool_ids = (word_shapes * 0x9E3779B1 >> 16) * n_pools >> 16
    tokens = np.full(len(words.starts) + len(texts), _END_TOKEN)
    hashes = words.hashes().view(np.int64) & ~_pool_mask(n_pools) | pool_ids
    tokens[np.arange(len(hashes)) + words.owners] = hashes + (hashes == _END_TOKEN)
    return tokens


def _pool_mask(n_pools: int) -> int:
    return (1 << n_pools.bit_length()) - 1


def _token_slices(batches: Batches, n_pools: int) -> Iterator[np.ndarray]:
    return (
        tokenize(texts, n_pools)
        for batch in batches
        for texts in iter_text_slices(batch["text"])
    )


def _count_tokens(batches: Batches, n_pools: int) -> Batches:
    for chunk in chunk_by_size(_token_slices(batches, n_pools), len, _TOKENS_PER_CHUNK):
        yield pa.record_batch(
            pa.chunked_array(chunk).value_counts().flatten(), ["token", "n"]
        )


def _build_vocabulary(counts: DataFrame, settings: ModelSettings) -> Vocabulary:
    smoothed_counts = np.ones(settings.classes**2)
    pool_offset = len(smoothed_counts) - settings.pools
    words = counts.where(col("token") != _END_TOKEN).orderBy(desc("n"), "token")
    dedicated_tokens = [
        _END_TOKEN,
        *(row.token for row in words.limit(pool_offset - 1).collect()),
    ]

    token = col("token")
    symbol = when(
        token.isin(dedicated_tokens),
        array_position(lit(dedicated_tokens).cast("array<long>"), token) - 1,
    )
    symbol = symbol.otherwise(
        pool_offset + token.bitwiseAND(_pool_mask(settings.pools))
    )
    for symbol_id, total in counts.groupBy(symbol).agg(F.sum(col("n") + 1)).collect():
        smoothed_counts[symbol_id] = total + (symbol_id >= pool_offset)
    return Vocabulary(
        pd.Index(dedicated_tokens, np.int64), settings.pools, smoothed_counts
    )


def _train_phase(
    texts: DataFrame, network: Gru, vocab: Vocabulary, window: int, learning_rate: float
) -> Gru:
    """Train one replica per task and average their parameters, weighted by token count."""

    def train_replica(batches: Batches) -> Iterator[np.ndarray]:
        replica = network.with_weights(network.weights)
        n_tokens = 0
        optimiser = Adam(replica.weights)
        symbol_slices = map(vocab.of, _token_slices(batches, vocab.pools))
        for chunk in map(
            np.concatenate, chunk_by_size(symbol_slices, len, _TOKENS_PER_CHUNK)
        ):
            replica.train(chunk, window, optimiser, learning_rate)
            n_tokens += len(chunk)
        if n_tokens:
            yield np.append(replica.weights, 1.0) * n_tokens

    sums = tree_reduce_arrays(texts, train_replica, np.add, np.float64)
    return network if sums is None else network.with_weights(sums[:-1] / sums[-1])


def _score_batches(
    batches: Batches,
    network: Gru,
    vocab: Vocabulary,
    frequent_counts: pd.Series,
    window: int,
) -> Batches:
    """Yield each document's partial score and the `rare` tokens whose counts must be joined."""
    log_counts = np.append(np.log10(frequent_counts.to_numpy() + 1), 0)
    log_mass = np.log10(vocab.mass)
    for batch in batches:
        row_offset = 0
        for chunk in chunk_by_size(
            _token_slices([batch], vocab.pools), len, _TOKENS_PER_CHUNK
        ):
            symbols = np.concatenate([vocab.of(part) for part in chunk])
            tokens = np.concatenate(chunk)
            doc_offsets = np.append(0, np.flatnonzero(symbols == END) + 1)
            starts = doc_offsets[:-1]
            log_probs = network.log_probabilities(symbols, window)
            doc_log_probs = np.add.reduceat(log_probs, starts, dtype=float)
            ranks = frequent_counts.index.get_indexer(tokens)
            rare_indices = np.flatnonzero(ranks < 0)
            rare_offsets = np.searchsorted(rare_indices, doc_offsets).astype(np.int32)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].slice(row_offset, len(starts)),
                    "n_tokens": np.diff(doc_offsets),
                    "log_counts": np.add.reduceat(log_counts[ranks], starts),
                    "log_rest": doc_log_probs / math.log(10)
                    - np.add.reduceat(log_mass[symbols], starts),
                    "rare": pa.ListArray.from_arrays(
                        rare_offsets, tokens[rare_indices]
                    ),
                }
            )
            row_offset += len(starts)
