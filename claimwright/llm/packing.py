"""Pack documents into training sequences using online sum-of-squares bin packing.

A level array counts the open windows (bins) at each fill level. Each piece is assigned to the
level, including a new empty window, that minimises the sum of squared counts (Csirik et al., "On
the sum-of-squares algorithm for bin packing", 2006). This keeps gaps of all sizes available, so
most windows are eventually filled exactly. Each task packs its own input, so no shuffle is
needed.

Texts are never truncated, and empty input produces an empty result.
"""

from collections import deque
from collections.abc import Iterable, Iterator
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, spark_partition_id

from claimwright.llm.tasks import Batches, chunk_by_size, map_batches, to_utf8_bytes
from claimwright.llm.tokenizing import Encoder, read_vocabulary, worker_encoder

PIECES_SCHEMA = (
    "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, "
    "ids binary"
)

_ENCODE_BYTES = 4 << 20
_TOKENS_PER_BATCH = 1 << 20
_SEQUENCE_BITS = 36


class Piece(NamedTuple):
    """A contiguous slice of token `ids` at offset `start` in a document of `doc_tokens` tokens."""

    doc_id: int | None
    doc_tokens: int
    start: int
    ids: np.ndarray

    def cut(self, length: int) -> tuple["Piece", "Piece"]:
        """Split the piece into its first `length` tokens and the remainder."""
        head = Piece(self.doc_id, self.doc_tokens, self.start, self.ids[:length])
        return head, Piece(
            self.doc_id, self.doc_tokens, self.start + length, self.ids[length:]
        )


Window = list[Piece]


class SumOfSquaresPacker:
    """Online bin packer that tracks open windows by fill level."""

    def __init__(self, capacity: int):
        self.capacity = capacity
        self.levels: list[list[Window]] = [[] for _ in range(capacity)]
        self.n_open = 0
        # Change in the sum of squares when a window leaves or reaches each level. Empty and full
        # windows are not counted, and leaving a level with no windows has infinite cost.
        self._leaving = np.array([0.0, *[np.inf] * capacity])
        self._reaching = np.array([*[1.0] * capacity, 0.0])

    def best_level(self, length: int) -> int:
        """Return the lowest-cost fill level for a piece of `length`; ties go to the fullest."""
        costs = self._leaving[: self.capacity - length + 1] + self._reaching[length:]
        return len(costs) - 1 - int(costs[::-1].argmin())

    def place(self, piece: Piece) -> Window | None:
        """Add a piece to a window, and return the window if it is now full."""
        level = self.best_level(len(piece.ids))
        window = self._take(level) if level else []
        window.append(piece)
        level += len(piece.ids)
        if level == self.capacity:
            return window
        self.levels[level].append(window)
        self._recount(level, +1)
        return None

    def close(self, fill_gaps: bool) -> Iterator[Window]:
        """Flush all open windows, fullest first.

        If `fill_gaps` is set, the emptiest windows are split up to fill the others.
        """
        levels = [level for level, windows in enumerate(self.levels) for _ in windows]
        pending = deque(self._take(level) for level in reversed(levels))
        while pending:
            window = pending.popleft()
            gap = self.capacity - _window_token_count(window)
            while fill_gaps and gap and pending:
                head, remainder = pending[-1].pop().cut(gap)
                window.append(head)
                gap -= len(head.ids)
                if len(remainder.ids):
                    pending[-1].append(remainder)
                elif not pending[-1]:
                    pending.pop()
            yield window

    def _take(self, level: int) -> Window:
        window = self.levels[level].pop()
        self._recount(level, -1)
        return window

    def _recount(self, level: int, delta: int) -> None:
        count = len(self.levels[level])
        self.n_open += delta
        self._leaving[level] = 1 - 2 * count if count else np.inf
        self._reaching[level] = 1 + 2 * count


def pack_documents(
    docs: DataFrame,
    capacity: int = 1024,
    vocabulary_path: str | None = None,
    end_id: int = 0,
    fill_gaps: bool = True,
    max_open_windows: int = 8192,
) -> DataFrame:
    """Tokenize each `text`, append `end_id`, and pack the tokens into sequences of `capacity`.

    Returns one row per piece: `doc_id`, `start` and `length` within the document's `doc_tokens`,
    `sequence_id`, `offset` within the sequence, and the `ids` as little-endian 32-bit integers.
    Sequence ids are unique but not consecutive.

    A long document is split into full sequences, and the remainder is packed like a short document.
    Open windows are flushed when a task ends or reaches `max_open_windows`. With `fill_gaps`, a few
    pieces are split again during the flush, so that at most one flushed window is not full.

    Null or empty text produces only `end_id`, and special token strings in the text are encoded as
    special tokens. Rows with duplicate or null ids are packed too. Other columns are ignored.

    Packing depends on row order, so read `docs` from files or sort within partitions to keep task
    retries deterministic.
    """
    if capacity < 1:
        raise ValueError("A sequence must hold at least one token")
    vocabulary_bc = docs.sparkSession.sparkContext.broadcast(
        read_vocabulary(vocabulary_path)
    )

    def pack_batches(batches: Batches) -> Batches:
        for partition_id, group in groupby(
            batches, lambda batch: batch["part"][0].as_py()
        ):
            documents = _tokenize_batches(
                group, worker_encoder(vocabulary_bc.value), end_id
            )
            windows = fill_windows(documents, capacity, fill_gaps, max_open_windows)
            sequences = enumerate(windows, partition_id << _SEQUENCE_BITS)
            yield from map(
                _to_record_batch,
                chunk_by_size(sequences, lambda _: capacity, _TOKENS_PER_BATCH),
            )

    texts = docs.select(col("doc_id").cast("long"), to_utf8_bytes("text").alias("text"))
    return map_batches(
        texts.withColumn("part", spark_partition_id()), pack_batches, PIECES_SCHEMA
    )


def fill_windows(
    documents: Iterable[Piece], capacity: int, fill_gaps: bool, max_open_windows: int
) -> Iterator[Window]:
    """Pack a stream of whole documents, yielding each window once it is full or flushed."""
    packer = SumOfSquaresPacker(capacity)
    for remainder in documents:
        while len(remainder.ids) > capacity:
            head, remainder = remainder.cut(capacity)
            yield [head]
        # Copy the slice so a buffered piece does not keep the document's full array in memory.
        if window := packer.place(remainder._replace(ids=remainder.ids.copy())):
            yield window
        if packer.n_open >= max_open_windows:
            yield from packer.close(fill_gaps)
    yield from packer.close(fill_gaps)


def _window_token_count(window: Window) -> int:
    return sum(len(piece.ids) for piece in window)


def _tokenize_batches(
    batches: Batches, encoder: Encoder, end_id: int
) -> Iterator[Piece]:
    end_token = np.array([end_id], "<u4")
    rows = (
        (doc_id, text.as_py())
        for batch in batches
        for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"], strict=True)
    )
    for chunk in chunk_by_size(rows, lambda row: len(row[1]) + 64, _ENCODE_BYTES):
        doc_ids, texts = zip(*chunk, strict=True)
        for doc_id, ids in zip(doc_ids, encoder.encode(texts), strict=True):
            yield Piece(
                doc_id, len(ids) + 1, 0, np.concatenate([ids, end_token], dtype="<u4")
            )


def _to_record_batch(windows: list[tuple[int, Window]]) -> pa.RecordBatch:
    rows = []
    for sequence_id, window in windows:
        offset = 0
        for doc_id, doc_tokens, start, ids in window:
            rows.append(
                (
                    doc_id,
                    start,
                    len(ids),
                    doc_tokens,
                    sequence_id,
                    offset,
                    ids.tobytes(),
                )
            )
            offset += len(ids)
    *int_cols, ids = zip(*rows, strict=True)
    columns = [
        *(pa.array(column, pa.int64()) for column in int_cols),
        pa.array(ids, pa.binary()),
    ]
    return pa.record_batch(
        columns, [field.split()[0] for field in PIECES_SCHEMA.split(",")]
    )
