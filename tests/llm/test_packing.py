"""Tests for tokenization and sequence packing."""

import os
import zlib
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from claimwright.llm.packing import (
    Piece,
    SumOfSquaresPacker,
    fill_windows,
    pack_documents,
)
from claimwright.llm.queries import packed_sequences
from claimwright.llm.tokenizing import Encoder, read_vocabulary
from tests.llm.support import EDGE_CASE_DOCUMENTS, doc, prose, table

pytestmark = pytest.mark.skipif(
    "TOKENIZER_DIR" not in os.environ, reason="Set TOKENIZER_DIR"
)

FRAGMENTS = [
    *" \n\t\r\x1c\x85\xa0 　<'.é1",
    "  ",
    "'s",
    "word",
    "The",
    "<|endoftext|>",
    "🙂",
]


@pytest.fixture(scope="module")
def plain_ids():
    tokenizer = Tokenizer.from_str(read_vocabulary())
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def forgetful_encoder():
    return Encoder(read_vocabulary(), memory_bytes=2000)


def make_pieces(lengths):
    return [
        Piece(doc_id, length, 0, np.arange(length))
        for doc_id, length in enumerate(lengths)
    ]


def get_sequence_lengths(rows):
    lengths = defaultdict(int)
    for row in sorted(rows, key=lambda row: row.offset):
        assert row.offset == lengths[row.sequence_id] and row.length > 0
        lengths[row.sequence_id] += row.length
    return list(lengths.values())


@settings(deadline=None, max_examples=300)
@example(texts=["ends in blank lines\n\n", "", "next"])
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS)).map("".join) | st.text(), min_size=1)
)
def test_chunked_encoding_matches_full_text_encoding(
    plain_ids, forgetful_encoder, texts
):
    encoded = forgetful_encoder.encode([text.encode() for text in texts])
    assert [ids.tolist() for ids in encoded] == [plain_ids(text) for text in texts]


def test_other_tokenizer_types_fall_back_to_full_text_encoding():
    vocabulary = read_vocabulary(Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    text = "Some  WORDS, and\nmore"
    expected = Tokenizer.from_str(vocabulary).encode(text, add_special_tokens=False).ids
    assert Encoder(vocabulary).encode([text.encode()])[0].tolist() == expected


@given(st.lists(st.integers(1, 12), max_size=80))
def test_each_placement_minimizes_sum_of_squares(lengths):
    packer, counts = SumOfSquaresPacker(12), Counter()

    def simulate_placement(level, length):
        updated = counts + Counter([level + length]) - Counter([level])
        return Counter({level: count for level, count in updated.items() if level < 12})

    for piece in make_pieces(lengths):
        length = len(piece.ids)
        candidates = [level for level in [0, *counts] if level + length <= 12]
        best_level = min(
            candidates,
            key=lambda level: (
                sum(n**2 for n in simulate_placement(level, length).values()),
                -level,
            ),
        )
        assert (packer.place(piece) is not None) == (best_level + length == 12)
        counts = simulate_placement(best_level, length)
        assert counts == Counter(dict(enumerate(map(len, packer.levels))))


def test_packing_efficiency_is_high_without_splitting():
    lengths = np.random.default_rng(0).integers(1, 700, 20_000).tolist()
    windows = list(fill_windows(make_pieces(lengths), 1024, False, 8192))
    assert sorted(len(piece.ids) for window in windows for piece in window) == sorted(
        lengths
    )
    assert sum(lengths) / (1024 * len(windows)) > 0.98


@given(st.lists(st.integers(1, 40), max_size=60), st.sampled_from([2, 100]))
def test_windows_contain_each_token_exactly_once(lengths, max_open):
    windows = list(fill_windows(make_pieces(lengths), 16, True, max_open))
    pieces = [piece for window in windows for piece in window]
    assert all(piece.ids[0] == piece.start for piece in pieces)
    actual = sorted(
        (piece.doc_id, token_id) for piece in pieces for token_id in piece.ids
    )
    assert actual == [
        (doc_id, i) for doc_id, length in enumerate(lengths) for i in range(length)
    ]
    window_sizes = [sum(len(piece.ids) for piece in window) for window in windows]
    assert max(window_sizes, default=0) <= 16 and (
        max_open == 2 or set(window_sizes[:-1]) <= {16}
    )


def test_documents_can_be_reconstructed_from_packed_sequences(spark, plain_ids):
    input_rows = [doc(i, prose(i, i * 7)) for i in range(40)] + EDGE_CASE_DOCUMENTS
    packed = pack_documents(table(spark, input_rows), capacity=128, end_id=7)
    rows = packed.collect()
    actual = Counter(
        (row.doc_id, row.doc_tokens, position, token)
        for row in rows
        for position, token in enumerate(
            np.frombuffer(row.ids, "<u4").tolist(), row.start
        )
    )
    tokenized = [(row[0], [*plain_ids(row[1]), 7]) for row in input_rows]
    expected = [
        (doc_id, len(ids), *item)
        for doc_id, ids in tokenized
        for item in enumerate(ids)
    ]
    assert actual == Counter(expected)
    lengths = get_sequence_lengths(rows)
    assert max(lengths) == 128 and sum(length < 128 for length in lengths) <= 3
    assert sorted(get_sequence_lengths(packed.coalesce(1).collect())) == sorted(lengths)


def test_empty_input_returns_no_rows(spark):
    assert pack_documents(table(spark, [])).collect() == []


def test_packed_sequences_query_returns_correct_checksums(spark, folders, plain_ids):
    docs = spark.read.parquet(f"{folders['small']}/documents.parquet").collect()
    ids = {row.doc_id: np.array([*plain_ids(row.text), 0], "<u4") for row in docs}
    rows = packed_sequences(spark, folders["small"]).collect()
    assert sum(get_sequence_lengths(rows)) == sum(map(len, ids.values()))
    for row in rows:
        assert row.ids_crc32 == zlib.crc32(
            ids[row.doc_id][row.start : row.start + row.length]
        )
