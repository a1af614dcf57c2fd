"""Tests for utilities shared by multiple operators."""

from collections import Counter

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from claimwright.llm.groups import UnionFind, find_connected_components
from claimwright.llm.tasks import chunk_by_size, tree_reduce_arrays
from claimwright.llm.words import Words
from tests.llm.support import groups_of

BYTE_FRAGMENTS = [
    fragment.encode() for fragment in [*"aAÉ\x00\x1c \t\n\v\f\r", "abcdefgh", "x" * 31]
]
TEXTS = st.lists(st.lists(st.sampled_from(BYTE_FRAGMENTS)).map(b"".join), min_size=1)


@given(TEXTS)
def test_words_are_split_on_ascii_whitespace_and_hashed_by_content(texts):
    words = Words(texts)
    expected = [text.lower().split() for text in texts]
    actual = [
        words.data[start:end]
        for start, end in zip(words.starts, words.ends, strict=True)
    ]
    assert actual == [word for text in expected for word in text]
    assert words.per_text.tolist() == [len(text) for text in expected]
    hashes = words.hashes().tolist()
    assert (
        len(set(zip(actual, hashes, strict=True)))
        == len(set(actual))
        == len(set(hashes))
    )


@given(TEXTS)
def test_computes_term_frequencies_per_text(texts):
    terms = Words(texts).terms()
    expected = [
        (text_index, count, min(len(word), 15))
        for text_index, text in enumerate(texts)
        for word, count in Counter(text.lower().split()).items()
    ]
    assert sorted(
        zip(terms.owners, terms.counts, terms.lengths, strict=True)
    ) == sorted(expected)


@given(st.lists(st.tuples(st.integers(0, 19), st.integers(0, 19)), min_size=1))
def test_union_find_root_is_smallest_node_in_component(edges):
    union_find = UnionFind(20)
    for batch in np.array_split(np.array(edges), 2):
        union_find.link(*batch.T)
    components = groups_of(20, lambda a, b: (a, b) in edges or (b, a) in edges)
    assert union_find.roots.tolist() == [min(component) for component in components]


@pytest.mark.parametrize("links_per_task", [1000, 30])
def test_component_labels_are_independent_of_contraction_threshold(
    spark, links_per_task
):
    nodes = spark.range(110).selectExpr("id AS node", "-id AS first")
    edges = spark.range(99).filter("id != 49").selectExpr("id AS a", "id + 1 AS b")
    labels = dict(find_connected_components(nodes, edges, links_per_task).collect())
    assert labels == {node: -49 if node < 50 else -99 for node in range(100)}


def test_chunking_splits_on_size_or_item_limit_and_preserves_all_items():
    chunks = chunk_by_size([9, 1, 1, 1, 1, 4, 1], int, max_size=5, max_items=3)
    assert list(chunks) == [[9], [1, 1, 1], [1, 4], [1]]


def test_tree_reduce_merges_arrays_across_partitions(spark):
    def count_and_sum(batches):
        return (
            np.array([len(batch), batch["id"].to_numpy().sum()]) for batch in batches
        )

    df = spark.range(1000, numPartitions=20)
    assert tree_reduce_arrays(df, count_and_sum, np.add, np.int64).tolist() == [
        1000,
        499_500,
    ]
    assert (
        tree_reduce_arrays(df.filter("id < 0"), count_and_sum, np.add, np.int64) is None
    )
