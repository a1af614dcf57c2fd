"""Tests for minimal perfect hashing and line-level deduplication."""

from collections import Counter

import numpy as np
import pytest

from claimwright.llm.lines import (
    MAX_BROADCAST_BYTES,
    clean_lines,
    drop_common_lines,
    index_lines,
)
from claimwright.llm.perfect_hash import CountShard, PerfectHash
from claimwright.llm.queries import common_line_removal
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    doc,
    to_sorted_tuples,
    prose,
    run_reference_query,
    table,
)
from tests.support.comparing import assert_same_rows

BOILERPLATE_DOCUMENTS = [
    *(doc(i, f"{prose(100 + i)}\n{' ' * i}All Rights\t\n\nÉté") for i in range(40)),
    doc(40, "all rights"),
    doc(41, "ALL RIGHTS\r\nété\nall rights \nall  rights\n"),
    doc(42, "\n".join(["often, but in one document"] * 20)),
    *(doc(doc_id, "in two documents") for doc_id in (43, 44)),
    *(doc(doc_id, "in three documents") for doc_id in (45, 46, None)),
]


def make_random_keys(count, seed=0):
    return np.random.default_rng(seed).integers(0, 1 << 64, (count, 2), np.uint64)


def brute_force_line_dedup(rows, min_documents):
    texts = [(row[1] or "").split("\n") for row in rows]
    keys = [[line.encode().strip().lower() for line in lines] for lines in texts]
    doc_freqs = Counter(key for doc_keys in keys for key in set(doc_keys) if key)
    for row, lines, doc_keys in zip(rows, texts, keys, strict=True):
        dropped = [
            i for i, key in enumerate(doc_keys) if doc_freqs[key] >= min_documents
        ]
        retained_lines = [line for i, line in enumerate(lines) if i not in dropped]
        yield row[0], len(lines), dropped, "\n".join(retained_lines)


@pytest.mark.parametrize("count", [0, 1, 2, 65, 50_000])
def test_hash_is_minimal_and_perfect(count):
    keys = make_random_keys(count)
    perfect_hash = PerfectHash.build(keys)
    assert sorted(perfect_hash.slots(keys)) == list(range(count))
    assert perfect_hash.bits.nbytes * 8 <= 3.5 * count + 256


def test_rejects_duplicate_keys():
    with pytest.raises(ValueError, match="distinct"):
        PerfectHash.build(make_random_keys(3)[[0, 1, 1]])


@pytest.mark.parametrize("largest", [200, 70_000, 1 << 40])
def test_deserialized_shard_returns_exact_counts_with_few_false_positives(largest):
    keys = make_random_keys(5000)
    counts = np.append(np.arange(4999) % 200 + 1, largest)
    shard = CountShard.from_row(CountShard.build(keys, counts).to_row())
    assert shard.probe(keys).tolist() == counts.tolist()
    assert np.count_nonzero(shard.probe(make_random_keys(50_000, seed=1))) < 5


@pytest.mark.parametrize("max_broadcast_bytes", [MAX_BROADCAST_BYTES, 0])
def test_broadcast_and_join_lookups_match_brute_force(spark, max_broadcast_bytes):
    rows = BOILERPLATE_DOCUMENTS + EDGE_CASE_DOCUMENTS
    docs = table(spark, rows)
    index = index_lines(docs, lines_per_shard=500)
    assert index.n_shards > 5 and index.size() < 5 * 500 * index.n_shards
    cleaned = clean_lines(docs, 3, index, max_broadcast_bytes)
    actual = cleaned.select("doc.doc_id", "n_lines", "dropped", "text")
    assert to_sorted_tuples(actual) == to_sorted_tuples(brute_force_line_dedup(rows, 3))


@pytest.mark.parametrize("max_broadcast_bytes", [MAX_BROADCAST_BYTES, 0])
def test_cleans_new_documents_with_existing_index(spark, max_broadcast_bytes):
    index = index_lines(
        table(spark, [doc(1, "menu\nfooter\nlogin")] * 2), lines_per_shard=1
    )
    new_docs = table(spark, [doc(2, f"Menu\n{prose(2, 600)}\nlogin")])
    assert clean_lines(new_docs, 2, index, max_broadcast_bytes).first().text == prose(
        2, 600
    )


def test_wide_fingerprints_reject_all_unknown_keys():
    keys = make_random_keys(5000)
    counts = np.arange(5000) + 10
    shard = CountShard.from_row(CountShard.build(keys, counts, check_bytes=8).to_row())
    assert shard.probe(keys).tolist() == counts.tolist()
    assert not shard.probe(make_random_keys(1_000_000, seed=1)).any()


@pytest.mark.parametrize("max_broadcast_bytes, is_joined", [(1000, False), (0, True)])
def test_oversized_index_omits_rare_lines(spark, max_broadcast_bytes, is_joined):
    rows = BOILERPLATE_DOCUMENTS + EDGE_CASE_DOCUMENTS
    cleaned = clean_lines(
        table(spark, rows), 3, max_broadcast_bytes=max_broadcast_bytes
    )
    assert (
        "Join" in cleaned._jdf.queryExecution().executedPlan().toString()
    ) == is_joined
    actual = cleaned.select("doc.doc_id", "n_lines", "dropped", "text")
    assert to_sorted_tuples(actual) == to_sorted_tuples(brute_force_line_dedup(rows, 3))


def test_rejects_threshold_below_index_min_documents(spark):
    docs = table(spark, BOILERPLATE_DOCUMENTS)
    with pytest.raises(ValueError, match="fewer than 3"):
        clean_lines(docs, 2, index_lines(docs, min_documents=3))


def test_small_index_is_probed_without_a_join(spark):
    plan = (
        clean_lines(table(spark, BOILERPLATE_DOCUMENTS))
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    assert "Join" not in plan


def test_preserves_columns_and_null_texts(spark):
    before = [(1, "menu\none"), (2, "two\nMenu"), (3, None), (4, "menu")]
    after = [(1, "one"), (2, "two"), (3, None), (4, "")]
    before, after = (
        table(spark, [(*row, "north", None, 0) for row in rows])
        for rows in (before, after)
    )
    assert_same_rows(drop_common_lines(before, min_documents=3), after)


def test_empty_input_returns_no_rows(spark):
    assert drop_common_lines(table(spark, [])).collect() == []


def test_common_line_removal_matches_reference_query(spark, folders):
    expected = run_reference_query(
        "common_line_removal", folders["medium"], "documents"
    )
    assert sum(expected["n_dropped"].to_pylist()) > 0
    assert_same_rows(common_line_removal(spark, folders["medium"]), expected)
