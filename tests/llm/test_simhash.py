"""Tests for SimHash fingerprints, their two LSH key schemes and near-duplicate detection."""

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import asc, col, create_map, desc, lit
from xxhash import xxh64_intdigest

from claimwright.llm.golay import fuzzy_keys, golay_keys, nearby_codewords
from claimwright.llm.groups import UnionFind
from claimwright.llm.hamming import find_hamming_edges
from claimwright.llm.near_duplicates import (
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from claimwright.llm.queries import near_duplicate_documents
from claimwright.llm.simhash import (
    to_hex,
    fingerprint,
    fingerprint_similarity,
    cluster_near_duplicates,
    build_permuted_tables,
    compute_fingerprints,
)
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    doc,
    groups_of,
    to_sorted_tuples,
    prose,
    get_component_min_ids,
    table,
)

FINGERPRINT_SCHEMA = pa.schema({"doc_id": pa.int64(), "fingerprint": pa.int64()})

ORIGINAL_TEXT = prose(50, 3000)
NEAR_DUPLICATES = [
    *(doc(i, f"{ORIGINAL_TEXT} {prose(i, i)}") for i in range(10, 40)),
    *(doc(i, ORIGINAL_TEXT.upper().replace(" ", "\t ")) for i in range(40, 60)),
    *(doc(i, prose(i)) for i in range(60, 80)),
    doc(80, "two words"),
    doc(None, "Two\nwords"),
]


def signed(bits):
    return bits - (bits >> 63 << 64)


def hamming_distance(left, right):
    return ((left ^ right) % (1 << 64)).bit_count()


def make_clustered_fingerprints(count):
    """Generate a dense cluster plus chains with steps within and beyond the Hamming radius."""
    rng = random.Random(0)
    hashes = [rng.getrandbits(64) for _ in range(10)]
    while len(hashes) < count:
        base = hashes[0] if len(hashes) % 2 else rng.choice(hashes)
        hashes.append(
            base ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 5)))
        )
    return sorted(map(signed, set(hashes)))


def reference_fingerprint(text):
    words = (text or "").encode().lower().split()
    starts = range(max(len(words) - 2, 1)) if words else ()
    shingles = [b" ".join(words[i : i + 3]) for i in starts]
    hashes = np.array([xxh64_intdigest(shingle, 42) for shingle in shingles], np.uint64)
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def reference_duplicate_groups(rows):
    ids = [row[0] for row in rows]
    hashes = [reference_fingerprint(row[1]) for row in rows]
    group_ids = get_component_min_ids(
        ids, lambda a, b: hamming_distance(hashes[a], hashes[b]) <= 3
    )
    return list(zip(ids, (f"{bits:016x}" for bits in hashes), group_ids, strict=True))


def test_fingerprint_bits_follow_weighted_majority_and_ties_are_zero():
    hashes = np.array([0b011, 0b110, 1 << 63, 0b01, 0b11], np.uint64)
    doc_indices = np.array([0, 0, 1, 3, 3])
    fingerprints = compute_fingerprints(
        hashes, doc_indices, 4, weights=np.array([3.0, 2, 1, 5, 5])
    )
    assert fingerprints.to_pylist() == [0b011, signed(1 << 63), 0, 0b01]


def test_similar_texts_have_similar_fingerprints(spark):
    rows = [
        doc(1, ORIGINAL_TEXT),
        doc(2, ORIGINAL_TEXT[:-2000]),
        doc(3, prose(3, 3000, "south")),
        NEAR_DUPLICATES[30],
    ]
    df = table(spark, rows + EDGE_CASE_DOCUMENTS).select(
        "doc_id", fingerprint("text").alias("bits")
    )
    original = lit(dict(df.collect())[1])
    scores = dict(
        df.select("doc_id", fingerprint_similarity(col("bits"), original)).collect()
    )
    assert scores[40] == 1 and scores[2] > 0.8 and 0.3 < scores[3] < 0.7
    assert {row.doc_id for row in df.filter("bits = 0").collect()} == {
        9001,
        9002,
        9003,
        None,
    }


def test_words_decode_to_one_or_six_codewords():
    words = np.random.default_rng(0).integers(0, 1 << 23, 20_000, np.uint32)
    word_indices, codeword_indices = nearby_codewords(words)
    assert (
        set(np.bincount(word_indices)) == {1, 6} and len(set(codeword_indices)) == 4096
    )


@pytest.mark.parametrize(
    "start", [0, (1 << 64) - 1, 0x0123456789ABCDEF, 0xB7E151628AED2A6A]
)
def test_fingerprints_within_three_bits_share_golay_key(start):
    flipped_bits = (
        bits for count in range(4) for bits in combinations(range(64), count)
    )
    masks = [sum(1 << bit for bit in bits) for bits in flipped_bits]
    row_indices, keys = fuzzy_keys(np.array(masks, np.uint64) ^ np.uint64(start))
    assert len(set(row_indices[np.isin(keys, keys[row_indices == 0])])) == len(masks)


def test_golay_keys_rarely_collide_for_unrelated_fingerprints():
    _, keys = fuzzy_keys(
        np.random.default_rng(0).integers(0, 1 << 64, 20_000, np.uint64)
    )
    assert len(keys) - len(set(keys.tolist())) < 40


@pytest.mark.parametrize(
    "scheme, radius, tile_size",
    [
        (golay_keys, 3, 16),
        (golay_keys, 2, 2048),
        (build_permuted_tables(3, 3), 3, 16),
        (build_permuted_tables(5, 1), 5, 64),
    ],
)
def test_connected_components_match_brute_force(
    spark, configured, scheme, radius, tile_size
):
    configured({"spark.sql.execution.arrow.maxRecordsPerBatch": "100"})
    hashes = make_clustered_fingerprints(500)
    df = table(spark, list(enumerate(hashes)), FINGERPRINT_SCHEMA).select("fingerprint")
    edges = find_hamming_edges(df, scheme, radius, tile_size).distinct().collect()
    union_find = UnionFind(len(hashes))
    union_find.link(*np.searchsorted(hashes, np.array(edges)).T)
    groups = groups_of(
        len(hashes), lambda a, b: hamming_distance(hashes[a], hashes[b]) <= radius
    )
    assert union_find.roots.tolist() == [min(group) for group in groups]


def test_cluster_id_is_min_doc_id(spark):
    hashes = make_clustered_fingerprints(200)
    rows = [
        *enumerate([*hashes, *[hashes[7]] * 100, None, 7]),
        (None, hashes[0]),
        (3, hashes[3]),
    ]
    bits = [row[1] or 0 for row in rows]
    cluster_ids = get_component_min_ids(
        [row[0] for row in rows], lambda a, b: hamming_distance(bits[a], bits[b]) <= 3
    )
    clusters_df = cluster_near_duplicates(
        table(spark, rows, FINGERPRINT_SCHEMA)
    ).select(*FINGERPRINT_SCHEMA.names, "leader", "class_id")
    expected = [
        (*row, "extra", cluster_id)
        for row, cluster_id in zip(rows, cluster_ids, strict=True)
    ]
    assert to_sorted_tuples(clusters_df) == to_sorted_tuples(expected)


def test_near_duplicate_groups_match_brute_force(spark):
    rows = NEAR_DUPLICATES + EDGE_CASE_DOCUMENTS
    groups_df = find_near_duplicate_groups(table(spark, rows))
    groups_df = groups_df.withColumn("fingerprint", to_hex("fingerprint"))
    expected = reference_duplicate_groups(rows)
    assert len({bits for _, bits, group_id in expected if group_id == 10}) > 5
    assert to_sorted_tuples(groups_df) == to_sorted_tuples(expected)


def test_deduplication_keeps_one_full_row_per_group(spark):
    rows = NEAR_DUPLICATES + EDGE_CASE_DOCUMENTS
    group_ids = [group_id for *_, group_id in reference_duplicate_groups(rows)]
    expected = {
        row for row, group_id in zip(rows, group_ids, strict=True) if row[0] == group_id
    }
    assert to_sorted_tuples(
        drop_near_duplicates(table(spark, rows))
    ) == to_sorted_tuples(table(spark, expected))


@pytest.mark.parametrize("direction", [asc, desc])
def test_tie_break_for_equal_id_and_text_ignores_row_order(spark, direction):
    docs_df = table(
        spark, [doc(1, prose(1), source=source) for source in ("books", "news", "web")]
    )
    tagged_df = docs_df.withColumn("tags", create_map("source", "lang"))
    deduped_df = drop_near_duplicates(
        tagged_df.repartition(1).sortWithinPartitions(direction("source"))
    )
    assert [(row.source, row.tags) for row in deduped_df.collect()] == [
        ("books", {"books": "north"})
    ]


def test_rows_are_partially_deduplicated_before_text_is_shuffled(spark, capsys):
    drop_near_duplicates(table(spark, [doc(1, prose(1))] * 3)).explain("formatted")
    assert "row_number(), 1, Partial" in capsys.readouterr().out


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(table(spark, [])).collect() == []
    assert cluster_near_duplicates(table(spark, [], FINGERPRINT_SCHEMA)).collect() == []


def test_rejects_unsupported_max_distance(spark):
    with pytest.raises(ValueError, match="0 to 3"):
        find_near_duplicate_groups(table(spark, []), max_distance=4)


def test_query_matches_reference_on_medium_dataset(spark, folders):
    rows = spark.read.parquet(f"{folders['medium']}/documents.parquet").collect()
    result_df = near_duplicate_documents(spark, folders["medium"])
    assert to_sorted_tuples(result_df) == to_sorted_tuples(
        reference_duplicate_groups(rows)
    )
