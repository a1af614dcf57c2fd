"""Tests for near-duplicate detection on embeddings."""

import math

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from claimwright.llm.embeddings import (
    PrincipalAxes,
    Tile,
    replicate_to_block_pairs,
    find_near_duplicate_vectors,
)
from claimwright.llm.queries import embedding_duplicates
from tests.llm.support import (
    to_sorted_tuples,
    get_component_min_ids,
    run_reference_query,
    table,
)
from tests.support.comparing import assert_same_rows

EMBEDDING_SCHEMA = pa.schema(
    {"vec_id": pa.int64(), "embedding": pa.list_(pa.float64())}
)

INVALID_EMBEDDINGS = [
    None,
    [],
    [0.0, 0.0],
    [0.0, 0.0],
    [1.0, None],
    [1.0, math.nan],
    [1.0, math.inf],
]


def make_clustered_vectors(n_vectors, dim):
    """Generate clustered vectors with many cosine similarities on either side of 0.9."""
    rng = np.random.default_rng(dim)
    centroids = rng.normal(size=(n_vectors // 5, dim))
    vectors = centroids[rng.integers(len(centroids), size=n_vectors)]
    vectors += rng.normal(0, 0.35, vectors.shape)
    return (vectors * rng.uniform(1, 9, (n_vectors, 1))).tolist()


def brute_force_dedup(rows, threshold):
    def normalize(vector):
        is_valid = (
            vector and None not in vector and np.isfinite(vector).all() and any(vector)
        )
        return np.array(vector) / math.hypot(*vector) if is_valid else np.zeros(0)

    ids = [row[0] for row in rows]
    vectors = [normalize(row[1]) for row in rows]

    def is_similar(a, b):
        return (
            a != b
            and len(vectors[a]) == len(vectors[b])
            and vectors[a] @ vectors[b] >= threshold
        )

    canonical_ids = get_component_min_ids(ids, is_similar)
    indices = range(len(rows))
    degrees = [sum(bool(is_similar(a, b)) for b in indices) for a in indices]
    return [
        (ids[i], degrees[i], canonical_ids[i], ids[i] == canonical_ids[i])
        for i in indices
    ]


@pytest.mark.parametrize("block_values", [1 << 22, 24 * 100])
def test_degrees_and_clusters_match_brute_force(spark, block_values):
    vectors = make_clustered_vectors(400, 24)
    dense_cluster = (
        np.array(vectors[0]) + np.random.default_rng(0).normal(0, 0.01, (100, 24))
    ).tolist()
    rows = list(enumerate([*vectors, *dense_cluster, *[vectors[1]] * 100]))
    actual = find_near_duplicate_vectors(
        table(spark, rows, EMBEDDING_SCHEMA), 0.9, 64, block_values
    )
    assert to_sorted_tuples(actual) == to_sorted_tuples(brute_force_dedup(rows, 0.9))


def test_handles_edge_case_rows_and_distant_tiles(spark):
    unit_circle = [
        [math.cos(i / 50), math.sin(i / 50)] for i in range(300) if i % 70 > 3
    ]
    edge_cases = [[1e300, 1e300], [1e-300, 1e-300], [1.0, 0.0, 0.0], [1.0, -0.0, 0.0]]
    rows = list(enumerate([*INVALID_EMBEDDINGS, *unit_circle, *edge_cases]))
    rows += [(None, unit_circle[0]), (None, None), (7, unit_circle[0])]
    actual = find_near_duplicate_vectors(
        table(spark, rows, EMBEDDING_SCHEMA), threshold=0.999, tile_size=16
    )
    assert to_sorted_tuples(actual) == to_sorted_tuples(brute_force_dedup(rows, 0.999))


def test_threshold_comparison_uses_double_precision():
    angles = [0, math.acos(0.9) - 1e-11, -math.acos(0.9) - 1e-11]
    vectors = np.array([[math.cos(angle), math.sin(angle)] for angle in angles])
    tile = Tile(vectors, PrincipalAxes(vectors.T @ vectors))
    ((rows, columns, match_mask),) = tile.links(tile, 0.9)
    assert [(rows[a], columns[b]) for a, b in np.argwhere(match_mask)] == [(0, 1)]


def test_blocking_pairs_nearby_vectors_once_and_splits_dense_clusters(spark):
    projections = np.append(np.linspace(-1, 1, 400), [0.3] * 200)
    rows = [(i, [x, math.sqrt(1 - x**2)]) for i, x in enumerate(projections.tolist())]
    nodes = table(spark, rows, EMBEDDING_SCHEMA).selectExpr(
        "vec_id AS node", "embedding"
    )
    replicated = replicate_to_block_pairs(
        nodes, np.array([1.0, 0.0]), reach=0.1, block_size=50
    ).toPandas()

    pair_counts = np.zeros((len(rows), len(rows)), int)
    for _, cell in replicated.groupby("cell"):
        sides = cell["side"].to_numpy()
        pair_counts[np.ix_(cell["node"], cell["node"])] += sides[:, None] == -sides
        assert len(cell) < 150
    distances = np.abs(projections[:, None] - projections)
    assert (pair_counts[distances <= 0.1] == 1).all() and pair_counts.max() == 1
    assert not pair_counts[distances > 0.6].any()


def test_similarity_bounds_prune_unrelated_vectors():
    vectors = np.random.default_rng(0).normal(size=(600, 64))
    vectors[599] = vectors[5] + 0.1
    axes = PrincipalAxes(vectors.T @ vectors)
    left = Tile(vectors[:100], axes)
    right = Tile(vectors[100:], axes)
    rows, columns = left.contenders(np.arange(100), right, 0.9)
    assert (rows.tolist(), columns.tolist()) == ([5], [499])
    assert axes.stages[0][1] < 32


@pytest.mark.parametrize("rows", [[], list(enumerate(INVALID_EMBEDDINGS))])
def test_empty_or_invalid_input_has_no_duplicates(spark, rows):
    actual = find_near_duplicate_vectors(table(spark, rows, EMBEDDING_SCHEMA))
    assert to_sorted_tuples(actual) == [(vec_id, 0, vec_id, True) for vec_id, _ in rows]


def test_query_matches_reference_sql(spark, tmp_path):
    vectors = [*make_clustered_vectors(200, 16), *INVALID_EMBEDDINGS]
    embeddings = pa.array(vectors, pa.list_(pa.float32()))
    columns = {"vec_id": range(len(vectors)), "embedding": embeddings}
    pq.write_table(pa.table(columns), tmp_path / "embeddings.parquet")
    expected = run_reference_query("embedding_duplicates", tmp_path, "embeddings")
    assert_same_rows(embedding_duplicates(spark, str(tmp_path)), expected)
