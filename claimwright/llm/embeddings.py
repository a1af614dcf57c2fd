"""Find near-duplicate vectors with an exact, tiled similarity search along the principal axes.

Unit vectors are ordered by their first principal coordinate and partitioned into blocks. Each task
compares two blocks tile by tile; blocks too far apart on that axis are skipped. Dot products are
accumulated over the leading dimensions first. The remaining dimensions contribute at most the
product of their norms, so a pair is pruned as soon as its upper bound falls below the threshold.
The few remaining candidates are verified in double precision.

There are no false negatives. The trade-off is that the number of block pairs is quadratic in the
number of distinct vectors unless they are spread widely along the first axis.

The threshold is inclusive. Other columns are ignored, and an empty input produces an empty
result.
"""

import math
from collections.abc import Iterator, Sequence
from functools import reduce
from itertools import combinations_with_replacement, groupby, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    coalesce,
    col,
    exists,
    explode,
    floor,
    forall,
    get,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    shiftright,
    sign,
    size,
    sqrt,
    transform,
    when,
    xxhash64,
    zeroifnull,
    zip_with,
)

from claimwright.llm.groups import UnionFind, find_connected_components
from claimwright.llm.tasks import Batches, map_batches, tree_reduce_arrays
from claimwright.operators.joins import lookup
from claimwright.operators.skew import HotKeys
from claimwright.storage import materialize, release

_MATCHES = "node long, root long, n_links long"

# Upper bounds are checked when cumulative explained variance reaches each of these ratios.
_STAGE_VARIANCE_SHARES = (0.5, 0.7, 0.9)
# Exceeds the float32 error in a bound, so rounding never prunes a matching pair.
_TOLERANCE = 1e-3
_ROWS_PER_CHUNK = 128
_BANDS = 128
_MAX_TASKS = 1 << 16


def find_near_duplicate_vectors(
    vectors: DataFrame,
    threshold: float = 0.9,
    tile_size: int = 4096,
    max_block_elements: int = 1 << 22,
) -> DataFrame:
    """Link (`vec_id`, `embedding`) rows whose cosine similarity is at least `threshold`.

    Returns for every row `vec_id`, `n_links` (the number of directly linked rows), `component_id`
    (the smallest id in its connected component) and `kept` (whether that is its own id).

    Vectors that are null, zero or contain a null or non-finite element are never linked, nor are
    vectors of different lengths. Repeated rows count as duplicates of each other. A null id never
    labels a component. Identical vectors are compared once, and pairs are counted but never
    materialized.

    A block holds up to about `max_block_elements` elements, and a task needs 40 bytes for each. A
    vector is shuffled once per block in its search radius, so larger blocks reduce shuffle volume.
    """
    if not 0 < threshold <= 1:
        raise ValueError("The threshold must be above 0 and at most 1")
    is_finite = forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < math.inf))
    is_usable = is_finite & exists("embedding", lambda x: x != 0)
    df = vectors.select(col("vec_id").cast("long"), "embedding")

    aggregates = F.min("vec_id").alias("first"), F.count("*").alias("copies")
    nodes = df.filter(is_usable).groupBy("embedding").agg(*aggregates)
    id_cols = {"node": monotonically_increasing_id(), "digest": _embedding_hash()}
    nodes = materialize(nodes.withColumns(id_cols))
    dim_counts = (
        nodes.select(size("embedding").alias("length")).groupBy("length").count()
    )
    matches = []
    for dim, count in dim_counts.filter("count > 1").collect():
        # With fewer blocks, there would be fewer block pairs than cores.
        n_blocks = math.isqrt(2 * vectors.sparkSession.sparkContext.defaultParallelism)
        block_size = min(
            math.ceil(max_block_elements / dim), max(tile_size, -(-count // n_blocks))
        )
        same_dim_nodes = nodes.filter(size("embedding") == dim)
        matches.append(
            _find_matches(same_dim_nodes, dim, threshold, tile_size, block_size)
        )
    matches = matches or [vectors.sparkSession.createDataFrame([], _MATCHES)]
    matches = materialize(reduce(DataFrame.union, matches))

    components = find_connected_components(
        nodes, matches.select("node", "root").toDF("a", "b")
    )
    degrees = matches.groupBy("node").agg(F.sum("n_links").alias("n_links"))
    node_results = nodes.join(degrees.join(components, "node"), "node", "left").select(
        "digest",
        (zeroifnull("n_links") + col("copies") - 1).alias("n_links"),
        coalesce("leader", "first").alias("leader"),
    )
    node_results = materialize(node_results.filter("n_links > 0"))
    release(nodes, matches)

    hashed = df.select("vec_id", when(is_usable, _embedding_hash()).alias("digest"))
    result = lookup(
        hashed, node_results, ["digest"], hot=HotKeys.of(hashed, "digest")
    ).select(
        "vec_id",
        zeroifnull("n_links").alias("n_links"),
        coalesce("leader", "vec_id").alias("component_id"),
    )
    return result.withColumn("kept", col("vec_id").eqNullSafe(col("component_id")))


class PrincipalAxes:
    """Principal axes of unit vectors by descending variance, and each pruning stage's dimensions."""

    def __init__(self, second_moments: np.ndarray):
        variances, rotation = np.linalg.eigh(second_moments)
        self.rotation = np.ascontiguousarray(rotation[:, ::-1])
        cumulative_ratios = np.cumsum(variances[::-1]) / variances.sum()
        stage_ends = {
            *(np.searchsorted(cumulative_ratios, _STAGE_VARIANCE_SHARES) + 1).tolist(),
            len(cumulative_ratios),
        }
        self.stages = list(pairwise([0, *sorted(stage_ends)]))


class Tile:
    """Vectors with precomputed factors, so one matrix product per stage updates the upper bounds.

    A stage's factors are its coordinates, the norm of the remaining coordinates (the suffix norm),
    and the previous stage's suffix norm. The last is negated in the left factor, so the product
    cancels the previous, looser bound.
    """

    def __init__(self, vectors: np.ndarray, axes: PrincipalAxes):
        self.vectors = vectors
        self.norms = np.linalg.norm(vectors, axis=1)
        rotated = (vectors @ axes.rotation / self.norms[:, None]).astype(np.float32)
        self.left_factors, self.right_factors = [], []
        prev_norm = rotated[:, :0]
        for start, end in axes.stages:
            suffix_norm = np.linalg.norm(rotated[:, end:], axis=1, keepdims=True)
            self.left_factors.append(
                np.hstack([rotated[:, start:end], suffix_norm, -prev_norm])
            )
            self.right_factors.append(
                np.hstack([rotated[:, start:end], suffix_norm, prev_norm])
            )
            prev_norm = suffix_norm

    def links(
        self, other: "Tile", threshold: float
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield, per chunk, indices into this tile, indices into `other` and a mask of linked pairs.

        When a tile is compared with itself, each pair is reported once.
        """
        for start in range(0, len(self.vectors), _ROWS_PER_CHUNK):
            rows = np.arange(start, min(start + _ROWS_PER_CHUNK, len(self.vectors)))
            rows, columns = self.contenders(rows, other, threshold)
            if not len(rows):
                continue
            dot_products = self.vectors[rows] @ other.vectors[columns].T
            adjacency = (
                dot_products / np.outer(self.norms[rows], other.norms[columns])
                >= threshold
            )
            if other is self:
                adjacency &= rows[:, None] < columns
            yield rows, columns, adjacency

    def contenders(
        self, rows: np.ndarray, other: "Tile", threshold: float
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the candidate indices from `rows` and from `other` after upper-bound pruning."""
        columns = np.arange(len(other.vectors))
        cutoff = threshold - _TOLERANCE
        bounds = None
        for left, right in zip(self.left_factors, other.right_factors, strict=True):
            if bounds is None:
                bounds = left[rows] @ right.T
            else:
                bounds += left[rows] @ right[columns].T
            row_mask = bounds.max(axis=1) >= cutoff
            rows, bounds = rows[row_mask], bounds[row_mask]
            if not len(rows):
                return rows, columns[:0]
            column_mask = bounds.max(axis=0) >= cutoff
            columns = columns[column_mask]
            bounds = bounds.compress(column_mask, axis=1)
        return rows, columns


def replicate_to_block_pairs(
    nodes: DataFrame, axis: np.ndarray, reach: float, block_size: int
) -> DataFrame:
    """Replicate `nodes` so that any two within distance `reach` on `axis` share one `cell`.

    A cell is a block pair, and `side` identifies a row's block: -1 or 1, or 0 when a block is
    paired with itself. Block boundaries come from a histogram along the axis. Nodes are
    hash-distributed within each band, so a dense region is split across as many blocks as needed.
    """
    banded = _with_band(nodes, axis)
    band_counts = dict(banded.groupBy("band").count().collect())
    starts = np.cumsum([0, *(band_counts.get(band, 0) for band in range(_BANDS))])
    starts_col = lit(starts.tolist())
    band_radius = math.ceil(reach * _BANDS / 2)

    def get_band_start(offset: int) -> Column:
        return get(
            starts_col, greatest(lit(0), least(col("band") + offset, lit(_BANDS)))
        )

    position = get_band_start(0) + pmod(
        xxhash64("node"), get_band_start(1) - get_band_start(0)
    )
    search_range = get_band_start(-band_radius), get_band_start(band_radius + 1) - 1
    candidate_blocks = sequence(*(floor(bound / block_size) for bound in search_range))
    paired = banded.withColumn("own", floor(position / block_size))
    paired = paired.withColumn("other", explode(candidate_blocks))

    max_block = greatest("own", "other")
    cell = shiftright(max_block * (max_block + 1), 1) + least("own", "other")
    side = sign(col("own") - col("other")).cast("int")
    n_tasks = min(math.comb(math.ceil(starts[-1] / block_size) + 1, 2), _MAX_TASKS)
    return (
        paired.select(*nodes.columns, cell.alias("cell"), side.alias("side"))
        .repartitionById(n_tasks, (col("cell") % n_tasks).cast("int"))
        .sortWithinPartitions("cell", "side")
    )


def _embedding_hash() -> Column:
    """Return a 128-bit hash of `embedding`, used as a join key in place of the full vector."""
    return array(*(xxhash64(lit(seed), "embedding") for seed in range(2)))


def _find_matches(
    nodes: DataFrame, dim: int, threshold: float, tile_size: int, block_size: int
) -> DataFrame:
    """Return each block pair's linked nodes with their link counts and union-find roots."""
    moments = tree_reduce_arrays(
        nodes.select("embedding"), _second_moments, np.add, np.float64
    )
    axes = nodes.sparkSession.sparkContext.broadcast(
        PrincipalAxes(moments.reshape(dim, dim))
    )

    def compare_partition(batches: Batches) -> Batches:
        for _, tile_batches in groupby(
            _split_into_tiles(batches, tile_size), lambda batch: batch["cell"][0]
        ):
            yield _compare_block_pair(list(tile_batches), axes.value, threshold)

    axis = axes.value.rotation[:, 0]
    radius = math.sqrt(2 - 2 * threshold) + _TOLERANCE
    block_pairs = replicate_to_block_pairs(
        nodes.select("node", "copies", "embedding"), axis, radius, block_size
    )
    return map_batches(block_pairs, compare_partition, _MATCHES)


def _with_band(nodes: DataFrame, axis: np.ndarray) -> DataFrame:
    """Add `band`, the histogram bin over [-1, 1] of each unit vector's projection onto `axis`."""

    def sum_array(values: Column) -> Column:
        return aggregate(values, lit(0.0), lambda acc, x: acc + x)

    # Divide by the largest absolute value to keep the squares from overflowing.
    max_abs = array_max(transform("embedding", F.abs)).cast("double")
    scale = col("scale")
    projection = sum_array(
        zip_with("embedding", lit(axis.tolist()), lambda x, w: x / scale * w)
    )
    norm = sqrt(sum_array(transform("embedding", lambda x: (x / scale) * (x / scale))))
    band = ((projection / norm + 1) * _BANDS / 2).cast("int")
    return nodes.withColumn("scale", max_abs).withColumn(
        "band", least(band, lit(_BANDS - 1))
    )


def _rescale_vectors(batch: pa.RecordBatch) -> np.ndarray:
    """Return the vectors as float64, each scaled by a power of two so its norm cannot overflow."""
    values = (
        batch["embedding"]
        .flatten()
        .to_numpy()
        .reshape(len(batch), -1)
        .astype(np.float64)
    )
    return np.ldexp(values, -np.frexp(np.abs(values).max(axis=1, keepdims=True))[1])


def _second_moments(batches: Batches) -> Iterator[np.ndarray]:
    for vectors in map(_rescale_vectors, batches):
        unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
        yield unit_vectors.T @ unit_vectors


def _split_into_tiles(batches: Batches, tile_size: int) -> Batches:
    """Yield slices of at most `tile_size` consecutive rows with the same `cell` and `side`."""
    for batch in batches:
        changes = np.diff(batch["cell"].to_numpy()) | np.diff(batch["side"].to_numpy())
        for start, end in pairwise([0, *np.flatnonzero(changes) + 1, len(batch)]):
            yield from (
                batch[i : min(i + tile_size, end)] for i in range(start, end, tile_size)
            )


def _compare_block_pair(
    batches: Sequence[pa.RecordBatch], axes: PrincipalAxes, threshold: float
) -> pa.RecordBatch:
    nodes = np.concatenate([batch["node"].to_numpy() for batch in batches])
    copy_counts = np.concatenate(
        [batch["copies"].to_numpy() for batch in batches]
    ).astype(np.float64)
    tiles = [Tile(_rescale_vectors(batch), axes) for batch in batches]
    sides = [batch["side"][0].as_py() for batch in batches]
    offsets = np.cumsum([0, *map(len, batches)])

    union_find = UnionFind(len(nodes))
    n_links = np.zeros(len(nodes))
    for left, right in combinations_with_replacement(range(len(tiles)), 2):
        if sides[left] != -sides[right]:
            continue
        spanning_edges = []
        for rows, columns, adjacency in tiles[left].links(tiles[right], threshold):
            rows = rows + offsets[left]
            columns = columns + offsets[right]
            adjacency = adjacency * 1.0
            n_links[rows] += adjacency @ copy_counts[columns]
            n_links[columns] += copy_counts[rows] @ adjacency
            spanning_edges.append(_spanning_links(rows, columns, adjacency))
        if spanning_edges:
            union_find.link(*np.hstack(spanning_edges))
    matches = {
        "node": nodes,
        "root": nodes[union_find.roots],
        "n_links": n_links.astype(np.int64),
    }
    return pa.record_batch(matches).filter(n_links > 0)


def _spanning_links(
    rows: np.ndarray, columns: np.ndarray, adjacency: np.ndarray
) -> np.ndarray:
    """Return a reduced edge set with the same connectivity as the 0/1 `adjacency` matrix.

    Each column keeps an edge to one of its rows, and rows that share a column are linked directly.
    """
    matched_columns = np.flatnonzero(adjacency.any(axis=0))
    column_edges = [
        rows[adjacency.argmax(axis=0)[matched_columns]],
        columns[matched_columns],
    ]
    return np.hstack(
        [column_edges, rows[np.argwhere(np.triu(adjacency @ adjacency.T, 1)).T]]
    )
