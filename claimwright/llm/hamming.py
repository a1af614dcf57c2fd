"""Cluster 64-bit fingerprints by Hamming distance.

A key scheme assigns bucket keys to each distinct fingerprint so that any two within the radius
share a bucket. Candidate pairs in each bucket are then verified by exact distance. Oversized
buckets are split into tiles, and each pair of tiles (a cell) is a separate unit of work, so no edge
is missed and no task holds more than two tiles of a bucket.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from claimwright.llm.groups import UnionFind, find_connected_components
from claimwright.llm.tasks import Batches, map_batches
from claimwright.llm.words import concat_ranges
from claimwright.operators.joins import lookup
from claimwright.operators.skew import HotKeys
from claimwright.storage import materialize

# Maps a DataFrame of `fingerprint` to a DataFrame of `fingerprint` and `bucket`, both of type long.
KeyScheme = Callable[[DataFrame], DataFrame]

TILE_SIZE = 2048

_SAMPLED_PER_TILE = 32
_PAIRS_PER_CHUNK = 1 << 20


def group_fingerprints(
    df: DataFrame,
    scheme: KeyScheme,
    radius: int,
    rank_col: str,
    tile_size: int = TILE_SIZE,
) -> DataFrame:
    """Add `leader`, the minimum `rank_col` per connected component, to a materialized `df`.

    Two rows are connected if their `fingerprint` values, which must be non-null, differ in at most
    `radius` bits. Fingerprints are deduplicated first, so exact duplicates add no comparisons.
    """
    nodes = df.groupBy(col("fingerprint").alias("node")).agg(
        F.min(rank_col).alias("first")
    )
    nodes = materialize(nodes)
    edges = find_hamming_edges(
        nodes.select(col("node").alias("fingerprint")), scheme, radius, tile_size
    )
    leaders = nodes.join(
        find_connected_components(nodes, edges), "node", "left"
    ).select(
        col("node").alias("fingerprint"), coalesce("leader", "first").alias("leader")
    )
    return lookup(df, leaders, ["fingerprint"], hot=HotKeys.of(df, "fingerprint"))


def find_hamming_edges(
    fingerprints: DataFrame, scheme: KeyScheme, radius: int, tile_size: int = TILE_SIZE
) -> DataFrame:
    """Return edges (`a`, `b`) between distinct fingerprints.

    The edges form the same connected components as the full set of pairs within `radius`.
    """
    # Bucket sizes are estimated from a sample. This affects partitioning but not correctness.
    stride = max(tile_size // _SAMPLED_PER_TILE, 1)
    sample = fingerprints.filter(pmod(xxhash64("fingerprint"), lit(stride)) == 0)
    sample = materialize(scheme(sample).select("bucket"))
    n_tiles = ceil(count("*") * stride / tile_size).cast("int").alias("tiles")
    hot_buckets = materialize(sample.groupBy("bucket").agg(n_tiles).filter("tiles > 1"))
    keyed = lookup(
        scheme(fingerprints), hot_buckets, ["bucket"], hot=HotKeys.of(sample, "bucket")
    )

    n_tiles = coalesce("tiles", lit(1))
    tiled = keyed.select(
        "bucket",
        "fingerprint",
        pmod(F.hash("fingerprint"), n_tiles).alias("own"),
        explode(sequence(lit(0), n_tiles - 1)).alias("other"),
    )
    cell_key = xxhash64("bucket", least("own", "other"), greatest("own", "other"))
    cells = (
        tiled.select(cell_key.alias("cell"), "fingerprint")
        .repartition("cell")
        .sortWithinPartitions("cell")
    )
    return map_batches(
        cells, lambda batches: _verify_candidates(batches, radius), "a long, b long"
    )


def _verify_candidates(batches: Batches, radius: int) -> Batches:
    for cells, fingerprints in _rebatch_by_cell(batches):
        pair_counts = np.searchsorted(cells, cells, "right") - np.arange(len(cells)) - 1
        has_candidates = (pair_counts > 0) | np.append(False, pair_counts[:-1] > 0)
        fingerprints = fingerprints[has_candidates]
        pair_counts = pair_counts[has_candidates]
        nodes, node_indices = np.unique(fingerprints, return_inverse=True)
        union_find = UnionFind(len(nodes))
        chunk_bounds = (
            np.flatnonzero(np.diff(np.cumsum(pair_counts) // _PAIRS_PER_CHUNK)) + 1
        )
        for rows in np.split(np.arange(len(pair_counts)), chunk_bounds):
            left = np.repeat(rows, pair_counts[rows])
            right = concat_ranges(rows + 1, pair_counts[rows])
            differing_bits = (fingerprints[left] ^ fingerprints[right]).view(np.uint64)
            is_match = np.bitwise_count(differing_bits) <= radius
            union_find.link(node_indices[left[is_match]], node_indices[right[is_match]])
        roots = nodes[union_find.roots]
        yield pa.record_batch({"a": nodes, "b": roots}).filter(nodes != roots)


def _rebatch_by_cell(batches: Batches) -> Iterator[np.ndarray]:
    """Yield cells and fingerprints from sorted batches, rebatched so that no cell is split."""
    buffer = np.zeros((2, 0), np.int64)
    for batch in batches:
        buffer = np.hstack(
            [buffer, [batch["cell"].to_numpy(), batch["fingerprint"].to_numpy()]]
        )
        if last_cell_start := np.searchsorted(buffer[0], buffer[0, -1]):
            yield buffer[:, :last_cell_start]
            buffer = buffer[:, last_cell_start:]
    if buffer.size:
        yield buffer
