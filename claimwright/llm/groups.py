"""Cluster near-duplicate pairs into connected components."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimwright.llm.tasks import Batches, map_batches
from claimwright.operators.graph import connected_components
from claimwright.operators.joins import lookup
from claimwright.operators.skew import HotKeys
from claimwright.storage import materialize


class UnionFind:
    """Task-local disjoint sets over items 0..n-1. `roots` maps each item to its set's minimum.

    This lets a task emit one edge per item, to its root, instead of every matching pair.
    """

    def __init__(self, size: int):
        self.roots = np.arange(size)

    def link(self, left: np.ndarray, right: np.ndarray) -> None:
        """Merge the sets containing `left[i]` and `right[i]` for each i."""
        while True:
            left, right = self.roots[left], self.roots[right]
            is_disjoint = left != right
            if not is_disjoint.any():
                return
            left = left[is_disjoint]
            right = right[is_disjoint]
            np.minimum.at(self.roots, np.maximum(left, right), np.minimum(left, right))
            while not np.array_equal(
                grandparents := self.roots[self.roots], self.roots
            ):
                self.roots = grandparents


def find_connected_components(
    nodes: DataFrame, links: DataFrame, links_per_task: int = 200_000
) -> DataFrame:
    """Return `node` and `leader` for the `nodes` (`node`, `first`) present in `links` (`a`, `b`).

    The leader is the minimum `first` in the node's connected component. The graph is contracted
    on Spark until at most `links_per_task` edges remain, then resolved in a single task.
    """
    components = connected_components(
        links, _resolve_components_in_one_task, links_per_task
    )
    members = materialize(components.join(nodes.select("node", "first"), "node"))
    leaders = members.groupBy("component").agg(F.min("first").alias("leader"))
    hot_keys = HotKeys.of(members, "component")
    return lookup(members, leaders, ["component"], "inner", hot=hot_keys).select(
        "node", "leader"
    )


def _resolve_components_in_one_task(links: DataFrame) -> DataFrame:
    def label_components(batches: Batches) -> Batches:
        endpoints = np.hstack(
            [[batch["a"].to_numpy(), batch["b"].to_numpy()] for batch in batches]
        )
        nodes, node_indices = np.unique(endpoints, return_inverse=True)
        union_find = UnionFind(len(nodes))
        union_find.link(*node_indices)
        yield pa.record_batch({"node": nodes, "component": nodes[union_find.roots]})

    return map_batches(links.coalesce(1), label_components, "node long, component long")
