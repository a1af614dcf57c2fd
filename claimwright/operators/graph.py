"""Graph connectivity on DataFrames. Both operators take a logarithmic number of iterations.

Each iteration is materialized to shared scratch storage, so query plans stay short and losing an
executor costs at most the current iteration.
"""

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    isnull,
    least,
    lit,
    struct,
    xxhash64,
)

from claimwright.operators.joins import lookup
from claimwright.operators.skew import NO_HOT_KEYS, HotKeys
from claimwright.storage import materialize, rematerialize

# Inputs up to this size cannot overload a task, so the final iterations skip hot key detection.
_SKEW_CHECK_ROW_THRESHOLD = 10_000


def find_roots(forest: DataFrame) -> DataFrame:
    """Add `root` and `depth` to a forest of `node` and `parent` rows, where roots have a null parent.

    Uses pointer jumping: in each iteration a node replaces its ancestor pointer with that
    ancestor's, doubling the distance covered. Nodes that have reached a root are not rewritten.
    """
    is_root = isnull("parent")
    initial_cols = {
        "root": coalesce("parent", "node"),
        "depth": (~is_root).cast("int"),
        "done": is_root,
    }
    pointers = materialize(forest.withColumns(initial_cols))
    resolved: list[DataFrame] = []
    while n_unresolved := (unresolved := pointers.filter("NOT done")).count():
        ancestors = reduce(DataFrame.union, [*resolved, pointers]).select(
            col("node").alias("root"), struct("root", "depth", "done").alias("next")
        )
        updated_cols = {
            "root": coalesce("next.root", "root"),
            "depth": col("depth") + coalesce("next.depth", lit(0)),
            "done": coalesce("next.done", lit(True)),
        }
        resolved.append(pointers.filter("done"))
        joined = lookup(
            unresolved,
            ancestors,
            ["root"],
            hot=_detect_hot_keys(unresolved, n_unresolved, "root"),
        )
        pointers = materialize(joined.withColumns(updated_cols).drop("next"))
    return reduce(DataFrame.union, [*resolved, pointers]).drop("done")


def connected_components(
    edges: DataFrame,
    small_graph_solver: Callable[[DataFrame], DataFrame] | None = None,
    max_solver_edges: int = 0,
) -> DataFrame:
    """Return each `node` of the edges (`a`, `b`) with its `component`, identified by a member node.

    Nodes with only a self-loop are excluded. Each iteration contracts every node into the
    neighbour, itself included, that comes first in a new pseudo-random order. This shrinks any
    graph, even a long chain, by a constant factor (Boegeholz, Brand and Todor, "In-database
    connected component analysis", 2020). Hot nodes sort first, so stars contract in one iteration.

    To skip the final iterations, `small_graph_solver` can compute the components once at most
    `max_solver_edges` edges remain.
    """
    edges = materialize(_normalise_edges(edges))
    components = edges.select(
        col("a").alias("node"), col("b").alias("component")
    ).limit(0)
    contractions: list[tuple[DataFrame, HotKeys]] = []
    while n_edges := edges.count():
        if small_graph_solver and n_edges <= max_solver_edges:
            components = small_graph_solver(edges)
            break
        hot = _detect_hot_keys(edges, n_edges, "a", "b")
        mapping = materialize(
            _merge_into_neighbours(edges, hot, seed=len(contractions))
        )
        relabelled = edges
        for endpoint in ("a", "b"):
            relabelled = lookup(
                relabelled, mapping.toDF(endpoint, "into"), [endpoint], "inner", hot=hot
            )
            relabelled = relabelled.withColumn(endpoint, col("into")).drop("into")
        edges = rematerialize(edges, _normalise_edges(relabelled))
        contractions.append((mapping, _detect_hot_keys(mapping, n_edges, "into")))

    for mapping, hot in reversed(contractions):
        resolved = lookup(
            mapping, components.toDF("into", "component"), ["into"], hot=hot
        )
        components = resolved.select(
            "node", coalesce("component", "into").alias("component")
        )
    return components


def _detect_hot_keys(df: DataFrame, n_rows: int, *keys: str) -> HotKeys:
    return HotKeys.of(df, *keys) if n_rows > _SKEW_CHECK_ROW_THRESHOLD else NO_HOT_KEYS


def _normalise_edges(edges: DataFrame) -> DataFrame:
    endpoints = least("a", "b").alias("a"), greatest("a", "b").alias("b")
    return edges.filter("a != b").select(*endpoints).distinct()


def _merge_into_neighbours(edges: DataFrame, hot: HotKeys, seed: int) -> DataFrame:
    a, b = (
        struct(
            -hot.parts([endpoint]),
            xxhash64(endpoint, lit(seed)),
            col(endpoint).alias("id"),
        )
        for endpoint in ("a", "b")
    )
    candidates = edges.select(
        explode(array("a", "b")).alias("node"), least(a, b).alias("offer")
    )
    return candidates.groupBy("node").agg(F.min("offer")["id"].alias("into"))
