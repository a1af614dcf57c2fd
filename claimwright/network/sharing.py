"""The graph of customers linked by shared policies, as policyholders or claimants."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, lit, xxhash64

from claimwright.functions.rules import all_present
from claimwright.operators.graph import connected_components
from claimwright.operators.joins import lookup
from claimwright.operators.skew import HotKeys
from claimwright.storage import materialize, rematerialize, scratch_folder

_EDGE_KEYS = ["customer_id", "policy_id"]

# Pruning the edges is worth a rewrite once the ratio of visited customers to edges exceeds this.
_DONE_PER_LINK = 0.2


def build_policy_edges(bronze: DataFrame, policy_raw: DataFrame) -> DataFrame:
    """Return the distinct customer-policy pairs from all claim and policy rows, valid or not."""
    return (
        bronze.select(_EDGE_KEYS)
        .union(policy_raw.select(_EDGE_KEYS))
        .filter(all_present(*_EDGE_KEYS))
        .distinct()
    )


def find_shared_policy_edges(edges: DataFrame, hot: HotKeys) -> DataFrame:
    """Return edges to policies with multiple `customers`, adding each policy's `first_customer`.

    Linking each customer to `first_customer` connects them all without generating every pair.
    """
    policies = edges.groupBy(xxhash64("policy_id").alias("hash"), "policy_id").agg(
        F.min("customer_id").alias("first_customer"), count("*").alias("customers")
    )
    shared_policies = policies.filter("customers > 1").drop("hash")
    return lookup(edges, shared_policies, ["policy_id"], "inner", hot=hot)


def find_customer_clusters(edges: DataFrame) -> DataFrame:
    """Return each customer's connected component, identified by its smallest customer id."""
    edges = materialize(edges)
    shared_edges = find_shared_policy_edges(edges, HotKeys.of(edges, "policy_id"))
    customer_edges = shared_edges.select("customer_id", "first_customer").toDF("a", "b")
    components = connected_components(customer_edges).toDF("customer_id", "component")
    # All customers of a policy are in one cluster, so the policy can be counted under any of them.
    policy_counts = edges.groupBy(xxhash64("policy_id"), "policy_id").agg(
        F.min("customer_id").alias("customer_id"), lit(1).alias("policies")
    )
    customers = materialize(
        edges.select("customer_id", lit(0).alias("policies"))
        .unionByName(policy_counts.select("customer_id", "policies"))
        .groupBy("customer_id")
        .agg(F.sum("policies").alias("policies"))
        .join(components, "customer_id", "left")
        .withColumn("component", coalesce("component", "customer_id"))
    )
    cluster_sizes = customers.groupBy("component").agg(
        F.min("customer_id").alias("cluster_id"),
        count("*").alias("cluster_customers"),
        F.sum("policies").alias("cluster_policies"),
    )
    members = lookup(
        customers, cluster_sizes, ["component"], hot=HotKeys.of(customers, "component")
    )
    return members.drop("component", "policies")


def compute_link_distances(edges: DataFrame, sources: DataFrame) -> DataFrame:
    """Return each reachable customer's nearest source and hop count, breaking ties by smallest id.

    Runs a multi-source breadth-first search. Each step expands only the frontier, whose visited
    neighbours can only be in the current or previous level. Once enough customers have been
    visited, their edges are pruned so that later steps read less data.
    """
    edges = materialize(edges)
    hot = HotKeys.of(edges, *_EDGE_KEYS)
    shared_edges = materialize(find_shared_policy_edges(edges, hot).select(_EDGE_KEYS))
    frontier = sources.selectExpr(
        "customer_id", "0 AS hops", "customer_id AS nearest_source_id"
    )
    reader = edges.sparkSession.read.schema(frontier.schema)
    scratch_dir = scratch_folder(edges.sparkSession)

    def propagate(reached: DataFrame, side: str, other_side: str) -> DataFrame:
        messages = lookup(shared_edges, reached, [side], "inner", hot=hot)
        return messages.groupBy(other_side).agg(
            F.min("nearest_source_id").alias("nearest_source_id")
        )

    level_paths: list[str] = []
    n_edges = shared_edges.count()
    n_visited = 0
    first_unpruned_level = 0
    while True:
        level_paths.append(f"{scratch_dir}/{len(level_paths)}")
        frontier.write.parquet(level_paths[-1])
        level = reader.parquet(level_paths[-1])
        if not (level_size := level.count()):
            return reader.parquet(*level_paths)
        if n_visited > n_edges * _DONE_PER_LINK:
            visited = reader.parquet(*level_paths[first_unpruned_level:-1])
            remaining_edges = lookup(
                shared_edges, visited, ["customer_id"], "left_anti", hot=hot
            )
            shared_edges = rematerialize(shared_edges, remaining_edges)
            n_edges = shared_edges.count()
            n_visited = 0
            first_unpruned_level = len(level_paths) - 1
        n_visited += level_size
        reached = propagate(
            propagate(level, "customer_id", "policy_id"), "policy_id", "customer_id"
        )
        unvisited = reached.join(
            reader.parquet(*level_paths[-2:]), "customer_id", "left_anti"
        )
        frontier = unvisited.withColumn("hops", lit(len(level_paths)))
