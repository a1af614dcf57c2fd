"""Community detection over customers, shared policies and hospitals, to find candidate fraud rings.

The graph is bipartite: customers on one side, and venues (shared policies and hospitals) on the
other. Alternating between the sides, each node moves to the neighbouring community with the highest
gain in bipartite modularity (Barber, "Modularity and community detection in bipartite networks",
2007). Modularity discounts edges explained by degree alone, so a large hospital chain or group
account does not pull every node into one community.

In a ring each member uses the policies of only one or two others, and single-node moves never
assemble such a chain. Policies connected through their customers therefore start in one community.
"""

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    concat,
    count,
    count_if,
    lit,
    split,
    struct,
    xxhash64,
)

from claimwright.network.sharing import find_shared_policy_edges
from claimwright.operators.graph import connected_components
from claimwright.operators.joins import equi_join, lookup
from claimwright.operators.skew import SALTED_KEY, HotKeys, task_count
from claimwright.storage import materialize, release

# Weights are integers so that their sums do not depend on row order.
CLAIM_WEIGHT = 100

# Sharing a policy is rare and deliberate, so it weighs as much as ten claims at a hospital. A policy
# with more customers is more likely a group plan, so its weight is halved at HALF_WEIGHT_CUSTOMERS.
SHARED_POLICY_WEIGHT = 10 * CLAIM_WEIGHT
HALF_WEIGHT_CUSTOMERS = 200

# Modularity resolution, the weight of the null model. At 1, a ring that makes up most of a small
# graph would be no denser than the null model and would be split up.
RESOLUTION = 0.5

_SIDES = ("customer", "venue")
_ROUNDING_TOLERANCE = 1e-9


def build_venue_edges(policy_edges: DataFrame, visit_edges: DataFrame) -> DataFrame:
    """Build `customer` to `venue` edges with a `weight` and the venue's initial `community`.

    Venue ids are `policy:<id>` or `hospital:<id>`. A community's id is its smallest venue id.
    """
    policy_edges = materialize(policy_edges)
    weight = ceil(SHARED_POLICY_WEIGHT / (1 + col("customers") / HALF_WEIGHT_CUSTOMERS))
    shared_edges = find_shared_policy_edges(
        policy_edges, HotKeys.of(policy_edges, "policy_id")
    )
    policies = shared_edges.select(
        "customer_id", concat(lit("policy:"), "policy_id"), weight
    )
    hospital = concat(lit("hospital:"), "hospital_id")
    hospitals = visit_edges.select(
        "customer_id", hospital, CLAIM_WEIGHT * col("claims"), hospital
    )
    return _with_initial_community(materialize(policies.toDF(*_SIDES, "weight"))).union(
        hospitals
    )


def find_communities(edges: DataFrame) -> DataFrame:
    """Return one row per node with its community and metrics for prioritising communities.

    `cohesion` is the fraction of the members' edge weight that is internal to the community.
    Iterates until modularity stops improving. Ties are broken by the smallest community id, so the
    result is deterministic. Edges are partitioned once per side, and each update shuffles one
    message per edge.
    """
    edges = materialize(edges)
    hot = HotKeys.of(edges, *_SIDES)
    total_weight, n_edges = edges.agg(F.sum("weight"), count("*")).first()
    total_weight, n_partitions = total_weight or 1, task_count(
        edges.sparkSession, n_edges
    )
    edges = materialize(_with_degrees(edges, hot))
    edges_by_side = {
        side: _partition_by_side(edges, side, hot, n_partitions) for side in _SIDES
    }

    def update_side(side: str, other_side: str, assignments: DataFrame) -> DataFrame:
        neighbours = _with_community_volume(assignments, other_side, total_weight)
        neighbours = hot.route_copies(neighbours, [other_side])
        messages = equi_join(
            edges_by_side[other_side], neighbours, [SALTED_KEY, other_side], "inner"
        )
        is_hot = hot.parts([side]) > 1
        # Non-hot nodes receive few messages, so one task can both sum them and pick the best move.
        groups = messages.filter(is_hot), messages.filter(~is_hot).repartition(
            n_partitions, side
        )
        hot_moves, other_moves = (
            _find_best_moves(group, side, total_weight) for group in groups
        )
        return materialize(other_moves.union(hot_moves))

    def run_iteration(venues: DataFrame) -> tuple[float, DataFrame, DataFrame]:
        customers = update_side("customer", "venue", venues)
        venues = update_side("venue", "customer", customers)
        return (
            (venues.agg(F.sum("gain")).first()[0] or 0) / total_weight,
            customers,
            venues,
        )

    initial_venues = edges.selectExpr("venue", "community", "venue_degree AS degree")
    try:
        modularity, customers, venues = run_iteration(
            materialize(initial_venues.distinct())
        )
        while (next_state := run_iteration(venues))[
            0
        ] > modularity + _ROUNDING_TOLERANCE:
            release(customers, venues)
            modularity, customers, venues = next_state
    finally:
        for persisted_edges in edges_by_side.values():
            persisted_edges.unpersist()
    return _summarise_communities(customers, venues)


def _with_initial_community(policies: DataFrame) -> DataFrame:
    """Add `community`, the smallest venue id in each policy's connected component.

    A customer only connects policies of comparable weight, so a group plan does not merge rings.
    """
    hot = HotKeys.of(policies, *_SIDES)
    main_policies = policies.groupBy("customer").agg(
        F.max(struct("weight", "venue")).alias("main")
    )
    with_main = lookup(policies, main_policies, ["customer"], "inner", hot=hot)
    edges = (
        with_main.filter("2 * weight >= main.weight")
        .select("venue", "main.venue")
        .toDF("a", "b")
    )
    components = connected_components(edges).toDF("venue", "component")
    assignments = lookup(policies, components, ["venue"], hot=hot)
    assignments = materialize(
        assignments.withColumn("component", coalesce("component", "venue"))
    )
    labels = assignments.groupBy("component").agg(F.min("venue").alias("community"))
    labelled = lookup(
        assignments,
        labels,
        ["component"],
        "inner",
        hot=HotKeys.of(assignments, "component"),
    )
    return labelled.select(*policies.columns, "community")


def _with_degrees(edges: DataFrame, hot: HotKeys) -> DataFrame:
    result = edges
    for side in _SIDES:
        degrees = edges.groupBy(side).agg(F.sum("weight").alias(f"{side}_degree"))
        result = lookup(result, degrees, [side], "inner", hot=hot)
    return result


def _partition_by_side(
    edges: DataFrame, side: str, hot: HotKeys, n_partitions: int
) -> DataFrame:
    """Partition, sort and persist the edges so that joins on `side` neither shuffle nor sort them."""
    salted = hot.route(edges.drop("community", f"{side}_degree"), [side])
    partitioned = salted.repartition(
        n_partitions, SALTED_KEY, side
    ).sortWithinPartitions(SALTED_KEY, side)
    # Spark uses a persisted DataFrame's partitioning and ordering only after it has been computed.
    partitioned.persist(StorageLevel.DISK_ONLY).count()
    return partitioned


def _with_community_volume(
    assignments: DataFrame, side: str, total_weight: int
) -> DataFrame:
    """Return each node of `side` with its `community` and that community's `volume` on this side."""
    volumes = assignments.groupBy("community").agg(F.sum("degree").alias("volume"))
    hot_communities = HotKeys.of_shares(
        volumes, "community", col("volume") / total_weight
    )
    return lookup(
        assignments.select(side, "community"),
        volumes,
        ["community"],
        hot=hot_communities,
    )


def _find_best_moves(messages: DataFrame, side: str, total_weight: int) -> DataFrame:
    """Return the community with the highest modularity gain for each node of `side`."""
    community_weights = messages.groupBy(side, "community", "volume").agg(
        F.sum("weight").alias("inside"), F.max(f"{side}_degree").alias("degree")
    )
    expected = RESOLUTION * col("degree") * (col("volume") / total_weight)
    candidate = struct(
        (expected - col("inside")).alias("loss"), "community", "inside", "degree"
    )
    best = community_weights.groupBy(xxhash64(side), side).agg(
        F.min(candidate).alias("best")
    )
    return best.select(side, "best.*").withColumn("gain", -col("loss")).drop("loss")


def _summarise_communities(customers: DataFrame, venues: DataFrame) -> DataFrame:
    assignment_cols = ["community", "inside", "degree"]
    venue_parts = split("venue", ":", 2)
    nodes = customers.select(
        lit("customer").alias("node_type"),
        col("customer").alias("node_id"),
        *assignment_cols,
    ).union(venues.select(venue_parts[0], venue_parts[1], *assignment_cols))
    node_type = col("node_type")
    metrics = nodes.groupBy("community").agg(
        count_if(node_type == "customer").alias("community_customers"),
        count_if(node_type == "policy").alias("community_policies"),
        count_if(node_type == "hospital").alias("community_hospitals"),
        (F.sum("inside") / F.sum("degree")).alias("cohesion"),
    )
    hot_communities = HotKeys.of(nodes, "community")
    members = lookup(
        nodes.drop("inside", "degree"), metrics, ["community"], hot=hot_communities
    )
    return members.withColumnRenamed("community", "community_id")
