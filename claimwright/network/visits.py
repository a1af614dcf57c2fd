"""The bipartite graph of customers and the hospitals on their claims."""

from itertools import permutations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    count_if,
    inline,
    lit,
    struct,
    when,
    zeroifnull,
)

from claimwright.functions.rules import all_present
from claimwright.operators.joins import lookup
from claimwright.operators.skew import HotKeys
from claimwright.storage import materialize, rematerialize

SIDES = CUSTOMER, HOSPITAL = "customer_id", "hospital_id"

# Steps in one query plan reuse the edge shuffles; materializing limits recomputation on failure.
_STEPS_PER_PLAN = 5


def build_visit_edges(claims: DataFrame) -> DataFrame:
    """Build one edge per customer-hospital pair, with its number of `claims`."""
    return (
        claims.filter(all_present(*SIDES))
        .groupBy(*SIDES)
        .agg(count("*").alias("claims"))
    )


def find_k_core(
    edges: DataFrame, min_claims: int = 2, min_degree: int = 3
) -> DataFrame:
    """Return the k-core, for k = `min_degree`, over edges with at least `min_claims` claims.

    Nodes below `min_degree` are removed iteratively until none remain. Each iteration follows only
    the edges of the removed nodes and decrements their neighbours' counts. The edge table is
    rewritten only once half of its edges have been removed.
    """
    customer, hospital = (struct(*_node_columns(side)) for side in SIDES)
    both_directions = array(
        *(struct(*endpoints) for endpoints in permutations([customer, hospital]))
    )
    frequent_edges = edges.filter(col("claims") >= min_claims)
    arcs = materialize(
        frequent_edges.select(
            inline(both_directions).alias("node", "partner"), "claims"
        )
    )
    hot = HotKeys.of(arcs, "node", "partner")
    n_arcs = arcs.count()

    agg_exprs = count("*").alias("partners"), F.sum("claims").alias("claims")
    members = materialize(arcs.groupBy("node").agg(*agg_exprs))
    is_low_degree = col("partners") < min_degree
    while True:
        n_low_degree, n_active_arcs = members.agg(
            count_if(is_low_degree), F.sum("partners")
        ).first()
        if not n_low_degree:
            return members.select("node.*", "partners", "claims")
        if 2 * n_active_arcs < n_arcs:
            active = arcs
            for endpoint in ("node", "partner"):
                active = lookup(
                    active,
                    members.select("node").toDF(endpoint),
                    [endpoint],
                    "left_semi",
                    hot=hot,
                )
            arcs = rematerialize(arcs, active)
            n_arcs = n_active_arcs
        removed = lookup(
            arcs,
            members.filter(is_low_degree).select("node"),
            ["node"],
            "left_semi",
            hot=hot,
        )
        decrements = (
            removed.groupBy("partner")
            .agg(*agg_exprs)
            .toDF("node", "lost_partners", "lost_claims")
        )
        updated_counts = {
            name: col(name) - zeroifnull(f"lost_{name}")
            for name in ("partners", "claims")
        }
        remaining = (
            members.filter(~is_low_degree)
            .join(decrements, "node", "left")
            .withColumns(updated_counts)
        )
        members = rematerialize(members, remaining.select(members.columns))


def run_personalised_pagerank(
    edges: DataFrame,
    sources: DataFrame,
    hot: HotKeys,
    steps: int = 10,
    damping: float = 0.85,
) -> DataFrame:
    """Run personalised PageRank for exactly `steps` iterations, restarting at `sources`.

    The graph is bipartite, so one side's scores at two consecutive iterations (`now` and `next`)
    determine the other side's scores one iteration later. Each step is therefore a single join and
    aggregation, half the cost of updating all scores at once.
    """
    source_flags = sources.withColumn("is_source", lit(True))
    edges = materialize(lookup(edges.select(*SIDES), source_flags, [CUSTOMER], hot=hot))
    n_sources = edges.filter("is_source").select(CUSTOMER).distinct().count()
    initial_score = when(bool_or("is_source"), 1 / max(n_sources, 1)).otherwise(0.0)
    restart = {CUSTOMER: (1 - damping) * initial_score, HOSPITAL: lit(0.0)}
    degree = count("*").alias("degree")

    def propagate(scores: DataFrame, side: str, other_side: str) -> DataFrame:
        updated_scores = (
            (restart[other_side] + damping * F.sum(col(score) / col("degree"))).alias(
                score
            )
            for score in ("now", "next")
        )
        messages = lookup(edges, scores, [side], "inner", hot=hot)
        return messages.groupBy(other_side).agg(degree, *updated_scores)

    side, other_side = SIDES
    scores = edges.groupBy(side).agg(
        degree, initial_score.alias("now"), restart[side].alias("next")
    )
    for steps_left in reversed(range(steps - 1)):
        scores = propagate(scores, side, other_side)
        side, other_side = other_side, side
        if steps_left % _STEPS_PER_PLAN == 0:
            scores = materialize(scores)
    other_scores = propagate(scores, side, other_side).select(
        *_node_columns(other_side), col("now").alias("score")
    )
    return other_scores.union(scores.select(*_node_columns(side), "next"))


def _node_columns(side: str) -> tuple[Column, Column]:
    return lit(side.removesuffix("_id")).alias("node_type"), col(side).alias("node_id")
