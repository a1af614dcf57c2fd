"""Edge-case tests for near-duplicate detection, audit sampling and network analysis."""

from collections import defaultdict
from datetime import date, timedelta
from math import ceil, nextafter, sqrt
from random import Random

import numpy as np
import pytest

from claimwright.fraud.duplicates import find_near_duplicates
from claimwright.fraud.queries import audit_sample
from claimwright.fraud.worklists import stratified_sample
from claimwright.network import sharing, visits
from claimwright.network.queries import fraud_ring_communities
from tests.support.comparing import (
    assert_same_rows,
    index_by_key,
    column,
    run_reference_query,
    to_sorted_tuples,
)
from tests.support.rows import claim, make_claims_df, make_df, write_dataset


@pytest.mark.parametrize("max_direct_cell", [0, 100, 10_000])
def test_near_duplicate_detection_is_exact_in_dense_cells(
    in_parallel, tmp_path, max_direct_cell
):
    rng = Random(5)
    boundary_amounts = [
        98.0,
        100.0,
        nextafter(98.0, 0),
        nextafter(100.0, 200),
        0.49,
        0.5,
        102.04,
        102.05,
    ]
    claims = [
        claim(
            f"c{number}",
            claim_amount=rng.choice(
                [*boundary_amounts, *[rng.randrange(9000, 11000) / 100] * 8]
            ),
            claim_date=date(1969, 12, 25) + timedelta(int(rng.triangular(0, 24))),
        )
        for number in range(400)
    ]

    def search(spark, max_direct_cell):
        return find_near_duplicates(
            make_claims_df(spark, *claims), max_direct_cell
        ).toArrow()

    expected = run_reference_query(
        "near_duplicate_claims", write_dataset(tmp_path, claims_bronze=claims)
    )
    assert_same_rows(in_parallel(search), expected)


def test_audit_sample_depends_on_seed_but_not_partitioning(spark):
    gold_df = spark.range(500).selectExpr(
        "string(id) AS claim_id",
        "'HIGH_AMOUNT' AS fraud_flag",
        "date(null) AS claim_date",
        "double(id) AS claim_amount",
    )
    sampled_ids = column(stratified_sample(gold_df), "claim_id")
    assert column(stratified_sample(gold_df.repartition(5)), "claim_id") == sampled_ids
    assert column(stratified_sample(gold_df, seed=1), "claim_id") != sampled_ids


def test_link_distances_break_ties_by_lowest_source_id(spark):
    chain = [(f"u{n + offset:02d}", f"p{n}") for n in range(12) for offset in (0, 1)]
    edges_df = make_df(
        spark, [*chain, ("apart", "own")], "customer_id string, policy_id string"
    )
    sources_df = make_df(
        spark, [("u00",), ("u12",), ("uninsured",)], "customer_id string"
    )
    expected = [
        (f"u{n:02d}", min(n, 12 - n), "u00" if n <= 6 else "u12") for n in range(13)
    ]
    expected.append(("uninsured", 0, "uninsured"))
    assert (
        to_sorted_tuples(sharing.compute_link_distances(edges_df, sources_df))
        == expected
    )


def test_k_core_prunes_low_degree_nodes_iteratively(spark):
    core_edges = [
        (f"u{customer}", f"h{hospital}", 2)
        for customer in range(3)
        for hospital in range(3)
    ]
    tail_edges = [
        (f"u{n}", f"h{n + offset}", 2) for n in range(3, 7) for offset in (-1, 0, 1)
    ]
    edges_df = make_df(
        spark,
        core_edges + tail_edges,
        "customer_id string, hospital_id string, claims long",
    )
    members_df = visits.find_k_core(edges_df).drop("node_type")
    assert to_sorted_tuples(members_df) == [
        (f"{prefix}{n}", 3, 6) for prefix in "hu" for n in range(3)
    ]


def test_fraud_rings_are_detected_despite_shared_hub_hospital(spark, tmp_path):
    visit_rows = [(f"loner{n}", f"own{n}", "chain") for n in range(120)]
    rings = [[f"ring{ring_id}-{n}" for n in range(9)] for ring_id in range(4)]
    for ring_id, members in enumerate(rings):
        hospitals = [f"clinic{ring_id}a", f"clinic{ring_id}a", f"clinic{ring_id}b"]
        for member, neighbour in zip(members, members[1:] + members[:1], strict=True):
            visit_rows += [(member, f"of-{neighbour}", "chain")]
            visit_rows += [(member, f"of-{member}", hospital) for hospital in hospitals]
    claims = [
        claim(f"c{n}", customer_id=customer, policy_id=policy, hospital_id=hospital)
        for n, (customer, policy, hospital) in enumerate(visit_rows)
    ]
    communities_df = fraud_ring_communities(
        spark, write_dataset(tmp_path, claims_bronze=claims)
    )

    suspects_by_community = defaultdict(set)
    for node in communities_df.where(
        "node_type = 'customer' AND community_policies > 0"
    ).collect():
        suspects_by_community[node.community_id].add(node.node_id)
        assert (node.community_customers, node.community_hospitals) == (9, 2)
        assert node.cohesion > 0.9
    assert sorted(suspects_by_community.values(), key=min) == list(map(set, rings))


@pytest.mark.parametrize("sizes, loners", [([20, 21, 50], 100), ([50], 0)])
def test_shared_policy_ring_forms_one_community_at_any_size(
    spark, tmp_path, sizes, loners
):
    customer_policies = [
        (f"ring{size}-{n}", f"shared{size}") for size in sizes for n in range(size)
    ]
    customer_policies += [(f"loner{n}", f"own{n}") for n in range(loners)]
    claims = [
        claim(
            f"{customer}-{n}",
            customer_id=customer,
            policy_id=policy,
            hospital_id=customer,
        )
        for customer, policy in customer_policies
        for n in range(2)
    ]
    communities_df = fraud_ring_communities(
        spark, write_dataset(tmp_path, claims_bronze=claims)
    )
    assert (
        column(communities_df.where("node_type = 'policy'"), "community_customers")
        == sizes
    )


@pytest.mark.parametrize("tables", ["medium", "large"])
def test_communities_match_confirmed_fraud_rings(result, folders, tables):
    clusters, claims, verdicts = (
        run_reference_query(name, folders[tables]).to_pandas()
        for name in ("shared_policy_clusters", "current_claims", "claim_verdicts")
    )
    fraud_rate = (
        clusters.merge(claims).merge(verdicts).groupby("cluster_id").is_fraud.mean()
    )
    is_ring = (clusters.cluster_customers >= 4) & (
        clusters.cluster_id.map(fraud_rate) > 0.55
    )
    nodes = result(fraud_ring_communities).to_pandas().query("node_type == 'customer'")
    members = clusters[is_ring].merge(nodes, left_on="customer_id", right_on="node_id")
    overlap_size = members.groupby(["cluster_id", "community_id"]).node_id.transform(
        "size"
    )
    assert members.cluster_id.nunique() >= 5
    assert (overlap_size / members.cluster_customers).mean() > 0.8
    assert (overlap_size / members.community_customers).mean() > 0.8


@pytest.mark.parametrize("tables", ["medium", "awkward"])
def test_each_node_with_a_visit_is_in_exactly_one_community(result, folders, tables):
    nodes = index_by_key(result(fraud_ring_communities), "node_type", "node_id")
    for row in run_reference_query("current_claims", folders[tables]).to_pylist():
        if None not in (row["customer_id"], row["hospital_id"]):
            assert ("customer", row["customer_id"]) in nodes
            assert ("hospital", row["hospital_id"]) in nodes
    assert all(0 <= node["cohesion"] <= 1 for node in nodes.values())
