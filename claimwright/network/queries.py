"""Network analyses over a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession

from claimwright.fraud.verdicts import find_confirmed_fraud_customers
from claimwright.layers.versions import current_claims
from claimwright.network import communities, sharing, visits
from claimwright.operators.skew import HotKeys
from claimwright.sources.dataset import Dataset
from claimwright.storage import materialize


def shared_policy_clusters(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cluster customers connected transitively by shared policies, as candidate fraud rings."""
    dataset = Dataset(spark, sf_dir)
    return sharing.find_customer_clusters(
        sharing.build_policy_edges(dataset.claims_bronze, dataset.policy_raw)
    )


def fraud_link_distance(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the number of shared-policy hops from each customer to confirmed fraud."""
    dataset = Dataset(spark, sf_dir)
    bronze = dataset.claims_bronze
    sources = find_confirmed_fraud_customers(
        bronze, dataset.claim_reviews, HotKeys.of(bronze, "claim_id")
    )
    return sharing.compute_link_distances(
        sharing.build_policy_edges(bronze, dataset.policy_raw), sources
    )


def fraud_risk_propagation(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Propagate risk from customers with confirmed fraud over the customer-hospital graph."""
    dataset = Dataset(spark, sf_dir)
    claims = materialize(current_claims(dataset.claims_bronze, *visits.SIDES))
    hot = HotKeys.of(claims, *visits.SIDES)
    sources = find_confirmed_fraud_customers(claims, dataset.claim_reviews, hot)
    return visits.run_personalised_pagerank(
        visits.build_visit_edges(claims), sources, hot
    )


def collusion_core(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find the k-core of customers and hospitals connected by repeated claims."""
    claims = current_claims(Dataset(spark, sf_dir).claims_bronze, *visits.SIDES)
    return visits.find_k_core(visits.build_visit_edges(claims))


def fraud_ring_communities(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Detect dense communities of customers, shared policies and hospitals for investigation."""
    dataset = Dataset(spark, sf_dir)
    edges = communities.build_venue_edges(
        sharing.build_policy_edges(dataset.claims_bronze, dataset.policy_raw),
        visits.build_visit_edges(
            current_claims(dataset.claims_bronze, *visits.SIDES, sifted=True)
        ),
    )
    return communities.find_communities(edges)
