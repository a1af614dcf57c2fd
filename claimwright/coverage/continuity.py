"""Coverage continuity: continuous spans, renewal chains and daily in-force exposure."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_add,
    datediff,
    explode,
    floor,
    isnotnull,
    least,
    lit,
    sequence,
    struct,
    try_divide,
    unix_date,
    zeroifnull,
)

from claimwright.operators.graph import find_roots
from claimwright.operators.intervals import aggregate_covering, sessionize_intervals
from claimwright.operators.joins import lookup
from claimwright.operators.skew import HotKeys

PERIOD = ("policy_start_date", "policy_end_date")
_VALID_PERIOD = "policy_start_date <= policy_end_date"


def build_coverage_spans(policies: DataFrame) -> DataFrame:
    """Merge each customer's policy periods into continuous spans, with the lapse before each."""
    periods = (
        policies.filter(_VALID_PERIOD)
        .groupBy("customer_id", "policy_start_date")
        .agg(
            F.max("policy_end_date").alias("policy_end_date"),
            count("*").alias("policies"),
        )
    )
    return (
        sessionize_intervals(periods, "customer_id", *map(unix_date, PERIOD), max_gap=1)
        .groupBy("customer_id", "run")
        .agg(
            F.min("policy_start_date").alias("span_start"),
            F.max("policy_end_date").alias("span_end"),
            F.sum("policies").alias("policies"),
            (F.max("gap") - 1).alias("lapse_days"),
        )
        .drop("run")
    )


def find_early_claims(
    claims: DataFrame, spans: DataFrame, hot_keys: HotKeys, waiting_days: int = 30
) -> DataFrame:
    """Return positive-amount claims in the first `waiting_days` of a customer's coverage span.

    Renewals extend a span, so these claims follow a first policy or a lapse. The range join uses
    date buckets of `waiting_days`, which limits fan-out: only a few of a customer's spans can
    start near any one bucket.
    """

    def date_bucket(day: Column | str) -> Column:
        return floor(unix_date(day) / waiting_days)

    waiting_end = least("span_end", date_add("span_start", waiting_days - 1))
    buckets = sequence(date_bucket("span_start"), date_bucket(waiting_end))
    bucketed_spans = spans.withColumn("stretch", explode(buckets))
    bucketed_claims = claims.filter("claim_amount > 0").withColumn(
        "stretch", date_bucket("claim_date")
    )
    return (
        lookup(
            bucketed_claims,
            bucketed_spans,
            ["customer_id", "stretch"],
            "inner",
            hot=hot_keys,
        )
        .filter(col("claim_date").between(col("span_start"), waiting_end))
        .withColumn("days_insured", datediff("claim_date", "span_start"))
        .select(*claims.columns, "span_start", "days_insured", "lapse_days")
    )


def build_renewal_chains(policies: DataFrame, hot_keys: HotKeys) -> DataFrame:
    """Link each policy to its predecessor and the root of its renewal chain, at any depth.

    The predecessor is the same customer's policy that ends the day before this one starts. Ties
    are broken by the smallest policy id.
    """
    nodes = policies.filter(_VALID_PERIOD).withColumn(
        "node", struct("policy_id", "policy_start_date")
    )
    predecessors = nodes.groupBy(
        "customer_id", date_add("policy_end_date", 1).alias("policy_start_date")
    ).agg(F.min("node").alias("parent"))
    edges = lookup(
        nodes, predecessors, ["customer_id", "policy_start_date"], hot=hot_keys
    )
    return find_roots(edges.select("node", "parent")).select(
        "node.policy_id",
        col("parent.policy_id").alias("previous_policy_id"),
        col("root.policy_id").alias("first_policy_id"),
        col("depth").alias("renewals"),
        col("root.policy_start_date").alias("insured_since"),
    )


def compute_daily_exposure(claims: DataFrame, policies: DataFrame) -> DataFrame:
    """Compute policies in force, total sum insured and claims per 1,000 policies by claim date."""
    daily_counts = claims.filter(isnotnull("claim_date")).groupBy("claim_date").count()
    exposure_aggs = {
        "policies": (F.sum, lit(1)),
        "total_insured": (F.sum, col("sum_insured")),
    }
    in_force = aggregate_covering(
        daily_counts, policies, [], "claim_date", PERIOD, exposure_aggs
    )
    return in_force.withColumns(
        {name: zeroifnull(name) for name in exposure_aggs}
    ).select(
        "claim_date",
        *exposure_aggs,
        col("count").alias("claims"),
        try_divide(col("count") * 1000, "policies").alias("claims_per_1000"),
    )
