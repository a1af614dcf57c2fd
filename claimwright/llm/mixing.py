"""Sample a corpus to match target source, language and topic distributions simultaneously.

Tokens are counted per cell, a combination of one value from each margin. Iterative proportional
fitting (raking) then scales the cell weights to each margin's targets in turn until convergence
(Deming and Stephan, 1940). A cell's weight, capped at 1, is the sampling probability of its
documents, so sampling is without replacement.

Null is a regular margin value, and null text is treated as empty. The random draw depends only on
the seed, `doc_id` and `text`, so it is reproducible and duplicate rows are kept or dropped together.
Texts are never truncated. Other columns pass through regardless of their names, and empty input
produces an empty sample.
"""

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    least,
    lit,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
)

from claimwright.llm.tasks import map_texts
from claimwright.llm.words import Words
from claimwright.operators.joins import lookup
from claimwright.operators.skew import HotKeys
from claimwright.storage import materialize, rematerialize

log = logging.getLogger(__name__)

_MAX_WEIGHT = 1e12


@dataclass(frozen=True)
class Margin:
    """A document attribute and the target share of sampled tokens for each of its values.

    Shares are proportional to `weights`; unlisted values are excluded. Without weights, shares are
    proportional to each value's token count raised to `exponent`: 1 preserves the current
    distribution and 0 makes it uniform. A value with too few tokens is included in full, and the
    shortfall is redistributed among the other values.
    """

    value: Column | str
    weights: Mapping[str | None, float] | None = None
    exponent: float = 1.0

    def weight(self, value: Column, n_tokens: Column) -> Column:
        """Return the weight of a value with `n_tokens` available tokens."""
        if self.weights is None:
            return F.pow(n_tokens, self.exponent)
        cases = (
            when(value.eqNullSafe(name), float(w)) for name, w in self.weights.items()
        )
        return coalesce(*cases, lit(0.0))


@dataclass(frozen=True)
class Mixture:
    """Sampling settings: the `margins` to fit and the `token_share` of eligible documents to keep.

    Fitting stops when every target is met within `tolerance`. Conflicting targets never converge:
    after `max_sweeps` a warning is logged, and the first margin has the closest fit. Up to
    `max_local_cells` cells are fitted on the driver; larger inputs use the same algorithm on Spark.
    """

    margins: Sequence[Margin]
    token_share: float = 0.5
    seed: int = 0
    tolerance: float = 1e-4
    max_sweeps: int = 200
    max_local_cells: int = 100_000

    def __post_init__(self):
        if not self.margins or not 0 < self.token_share <= 1:
            raise ValueError(
                "A mixture needs a margin, and a token share above 0 and at most 1"
            )


def balanced_mixture() -> Mixture:
    """Return a 50% token mixture that rebalances sources strongly, languages and topics mildly."""
    topic = Margin(keyword_topic("text"), exponent=0.5)
    return Mixture(
        [Margin("source", exponent=0.3), Margin("lang", exponent=0.7), topic]
    )


def keyword_topic(text: Column | str, n_topics: int = 8) -> Column:
    """Return the hash bucket of the highest-weighted word as a proxy topic for unlabelled text.

    The result is null for text with no words.
    """

    def assign_topics(texts: list[bytes]) -> pa.Array:
        terms = Words(texts).terms()
        max_ranks = np.zeros(len(texts), np.uint64)
        ranks = terms.weights().astype(np.uint64) << 40 | terms.hashes >> 24
        np.maximum.at(max_ranks, terms.owners, ranks)
        return pa.array(
            (max_ranks % (1 << 40) % n_topics).astype(np.int32), mask=max_ranks == 0
        )

    return map_texts(text, assign_topics, "int")


def plan_mixture(docs: DataFrame, mixture: Mixture) -> DataFrame:
    """Return each row's sampling decision: `doc_id`, `n_tokens`, `probability` and `selected`.

    The `cell` and `target_shares` arrays hold the row's value and its target share for each margin.
    `n_tokens` counts the words in `text` plus one end-of-document token.
    """
    profile = _profile(docs, mixture)
    plan = _mark_selected_rows(profile, profile, mixture)
    return plan.select(
        "doc_id", "cell", "target_shares", "n_tokens", "probability", "selected"
    )


def sample_mixture(docs: DataFrame, mixture: Mixture) -> DataFrame:
    """Return the rows selected by `plan_mixture`, with all their columns."""
    rows = docs.select(struct("*").alias("doc"), *_cell_and_random_draw(mixture))
    return (
        _mark_selected_rows(rows, _profile(docs, mixture), mixture)
        .filter("selected")
        .select("doc.*")
    )


def calibrate(cells: DataFrame, mixture: Mixture) -> DataFrame:
    """Compute each eligible cell's `probability` and `target_shares` from `cell` and `n_tokens`."""
    margin_cols = [f"value_{i}" for i in range(len(mixture.margins))]
    for i, margin in enumerate(mixture.margins):
        cells = cells.withColumn(margin_cols[i], col("cell")[i])
        cells = cells.filter(margin.weight(col(margin_cols[i]), col("n_tokens")) > 0)
    cells = materialize(cells)
    n_cells, n_tokens = cells.agg(count("*"), F.sum("n_tokens")).first()
    budget = mixture.token_share * (n_tokens or 1)

    margins = zip(margin_cols, mixture.margins, strict=True)
    targets = {
        column: _allocate_token_budget(cells, column, margin, budget)
        for column, margin in margins
    }
    rake = _rake_in_memory if n_cells <= mixture.max_local_cells else _rake_on_spark
    raked = rake(cells, targets, mixture)
    shares = array(*(col(f"target_{column}") / budget for column in margin_cols))
    probability = least("weight", lit(1.0)).alias("probability")
    return materialize(raked.select("cell", probability, shares.alias("target_shares")))


def _cell_and_random_draw(mixture: Mixture) -> tuple[Column, Column]:
    values = (coalesce(margin.value).cast("string") for margin in mixture.margins)
    random_draw = (
        shiftrightunsigned(xxhash64(lit(mixture.seed), "doc_id", "text"), 11) / 2.0**53
    )
    return array(*values).alias("cell"), random_draw.alias("lot")


def _profile(docs: DataFrame, mixture: Mixture) -> DataFrame:
    n_tokens = map_texts(
        "text", lambda texts: pa.array(Words(texts).per_text + 1), "long"
    )
    return materialize(
        docs.select(
            "doc_id", n_tokens.alias("n_tokens"), *_cell_and_random_draw(mixture)
        )
    )


def _mark_selected_rows(
    rows: DataFrame, profile: DataFrame, mixture: Mixture
) -> DataFrame:
    cells = calibrate(
        profile.groupBy("cell").agg(F.sum("n_tokens").alias("n_tokens")), mixture
    )
    joined = lookup(rows, cells, ["cell"], hot=HotKeys.of(profile, "cell"))
    joined = joined.fillna(0.0, "probability")
    return joined.withColumn("selected", col("lot") < col("probability"))


def _allocate_token_budget(
    cells: DataFrame, column: str, margin: Margin, budget: float
) -> DataFrame:
    """Allocate the budget by weighted water-filling, capping each value at its available tokens."""
    token_counts = cells.groupBy(column).agg(F.sum("n_tokens").alias("supply"))
    capacity = col("supply")
    weight = margin.weight(col(column), col("supply"))
    level = 0.0
    while True:
        is_capped = capacity <= level * weight
        sums = F.sum(when(is_capped, capacity).otherwise(0)), F.sum(
            when(~is_capped, weight)
        )
        capped_tokens, uncapped_weight, next_cap_level = token_counts.agg(
            *sums, F.min(when(~is_capped, capacity / weight))
        ).first()
        if uncapped_weight:
            level = max(level, (budget - capped_tokens) / uncapped_weight)
        if not uncapped_weight or level <= next_cap_level * (1 + 1e-12):
            return token_counts.select(
                column, least(capacity, level * weight).alias(f"target_{column}")
            )


def _rake_in_memory(
    cells: DataFrame, targets: dict[str, DataFrame], mixture: Mixture
) -> DataFrame:
    table, margins = cells.toArrow(), []
    for column, margin_targets in targets.items():
        encoded = (
            table[column].combine_chunks().dictionary_encode(null_encoding="encode")
        )
        margin_targets = dict(margin_targets.collect())
        codes = encoded.indices.to_numpy()
        target_tokens = np.array(
            [margin_targets[name] for name in encoded.dictionary.to_pylist()], float
        )
        margins.append((codes, target_tokens))
        table = table.append_column(f"target_{column}", pa.array(target_tokens[codes]))

    n_tokens = table["n_tokens"].to_numpy()
    weights = np.full(len(table), float(mixture.token_share))
    for _ in range(mixture.max_sweeps):
        error = 0.0
        for codes, target_tokens in reversed(margins):
            factors = target_tokens / np.bincount(
                codes, n_tokens * np.minimum(weights, 1)
            )
            weights = (weights * factors[codes]).clip(1 / _MAX_WEIGHT, _MAX_WEIGHT)
            error = np.abs(factors - 1).max(initial=error)
        if error <= mixture.tolerance:
            break
    _warn_if_not_converged(error, mixture)
    return cells.sparkSession.createDataFrame(
        table.append_column("weight", pa.array(weights))
    )


def _rake_on_spark(
    cells: DataFrame, targets: dict[str, DataFrame], mixture: Mixture
) -> DataFrame:
    hot_keys = HotKeys.of(cells, *targets)
    for column, margin_targets in targets.items():
        cells = lookup(cells, margin_targets, [column], nulls_match=True, hot=hot_keys)
    cells = materialize(cells.withColumn("weight", lit(float(mixture.token_share))))

    expected_tokens = F.sum(col("n_tokens") * least("weight", lit(1.0)))
    scaled_weight = least(col("weight") * col("factor"), lit(_MAX_WEIGHT))
    scaled_weight = greatest(scaled_weight, lit(1 / _MAX_WEIGHT))
    for _ in range(mixture.max_sweeps):
        error = 0.0
        for column in reversed(targets):
            factors = cells.groupBy(column).agg(
                (F.max(f"target_{column}") / expected_tokens).alias("factor")
            )
            error = max(error, factors.agg(F.max(F.abs(col("factor") - 1))).first()[0])
            with_factor = lookup(
                cells, factors, [column], nulls_match=True, hot=hot_keys
            )
            cells = rematerialize(
                cells, with_factor.withColumn("weight", scaled_weight).drop("factor")
            )
        if error <= mixture.tolerance:
            break
    _warn_if_not_converged(error, mixture)
    return cells


def _warn_if_not_converged(error: float, mixture: Mixture) -> None:
    if error > mixture.tolerance:
        log.warning("The mixture misses a target by %.2f%% of that target", 100 * error)
