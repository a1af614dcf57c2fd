"""Tests for the factorization machine and quality scoring. The corrupted texts are synthetic."""

from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from claimwright.llm.factorization import FactorizationMachine, SparseRows
from claimwright.llm.quality import train_quality_model
from claimwright.llm.queries import quality_scores
from tests.llm.support import EDGE_CASE_DOCUMENTS, doc, to_sorted_tuples, prose, table

LABEL_SCHEMA = pa.schema({"doc_id": pa.int64(), "quality": pa.int32()})

SPARSE_ROWS = SparseRows(
    np.array([0, 3, 4, 8]), np.array([0, 2, 4, 1, 0, 1, 3, 3]), np.linspace(-1, 2, 8)
)


@pytest.fixture
def machine():
    return FactorizationMachine(5, 3, np.random.default_rng(0).normal(size=21))


def corrupt_text(text, mode):
    words = text.split()
    return " ".join([sorted(words[:5] * 12), [f"{word}$$" for word in words]][mode % 2])


def make_labeled_corpus(doc_ids):
    rows = [doc(i, prose(i) if i % 3 else corrupt_text(prose(i), i)) for i in doc_ids]
    return rows, [(i, int(i % 3 > 0)) for i in doc_ids]


def test_linear_time_score_matches_brute_force_pairwise_sum(machine):
    for row, score in enumerate(machine.log_odds(SPARSE_ROWS)):
        features = list(zip(*SPARSE_ROWS.take(np.array([row]))[1:], strict=True))
        linear_term = sum(machine.linear[i] * x for i, x in features)
        vectors = [machine.factors[:, i] * x for i, x in features]
        interaction_term = sum(left @ right for left, right in combinations(vectors, 2))
        assert score == pytest.approx(machine.bias[0] + linear_term + interaction_term)


def test_gradient_matches_finite_differences(machine):
    labels = np.array([1, 0, 0.5])

    def loss(weights):
        logits = FactorizationMachine(5, 3, weights).log_odds(SPARSE_ROWS)
        return np.mean(np.logaddexp(0, logits) - labels * logits)

    steps = 1e-6 * np.eye(21)
    base_weights = machine.weights
    expected = [
        (loss(base_weights + step) - loss(base_weights - step)) / 2e-6 for step in steps
    ]
    assert machine.gradient(SPARSE_ROWS, labels).weights == pytest.approx(
        expected, abs=1e-6
    )


def test_learns_interaction_between_words_and_metadata(spark):
    rows = [
        doc(i, ("recipe", "tables")[i % 2], source="ab"[i // 2 % 2]) for i in range(200)
    ]
    labels = [(i, (i + i // 2) % 2) for i in range(200)]
    docs = table(spark, rows)
    model = train_quality_model(
        docs, table(spark, labels, LABEL_SCHEMA), metadata=["source"]
    )
    assert (
        sorted((doc_id, round(score)) for doc_id, score in model.score(docs).collect())
        == labels
    )


def test_training_on_capped_sample_with_edge_cases_is_deterministic_and_generalises(
    spark,
):
    rows, labels = make_labeled_corpus(range(300))
    labels += [
        (9001, 0),
        (9007, 1),
        (9009, 1),
        (9009, 0),
        (None, 1),
        (1, None),
        (12345, 1),
    ]
    docs = table(spark, rows + EDGE_CASE_DOCUMENTS)
    labels = table(spark, labels, LABEL_SCHEMA)
    model = train_quality_model(docs, labels, metadata=["source"], max_examples=200)
    retrained = train_quality_model(
        docs.repartition(5), labels, metadata=["source"], max_examples=200
    )
    assert np.array_equal(model.machine.weights, retrained.machine.weights)

    test_rows, test_labels = make_labeled_corpus(range(1000, 1060))
    scores = model.score(table(spark, test_rows + EDGE_CASE_DOCUMENTS)).collect()
    assert len(scores) == 60 + len(EDGE_CASE_DOCUMENTS) and all(
        0 <= row.score <= 1 for row in scores
    )
    scores_by_id = dict(scores)
    assert [
        (doc_id, int(scores_by_id[doc_id] >= 0.7)) for doc_id, _ in test_labels
    ] == test_labels
    assert scores_by_id[9001] == scores_by_id[9002]


def test_scores_default_to_one_half_without_labels(spark):
    docs = table(spark, [doc(1, "kata"), doc(2, None)])
    model = train_quality_model(docs, table(spark, [], LABEL_SCHEMA))
    assert to_sorted_tuples(model.score(docs)) == [(1, 0.5), (2, 0.5)]
    assert model.score(table(spark, [])).collect() == []


def test_held_out_accuracy(spark, folders):
    labels = spark.read.parquet(f"{folders['medium']}/labels.parquet")
    scores = quality_scores(spark, folders["medium"]).where("held_out")
    rows = scores.join(labels, "doc_id").toPandas()
    assert (rows.predicted == rows.quality).groupby(rows.quality).mean().min() > 0.9
