"""Tests for raking (iterative proportional fitting) to target shares and mixture sampling."""

from dataclasses import replace

import pytest

from claimwright.llm.mixing import (
    Margin,
    Mixture,
    balanced_mixture,
    calibrate,
    keyword_topic,
    plan_mixture,
    sample_mixture,
)
from claimwright.llm.queries import source_mixture
from tests.llm.support import EDGE_CASE_DOCUMENTS, doc, to_sorted_tuples, prose, table

UNIFORM_MIXTURE = Mixture(
    [Margin("source", exponent=0), Margin("lang", exponent=0)], token_share=0.1
)


def probabilities(spark, token_counts, mixture):
    cells = spark.createDataFrame(
        list(token_counts.items()), "cell array<string>, n_tokens long"
    )
    return {
        tuple(row.cell): row.probability for row in calibrate(cells, mixture).collect()
    }


@pytest.mark.parametrize("max_local_cells", [100, 0])
def test_raking_matches_both_margins_and_preserves_odds_ratio(spark, max_local_cells):
    token_counts = {
        ("web", "a"): 4000,
        ("web", None): 1000,
        (None, "a"): 500,
        (None, None): 500,
    }
    mixture = replace(UNIFORM_MIXTURE, tolerance=0.02, max_local_cells=max_local_cells)
    allocated = {
        cell: p * token_counts[cell]
        for cell, p in probabilities(spark, token_counts, mixture).items()
    }
    assert allocated == pytest.approx(
        dict(zip(token_counts, [200, 100, 100, 200], strict=True)), rel=0.01
    )


def test_undersized_source_is_fully_sampled_and_unlisted_source_is_excluded(spark):
    token_counts = {("web",): 9000, ("news",): 960, ("books",): 40, ("spam",): 5000}
    mixture = Mixture(
        [Margin("source", {"web": 3, "news": 1, "books": 4})], token_share=0.1
    )
    expected = {("web",): 720 / 9000, ("news",): 240 / 960, ("books",): 1}
    assert probabilities(spark, token_counts, mixture) == pytest.approx(expected)


def test_conflicting_targets_are_logged_and_first_margin_takes_precedence(
    spark, caplog
):
    mixture = replace(
        UNIFORM_MIXTURE,
        margins=[UNIFORM_MIXTURE.margins[0], Margin("lang", {"a": 9, "b": 1})],
    )
    actual = probabilities(spark, {("web", "a"): 1000, ("news", "b"): 1000}, mixture)
    assert list(actual.values()) == pytest.approx([0.1, 0.1])
    assert "misses a target" in caplog.text


def test_sample_matches_target_shares(spark):
    rows = [
        doc(i, "ka " * (i % 7), "a" if i % 5 else "b", "web" if i % 4 else "news")
        for i in range(20_000)
    ]
    margins = [
        Margin("source", {"web": 0.4, "news": 0.6}),
        Margin("lang", {"a": 0.7, "b": 0.3}),
    ]
    sample = sample_mixture(
        table(spark, rows), Mixture(margins, token_share=0.2)
    ).toPandas()
    n_tokens = sample.doc_id % 7 + 1
    assert n_tokens.sum() == pytest.approx(0.2 * 80_000, rel=0.05)
    assert n_tokens[sample.source == "news"].sum() / n_tokens.sum() == pytest.approx(
        0.6, abs=0.03
    )
    assert n_tokens[sample.lang == "b"].sum() / n_tokens.sum() == pytest.approx(
        0.3, abs=0.03
    )


def test_plan_includes_edge_case_rows_and_sample_matches_plan(spark):
    rows = [
        doc(i, prose(i, 2000), source=f"site {i % 3}") for i in range(60)
    ] + EDGE_CASE_DOCUMENTS
    docs = table(spark, rows)
    plan = plan_mixture(docs, balanced_mixture()).collect()
    expected_counts = [
        (row[0], len((row[1] or "").encode().split()) + 1) for row in rows
    ]
    assert to_sorted_tuples(
        (row.doc_id, row.n_tokens) for row in plan
    ) == to_sorted_tuples(expected_counts)
    assert all(0 < row.probability <= 1 for row in plan)

    sample = to_sorted_tuples(sample_mixture(docs.repartition(5), balanced_mixture()))
    assert set(sample) < set(to_sorted_tuples(docs))
    assert to_sorted_tuples(row[:1] for row in sample) == to_sorted_tuples(
        row[:1] for row in plan if row.selected
    )


def test_texts_with_the_same_keyword_share_a_topic(spark):
    texts = [
        "on volcanology we say",
        "More Volcanology for all",
        "on ornithology we say",
        None,
    ]
    docs = table(spark, [doc(*row) for row in enumerate(texts)])
    topics = dict(docs.select("doc_id", keyword_topic("text", 1000)).collect())
    assert topics[0] == topics[1] != topics[2] and topics[3] is None


def test_empty_input_returns_no_rows(spark):
    assert sample_mixture(table(spark, []), balanced_mixture()).collect() == []


def test_source_mixture_query_matches_all_three_margins(spark, folders):
    plan = source_mixture(spark, folders["medium"]).toPandas()
    expected_tokens = plan.n_tokens * plan.probability
    assert expected_tokens.sum() == pytest.approx(plan.n_tokens.sum() / 2)
    for margin in ("source", "lang", "topic"):
        shares = (
            expected_tokens.groupby(plan[margin]).transform("sum")
            / expected_tokens.sum()
        )
        assert shares.tolist() == pytest.approx(
            plan[f"{margin}_target"].tolist(), rel=1e-3
        )
