"""Tests for language identification."""

import numpy as np
import pytest

from claimwright.llm.language import filter_by_language_score, learn_languages, ngrams
from claimwright.llm.queries import document_languages
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    SYLLABLES,
    doc,
    to_sorted_tuples,
    prose,
    table,
)

TRAINING_DOCUMENTS = [
    doc(i, prose(i, 200, lang), lang) for i, lang in enumerate(list(SYLLABLES) * 20)
]


@pytest.fixture(scope="module")
def filters(spark):
    return learn_languages(table(spark, TRAINING_DOCUMENTS + EDGE_CASE_DOCUMENTS))


def predict_languages(docs, model):
    rows = docs.select("doc_id", model.predict("text")).collect()
    return {doc_id: tuple(prediction) for doc_id, prediction in rows}


def test_ngrams_cover_each_text_without_crossing_boundaries():
    texts = [prose(0, 30_000), "", "Ka,  TA!", "é"]
    normalized = [f" {' '.join(texts[0].split())} ", " ", " ka ta ", " é "]
    batches = list(ngrams([text.encode() for text in texts], orders=(3, 5)))
    hashes, text_indices = (
        np.concatenate(column) for column in zip(*batches, strict=True)
    )
    for text_index, text in enumerate(normalized):
        expected = [text[i : i + n] for n in (3, 5) for i in range(len(text) - n + 1)]
        text_hashes = hashes[text_indices == text_index]
        assert (len(text_hashes), len(set(text_hashes))) == (
            len(expected),
            len(set(expected)),
        )


def test_predicts_language_of_unseen_texts(spark, filters):
    rows = [
        doc(i, prose(i, 8, lang), lang)
        for i, lang in enumerate(list(SYLLABLES) * 9, 100)
    ]
    predictions = predict_languages(table(spark, rows), filters)
    assert [predictions[row[0]][0] for row in rows] == [row[2] for row in rows]
    assert all(0.8 < score <= 1 for _, score in predictions.values())


def test_start_and_end_of_long_text_are_weighted_equally(spark, filters):
    text = f"{prose(1, 20_000, 'south')} {prose(2, 30_000, 'east')}"
    lang, score = predict_languages(table(spark, [doc(1, text)]), filters)[1]
    assert lang == "east" and score == pytest.approx(0.6, abs=0.03)


def test_only_texts_without_letters_are_undetermined(spark, filters):
    predictions = predict_languages(
        table(spark, [*EDGE_CASE_DOCUMENTS[:-2], doc(1, "λ")]), filters
    )
    undetermined = {
        doc_id for doc_id, pred in predictions.items() if pred == ("und", 0)
    }
    assert undetermined == {9001, 9002, 9003, 9004}
    assert (
        predictions[9005][0] == predictions[9007][0] == "north"
        and predictions[1][0] in SYLLABLES
    )


def test_scores_correct_for_false_positives_in_saturated_bloom_filters(spark):
    model = learn_languages(table(spark, TRAINING_DOCUMENTS), max_bytes=4096)
    assert model.planes.nbytes == 4096 and model.false_positive_rates.min() > 0.25
    unseen_text = "".join(
        map(chr, np.random.default_rng(0).integers(0x3B1, 0x3C9, 20_000))
    )
    assert np.abs(model.shares([unseen_text.encode()])).max() < 0.05


def test_rare_ngrams_do_not_saturate_bloom_filters(spark):
    # Random CJK strings simulate the long tail of rare n-grams in a very large corpus.
    code_points = np.random.default_rng(0).integers(
        0x4E00, 0x9FA0, (len(SYLLABLES), 25_000)
    )
    long_tail = [
        doc(0, "".join(map(chr, codes)), lang)
        for lang, codes in zip(SYLLABLES, code_points, strict=True)
    ]
    model = learn_languages(
        table(spark, TRAINING_DOCUMENTS * 8 + long_tail), max_bytes=8192
    )
    assert model.false_positive_rates.max() < 0.25
    rows = [
        doc(i, prose(i, 30, lang), lang) for i, lang in enumerate([*SYLLABLES] * 3, 100)
    ]
    assert to_sorted_tuples(
        filter_by_language_score(table(spark, rows), model)
    ) == to_sorted_tuples(table(spark, rows))


def test_more_than_eight_languages_allocate_additional_planes(spark):
    rows = [
        doc(i, f"{letter * 3}a {letter}o", letter)
        for i, letter in enumerate("bcdfghjklmn")
    ]
    model = learn_languages(table(spark, rows))
    assert len(model.planes) == 2
    assert predict_languages(table(spark, rows), model) == {
        row[0]: (row[2], 1.0) for row in rows
    }


def test_ties_are_broken_by_language_sort_order(spark):
    docs = table(spark, [doc(1, "kata roni", "y"), doc(2, "kata roni", "x")])
    assert predict_languages(docs, learn_languages(docs)) == {
        1: ("x", 1.0),
        2: ("x", 1.0),
    }


def test_filtering_drops_unknown_languages_and_corrects_labels(spark, filters):
    text = prose(5, lang="south")
    docs = table(
        spark, [doc(1, text, None), doc(2, "καλημέρα κόσμε"), *EDGE_CASE_DOCUMENTS[:4]]
    )
    expected = table(spark, [doc(1, text, "south")])
    assert to_sorted_tuples(
        filter_by_language_score(docs, filters)
    ) == to_sorted_tuples(expected)


def test_model_trained_on_empty_input_predicts_undetermined(spark):
    empty_model = learn_languages(table(spark, []))
    assert predict_languages(table(spark, [doc(1, "kata")]), empty_model) == {
        1: ("und", 0)
    }
    assert filter_by_language_score(table(spark, []), empty_model).count() == 0


def test_held_out_accuracy(spark, folders):
    labeled_docs = spark.read.parquet(f"{folders['medium']}/documents.parquet")
    rows = (
        document_languages(spark, folders["medium"])
        .join(labeled_docs, "doc_id")
        .collect()
    )
    is_correct = [row.lang_pred == row.lang for row in rows if row.held_out]
    assert len(rows) == labeled_docs.count() and 0.2 < len(is_correct) / len(rows) < 0.3
    assert np.mean(is_correct) > 0.98
