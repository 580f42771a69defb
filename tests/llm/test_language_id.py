"""Tests for the forward-backward algorithm and CRF language identification on held-out text."""

from itertools import pairwise, product

import numpy as np
import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    rows_by_doc_id,
    documents,
    extract_span_texts,
    text,
    with_conflicting_columns,
    make_docs_with_edge_cases,
)
from wattwarden.llm.crf import ForwardBackward
from wattwarden.llm.language_id import fit_language_model, identify_languages

LABELLED_SCHEMA = "doc_id long, text string, lang string"


@pytest.fixture(scope="module")
def labelled(spark):
    rows = [(n, text(n, 80, lang), lang) for n, lang in enumerate([*SYLLABLES] * 20)]
    edge_cases = [
        (100, None, "ka"),
        (101, "123", "xx"),
        (102, "kari", None),
        (None, "kari", "yy"),
    ]
    return with_conflicting_columns(
        spark.createDataFrame(rows + rows[:1] + edge_cases, LABELLED_SCHEMA)
    )


@pytest.fixture(scope="module")
def model(labelled):
    return fit_language_model(labelled, sample_docs=45)


def test_forward_backward_matches_brute_force_enumeration():
    rng = np.random.default_rng(0)
    sequence_ids = np.array([0, 0, 0, 0, 0, 2, 3, 3, 3, 3])
    scores = rng.normal(0, 2, (2, 10))
    transitions = rng.normal(0, 1, (3, 3))
    marginals = np.zeros((2, 10))
    transition_counts = np.zeros((3, 3))
    positions = np.arange(10)
    for labels in product(range(2), repeat=10):
        path = np.full(15, 2)
        path[positions + sequence_ids + 1] = labels
        weight = np.exp(
            scores[labels, positions].sum() + transitions[path[:-1], path[1:]].sum()
        )
        marginals[labels, positions] += weight
        for step in pairwise(path):
            transition_counts[step] += weight
    chain = ForwardBackward(scores, sequence_ids, transitions)
    normaliser = marginals[:, 0].sum()
    np.testing.assert_allclose(chain.marginals(), marginals / normaliser, atol=1e-5)
    np.testing.assert_allclose(
        chain.expected_transitions(), transition_counts / normaliser, atol=1e-4
    )


def test_identifies_language_of_held_out_and_edge_case_documents(spark, model):
    languages = dict(enumerate([*SYLLABLES] * 10))
    texts = {n: text(1000 + n, 3, lang) for n, lang in languages.items()}
    texts |= EDGE_CASE_TEXTS | {50: "1 😀 ."}
    result = rows_by_doc_id(
        identify_languages(make_docs_with_edge_cases(spark, texts), model)
    )
    expected = languages | {-2: "ka", -5: "und", -6: "und", -7: "und", 50: "und"}
    assert {doc_id: result[doc_id]["lang_pred"] for doc_id in expected} == expected
    assert (
        all(0 <= row["score"] <= 1 for row in result.values())
        and result[-2]["score"] > 0.99
    )
    assert result[-7] == {"lang_pred": "und", "score": 0, "stretches": []}


def test_splits_code_switched_text_and_labels_unknown_words_from_context(spark, model):
    lengths = zip(SYLLABLES, (3, 9, 3))
    parts = [
        f"{text(1, 4, lang)} www {text(2, count, lang)}" for lang, count in lengths
    ]
    mixed_text = ", ".join(parts)
    (result,) = rows_by_doc_id(
        identify_languages(documents(spark, {1: mixed_text}), model)
    ).values()
    assert extract_span_texts(mixed_text, result["stretches"]) == parts
    assert [span["lang"] for span in result["stretches"]] == [*SYLLABLES]
    assert (result["lang_pred"], result["score"]) == (
        "zü",
        pytest.approx(14 / 30, abs=0.02),
    )


def test_model_is_independent_of_partitioning(labelled, model):
    assert model.languages == sorted(SYLLABLES)
    refitted = fit_language_model(labelled.repartition(5), sample_docs=45)
    np.testing.assert_array_equal(refitted.weights, model.weights)


def test_language_is_undetermined_without_training_labels(spark):
    docs = spark.createDataFrame([(1, "kari", None)], LABELLED_SCHEMA)
    assert identify_languages(docs, fit_language_model(docs)).collect() == [
        (1, "und", 0, [])
    ]
