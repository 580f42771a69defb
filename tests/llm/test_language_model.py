"""Tests for the Pitman-Yor language model: sampling, normalisation and held-out scoring."""

import math
import random
from collections import Counter
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import spark_partition_id

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    rows_by_doc_id,
    documents,
    lowercase_words,
    make_docs_with_edge_cases,
)
from wattwarden.llm.language_model import PitmanYor, fit_corpus_model
from wattwarden.llm.parcels import SHARDS_PER_TASK, columns_to_messages, gather
from wattwarden.llm.seating import (
    sample_table_counts,
    log_stirling,
    table_count_moments,
)

SHORT_CHAIN = PitmanYor(strength=1.0, burn_in=0, samples=2)


def make_markov_text(seed: int) -> str:
    """Generate text in which each word usually has the same successor, so context is predictive."""
    rng, word_id, words = random.Random(seed), 0, []
    for _ in range(40):
        word_id = (word_id + 1) % 12 if rng.random() < 0.9 else rng.randrange(12)
        words.append(f"W{word_id}")
    return " ".join(words)


TRAINING_TEXTS = {n: make_markov_text(n) for n in range(30)} | {
    30: "w0 " * 700,
    31: None,
    32: "w0 rare",
}


@pytest.fixture(scope="module")
def models(pool, spark, harsh_spark):
    """Two three-shard models fitted on different partitionings of the same corpus."""
    dfs = make_docs_with_edge_cases(harsh_spark, TRAINING_TEXTS), documents(
        spark, TRAINING_TEXTS
    ).coalesce(1)
    return list(pool.map(lambda docs: fit_corpus_model(docs, SHORT_CHAIN, 2500), dfs))


def enumerate_seatings(customers: int):
    """Yield the table sizes of every Chinese restaurant process seating of ``customers``."""
    if customers == 0:
        yield []
        return
    for sizes in enumerate_seatings(customers - 1):
        yield [*sizes, 1]
        yield from (
            [*sizes[:i], size + 1, *sizes[i + 1 :]] for i, size in enumerate(sizes)
        )


def test_sampled_table_counts_match_exact_distribution():
    weights = np.zeros(7)
    for sizes in enumerate_seatings(6):
        weights[len(sizes)] += math.prod(
            1.5 * math.gamma(n - 0.8) / math.gamma(0.2) for n in sizes
        )
    samples = sample_table_counts(
        np.full(200_000, 6), np.full(200_000, 1.5), 0.8, np.random.default_rng(0)
    )
    np.testing.assert_allclose(
        np.bincount(samples) / len(samples), weights / weights.sum(), atol=0.004
    )


@pytest.mark.parametrize("rate", [0.5, 20.0, 300.0, 5000.0])
def test_table_count_moments_match_exact_distribution_for_large_counts(rate):
    table_counts = np.arange(601)
    weights = log_stirling(600, 0.8)[600] + table_counts * math.log(rate)
    weights = np.exp(weights - weights.max())
    exact_mean = np.average(table_counts, weights=weights)
    mean, variance = table_count_moments(np.array([600]), np.array([rate]), 0.8)
    assert mean[0] == pytest.approx(exact_mean, abs=2.5)
    assert variance[0] == pytest.approx(
        np.average((table_counts - exact_mean) ** 2, weights=weights), rel=0.1
    )


def test_scores_held_out_and_edge_case_documents(harsh_spark, models):
    texts = (
        {n: make_markov_text(n) for n in range(100, 110)}
        | {1: "w1 unseen w2"}
        | EDGE_CASE_TEXTS
    )
    result = rows_by_doc_id(
        models[0].score(make_docs_with_edge_cases(harsh_spark, texts))
    )
    counts = Counter(
        word
        for text in TRAINING_TEXTS.values()
        for word in [*lowercase_words(text), None]
    )
    assert models[0].tokens == counts.total() and result.keys() == texts.keys()
    for doc_id, row in result.items():
        token_counts = np.array(
            [counts[word] for word in [*lowercase_words(texts[doc_id]), None]]
        )
        base_score = np.log10(
            (token_counts + 1) / (counts.total() + len(counts) + 1)
        ).sum()
        assert (row["n_tokens"], row["n_known"]) == (
            len(token_counts),
            np.count_nonzero(token_counts),
        )
        assert row["base_score"] == pytest.approx(base_score)
        assert row["perplexity"] == pytest.approx(
            10 ** (-row["score"] / len(token_counts))
        )
    assert all(
        result[n]["base_score"] * 0.7 < result[n]["score"] < 0 for n in range(100, 110)
    )


def test_text_probabilities_sum_to_one(spark):
    model = fit_corpus_model(
        documents(spark, enumerate(["a a a", "a", "a", "", ""])), SHORT_CHAIN
    )
    texts = (
        " ".join(words)
        for n in range(14)
        for words in product(("a", "unknown"), repeat=n)
    )
    scores = model.score(documents(spark, enumerate(texts))).toArrow()
    prob_by_length = np.bincount(
        scores["n_tokens"].to_numpy(), 10 ** scores["score"].to_numpy()
    )
    geometric_tail = prob_by_length[-1] / (prob_by_length[-2] / prob_by_length[-1] - 1)
    assert prob_by_length.sum() + geometric_tail == pytest.approx(1, abs=1e-6)


def test_scores_match_closed_form_without_repeated_words(spark):
    prior = PitmanYor(0.5, 2.0, 0.25, 3.0, burn_in=0, samples=1)
    model = fit_corpus_model(documents(spark, {1: "a b"}), prior)
    p_root = (1 - 0.25 + (3 + 0.25 * 3) / 4) / (3 + 3)
    p_seen = (1 - 0.5 + 2.5 * p_root) / 3
    p_unseen = 2.5 * p_root / 3
    result = rows_by_doc_id(model.score(documents(spark, {1: "a b", 2: "b a"})))
    assert [10 ** result[n]["score"] for n in (1, 2)] == pytest.approx(
        [p_seen**3, p_unseen**3]
    )


def test_scores_are_independent_of_partitioning_and_wave_count(
    spark, harsh_spark, models
):
    scores = models[0].score(
        documents(harsh_spark, TRAINING_TEXTS).repartition(4), waves=3
    )
    assert rows_by_doc_id(scores) == rows_by_doc_id(
        models[1].score(documents(spark, TRAINING_TEXTS), waves=1)
    )


def test_gather_bounds_shards_per_task(spark):
    messages = columns_to_messages(
        spark.range(60).selectExpr("id AS shard", "binary('a') AS cell")
    )
    result = gather(
        lambda inbox: pa.table({"shard": [inbox.shard]}), "shard long", 60, messages
    )
    shard_counts = Counter(
        partition_id
        for (partition_id,) in result.select(spark_partition_id()).collect()
    )
    assert (
        shard_counts.total() == 60 and max(shard_counts.values()) <= 3 * SHARDS_PER_TASK
    )
