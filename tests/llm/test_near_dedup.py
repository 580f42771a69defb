"""Tests for near-duplicate clustering against brute-force Jaccard similarity of shingle sets."""

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    rows_by_doc_id,
    lowercase_words,
    random_words,
    make_docs_with_edge_cases,
)
from wattwarden.llm.components import connected_components
from wattwarden.llm.minhash import CandidateFilter, MinHash
from wattwarden.llm.near_dedup import find_near_duplicates


def reference_components(nodes, edges) -> dict[int, int]:
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        merged = components[src] | components[dst]
        components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def shingles(text: str | None) -> set[tuple]:
    words = lowercase_words(text)
    return {
        tuple(words[i : i + 5]) for i in range(max(len(words) - 4, min(len(words), 1)))
    }


def corpus() -> dict[int, str | None]:
    long_doc = random_words(1, 400)
    base_doc = random_words(2, 150)
    shared_prefix = random_words(3, 100)
    word_lists = [
        random_words(4, 104),
        random_words(4, 79),
        random_words(6, 140),
        random_words(6, 120),
        random_words(5, 104),
        random_words(5, 78),
        ["Few", "WORDS"],
        ["few", "", "words"],
        ["words", "few"],
        ["É"],
        ["é"],
        *(long_doc[i : i + 100] for i in range(0, 300, 12)),
        *([*base_doc[:i], "changed", *base_doc[i + 1 :]] for i in range(60)),
        *([base_doc] * 20),
        # Near-duplicate pairs that share every bucket with many non-matches, so no pivot links them.
        *(
            shared_prefix + random_words(100 + pair_id, 17) + [suffix]
            for pair_id in range(25)
            for suffix in "ab"
        ),
    ]
    ids = random.Random(0).sample(range(1000), len(word_lists))
    return dict(zip(ids, map(" ".join, word_lists))) | EDGE_CASE_TEXTS


def expected_components(texts: dict) -> dict[int, dict]:
    shingle_sets = {doc_id: shingles(text) for doc_id, text in texts.items()}
    pairs = combinations([doc_id for doc_id in shingle_sets if shingle_sets[doc_id]], 2)
    edges = [
        (a, b)
        for a, b in pairs
        if 4 * len(shingle_sets[a] & shingle_sets[b])
        >= 3 * len(shingle_sets[a] | shingle_sets[b])
    ]
    return {
        doc_id: {
            "n_shingles": len(shingle_sets[doc_id]),
            "component_id": min_id,
            "kept": doc_id == min_id,
        }
        for doc_id, min_id in reference_components(shingle_sets, edges).items()
    }


def test_clusters_match_connected_components_of_similar_pairs(harsh_spark):
    texts = corpus()
    assert rows_by_doc_id(
        find_near_duplicates(make_docs_with_edge_cases(harsh_spark, texts))
    ) == expected_components(texts)


def test_tiling_finds_all_matches_when_documents_share_one_bucket(harsh_spark):
    class SingleBucketMinHash(MinHash):
        def sketch(self, batch):
            sketches = super().sketch(batch)
            return sketches.set_column(3, "buckets", pa.array([[0]] * len(batch)))

    texts = corpus()
    result = find_near_duplicates(
        make_docs_with_edge_cases(harsh_spark, texts),
        SingleBucketMinHash(),
        block_docs=16,
    )
    assert rows_by_doc_id(result) == expected_components(texts)


def make_similar_pairs(
    shared_words: int, minhash: MinHash
) -> tuple[CandidateFilter, np.ndarray]:
    """Return a candidate filter and indices for 500 pairs of 100-shingle texts sharing a prefix."""
    originals = [random_words(seed, 104) for seed in range(500)]
    edited = [
        w[:shared_words] + random_words(n, 104 - shared_words, "zü")
        for n, w in enumerate(originals)
    ]
    batch = pa.record_batch(
        {"doc_id": range(1000), "text": [*map(" ".join, originals + edited)]}
    )
    sketch_columns = minhash.sketch(batch).select(CandidateFilter.COLUMNS).columns
    return CandidateFilter(minhash, *sketch_columns), np.arange(1000).reshape(2, -1)


@pytest.mark.parametrize(
    ("shared_words", "miss", "least", "most"),
    [(90, 1e-6, 500, 500), (60, 1e-6, 0, 0), (90, 0.1, 300, 475)],
)
def test_pruning_depends_on_similarity_and_miss_probability(
    shared_words, miss, least, most
):
    candidate_filter, pairs = make_similar_pairs(
        shared_words, MinHash(miss_probability=miss)
    )
    assert least <= candidate_filter.probable(pairs).shape[1] <= most


def test_parity_filter_rejects_near_misses_and_keeps_true_matches():
    match_filter, pairs = make_similar_pairs(90, MinHash())
    near_miss_filter, _ = make_similar_pairs(85, MinHash())
    assert match_filter.survivors(pairs).shape[1] == 500
    assert (
        near_miss_filter.probable(pairs).shape[1] > 400
        and near_miss_filter.survivors(pairs).shape[1] == 0
    )


def test_connected_components_merge_across_blocks(harsh_spark):
    nodes = random.Random(1).sample(range(-50, 500), 90)
    edges = [*zip(nodes[:40], nodes[1:41]), *((nodes[50], node) for node in nodes[50:])]
    result = connected_components(harsh_spark.createDataFrame(edges), block_links=20)
    expected = reference_components(nodes, edges)
    assert sorted(result.collect()) == sorted(
        (n, min_id) for n, min_id in expected.items() if n != min_id
    )
