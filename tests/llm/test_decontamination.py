"""Tests that spaced-seed matching finds the same benchmark overlaps as a brute-force search."""

import random
import re
from itertools import combinations

import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    rows_by_doc_id,
    documents,
    random_words,
    extract_span_texts,
    text,
    make_docs_with_edge_cases,
)
from wattwarden.llm.decontamination import find_benchmark_overlaps, spaced_seed_masks

BENCHMARK_SCHEMA = "item_id long, text string"


@pytest.mark.parametrize(
    ("window", "substitutions"), [(13, 2), (8, 1), (13, 0), (20, 3)]
)
def test_seed_masks_cover_all_allowed_substitutions(window, substitutions):
    masks = spaced_seed_masks(window, substitutions)
    for positions in combinations(range(window), substitutions):
        assert any(set(mask).isdisjoint(positions) for mask in masks)


def test_overlaps_tolerate_two_substitutions_case_and_punctuation(harsh_spark):
    item_words = random_words(1, 13, "éo")
    short_item = text(2, 9)

    def substitute(*positions):
        return " ".join(
            "other" if i in positions else word for i, word in enumerate(item_words)
        )

    items = [
        (4, substitute()),
        (3, substitute()),
        (5, short_item),
        (6, text(3, 7)),
        (None, text(4, 20)),
    ]
    benchmark = harsh_spark.createDataFrame(
        [*items, (7, None), (8, "")], BENCHMARK_SCHEMA
    )
    texts = {
        1: f"😀 before {substitute(0, 7)}. after",
        2: substitute(2, 7, 8),
        3: ",\n".join(item_words).upper(),
        4: f"{short_item} {EDGE_CASE_TEXTS[-2]} {substitute(12)}",
        5: text(3, 7),
        6: text(4, 20),
        7: " ".join(item_words[:6]),
        8: " ".join(item_words[6:]),
        **EDGE_CASE_TEXTS,
    }
    result = rows_by_doc_id(
        find_benchmark_overlaps(
            make_docs_with_edge_cases(harsh_spark, texts), benchmark
        )
    )
    assert result.keys() == texts.keys()
    contaminated = {
        doc_id: row["item_ids"] for doc_id, row in result.items() if row["contaminated"]
    }
    assert contaminated == {1: [3, 4], 3: [3, 4], 4: [3, 4, 5], 6: []}
    assert extract_span_texts(texts[1], result[1]["spans"]) == [substitute(0, 7)]
    assert result[4]["overlap_chars"] == len(short_item) + len(substitute(12))


def test_matches_brute_force_with_frequent_random_overlaps(spark):
    rng = random.Random(0)
    docs, items = (
        [rng.choices("abcd", k=40) for _ in range(count)] for count in (60, 3)
    )
    windows = [item[i : i + 10] for item in items for i in range(31)]
    texts = dict(enumerate(map(" ".join, docs)))
    benchmark = spark.createDataFrame(
        list(enumerate(map(" ".join, items))), BENCHMARK_SCHEMA
    )
    result = rows_by_doc_id(
        find_benchmark_overlaps(documents(spark, texts), benchmark, window=10)
    )
    for doc_id, words in enumerate(docs):
        overlap_mask = [" "] * len(texts[doc_id])
        for i in range(31):
            if any(
                sum(a != b for a, b in zip(words[i:], window)) <= 2
                for window in windows
            ):
                overlap_mask[2 * i : 2 * i + 19] = "x" * 19
        expected = [match.span() for match in re.finditer("x+", "".join(overlap_mask))]
        assert [
            (span["start"], span["end"]) for span in result[doc_id]["spans"]
        ] == expected
    assert 10 < sum(row["contaminated"] for row in result.values()) < 55


def test_reports_duplicate_and_nested_benchmark_items(spark):
    words = random_words(1, 40)
    full_text, substring, prefix = map(" ".join, (words, words[20:35], words[:15]))
    items = [
        (1, full_text),
        (2, full_text),
        (3, substring),
        (None, full_text),
        (4, text(2, 20)),
    ]
    docs = documents(spark, {1: full_text, 2: substring, 3: prefix})
    result = rows_by_doc_id(
        find_benchmark_overlaps(docs, spark.createDataFrame(items, BENCHMARK_SCHEMA))
    )
    item_ids_by_doc = {doc_id: row["item_ids"] for doc_id, row in result.items()}
    assert item_ids_by_doc == {1: [1, 2, 3], 2: [1, 2, 3], 3: [1, 2]}


def test_empty_benchmark_flags_no_documents(spark):
    result = find_benchmark_overlaps(
        documents(spark, {1: text(1, 30)}), spark.createDataFrame([], BENCHMARK_SCHEMA)
    )
    assert result.collect() == [(1, False, 0, [], [])]
