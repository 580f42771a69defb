"""Tests that compare sparse suffix array deduplication with a brute-force reference."""

import random

import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    rows_by_doc_id,
    documents,
    extract_span_texts,
    text,
    make_docs_with_edge_cases,
    words_of,
)
from wattwarden.llm.suffix_dedup import remove_repeated_passages


def brute_force_dedup(texts: dict, length: int) -> dict[int, tuple]:
    words_by_doc = {doc_id: words_of(texts[doc_id]) for doc_id in sorted(texts)}
    ngram_index = {}
    for doc_id, words in words_by_doc.items():
        for pos in range(len(words) - length + 1):
            ngram_index.setdefault(tuple(words[pos : pos + length]), []).append(
                (doc_id, pos)
            )
    repeated, removed = ({doc_id: set() for doc_id in words_by_doc} for _ in range(2))
    for occurrences in (
        postings for postings in ngram_index.values() if len(postings) > 1
    ):
        for rank, (doc_id, pos) in enumerate(occurrences):
            repeated[doc_id].update(range(pos, pos + length))
            removed[doc_id].update(range(pos, pos + length) if rank else ())
    return {
        doc_id: (
            [word for pos, word in enumerate(words) if pos not in removed[doc_id]],
            len(repeated[doc_id]),
            len(removed[doc_id]),
        )
        for doc_id, words in words_by_doc.items()
    }


def collect_dedup_results(result_df) -> dict[int, tuple]:
    return {
        doc_id: (words_of(row["text"]), row["repeated_words"], row["removed_words"])
        for doc_id, row in rows_by_doc_id(result_df).items()
    }


def test_removes_fifty_word_passages_after_first_occurrence(harsh_spark):
    passage = text(1, 50, "éo")
    short_passage = text(2, 49)
    texts = {
        5: f"{text(3, 30)} {passage} {text(4, 9)} {short_passage}",
        7: f"😀 {passage}\n{short_passage} end",
        8: f"{text(5, 70)} between {text(5, 70)}",
        9: passage.replace(" ", " \n"),
        10: "la " * 3000,
        11: EDGE_CASE_TEXTS[-2],
        **EDGE_CASE_TEXTS,
    }
    result_df = remove_repeated_passages(make_docs_with_edge_cases(harsh_spark, texts))
    assert collect_dedup_results(result_df) == brute_force_dedup(texts, 50)
    assert extract_span_texts(texts[7], rows_by_doc_id(result_df)[7]["spans"]) == [
        f"{passage}\n"
    ]


@pytest.mark.parametrize(("head_words", "run_suffixes"), [(3, 1000), (5, 6)])
def test_finds_all_repeats_when_many_suffixes_share_a_prefix(
    spark, head_words, run_suffixes
):
    rng = random.Random(0)
    texts = {n: " ".join(rng.choices("ab", k=rng.randint(5, 80))) for n in range(40)}
    result_df = remove_repeated_passages(
        documents(spark, texts), 13, head_words, run_suffixes
    )
    assert collect_dedup_results(result_df) == brute_force_dedup(texts, 13)
