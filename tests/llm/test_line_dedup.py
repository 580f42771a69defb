"""Tests for patience diff and the removal of line blocks repeated across documents."""

import random
from itertools import combinations, pairwise

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from corpus_pipeline import delete_repeated_lines
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    rows_by_doc_id,
    documents,
    text,
    make_docs_with_edge_cases,
)
from wattwarden.llm.line_dedup import patience_diff, remove_repeated_blocks

A, B, C, D, E, F, G, H = (f"😀 {text(seed, 12, 'éo')}" for seed in range(8))


def test_patience_diff_anchors_on_unique_lines_first():
    assert patience_diff("A}}}b", "c}}}A") == [(0, 4)]
    assert patience_diff("xA}}Byz", "qA}}Bzw") == [
        (1, 1),
        (2, 2),
        (3, 3),
        (4, 4),
        (6, 5),
    ]
    assert patience_diff("ABCD", "DABC") == [(0, 1), (1, 2), (2, 3)]


@settings(database=None, deadline=None)
@given(st.text("abcdef", max_size=30), st.text("abcdef", max_size=30))
def test_patience_diff_pairs_equal_lines_in_order(old, new):
    aligned = patience_diff(old, new)
    assert all(old[i] == new[j] for i, j in aligned)
    assert all(a[0] < b[0] and a[1] < b[1] for a, b in pairwise(aligned))
    assert len(patience_diff(old, old)) == len(old)


def test_removes_repeated_blocks_from_later_documents(harsh_spark):
    long_doc = [f"{number} {text(number, 10)}" for number in range(3000)]
    before_and_after = {
        1: ([A, "}", B, C, "end"], [A, "}", B, C, "end"]),
        2: ([D, A, "}", "", f"  {B}\r", E], [D, E]),
        3: ([F, D, C], [F]),
        4: (["own", "end"], ["own", "end"]),
        5: ([A, "}", B, C, "end"], []),
        6: ([G, G, H], [G, G, H]),
        7: ([C, "moved", A, "}", B], ["moved"]),
        8: (long_doc, long_doc),
        9: ([*long_doc[:1500], "new", *long_doc[1500:]], ["new"]),
        **{n: ([H, f"page {n}"], [f"page {n}"]) for n in range(100, 200)},
    }
    texts, expected = (
        {doc_id: "\n".join(lines[side]) for doc_id, lines in before_and_after.items()}
        | EDGE_CASE_TEXTS
        for side in (0, 1)
    )
    result = rows_by_doc_id(
        remove_repeated_blocks(make_docs_with_edge_cases(harsh_spark, texts))
    )
    assert {doc_id: row["text"] for doc_id, row in result.items()} == expected | {
        -7: ""
    }
    for doc_id, row in result.items():
        assert row["removed_chars"] == len(texts[doc_id] or "") - len(row["text"])


def test_removals_match_pairwise_diff_with_all_earlier_documents(spark):
    rng = random.Random(5)
    blocks = [[f"block {n} line {i} of three" for i in range(3)] for n in range(40)]
    probabilities = [0.6 if n % 8 == 0 else 0.03 for n in range(len(blocks))]
    docs = [
        [f"title {n}"]
        + [
            line
            for block, prob in zip(blocks, probabilities)
            if rng.random() < prob
            for line in block
        ]
        for n in range(120)
    ]
    expected = {}
    for doc_id, lines in enumerate(docs):
        aligned = {
            j
            for earlier_doc in docs[:doc_id]
            for _, j in patience_diff(earlier_doc, lines)
        }
        expected[doc_id] = "\n".join(
            line for i, line in enumerate(lines) if i not in aligned
        )
    texts = dict(enumerate(map("\n".join, docs)))
    result = rows_by_doc_id(
        remove_repeated_blocks(make_docs_with_edge_cases(spark, texts))
    )
    assert {doc_id: row["text"] for doc_id, row in result.items()} == expected


def get_remaining_lines(
    spark, docs: list[list[str]], **options: int
) -> list[list[str]]:
    texts = dict(enumerate(map("\n".join, docs)))
    result = rows_by_doc_id(
        remove_repeated_blocks(make_docs_with_edge_cases(spark, texts), **options)
    )
    return [result[doc_id]["text"].split("\n") for doc_id in texts]


@pytest.mark.parametrize("copies", [1, 30])
def test_removes_blocks_whose_lines_first_appear_separately_or_occur_twice(
    spark, copies
):
    menu = ["a" * 30, "b" * 30]
    earlier_docs = [
        [menu[0], "one"],
        [menu[1], "two"],
        ["three", *menu],
        ["four", A, "five", A, "six"],
    ]
    later_docs = [
        [f"top {n}", *menu, f"mid {n}", A, *menu, f"end {n}"] for n in range(copies)
    ]
    deduplicated_docs = [[f"top {n}", f"mid {n}", f"end {n}"] for n in range(copies)]
    assert (
        get_remaining_lines(spark, earlier_docs + later_docs)
        == earlier_docs + deduplicated_docs
    )


@pytest.mark.parametrize("rare_lines", [1, 20, 1000])
def test_removals_match_brute_force_block_search(spark, rare_lines):
    rng = random.Random(7)
    line_pool = [
        "",
        *(f"{n}".ljust(rng.choice([2, 9, 17, 26, 45, 60]), "x") for n in range(30)),
    ]
    weights = [1 / (n + 1) for n in range(len(line_pool))]
    docs = [
        [f"top {n}"]
        + [
            " " * rng.choice([0, 0, 9]) + line
            for line in rng.choices(line_pool, weights, k=12)
        ]
        + [f"end {n}"]
        for n in range(120)
    ]
    seen, expected = set(), []
    for lines in docs:
        non_blank = [i for i, line in enumerate(lines) if line.strip()]
        runs = [
            non_blank[start:stop]
            for start, stop in combinations(range(len(non_blank) + 1), 2)
        ]
        stripped_blocks = [tuple(lines[i].strip() for i in run) for run in runs]
        removed = set()
        for run, block in zip(runs, stripped_blocks):
            if block in seen and sum(len(lines[i]) for i in run) >= 50:
                removed.update(range(run[0], run[-1] + 1))
        expected.append([line for i, line in enumerate(lines) if i not in removed])
        seen.update(stripped_blocks)
    assert get_remaining_lines(spark, docs, rare_lines=rare_lines) == expected


def test_removes_short_duplicate_documents_and_frequent_multiword_lines(spark):
    short_docs = [
        ["hi", "you"],
        [" hi", "", "you"],
        ["you", "hi"],
        ["so rare", "a"],
        ["so rare", "b"],
    ]
    pages = [
        [f"page {n}", "Mehr, über uns", f"{n}", "} else {", "end"] for n in range(21)
    ]
    cleaned_pages = [[f"page {n}", f"{n}", "} else {", "end"] for n in range(1, 21)]
    assert get_remaining_lines(spark, short_docs + pages) == [
        short_docs[0],
        [""],
        *short_docs[2:],
        pages[0],
        *cleaned_pages,
    ]


def test_span_removal_udf_runs_once_when_dropping_emptied_documents(spark):
    docs = documents(
        spark, {1: f"{A}\n{B}", 2: f"{A}\n{B}", 3: f"{A}\n{B}\n{C}", 4: None}
    )
    result = delete_repeated_lines(spark, docs, "")
    plan = result._jdf.queryExecution().executedPlan().toString()
    assert plan.count("ArrowEvalPython") == 1
    assert dict(result.collect()) == {1: f"{A}\n{B}", 3: C, 4: None}
