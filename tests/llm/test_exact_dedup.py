"""Tests for exact deduplication by radix partitioning."""

import re

import pytest

from tests.llm.corpus import EDGE_CASE_TEXTS, rows_by_doc_id, make_docs_with_edge_cases
from wattwarden.llm.exact_dedup import find_exact_duplicates

TEXTS = {
    9: "a  b\tc",
    3: "a b\r\n\x0b c",
    4: "a b c ",
    5: "A b c",
    6: " ",
    10: "abcd",
    11: "abcd",
    12: "abcde",
    13: "abcé",
    14: "abcè",
    15: EDGE_CASE_TEXTS[-3],
    16: EDGE_CASE_TEXTS[-3][:-1] + "y",
    **dict.fromkeys(range(100, 400), "a crowd of copies"),
    **EDGE_CASE_TEXTS,
}


@pytest.mark.parametrize("settings", [{}, {"first_digit": 4, "growth": 200}])
def test_groups_documents_by_normalised_text(harsh_spark, settings):
    groups = {}
    for doc_id, text in TEXTS.items():
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]+", " ", text or ""), []).append(
            doc_id
        )
    assert rows_by_doc_id(
        find_exact_duplicates(make_docs_with_edge_cases(harsh_spark, TEXTS), **settings)
    ) == {
        doc_id: {
            "keep_id": min(group),
            "group_size": len(group),
            "kept": doc_id == min(group),
        }
        for group in groups.values()
        for doc_id in group
    }
