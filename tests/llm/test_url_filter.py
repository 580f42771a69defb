"""Tests for filtering captures by the entries in effect at fetch time. All hosts are fictitious."""

import random
from datetime import timedelta

from tests.compare import MONDAY
from tests.llm.corpus import with_conflicting_columns
from wattwarden.llm.url_filter import evaluate_captures, build_validity_intervals

ENTRIES_SCHEMA = "pattern string, action string, category string, effective_at timestamp, expires_at timestamp"
CAPTURES_SCHEMA = "id int, url string, fetched_at timestamp"


def at_hour(hour):
    return None if hour is None else MONDAY + timedelta(hours=hour)


def make_entries_df(spark, *entries):
    rows = [
        (pattern, action, "ads", at_hour(start), at_hour(end))
        for pattern, action, start, end in entries
    ]
    return spark.createDataFrame(rows, ENTRIES_SCHEMA)


def collect_filter_results(spark, captures, entries_df) -> list[tuple]:
    rows = [
        (capture_id, url, at_hour(hour))
        for capture_id, (url, hour) in enumerate(captures)
    ]
    captures_df = with_conflicting_columns(spark.createDataFrame(rows, CAPTURES_SCHEMA))
    results = (
        evaluate_captures(captures_df, entries_df)
        .select("id", "blocked", "matched_pattern")
        .collect()
    )
    return [row[1:] for row in sorted(results)]


def test_builds_validity_intervals_from_entries(harsh_spark):
    entries_df = make_entries_df(
        harsh_spark,
        ("A.example", "block", 0, None),
        ("a.example/", "block", 0, 1),
        ("a.example", "allow", 0, None),
        ("a.example", "remove", 5, None),
        ("https://a.example", "block", 7, 500),
        ("a.example", "allow", 100, 130),
        ("b.example", "block", 3, 3),
        ("c.example", "block", 3, None),
        *[
            (None, "block", 0, None),
            ("", "block", 0, None),
            ("d.example", "block", None, None),
        ],
        *[("c.example", None, 4, None), ("c.example", "typo", 5, None)],
    )
    intervals = (
        build_validity_intervals(entries_df).drop("category").toArrow().to_pylist()
    )
    assert sorted(tuple(row.values()) for row in intervals) == [
        ("a.example", "allow", at_hour(100), at_hour(130)),
        ("a.example", "block", at_hour(0), at_hour(5)),
        ("a.example", "block", at_hour(7), at_hour(100)),
        ("c.example", "block", at_hour(3), None),
    ]


def test_url_edge_cases_and_interval_boundaries(harsh_spark):
    changelog = ("bad.example", "block", 2, 50), ("bad.example/ok", "allow", 0, 9)
    entries_df = make_entries_df(harsh_spark, *changelog)
    blocked = (True, "bad.example")
    allowed = (False, "bad.example/ok")
    unlisted = (False, None)
    cases = [
        ("http://bad.example", 1, unlisted),
        ("http://bad.example", 2, blocked),
        ("http://bad.example", 2, blocked),
        ("http://bad.example", 50, unlisted),
        ("http://bad.example", None, unlisted),
        (" HTTPS://me:pw@WWW.Bad.Example.:8080/x?y#z", 49, blocked),
        ("bad.example:80/ok/page", 3, allowed),
        ("//bad.example/okay", 3, blocked),
        ("http://bad.example/ok", 9, blocked),
        ("http://notbad.example/bad.example?u=me@bad.example", 3, unlisted),
        ("http://" + "a." * 5000 + "bad.example" + "/x" * 5000, 3, blocked),
        *((url, 3, unlisted) for url in (None, "", "http://", "😀 :// ...")),
    ]
    assert collect_filter_results(
        harsh_spark, [case[:2] for case in cases], entries_df
    ) == [case[2] for case in cases]


def test_frequent_updates_match_changelog_replay(spark):
    rng = random.Random(0)
    patterns_by_specificity = [
        "w.s.example/a",
        "w.s.example",
        "s.example/a",
        "s.example",
    ]
    changelog = [
        (
            pattern,
            rng.choice(["block", "allow", "remove"]),
            hour,
            rng.choice([None, hour + 9]),
        )
        for pattern in patterns_by_specificity
        for hour in sorted(rng.sample(range(400), 15))
    ]

    def evaluate_as_of(hour):
        for pattern in patterns_by_specificity:
            history = [
                entry for entry in changelog if entry[0] == pattern and entry[2] <= hour
            ]
            if (
                history
                and history[-1][1] != "remove"
                and hour < (history[-1][3] or hour + 1)
            ):
                return history[-1][1] == "block", pattern
        return False, None

    captures = [(f"http://w.s.example/a/{hour}", hour) for hour in range(-30, 450)]
    assert collect_filter_results(
        spark, captures, make_entries_df(spark, *changelog)
    ) == [evaluate_as_of(hour) for _, hour in captures]


def test_forward_fills_latest_entry_across_days_without_captures(spark):
    changes = [
        ("allow", 1),
        ("block", 2),
        ("block", 2400),
        ("allow", 2401),
        ("remove", 9000),
    ]
    entries_df = make_entries_df(
        spark, *(("a.example", action, hour, None) for action, hour in changes)
    )
    captures = [("http://a.example", hour) for hour in (1000, 5000, 20_000)]
    expected = [(True, "a.example"), (False, "a.example"), (False, None)]
    assert collect_filter_results(spark, captures, entries_df) == expected


def test_empty_tables(spark):
    assert collect_filter_results(
        spark, [("http://a.example", 1)], make_entries_df(spark)
    ) == [(False, None)]
    assert (
        collect_filter_results(
            spark, [], make_entries_df(spark, ("a.example", "block", 0, None))
        )
        == []
    )
