"""Tests that SecretLedger scans each blob once per rule version and reports findings per path."""

from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_TEXTS,
    with_conflicting_columns,
)
from wattwarden.llm.secrets import BASE_RULES, Rule, SecretLedger

# All credentials in this file are fake test values.
CONFIG_TEXT = '😀 é API_KEY\' = "0123456789abcdef00" and AKIAAAAABBBBCCCCDD'
NEAR_MISSES = "token=token: abcdefghijklmnop AKIA0123456789ABC 0123456789abcde ſecret=abcdefghijklm"
EXTRA_SECRETS = (
    "-----BEGIN EC PRIVATE KEY----- db://user:made-up-pw@host Bearer " + "x" * 30
)
VERSIONS_SCHEMA = "path string, revision int, text string"


def findings(scanned_df) -> dict[tuple, list[tuple]]:
    return {
        row[:2]: [tuple(finding) for finding in row.findings]
        for row in scanned_df.collect()
    }


def test_reports_findings_for_every_path_of_a_blob(harsh_spark, tmp_path):
    long_text = EDGE_CASE_TEXTS[-3] + " passwd:abcdefghijkl"
    rows = [
        ("a", 1, CONFIG_TEXT),
        ("a", 1, CONFIG_TEXT),
        (None, None, CONFIG_TEXT),
        ("b", 1, NEAR_MISSES),
    ]
    rows += [("c", 1, None), ("c", 2, ""), ("d", 1, long_text), ("e", 1, EXTRA_SECRETS)]
    versions_df = with_conflicting_columns(
        harsh_spark.createDataFrame(rows, VERSIONS_SCHEMA)
    )
    scanned_df = SecretLedger(harsh_spark, str(tmp_path)).scan(versions_df)
    config_findings = [("assign", 4, 34), ("hex", 16, 34), ("access", 40, 58)]
    assert findings(scanned_df) == {
        ("a", 1): config_findings,
        (None, None): config_findings,
        ("b", 1): [],
        ("c", 1): [],
        ("c", 2): [],
        ("d", 1): [("assign", 70_001, len(long_text))],
        ("e", 1): [
            ("private_key", 0, 30),
            ("url_password", 33, 52),
            ("bearer", 57, 94),
        ],
    }
    assert scanned_df.count() == len(rows) and set(scanned_df.columns) >= set(
        CONFLICTING_COLUMNS
    )


def test_scans_only_new_blob_and_rule_version_pairs(spark, tmp_path):
    def run_scan(rules, *texts):
        ledger = SecretLedger(spark, str(tmp_path), rules)
        count_before = ledger.table.read().count()
        versions_df = spark.createDataFrame(
            [("a", n, text) for n, text in enumerate(texts)], VERSIONS_SCHEMA
        )
        actual = findings(ledger.scan(versions_df))
        return ledger.table.read().count() - count_before, [
            len(actual["a", n]) for n in range(len(texts))
        ]

    assert run_scan(BASE_RULES, CONFIG_TEXT, "clean", CONFIG_TEXT) == (6, [3, 0, 3])
    assert run_scan(BASE_RULES, CONFIG_TEXT, "clean") == (0, [3, 0])
    assert run_scan(BASE_RULES, CONFIG_TEXT, "clean", NEAR_MISSES) == (3, [3, 0, 0])
    updated_rules = (*BASE_RULES[:2], Rule("hex", "[0-9a-f]{15,}"))
    assert run_scan(updated_rules, CONFIG_TEXT, "clean", NEAR_MISSES) == (3, [3, 0, 1])


def test_duplicate_rows_each_get_findings_exactly_once(harsh_spark, tmp_path):
    rows = [("a", 1, CONFIG_TEXT)] * 500 + [("b", 1, "clean")] * 200
    versions_df = harsh_spark.createDataFrame(rows, VERSIONS_SCHEMA)
    scanned_df = SecretLedger(harsh_spark, str(tmp_path)).scan(versions_df)
    assert scanned_df.columns == ["path", "revision", "blob", "findings"]
    finding_counts = sorted(
        (row.path, len(row.findings)) for row in scanned_df.collect()
    )
    assert finding_counts == [("a", 3)] * 500 + [("b", 0)] * 200
