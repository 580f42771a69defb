"""Incremental secret scanning of file version history, backed by a ledger of completed scans.

Each version's text is a *blob*, content-addressed by its SHA-256. The ledger stores one row per
scanned blob and rule version, including scans with no findings. Each distinct text is therefore
scanned once, however many paths and revisions contain it, and editing a rule reruns only that rule.
"""

import hashlib
import re
from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_except,
    array_position,
    coalesce,
    col,
    collect_list,
    collect_set,
    first,
    inline,
    lit,
    monotonically_increasing_id,
    sha2,
    size,
    sort_array,
    struct,
    transform,
    unhex,
    xxhash64,
)

from wattwarden.llm.spans import SPANS_TYPE
from wattwarden.llm.tables import (
    NUM_SALTS,
    ScratchSpace,
    quoted_columns,
    explode_salts,
    collect_salts,
    split_by_id_bitmap,
    temp_column_name,
)
from wattwarden.sources.store import Table

LEDGER_SCHEMA = f"blob binary, rule_version string, spans {SPANS_TYPE}"
FINDINGS_TYPE = "array<struct<kind:string,start:bigint,end:bigint>>"


class Rule(NamedTuple):
    """A regex rule for detecting one kind of secret.

    Reports leftmost non-overlapping matches whose capture ``group`` has at least ``min_length``
    characters. The pattern must be valid in both RE2, which prefilters texts, and Python's ``re``.
    """

    kind: str
    pattern: str
    min_length: int = 1
    group: int = 0

    @property
    def version(self) -> str:
        """An identifier derived from every field that can affect the rule's findings."""
        return (
            f"{self.kind}@{hashlib.sha256(repr(tuple(self)).encode()).hexdigest()[:16]}"
        )

    def find(self, text: str) -> list[tuple[int, int]]:
        """Return the ``(start, end)`` span of each full match."""
        matches = re.finditer(self.pattern, text, re.ASCII)
        return [
            m.span() for m in matches if len(m[self.group] or "") >= self.min_length
        ]


# Assignments to credential-like names, cloud access key ids, and long hexadecimal strings.
BASE_RULES = (
    Rule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        min_length=12,
        group=2,
    ),
    Rule("access", r"AKIA[A-Z0-9]{14,}"),
    Rule("hex", r"[0-9a-f]{16,}"),
)
# The base rules plus PEM private key headers, signed JWTs, bearer tokens, and passwords in URLs.
STANDARD_RULES = (
    *BASE_RULES,
    Rule("private_key", r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----"),
    Rule("web_token", r"eyJ[\w-]{8,}\.eyJ[\w-]{8,}\.[\w-]{16,}"),
    Rule("bearer", r"Bearer [\w.~+/-]{24,}=*"),
    Rule("url_password", r"://[\w.%-]+:[\w.%!$&*+=~-]{6,}@"),
)


def _scan(
    batches: Iterable[pa.RecordBatch], rules: Sequence[Rule]
) -> Iterator[pa.RecordBatch]:
    spans_type = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
    for batch in batches:
        rule_versions = batch["unseen"].flatten()
        rows = pc.list_parent_indices(batch["unseen"])
        for rule in rules:
            pending = batch.take(rows.filter(pc.equal(rule_versions, rule.version)))
            spans = [[]] * len(pending)
            is_candidate = pc.match_substring_regex(pending["text"], rule.pattern)
            for row in pc.indices_nonzero(is_candidate).to_pylist():
                spans[row] = rule.find(pending["text"][row].as_py())
            columns = [
                pending["blob"],
                pa.repeat(rule.version, len(pending)),
                pa.array(spans, spans_type),
            ]
            yield pa.record_batch(columns, ["blob", "rule_version", "spans"])


class SecretLedger:
    """A ledger of scan results stored at ``path``. Failed runs commit nothing and can be retried."""

    def __init__(
        self, spark: SparkSession, path: str, rules: Sequence[Rule] = STANDARD_RULES
    ):
        if not rules:
            raise ValueError("at least one rule is needed")
        self.table = Table(spark, path, LEDGER_SCHEMA)
        self.rules = tuple(dict.fromkeys(rules))
        self._versions = [rule.version for rule in self.rules]

    def scan(self, file_versions: DataFrame) -> DataFrame:
        """Return every row of ``file_versions`` with ``text`` replaced by ``blob`` and ``findings``.

        Other columns, such as path, revision or ``doc_id``, pass through unchanged, so duplicate
        rows and null ids are preserved. Existing ``blob`` and ``findings`` columns are overwritten.
        Findings are sorted by start offset, then by rule. Null text is treated as empty and has no
        findings.
        """
        scratch = ScratchSpace(file_versions.sparkSession, "secrets")
        text = coalesce(col("text").cast("string"), lit(""))
        hashed = file_versions.drop("findings").withColumns(
            {"text": text, "blob": unhex(sha2(text, 256))}
        )
        # Rows may have no unique key to hash, so assign salts round-robin and materialize them.
        salt_col = temp_column_name()
        findings_col = temp_column_name()
        round_robin_salt = (monotonically_increasing_id() % NUM_SALTS).cast("int")
        blob_refs = scratch.keep(
            hashed.drop("text").withColumn(salt_col, round_robin_salt)
        )
        self._record(
            hashed.select("blob", "text"), scratch.keep(self._unseen(blob_refs))
        )
        salted_blobs = blob_refs.select("blob", col(salt_col).alias("salt"))
        salts = salted_blobs.groupBy("blob").agg(collect_salts())
        findings = scratch.keep(explode_salts(self._findings().join(salts, "blob")))
        findings = findings.withColumnsRenamed(
            {"findings": findings_col, "salt": salt_col}
        )
        return blob_refs.join(findings, ["blob", salt_col], "left").select(
            *quoted_columns(blob_refs.drop(salt_col)),
            coalesce(findings_col, array().cast(FINDINGS_TYPE)).alias("findings"),
        )

    def _entries(self) -> DataFrame:
        return self.table.read().filter(col("rule_version").isin(self._versions))

    def _unseen(self, blob_refs: DataFrame) -> DataFrame:
        """Return the blobs that still need scanning, each with its pending rule versions."""
        seen = (
            self._entries()
            .groupBy("blob")
            .agg(collect_set("rule_version").alias("seen"))
        )
        current_versions = lit(self._versions)
        unseen = coalesce(
            array_except(current_versions, "seen"), current_versions
        ).alias("unseen")
        blobs = blob_refs.select("blob").distinct().join(seen, "blob", "left")
        return blobs.select("blob", unseen).filter(size("unseen") > 0)

    def _record(self, blobs: DataFrame, unseen: DataFrame) -> None:
        if unseen.isEmpty():
            return
        blob_id = xxhash64("blob").alias("doc_id")
        candidates, _ = split_by_id_bitmap(
            blobs.select("*", blob_id), unseen.select(blob_id)
        )
        pending = (
            candidates.groupBy("blob")
            .agg(first("text").alias("text"))
            .join(unseen, "blob")
        )
        rules = self.rules
        self.table.append(
            pending.mapInArrow(lambda batches: _scan(batches, rules), LEDGER_SCHEMA)
        )

    def _findings(self) -> DataFrame:
        """Return the current rules' findings per blob, omitting blobs with no findings."""
        rank = array_position(lit(self._versions), col("rule_version")).cast("int")
        spans = self._entries().select("blob", rank.alias("rank"), inline("spans"))
        kinds = lit([rule.kind for rule in self.rules])
        sorted_spans = sort_array(collect_list(struct("start", "rank", "end")))
        findings = transform(
            sorted_spans, lambda x: struct(kinds[x.rank - 1], x.start, x.end)
        )
        return spans.groupBy("blob").agg(findings.cast(FINDINGS_TYPE).alias("findings"))
