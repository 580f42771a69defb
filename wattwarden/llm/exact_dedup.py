"""Exact deduplication by most-significant-digit radix partitioning.

All documents start in one group. Each pass splits the unresolved groups by their next digit (a
slice of bytes), and a group is resolved once it has one member or its texts are exhausted. Raw
bytes are compared, so hash collisions cannot cause false matches, and a text with a unique first
digit has only that digit shuffled.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, length, lit, regexp_replace, substring

from wattwarden.llm.tables import (
    ScratchSpace,
    prefiltered_inner_join,
    select_texts,
    with_group_totals,
)

_MAX_TEXT_BYTES = 2**31 - 2


def normalize_whitespace(text: str) -> Column:
    """Collapse ASCII whitespace runs to one space and return UTF-8 bytes; null becomes empty."""
    single_spaced = regexp_replace(
        text, r"[\x09-\x0D][\x20\x09-\x0D]*|\x20[\x20\x09-\x0D]+", " "
    )
    return coalesce(single_spaced, lit("")).cast("binary")


def find_exact_duplicates(
    docs: DataFrame, first_digit: int = 256, growth: int = 32
) -> DataFrame:
    """Return ``doc_id, keep_id, group_size, kept`` for every document.

    Documents are duplicates if their texts are equal after ``normalize_whitespace``; the smallest
    ``doc_id`` is kept. Null and empty texts form one group. The first digit has ``first_digit``
    bytes and each subsequent digit is ``growth`` times wider, so the number of passes is
    logarithmic in the length of the longest common prefix. See the package docstring for how other
    edge cases are handled.
    """
    if first_digit < 1 or growth < 1:
        raise ValueError("first_digit and growth must be positive")
    scratch = ScratchSpace(docs.sparkSession, "exact-dedup")
    texts = select_texts(docs)
    pending = texts.withColumn("keep_id", lit(0).cast("long"))
    offset, width, resolved_dfs = 0, first_digit, []
    while True:
        digit = substring(normalize_whitespace("text"), offset + 1, width).alias(
            "digit"
        )
        digits = scratch.keep(
            pending.select("doc_id", col("keep_id").alias("parent"), digit)
        )
        groups = with_group_totals(
            digits, ["parent", "digit"], ["doc_id"], keep_id=F.min("doc_id")
        )
        is_exhausted = (length("digit") < width).alias("ended")
        prefix_matches = scratch.keep(
            groups.select("doc_id", "keep_id", "group_size", is_exhausted)
        )
        scratch.release(digits)
        resolved_dfs.append(prefix_matches.filter("ended"))
        unresolved = prefix_matches.filter("NOT ended").select("doc_id", "keep_id")
        if unresolved.isEmpty():
            break
        next_pending = scratch.keep(
            prefiltered_inner_join(pending.drop("keep_id"), unresolved)
        )
        if offset:
            scratch.release(pending)
        pending, offset = next_pending, offset + width
        width = min(width * growth, _MAX_TEXT_BYTES - offset)
    duplicates = reduce(DataFrame.unionByName, resolved_dfs)
    keep_id = coalesce("keep_id", "doc_id")
    return texts.join(duplicates, "doc_id", "left").select(
        "doc_id",
        keep_id.alias("keep_id"),
        coalesce("group_size", lit(1)).alias("group_size"),
        (keep_id == col("doc_id")).alias("kept"),
    )
