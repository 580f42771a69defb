"""Passage-level deduplication using a sparse suffix array.

Only suffixes that start at a minimiser are indexed. A position's *head* is the word n-gram starting
there, and the minimiser of a minimum-length passage is the position with the lowest head hash.
Identical passages select the same minimiser, so no duplicate is missed. Suffixes whose head occurs
more than once are sorted and compared with their neighbours to extend matches to the right; sorting
by the preceding words extends them to the left. Two suffixes share a passage when the match,
extended in both directions, reaches the minimum length.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrow_udf,
    ceil,
    coalesce,
    col,
    collect_list,
    explode,
    first,
    lit,
    pmod,
    struct,
    when,
    xxhash64,
)

from wattwarden.llm.arrays import (
    counts_to_offsets,
    from_binary,
    is_run_start,
    odd_multipliers,
    to_binary,
)
from wattwarden.llm.spans import (
    SPANS_TYPE,
    total_span_length,
    cut_spans,
    merge_spans,
    spans_or_empty,
)
from wattwarden.llm.tables import (
    ScratchSpace,
    attach,
    prefiltered_inner_join,
    select_texts,
    rebatch_by_group,
    with_group_totals,
)
from wattwarden.llm.words import Words, rebatch_by_size
from wattwarden.session import get_task_count

_ANCHORS_SCHEMA = "doc_id long, position long, head long"
_SUFFIXES_SCHEMA = (
    f"{_ANCHORS_SCHEMA}, first_lead long, last_lead long, parts long, context binary"
)
_PASSAGES_SCHEMA = (
    "doc_id long, start long, end long, is_copy boolean, fingerprint long"
)


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """Compute, in place, the minimum of the ``width``-element window starting at each index."""
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values[:-step] = np.minimum(values[:-step], values[step:])
        current_width += step
    return values


def _group_suffixes_by_prefix(run_ids: np.ndarray, words: np.ndarray) -> np.ndarray:
    """Group suffixes by common prefix, sorting by run id and ``words`` and comparing neighbours.

    Row ``n`` of the result holds a group id per suffix. Two suffixes share an id if and only if
    they have the same run id and the same first ``n`` words.
    """
    keys = np.hstack([run_ids[:, None].view(np.uint32), words])
    order = np.argsort(keys.view(f"S{keys.shape[1] * keys.itemsize}").ravel())
    keys = keys[order]
    lcp_lengths = (
        np.logical_and.accumulate(keys[1:] == keys[:-1], axis=1).sum(axis=1) - 2
    )
    group_ids = np.zeros((words.shape[1] + 1, len(keys)), np.int64)
    group_ids[:, order[1:]] = np.cumsum(
        lcp_lengths < np.arange(len(group_ids))[:, None], axis=1
    )
    return group_ids


@dataclass(frozen=True)
class _SparseSuffixIndex:
    """Executor-side steps for finding duplicate passages of ``min_words`` words."""

    min_words: int
    head_words: int

    @property
    def reach(self) -> int:
        """The maximum number of words a passage can extend on either side of its head."""
        return self.min_words - self.head_words

    def _minimisers(self, words: Words) -> tuple[np.ndarray, ...]:
        """Return each minimiser's position, head hash, and minimum and maximum lead.

        A *lead* is the number of words before the head in a passage that selected the minimiser.
        Ties between equal heads go to the leftmost position.
        """
        heads = words.run_hashes(self.head_words)
        sort_keys = heads << 32 | np.arange(len(words), dtype=np.uint64)
        starts = np.flatnonzero(words.remaining >= self.min_words)
        minimisers = _sliding_minimum(sort_keys, self.reach + 1)[starts].astype(
            np.uint32
        )
        first_idx = np.flatnonzero(is_run_start(minimisers))
        positions = minimisers[first_idx].astype(np.int64)
        last_idx = np.append(first_idx, len(starts))[1:] - 1
        return (
            positions,
            heads[positions].view(np.int64),
            positions - starts[last_idx],
            positions - starts[first_idx],
        )

    def anchors(self, batch: pa.RecordBatch) -> pa.RecordBatch:
        """Return one row per minimiser in a batch of texts."""
        words = Words(batch["text"])
        positions, heads, _, _ = self._minimisers(words)
        rows = words.text_index[positions]
        return pa.record_batch(
            [batch["doc_id"].take(rows), positions - words.bounds[rows], heads],
            ["doc_id", "position", "head"],
        )

    def suffixes(self, batch: pa.RecordBatch) -> pa.RecordBatch:
        """Return one row per anchor, with ``reach`` words of context on each side of its head."""
        words = Words(batch["text"])
        rows = pc.list_parent_indices(batch["anchors"]).to_numpy()
        position, parts = batch["anchors"].flatten().flatten()
        anchor_idx = words.bounds[rows] + position.to_numpy()
        minimiser_idx, *attributes = self._minimisers(words)
        head, first_lead, last_lead = (
            x[minimiser_idx.searchsorted(anchor_idx)] for x in attributes
        )
        offsets = np.arange(self.reach)
        context_idx = anchor_idx[:, None] + np.concatenate(
            [-1 - offsets, self.head_words + offsets]
        )
        return pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(rows),
                "position": position,
                "head": head,
                "first_lead": first_lead,
                "last_lead": last_lead,
                "parts": parts,
                "context": to_binary(
                    words.hashes.astype(np.uint32).take(context_idx, mode="clip")
                ),
            }
        )

    def passages(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield the passages that repeat within each run of suffixes.

        Occurrences after the first are emitted a second time with ``is_copy`` set. If a head is
        split across several runs, the earliest occurrences in each run get a ``fingerprint`` so
        they can be matched across runs.
        """
        for batch in rebatch_by_group(batches, "run"):
            yield from self._passages(batch)

    def _passages(self, batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        run, doc_ids, position, head, first_lead, last_lead, parts = (
            batch[name].to_numpy()
            for name in (
                "run",
                "doc_id",
                "position",
                "head",
                "first_lead",
                "last_lead",
                "parts",
            )
        )
        before, after = np.hsplit(
            from_binary(batch["context"], np.uint32).reshape(len(doc_ids), -1), 2
        )
        # Row n of these matrices describes the passage that starts n words before each head.
        group_ids = (
            _group_suffixes_by_prefix(run, before) * len(doc_ids)
            + _group_suffixes_by_prefix(run, after)[::-1]
        )
        repeat_mask, copy_mask = np.zeros((2, *group_ids.shape), bool)
        multipliers = odd_multipliers(self.reach + 1).view(np.int64)

        def build_batch(
            indices, min_lead, max_lead, is_copy, fingerprints=None
        ) -> pa.RecordBatch:
            return pa.record_batch(
                {
                    "doc_id": doc_ids[indices],
                    "start": position[indices] - max_lead,
                    "end": position[indices] - min_lead + self.min_words,
                    "is_copy": np.full(len(indices), is_copy),
                    "fingerprint": (
                        pa.nulls(len(indices), pa.int64())
                        if fingerprints is None
                        else fingerprints
                    ),
                }
            )

        for lead, lead_group_ids in enumerate(group_ids):
            valid = np.flatnonzero((first_lead <= lead) & (lead <= last_lead))
            groups = np.unique_all(lead_group_ids[valid])
            earliest = valid[groups.indices]
            repeat_mask[lead, valid] = copy_mask[lead, valid] = (
                groups.counts[groups.inverse_indices] > 1
            )
            copy_mask[lead, earliest] = False
            if len(split_idx := earliest[parts[earliest] > 1]):
                words = np.hstack(
                    [before[split_idx, :lead], after[split_idx, : self.reach - lead]]
                )
                fingerprints = (
                    head[split_idx] + words @ multipliers[1:] + lead * multipliers[:1]
                )
                yield build_batch(split_idx, lead, lead, False, fingerprints)
        for is_copy, mask in ((False, repeat_mask), (True, copy_mask)):
            indices = np.flatnonzero(mask.any(axis=0))
            mask = mask[:, indices]
            yield build_batch(
                indices, mask.argmax(0), self.reach - mask[::-1].argmax(0), is_copy
            )


def _remove_word_spans(texts: pa.Array, word_spans: pa.Array) -> pa.Array:
    """Remove word spans and their trailing whitespace from each text.

    Returns a struct of the remaining ``text`` and the removed ``spans`` as character offsets.
    """
    span_batches = []
    for batch in rebatch_by_size(
        [pa.record_batch({"text": texts, "cuts": word_spans})]
    ):
        words = Words(batch["text"])
        rows = pc.list_parent_indices(batch["cuts"]).to_numpy()
        start, stop = (
            words.bounds[rows] + x.to_numpy() for x in batch["cuts"].flatten().flatten()
        )
        next_word_starts = np.append(words.starts, len(words.data))[stop]
        bounds = [
            words.starts[start],
            np.minimum(next_word_starts, words.text_starts[rows + 1] - 1),
        ]
        bounds = words.code_points(np.stack(bounds), rows)
        char_spans = pa.StructArray.from_arrays(bounds, ["start", "end"])
        offsets = counts_to_offsets(
            pc.list_value_length(batch["cuts"]).to_numpy()
        ).astype(np.int32)
        span_batches.append(pa.ListArray.from_arrays(offsets, char_spans))
    spans = pa.concat_arrays(span_batches)
    return pa.StructArray.from_arrays(
        [cut_spans(texts, spans), spans], ["text", "spans"]
    )


def _match_across_parts(passages: DataFrame) -> DataFrame:
    """For heads split into several parts, match each part's earliest passages by fingerprint."""
    duplicates = with_group_totals(
        passages.filter("fingerprint IS NOT NULL"),
        ["fingerprint"],
        ["doc_id", "start"],
        earliest=F.min(struct("doc_id", "start")),
    )
    copy_flags = array_distinct(
        array(lit(False), struct("doc_id", "start") > col("earliest"))
    )
    matched = duplicates.select(
        "doc_id", "start", "end", explode(copy_flags).alias("is_copy")
    )
    return (
        passages.filter("fingerprint IS NULL").drop("fingerprint").unionByName(matched)
    )


def remove_repeated_passages(
    docs: DataFrame,
    min_words: int = 50,
    head_words: int = 20,
    suffixes_per_run: int = 1000,
) -> DataFrame:
    """Remove duplicate passages, keeping the first occurrence of each.

    Returns ``doc_id, text, repeated_words, removed_words, spans`` for every document. A word counts
    as repeated if it is in a passage of ``min_words`` words that also occurs elsewhere, in the same
    or another document. It is removed if that passage has an earlier occurrence. ``spans`` lists
    the ranges removed from ``text``. Matching is case-sensitive and ignores differences in
    whitespace between words. Null texts become empty, and texts shorter than ``min_words`` are
    unchanged. See the package docstring for other edge cases.

    A head with more than ``suffixes_per_run`` suffixes is sorted in parts of about that size.
    Neither ``suffixes_per_run`` nor ``head_words`` affects the result.
    """
    if not 0 < head_words < min_words:
        raise ValueError("head_words must be positive and below min_words")
    scratch = ScratchSpace(docs.sparkSession, "suffix-dedup")
    texts = select_texts(docs)
    index = _SparseSuffixIndex(min_words, head_words)
    anchors = scratch.keep(
        texts.mapInArrow(
            lambda batches: map(index.anchors, rebatch_by_size(batches)),
            _ANCHORS_SCHEMA,
        )
    )
    num_parts = ceil(col("group_size") / suffixes_per_run).alias("parts")
    repeated_anchors = scratch.keep(
        with_group_totals(anchors, ["head"], ["doc_id", "position"])
        .groupBy("doc_id")
        .agg(collect_list(struct("position", num_parts)).alias("anchors"))
    )
    scratch.release(anchors)
    part_id = pmod(xxhash64("doc_id", "position"), "parts")
    passages = scratch.keep(
        prefiltered_inner_join(texts, repeated_anchors)
        .mapInArrow(
            lambda batches: map(index.suffixes, rebatch_by_size(batches, 1 << 18)),
            _SUFFIXES_SCHEMA,
        )
        .withColumn("run", xxhash64("head", part_id))
        .repartition(get_task_count(docs.sparkSession), "run")
        .sortWithinPartitions("run", "doc_id", "position")
        .mapInArrow(index.passages, _PASSAGES_SCHEMA)
    )
    spans_by_doc = merge_spans(
        _match_across_parts(passages), "doc_id", "is_copy"
    ).groupBy("doc_id")
    findings = scratch.keep(
        spans_by_doc.agg(
            F.max(when(~col("is_copy"), total_span_length("spans"))).alias(
                "repeated_words"
            ),
            first(when(col("is_copy"), col("spans")), ignorenulls=True).alias("copied"),
        )
    )
    scratch.release(repeated_anchors, passages)
    affected_text = when(col("copied").isNotNull(), col("text")).otherwise("")
    remove_words_udf = arrow_udf(_remove_word_spans, f"text string, spans {SPANS_TYPE}")
    return (
        attach(texts, findings)
        .withColumn("cut", remove_words_udf(affected_text, spans_or_empty("copied")))
        .select(
            "doc_id",
            coalesce("cut.text", "text").alias("text"),
            coalesce("repeated_words", lit(0)).alias("repeated_words"),
            total_span_length("copied").alias("removed_words"),
            "cut.spans",
        )
    )
