"""Line deduplication by pairwise alignment.

Rare shared lines identify the earlier documents that a document overlaps. Each candidate pair is
aligned with patience diff, a second pass matches what the alignment missed, and the common blocks
are removed from the later document. A rare line pairs a document with every earlier document that
contains it. A block with no rare line consists of short runs of frequent lines, each of which is
paired only with the first document that contains it. No block is missed, and the number of pairs
is linear in the number of lines rather than quadratic in the size of a large group.
"""

from bisect import bisect_left
from collections import Counter
from collections.abc import Hashable, Iterable, Iterator, Mapping, Sequence
from itertools import accumulate, groupby, pairwise

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    arrays_zip,
    col,
    collect_list,
    expr,
    posexplode,
    row_number,
    split,
    struct,
    xxhash64,
)

from wattwarden.llm.spans import (
    SPANS_TYPE,
    total_span_length,
    merge_spans,
    spans_or_empty,
    remove_spans,
)
from wattwarden.llm.tables import (
    ScratchSpace,
    attach,
    explode_salts,
    compute_salt,
    collect_salts,
    select_texts,
    with_group_totals,
)

Pair = tuple[int, int]
# Matches whitespace between two letters or digits, ignoring any adjacent punctuation.
_MULTI_WORD_PATTERN = r"[\p{L}\p{N}][^\p{L}\p{N}\s]*\s[^\p{L}\p{N}]*[\p{L}\p{N}]"


def _longest_increasing_subsequence(pairs: list[Pair]) -> list[Pair]:
    """Return the longest subsequence increasing in its second element, using patience sorting."""
    pile_tops, chains = [], []
    for pair in pairs:
        pile = bisect_left(pile_tops, pair[1])
        pile_tops[pile : pile + 1] = [pair[1]]
        chains[pile : pile + 1] = [(pair, chains[pile - 1] if pile else None)]
    subsequence = []
    chain = chains[-1] if chains else None
    while chain:
        pair, chain = chain
        subsequence.append(pair)
    return subsequence[::-1]


def _index_unique_lines(
    lines: Sequence[Hashable], start: int, stop: int
) -> dict[Hashable, int]:
    counts = Counter(lines[start:stop])
    return {lines[i]: i for i in range(start, stop) if counts[lines[i]] == 1}


def patience_diff(old: Sequence[Hashable], new: Sequence[Hashable]) -> list[Pair]:
    """Return the sorted index pairs of the lines that align between the two sequences.

    The common prefix and suffix are matched first. Lines that are unique on both sides then anchor
    the alignment, and the ranges between anchors are aligned in the same way.
    """
    aligned = []
    pending_ranges = [(0, len(old), 0, len(new))]
    while pending_ranges:
        i, i_stop, j, j_stop = pending_ranges.pop()
        while i < i_stop and j < j_stop and old[i] == new[j]:
            aligned.append((i, j))
            i, j = i + 1, j + 1
        while i < i_stop and j < j_stop and old[i_stop - 1] == new[j_stop - 1]:
            i_stop, j_stop = i_stop - 1, j_stop - 1
            aligned.append((i_stop, j_stop))
        if i == i_stop or j == j_stop:
            continue
        old_index, new_index = _index_unique_lines(old, i, i_stop), _index_unique_lines(
            new, j, j_stop
        )
        anchors = _longest_increasing_subsequence(
            [(pos, new_index[x]) for x, pos in old_index.items() if x in new_index]
        )
        if anchors:
            aligned += anchors
            gap_bounds = pairwise([(i - 1, j - 1), *anchors, (i_stop, j_stop)])
            pending_ranges += [
                (left[0] + 1, right[0], left[1] + 1, right[1])
                for left, right in gap_bounds
            ]
    return sorted(aligned)


def _find_short_runs(widths: Mapping[int, int], min_block_chars: int) -> Iterator[Pair]:
    """Yield ``(start, stop)`` for consecutive lines with an interior width up to the block minimum.

    Every line of a block, and every two adjacent lines, fall within such a run that is itself a
    block. ``widths`` exclude leading and trailing whitespace, so a block splits into the same runs
    in every document that contains it.
    """
    for start in widths:
        stop, inner_width = start + 1, 0
        yield start, stop
        while stop in widths and inner_width <= min_block_chars:
            stop, inner_width = stop + 1, inner_width + widths[stop]
            yield start, stop


def _find_aligned_runs(old: list[int], new: list[int]) -> Iterator[Pair]:
    """Yield ``(start, stop)`` in ``new`` for each contiguous run that patience diff aligns."""
    diagonals = (
        (i - rank, j - rank, j) for rank, (i, j) in enumerate(patience_diff(old, new))
    )
    for _, run in groupby(diagonals, key=lambda match: match[:2]):
        positions = [match[2] for match in run]
        yield positions[0], positions[-1] + 1


def _find_unaligned_matches(
    old: list[int],
    new: list[int],
    widths: list[int],
    blocks: list[Pair],
    min_block_chars: int,
) -> list[Pair]:
    """Return the short runs of ``new`` found anywhere in ``old`` and not within one of ``blocks``.

    An alignment preserves order and uses each line once, so it misses moved and repeated blocks.
    """
    old_lines = set(old)
    width_by_line = {
        line: width for line, width in zip(new, widths) if line in old_lines
    }

    def find_shared_runs(lines: list[int]) -> Iterator[Pair]:
        shared_widths = {
            i: width_by_line[line]
            for i, line in enumerate(lines)
            if line in width_by_line
        }
        return _find_short_runs(shared_widths, min_block_chars)

    block_stops = {i: stop for start, stop in blocks for i in range(start, stop)}
    uncovered_runs = [
        (start, stop)
        for start, stop in find_shared_runs(new)
        if stop > block_stops.get(start, 0)
    ]
    if not uncovered_runs:
        return []
    old_runs = {tuple(old[start:stop]) for start, stop in find_shared_runs(old)}
    return [
        (start, stop)
        for start, stop in uncovered_runs
        if tuple(new[start:stop]) in old_runs
    ]


def _find_common_blocks(
    pair: dict, min_block_chars: int
) -> Iterator[tuple[int, int, int, int]]:
    """Yield the later document's blocks found in the earlier one, with their trailing newlines."""
    old = [line for line in pair["earlier_prints"] if line is not None]
    non_blank = [i for i, line in enumerate(pair["prints"]) if line is not None]
    new, widths = ([pair[name][i] for i in non_blank] for name in ("prints", "widths"))
    line_starts = [0, *accumulate(length + 1 for length in pair["lengths"])]
    cumulative_chars = [0, *accumulate(pair["lengths"][i] for i in non_blank)]

    def filter_by_length(runs: Iterable[Pair]) -> list[Pair]:
        return [
            run
            for run in runs
            if cumulative_chars[run[1]] - cumulative_chars[run[0]] >= min_block_chars
        ]

    if old == new:
        blocks = [(0, len(new))]
    else:
        old_lines = set(old)
        blocks = filter_by_length(_find_aligned_runs(old, new))
        blocks += filter_by_length(
            _find_unaligned_matches(old, new, widths, blocks, min_block_chars)
        )
        blocks += [(i, i + 1) for i in pair["boilerplate"] if new[i] in old_lines]
    for start, stop in blocks:
        yield pair["doc_id"], line_starts[-1] - 1, line_starts[
            non_blank[start]
        ], line_starts[non_blank[stop - 1] + 1]


def _iter_row_chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[list[dict]]:
    for batch in batches:
        yield from (
            batch.slice(offset, 64).to_pylist() for offset in range(0, len(batch), 64)
        )


def _align_pairs(
    batches: Iterable[pa.RecordBatch], min_block_chars: int
) -> Iterator[pa.RecordBatch]:
    for pairs in _iter_row_chunks(batches):
        blocks = [
            block
            for pair in pairs
            for block in _find_common_blocks(pair, min_block_chars)
        ]
        if blocks:
            yield pa.record_batch(
                [*map(list, zip(*blocks))], ["doc_id", "size", "start", "end"]
            )


def _hash_short_runs(
    batches: Iterable[pa.RecordBatch], min_block_chars: int
) -> Iterator[pa.RecordBatch]:
    """Hash each short run in a document's ``lines`` and flag those long enough to be a block."""
    for docs in _iter_row_chunks(batches):
        runs = set()
        for doc in docs:
            keys, chars, widths = (
                {line["pos"]: line[name] for line in doc["lines"]}
                for name in ("key", "chars", "width")
            )
            for run in _find_short_runs(widths, min_block_chars):
                is_block = sum(chars[pos] for pos in range(*run)) >= min_block_chars
                runs.add(
                    (
                        doc["doc_id"],
                        hash(tuple(keys[pos] for pos in range(*run))),
                        is_block,
                    )
                )
        yield pa.record_batch([*map(list, zip(*runs))], ["doc_id", "key", "is_block"])


def _build_line_summaries(texts: DataFrame) -> DataFrame:
    """Compute each line's raw and trimmed length, multi-word flag and two hashes (null if blank).

    One hash finds candidate pairs and the other aligns them, so a collision in one removes no text.
    """
    trimmed = r"nullif(btrim(line, ' \t\r'), '')"
    return texts.select("doc_id", split("text", "\n").alias("lines")).selectExpr(
        "doc_id",
        "transform(lines, line -> length(line)) AS lengths",
        f"transform(lines, line -> length({trimmed})) AS widths",
        f"transform(lines, line -> line RLIKE r'{_MULTI_WORD_PATTERN}') AS wordy",
        f"transform(lines, line -> nvl2({trimmed}, xxhash64({trimmed}), NULL)) AS keys",
        f"transform(lines, line -> nvl2({trimmed}, xxhash64(1, {trimmed}), NULL)) AS prints",
    )


def _find_shared_lines(line_summaries: DataFrame) -> DataFrame:
    """Return repeated lines with their ``group_size`` and first document, ``earlier``."""
    zipped = arrays_zip("keys", "lengths", "widths", "wordy")
    non_blank = F.filter(zipped, lambda line: line["keys"].isNotNull())
    lines = line_summaries.select("doc_id", posexplode(non_blank)).selectExpr(
        "doc_id",
        "pos",
        "col.keys AS key",
        "col.lengths AS chars",
        "col.widths AS width",
        "col.wordy AS wordy",
    )
    return with_group_totals(lines, ["key"], ["doc_id", "pos"], earlier=F.min("doc_id"))


def _candidates_by_rare_lines(
    shared_lines: DataFrame, rare_lines: int, min_block_chars: int
) -> DataFrame:
    """Pair ``doc_id`` with each ``earlier`` document sharing a rare line that may be in a block."""
    is_rare = col("group_size") <= rare_lines
    rare_occurrences = shared_lines.filter(is_rare).selectExpr(
        "key", "doc_id AS earlier"
    )
    run_id = col("pos") - row_number().over(Window.partitionBy("doc_id").orderBy("pos"))
    return (
        shared_lines.filter("earlier < doc_id")
        .withColumn("stretch", run_id)
        .withColumn(
            "stretch_chars",
            F.sum("chars").over(Window.partitionBy("doc_id", "stretch")),
        )
        .filter(is_rare & (col("stretch_chars") >= min_block_chars))
        .select("doc_id", "key")
        .join(rare_occurrences.hint("merge"), "key")
        .filter("earlier < doc_id")
        .select("doc_id", "earlier")
    )


def _candidates_by_frequent_runs(
    frequent_lines: DataFrame, min_block_chars: int
) -> DataFrame:
    """Pair ``doc_id`` with the first ``earlier`` document having a block of its frequent lines."""
    runs = (
        frequent_lines.groupBy("doc_id")
        .agg(collect_list(struct("pos", "key", "chars", "width")).alias("lines"))
        .mapInArrow(
            lambda batches: _hash_short_runs(batches, min_block_chars),
            "doc_id long, key long, is_block boolean",
        )
    )
    shared_runs = with_group_totals(runs, ["key"], ["doc_id"], earlier=F.min("doc_id"))
    return shared_runs.filter("is_block AND earlier < doc_id").select(
        "doc_id", "earlier"
    )


def _candidates_by_full_text(
    line_summaries: DataFrame, min_block_chars: int
) -> DataFrame:
    """Pair documents shorter than a block with the first ``earlier`` one having the same lines."""
    total_width = expr(
        "aggregate(array_compact(widths), 0L, (total, width) -> total + width)"
    )
    short_docs = line_summaries.filter(total_width.between(1, min_block_chars - 1))
    doc_hashes = short_docs.select(
        "doc_id", xxhash64(array_compact("keys")).alias("key")
    )
    duplicates = with_group_totals(
        doc_hashes, ["key"], ["doc_id"], earlier=F.min("doc_id")
    )
    return duplicates.filter("earlier < doc_id").select("doc_id", "earlier")


def _find_candidate_pairs(
    line_summaries: DataFrame,
    shared_lines: DataFrame,
    rare_lines: int,
    min_block_chars: int,
) -> DataFrame:
    """Return ``doc_id, earlier`` pairs to compare, with positions of short ``boilerplate``."""
    frequent_lines = shared_lines.filter(col("group_size") > rare_lines)
    short_lines = frequent_lines.filter(col("chars") < min_block_chars)
    boilerplate = short_lines.filter("wordy AND earlier < doc_id").select(
        "doc_id", "earlier", "pos"
    )
    return (
        _candidates_by_rare_lines(shared_lines, rare_lines, min_block_chars)
        .unionByName(_candidates_by_frequent_runs(frequent_lines, min_block_chars))
        .unionByName(_candidates_by_full_text(line_summaries, min_block_chars))
        .unionByName(boilerplate, allowMissingColumns=True)
        .groupBy("doc_id", "earlier")
        .agg(collect_list("pos").alias("boilerplate"))
    )


def _join_line_summaries(pairs: DataFrame, line_summaries: DataFrame) -> DataFrame:
    """Join both line summaries to each pair. Salting avoids skew from widely copied documents."""
    salted_pairs = pairs.withColumn("salt", compute_salt("doc_id"))
    salts = salted_pairs.groupBy("earlier").agg(collect_salts())
    earlier_docs = line_summaries.selectExpr(
        "doc_id AS earlier", "prints AS earlier_prints"
    )
    earlier_docs = explode_salts(salts.join(earlier_docs.hint("merge"), "earlier"))
    later_docs = line_summaries.select("doc_id", "lengths", "widths", "prints")
    pairs_with_later = salted_pairs.join(later_docs.hint("merge"), "doc_id")
    return pairs_with_later.join(earlier_docs.hint("merge"), ["earlier", "salt"])


def find_repeated_blocks(
    docs: DataFrame, rare_lines: int = 20, min_block_chars: int = 50
) -> DataFrame:
    """Return ``doc_id, spans`` for documents that repeat blocks of lines from earlier documents.

    A block is any run of lines with at least ``min_block_chars`` characters that also appears in a
    single earlier document, regardless of its position or frequency in either. A duplicate of a
    whole document and a non-rare line of two or more words count as blocks at any length. A line is
    rare if it occurs at most ``rare_lines`` times in the corpus. Other short runs are treated as
    coincidental and kept, as are repeats within a single document.

    Lines are compared with surrounding whitespace trimmed. Blank lines never match, but are
    included in a block that encloses them, so null, empty and blank texts have no spans. Removing
    the spans preserves the line breaks between the remaining lines. See the package documentation
    for other edge cases.
    """
    scratch = ScratchSpace(docs.sparkSession, "line-dedup")
    line_summaries = scratch.keep(_build_line_summaries(select_texts(docs)))
    shared_lines = scratch.keep(_find_shared_lines(line_summaries))
    pairs = scratch.replace(
        shared_lines,
        _find_candidate_pairs(
            line_summaries, shared_lines, rare_lines, min_block_chars
        ),
    )
    blocks = _join_line_summaries(pairs, line_summaries).mapInArrow(
        lambda batches: _align_pairs(batches, min_block_chars),
        "doc_id long, size long, start long, end long",
    )
    # The last line has no trailing newline, so a block containing it takes the preceding newline.
    clamped_spans = expr(
        "transform(spans, s -> struct("
        "if(s.end > size, greatest(s.start - 1, 0), s.start), least(s.end, size)))"
    )
    merged = merge_spans(blocks, "doc_id", "size")
    repeated_blocks = scratch.keep(
        merged.select("doc_id", clamped_spans.cast(SPANS_TYPE).alias("spans"))
    )
    scratch.release(line_summaries, pairs)
    return repeated_blocks


def remove_repeated_blocks(docs: DataFrame, **options: int) -> DataFrame:
    """Return ``doc_id, text, removed_chars, spans`` for every document, minus repeated blocks."""
    repeated_blocks = find_repeated_blocks(docs, **options)
    return attach(select_texts(docs), repeated_blocks).select(
        "doc_id",
        remove_spans("spans").alias("text"),
        total_span_length("spans").alias("removed_chars"),
        spans_or_empty("spans").alias("spans"),
    )
