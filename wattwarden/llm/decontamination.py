"""Benchmark decontamination with spaced seeds.

A document window overlaps a benchmark item if it matches one of the item's windows up to a few
word substitutions. Each mask hashes a subset of a window's positions, and any allowed set of
substitutions is skipped by at least one mask. Joining both sides on these seed hashes therefore
has no false negatives; the candidate windows are then verified word by word.
"""

from collections.abc import Iterable, Iterator, Mapping
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    expr,
    shiftrightunsigned,
    sort_array,
    xxhash64,
)

from wattwarden.llm.arrays import odd_multipliers
from wattwarden.llm.spans import total_span_length, merge_spans, spans_or_empty
from wattwarden.llm.tables import ScratchSpace, select_texts
from wattwarden.llm.words import Words, rebatch_by_size, split_normalized_words

# The Bloom filter of benchmark seeds has 2**20 64-bit slots, regardless of benchmark size.
BLOOM_FILTER_BITS = 20
_HITS_SCHEMA = "doc_id long, seed long, words array<long>, start long, end long"


def spaced_seed_masks(window: int, substitutions: int) -> list[tuple[int, ...]]:
    """Return the window positions hashed by each mask.

    Positions are assigned round-robin to ``substitutions + 2`` classes, with one mask per pair of
    classes. At least two classes contain no substitution, so at least one mask is unaffected.
    """
    num_classes = substitutions + 2
    return [
        tuple(pos for pos in range(window) if pos % num_classes in pair)
        for pair in combinations(range(num_classes), 2)
    ]


def _iter_seed_hashes(
    words: Words, window: int, substitutions: int
) -> Iterator[np.ndarray]:
    """Yield each mask's seed hash at every word; valid only where a full window fits in the text."""
    num_windows = max(len(words) - window + 1, 0)
    multipliers = odd_multipliers(window * (window + 1))[-window:]
    terms = [
        words.hashes[pos : pos + num_windows] * multipliers[pos]
        for pos in range(window)
    ]
    for first_pos, *other_positions in spaced_seed_masks(window, substitutions):
        seeds = terms[first_pos].copy()
        for pos in other_positions:
            seeds += terms[pos]
        yield seeds


def _extract_windows(words: Words, positions: np.ndarray, window: int) -> pa.Array:
    hashes = words.hashes[positions[:, None] + np.arange(window)].view(np.int64).ravel()
    return pa.FixedSizeListArray.from_arrays(hashes, window).cast(pa.list_(pa.int64()))


def _generate_benchmark_seeds(
    batches: Iterable[pa.RecordBatch], substitution_limits: Mapping[int, int]
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_size(batches, 1 << 18):
        words = split_normalized_words(batch["text"])
        window_sizes = np.minimum(words.counts, max(substitution_limits))[
            words.text_index
        ]
        for window, substitutions in substitution_limits.items():
            positions = np.flatnonzero(
                (window_sizes == window) & (words.remaining >= window)
            )
            item_ids = batch["item_id"].take(words.text_index[positions])
            for seeds in _iter_seed_hashes(words, window, substitutions):
                columns = [
                    item_ids,
                    seeds[positions].view(np.int64),
                    _extract_windows(words, positions, window),
                ]
                yield pa.record_batch(columns, ["item_id", "seed", "item_words"])


def _build_bloom_filter(seeds: DataFrame) -> np.ndarray:
    """Build a blocked Bloom filter: a seed's high bits pick a slot, its low bits two bits in it."""
    slot = shiftrightunsigned("seed", 64 - BLOOM_FILTER_BITS).alias("slot")
    bits_expr = "bit_or(shiftleft(1L, int(seed & 63)) | shiftleft(1L, int(shiftright(seed, 6) & 63)))"
    occupied_slots = seeds.groupBy(slot).agg(expr(bits_expr).alias("bits")).toArrow()
    bloom = np.zeros(1 << BLOOM_FILTER_BITS, np.int64)
    bloom[occupied_slots["slot"].to_numpy()] = occupied_slots["bits"].to_numpy()
    return bloom.view(np.uint64)


def _probe_bloom_filter(
    seeds: np.ndarray, bloom: np.ndarray, is_occupied: np.ndarray
) -> np.ndarray:
    slots = (seeds >> (64 - BLOOM_FILTER_BITS)).view(np.int64)
    positions = np.flatnonzero(is_occupied.take(slots))
    bits = bloom[slots[positions]]
    seeds = seeds[positions]
    return positions[(bits >> (seeds & 63)) & (bits >> (seeds >> 6 & 63)) & 1 == 1]


def _find_document_hits(
    batches: Iterable[pa.RecordBatch],
    substitution_limits: Mapping[int, int],
    bloom: np.ndarray,
) -> Iterator[pa.RecordBatch]:
    is_occupied = bloom != 0
    for batch in rebatch_by_size(batches, 1 << 18):
        words = split_normalized_words(batch["text"])
        for window, substitutions in substitution_limits.items():
            hits_per_mask = [
                (
                    positions := _probe_bloom_filter(seeds, bloom, is_occupied),
                    seeds[positions].view(np.int64),
                )
                for seeds in _iter_seed_hashes(words, window, substitutions)
            ]
            positions, seeds = map(np.concatenate, zip(*hits_per_mask))
            is_full_window = words.remaining[positions] >= window
            positions, seeds = positions[is_full_window], seeds[is_full_window]
            row_indices = words.text_index[positions]
            byte_offsets = np.stack(
                [words.starts[positions], words.ends[positions + window - 1]]
            )
            columns = [
                batch["doc_id"].take(row_indices),
                seeds,
                _extract_windows(words, positions, window),
            ]
            yield pa.record_batch(
                [*columns, *words.code_points(byte_offsets, row_indices)],
                ["doc_id", "seed", "words", "start", "end"],
            )


def find_benchmark_overlaps(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 13,
    substitutions: int = 2,
    shortest_item: int = 8,
) -> DataFrame:
    """Return ``doc_id, contaminated, overlap_chars, item_ids, spans`` for every document.

    ``benchmark`` must have ``item_id`` and ``text`` columns. Word comparison ignores case and ASCII
    punctuation. An item shorter than ``window`` is matched in full, with proportionally fewer
    substitutions. Items with fewer than ``shortest_item`` words, including null and empty ones, are
    too short to indicate contamination and are ignored. A window shared by several items is
    attributed to all of them; an item with a null ID still marks a document as contaminated. See
    the package docstring for how other edge cases are handled.
    """
    if not 2 <= shortest_item <= window or not 0 <= 2 * substitutions < window:
        raise ValueError(
            "need 2 <= shortest_item <= window, and under half a window substituted"
        )
    spark = docs.sparkSession
    scratch = ScratchSpace(spark, "decontamination")
    texts = select_texts(docs)
    substitution_limits = {
        size: substitutions * size // window
        for size in range(shortest_item, window + 1)
    }
    id_type = benchmark.schema["item_id"].dataType.simpleString()
    item_seeds = (
        benchmark.select("item_id", "text")
        .filter("text IS NOT NULL")
        .mapInArrow(
            lambda batches: _generate_benchmark_seeds(batches, substitution_limits),
            f"item_id {id_type}, seed long, item_words array<long>",
        )
    )
    # Deduplicate windows shared by several items so each is compared once; join item IDs back later.
    window_key = xxhash64("item_words").alias("window_key")
    seeds = scratch.keep(item_seeds.select("seed", "item_words").distinct())
    window_items = scratch.keep(item_seeds.select(window_key, "item_id").distinct())
    window_sizes = seeds.agg(collect_set(F.size("item_words"))).first()[0]
    active_limits = {size: substitution_limits[size] for size in sorted(window_sizes)}
    bloom = spark.sparkContext.broadcast(_build_bloom_filter(seeds))
    hits = texts.mapInArrow(
        lambda batches: _find_document_hits(batches, active_limits, bloom.value),
        _HITS_SCHEMA,
    )
    mismatch_count = expr(
        "size(filter(words, (word, at) -> word != get(item_words, at)))"
    )
    verified_hits = scratch.keep(
        hits.join(seeds, "seed")
        .filter(F.size("words") == F.size("item_words"))
        .filter(mismatch_count * window <= F.size("words") * substitutions)
        .select("doc_id", window_key, "start", "end")
        .distinct()
    )
    bloom.destroy()
    matched_items = (
        verified_hits.select("doc_id", "window_key")
        .distinct()
        .join(window_items, "window_key")
    )
    items_per_doc = matched_items.groupBy("doc_id").agg(
        sort_array(collect_set("item_id")).alias("item_ids")
    )
    overlaps = merge_spans(verified_hits, "doc_id").join(items_per_doc, "doc_id")
    return texts.join(overlaps, "doc_id", "left").select(
        "doc_id",
        col("spans").isNotNull().alias("contaminated"),
        total_span_length("spans").alias("overlap_chars"),
        coalesce("item_ids", array().cast(f"array<{id_type}>")).alias("item_ids"),
        spans_or_empty("spans").alias("spans"),
    )
