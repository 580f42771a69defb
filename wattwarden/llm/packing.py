"""Pack document pieces into training sequences using Karmarkar-Karp multiway differencing."""

import heapq
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    col,
    collect_list,
    concat,
    lit,
    pmod,
    rpad,
    sort_array,
    struct,
    when,
    xxhash64,
)

from wattwarden.llm.tables import ScratchSpace, temp_column_name


def partition_balanced(lengths: Sequence[int], num_bins: int) -> np.ndarray:
    """Assign items to at most ``num_bins`` bins of near-equal load and return each item's bin.

    Every item starts as its own partial partition. The two partitions with the largest imbalance
    are merged, pairing the lightest bins of one with the heaviest of the other, until one remains.
    A partition lists only its non-empty bins, lightest first. Each bin is encoded as
    ``load * num_items + representative_item``.
    """
    num_items = len(lengths)
    parents = list(range(num_items))
    heap = [
        (-length, [length * num_items + item]) for item, length in enumerate(lengths)
    ]
    heapq.heapify(heap)
    while len(heap) > 1:
        (_, first), (_, second) = heapq.heappop(heap), heapq.heappop(heap)
        overlap = max(len(first) + len(second) - num_bins, 0)
        for i, encoded_bin in enumerate(reversed(second[:overlap])):
            parents[encoded_bin % num_items] = first[i] % num_items
            first[i] += encoded_bin - encoded_bin % num_items
        merged = sorted(first + second[overlap:])
        min_load = merged[0] // num_items if len(merged) == num_bins else 0
        heapq.heappush(heap, (min_load - merged[-1] // num_items, merged))
    roots = np.array(parents)
    while (roots != roots[roots]).any():
        roots = roots[roots]
    return np.unique(roots, return_inverse=True)[1]


def partition_within_capacity(lengths: np.ndarray, capacity: int) -> np.ndarray:
    """Assign items to balanced bins, adding bins from a lower bound until all fit ``capacity``."""
    if lengths.min() < 0 or lengths.max() > capacity:
        raise ValueError(f"a piece must have between 0 and {capacity} tokens")
    num_bins = max(-(-lengths.sum() // capacity), (2 * lengths > capacity).sum(), 1)
    while True:
        bin_ids = partition_balanced(lengths.tolist(), num_bins)
        excess = int(np.maximum(np.bincount(bin_ids, lengths) - capacity, 0).sum())
        if excess == 0:
            return bin_ids
        num_bins += -(-excess // capacity)


def _pack_group(
    pieces: pa.Table, group_col: str, num_groups: int, capacity: int
) -> pa.Table:
    pieces = pieces.sort_by(
        [(name, "ascending") for name in ("doc_id", "start", "length")]
    )
    lengths = pieces["length"].fill_null(0).to_numpy().astype(np.int64)
    bin_ids = partition_within_capacity(lengths, capacity)
    order = np.argsort(bin_ids, kind="stable")
    bin_ids = bin_ids[order]
    group_offsets = np.cumsum(lengths[order]) - lengths[order]
    return (
        pieces.take(order)
        .append_column(
            "sequence_id", [bin_ids * num_groups + pieces[group_col][0].as_py()]
        )
        .append_column(
            "offset", [group_offsets - group_offsets[np.searchsorted(bin_ids, bin_ids)]]
        )
        .drop_columns(group_col)
    )


def pack_pieces(
    pieces: DataFrame, capacity: int, group_pieces: int = 2000
) -> DataFrame:
    """Assign every row of ``pieces`` a ``sequence_id`` and an ``offset`` within that sequence.

    ``pieces`` must have ``doc_id``, ``start`` and ``length``. Other columns, such as token ids, are
    passed through, and existing ``sequence_id`` or ``offset`` columns are replaced. No sequence
    exceeds ``capacity``, and its pieces are contiguous. Sequence ids are unique but not
    consecutive.

    Pieces are hashed into groups of about ``group_pieces`` that are packed independently, so the
    result does not depend on the input partitioning. Duplicate rows are separate pieces, a null
    length counts as 0, and ties are broken by ``doc_id`` and ``start``. Empty input gives no rows.
    """
    pieces = ScratchSpace(pieces.sparkSession, "packing").keep(
        pieces.drop("sequence_id", "offset")
    )
    group_col = temp_column_name()
    num_groups = pieces.count() // group_pieces + 1
    null_long = lit(None).cast("long")
    return (
        pieces.withColumn(group_col, pmod(xxhash64("doc_id", "start"), lit(num_groups)))
        .groupBy(group_col)
        .applyInArrow(
            lambda table: _pack_group(table, group_col, num_groups, capacity),
            pieces.withColumns({"sequence_id": null_long, "offset": null_long}).schema,
        )
    )


def build_sequences(packed_pieces: DataFrame, capacity: int, pad_id: int) -> DataFrame:
    """Build training rows with columns ``sequence_id, n_tokens, ids, pieces``.

    ``packed_pieces`` is the output of ``pack_pieces`` for pieces with an ``ids`` column. Token ids
    are concatenated as little-endian unsigned 32-bit integers and padded to ``capacity`` with
    ``pad_id``, unless ``n_tokens`` is a power of two. ``pieces`` lists each piece's ``offset,
    length, doc_id, start``, from which attention masks and position ids can be derived.

    Pieces with null or empty ids are skipped, duplicate pieces each keep their own offset, and
    other columns are dropped. Empty input gives no rows.
    """
    piece_metadata = struct("offset", "length", "doc_id", "start").alias("place")
    sorted_parts = sort_array(collect_list(struct(piece_metadata, "ids"))).alias(
        "parts"
    )
    token_ids = aggregate("parts.ids", lit(b""), lambda acc, part: concat(acc, part))
    padded_length = when(bit_count("n_tokens") == 1, col("n_tokens")).otherwise(
        capacity
    )
    padded_ids = rpad(
        token_ids, (4 * padded_length).cast("int"), lit(pad_id.to_bytes(4, "little"))
    )
    return (
        packed_pieces.filter(F.length("ids") > 0)
        .groupBy("sequence_id")
        .agg(F.sum("length").alias("n_tokens"), sorted_parts)
        .withColumns({"ids": padded_ids, "pieces": col("parts.place")})
        .drop("parts")
    )
