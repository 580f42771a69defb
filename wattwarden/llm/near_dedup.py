"""Near-duplicate clustering using MinHash LSH with sequential Bayesian verification.

Documents with identical shingle sets are reduced to one representative. Representatives that share
an LSH bucket are candidates. Their signatures are compared batch by batch, and the remaining pairs
are verified against the full shingle sets. Buckets are never expanded into all their pairs:

1. Each member is compared with one pivot per bucket, which connects large groups in linear time.
2. Members that are still in different components are compared in tiles of bounded size. Pairs
   within one component are skipped, since they cannot change the result.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    min_by,
    pmod,
    sequence,
    signum,
    struct,
    when,
    xxhash64,
)

from wattwarden.llm.arrays import factorize
from wattwarden.llm.components import connected_components
from wattwarden.llm.minhash import SKETCHES_SCHEMA, CandidateFilter, MinHash
from wattwarden.llm.tables import (
    ScratchSpace,
    split_by_id_bitmap,
    select_texts,
    rebatch_by_group,
    with_group_totals,
)
from wattwarden.llm.words import rebatch_by_size
from wattwarden.session import get_task_count

_PAIRS_SCHEMA = "doc_id long, other_doc_id long"


def _to_pair_batch(ids: np.ndarray) -> pa.RecordBatch:
    return pa.record_batch({"doc_id": ids[0], "other_doc_id": ids[1]})


def _concat_pair_columns(batch: pa.RecordBatch, column: str) -> pa.Array:
    return pa.concat_arrays([batch[column], batch[f"other_{column}"]])


def _join_pair_details(pairs: DataFrame, details: DataFrame) -> DataFrame:
    """Join both documents' ``details`` to each pair, relying on AQE to split skewed pivots.

    ``details`` grows with the corpus, so it is never broadcast. The shuffle also keeps the Python
    steps before and after these joins in separate tasks, so each task needs only one Python worker.
    """
    other_details = details.toDF(*(f"other_{name}" for name in details.columns))
    return pairs.join(other_details.hint("merge"), "other_doc_id").join(
        details.hint("merge"), "doc_id"
    )


def _prune_pairs(
    batches: Iterable[pa.RecordBatch], minhash: MinHash
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        candidate_filter = CandidateFilter(
            minhash,
            *(_concat_pair_columns(batch, name) for name in CandidateFilter.COLUMNS),
        )
        pairs = candidate_filter.survivors(np.arange(2 * len(batch)).reshape(2, -1))
        yield _to_pair_batch(_concat_pair_columns(batch, "doc_id").to_numpy()[pairs])


def _prune_tiles(
    batches: Iterable[pa.RecordBatch], minhash: MinHash
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_group(batches, "tile"):
        tile, side, label, ids = (
            batch[name].to_numpy() for name in ("tile", "side", "label", "doc_id")
        )
        candidate_filter = CandidateFilter(
            minhash, *batch.select(CandidateFilter.COLUMNS).columns
        )
        tile_end = np.searchsorted(tile, tile, side="right")
        rows = np.arange(len(batch))
        distance = 1
        candidates = [np.empty((2, 0), np.int64)]
        while len(rows := rows[rows + distance < tile_end[rows]]):
            pairs = np.stack([rows, rows + distance])
            should_compare = (side[rows] == -side[pairs[1]]) & (
                label[rows] != label[pairs[1]]
            )
            candidates.append(candidate_filter.survivors(pairs[:, should_compare]))
            distance += 1
        yield _to_pair_batch(np.sort(ids[np.concatenate(candidates, axis=1)], axis=0))


def _verify_pairs(
    batches: Iterable[pa.RecordBatch], minhash: MinHash
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_size(batches):
        ids = _concat_pair_columns(batch, "doc_id").to_numpy()
        codes, unique_indices = factorize(ids)
        shingle_sets = minhash.shingle_sets(
            _concat_pair_columns(batch, "text").take(unique_indices)
        )
        is_similar = [
            minhash.are_similar(shingle_sets[a], shingle_sets[b])
            for a, b in codes.reshape(2, -1).T
        ]
        yield _to_pair_batch(ids.reshape(2, -1)[:, is_similar])


def _find_unresolved_buckets(labelled_members: DataFrame) -> DataFrame:
    """Return multi-component buckets with the largest (``main``) and counts in and outside it."""
    return (
        labelled_members.groupBy("bucket", "label")
        .count()
        .groupBy("bucket")
        .agg(
            F.max(struct("count", "label")).alias("top"), F.sum("count").alias("total")
        )
        .selectExpr(
            "bucket",
            "top.label AS main",
            "top.count AS inside",
            "total - top.count AS outside",
        )
        .filter("outside > 0")
    )


def _assign_tiles(members: DataFrame, block_docs: int) -> DataFrame:
    """Replicate the members of unresolved buckets into tiles of one or two blocks each.

    The main component gets its own blocks, which are never paired with each other. Rows in a tile
    are compared if their ``side`` values are opposite: -1 and 1 across two blocks, 0 within one.
    """

    def count_blocks(count_col: str) -> Column:
        return ceil(col(count_col) / block_docs)

    other_blocks = count_blocks("outside")
    main_blocks = count_blocks("inside")
    doc_hash = xxhash64("doc_id")
    is_main = col("label") == col("main")
    block = when(is_main, other_blocks + pmod(doc_hash, main_blocks)).otherwise(
        pmod(doc_hash, other_blocks)
    )
    partners = sequence(
        lit(0), when(is_main, other_blocks).otherwise(other_blocks + main_blocks) - 1
    )
    tile = xxhash64("bucket", least("block", "partner"), greatest("block", "partner"))
    side = signum(col("block") - col("partner")).cast("int")
    return (
        members.select("*", block.alias("block"), explode(partners).alias("partner"))
        .select(
            tile.alias("tile"),
            side.alias("side"),
            "label",
            "doc_id",
            *CandidateFilter.COLUMNS,
        )
        .repartition(get_task_count(members.sparkSession), "tile")
        .sortWithinPartitions("tile")
    )


def _with_component_label(df: DataFrame, components: DataFrame) -> DataFrame:
    joined = df.join(components, "doc_id", "left")
    return joined.withColumn("label", coalesce("component_id", "doc_id")).drop(
        "component_id"
    )


def find_near_duplicates(
    docs: DataFrame, minhash: MinHash = MinHash(), block_docs: int = 512
) -> DataFrame:
    """Return ``doc_id, n_shingles, component_id, kept`` for every document.

    Each document is represented by its set of word shingles, with A-Z lowercased. A text shorter
    than one shingle counts as a single shingle. Two documents are connected when the Jaccard
    similarity of their sets reaches the threshold, and ``component_id`` is the smallest ``doc_id``
    in the connected component. Null, empty and blank texts have no shingles and match nothing.
    ``block_docs`` controls the amount of work per task and does not affect the result. See the
    package documentation for other edge cases.
    """
    scratch = ScratchSpace(docs.sparkSession, "near-dedup")
    texts = select_texts(docs)

    def compute_sketches(df: DataFrame, *columns: str) -> DataFrame:
        full_sketches = df.mapInArrow(
            lambda batches: map(minhash.sketch, rebatch_by_size(batches)),
            SKETCHES_SCHEMA,
        )
        return scratch.keep(full_sketches.select("doc_id", *columns))

    sketches = compute_sketches(texts, "n_shingles", "digest", "buckets")
    non_empty = sketches.filter("n_shingles > 0")
    digest_groups = with_group_totals(
        non_empty, ["digest"], ["doc_id"], other_doc_id=F.min("doc_id")
    )
    exact_edges = scratch.keep(
        digest_groups.filter("other_doc_id < doc_id").select("doc_id", "other_doc_id")
    )

    representatives = non_empty.join(exact_edges, "doc_id", "left_anti")
    doc_buckets = representatives.select("doc_id", explode("buckets").alias("bucket"))
    pivot = min_by("doc_id", xxhash64("doc_id"))
    members = scratch.keep(
        with_group_totals(doc_buckets, ["bucket"], ["doc_id"], other_doc_id=pivot)
    )
    candidate_texts = scratch.keep(split_by_id_bitmap(texts, members)[0])
    signatures = compute_sketches(candidate_texts, *CandidateFilter.COLUMNS)

    def verify_candidates(candidate_pairs: DataFrame) -> DataFrame:
        pairs = _join_pair_details(candidate_pairs, candidate_texts)
        return scratch.keep(
            pairs.mapInArrow(
                lambda batches: _verify_pairs(batches, minhash), _PAIRS_SCHEMA
            )
        )

    non_pivots = members.filter("doc_id != other_doc_id")
    pivot_pairs = _join_pair_details(
        non_pivots.select("doc_id", "other_doc_id").distinct(), signatures
    )
    pivot_edges = verify_candidates(
        pivot_pairs.mapInArrow(
            lambda batches: _prune_pairs(batches, minhash), _PAIRS_SCHEMA
        )
    )

    remaining_members = non_pivots.filter("group_size > 2").select("bucket", "doc_id")
    labelled_members = scratch.keep(
        _with_component_label(remaining_members, connected_components(pivot_edges))
    )
    unresolved_members = labelled_members.join(
        scratch.keep(_find_unresolved_buckets(labelled_members)), "bucket"
    )
    tiles = _assign_tiles(unresolved_members.join(signatures, "doc_id"), block_docs)
    tile_edges = verify_candidates(
        tiles.mapInArrow(
            lambda batches: _prune_tiles(batches, minhash), _PAIRS_SCHEMA
        ).distinct()
    )

    components = connected_components(exact_edges.union(pivot_edges).union(tile_edges))
    clusters = _with_component_label(sketches, components).selectExpr(
        "doc_id", "n_shingles", "label AS component_id", "label = doc_id AS kept"
    )
    clusters = scratch.keep(clusters)
    scratch.release(sketches, members, candidate_texts, signatures, labelled_members)
    return clusters
