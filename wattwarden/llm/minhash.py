"""Shingle sets, MinHash signatures, and a sequential Bayesian test for pruning candidate pairs.

The test is BayesLSH-Lite from Satuluri and Parthasarathy, "Bayesian Locality Sensitive Hashing for
Fast Similarity Search", applied to b-bit signatures that keep a few bits of each minimum hash.
"""

import hashlib
from dataclasses import dataclass
from functools import cached_property, reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from wattwarden.llm.arrays import (
    counts_to_offsets,
    from_binary,
    is_run_start,
    mix64,
    odd_multipliers,
    concat_ranges,
    to_binary,
)
from wattwarden.llm.words import Words

SKETCHES_SCHEMA = (
    "doc_id long, n_shingles long, digest binary, buckets array<long>, "
    "signature binary, parity binary"
)
HASHES_PER_BATCH = 64
SIGNATURE_BITS_PER_HASH = 4
_PARITY_BITS_PER_SHINGLE = 8
_SHINGLES_PER_CHUNK = 512


def _parity_bitmap(shingles: np.ndarray) -> bytes:
    """Build a bitmap of power-of-two width in which each shingle toggles one bit."""
    width = 1 << max((_PARITY_BITS_PER_SHINGLE * len(shingles)).bit_length(), 6)
    toggle_counts = np.zeros(width, np.uint8)
    np.add.at(toggle_counts, shingles % width, np.uint8(1))
    return np.packbits(toggle_counts & 1).tobytes()


@dataclass(frozen=True)
class MinHash:
    """MinHash LSH parameters that set the near-duplicate threshold and false negative rate.

    A pair exactly at the threshold shares no band with probability
    ``(1 - similarity ** band_rows) ** bands``, two in a million by default. A candidate is pruned
    once its posterior probability of reaching the threshold falls below ``miss_probability``.
    """

    shingle_words: int = 5
    percent: int = 75
    bands: int = 48
    band_rows: int = 5
    batches: int = 4
    miss_probability: float = 1e-6

    def __post_init__(self):
        if not 0 < self.bands * self.band_rows <= self.batches * HASHES_PER_BATCH:
            raise ValueError("the bands must fit into the signature")
        if not 0 < self.percent <= 100 or not 0 < self.miss_probability < 1:
            raise ValueError("percent or miss_probability is out of range")

    def shingle_sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return each text's distinct shingles as sorted 64-bit fingerprints."""
        words = Words(pc.ascii_lower(texts))
        shingles = words.run_hashes(self.shingle_words)
        sets = []
        multipliers = odd_multipliers(self.shingle_words)
        for start, stop in pairwise(words.bounds.tolist()):
            if 0 < stop - start < self.shingle_words:
                terms = words.hashes[start:stop] * multipliers[: stop - start]
                sets.append(mix64(terms.sum(keepdims=True)))
            else:
                doc_shingles = np.sort(
                    shingles[start : max(start, stop - self.shingle_words + 1)]
                )
                sets.append(doc_shingles[is_run_start(doc_shingles)])
        return sets

    def sketch(self, batch: pa.RecordBatch) -> pa.RecordBatch:
        """Build ``SKETCHES_SCHEMA`` rows: set size, digest, band buckets, signature and parity."""
        sets = self.shingle_sets(batch["text"])
        multipliers = odd_multipliers(self.batches * HASHES_PER_BATCH)
        multipliers_u32 = multipliers.astype(np.uint32)
        min_hashes = np.full((len(sets), len(multipliers)), 2**32 - 1, np.uint32)
        for doc_min_hashes, shingles in zip(min_hashes, sets):
            shingles_u32 = shingles.astype(np.uint32)[:, None] | 1
            for offset in range(0, len(shingles_u32), _SHINGLES_PER_CHUNK):
                permuted = (
                    shingles_u32[offset : offset + _SHINGLES_PER_CHUNK]
                    * multipliers_u32
                )
                np.minimum(doc_min_hashes, permuted.min(axis=0), out=doc_min_hashes)
        min_hashes = mix64(min_hashes + multipliers)
        banded = min_hashes[:, : self.bands * self.band_rows].reshape(
            -1, self.band_rows
        )
        buckets = pa.FixedSizeListArray.from_arrays(
            banded.sum(axis=1).view(np.int64), self.bands
        )
        low_bytes = min_hashes.astype(np.uint8).reshape(
            len(sets), self.batches, 1, HASHES_PER_BATCH
        )
        bit_planes = np.packbits(
            low_bytes >> np.arange(SIGNATURE_BITS_PER_HASH, dtype=np.uint8)[:, None]
            & 1,
            axis=3,
        )
        return pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_shingles": [len(shingles) for shingles in sets],
                "digest": [hashlib.sha256(shingles).digest()[:16] for shingles in sets],
                "buckets": buckets.cast(pa.list_(pa.int64())),
                "signature": to_binary(bit_planes.reshape(len(sets), -1)),
                "parity": [_parity_bitmap(shingles) for shingles in sets],
            }
        )

    def posterior(self, matches: np.ndarray, num_compared: int) -> np.ndarray:
        """Return the probability that the similarity reaches the threshold (uniform prior)."""
        similarity = (np.arange(2000) + 0.5) / 2000
        match_prob = similarity + (1 - similarity) / 2**SIGNATURE_BITS_PER_HASH
        matches = np.asarray(matches)[..., None]
        log_likelihood = matches * np.log(match_prob) + (
            num_compared - matches
        ) * np.log1p(-match_prob)
        density = np.exp(log_likelihood - log_likelihood.max(axis=-1, keepdims=True))
        return density[..., 20 * self.percent - 1 :].sum(axis=-1) / density.sum(axis=-1)

    @cached_property
    def least_matches(self) -> list[int]:
        """The minimum number of matching hashes a pair needs after each batch to avoid pruning."""
        hash_counts = range(
            HASHES_PER_BATCH, self.batches * HASHES_PER_BATCH + 1, HASHES_PER_BATCH
        )
        posteriors = (self.posterior(np.arange(count), count) for count in hash_counts)
        return [
            int((posterior < self.miss_probability).sum()) for posterior in posteriors
        ]

    def are_similar(self, left: np.ndarray, right: np.ndarray) -> bool:
        """Return whether the exact Jaccard similarity of two shingle sets reaches the threshold."""
        intersection_size = len(np.intersect1d(left, right, assume_unique=True))
        return 100 * intersection_size >= self.percent * (
            len(left) + len(right) - intersection_size
        )


class CandidateFilter:
    """Prunes candidate pairs using document sketches. ``pairs`` is a 2 x N array of row indices."""

    COLUMNS = ("n_shingles", "signature", "parity")

    def __init__(
        self,
        minhash: MinHash,
        sizes: pa.Array,
        signatures: pa.Array,
        parities: pa.Array,
    ):
        self.minhash = minhash
        self.sizes = sizes.to_numpy()
        self.signatures = from_binary(signatures, np.uint64).reshape(
            -1, minhash.batches, SIGNATURE_BITS_PER_HASH
        )
        self.parities = from_binary(parities, np.uint64)
        self.widths = pc.binary_length(parities).to_numpy() // 8
        self.starts = counts_to_offsets(self.widths)

    def probable(self, pairs: np.ndarray) -> np.ndarray:
        """Return the pairs that pass the Bayesian test after every batch of hashes."""
        matches = np.zeros(pairs.shape[1], np.int64)
        for batch, min_matches in enumerate(self.minhash.least_matches):
            diff_bits = (
                self.signatures[pairs[0], batch] ^ self.signatures[pairs[1], batch]
            )
            matches += HASHES_PER_BATCH - np.bitwise_count(
                reduce(np.bitwise_or, diff_bits.T)
            )
            pairs = pairs[:, matches >= min_matches]
            matches = matches[matches >= min_matches]
        return pairs

    def survivors(self, pairs: np.ndarray) -> np.ndarray:
        """Return the probable pairs, excluding those ruled out by set size or parity bitmap.

        Signatures cannot separate pairs just below the threshold from pairs just above it, and a
        cluster of edited copies has many such pairs. The size and parity checks avoid fetching
        their texts and never drop a true match.
        """
        pairs = self.probable(self._allowing(pairs, np.ptp(self.sizes[pairs], axis=0)))
        return (
            self._allowing(pairs, self._differing_bits(pairs)) if pairs.size else pairs
        )

    def _allowing(self, pairs: np.ndarray, min_unshared: np.ndarray) -> np.ndarray:
        percent = self.minhash.percent
        total_size = self.sizes[pairs].sum(axis=0)
        return pairs[:, (100 + percent) * min_unshared <= (100 - percent) * total_size]

    def _differing_bits(self, pairs: np.ndarray) -> np.ndarray:
        """Count differing parity bits, a lower bound on the number of unshared shingles.

        The wider bitmap is XOR-folded to the width of the narrower one.
        """
        min_width = self.widths[pairs].min(axis=0)
        offsets = counts_to_offsets(min_width)
        folded = np.zeros(offsets[-1], np.uint64)
        for side in pairs:
            num_folds = self.widths[side] // min_width
            for fold in range(num_folds.max()):
                lengths = np.where(fold < num_folds, min_width, 0)
                segment = self.parities[
                    concat_ranges(self.starts[side] + fold * min_width, lengths)
                ]
                folded[concat_ranges(offsets[:-1], lengths)] ^= segment
        return np.add.reduceat(np.bitwise_count(folded), offsets[:-1], dtype=np.int64)
