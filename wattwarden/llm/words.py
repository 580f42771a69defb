"""Vectorized word tokenization and hashing of text batches, without a Python object per word."""

import string
from collections.abc import Iterable, Iterator
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from wattwarden.llm.arrays import (
    GOLDEN_RATIO_64,
    counts_to_offsets,
    from_binary,
    is_run_start,
    mix64,
    concat_ranges,
)

WHITESPACE = b" \t\n\x0b\x0c\r"
PUNCTUATION = string.punctuation.encode()
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def rebatch_by_size(
    batches: Iterable[pa.RecordBatch], target_bytes: int = 1 << 20
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into slices with about ``target_bytes`` of ``text``."""
    for batch in filter(len, batches):
        offsets = counts_to_offsets(pc.binary_length(batch["text"]).to_numpy() + 1)
        num_slices = -(-offsets[-1] // target_bytes)
        slice_starts = np.flatnonzero(
            is_run_start(offsets[:-1] * num_slices // offsets[-1])
        )
        for start, stop in pairwise([*slice_starts, len(batch)]):
            yield batch.slice(start, stop - start)


def load_uint64(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Read up to eight bytes at each start as a uint64. ``data`` must end in seven padding bytes."""
    uint64_view = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))
    return uint64_view[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]


class Words:
    """The words of a batch of non-null texts, indexed consecutively across the batch.

    ``starts`` and ``ends`` are byte offsets into ``data``, the texts' UTF-8 buffer. Text ``i``
    contains the words from ``bounds[i]`` up to, but excluding, ``bounds[i + 1]``.
    """

    def __init__(self, texts: pa.Array, separators: bytes = WHITESPACE):
        padded_texts = pc.binary_join_element_wise("", texts.cast(pa.string()), " ")
        buffer = b"".join([from_binary(padded_texts, np.uint8), b" " * 8])
        is_word_byte = bytes(byte not in separators for byte in range(256))
        word_mask = np.frombuffer(buffer.translate(is_word_byte), bool)
        edges = np.flatnonzero(word_mask[1:] != word_mask[:-1])
        self.data = np.frombuffer(buffer, np.uint8)
        self.starts = edges[::2] + 1
        self.ends = edges[1::2] + 1
        self.text_starts = (
            counts_to_offsets(pc.binary_length(padded_texts).to_numpy()) + 1
        )
        self.bounds = np.searchsorted(self.starts, self.text_starts)
        self.counts = np.diff(self.bounds)

    def __len__(self) -> int:
        return len(self.starts)

    @cached_property
    def text_index(self) -> np.ndarray:
        """For each word, the index of the text that contains it."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    @cached_property
    def remaining(self) -> np.ndarray:
        """For each word, the number of words left in its text, including itself."""
        return np.repeat(self.bounds[1:], self.counts) - np.arange(len(self))

    @cached_property
    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word, computed over all of its bytes."""
        lengths = self.ends - self.starts
        hashes = mix64(load_uint64(self.data, self.starts, lengths))
        hashes += lengths.view(np.uint64) * GOLDEN_RATIO_64
        long_words = np.flatnonzero(lengths > 8)
        if len(long_words):
            extra_chunks = (lengths[long_words] - 1) // 8
            word_index = np.repeat(long_words, extra_chunks)
            offsets = 8 * concat_ranges(np.ones_like(extra_chunks), extra_chunks)
            chunks = load_uint64(
                self.data,
                self.starts[word_index] + offsets,
                lengths[word_index] - offsets,
            )
            chunks = mix64(mix64(chunks) + offsets.view(np.uint64) * GOLDEN_RATIO_64)
            hashes[long_words] += np.add.reduceat(
                chunks, counts_to_offsets(extra_chunks)[:-1]
            )
        return mix64(hashes)

    def run_hashes(self, n: int) -> np.ndarray:
        """Hash the n-gram starting at each word. Only valid where ``remaining >= n``."""
        ngram_hashes = self.hashes.copy()
        for step in range(1, n):
            ngram_hashes *= GOLDEN_RATIO_64
            ngram_hashes[:-step] += self.hashes[step:]
        return mix64(ngram_hashes)

    def code_points(
        self, byte_offsets: np.ndarray, text_index: np.ndarray
    ) -> np.ndarray:
        """Convert byte offsets in ``data`` to code-point offsets within their texts."""
        continuation_offsets = np.flatnonzero(self.data & 0xC0 == 0x80)
        text_starts = self.text_starts[text_index]
        continuation_counts = np.searchsorted(
            continuation_offsets, byte_offsets
        ) - np.searchsorted(continuation_offsets, text_starts)
        return byte_offsets - text_starts - continuation_counts


def split_normalized_words(texts: pa.Array) -> Words:
    """Lowercase the texts and tokenize them on ASCII whitespace and punctuation."""
    return Words(pc.utf8_lower(texts), WHITESPACE + PUNCTUATION)
