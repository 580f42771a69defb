"""Tokenize documents and split them into pieces that fit in a training sequence."""

import json
from collections.abc import Iterable, Iterator
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from wattwarden.llm.arrays import (
    counts_to_offsets,
    from_binary,
    concat_ranges,
    to_binary,
)
from wattwarden.llm.tables import select_texts
from wattwarden.llm.words import rebatch_by_size

PIECES_SCHEMA = "doc_id long, start long, length long, doc_tokens long, ids binary"
# UTF-8 lead bytes of the non-ASCII whitespace characters.
_WHITESPACE_LEAD_BYTES = (0xC2, 0xE1, 0xE2, 0xE3)
_WORDS_PER_CALL = 128
_MAX_CACHED_WORDS = 1_000_000


def splits_at_spaces(tokenizer_json: str) -> bool:
    """Check whether a tokenizer splits at every space or newline preceding a visible character.

    This holds for plain byte-level BPE, except where an added token starts at that character, or
    if an added token contains or strips spaces.
    """
    config = json.loads(tokenizer_json)
    pre_tokenizer = config["pre_tokenizer"] or {}
    added_tokens = config["added_tokens"]
    return (
        config["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and all(byte in config["model"]["vocab"] for byte in ByteLevel.alphabet())
        and not any(
            " " in x["content"] or x["lstrip"] or x["rstrip"] for x in added_tokens
        )
    )


def _to_string_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_string(), len(offsets) - 1, buffers)


def _to_bytes_and_offsets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    return from_binary(texts, np.uint8), counts_to_offsets(
        pc.binary_length(texts).to_numpy()
    )


class Encoder:
    """Wraps any tokenizer to encode text without truncation, padding or added special tokens."""

    def __init__(self, tokenizer_json: str):
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets delimiting each text."""
        ids = [
            self.tokenizer.encode(x, add_special_tokens=False).ids
            for x in texts.to_pylist()
        ]
        return np.fromiter(chain.from_iterable(ids), "<u4"), counts_to_offsets(
            [len(text_ids) for text_ids in ids]
        )


class WordEncoder(Encoder):
    """An encoder that caches the token ids of each distinct word.

    Produces the same ids as ``Encoder`` for tokenizers that satisfy ``splits_at_spaces``.
    """

    def __init__(self, tokenizer_json: str):
        super().__init__(tokenizer_json)
        self.opens_word = np.arange(256) > ord(" ")
        self.opens_word[[*_WHITESPACE_LEAD_BYTES]] = False
        vocabulary = self.tokenizer.get_vocab()
        self.token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self.token_bytes[list(vocabulary.values())] = [
            len(token) for token in vocabulary
        ]
        for token_id, added_token in self.tokenizer.get_added_tokens_decoder().items():
            self.token_bytes[token_id] = len(added_token.content.encode())
            self.opens_word[added_token.content.encode()[0]] = False
        self._forget()

    def _forget(self) -> None:
        self.known = pa.array([], pa.large_string())
        self.ids, self.bounds = np.empty(0, "<u4"), np.zeros(1, np.int64)

    def _fresh_starts(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return a mask of spaces and newlines that precede a visible character in the same text."""
        spaces = np.flatnonzero((data[:-1] == ord(" ")) | (data[:-1] == ord("\n")))
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[spaces] = self.opens_word[data[spaces + 1]]
        is_boundary[offsets - 1] = False
        return is_boundary

    def _encode_in_runs(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode many words per tokenizer call, recovering word offsets from token byte lengths."""
        data, offsets = _to_bytes_and_offsets(words)
        starts_run = ~self._fresh_starts(data, offsets)[offsets]
        starts_run[::_WORDS_PER_CALL] = True
        ids, _ = super().encode(_to_string_array(data, offsets[starts_run]))
        return ids, np.searchsorted(counts_to_offsets(self.token_bytes[ids]), offsets)

    def _learn(self, words: pa.Array) -> np.ndarray:
        """Return the cache index of each distinct word, encoding and caching any misses."""
        if len(self.known) > _MAX_CACHED_WORDS:
            self._forget()
        cache_idx = (
            pc.index_in(words, self.known).fill_null(-1).to_numpy().astype(np.int64)
        )
        new_words = words.filter(cache_idx < 0)
        cache_idx[cache_idx < 0] = len(self.known) + np.arange(len(new_words))
        ids, offsets = self._encode_in_runs(new_words)
        self.bounds = np.concatenate([self.bounds, len(self.ids) + offsets[1:]])
        self.known, self.ids = pa.concat_arrays(
            [self.known, new_words]
        ), np.concatenate([self.ids, ids])
        return cache_idx

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        data, text_offsets = _to_bytes_and_offsets(texts)
        is_boundary = self._fresh_starts(data, text_offsets)
        is_boundary[text_offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        words = _to_string_array(data, word_offsets).dictionary_encode()
        cache_idx = self._learn(words.dictionary)[words.indices.to_numpy()]
        token_counts = np.diff(self.bounds)[cache_idx]
        ids = self.ids[concat_ranges(self.bounds[cache_idx], token_counts)]
        return (
            ids,
            counts_to_offsets(token_counts)[word_offsets.searchsorted(text_offsets)],
        )


def piece_lengths(num_tokens: int, capacity: int, finest: int) -> list[int]:
    """Return the lengths of the pieces to split a document into.

    A document that fits in ``capacity`` is not split. Longer ones are split into full-size pieces,
    and the remainder is halved repeatedly until it is at most ``finest`` tokens. The small pieces
    let the packer balance its windows without splitting documents that fit in one sequence.
    """
    num_full, remainder = divmod(num_tokens, capacity)
    lengths = [capacity] * num_full
    while num_full and remainder > max(finest, 1):
        lengths.append(remainder - remainder // 2)
        remainder //= 2
    return [*lengths, remainder] if remainder else lengths


def _tokenize_batches(
    batches: Iterable[pa.RecordBatch],
    encoder: Encoder,
    eos_id: int,
    capacity: int,
    finest: int,
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_size(batches, 1 << 22):
        ids, offsets = encoder.encode(batch["text"])
        ids, token_counts = np.insert(ids, offsets[1:], eos_id), np.diff(offsets) + 1
        lengths_by_doc = [
            piece_lengths(count, capacity, finest) for count in token_counts.tolist()
        ]
        rows = np.repeat(
            np.arange(len(batch)), [len(lengths) for lengths in lengths_by_doc]
        )
        piece_offsets = counts_to_offsets(
            np.fromiter(chain.from_iterable(lengths_by_doc), np.int64)
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(rows),
                "start": piece_offsets[:-1] - counts_to_offsets(token_counts)[rows],
                "length": np.diff(piece_offsets),
                "doc_tokens": token_counts[rows],
                "ids": to_binary(ids, piece_offsets),
            }
        )


def tokenize_into_pieces(
    docs: DataFrame, tokenizer_file: str, eos_id: int, capacity: int, finest: int = 32
) -> DataFrame:
    """Tokenize documents and split them according to ``piece_lengths``.

    Returns ``doc_id, start, length, doc_tokens, ids`` for each piece. Documents are encoded without
    special tokens and terminated with ``eos_id``; a null or empty text yields only ``eos_id``.
    ``ids`` is packed as little-endian uint32. ``tokenizer_file`` is a ``tokenizers`` JSON file,
    read once on the driver and broadcast to the executors. See the package docstring for other edge
    cases.
    """
    tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")
    json_broadcast = docs.sparkSession.sparkContext.broadcast(tokenizer_json)
    encoder_cls = WordEncoder if splits_at_spaces(tokenizer_json) else Encoder

    def tokenize_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        yield from _tokenize_batches(
            batches, encoder_cls(json_broadcast.value), eos_id, capacity, finest
        )
        # Python workers are reused across tasks, and Arrow would retain the word cache's memory.
        pa.default_memory_pool().release_unused()

    return select_texts(docs).mapInArrow(tokenize_partition, PIECES_SCHEMA)
