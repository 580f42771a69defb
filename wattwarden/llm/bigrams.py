"""Hyperparameters, record types and tokenisation shared by Pitman-Yor training and scoring."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from wattwarden.llm.arrays import (
    GOLDEN_RATIO_64,
    factorize,
    from_binary,
    mix64,
    to_binary,
)
from wattwarden.llm.parcels import Inbox, RecordType, kind
from wattwarden.llm.words import Words, rebatch_by_size

END_TOKEN = 0
# In Chinese restaurant process (CRP) terms, a bigram's weight is its customer count minus the
# discount times its table count, averaged over the Gibbs samples.
BIGRAM_RECORD = kind("bigram", key="u8", weight="f4")
_DOCUMENT_RECORD = kind("documents", doc_id="i8", tokens="i8")
_CHUNK_RECORD_TYPES = (
    _DOCUMENT_RECORD,
    RecordType("vocabulary", np.dtype("u8")),
    RecordType("codes", np.dtype("i4")),
)
CHUNKS_SCHEMA = "shard long, documents binary, vocabulary binary, codes binary"


@dataclass(frozen=True)
class PitmanYor:
    """Priors for the context (bigram) and root (unigram) levels, and Gibbs sampler settings."""

    discount: float = 0.8
    strength: float = 20.0
    root_discount: float = 0.6
    root_strength: float = 20.0
    burn_in: int = 2
    samples: int = 3
    seed: int = 0

    def __post_init__(self):
        if not (0 < self.discount < 1 and 0 < self.root_discount < 1):
            raise ValueError("discounts must lie between 0 and 1")
        if (
            min(self.strength, self.root_strength) <= 0
            or self.burn_in < 0
            or self.samples < 1
        ):
            raise ValueError("strengths and samples must be positive")

    @property
    def profile(self) -> RecordType:
        """Record type for a word's count and its per-sample context table count and root weight."""
        per_sample_dtype = ("f4", (self.samples,))
        return kind(
            "profile", count="i8", tables=per_sample_dtype, weight=per_sample_dtype
        )

    @property
    def entry(self) -> RecordType:
        """Record type for a word, its CRP table counts from singleton bigrams, and its profile."""
        return kind(
            "entry",
            word="u8",
            as_context="i8",
            as_dish="i8",
            profile=self.profile.dtype,
        )


@dataclass(frozen=True)
class RootState:
    """Total counts of the root (unigram) CRP in one state of the Gibbs chain."""

    customers: int
    tables: int
    vocabulary: int

    def unseen_weight(self, prior: PitmanYor) -> float:
        """Return the weight that the uniform base distribution adds to every word."""
        return (prior.root_strength + prior.root_discount * self.tables) / (
            self.vocabulary + 1
        )


def bigram_key(context_hashes: np.ndarray, word_hashes: np.ndarray) -> np.ndarray:
    """Combine each pair of context and word hashes into a single bigram hash."""
    return mix64(context_hashes * GOLDEN_RATIO_64 + word_hashes)


@dataclass(frozen=True)
class Chunk:
    """Documents dictionary-encoded with a local vocabulary, each terminated by ``END_TOKEN``."""

    documents: np.ndarray
    vocabulary: np.ndarray
    codes: np.ndarray

    @classmethod
    def of_texts(cls, batch: pa.RecordBatch) -> "Chunk":
        """Tokenise a batch with ``doc_id`` and ``text`` columns."""
        tokens, token_counts = [], []
        for sub_batch in rebatch_by_size([batch]):
            words = Words(pc.ascii_lower(sub_batch["text"]))
            tokens.append(np.insert(words.hashes, words.bounds[1:], END_TOKEN))
            token_counts.append(words.counts + 1)
        tokens = np.concatenate(tokens)
        codes, unique_indices = factorize(tokens)
        documents = _DOCUMENT_RECORD.records(
            batch["doc_id"].to_numpy(), np.concatenate(token_counts)
        )
        return cls(documents, tokens[unique_indices], codes)

    @classmethod
    def of_rows(cls, batches: Iterable[pa.RecordBatch]) -> Iterator["Chunk"]:
        """Deserialise one chunk from each ``CHUNKS_SCHEMA`` row."""
        for row in (batch.slice(i, 1) for batch in batches for i in range(len(batch))):
            yield cls(
                *(
                    from_binary(row[field.name], field.dtype)
                    for field in _CHUNK_RECORD_TYPES
                )
            )

    @classmethod
    def of_inbox(cls, inbox: Inbox) -> "Chunk":
        """Deserialise a chunk whose columns were sent to ``inbox`` as messages."""
        return cls(*map(inbox.read, _CHUNK_RECORD_TYPES))

    @property
    def name(self) -> int:
        """The shard key for routing responses: the chunk's first ``doc_id``, which is unique."""
        return int(self.documents["doc_id"][0])

    def as_row(self) -> pa.RecordBatch:
        """Serialise the chunk to a single ``CHUNKS_SCHEMA`` row."""
        columns = {
            field.name: to_binary(getattr(self, field.name)[None])
            for field in _CHUNK_RECORD_TYPES
        }
        return pa.record_batch({"shard": [self.name], **columns})

    def bigrams(self) -> np.ndarray:
        """Pack each token's context code (high 32 bits) and its own code into one int64."""
        return np.roll(self.codes, 1).astype(np.int64) << 32 | self.codes

    def words_of(self, bigrams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the context hashes and word hashes of the packed ``bigrams``."""
        return self.vocabulary[bigrams >> 32], self.vocabulary[bigrams & 0xFFFFFFFF]
