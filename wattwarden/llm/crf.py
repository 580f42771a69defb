"""A linear-chain conditional random field (CRF) for word-level language identification.

Texts are concatenated with a boundary state between them. Transitions out of and into that state
act as the learned start and end weights, and a single forward-backward pass handles a whole batch.
"""

from dataclasses import dataclass
from math import isqrt

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from wattwarden.llm.arrays import GOLDEN_RATIO_64, factorize, concat_ranges
from wattwarden.llm.words import Words, load_uint64, split_normalized_words

HASH_BITS = 16
NGRAM_BYTES = (2, 3, 4)
AFFIX_BYTES = (4, 5, 6)
_MIN_LOG_RATIO = -25.0


class WordFeatures:
    """Affix, n-gram and lexicon features, computed once per distinct word."""

    def __init__(self, words: Words, lexicon: np.ndarray):
        self.codes, unique_indices = factorize(words.hashes)
        self.distinct = len(unique_indices)
        starts = words.starts[unique_indices]
        ends = words.ends[unique_indices]
        lengths = ends - starts
        word_ids = np.arange(len(unique_indices))
        # Pad each word with a space on both sides so that its n-grams capture word boundaries.
        byte_word_ids = np.repeat(word_ids, lengths + 1)
        offsets = concat_ranges(np.zeros_like(word_ids), lengths + 1)
        padded = np.where(
            offsets == 0, ord(" "), words.data[starts[byte_word_ids] + offsets - 1]
        )
        padded = np.append(padded, np.full(8, ord(" "), np.uint8))
        remaining_bytes = lengths[byte_word_ids] + 2 - offsets
        feature_groups = [
            (
                byte_word_ids,
                load_uint64(
                    padded, np.arange(len(offsets)), np.minimum(remaining_bytes, size)
                ),
            )
            for size in NGRAM_BYTES
        ]
        for size in (np.minimum(lengths, size) for size in AFFIX_BYTES):
            feature_groups.append((word_ids, load_uint64(words.data, starts, size)))
            feature_groups.append(
                (word_ids, load_uint64(words.data, ends - size, size))
            )
        hashed_ids = [
            ((values << 8 | group_id) * GOLDEN_RATIO_64 >> 64 - HASH_BITS).view(
                np.int64
            )
            for group_id, (_, values) in enumerate(feature_groups)
        ]
        lexicon_indices = pc.index_in(
            words.hashes[unique_indices], pa.array(lexicon)
        ).fill_null(len(lexicon))
        self.ids = np.concatenate(
            [*hashed_ids, (1 << HASH_BITS) + lexicon_indices.to_numpy()]
        )
        self.owners = np.concatenate(
            [*(group_word_ids for group_word_ids, _ in feature_groups), word_ids]
        )

    def scores(self, weights: np.ndarray) -> np.ndarray:
        """Return emission scores: the sum of feature weights for each language and word."""
        sums = [
            np.bincount(self.owners, row.take(self.ids), self.distinct)
            for row in weights
        ]
        return np.array(sums, np.float32).take(self.codes, axis=1)

    def gradient(self, errors: np.ndarray, num_features: int) -> np.ndarray:
        """Sum the word errors for each language and feature (the transpose of ``scores``)."""
        word_errors = (np.bincount(self.codes, row, self.distinct) for row in errors)
        return np.array(
            [
                np.bincount(self.ids, row.take(self.owners), num_features)
                for row in word_errors
            ]
        )


def _forward_messages(emissions: np.ndarray, transitions: np.ndarray) -> np.ndarray:
    """Compute the normalised forward messages for each state and position.

    The chain is split into about ``sqrt(length)`` chunks that are processed together with
    vectorised operations. A first pass computes each chunk's transfer matrix, and those matrices
    give the exact initial message for each chunk.
    """
    num_states, length = emissions.shape
    chunk_size = isqrt(length) + 1
    num_chunks = -(-length // chunk_size)
    chunked = np.pad(
        emissions, ((0, 0), (0, num_chunks * chunk_size - length)), constant_values=1
    )
    chunked = np.ascontiguousarray(
        chunked.reshape(num_states, num_chunks, chunk_size).transpose(2, 0, 1)
    )
    transfer = np.repeat(
        np.eye(num_states, dtype=np.float32)[:, :, None], num_chunks, axis=2
    )
    for emission in chunked:
        transfer = (transitions.T @ transfer.reshape(num_states, -1)).reshape(
            transfer.shape
        ) * emission[:, None]
        transfer /= transfer.sum(axis=(0, 1))
    message = np.ones((num_states, num_chunks), np.float32)
    for i in range(1, num_chunks):
        incoming = transfer[:, :, i - 1] @ message[:, i - 1]
        message[:, i] = incoming / incoming.sum()
    for emission in chunked:
        emission *= transitions.T @ message
        emission /= emission.sum(axis=0)
        message = emission
    return chunked.transpose(1, 2, 0).reshape(num_states, -1)[:, :length]


class ForwardBackward:
    """Forward-backward inference over emission ``scores``; ``sequence`` is each word's text index."""

    def __init__(
        self, scores: np.ndarray, sequence: np.ndarray, transitions: np.ndarray
    ):
        self.places = np.arange(len(sequence)) + sequence + 1
        emissions = np.zeros(
            (len(transitions), self.places.max(initial=0) + 2), np.float32
        )
        log_ratios = np.maximum(scores - scores.max(axis=0), _MIN_LOG_RATIO)
        emissions[-1] = 1
        emissions[-1, self.places] = 0
        emissions[:-1, self.places] = np.exp(log_ratios)
        self.moves = np.exp(transitions - transitions.max()).astype(np.float32)
        self.forward = _forward_messages(emissions, self.moves)
        self.backward = _forward_messages(emissions[:, ::-1], self.moves.T)[:, ::-1]

    def marginals(self) -> np.ndarray:
        """Return the marginal probability of each language for each word, given its whole text."""
        beta = self.moves[:-1] @ self.backward.take(self.places + 1, axis=1)
        joint = self.forward[:-1].take(self.places, axis=1) * beta
        return joint / joint.sum(axis=0)

    def expected_transitions(self) -> np.ndarray:
        """Return the expected transition count for each pair of states."""
        forward = self.forward[:, :-1]
        backward = np.ascontiguousarray(self.backward[:, 1:])
        normalisers = (forward * (self.moves @ backward)).sum(axis=0)
        return self.moves * ((forward / normalisers) @ backward.T)


@dataclass(frozen=True)
class LanguageModel:
    """A fitted CRF. The last state in ``transitions`` is the boundary between texts."""

    languages: list[str]
    lexicon: np.ndarray
    weights: np.ndarray
    transitions: np.ndarray

    def marginals(self, words: Words) -> np.ndarray:
        """Return the marginal probability of each language for each word."""
        scores = WordFeatures(words, self.lexicon).scores(self.weights)
        return ForwardBackward(scores, words.text_index, self.transitions).marginals()


def _most_frequent(hashes: np.ndarray, top_k: int) -> np.ndarray:
    values, counts = np.unique(hashes, return_counts=True)
    return values[np.argsort(-counts, kind="stable")[:top_k]]


def fit_crf(
    spans: pa.Array,
    span_languages: list[str],
    spans_per_sequence: int = 4,
    lexicon_words: int = 2000,
    num_iterations: int = 20,
    learning_rate: float = 0.2,
    l2_penalty: float = 1.0,
) -> LanguageModel:
    """Fit a CRF by maximising the L2-regularised conditional log-likelihood with AdaGrad.

    Consecutive monolingual ``spans`` are concatenated into code-switched training sequences. The
    lexicon contains the ``lexicon_words`` most frequent words of each language.
    """
    languages, span_labels = np.unique(
        np.array(span_languages, object), return_inverse=True
    )
    words = split_normalized_words(spans)
    boundary_state = len(languages)
    labels = span_labels[words.text_index]
    sequence = words.text_index // spans_per_sequence
    top_words = [
        _most_frequent(words.hashes[labels == label], lexicon_words)
        for label in range(boundary_state)
    ]
    lexicon = np.unique(np.concatenate([np.empty(0, np.uint64), *top_words]))
    weights = np.zeros((boundary_state, (1 << HASH_BITS) + len(lexicon) + 1))
    state_path = np.full(len(words) + sequence.max(initial=0) + 2, boundary_state)
    state_path[np.arange(len(words)) + sequence + 1] = labels
    observed_counts = np.zeros((boundary_state + 1, boundary_state + 1))
    np.add.at(observed_counts, (state_path[:-1], state_path[1:]), 1)
    transitions = np.log(
        (observed_counts + 1) / (observed_counts + 1).sum(axis=1, keepdims=True)
    )
    features = WordFeatures(words, lexicon)
    one_hot_labels = labels == np.arange(boundary_state)[:, None]
    accumulators = [np.ones_like(weights), np.ones_like(transitions)]
    for _ in range(num_iterations if len(words) else 0):
        posterior = ForwardBackward(features.scores(weights), sequence, transitions)
        gradients = (
            features.gradient(one_hot_labels - posterior.marginals(), weights.shape[1]),
            observed_counts - posterior.expected_transitions(),
        )
        for params, gradient, squared_grad_sum in zip(
            (weights, transitions), gradients, accumulators
        ):
            gradient = gradient - l2_penalty * params
            squared_grad_sum += gradient**2
            params += learning_rate * gradient / np.sqrt(squared_grad_sum)
    return LanguageModel(languages.tolist(), lexicon, weights, transitions)
