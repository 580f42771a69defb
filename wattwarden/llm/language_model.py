"""Document scoring with a hierarchical Pitman-Yor bigram model fitted on the whole corpus.

In Chinese restaurant process terms, each context word has a restaurant whose customers are the
words that follow it. Each of its tables is a customer of the root restaurant, the parent shared by
all contexts. The root's base distribution is uniform over the vocabulary plus one slot for unknown
words. The end token also serves as the context of a text's first word.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, octet_length

from wattwarden.llm.arrays import counts_to_offsets, is_run_start, lookup_values
from wattwarden.llm.bigrams import (
    BIGRAM_RECORD,
    CHUNKS_SCHEMA,
    Chunk,
    PitmanYor,
    RootState,
    bigram_key,
)
from wattwarden.llm.gibbs import run_gibbs_chain
from wattwarden.llm.parcels import (
    MESSAGE_SCHEMA,
    PARQUET_OPTIONS,
    Inbox,
    MessageBatches,
    Wave,
    columns_to_messages,
    deliver,
    gather,
    kind,
    get_shard_ids,
)
from wattwarden.llm.tables import ScratchSpace, select_texts
from wattwarden.llm.words import rebatch_by_size

SCORES_SCHEMA = (
    "doc_id long, n_tokens long, n_known long, base_score double, score double"
)
_LOOKUP_REQUEST_RECORD = kind("question", key="u8")
_WEIGHT_RECORD = kind("weight", weight="f4")


@dataclass(frozen=True)
class _ShardScorer:
    """Per-shard scoring steps and the global model statistics they need."""

    prior: PitmanYor
    shards: int
    chunk_bytes: int
    tokens: int
    roots: tuple[RootState, ...]

    def encode(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            Chunk.of_texts(batch).as_row()
            for batch in rebatch_by_size(batches, self.chunk_bytes)
        )

    def ask_words(self, chunks: Iterable[pa.RecordBatch]) -> MessageBatches:
        for chunk in Chunk.of_rows(chunks):
            words = chunk.vocabulary
            yield _LOOKUP_REQUEST_RECORD.post(
                words, get_shard_ids(words, self.shards), chunk.name
            )

    def ask_bigrams(
        self, chunks: Iterable[pa.RecordBatch], wave: Wave
    ) -> MessageBatches:
        for chunk in Chunk.of_rows(chunks):
            bigrams = np.sort(chunk.bigrams())
            keys = bigram_key(*chunk.words_of(bigrams[is_run_start(bigrams)]))
            shard_ids = get_shard_ids(keys, self.shards)
            wave_indices = wave.places(shard_ids)
            yield _LOOKUP_REQUEST_RECORD.post(
                keys.take(wave_indices), shard_ids.take(wave_indices), chunk.name
            )

    def answer_words(self, inbox: Inbox) -> MessageBatches:
        entries = inbox.read(self.prior.entry)
        profiles = lookup_values(
            inbox.read(_LOOKUP_REQUEST_RECORD)["key"],
            entries["word"],
            entries["profile"],
        )
        yield self.prior.profile.post(
            profiles, inbox.senders(_LOOKUP_REQUEST_RECORD), inbox.shard
        )

    def answer_bigrams(self, inbox: Inbox) -> MessageBatches:
        bigrams = inbox.read(BIGRAM_RECORD)
        weights = lookup_values(
            inbox.read(_LOOKUP_REQUEST_RECORD)["key"], bigrams["key"], bigrams["weight"]
        )
        yield _WEIGHT_RECORD.post(
            weights, inbox.senders(_LOOKUP_REQUEST_RECORD), inbox.shard
        )

    def score(self, inbox: Inbox) -> pa.Table:
        prior, chunk = self.prior, Chunk.of_inbox(inbox)
        profiles = inbox.replies(
            prior.profile, get_shard_ids(chunk.vocabulary, self.shards)
        )
        bigrams, token_to_bigram = np.unique(chunk.bigrams(), return_inverse=True)
        shard_ids = get_shard_ids(bigram_key(*chunk.words_of(bigrams)), self.shards)
        mass = inbox.replies(_WEIGHT_RECORD, shard_ids)["weight"].astype(np.float64)
        context_codes = bigrams >> 32
        word_codes = bigrams & 0xFFFFFFFF
        counts = profiles["count"].copy()
        samples = (profiles[name].T.astype(np.float64) for name in ("weight", "tables"))
        for root, weight, table_counts in zip(self.roots, *samples):
            parent_probs = (weight + root.unseen_weight(prior)) / (
                prior.root_strength + root.customers
            )
            backoff_weights = (prior.strength + prior.discount * table_counts) / len(
                self.roots
            )
            mass += backoff_weights[context_codes] * parent_probs[word_codes]
        bigram_log_probs = np.log10(mass / (prior.strength + counts[context_codes]))
        unigram_log_probs = np.log10(
            (counts + 1) / (self.tokens + self.roots[0].vocabulary + 1)
        )
        doc_starts = counts_to_offsets(chunk.documents["tokens"])[:-1]
        return pa.table(
            {
                "doc_id": chunk.documents["doc_id"],
                "n_tokens": chunk.documents["tokens"],
                "n_known": np.add.reduceat(
                    (counts > 0)[chunk.codes], doc_starts, dtype=np.int64
                ),
                "base_score": np.add.reduceat(
                    unigram_log_probs[chunk.codes], doc_starts
                ),
                "score": np.add.reduceat(bigram_log_probs[token_to_bigram], doc_starts),
            }
        )


@dataclass(frozen=True)
class CorpusModel:
    """A fitted model. Words and bigrams stay in materialized message tables, never collected."""

    words: DataFrame
    bigrams: DataFrame
    predictor: _ShardScorer

    @property
    def tokens(self) -> int:
        """The number of training tokens, including end tokens."""
        return self.predictor.tokens

    def score(self, docs: DataFrame, waves: int = 3) -> DataFrame:
        """Return ``doc_id, n_tokens, n_known, base_score, score, perplexity`` for every document.

        ``score`` is the log10 probability of the words and the end token, with each probability
        averaged over the Gibbs samples. ``base_score`` is the same under a unigram model with
        add-one smoothing, and ``n_known`` counts the tokens seen in training. A null or empty text
        consists of only the end token. See the package docstring for how other edge cases are
        handled.

        The two large shuffles are split into ``waves`` passes, which bounds shuffle space without
        affecting the results.
        """
        scratch = ScratchSpace(docs.sparkSession, "scores", PARQUET_OPTIONS)
        predictor = self.predictor
        num_shards = predictor.shards
        shards_per_wave = predictor.shards // waves
        chunks = scratch.keep(
            select_texts(docs).mapInArrow(predictor.encode, CHUNKS_SCHEMA)
        )
        requests = chunks.mapInArrow(predictor.ask_words, MESSAGE_SCHEMA)
        responses = [
            scratch.keep(
                deliver(predictor.answer_words, num_shards, requests, self.words)
            )
        ]
        for wave in Wave.all(waves):
            requests = chunks.mapInArrow(
                partial(predictor.ask_bigrams, wave=wave), MESSAGE_SCHEMA
            )
            wave_bigrams = wave.of_table(self.bigrams)
            wave_responses = deliver(
                predictor.answer_bigrams, shards_per_wave, requests, wave_bigrams
            )
            responses.append(scratch.keep(wave_responses))
        messages = reduce(DataFrame.union, responses, columns_to_messages(chunks))
        score_wave = partial(
            gather, predictor.score, SCORES_SCHEMA, chunks.count() // waves
        )
        wave_scores = (score_wave(wave.of_table(messages)) for wave in Wave.all(waves))
        scores = reduce(DataFrame.union, map(scratch.keep, wave_scores))
        scratch.release(chunks, *responses)
        return scores.withColumn(
            "perplexity", F.pow(10, -col("score") / col("n_tokens"))
        )


def fit_corpus_model(
    docs: DataFrame,
    prior: PitmanYor = PitmanYor(),
    shard_bytes: int = 8_000_000,
    waves: int = 2,
) -> CorpusModel:
    """Count all tokens in the corpus, lowercasing ASCII letters, and run the Gibbs chain.

    One shard is created per ``shard_bytes`` of text, so task memory does not grow with the corpus,
    and counting is split into ``waves`` passes. The random draws depend on the data,
    ``shard_bytes`` and the seed, but not on the input partitioning. If the corpus is empty, every
    token is treated as the unknown word and has probability 1.
    """
    texts = select_texts(docs)
    num_shards = (
        texts.agg(F.sum(octet_length("text") + 1)).first()[0] or 0
    ) // shard_bytes + 1
    words, bigrams, num_tokens, roots = run_gibbs_chain(
        texts, prior, num_shards, shard_bytes, waves
    )
    return CorpusModel(
        words, bigrams, _ShardScorer(prior, num_shards, shard_bytes, num_tokens, roots)
    )
