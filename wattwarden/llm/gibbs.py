"""Distributed Gibbs sampler for the Pitman-Yor model.

Bigrams and words are each hash-partitioned into shards, and every task pre-aggregates its counts
before the shuffle, so frequent words and bigrams do not cause skew. A Gibbs sweep has two shuffles:
bigram shards resample their table counts and send per-word totals; word shards resample the root's
table counts and reply with the rates for the next draw. The parent distribution is drawn from the
Dirichlet form of its posterior, using the root's total table count from the previous sweep.

Customers, tables and dishes refer to the Chinese restaurant process.
"""

from collections.abc import Iterable
from dataclasses import dataclass, replace
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from wattwarden.llm.arrays import factorize, is_run_start, lookup_values
from wattwarden.llm.bigrams import (
    BIGRAM_RECORD,
    Chunk,
    PitmanYor,
    RootState,
    bigram_key,
)
from wattwarden.llm.parcels import (
    MESSAGE_SCHEMA,
    PARQUET_OPTIONS,
    Inbox,
    RecordType,
    MessageBatches,
    Wave,
    deliver,
    kind,
    get_shard_ids,
    make_subtotal_message,
    sum_subtotals,
)
from wattwarden.llm.seating import sample_table_counts
from wattwarden.llm.tables import ScratchSpace
from wattwarden.llm.words import rebatch_by_size

# A singleton bigram always has exactly one table, so only repeated bigrams are resampled as dishes.
_COUNT_RECORD = kind("count", context="u8", word="u8", count="u4")
_WORD_STATS_RECORD = kind(
    "census", word="u8", count="i8", as_context="u4", as_dish="u4"
)
_DISH_RECORD = kind("dish", context="u8", word="u8", customers="i8", weight="f8")
_TABLE_COUNTS_RECORD = kind("tables", word="u8", as_context="i8", as_dish="i8")
_RATES_RECORD = kind("rates", as_context="f4", as_dish="f4")


class GibbsResult(NamedTuple):
    """Output of a Gibbs chain: materialized words and bigrams, token count and root samples."""

    words: DataFrame
    bigrams: DataFrame
    tokens: int
    roots: tuple[RootState, ...]


def _sum_by_code(codes: np.ndarray, values: np.ndarray, size: int) -> np.ndarray:
    return np.bincount(codes, values, size).astype(np.int64)


def _index_bigram_words(
    bigrams: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct words, and the index among them of each bigram's context and word."""
    all_words = np.concatenate([bigrams["context"], bigrams["word"]])
    codes, unique_indices = factorize(all_words)
    return all_words[unique_indices], codes[: len(bigrams)], codes[len(bigrams) :]


@dataclass(frozen=True)
class _GibbsSampler:
    """Per-shard fitting steps. RNGs are seeded by shard and sweep, so tasks are safe to retry."""

    prior: PitmanYor
    shards: int
    chunk_bytes: int

    def _random(self, inbox: Inbox, sweep: int, level: int) -> np.random.Generator:
        return np.random.default_rng([self.prior.seed, inbox.shard, sweep, level])

    def _by_word(
        self, record_type: RecordType, records: np.ndarray, inbox: Inbox
    ) -> pa.RecordBatch:
        return record_type.post(
            records, get_shard_ids(records["word"], self.shards), inbox.shard
        )

    def count(self, batches: Iterable[pa.RecordBatch], wave: Wave) -> MessageBatches:
        """Count the bigrams in each chunk of texts and send the counts to their shards."""
        for chunk in map(Chunk.of_texts, rebatch_by_size(batches, self.chunk_bytes)):
            bigrams, counts = np.unique(chunk.bigrams(), return_counts=True)
            words = chunk.words_of(bigrams)
            shard_ids = get_shard_ids(bigram_key(*words), self.shards)
            wave_indices = wave.places(shard_ids)
            records = _COUNT_RECORD.records(
                *(field.take(wave_indices) for field in (*words, counts))
            )
            yield _COUNT_RECORD.post(records, shard_ids.take(wave_indices), chunk.name)

    def open_restaurants(self, inbox: Inbox) -> MessageBatches:
        """Aggregate a shard's bigram counts and initialize table counts for repeated bigrams."""
        counts = inbox.read(_COUNT_RECORD)
        keys = bigram_key(counts["context"], counts["word"])
        order = np.argsort(keys)
        run_starts = np.flatnonzero(is_run_start(keys[order]))
        customers = np.add.reduceat(counts["count"][order], run_starts, dtype=np.int64)
        keys = keys[order[run_starts]]
        bigrams = counts.take(order[run_starts])
        is_singleton = customers == 1
        yield BIGRAM_RECORD.post(
            BIGRAM_RECORD.records(keys[is_singleton], 1 - self.prior.discount),
            inbox.shard,
            0,
        )
        words, context_codes, dish_codes = _index_bigram_words(bigrams)
        sum_inputs = (
            (dish_codes, customers),
            (context_codes, is_singleton),
            (dish_codes, is_singleton),
        )
        word_stats = _WORD_STATS_RECORD.records(
            words, *(_sum_by_code(*pair, len(words)) for pair in sum_inputs)
        )
        yield self._by_word(_WORD_STATS_RECORD, word_stats, inbox)
        bigrams = bigrams[~is_singleton]
        customers = customers[~is_singleton]
        dishes = _DISH_RECORD.records(bigrams["context"], bigrams["word"], customers, 0)
        table_counts = np.ceil(customers**self.prior.discount).astype(np.int64)
        yield from self._report(
            inbox, dishes, table_counts, *_index_bigram_words(dishes)
        )
        yield make_subtotal_message("tokens", customers.sum() + is_singleton.sum())
        yield make_subtotal_message("unrepeated", is_singleton.sum())

    def _report(
        self, inbox: Inbox, dishes, table_counts, words, context_codes, dish_codes
    ) -> MessageBatches:
        yield _DISH_RECORD.post(dishes, inbox.shard, inbox.shard)
        sums = (
            _sum_by_code(codes, table_counts, len(words))
            for codes in (context_codes, dish_codes)
        )
        yield self._by_word(
            _TABLE_COUNTS_RECORD, _TABLE_COUNTS_RECORD.records(words, *sums), inbox
        )
        yield make_subtotal_message("occupied", table_counts.sum())

    def open_root(self, inbox: Inbox) -> MessageBatches:
        """Aggregate the partial statistics that the bigram shards sent for a shard's words."""
        word_stats = inbox.read(_WORD_STATS_RECORD)
        words, codes = np.unique(word_stats["word"], return_inverse=True)
        entries = np.zeros(len(words), self.prior.entry.dtype)
        entries["word"] = words
        entries["profile"]["count"] = _sum_by_code(
            codes, word_stats["count"], len(words)
        )
        for role in ("as_context", "as_dish"):
            entries[role] = _sum_by_code(codes, word_stats[role], len(words))
        yield self.prior.entry.post(entries, inbox.shard, inbox.shard)
        yield make_subtotal_message("vocabulary", len(words))

    def reseat_root(self, inbox: Inbox, sweep: int, root: RootState) -> MessageBatches:
        """Resample root table counts for a shard's words and send rates to the bigram shards."""
        prior = self.prior
        rng = self._random(inbox, sweep, level=0)
        entries = inbox.read(prior.entry).copy()
        partial_counts = inbox.read(_TABLE_COUNTS_RECORD)
        codes = lookup_values(
            partial_counts["word"], entries["word"], np.arange(len(entries))
        )
        context_tables, customers = (
            entries[role] + _sum_by_code(codes, partial_counts[role], len(entries))
            for role in ("as_context", "as_dish")
        )
        shared_rng = np.random.default_rng([prior.seed, sweep])
        new_table_factor = shared_rng.gamma(
            prior.root_strength / prior.root_discount + root.tables
        )
        rate = np.full(
            len(entries), prior.root_discount * new_table_factor / (root.vocabulary + 1)
        )
        table_counts = sample_table_counts(customers, rate, prior.root_discount, rng)
        weight = customers - prior.root_discount * table_counts
        if (sample_index := sweep - prior.burn_in - 1) >= 0:
            entries["profile"]["tables"][:, sample_index] = context_tables
            entries["profile"]["weight"][:, sample_index] = weight
        total_weight = prior.root_strength + root.customers
        rates = _RATES_RECORD.records(
            prior.discount
            * rng.gamma(prior.strength / prior.discount + context_tables),
            rng.gamma(weight + root.unseen_weight(prior)) / total_weight,
        )
        yield prior.entry.post(entries, inbox.shard, inbox.shard)
        yield _RATES_RECORD.post(
            rates[codes], inbox.senders(_TABLE_COUNTS_RECORD), inbox.shard
        )
        yield make_subtotal_message("occupied", table_counts.sum())

    def reseat_contexts(self, inbox: Inbox, sweep: int) -> MessageBatches:
        """Resample table counts for a shard's dishes; the last sweep also emits mean weights."""
        prior = self.prior
        dishes = inbox.read(_DISH_RECORD).copy()
        words, context_codes, dish_codes = _index_bigram_words(dishes)
        rates = inbox.replies(_RATES_RECORD, get_shard_ids(words, self.shards))
        rate = rates["as_context"][context_codes] * rates["as_dish"][dish_codes]
        rng = self._random(inbox, sweep, level=1)
        table_counts = sample_table_counts(
            dishes["customers"], rate, prior.discount, rng
        )
        if sweep > prior.burn_in:
            dishes["weight"] += (
                dishes["customers"] - prior.discount * table_counts
            ) / prior.samples
        yield from self._report(
            inbox, dishes, table_counts, words, context_codes, dish_codes
        )
        if sweep == prior.burn_in + prior.samples:
            keys = bigram_key(dishes["context"], dishes["word"])
            yield BIGRAM_RECORD.post(
                BIGRAM_RECORD.records(keys, dishes["weight"]), inbox.shard, 1
            )


def run_gibbs_chain(
    texts: DataFrame,
    prior: PitmanYor,
    num_shards: int,
    chunk_bytes: int,
    num_waves: int,
) -> GibbsResult:
    """Count bigrams, initialize their table counts, and run the burn-in and sampling sweeps."""
    scratch = ScratchSpace(texts.sparkSession, "corpus-model", PARQUET_OPTIONS)
    sampler = _GibbsSampler(prior, num_shards, chunk_bytes)
    wave_counts = (
        texts.mapInArrow(partial(sampler.count, wave=w), MESSAGE_SCHEMA)
        for w in Wave.all(num_waves)
    )
    initial_states = (
        deliver(sampler.open_restaurants, num_shards // num_waves, counts)
        for counts in wave_counts
    )
    checkpoints = list(map(scratch.keep, initial_states))
    contexts = reduce(DataFrame.union, checkpoints)
    words = scratch.keep(
        deliver(sampler.open_root, num_shards, _WORD_STATS_RECORD.within(contexts))
    )
    singletons = scratch.keep(BIGRAM_RECORD.within(contexts))
    totals = sum_subtotals(contexts.union(words))
    vocab_size, roots = totals["vocabulary"], []
    root = RootState(
        totals["unrepeated"] + totals["occupied"],
        tables=vocab_size,
        vocabulary=vocab_size,
    )
    for sweep in range(prior.burn_in + prior.samples + 1):
        if sweep:
            messages = _DISH_RECORD.within(contexts), _RATES_RECORD.within(words)
            resampled = deliver(
                partial(sampler.reseat_contexts, sweep=sweep), num_shards, *messages
            )
            contexts = scratch.keep(resampled)
            scratch.release(*checkpoints)
            checkpoints = [contexts]
            root = replace(
                root,
                customers=totals["unrepeated"] + sum_subtotals(contexts)["occupied"],
            )
        messages = prior.entry.within(words), _TABLE_COUNTS_RECORD.within(contexts)
        resampled = deliver(
            partial(sampler.reseat_root, sweep=sweep, root=root), num_shards, *messages
        )
        words = scratch.replace(words, resampled)
        roots.append(root := replace(root, tables=sum_subtotals(words)["occupied"]))
    bigrams = singletons.union(
        scratch.replace(contexts, BIGRAM_RECORD.within(contexts))
    )
    root_samples = tuple(roots[-prior.samples :])
    return GibbsResult(
        prior.entry.within(words), bigrams, totals["tokens"], root_samples
    )
