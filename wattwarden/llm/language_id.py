"""Language identification for documents and for spans within code-switched documents."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, lit, pmod, when, xxhash64

from wattwarden.llm.arrays import is_run_start
from wattwarden.llm.crf import LanguageModel, fit_crf
from wattwarden.llm.tables import (
    prefiltered_inner_join,
    deduplicate_by_id,
    select_texts,
    with_group_totals,
)
from wattwarden.llm.words import rebatch_by_size, split_normalized_words
from wattwarden.session import materialize

UNDETERMINED = "und"
# Limits on the training data per sampled document: runs of consecutive words at random offsets.
RUNS_PER_DOCUMENT = 8
RUN_WORDS = (3, 24)
RUN_BYTES = 1000
_LANGUAGE_SPANS_TYPE = "array<struct<start:bigint,end:bigint,lang:string>>"


def _has_letter() -> Column:
    return col("text").rlike(r"\p{L}")


def _stratified_sample(labelled_docs: DataFrame, sample_size: int) -> DataFrame:
    """Return the IDs of at most ``sample_size`` documents, roughly balanced across languages."""
    with_lang_counts = with_group_totals(
        labelled_docs.select("doc_id", "lang"), ["lang"], ["doc_id"], at_least=1
    )
    uniform_draw = pmod(xxhash64(lit("sample"), "doc_id"), lit(2**53)) / 2**53
    # A uniform draw times the language's document count approximates the rank within that language.
    return (
        with_lang_counts.orderBy(uniform_draw * col("group_size"), "doc_id")
        .limit(sample_size)
        .select("doc_id")
    )


def _sample_word_runs(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_size(batches):
        words = split_normalized_words(batch["text"])
        runs = []
        for row_index, doc in enumerate(batch.select(["doc_id", "lang"]).to_pylist()):
            rng = np.random.default_rng(doc["doc_id"] % 2**64)
            doc_start, doc_end = words.bounds[row_index : row_index + 2]
            for _ in range(
                min(RUNS_PER_DOCUMENT, -(-(doc_end - doc_start) // RUN_WORDS[1]))
            ):
                length = min(
                    rng.integers(*RUN_WORDS, endpoint=True), doc_end - doc_start
                )
                start = rng.integers(doc_start, doc_end - length, endpoint=True)
                run = words.data[words.starts[start] : words.ends[start + length - 1]][
                    :RUN_BYTES
                ]
                runs.append(
                    (rng.random(), doc["lang"], bytes(run).decode(errors="ignore"))
                )
        yield pa.record_batch([*map(list, zip(*runs))], ["draw", "lang", "run"])


def fit_language_model(docs: DataFrame, sample_docs: int = 1600) -> LanguageModel:
    """Train a word-level tagger on the ``text`` and ``lang`` of at most ``sample_docs`` documents.

    Each document contributes at most ``RUNS_PER_DOCUMENT`` runs of up to ``RUN_BYTES`` bytes, which
    bounds the data collected to the driver. Sampling is deterministic, based on the document IDs.
    Documents with no language label or no letters are skipped; if none remain, the model has no
    languages.
    """
    text = col("text").cast("string")
    labelled_docs = docs.select(
        col("doc_id").cast("long"), text, col("lang").cast("string")
    )
    labelled_docs = deduplicate_by_id(labelled_docs).filter(
        col("lang").isNotNull() & _has_letter()
    )
    sampled = prefiltered_inner_join(
        labelled_docs, materialize(_stratified_sample(labelled_docs, sample_docs))
    )
    runs = sampled.mapInArrow(
        _sample_word_runs, "draw double, lang string, run string"
    ).toArrow()
    runs = runs.sort_by("draw")
    return fit_crf(runs["run"].combine_chunks(), runs["lang"].to_pylist())


def _predict_batch(batch: pa.RecordBatch, model: LanguageModel) -> pa.RecordBatch:
    words = split_normalized_words(batch["text"])
    marginals = model.marginals(words)
    lang_names = pa.array([*model.languages, UNDETERMINED])
    lang_scores = np.array(
        [np.bincount(words.text_index, probs, len(batch)) for probs in marginals]
    )
    lang_scores = np.minimum(lang_scores / np.maximum(words.counts, 1), 1)
    word_labels = marginals.argmax(axis=0)
    first_indices = np.flatnonzero(
        is_run_start(word_labels) | is_run_start(words.text_index)
    )
    last_indices = np.append(first_indices, len(words))[1:] - 1
    byte_offsets = np.stack([words.starts[first_indices], words.ends[last_indices]])
    spans = pa.StructArray.from_arrays(
        [
            *words.code_points(byte_offsets, words.text_index[first_indices]),
            lang_names.take(word_labels[first_indices]),
        ],
        ["start", "end", "lang"],
    )
    list_offsets = np.searchsorted(first_indices, words.bounds).astype(np.int32)
    return pa.record_batch(
        {
            "doc_id": batch["doc_id"],
            "lang_pred": lang_names.take(
                np.where(words.counts, lang_scores.argmax(axis=0), len(lang_scores))
            ),
            "score": lang_scores.max(axis=0),
            "stretches": pa.ListArray.from_arrays(list_offsets, spans),
        }
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id, lang_pred, score, stretches`` for every document, using only its full text.

    ``lang_pred`` is the language with the largest expected fraction of the words, with ties broken
    alphabetically, and ``score`` is that fraction. ``stretches`` holds the spans of consecutive
    words with the same most probable label. A text that is null or has no letters is labelled
    ``und`` with score 0, as is every text if the model has no languages. See the package docstring
    for how other edge cases are handled.
    """
    texts = select_texts(docs)
    if not model.languages:
        return texts.select(
            "doc_id",
            lit(UNDETERMINED).alias("lang_pred"),
            lit(0.0).alias("score"),
            array().cast(_LANGUAGE_SPANS_TYPE).alias("stretches"),
        )
    return texts.withColumn(
        "text", when(_has_letter(), col("text")).otherwise("")
    ).mapInArrow(
        lambda batches: (
            _predict_batch(batch, model) for batch in rebatch_by_size(batches)
        ),
        f"doc_id long, lang_pred string, score double, stretches {_LANGUAGE_SPANS_TYPE}",
    )
