"""Helpers for merging document spans and removing them from text."""

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    count_if,
    lit,
    size,
    sort_array,
    struct,
    when,
)

SPANS_TYPE = "array<struct<start:bigint,end:bigint>>"


def merge_spans(df: DataFrame, *keys: str) -> DataFrame:
    """Merge overlapping or adjacent ``start``/``end`` rows into a sorted ``spans`` array per key."""
    window = Window.partitionBy(*keys).orderBy("start", "end")
    prev_max_end = F.max("end").over(window.rowsBetween(Window.unboundedPreceding, -1))
    return (
        df.withColumn("opens", col("start") > prev_max_end)
        .withColumn("island", count_if("opens").over(window))
        .groupBy(*keys, "island")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"))
        .groupBy(*keys)
        .agg(
            sort_array(collect_list(struct("start", "end")))
            .cast(SPANS_TYPE)
            .alias("spans")
        )
    )


def spans_or_empty(spans: str) -> Column:
    """Return the ``spans`` column with nulls replaced by an empty array."""
    return coalesce(spans, array().cast(SPANS_TYPE))


def total_span_length(spans: str) -> Column:
    """Sum the lengths of disjoint spans."""
    zero = lit(0).cast("long")
    return aggregate(
        spans_or_empty(spans), zero, lambda acc, span: acc + span.end - span.start
    )


def cut_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    """Remove sorted, disjoint spans from each text. Null or empty texts return null."""

    def cut_text(text: str, text_spans: list[dict]) -> str:
        starts = [0, *(span["end"] for span in text_spans)]
        ends = [*(span["start"] for span in text_spans), len(text)]
        return "".join(text[start:end] for start, end in zip(starts, ends))

    pairs = zip(texts.to_pylist(), spans.to_pylist())
    return pa.array(
        [cut_text(text, text_spans) if text else None for text, text_spans in pairs],
        pa.string(),
    )


def remove_spans(spans: str) -> Column:
    """Remove sorted, disjoint ``spans`` from ``text``. Only texts with spans are sent to Python.

    The UDF is marked nondeterministic so that Spark does not inline it into downstream filters.
    That would process every text again in an extra Python worker per task, and those workers stay
    in executor memory.
    """
    cut_spans_udf = arrow_udf(cut_spans, "string").asNondeterministic()
    affected_text = when(size(spans) > 0, col("text"))
    return coalesce(cut_spans_udf(affected_text, spans), "text")
