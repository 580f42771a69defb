"""Pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the input table directory. All stages
except the last preserve the input columns, including any extra ones. Every stage drops rows with a
null ``doc_id``, deduplicates by ``doc_id``, tolerates nulls in other columns, and returns an empty
result for empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, nvl2

from wattwarden.llm.decontamination import find_benchmark_overlaps
from wattwarden.llm.language_id import fit_language_model, identify_languages
from wattwarden.llm.line_dedup import find_repeated_blocks
from wattwarden.llm.near_dedup import find_near_duplicates
from wattwarden.llm.packing import pack_pieces
from wattwarden.llm.queries import (
    SEQUENCE_TOKENS,
    read_table,
    tokenize_with_default_vocab,
)
from wattwarden.llm.spans import remove_spans
from wattwarden.llm.tables import (
    ScratchSpace,
    attach,
    quoted_columns,
    deduplicate_by_id,
    temp_column_name,
    prefiltered_anti_join,
)

# Minimum fraction of a document's words that must be in its dominant language.
MIN_LANGUAGE_SHARE = 0.5


def _drop_rejected(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    rejected_ids = ScratchSpace(docs.sparkSession, "rejected").keep(
        rejected.select("doc_id")
    )
    return prefiltered_anti_join(deduplicate_by_id(docs), rejected_ids).select(
        *quoted_columns(docs)
    )


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents with no dominant language, such as null texts and texts without letters.

    The model is trained on documents with a ``lang`` label. If none are labelled, languages cannot
    be identified and all documents are kept.
    """
    model = fit_language_model(docs)
    if not model.languages:
        return deduplicate_by_id(docs)
    predictions = identify_languages(docs, model)
    return _drop_rejected(docs, predictions.filter(col("score") < MIN_LANGUAGE_SHARE))


def delete_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove blocks of lines that appear in earlier documents, and update ``n_chars``.

    Documents reduced to whitespace are dropped. Null and empty texts pass through unchanged.
    """
    spans_col = temp_column_name()
    repeated_blocks = find_repeated_blocks(docs).withColumnRenamed("spans", spans_col)
    cleaned = attach(deduplicate_by_id(docs), repeated_blocks).withColumn(
        "text", remove_spans(spans_col)
    )
    if "n_chars" in docs.columns:
        length = F.length("text").cast(docs.schema["n_chars"].dataType)
        cleaned = cleaned.withColumn(
            "n_chars", nvl2(col(spans_col), length, col("n_chars"))
        )
    return cleaned.filter(col(spans_col).isNull() | col("text").rlike(r"\S")).select(
        *quoted_columns(docs)
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest ``doc_id`` per near-duplicate cluster, and all texts without words."""
    return _drop_rejected(docs, find_near_duplicates(docs).filter("NOT kept"))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that overlap the ``benchmark`` table. Null and empty texts are kept."""
    overlaps = find_benchmark_overlaps(docs, read_table(spark, sf_dir, "benchmark"))
    return _drop_rejected(docs, overlaps.filter("contaminated"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize documents and assign each piece a sequence and an offset.

    A null or empty text yields a single end-of-text token.
    """
    return pack_pieces(tokenize_with_default_vocab(docs), SEQUENCE_TOKENS)


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", delete_repeated_lines),
    ("near_dedup", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each stage's output."""
    scratch = ScratchSpace(spark, "corpus")
    (_, first_stage), *remaining_stages = STAGES
    docs = scratch.keep(
        first_stage(spark, read_table(spark, sf_dir, "documents"), sf_dir)
    )
    for _, stage in remaining_stages:
        docs = scratch.replace(docs, stage(spark, docs, sf_dir))
    return docs
