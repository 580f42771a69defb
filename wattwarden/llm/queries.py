"""Run the corpus operators with default settings on a directory of input tables."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    lit,
    sha2,
    size,
    transform,
)

from wattwarden.llm import (
    decontamination,
    exact_dedup,
    language_id,
    language_model,
    line_dedup,
    near_dedup,
    packing,
    secrets,
    suffix_dedup,
    tokens,
)
from wattwarden.llm.tables import select_texts
from wattwarden.session import new_run_folder

SEQUENCE_TOKENS = 2048
EOS_TOKEN_ID = 1
TOKENIZER_FILE = "byte_bpe_50k.json"


def read_table(spark: SparkSession, input_dir: str, name: str) -> DataFrame:
    """Read the named Parquet table from ``input_dir``."""
    return spark.read.parquet(f"{input_dir}/{name}.parquet")


def tokenize_with_default_vocab(
    docs: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Tokenize documents into pieces using the default vocabulary.

    ``tokenizer_dir`` defaults to the ``TOKENIZER_DIR`` environment variable.
    """
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    return tokens.tokenize_into_pieces(docs, path, EOS_TOKEN_ID, SEQUENCE_TOKENS)


def _is_in_fold(num_folds: int, fold: int) -> Column:
    return crc32(col("doc_id").cast("string")) % num_folds == fold


def near_duplicates(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and whether the document is kept."""
    return near_dedup.find_near_duplicates(read_table(spark, input_dir, "documents"))


def secret_scan(spark: SparkSession, input_dir: str) -> DataFrame:
    """Scan each document for secrets, returning base-rule counts and digest, plus all spans."""
    ledger = secrets.SecretLedger(spark, new_run_folder(spark, "secret-ledger"))
    scanned = ledger.scan(
        read_table(spark, input_dir, "documents").select("doc_id", "text")
    )
    base_kinds = [rule.kind for rule in secrets.BASE_RULES]

    def filter_findings(*kinds: str) -> Column:
        return F.filter("findings", lambda finding: finding.kind.isin(*kinds))

    def format_findings(findings: Column) -> Column:
        formatted = transform(
            findings, lambda x: concat_ws(":", x.kind, x.start, x.end)
        )
        return array_join(formatted, ",")

    return scanned.select(
        "doc_id",
        *(
            size(filter_findings(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        sha2(format_findings(filter_findings(*base_kinds)), 256).alias("base_sha256"),
        format_findings(col("findings")).alias("spans"),
    )


def document_languages(spark: SparkSession, input_dir: str) -> DataFrame:
    """Predict each document's language, holding out a third of the documents from training."""
    docs = read_table(spark, input_dir, "documents")
    is_held_out = _is_in_fold(3, 1)
    model = language_id.fit_language_model(docs.filter(~is_held_out))
    return language_id.identify_languages(docs, model).select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score", "stretches"
    )


def deduplicated_lines(spark: SparkSession, input_dir: str) -> DataFrame:
    """Remove blocks of lines that already appear in an earlier document."""
    return line_dedup.remove_repeated_blocks(read_table(spark, input_dir, "documents"))


def deduplicated_passages(spark: SparkSession, input_dir: str) -> DataFrame:
    """Remove duplicate passages of 50 or more words, keeping the first occurrence."""
    return suffix_dedup.remove_repeated_passages(
        read_table(spark, input_dir, "documents")
    )


def benchmark_contamination(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report whether and where each document overlaps a benchmark item."""
    docs, benchmark = (
        read_table(spark, input_dir, name) for name in ("documents", "benchmark")
    )
    return decontamination.find_benchmark_overlaps(docs, benchmark)


def document_perplexity(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute each document's log probability and perplexity, training on 6/7 of the documents."""
    docs = read_table(spark, input_dir, "documents")
    is_held_out = _is_in_fold(7, 2)
    model = language_model.fit_corpus_model(docs.filter(~is_held_out))
    return model.score(docs).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
        "perplexity",
    )


def packed_sequences(spark: SparkSession, input_dir: str) -> DataFrame:
    """Pack documents into training sequences, returning each piece's position and checksum."""
    pieces = tokenize_with_default_vocab(read_table(spark, input_dir, "documents"))
    checksum = crc32("ids").alias("ids_crc32")
    return packing.pack_pieces(
        pieces.select("doc_id", "start", "length", checksum, "doc_tokens"),
        SEQUENCE_TOKENS,
    )


def exact_duplicates(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group, the id to keep, and a digest of its text."""
    docs = read_table(spark, input_dir, "documents")
    digest = sha2(exact_dedup.normalize_whitespace("text"), 256).alias("text_sha256")
    digests = select_texts(docs).select("doc_id", digest)
    return exact_dedup.find_exact_duplicates(docs).join(digests, "doc_id")
