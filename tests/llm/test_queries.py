"""Tests for the corpus queries and pipeline on sample data, synthetic cases and empty tables."""

import hashlib
import re
import zlib

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.compare import assert_same_rows, connect_duckdb
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_TEXTS,
    SYLLABLES,
    rows_by_doc_id,
    text,
)
from wattwarden.llm import queries, queries_sql

QUERIES = [
    queries.document_perplexity,
    queries.near_duplicates,
    queries.secret_scan,
    queries.document_languages,
    queries.deduplicated_lines,
    queries.deduplicated_passages,
    queries.benchmark_contamination,
    queries.packed_sequences,
    queries.exact_duplicates,
]


def write_input_tables(folder, rows: list[tuple], benchmark_texts: list[str]) -> str:
    ids, texts, languages = zip(*rows) if rows else ([], [], [])
    columns = {
        "text": pa.array(texts, pa.string()),
        "doc_id": pa.array(ids, pa.int64()),
        "lang": pa.array(languages, pa.string()),
        "n_chars": pa.array([len(text or "") for text in texts], pa.int64()),
        **{
            name: pa.array(["extra"] * len(rows), pa.string())
            for name in CONFLICTING_COLUMNS
        },
    }
    pq.write_table(pa.table(columns), folder / "documents.parquet")
    benchmark = [
        pa.array(range(len(benchmark_texts)), pa.int64()),
        pa.array(benchmark_texts, pa.string()),
    ]
    pq.write_table(
        pa.table(benchmark, ["item_id", "text"]), folder / "benchmark.parquet"
    )
    return str(folder)


@pytest.fixture(scope="module")
def results(pool, spark, small_folder):
    return {
        q: pool.submit(lambda q=q: q(spark, small_folder).toArrow()) for q in QUERIES
    }


@pytest.fixture(scope="module")
def beside_documents(results, small_folder):
    docs = pq.read_table(f"{small_folder}/documents.parquet").to_pandas()
    return lambda query: docs.merge(
        results[query].result().to_pandas(), "outer", "doc_id", suffixes=("", "_after")
    )


@pytest.mark.parametrize("query", [queries.exact_duplicates, queries.near_duplicates])
def test_query_matches_reference_sql(results, small_folder, query):
    sql = getattr(queries_sql, query.__name__.upper())
    expected = connect_duckdb(small_folder).sql(sql).to_arrow_table()
    assert_same_rows(results[query].result(), expected)


def test_secret_digests_match_base_patterns(beside_documents):
    keywords = "password|passwd|secret|token|api_?key"
    patterns = {
        "assign": (rf"""(?ai)(?:{keywords})["']? *[:=] *["']?([\w+/.=-]+)""", 12),
        "access": ("(AKIA[A-Z0-9]+)", 18),
        "hex": ("([0-9a-f]+)", 16),
    }
    rows = beside_documents(queries.secret_scan)
    for row in rows.itertuples():
        matches = [
            (match.start(), f"{kind}:{match.start()}:{match.end()}")
            for kind, (pattern, min_length) in patterns.items()
            for match in re.finditer(pattern, row.text)
            if len(match[1]) >= min_length
        ]
        serialized = ",".join(
            span for _, span in sorted(matches, key=lambda span: span[0])
        )
        assert row.base_sha256 == hashlib.sha256(serialized.encode()).hexdigest()
        assert [row.n_assign, row.n_access, row.n_hex] == [
            serialized.count(kind) for kind in patterns
        ]
    assert rows.n_hex.sum() > 0


def test_predicts_language_of_held_out_documents(beside_documents):
    rows = beside_documents(queries.document_languages)
    assert list(rows.held_out) == [zlib.crc32(b"%d" % n) % 3 == 1 for n in rows.doc_id]
    assert (rows.lang == rows.lang_pred)[rows.held_out].mean() > 0.95


def test_held_out_scores_beat_unigram_baseline(beside_documents):
    rows = beside_documents(queries.document_perplexity)
    assert list(rows.held_out) == [zlib.crc32(b"%d" % n) % 7 == 2 for n in rows.doc_id]
    assert set(rows.train_tokens) == {rows.n_tokens[~rows.held_out].sum()}
    assert rows.score[rows.held_out].sum() > rows.base_score[rows.held_out].sum()


@pytest.mark.parametrize(
    "query", [queries.deduplicated_lines, queries.deduplicated_passages]
)
def test_dedup_empties_duplicates_and_retains_most_text(beside_documents, query):
    rows = beside_documents(query).sort_values("doc_id")
    duplicates = rows[rows.text.duplicated() & (rows.text.str.count(" ") > 50)]
    assert len(duplicates) > 0 and set(duplicates.text_after) == {""}
    assert rows.text_after.str.len().sum() > 0.8 * rows.text.str.len().sum()


def test_contamination_rate_is_low_and_all_tokens_are_packed(beside_documents):
    assert (
        0 < beside_documents(queries.benchmark_contamination).contaminated.mean() < 0.1
    )
    chunks = beside_documents(queries.packed_sequences)
    assert chunks.length.sum() == chunks.groupby("doc_id").doc_tokens.max().sum()
    assert chunks.groupby("sequence_id").length.sum().between(1500, 2048).all()


def test_empty_tables_return_no_rows(pool, spark, tmp_path):
    folder = write_input_tables(tmp_path, [], [])
    all_queries = [corpus_pipeline.run, *QUERIES]
    assert not any(pool.map(lambda query: query(spark, folder).collect(), all_queries))


def test_each_stage_drops_expected_documents(spark, tmp_path):
    clean_rows = [
        (n, text(n, 120, lang), lang) for n, lang in enumerate([*SYLLABLES] * 8)
    ]
    benchmark_text = text(70, 20)
    dirty_rows = [
        (30, "12 34 !!", "ka"),
        (31, " ".join(text(71, 30, lang) for lang in SYLLABLES), None),
        (40, clean_rows[0][1], "ka"),
        (41, f"{clean_rows[0][1]}\n{text(72, 20)}", None),
        (50, f"{clean_rows[3][1]} kari", "ka"),
        (60, f"{text(73, 40)} {benchmark_text} {text(74, 40)}", "ka"),
    ]
    edge_rows = [(n, EDGE_CASE_TEXTS[n], None) for n in (-7, -6, -2)] + [
        clean_rows[1],
        (None, text(75, 9), "ka"),
    ]
    folder = write_input_tables(
        tmp_path, clean_rows + dirty_rows + edge_rows, [benchmark_text]
    )
    docs = source_df = queries.read_table(spark, folder, "documents")
    remaining_ids = {row[0] for row in clean_rows + dirty_rows + edge_rows} - {None}
    for (name, stage), dropped_ids in zip(
        corpus_pipeline.STAGES, [{-7, -6, 30, 31}, {40}, {50}, {60}]
    ):
        stage(spark, docs, folder).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
        remaining_ids -= dropped_ids
        assert (
            docs.schema == source_df.schema
            and rows_by_doc_id(docs).keys() == remaining_ids
        )
    edited_doc = rows_by_doc_id(docs)[41]
    assert (edited_doc["text"], edited_doc["n_chars"]) == (
        text(72, 20),
        len(text(72, 20)),
    )
    assert {edited_doc[name] for name in CONFLICTING_COLUMNS} == {"extra"}
    packed_df = corpus_pipeline.pack_sequences(spark, docs, folder)
    assert {row.doc_id for row in packed_df.collect()} == remaining_ids


def test_downstream_stages_handle_unfiltered_edge_cases(pool, spark, tmp_path):
    rows = [(n, text, None) for n, text in EDGE_CASE_TEXTS.items()]
    folder = write_input_tables(
        tmp_path, [*rows, rows[-1], (None, "no id", None)], [text(70, 20)]
    )
    docs = queries.read_table(spark, folder, "documents")

    def collect_output_ids(stage) -> list[int]:
        return sorted(stage(spark, docs, folder).toArrow()["doc_id"].to_pylist())

    *filtered_ids, packed_ids = pool.map(
        collect_output_ids, [stage for _, stage in corpus_pipeline.STAGES[1:]]
    )
    assert filtered_ids == [sorted(EDGE_CASE_TEXTS)] * 3 and set(packed_ids) == set(
        EDGE_CASE_TEXTS
    )
