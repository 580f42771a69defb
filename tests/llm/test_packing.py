"""Tests for Karmarkar-Karp differencing and the tokenize, pack and unpack round trip."""

import os
import random
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from tests.llm.corpus import EDGE_CASE_TEXTS, text, make_docs_with_edge_cases
from wattwarden.llm.packing import (
    partition_balanced,
    build_sequences,
    partition_within_capacity,
    pack_pieces,
)
from wattwarden.llm.queries import TOKENIZER_FILE
from wattwarden.llm.tokens import (
    WordEncoder,
    piece_lengths,
    splits_at_spaces,
    tokenize_into_pieces,
)


def loads(lengths, bin_ids) -> list[int]:
    return sorted(np.bincount(bin_ids, lengths).astype(int))


def test_differencing_matches_textbook_partitions():
    lengths = [8, 7, 6, 5, 4]
    assert loads(lengths, partition_balanced(lengths, 2)) == [14, 16]
    assert loads(lengths, partition_balanced(lengths, 3)) == [8, 11, 11]


def test_bin_count_increases_until_all_bins_fit_capacity():
    lengths = np.array([8, 7, 6, 5, 4])
    assert loads(lengths, partition_within_capacity(lengths, 16)) == [14, 16]
    assert loads(lengths, partition_within_capacity(lengths, 15)) == [8, 11, 11]
    with pytest.raises(ValueError, match="between 0 and 7"):
        partition_within_capacity(lengths, 7)


def test_splits_only_documents_exceeding_capacity():
    splits = [piece_lengths(n_tokens, 100, 10) for n_tokens in (1, 99, 100, 200, 275)]
    assert splits == [[1], [99], [100], [100, 100], [100, 100, 38, 19, 9, 9]]


def test_word_encoder_matches_full_text_tokenization():
    tokenizer_dir = Path(os.environ["TOKENIZER_DIR"])
    tokenizer_json = (tokenizer_dir / TOKENIZER_FILE).read_text()
    assert splits_at_spaces(tokenizer_json)
    assert not splits_at_spaces((tokenizer_dir / "word_bpe_49k.json").read_text())
    fragments = [
        *" " * 6,
        *"\n\t\x1c\x85\xa0 　'sé1.<😀",
        "the",
        "'ll",
        "<|endoftext|>",
    ]
    rng = random.Random(0)
    texts = ["".join(rng.choices(fragments, k=rng.randrange(14))) for _ in range(5000)]
    encoder = WordEncoder(tokenizer_json)
    tokenizer = Tokenizer.from_str(tokenizer_json)
    for batch in (texts[:2000], [""], texts, texts[:10]):
        ids, offsets = encoder.encode(pa.array(batch))
        expected = tokenizer.encode_batch(batch, add_special_tokens=False)
        assert [text_ids.tolist() for text_ids in np.split(ids, offsets[1:-1])] == [
            x.ids for x in expected
        ]


def check_sequence_lengths(pieces: list[dict]) -> list[int]:
    """Assert that each sequence's pieces are contiguous from offset 0; return sequence lengths."""
    lengths = {}
    for piece in sorted(
        pieces, key=lambda piece: (piece["offset"], piece["length"] or 0)
    ):
        assert piece["offset"] == lengths.get(piece["sequence_id"], 0)
        lengths[piece["sequence_id"]] = piece["offset"] + (piece["length"] or 0)
    return list(lengths.values())


def test_packs_every_token_once_into_nearly_full_sequences(harsh_spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    texts = {n: text(n, n * 37 % 150) for n in range(600)} | EDGE_CASE_TEXTS
    pieces = tokenize_into_pieces(
        make_docs_with_edge_cases(harsh_spark, texts), path, 1, capacity=256, finest=4
    )
    packed = (
        pack_pieces(pieces, 256, group_pieces=1000)
        .toArrow()
        .sort_by("start")
        .to_pylist()
    )
    ids_by_doc = {}
    for piece in packed:
        assert piece["start"] == len(ids_by_doc.setdefault(piece["doc_id"], []))
        assert piece["length"] * 4 == len(piece["ids"])
        ids_by_doc[piece["doc_id"]] += np.frombuffer(piece["ids"], "<u4").tolist()
    tokenizer = Tokenizer.from_file(path)
    assert ids_by_doc == {
        n: [*tokenizer.encode(text or "").ids, 1] for n, text in texts.items()
    }
    assert all(
        piece["doc_tokens"] == len(ids_by_doc[piece["doc_id"]]) for piece in packed
    )
    lengths = check_sequence_lengths(packed)
    assert max(lengths) <= 256 and np.mean(lengths) > 0.99 * 256


def test_packs_tied_duplicate_and_null_pieces(spark):
    rows = [(n % 3, 0, 5, "kept", -1) for n in range(6)] + [
        (None, None, None, "kept", -1)
    ]
    schema = "doc_id int, start int, length int, group string, offset int"
    packed = pack_pieces(spark.createDataFrame(rows, schema), 10).toArrow().to_pylist()
    assert check_sequence_lengths(packed) == [10, 10, 10]
    assert [piece["group"] for piece in packed] == ["kept"] * 7


def test_texts_round_trip_through_padded_sequences(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    texts = {n: text(n, n * 37 % 90) for n in range(60)} | {
        -7: None,
        -4: EDGE_CASE_TEXTS[-4],
    }
    pieces = tokenize_into_pieces(
        make_docs_with_edge_cases(spark, texts), path, 1, capacity=100
    )
    parts, pad_id = [], 2**32 - 1
    for row in build_sequences(pack_pieces(pieces, 100), 100, pad_id).collect():
        ids = np.frombuffer(row.ids, "<u4").tolist()
        assert ids[row.n_tokens :] == [pad_id] * (100 - row.n_tokens)
        parts += [
            (x.doc_id, x.start, ids[x.offset : x.offset + x.length]) for x in row.pieces
        ]
    tokenizer = Tokenizer.from_file(path)
    for doc_id, original in texts.items():
        *ids, eos_id = (
            token for part in sorted(parts) if part[0] == doc_id for token in part[2]
        )
        assert (tokenizer.decode(ids), eos_id) == (original or "", 1)


def test_skips_padding_for_power_of_two_lengths_and_ignores_empty_pieces(spark):
    rows = [(n, 0, n, n, 0, np.full(n, 7, "<u4").tobytes()) for n in (0, 3, 4, 8)]
    schema = "sequence_id long, offset long, length long, doc_id long, start long, ids binary"
    packed = spark.createDataFrame([*rows, (3, 3, None, None, None, None)], schema)
    sequences = build_sequences(packed, 8, 0).orderBy("sequence_id").collect()
    result = [np.frombuffer(row.ids, "<u4").tolist() for row in sequences]
    assert result == [[7] * 3 + [0] * 5, [7] * 4, [7] * 8]
    assert build_sequences(packed.limit(0), 8, 0).isEmpty()
