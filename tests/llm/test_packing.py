"""Tests for tokenization, document chunking and sequence packing."""

import zlib
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    create_documents_df,
    make_edge_case_rows,
    generate_text,
    read_document_rows,
)
from tests.support import assert_same_rows
from twinshelf.llm.arrays import to_lists
from twinshelf.llm.packing import (
    assemble_sequences,
    pack_documents,
    assign_pieces_to_sequences,
    shortest_pack_first,
)
from twinshelf.llm.queries import packed_pieces
from twinshelf.llm.tokenization import (
    WordEncodingCache,
    WordTokenizer,
    make_tokenizer_loader,
    get_tokenizer_path,
)
from twinshelf.llm.words import Words


def expected_pieces(rows, library_ids, capacity):
    for doc_id, text in rows:
        ids = np.array(library_ids(text) + [2], "<u4")
        for start in range(0, len(ids), capacity):
            piece = ids[start : start + capacity]
            yield doc_id, start, len(piece), len(ids), piece.tobytes()


def check_and_get_sequence_lengths(pieces, capacity):
    """Assert that sequences have consecutive IDs, no gaps and no overflow, and return their token counts."""
    sequence_lengths = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == sequence_lengths[piece.sequence_id]
        sequence_lengths[piece.sequence_id] += piece.length
    assert (
        sorted(sequence_lengths) == list(range(len(sequence_lengths)))
        and max(sequence_lengths.values()) <= capacity
    )
    return list(sequence_lengths.values())


@settings(database=None, deadline=None)
@given(st.dictionaries(st.integers(1, 32), st.integers(1, 25)))
def test_histogram_packing_matches_per_piece_packing(histogram):
    packs = []
    for length in sorted(Counter(histogram).elements(), reverse=True):
        packs.sort()
        if packs and packs[0] + length <= 32:
            packs[0] += length
        else:
            packs.append(length)
    patterns = shortest_pack_first(histogram, 32)
    assert sorted(
        pattern.filled for pattern in patterns for _ in range(pattern.packs)
    ) == sorted(packs)


def test_pattern_count_is_bounded_for_large_histogram():
    assert (
        len(
            shortest_pack_first(
                {length: 10**9 // length for length in range(1, 513)}, 512
            )
        )
        <= 3 * 512
    )


def test_packs_edge_case_rows_without_losing_tokens(spark, tokenizer_path, library_ids):
    packed_df = pack_documents(
        create_documents_df(spark, make_edge_case_rows()), tokenizer_path, capacity=512
    )
    pieces = packed_df.collect()
    check_and_get_sequence_lengths(pieces, 512)
    actual = [
        (piece.doc_id, piece.start, piece.length, piece.doc_tokens, bytes(piece.ids))
        for piece in pieces
    ]
    assert_same_rows(actual, expected_pieces(make_edge_case_rows(), library_ids, 512))

    sequences = {
        row.sequence_id: row
        for row in assemble_sequences(packed_df, 512, pad_id=7).collect()
    }
    for piece in pieces:
        assert (
            sequences[piece.sequence_id].ids[4 * piece.offset :].startswith(piece.ids)
        )
    for sequence in sequences.values():
        n_tokens = sum(sequence.lengths)
        assert np.frombuffer(sequence.ids, "<u4")[n_tokens:].tolist() == [7] * (
            512 - n_tokens
        )


def test_equal_length_pieces_fill_sequences_independently_of_partitioning(spark):
    pieces_df = spark.range(3000).selectExpr(
        "id AS doc_id", "0L AS start", "10L AS length"
    )
    assignments = assign_pieces_to_sequences(pieces_df, capacity=100).collect()
    assert check_and_get_sequence_lengths(assignments, 100) == [100] * 300
    assert_same_rows(
        assign_pieces_to_sequences(pieces_df.repartition(5), capacity=100), assignments
    )


def test_rejects_pieces_exceeding_capacity(spark):
    with pytest.raises(ValueError, match="from 1 to 100"):
        assign_pieces_to_sequences(
            spark.sql("SELECT 1L AS doc_id, 0L AS start, 101L AS length"), capacity=100
        )


def test_empty_input_returns_no_pieces(spark, tokenizer_path):
    assert (
        pack_documents(create_documents_df(spark, []), tokenizer_path).collect() == []
    )


def test_sample_corpus_packs_with_little_padding(spark, sample_dir, library_ids):
    pieces = packed_pieces(spark, sample_dir).collect()
    expected = expected_pieces(read_document_rows(sample_dir), library_ids, 4096)
    assert_same_rows(
        [piece[:5] for piece in pieces],
        [(*row[:3], zlib.crc32(row[4]), row[3]) for row in expected],
    )
    assert np.mean(check_and_get_sequence_lengths(pieces, 4096)) > 0.97 * 4096


@pytest.fixture(scope="module")
def tokenizer(tokenizer_path):
    return WordTokenizer(Path(tokenizer_path).read_text(encoding="utf-8"))


@settings(database=None, deadline=None, max_examples=300)
@given(
    st.lists(st.text() | st.text("aTsJÉßÿ×\u030c 1.,!-'<|", max_size=40), min_size=1)
)
def test_token_ids_match_reference_tokenizer(tokenizer, library_ids, texts):
    assert to_lists(*tokenizer.ids(pa.array(texts))).to_pylist() == [
        library_ids(text) for text in texts
    ]


def test_cache_eviction_preserves_token_ids():
    cache = WordEncodingCache(
        lambda words: [list(word.encode()) for word in words], capacity=20
    )
    for text in (generate_text(seed, 100) for seed in range(6)):
        ids, _ = cache.ids(Words.split(pa.array([text])))
        assert ids.tolist() == list(text.replace(" ", "").encode())


def test_rejects_whitespace_preserving_tokenizer(spark):
    with pytest.raises(ValueError, match="white space"):
        make_tokenizer_loader(spark, get_tokenizer_path("byte_bpe_50k.json"))


def test_assemble_sequences_handles_nulls_duplicates_and_empty_input(spark):
    token_1, token_2 = (token_id.to_bytes(4, "little") for token_id in (1, 2))
    rows = [(0, 1, None, 1, token_2), *[(0, 0, 7, 1, token_1)] * 2]
    rows += [(0, 2, 8, 1, None), (None, 0, 9, 1, token_1), (0, None, 9, 1, token_1)]
    packed_df = spark.createDataFrame(
        rows, "sequence_id long, offset long, doc_id long, length long, ids binary"
    )
    assert assemble_sequences(packed_df, capacity=3).collect() == [
        (0, token_1 + token_2 + bytes(4), [7, None], [1, 1])
    ]
    assert assemble_sequences(packed_df.limit(0)).collect() == []
