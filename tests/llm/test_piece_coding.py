"""Tests for backtracking encoding and decoding, using SentencePiece as the reference."""

from hashlib import sha256
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from tests.llm.corpus import (
    create_documents_df,
    make_edge_case_rows,
    read_document_rows,
)
from tests.support import assert_same_rows
from twinshelf.llm.arrays import to_lists
from twinshelf.llm.piece_coding import (
    PIECE_MODEL_FILE,
    BacktrackingEncoder,
    PieceModel,
    decode_documents,
    encode_documents,
)
from twinshelf.llm.queries import piece_round_trip
from twinshelf.llm.tokenization import get_tokenizer_path


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(model_file=get_tokenizer_path(PIECE_MODEL_FILE))


@pytest.fixture(scope="module")
def model():
    return PieceModel(Path(get_tokenizer_path(PIECE_MODEL_FILE)).read_bytes())


def test_prefers_higher_scoring_merge_over_longest_match():
    scores = {"bc": -1.0, "ab": -2.0, "a": -3.0, "b": -4.0, "c": -5.0}
    pieces = list(scores)
    encoded = BacktrackingEncoder(
        {piece: pieces.index(piece) for piece in pieces}, scores
    ).encode("ababc")
    assert [pieces[piece_id] for piece_id in encoded] == ["ab", "a", "bc"]


@settings(database=None, deadline=None, max_examples=300)
@given(st.lists(st.text() | st.text("et hs\n▁é=-.", max_size=80), min_size=1))
def test_encode_matches_sentencepiece(model, library, texts):
    assert to_lists(*model.encode(pa.array(texts))).to_pylist() == library.encode(texts)


def test_encode_matches_sentencepiece_for_full_vocabulary_and_tied_scores(
    model, library
):
    texts = [
        f"x{library.id_to_piece(piece_id) * 2}" for piece_id in range(len(library))
    ]
    texts += [
        char * length + suffix
        for char in " -=a"
        for length in range(70)
        for suffix in ("", "the")
    ]
    assert to_lists(*model.encode(pa.array(texts))).to_pylist() == library.encode(texts)


@settings(database=None, deadline=None, max_examples=300)
@given(st.lists(st.integers(0, 400) | st.integers(0, 31_999)))
def test_decode_matches_sentencepiece(model, library, ids):
    assert list(model.decode(pa.array([ids], pa.list_(pa.int32())))) == [
        library.decode(ids)
    ]


def test_edge_case_rows_round_trip(spark, library):
    path = get_tokenizer_path(PIECE_MODEL_FILE)
    encoded = [
        (doc_id, library.encode(text or "")) for doc_id, text in make_edge_case_rows()
    ]
    decoded_df = decode_documents(
        encode_documents(create_documents_df(spark, make_edge_case_rows()), path), path
    )
    assert_same_rows(
        decoded_df, [(doc_id, ids, library.decode(ids)) for doc_id, ids in encoded]
    )
    assert encode_documents(create_documents_df(spark, []), path).collect() == []

    with_nulls_df = spark.createDataFrame(
        [(None,), ([None, *library.encode("a cat"), None],)], "ids array<int>"
    )
    assert_same_rows(
        decode_documents(with_nulls_df, path).select("text"), [("",), ("a cat",)]
    )


def test_sample_corpus_digests_match_sentencepiece(spark, sample_dir, library):
    expected = []
    for doc_id, text in read_document_rows(sample_dir):
        ids = library.encode(text)
        digests = (
            sha256(value.encode()).hexdigest()
            for value in (",".join(map(str, ids)), library.decode(ids))
        )
        expected.append((doc_id, len(ids), *digests))
    assert_same_rows(piece_round_trip(spark, sample_dir), expected)
