"""Test the Kneser-Ney language model against the reference implementation."""

import math
import zlib

import numpy as np
import pytest

from tests.llm.brute_force import BEGIN, KneserNey
from tests.llm.corpus import (
    create_documents_df,
    make_edge_case_rows,
    generate_text,
    read_document_rows,
)
from tests.support import assert_same_rows
from twinshelf.llm.hash_arrays import HashArrays
from twinshelf.llm.kneser_ney import ORDER, load_model, score_documents, train_model
from twinshelf.llm.queries import language_model_scores


@pytest.mark.parametrize(("order", "min_count"), [(1, 1), (2, 2), (3, 1), (5, 3)])
def test_scores_match_reference_model(spark, tmp_path, order, min_count):
    training_rows = make_edge_case_rows() + [
        (100 + seed, "ka lo " * 40 + generate_text(seed, 30)) for seed in range(30)
    ]
    model_dir = str(tmp_path / "a model")
    train_model(
        create_documents_df(spark, training_rows),
        model_dir,
        order,
        min_count,
        ngrams_per_shard=4000,
    )
    reference_model = KneserNey([text for _, text in training_rows], order, min_count)

    eval_rows = make_edge_case_rows() + [
        (200, generate_text(99, 200)),
        (201, "never seen KA LO unseen"),
    ]
    scores_df = score_documents(
        create_documents_df(spark, eval_rows), load_model(spark, model_dir)
    )
    assert_same_rows(
        scores_df.drop("perplexity"),
        [(doc_id, *reference_model.scores(text)) for doc_id, text in eval_rows],
    )


@pytest.mark.parametrize("min_count", [1, 2])
def test_reference_model_probabilities_sum_to_one(min_count):
    model = KneserNey([generate_text(seed, 300) for seed in range(10)], 3, min_count)
    for context in [(BEGIN, BEGIN), ("ka", "lo"), ("unseen", "ka"), ("ka", "unseen")]:
        assert math.isclose(
            sum(
                model.probability((*context, token))
                for token in [*model.tokens, "unknown"]
            ),
            1,
        )


def test_sharded_vocabulary_assigns_unique_word_ids(spark, tmp_path):
    rows = [(seed, generate_text(seed, 100)) for seed in range(6)]
    model = train_model(
        create_documents_df(spark, rows),
        str(tmp_path / "model"),
        order=2,
        ngrams_per_shard=60,
    )
    assert model.vocabulary.shards > 3
    reference_model = KneserNey([text for _, text in rows], 2)
    scores_df = score_documents(create_documents_df(spark, rows), model).drop(
        "perplexity"
    )
    assert_same_rows(
        scores_df, [(doc_id, *reference_model.scores(text)) for doc_id, text in rows]
    )


def test_empty_corpus_trains_empty_model(spark, tmp_path):
    model = train_model(create_documents_df(spark, []), str(tmp_path / "model"))
    assert_same_rows(
        score_documents(create_documents_df(spark, [(1, "two words")]), model),
        [(1, 3, 0, 0.0, 0.0, 1.0)],
    )
    assert score_documents(create_documents_df(spark, []), model).collect() == []
    with pytest.raises(FileExistsError):
        train_model(create_documents_df(spark, []), str(tmp_path / "model"))


def test_hash_arrays_return_stored_values_and_zeros_for_missing_keys(spark, tmp_path):
    hashes = np.unique(
        np.random.default_rng(0).integers(0, 2**64, 40_000, dtype=np.uint64)
    )
    hashes[[0, -2]] = 0, 2**64 - 1
    stored_hashes = hashes[::2]
    values = np.arange(1, 20_001) ** 2
    table = HashArrays.create(spark, tmp_path.as_uri(), "squares", width=2, shards=3)
    for shard in (0, 2):
        shard_mask = table.shard_of(stored_hashes) == shard
        table.write_shard(
            shard,
            stored_hashes[shard_mask],
            [values[shard_mask], values[shard_mask] % 7],
        )
    table = HashArrays(table.folder, **table.describe() | {"filled": [0, 2]})

    expected = np.zeros(len(hashes), dtype=np.int64)
    expected[::2] = values * (table.shard_of(stored_hashes) != 1)
    assert np.array_equal(
        table.look_up(hashes[::-1]), [expected[::-1], expected[::-1] % 7]
    )


def test_sample_corpus_scoring_excludes_held_out_split_from_training(spark, sample_dir):
    rows = [
        (doc_id, text, zlib.crc32(str(doc_id).encode()) % 7 == 2)
        for doc_id, text in read_document_rows(sample_dir)
    ]
    reference_model = KneserNey(
        [text for _, text, held_out in rows if not held_out], ORDER
    )
    expected = []
    for doc_id, text, held_out in rows:
        scores = reference_model.scores(text)
        expected.append(
            (doc_id, held_out, *scores[:2], reference_model.tokens.total(), *scores[2:])
        )
    actual = language_model_scores(spark, sample_dir).drop("perplexity").collect()
    assert_same_rows(actual, expected)
    assert sum(row.score - row.base_score for row in actual if row.held_out) > 0
