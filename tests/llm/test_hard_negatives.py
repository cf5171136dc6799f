"""Test hard negative mining against brute-force scoring of every row for every anchor."""

import math
import random
from itertools import product

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.support import assert_same_rows
from twinshelf.llm import multi_sequence
from twinshelf.llm.hard_negatives import MiningConfig, mine_hard_negatives
from twinshelf.llm.multi_index import MultiIndexConfig, fit_codebook, quantize
from twinshelf.llm.multi_sequence import TopKTracker, VectorBatch, Shard, split_halves

CONFLICTING_COLUMNS = (
    "id",
    "vector",
    "anchor",
    "block",
    "window",
    "rank",
    "score",
    "lows",
)


def create_embeddings_df(spark, rows):
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    return df.withColumns(dict.fromkeys(CONFLICTING_COLUMNS, F.lit("clash")))


def brute_force_hard_negatives(rows, anchor_interval, config=MiningConfig()):
    valid_rows = sorted(
        (vec_id, label, [math.floor(config.scale * x) for x in vector])
        for vec_id, vector, label in rows
        if None not in (vec_id, vector, label)
        and all(x is not None and math.isfinite(x) for x in vector)
    )
    by_id = {vec_id: fields for vec_id, *fields in valid_rows}
    for anchor, (label, vector) in by_id.items():
        if anchor % anchor_interval:
            continue
        scores = {
            vec_id: sum(x * y for x, y in zip(vector, candidate))
            for vec_id, (_, candidate) in by_id.items()
        }
        del scores[anchor]
        ranked_ids = sorted(scores, key=lambda vec_id: (-scores[vec_id], vec_id))
        for positive in [vec_id for vec_id in ranked_ids if by_id[vec_id][0] == label][
            : config.positives
        ]:
            low, high = (
                config.min_percent * scores[positive],
                config.max_percent * scores[positive],
            )
            negative_ids = [
                vec_id
                for vec_id in ranked_ids
                if by_id[vec_id][0] != label and low <= 100 * scores[vec_id] <= high
            ]
            for rank, negative in enumerate(negative_ids[: config.negatives], start=1):
                yield anchor, positive, rank, negative, scores[positive], scores[
                    negative
                ]


def shard_of(batch, num_codewords):
    codebooks = [
        fit_codebook(subvectors, num_codewords)
        for subvectors in split_halves(batch.vectors)
    ]
    return Shard(
        batch,
        codebooks,
        *map(np.stack, zip(*map(quantize, split_halves(batch.vectors), codebooks))),
    )


@settings(database=None, deadline=None)
@given(*[st.lists(st.integers(-5, 5), min_size=1, max_size=6)] * 2)
def test_multi_sequence_visits_each_cell_once_in_descending_bound_order(first, second):
    visited = list(multi_sequence.multi_sequence(first, second))
    sums = [a + b for a, b in product(first, second)]
    assert sorted(visited) == sorted(zip(sums, range(len(sums))))
    assert [bound for bound, _ in visited] == sorted(sums, reverse=True)


@pytest.mark.parametrize("seed", range(25))
def test_shard_search_returns_top_k_per_score_window_with_ties(monkeypatch, seed):
    monkeypatch.setattr(multi_sequence, "ROWS_AT_ONCE", 7)
    monkeypatch.setattr(multi_sequence, "MAX_PENDING", 20)
    rng = np.random.default_rng(seed)
    batch = VectorBatch(
        rng.permutation(150),
        rng.integers(3, size=150),
        rng.integers(-3, 4, (150, 1 + seed % 5)) * 1.0,
    )
    lower_bounds, upper_bounds = rng.integers(-15, 16, (2, 150, 3)) * 1.0
    top_k = TopKTracker(lower_bounds, upper_bounds, 4)
    shard_of(batch, 1 + seed % 7).search(batch, top_k, same_label=seed % 2)

    expected = []
    scores = batch.vectors @ batch.vectors.T
    for query, window in product(range(150), range(3)):
        candidate_mask = (scores[query] >= lower_bounds[query, window]) & (
            scores[query] <= upper_bounds[query, window]
        )
        candidate_mask &= ((batch.labels == batch.labels[query]) == seed % 2) & (
            batch.ids != batch.ids[query]
        )
        top_matches = sorted(
            zip(-scores[query, candidate_mask], batch.ids[candidate_mask])
        )[:4]
        expected += [
            (query, window, -negated_score, vec_id)
            for negated_score, vec_id in top_matches
        ]
    assert list(zip(*top_k.settle())) == expected


def test_shard_search_terminates_early_on_clustered_vectors():
    rng = np.random.default_rng(0)
    vectors = np.rint(
        rng.normal(0, 60, (12, 32))[np.arange(6000) % 12] + rng.normal(0, 4, (6000, 32))
    )
    batch = VectorBatch(np.arange(6000), rng.integers(3, size=6000), vectors)
    queries = VectorBatch(batch.ids[:50], batch.labels[:50], vectors[:50])
    top_k = TopKTracker(np.full((50, 1), -np.inf), np.full((50, 1), np.inf), 5)
    assert (
        shard_of(batch, 16).search(queries, top_k, same_label=True) < 0.15 * 50 * 6000
    )
    assert len(top_k.settle()[0]) == 50 * 5


def test_matches_brute_force_with_edge_cases_ties_and_skew(spark):
    rng = random.Random(1)
    rows = [
        (vec_id, [rng.randint(-4, 4) / 64 for _ in range(5)], vec_id % 4)
        for vec_id in range(-100, 100)
    ]
    rows += [
        (vec_id, [0.05, 0.01, -0.03, 0.0, 0.02], vec_id % 3)
        for vec_id in range(100, 200)
    ]
    invalid_vectors = [None, [None, 1.0], [math.nan, 1.0], [math.inf], [-math.inf]]
    rows += [(300 + 10 * i, vector, 0) for i, vector in enumerate(invalid_vectors)]
    rows += [
        (400, [0.1] * 5, None),
        (None, [0.1] * 5, 0),
        (410, [], 1),
        (420, [0.0] * 5, 2),
        (430, [0.1], 0),
    ]
    rows += [
        (440, [0.02] * 300, 1),
        (450, [0.1] * 5, 9),
        (2**63 - 8, [-0.001] * 5, 0),
        *rows[:30],
        (10, [0.07] * 5, 3),
    ]
    rows += [(460, [0.1] * 5, 8), (461, [-0.1] * 5, 8)]
    index_config = MultiIndexConfig(
        codewords=4, max_sample=20, values_per_shard=9_000, queries_per_block=16
    )
    negatives_df = mine_hard_negatives(
        create_embeddings_df(spark, rows), F.col("vec_id") % 10 == 0, shape=index_config
    )

    assert [dtype for _, dtype in negatives_df.dtypes] == [
        "bigint",
        "bigint",
        "int",
        "bigint",
        "bigint",
        "bigint",
    ]
    assert_same_rows(negatives_df, brute_force_hard_negatives(rows, 10))


@pytest.mark.parametrize(
    "rows", [[], [(1, [1.0], 0), (2, [0.5], 1)]], ids=["no rows", "no anchors"]
)
def test_input_without_anchors_returns_no_rows(spark, rows):
    assert (
        mine_hard_negatives(
            create_embeddings_df(spark, rows), F.col("vec_id") == 0
        ).collect()
        == []
    )


def test_rejects_values_too_large_for_exact_scores(spark):
    with pytest.raises(ValueError, match="smaller scale"):
        mine_hard_negatives(
            create_embeddings_df(spark, [(1, [-1e30, 0.0], 0)]), F.lit(True)
        )


def test_sample_embeddings_match_brute_force_with_custom_config(spark, sample_dir):
    path = f"{sample_dir}/embeddings.parquet"
    config = MiningConfig(3, 4, 50, 100, scale=1000)
    rows = [
        tuple(row.values())
        for row in pq.read_table(
            path, columns=["vec_id", "embedding", "label"]
        ).to_pylist()
    ]
    expected = list(brute_force_hard_negatives(rows, 20, config))
    assert len(expected) > 200
    assert_same_rows(
        mine_hard_negatives(
            spark.read.parquet(path), F.col("vec_id") % 20 == 0, config
        ),
        expected,
    )
