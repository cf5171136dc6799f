"""Tests for cosine similarity joins and ranking, checked against a brute-force reference."""

import random

import numpy as np
import pyarrow as pa
import pytest

from tests.support import (
    brute_force_cosines,
    assert_same_rows,
    configured,
    get_executed_plan,
    brute_force_ranked_matches,
    collect_stage_metrics,
)
from twinshelf.operators import tile_scoring
from twinshelf.operators.cosine_join import (
    broadcast_cosine_join,
    cosine_join,
    shuffled_cosine_join,
)
from twinshelf.operators.matching import (
    rank_and_tier_pairs,
    find_spanning_pairs,
    match_products,
)
from twinshelf.operators.pairs import SideSizes, count_by_retailer, is_left
from twinshelf.plans import match_reports
from twinshelf.settings import CAPPED_PROFILE, RETAILERS, WIDE_PROFILE, MatchProfile

SCHEMA = "source_retailer string, product_id long, embedding array<float>"
RANKED_COLUMNS = ["left_id", "right_id", "semantic_similarity", "match_rank"]


def make_random_vectors(
    count: int, dim: int, shared: float = 0, scale: np.ndarray | float = 1
) -> list[tuple]:
    """Generate random LEFT vectors, each with a noisy RIGHT counterpart.

    `shared` is a common offset that makes all vectors more similar.
    """
    rng = np.random.default_rng(3)
    left_vectors = rng.normal(size=(count, dim)) + shared
    right_vectors = left_vectors + rng.normal(size=left_vectors.shape) * rng.uniform(
        0, 1.8, size=(count, 1)
    )
    return [
        (retailer, product_id, (vector * scale).tolist())
        for retailer, vectors in (("LEFT", left_vectors), ("RIGHT", right_vectors))
        for product_id, vector in enumerate(vectors)
    ]


def with_duplicate_vectors(vectors: list[tuple]) -> list[tuple]:
    """Replace every third product's vector with a duplicate of the first vector."""
    return [
        (retailer, product_id, vector if product_id % 3 else vectors[0][2])
        for retailer, product_id, vector in vectors
    ]


VECTOR_DISTRIBUTIONS = {
    "scattered": make_random_vectors(120, 96),
    "all close": make_random_vectors(60, 96, shared=2),
    "copies": with_duplicate_vectors(make_random_vectors(120, 96)),
    "narrow": make_random_vectors(60, 2),
}


@pytest.mark.parametrize("shape", VECTOR_DISTRIBUTIONS)
@pytest.mark.parametrize(
    "profile",
    [WIDE_PROFILE, MatchProfile(0.6, 0.7, 0.8, cap=3)],
    ids=["wide", "capped"],
)
def test_tiled_join_and_sliced_ranking_match_brute_force(spark, shape, profile):
    products = spark.createDataFrame(VECTOR_DISTRIBUTIONS[shape], SCHEMA)
    sizes = count_by_retailer(products)
    pairs = cosine_join(products, sizes, profile.floor, profile.cap, max_tile_edge=35)
    matches = rank_and_tier_pairs(
        pairs, profile, sizes.right, rows_per_slice=30 if shape == "copies" else 100
    )
    assert_same_rows(
        matches.select(*RANKED_COLUMNS),
        brute_force_ranked_matches(
            brute_force_cosines(VECTOR_DISTRIBUTIONS[shape]), profile.floor, profile.cap
        ),
    )


@pytest.mark.parametrize("weight_of_last", [0, 1, 50])
def test_upper_bound_pruning_keeps_all_matches_for_any_dimension_weighting(
    spark, weight_of_last
):
    weighted_vectors = make_random_vectors(
        9, 768, scale=np.repeat([1, weight_of_last], [700, 68])
    )
    vectors = make_random_vectors(500, 768) + [
        (retailer, -1 - product_id, vector)
        for retailer, product_id, vector in weighted_vectors
    ]
    matches = match_products(spark.createDataFrame(vectors, SCHEMA))
    assert_same_rows(
        matches.select(*RANKED_COLUMNS),
        brute_force_ranked_matches(brute_force_cosines(vectors), WIDE_PROFILE.floor),
    )


@pytest.mark.parametrize("seed", range(60))
def test_score_tile_matches_brute_force_with_small_blocks(monkeypatch, seed):
    rng = random.Random(seed)
    monkeypatch.setattr(tile_scoring, "BLOCK_EDGE", rng.choice([1, 7, 64]))
    monkeypatch.setattr(tile_scoring, "LOOSE_BOUND_SHARE", rng.choice([0, 0.1, 1]))
    dim, min_similarity, cap = (
        rng.choice(options) for options in ([1, 3, 40], [-1, 0, 0.55, 1], [None, 1, 4])
    )
    vectors = []
    for product_id in rng.sample(range(-50, 50), 60):
        direction = [rng.choice([-1, 0, 0, 1, 2]) for _ in range(dim)]
        scale = rng.choice([1, 1, 3, 1e37, 1e-44])
        if any(direction):
            vectors.append(
                (
                    rng.choice(RETAILERS),
                    product_id,
                    [scale * component for component in direction],
                )
            )

    retailers, ids, embeddings = zip(*vectors)
    columns = [
        pa.array(retailers),
        pa.array(ids),
        pa.array(embeddings, pa.list_(pa.float32())),
    ]
    tile = pa.record_batch(
        columns, names=["source_retailer", "product_id", "embedding"]
    )
    batches = tile_scoring.score_tile(tile, min_similarity, cap)
    actual = {
        (ids[left], ids[right]): float(score)
        for batch in batches
        for left, right, score in zip(*batch)
    }
    assert brute_force_ranked_matches(actual, -1, cap) == brute_force_ranked_matches(
        brute_force_cosines(vectors), min_similarity, cap
    )


def test_similarity_threshold_is_inclusive_to_nine_decimal_places(spark):
    vectors = [
        ("LEFT", 1, [1.0, 0.0, 0.0]),
        ("RIGHT", 1, [3.0, 4.0, 1e-4]),
        ("RIGHT", 2, [3.0, 4.0, 3e-4]),
    ]
    matches = match_products(spark.createDataFrame(vectors, SCHEMA), CAPPED_PROFILE)
    assert matches.select(*RANKED_COLUMNS).collect() == [(1, 1, 0.6, 1)]


def test_tiled_and_broadcast_joins_match_brute_force_with_batched_right_side(
    spark, monkeypatch
):
    monkeypatch.setattr("twinshelf.operators.cosine_join.STREAMED_AT_ONCE", 10)
    products = spark.createDataFrame(VECTOR_DISTRIBUTIONS["copies"], SCHEMA)
    expected = [
        row[:3]
        for row in brute_force_ranked_matches(
            brute_force_cosines(VECTOR_DISTRIBUTIONS["copies"]), 0.6
        )
    ]
    with configured(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 7}):
        assert_same_rows(
            cosine_join(products, count_by_retailer(products), 0.6), expected
        )
        assert_same_rows(
            broadcast_cosine_join(
                products.filter(is_left()), products.filter(~is_left()), 0.6
            ),
            expected,
        )


def test_falls_back_to_shuffle_join_on_unsupported_filesystem(spark, monkeypatch):
    monkeypatch.setattr("twinshelf.sources.files.ARROW_SCHEMES", ())
    products = spark.createDataFrame(VECTOR_DISTRIBUTIONS["copies"], SCHEMA)
    pairs = cosine_join(products, count_by_retailer(products), 0.6, max_tile_edge=35)
    assert_same_rows(
        pairs,
        [
            row[:3]
            for row in brute_force_ranked_matches(
                brute_force_cosines(VECTOR_DISTRIBUTIONS["copies"]), 0.6
            )
        ],
    )
    assert "Exchange" in get_executed_plan(pairs)


def test_each_vector_is_shuffled_once_regardless_of_tile_count(spark):
    def measure_shuffle(join_fn, count):
        products = spark.createDataFrame(make_random_vectors(count, 96), SCHEMA)
        return collect_stage_metrics(
            spark,
            lambda: join_fn(
                products, SideSizes(count, count), 0.55, max_tile_edge=50
            ).collect(),
        )

    small = measure_shuffle(cosine_join, 400)
    large = measure_shuffle(cosine_join, 1600)
    baseline = measure_shuffle(shuffled_cosine_join, 1600)
    assert (small["shuffleWriteRecords"], large["shuffleWriteRecords"]) == (800, 3200)
    assert large["shuffleWriteBytes"] == pytest.approx(
        4 * small["shuffleWriteBytes"], rel=0.05
    )
    assert baseline["shuffleWriteBytes"] > 10 * large["shuffleWriteBytes"]


def test_small_tile_count_does_not_trigger_broadcast_of_pairs(spark):
    products = spark.createDataFrame(VECTOR_DISTRIBUTIONS["narrow"], SCHEMA)
    joined = cosine_join(products, count_by_retailer(products), 0.6).join(
        spark.range(10**9).toDF("left_id"), "left_id"
    )
    assert "Broadcast" not in get_executed_plan(joined)


@pytest.mark.parametrize(
    "shape, cap, top", [("scattered", None, 10), ("copies", 4, 10), ("all close", 1, 7)]
)
def test_raised_threshold_keeps_top_k_including_ties(
    spark, monkeypatch, shape, cap, top
):
    monkeypatch.setattr("twinshelf.operators.cosine_join.SCOUTS", 20)
    products = spark.createDataFrame(VECTOR_DISTRIBUTIONS[shape], SCHEMA)
    actual = {
        row[:2]: row[2]
        for row in cosine_join(
            products, count_by_retailer(products), 0.55, cap, top
        ).collect()
    }

    matches = brute_force_ranked_matches(
        brute_force_cosines(VECTOR_DISTRIBUTIONS[shape]), 0.55, cap
    )
    kth_similarity = matches[top - 1][2]
    assert brute_force_ranked_matches(actual, kth_similarity, cap) == [
        row for row in matches if row[2] >= kth_similarity
    ]
    assert min(actual.values()) > matches[-1][2]


def test_threshold_is_unchanged_when_sample_has_too_few_pairs(spark, monkeypatch):
    monkeypatch.setattr("twinshelf.operators.cosine_join.SCOUTS", 3)
    products = spark.createDataFrame(VECTOR_DISTRIBUTIONS["scattered"], SCHEMA)
    pairs = cosine_join(products, count_by_retailer(products), 0.55, top=10)
    assert_same_rows(
        pairs,
        [
            row[:3]
            for row in brute_force_ranked_matches(
                brute_force_cosines(VECTOR_DISTRIBUTIONS["scattered"]), 0.55
            )
        ],
    )


def test_top_k_query_computes_fewer_full_cosines(spark, sample_dir, monkeypatch):
    comparisons = spark.sparkContext.accumulator(0)
    original_row_cosines = tile_scoring.row_cosines

    def row_cosines_spy(left, right):
        comparisons.add(len(left))
        return original_row_cosines(left, right)

    monkeypatch.setattr(tile_scoring, "row_cosines", row_cosines_spy)
    last_match = match_reports.best_matches(spark, sample_dir).collect()[-1]
    top_k_comparisons = comparisons.value
    match_reports.top_matches(spark, sample_dir, 10).count()
    assert 0 < top_k_comparisons < 0.75 * (comparisons.value - top_k_comparisons)
    assert 5 * tile_scoring.choose_prefix_dims(
        768, last_match.similarity
    ) < tile_scoring.choose_prefix_dims(768, WIDE_PROFILE.floor)


def test_spanning_pair_count_is_linear_in_duplicate_group_size(spark):
    duplicates = [
        (retailer, product_id, [1.0, 2.0])
        for retailer in ("LEFT", "RIGHT")
        for product_id in range(300)
    ]
    edges = find_spanning_pairs(
        spark.createDataFrame(duplicates, SCHEMA), WIDE_PROFILE
    ).select("left_id", "right_id")
    assert_same_rows(
        edges,
        {
            pair
            for product_id in range(300)
            for pair in ((0, product_id), (product_id, 0))
        },
    )
