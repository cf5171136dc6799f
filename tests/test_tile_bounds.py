"""Tests that larger catalogs add matching tasks while per-task size and runtime stay bounded."""

import tracemalloc

import numpy as np
import pyarrow as pa
import pytest

from tests.small_shop import write_small_shop_tables
from tests.support import (
    brute_force_cosines,
    assert_same_rows,
    day,
    brute_force_ranked_matches,
    write_tables,
)
from twinshelf.functions.vectors import from_matrix
from twinshelf.operators import cosine_join, matching, tile_scoring
from twinshelf.operators.evaluation import with_similarity_lower_bounds
from twinshelf.operators.pairs import SideSizes
from twinshelf.plans.directory import get_jobs
from twinshelf.settings import MatchProfile

LARGE_SIDE_SIZES = SideSizes(2_000_000, 2_400_000)


@pytest.fixture
def tiles_of_millions(monkeypatch) -> list[SideSizes]:
    """Record the tile size each join in a test would use on catalogs with millions of products."""
    tile_sizes = []
    original_grid_shape = cosine_join.grid_shape

    def spy_grid_shape(spark, sizes, max_tile_edge):
        height, width = original_grid_shape(spark, LARGE_SIDE_SIZES, max_tile_edge)
        tile_sizes.append(
            SideSizes(LARGE_SIDE_SIZES.left // height, LARGE_SIDE_SIZES.right // width)
        )
        return original_grid_shape(spark, sizes, max_tile_edge)

    monkeypatch.setattr(cosine_join, "grid_shape", spy_grid_shape)
    return tile_sizes


def assert_tile_sizes_bounded(tile_sizes: list[SideSizes]) -> None:
    assert tile_sizes and all(
        size.left < 20_000 and size.right < 70_000 for size in tile_sizes
    )


def products(retailer: str, vectors: np.ndarray) -> pa.RecordBatch:
    key_columns = {
        "source_retailer": [retailer] * len(vectors),
        "product_id": np.arange(len(vectors)),
    }
    return pa.record_batch(
        key_columns | {"embedding": from_matrix(vectors.astype(np.float32))}
    )


def make_pair_finder(
    spark, min_similarity: float, top_k: int | None
) -> cosine_join.PairFinder:
    empty_df = spark.createDataFrame(
        [], "source_retailer string, product_id long, embedding array<float>"
    )
    return cosine_join.PairFinder.of(empty_df, min_similarity, top_k)


def test_task_copies_left_vectors_only_once(spark):
    vectors = np.random.default_rng(1).standard_normal((12_000, 768), np.float32)
    pairs = make_pair_finder(spark, 0.55, None).pairs(
        [products("LEFT", vectors), products("RIGHT", vectors[:100])]
    )
    tracemalloc.start()
    try:
        assert sum(map(len, pairs)) == 100
        assert tracemalloc.get_traced_memory()[1] < 1.3 * vectors.nbytes
    finally:
        tracemalloc.stop()


@pytest.mark.parametrize(
    "name",
    [
        "refresh_warehouse_from_updates",
        "compare_encoders",
        "refresh_matches_incrementally",
        "build_capped_analytics",
        "confidence_share",
        "price_insights_summary",
        "cheaper_retailer",
        "price_histogram",
        "high_confidence_rate",
        "products_under_price",
        "match_kpis",
        "publish_layers",
        "top_undercuts",
    ],
)
def test_jobs_use_bounded_tile_sizes(spark, tmp_path, tiles_of_millions, name):
    get_jobs()[name](spark, write_small_shop_tables(tmp_path))
    assert_tile_sizes_bounded(tiles_of_millions)


def test_nearest_neighbor_prunes_worse_candidates_in_later_blocks(spark, monkeypatch):
    monkeypatch.setattr(tile_scoring, "BLOCK_EDGE", 16)
    vectors = np.random.default_rng(2).standard_normal((3_200, 32))
    tile = [products("LEFT", vectors[::100]), products("RIGHT", vectors)]
    candidates = pa.Table.from_batches(
        make_pair_finder(spark, -1, 1).pairs(tile)
    ).to_pylist()
    nearest_pairs = {
        (pair["left_id"], pair["right_id"])
        for pair in candidates
        if pair["semantic_similarity"] == 1
    }
    assert nearest_pairs == {(left_id, 100 * left_id) for left_id in range(32)}
    assert len(candidates) < 10 * len(nearest_pairs)


def test_later_tie_is_emitted_only_if_id_is_smaller(spark, monkeypatch):
    monkeypatch.setattr(cosine_join, "STREAMED_AT_ONCE", 1)
    tied_products = products("RIGHT", np.ones((9, 4)))
    tile = [
        products("LEFT", np.ones((1, 4))),
        *(tied_products.slice(right_id, 1) for right_id in (5, 7, 2, 3, 0)),
    ]
    assert pa.Table.from_batches(make_pair_finder(spark, -1, 1).pairs(tile))[
        "right_id"
    ].to_pylist() == [5, 2, 0]


def test_name_lookup_uses_bounded_tile_sizes(spark, tmp_path, tiles_of_millions):
    queries_df = spark.createDataFrame([("TWO WAY RAIO",)], "typed_name string")
    assert (
        get_jobs()["look_up_names"](
            spark, write_small_shop_tables(tmp_path), queries_df
        )
        .first()
        .found_id
        == 2
    )
    assert_tile_sizes_bounded(tiles_of_millions)


def test_competitor_comparison_uses_bounded_tile_sizes(
    spark, tmp_path, tiles_of_millions
):
    data_dir = write_small_shop_tables(tmp_path)
    positions_df = get_jobs()["compare_competitors"](
        spark, data_dir, {"north": data_dir, "south": data_dir}
    )
    assert positions_df.filter("left_id = 1").first().offer_count == 2
    assert_tile_sizes_bounded(tiles_of_millions)


@pytest.mark.parametrize("loose_share", [0, 0.003, 1])
def test_returns_all_pairs_meeting_per_product_threshold(
    spark, monkeypatch, loose_share
):
    monkeypatch.setattr(tile_scoring, "BLOCK_EDGE", 16)
    monkeypatch.setattr(tile_scoring, "LOOSE_BOUND_SHARE", loose_share)
    rng = np.random.default_rng(3)
    left = np.tile(rng.standard_normal((10, 300)), (10, 1))
    right = left + rng.standard_normal(left.shape) * rng.uniform(0, 2, (100, 1))
    thresholds = [None if i % 7 == 0 else rng.uniform(0.3, 1) for i in range(100)]
    tile = [
        products("LEFT", left).append_column("own_floor", pa.array(thresholds)),
        products("RIGHT", right),
    ]
    actual = pa.Table.from_batches(
        make_pair_finder(spark, 0.5, None).pairs(tile)
    ).to_pylist()

    sides = ("LEFT", left), ("RIGHT", right)
    cosines = brute_force_cosines(
        (side, *row) for side, vectors in sides for row in enumerate(vectors)
    )
    expected = [
        row[:3]
        for row in brute_force_ranked_matches(cosines, 0.5)
        if row[2] >= (thresholds[row[0]] or 0)
    ]
    assert_same_rows((pair.values() for pair in actual), expected)


def test_loose_bound_is_tightened_for_later_blocks(spark, monkeypatch):
    monkeypatch.setattr(tile_scoring, "BLOCK_EDGE", 100)
    rng = np.random.default_rng(4)
    outer_calls = []
    original_outer = np.outer
    sparse = rng.standard_normal((4_000, 768)) * (rng.random((4_000, 768)) < 0.05)
    monkeypatch.setattr(
        np, "outer", lambda *args: outer_calls.append(1) or original_outer(*args)
    )
    pairs = make_pair_finder(spark, 0.55, None).pairs(
        [products("LEFT", sparse[:100]), products("RIGHT", sparse)]
    )
    assert sum(map(len, pairs)) == 100
    assert 0 < len(outer_calls) < 5


def test_ground_truth_lower_bounds_preserve_nearest_neighbor(spark):
    # Ground-truth cases: the nearest neighbor, a product tied with it, a distant product, an unknown ID, and no label.
    left = [("LEFT", left_id, [1.0, 0.1 * left_id]) for left_id in range(1, 6)]
    right = [
        ("RIGHT", 1, [3.0, 1.0]),
        ("RIGHT", 2, [6.0, 2.0]),
        ("RIGHT", 3, [-1.0, 0.0]),
    ]
    labels_df = spark.createDataFrame(
        [(1, 1), (1, 1), (1, 3), (2, 2), (3, 3), (4, 9)], "left_id long, right_id long"
    )
    vectors_df = spark.createDataFrame(
        left + right, "source_retailer string, product_id long, embedding array<float>"
    )
    nearest_df = matching.match_products(
        with_similarity_lower_bounds(vectors_df, labels_df),
        MatchProfile(-1, 0.7, 0.8, cap=1),
    )
    expected = [
        row[:3]
        for row in brute_force_ranked_matches(brute_force_cosines(left + right), -1, 1)
    ]
    assert_same_rows(
        nearest_df.select("left_id", "right_id", "semantic_similarity"), expected
    )


def test_compare_encoders_prunes_pairs_below_ground_truth_similarity(
    spark, tmp_path, monkeypatch
):
    join_results = []
    original_join = matching.cosine_join

    def spy_join(*args):
        join_results.append(original_join(*args))
        return join_results[-1]

    monkeypatch.setattr(matching, "cosine_join", spy_join)
    data_dir = write_tables(
        tmp_path,
        left_products=[(i, f"camera {i}", None, "1", day(0)) for i in range(20)],
        right_products=[(i, f"camera {i}", None, None, "1", day(0)) for i in range(20)],
        true_pairs=[(i, i) for i in range(20)],
    )
    assert (
        sum(
            row.correct_picks
            for row in get_jobs()["compare_encoders"](spark, data_dir).collect()
        )
        == 2 * 20
    )
    assert [pairs_df.count() for pairs_df in join_results] == [20, 20]
