"""Tests for the approximate inverted file (IVF) join, checked against the exact join and a brute-force reference."""

import logging
from dataclasses import replace

import numpy as np
import pytest

from tests.support import (
    brute_force_cosines,
    assert_same_rows,
    brute_force_ranked_matches,
)
from tests.test_cosine_join import SCHEMA, VECTOR_DISTRIBUTIONS, make_random_vectors
from twinshelf.operators.inverted_file import (
    InvertedFileIndex,
    approximate_cosine_join,
    measure_recall,
    choose_probe_count,
)
from twinshelf.operators.pairs import count_by_retailer

INDEX_PLAN_OPERATOR = "FlatMapGroupsInArrow"


def test_measure_recall_detects_missing_pairs(spark):
    products = spark.createDataFrame(
        [(side, n, [1.0]) for side in ("LEFT", "RIGHT") for n in (-50, 0, 7)], SCHEMA
    )
    retrieved_pairs = spark.createDataFrame(
        [(-50, 0), (0, 7), (0, 0), (7, 7)], "left_id long, right_id long"
    )
    assert measure_recall(products, retrieved_pairs, 0.55).collect() == [(6, 3, 0.5)]


def test_extra_probes_reach_target_recall_on_unclustered_vectors_with_small_sample(
    spark,
):
    vectors = make_random_vectors(4_000, 64)
    unit_vectors = np.array(
        [vector / np.linalg.norm(vector) for _, _, vector in vectors]
    )
    exact_count = np.count_nonzero(
        unit_vectors[:4_000] @ unit_vectors[4_000:].T >= 0.55
    )
    products = spark.createDataFrame(vectors, SCHEMA)

    index = InvertedFileIndex.fit(
        products, count_by_retailer(products), 0.55, recall=0.9, max_sample=1_500
    )
    assert 3 < index.probes < len(index.centroids) / 2
    assert 0.9 * exact_count <= index.join(products, 0.55).count() < exact_count


def test_probing_all_cells_finds_each_pair_once_despite_skew(spark):
    products = spark.createDataFrame(VECTOR_DISTRIBUTIONS["copies"], SCHEMA)
    index = InvertedFileIndex.fit(
        products, count_by_retailer(products), 1.0, recall=0.5
    )
    cosines = brute_force_cosines(VECTOR_DISTRIBUTIONS["copies"])

    assert index.probes == 1 and index.expected_listed.max() >= 40
    assert_same_rows(
        index.join(products, 1.0, max_tile_edge=1),
        [row[:3] for row in brute_force_ranked_matches(cosines, 1.0)],
    )
    exhaustive_index = replace(index, probes=len(index.centroids))
    assert_same_rows(
        exhaustive_index.join(products, 0.2, max_tile_edge=8),
        [row[:3] for row in brute_force_ranked_matches(cosines, 0.2)],
    )


def test_probe_count_is_not_dominated_by_one_product_with_many_matches():
    assert (
        choose_probe_count(0.9, np.array([[10**6, 0, 0, 0]] + [[1, 0, 1, 0]] * 99)) == 3
    )
    assert (
        choose_probe_count(0.9, np.array([[0, 10**6, 0, 0]] + [[1, 0, 0, 0]] * 999))
        == 2
    )
    assert choose_probe_count(0.9, np.zeros((5, 4), dtype=int)) == 4


@pytest.mark.parametrize("sides", [("LEFT",), ("LEFT", "RIGHT")])
def test_falls_back_to_exact_join_for_small_catalogs(spark, sides):
    products = spark.createDataFrame([(side, 1, [1.0, 2.0]) for side in sides], SCHEMA)
    assert approximate_cosine_join(products, 0.55, 0.9).collect() == [(1, 1, 1.0)] * (
        len(sides) - 1
    )
