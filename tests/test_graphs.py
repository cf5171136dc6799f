"""Tests for clustering and one-to-one assignment, checked against sequential reference algorithms.

Task sizes are kept small to force multiple passes.
"""

import random
from unittest.mock import Mock

import pytest

from tests.support import assert_same_rows
from twinshelf.operators import assignment
from twinshelf.operators.assignment import assign_one_to_one
from twinshelf.operators.clusters import cluster_products

PAIRS_SCHEMA = "left_id long, right_id long, semantic_similarity double"


def make_chain_edges(ids: list[int]) -> list[tuple[int, int]]:
    return [*zip(ids, ids), *zip(ids[1:], ids)]


def reference_greedy_matching(pairs: list[tuple]) -> list[tuple]:
    matches = []
    for pair in sorted(pairs, key=lambda pair: (-pair[2], pair[0], pair[1])):
        if not any(pair[0] == other[0] or pair[1] == other[1] for other in matches):
            matches.append(pair)
    return matches


def test_clustering_handles_long_chains_hubs_and_isolated_nodes(spark):
    rng = random.Random(5)
    pairs = make_chain_edges(list(range(-150, 150))) + make_chain_edges(
        rng.sample(range(200, 600), 400)
    )
    pairs += [(left, 600) for left in range(600, 800)] + [
        (800, right) for right in range(601, 800)
    ]
    pairs += list(
        {(rng.randrange(801, 1000), rng.randrange(801, 1000)) for _ in range(150)}
    )
    products = [
        (retailer, product_id)
        for retailer in ("LEFT", "RIGHT")
        for product_id in range(-150, 1000)
    ]

    cluster_by_product = {product: {product} for product in products}
    for left, right in pairs:
        merged = cluster_by_product["LEFT", left] | cluster_by_product["RIGHT", right]
        cluster_by_product |= dict.fromkeys(merged, merged)
    expected = [
        (
            *product,
            *min(members),
            *(
                sum(member[0] == side for member in members)
                for side in ("LEFT", "RIGHT")
            ),
        )
        for product, members in cluster_by_product.items()
    ]
    actual = cluster_products(
        spark.createDataFrame(products, "source_retailer string, product_id long"),
        spark.createDataFrame(pairs, "left_id long, right_id long"),
        edges_per_task=20,
    )
    assert_same_rows(actual, expected)


def test_one_to_one_assignment_handles_chains_ties_and_hubs(spark):
    rng = random.Random(6)
    similarities = {
        pair: 1 - sum(pair) / 200 for pair in make_chain_edges(list(range(25)))
    }
    similarities |= {
        (left, right): 0.9 for left in range(30, 38) for right in range(30, 36)
    }
    similarities |= {(40, right): rng.choice([0.8, 0.95]) for right in range(40, 80)}
    similarities |= {
        (rng.randrange(41, 80), rng.randrange(40, 80)): rng.random() for _ in range(90)
    }
    pairs = [(*pair, similarity) for pair, similarity in similarities.items()]

    assert_same_rows(
        assign_one_to_one(
            spark.createDataFrame(pairs, PAIRS_SCHEMA), pairs_per_task=12
        ),
        reference_greedy_matching(pairs),
    )


def test_duplicate_groups_are_assigned_in_few_passes(spark, monkeypatch):
    duplicates = [(left, right, 0.9) for left in range(60) for right in range(50)]
    near_duplicates = [
        (left, right, 0.8)
        for left in range(60, 66)
        for right in range(60, 66)
        if left != right
    ]
    pairs = [*duplicates, *near_duplicates, (3, 70, 0.95), (59, 71, 0.7), (58, 60, 0.7)]
    walk_spy = Mock(wraps=assignment._walk)
    monkeypatch.setattr(assignment, "_walk", walk_spy)

    assert_same_rows(
        assign_one_to_one(
            spark.createDataFrame(pairs, PAIRS_SCHEMA), pairs_per_task=30
        ),
        reference_greedy_matching(pairs),
    )
    assert walk_spy.call_count <= 3


@pytest.mark.parametrize("pairs_per_task, most_passes", [(40, 0), (20, 4)])
def test_independent_chains_do_not_add_passes(
    spark, monkeypatch, pairs_per_task, most_passes
):
    descending_chain = [
        (left, right, 1 - (left + right) / 200)
        for left, right in make_chain_edges(list(range(15)))
    ]
    pairs = [
        (left + offset, right + offset, score)
        for offset in range(0, 1000, 100)
        for left, right, score in descending_chain
    ]
    walk_spy = Mock(wraps=assignment._walk)
    monkeypatch.setattr(assignment, "_walk", walk_spy)

    assert_same_rows(
        assign_one_to_one(spark.createDataFrame(pairs, PAIRS_SCHEMA), pairs_per_task),
        reference_greedy_matching(pairs),
    )
    assert walk_spy.call_count <= most_passes
