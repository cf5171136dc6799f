"""Tests for multi-competitor comparison, undercut episodes and tier calibration.

Inputs are synthetic and expected results are computed by hand.
"""

from decimal import Decimal

import pytest
from tests.support import assert_same_rows, vector_at_angle, day, write_tables
from twinshelf.operators.calibration import calibrate_tier_cutoffs
from twinshelf.operators.episodes import find_undercut_episodes
from twinshelf.plans import market
from twinshelf.settings import PAIR_KEY
from twinshelf.sources import layout


def rival(folder, *products):
    """Write a competitor's input tables from (product ID, price, vector plane, vector angle) rows."""
    return write_tables(
        folder,
        right_products=[
            (product_id, "theirs", None, None, price, day(0))
            for product_id, price, *_ in products
        ],
        product_vectors=[
            (product_id, "RIGHT", vector_at_angle(angle, plane), day(0))
            for product_id, _, plane, angle in products
        ],
    )


def test_competitors_with_overlapping_ids_each_contribute_one_offer(
    spark, tmp_path, warehouse
):
    catalog_dir = write_tables(
        tmp_path / "ours",
        left_products=[
            (product_id, "ours", None, price, day(0))
            for product_id, price in ((1, "100"), (2, None), (3, "5"))
        ],
        product_vectors=[
            (product_id, "LEFT", vector_at_angle(0, product_id), day(0))
            for product_id in (1, 2, 3)
        ],
    )
    competitors = {
        # The best match has no positive price, and the second-best match is not the cheapest.
        "Zed": rival(
            tmp_path / "z",
            (7, "0", 1, 0),
            (8, "80", 1, 10),
            (9, "1", 1, 20),
            (1, "3", 2, 0),
        ),
        "Abe": rival(
            tmp_path / "a", (8, "500", 1, 5), (7, "80", 1, 5), (9, "1", 3, 50)
        ),
        "LEFT": rival(tmp_path / "l", (1, "100.01", 1, 0)),
        "Moe": rival(tmp_path / "m", (7, "130", 1, 40)),
    }
    assert_same_rows(
        market.compare_competitors(
            spark, catalog_dir, competitors, warehouse=warehouse
        ).orderBy("left_id"),
        [
            (1, 100, 4, "Abe", 7, 80, Decimal("90.005"), 3, -20, "RIGHT is Cheaper"),
            (2, None, 1, "Zed", 1, 3, 3, None, None, "No Price Data"),
            (3, 5, 0, None, None, None, None, None, None, "No Price Data"),
        ],
        ordered=True,
    )
    ranks = spark.sql(
        f"SELECT competitor, match_rank FROM {layout.COMPETITOR_MATCHES} WHERE right_id = 8"
    )
    assert_same_rows(ranks, [("Zed", 2), ("Abe", 2)])

    market.compare_competitors(spark, catalog_dir, {}, warehouse=warehouse)
    assert spark.table(layout.COMPETITOR_MATCHES).isEmpty()
    assert spark.table(layout.MARKET_POSITIONS).filter("offer_count = 0").count() == 3


def test_cutoff_maximizes_true_positives_above_precision_target_across_slices(spark):
    # True/false match labels per category, with similarity decreasing from 0.95 in steps of 0.05.
    labels_by_category = {"A": "TTFTFF", None: "FTT", "B": "FF"}
    rows = [
        (left_id, position, round(0.95 - 0.05 * position, 2), category)
        for left_id, (category, labels) in enumerate(labels_by_category.items())
        for position in range(len(labels))
    ]
    confirmed_pairs = [
        row[:2] for row in rows if labels_by_category[row[3]][row[1]] == "T"
    ] * 2 + [(2, 99)]
    unlabeled_rows = [(9, 0, 0.99, "A"), (10, 0, 0.99, "C")]
    matches = spark.createDataFrame(
        rows + unlabeled_rows, [*PAIR_KEY, "semantic_similarity", "known_category"]
    )
    true_pairs = spark.createDataFrame(confirmed_pairs, PAIR_KEY)

    cutoffs = calibrate_tier_cutoffs(
        matches, true_pairs, high_precision=90, medium_precision=50, rows_per_slice=2
    )
    assert_same_rows(
        cutoffs,
        [("A", 0.9, 0.8, 6, 3), (None, None, 0.85, 3, 2), ("B", None, None, 2, 0)],
    )
    with pytest.raises(ValueError, match="percentages"):
        calibrate_tier_cutoffs(matches, true_pairs, 101, 50)
