"""Tests for each job family and natural-language queries, using hand-computed results for the small shop dataset."""

from decimal import Decimal

import pytest
from tests.small_shop import write_small_shop_tables
from tests.support import assert_same_rows, day
from twinshelf.operators.match_reports import SHORT_SIMILARITY_BANDS
from twinshelf.plans import builds, match_reports
from twinshelf.plans.directory import get_jobs

# Maps each question to the leading columns of its expected result.
EXPECTED_ANSWERS = {
    "How many products do we have?": [(4,)],
    "How many products does the competitor have in Electronics?": [(3,)],
    "How many products are in Electronics and Automotive?": [(7,)],
    "How many products have matches?": [(3,)],
    "How many competitor products have a high confidence match?": [(3,)],
    "What percentage of our products in Electronics have a low confidence match?": [
        (2, 1, 50)
    ],
    "Which of our products have no match?": [("LEFT", 4)],
    "Count the matches with high or medium confidence": [(4,)],
    "How many matches have a similarity between 0.6 and 0.8?": [(2,)],
    "What is the highest price by category?": [
        ("ELECTRONICS", 5, 260),
        ("TOYS & GAMES", 2, 50),
        ("AUTOMOTIVE", 2, None),
    ],
    "Lowest product price per retailer": [("LEFT", 4, 10), ("RIGHT", 5, 50)],
    "What is the total price gap by category": [("ELECTRONICS", 3, 42)],
    "What is the smallest price gap?": [(3, 2)],
    "Which two matches have the lowest similarity?": [(2, 14), (1, 12)],
    "Show matches with right price under $100": [(1, 11), (2, 14)],
    "Show matches with a competitiveness score above 40": [(1, 11), (1, 12)],
    "Show matches of rank 1 with similarity below 0.99": [(2, 13)],
    "List matches whose prices differ by more than $19.99 either way": [
        (1, 11),
        (2, 13),
    ],
    "List the matches of competitor product 14": [(2, 14)],
    "Which of our products cost more than $100 and less than $500?": [("LEFT", 2)],
    'Which competitor products have "usb-c" in the name?': [("RIGHT", 12)],
    'Show matches with "two" in the left name': [(2, 13), (2, 14)],
    "Find USB-C cable": [("LEFT", 1), ("RIGHT", 12)],
    "Find two way radio": [("LEFT", 2)],
}


def assert_same_values(actual_df, expected_rows):
    def normalize_numbers(rows):
        return [
            [
                float(value) if isinstance(value, int | Decimal) else value
                for value in row
            ]
            for row in rows
        ]

    assert_same_rows(
        normalize_numbers(actual_df.collect()), normalize_numbers(expected_rows)
    )


@pytest.fixture(scope="module")
def shop(tmp_path_factory) -> str:
    return write_small_shop_tables(tmp_path_factory.mktemp("shop"))


@pytest.fixture(scope="module")
def published(spark, shop, tmp_path_factory) -> str:
    warehouse_dir = str(tmp_path_factory.mktemp("published"))
    builds.publish_layers(spark, shop, warehouse=warehouse_dir)
    return warehouse_dir


def test_similarity_histogram_with_short_labels(spark, published):
    histogram_df = match_reports.similarity_histogram(
        spark, published, SHORT_SIMILARITY_BANDS
    )
    assert histogram_df.collect() == [
        ("0.9 - 1.0", 3),
        ("0.8 - 0.9", 1),
        ("0.6 - 0.7", 1),
    ]


def test_price_index_uses_geometric_mean_and_forward_fills(spark, shop):
    trends_df = (
        get_jobs()["category_price_trends"](spark, shop)
        .filter("category = 'ELECTRONICS'")
        .drop("category")
    )
    day_1 = day(1).date()
    day_2 = day(2).date()
    right_price_index = 100 * 0.5 ** (1 / 3)
    expected = [(day_1, "LEFT", 2, 100, 0, 0), (day_2, "LEFT", 2, 50, 0, 1)]
    assert_same_values(
        trends_df,
        expected
        + [(date, "RIGHT", 3, right_price_index, 0, 1) for date in (day_1, day_2)],
    )
