"""Tests for candidate generation by name and price, checked against a brute-force Python reference."""

import random
from collections import Counter
from fractions import Fraction
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.support import day, write_tables
from twinshelf.operators.pairs import salt_buckets
from twinshelf.plans.relations import Relations


def levenshtein(a: str, b: str) -> int:
    costs = list(range(len(b) + 1))
    for char_a in a:
        diagonal, costs[0] = costs[0], costs[0] + 1
        for j, char_b in enumerate(b, start=1):
            diagonal, costs[j] = costs[j], min(
                diagonal + (char_a != char_b), costs[j] + 1, costs[j - 1] + 1
            )
    return costs[-1]


def jaccard(a: str | None, b: str | None) -> float:
    words_a, words_b = (set((text or "").upper().split()) for text in (a, b))
    return len(words_a & words_b) / (len(words_a | words_b) or 1)


@pytest.fixture(scope="module")
def products(spark, tmp_path_factory):
    """Generate products with names of 1 to 40 words from a small vocabulary. A third are duplicates."""
    rng = random.Random(4)
    prices = [
        None,
        "0",
        "-5",
        "5",
        "-90",
        "90",
        "110",
        "109.99",
        ".09",
        ".11",
        ".10",
        "81818181.81",
        "99999999.99",
    ]

    def make_listing(product_id: int) -> tuple[str, str | None, str | None]:
        if product_id % 3 == 0:
            return "w1 w2 w3", "copy", "90"
        words = (
            rng.sample(range(60), 40)
            if product_id % 17 == 0
            else rng.choices(range(14), k=product_id % 7 + 1)
        )
        name = "".join(
            f"w{word}{rng.choice([' '] * 6 + ['  ', chr(9), chr(0xA0)])}"
            for word in words
        )
        price = rng.choice([*prices, *(f"{rng.uniform(-20, 130):.2f}" for _ in prices)])
        return name, rng.choice([None, "a b", "B c"]), price

    left_rows = [
        (product_id, *make_listing(product_id), day(0)) for product_id in range(80)
    ]
    right_rows = [
        (
            product_id,
            *make_listing(product_id)[:2],
            None,
            make_listing(product_id)[2],
            day(0),
        )
        for product_id in range(80)
    ]
    folder = write_tables(
        tmp_path_factory.mktemp("names"),
        left_products=left_rows,
        right_products=right_rows,
    )
    return Relations(spark, folder).products


@pytest.fixture(scope="module")
def all_pairs(products) -> list[dict]:
    rows = products.collect()
    pairs = []
    for a, b in product(
        *(
            [row for row in rows if row.source_retailer == side]
            for side in ("LEFT", "RIGHT")
        )
    ):
        has_prices = None not in (a.price_numeric, b.price_numeric)
        price_gap = abs(a.price_numeric - b.price_numeric) if has_prices else None
        price_sum = Fraction(a.price_numeric + b.price_numeric) if has_prices else 0
        gap_pct = 200 * Fraction(price_gap) / price_sum if price_sum else None
        name_jaccard = jaccard(a.product_name, b.product_name)
        token_overlap = len(set(a.name_tokens) & set(b.name_tokens))
        scores = (
            name_jaccard,
            jaccard(a.description, b.description),
            levenshtein(a.product_name, b.product_name),
        )
        pairs.append(
            {
                "row": (
                    a.product_id,
                    b.product_id,
                    *scores,
                    token_overlap,
                    price_gap,
                    None if gap_pct is None else float(gap_pct),
                ),
                "by_name": name_jaccard > 0.3 or token_overlap >= 2,
                "by_price": gap_pct is not None and gap_pct < 20,
            }
        )
    return pairs


def assert_high_recall(actual: list[tuple], exact: set[tuple]) -> None:
    assert len(actual) == len(set(actual))
    assert {pair for pair in exact if pair[2] == 1} <= set(actual) <= exact
    similar_pairs = {pair for pair in exact if 0.5 <= pair[2] < 1}
    assert len(similar_pairs.intersection(actual)) >= 0.9 * len(similar_pairs) > 20


def test_salting_splits_skewed_bucket_into_small_cells(spark):
    retailer = (
        F.when(F.col("id") % 2 == 0, "LEFT").otherwise("RIGHT").alias("source_retailer")
    )
    buckets = F.array("id", F.lit(0)).alias("buckets")
    products = spark.range(1, 1201).select(
        retailer, F.col("id").alias("product_id"), buckets
    )
    cell_sizes = Counter(
        (row.bucket, row.cell) for row in salt_buckets(products, 100).collect()
    )
    assert len(cell_sizes) == 36 and max(cell_sizes.values()) < 260
