"""Price comparisons on matched pairs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from twinshelf.functions.prices import (
    competitiveness_score,
    price_position,
    rounded_gap_pct,
)
from twinshelf.operators.matching import (
    MATCH_COLUMNS,
    MATCH_TABLE_COLUMNS,
    is_confident,
)
from twinshelf.settings import NO_PRICE, PAIR_KEY

UNCATEGORIZED = "Uncategorized"

GAP_COLUMNS = ["left_price", "right_price", "price_difference", "price_diff_pct"]
PRICE_INTELLIGENCE_COLUMNS = [
    *PAIR_KEY,
    "left_name",
    "right_name",
    *MATCH_COLUMNS,
    "left_price",
    "right_price",
    "left_category",
    "right_category",
    "price_difference",
    "price_diff_pct",
    "price_position",
    "competitiveness_score",
    "product_category",
]


def compare_prices(pairs: DataFrame) -> DataFrame:
    """Add the price position and the gap between `left_price` and `right_price` as an amount and a percentage."""
    left_price = F.col("left_price")
    right_price = F.col("right_price")
    return pairs.withColumns(
        {
            "price_difference": right_price - left_price,
            "price_diff_pct": rounded_gap_pct(left_price, right_price),
            "price_position": price_position(left_price, right_price),
        }
    )


def build_priced_match_table(matches: DataFrame) -> DataFrame:
    """Build the match table with price comparisons.

    The table is user-facing, so `price_diff_pct` is null unless `left_price` is positive.
    """
    display_pct = F.when(F.col("left_price") > 0, F.col("price_diff_pct"))
    priced_matches = compare_prices(matches).withColumn("price_diff_pct", display_pct)
    return priced_matches.select(
        *MATCH_TABLE_COLUMNS,
        *GAP_COLUMNS,
        "price_position",
        F.localtimestamp().alias("created_at")
    )


def price_intelligence(matches: DataFrame, keep_unpriced: bool = False) -> DataFrame:
    """Compute the price gap, price position and competitiveness score for each confident match.

    Matches missing either price are dropped unless `keep_unpriced` is set. If the input has categories,
    `product_category` is set to our category, falling back to the competitor's.
    """
    score = competitiveness_score(F.col("left_price"), F.col("right_price"))
    comparisons = compare_prices(matches.filter(is_confident())).withColumn(
        "competitiveness_score", score
    )
    if not keep_unpriced:
        comparisons = comparisons.filter(F.col("price_position") != NO_PRICE)
    if "left_category" in matches.columns:
        category = F.coalesce("left_category", "right_category", F.lit(UNCATEGORIZED))
        comparisons = comparisons.withColumn("product_category", category)
    return comparisons.select(
        *(name for name in PRICE_INTELLIGENCE_COLUMNS if name in comparisons.columns)
    )
