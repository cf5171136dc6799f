"""Detail and summary reports on price intelligence. Row counts such as `product_count` count pairs, not products."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from twinshelf.functions.ratios import (
    GAP_PERCENT_TYPE,
    MONEY_TYPE,
    SHARE_PERCENT_TYPE,
    exact_mean,
    from_similarity_units,
    summable_similarity,
)
from twinshelf.operators.distinct_counts import count_products
from twinshelf.operators.frames import get_top_n_per_key
from twinshelf.operators.pricing import GAP_COLUMNS
from twinshelf.settings import (
    LEFT,
    LEFT_CHEAPER,
    PAIR_KEY,
    PARITY,
    RIGHT,
    RIGHT_CHEAPER,
)

LISTED_COLUMNS = [
    *PAIR_KEY,
    "left_name",
    "right_name",
    "product_category",
    *GAP_COLUMNS,
]
MEAN_TYPES = {
    "left_price": MONEY_TYPE,
    "right_price": MONEY_TYPE,
    "price_diff_pct": GAP_PERCENT_TYPE,
}


def in_position(position: str) -> Column:
    """Return whether a pair has the given price position."""
    return F.col("price_position") == position


def mean_gap_pct() -> Column:
    """Return the mean of the rounded price gap percentages, to 2 decimal places."""
    return (
        exact_mean("price_diff_pct").cast(GAP_PERCENT_TYPE).alias("avg_price_diff_pct")
    )


def mean_prices() -> list[Column]:
    """Return the means of both prices and of the rounded price gap percentages, to 2 decimal places."""
    return [
        exact_mean(name).cast(data_type).alias(f"avg_{name}")
        for name, data_type in MEAN_TYPES.items()
    ]


def cheaper_counts() -> list[Column]:
    """Return aggregate expressions that count the pairs where each retailer is cheaper."""
    return [
        F.count_if(in_position(RIGHT_CHEAPER)).alias("right_cheaper_count"),
        F.count_if(in_position(LEFT_CHEAPER)).alias("left_cheaper_count"),
    ]


def find_price_opportunities(prices: DataFrame, min_pct: float = 10) -> DataFrame:
    """Return pairs where the competitor is more than `min_pct` percent cheaper."""
    undercut_pairs = prices.filter(
        in_position(RIGHT_CHEAPER) & (F.abs("price_diff_pct") > min_pct)
    )
    return undercut_pairs.select(
        *LISTED_COLUMNS, "price_position", "semantic_similarity", "match_confidence"
    )


def find_deep_discounts(prices: DataFrame, min_pct: float = 15) -> DataFrame:
    """Return pairs where our price is positive and the competitor is more than `min_pct` percent cheaper."""
    return prices.filter(
        in_position(RIGHT_CHEAPER) & (F.col("price_diff_pct") < -min_pct)
    ).select(*LISTED_COLUMNS)


def parity_products(prices: DataFrame) -> DataFrame:
    """Return pairs where both retailers charge approximately the same price."""
    return prices.filter(in_position(PARITY)).select(*LISTED_COLUMNS)


def find_large_price_gaps(prices: DataFrame, min_amount: float = 50) -> DataFrame:
    """Return pairs whose absolute price difference exceeds `min_amount`."""
    return prices.filter(F.abs("price_difference") > min_amount).select(
        *LISTED_COLUMNS, "price_position"
    )


def get_top_price_gaps(prices: DataFrame, limit: int = 20) -> DataFrame:
    """Return the top `limit` pairs by absolute percentage price gap."""
    report = prices.select(*LISTED_COLUMNS, "price_position")
    return report.orderBy(F.abs("price_diff_pct").desc_nulls_last(), *PAIR_KEY).limit(
        limit
    )


def top_undercuts(prices: DataFrame, limit: int = 5) -> DataFrame:
    """Return the competitor's largest undercuts, ranked separately by percentage and by amount."""
    ranking_metrics = F.create_map(
        F.lit("percent"),
        F.abs("price_diff_pct"),
        F.lit("amount"),
        F.abs("price_difference"),
    )
    columns = [
        *PAIR_KEY,
        "left_name",
        "right_name",
        "price_difference",
        "price_diff_pct",
    ]
    undercuts = prices.filter(in_position(RIGHT_CHEAPER)).select(
        F.explode(ranking_metrics).alias("ranked_by", "size"), *columns
    )
    sort_order = [F.col("size").desc_nulls_last(), F.col("left_id"), F.col("right_id")]
    return get_top_n_per_key(
        undercuts, ["ranked_by"], sort_order, limit, "place"
    ).select("ranked_by", "place", *columns)


def price_insights_summary(prices: DataFrame) -> DataFrame:
    """Aggregate prices, price gaps and competitiveness by category and price position."""
    # Scores are quotients limited to 13 decimal places. Round their mean to 11 places first so that this precision
    # loss does not shift exact halfway values in the final rounding.
    mean_score = F.round(
        exact_mean(F.col("competitiveness_score").cast("decimal(16,13)")), 11
    )
    return prices.groupBy("product_category", "price_position").agg(
        F.count("*").alias("product_count"),
        *mean_prices(),
        mean_score.cast(SHARE_PERCENT_TYPE).alias("avg_competitiveness"),
        F.min("left_price").alias("min_left_price"),
        F.max("left_price").alias("max_left_price"),
        F.min("right_price").alias("min_right_price"),
        F.max("right_price").alias("max_right_price"),
    )


def summarize_categories(prices: DataFrame) -> DataFrame:
    """Aggregate matched product counts, similarity, prices and price position counts by category."""
    positions = {
        "right_cheaper_count": RIGHT_CHEAPER,
        "left_cheaper_count": LEFT_CHEAPER,
        "price_parity_count": PARITY,
    }
    measures = {name: in_position(position) for name, position in positions.items()}
    measures |= {name: F.col(name) for name in MEAN_TYPES} | {
        f"{name}_count": F.isnotnull(name) for name in MEAN_TYPES
    }
    return count_products(
        prices, ["product_category"], measures | {"similarity": summable_similarity()}
    ).select(
        "product_category",
        F.col("left_products").alias("left_product_count"),
        F.col("right_products").alias("right_product_count"),
        F.col("pairs").alias("total_matches"),
        from_similarity_units(F.try_divide("similarity", "pairs"), 3).alias(
            "avg_similarity"
        ),
        *(
            F.try_divide(name, f"{name}_count").cast(data_type).alias(f"avg_{name}")
            for name, data_type in MEAN_TYPES.items()
        ),
        *positions,
    )


def summarize_price_positions(prices: DataFrame) -> DataFrame:
    """Aggregate pair counts and mean prices by price position."""
    return prices.groupBy("price_position").agg(
        F.count("*").alias("product_count"), *mean_prices()
    )


def compute_category_competitiveness(prices: DataFrame) -> DataFrame:
    """Compute mean prices and how often each retailer is cheaper, by category."""
    return prices.groupBy("product_category").agg(
        F.count("*").alias("product_count"), *mean_prices(), *cheaper_counts()
    )


def cheaper_retailer(prices: DataFrame) -> DataFrame:
    """Return a single row identifying the retailer that is cheaper on more pairs."""
    counts = prices.agg(
        *cheaper_counts(), F.count_if(in_position(PARITY)).alias("parity_count")
    )
    left_count = F.col("left_cheaper_count")
    right_count = F.col("right_cheaper_count")
    cheaper_retailer = (
        F.when(left_count > right_count, LEFT)
        .when(right_count > left_count, RIGHT)
        .otherwise("TIE")
    )
    return counts.select(
        left_count,
        right_count,
        "parity_count",
        cheaper_retailer.alias("cheaper_retailer"),
    )
