"""Match our catalog against multiple competitors at once and rank our prices against their offers."""

from collections.abc import Mapping
from dataclasses import replace
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from twinshelf.functions.prices import price_position, rounded_gap_pct
from twinshelf.operators.frames import union_by_name
from twinshelf.operators.matching import (
    MATCH_COLUMNS,
    rank_and_tier_pairs,
    is_confident,
    score_pairs,
)
from twinshelf.operators.pairs import SideSizes, select_pair_side, select_details
from twinshelf.operators.staging import (
    standardize_listings,
    get_latest_vectors,
    stage_products,
)
from twinshelf.settings import LEFT, PAIR_KEY, PRODUCT_KEY, RIGHT, MatchProfile

DETAIL_COLUMNS = ("name", "price", "competitor", "embedding")


class Competitor(NamedTuple):
    """A raw `catalog` with the `right_products` schema, and its `vectors` (product_id, embedding, created_at)."""

    catalog: DataFrame
    vectors: DataFrame


def match_competitors(
    left_products: DataFrame,
    left_count: int,
    competitors: Mapping[str, Competitor],
    profile: MatchProfile,
) -> DataFrame:
    """Match our staged, embedded products against every competitor, including both sides' names and prices.

    All competitors are staged together and matched in a single join, so our vectors are read only once. Products are
    tagged with their competitor's name to avoid id collisions. Ranks and the cap apply per competitor.
    """
    product_dfs = [left_products.withColumn("competitor", F.lit(None).cast("string"))]
    right_count = 0
    if competitors:
        listings = union_by_name(
            standardize_listings(catalog, name)
            for name, (catalog, _) in competitors.items()
        )
        vectors = union_by_name(
            df.withColumn("source_retailer", F.lit(name))
            for name, (_, df) in competitors.items()
        )
        staged = stage_products(listings).join(
            get_latest_vectors(vectors).hint("merge"), PRODUCT_KEY
        )
        product_dfs.append(
            staged.withColumns(
                {
                    "competitor": F.col("source_retailer"),
                    "source_retailer": F.lit(RIGHT),
                }
            )
        )
        right_count = vectors.count()

    products = union_by_name(select_details(df, *DETAIL_COLUMNS) for df in product_dfs)
    pairs = score_pairs(
        products, SideSizes(left_count, right_count), replace(profile, cap=None)
    )
    matches = rank_and_tier_pairs(
        pairs, profile, right_count, within=("right_competitor",)
    )
    output_columns = (
        *PAIR_KEY,
        "left_name",
        "right_name",
        *MATCH_COLUMNS,
        "left_price",
        "right_price",
    )
    return matches.select(
        F.col("right_competitor").alias("competitor"), *output_columns
    )


def compute_market_positions(left_products: DataFrame, matches: DataFrame) -> DataFrame:
    """Compute the offer count, cheapest offer, median offer price and price position for each staged left product.

    A competitor's offer is its most similar confident match with a positive price. Ties for the cheapest offer are
    broken by competitor name. Our price rank counts only offers strictly below our price.
    """
    offer = F.struct(F.col("right_price").alias("price"), "competitor", "right_id")
    # Each product has at most one offer per competitor, which bounds the size of the collected list.
    offers = (
        matches.filter(is_confident() & (F.col("right_price") > 0))
        .groupBy("left_id", "competitor")
        .agg(F.min_by(offer, "match_rank").alias("offer"))
        .groupBy("left_id")
        .agg(
            F.sort_array(F.collect_list("offer")).alias("offers"),
            F.count("*").alias("offer_count"),
        )
    )
    left_price = F.col("left_price")
    prices = F.col("offers.price")
    cheapest = F.get("offers", 0)
    median_low, median_high = (
        F.get(prices, F.shiftright(F.array_size(prices) - offset, 1))
        for offset in (1, 0)
    )
    rank = 1 + F.array_size(F.filter(prices, lambda price: price < left_price))
    return (
        select_pair_side(select_details(left_products, "price"), LEFT)
        .join(offers, "left_id", "left")
        .select(
            "left_id",
            left_price,
            F.coalesce("offer_count", F.lit(0)).alias("offer_count"),
            cheapest["competitor"].alias("cheapest_competitor"),
            cheapest["right_id"].alias("cheapest_product_id"),
            cheapest["price"].alias("lowest_price"),
            ((median_low + median_high) / 2)
            .cast("decimal(11,3)")
            .alias("median_price"),
            F.when(left_price.isNotNull(), rank).alias("price_rank"),
            rounded_gap_pct(left_price, cheapest["price"]).alias("price_diff_pct"),
            price_position(left_price, cheapest["price"]).alias("price_position"),
        )
    )
