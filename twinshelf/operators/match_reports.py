"""Reports and summary statistics for the match table."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from twinshelf.functions.ratios import (
    SHARE_PERCENT_TYPE,
    exact_mean,
    from_similarity_units,
    mean_similarity,
    percentage,
    summable_similarity,
)
from twinshelf.functions.text import normalize_text
from twinshelf.operators.distinct_counts import count_products
from twinshelf.operators.frames import cross_join_single_rows
from twinshelf.operators.matching import (
    MATCH_COLUMNS,
    match_sort_order,
    limit_matches_per_product,
    in_tier,
    is_confident,
)
from twinshelf.operators.pairs import is_left, explode_pair_members
from twinshelf.operators.price_reports import cheaper_counts, mean_gap_pct
from twinshelf.session import checkpoint
from twinshelf.settings import HIGH, MEDIUM, PAIR_KEY, PRODUCT_KEY, TIERS

# Histogram bands in ascending order, mapping each label to its exclusive upper bound.
SIMILARITY_BANDS = {
    "0.50-0.59": 0.6,
    "0.60-0.69": 0.7,
    "0.70-0.79": 0.8,
    "0.80-0.89": 0.9,
    "0.90-1.00": None,
}
SHORT_SIMILARITY_BANDS = {
    "< 0.6": 0.6,
    "0.6 - 0.7": 0.7,
    "0.7 - 0.8": 0.8,
    "0.8 - 0.9": 0.9,
    "0.9 - 1.0": None,
}
PRICE_BANDS = {"$0-100": 100, "$100-500": 500, "$500-1000": 1000, "$1000+": None}


def get_top_matches_per_product(matches: DataFrame, limit: int = 3) -> DataFrame:
    """Return the top `limit` matches for each left product."""
    return limit_matches_per_product(matches, limit).select(
        "left_id", "left_name", "right_id", "right_name", *MATCH_COLUMNS
    )


def best_matches(matches: DataFrame, limit: int = 10) -> DataFrame:
    """Return the `limit` most similar pairs across all products."""
    similarity = F.round("semantic_similarity", 4).alias("similarity")
    top_matches = matches.orderBy(*match_sort_order()).limit(limit)
    return top_matches.select(
        "left_id", "left_name", "right_id", "right_name", similarity, "match_confidence"
    )


def top_priced_matches(
    matches: DataFrame, min_similarity: float = 0.8, limit: int = 10
) -> DataFrame:
    """Return the most similar pairs at or above `min_similarity`, including the left product's price."""
    similarity = F.round("semantic_similarity", 3).alias("similarity")
    top_matches = (
        matches.filter(F.col("semantic_similarity") >= min_similarity)
        .orderBy(*match_sort_order())
        .limit(limit)
    )
    return top_matches.select(
        *PAIR_KEY, "left_name", "left_price", similarity, "right_name"
    )


def filter_category_matches(
    matches: DataFrame, category: str, tier: str = HIGH
) -> DataFrame:
    """Return the matches in `tier` whose left product belongs to `category`."""
    filtered = matches.filter(
        in_tier(tier) & (F.col("left_category") == normalize_text(F.lit(category)))
    )
    return filtered.withColumnRenamed("left_category", "category").select(
        *PAIR_KEY,
        "left_name",
        "right_name",
        "category",
        "semantic_similarity",
        "match_rank",
    )


def products_under_price(matches: DataFrame, price_limit: float) -> DataFrame:
    """Return matched left products priced below `price_limit`, deduplicated by keeping each one's top-ranked match."""
    filtered = limit_matches_per_product(matches, 1).filter(
        F.col("left_price") < price_limit
    )
    return filtered.select("left_id", "left_name", "left_price")


def compute_match_statistics(matches: DataFrame) -> DataFrame:
    """Return one row with the match count, distinct product counts, mean similarity and counts per tier."""
    tier_conditions = {
        f"{tier.lower()}_confidence_matches": in_tier(tier) for tier in TIERS
    }
    return count_products(
        matches, [], tier_conditions | {"similarity": summable_similarity()}
    ).select(
        F.col("pairs").alias("total_matches"),
        F.col("left_products").alias("unique_left_products"),
        F.col("right_products").alias("unique_right_products"),
        from_similarity_units(F.try_divide("similarity", "pairs"), 3).alias(
            "avg_similarity"
        ),
        *tier_conditions,
    )


def match_kpis(matches: DataFrame) -> DataFrame:
    """Return one row of KPIs for the match table."""
    return matches.agg(
        F.count("*").alias("total_matches"),
        mean_similarity(3).alias("avg_similarity"),
        F.count_distinct("left_id").alias("unique_products"),
        F.min("semantic_similarity").alias("min_similarity"),
        F.max("semantic_similarity").alias("max_similarity"),
    )


def compute_overall_statistics(listings: DataFrame, matches: DataFrame) -> DataFrame:
    """Return one row with raw catalog sizes, match statistics and the number of matches with comparable prices."""
    is_comparable = (
        is_confident()
        & F.col("left_price").isNotNull()
        & F.col("right_price").isNotNull()
    )
    return cross_join_single_rows(
        listings.agg(
            F.count_if(is_left()).alias("total_left_products"),
            F.count_if(~is_left()).alias("total_right_products"),
        ),
        matches.agg(
            F.count("*").alias("total_matches"),
            F.count_if(in_tier(HIGH)).alias("high_conf_matches"),
            mean_similarity(4).alias("avg_similarity"),
            F.count_if(is_comparable).alias("products_with_price"),
        ),
    )


def build_executive_summary(
    matches: DataFrame, precision: DataFrame, prices: DataFrame, categories: DataFrame
) -> DataFrame:
    """Summarize matches, precision, prices and categories in one row. `avg_precision` weights all tiers equally."""
    column_mapping = {
        f"unique_{side}_products": f"unique_{side}_matched"
        for side in ("left", "right")
    }
    column_mapping |= {
        f"{tier}_confidence_matches": f"{tier}_confidence_count"
        for tier in ("high", "medium", "low")
    }
    return cross_join_single_rows(
        compute_match_statistics(matches).withColumnsRenamed(column_mapping),
        precision.agg(
            exact_mean("precision_pct").cast(SHARE_PERCENT_TYPE).alias("avg_precision")
        ),
        prices.agg(
            F.count("*").alias("products_with_price_intel"),
            mean_gap_pct(),
            *cheaper_counts(),
        ),
        categories.agg(
            F.count_distinct("category").alias("unique_categories"),
            F.count("*").alias("products_categorized"),
        ),
    )


def confidence_share(matches: DataFrame) -> DataFrame:
    """Compute the count and percentage of matches in each confidence tier."""
    counts = matches.agg(
        F.count("*").alias("total"),
        *(F.count_if(in_tier(tier)).alias(tier) for tier in TIERS),
    )
    per_tier = counts.unpivot(
        "total", list(TIERS), "match_confidence", "match_count"
    ).filter(F.col("match_count") > 0)
    return per_tier.withColumn(
        "percentage", percentage(F.col("match_count"), F.col("total"))
    ).drop("total")


def compute_match_rate(matches: DataFrame, products: DataFrame) -> DataFrame:
    """Return one row with the percentage of left products that have a match."""
    counts = cross_join_single_rows(
        products.agg(F.count_if(is_left()).alias("total_products")),
        matches.agg(F.count_distinct("left_id").alias("matched_products")),
    )
    return counts.withColumn(
        "matched_pct", percentage(F.col("matched_products"), F.col("total_products"))
    )


def high_confidence_rate(matches: DataFrame, products: DataFrame) -> DataFrame:
    """Return one row with the percentage of left products that have a HIGH-tier match."""
    column_mapping = {
        "matched_products": "high_matched_products",
        "matched_pct": "high_confidence_pct",
    }
    return compute_match_rate(
        matches.filter(in_tier(HIGH)), products
    ).withColumnsRenamed(column_mapping)


def compute_similarity_histogram(
    matches: DataFrame, bands: dict[str, float | None] = SIMILARITY_BANDS
) -> DataFrame:
    """Count matches per similarity band, highest band first."""
    counts = _count_by_band(
        matches, F.col("semantic_similarity"), bands, "similarity_range"
    )
    return counts.orderBy(F.desc("band")).drop("band")


def price_histogram(
    matches: DataFrame, bands: dict[str, float | None] = PRICE_BANDS
) -> DataFrame:
    """Count matches per `left_price` band, lowest band first."""
    return (
        _count_by_band(matches, F.col("left_price"), bands, "price_range")
        .orderBy("band")
        .drop("band")
    )


def compute_match_quality_by_category(matches: DataFrame) -> DataFrame:
    """Compute match counts and mean similarity per left product category."""
    return matches.groupBy(F.col("left_category").alias("category")).agg(
        F.count("*").alias("match_count"),
        mean_similarity(3).alias("avg_similarity"),
        F.count_if(in_tier(HIGH)).alias("high_conf"),
        F.count_if(in_tier(MEDIUM)).alias("medium_conf"),
    )


def map_cross_retailer_categories(matches: DataFrame) -> DataFrame:
    """Map each left category to the right categories of its confident matches, flagging the most frequent one."""
    category_columns = ["left_category", "right_category"]
    categorized = matches.filter(is_confident()).dropna(subset=category_columns)
    # Categories are free text and can have high cardinality, so join the totals instead of using a window.
    counts = checkpoint(
        categorized.groupBy(*category_columns).agg(F.count("*").alias("pair_count"))
    )
    totals = counts.groupBy("left_category").agg(
        F.sum("pair_count").alias("total"),
        F.min_by(
            "right_category", F.struct(-F.col("pair_count"), "right_category")
        ).alias("main"),
    )
    return counts.join(totals, "left_category").select(
        *category_columns,
        "pair_count",
        percentage(F.col("pair_count"), F.col("total")).alias("share_pct"),
        (F.col("right_category") == F.col("main")).alias("is_main"),
    )


def find_unmatched_products(
    products: DataFrame, vectors: DataFrame, matches: DataFrame
) -> DataFrame:
    """Return categorized products from either retailer that have no confident match, with their highest similarity."""
    match_stats = (
        explode_pair_members(matches, "semantic_similarity", "match_confidence")
        .groupBy(*PRODUCT_KEY)
        .agg(
            F.max("semantic_similarity").alias("best_similarity"),
            F.bool_or(is_confident()).alias("matched"),
        )
    )
    return (
        products.join(
            vectors.select(*PRODUCT_KEY, F.lit(True).alias("has_vector")),
            PRODUCT_KEY,
            "left",
        )
        .join(match_stats, PRODUCT_KEY, "left")
        .fillna(False, ["has_vector", "matched"])
        .filter(~F.col("matched"))
        .select(
            *PRODUCT_KEY,
            "product_name",
            "price_numeric",
            "category",
            "has_vector",
            "best_similarity",
        )
    )


def band_index(value: Column, bands: dict[str, float | None]) -> Column:
    """Return the zero-based index of the band containing `value`."""
    return sum(
        (
            (value >= upper_bound).cast("int")
            for upper_bound in bands.values()
            if upper_bound is not None
        ),
        F.lit(0),
    )


def _count_by_band(
    matches: DataFrame, value: Column, bands: dict[str, float | None], label_column: str
) -> DataFrame:
    band = band_index(value, bands)
    counts = (
        matches.filter(value.isNotNull())
        .groupBy(band.alias("band"))
        .agg(F.count("*").alias("match_count"))
    )
    return counts.select(
        F.get(F.lit(list(bands)), "band").alias(label_column), "match_count", "band"
    )
