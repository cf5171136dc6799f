"""Reporting jobs for product matches."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from twinshelf.functions.text import normalize_text
from twinshelf.operators import match_reports as reports
from twinshelf.operators.matching import MATCH_COLUMNS
from twinshelf.plans.relations import MatchScope, open_relations
from twinshelf.settings import CAPPED_PROFILE, HIGH, MEDIUM, PAIR_KEY, MatchProfile


def top_matches(spark: SparkSession, data_dir: str, limit: int = 3) -> DataFrame:
    """Return the top `limit` competitor matches for each of our products."""
    matches = open_relations(spark, data_dir).matches("name", best=limit)
    return reports.get_top_matches_per_product(matches, limit).orderBy(
        "left_id", "match_rank"
    )


def best_matches(spark: SparkSession, data_dir: str, limit: int = 10) -> DataFrame:
    """Return the `limit` most similar pairs overall."""
    matches = open_relations(spark, data_dir).matches(
        "name", best=limit, wanted=MatchScope(top=limit)
    )
    return reports.best_matches(matches, limit)


def top_priced_matches(
    spark: SparkSession, data_dir: str, min_similarity: float = 0.8, limit: int = 10
) -> DataFrame:
    """Return the top capped matches at or above `min_similarity`, with our price."""
    match_options = {
        "best": max(limit, 1),
        "min_similarity": min_similarity,
        "wanted": MatchScope(top=limit),
    }
    matches = open_relations(spark, data_dir).matches(
        "name", "price", profile=CAPPED_PROFILE, **match_options
    )
    return reports.top_priced_matches(matches, min_similarity, limit)


def matches_for_product(
    spark: SparkSession, data_dir: str, left_id: int = 123
) -> DataFrame:
    """Return all matches for one of our products, ordered by rank."""
    scope = MatchScope(F.col("product_id") == left_id)
    matches = open_relations(spark, data_dir).matches("name", ranked=True, wanted=scope)
    return matches.select(*PAIR_KEY, "left_name", "right_name", *MATCH_COLUMNS).orderBy(
        "match_rank"
    )


def category_matches(
    spark: SparkSession, data_dir: str, category: str = "Electronics", tier: str = HIGH
) -> DataFrame:
    """Return the matches in the given confidence tier for our products in `category`."""
    scope = MatchScope(F.col("category") == normalize_text(F.lit(category)))
    matches = open_relations(spark, data_dir).matches(
        "name", "category", ranked=True, down_to=tier, wanted=scope
    )
    return reports.filter_category_matches(matches, category, tier)


def products_under_price(
    spark: SparkSession, data_dir: str, limit: float = 500
) -> DataFrame:
    """Return our products that have a capped match and cost less than `limit`."""
    scope = MatchScope(F.col("price_numeric") < limit)
    matches = open_relations(spark, data_dir).matches(
        "name", "price", profile=CAPPED_PROFILE, best=1, wanted=scope
    )
    return reports.products_under_price(matches, limit)


def unmatched_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find assortment gaps: products in either catalog without a confident match in the other."""
    source = open_relations(spark, data_dir)
    return reports.find_unmatched_products(
        source.categorized, source.vectors, source.matches()
    )


def overall_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a one-row summary of catalog sizes, match count and priced match count."""
    source = open_relations(spark, data_dir)
    return reports.compute_overall_statistics(source.listings, source.matches("price"))


def match_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a one-row summary of the match table's size, product coverage and tier counts."""
    return reports.compute_match_statistics(open_relations(spark, data_dir).matches())


def match_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the KPIs for the capped match table."""
    return reports.match_kpis(
        open_relations(spark, data_dir).matches(profile=CAPPED_PROFILE)
    )


def confidence_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the distribution of matches across confidence tiers."""
    return reports.confidence_share(open_relations(spark, data_dir).matches())


def high_confidence_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the percentage of our products with a HIGH confidence match."""
    source = open_relations(spark, data_dir)
    return reports.high_confidence_rate(
        source.matches(down_to=HIGH, best=1), source.products
    )


def similarity_histogram(
    spark: SparkSession,
    data_dir: str,
    bands: dict[str, float | None] = reports.SIMILARITY_BANDS,
    profile: MatchProfile | None = None,
) -> DataFrame:
    """Count matches per similarity band, optionally under a stricter `profile`.

    `operators.match_reports` provides two label sets: `SIMILARITY_BANDS` and `SHORT_SIMILARITY_BANDS`.
    """
    return reports.compute_similarity_histogram(
        open_relations(spark, data_dir).matches(profile=profile), bands
    )


def price_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the capped matches in each of four price bands, based on our price."""
    return reports.price_histogram(
        open_relations(spark, data_dir).matches("price", profile=CAPPED_PROFILE)
    )


def match_quality_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize match count and quality for each of our product categories."""
    return reports.compute_match_quality_by_category(
        open_relations(spark, data_dir).matches("category")
    )


def cross_retailer_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map our categories to the competitor's using matches of at least MEDIUM confidence."""
    return reports.map_cross_retailer_categories(
        open_relations(spark, data_dir).matches("category", down_to=MEDIUM)
    )
