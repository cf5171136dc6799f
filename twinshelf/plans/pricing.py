"""Price intelligence and price reporting jobs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from twinshelf.operators import price_reports as reports
from twinshelf.operators import pricing
from twinshelf.plans.relations import MatchScope, has_price, open_relations
from twinshelf.session import checkpoint
from twinshelf.settings import CAPPED_PROFILE, MEDIUM, PAIR_KEY
from twinshelf.sources import layout
from twinshelf.sources.warehouse import Location, Warehouse


def price_intelligence(
    spark: SparkSession, data_dir: str, warehouse: Location = None
) -> DataFrame:
    """Publish the price gap, position, competitiveness score and category for every confident match with both prices."""
    source = open_relations(spark, data_dir)
    matches = source.matches(
        "name",
        "price",
        "category",
        ranked=True,
        down_to=MEDIUM,
        wanted=MatchScope(has_price()),
    )
    return Warehouse.at(spark, warehouse).publish(
        layout.PRICE_INTELLIGENCE, pricing.price_intelligence(matches)
    )


def price_intelligence_unpriced(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare prices for the confident capped matches, including pairs with a missing price."""
    matches = open_relations(spark, data_dir).matches(
        "name", "price", "category", profile=CAPPED_PROFILE, down_to=MEDIUM
    )
    return pricing.price_intelligence(matches, keep_unpriced=True)


def price_opportunities(
    spark: SparkSession, data_dir: str, min_pct: float = 10, warehouse: Location = None
) -> DataFrame:
    """Publish repricing opportunities where the competitor is over `min_pct` percent cheaper; return largest gap first."""
    opportunities = reports.find_price_opportunities(
        open_relations(spark, data_dir).prices("name", "category"), min_pct
    )
    published = Warehouse.at(spark, warehouse).publish(
        layout.OPPORTUNITIES, opportunities
    )
    return published.orderBy(F.abs("price_difference").desc(), *PAIR_KEY)


def deep_discounts(
    spark: SparkSession, data_dir: str, min_pct: float = 15
) -> DataFrame:
    """Return the matches where the competitor is over `min_pct` percent cheaper, largest discount first."""
    discounts = reports.find_deep_discounts(
        open_relations(spark, data_dir).prices("name", "category"), min_pct
    )
    # Checkpoint first: orderBy samples its input for range partitioning, which would run the matching twice.
    return checkpoint(discounts).orderBy("price_diff_pct", *PAIR_KEY)


def parity_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the matches at price parity, where both retailers charge about the same."""
    return reports.parity_products(
        open_relations(spark, data_dir).prices("name", "category")
    )


def large_price_gaps(
    spark: SparkSession, data_dir: str, min_amount: float = 50
) -> DataFrame:
    """Return the matches whose prices differ by more than `min_amount`."""
    return reports.find_large_price_gaps(
        open_relations(spark, data_dir).prices("name", "category"), min_amount
    )


def top_price_gaps(spark: SparkSession, data_dir: str, limit: int = 20) -> DataFrame:
    """Return the matches with the largest absolute percentage price gap."""
    return reports.get_top_price_gaps(
        open_relations(spark, data_dir).prices("name", "category"), limit
    )


def top_undercuts(spark: SparkSession, data_dir: str, limit: int = 5) -> DataFrame:
    """Return the competitor's largest undercuts, ranked separately by percentage and by amount."""
    return reports.top_undercuts(open_relations(spark, data_dir).prices("name"), limit)


def price_insights_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize prices, gaps and competitiveness by category and price position."""
    return reports.price_insights_summary(
        open_relations(spark, data_dir).prices("category")
    )


def category_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize matched products, similarity, prices and which retailer is cheaper for each category."""
    return reports.summarize_categories(
        open_relations(spark, data_dir).prices("category")
    )


def category_competitiveness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean prices and how often each retailer is cheaper, per category."""
    return reports.compute_category_competitiveness(
        open_relations(spark, data_dir).prices("category")
    )


def price_position_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the match count and mean prices for each price position."""
    return reports.summarize_price_positions(open_relations(spark, data_dir).prices())


def cheaper_retailer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Determine which retailer is cheaper on more matches."""
    return reports.cheaper_retailer(open_relations(spark, data_dir).prices())
