"""Price comparison across multiple competitors."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from twinshelf.operators.market import (
    Competitor,
    compute_market_positions,
    match_competitors,
)
from twinshelf.operators.pairs import is_left
from twinshelf.plans.relations import open_relations
from twinshelf.session import checkpoint
from twinshelf.settings import RIGHT, WIDE_PROFILE, MatchProfile
from twinshelf.sources import layout
from twinshelf.sources.tables import read_table
from twinshelf.sources.warehouse import Location, Warehouse


def compare_competitors(
    spark: SparkSession,
    data_dir: str,
    competitors: dict[str, Competitor | str],
    profile: MatchProfile = WIDE_PROFILE,
    warehouse: Location = None,
) -> DataFrame:
    """Match our catalog against any number of competitors, and report the cheapest retailer and our price position.

    `competitors` maps each name to a `Competitor` or to a directory containing `right_products` and `product_vectors`.
    Overwrites `analytics.competitor_matches` and `mart.market_positions` together with the matches and the result.
    """
    source = open_relations(spark, data_dir)
    left_products = source.products.filter(is_left())
    catalogs = {
        name: _read_competitor(spark, spec) if isinstance(spec, str) else spec
        for name, spec in competitors.items()
    }
    matches = checkpoint(
        match_competitors(
            source.with_vectors(left_products), left_products.count(), catalogs, profile
        )
    )
    tables = {
        layout.COMPETITOR_MATCHES: matches,
        layout.MARKET_POSITIONS: compute_market_positions(left_products, matches),
    }
    return Warehouse.at(spark, warehouse).publish_all(tables)[layout.MARKET_POSITIONS]


def _read_competitor(spark: SparkSession, folder: str) -> Competitor:
    vectors = read_table(spark, folder, "product_vectors").filter(
        F.col("source_retailer") == RIGHT
    )
    return Competitor(read_table(spark, folder, "right_products"), vectors)
