"""Batch jobs over the listing updates."""

from pyspark.sql import DataFrame, SparkSession

from twinshelf.operators import episodes, updates
from twinshelf.plans.relations import Relations
from twinshelf.sources import layout
from twinshelf.sources.tables import read_table
from twinshelf.sources.warehouse import Location, Warehouse


def merge_listing_updates(
    spark: SparkSession, data_dir: str, warehouse: Location = None
) -> DataFrame:
    """Upsert the listing updates into the current catalog, initializing it from the staged catalogs if needed."""
    source = Relations(spark, data_dir)
    target = Warehouse.at(spark, warehouse)
    if not target.has(layout.CURRENT_CATALOG):
        target.publish(
            layout.CURRENT_CATALOG, updates.build_initial_catalog(source.products)
        )
    changes = updates.get_catalog_upserts(
        target.read(layout.CURRENT_CATALOG), source.table("listing_updates")
    )
    target.upsert(layout.CURRENT_CATALOG, changes)
    return target.read(layout.CURRENT_CATALOG)


def price_change_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each product's history of price periods from the listing updates."""
    return updates.build_price_change_history(
        read_table(spark, data_dir, "listing_updates")
    )


def daily_price_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily counts of the confirmed pairs for which each retailer was cheaper."""
    source = Relations(spark, data_dir)
    return updates.compute_daily_price_positions(
        source.products, source.table("listing_updates"), source.true_pairs
    )


def undercut_episodes(
    spark: SparkSession, data_dir: str, min_pct: float = 10
) -> DataFrame:
    """Find each period when the competitor undercut a confirmed pair, with its duration, price gap and who ended it."""
    source = Relations(spark, data_dir)
    return episodes.find_undercut_episodes(
        source.products, source.table("listing_updates"), source.true_pairs, min_pct
    )


def category_price_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a daily price index per retailer and category, using the loaded catalog as the baseline."""
    source = Relations(spark, data_dir)
    return updates.category_price_trends(
        source.categorized, source.table("listing_updates")
    )


def approx_manufacturer_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the competitor's update feed by manufacturer, with approximate product counts and price percentiles."""
    return updates.profile_manufacturer_prices(
        read_table(spark, data_dir, "listing_updates")
    )
