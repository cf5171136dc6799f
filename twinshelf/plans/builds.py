"""End-to-end builds, from raw tables or uploaded files to published marts.

Builds are idempotent: their tables depend only on the inputs and are committed atomically, so an interrupted build can
be rerun. An `encoder` or a category `model` overrides the stored embeddings or LLM responses.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from twinshelf.operators import (
    categories,
    dashboard,
    evaluation,
    match_reports,
    price_reports,
    pricing,
)
from twinshelf.operators.categories import CategoryModel
from twinshelf.operators.embeddings import Encoder, select_valid_vectors
from twinshelf.operators.frames import count_relation_rows, union_by_name
from twinshelf.operators.matching import match_products
from twinshelf.operators.pairs import select_details, with_details
from twinshelf.plans.relations import Relations, open_relations
from twinshelf.plans.steps import (
    read_upload_records,
    load_records,
    publish_products,
    publish_warehouse,
)
from twinshelf.settings import CAPPED_PROFILE, PRODUCT_KEY, WIDE_PROFILE, MatchProfile
from twinshelf.sources import layout
from twinshelf.sources.build import Build
from twinshelf.sources.csv_files import FileNames
from twinshelf.sources.warehouse import Location, Warehouse

TILE_PREFIX = "mart.tile_"
# Dashboard tiles in display order, mapped to the column summed for the item total. None means use the row count.
TILES = {
    "match_statistics": "total_matches",
    "confidence_share": "match_count",
    "similarity_histogram": "match_count",
    "price_position_summary": "product_count",
    "category_competitiveness": "product_count",
    "top_price_gaps": None,
    "category_distribution": "product_count",
    "truth_label_share": "match_count",
}


def build_warehouse_from_files(
    spark: SparkSession,
    data_dir: str,
    upload_dir: str | None = None,
    warehouse: Location = None,
    encoder: Encoder | None = None,
    model: CategoryModel | None = None,
    profile: MatchProfile = WIDE_PROFILE,
    file_kinds: FileNames | None = None,
) -> DataFrame:
    """Ingest uploaded CSV files, publish all warehouse layers, and return the price opportunities."""
    target = Warehouse.at(spark, warehouse)
    build = Build(target, profile)
    raw_tables = load_records(
        read_upload_records(spark, data_dir, upload_dir, file_kinds),
        target,
        build=build,
    )
    return publish_warehouse(
        Relations(spark, data_dir, given=raw_tables), build, encoder, model
    ).read(layout.OPPORTUNITIES)


def publish_layers(
    spark: SparkSession,
    data_dir: str,
    warehouse: Location = None,
    encoder: Encoder | None = None,
    model: CategoryModel | None = None,
    profile: MatchProfile = WIDE_PROFILE,
) -> DataFrame:
    """Publish the raw tables and all derived relations, and return the row count of each stored table."""
    target = Warehouse.at(spark, warehouse)
    build = publish_warehouse(
        Relations(spark, data_dir, target), Build(target, profile), encoder, model
    )
    return count_relation_rows(
        {table: build.read(table) for table in sorted(build.versions)}
    ).select(
        F.upper(F.substring_index("relation_name", ".", 1)).alias("layer"),
        F.substring_index("relation_name", ".", -1).alias("relation_name"),
        "row_count",
    )


def build_capped_analytics(
    spark: SparkSession,
    data_dir: str,
    warehouse: Location = None,
    encoder: Encoder | None = None,
    model: CategoryModel | None = None,
    profile: MatchProfile = CAPPED_PROFILE,
) -> DataFrame:
    """Publish the match, price and validation tables under a stricter profile, and return a one-row summary."""
    target = Warehouse.at(spark, warehouse)
    source = Relations(spark, data_dir, target)
    published, catalog_sizes = publish_products(source, target, encoder, model)
    prices = select_details(
        union_by_name(published[table] for table in layout.STAGED_CATALOGS.values()),
        "price",
    )
    vectors = select_details(
        select_valid_vectors(published[layout.EMBEDDINGS]),
        "name",
        "description",
        "embedding",
    )
    enriched_products = prices.join(vectors.hint("merge"), PRODUCT_KEY)
    matches = pricing.build_priced_match_table(
        match_products(enriched_products, profile, catalog_sizes)
    )
    matches = target.publish(layout.CAPPED_MATCHES, matches)

    categorized = with_details(matches, published[layout.CATEGORIES], "category")
    prices, validation = target.publish_all(
        {
            "analytics.price_intelligence_unpriced": pricing.price_intelligence(
                categorized, keep_unpriced=True
            ),
            "analytics.capped_match_validation": evaluation.validate_matches(
                matches, source.true_pairs
            ),
        }
    ).values()
    precision = target.publish(
        "analytics.precision_by_tier", evaluation.compute_precision_by_tier(validation)
    )
    summary = match_reports.build_executive_summary(
        matches, precision, prices, published[layout.CATEGORIES]
    )
    return target.publish("mart.executive_summary", summary)


def refresh_dashboard(
    spark: SparkSession, data_dir: str, warehouse: Location = None
) -> DataFrame:
    """Publish all eight dashboard tiles from the same matches, and return each tile's row count and item total."""
    source = open_relations(spark, data_dir)
    target = Warehouse.at(spark, warehouse)
    validation, prices = source.validation_and_prices()

    def to_tile_tables(**tiles: DataFrame) -> dict[str, DataFrame]:
        return {TILE_PREFIX + name: df for name, df in tiles.items()}

    published = target.publish_groups(
        lambda: to_tile_tables(**dashboard.breakdowns(validation, prices)),
        lambda: to_tile_tables(
            match_statistics=match_reports.compute_match_statistics(validation)
        ),
        lambda: to_tile_tables(top_price_gaps=price_reports.get_top_price_gaps(prices)),
        lambda: to_tile_tables(
            category_distribution=categories.compute_category_distribution(
                source.categories
            )
        ),
    )
    tile_items = (
        published[TILE_PREFIX + tile].selectExpr(
            f"{tile_no} AS tile_no", f"{count_column or 1} AS items"
        )
        for tile_no, (tile, count_column) in enumerate(TILES.items(), start=1)
    )
    tile_numbers = spark.range(1, len(TILES) + 1, numPartitions=1).select(
        F.col("id").cast("int").alias("tile_no")
    )
    aggregations = F.count("items").alias("row_count"), F.coalesce(
        F.sum("items"), F.lit(0)
    ).alias("item_total")
    tile_name = F.element_at(F.lit(list(TILES)), F.col("tile_no")).alias("tile_name")
    return (
        union_by_name([tile_numbers, *tile_items])
        .groupBy("tile_no", tile_name)
        .agg(*aggregations)
    )
