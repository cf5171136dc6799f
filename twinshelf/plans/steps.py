"""Pipeline steps shared by several jobs."""

import logging

from pyspark.sql import DataFrame, SparkSession

from twinshelf.operators import (
    categories,
    evaluation,
    match_reports,
    price_reports,
    pricing,
)
from twinshelf.operators.categories import CategoryModel
from twinshelf.operators.embeddings import (
    Encoder,
    build_embedding_table,
    encode_products,
    select_valid_vectors,
)
from twinshelf.operators.frames import union_by_name
from twinshelf.operators.matching import MATCH_TABLE_COLUMNS, match_products
from twinshelf.operators.pairs import SideSizes, select_details, with_details
from twinshelf.plans.relations import (
    RAW_TABLES,
    PublishedRelations,
    Relations,
    build_staged_catalog,
)
from twinshelf.session import cached, run_concurrently
from twinshelf.sources import layout
from twinshelf.sources.build import Build
from twinshelf.sources.csv_files import FileNames, read_csv_records
from twinshelf.sources.csv_records import (
    FILE_KINDS,
    FileKind,
    check_records,
    raw_tables,
)
from twinshelf.sources.tables import read_table
from twinshelf.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


def read_upload_records(
    spark: SparkSession,
    data_dir: str,
    upload_dir: str | None,
    file_kinds: FileNames | None,
) -> DataFrame:
    """Read records from the CSV files in `upload_dir` if it is set, otherwise from the `upload_records` table."""
    if upload_dir:
        return read_csv_records(spark, upload_dir, file_kinds=file_kinds)
    return read_table(spark, data_dir, "upload_records")


def load_records(
    records: DataFrame,
    warehouse: Warehouse,
    kinds: tuple[FileKind, ...] = FILE_KINDS,
    build: Build | None = None,
) -> dict[str, DataFrame]:
    """Overwrite the raw tables and quarantined records for the given file kinds, and return the raw tables by name.

    If `build` is given, the raw tables are published as part of it.
    """
    with cached(check_records(records, kinds)) as validated:
        tables = raw_tables(validated, kinds)
        rejected = tables.pop(layout.QUARANTINE)
        if warehouse.has(layout.QUARANTINE):
            existing = warehouse.read(layout.QUARANTINE)
            rejected = rejected.unionByName(
                existing.filter(
                    ~existing["file_kind"].isin([kind.name for kind in kinds])
                )
            )
        published, _ = run_concurrently(
            warehouse.spark,
            [
                lambda: (build or warehouse).publish_all(tables),
                lambda: warehouse.publish(layout.QUARANTINE, rejected),
            ],
        )
    return {kind.table: published[f"raw.{kind.table}"] for kind in kinds}


def publish_warehouse(
    source: Relations,
    build: Build,
    encoder: Encoder | None = None,
    model: CategoryModel | None = None,
) -> Build:
    """Publish all four layers to a new build and commit it. Each step reads the stored output of earlier steps."""
    build.own_models = bool(encoder or model)

    def publish_raw_layer() -> None:
        build.publish_all(
            {
                f"raw.{name}": source.table(name)
                for name in RAW_TABLES
                if not build.has(f"raw.{name}")
            }
        )

    def publish_derived_layers() -> None:
        published, sizes = publish_products(source, build, encoder, model)
        products = select_details(
            select_valid_vectors(published[layout.EMBEDDINGS]),
            "name",
            "description",
            "embedding",
        )
        build.publish(
            layout.MATCHES,
            match_products(products, build.profile, sizes).select(*MATCH_TABLE_COLUMNS),
        )
        publish_reports(source.true_pairs, build)

    run_concurrently(build.spark, [publish_raw_layer, publish_derived_layers])
    build.commit()
    return build


def publish_products(
    source: Relations,
    target: Warehouse,
    encoder: Encoder | None,
    model: CategoryModel | None,
) -> tuple[dict[str, DataFrame], SideSizes]:
    """Publish the staged catalogs, embeddings and categories, and return them with the vector count per retailer."""
    staged = target.publish_all(
        {
            table: build_staged_catalog(source, retailer)
            for retailer, table in layout.STAGED_CATALOGS.items()
        }
    )
    products = union_by_name(staged.values())
    embedded = (
        encode_products(products, encoder)
        if encoder
        else source.with_vectors(products, "left")
    )
    categorized = (
        categories.with_model_categories(products, model)
        if model
        else source.with_categories(products)
    )
    (embeddings, sizes), category_table = run_concurrently(
        target.spark,
        [
            lambda: publish_embeddings(embedded, target),
            lambda: target.publish(
                layout.CATEGORIES, categories.build_category_table(categorized)
            ),
        ],
    )
    return (
        staged | {layout.EMBEDDINGS: embeddings, layout.CATEGORIES: category_table},
        sizes,
    )


def publish_embeddings(
    embedded: DataFrame, warehouse: Warehouse
) -> tuple[DataFrame, SideSizes]:
    """Publish the embedding table, reporting product and vector counts. Return it with the vector count per retailer."""
    published = warehouse.publish(layout.EMBEDDINGS, build_embedding_table(embedded))
    metrics = warehouse.figures[layout.EMBEDDINGS]
    return published, SideSizes(metrics["left_vectors"], metrics["right_vectors"])


def publish_reports(true_pairs: DataFrame, build: Build) -> None:
    """Publish all tables derived from the stored products, categories and matches."""
    run_concurrently(
        build.spark,
        [
            lambda: publish_price_reports(build),
            lambda: _publish_match_reports(true_pairs, build),
        ],
    )


def publish_price_reports(build: Build) -> None:
    """Publish the tables that depend on prices and categories as well as on the stored matches."""
    enriched = with_details(
        build.read(layout.MATCHES),
        PublishedRelations(build).categorized,
        "price",
        "category",
    )
    prices = build.publish(
        layout.PRICE_INTELLIGENCE, pricing.price_intelligence(enriched)
    )
    build.publish_all(
        {
            "analytics.price_insights_summary": price_reports.price_insights_summary(
                prices
            ),
            layout.OPPORTUNITIES: price_reports.find_price_opportunities(prices),
            "mart.category_summary": price_reports.summarize_categories(prices),
        }
    )


def _publish_match_reports(true_pairs: DataFrame, build: Build) -> None:
    matches = build.read(layout.MATCHES)
    validation, _ = build.publish_all(
        {
            layout.VALIDATION: evaluation.validate_matches(matches, true_pairs),
            "mart.top_matches": match_reports.get_top_matches_per_product(matches),
        }
    ).values()
    build.publish_all(
        {
            "analytics.model_performance": evaluation.compute_model_performance(
                validation
            ),
            "analytics.overall_performance": evaluation.compute_overall_performance(
                validation, true_pairs
            ),
        }
    )


def log_summary(label: str, summary: DataFrame) -> list[dict]:
    """Collect, log and return the rows of a small summary (at most one row per relation or retailer)."""
    rows = [row.asDict() for row in summary.collect()]
    for row in rows:
        log.info(
            "%s: %s", label, ", ".join(f"{name}={value}" for name, value in row.items())
        )
    return rows
