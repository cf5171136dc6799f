"""Jobs that enrich products with embeddings and categories."""

from pyspark.sql import DataFrame, SparkSession

from twinshelf.models.encoder import HashingEncoder
from twinshelf.operators import categories
from twinshelf.operators.embeddings import Encoder, encode_products, input_text
from twinshelf.plans.relations import Relations, open_relations
from twinshelf.plans.steps import publish_embeddings
from twinshelf.settings import PRODUCT_KEY
from twinshelf.sources import layout
from twinshelf.sources.warehouse import Location, Warehouse


def embed_products(
    spark: SparkSession,
    data_dir: str,
    encoder: Encoder | None = None,
    warehouse: Location = None,
) -> DataFrame:
    """Publish a text embedding for every product in both catalogs, using the offline encoder or a custom `encoder`."""
    encoded_products = encode_products(
        open_relations(spark, data_dir).products, encoder or HashingEncoder()
    )
    embeddings, _ = publish_embeddings(encoded_products, Warehouse.at(spark, warehouse))
    return embeddings.select(
        *PRODUCT_KEY, input_text().alias("input_text"), "product_embedding"
    )


def categorize_products(
    spark: SparkSession,
    data_dir: str,
    model: categories.CategoryModel | None = None,
    warehouse: Location = None,
) -> DataFrame:
    """Publish a normalized category for every product, using the stored LLM responses or a custom `model`."""
    source = Relations(spark, data_dir)
    categorized = (
        categories.with_model_categories(source.products, model)
        if model
        else source.categorized
    )
    published = Warehouse.at(spark, warehouse).publish(
        layout.CATEGORIES, categories.build_category_table(categorized)
    )
    return published.drop("categorized_at")


def categorize_by_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Categorize every product offline by matching keywords in its name and description."""
    source = open_relations(spark, data_dir)
    return categories.categorize_by_keywords(
        source.products, source.table("category_keywords")
    )


def category_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count products by retailer and category."""
    return categories.compute_category_distribution(
        open_relations(spark, data_dir).categories
    )


def top_categories(spark: SparkSession, data_dir: str, limit: int = 5) -> DataFrame:
    """Return the categories with the most products across both retailers."""
    return categories.get_top_categories(
        open_relations(spark, data_dir).categories, limit
    )
