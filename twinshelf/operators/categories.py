"""Categorization of staged products using language model responses or keywords."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from twinshelf.functions.text import ALPHANUMERIC_PATTERN, normalize_text, words
from twinshelf.operators.frames import get_max_row_per_key
from twinshelf.session import get_task_count
from twinshelf.settings import CATEGORY_NAMES, FALLBACK_CATEGORY, PRODUCT_KEY

# Maps a column of prompts to a column of model responses.
CategoryModel = Callable[[Column], Column]

PROMPT = (
    "Which one of these categories fits the product best? Answer with just the name of the category.\n"
    "Categories: %s\nName: %s\nDescription: %s"
)


def with_stored_categories(products: DataFrame, responses: DataFrame) -> DataFrame:
    """Add each product's latest response as `ai_category` (raw) and `category` (normalized, but not validated)."""
    latest_responses = get_max_row_per_key(
        responses, PRODUCT_KEY, ["replied_at", "reply"]
    )
    joined = products.join(
        latest_responses.select(*PRODUCT_KEY, F.col("reply").alias("ai_category")),
        PRODUCT_KEY,
        "left",
    )
    return joined.withColumn("category", normalize_text("ai_category"))


def with_model_categories(products: DataFrame, model: CategoryModel) -> DataFrame:
    """Add `ai_category` and `category` as in `with_stored_categories`, but by calling a model.

    Inference is slow relative to the input size, so the input is repartitioned for full parallelism.
    """
    description = F.coalesce("description", F.lit("N/A"))
    prompt = F.format_string(
        PROMPT, F.lit(", ".join(CATEGORY_NAMES)), "product_name", description
    )
    repartitioned = products.repartition(
        get_task_count(products.sparkSession), "product_id"
    )
    return repartitioned.withColumn("ai_category", model(prompt)).withColumn(
        "category", normalize_text("ai_category")
    )


def build_category_table(categorized: DataFrame) -> DataFrame:
    """Select the category table columns and add a `categorized_at` timestamp."""
    categorized_at = F.localtimestamp().alias("categorized_at")
    return categorized.select(
        *PRODUCT_KEY, "product_name", "ai_category", "category", categorized_at
    )


def categorize_by_keywords(products: DataFrame, keywords: DataFrame) -> DataFrame:
    """Assign each product the category with the most keyword hits, breaking ties alphabetically."""
    keyword_lookup = keywords.select(
        normalize_text("keyword").alias("word"),
        normalize_text("category").alias("category"),
    ).distinct()
    product_words = words(
        F.concat_ws(" ", "product_name", "description"), ALPHANUMERIC_PATTERN
    )
    hit_counts = (
        products.select(*PRODUCT_KEY, F.explode_outer(product_words).alias("word"))
        .join(keyword_lookup, "word", "left")
        .groupBy(*PRODUCT_KEY, "category")
        .agg(F.count("category").alias("hits"))
    )
    best_category = F.min_by("category", F.struct(-F.col("hits"), "category"))
    return hit_counts.groupBy(*PRODUCT_KEY).agg(
        F.coalesce(best_category, F.lit(FALLBACK_CATEGORY)).alias("category"),
        F.max("hits").cast("int").alias("hit_count"),
    )


def compute_category_distribution(categorized: DataFrame) -> DataFrame:
    """Count products by category and retailer."""
    return categorized.groupBy("category", "source_retailer").agg(
        F.count("*").alias("product_count")
    )


def get_top_categories(categorized: DataFrame, limit: int = 5) -> DataFrame:
    """Return the top `limit` categories by product count across both retailers."""
    counts = (
        categorized.dropna(subset="category")
        .groupBy("category")
        .agg(F.count("*").alias("product_count"))
    )
    entry = F.struct(
        (-F.col("product_count")).alias("order"), "category", "product_count"
    )
    top_entries = (
        counts.orderBy(entry)
        .limit(limit)
        .agg(F.sort_array(F.collect_list(entry)).alias("entries"))
    )
    ranked = top_entries.select(F.posexplode("entries").alias("position", "entry"))
    return ranked.select(
        (F.col("position") + 1).alias("place"), "entry.category", "entry.product_count"
    )
