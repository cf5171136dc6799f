"""Clean and deduplicate raw listings and model output to one row per product."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from twinshelf.functions.prices import parse_price
from twinshelf.functions.text import normalize_text, has_text, distinct_space_tokens
from twinshelf.functions.vectors import is_valid_vector
from twinshelf.operators.frames import get_max_row_per_key
from twinshelf.settings import PRODUCT_KEY, RETAILERS, EMBEDDING_DIM


def standardize_listings(raw_listings: DataFrame, retailer: str) -> DataFrame:
    """Map a retailer's raw catalog to the common listing schema."""
    manufacturer = (
        F.col("manufacturer")
        if "manufacturer" in raw_listings.columns
        else F.lit(None).cast("string")
    )
    return raw_listings.select(
        F.lit(retailer).alias("source_retailer"),
        F.col("id").alias("product_id"),
        "name",
        "description",
        manufacturer.alias("manufacturer"),
        "price",
        "loaded_at",
    )


def cleaned_listing_columns() -> list[Column]:
    """Return expressions that clean a raw listing's name, description, manufacturer and price."""
    return [
        normalize_text("name").alias("product_name"),
        F.trim("description").alias("description"),
        normalize_text("manufacturer").alias("manufacturer"),
        parse_price("price").alias("price_numeric"),
    ]


def stage_products(listings: DataFrame) -> DataFrame:
    """Deduplicate listings to one cleaned row per product, with a parsed price and name tokens.

    Listings without a name are dropped, then the latest load is kept. Ties are broken by the greatest text values,
    so the result does not depend on row order or duplicates.
    """
    valid_listings = listings.filter(has_text("name"))
    latest_listings = get_max_row_per_key(
        valid_listings,
        PRODUCT_KEY,
        ["loaded_at", "name", "description", "price", "manufacturer"],
    )
    return latest_listings.select(
        "product_id",
        *cleaned_listing_columns(),
        F.col("price").alias("price_raw"),
        "source_retailer",
        distinct_space_tokens(normalize_text("name")).alias("name_tokens"),
        F.col("loaded_at").alias("loaded_timestamp"),
    )


def summarize_parsed_prices(listings: DataFrame) -> DataFrame:
    """Return each retailer's distinct raw price strings with their parsed values and listing counts."""
    grouped = listings.filter(F.col("price").isNotNull()).groupBy(
        "source_retailer", F.col("price").alias("price_raw")
    )
    return grouped.agg(F.count("*").alias("row_count")).select(
        "source_retailer",
        "price_raw",
        parse_price("price_raw").alias("price_numeric"),
        "row_count",
    )


def get_latest_retailer_vectors(
    vectors: DataFrame, embedding_dim: int = EMBEDDING_DIM
) -> DataFrame:
    """Apply `get_latest_vectors` to own and competitor products only. Also supports streaming DataFrames."""
    return get_latest_vectors(
        vectors.filter(F.col("source_retailer").isin(*RETAILERS)), embedding_dim
    )


def get_latest_vectors(
    vectors: DataFrame, embedding_dim: int = EMBEDDING_DIM
) -> DataFrame:
    """Return the latest valid `embedding` for each product, breaking ties by the greatest vector."""
    return get_max_row_per_key(
        vectors.filter(is_valid_vector("embedding", embedding_dim)),
        PRODUCT_KEY,
        ["created_at", "embedding"],
    )
