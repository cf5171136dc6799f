"""Text embeddings for staged products."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from twinshelf.functions.vectors import is_valid_vector
from twinshelf.session import get_task_count
from twinshelf.settings import PRODUCT_KEY, EMBEDDING_DIM

# Maps a text column to an array<float> column.
Encoder = Callable[[Column], Column]

TEXT_COLUMNS = ["product_name", "description"]


def input_text() -> Column:
    """Build the encoder input by concatenating the product name and description, without truncation."""
    return F.concat("product_name", F.lit(" "), F.coalesce("description", F.lit("")))


def encode_products(products: DataFrame, encoder: Encoder) -> DataFrame:
    """Add an `embedding` column.

    Encoding is expensive relative to the input size, so the input is repartitioned for full parallelism.
    """
    repartitioned = products.repartition(
        get_task_count(products.sparkSession), "product_id"
    )
    return repartitioned.withColumn(
        "embedding", encoder(input_text()).cast("array<float>")
    )


def build_embedding_table(embedded: DataFrame) -> DataFrame:
    """Select the embedding table columns and add a creation timestamp. Missing embeddings stay null."""
    return embedded.select(
        *PRODUCT_KEY,
        *TEXT_COLUMNS,
        F.col("embedding").alias("product_embedding"),
        F.localtimestamp().alias("embedding_created_at"),
    )


def find_changed_products(embedded: DataFrame, embeddings: DataFrame) -> DataFrame:
    """Return products that are missing from the embedding table or whose text or vector differs from the stored row.

    A null `embedding` falls back to the stored vector. `changed` is true only if the vector itself differs.
    """
    stored = embeddings.select(
        *PRODUCT_KEY, F.struct(*TEXT_COLUMNS, "product_embedding").alias("stored")
    )
    same_name, same_description = (
        F.col(name).eqNullSafe(F.col(f"stored.{name}")) for name in TEXT_COLUMNS
    )
    return (
        embedded.select(*PRODUCT_KEY, *TEXT_COLUMNS, "embedding")
        .join(stored.hint("merge"), PRODUCT_KEY, "left")
        .withColumn("embedding", F.coalesce("embedding", "stored.product_embedding"))
        .withColumn(
            "changed", ~F.col("embedding").eqNullSafe(F.col("stored.product_embedding"))
        )
        .filter(F.isnull("stored") | F.col("changed") | ~(same_name & same_description))
        .drop("stored")
    )


def select_valid_vectors(
    embeddings: DataFrame, embedding_dim: int = EMBEDDING_DIM
) -> DataFrame:
    """Filter an embedding table to rows with a valid vector, renaming `product_embedding` to `embedding`."""
    return embeddings.withColumnRenamed("product_embedding", "embedding").filter(
        is_valid_vector("embedding", embedding_dim)
    )
