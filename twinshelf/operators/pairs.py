"""Generate pairs of own (left) and competitor (right) products and enrich them with product attributes.

A products DataFrame contains both retailers, keyed by `source_retailer` and `product_id`. A pairs DataFrame is keyed
by `left_id` and `right_id` and has each attribute once per side: `price` becomes `left_price` and `right_price`.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from twinshelf.functions.text import words
from twinshelf.session import checkpoint, get_task_count
from twinshelf.settings import LEFT, PAIR_KEY, PRODUCT_KEY, RETAILERS

# Target products per retailer in a grid cell. A product is replicated once per this many products on the other side
# of its bucket, and each cell produces about this number squared of pairs.
PRODUCTS_PER_CELL = 256


class SideSizes(NamedTuple):
    """Upper bounds on the number of own and competitor products."""

    left: int
    right: int


def is_left() -> Column:
    """Return whether a row belongs to our own catalog."""
    return F.col("source_retailer") == LEFT


def count_by_retailer(products: DataFrame) -> SideSizes:
    """Count the rows for each retailer."""
    return SideSizes(
        *products.agg(F.count_if(is_left()), F.count_if(~is_left())).first()
    )


def select_details(products: DataFrame, *detail_columns: str) -> DataFrame:
    """Select the product key and the requested existing or derived columns from staged products."""
    derived_columns = {
        "name": F.col("product_name"),
        "price": F.col("price_numeric"),
        "tokens": F.col("name_tokens"),
        "name_words": words("product_name"),
        "description_words": words("description"),
    }
    return products.select(
        *PRODUCT_KEY,
        *(
            derived_columns.get(name, F.col(name)).alias(name)
            for name in detail_columns
        ),
    )


def select_pair_side(
    products: DataFrame, retailer: str, shared: tuple[str, ...] = ()
) -> DataFrame:
    """Select one retailer's products, prefixing all but the `shared` columns with `left_` or `right_`."""
    side = retailer.lower()
    detail_columns = [
        name for name in products.columns if name not in (*PRODUCT_KEY, *shared)
    ]
    return products.filter(F.col("source_retailer") == retailer).select(
        *shared,
        F.col("product_id").alias(f"{side}_id"),
        *(F.col(name).alias(f"{side}_{name}") for name in detail_columns),
    )


def with_details(
    pairs: DataFrame, products: DataFrame, *detail_columns: str, how: str = "inner"
) -> DataFrame:
    """Join product attributes to both sides of each pair. Use `how="left"` to keep pairs with unknown products.

    Both inputs of each join are reshuffled, which lets adaptive query execution (AQE) split skewed product keys.
    Stored pairs are bucketed by `left_id`, so the right side is joined first.
    """
    product_details = select_details(products, *detail_columns)
    for retailer, join_key in zip(reversed(RETAILERS), reversed(PAIR_KEY)):
        pairs = pairs.join(select_pair_side(product_details, retailer), join_key, how)
    return pairs


def explode_pair_members(pairs: DataFrame, *columns: str) -> DataFrame:
    """Explode each pair into two rows, one per product, keeping the given pair columns."""
    product_keys = (
        F.struct(
            F.lit(retailer).alias("source_retailer"), F.col(key).alias("product_id")
        )
        for retailer, key in zip(RETAILERS, PAIR_KEY)
    )
    return pairs.select(F.inline(F.array(*product_keys)), *columns)


def replicate_across_grid(
    products: DataFrame, height: Column, width: Column
) -> DataFrame:
    """Replicate each left product across one grid row and each right product across one grid column.

    Every left/right pair then shares exactly one `cell`. Rows and columns are assigned by hashing the product ID, so
    duplicate listings are distributed like any other products.
    """
    salt = F.pmod(F.xxhash64("product_id"), F.when(is_left(), height).otherwise(width))
    row_cells = F.sequence(salt * width, (salt + 1) * width - 1)
    column_cells = F.sequence(salt, height.cast("long") * width - 1, width.cast("long"))
    return products.withColumn(
        "cell", F.explode(F.when(is_left(), row_cells).otherwise(column_cells))
    )


def compute_bucket_sizes(products: DataFrame) -> DataFrame:
    """Count the products per side (`lefts` and `rights`) in each `bucket` that contains both retailers."""
    memberships = products.select(
        "source_retailer", F.explode("buckets").alias("bucket")
    )
    bucket_sizes = memberships.groupBy("bucket").agg(
        F.count_if(is_left()).alias("lefts"), F.count_if(~is_left()).alias("rights")
    )
    # Checkpoint because AQE cannot split a skewed bucket in a join that reuses an aggregation's partitioning.
    return checkpoint(bucket_sizes.filter((F.col("lefts") > 0) & (F.col("rights") > 0)))


def salt_buckets(
    products: DataFrame, products_per_cell: int, bucket_sizes: DataFrame | None = None
) -> DataFrame:
    """Explode and salt each product's array of distinct `buckets` into one row per product, `bucket` and `cell`.

    Each bucket gets its own grid, sized for about `products_per_cell` products per retailer in each cell. Buckets
    with only one retailer are dropped before attributes are replicated. To use a subset of buckets, pass materialized
    products and the corresponding rows from `compute_bucket_sizes`.
    """
    if bucket_sizes is None:
        products = checkpoint(products)
        bucket_sizes = compute_bucket_sizes(products)
    memberships = products.select(*PRODUCT_KEY, F.explode("buckets").alias("bucket"))
    # Force sort-merge joins: Spark underestimates the size of arrays and exploded rows, so auto-broadcast is unsafe.
    details = products.drop("buckets")
    bucketed = memberships.join(bucket_sizes.hint("merge"), "bucket").join(
        details.hint("merge"), PRODUCT_KEY
    )
    height, width = (
        F.ceil(F.col(side) / products_per_cell) for side in ("lefts", "rights")
    )
    return replicate_across_grid(bucketed, height, width).drop("lefts", "rights")


def join_on_buckets(
    products: DataFrame,
    products_per_cell: int = PRODUCTS_PER_CELL,
    bucket_sizes: DataFrame | None = None,
) -> DataFrame:
    """Join left and right products on their `buckets`, returning one row per pair and shared `bucket`.

    If `bucket_sizes` is given, only those buckets are joined. Salting splits skewed buckets into small cells that are
    distributed across all tasks.
    """
    salted = salt_buckets(products, products_per_cell, bucket_sizes)
    join_keys = ("bucket", "cell")
    num_partitions = get_task_count(products.sparkSession)
    left, right = (
        select_pair_side(salted, retailer, join_keys).repartition(
            num_partitions, *join_keys
        )
        for retailer in RETAILERS
    )
    return left.join(right.hint("merge"), list(join_keys)).drop("cell")
