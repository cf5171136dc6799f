"""Input table readers. Each table is a Parquet file or folder named `<table>.parquet` with an explicit schema."""

from pyspark.sql import DataFrame, SparkSession

from twinshelf.sources.files import escape_glob, glob_paths

SCHEMAS = {
    "left_products": "id long, name string, description string, price string, loaded_at timestamp_ntz",
    "right_products": (
        "id long, name string, description string, manufacturer string, price string, loaded_at timestamp_ntz"
    ),
    "true_pairs": "left_id long, right_id long",
    "product_vectors": "product_id long, source_retailer string, embedding array<float>, created_at timestamp_ntz",
    "category_replies": "product_id long, source_retailer string, reply string, replied_at timestamp_ntz",
    "upload_records": (
        "file_name string, record_no long, file_kind string, record_text string, uploaded_at timestamp_ntz"
    ),
    "listing_updates": (
        "update_id long, source_retailer string, product_id long, name string, description string, "
        "manufacturer string, price string, changed_at timestamp_ntz, loaded_at timestamp_ntz"
    ),
    "query_history": (
        "query_id long, query_text string, execution_time long, warehouse_name string, rows_produced long, "
        "start_time timestamp_ntz"
    ),
    "category_keywords": "keyword string, category string",
    "saved_searches": "search_id long, term string, min_similarity double, price_range string, max_results int",
}

BYTES_PER_BATCH = 64 * 2**30


def has_table(spark: SparkSession, folder: str, name: str) -> bool:
    """Return whether the input table exists in the folder."""
    return bool(glob_paths(spark, folder, f"{name}.parquet"))


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read an input table as a batch DataFrame."""
    return spark.read.schema(SCHEMAS[name]).parquet(
        f"{escape_glob(folder)}/{name}.parquet"
    )


def stream_table(
    spark: SparkSession, folder: str, name: str, bytes_per_batch: int = BYTES_PER_BATCH
) -> DataFrame:
    """Read an input table as a streaming DataFrame that picks up new files."""
    # The file source requires a folder or a glob. The braces turn the path into a glob, so a single file works too.
    pattern = f"{escape_glob(folder)}/{{{name}.parquet}}"
    return (
        spark.readStream.schema(SCHEMAS[name])
        .option("maxBytesPerTrigger", bytes_per_batch)
        .parquet(pattern)
    )
