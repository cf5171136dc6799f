"""Document readers, and row keys for joining operator results back to the source rows."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from twinshelf.operators.frames import broadcast_if_small
from twinshelf.sources.files import escape_glob

# Identifies rows even if `doc_id` is null or duplicated. Only rows with the same id and text share a key.
ROW_KEY = ["row_id", "row_check"]
ROW_KEY_SCHEMA = "row_id long, row_check int"


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Read the `documents` table: doc_id, text, lang, source and n_chars."""
    return spark.read.parquet(f"{escape_glob(folder)}/documents.parquet")


def read_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Read the `labels` table, which holds a `quality` label of 0 or 1 for a subset of the documents."""
    return spark.read.parquet(f"{escape_glob(folder)}/labels.parquet")


def read_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Read the `embeddings` table: vec_id, embedding and label."""
    return spark.read.parquet(f"{escape_glob(folder)}/embeddings.parquet")


def read_conversations(spark: SparkSession, folder: str) -> DataFrame:
    """Read the `conversations` table: conv_id, turn, role and text."""
    return spark.read.parquet(f"{escape_glob(folder)}/conversations.parquet")


def doc_id() -> Column:
    """Return the document id cast to long."""
    return F.col("doc_id").cast("long")


def text_or_empty() -> Column:
    """Return the document text, with null replaced by an empty string."""
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def row_key_columns() -> list[Column]:
    """Return the column expressions for `ROW_KEY`."""
    return [
        F.coalesce(doc_id(), F.xxhash64(text_or_empty())).alias("row_id"),
        F.hash(text_or_empty()).alias("row_check"),
    ]


def select_texts(docs: DataFrame, *extra_columns: Column | str) -> DataFrame:
    """Select only `doc_id`, `text` and `extra_columns`, to avoid column name collisions.

    The resulting text is never null, and invalid UTF-8 bytes become replacement characters.
    """
    return docs.select(
        doc_id().alias("doc_id"),
        F.make_valid_utf8(text_or_empty()).alias("text"),
        *extra_columns,
    )


def nest_in_row_struct(docs: DataFrame, *extra_columns: Column) -> DataFrame:
    """Nest all columns in a `row` struct to avoid collisions with temporary columns; select `row.*` to restore them."""
    return docs.select(F.struct("*").alias("row"), *extra_columns)


def exclude_by_row_key(docs: DataFrame, excluded: DataFrame) -> DataFrame:
    """Return the documents whose `ROW_KEY` is not in `excluded`, preserving all columns."""
    return (
        nest_in_row_struct(docs, *row_key_columns())
        .join(broadcast_if_small(excluded.select(*ROW_KEY)), ROW_KEY, "anti")
        .select("row.*")
    )


def fold_by_id(num_folds: int) -> Column:
    """Assign each document a deterministic fold: the CRC-32 of its id as a string, modulo `num_folds`."""
    return F.crc32(doc_id().cast("string").cast("binary")) % num_folds
