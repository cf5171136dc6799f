"""From raw documents to packed training sequences: filter, deduplicate three ways, tokenize and pack.

Usage: `spark-submit corpus_pipeline.py FOLDER OUTPUT`, where FOLDER contains `documents.parquet`.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from twinshelf.llm.documents import read_documents
from twinshelf.llm.exact_dedup import drop_exact_duplicates
from twinshelf.llm.near_dedup import drop_near_duplicates
from twinshelf.llm.packing import pack_documents
from twinshelf.llm.quality_rules import drop_low_quality
from twinshelf.llm.storage import Workspace, materialize_parquet
from twinshelf.llm.substring_dedup import remove_repeated_passages
from twinshelf.llm.tokenization import WORD_TOKENIZER, get_tokenizer_path
from twinshelf.session import create_session, new_scratch_path


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are null, empty, short, repetitive or outside the perplexity range for their language.

    Texts are evaluated without truncation, and duplicate rows are kept or dropped together. A null `lang` is treated
    as a separate language. All columns are preserved regardless of name, and empty input returns an empty DataFrame.
    """
    return drop_low_quality(docs)


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents by text, ignoring ASCII case and keeping the row with the largest ID.

    Identical rows are also deduplicated. Texts are compared without truncation, null text equals empty text, and null
    IDs sort lowest. All columns are preserved regardless of name, and empty input returns an empty DataFrame.
    """
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cluster near-duplicates (5-word shingle similarity >= 0.8) and keep the document with the smallest ID in each.

    Texts are compared without truncation, and null or empty texts are always retained. Duplicate rows are kept or
    dropped together, and non-null IDs take precedence over null IDs. All columns are preserved regardless of name,
    and empty input returns an empty DataFrame.
    """
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove duplicate substrings of at least 200 bytes and drop documents that become empty as a result.

    Texts are searched without truncation, and null or empty texts pass through unchanged. Duplicate rows count as
    repeated text. All columns are preserved regardless of name, and empty input returns an empty DataFrame.
    """
    return remove_repeated_passages(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack documents, returning each chunk with its token IDs and position in a 4096-token sequence.

    Null or empty text produces only the EOS token, and long texts are split into multiple chunks. Every row is packed,
    including those with null or duplicate IDs. Extra columns are ignored, and empty input returns an empty DataFrame.
    """
    chunks_df = pack_documents(docs, get_tokenizer_path(WORD_TOKENIZER))
    checksum = F.crc32("ids").alias("ids_crc32")
    return chunks_df.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


STAGES = [
    ("quality_rules", filter_by_quality),
    ("exact_dedup", remove_exact_copies),
    ("near_dedup", remove_near_copies),
    ("suffix_array_dedup", cut_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output_path: str | None = None) -> DataFrame:
    """Run the pipeline on the `documents` table in `sf_dir`, materializing each stage as Parquet for the next to read.

    Only the final result is retained. It is written to `output_path`, which must be a new directory and defaults to
    a scratch path.
    """
    docs = read_documents(spark, sf_dir)
    *cleaning_stages, (_, final_stage) = STAGES
    with Workspace(spark) as workspace:
        for _, stage in cleaning_stages:
            docs = workspace.table(stage(spark, docs, sf_dir))
        return materialize_parquet(
            final_stage(spark, docs, sf_dir), output_path or new_scratch_path(spark)
        )


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.partition("\n")[0])
    parser.add_argument("folder", help="the folder that holds documents.parquet")
    parser.add_argument("output", help="a new folder for the packed pieces")
    options = parser.parse_args()
    run(create_session(), options.folder, options.output)
