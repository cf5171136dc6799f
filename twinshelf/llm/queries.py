"""Run each operator with its production settings on the full tables in a directory, and summarize its output."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from twinshelf.llm.documents import (
    fold_by_id,
    read_documents,
    read_labels,
    text_or_empty,
)
from twinshelf.llm.exact_dedup import mark_exact_duplicates
from twinshelf.llm.kneser_ney import score_documents, train_model
from twinshelf.llm.near_dedup import NearDedupConfig, mark_near_duplicates
from twinshelf.llm.packing import chunk_documents, assign_pieces_to_sequences
from twinshelf.llm.piece_coding import PIECE_MODEL_FILE, encode_documents
from twinshelf.llm.quality_classifier import score_quality, train_classifier
from twinshelf.llm.quality_rules import evaluate_quality
from twinshelf.llm.storage import Workspace
from twinshelf.llm.substring_dedup import find_repeated_spans
from twinshelf.llm.token_counts import count_tokens
from twinshelf.llm.token_files import read_token_files, write_token_files
from twinshelf.llm.tokenization import WORD_TOKENIZER, get_tokenizer_path
from twinshelf.session import checkpoint, new_scratch_path


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document piece's position in the packed 4096-token sequences, with a checksum of its token IDs."""
    pieces = chunk_documents(
        read_documents(spark, data_dir),
        get_tokenizer_path(WORD_TOKENIZER, tokenizer_dir),
    )
    return assign_pieces_to_sequences(
        pieces.select(
            "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens"
        )
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under a model trained on 6 of 7 folds and an add-one unigram baseline."""
    docs = read_documents(spark, data_dir)
    is_held_out = fold_by_id(7).eqNullSafe(2)
    with Workspace(spark) as workspace:
        model = train_model(docs.filter(~is_held_out), workspace.new_path())
        scores = checkpoint(score_documents(docs, model))
    return scores.select(
        "doc_id",
        is_held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.n_tokens).cast("long").alias("train_tokens"),
        F.col("unigram_score").alias("base_score"),
        "score",
        "perplexity",
    )


def piece_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return SHA-256 digests of each document's SentencePiece IDs and of the decoded text."""
    model_path = get_tokenizer_path(PIECE_MODEL_FILE, tokenizer_dir)
    return encode_documents(
        read_documents(spark, data_dir), model_path, round_trip=True
    ).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        F.sha2("text", 256).alias("decoded_sha256"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's statistics, its perplexity and whether it passes the quality rules."""
    return evaluate_quality(read_documents(spark, data_dir))


def near_duplicate_classes(
    spark: SparkSession, data_dir: str, threshold: float = 0.85
) -> DataFrame:
    """Return each document's near-duplicate cluster and whether deduplication retains the document."""
    return mark_near_duplicates(
        read_documents(spark, data_dir), NearDedupConfig(threshold)
    )


def exact_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group and whether deduplication retains the document."""
    return mark_exact_duplicates(read_documents(spark, data_dir))


def quality_predictions(
    spark: SparkSession, data_dir: str, min_score: float = 0.3
) -> DataFrame:
    """Predict each document's quality, training on 4 of 5 label folds with a length bucket as the metadata feature."""
    docs = read_documents(spark, data_dir)
    is_held_out = fold_by_id(5).eqNullSafe(0)
    labels = (
        read_labels(spark, data_dir)
        .filter(~is_held_out)
        .select("doc_id", F.col("quality").alias("label"))
    )
    length_bucket = F.floor(
        F.log2(1 + F.coalesce("n_chars", F.length(text_or_empty())))
    )
    scores = score_quality(docs, train_classifier(docs, labels, [length_bucket]))
    predicted = (F.col("score") >= min_score).cast("int")
    return scores.select(
        "doc_id", is_held_out.alias("held_out"), "score", predicted.alias("predicted")
    )


def token_counts_through_edits(
    spark: SparkSession, data_dir: str, edits: Column, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count before and after `edits`, and how much text was re-encoded."""
    return count_tokens(
        read_documents(spark, data_dir),
        get_tokenizer_path(WORD_TOKENIZER, tokenizer_dir),
        edits,
    ).select(
        "doc_id",
        F.col("n_tokens_before").alias("n_tokens"),
        F.col("n_tokens").alias("n_tokens_edited"),
        "n_chars_encoded",
        F.sha2("text", 256).alias("edited_sha256"),
    )


def token_file_contents(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write token files, to a scratch directory by default, then read them back and summarize each document."""
    output_dir = output_dir or new_scratch_path(spark)
    write_token_files(
        read_documents(spark, data_dir),
        output_dir,
        get_tokenizer_path(WORD_TOKENIZER, tokenizer_dir),
    )
    return read_token_files(spark, output_dir).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def repeated_span_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document's repeated spans of at least 200 bytes, with a digest of the remaining text."""
    removed_bytes = F.aggregate(
        "spans",
        F.lit(0).cast("long"),
        lambda total, span: total + span["stop"] - span["start"],
    )
    return find_repeated_spans(read_documents(spark, data_dir)).select(
        "doc_id",
        "n_bytes",
        removed_bytes.alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )
