"""Classify document quality with a factorization machine over hashed words, structure statistics and metadata.

Training uses iterative parameter mixing (McDonald, Hall and Mann, 2010): in each epoch, every shard runs gradient
descent from the current parameters in its own task, and the updates are averaged. Scoring needs no shuffle.
"""

import string
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from twinshelf.llm.arrays import (
    lengths_to_bounds,
    from_lists,
    bounds_to_row_indices,
    to_lists,
)
from twinshelf.llm.documents import doc_id, select_texts
from twinshelf.llm.factorization_machine import (
    SparseRows,
    apply_adagrad_step,
    initialize_parameters,
    predict_probabilities,
)
from twinshelf.llm.storage import Workspace
from twinshelf.llm.tasks import Columns, map_text_batches
from twinshelf.llm.text_statistics import count_matching_bytes, compute_text_statistics
from twinshelf.llm.words import Words

# The first feature indices are reserved for the bias term and structure statistics; hashed features follow.
RESERVED_FEATURES = 16


@dataclass(frozen=True)
class TrainingConfig:
    """Training hyperparameters. At most `max_examples` labelled rows are used, sampled by a hash of their ID."""

    max_examples: int = 100_000
    hash_bits: int = 16
    rank: int = 8
    epochs: int = 4
    shards: int = 8
    rows_per_step: int = 64
    min_steps_per_epoch: int = 40
    rate: float = 0.1
    penalty: float = 1e-4
    seed: int = 1


@dataclass(frozen=True)
class QualityClassifier:
    """Trained parameters, sized by the training config, and the metadata columns required for scoring."""

    parameters: np.ndarray
    hash_bits: int
    metadata: tuple[Column | str, ...]


def train_classifier(
    docs: DataFrame,
    labels: DataFrame,
    metadata: Sequence[Column | str] = (),
    settings: TrainingConfig = TrainingConfig(),
) -> QualityClassifier:
    """Train a classifier on the documents labelled 0 or 1 in `labels`, which has the columns `doc_id` and `label`.

    Each `metadata` column of `docs` is a categorical feature, with null as its own category. Labels with a null ID or
    a value other than 0 or 1 are ignored, and multiple labels for a document are averaged. With no valid labels, every
    score is close to 0.5.
    """
    spark = docs.sparkSession
    parameters = initialize_parameters(
        RESERVED_FEATURES + (1 << settings.hash_bits), settings.rank, settings.seed
    )
    sample_hash = F.xxhash64("doc_id", F.lit(settings.seed))
    sampled_labels = (
        labels.select(
            doc_id().alias("doc_id"), F.col("label").cast("double").alias("label")
        )
        .filter(F.col("doc_id").isNotNull() & F.col("label").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.avg("label").alias("label"))
        .orderBy(sample_hash, "doc_id")
        .limit(settings.max_examples)
    )

    def featurize_batch(batch: pa.RecordBatch) -> Columns:
        rows = extract_document_features(batch, settings.hash_bits)
        features = to_lists(rows.features, rows.bounds)
        values = to_lists(rows.values, rows.bounds)
        return {
            "draw": batch["draw"],
            "label": batch["label"],
            "features": features,
            "values": values,
        }

    with Workspace(spark) as workspace:
        labelled_docs = _with_metadata(docs, metadata).join(
            F.broadcast(workspace.table(sampled_labels)), "doc_id"
        )
        schema = "draw long, label double, features array<int>, values array<float>"
        examples = workspace.table(
            map_text_batches(
                labelled_docs.withColumn("draw", F.xxhash64(sample_hash, "text")),
                featurize_batch,
                schema,
            )
        )
        for epoch in range(settings.epochs):
            parameters = parameters + _compute_epoch_update(
                examples, parameters, settings, epoch
            )
    return QualityClassifier(parameters, settings.hash_bits, tuple(metadata))


def score_quality(docs: DataFrame, classifier: QualityClassifier) -> DataFrame:
    """Return each document's `doc_id` and `score`, the predicted probability that its label is 1.

    Null or empty text is scored on its statistics and metadata alone. Rows with a null or duplicate ID are scored
    normally. Other columns are ignored, and empty input produces empty output.
    """
    broadcast_params = docs.sparkSession.sparkContext.broadcast(classifier.parameters)
    hash_bits = classifier.hash_bits

    def score_batch(batch: pa.RecordBatch) -> Columns:
        rows = extract_document_features(batch, hash_bits)
        return {
            "doc_id": batch["doc_id"],
            "score": predict_probabilities(broadcast_params.value, rows),
        }

    return map_text_batches(
        _with_metadata(docs, classifier.metadata),
        score_batch,
        "doc_id long, score double",
    )


def extract_document_features(batch: pa.RecordBatch, hash_bits: int) -> SparseRows:
    """Build each document's features: bias, structure statistics, metadata and L2-normalized hashed word log counts."""
    words = Words.split(batch["text"])
    n_docs = batch.num_rows
    hash_mask = (1 << hash_bits) - 1
    buckets = words.lowered().distinct_hashes().view(np.int64) & hash_mask
    row_bucket_keys, counts = np.unique(
        bounds_to_row_indices(words.bounds) << hash_bits | buckets[words.codes],
        return_counts=True,
    )
    row_indices = row_bucket_keys >> hash_bits
    weights = np.log1p(counts)
    weights /= np.sqrt(np.bincount(row_indices, weights**2))[row_indices]
    distinct_counts = np.bincount(row_indices, minlength=n_docs)

    structure_values = _compute_structure_features(
        batch["text"], words, distinct_counts
    )
    categorical_features = RESERVED_FEATURES + (
        from_lists(batch["metadata"])[0] & hash_mask
    ).reshape(n_docs, -1)
    fixed_features = np.hstack(
        [
            np.broadcast_to(
                np.arange(structure_values.shape[1]), structure_values.shape
            ),
            categorical_features,
        ]
    )
    fixed_values = np.hstack([structure_values, np.ones(categorical_features.shape)])
    row_starts = np.repeat(
        lengths_to_bounds(distinct_counts)[:-1], fixed_features.shape[1]
    )
    return SparseRows(
        np.insert(
            RESERVED_FEATURES + (row_bucket_keys & hash_mask),
            row_starts,
            fixed_features.ravel(),
        ).astype(np.int32),
        np.insert(weights, row_starts, fixed_values.ravel()).astype(np.float32),
        lengths_to_bounds(distinct_counts + fixed_features.shape[1]),
    )


def _compute_structure_features(
    texts: pa.Array, words: Words, distinct_counts: np.ndarray
) -> np.ndarray:
    """Return a bias term and the structure statistics, each scaled to a range of a few units.

    Ratios are square-root transformed to spread out small values.
    """
    counts = compute_text_statistics(texts, words)
    n_words = np.maximum(counts["n_words"], 1)
    n_chars = np.maximum(counts["word_chars"], 1)
    n_lines = pc.count_substring(texts, "\n").to_numpy() + 1
    char_classes = string.ascii_uppercase, string.digits, string.punctuation, "!?", ".,"
    ratios = [
        *(
            count_matching_bytes(words, characters.encode()) / n_chars
            for characters in char_classes
        ),
        counts["n_symbols"] / n_chars,
        counts["n_dup_lines"] / n_lines,
        counts["n_repeat_words"] / n_words,
        (counts["n_words"] - distinct_counts) / n_words,
        np.minimum(n_lines / n_words, 1),
        1 / n_words,
    ]
    length_features = np.log10(n_words) - 2, np.log2(n_chars / n_words) - 2
    return np.column_stack(
        [
            np.ones(len(texts)),
            *(3 * np.sqrt(ratio) for ratio in ratios),
            *length_features,
        ]
    )


def _with_metadata(docs: DataFrame, metadata: Sequence[Column | str]) -> DataFrame:
    hashes = [F.xxhash64(F.lit(index), column) for index, column in enumerate(metadata)]
    return select_texts(docs, F.array(*hashes).cast("array<long>").alias("metadata"))


def _compute_epoch_update(
    examples: DataFrame, parameters: np.ndarray, settings: TrainingConfig, epoch: int
) -> np.ndarray:
    """Train each shard for one epoch and return the mean parameter update, weighted by shard size."""
    broadcast_params = examples.sparkSession.sparkContext.broadcast(parameters)

    def run_epoch(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by("draw")
        features, bounds = from_lists(shard["features"].combine_chunks())
        rows = SparseRows(
            features, from_lists(shard["values"].combine_chunks())[0], bounds
        )
        labels = shard["label"].to_numpy()
        local_params = broadcast_params.value.copy()
        squared_grad_sums = np.full_like(broadcast_params.value, 1e-3)
        n_steps = max(
            -(-len(labels) // settings.rows_per_step), settings.min_steps_per_epoch
        )
        shuffled_indices = np.random.default_rng([settings.seed, epoch]).permutation(
            len(labels)
        )
        for batch_indices in np.resize(
            shuffled_indices, (n_steps, min(settings.rows_per_step, len(labels)))
        ):
            apply_adagrad_step(
                local_params,
                squared_grad_sums,
                rows.take(batch_indices),
                labels[batch_indices],
                settings.rate,
                settings.penalty,
            )
        return pa.table(
            {
                "examples": [len(labels)],
                "change": [(local_params - broadcast_params.value).tobytes()],
            }
        )

    sharded = examples.withColumn(
        "shard", F.pmod("draw", F.lit(settings.shards)).cast("int")
    )
    by_shard = sharded.repartitionById(settings.shards, "shard").groupBy("shard")
    results = by_shard.applyInArrow(run_epoch, "examples long, change binary").collect()
    broadcast_params.unpersist()
    total_examples = sum(result.examples for result in results)
    weighted_updates = (
        np.frombuffer(update, np.float32).reshape(parameters.shape)
        * (n / total_examples)
        for n, update in results
    )
    return sum(weighted_updates, np.zeros_like(parameters))
