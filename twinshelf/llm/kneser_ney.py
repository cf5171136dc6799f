"""An n-gram language model with interpolated modified Kneser-Ney smoothing (Chen and Goodman, 1998).

A text is tokenized into ASCII-lowercased words followed by one end token. Out-of-vocabulary words map to the unknown
token, whose probability comes only from the uniform distribution that the unigrams are interpolated with.
"""

import json
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from twinshelf.llm.arrays import combine_hashes, row_sums
from twinshelf.llm.documents import select_texts
from twinshelf.llm.hash_arrays import HashArrays, distribute_to_executors
from twinshelf.llm.ngram_counts import (
    BEGIN_ID,
    count_ngrams,
    count_words,
    build_ngram_columns,
    look_up_tokens,
)
from twinshelf.llm.storage import Workspace, create_file, new_folder, open_file
from twinshelf.llm.tasks import Columns, map_text_batches
from twinshelf.llm.words import Words
from twinshelf.sources.files import get_qualified_path

ORDER = 3
NGRAMS_PER_SHARD = 1_500_000
# Discounts for counts of 1, 2 and 3+, used when a corpus is too small or too regular to give usable estimates.
FALLBACK_DISCOUNTS = (0.5, 1.0, 1.5)

SCORES_SCHEMA = (
    "n_tokens long, n_known long, unigram_score double, score double, perplexity double"
)


@dataclass(frozen=True)
class KneserNeyModel:
    """A trained model. It references its tables by location, so it is cheap to serialize to tasks."""

    n_tokens: int
    n_distinct: int
    vocabulary: HashArrays
    tables: list[HashArrays]
    discounts: list[tuple[float, float, float]]
    unigram_followers: tuple[int, ...]

    def score(self, words: Words) -> Columns:
        """Compute the `SCORES_SCHEMA` columns for a batch of texts."""
        (codes, bounds), ids, counts = look_up_tokens(words, self.vocabulary)
        unigram_log_probs = np.log10(
            (counts + 1) / (self.n_tokens + self.n_distinct + 1)
        )
        score = np.add.reduceat(
            np.log10(self._probabilities(ids, codes, bounds)), bounds[:-1]
        )
        return {
            "n_tokens": np.diff(bounds),
            "n_known": row_sums((counts > 0)[codes], bounds),
            "unigram_score": np.add.reduceat(unigram_log_probs[codes], bounds[:-1]),
            "score": score,
            "perplexity": 10 ** (-score / np.diff(bounds)),
        }

    def _probabilities(
        self, ids: np.ndarray, codes: np.ndarray, bounds: np.ndarray
    ) -> np.ndarray:
        """Interpolate token probabilities from the uniform distribution up each order, skipping unseen contexts."""
        ngrams = build_ngram_columns((ids[codes], bounds), len(self.tables))
        probabilities = np.full(len(codes), 1 / (self.n_distinct + 1))
        total, backoff_mass = self._as_context(self.unigram_followers, 0)
        for order, (table, discounts) in enumerate(
            zip(self.tables, self.discounts), start=1
        ):
            # Unigrams are looked up once per distinct token. The extra row is the context of a text's first token.
            columns, token_rows = (
                ([ids], codes) if order == 1 else (ngrams[-order:], slice(-1))
            )
            counts, *follower_stats = table.look_up(
                combine_hashes(np.append(column, BEGIN_ID) for column in columns)
            )
            discounted_counts = (
                counts - np.take([0, *discounts], counts, mode="clip")
            )[token_rows]
            np.divide(
                discounted_counts + backoff_mass * probabilities,
                total,
                out=probabilities,
                where=total > 0,
            )
            if follower_stats:
                total, backoff_mass = context_stats = np.empty((2, len(codes)))
                for stat, values in zip(
                    context_stats, self._as_context(follower_stats, order)
                ):
                    stat[1:], stat[bounds[:-1]] = values[token_rows][:-1], values[-1]
        return probabilities

    def _as_context(self, follower_stats: Sequence, context_length: int) -> tuple:
        """Return the total follower count and the backoff mass for contexts of the given length."""
        total, *counts_of_counts, pruned = follower_stats
        discounts = (
            self.discounts[context_length] if self.discounts else FALLBACK_DISCOUNTS
        )
        return total, pruned + sum(
            discount * count for discount, count in zip(discounts, counts_of_counts)
        )


def train_model(
    docs: DataFrame,
    folder: str,
    order: int = ORDER,
    min_count: int = 1,
    ngrams_per_shard: int = NGRAMS_PER_SHARD,
) -> KneserNeyModel:
    """Train a model on all n-grams in the documents and save it to `folder`, which must not exist yet.

    Highest-order n-grams that occur fewer than `min_count` times are counted but pruned; their mass backs off to the
    next lower order. A null or empty text is one end token, and duplicate rows are each counted. Only `text` is used.
    With empty input, the model contains only the unknown token and gives every text a score of 0.
    """
    if min(order, min_count) < 1 or (order == 1 and min_count > 1):
        raise ValueError(
            "order and min_count must be at least 1, and unigrams cannot be pruned"
        )
    spark = docs.sparkSession
    folder = new_folder(spark, folder)
    documents = select_texts(docs).select("text")
    # Use smaller vocabulary shards: each word has unique values, so it takes several times the memory of an n-gram.
    vocabulary, n_distinct, n_tokens = count_words(
        documents, folder, ngrams_per_shard // 4 + 1
    )
    distribute_to_executors(spark, vocabulary)
    num_shards = max(
        n_tokens // ngrams_per_shard + 1, spark.sparkContext.defaultParallelism
    )
    with Workspace(spark):
        order_metadata = count_ngrams(
            documents, vocabulary, order, min_count, num_shards, ngrams_per_shard
        )
    metadata = {
        "n_tokens": n_tokens,
        "n_distinct": n_distinct,
        "words": vocabulary.describe(),
        "orders": order_metadata,
    }
    with create_file(f"{folder}/model.json") as stream:
        stream.write(json.dumps(metadata).encode())
    return load_model(spark, folder)


def load_model(spark: SparkSession, folder: str) -> KneserNeyModel:
    """Load a model saved by `train_model`."""
    folder = get_qualified_path(spark, folder)
    with open_file(f"{folder}/model.json") as stream:
        metadata = json.loads(stream.read())
    vocabulary = HashArrays(folder, **metadata["words"])
    tables = [HashArrays(folder, **order["table"]) for order in metadata["orders"]]
    for table in (vocabulary, *tables):
        distribute_to_executors(spark, table)
    discounts = [
        estimate_discounts(*order["lowest_counts"]) for order in metadata["orders"]
    ]
    follower_stats = 0, 0, 0, 0, 0
    for unigrams in metadata["orders"][:1]:
        n1, n2 = unigrams["lowest_counts"][:2]
        follower_stats = unigrams["total"], n1, n2, unigrams["distinct"] - n1 - n2, 0
    return KneserNeyModel(
        metadata["n_tokens"],
        metadata["n_distinct"],
        vocabulary,
        tables,
        discounts,
        follower_stats,
    )


def score_documents(docs: DataFrame, model: KneserNeyModel) -> DataFrame:
    """Score documents without a shuffle, returning one row per document.

    `score` is the log10 probability of the whole text and `perplexity` is the inverse probability per token.
    `unigram_score` is the baseline log10 probability under an add-one smoothed unigram model. `n_known` is how many of
    the `n_tokens` are in the vocabulary. A null or empty text is one end token. Rows with a null or duplicate id are
    scored normally, other columns are ignored, and empty input returns no rows.
    """

    def score_batch(batch: pa.RecordBatch) -> Columns:
        return {"doc_id": batch["doc_id"]} | model.score(Words.split(batch["text"]))

    return map_text_batches(
        select_texts(docs), score_batch, f"doc_id long, {SCORES_SCHEMA}"
    )


def estimate_discounts(
    n1: int, n2: int, n3: int, n4: int
) -> tuple[float, float, float]:
    """Estimate the discounts for counts of 1, 2 and 3+ from the number of n-grams with counts 1 to 4."""
    if not (n1 and n2 and n3 and n4):
        return FALLBACK_DISCOUNTS
    y = n1 / (n1 + 2 * n2)
    discounts = 1 - 2 * y * n2 / n1, 2 - 3 * y * n3 / n2, 3 - 4 * y * n4 / n3
    return discounts if min(discounts) > 0 else FALLBACK_DISCOUNTS
