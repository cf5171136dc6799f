"""Filter out documents whose n-gram perplexity is an outlier for their language.

High perplexity indicates gibberish, markup or a wrong language label; low perplexity indicates templated text. Two
base rules apply first: a document needs at least `MIN_WORDS` words, with at most `MAX_REPEAT_PERCENT` percent of them
in repeated windows.
"""

from collections.abc import Mapping
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from twinshelf.llm.copy_groups import DuplicateGroups, text_hash
from twinshelf.llm.documents import (
    ROW_KEY,
    ROW_KEY_SCHEMA,
    row_key_columns,
    select_texts,
    exclude_by_row_key,
)
from twinshelf.llm.kneser_ney import KneserNeyModel, train_model
from twinshelf.llm.storage import Workspace
from twinshelf.llm.tasks import Columns, map_text_batches
from twinshelf.llm.text_statistics import STATISTIC_COLUMNS, compute_text_statistics
from twinshelf.llm.words import Words
from twinshelf.operators.frames import broadcast_if_small
from twinshelf.session import checkpoint

MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30

# A model trained on the corpus it scores must not memorize documents. It therefore counts each duplicate group once,
# uses short n-grams, and ignores singleton n-grams, which would let a document inflate its own score.
DEFAULT_MODEL_ORDER = 2
DEFAULT_MODEL_MIN_COUNT = 2


@dataclass(frozen=True)
class PerplexityBandConfig:
    """Settings for each language's accepted perplexity band. The same rule applies regardless of document count.

    The band is based on the language's median log10 perplexity over documents that pass the base rules. A group of
    exact or near duplicates counts as one document, so that its size cannot skew the band.

    The upper bound is `high_ratio` times the median perplexity, or `fence` spreads above the median if that is higher.
    The spread is the distance from the median to the upper quartile. Because small samples give a noisy estimate, it
    is shrunk toward the pooled spread of all languages, which has the weight of `prior_documents` extra documents.

    The lower bound is `low_share` times the median, on the log scale. A short text may be predictable by chance because
    of a boilerplate sentence or two, so a text's total probability may be 10 ** `allowance` times higher than that
    bound implies.

    `fixed` overrides both bounds for the languages it lists.
    """

    high_ratio: float = 5.0
    fence: float = 4.0
    prior_documents: float = 20
    low_share: float = 0.45
    allowance: float = 15
    fixed: Mapping[str, tuple[float, float]] = field(default_factory=dict)

    def limits(self, pooled_spread: float) -> dict[str, Column]:
        """Build the perplexity bound columns from `n_words` and the per-`lang` `median`, `spread` and `documents`."""
        median = F.col("median")
        doc_count = F.col("documents")
        language_weight = doc_count / (doc_count + self.prior_documents)
        spread = (
            language_weight * F.col("spread") + (1 - language_weight) * pooled_spread
        )
        low = F.pow(
            10, self.low_share * median - self.allowance / (F.col("n_words") + 1)
        )
        high = F.pow(10, median) * F.greatest(
            F.pow(10, self.fence * spread), F.lit(self.high_ratio)
        )
        for language, (fixed_low, fixed_high) in self.fixed.items():
            low = F.when(F.col("lang") == language, fixed_low).otherwise(low)
            high = F.when(F.col("lang") == language, fixed_high).otherwise(high)
        return {"min_perplexity": low, "max_perplexity": high}


def evaluate_quality(
    docs: DataFrame,
    model: KneserNeyModel | None = None,
    band_config: PerplexityBandConfig = PerplexityBandConfig(),
) -> DataFrame:
    """Return one row per document: doc_id, `STATISTIC_COLUMNS`, base_failed, kept, perplexity and its two bounds.

    If no `model` is given (such as one trained on trusted text), one is trained on the documents, counting each
    duplicate group once. The bounds are null for a language in which every document fails the base rules.

    Null or empty text has no words and fails the base rules. A null or missing `lang` is treated as its own language,
    and the bounds are inclusive. Duplicate documents and rows with a null or duplicate ID are evaluated normally. Other
    columns are ignored, and empty input produces empty output.
    """
    return _apply_quality_rules(docs, model, band_config).drop(*ROW_KEY)


def drop_low_quality(
    docs: DataFrame,
    model: KneserNeyModel | None = None,
    band_config: PerplexityBandConfig = PerplexityBandConfig(),
) -> DataFrame:
    """Return the rows that pass `evaluate_quality`, preserving all input columns regardless of their names."""
    return exclude_by_row_key(
        docs, _apply_quality_rules(docs, model, band_config).filter(~F.col("kept"))
    )


def _apply_quality_rules(
    docs: DataFrame, model: KneserNeyModel | None, band_config: PerplexityBandConfig
) -> DataFrame:
    language = (
        F.coalesce(F.col("lang").cast("string"), F.lit(""))
        if "lang" in docs.columns
        else F.lit("")
    )
    keyed_docs = select_texts(docs, *row_key_columns(), language.alias("lang")).select(
        "*", text_hash()
    )
    with Workspace(docs.sparkSession) as workspace:
        duplicate_groups = DuplicateGroups(workspace, keyed_docs)
        model = model or train_model(
            duplicate_groups.once_each(keyed_docs),
            workspace.new_path(),
            DEFAULT_MODEL_ORDER,
            DEFAULT_MODEL_MIN_COUNT,
        )
        too_repetitive = 100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col(
            "n_words"
        )
        base_failed = (F.col("n_words") < MIN_WORDS) | too_repetitive
        metrics = workspace.table(
            _compute_quality_metrics(keyed_docs, model)
        ).withColumn("base_failed", base_failed)

        # Rounding reduces the exact percentile to a histogram of a few thousand bins, aggregated before the shuffle.
        quartiles = F.percentile(F.round(F.log10("perplexity"), 3), [0.5, 0.75])
        median = quartiles[0].alias("median")
        spread = (quartiles[1] - quartiles[0]).alias("spread")
        passing_docs = duplicate_groups.once_each(
            metrics.filter(~F.col("base_failed")), "lang"
        )
        language_stats = workspace.table(
            passing_docs.groupBy("lang").agg(
                median, spread, F.count("*").alias("documents")
            )
        )
        pooled_spread = language_stats.selectExpr(
            "sum(documents * spread) / sum(documents)"
        ).first()[0]
        limits = band_config.limits(pooled_spread or 0.0)
        metrics_with_limits = metrics.join(
            broadcast_if_small(language_stats), "lang", "left"
        ).withColumns(limits)
        passes_rules = (
            ~F.col("base_failed") & F.col("perplexity").between(*map(F.col, limits))
        ).alias("kept")
        return checkpoint(
            metrics_with_limits.select(
                "doc_id",
                *STATISTIC_COLUMNS,
                "base_failed",
                passes_rules,
                "perplexity",
                *limits,
                *ROW_KEY,
            )
        )


def _compute_quality_metrics(docs: DataFrame, model: KneserNeyModel) -> DataFrame:
    def compute_batch_metrics(batch: pa.RecordBatch) -> Columns:
        words = Words.split(batch["text"])
        passthrough_columns = {
            name: batch[name] for name in ("doc_id", *ROW_KEY, "lang", "text_hash")
        }
        return (
            passthrough_columns
            | compute_text_statistics(batch["text"], words)
            | model.score(words)
        )

    statistics_schema = ", ".join(f"{name} long" for name in STATISTIC_COLUMNS)
    schema = f"doc_id long, {ROW_KEY_SCHEMA}, lang string, text_hash long, {statistics_schema}, perplexity double"
    return map_text_batches(docs, compute_batch_metrics, schema)
