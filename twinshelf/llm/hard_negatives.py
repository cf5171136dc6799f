"""Mine hard negatives for contrastive training: rows with a different label that score nearly as high as a positive.

A negative that scores almost as high as the positive, or higher, is probably mislabelled, and one that scores far lower
provides no training signal. Negatives are therefore selected from a score range below each positive's score.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from twinshelf.llm.multi_index import MAX_SCORE, MultiIndexConfig, MultiIndex
from twinshelf.llm.storage import Workspace
from twinshelf.operators.frames import get_max_row_per_key
from twinshelf.session import checkpoint


@dataclass(frozen=True)
class MiningConfig:
    """Mining settings, including the number of `positives` per anchor and `negatives` per positive.

    A negative must score between `min_percent` and `max_percent` of its positive, inclusive. Each component x is
    quantised to floor(`scale` * x), so scores are integers that do not depend on summation order.
    """

    positives: int = 5
    negatives: int = 10
    min_percent: int = 30
    max_percent: int = 90
    scale: float = 256

    def __post_init__(self) -> None:
        if (
            min(self.positives, self.negatives) < 1
            or not 0 <= self.min_percent <= self.max_percent <= 1000
        ):
            raise ValueError(
                f"expected at least one positive and negative, and ascending percentages, got {self}"
            )


def mine_hard_negatives(
    embeddings: DataFrame,
    is_anchor: Column,
    config: MiningConfig = MiningConfig(),
    shape: MultiIndexConfig = MultiIndexConfig(),
) -> DataFrame:
    """Find hard negatives for each anchor's positives using exact search.

    `embeddings` has `vec_id`, `embedding` and `label`. Returns anchor_id, positive_id, rank, negative_id,
    positive_score and negative_score.

    Rows are ranked by their inner product with the anchor, descending, with ties broken by the smaller id. An anchor's
    positives are the top rows with the same label, excluding itself. Each positive's negatives are the top rows with a
    different label within its score range, ranked from 1. There may be fewer of either than requested, and a positive
    that scores below zero has no negatives.

    Rows with a null id, label or vector, or with a null or non-finite component, are dropped. Rows are deduplicated by
    id, keeping the greatest label and vector. Shorter or empty vectors are zero-padded, and input whose scores could
    exceed 2 ** 53 is rejected. Other columns are ignored, and input that is empty or has no anchors returns no rows.
    """
    with Workspace(embeddings.sparkSession) as workspace:
        vectors = workspace.table(
            _prepare_embeddings(embeddings, is_anchor, config.scale)
        )
        index = MultiIndex(workspace, vectors.drop("anchor"), shape)
        anchors = vectors.filter("anchor").drop("anchor")

        full_score_range = {
            "lows": F.array(F.lit(-MAX_SCORE)),
            "highs": F.array(F.lit(MAX_SCORE)),
        }
        positives = workspace.table(
            index.search(
                anchors.withColumns(full_score_range), config.positives, same_label=True
            )
        )
        score_ranges = positives.groupBy(F.col("query_id").alias("id")).agg(
            *_negative_score_bounds(config)
        )
        negatives = index.search(
            workspace.table(anchors.join(score_ranges, "id")),
            config.negatives,
            same_label=False,
        )

        renamed_positives = positives.withColumnsRenamed(
            {"id": "positive_id", "score": "positive_score"}
        )
        positives_by_range = renamed_positives.withColumn(
            "window", F.col("rank") - 1
        ).drop("rank")
        return checkpoint(
            negatives.join(positives_by_range, ["query_id", "window"]).select(
                F.col("query_id").alias("anchor_id"),
                "positive_id",
                "rank",
                F.col("id").alias("negative_id"),
                "positive_score",
                F.col("score").alias("negative_score"),
            )
        )


def _prepare_embeddings(
    embeddings: DataFrame, is_anchor: Column, scale: float
) -> DataFrame:
    components = F.col("embedding").cast("array<double>")
    # The comparison is null for a null component and false for NaN, which sorts above infinity.
    finite_embeddings = embeddings.filter(
        F.forall(components, lambda x: F.abs(x) < float("inf"))
    )
    vectors = finite_embeddings.select(
        F.col("vec_id").cast("long").alias("id"),
        F.col("label").cast("string").alias("label"),
        F.transform(components, lambda x: F.floor(x * scale)).alias("vector"),
        is_anchor.alias("anchor"),
    )
    return get_max_row_per_key(
        vectors.dropna(subset=["id", "label"]), ["id"], ["label", "vector", "anchor"]
    )


def _negative_score_bounds(config: MiningConfig) -> list[Column]:
    """Aggregate the `lows` and `highs` score bounds for an anchor's positives in rank order, rounded inwards."""

    def floor_score_percent(percent: int) -> Column:
        return F.expr(f"(score * {percent} - pmod(score * {percent}, 100)) DIV 100")

    bounds = (-floor_score_percent(-config.min_percent)).alias(
        "lows"
    ), floor_score_percent(config.max_percent).alias("highs")
    bounds_by_rank = F.sort_array(F.collect_list(F.struct("rank", *bounds)))
    return [bounds_by_rank[name].alias(name) for name in ("lows", "highs")]
