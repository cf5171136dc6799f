"""Incremental matching of competitor products against our catalog from a stream of embeddings."""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from twinshelf.operators.cosine_join import MAX_BROADCAST_VECTORS, broadcast_cosine_join
from twinshelf.operators.frames import union_by_name
from twinshelf.operators.matching import rank_and_tier_pairs, score_pairs
from twinshelf.operators.pairs import SideSizes, select_pair_side, select_details
from twinshelf.operators.staging import get_latest_retailer_vectors
from twinshelf.session import checkpoint
from twinshelf.settings import LEFT, RIGHT, WIDE_PROFILE, MatchProfile
from twinshelf.sources import layout
from twinshelf.sources.warehouse import Warehouse
from twinshelf.streaming.runner import start


def track_best_matches(
    vector_stream: DataFrame,
    static_vectors: DataFrame,
    warehouse: Warehouse,
    profile: MatchProfile = WIDE_PROFILE,
    every: str | None = None,
) -> StreamingQuery:
    """Upsert each competitor product's best match in our catalog, or null if it is below the similarity threshold.

    `vector_stream` supplies the competitor's vectors and `static_vectors` holds ours. The state store keeps each
    product's latest vector, so stale or invalid vectors have no effect, and only the products in a micro-batch are
    scored. For exact matching, the batch is broadcast to avoid shuffling our vectors, unless it is too large.
    """
    own_vectors = checkpoint(
        get_latest_retailer_vectors(
            static_vectors.filter(F.col("source_retailer") == LEFT)
        )
    )
    own_count, profile = own_vectors.count(), replace(profile, cap=1)

    def upsert_best_matches(batch_df: DataFrame, _: int) -> None:
        competitor_vectors = checkpoint(batch_df)
        # Candidates are ranked per left product, so put the competitor on the left side.
        swapped_sides = _with_source_retailer(
            competitor_vectors, LEFT
        ), _with_source_retailer(own_vectors, RIGHT)
        sizes = SideSizes(competitor_vectors.count(), own_count)
        if sizes.left <= MAX_BROADCAST_VECTORS and not profile.recall:
            pairs = broadcast_cosine_join(*swapped_sides, profile.floor, profile.cap)
        else:
            pairs = score_pairs(union_by_name(swapped_sides), sizes, profile)
        matches = rank_and_tier_pairs(pairs, profile, own_count)
        id_columns = F.col("left_id").alias("right_id"), F.col("right_id").alias(
            "left_id"
        )
        best_matches = matches.select(
            *id_columns, "semantic_similarity", "match_confidence"
        )
        competitor_ids = select_pair_side(select_details(competitor_vectors), RIGHT)
        warehouse.upsert(
            layout.BEST_OWN_MATCHES,
            competitor_ids.join(best_matches, "right_id", "left"),
        )

    latest_vectors = get_latest_retailer_vectors(
        vector_stream.filter(F.col("source_retailer") == RIGHT)
    )
    return start(
        latest_vectors.writeStream.outputMode("update").foreachBatch(
            upsert_best_matches
        ),
        warehouse,
        "best_own_matches",
        every,
    )


def _with_source_retailer(vectors: DataFrame, retailer: str) -> DataFrame:
    return vectors.select(
        F.lit(retailer).alias("source_retailer"), "product_id", "embedding"
    )
