"""Count each group of exact or near duplicates once in corpus statistics.

A text is its group's representative if it has the minimum hash in all of its MinHash buckets. This needs only
aggregations, which reduce large groups before the shuffle, and is independent of ids and row order. Bucket collisions
are not verified against the shingle sets, so the groups are broader than those of near dedup: use them to weight texts,
not to remove them.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from twinshelf.llm.arrays import to_lists
from twinshelf.llm.minhash import (
    compute_band_keys,
    compute_num_bands,
    compute_shingle_sets,
)
from twinshelf.llm.near_dedup import NearDedupConfig
from twinshelf.llm.storage import Workspace
from twinshelf.llm.tasks import Columns, map_text_batches
from twinshelf.operators.frames import broadcast_if_small, union_by_name


def text_hash() -> Column:
    """Return the hash column that `DuplicateGroups` uses to identify a text."""
    return F.xxhash64("text").alias("text_hash")


class DuplicateGroups:
    """Duplicate groups among rows with `text` and `text_hash`, valid for the lifetime of the workspace."""

    def __init__(
        self,
        workspace: Workspace,
        documents: DataFrame,
        similarity: NearDedupConfig = NearDedupConfig(),
    ) -> None:
        num_bands = compute_num_bands(similarity.threshold, similarity.miss_rate)

        def compute_buckets(batch: pa.RecordBatch) -> Columns:
            shingles, bounds = compute_shingle_sets(
                batch["text"], similarity.shingle_words
            )
            buckets = to_lists(
                compute_band_keys(shingles, bounds, num_bands).ravel(),
                num_bands * np.arange(len(bounds)),
            )
            return {"text_hash": batch["text_hash"], "buckets": buckets}

        with Workspace(documents.sparkSession) as temp_workspace:
            schema = "text_hash long, buckets array<long>"
            signatures = temp_workspace.table(
                map_text_batches(
                    documents.select("text", "text_hash"), compute_buckets, schema
                )
            )
            bucket_members = signatures.select(
                "text_hash", F.explode("buckets").alias("bucket")
            )
            bucket_minimums = bucket_members.groupBy("bucket").agg(
                F.min("text_hash").alias("text_hash")
            )
            duplicates = workspace.table(
                union_by_name([signatures.select("text_hash"), bucket_minimums])
                .groupBy("text_hash")
                .agg(
                    F.count_if(F.isnull("bucket")).alias("rows"),
                    (F.count("bucket") == num_bands).alias("leads"),
                )
                .filter((F.col("rows") > 1) | ~F.col("leads"))
            )
        self._work = workspace
        self._copied = broadcast_if_small(duplicates.select("text_hash"))
        self._leaders = broadcast_if_small(
            duplicates.filter("leads").select("text_hash")
        )

    def once_each(self, df: DataFrame, *group_columns: str) -> DataFrame:
        """Deduplicate `df`, which must have `text_hash`, to one row per duplicate group.

        With `group_columns`, keep one row per distinct value of those columns among the representative text's rows.
        """
        representatives = df.join(self._leaders, "text_hash", "semi").dropDuplicates(
            ["text_hash", *group_columns]
        )
        return df.join(self._copied, "text_hash", "anti").unionByName(
            self._work.table(representatives)
        )
