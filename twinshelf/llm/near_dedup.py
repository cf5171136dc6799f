"""Near-duplicate detection using circulant MinHash, with candidates verified against their full shingle sets.

Two documents are linked if the Jaccard similarity of their shingle sets meets the threshold, and each connected
component is a duplicate cluster. A set holds the 64-bit hashes of a text's distinct ASCII-lowercased shingles. A text
shorter than the shingle size is one shingle. Documents with identical sets are collapsed into one node before searching.
"""

from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from twinshelf.llm.arrays import to_lists
from twinshelf.llm.documents import (
    ROW_KEY,
    ROW_KEY_SCHEMA,
    row_key_columns,
    select_texts,
    exclude_by_row_key,
)
from twinshelf.llm.minhash import (
    compute_band_keys,
    compute_num_bands,
    compute_shingle_sets,
)
from twinshelf.llm.set_linking import SetLinker
from twinshelf.llm.storage import Workspace
from twinshelf.llm.tasks import Columns, map_text_batches
from twinshelf.operators.frames import broadcast_if_small
from twinshelf.session import checkpoint


@dataclass(frozen=True)
class NearDedupConfig:
    """Similarity and search settings for near-duplicate detection.

    `miss_rate` bounds the probability that a pair exactly at the threshold shares no LSH band; that probability drops
    steeply above the threshold. `sets_per_block` limits how many sets a task compares at once, and never affects results.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    miss_rate: float = 1e-6
    sets_per_block: int = 256

    def __post_init__(self) -> None:
        if not (
            0 < self.threshold <= 1
            and 0 < self.miss_rate < 1
            and self.shingle_words >= 1
        ):
            raise ValueError(
                "threshold must be in (0, 1], miss_rate in (0, 1) and shingle_words at least 1"
            )


def mark_near_duplicates(
    docs: DataFrame, config: NearDedupConfig = NearDedupConfig()
) -> DataFrame:
    """Flag near-duplicates, returning one row per document with doc_id, n_shingles, component_id and kept.

    `component_id` is the smallest id in the document's component, and `kept` is true if the document has that id.
    A null text or one without words has an empty set and matches nothing. `component_id` is null only if the component
    has no non-null id. Duplicate rows get the same result, while different texts with the same id are evaluated
    separately. Other columns are ignored, and empty input returns no rows.
    """
    return _assign_components(docs, config).drop(*ROW_KEY)


def drop_near_duplicates(
    docs: DataFrame, config: NearDedupConfig = NearDedupConfig()
) -> DataFrame:
    """Return the rows that `mark_near_duplicates` keeps, preserving all input columns regardless of their names."""
    return exclude_by_row_key(
        docs, _assign_components(docs, config).filter(~F.col("kept"))
    )


def _assign_components(docs: DataFrame, config: NearDedupConfig) -> DataFrame:
    documents = select_texts(docs, *row_key_columns())
    with Workspace(docs.sparkSession) as workspace:
        signatures_df = workspace.table(_with_signatures(documents, config))
        nodes_df = workspace.table(
            signatures_df.filter(F.col("n_shingles") > 0)
            .groupBy("set_hash", "n_shingles")
            .agg(
                F.min("doc_id").alias("first_id"),
                F.min(F.struct(*ROW_KEY, "buckets")).alias("sample"),
            )
            .select(
                F.monotonically_increasing_id().alias("node"),
                "set_hash",
                "n_shingles",
                "first_id",
                "sample.*",
            )
        )
        linker = SetLinker(
            workspace,
            Fraction(config.threshold).limit_denominator(10_000),
            config.sets_per_block,
        )
        candidates_df = linker.shared_buckets(
            nodes_df.select("node", "n_shingles", F.explode("buckets").alias("bucket"))
        )
        shingles_df = workspace.table(
            _recompute_shingle_sets(
                documents,
                nodes_df.join(candidates_df.select("node").distinct(), "node"),
                config,
            )
        )
        components_df = linker.components(candidates_df, shingles_df)

        linked_df = workspace.table(
            nodes_df.join(components_df, "node").select("node", "component", "first_id")
        )
        component_ids_df = workspace.table(
            linked_df.groupBy("component").agg(F.min("first_id").alias("name"))
        )
        set_components_df = workspace.table(
            nodes_df.join(
                linked_df.join(component_ids_df, "component").select("node", "name"),
                "node",
                "left",
            ).select("set_hash", F.coalesce("name", "first_id").alias("name"))
        )
        assigned_df = signatures_df.join(
            set_components_df, "set_hash", "left"
        ).withColumn("component_id", F.coalesce("name", "doc_id"))
        is_canonical = F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept")
        return checkpoint(
            assigned_df.select(
                "doc_id", "n_shingles", "component_id", is_canonical, *ROW_KEY
            )
        )


def _with_signatures(documents: DataFrame, config: NearDedupConfig) -> DataFrame:
    num_bands = compute_num_bands(config.threshold, config.miss_rate)

    def compute_batch_signatures(batch: pa.RecordBatch) -> Columns:
        shingles, bounds = compute_shingle_sets(batch["text"], config.shingle_words)
        return {name: batch[name] for name in ("doc_id", *ROW_KEY)} | {
            "n_shingles": np.diff(bounds),
            "set_hash": [
                xxhash.xxh3_128_digest(shingle_set)
                for shingle_set in np.split(shingles, bounds[1:-1])
            ],
            "buckets": to_lists(
                compute_band_keys(shingles, bounds, num_bands).ravel(),
                num_bands * np.arange(len(bounds)),
            ),
        }

    schema = f"doc_id long, {ROW_KEY_SCHEMA}, n_shingles long, set_hash binary, buckets array<long>"
    return map_text_batches(documents, compute_batch_signatures, schema)


def _recompute_shingle_sets(
    documents: DataFrame, nodes_df: DataFrame, config: NearDedupConfig
) -> DataFrame:
    """Recompute `shingles` for the given nodes, since storing them for every document would double the corpus size."""

    def compute_batch_shingles(batch: pa.RecordBatch) -> Columns:
        return {
            "node": batch["node"],
            "shingles": to_lists(
                *compute_shingle_sets(batch["text"], config.shingle_words)
            ),
        }

    node_texts_df = documents.join(
        broadcast_if_small(nodes_df.select("node", *ROW_KEY)), ROW_KEY
    ).select("node", "text")
    return map_text_batches(
        node_texts_df.dropDuplicates(["node"]),
        compute_batch_shingles,
        "node long, shingles array<long>",
    )
