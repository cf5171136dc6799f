"""Product clustering using connected components of the match graph."""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from twinshelf.operators.pairs import is_left
from twinshelf.session import checkpoint, checkpoint_to_parquet
from twinshelf.settings import LEFT, PAIR_KEY, PRODUCT_KEY, RIGHT

EDGES_PER_TASK = 500_000


def cluster_products(
    products: DataFrame, pairs: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Label each product with its cluster's first member and the cluster's product count per retailer.

    A right (competitor) product belongs to the cluster of its anchor, the matching left (own) product with the lowest
    ID. The graph therefore only needs left products, each linked to the anchors of the right products it matches.
    """
    pairs = checkpoint(pairs.select(*PAIR_KEY))
    anchors, edges = _build_anchors_and_edges(pairs)
    anchor_lookup = anchors.select(
        F.lit(RIGHT).alias("source_retailer"),
        F.col("right_id").alias("product_id"),
        "anchor",
    )

    # Give unmatched right products their own node keys to avoid skew on a null join key.
    node_columns = {
        "cluster_retailer": F.when(
            F.isnull("anchor"), F.col("source_retailer")
        ).otherwise(LEFT),
        "node": F.coalesce("anchor", "product_id"),
    }
    components = find_connected_components(edges, edges_per_task).withColumn(
        "cluster_retailer", F.lit(LEFT)
    )
    members = checkpoint(
        products.join(anchor_lookup, PRODUCT_KEY, "left")
        .withColumns(node_columns)
        .join(components, list(node_columns), "left")
        .select(
            *PRODUCT_KEY,
            "cluster_retailer",
            F.coalesce("component", "node").alias("component"),
        )
    )
    cluster_key = ["cluster_retailer", "component"]
    clusters = members.groupBy(*cluster_key).agg(
        F.min(
            F.when(
                F.col("source_retailer") == F.col("cluster_retailer"),
                F.col("product_id"),
            )
        ).alias("first"),
        F.count_if(is_left()).alias("left_members"),
        F.count_if(~is_left()).alias("right_members"),
    )
    return members.join(checkpoint(clusters), cluster_key, "left").select(
        *PRODUCT_KEY,
        "cluster_retailer",
        F.col("first").alias("cluster_product_id"),
        "left_members",
        "right_members",
    )


def with_components(
    pairs: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Add a `component` column identifying each pair's connected component."""
    pairs = checkpoint(pairs)
    components = find_connected_components(
        _build_anchors_and_edges(pairs)[1], edges_per_task
    ).withColumnRenamed("node", "left_id")
    return pairs.join(components, "left_id", "left").withColumn(
        "component", F.coalesce("component", "left_id")
    )


def find_connected_components(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Label each `node` in the edge list (`a`, `b`) with its `component`, the ID of a representative node.

    Each pass finds local components within each partition, then merges every node into whichever of its local roots
    ranks first in a new random order. This shrinks the graph by a constant factor even if adjacent edges are in
    different partitions (randomised contraction: Bögeholz, Brand and Todor, 2020), so long chains take O(log n)
    passes. Nodes with only self-loops are omitted.
    """
    edges = checkpoint(_normalize_edges(edges))
    mappings = []
    while edge_count := edges.count():
        seed = F.lit(len(mappings))
        num_tasks = math.ceil(edge_count / edges_per_task)
        # The final pass is only complete if all remaining edges are in a single partition.
        partitioned = (
            edges.repartitionByRange(num_tasks, "a", "b")
            if num_tasks > 1
            else edges.repartition(1)
        )
        hashed_edges = partitioned.withColumns(
            {"a_order": F.xxhash64("a", seed), "b_order": F.xxhash64("b", seed)}
        )
        roots = checkpoint(
            hashed_edges.mapInArrow(_find_local_roots, "node long, root long")
        )
        mapping = checkpoint(
            roots.groupBy("node").agg(
                F.min_by("root", F.xxhash64("root", seed)).alias("component")
            )
        )
        mappings.append(mapping)
        if num_tasks == 1:
            break
        contracted = roots.join(mapping.toDF("node", "a"), "node").join(
            mapping.toDF("root", "b"), "root"
        )
        edges = checkpoint_to_parquet(_normalize_edges(contracted))

    labels = mappings.pop() if mappings else edges.toDF("node", "component")
    for previous_mapping in reversed(mappings):
        propagated = previous_mapping.join(
            labels.toDF("component", "final"), "component", "left"
        )
        labels = checkpoint(
            propagated.select(
                "node", F.coalesce("final", "component").alias("component")
            )
        )
    return labels


def _build_anchors_and_edges(pairs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return each right product's `anchor`, and edges from that anchor to all left products matching the product."""
    anchors = checkpoint(
        pairs.groupBy("right_id").agg(F.min("left_id").alias("anchor"))
    )
    edges = pairs.join(anchors, "right_id", "left").select(
        F.col("anchor").alias("a"), F.col("left_id").alias("b")
    )
    return anchors, edges


def _normalize_edges(edges: DataFrame) -> DataFrame:
    endpoints = F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    return edges.filter(F.col("a") != F.col("b")).select(*endpoints).distinct()


def _find_local_roots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Map each node in a partition to its local component's root, the node that ranks first in the random order."""
    buffered_batches = list(batches)
    if not buffered_batches:
        return
    edges = pa.concat_batches(buffered_batches)
    endpoints = np.concatenate([edges["a"], edges["b"]])
    nodes, first_occurrences, endpoint_indices = np.unique(
        endpoints, return_index=True, return_inverse=True
    )
    sort_indices = np.argsort(
        np.concatenate([edges["a_order"], edges["b_order"]])[first_occurrences]
    )
    nodes = nodes[sort_indices]
    a, b = np.argsort(sort_indices)[endpoint_indices].reshape(2, -1)

    root = np.arange(len(nodes))
    while (root[a] != root[b]).any():
        np.minimum.at(root, np.maximum(root[a], root[b]), np.minimum(root[a], root[b]))
        while (root[root] != root).any():
            root = root[root]
    yield pa.record_batch({"node": nodes, "root": nodes[root]})
