"""Approximate similarity join using an inverted file (IVF) index (Sivic and Zisserman, 2003).

Centroids partition the vectors into cells by direction. Each right product is indexed in its nearest cell, and each
left product probes its few nearest cells. Only products that share a cell are compared, so each pair is scored at most
once and has its exact similarity. With about sqrt(n) cells, the cost is O(n ** 1.5).

The required probe count depends on the encoder and the catalogs, so it is calibrated from the data.
"""

import logging
import math
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from twinshelf.functions.vectors import to_matrix
from twinshelf.operators.cosine_join import (
    MAX_TILE_EDGE,
    STREAMED_TO_BUFFERED_RATIO,
    broadcast_cosine_join,
    cosine_join,
    cosine_join_within_groups,
    cast_to_float32,
)
from twinshelf.operators.frames import sample_by_hash, get_top_n_per_key
from twinshelf.operators.pairs import (
    SideSizes,
    count_by_retailer,
    is_left,
    replicate_across_grid,
)
from twinshelf.operators.tile_scoring import find_canonical_rows
from twinshelf.session import checkpoint, get_task_count
from twinshelf.settings import LEFT, PAIR_KEY, PRODUCT_KEY

log = logging.getLogger(__name__)

# Maximum sample size for fitting centroids (100 MB of 768-dimensional vectors). All products are still indexed.
MAX_SAMPLE = 32_768
MIN_SAMPLE_PER_CELL = 8
KMEANS_ITERATIONS = 8
# Every fourth left product in the sample, up to this limit, is held out from training to measure recall.
MAX_CALIBRATION_QUERIES = 1_024
# An index that probes more than this fraction of its cells is slower than the exact join.
MAX_PROBED_FRACTION = 0.25

# Vectors scaled to this norm and rounded to integers have exact dot products in float32. This makes cell assignment
# deterministic across machines and batches.
QUANTIZED_NORM = 2_048
VECTOR_BATCH_SIZE = 512


def approximate_cosine_join(
    products: DataFrame,
    min_similarity: float,
    recall: float,
    top_k: int | None = None,
    num_cells: int | None = None,
) -> DataFrame:
    """Return a subset of the `cosine_join` pairs, targeting at least `recall`. Identical vectors are always compared.

    The result is independent of input order. Falls back to the exact join when an index would not save work.
    """
    products = checkpoint(cast_to_float32(products))
    sizes = count_by_retailer(products)
    if all(sizes):
        index = InvertedFileIndex.fit(
            products, sizes, min_similarity, recall, top_k, num_cells
        )
        log.info(
            "a recall of %s takes %d of %d cells",
            recall,
            index.probes,
            len(index.centroids),
        )
        if index.probes <= MAX_PROBED_FRACTION * len(index.centroids):
            return index.join(products, min_similarity, top_k)
    return cosine_join(products, sizes, min_similarity, top_k)


def measure_recall(
    products: DataFrame, matches: DataFrame, min_similarity: float, id_modulus: int = 50
) -> DataFrame:
    """Return one row with `exact_pairs`, `found_pairs` and `recall` for left ids divisible by `id_modulus`."""
    sample = products.filter(
        ~is_left() | (F.col("product_id") % id_modulus == 0)
    ).select(*PRODUCT_KEY, "embedding")
    exact_pairs = cosine_join(sample, count_by_retailer(sample), min_similarity)
    hits = matches.filter(F.col("left_id") % id_modulus == 0).select(
        *PAIR_KEY, F.lit(1).alias("hit")
    )
    return exact_pairs.join(hits, PAIR_KEY, "left").agg(
        F.count("*").alias("exact_pairs"),
        F.count("hit").alias("found_pairs"),
        F.try_divide(F.count("hit"), F.count("*")).alias("recall"),
    )


@dataclass(frozen=True)
class InvertedFileIndex:
    """An IVF index: cell `centroids`, `probes` per left product, and estimated left and right counts per cell."""

    centroids: np.ndarray
    probes: int
    expected_own: np.ndarray
    expected_listed: np.ndarray

    @classmethod
    def fit(
        cls,
        products: DataFrame,
        sizes: SideSizes,
        min_similarity: float,
        recall: float,
        top_k: int | None = None,
        num_cells: int | None = None,
        max_sample: int = MAX_SAMPLE,
    ) -> Self:
        """Fit `num_cells` centroids on at most `max_sample` products and find the minimum probe count for `recall`."""
        embeddings = cast_to_float32(products).select(*PRODUCT_KEY, "embedding")
        sample = sample_by_hash(embeddings, PRODUCT_KEY, sum(sizes), max_sample)
        vectors = _quantize_vectors(to_matrix(sample["embedding"].combine_chunks()))
        left_mask = np.asarray(pc.equal(sample["source_retailer"], LEFT))
        query_indices = np.flatnonzero(left_mask)[1::4][:MAX_CALIBRATION_QUERIES]
        centroids = fit_centroids(
            np.delete(vectors, query_indices, axis=0),
            num_cells or math.isqrt(sum(sizes)),
        )

        pair_counts = _count_pairs_by_probe(
            sample.take(query_indices),
            embeddings.filter(~is_left()),
            centroids,
            min_similarity,
            top_k,
        )
        num_probes = choose_probe_count(recall, pair_counts)
        scale = sum(sizes) / len(vectors)
        expected_counts = (
            scale
            * np.bincount(
                find_nearest_cells(vectors[mask], centroids, k).ravel(),
                minlength=len(centroids),
            )
            for mask, k in ((left_mask, num_probes), (~left_mask, 1))
        )
        return cls(centroids, num_probes, *expected_counts)

    def join(
        self,
        products: DataFrame,
        min_similarity: float,
        top_k: int | None = None,
        max_tile_edge: int = MAX_TILE_EDGE // 2,
    ) -> DataFrame:
        """Return similar pairs of products that share a cell. Large cells are tiled across tasks to limit skew."""
        spark = products.sparkSession
        grids = {
            "bucket": np.arange(len(self.centroids), dtype=np.int32),
            "height": (self.expected_own // max_tile_edge + 1).astype(np.int64),
            "width": (
                self.expected_listed // (STREAMED_TO_BUFFERED_RATIO * max_tile_edge) + 1
            ).astype(np.int64),
        }
        assigned = products.withColumn(
            "bucket", F.explode(_assign_cells(self.centroids, self.probes))
        )
        assigned = assigned.join(
            F.broadcast(spark.createDataFrame(pa.table(grids))), "bucket"
        )
        tiles = replicate_across_grid(assigned, F.col("height"), F.col("width")).drop(
            "height", "width"
        )
        tile_key = ["bucket", "cell"]
        return cosine_join_within_groups(
            tiles.repartition(get_task_count(spark), *tile_key),
            tile_key,
            min_similarity,
            top_k,
        )


def fit_centroids(vectors: np.ndarray, num_cells: int) -> np.ndarray:
    """Run spherical k-means on quantized, randomly ordered vectors, deduplicated to avoid duplicate centroids."""
    vectors = vectors[np.unique(find_canonical_rows(vectors))]
    centroids = vectors[
        : max(min(num_cells, len(vectors) // MIN_SAMPLE_PER_CELL), 1)
    ].copy()
    for _ in range(KMEANS_ITERATIONS):
        assignments = find_nearest_cells(vectors, centroids, 1).ravel()
        for cell in range(len(centroids)):
            vector_sum = vectors[assignments == cell].sum(
                axis=0, dtype=np.float64, keepdims=True
            )
            if vector_sum.any():
                centroids[cell] = _quantize_vectors(vector_sum)
    return centroids


def find_nearest_cells(
    vectors: np.ndarray, centroids: np.ndarray, k: int
) -> np.ndarray:
    """Return the `k` nearest cells for each quantized vector, nearest first, breaking ties by lower cell index."""
    nearest = np.empty((len(vectors), k), dtype=np.int32)
    for start in range(0, len(vectors), VECTOR_BATCH_SIZE):
        batch = slice(start, start + VECTOR_BATCH_SIZE)
        sort_keys = np.arange(len(centroids)) - (vectors[batch] @ centroids.T).astype(
            np.int64
        ) * len(centroids)
        nearest[batch] = np.sort(np.partition(sort_keys, k - 1)[:, :k]) % len(centroids)
    return nearest


def choose_probe_count(recall: float, pair_counts: np.ndarray) -> int:
    """Return the minimum probe count that achieves `recall`, given each query's pair counts in probe order.

    Both micro- and macro-averaged recall must meet the target with a margin of two standard errors, so a query with
    many easy pairs cannot mask misses elsewhere. If there are no calibration pairs, all cells are probed.
    """
    cumulative = np.cumsum(pair_counts[pair_counts.any(axis=1)], axis=1)
    if not len(cumulative):
        return pair_counts.shape[1]
    recall_curve = np.minimum(
        cumulative.sum(axis=0) / cumulative[:, -1].sum(),
        (cumulative / cumulative[:, -1:]).mean(axis=0),
    )
    margin = 2 * math.sqrt(recall * (1 - recall) / len(cumulative))
    return int(np.searchsorted(recall_curve, min(recall + margin, 1))) + 1


def _count_pairs_by_probe(
    queries: pa.Table,
    right_products: DataFrame,
    centroids: np.ndarray,
    min_similarity: float,
    top_k: int | None,
) -> np.ndarray:
    """Run the exact join for the calibration queries and count each query's pairs by the probe that would find them."""
    pair_counts = np.zeros((len(queries), len(centroids)), dtype=np.int64)
    if not len(queries):
        return pair_counts
    # `place` holds the row index in `pair_counts` for a query, and the cell index for a right product.
    queries_df = right_products.sparkSession.createDataFrame(
        queries.append_column("place", pa.array(range(len(queries))))
    )
    exact_pairs = broadcast_cosine_join(
        queries_df,
        right_products.withColumn("place", _assign_cells(centroids, 1)[0]),
        min_similarity,
        top_k,
    )
    if top_k:
        exact_pairs = get_top_n_per_key(
            exact_pairs,
            ["left_place"],
            [F.desc("semantic_similarity"), F.col("right_id")],
            top_k,
            "rank",
        )
    query_indices, cells, counts = map(
        np.asarray,
        exact_pairs.groupBy("left_place", "right_place").count().toArrow().columns,
    )
    pair_counts[query_indices, cells] = counts
    vectors = _quantize_vectors(to_matrix(queries["embedding"].combine_chunks()))
    return np.take_along_axis(
        pair_counts, find_nearest_cells(vectors, centroids, len(centroids)), axis=1
    )


def _assign_cells(centroids: np.ndarray, num_probes: int) -> Column:
    """Return the `num_probes` nearest cells for a left product, or the single nearest cell for a right product."""

    @F.arrow_udf("array<int>")
    def assign_cells_udf(vectors: pa.Array, left_mask: pa.Array) -> pa.Array:
        nearest = find_nearest_cells(
            _quantize_vectors(to_matrix(vectors)), centroids, num_probes
        )
        counts = np.where(left_mask, num_probes, 1)
        offsets = np.append(0, np.cumsum(counts)).astype(np.int32)
        return pa.ListArray.from_arrays(
            offsets, nearest[np.arange(num_probes) < counts[:, None]]
        )

    return assign_cells_udf(F.col("embedding").cast("array<float>"), is_left())


def _quantize_vectors(vectors: np.ndarray) -> np.ndarray:
    norms = np.sqrt(np.einsum("ij,ij->i", vectors, vectors, dtype=np.float64))
    return np.rint(vectors * (QUANTIZED_NORM / norms)[:, None]).astype(np.float32)
