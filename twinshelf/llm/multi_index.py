"""An inverted multi-index (Babenko and Lempitsky, 2012) for exact search over labelled integer vectors.

Two small codebooks, one for each half of the dimensions, are fitted on a sample and used to encode every row.
Rows are hash-partitioned into shards by id, so even a very frequent vector or label causes no skew.
Each task searches one shard for one block of queries, reading both from shared storage.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from twinshelf.llm.arrays import from_lists, bounds_to_row_indices, concat_ranges
from twinshelf.llm.multi_sequence import TopKTracker, VectorBatch, Shard, split_halves
from twinshelf.llm.storage import Workspace
from twinshelf.llm.tasks import Columns, map_batches
from twinshelf.operators.frames import sample_by_hash, get_top_n_per_key
from twinshelf.sources.blocks import BlockStore, map_tiles

# Integers up to this magnitude are exactly representable as doubles.
MAX_SCORE = 2**53
KMEANS_ITERATIONS = 10

ROWS_SCHEMA = "id long, label string, vector array<long>"
CODES = ("first_code", "second_code")
DISTANCES = ("first_distance", "second_distance")


@dataclass(frozen=True)
class MultiIndexConfig:
    """Index tuning parameters. They affect speed and memory usage, but never the results.

    Each codebook has up to `codewords` entries, fitted on at most `max_sample` rows. A shard holds about
    `values_per_shard` vector components, and a task processes about `queries_per_block` queries.
    """

    codewords: int = 16
    max_sample: int = 4_096
    values_per_shard: int = 1 << 22
    queries_per_block: int = 1_024


class MultiIndex:
    """An index of materialized `ROWS_SCHEMA` rows (no nulls or duplicate ids), valid for the workspace's lifetime."""

    def __init__(
        self,
        workspace: Workspace,
        rows: DataFrame,
        shape: MultiIndexConfig = MultiIndexConfig(),
    ) -> None:
        row_max_abs = F.greatest(
            F.array_max("vector").cast("double"), -F.array_min("vector").cast("double")
        )
        num_rows, dim, max_abs = (
            rows.agg(F.count("*"), F.max(F.size("vector")), F.max(row_max_abs))
            .fillna(0)
            .first()
        )
        if dim * max_abs**2 > MAX_SCORE:
            raise ValueError(
                f"components of {max_abs:g} are too large for exact scores; use a smaller scale"
            )
        sample = sample_by_hash(
            rows.select("id", "vector"), ["id"], num_rows, shape.max_sample
        )["vector"].combine_chunks()
        codebooks = [
            fit_codebook(half, shape.codewords)
            for half in split_halves(_to_padded_matrix(sample, dim))
        ]

        def encode_batch(batch: pa.RecordBatch) -> Columns:
            codes, distances = zip(
                *map(
                    quantize,
                    split_halves(_to_padded_matrix(batch["vector"], dim)),
                    codebooks,
                )
            )
            return dict(
                zip(
                    (*batch.column_names, *CODES, *DISTANCES),
                    (*batch.columns, *codes, *distances),
                )
            )

        schema = ", ".join(
            [
                ROWS_SCHEMA,
                *(f"{name} int" for name in CODES),
                *(f"{name} double" for name in DISTANCES),
            ]
        )
        encoded_df = map_batches(
            rows, lambda batches: map(encode_batch, batches), schema
        )
        parallelism = rows.sparkSession.sparkContext.defaultParallelism
        self._shards = max(
            math.ceil(num_rows * dim / shape.values_per_shard), parallelism
        )
        self._blocks = BlockStore.write(
            encoded_df, F.pmod(F.xxhash64("id"), self._shards), workspace.new_path()
        )
        self._work = workspace
        self._shape = shape
        self._codebooks = codebooks
        self._width = dim

    def search(self, queries: DataFrame, limit: int, same_label: bool) -> DataFrame:
        """Return the top `limit` rows per query and score window, as query_id, window, id, score and rank.

        Queries are materialized `ROWS_SCHEMA` rows plus `lows` and `highs`, the inclusive bounds of their zero-indexed
        score windows. Rows with the query's own id are excluded. If `same_label` is true, only rows with the query's
        label are considered; otherwise only rows with a different label are.
        """
        num_query_blocks = queries.count() // self._shape.queries_per_block + 1
        query_store = BlockStore.write(
            queries, F.pmod(F.xxhash64("id"), num_query_blocks), self._work.new_path()
        )
        index_store = self._blocks
        codebooks = self._codebooks
        dim = self._width

        def search_tile(block: int, shard: int) -> Iterator[pa.RecordBatch]:
            query_batch = query_store.read(block)
            index_batch = index_store.read(shard)
            if not (len(query_batch) and len(index_batch)):
                return
            labels = pc.unique(query_batch["label"])
            num_windows = np.diff(query_batch["lows"].offsets).max()
            top_k = TopKTracker(
                *(
                    _to_padded_matrix(query_batch[name], num_windows, np.nan)
                    for name in ("lows", "highs")
                ),
                limit,
            )
            codes_and_distances = (
                np.stack([index_batch[name] for name in names])
                for names in (CODES, DISTANCES)
            )
            index_rows, query_rows = (
                _to_vector_batch(batch, labels, dim)
                for batch in (index_batch, query_batch)
            )
            Shard(index_rows, codebooks, *codes_and_distances).search(
                query_rows, top_k, same_label
            )
            query_idx, windows, scores, ids = top_k.settle()
            yield pa.record_batch(
                {
                    "query_id": query_rows.ids[query_idx],
                    "window": windows,
                    "id": ids,
                    "score": scores,
                }
            )

        schema = "query_id long, window long, id long, score long"
        shard_results_df = map_tiles(
            queries.sparkSession, num_query_blocks, self._shards, search_tile, schema
        )
        return get_top_n_per_key(
            shard_results_df,
            ["query_id", "window"],
            [F.desc("score"), F.col("id")],
            limit,
            "rank",
        )


def fit_codebook(vectors: np.ndarray, max_codewords: int) -> np.ndarray:
    """Fit between 1 and `max_codewords` codewords with k-means, initialized from the first distinct vectors."""
    seed_indices = (
        np.sort(np.unique(vectors, axis=0, return_index=True)[1])[:max_codewords]
        if vectors.size
        else []
    )
    codebook = (
        vectors[seed_indices] if len(seed_indices) else np.zeros((1, vectors.shape[1]))
    )
    for _ in range(KMEANS_ITERATIONS):
        codes, _ = quantize(vectors, codebook)
        for code in np.unique(codes):
            codebook[code] = vectors[codes == code].mean(axis=0)
    return codebook


def quantize(
    vectors: np.ndarray, codebook: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the index of each vector's nearest codeword and the distance to it."""
    codes = np.argmin(
        np.square(codebook).sum(axis=1) - 2 * vectors @ codebook.T, axis=1
    )
    return codes, np.linalg.norm(vectors - codebook[codes], axis=1)


def _to_vector_batch(batch: pa.RecordBatch, labels: pa.Array, dim: int) -> VectorBatch:
    label_codes = pc.index_in(batch["label"], labels).fill_null(-1).to_numpy()
    return VectorBatch(
        batch["id"].to_numpy(), label_codes, _to_padded_matrix(batch["vector"], dim)
    )


def _to_padded_matrix(lists: pa.Array, width: int, fill_value: float = 0) -> np.ndarray:
    matrix = np.full((len(lists), width), fill_value, dtype=np.float64)
    if len(lists):
        values, bounds = from_lists(lists)
        matrix[bounds_to_row_indices(bounds), concat_ranges(0, np.diff(bounds))] = (
            values
        )
    return matrix
