"""Exact cosine similarity joins between left (own) and right (competitor) products.

Each input product must have one valid `embedding`. Other columns are passed through with the vector and returned for
both sides of each pair, so a product with many matches never becomes a hot join key. The exception is `own_floor`, an
optional minimum similarity for each left product. Higher values reduce the computation needed.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace
from itertools import chain, islice
from typing import Self

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from twinshelf.operators.frames import get_top_n_per_key
from twinshelf.operators.pairs import SideSizes, is_left, replicate_across_grid
from twinshelf.operators.tile_scoring import OWN_FLOOR_COLUMN, TileScorer
from twinshelf.session import new_scratch_path
from twinshelf.settings import LEFT, PRODUCT_KEY
from twinshelf.sources.blocks import MAX_TASKS, BlockStore, map_tiles
from twinshelf.sources.files import is_arrow_accessible, register_exit_cleanup

# A task buffers its tile's left products (up to about 50 MB of 768-dimensional vectors) and streams a few times as many
# right products. Larger catalogs therefore increase the task count, but not the memory or runtime per task.
MIN_TILE_EDGE = 2_048
MAX_TILE_EDGE = 16_384
STREAMED_TO_BUFFERED_RATIO = 4
STREAMED_AT_ONCE = 2_048
# Shuffled tiles are larger because each additional tile replicates its vectors.
MAX_SHUFFLED_TILE_EDGE = 65_536
MAX_BROADCAST_VECTORS = 16_384

# Number of left products sampled up front to raise the threshold of a top-N query. Only affects performance.
SCOUTS = 512


def cosine_join(
    products: DataFrame,
    sizes: SideSizes,
    min_similarity: float,
    best: int | None = None,
    top: int | None = None,
    max_tile_edge: int | None = None,
) -> DataFrame:
    """Return every pair whose `semantic_similarity` is at least `min_similarity`.

    No index can safely prune pairs at low thresholds in hundreds of dimensions, so this runs as a distributed matrix
    multiplication over equally sized tiles. Each tile is multiplied in one task, emits only the qualifying pairs, and
    has at most about `max_tile_edge` left products. The vectors are eagerly written to shared storage once and kept
    until the application exits; tasks read the two blocks for each tile from there.

    With `best`, return a small candidate set per left product that includes its `best` closest matches. With `top`,
    also prune pairs that cannot be among the `top` most similar overall, keeping ties at the cutoff.
    """
    spark = products.sparkSession
    folder = new_scratch_path(spark)
    if not is_arrow_accessible(spark, folder):
        return shuffled_cosine_join(
            products, sizes, min_similarity, best, max_tile_edge
        )
    tiles = StoredTiles.write(
        products, *grid_shape(spark, sizes, max_tile_edge or MAX_TILE_EDGE), folder
    )
    register_exit_cleanup(spark, folder)
    finder = PairFinder.of(products, min_similarity, best)
    if top:
        finder = replace(finder, min_similarity=tiles.proven_floor(finder, top))
    return tiles.pairs(finder)


def shuffled_cosine_join(
    products: DataFrame,
    sizes: SideSizes,
    min_similarity: float,
    best: int | None = None,
    max_tile_edge: int | None = None,
) -> DataFrame:
    """Run the `cosine_join` fallback for storage only Spark can read, shuffling each vector once per tile it is in."""
    height, width = grid_shape(
        products.sparkSession, sizes, max_tile_edge or MAX_SHUFFLED_TILE_EDGE
    )
    tiles = replicate_across_grid(products, F.lit(height), F.lit(width))
    num_tasks = min(height * width, MAX_TASKS)
    # Hash partitioning would give some tasks several tiles and others none.
    partitioned = tiles.withColumn(
        "task", (F.col("cell") % num_tasks).cast("int")
    ).repartitionById(num_tasks, "task")
    return cosine_join_within_groups(
        partitioned, ["task", "cell"], min_similarity, best
    )


def broadcast_cosine_join(
    left_products: DataFrame,
    right_products: DataFrame,
    min_similarity: float,
    best: int | None = None,
) -> DataFrame:
    """Run a cosine join by broadcasting a small set of left products, so the right side is never shuffled."""
    left_table = left_products.limit(MAX_BROADCAST_VECTORS + 1).toArrow()
    if len(left_table) > MAX_BROADCAST_VECTORS:
        raise ValueError(
            f"more than {MAX_BROADCAST_VECTORS} products are too many to broadcast"
        )
    left_broadcast = right_products.sparkSession.sparkContext.broadcast(
        left_table.select(right_products.columns)
    )
    finder = PairFinder.of(right_products, min_similarity, best)

    def join_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for first_batch in batches:
            yield from finder.pairs(
                chain(
                    left_broadcast.value.cast(first_batch.schema).to_batches(),
                    [first_batch],
                    batches,
                )
            )

    return cast_to_float32(right_products).mapInArrow(join_partition, finder.schema)


def cosine_join_within_groups(
    products: DataFrame, keys: list[str], min_similarity: float, best: int | None
) -> DataFrame:
    """Find similar pairs among products with equal `keys`. Each group's left products must fit in one task's memory."""
    finder = PairFinder.of(products.drop(*keys), min_similarity, best)

    def find_similar_pairs(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return finder.pairs(batches)

    sorted_left_first = cast_to_float32(products).sortWithinPartitions(
        *keys, "source_retailer"
    )
    return sorted_left_first.groupBy(*keys).applyInArrow(
        find_similar_pairs, finder.schema
    )


def cast_to_float32(products: DataFrame) -> DataFrame:
    """Cast `embedding` to `array<float>`, the type used for matrix multiplication."""
    return products.withColumn("embedding", F.col("embedding").cast("array<float>"))


def grid_shape(
    spark: SparkSession, sizes: SideSizes, max_tile_edge: int
) -> tuple[int, int]:
    """Return the height and width of the tile grid.

    Each tile rereads its vectors, so use as few tiles as memory allows, but one per core if they stay large enough.
    """
    num_cores = spark.sparkContext.defaultParallelism
    left_count, right_count = (max(size, 1) for size in sizes)
    height = min(
        max(math.isqrt(num_cores * left_count // right_count), 1),
        num_cores,
        max(left_count // MIN_TILE_EDGE, 2),
    )
    height = max(height, math.ceil(left_count / max_tile_edge))
    width = min(num_cores // height, max(right_count // MIN_TILE_EDGE, 2))
    return height, max(
        width, math.ceil(right_count / (STREAMED_TO_BUFFERED_RATIO * max_tile_edge))
    )


@dataclass(frozen=True)
class PairFinder:
    """Finds the similar pairs in a tile, passing through the `carried` columns of both products."""

    carried: list[str]
    schema: StructType
    min_similarity: float
    best: int | None

    @classmethod
    def of(cls, products: DataFrame, min_similarity: float, best: int | None) -> Self:
        """Create a finder whose output schema is derived from the columns of `products`."""
        passthrough_columns = [
            name
            for name in products.columns
            if name not in (*PRODUCT_KEY, "embedding", OWN_FLOOR_COLUMN)
        ]
        column_mapping = {"id": "product_id"} | dict(
            zip(passthrough_columns, passthrough_columns)
        )
        fields = [
            StructField(f"{side}_{name}", products.schema[column].dataType)
            for name, column in column_mapping.items()
            for side in ("left", "right")
        ]
        schema = StructType(
            [*fields, StructField("semantic_similarity", DoubleType())]
        ).toNullable()
        return cls(list(column_mapping.values()), schema, min_similarity, best)

    def pairs(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield the similar pairs in one tile. Left products must precede right products in `batches`."""
        tile_batches = _split_tile_batches(batches)
        left_batch = next(tile_batches, None)
        scorer = (
            TileScorer(left_batch, self.min_similarity, self.best)
            if left_batch
            else None
        )
        for right_batch in tile_batches:
            for left_indices, right_indices, similarities in (
                scorer.pairs(right_batch) if scorer else ()
            ):
                sides = (left_batch, left_indices), (right_batch, right_indices)
                columns = [
                    batch[column].take(indices)
                    for column in self.carried
                    for batch, indices in sides
                ]
                yield pa.record_batch(
                    [*columns, pa.array(similarities)], names=self.schema.names
                )


@dataclass(frozen=True)
class StoredTiles:
    """Products in shared storage: `height` blocks of left products, followed by `width` blocks of right products."""

    spark: SparkSession
    blocks: BlockStore
    height: int
    width: int

    @classmethod
    def write(cls, products: DataFrame, height: int, width: int, folder: str) -> Self:
        """Write products to blocks, hash-partitioned by ID so that duplicate listings are also spread evenly."""
        id_hash = F.xxhash64("product_id")
        block_id = F.when(is_left(), F.pmod(id_hash, height)).otherwise(
            height + F.pmod(id_hash, width)
        )
        return cls(
            products.sparkSession,
            BlockStore.write(cast_to_float32(products), block_id, folder),
            height,
            width,
        )

    def pairs(self, finder: PairFinder, sample_size: int | None = None) -> DataFrame:
        """Return the similar pairs for all left products, or for at most `sample_size` of them."""
        blocks, height = self.blocks, self.height

        def score_tile(row: int, column: int) -> Iterator[pa.RecordBatch]:
            left_batches = blocks.stream(row, sample_size or STREAMED_AT_ONCE)
            if sample_size:
                left_batches = (
                    first_batch.slice(0, sample_size)
                    for first_batch in islice(left_batches, 1)
                )
            for first_batch in left_batches:
                yield from finder.pairs(
                    chain(
                        [first_batch],
                        left_batches,
                        blocks.stream(height + column, STREAMED_AT_ONCE),
                    )
                )

        return map_tiles(
            self.spark,
            1 if sample_size else height,
            self.width,
            score_tile,
            finder.schema,
        )

    def proven_floor(self, finder: PairFinder, top: int) -> float:
        """Return a similarity threshold that at least `top` pairs meet, falling back to `finder.min_similarity`.

        A sample of left products is matched against all right products in linear time. The sample's top-N cutoff is a
        lower bound on the global cutoff, and a higher threshold lets pairs be pruned using fewer dimensions.
        """
        sample_pairs = self.pairs(finder, SCOUTS)
        similarity_desc = F.desc("semantic_similarity")
        if finder.best and finder.best < top:
            sample_pairs = get_top_n_per_key(
                sample_pairs, ["left_id"], [similarity_desc], finder.best, "place"
            )
        pair_count, lower_bound = (
            sample_pairs.orderBy(similarity_desc)
            .limit(top)
            .agg(F.count("*"), F.min("semantic_similarity"))
            .first()
        )
        return lower_bound if pair_count == top else finder.min_similarity


def _split_tile_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield a tile's left products as one batch, then its right products in chunks.

    Yields nothing if the tile has no right products.
    """
    buffer, is_streaming = [], False

    def flush_buffer() -> pa.RecordBatch:
        combined = pa.concat_batches(buffer)
        buffer.clear()
        return combined

    for batch in batches:
        if left_count := pc.equal(batch["source_retailer"], LEFT).true_count:
            if is_streaming:
                raise RuntimeError("the own products of a tile must come first")
            buffer.append(batch.slice(0, left_count))
        if left_count < len(batch):
            if not is_streaming:
                yield flush_buffer() if buffer else batch.slice(0, 0)
                is_streaming = True
            buffer.append(batch.slice(left_count))
            if sum(map(len, buffer)) >= STREAMED_AT_ONCE:
                yield flush_buffer()
    if is_streaming and buffer:
        yield flush_buffer()
