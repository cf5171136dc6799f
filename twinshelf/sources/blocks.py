"""Rows partitioned into numbered blocks in shared storage, so each task reads only the blocks it needs.

Cross joining the blocks of two tables through a shuffle replicates each row once per block of the other table. Here
each row is shuffled and written once, and a task receives only the ids of the two blocks that make up its tile. A
retried task rereads them.
"""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from typing import Self

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from twinshelf.sources.files import resolve_arrow_path, get_qualified_path

MAX_TASKS = 200_000

# Readers hold one row group in memory at a time, and vectors do not benefit from dictionary encoding or statistics.
PARQUET_WRITE_OPTIONS = {
    "parquet.block.size": 32 << 20,
    "parquet.enable.dictionary": False,
    "parquet.column.statistics.enabled": False,
}


@dataclass(frozen=True)
class BlockStore:
    """The location and schema of stored blocks. Cheap to serialize to tasks."""

    folder: str
    schema: pa.Schema

    @classmethod
    def write(cls, df: DataFrame, block_id: Column, folder: str) -> Self:
        """Write `df` partitioned by `block_id` to a new folder, which must be readable by PyArrow from every task."""
        blocks_df = df.withColumn("block", block_id).hint("rebalance", "block")
        blocks_df.write.options(**PARQUET_WRITE_OPTIONS).partitionBy("block").parquet(
            folder
        )
        return cls(
            get_qualified_path(df.sparkSession, folder),
            to_arrow_schema(df.schema.toNullable()),
        )

    def stream(self, block_id: int, batch_size: int) -> Iterator[pa.RecordBatch]:
        """Yield a block in batches of roughly `batch_size` rows. An empty block yields nothing."""
        file_system, folder = resolve_arrow_path(f"{self.folder}/block={block_id}")
        files = file_system.get_file_info(fs.FileSelector(folder, allow_not_found=True))
        buffer = []
        for path in sorted(
            file.path for file in files if file.base_name.startswith("part-")
        ):
            with pq.ParquetFile(path, filesystem=file_system) as file:
                for batch in file.iter_batches(batch_size, use_threads=False):
                    buffer.append(batch.cast(self.schema))
                    if sum(map(len, buffer)) >= batch_size:
                        yield pa.concat_batches(buffer)
                        buffer = []
        if buffer:
            yield pa.concat_batches(buffer)

    def read(self, block_id: int) -> pa.RecordBatch:
        """Read an entire block as a single record batch."""
        return pa.concat_batches(
            [pa.RecordBatch.from_pylist([], self.schema), *self.stream(block_id, 8_192)]
        )


def map_tiles(
    spark: SparkSession,
    height: int,
    width: int,
    compute_tile: Callable[[int, int], Iterable[pa.RecordBatch]],
    schema: StructType | str,
) -> DataFrame:
    """Return the output of `compute_tile(row, column)` for every tile of a grid, one task per tile up to `MAX_TASKS`."""

    def compute_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for tile_id in batch["tile"].to_pylist():
                yield from compute_tile(*divmod(tile_id, width))

    tiles = (
        spark.range(height * width, numPartitions=min(height * width, MAX_TASKS))
        .toDF("tile")
        ._jdf
    )
    # Drop the size statistics, or Spark would estimate the result to be as small as the tile list and broadcast it.
    tiles_without_stats = DataFrame(
        spark._jsparkSession.createDataFrame(tiles.rdd(), tiles.schema()), spark
    )
    return tiles_without_stats.mapInArrow(compute_tiles, schema)
