"""Helpers for running vectorized code in Spark tasks on Arrow batches of bounded size."""

import ctypes
import sys
from collections.abc import Callable, Iterable, Iterator
from typing import Any, TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from twinshelf.llm.arrays import from_strings, mark_run_starts

T = TypeVar("T")
Columns = dict[str, Any]

TEXT_BYTES_PER_BATCH = 3 << 20


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Run `mapInArrow` with a function that yields dicts of columns. Missing columns are filled with nulls."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        # Share the system allocator so that NumPy and Arrow can reuse each other's freed memory.
        pa.set_memory_pool(pa.system_memory_pool())
        for columns in func(batch for batch in batches if batch.num_rows):
            num_rows = len(next(iter(columns.values())))
            arrays = [
                columns[f.name] if f.name in columns else pa.nulls(num_rows, f.type)
                for f in arrow_schema
            ]
            yield pa.record_batch(arrays, schema=arrow_schema)
        _release_free_memory()

    return df.mapInArrow(process_partition, schema)


def map_text_batches(
    df: DataFrame, func: Callable[[pa.RecordBatch], Columns], schema: str
) -> DataFrame:
    """Apply `func` to batches holding a few megabytes of `text` each. A single longer text is never split."""
    return map_batches(
        df, lambda batches: map(func, split_batches_by_text_size(batches)), schema
    )


def split_batches_by_text_size(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Split batches by the byte size of their `text` column to limit the size of derived arrays."""
    for batch in batches:
        _, bounds = from_strings(batch["text"])
        num_slices = bounds[-1] // TEXT_BYTES_PER_BATCH + 1
        starts = np.flatnonzero(
            mark_run_starts(bounds[1:] * num_slices // (bounds[-1] + 1))
        )
        for start, stop in zip(starts, [*starts[1:], batch.num_rows]):
            yield batch.slice(start, stop - start)


def cache_per_worker(
    spark: SparkSession, factory: Callable[[Any], T], source: Any
) -> Callable[[], T]:
    """Return a getter that lazily builds `factory(source)` once per Python worker and caches it across tasks.

    `source` is broadcast, so it must be plain data of a fixed size, such as the contents of a vocabulary file.
    """
    broadcast = spark.sparkContext.broadcast({"source": source})

    def get_or_create() -> T:
        cache = broadcast.value
        if "built" not in cache:
            cache["built"] = factory(cache["source"])
        return cache["built"]

    return get_or_create


def _release_free_memory() -> None:
    """Return freed heap memory to the OS. Workers outlive their tasks, and glibc would otherwise retain it."""
    if sys.platform == "linux" and hasattr(libc := ctypes.CDLL(None), "malloc_trim"):
        libc.malloc_trim(0)
