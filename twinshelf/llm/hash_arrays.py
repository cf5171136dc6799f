"""Lookup tables stored as sorted arrays of 64-bit hashes, written by tasks and memory-mapped by workers.

A table is sharded by the leading bits of the hash, and each shard is an uncompressed Arrow file. The next bits index a
bucket directory, which narrows the search to about a dozen entries and lets a further 32 bits serve as the hash's
fingerprint: about one lookup in 300 million returns a wrong entry, unless the table is `exact`. Value rows repeat often,
so they are dictionary-encoded. All workers on a machine share the mapped pages through its page cache.
"""

import uuid
from collections.abc import Sequence
from dataclasses import dataclass, field
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from twinshelf.llm.arrays import lengths_to_bounds, downcast_unsigned, to_lists
from twinshelf.llm.storage import create_file, new_folder
from twinshelf.sources.files import get_mounted_path

# Well below the Linux limit on memory mappings per process.
MAX_MAPPED_SHARDS = 8192


class _Shard(NamedTuple):
    directory: np.ndarray
    keys: np.ndarray
    row_numbers: np.ndarray
    rows: np.ndarray


@dataclass(frozen=True)
class HashArrays:
    """Sharded lookup table `name` in `folder`, with `width` values per hash. `filled` lists the shards with a file."""

    folder: str
    name: str
    width: int
    shards: int
    exact: bool = False
    filled: Sequence[int] = ()
    _open: dict = field(default_factory=dict, init=False, repr=False, compare=False)

    @classmethod
    def create(
        cls,
        spark: SparkSession,
        folder: str,
        name_prefix: str,
        width: int,
        shards: int,
        exact: bool = False,
    ) -> "HashArrays":
        """Create an empty table. Its name is unique because executors copy all tables into the same directory."""
        name = f"{name_prefix}-{uuid.uuid4().hex}"
        new_folder(spark, f"{folder}/{name}")
        return cls(folder, name, width, shards, exact)

    def describe(self) -> dict:
        """Return the constructor arguments, other than `folder`, needed to reopen this table."""
        return {
            key: getattr(self, key)
            for key in ("name", "width", "shards", "exact", "filled")
        }

    def shard_of(self, hashes: np.ndarray) -> np.ndarray:
        """Return the shard id of each hash. The mapping is monotonically non-decreasing."""
        return (self._scaled(hashes) >> 64 - self._room).view(np.int64)

    def shard_column(self, hashes: Column) -> Column:
        """Return the Spark column equivalent of `shard_of`, for hashes stored as longs."""
        return F.shiftright(
            F.shiftrightunsigned(hashes, self._room) * self.shards, 64 - self._room
        )

    def write_shard(
        self, shard_id: int, hashes: np.ndarray, columns: list[np.ndarray]
    ) -> None:
        """Write a shard. `hashes` must be ascending and distinct, and `columns` must hold non-negative integers."""
        rows = np.stack([downcast_unsigned(column) for column in columns], axis=1)
        encoded = pa.Array.from_buffers(
            pa.binary(rows[0].nbytes), len(rows), [None, pa.py_buffer(rows)]
        )
        encoded = encoded.dictionary_encode()
        num_buckets = 2 << (len(hashes) // 32).bit_length()
        bucket_ids, keys = self._split(hashes, num_buckets)
        shard = _Shard(
            directory=downcast_unsigned(
                np.searchsorted(bucket_ids, np.arange(num_buckets + 1))
            ),
            keys=keys,
            row_numbers=downcast_unsigned(encoded.indices.to_numpy()),
            rows=np.frombuffer(
                encoded.dictionary.buffers()[1],
                rows.dtype,
                len(encoded.dictionary) * self.width,
            ),
        )
        batch = pa.record_batch(
            [to_lists(array, np.array([0, len(array)])) for array in shard],
            names=_Shard._fields,
        )
        with create_file(
            f"{self.folder}/{self._file(shard_id)}"
        ) as stream, pa.ipc.new_file(stream, batch.schema) as writer:
            writer.write_batch(batch)

    def look_up(self, hashes: np.ndarray) -> np.ndarray:
        """Return the values for `hashes` as one array per column, with zeros for hashes that are not in the table."""
        shard_ids = downcast_unsigned(self.shard_of(hashes))
        order = np.argsort(shard_ids, kind="stable")
        hashes_by_shard = hashes.take(order)
        bounds = lengths_to_bounds(np.bincount(shard_ids, minlength=self.shards))
        values = np.zeros((len(hashes), self.width), dtype=np.int64)
        for shard_id in np.intersect1d(np.flatnonzero(np.diff(bounds)), self.filled):
            shard_slice, shard = slice(
                bounds[shard_id], bounds[shard_id + 1]
            ), self._mapped(shard_id)
            bucket_ids, keys = self._split(
                hashes_by_shard[shard_slice], len(shard.directory) - 1
            )
            pos, end = (
                shard.directory.take(bucket_ids + offset).astype(np.int64)
                for offset in (0, 1)
            )
            for power in reversed(range(int((end - pos).max()).bit_length())):
                probe_pos = pos + (1 << power)
                pos += (
                    (probe_pos < end)
                    & (shard.keys.take(probe_pos, mode="clip") <= keys)
                ) << power
            values[shard_slice] = shard.rows.reshape(-1, self.width).take(
                shard.row_numbers.take(pos, mode="clip"), axis=0
            )
            values[shard_slice][
                (pos == end) | (shard.keys.take(pos, mode="clip") != keys)
            ] = 0
        inverse_order = np.empty_like(order)
        inverse_order[order] = np.arange(len(order))
        return values.take(inverse_order, axis=0).T

    @property
    def _room(self) -> int:
        """The number of bits dropped from a hash so that multiplying it by the shard count cannot overflow."""
        return self.shards.bit_length() + 1

    def _scaled(self, hashes: np.ndarray) -> np.ndarray:
        return (hashes >> self._room) * self.shards

    def _split(
        self, hashes: np.ndarray, num_buckets: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Split each hash into its bucket in the shard's directory and its key within that bucket."""
        shard_offsets = self._scaled(hashes) << self._room
        bucket_bits = num_buckets.bit_length() - 1
        remainder = shard_offsets << bucket_bits
        return (shard_offsets >> 64 - bucket_bits).view(np.int64), (
            remainder if self.exact else (remainder >> 32).astype(np.uint32)
        )

    def _mapped(self, shard_id: int) -> _Shard:
        if shard_id not in self._open:
            if len(self._open) >= MAX_MAPPED_SHARDS:
                self._open.popitem()
            folder = get_mounted_path(self.folder) or SparkFiles.getRootDirectory()
            batch = pa.ipc.open_file(
                pa.memory_map(f"{folder}/{self._file(shard_id)}")
            ).get_batch(0)
            self._open[shard_id] = _Shard(
                *(column.values.to_numpy() for column in batch.columns)
            )
        return self._open[shard_id]

    def _file(self, shard_id: int) -> str:
        return f"{self.name}/{shard_id:08d}.arrow"


def distribute_to_executors(spark: SparkSession, table: HashArrays) -> None:
    """Copy a fully written table to every executor, unless it is on a mounted file system."""
    if not get_mounted_path(table.folder):
        spark.sparkContext.addFile(f"{table.folder}/{table.name}", recursive=True)
