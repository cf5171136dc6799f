"""Count the n-grams of a corpus into sorted hash arrays, along with the statistics needed for Kneser-Ney smoothing.

Spark first counts the words and assigns ids by frequency. N-grams of these small ids are then aggregated with one
shuffle per order, highest order first. The task that reduces a shard emits each n-gram twice to the next lower order:
as a continuation count for its suffix, and as a follower of its prefix. The shard key is the whole n-gram and counts
are pre-aggregated before every shuffle, so frequent words or phrases cannot cause skew.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from twinshelf.llm.arrays import (
    RaggedArray,
    append_to_rows,
    combine_hashes,
    argsort_hashes,
    downcast_unsigned,
    concat_ranges,
    mark_run_starts,
)
from twinshelf.llm.hash_arrays import HashArrays
from twinshelf.llm.storage import Workspace
from twinshelf.llm.tasks import (
    Columns,
    map_batches,
    map_text_batches,
    split_batches_by_text_size,
)
from twinshelf.llm.words import Words

# Words never contain a newline, so it is safe to use as the end-of-text token.
END_HASH = np.uint64(xxhash.xxh3_64_intdigest(b"\n"))
# Id 0 is reserved for out-of-vocabulary words.
BEGIN_ID, FIRST_WORD_ID = 1, 2

# Per-n-gram statistics. `count` is the occurrence count at the highest order, and the continuation count (distinct
# preceding words) at lower orders. The rest describe its followers, the (n+1)-grams that have it as a prefix: their
# total count, how many have a count of 1, 2 and 3+, and the total count of those pruned as too rare.
COUNT_COLUMNS = (
    "count",
    "followers_total",
    "followers_once",
    "followers_twice",
    "followers_more",
    "followers_pruned",
)

# Each row is either a block of n-grams to shuffle to a shard, or the summary of a completed shard.
SHARD_MESSAGE_SCHEMA = (
    "shard int, size int, planes array<array<binary>>, "
    "order int, stored long, distinct long, total long, n1 long, n2 long, n3 long, n4 long"
)


@dataclass(frozen=True)
class Ngrams:
    """N-grams in columnar form: one id column per word position, and one value column for each of `COUNT_COLUMNS`."""

    words: list[np.ndarray]
    values: list[np.ndarray]

    def __len__(self) -> int:
        return len(self.words[0])

    @classmethod
    def summed(cls, parts: list["Ngrams"]) -> "Ngrams":
        """Merge `parts`, summing the values of each distinct n-gram. The result is sorted by hash."""
        words = [
            np.concatenate(column) for column in zip(*(part.words for part in parts))
        ]
        hashes = combine_hashes(words)
        sort_idx = argsort_hashes(hashes)
        starts = np.flatnonzero(mark_run_starts(hashes[sort_idx]))
        values = []
        for column in map(np.concatenate, zip(*(part.values for part in parts))):
            sums = (
                np.add.reduceat(column[sort_idx], starts, dtype=np.uint64)
                if column.any()
                else column[: len(starts)]
            )
            values.append(downcast_unsigned(sums))
        return cls([column[sort_idx[starts]] for column in words], values)

    @classmethod
    def once_each(cls, words: list[np.ndarray]) -> "Ngrams":
        """Create n-grams with a count of 1 and no followers."""
        ones = np.ones(len(words[0]), dtype=np.uint8)
        return cls(words, [ones] + [np.zeros_like(ones)] * (len(COUNT_COLUMNS) - 1))

    @classmethod
    def unpack(cls, size: int, planes: list[list[bytes]]) -> "Ngrams":
        """Deserialize one block produced by `pack`."""
        deltas, *columns = (
            _decode_byte_planes(size, column_planes) for column_planes in planes
        )
        return cls(
            [
                downcast_unsigned(np.cumsum(deltas, dtype=np.uint64)),
                *columns[: -len(COUNT_COLUMNS)],
            ],
            columns[-len(COUNT_COLUMNS) :],
        )

    def pack(self, table: HashArrays) -> Columns:
        """Serialize to one compressed block per shard of `table`, at three to five bytes per n-gram."""
        shard_ids = table.shard_of(combine_hashes(self.words))
        sort_idx = np.argsort(
            shard_ids * (int(self.words[0].max()) + 1) + self.words[0].astype(np.int64)
        )
        starts = np.flatnonzero(mark_run_starts(shard_ids[sort_idx]))
        blocks = []
        for rows in np.split(sort_idx, starts[1:]):
            first, *columns = (column[rows] for column in self.words + self.values)
            blocks.append(
                [
                    _encode_byte_planes(column)
                    for column in (
                        np.diff(first, prepend=first.dtype.type(0)),
                        *columns,
                    )
                ]
            )
        return {
            "shard": shard_ids[sort_idx[starts]],
            "size": np.diff(starts, append=len(sort_idx)),
            "planes": blocks,
        }


def count_words(
    documents: DataFrame, folder: str, words_per_shard: int
) -> tuple[HashArrays, int, int]:
    """Write the vocabulary of token ids and counts. Return the table, its size and the total token count."""

    def count_batch(batch: pa.RecordBatch) -> Columns:
        words = Words.split(batch["text"]).lowered()
        hashes = np.append(words.distinct_hashes(), END_HASH)
        counts = np.append(
            np.bincount(words.codes, minlength=len(words.distinct)), batch.num_rows
        )
        return {"hash": hashes[counts > 0].view(np.int64), "count": counts[counts > 0]}

    def write_vocabulary_shard(words: pa.Table) -> pa.Table:
        shard = words["shard"][0].as_py()
        hashes = words["hash"].to_numpy().view(np.uint64)
        sort_idx = np.argsort(hashes)
        counts = words["count"].to_numpy()[sort_idx]
        ranks = np.argsort(np.argsort(-counts, kind="stable"))
        table.write_shard(
            shard,
            hashes[sort_idx],
            [FIRST_WORD_ID + ranks * table.shards + shard, counts],
        )
        return words.select(["shard"]).slice(0, 1)

    with Workspace(documents.sparkSession) as workspace:
        partial_counts_df = map_text_batches(
            documents, count_batch, "hash long, count long"
        )
        counts_df = workspace.table(
            partial_counts_df.groupBy("hash").agg(F.sum("count").alias("count"))
        )
        n_distinct, n_tokens = counts_df.agg(F.count("*"), F.sum("count")).first()
        num_shards = n_distinct // words_per_shard + 1
        table = HashArrays.create(
            documents.sparkSession,
            folder,
            "words",
            width=2,
            shards=num_shards,
            exact=True,
        )
        sharded_df = counts_df.withColumn("shard", table.shard_column(F.col("hash")))
        written_shards = [
            row.shard
            for row in sharded_df.groupBy("shard")
            .applyInArrow(write_vocabulary_shard, "shard long")
            .collect()
        ]
    return replace(table, filled=sorted(written_shards)), n_distinct, n_tokens or 0


def look_up_tokens(
    words: Words, vocabulary: HashArrays
) -> tuple[RaggedArray, np.ndarray, np.ndarray]:
    """Return each text's token codes (lowercased words plus the end token), and each code's vocabulary id and count."""
    ids, counts = vocabulary.look_up(
        np.append(words.lowered().distinct_hashes(), END_HASH)
    )
    return (
        append_to_rows(words.codes, words.bounds, len(words.distinct)),
        downcast_unsigned(ids),
        counts,
    )


def build_ngram_columns(tokens: RaggedArray, order: int) -> list[np.ndarray]:
    """Return the n-gram ending at each token as columns, left-padding each text with `BEGIN_ID`."""
    ids, bounds = tokens
    position = concat_ranges(0, np.diff(bounds))
    return [
        np.where(position >= lag, np.roll(ids, lag), BEGIN_ID)
        for lag in reversed(range(order))
    ]


def count_ngrams(
    documents: DataFrame,
    vocabulary: HashArrays,
    order: int,
    min_count: int,
    num_shards: int,
    ngrams_per_shard: int,
) -> list[dict]:
    """Write one table per order to the vocabulary's folder and return their metadata, unigrams first.

    Each entry has the `table`, the number of `distinct` n-grams, their `total` count, and `lowest_counts`, the number
    of n-grams with counts 1 to 4. These statistics include n-grams pruned from the highest order by `min_count`.
    """

    def extract_ngrams(batch: pa.RecordBatch) -> Ngrams:
        (codes, bounds), ids, _ = look_up_tokens(Words.split(batch["text"]), vocabulary)
        return Ngrams.once_each(build_ngram_columns((ids[codes], bounds), order))

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for parts in _iter_chunks(
            map(extract_ngrams, split_batches_by_text_size(batches)), ngrams_per_shard
        ):
            yield Ngrams.summed(parts).pack(tables[order])

    def create_table(length: int) -> HashArrays:
        width = 1 if length == order else len(COUNT_COLUMNS)
        return HashArrays.create(
            documents.sparkSession,
            vocabulary.folder,
            f"order-{length}",
            width,
            num_shards,
        )

    tables = {length: create_table(length) for length in range(order, 0, -1)}
    messages_df = map_batches(documents, count_partition, SHARD_MESSAGE_SCHEMA)
    for length, table in tables.items():
        reducer = _ShardReducer(
            table,
            tables.get(length - 1),
            min_count if length == order else 1,
            ngrams_per_shard,
        )
        messages_df = map_batches(
            messages_df.repartitionById(num_shards, "shard"),
            reducer,
            SHARD_MESSAGE_SCHEMA,
        )
    summaries_df = messages_df.groupBy("order").agg(
        F.sort_array(F.collect_list(F.when(F.col("stored") > 0, F.col("shard")))),
        F.sum("distinct"),
        F.sum("total"),
        F.array(*(F.sum(f"n{count}") for count in range(1, 5))),
    )
    return [
        {
            "table": replace(tables[length], filled=written_shards).describe(),
            "distinct": n_distinct,
            "total": total,
            "lowest_counts": counts_of_counts,
        }
        for length, written_shards, n_distinct, total, counts_of_counts in sorted(
            summaries_df.collect()
        )
    ]


@dataclass(frozen=True)
class _ShardReducer:
    """Aggregates and writes one shard of a table, then yields its summary and the blocks for the next lower order."""

    table: HashArrays
    table_below: HashArrays | None
    min_count: int
    ngrams_per_shard: int

    def __call__(self, batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        summaries, merged = [], []
        for parts in _iter_chunks(
            self._blocks(batches, summaries), 2 * self.ngrams_per_shard
        ):
            merged = [Ngrams.summed(merged + parts)]
        yield from summaries
        for ngrams in merged:
            yield self._store(ngrams)
            if self.table_below:
                yield self._shorter(ngrams).pack(self.table_below)

    def _blocks(
        self, batches: Iterator[pa.RecordBatch], summaries: list[Columns]
    ) -> Iterator[Ngrams]:
        for batch in batches:
            summaries.append(batch.filter(batch["order"].is_valid()).to_pydict())
            for block in (
                batch.filter(batch["order"].is_null())
                .select(["size", "planes"])
                .to_pylist()
            ):
                yield Ngrams.unpack(**block)

    def _store(self, ngrams: Ngrams) -> Columns:
        hashes = combine_hashes(ngrams.words)
        shard = self.table.shard_of(hashes[:1]).item()
        counts, follower_totals = ngrams.values[:2]
        keep_idx = np.flatnonzero((counts >= self.min_count) | (follower_totals > 0))
        if len(keep_idx):
            self.table.write_shard(
                shard,
                hashes[keep_idx],
                [column[keep_idx] for column in ngrams.values[: self.table.width]],
            )
        summary = {"shard": shard, "order": len(ngrams.words), "stored": len(keep_idx)}
        summary |= {"distinct": np.count_nonzero(counts), "total": counts.sum()}
        summary |= {
            f"n{count}": np.count_nonzero(counts == count) for count in range(1, 5)
        }
        return {name: [int(value)] for name, value in summary.items()}

    def _shorter(self, ngrams: Ngrams) -> Ngrams:
        is_observed = ngrams.values[0] > 0
        words = [column[is_observed] for column in ngrams.words]
        counts = ngrams.values[0][is_observed]
        stored_counts = np.where(counts >= self.min_count, counts, 0)
        count_flags = [
            mask.view(np.uint8)
            for mask in (stored_counts == 1, stored_counts == 2, stored_counts > 2)
        ]
        prefix_stats = Ngrams(
            words[:-1],
            [
                np.zeros_like(count_flags[0]),
                counts,
                *count_flags,
                counts - stored_counts,
            ],
        )
        return Ngrams.summed([Ngrams.once_each(words[1:]), prefix_stats])


def _iter_chunks(parts: Iterable[Ngrams], size: int) -> Iterator[list[Ngrams]]:
    chunk, num_ngrams = [], 0
    for part in parts:
        chunk.append(part)
        num_ngrams += len(part)
        if num_ngrams >= size:
            yield chunk
            chunk, num_ngrams = [], 0
    if chunk:
        yield chunk


def _encode_byte_planes(column: np.ndarray) -> list[bytes]:
    """Split integers into separately compressed byte planes, least significant first, omitting all-zero high planes."""
    shifts = range(0, int(column.max()).bit_length(), 8)
    return [
        pa.compress((column >> shift).astype(np.uint8), "zstd", asbytes=True)
        for shift in shifts
    ]


def _decode_byte_planes(size: int, planes: list[bytes]) -> np.ndarray:
    column = np.zeros(size, dtype=np.min_scalar_type(256 ** len(planes) - 1))
    for index, plane in enumerate(planes):
        column |= (
            np.frombuffer(pa.decompress(plane, size, "zstd"), np.uint8).astype(
                column.dtype
            )
            << 8 * index
        )
    return column
