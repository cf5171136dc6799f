"""Pack tokenized documents into training sequences with shortest-pack-first histogram packing (Krell et al., 2021).

The packer only uses the histogram of piece lengths, so its cost is independent of corpus size. It returns packing
patterns, such as "812 sequences hold one piece of 3000 tokens and two of 548". Spark then ranks the pieces of each
length and joins them to their slots by rank.
"""

import heapq
from collections import Counter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from twinshelf.llm.arrays import (
    append_to_rows,
    lengths_to_bounds,
    bounds_to_row_indices,
    concat_ranges,
    to_binary,
)
from twinshelf.llm.documents import nest_in_row_struct, select_texts
from twinshelf.llm.storage import Workspace
from twinshelf.llm.tasks import Columns, map_text_batches
from twinshelf.llm.tokenization import make_tokenizer_loader

SEQUENCE_LENGTH = 4096
END_ID = 2
RANK_SLICES = 1024


class PackingPattern(NamedTuple):
    """A layout shared by `packs` sequences of `filled` tokens each. `content` holds (piece length, count) pairs."""

    filled: int
    packs: int
    content: tuple[tuple[int, int], ...]


class PackingSlot(NamedTuple):
    """The placement of pieces of one length with ranks in [`first_rank`, `end_rank`), `repeats` per sequence."""

    length: int
    first_rank: int
    end_rank: int
    repeats: int
    first_sequence: int
    first_offset: int


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    capacity: int = SEQUENCE_LENGTH,
    eos_token_id: int = END_ID,
) -> DataFrame:
    """Tokenize and chunk documents, then assign each piece a `sequence_id` and an `offset`."""
    return assign_pieces_to_sequences(
        chunk_documents(docs, tokenizer_path, capacity, eos_token_id), capacity
    )


def chunk_documents(
    docs: DataFrame,
    tokenizer_path: str,
    capacity: int = SEQUENCE_LENGTH,
    eos_token_id: int = END_ID,
) -> DataFrame:
    """Tokenize each document, append `eos_token_id`, and split it into pieces only if it exceeds `capacity`.

    Returns one row per piece: doc_id, start, length, doc_tokens and `ids` encoded as little-endian uint32 values.
    Null or empty text produces one piece containing only the EOS token. Each row is treated as a separate document,
    even if its ID is null or duplicated. Other columns are ignored, and empty input produces empty output.
    """
    get_tokenizer = make_tokenizer_loader(docs.sparkSession, tokenizer_path)

    def chunk_batch(batch: pa.RecordBatch) -> Columns:
        ids, bounds = append_to_rows(*get_tokenizer().ids(batch["text"]), eos_token_id)
        doc_lengths = np.diff(bounds)
        piece_counts = -(-doc_lengths // capacity)
        doc_indices = bounds_to_row_indices(lengths_to_bounds(piece_counts))
        starts = concat_ranges(0, piece_counts) * capacity
        lengths = np.minimum(doc_lengths[doc_indices] - starts, capacity)
        return {
            "doc_id": batch["doc_id"].take(doc_indices),
            "start": starts,
            "length": lengths,
            "doc_tokens": doc_lengths[doc_indices],
            "ids": to_binary(ids.astype("<u4", copy=False), lengths_to_bounds(lengths)),
        }

    return map_text_batches(
        select_texts(docs),
        chunk_batch,
        "doc_id long, start long, length long, doc_tokens long, ids binary",
    )


def assign_pieces_to_sequences(
    pieces: DataFrame, capacity: int = SEQUENCE_LENGTH, num_buckets: int = RANK_SLICES
) -> DataFrame:
    """Add `sequence_id` and `offset` to pieces that have a `doc_id`, a `start` and a `length` of 1 to `capacity`.

    Sequences are numbered from 0 and have no gaps. Pieces of equal length are assigned in a deterministic order, so
    the result is independent of partitioning. Ranking uses `num_buckets` hash buckets to avoid skew from common
    lengths. Existing `sequence_id` and `offset` columns are replaced; all other columns are preserved.
    """
    hash_bucket = F.pmod(F.xxhash64("doc_id", "start"), F.lit(num_buckets)).alias(
        "slice"
    )
    with Workspace(pieces.sparkSession) as workspace:
        pieces = nest_in_row_struct(
            workspace.lasting_table(pieces.drop("sequence_id", "offset")),
            F.col("length"),
            hash_bucket,
        )
    bucket_counts = pieces.groupBy("length", "slice").count()

    # The histogram has at most `capacity` rows and fully determines the slots, regardless of the number of pieces.
    histogram = dict(pieces.groupBy("length").count().take(capacity + 1))
    slots = np.array(
        build_pattern_slots(shortest_pack_first(histogram, capacity)), np.int64
    ).reshape(-1, len(PackingSlot._fields))
    slots = pieces.sparkSession.createDataFrame(
        pa.table(dict(zip(PackingSlot._fields, slots.T)))
    )

    bucket_offset = F.sum("count").over(
        Window.partitionBy("length").orderBy("slice")
    ) - F.col("count")
    rank_in_bucket = (
        F.row_number().over(
            Window.partitionBy("length", "slice").orderBy("row.doc_id", "row.start")
        )
        - 1
    )
    ranked = (
        pieces.withColumn("in_slice", rank_in_bucket)
        .join(
            bucket_counts.select("length", "slice", bucket_offset.alias("before")),
            ["length", "slice"],
        )
        .withColumn("rank", F.col("before") + F.col("in_slice"))
    )
    return (
        ranked.join(F.broadcast(slots), "length")
        .filter("rank >= first_rank AND rank < end_rank")
        .selectExpr(
            "row.*",
            "first_sequence + (rank - first_rank) DIV repeats AS sequence_id",
            "first_offset + (rank - first_rank) % repeats * length AS offset",
        )
    )


def assemble_sequences(
    assigned_pieces: DataFrame, capacity: int = SEQUENCE_LENGTH, pad_id: int = 0
) -> DataFrame:
    """Return one row per sequence: `ids` padded to `capacity`, and the `doc_ids` and `lengths` of its pieces in order.

    Pieces with a null `ids`, `sequence_id` or `offset` are dropped, and the rest are deduplicated. A null `doc_id` is
    preserved. Other columns are ignored, and empty input produces empty output.
    """
    sorted_pieces = F.sort_array(
        F.collect_set(F.struct("offset", "doc_id", "length", "ids"))
    )
    concatenated_ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    return (
        assigned_pieces.select("sequence_id", "offset", "doc_id", "length", "ids")
        .dropna(subset=["sequence_id", "offset", "ids"])
        .groupBy("sequence_id")
        .agg(sorted_pieces.alias("pieces"))
        .select(
            "sequence_id",
            F.rpad(
                concatenated_ids, 4 * capacity, F.lit(pad_id.to_bytes(4, "little"))
            ).alias("ids"),
            F.col("pieces.doc_id").alias("doc_ids"),
            F.col("pieces.length").alias("lengths"),
        )
    )


def shortest_pack_first(
    histogram: dict[int, int], capacity: int
) -> list[PackingPattern]:
    """Assign pieces, longest first, to the shortest pack, opening new packs only when a piece does not fit.

    Each length splits at most one pattern and opens at most two, so there are at most `3 * capacity` patterns.
    """
    if not all(length in range(1, capacity + 1) for length in histogram):
        raise ValueError(f"piece lengths must be from 1 to {capacity}")
    patterns: list[PackingPattern] = []
    for length, remaining in sorted(histogram.items(), reverse=True):
        while remaining and patterns and patterns[0].filled + length <= capacity:
            shortest = heapq.heappop(patterns)
            n_assigned = min(remaining, shortest.packs)
            if n_assigned < shortest.packs:
                heapq.heappush(
                    patterns, shortest._replace(packs=shortest.packs - n_assigned)
                )
            heapq.heappush(
                patterns,
                PackingPattern(
                    shortest.filled + length,
                    n_assigned,
                    _with_piece(shortest.content, length),
                ),
            )
            remaining -= n_assigned
        repeats = capacity // length
        n_packs, remainder = divmod(remaining, repeats)
        if n_packs:
            heapq.heappush(
                patterns,
                PackingPattern(repeats * length, n_packs, ((length, repeats),)),
            )
        if remainder:
            heapq.heappush(
                patterns, PackingPattern(remainder * length, 1, ((length, remainder),))
            )
    return sorted(patterns, reverse=True)


def build_pattern_slots(patterns: list[PackingPattern]) -> list[PackingSlot]:
    """Assign sequence IDs to each pattern and allocate a rank range for each of its piece lengths."""
    slots, next_rank, sequence_id = [], Counter(), 0
    for pattern in patterns:
        offset = 0
        for length, repeats in pattern.content:
            first_rank = next_rank[length]
            next_rank[length] += pattern.packs * repeats
            slots.append(
                PackingSlot(
                    length, first_rank, next_rank[length], repeats, sequence_id, offset
                )
            )
            offset += length * repeats
        sequence_id += pattern.packs
    return slots


def _with_piece(
    content: tuple[tuple[int, int], ...], length: int
) -> tuple[tuple[int, int], ...]:
    last_length, repeats = content[-1]
    return (
        (*content[:-1], (length, repeats + 1))
        if last_length == length
        else (*content, (length, 1))
    )
