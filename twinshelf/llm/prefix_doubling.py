"""Rank sampled suffixes using distributed prefix doubling with discarding (Dementiev et al., 2008).

Each suffix is a row with `ROW_KEY`, a byte `position` and a `rank`; suffixes of equal rank share a prefix. Each step
pairs a suffix's rank with that of its partner, the suffix that starts where its ranked prefix ends. Spark sorts the
pairs, equal pairs receive the same new rank, and suffixes that have become unique are discarded.
"""

from collections.abc import Iterator
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from twinshelf.llm.arrays import mark_run_starts
from twinshelf.llm.documents import ROW_KEY
from twinshelf.llm.storage import Workspace
from twinshelf.llm.tasks import Columns, map_batches

POSITION_KEY = [*ROW_KEY, "position"]
RANKS_PER_PARTITION = 1 << 40


def doubling_steps(
    initial_length: int, target_length: int, max_gap: int = 1
) -> list[tuple[int, int]]:
    """Return the ranked prefix lengths before and after each step from `initial_length` to `target_length` bytes.

    When suffixes are up to `max_gap` bytes apart, the partner may start before the end of the ranked prefix, so each
    step extends the prefix to twice its length minus that overlap.
    """
    lengths = [initial_length]
    while lengths[-1] < target_length:
        lengths.append(min(2 * lengths[-1] - max_gap + 1, target_length))
    return list(pairwise(lengths))


def partner_offsets(initial_length: int, target_length: int) -> list[int]:
    """Return the relative offsets of the suffixes whose ranks prefix doubling needs to rank a position."""
    offsets = {0}
    for length, next_length in doubling_steps(initial_length, target_length):
        offsets |= {offset + next_length - length for offset in offsets}
    return sorted(offsets)


def run_prefix_doubling(
    workspace: Workspace,
    tied_suffixes: DataFrame,
    initial_length: int,
    target_length: int,
    max_gap: int = 1,
) -> DataFrame:
    """Refine suffixes tied on `initial_length` bytes to those tied on `target_length`, with `rank` and `first`."""
    for length, next_length in doubling_steps(initial_length, target_length, max_gap):
        partner_window = (
            Window.partitionBy(*ROW_KEY)
            .orderBy("position")
            .rangeBetween(next_length - length, length)
        )
        rank_pairs = tied_suffixes.select(
            *POSITION_KEY,
            F.col("rank").alias("own_rank"),
            (F.first("position").over(partner_window) - F.col("position")).alias(
                "offset"
            ),
            F.first("rank").over(partner_window).alias("partner_rank"),
        )
        tied_suffixes = rank_ties(
            workspace,
            rank_pairs.filter(F.col("offset").isNotNull()),
            ["own_rank", "offset", "partner_rank"],
        )
    return tied_suffixes


def rank_ties(workspace: Workspace, df: DataFrame, keys: list[str]) -> DataFrame:
    """Sort by the integer columns `keys`, drop rows with a unique key, and replace the keys with an ordered `rank`.

    One row per rank is flagged `first`. Range partitioning includes `POSITION_KEY` to avoid skew: a key with a third
    of all rows is spread over a third of the tasks. Runs that span partitions are then merged using the first and
    last row of each partition.
    """
    schema = f"{df.schema.toDDL().replace(' NOT NULL', '')}, rank long, first boolean, tied boolean, at_end boolean"
    sorted_df = df.repartitionByRange(*keys, *POSITION_KEY).sortWithinPartitions(*keys)
    runs = workspace.table(
        map_batches(
            sorted_df, lambda batches: _rank_sorted_partition(batches, keys), schema
        )
    )

    key_window = Window.partitionBy(*keys)
    merged_rank = F.when(
        F.count("*").over(key_window) > 1, F.min("rank").over(key_window)
    )
    boundary_runs = (
        runs.filter("at_end").select("rank", merged_rank.alias("whole")).distinct()
    )
    rank = F.coalesce("whole", "rank")
    passthrough_columns = [name for name in df.columns if name not in keys]
    # Each partition has at most two boundary rows, which bounds the broadcast size.
    return (
        runs.join(F.broadcast(workspace.table(boundary_runs)), "rank", "left")
        .filter(F.col("tied") | F.col("whole").isNotNull())
        .select(
            *passthrough_columns,
            (F.col("first") & (F.col("rank") == rank)).alias("first"),
            rank.alias("rank"),
        )
    )


def _rank_sorted_partition(
    batches: Iterator[pa.RecordBatch], keys: list[str]
) -> Iterator[Columns]:
    """Rank a sorted partition in one pass, yielding tied and boundary rows. Only boundary rows retain their keys."""
    rank = TaskContext.get().partitionId() * RANKS_PER_PARTITION
    previous_key = None
    for batch, next_batch in pairwise(chain(batches, [None])):
        is_run_start = mark_run_starts(*(batch[key].to_numpy() for key in keys))
        is_run_start[0] = previous_key != [batch[key][0] for key in keys]
        last_key = [batch[key][-1] for key in keys]
        is_run_end = np.append(
            is_run_start[1:],
            next_batch is None or last_key != [next_batch[key][0] for key in keys],
        )
        ranks = rank + np.cumsum(is_run_start)
        is_tied = ~(is_run_start & is_run_end)
        is_boundary = np.zeros_like(is_tied)
        is_boundary[0] = previous_key is None
        is_boundary[-1] |= next_batch is None
        rank, previous_key = ranks[-1], last_key

        indices = np.flatnonzero(is_tied | is_boundary)
        columns = dict(zip(batch.column_names, batch.take(indices).columns))
        columns |= {
            key: pa.array(columns[key].to_numpy(), mask=~is_boundary[indices])
            for key in keys
        }
        yield columns | {
            "rank": ranks[indices],
            "first": is_run_start[indices],
            "tied": is_tied[indices],
            "at_end": is_boundary[indices],
        }
