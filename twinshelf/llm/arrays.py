"""NumPy and Arrow helpers for code that runs on executors.

A ragged array is a `(values, bounds)` pair, where `bounds` holds the row offsets: row i is
`values[bounds[i]:bounds[i + 1]]`.
"""

from collections.abc import Iterable

import numpy as np
import pyarrow as pa

RaggedArray = tuple[np.ndarray, np.ndarray]

# The golden-ratio increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
HASH_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def lengths_to_bounds(lengths: np.ndarray) -> np.ndarray:
    """Convert row lengths to ragged array bounds."""
    bounds = np.zeros(len(lengths) + 1, dtype=np.int64)
    np.cumsum(lengths, dtype=np.int64, out=bounds[1:])
    return bounds


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate `range(start, start + length)` for each row."""
    bounds = lengths_to_bounds(lengths)
    return np.repeat(starts - bounds[:-1], lengths) + np.arange(bounds[-1])


def bounds_to_row_indices(bounds: np.ndarray) -> np.ndarray:
    """Return the row index of each value in a ragged array."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def row_sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum each row of an integer or boolean ragged array. Empty rows sum to 0."""
    return np.diff(lengths_to_bounds(values)[bounds])


def take_rows(
    values: np.ndarray, bounds: np.ndarray, row_indices: np.ndarray
) -> RaggedArray:
    """Select rows from a ragged array."""
    starts = bounds[row_indices]
    lengths = bounds[1:][row_indices] - starts
    return values[concat_ranges(starts, lengths)], lengths_to_bounds(lengths)


def append_to_rows(
    values: np.ndarray, bounds: np.ndarray, value: int, repeats: int = 1
) -> RaggedArray:
    """Return a ragged array with `repeats` copies of `value` appended to every row."""
    return np.insert(
        values, np.repeat(bounds[1:], repeats), value
    ), bounds + repeats * np.arange(len(bounds))


def downcast_unsigned(values: np.ndarray) -> np.ndarray:
    """Downcast non-negative integers to the smallest dtype that can hold them."""
    return values.astype(np.min_scalar_type(values.max(initial=0)), copy=False)


def mark_run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return a mask marking the first row and each row that differs from the previous one in any column."""
    is_run_start = np.zeros(len(columns[0]), dtype=bool)
    is_run_start[:1] = True
    for column in columns:
        is_run_start[1:] |= column[1:] != column[:-1]
    return is_run_start


def combine_hashes(columns: Iterable[np.ndarray]) -> np.ndarray:
    """Combine integer columns into one 64-bit hash per row. The result depends on column order."""
    state = GOLDEN_RATIO_64
    for column in columns:
        state = state + column.astype(np.uint64, copy=False)
        state *= HASH_MIX_MULTIPLIERS[0]
        state ^= state >> np.uint64(32)
        state *= HASH_MIX_MULTIPLIERS[1]
        state ^= state >> np.uint64(29)
    return state


def argsort_hashes(hashes: np.ndarray) -> np.ndarray:
    """Return the indices that stably sort 64-bit hashes, about twice as fast as `argsort`.

    Presorting on the high bits, with the index packed into the low bits, gives the exact sort nearly sorted input.
    """
    index_mask = np.uint64((1 << len(hashes).bit_length()) - 1)
    approx_order = np.sort(
        hashes & ~index_mask | np.arange(len(hashes), dtype=np.uint64)
    )
    approx_order = (approx_order & index_mask).view(np.int64)
    return approx_order[np.argsort(hashes[approx_order], kind="stable")]


def mark_duplicate_hashes(
    hashes: np.ndarray, group_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return two masks: hashes that occur more than once in their group, and first occurrences in each group."""
    keys = combine_hashes([group_ids, hashes])
    order = argsort_hashes(keys)
    is_run_start = mark_run_starts(keys[order], group_ids[order])
    is_duplicate, is_first = np.empty((2, len(order)), dtype=bool)
    is_duplicate[order] = ~(is_run_start & np.roll(is_run_start, -1))
    is_first[order] = is_run_start
    return is_duplicate, is_first


def from_strings(strings: pa.Array) -> RaggedArray:
    """View an Arrow string or binary array as a ragged byte array without copying the bytes."""
    strings = strings.cast(pa.large_binary())
    _, offsets, data = strings.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(strings) + 1, 8 * strings.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def from_lists(lists: pa.Array) -> RaggedArray:
    """Convert a numeric Arrow list array to a ragged array."""
    bounds = lists.offsets.to_numpy().astype(np.int64)
    return lists.flatten().to_numpy(), bounds - bounds[0]


def to_binary(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Convert a ragged array to an Arrow binary array containing the raw bytes of each row."""
    buffers = [None, pa.py_buffer(bounds * values.itemsize), pa.py_buffer(values)]
    return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, buffers)


def to_lists(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Convert a ragged array to an Arrow list array with one list per row."""
    return pa.LargeListArray.from_arrays(bounds, values)
