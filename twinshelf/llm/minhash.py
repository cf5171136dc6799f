"""Shingle sets and their circulant MinHash signatures (C-MinHash: Li and Li, 2022).

All signature coordinates are derived from two permutations of the 32-bit integers. The first is applied to the shingles
once. Coordinate k is then the minimum under the second permutation, circularly shifted by k positions.
"""

import math

import numpy as np
import pyarrow as pa

from twinshelf.llm.arrays import (
    RaggedArray,
    lengths_to_bounds,
    combine_hashes,
    mark_run_starts,
)
from twinshelf.llm.words import Words

# Each pair of odd multipliers, with an xor-shift between them, defines a permutation. The constants come from the
# MurmurHash3 finalizer and the "lowbias32" integer hash.
MURMUR3_MULTIPLIERS = np.uint32(0x85EBCA6B), np.uint32(0xC2B2AE35)
LOWBIAS32_MULTIPLIERS = np.uint32(0x7FEB352D), np.uint32(0x846CA68B)

ROWS_PER_BAND = 5
# Small enough for a chunk of shingles to stay in the CPU cache across all shifts.
SHINGLES_PER_PASS = 1 << 16


def compute_num_bands(threshold: float, miss_rate: float) -> int:
    """Return the number of LSH bands needed for a false negative rate of at most `miss_rate` at the threshold."""
    return (
        1
        if threshold == 1
        else math.ceil(math.log(miss_rate) / math.log1p(-(threshold**ROWS_PER_BAND)))
    )


def compute_shingle_sets(texts: pa.Array, shingle_words: int) -> RaggedArray:
    """Return the sorted, distinct 64-bit hashes of each text's ASCII-lowercased word shingles."""
    hashes, bounds = Words.split(texts).lowered().window_hashes(shingle_words)
    hashes = hashes.view(np.int64)
    for start, stop in zip(bounds, bounds[1:]):
        hashes[start:stop].sort()
    distinct_mask = mark_run_starts(hashes)
    distinct_mask[bounds[bounds < len(hashes)]] = True
    return hashes[distinct_mask], lengths_to_bounds(distinct_mask)[bounds]


def permute(values: np.ndarray, multipliers: tuple[np.uint32, np.uint32]) -> np.ndarray:
    """Apply the permutation defined by `multipliers` to unsigned 32-bit integers, in place."""
    values *= multipliers[0]
    values ^= values >> np.uint32(15)
    values *= multipliers[1]
    return values


def compute_signatures(
    shingles: np.ndarray, bounds: np.ndarray, num_hashes: int
) -> np.ndarray:
    """Return MinHash signatures as one column of `num_hashes` values per set. Empty sets get all zeros."""
    permuted = permute(shingles.astype(np.uint32), MURMUR3_MULTIPLIERS)
    signatures = np.zeros((num_hashes, len(bounds) - 1), dtype=np.uint32)
    non_empty = np.flatnonzero(np.diff(bounds))
    for set_ids in np.split(
        non_empty,
        np.flatnonzero(mark_run_starts(bounds[non_empty] // SHINGLES_PER_PASS)),
    )[1:]:
        chunk, starts = (
            permuted[bounds[set_ids[0]] : bounds[set_ids[-1] + 1]],
            bounds[set_ids] - bounds[set_ids[0]],
        )
        shifts = np.arange(1, num_hashes + 1, dtype=np.uint32)
        signatures[:, set_ids] = [
            np.minimum.reduceat(permute(chunk - shift, LOWBIAS32_MULTIPLIERS), starts)
            for shift in shifts
        ]
    return signatures


def compute_band_keys(
    shingles: np.ndarray, bounds: np.ndarray, num_bands: int
) -> np.ndarray:
    """Return one row of LSH band keys per set. Sets whose signatures match in a band share that band's key."""
    banded = compute_signatures(shingles, bounds, num_bands * ROWS_PER_BAND).reshape(
        ROWS_PER_BAND, num_bands, -1
    )
    return combine_hashes([*banded, np.arange(num_bands)[:, None]]).view(np.int64).T
