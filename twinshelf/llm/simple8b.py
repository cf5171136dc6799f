"""Simple-8b word-aligned encoding (Anh and Moffat, 2010) of token ids.

The top four bits of a 64-bit word select how many equal-width codes are packed into the other sixty. An id's code is
its frequency rank, so common ids need fewer bits. Rare ids are written as the escape code and stored uncompressed in a
separate array. Words never cross the boundary of a block of `IDS_PER_BLOCK` ids, and each block's word and escape
offsets are recorded, so any range of blocks can be decoded independently.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from twinshelf.llm.arrays import lengths_to_bounds

# Codes per word and bits per code, indexed by selector.
VALUES_PER_SELECTOR = np.array(
    [240, 120, 60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1]
)
BIT_WIDTHS = np.array(
    [0, 0, 1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20, 30, 60], dtype=np.uint8
)
PAYLOAD_BITS = np.uint64(60)

IDS_PER_BLOCK = 1024
ESCAPE_CODE = 0
MIN_CODEBOOK_FREQUENCY = 3


class EncodedIds(NamedTuple):
    """Encoded ids. Code k maps to `codebook[k - 1]`; the offset arrays have one entry per block plus an end offset."""

    codebook: np.ndarray
    word_offsets: np.ndarray
    escape_offsets: np.ndarray
    escapes: np.ndarray
    words: np.ndarray


def encode(ids: np.ndarray) -> EncodedIds:
    """Encode unsigned 32-bit ids."""
    dict_encoded = pa.array(ids, pa.uint32()).dictionary_encode()
    indices = dict_encoded.indices.to_numpy()
    frequencies = np.bincount(indices)
    by_frequency_desc = np.argsort(-frequencies, kind="stable")[
        : np.count_nonzero(frequencies >= MIN_CODEBOOK_FREQUENCY)
    ]
    code_lookup = np.full(len(frequencies), ESCAPE_CODE, dtype=np.uint32)
    code_lookup[by_frequency_desc] = np.arange(1, len(by_frequency_desc) + 1)
    codes = code_lookup[indices]

    starts, selectors = _choose_selectors(
        np.frexp(code_lookup)[1].astype(np.uint8)[indices]
    )
    words = selectors.astype(np.uint64) << PAYLOAD_BITS
    for selector in np.unique(selectors):
        word_idx = np.flatnonzero(selectors == selector)
        fields = codes[
            starts[word_idx] + np.arange(VALUES_PER_SELECTOR[selector])[:, None]
        ]
        words[word_idx] |= np.bitwise_or.reduce(fields << _bit_shifts(selector), axis=0)

    escape_idx = np.flatnonzero(codes == ESCAPE_CODE)
    block_bounds = np.arange(0, len(ids) + IDS_PER_BLOCK, IDS_PER_BLOCK)
    offsets = np.searchsorted(starts, block_bounds), np.searchsorted(
        escape_idx, block_bounds
    )
    return EncodedIds(
        dict_encoded.dictionary.to_numpy()[by_frequency_desc],
        *offsets,
        ids[escape_idx],
        words
    )


def decode(encoded: EncodedIds, start: int, stop: int) -> np.ndarray:
    """Return the ids at positions [`start`, `stop`), decoding only the blocks that contain them."""
    first_block = start // IDS_PER_BLOCK
    end_block = -(-stop // IDS_PER_BLOCK)
    words = encoded.words[
        encoded.word_offsets[first_block] : encoded.word_offsets[end_block]
    ]
    selectors = (words >> PAYLOAD_BITS).astype(np.uint8)
    bounds = lengths_to_bounds(VALUES_PER_SELECTOR[selectors])
    codes = np.empty(bounds[-1], dtype=np.int64)
    for selector in np.unique(selectors):
        word_idx = np.flatnonzero(selectors == selector)
        mask = np.uint64((1 << int(BIT_WIDTHS[selector])) - 1)
        codes[bounds[word_idx] + np.arange(VALUES_PER_SELECTOR[selector])[:, None]] = (
            words[word_idx] >> _bit_shifts(selector) & mask
        )

    ids = np.insert(encoded.codebook, ESCAPE_CODE, 0)[codes]
    ids[codes == ESCAPE_CODE] = encoded.escapes[
        encoded.escape_offsets[first_block] : encoded.escape_offsets[end_block]
    ]
    return ids[start - first_block * IDS_PER_BLOCK : stop - first_block * IDS_PER_BLOCK]


def _choose_selectors(widths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each word's start index and the densest selector that fits there. Vectorized across all blocks."""
    n_blocks = -(-len(widths) // IDS_PER_BLOCK)
    sentinel_width = np.iinfo(np.uint8).max
    max_widths = np.pad(
        widths, (0, -len(widths) % IDS_PER_BLOCK), constant_values=sentinel_width
    ).reshape(n_blocks, IDS_PER_BLOCK)
    best_selectors = np.full(
        max_widths.shape, len(VALUES_PER_SELECTOR) - 1, dtype=np.uint8
    )
    # If a selector fits, so does every selector with fewer codes, so counting those that fit gives the densest.
    for selector in reversed(range(len(VALUES_PER_SELECTOR) - 1)):
        step = VALUES_PER_SELECTOR[selector] - VALUES_PER_SELECTOR[selector + 1]
        max_widths = np.maximum(max_widths[:, :-step], max_widths[:, step:])
        best_selectors[:, : max_widths.shape[1]] -= max_widths <= BIT_WIDTHS[selector]
    best_selectors = best_selectors.ravel()

    is_start = np.zeros(len(widths), dtype=bool)
    positions = np.arange(n_blocks) * IDS_PER_BLOCK
    while len(positions):
        is_start[positions] = True
        positions = positions + VALUES_PER_SELECTOR[best_selectors[positions]]
        positions = positions[
            (positions % IDS_PER_BLOCK > 0) & (positions < len(widths))
        ]
    starts = np.flatnonzero(is_start)
    return starts, best_selectors[starts]


def _bit_shifts(selector: int) -> np.ndarray:
    return (
        np.arange(VALUES_PER_SELECTOR[selector], dtype=np.uint64)[:, None]
        * BIT_WIDTHS[selector]
    )
