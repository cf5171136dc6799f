"""Content-defined suffix sampling, so that every occurrence of a passage is sampled at the same relative offsets.

A position is sampled if the minimum of the 8-byte hashes from there to `max_gap` bytes later is at either end
(closed syncmers: Edgar, 2021). Samples are therefore at most `max_gap` bytes apart, and half that on average.
"""

from dataclasses import dataclass

import numpy as np

from twinshelf.llm.arrays import GOLDEN_RATIO_64, combine_hashes

WORD_BYTES = 8


@dataclass(frozen=True)
class SuffixSampling:
    """Sampling parameters that ensure any `min_bytes` window contains its first sample and that sample's full seed."""

    min_bytes: int

    def __post_init__(self) -> None:
        if self.min_bytes < 3 * WORD_BYTES:
            raise ValueError(f"repeats must be at least {3 * WORD_BYTES} bytes long")

    @property
    def max_gap(self) -> int:
        """Maximum distance between consecutive samples."""
        return min(2 * self.min_bytes // 5, (self.min_bytes - WORD_BYTES) // 2)

    @property
    def seed_bytes(self) -> int:
        """Prefix length for the initial suffix ranking. Covers all bytes that determine whether a suffix is sampled."""
        return self.min_bytes - self.max_gap

    @property
    def flank_bytes(self) -> int:
        """Number of neighbouring windows compared in one row, and of bytes in each window outside the shared core."""
        return max(self.max_gap // 4, WORD_BYTES)

    @property
    def core_bytes(self) -> int:
        """Length of the core shared by all windows in one row."""
        return self.min_bytes - self.flank_bytes

    @property
    def part_bytes(self) -> int:
        """Prefix length for the initial ranking of core suffixes."""
        return max(-(-self.core_bytes // 3), WORD_BYTES)

    def sample(
        self, data: np.ndarray, bounds: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the text index, offset into `data` and gap of each sample whose seed fits within its text.

        The gap is the number of positions for which this is the next sample, including its own position.
        """
        hashes = (_sliding_uint64_view(data) * GOLDEN_RATIO_64 >> np.uint64(32)).astype(
            np.uint32
        )
        rolling_min, window_size = hashes, 1
        while window_size <= self.max_gap:
            step = min(window_size, self.max_gap + 1 - window_size)
            rolling_min = np.minimum(rolling_min[:-step], rolling_min[step:])
            window_size = window_size + step
        starts = np.flatnonzero(
            (rolling_min == hashes[: len(rolling_min)])
            | (rolling_min == hashes[self.max_gap :])
        )

        text_idx = np.searchsorted(bounds, starts, side="right") - 1
        gaps = np.minimum(np.diff(starts, prepend=-1), starts - bounds[text_idx] + 1)
        seed_fits = starts + self.seed_bytes <= bounds[text_idx + 1]
        return text_idx[seed_fits], starts[seed_fits], gaps[seed_fits]


def compute_fingerprints(
    data: np.ndarray, starts: np.ndarray, length: int
) -> np.ndarray:
    """Compute a 64-bit hash of the `length` bytes at each start offset. `length` must be at least 8."""
    words = _sliding_uint64_view(data)
    offsets = [*range(0, length - WORD_BYTES, WORD_BYTES), length - WORD_BYTES]
    return combine_hashes(words[offset:][starts] for offset in offsets).view(np.int64)


def _sliding_uint64_view(data: np.ndarray) -> np.ndarray:
    """Return a zero-copy view of the 8 bytes at each offset as a uint64."""
    return np.ndarray(max(len(data) - WORD_BYTES + 1, 0), "<u8", data, strides=(1,))
