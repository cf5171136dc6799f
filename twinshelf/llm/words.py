"""Dictionary-encoded words for a batch of texts."""

from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from twinshelf.llm.arrays import (
    RaggedArray,
    append_to_rows,
    lengths_to_bounds,
    combine_hashes,
    concat_ranges,
    row_sums,
)


@dataclass(frozen=True)
class Words:
    """Dictionary-encoded words, where text i consists of `distinct[codes[bounds[i]:bounds[i + 1]]]`."""

    distinct: pa.Array
    codes: np.ndarray
    bounds: np.ndarray

    @classmethod
    def split(cls, texts: pa.Array) -> "Words":
        """Split each text into words on ASCII whitespace."""
        parts = pc.ascii_split_whitespace(texts)
        non_empty = pc.binary_length(parts.values).to_numpy() > 0
        encoded = parts.values.dictionary_encode()
        return cls(
            encoded.dictionary,
            encoded.indices.to_numpy()[non_empty],
            lengths_to_bounds(non_empty)[parts.offsets.to_numpy()],
        )

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    def lowered(self) -> "Words":
        """Return a copy with ASCII letters lowercased; `distinct` may then contain duplicates."""
        return replace(self, distinct=pc.ascii_lower(self.distinct))

    def spellings(self) -> np.ndarray:
        """Return the distinct words as `bytes` objects."""
        return self.distinct.cast(pa.large_binary()).to_numpy(zero_copy_only=False)

    def distinct_hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each distinct word."""
        return np.fromiter(
            map(xxhash.xxh3_64_intdigest, self.spellings()),
            np.uint64,
            len(self.distinct),
        )

    def total(self, word_values: np.ndarray | pa.Array) -> np.ndarray:
        """Sum `word_values`, one integer per distinct word, over the words of each text."""
        return row_sums(np.asarray(word_values)[self.codes], self.bounds)

    def window_hashes(self, n: int) -> RaggedArray:
        """Hash each text's word n-grams. A text shorter than `n` words yields one hash, or none if it has no words."""
        ngram_counts = np.maximum(self.counts - n + 1, self.counts > 0)
        padded, bounds = append_to_rows(
            self.distinct_hashes()[self.codes], self.bounds, 0, n - 1
        )
        hashes = combine_hashes(
            padded[offset : len(padded) - n + 1 + offset] for offset in range(n)
        )
        return hashes[concat_ranges(bounds[:-1], ngram_counts)], lengths_to_bounds(
            ngram_counts
        )
