"""Per-document statistics for quality filtering: word, symbol and repetition counts."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from twinshelf.llm.arrays import (
    mark_duplicate_hashes,
    from_strings,
    bounds_to_row_indices,
    concat_ranges,
    row_sums,
)
from twinshelf.llm.words import Words

SYMBOL_BYTES = b"#*$%&|<>"
REPEAT_WINDOW = 8

STATISTIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)


def compute_text_statistics(texts: pa.Array, words: Words) -> dict[str, np.ndarray]:
    """Compute the `STATISTIC_COLUMNS` for each text.

    `word_chars` counts the code points in words, and `n_dup_lines` the non-blank lines that duplicate an earlier line.
    `n_repeat_words` counts the words covered by repeated n-grams (n = `REPEAT_WINDOW`), including the first occurrence.
    """
    return {
        "n_words": words.counts,
        "word_chars": words.total(pc.utf8_length(words.distinct)),
        "n_symbols": count_matching_bytes(words, SYMBOL_BYTES),
        "n_dup_lines": _count_duplicate_lines(texts),
        "n_repeat_words": _count_repeated_words(words),
    }


def count_matching_bytes(words: Words, target_bytes: bytes) -> np.ndarray:
    """Count the bytes in each text's words that appear in `target_bytes`."""
    data, bounds = from_strings(words.distinct)
    is_target = np.isin(np.arange(256), list(target_bytes))
    return words.total(row_sums(is_target[data], bounds))


def _count_duplicate_lines(texts: pa.Array) -> np.ndarray:
    lines = pc.split_pattern(texts, "\n")
    bounds = lines.offsets.to_numpy()
    _, is_first = mark_duplicate_hashes(
        lines.values.dictionary_encode().indices.to_numpy(),
        bounds_to_row_indices(bounds),
    )
    has_word = pc.binary_length(pc.ascii_ltrim_whitespace(lines.values)).to_numpy() > 0
    return row_sums(has_word & ~is_first, bounds)


def _count_repeated_words(words: Words) -> np.ndarray:
    hashes, bounds = words.window_hashes(REPEAT_WINDOW)
    row_indices = bounds_to_row_indices(bounds)
    is_repeated, _ = mark_duplicate_hashes(hashes, row_indices)
    starts = concat_ranges(words.bounds[:-1], np.diff(bounds))[is_repeated]
    newly_covered = np.minimum(np.diff(starts, prepend=-REPEAT_WINDOW), REPEAT_WINDOW)
    return np.bincount(row_indices[is_repeated], newly_covered, len(bounds) - 1).astype(
        np.int64
    )
