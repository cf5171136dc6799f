"""Find all word pairs at edit distance 1, by neighbourhood generation over a reduced alphabet (Boytsov, 2011).

Characters are hashed to a small set of symbols. Editing a word either edits its reduced form or leaves it unchanged,
and the alphabet is small enough to enumerate every edit. These neighbours are joined to the reduced vocabulary, and
each candidate pair is verified against the original strings.

Many words share a reduced form. However, a single edit leaves either the prefix or the suffix half of a word unchanged,
so that half's original characters are included in the join key. This keeps the groups small without missing any pair.
Most neighbours are not in the vocabulary; a Bloom filter of bounded size drops them before the shuffle.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from twinshelf.llm.arrays import (
    GOLDEN_RATIO_64,
    append_to_rows,
    lengths_to_bounds,
    combine_hashes,
    mark_duplicate_hashes,
    bounds_to_row_indices,
    concat_ranges,
)
from twinshelf.llm.tasks import Columns, map_text_batches

REDUCED_ALPHABET_SIZE = 8

# Each key sets two bits in one 64-bit slot. At two words per slot, the false positive rate is about 1 in 60.
WORDS_PER_SLOT = 2
MAX_FILTER_SLOTS = 1 << 22

# The polynomial hash uses an odd base, which is invertible modulo 2 ** 64, so an edit can be hashed in constant time.
HASH_BASE = GOLDEN_RATIO_64
HASH_BASE_INVERSE = np.uint64(pow(int(HASH_BASE), -1, 2**64))


def find_edit_neighbours(
    vocabulary: DataFrame,
    symbols: int = REDUCED_ALPHABET_SIZE,
    max_filter_slots: int = MAX_FILTER_SLOTS,
) -> DataFrame:
    """Pair each row of a materialised vocabulary with every word at edit distance 1, in the struct `near`.

    The vocabulary has a unique `id`, a unique non-empty `word`, and its count `n`; `near` has `word` and `n`. Words
    without neighbours are kept with a null `near`, and rows with a null `near` may be duplicated. Neither `symbols` nor
    the filter size affects which pairs are found.
    """
    words = vocabulary.select("id", F.col("word").alias("text"), "n")

    def index_words(batch: pa.RecordBatch) -> Columns:
        repeated = batch.take(np.tile(np.arange(len(batch)), 2))
        keys = {
            "key": SpellingBatch(batch["text"], symbols).own_keys(),
            "by_head": np.arange(len(repeated)) < len(batch),
        }
        return {
            "near_id": repeated["id"],
            "word": repeated["text"],
            "n": repeated["n"],
        } | keys

    word_index = map_text_batches(
        words,
        index_words,
        "near_id long, word string, n long, key long, by_head boolean",
    )
    num_slots = min(vocabulary.count() // WORDS_PER_SLOT + 1, max_filter_slots)
    bloom_filter = vocabulary.sparkSession.sparkContext.broadcast(
        _build_bloom_filter(word_index, num_slots)
    )

    def generate_probes(batch: pa.RecordBatch) -> Columns:
        probes = []
        for row_indices, keys in SpellingBatch(batch["text"], symbols).neighbour_keys():
            slot = bloom_filter.value[(keys >> 12) % num_slots]
            hits = np.flatnonzero(
                (slot >> (keys & 63)) & (slot >> (keys >> 6 & 63)) & 1
            )
            probes.append(np.stack([row_indices[hits], keys[hits]]))
        row_indices, keys = np.concatenate(probes, axis=1)
        _, first_occurrences = mark_duplicate_hashes(keys, row_indices)
        return {
            "id": batch["id"].take(row_indices[first_occurrences]),
            "key": keys[first_occurrences],
        }

    # Probes carry the id rather than the word, because long words generate many probes.
    matches = map_text_batches(
        words.drop("n"), generate_probes, "id long, key long"
    ).join(word_index.hint("merge"), "key")
    candidates = matches.filter("id != near_id").select(
        "id", "by_head", F.struct("word", "n").alias("near")
    )
    # A pair that shares both prefix and suffix matches twice; count only the prefix match.
    has_same_prefix = F.startswith(
        "word", F.left("near.word", F.shiftright(F.length("near.word"), 1))
    )
    is_neighbour = (F.col("by_head") == has_same_prefix) & (
        F.levenshtein("word", "near.word", 1) == 1
    )
    return vocabulary.join(candidates.hint("merge"), "id", "left").select(
        *vocabulary.columns, F.when(is_neighbour, F.col("near")).alias("near")
    )


class SpellingBatch:
    """A batch of words, flattened to one position per character plus an end position per word."""

    def __init__(self, words: pa.Array, symbols: int) -> None:
        self._lengths = pc.utf8_length(words).to_numpy().astype(np.int64)
        char_hashes = combine_hashes(
            [np.frombuffer("".join(words.to_pylist()).encode("utf-32-le"), np.uint32)]
        )
        self._alphabet = np.arange(1, symbols + 1, dtype=np.uint64)
        self._reduced, bounds = append_to_rows(
            self._alphabet[char_hashes % symbols], lengths_to_bounds(self._lengths), 0
        )
        self._starts, self._word, self._place = (
            bounds[:-1],
            bounds_to_row_indices(bounds),
            concat_ranges(0, self._lengths + 1),
        )
        self._weights = _powers(HASH_BASE, self._lengths.max())[self._place]
        self._reduced_before = self._sums_before(self._reduced)
        self._letters_before = self._sums_before(
            append_to_rows(char_hashes, lengths_to_bounds(self._lengths), 0)[0]
        )

    def own_keys(self) -> np.ndarray:
        """Return the prefix join keys of all words, followed by their suffix join keys."""
        reduced_hashes = self._reduced_before[self._starts + self._lengths]
        return np.concatenate(
            [
                _compute_join_keys(reduced_hashes, half_hashes)
                for half_hashes in self._halves(0)
            ]
        )

    def neighbour_keys(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield (row indices, join keys) for all deletions, then for each symbol's insertions and substitutions."""
        row_indices = self._word
        prefix = self._reduced_before
        current_term = self._reduced * self._weights
        suffix = (
            prefix[self._starts + self._lengths][row_indices] - prefix - current_term
        )
        deletion_half, substitution_half, insertion_half = (
            self._spared_half(length_delta) for length_delta in (-1, 0, 1)
        )
        char_positions = np.flatnonzero(self._reduced)

        yield row_indices[char_positions], _compute_join_keys(
            prefix + suffix * HASH_BASE_INVERSE, deletion_half
        )[char_positions]
        for symbol in self._alphabet:
            prefix_with_symbol = prefix + symbol * self._weights
            yield row_indices, _compute_join_keys(
                prefix_with_symbol + (current_term + suffix) * HASH_BASE, insertion_half
            )
            yield row_indices[char_positions], _compute_join_keys(
                prefix_with_symbol + suffix, substitution_half
            )[char_positions]

    def _spared_half(self, length_delta: int) -> np.ndarray:
        """For each position, hash the half left intact by an edit there that changes the length by `length_delta`."""
        prefix, suffix = self._halves(length_delta)
        return np.where(
            self._place >= ((self._lengths + length_delta) // 2)[self._word],
            prefix[self._word],
            suffix[self._word],
        )

    def _halves(self, length_delta: int) -> list[np.ndarray]:
        """Hash the prefix and suffix halves that each word would share with one `length_delta` characters longer."""
        lengths = self._lengths + length_delta
        prefix_sums = self._letters_before
        suffix_start = self._lengths - (lengths - lengths // 2)
        prefix = prefix_sums[self._starts + lengths // 2]
        suffix = (
            prefix_sums[self._starts + self._lengths]
            - prefix_sums[self._starts + suffix_start]
        )
        suffix *= _powers(HASH_BASE_INVERSE, self._lengths.max())[suffix_start]
        return [
            combine_hashes([2 * lengths + side, half])
            for side, half in enumerate((prefix, suffix))
        ]

    def _sums_before(self, values: np.ndarray) -> np.ndarray:
        """For each position, return the polynomial hash of the preceding values in the same word."""
        terms = values * self._weights
        prefix_sums = np.cumsum(terms) - terms
        return prefix_sums - prefix_sums[self._starts][self._word]


def _powers(base: np.uint64, max_exponent: int) -> np.ndarray:
    return np.cumprod(np.append(np.uint64(1), np.full(max_exponent, base)))


def _compute_join_keys(
    reduced_hashes: np.ndarray, half_hashes: np.ndarray
) -> np.ndarray:
    return combine_hashes([reduced_hashes + half_hashes]).view(np.int64)


def _build_bloom_filter(word_index: DataFrame, num_slots: int) -> np.ndarray:
    bits = F.expr(
        "shiftleft(1L, CAST(key & 63 AS INT)) | shiftleft(1L, CAST(shiftright(key, 6) & 63 AS INT))"
    )
    slot_masks = (
        word_index.groupBy(F.pmod(F.shiftright("key", 12), num_slots).cast("int"))
        .agg(F.bit_or(bits))
        .toArrow()
    )
    bloom_filter = np.zeros(num_slots, dtype=np.int64)
    bloom_filter[slot_masks[0].to_numpy()] = slot_masks[1].to_numpy()
    return bloom_filter
