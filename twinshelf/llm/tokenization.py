"""Batch tokenization for tokenizers that encode each word independently."""

import os
import string
from collections.abc import Callable, Iterable, Iterator
from itertools import chain, filterfalse, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from twinshelf.llm.arrays import RaggedArray, lengths_to_bounds, take_rows
from twinshelf.llm.tasks import cache_per_worker
from twinshelf.llm.words import Words

WORD_TOKENIZER = "word_bpe_49k.json"
MAX_CACHED_WORDS = 400_000
CACHED_IDS_PER_WORD = 8
WORDS_PER_CALL = 4096
WORDS_PER_LINE = 256

# Sample text for checking that a tokenizer discards whitespace and that no token spans it.
WHITESPACE_PROBE = " It's one\ttwo,\r\n\n  three ! ! 4 5\x0b\x0cend. "

# A plain word is a run of LETTERS followed by a run of PUNCTUATION, none of which can begin a special token.
LETTERS = string.ascii_letters + "".join(
    filter(str.isalpha, map(chr, range(0xC0, 0x100)))
)
PUNCTUATION = '.,;:!?")]}*#%&$-/'


def get_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in `folder`, which defaults to the environment variable TOKENIZER_DIR."""
    return str(Path(folder or os.environ["TOKENIZER_DIR"]) / name)


class WordEncodingCache:
    """Encodes texts word by word through an LFU cache that limits both the number of words and of token ids.

    Cached words are stored in a single Arrow array. As dict keys they would use several times the memory, which the
    worker could not release afterwards.
    """

    def __init__(
        self,
        encode: Callable[[list[str]], Iterable[list[int]]],
        capacity: int = MAX_CACHED_WORDS,
    ) -> None:
        self._encode = encode
        self._capacity = capacity
        self._known = pa.array([], pa.large_string())
        self._ids = np.zeros(0, dtype=np.uint32)
        self._bounds = np.zeros(1, dtype=np.int64)
        self._uses = np.zeros(0, dtype=np.int64)

    def ids(self, words: Words) -> RaggedArray:
        """Return the token ids of each text."""
        slots = self._look_up(words)
        ids, word_bounds = take_rows(self._ids, self._bounds, slots[words.codes])
        return ids, word_bounds[words.bounds]

    def counts(self, words: Words) -> np.ndarray:
        """Return the token count of each text."""
        slots = self._look_up(words)
        return words.total(self._bounds[slots + 1] - self._bounds[slots])

    def _look_up(self, words: Words) -> np.ndarray:
        if (
            len(self._known) > self._capacity
            or len(self._ids) > self._capacity * CACHED_IDS_PER_WORD
        ):
            self._forget_least_used()
        distinct_words = words.distinct.cast(pa.large_string())
        # Build the hash table on the batch's words, which are far fewer than the cached ones.
        batch_indices = pc.index_in(self._known, distinct_words)
        slots = np.full(len(distinct_words), -1)
        slots[batch_indices.drop_null().to_numpy()] = np.flatnonzero(
            batch_indices.is_valid()
        )
        if (is_cache_miss := slots < 0).any():
            slots[is_cache_miss] = self._learn(distinct_words.filter(is_cache_miss))
        self._uses[slots] += 1
        return slots

    def _learn(self, new_words: pa.Array) -> np.ndarray:
        ids, lengths = [self._ids], []
        for start in range(0, len(new_words), WORDS_PER_CALL):
            encoded = list(
                self._encode(new_words.slice(start, WORDS_PER_CALL).to_pylist())
            )
            ids.append(np.fromiter(chain.from_iterable(encoded), np.uint32))
            lengths.extend(map(len, encoded))
        slots = len(self._known) + np.arange(len(new_words))
        self._known = pa.concat_arrays([self._known, new_words])
        self._ids = np.concatenate(ids)
        self._bounds = np.append(
            self._bounds, self._bounds[-1] + lengths_to_bounds(np.array(lengths))[1:]
        )
        self._uses = np.append(self._uses, np.zeros_like(slots))
        return slots

    def _forget_least_used(self) -> None:
        top_slots = np.argsort(-self._uses, kind="stable")[: self._capacity // 2]
        top_slots = top_slots[
            np.cumsum(np.diff(self._bounds)[top_slots])
            <= self._capacity * CACHED_IDS_PER_WORD // 2
        ]
        self._known = self._known.take(top_slots)
        self._ids, self._bounds = take_rows(self._ids, self._bounds, top_slots)
        self._uses = self._uses[top_slots] - self._uses[top_slots] // 4


class LineEncoder:
    """Batches alphabetic words into lines, since the tokenizer's per-text overhead costs as much as encoding a word.

    Each line's token ids are split after end-of-word tokens. If those splits do not match the words' byte boundaries,
    as happens when the tokenizer splits or shortens a word, that line falls back to encoding each word separately.
    """

    def __init__(
        self,
        encode: Callable[[list[str]], list[list[int]]],
        vocabulary: dict[str, int],
        suffix: str,
    ) -> None:
        self._encode = encode
        ids = list(vocabulary.values())
        self._ends_word = np.zeros(max(ids) + 1, bool)
        self._sizes = np.zeros(max(ids) + 1, np.int32)
        self._ends_word[ids] = [token.endswith(suffix) for token in vocabulary]
        self._sizes[ids] = [len(token.removesuffix(suffix)) for token in vocabulary]

    def __call__(self, words: list[str]) -> list[list[int]]:
        """Return the token ids of each word."""
        alpha_ids = self._in_lines(list(filter(str.isalpha, words)))
        non_alpha_ids = iter(self._encode(list(filterfalse(str.isalpha, words))))
        return [next(alpha_ids if word.isalpha() else non_alpha_ids) for word in words]

    def _in_lines(self, words: list[str]) -> Iterator[list[int]]:
        lines = [
            words[start : start + WORDS_PER_LINE]
            for start in range(0, len(words), WORDS_PER_LINE)
        ]
        for line, ids in zip(lines, self._encode([" ".join(line) for line in lines])):
            tokens = np.array(ids, np.intp)
            ends = np.flatnonzero(self._ends_word[tokens])
            if np.array_equal(
                np.cumsum(self._sizes[tokens])[ends],
                np.cumsum([len(word.encode()) for word in line]),
            ):
                yield from (
                    ids[start:stop]
                    for start, stop in pairwise([0, *(ends + 1).tolist()])
                )
            else:
                yield from self._encode(line)


class WordTokenizer:
    """Wraps a `tokenizers.Tokenizer` that discards whitespace, encoding each distinct word only once.

    Produces the same ids as `encode(text, add_special_tokens=False)` at a fraction of the cost. If the tokenizer is
    case-insensitive and splits off punctuation, "Word," is looked up as "word" and ",", greatly reducing cache misses.
    """

    def __init__(self, tokenizer_json: str) -> None:
        # Disable tokenizer parallelism by default, since Spark allocates one core per task.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(tokenizer_json)
        tokenizer.no_truncation()
        tokenizer.no_padding()

        def encode(texts: list[str]) -> list[list[int]]:
            return [
                encoding.ids
                for encoding in tokenizer.encode_batch_fast(
                    texts, add_special_tokens=False
                )
            ]

        full_text_ids, *per_word_ids = encode(
            [WHITESPACE_PROBE, *WHITESPACE_PROBE.split()]
        )
        if full_text_ids != list(chain.from_iterable(per_word_ids)) or getattr(
            tokenizer.model, "dropout", None
        ):
            raise ValueError(
                "the tokenizer must drop white space and give each word the same ids everywhere"
            )
        probe_words = [
            f"{letter}a{letter}{punct}" for letter in LETTERS for punct in PUNCTUATION
        ]
        self._simplifies = encode(probe_words) == encode(
            _normalize_words(pa.array(probe_words)).to_pylist()
        )
        suffix = getattr(tokenizer.model, "end_of_word_suffix", None)
        self._memo = WordEncodingCache(
            LineEncoder(encode, tokenizer.get_vocab(), suffix) if suffix else encode
        )

    def ids(self, texts: pa.Array) -> RaggedArray:
        """Return the token ids of each text as uint32 values."""
        words = Words.split(texts)
        ids, word_bounds = take_rows(*self._memo.ids(self._parts(words)), words.codes)
        return ids, word_bounds[words.bounds]

    def counts(self, texts: pa.Array) -> np.ndarray:
        """Return the token count of each text."""
        words = Words.split(texts)
        return words.total(self._memo.counts(self._parts(words)))

    def _parts(self, words: Words) -> Words:
        """Return the cache keys for each distinct word."""
        return Words.split(
            _normalize_words(words.distinct) if self._simplifies else words.distinct
        )


def make_tokenizer_loader(
    spark: SparkSession, path: str
) -> Callable[[], WordTokenizer]:
    """Validate a tokenizer file on the driver, and return a getter for the tokenizer cached on each worker."""
    tokenizer_json = Path(path).read_text(encoding="utf-8")
    WordTokenizer(tokenizer_json)
    return cache_per_worker(spark, WordTokenizer, tokenizer_json)


def _normalize_words(words: pa.Array) -> pa.Array:
    """Lowercase plain words and insert a space before their trailing punctuation. Other words are unchanged."""
    words = words.cast(pa.string())
    letters = pc.ascii_rtrim(words, PUNCTUATION)
    punctuation = pc.utf8_ltrim(words, LETTERS)
    is_plain = pc.equal(
        pc.add(pc.binary_length(letters), pc.binary_length(punctuation)),
        pc.binary_length(words),
    )
    return pc.if_else(
        is_plain,
        pc.binary_join_element_wise(pc.utf8_lower(letters), punctuation, " "),
        words,
    )
