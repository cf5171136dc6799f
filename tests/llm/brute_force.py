"""Brute-force reference implementations of the operators."""

import math
import re
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import combinations

BEGIN, END = " begin", " end"


def split_words(text: str | None, lower: bool = False) -> list[str]:
    text = text or ""
    return re.findall(
        r"[^\x20\x09-\x0D]+", text.encode().lower().decode() if lower else text
    )


def text_statistics(text: str | None) -> tuple[int, int, int, int, int]:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    counts = Counter(ngrams)
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for offset in range(8)
    }
    symbol_count = len(re.findall("[#*$%&|<>]", text or ""))
    return (
        len(words),
        sum(map(len, words)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def near_duplicate_classes(rows: list[tuple], threshold: str) -> list[tuple]:
    """Return (doc_id, n_shingles, component_id, kept) rows using all-pairs Jaccard similarity."""
    tokenized_texts = [split_words(text, lower=True) for _, text in rows]
    shingle_sets = [
        {
            tuple(words[start : start + 5])
            for start in range(max(len(words) - 4, 1))
            if words
        }
        for words in tokenized_texts
    ]
    labels = list(range(len(rows)))
    for (i, a), (j, b) in combinations(enumerate(shingle_sets), 2):
        overlap = len(a & b)
        if overlap and Fraction(overlap, len(a) + len(b) - overlap) >= Fraction(
            threshold
        ):
            labels = [labels[i] if label == labels[j] else label for label in labels]
    doc_ids_by_label = defaultdict(list)
    for (doc_id, _), label in zip(rows, labels):
        doc_ids_by_label[label] += [doc_id] * (doc_id is not None)
    component_ids = [min(doc_ids_by_label[label], default=None) for label in labels]
    return [
        (doc_id, len(shingles), component_id, doc_id == component_id)
        for (doc_id, _), shingles, component_id in zip(
            rows, shingle_sets, component_ids
        )
    ]


def repeated_spans(
    texts: list[str | None], min_bytes: int
) -> list[tuple[list[tuple[int, int]], bytes]]:
    """Return the removed spans and remaining bytes of each text by counting all sliding windows of `min_bytes`."""
    corpus = [(text or "").encode() for text in texts]
    counts = Counter(
        data[start : start + min_bytes]
        for data in corpus
        for start in range(len(data) - min_bytes + 1)
    )
    results = []
    for data in corpus:
        removal_mask = bytearray(len(data))
        for start in range(len(data) - min_bytes + 1):
            if counts[data[start : start + min_bytes]] > 1:
                removal_mask[start : start + min_bytes] = b"x" * min_bytes
        remaining = bytes(
            byte for byte, is_removed in zip(data, removal_mask) if not is_removed
        )
        results.append(
            ([match.span() for match in re.finditer(b"x+", removal_mask)], remaining)
        )
    return results


class KneserNey:
    """Interpolated modified Kneser-Ney model, implemented directly from the recursive definition."""

    def __init__(self, texts: list[str | None], order: int, min_count: int = 1) -> None:
        self.order, self.min_count = order, min_count
        self.tokens = Counter(
            ngram[-1] for text in texts for ngram in self.ngrams(text)
        )
        counts = Counter(ngram for text in texts for ngram in self.ngrams(text))
        self.followers = defaultdict(Counter)
        self.discounts = {}
        self.backoff = {}
        for length in range(order, 0, -1):
            for ngram, count in counts.items():
                self.followers[ngram[:-1]][ngram[-1]] = count
            self.discounts[length] = self.estimate(Counter(counts.values()))
            counts = Counter(ngram[1:] for ngram in counts)
        for context, next_token_counts in self.followers.items():
            discount_mass = sum(
                self.discount(context, count) for count in next_token_counts.values()
            )
            self.backoff[context] = discount_mass, next_token_counts.total()

    def ngrams(self, text: str | None) -> list[tuple[str, ...]]:
        tokens = [BEGIN] * (self.order - 1) + split_words(text, lower=True) + [END]
        return [
            tuple(tokens[start : start + self.order])
            for start in range(len(tokens) - self.order + 1)
        ]

    @staticmethod
    def estimate(n: Counter) -> list[float]:
        if all(n[count] for count in range(1, 5)):
            y = n[1] / (n[1] + 2 * n[2])
            discounts = [
                count - (count + 1) * y * n[count + 1] / n[count] for count in (1, 2, 3)
            ]
            if min(discounts) > 0:
                return [0, *discounts]
        return [0, 0.5, 1, 1.5]

    def discount(self, context: tuple, count: int) -> float:
        is_pruned = len(context) + 1 == self.order and count < self.min_count
        return count if is_pruned else self.discounts[len(context) + 1][min(count, 3)]

    def probability(self, ngram: tuple) -> float:
        if not ngram:
            return 1 / (len(self.tokens) + 1)
        context = ngram[:-1]
        lower_order_prob = self.probability(ngram[1:])
        if context not in self.backoff:
            return lower_order_prob
        count, (discount_mass, total) = (
            self.followers[context][ngram[-1]],
            self.backoff[context],
        )
        return (
            count - self.discount(context, count) + discount_mass * lower_order_prob
        ) / total

    def scores(self, text: str | None) -> tuple[int, int, float, float]:
        """Return the token count, in-vocabulary count, and add-one unigram and Kneser-Ney log10 probabilities."""
        ngrams = self.ngrams(text)
        counts = [self.tokens[ngram[-1]] for ngram in ngrams]
        smoothed_total = self.tokens.total() + len(self.tokens) + 1
        unigram_score = math.fsum(
            math.log10((count + 1) / smoothed_total) for count in counts
        )
        score = math.fsum(math.log10(self.probability(ngram)) for ngram in ngrams)
        return len(ngrams), sum(map(bool, counts)), unigram_score, score
