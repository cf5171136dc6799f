"""Tests for spelling variant grouping against an all-pairs reference. The misspellings are synthetic."""

import random
import re
from collections import Counter
from os.path import commonprefix

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import create_documents_df, make_edge_case_rows
from tests.support import assert_same_rows
from twinshelf.llm.edit_neighbours import SpellingBatch
from twinshelf.llm.spelling_variants import (
    SpellingVariantConfig,
    group_spelling_variants,
    extract_words,
)


def is_one_edit_apart(a, b):
    prefix_len = len(commonprefix([a, b]))
    return a != b and (
        a[prefix_len + 1 :] in (b[prefix_len:], b[prefix_len + 1 :])
        or a[prefix_len:] == b[prefix_len + 1 :]
    )


def brute_force_spelling_variants(occurrences, config):
    counts = Counter(
        word for word in occurrences if len(word or "") >= config.min_length
    )
    frequencies = {
        word: count for word, count in counts.items() if count >= config.min_count
    }
    neighbours = {
        word: [other for other in frequencies if is_one_edit_apart(word, other)]
        for word in frequencies
    }
    most_frequent = {
        word: min(others, key=lambda other: (-frequencies[other], other))
        for word, others in neighbours.items()
        if others
    }
    parents = {
        word: parent
        for word, parent in most_frequent.items()
        if frequencies[parent] >= config.min_ratio * frequencies[word]
    }
    for word in frequencies:
        root = word
        while root in parents:
            root = parents[root]
        yield word, parents.get(word), root, frequencies[word], len(
            neighbours[word]
        ), frequencies.get(parents.get(word))


@settings(database=None, deadline=None)
@given(
    st.lists(st.text("abé🙂", min_size=1, max_size=6), min_size=1, max_size=40),
    st.integers(1, 5),
)
def test_words_one_edit_apart_always_share_a_key(words, symbols):
    batch = SpellingBatch(pa.array(words), symbols)
    probe_keys = {
        pair for rows, keys in batch.neighbour_keys() for pair in zip(rows, keys)
    }
    for other, keys in zip(words, batch.own_keys().reshape(2, -1).T):
        for row, word in enumerate(words):
            assert any(
                (row, key) in probe_keys for key in keys
            ) or not is_one_edit_apart(word, other)


@pytest.mark.parametrize(
    "speed",
    [{}, {"symbols": 1, "max_filter_slots": 1}],
    ids=["as usual", "all keys collide"],
)
def test_dense_vocabulary_with_ties_and_long_variant_chains_matches_brute_force(
    spark, speed
):
    rng = random.Random(3)
    words = [
        "".join(rng.choices("abcéﬁ🙂", k=rng.randint(1, 5))) for _ in range(3_000)
    ] + [None, ""] * 5
    words += [word for step in range(10) for word in ["z" * (20 + step)] * 2**step]
    config = SpellingVariantConfig(min_length=1, min_count=1, min_ratio=2, **speed)
    occurrences_df = spark.createDataFrame(
        [(word, 0, 0) for word in words], "word string, n int, id int"
    )
    assert_same_rows(
        group_spelling_variants(occurrences_df, config),
        brute_force_spelling_variants(words, config),
    )


def test_edge_case_rows_and_boundary_counts_match_brute_force(spark):
    long_word = "".join(random.Random(0).choices("abcdefgh", k=6_000))
    word_counts = {
        "Receive": 200,
        "receeve": 20,
        "receeved": 2,
        "receivE1": 1,
        "ÉTIQUETTE": 19,
        "étiquette": 2,
    }
    word_counts |= {
        "spelling": 20,
        "smelling": 20,
        "swelling": 2,
        "spellings": 1,
        "receiv": 9,
    }
    word_counts |= {long_word: 20, long_word[1:]: 2}
    rows = make_edge_case_rows() + [
        (
            70,
            ", ".join(
                word for word, count in word_counts.items() for _ in range(count)
            ),
        )
    ]
    actual = group_spelling_variants(
        extract_words(create_documents_df(spark, rows))
    ).collect()

    words = [
        word for _, text in rows for word in re.findall("[A-Za-zÀ-ÿ]+", text or "")
    ]
    assert_same_rows(
        actual,
        brute_force_spelling_variants(
            [word.encode().lower().decode() for word in words], SpellingVariantConfig()
        ),
    )
    assert {
        ("receeved", "receeve", "receive", 2, 1, 20),
        ("étiquette", None, "étiquette", 2, 1, None),
        ("swelling", "smelling", "smelling", 2, 2, 20),
        (long_word[1:], long_word, long_word, 2, 1, 20),
    } <= set(actual)


def test_empty_input_returns_no_words(spark):
    assert (
        group_spelling_variants(extract_words(create_documents_df(spark, []))).collect()
        == []
    )
