"""Tests for substring deduplication against a brute-force count of all sliding windows."""

import random
from hashlib import sha256

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.brute_force import repeated_spans
from tests.llm.corpus import (
    create_documents_df,
    check_and_collect_texts,
    make_edge_case_rows,
    generate_text,
    read_document_rows,
)
from tests.support import assert_same_rows, configured
from twinshelf.llm.prefix_doubling import doubling_steps, rank_ties
from twinshelf.llm.queries import repeated_span_summary
from twinshelf.llm.storage import Workspace
from twinshelf.llm.substring_dedup import find_repeated_spans, remove_repeated_passages
from twinshelf.llm.suffix_samples import SuffixSampling

# Force even small groups of tied ranks to span partition and batch boundaries.
SMALL_BATCH_CONF = {
    "spark.sql.adaptive.coalescePartitions.enabled": False,
    "spark.sql.execution.arrow.maxRecordsPerBatch": 37,
}

# Two texts that differ in one byte of every 191.
SHORT_SEGMENTS = [
    "".join(random.Random(seed).choices("abcdefgh", k=190)) for seed in range(12)
]
NO_SHARED_WINDOW_ROWS = [(70, "X".join(SHORT_SEGMENTS)), (71, "Y".join(SHORT_SEGMENTS))]


def assert_same_spans(spark, rows, min_bytes):
    actual = find_repeated_spans(create_documents_df(spark, rows), min_bytes).collect()
    expected = repeated_spans([text for _, text in rows], min_bytes)
    assert_same_rows(
        [
            (
                row.doc_id,
                row.n_bytes,
                [tuple(span) for span in row.spans],
                bytes(row.kept),
            )
            for row in actual
        ],
        [
            (doc_id, len((text or "").encode()), *doc_result)
            for (doc_id, text), doc_result in zip(rows, expected)
        ],
    )


@settings(database=None, deadline=None)
@given(
    st.lists(st.text("ab", max_size=150).map(str.encode), min_size=1),
    st.integers(24, 70),
)
def test_every_window_is_covered_by_a_sample_and_contains_its_seed(texts, min_bytes):
    sampling = SuffixSampling(min_bytes)
    bounds = np.cumsum([0, *map(len, texts)])
    _, samples, gaps = sampling.sample(np.frombuffer(b"".join(texts), np.uint8), bounds)
    covered_starts = {
        sample - offset for sample, gap in zip(samples, gaps) for offset in range(gap)
    }
    assert all(
        covered_starts >= set(range(start, stop - min_bytes + 1))
        for start, stop in zip(bounds, bounds[1:])
    )
    assert all(gaps - 1 + sampling.seed_bytes <= min_bytes)


def test_key_spanning_partitions_has_single_rank_and_first_row(spark):
    keys = [5] * 300 + [key for key in range(6, 200) for _ in range(1 + key % 2)]
    keys_df = spark.createDataFrame(
        [(row_id, 0, key, key) for row_id, key in enumerate(keys)],
        "row_id long, row_check int, position int, key long",
    )
    with configured(spark, SMALL_BATCH_CONF), Workspace(spark) as workspace:
        ranked = rank_ties(workspace, keys_df, ["key"]).collect()
    assert sorted(row.position for row in ranked) == [key for key in keys if key % 2]
    tied_keys = list(range(5, 200, 2))
    assert [
        key for _, key in sorted({(row.rank, row.position) for row in ranked})
    ] == tied_keys
    assert len({row.rank for row in ranked}) == len(tied_keys)
    assert sorted(row.position for row in ranked if row.first) == tied_keys


def test_spans_match_brute_force_for_edge_cases_and_boundary_lengths(spark):
    rows = make_edge_case_rows() + [
        (60, "b" * 200),
        (61, "c" * 201),
        (62, "é" * 101),
        (63, "spam and eggs " * 40),
    ]
    for length in [*range(195, 205), 263, 264, 265, 279, 280, 281, 400, 1000]:
        passage = "".join(random.Random(length).choices("defghij ", k=length))
        rows += [
            (
                1000 + length,
                f"{generate_text(length, 9)}<{passage}>{generate_text(-length - 1, 9)}",
            ),
            (3000 + length, passage),
        ]
    assert_same_spans(spark, rows + NO_SHARED_WINDOW_ROWS, 200)


@pytest.mark.parametrize("min_bytes", [24, 200])
def test_finds_overlapping_and_frequent_repeats_across_partitions_and_batches(
    spark, min_bytes
):
    rng = random.Random(min_bytes)
    source = "".join(rng.choices("abc", k=40 * min_bytes))
    frequent_passage = "".join(rng.choices("abc", k=2 * min_bytes))

    def generate_overlapping_text():
        starts = [rng.randrange(len(source)) for _ in range(2)]
        parts = [
            source[start : start + rng.randrange(2 * min_bytes)] for start in starts
        ]
        return rng.choice(
            [
                frequent_passage,
                frequent_passage[rng.randrange(len(frequent_passage)) :],
                "",
            ]
        ).join(parts)

    with configured(spark, SMALL_BATCH_CONF):
        assert_same_spans(
            spark,
            [(doc_id, generate_overlapping_text()) for doc_id in range(90)],
            min_bytes,
        )


@pytest.mark.parametrize("skipped", [0, 1])
def test_skipping_a_doubling_step_causes_false_positives(spark, monkeypatch, skipped):
    def skip_doubling_step(length, goal, max_gap=1):
        steps = doubling_steps(length, goal, max_gap)
        return steps if max_gap > 1 else steps[:skipped] + steps[skipped + 1 :]

    assert not any(
        spans
        for spans, _ in repeated_spans([text for _, text in NO_SHARED_WINDOW_ROWS], 200)
    )
    monkeypatch.setattr(
        "twinshelf.llm.prefix_doubling.doubling_steps", skip_doubling_step
    )
    assert all(
        row.spans
        for row in find_repeated_spans(
            create_documents_df(spark, NO_SHARED_WINDOW_ROWS)
        ).collect()
    )


def test_removal_respects_utf8_boundaries_and_drops_only_emptied_documents(spark):
    passage = generate_text(1, 80)
    unchanged_rows = [(4, generate_text(2, 80)), (5, None), (None, "")]
    # On each side of the passage, the two documents' characters differ but share the adjacent UTF-8 byte.
    docs_df = create_documents_df(
        spark,
        [
            (1, f"first é{passage}ä end"),
            (2, f"second ĩ{passage}ö!"),
            (3, passage),
            *unchanged_rows,
        ],
    )
    cleaned_df = remove_repeated_passages(docs_df)
    assert_same_rows(
        check_and_collect_texts(cleaned_df, docs_df),
        [(1, "first  end"), (2, "second !"), *unchanged_rows],
    )
    assert_same_rows(cleaned_df.select("doc_id", "n_chars").dropna(), [(1, 10), (2, 8)])


def test_empty_input_returns_no_rows(spark):
    assert find_repeated_spans(create_documents_df(spark, [])).collect() == []


def test_sample_corpus_summary_matches_brute_force(spark, sample_dir):
    rows = read_document_rows(sample_dir)
    expected = [
        (
            doc_id,
            len(text.encode()),
            len(text.encode()) - len(retained_bytes),
            len(spans),
            sha256(retained_bytes).hexdigest(),
        )
        for (doc_id, text), (spans, retained_bytes) in zip(
            rows, repeated_spans([text for _, text in rows], 200)
        )
    ]
    assert_same_rows(repeated_span_summary(spark, sample_dir), expected)
