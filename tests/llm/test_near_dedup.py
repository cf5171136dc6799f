"""Test near-duplicate clustering against a brute-force all-pairs comparison."""

import random

import numpy as np
import pytest

from tests.llm import brute_force
from tests.llm.corpus import (
    create_documents_df,
    check_and_collect_texts,
    make_edge_case_rows,
    generate_text,
    replace_random_words,
    run_reference_query,
)
from tests.support import assert_same_rows
from twinshelf.llm.minhash import (
    MURMUR3_MULTIPLIERS,
    LOWBIAS32_MULTIPLIERS,
    permute,
    compute_signatures,
)
from twinshelf.llm.near_dedup import (
    NearDedupConfig,
    drop_near_duplicates,
    mark_near_duplicates,
)
from twinshelf.llm.queries import near_duplicate_classes
from twinshelf.llm.set_linking import SetLinker


def make_shingled_text(start, num_shingles):
    return " ".join(f"w{i}" for i in range(start, start + num_shingles + 4))


def test_minhash_signatures_use_one_shifted_permutation_and_estimate_jaccard_similarity():
    shingles = np.random.default_rng(0).integers(-(2**63), 2**63, 1000)
    signature_a, empty_signature, signature_b = compute_signatures(
        np.append(shingles[:800], shingles[200:]), np.array([0, 800, 800, 1600]), 2000
    ).T
    permuted = permute(shingles[:800].astype(np.uint32), MURMUR3_MULTIPLIERS)
    assert signature_a[:9].tolist() == [
        permute(permuted - np.uint32(shift), LOWBIAS32_MULTIPLIERS).min()
        for shift in range(1, 10)
    ]
    assert not empty_signature.any()
    assert np.mean(signature_a == signature_b) == pytest.approx(0.6, abs=0.04)
    assert (
        len(
            np.unique(
                permute(np.arange(1 << 20, dtype=np.uint32), LOWBIAS32_MULTIPLIERS)
            )
        )
        == 1 << 20
    )


def test_matches_brute_force_for_edge_cases_and_threshold_boundary(spark):
    at_threshold = [(60, make_shingled_text(0, 85)), (61, make_shingled_text(0, 100))]
    below_threshold = [
        (62, make_shingled_text(500, 84)),
        (63, make_shingled_text(500, 99)),
    ]
    short_rows = [
        (64, "ONE"),
        (65, "one two"),
        (66, "One\n\ttwo "),
        (67, "É b"),
        (68, "é b"),
    ]
    rows = make_edge_case_rows() + at_threshold + below_threshold + short_rows
    marked_df = mark_near_duplicates(
        create_documents_df(spark, rows), NearDedupConfig(0.85)
    )
    assert_same_rows(marked_df, brute_force.near_duplicate_classes(rows, "0.85"))


def test_matches_brute_force_with_skewed_buckets_and_small_blocks(spark):
    original = generate_text(1, 150)
    omitted_original = generate_text(2, 100)
    boilerplate = generate_text(3, 120)
    texts = [original] * 30 + [
        replace_random_words(original, 1 + seed % 4, seed) for seed in range(60)
    ]
    texts += [
        replace_random_words(omitted_original, 1 + seed % 2, seed) for seed in range(40)
    ]
    with_boilerplate = [
        f"{boilerplate} {generate_text(100 + seed, 25)}" for seed in range(40)
    ]
    texts += with_boilerplate + [f"{text} more" for text in with_boilerplate[:10]]
    texts += [make_shingled_text(6 * step, 60) for step in range(50)]
    rows = [(i * 37 % 233, text) for i, text in enumerate(texts)]
    marked_df = mark_near_duplicates(
        create_documents_df(spark, rows), NearDedupConfig(0.8, sets_per_block=5)
    )
    assert_same_rows(marked_df, brute_force.near_duplicate_classes(rows, "0.8"))


def test_replication_of_templated_documents_is_bounded_by_block_count(
    spark, monkeypatch
):
    def make_templated_text(seed):
        choose = random.Random(seed).choice
        return " ".join(
            f"slot{position}{choose('ab')}" if position % 15 == 7 else f"w{position}"
            for position in range(330)
        )

    replication_counts = []
    build_tiles = SetLinker._tiles

    def record_tile_replication(linker, candidates_df):
        tiles_df = build_tiles(linker, candidates_df)
        replication_counts.extend(
            row["count"] for row in tiles_df.groupBy("node").count().collect()
        )
        return tiles_df

    monkeypatch.setattr(SetLinker, "_tiles", record_tile_replication)
    rows = [(seed, make_templated_text(seed)) for seed in range(240)]
    expected = brute_force.near_duplicate_classes(rows, "0.88")
    assert_same_rows(
        mark_near_duplicates(
            create_documents_df(spark, rows), NearDedupConfig(0.88, sets_per_block=20)
        ),
        expected,
    )
    assert (
        20 < sum(is_kept for *_, is_kept in expected) < 220
        and 0 < max(replication_counts) <= 240 // 20
    )


def test_keeps_one_document_per_cluster_and_preserves_columns(spark):
    text = generate_text(1, 200)
    expected = [
        (3, replace_random_words(text, 1, 1)),
        (5, None),
        (6, ""),
        (None, generate_text(2, 50)),
    ]
    docs = create_documents_df(
        spark, expected + [(4, text), (None, replace_random_words(text, 1, 2))]
    )
    assert_same_rows(
        check_and_collect_texts(drop_near_duplicates(docs), docs), expected
    )


def test_empty_input_returns_no_clusters(spark):
    assert mark_near_duplicates(create_documents_df(spark, [])).collect() == []


def test_sample_corpus_clusters_match_reference_sql(spark, sample_dir):
    assert_same_rows(
        near_duplicate_classes(spark, sample_dir),
        run_reference_query(sample_dir, "near_duplicate_classes"),
    )
