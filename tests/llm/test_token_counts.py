"""Tests for incremental token counts against full retokenization of the edited text."""

import random
from hashlib import sha256

import numpy as np
from pyspark.sql import functions as F

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    make_edge_case_rows,
    generate_text,
    read_document_rows,
)
from tests.support import assert_same_rows
from twinshelf.llm.queries import token_counts_through_edits
from twinshelf.llm.token_counts import EDITS_TYPE, apply_edits, count_tokens

SINGLE_EDIT_SQL = "array(named_struct('start', 5, 'length', 3, 'replacement', 'new'))"


def apply_reference_edits(text, edits):
    text = text or ""
    for start, length, replacement in filter(None, edits or []):
        start = len(text) if start is None else max(start, 0)
        text = text[:start] + (replacement or "") + text[start + max(length or 0, 0) :]
    return text


def random_edits(rng):
    replacements = [
        None,
        "",
        " ",
        "x",
        "'s",
        "́",
        "<|endof",
        "text|>",
        "🙂 ",
        generate_text(7, 40),
        generate_text(8, 400),
    ]
    starts = [None, -3, 0, 10**12, *range(0, 900, 7)]
    lengths = [None, -1, 0, 1, 1, 5, 300, 10**12]
    edits = [
        (rng.choice(starts), rng.choice(lengths), rng.choice(replacements))
        for _ in range(rng.randrange(8))
    ]
    return rng.choice([edits, edits, [*edits, None], None])


def test_edge_case_counts_match_reference_tokenizer(spark, tokenizer_path, library_ids):
    counts_df = count_tokens(
        create_documents_df(spark, make_edge_case_rows()), tokenizer_path
    ).select("doc_id", "n_tokens")
    assert_same_rows(
        counts_df,
        [(doc_id, len(library_ids(text))) for doc_id, text in make_edge_case_rows()],
    )


def test_persisted_trees_stay_correct_across_rounds_of_random_edits(
    spark, tmp_path, tokenizer_path, library_ids
):
    rng = random.Random(0)
    texts = dict(
        enumerate(
            EDGE_CASE_TEXTS * 5 + [generate_text(seed, 150) for seed in range(200)]
        )
    )
    counts_df = count_tokens(create_documents_df(spark, texts.items()), tokenizer_path)
    for revision in ("first", "second"):
        counts_df.write.parquet(str(tmp_path / revision))
        edits = {doc_id: random_edits(rng) for doc_id in texts}
        edits_df = spark.createDataFrame(
            list(edits.items()), f"doc_id long, edits {EDITS_TYPE}"
        )
        counts_df = apply_edits(
            spark.read.parquet(str(tmp_path / revision)).join(edits_df, "doc_id"),
            tokenizer_path,
        )
        for row in counts_df.collect():
            assert row.n_tokens_before == len(library_ids(texts[row.doc_id]))
            texts[row.doc_id] = apply_reference_edits(
                texts[row.doc_id], edits[row.doc_id]
            )
            assert (row.text, row.n_tokens) == (
                texts[row.doc_id],
                len(library_ids(row.text)),
            )
            nodes = np.reshape(row.tree, (-1, 2))
            assert nodes[1, 0] == len(row.text)
            assert np.array_equal(nodes[1 : len(nodes) // 2], nodes[2::2] + nodes[3::2])


def test_single_character_deletion_merges_words_across_leaves(
    spark, tokenizer_path, library_ids
):
    text = generate_text(3, 50)
    deletion = F.expr(
        "array(named_struct('replacement', '', 'length', 1, 'start', doc_id))"
    )
    counts_df = count_tokens(
        create_documents_df(spark, [(offset, text) for offset in range(len(text))]),
        tokenizer_path,
        deletion,
    )
    expected = [
        (offset, len(library_ids(text[:offset] + text[offset + 1 :])))
        for offset in range(len(text))
    ]
    assert_same_rows(counts_df.select("doc_id", "n_tokens"), expected)


def test_small_edit_retokenizes_only_nearby_text(spark, tokenizer_path):
    edit = F.expr(
        "array(named_struct('start', 50000, 'length', 3, 'replacement', 'new'))"
    )
    counts_df = count_tokens(
        create_documents_df(spark, [(1, generate_text(1, 30_000))]),
        tokenizer_path,
        edit,
    )
    assert counts_df.first().n_chars_encoded < 400
    assert (
        count_tokens(create_documents_df(spark, []), tokenizer_path, edit).collect()
        == []
    )


def test_apply_edits_builds_missing_trees_for_edge_case_and_duplicate_rows(
    spark, tokenizer_path, library_ids
):
    counts_df = count_tokens(
        create_documents_df(spark, make_edge_case_rows()), tokenizer_path
    ).withColumn("edits", F.expr(SINGLE_EDIT_SQL))
    missing_trees_df = counts_df.withColumn(
        "tree", F.expr("CASE doc_id % 3 WHEN 0 THEN tree WHEN 1 THEN array() END")
    )
    versions = (
        (doc_id, text, apply_reference_edits(text, [(5, 3, "new")]))
        for doc_id, text in make_edge_case_rows()
    )
    expected = [
        (doc_id, len(library_ids(before)), len(library_ids(after)))
        for doc_id, before, after in versions
    ]
    assert_same_rows(
        apply_edits(missing_trees_df, tokenizer_path).select(
            "doc_id", "n_tokens_before", "n_tokens"
        ),
        expected,
    )
    assert apply_edits(missing_trees_df.limit(0), tokenizer_path).collect() == []


def test_sample_corpus_counts_match_reference_before_and_after_edit(
    spark, sample_dir, library_ids
):
    versions = (
        (doc_id, text, apply_reference_edits(text, [(5, 3, "new")]))
        for doc_id, text in read_document_rows(sample_dir)
    )
    expected = [
        (
            doc_id,
            len(library_ids(before)),
            len(library_ids(after)),
            sha256(after.encode()).hexdigest(),
        )
        for doc_id, before, after in versions
    ]
    assert_same_rows(
        token_counts_through_edits(spark, sample_dir, F.expr(SINGLE_EDIT_SQL)).drop(
            "n_chars_encoded"
        ),
        expected,
    )
