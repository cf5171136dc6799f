"""Test exact deduplication and its Bloom filter."""

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import (
    create_documents_df,
    check_and_collect_texts,
    make_edge_case_rows,
    run_reference_query,
)
from tests.support import assert_same_rows, get_executed_plan
from twinshelf.llm.exact_dedup import (
    MAX_FILTER_WORDS,
    drop_exact_duplicates,
    mark_exact_duplicates,
    split_duplicate_candidates,
)
from twinshelf.llm.queries import exact_copy_groups

CASE_VARIANT_ROWS = [
    (60, "ONE"),
    (61, "École I"),
    (62, "école i"),
    (63, "ÉCOLE i"),
    (64, "one "),
    (None, "One"),
]
HOT_KEY_ROWS = [(100 + i, "Hot text") for i in range(600)]


def normalise_text(text):
    return (text or "").encode().lower()


def max_id_for_text(rows, text):
    matching_ids = (
        doc_id
        for doc_id, doc_text in rows
        if doc_id is not None and normalise_text(doc_text) == normalise_text(text)
    )
    return max(matching_ids, default=None)


@pytest.mark.parametrize("max_filter_words", [MAX_FILTER_WORDS, 1])
def test_groups_edge_case_rows_regardless_of_bloom_filter_size(spark, max_filter_words):
    rows = make_edge_case_rows() + CASE_VARIANT_ROWS + HOT_KEY_ROWS
    normalised_texts = [normalise_text(text) for _, text in rows]
    expected = []
    for doc_id, text in rows:
        keep_id = max_id_for_text(rows, text)
        normalised = normalise_text(text)
        expected.append(
            (
                doc_id,
                keep_id,
                normalised_texts.count(normalised),
                doc_id == keep_id,
                sha256(normalised).hexdigest(),
            )
        )
    assert_same_rows(
        mark_exact_duplicates(create_documents_df(spark, rows), max_filter_words),
        expected,
    )


def test_keeps_one_row_per_text_and_preserves_columns(spark):
    rows = make_edge_case_rows() + CASE_VARIANT_ROWS + HOT_KEY_ROWS
    docs = create_documents_df(spark, rows)
    deduplicated_df = drop_exact_duplicates(docs)
    assert_same_rows(
        check_and_collect_texts(deduplicated_df, docs),
        {row for row in rows if row[0] == max_id_for_text(rows, row[1])},
    )
    assert not any(
        name in get_executed_plan(deduplicated_df)
        for name in ("EvalPython", "InArrow", "InPandas")
    )


def test_unique_rows_pass_bloom_filter_without_shuffle(spark):
    df = spark.range(21_000).select((F.col("id") % 20_000).alias("value"))
    unique_df, candidates_df = split_duplicate_candidates(df, F.xxhash64("value"))
    assert unique_df.where("value < 1000").isEmpty()
    assert (
        2000
        <= candidates_df.count()
        == 21_000 - unique_df.count()
        < 2000 + 0.02 * 19_000
    )
    assert "hashpartitioning" not in get_executed_plan(unique_df)


def test_empty_input_returns_no_rows(spark):
    assert (
        mark_exact_duplicates(create_documents_df(spark, [])).collect()
        == drop_exact_duplicates(create_documents_df(spark, [])).collect()
        == []
    )


def test_sample_corpus_groups_match_reference_sql(spark, sample_dir):
    assert_same_rows(
        exact_copy_groups(spark, sample_dir),
        run_reference_query(sample_dir, "exact_copy_groups"),
    )


def test_detects_duplicates_for_group_sizes_around_counter_limit(spark):
    copy_indices = F.sequence(F.lit(0), F.col("id") % 34 + 1)
    duplicates_df = spark.range(34 * 40).select("id", F.explode(copy_indices))
    unique_df, candidates_df = split_duplicate_candidates(
        duplicates_df, F.xxhash64("id")
    )
    assert unique_df.isEmpty() and candidates_df.count() == duplicates_df.count()


def test_bloom_filter_probe_hashes_each_text_once(spark):
    df = spark.createDataFrame([("a",), ("A",), (None,)], "text string")
    for probed_df in split_duplicate_candidates(df, F.xxhash64(F.lower("text"))):
        assert get_executed_plan(probed_df).count("lower(") == 1
