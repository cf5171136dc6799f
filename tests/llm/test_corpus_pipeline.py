"""End-to-end tests for the five-stage corpus pipeline."""

from contextvars import copy_context
from pathlib import Path

import numpy as np
import pytest

import corpus_pipeline
from tests.llm.corpus import (
    create_documents_df,
    generate_foreign_text,
    generate_text,
    replace_random_words,
)
from tests.support import assert_same_rows, simulate_shuffle_loss
from twinshelf.llm.storage import WORKSPACE_CONF, Workspace
from twinshelf.session import shared_folder
from twinshelf.sources.files import get_mounted_path


def run_pipeline(spark, data_dir, rows):
    create_documents_df(spark, rows).write.parquet(str(data_dir / "documents.parquet"))
    return corpus_pipeline.run(spark, str(data_dir))


def test_applies_all_stages_despite_shuffle_loss_after_each_step(
    spark, tmp_path, monkeypatch, library_ids
):
    write_table = Workspace.table

    def write_with_shuffle_loss(workspace, df):
        materialized_df = write_table(workspace, df)
        simulate_shuffle_loss(spark)
        return materialized_df

    monkeypatch.setattr(Workspace, "table", write_with_shuffle_loss)
    clean_rows = [(seed, generate_text(seed, 150)) for seed in range(30)] + [
        (None, generate_text(30, 150))
    ]
    low_quality_rows = [(40, None), (41, ""), (42, "too short"), (43, "buy now " * 60)]
    duplicate_text = generate_text(50, 150)
    near_duplicate_text = generate_text(51, 200)
    passage = generate_text(52, 70)
    duplicate_rows = [
        (50, duplicate_text),
        (51, duplicate_text),
        (51, duplicate_text),
        (60, near_duplicate_text),
        (61, replace_random_words(near_duplicate_text, 1, 0)),
    ]
    shared_passage_rows = [
        (70, f"{generate_text(70, 90)} ({passage})"),
        (71, f"{generate_text(71, 90)} [{passage}]"),
    ]
    chunks = run_pipeline(
        spark,
        tmp_path,
        clean_rows + low_quality_rows + duplicate_rows + shared_passage_rows,
    ).collect()

    expected_docs = [
        *clean_rows,
        (51, duplicate_text),
        (60, near_duplicate_text),
        (70, f"{generate_text(70, 90)} ()"),
        (71, f"{generate_text(71, 90)} []"),
    ]
    actual = [
        (chunk.doc_id, np.frombuffer(chunk.ids, "<u4").tolist()) for chunk in chunks
    ]
    assert_same_rows(
        actual, [(doc_id, library_ids(text) + [2]) for doc_id, text in expected_docs]
    )


def test_keeps_one_copy_of_heavily_duplicated_clean_text(spark, tmp_path, library_ids):
    clean_rows = [(seed, generate_text(seed, 60)) for seed in range(3000, 5500)]
    duplicate_text = generate_text(50, 30)
    duplicate_rows = [(100 + i, duplicate_text) for i in range(2000)] + [
        (100, duplicate_text),
        (None, duplicate_text),
    ] * 50
    chunks = run_pipeline(spark, tmp_path, clean_rows + duplicate_rows).collect()

    actual = [
        (chunk.doc_id, np.frombuffer(chunk.ids, "<u4").tolist()) for chunk in chunks
    ]
    assert_same_rows(
        actual,
        [
            (doc_id, library_ids(text) + [2])
            for doc_id, text in [*clean_rows, (2099, duplicate_text)]
        ],
    )


def test_preserves_long_text_and_rare_languages_and_removes_intermediate_files(
    spark, tmp_path, library_ids
):
    rows = [(seed, generate_text(seed, 80), "large") for seed in range(300)] + [
        (300, generate_text(300, 30_000), "large")
    ]
    for size in (1, 5, 19, 20):
        rows += [
            (
                1000 * size + seed,
                generate_foreign_text(f"{size}x", seed, 80),
                f"of {size}",
            )
            for seed in range(size)
        ]
    scratch_dir = Path(shared_folder(spark).removeprefix("file:"))
    existing_paths = set(scratch_dir.glob("twinshelf-*"))
    chunks = run_pipeline(spark, tmp_path, rows).orderBy("start").collect()

    assert len(set(scratch_dir.glob("twinshelf-*")) - existing_paths) == 1
    for doc_id, text, _ in rows:
        token_ids = np.frombuffer(
            b"".join(chunk.ids for chunk in chunks if chunk.doc_id == doc_id), "<u4"
        )
        assert token_ids.tolist() == library_ids(text) + [2]


def test_empty_input_returns_no_chunks(spark, tmp_path):
    assert run_pipeline(spark, tmp_path, []).collect() == []


def test_workspace_deletes_files_and_restores_conf_on_failure(spark):
    original_conf = {key: spark.conf.get(key) for key in WORKSPACE_CONF}
    with pytest.raises(KeyError), Workspace(spark) as workspace:
        files = [
            Path(get_mounted_path(file))
            for file in workspace.table(spark.range(10)).inputFiles()
        ]
        assert files and all(file.exists() for file in files)
        raise KeyError
    assert not any(file.exists() for file in files)
    assert original_conf == {key: spark.conf.get(key) for key in WORKSPACE_CONF}


def test_overlapping_workspaces_restore_conf_only_after_last_exit(spark):
    def get_current_conf():
        return {key: spark.conf.get(key) for key in WORKSPACE_CONF}

    original_conf = get_current_conf()
    (first, run_in_first_context), (second, run_in_second_context) = (
        (Workspace(spark), copy_context().run) for _ in range(2)
    )
    run_in_first_context(first.__enter__)
    run_in_second_context(second.__enter__)
    run_in_first_context(first.__exit__)
    assert get_current_conf() == WORKSPACE_CONF
    run_in_second_context(second.__exit__)
    assert get_current_conf() == original_conf
