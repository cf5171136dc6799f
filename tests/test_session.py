"""Tests for Parquet checkpoints in the shared directory."""

import pytest

from twinshelf import session


@pytest.mark.parametrize("name", ["plain", "run[1]", "{a,b}"])
def test_parquet_checkpoint_handles_glob_characters_in_path(
    spark, tmp_path, monkeypatch, name
):
    monkeypatch.setattr(session, "shared_folder", lambda _: str(tmp_path / name))
    assert sorted(
        row.id for row in session.checkpoint_to_parquet(spark.range(3)).collect()
    ) == [0, 1, 2]
