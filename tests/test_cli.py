"""Tests for the command-line interface."""

import pytest

from twinshelf.cli import main
from twinshelf.plans.directory import get_jobs


def test_list_prints_every_job_with_description(capsys):
    main(["list"])
    lines = capsys.readouterr().out.splitlines()
    assert [line.split()[0] for line in lines] == list(get_jobs())
    assert all(line.endswith(".") for line in lines)


def test_unknown_setting_error_lists_valid_settings(odd_dir, capsys):
    with pytest.raises(SystemExit):
        main(["run", "best_matches", odd_dir, "count=3"])
    assert "best_matches takes limit, not 'count'" in capsys.readouterr().err
