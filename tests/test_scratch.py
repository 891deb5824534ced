"""Test that scratch directories use shared storage and that cleanup deletes nothing else."""

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from tillhouse.scratch import ScratchDir, get_shared_dir
from tillhouse.session import run_concurrently


def test_scratch_cleanup_removes_only_its_own_directory(spark):
    shared_dir = Path(urlparse(get_shared_dir(spark)).path)
    other_dir = Path(urlparse(ScratchDir(spark).new_folder("kept")).path)
    with ScratchDir(spark) as scratch:
        staged_file = Path(urlparse(scratch.stage(spark.range(3)).inputFiles()[0]).path)
        assert staged_file.is_relative_to(shared_dir) and staged_file.exists()
    assert not staged_file.exists() and other_dir.exists()


def test_withdraw_removes_only_published_directories(spark):
    with ScratchDir(spark) as scratch:
        input_dir, first_dir, second_dir = map(
            scratch.new_folder, ("inbox", "first", "second")
        )
        for staged_dir in (first_dir, second_dir):
            scratch.publish(staged_dir, input_dir)
        scratch.withdraw(first_dir)
        with pytest.raises(KeyError):
            scratch.withdraw(input_dir)
        assert len(list(Path(urlparse(input_dir).path).iterdir())) == 1


def test_cluster_without_shared_directory_raises():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(conf={}, sparkContext=context))


def test_concurrent_actions_all_finish_before_a_failure_is_raised(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda: 1 / 0, lambda: results.append(spark.range(3).count())
        )
    assert results == [3]
