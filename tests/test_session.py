"""Tests for session defaults, shared storage for intermediate results, and parallel jobs."""

from __future__ import annotations

from types import SimpleNamespace

import pytest

from flagfall import files, session


def test_defaults_do_not_override_existing_config(spark):
    partitions_key = "spark.sql.shuffle.partitions"
    assert spark.conf.get(partitions_key) == session.LOCAL_DEFAULTS[partitions_key]
    spark.conf.set(partitions_key, "3")
    try:
        assert session.build_session().conf.get(partitions_key) == "3"
    finally:
        spark.conf.set(partitions_key, session.LOCAL_DEFAULTS[partitions_key])


def test_checkpoint_and_materialize_use_configured_directory(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert session.checkpoint(spark.range(5)).count() == 5
    assert checkpoint_dir in spark.sparkContext.getCheckpointDir()
    assert all(
        checkpoint_dir in path
        for path in session.materialize(spark.range(5)).inputFiles()
    )


def test_missing_checkpoint_dir_raises_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        session.get_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))


def test_glob_paths_returns_relative_paths_and_handles_missing_root(spark, tmp_path):
    for name in ("b=2/x, y", "a=1/z", "other/z"):
        (tmp_path / name).mkdir(parents=True)
    assert files.glob_paths(spark, str(tmp_path), "*=*/*") == ["a=1/z", "b=2/x, y"]
    assert (
        files.glob_paths(spark, str(tmp_path / "absent"), "*")
        == files.glob_paths(spark, str(tmp_path), "absent")
        == []
    )


def test_run_in_parallel_preserves_order_and_propagates_exceptions(spark):
    assert session.run_in_parallel(
        spark, lambda size: spark.range(size).count(), [3, 1, 2]
    ) == [3, 1, 2]
    with pytest.raises(ZeroDivisionError):
        session.run_in_parallel(spark, lambda x: 1 / x, [1, 0])
