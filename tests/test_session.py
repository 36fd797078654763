"""Tests for scratch folders on the cluster's shared storage and for concurrent actions."""

from pathlib import Path
from types import SimpleNamespace

import pytest

from tillhouse.session import (
    SHARED_FOLDER_SETTING,
    create_scratch_folder,
    get_shared_folder,
    run_concurrently,
)


def make_stub_session(master, **conf):
    """Return a stub SparkSession with no checkpoint directory set."""
    checkpoint_dirs = [None]
    context = SimpleNamespace(
        master=master,
        getCheckpointDir=lambda: checkpoint_dirs[-1],
        setCheckpointDir=checkpoint_dirs.append,
    )
    return SimpleNamespace(conf=conf, sparkContext=context)


def test_cluster_uses_configured_shared_folder():
    session = make_stub_session("yarn", **{SHARED_FOLDER_SETTING: "hdfs:///scratch"})
    assert get_shared_folder(session) == "hdfs:///scratch"


def test_cluster_without_shared_folder_setting_raises():
    with pytest.raises(RuntimeError, match=SHARED_FOLDER_SETTING):
        get_shared_folder(make_stub_session("yarn"))


def test_local_session_reuses_one_temp_folder(tmp_path, monkeypatch):
    monkeypatch.setattr("tempfile.tempdir", str(tmp_path))
    session = make_stub_session("local[2]")
    assert (
        get_shared_folder(session)
        == get_shared_folder(session)
        == str(*tmp_path.iterdir())
    )


def test_scratch_folders_are_unique_and_under_shared_folder(spark):
    first = create_scratch_folder(spark)
    second = create_scratch_folder(spark)
    assert first != second
    assert Path(first).parent == Path(second).parent == Path(get_shared_folder(spark))


def test_run_concurrently_propagates_exceptions(spark):
    assert run_concurrently(spark, spark.range(3).count, spark.range(5).count) == [3, 5]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, spark.range(3).count, lambda: 1 / 0)
