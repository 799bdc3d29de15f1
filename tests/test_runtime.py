from unittest.mock import Mock

import pytest

from feedgauge import runtime


def make_session_without_checkpoint_dir(master):
    session = Mock()
    session.conf.get.return_value = (
        session.sparkContext.getCheckpointDir.return_value
    ) = None
    session.sparkContext.master = master
    return session


def test_run_dirs_are_unique_and_under_checkpoint_dir(spark):
    first_dir, second_dir = (runtime.new_run_dir(spark, "trial") for _ in range(2))
    assert first_dir != second_dir
    assert first_dir.startswith(spark.conf.get("spark.checkpoint.dir"))


@pytest.mark.parametrize(
    "master", ["yarn", "spark://host:7077", "local-cluster[2,1,1024]"]
)
def test_cluster_requires_checkpoint_dir(master):
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        runtime.get_shared_dir(make_session_without_checkpoint_dir(master))


def test_local_mode_falls_back_to_temp_dir(monkeypatch, tmp_path):
    monkeypatch.setattr("tempfile.tempdir", str(tmp_path))
    assert runtime.get_shared_dir(
        make_session_without_checkpoint_dir("local[4]")
    ).startswith(str(tmp_path))


def test_cached_dataframe_is_unpersisted_on_error(spark):
    df = spark.range(3)
    with pytest.raises(KeyError), runtime.cached(df):
        assert df.storageLevel.useMemory
        raise KeyError
    assert not df.storageLevel.useMemory


def test_concurrent_actions_inherit_local_properties(spark):
    sc = spark.sparkContext
    sc.setLocalProperty("trial", "value")
    assert runtime.run_concurrently(
        spark, lambda: sc.getLocalProperty("trial"), lambda: 2
    ) == ["value", 2]
    with pytest.raises(ZeroDivisionError):
        runtime.run_concurrently(spark, lambda: 1, lambda: 1 / 0)
