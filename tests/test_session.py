"""Tests for output and checkpoint directories, concurrent actions and caching."""

from pathlib import Path
from types import SimpleNamespace

import pytest

from tierfit.frames import cached, frozen
from tierfit.session import resolve_output_dir, get_shared_dir, run_concurrently


def session_without_checkpoint_folder(master):
    context = SimpleNamespace(
        master=master, getCheckpointDir=lambda: None, setCheckpointDir=lambda path: None
    )
    return SimpleNamespace(sparkContext=context, conf={})


def test_outputs_and_checkpoints_use_configured_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert resolve_output_dir(spark, "job").startswith(checkpoint_dir)
    assert resolve_output_dir(spark, "job") != resolve_output_dir(spark, "job")

    existing_checkpoints = set(Path(checkpoint_dir).rglob("rdd-*"))
    checkpointed_df = frozen(spark.range(10))
    assert set(Path(checkpoint_dir).rglob("rdd-*")) - existing_checkpoints
    assert checkpointed_df.count() == 10


@pytest.mark.parametrize(
    "master", ["yarn", "spark://host:7077", "local-cluster[2,1,1024]"]
)
def test_cluster_requires_shared_checkpoint_dir(master):
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(session_without_checkpoint_folder(master))


def test_local_mode_falls_back_to_temp_dir(tmp_path, monkeypatch):
    monkeypatch.setattr("tempfile.tempdir", str(tmp_path))
    assert (
        Path(get_shared_dir(session_without_checkpoint_folder("local[2]"))).parent
        == tmp_path
    )


def test_run_concurrently_preserves_order_and_propagates_errors(spark):
    assert run_concurrently(spark, spark.range(3).count, spark.range(5).count) == [3, 5]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, spark.range(3).count, lambda: 1 / 0)


def test_cached_unpersists_only_dataframes_it_persisted(spark):
    df = spark.range(7)
    precached_df = spark.range(8).cache()
    with cached(df), cached(precached_df):
        assert df.storageLevel.useMemory
    assert not df.storageLevel.useMemory
    assert precached_df.storageLevel.useMemory
    precached_df.unpersist()
