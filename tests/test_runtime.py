"""Tests for checkpoint locations, scan repartitioning and temporary file cleanup."""

import time
from pathlib import Path
from unittest.mock import Mock

import numpy as np
import pytest

from tests.helpers import simulate_executor_loss
from tonewheel import runtime
from tonewheel.sources.tables import read_or_empty


def mock_session(master: str, conf: dict) -> Mock:
    return Mock(
        conf=conf, sparkContext=Mock(master=master, getCheckpointDir=lambda: None)
    )


def test_uses_configured_checkpoint_dir():
    session = mock_session("yarn", {"spark.checkpoint.dir": "hdfs:///shared/"})
    assert runtime.make_unique_path(session, "model").startswith(
        "hdfs:///shared/model-"
    )
    session.sparkContext.setCheckpointDir.assert_called_once_with("hdfs:///shared/")


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_checkpoint_dir(master):
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        runtime.ensure_shared_folder(mock_session(master, {}))


def test_local_mode_falls_back_to_temp_dir(monkeypatch, tmp_path):
    monkeypatch.setattr(runtime.tempfile, "tempdir", str(tmp_path))
    assert runtime.ensure_shared_folder(mock_session("local[4]", {})).startswith(
        str(tmp_path)
    )


def test_checkpoint_cleans_up_only_its_own_shuffle_files(spark):
    disk_manager = (
        spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    )
    local_dirs = [Path(directory) for directory in disk_manager.localDirsString()]

    def list_shuffle_files() -> set[Path]:
        return {
            path for directory in local_dirs for path in directory.glob("*/shuffle_*")
        }

    initial_files = list_shuffle_files()
    initial_conf = spark.conf.get(runtime.SHUFFLE_CLEANUP_KEY)
    unrelated_df = spark.range(10).repartition(2)
    unrelated_df.collect()
    unrelated_files = list_shuffle_files() - initial_files
    checkpointed_df = runtime.materialize_with_shuffle_cleanup(
        spark.range(100).repartition(3)
    )
    deadline = time.monotonic() + 20
    while (
        list_shuffle_files() - initial_files != unrelated_files
        and time.monotonic() < deadline
    ):
        time.sleep(0.05)
    assert unrelated_files and list_shuffle_files() - initial_files == unrelated_files
    assert sorted(row.id for row in checkpointed_df.collect()) == list(range(100))
    assert spark.conf.get(runtime.SHUFFLE_CLEANUP_KEY) == initial_conf


def test_repartitions_only_scans_with_few_partitions(spark):
    cores = runtime.get_core_count(spark)
    df = spark.range(100, numPartitions=cores + 1)
    assert runtime.spread(df) is df
    assert runtime.spread(df.coalesce(1)).rdd.getNumPartitions() == cores


def test_scratch_folder_cleanup_preserves_sibling_dirs(spark):
    sibling_dir = runtime.make_unique_path(spark, "kept")
    with runtime.scratch_folder(spark, "work") as scratch_dir:
        for path in (sibling_dir, f"{scratch_dir}/table"):
            spark.range(1).write.parquet(path)
    assert read_or_empty(spark, f"{scratch_dir}/table", "id bigint").isEmpty()
    assert spark.read.parquet(sibling_dir).count() == 1
