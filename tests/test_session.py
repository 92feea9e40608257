"""Tests for shared storage, checkpoints and broadcasts."""

from pathlib import Path
from unittest import mock
from urllib.parse import urlparse

import pytest

from paxlens import session
from paxlens.sources.scratch import ScratchDirectory
from tests.support import collect_rows


def _cluster_session(checkpoint_dir):
    spark = mock.Mock()
    spark.conf.get.return_value = checkpoint_dir
    spark.sparkContext.master = "yarn"
    spark.sparkContext.getCheckpointDir.return_value = None
    return spark


def test_cluster_uses_configured_checkpoint_dir():
    spark = _cluster_session("hdfs:///shared/")
    assert session.output_folder(spark, None, "job").startswith("hdfs:///shared/job-")
    spark.sparkContext.setCheckpointDir.assert_called_once_with("hdfs:///shared/")


def test_cluster_does_not_fall_back_to_local_dir():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        session.shared_folder(_cluster_session(None))


def test_scratch_directory_keeps_only_latest_state_and_cleans_up(spark):
    shared_dir = Path(urlparse(session.shared_folder(spark)).path)
    unrelated_df = session.checkpoint(spark.range(5))
    paths_before = set(shared_dir.iterdir())
    with ScratchDirectory(spark) as scratch:
        initial_df = current_df = scratch.store(spark.range(3))
        for _ in range(3):
            current_df = scratch.advance(current_df.selectExpr("id + 1 AS id"))
        assert sorted(collect_rows(current_df.union(initial_df))) == [
            (n,) for n in range(6)
        ]
        (scratch_dir,) = set(shared_dir.iterdir()) - paths_before
        assert len(list(scratch_dir.iterdir())) == 2
    assert set(shared_dir.iterdir()) <= paths_before and unrelated_df.count() == 5


def test_generated_output_folder_is_logged(spark, caplog):
    with caplog.at_level("INFO", "paxlens"):
        assert session.output_folder(spark, None, "job") in caplog.text


def test_rejects_oversized_broadcast_value(monkeypatch):
    monkeypatch.setattr(session, "MAX_SHARED_BYTES", 100)
    with pytest.raises(ValueError, match="too many"):
        session.BroadcastValue(bytes(101))
