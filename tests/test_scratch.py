"""Tests for scratch table storage, size estimation and concurrent jobs."""

from threading import Event
from types import SimpleNamespace

import pytest

from martmill.operators.concurrency import map_concurrently
from martmill.operators.scratch import (
    materialize,
    materialize_if_needed,
    scratch_path,
    scratch_scope,
)
from martmill.operators.sizing import fits_one_task, is_simple_scan, is_broadcastable
from tests.helpers import session_settings


@pytest.fixture
def session(spark, tmp_path):
    """Return a new session with `tmp_path` as its checkpoint directory."""
    new_session = spark.newSession()
    new_session.conf.set("spark.sql.legacy.setCommandRejectsSparkCoreConfs", "false")
    new_session.conf.set("spark.checkpoint.dir", str(tmp_path))
    return new_session


def test_materialize_writes_to_checkpoint_dir(session, tmp_path):
    materialized_df = materialize(session.range(10))
    assert materialized_df.count() == 10
    assert all(str(tmp_path) in file for file in materialized_df.inputFiles())


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch_path(SimpleNamespace(sparkContext=spark_context, conf={}), "step")


def test_scratch_scope_cleans_up_only_its_own_tables(session, tmp_path):
    (tmp_path / "other.txt").write_text("kept")
    unscoped_df = materialize(session.range(3))
    paths_before = set(tmp_path.rglob("*"))
    with scratch_scope(session):
        map_concurrently(session, materialize, [session.range(4), session.range(5)])
        assert set(tmp_path.rglob("*")) > paths_before
    assert set(tmp_path.rglob("*")) == paths_before
    assert unscoped_df.count() == 3


def test_is_broadcastable_respects_broadcast_threshold(spark):
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "1k"}):
        assert is_broadcastable(spark.range(100))
        assert not is_broadcastable(spark.range(1000))
        assert is_broadcastable(spark.range(1000), parts=8)


def test_high_broadcast_threshold_does_not_raise_single_task_limit(spark):
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "1g"}):
        assert is_broadcastable(spark.range(1_000_000))
        assert not fits_one_task(spark.range(1_000_000))


def test_materialize_if_needed_skips_simple_scans(spark, distributed):
    scan_df = spark.range(10).filter("id > 2")
    assert materialize_if_needed(scan_df) is scan_df
    assert not is_simple_scan(scan_df.distinct())
    assert is_simple_scan(materialize_if_needed(scan_df.distinct()))


def test_map_concurrently_waits_for_other_jobs_before_raising(spark):
    failed, finished = Event(), Event()

    def run_job(should_fail):
        if should_fail:
            failed.set()
            raise OSError("disk full")
        failed.wait()
        spark.range(10).count()
        finished.set()

    with pytest.raises(OSError, match="disk full"):
        map_concurrently(spark, run_job, [True, False])
    assert finished.is_set()
