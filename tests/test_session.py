"""Tests for the shared checkpoint directory, lineage truncation and concurrent actions."""

import time
from types import SimpleNamespace

import pytest

from tallyline.session import materialize_as_table, run_concurrently, get_shared_folder


def make_stub_session(master, conf, checkpoint_dirs):
    context = SimpleNamespace(
        master=master,
        getCheckpointDir=lambda: checkpoint_dirs[-1] if checkpoint_dirs else None,
        setCheckpointDir=checkpoint_dirs.append,
    )
    return SimpleNamespace(sparkContext=context, conf=conf)


def test_cluster_uses_configured_checkpoint_dir():
    checkpoint_dirs = ["file:/elsewhere/1"]
    session = make_stub_session(
        "yarn", {"spark.checkpoint.dir": "hdfs://main/shared/"}, checkpoint_dirs
    )
    assert (
        get_shared_folder(session) == get_shared_folder(session) == "hdfs://main/shared"
    )
    assert checkpoint_dirs[1:] == ["hdfs://main/shared/"]


def test_cluster_does_not_fall_back_to_local_checkpoint_dir():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(make_stub_session("yarn", {}, []))


def test_run_concurrently_waits_for_all_actions_before_raising(spark):
    completed = []

    def slow_action():
        time.sleep(0.3)
        completed.append(True)

    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, lambda: 1 / 0, slow_action)
    assert completed


def test_materialize_as_table_keeps_size_estimates_bounded_across_iterations(spark):
    state = spark.range(10)
    for _ in range(3):
        state = materialize_as_table(state.join(state, "id").join(state, "id"))
    assert state._jdf.queryExecution().optimizedPlan().stats().sizeInBytes() < 2**20
