"""Tests for scratch table cleanup and concurrent Spark actions."""

from __future__ import annotations

from pathlib import Path
from threading import Barrier

import pytest

from vinculo.runtime.scratch import materialize_step, scratch_folder, scratch_scope
from vinculo.runtime.threads import alongside


def test_materialize_step_keeps_result_and_deletes_scratch_dirs(spark):
    scratch_dirs = []

    def step():
        scratch_dirs.append(
            Path(scratch_folder(spark, "working").removeprefix("file:"))
        )
        assert scratch_dirs[0].exists()
        return spark.range(3)

    assert materialize_step(spark, step).count() == 3
    assert not scratch_dirs[0].exists()


def test_actions_run_concurrently_and_inherit_local_properties_and_scope(spark):
    barrier, captured = Barrier(2, timeout=30), {}

    def action():
        barrier.wait()
        captured["owner"] = spark.sparkContext.getLocalProperty("owner")
        captured["folder"] = Path(
            scratch_folder(spark, "working").removeprefix("file:")
        )

    spark.sparkContext.setLocalProperty("owner", "caller")
    with scratch_scope():
        with alongside(spark, action):
            barrier.wait()
        assert captured["owner"] == "caller" and captured["folder"].exists()
    assert not captured["folder"].exists()


def test_action_exception_propagates_to_caller(spark):
    with pytest.raises(ZeroDivisionError), alongside(spark, lambda: 1 / 0):
        pass
