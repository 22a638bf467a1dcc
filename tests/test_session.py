"""Tests for session configuration, scratch directories and concurrent job execution."""

from pathlib import Path
from unittest.mock import MagicMock

import pytest

from shopstrata.scratch import (
    materialize_and_clean_up,
    materialize,
    new_scratch_path,
    temporary_scratch,
)
from shopstrata.session import run_concurrently, configure_session
from tests.support import land


def test_configure_session_forces_utc_and_preserves_other_overrides(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    session.conf.set("spark.sql.parquet.outputTimestampType", "INT96")
    configure_session(session)
    assert session.conf.get("spark.sql.session.timeZone") == "UTC"
    assert session.conf.get("spark.sql.parquet.outputTimestampType") == "INT96"
    assert session.conf.get("spark.sql.adaptive.forceOptimizeSkewedJoin") == "true"


def test_scratch_path_on_cluster_requires_shared_checkpoint_dir(monkeypatch):
    monkeypatch.setattr("shopstrata.scratch._own_folders", {})
    cluster_session = MagicMock(
        **{
            "sparkContext.master": "yarn",
            "sparkContext.getCheckpointDir.return_value": None,
        }
    )
    cluster_session.conf = {"spark.checkpoint.dir": "hdfs:///shared/"}
    assert new_scratch_path(cluster_session, "step").startswith(
        "hdfs:///shared/shopstrata/step-"
    )
    cluster_session.conf = {}
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_path(cluster_session, "step")


def test_temporary_scratch_removes_only_directories_created_in_its_scope(spark):
    existing_df = materialize(spark.range(3))
    with temporary_scratch(spark):
        scratch_dir = Path(new_scratch_path(spark, "step").removeprefix("file:"))
        land(scratch_dir, {"part.txt": "x"})
    assert not scratch_dir.exists()
    assert existing_df.count() == 3


def test_run_concurrently_finishes_all_jobs_before_raising(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda divisor: results.append(12 // divisor), [0, 3, 4]
        )
    assert sorted(results) == [3, 4]


def test_materialize_and_clean_up_removes_only_current_thread_intermediates(spark):
    def materialize_step(_: int):
        return materialize(spark.range(1))

    def compute():
        step_dfs.extend(
            [materialize_step(0), *run_concurrently(spark, materialize_step, [0])]
        )
        return step_dfs[-2]

    step_dfs = [materialize_step(0)]
    assert materialize_and_clean_up(compute).count() == 1
    assert [
        Path(df.inputFiles()[0].removeprefix("file:")).exists() for df in step_dfs
    ] == [True, False, True]
