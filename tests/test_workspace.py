"""Tests for scratch table locations and concurrent Spark actions."""

from pathlib import Path
from types import SimpleNamespace

import pytest

from fleetgauge.filesystem import Location
from fleetgauge.workspace import (
    run_concurrently,
    materialize,
    materialize_all,
    get_shared_root,
    temporary_scratch,
)
from tests.compare import assert_rows_equal


def create_stub_session(master, conf):
    context = SimpleNamespace(master=master, folder=None)
    context.getCheckpointDir = lambda: context.folder
    context.setCheckpointDir = lambda path: setattr(context, "folder", path)
    return SimpleNamespace(conf=conf, sparkContext=context)


def test_uses_configured_checkpoint_dir():
    assert (
        get_shared_root(
            create_stub_session("yarn", {"spark.checkpoint.dir": "hdfs:///shared"})
        )
        == "hdfs:///shared"
    )


@pytest.mark.parametrize(
    "master", ["yarn", "spark://master.example:7077", "local-cluster[2,1,1024]"]
)
def test_cluster_master_requires_checkpoint_dir(master):
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_root(create_stub_session(master, {}))


def test_local_mode_creates_and_reuses_checkpoint_dir():
    session = create_stub_session("local[2]", {})
    assert Path(get_shared_root(session)).is_dir()
    assert get_shared_root(session) == session.sparkContext.folder


def test_materialized_dataframe_reads_from_shared_root(spark):
    df = materialize(spark.range(3))
    assert all(
        get_shared_root(spark).removeprefix("file:") in file for file in df.inputFiles()
    )
    assert_rows_equal(df, [(0,), (1,), (2,)])


def test_temporary_scratch_removes_its_own_tables_only(spark):
    retained_df = materialize(spark.range(3))
    with temporary_scratch(spark):
        files = [
            file
            for df in materialize_all(spark.range(1), spark.range(2))
            for file in df.inputFiles()
        ]
    assert files and not any(Location(spark, file).exists() for file in files)
    assert retained_df.count() == 3


def test_run_concurrently_preserves_result_order_and_propagates_errors(spark):
    assert run_concurrently(spark, spark.range(2).count, spark.range(5).count) == [2, 5]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, spark.range(2).count, lambda: 1 / 0)
