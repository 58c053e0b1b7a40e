"""Scratch tables in the cluster's shared checkpoint folder.

Intermediate results are written there instead of being cached on executors, so they survive executor loss.
A materialized table also has a known size, so Spark can choose join strategies from actual sizes, not estimates.
"""

import tempfile
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from functools import partial
from threading import Lock
from typing import TypeVar
from uuid import uuid4

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from fleetgauge.filesystem import Location

CHECKPOINT_SETTING = "spark.checkpoint.dir"

Result = TypeVar("Result")

_run_folders: dict[str, str] = {}
_lock = Lock()
_temporary_folder: ContextVar[str | None] = ContextVar("temporary_folder", default=None)


def get_shared_root(spark: SparkSession) -> str:
    """Return the checkpoint folder shared by all executors. It must be configured unless Spark runs in local mode."""
    context = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_SETTING, None) or context.getCheckpointDir()
    if root:
        return root
    if context.master != "local" and not context.master.startswith("local["):
        raise RuntimeError(
            f"Set {CHECKPOINT_SETTING} to a folder that every executor can reach"
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="fleetgauge-"))
    return context.getCheckpointDir()


def make_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in this run's scratch folder, which is deleted when the application exits."""
    return f"{_get_scratch_folder(spark)}/{prefix}-{uuid4().hex}"


@contextmanager
def temporary_scratch(spark: SparkSession) -> Iterator[None]:
    """Delete scratch tables created in the block on exit, so they do not accumulate in long-running jobs."""
    folder = Location(spark, _get_scratch_folder(spark)).new_folder("temporary")
    token = _temporary_folder.set(str(folder))
    try:
        yield
    finally:
        _temporary_folder.reset(token)
        folder.remove()


def materialize(rows: DataFrame) -> DataFrame:
    """Write the DataFrame to a scratch table and read it back, truncating its lineage."""
    path = make_scratch_path(rows.sparkSession, "table")
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


class AppendOnlyTable:
    """An append-only scratch table that is read in a single scan regardless of the number of appends."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._path = make_scratch_path(spark, "steps")
        self._schema = None

    def append(self, rows: DataFrame) -> DataFrame:
        """Append the rows eagerly and return a DataFrame backed by the newly written files."""
        path, self._schema = f"{self._path}/{uuid4().hex}", rows.schema
        rows.write.parquet(path)
        return self._spark.read.schema(self._schema).parquet(path)

    def read(self) -> DataFrame:
        """Return all rows appended so far."""
        return self._spark.read.schema(self._schema).parquet(
            self._path, recursiveFileLookup=True
        )


def materialize_all(*dfs: DataFrame) -> list[DataFrame]:
    """Materialize independent DataFrames concurrently."""
    return run_concurrently(
        dfs[0].sparkSession, *(partial(materialize, df) for df in dfs)
    )


def run_concurrently(
    spark: SparkSession, *actions: Callable[[], Result]
) -> list[Result]:
    """Run independent Spark actions concurrently, wait for all to finish, and raise the first failure, if any."""
    with ThreadPoolExecutor(max_workers=max(len(actions), 1)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
    return [future.result() for future in futures]


def _get_scratch_folder(spark: SparkSession) -> str:
    with _lock:
        root = get_shared_root(spark)
        if root not in _run_folders:
            folder = Location(spark, root).new_folder("fleetgauge")
            folder.remove_at_exit()
            _run_folders[root] = str(folder)
    return _temporary_folder.get() or _run_folders[root]
