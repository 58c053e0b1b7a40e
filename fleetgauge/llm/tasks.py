"""Helpers for running vectorised kernels on batches of whole texts inside Spark tasks."""

import ctypes
import io
import zipfile
from collections.abc import Callable
from pathlib import Path
from threading import Lock
from weakref import WeakSet

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf

from fleetgauge.filesystem import Location
from fleetgauge.llm.arrays import split_into_blocks
from fleetgauge.workspace import get_shared_root

BATCH_BYTES = 4 << 20
BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"

_PACKAGE_DIR = Path(__file__).parents[1]
_prepared_contexts: WeakSet[SparkContext] = WeakSet()
_lock = Lock()
_malloc_trim = getattr(ctypes.pythonapi, "malloc_trim", None)


def prepare_workers(spark: SparkSession) -> None:
    """Ship this package to the executors, and cap the Arrow batch size unless the session already sets a limit."""
    if spark.conf.get(BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(BATCH_BYTES_CONFIG_KEY, str(BATCH_BYTES))
    with _lock:
        if spark.sparkContext not in _prepared_contexts and _PACKAGE_DIR.is_dir():
            staging_dir = Location(spark, get_shared_root(spark)).new_folder("code")
            staging_dir.remove_at_exit()
            archive = staging_dir / f"{staging_dir.name}.zip"
            archive.create(_zip_package())
            spark.sparkContext.addPyFile(archive.qualified())
            _prepared_contexts.add(spark.sparkContext)


def make_text_udf(
    spark: SparkSession,
    kernel: Callable[..., pa.Array],
    return_type: str,
    block_bytes: int = BATCH_BYTES // 2,
) -> Callable[..., Column]:
    """Build an Arrow UDF from ``kernel(texts, *others)``, which maps Arrow arrays to one value per text.

    The kernel receives about ``block_bytes`` of whole texts per call, so task memory scales with the longest text
    rather than the partition size. The kernel is broadcast, so its size must be bounded; any state it caches persists
    across tasks.
    """
    prepare_workers(spark)
    broadcast_kernel = spark.sparkContext.broadcast(kernel)

    def apply_kernel(*columns: pa.Array) -> pa.Array:
        blocks = split_into_blocks(pc.binary_length(columns[0]).to_numpy(), block_bytes)
        results = pa.concat_arrays(
            [
                broadcast_kernel.value(*(column[block] for column in columns))
                for block in blocks
            ]
        )
        _release_unused_memory()
        return results

    # The UDF is deterministic. Marking it otherwise only stops the optimizer from re-evaluating it for a later filter.
    return arrow_udf(apply_kernel, return_type).asNondeterministic()


def _release_unused_memory() -> None:
    """Return freed memory to the OS. Workers outlive tasks, and allocators would retain memory that the JVM needs."""
    pa.default_memory_pool().release_unused()
    if _malloc_trim is not None:
        _malloc_trim(0)


def _zip_package() -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for file in sorted(_PACKAGE_DIR.rglob("*.py")):
            archive.writestr(
                file.relative_to(_PACKAGE_DIR.parent).as_posix(), file.read_bytes()
            )
    return buffer.getvalue()
