"""Stored queries: SQL files executed by a source, either in the database or through Spark SQL."""

from importlib.resources import files
from os import PathLike
from pathlib import Path

from pyspark.sql import DataFrame

from fleetgauge.sources.base import Source

# Maps each query in the extracts folder to its most evenly distributed result column, for partitioned reads.
EXTRACT_PARTITION_COLUMNS = {
    "active_vms": "VMUuid",
    "latest_volumes": "host_name",
    "tagged_clusters": "cluster_name",
}


def run_query_file(
    source: Source, path: str | PathLike, split_column: str | None = None
) -> DataFrame:
    """Run a file containing a single SELECT statement. It may end in a semicolon or a line comment."""
    return source.query(Path(path).read_text(encoding="utf-8-sig"), split_column)


def run_extract(source: Source, name: str) -> DataFrame:
    """Run one of the portable queries bundled in the ``extracts`` folder."""
    sql_file = files(__package__) / "extracts" / f"{name}.sql"
    return source.query(
        sql_file.read_text(encoding="utf-8"), EXTRACT_PARTITION_COLUMNS[name]
    )
